"""Alignment file headers: parse and check them against the study's expectations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.functions.columns import CHR21_LENGTH, sample_id_from_path


def _field(fields, key: str):
    """Value of the first 'KEY:VALUE' field with this key, else null."""
    values = F.transform(F.filter(fields, lambda f: f.startswith(key + ":")),
                         lambda f: F.substring(f, len(key) + 2, 1 << 30))
    return F.get(values, 0)


def _first_by_line(cond, value):
    """Value on the lowest-numbered line meeting cond (null when none)."""
    return F.min(F.when(cond, F.struct(F.col("line_no").alias("k"), value.alias("v"))))["v"]


def header_check(headers: DataFrame, landed: DataFrame, contig: str = "chr21",
                 contig_length: int = CHR21_LENGTH) -> DataFrame:
    """One row per header file: sort order, contig length, read group sample, verdict."""
    fields = F.split(F.col("line"), "\t")
    parsed = headers.select("file_path", "line_no", fields[0].alias("rtype"), F.slice(fields, 2, 1 << 20).alias("f"))
    rtype = F.col("rtype")
    per_file = parsed.groupBy("file_path").agg(
        _first_by_line(rtype == "@HD", _field(F.col("f"), "SO")).alias("sort_order"),
        _first_by_line((rtype == "@SQ") & (_field(F.col("f"), "SN") == contig),
                       _field(F.col("f"), "LN").try_cast("bigint")).alias("contig_length"),
        F.count_if(rtype == "@SQ").alias("n_sq_lines"),
        _first_by_line(rtype == "@RG", _field(F.col("f"), "SM")).alias("rg_sample"),
    )
    paths = landed.select("file_path").distinct().withColumn("has_records", F.lit(True))
    out = (per_file.withColumn("sample_id", sample_id_from_path(F.col("file_path")))
           .join(paths, "file_path", "left")
           .withColumn("has_records", F.coalesce(F.col("has_records"), F.lit(False)))
           .withColumn("sample_matches", F.when(F.col("rg_sample").isNotNull(),
                                                F.col("rg_sample") == F.col("sample_id"))))
    ok = ((F.col("sort_order") == "coordinate") & (F.col("contig_length") == contig_length)
          & (F.col("n_sq_lines") == 1) & F.col("sample_matches") & F.col("has_records"))
    return out.select("file_path", "sample_id", "sort_order", "contig_length", "n_sq_lines", "rg_sample",
                      "sample_matches", "has_records", F.coalesce(ok, F.lit(False)).alias("ok"))
