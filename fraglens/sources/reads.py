"""Alignment records as one typed read table.

The landed record table holds one row per alignment record with the SAM
fields by name, the file it came from and its landing time. Every feature job
starts from ``load_reads``: a declared schema (no inference), column pruning
left to the Parquet scan, and ``sample_id`` derived from the file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraglens.functions.columns import plain_path, sample_id_from_path
from fraglens.session import listing_in_few_tasks

# Landed alignment records, one row per record.
LANDED_READ_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("qname", T.StringType()),
    T.StructField("flag", T.IntegerType()),
    T.StructField("rname", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("mapq", T.IntegerType()),
    T.StructField("cigar", T.StringType()),
    T.StructField("rnext", T.StringType()),
    T.StructField("pnext", T.LongType()),
    T.StructField("tlen", T.IntegerType()),
    T.StructField("seq", T.StringType()),
    T.StructField("qual", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("landed_at", T.TimestampType()),
])

# Typed read table keyed by sample id (the output of ingest).
READ_COLUMNS = ["sample_id", "qname", "flag", "rname", "pos", "mapq", "cigar", "rnext",
                "pnext", "tlen", "seq", "qual", "tags"]


def load_landed_reads(spark: SparkSession, path: str) -> DataFrame:
    """Landed records with their declared schema; a mismatching file fails the scan."""
    return spark.read.schema(LANDED_READ_SCHEMA).parquet(path)


def with_sample_id(records: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Add the sample id derived from the file path."""
    return records.withColumn("sample_id", sample_id_from_path(F.col(path_col)))


def load_reads(spark: SparkSession, path: str) -> DataFrame:
    """Landed records with ``sample_id``; downstream projections prune the scan."""
    return with_sample_id(load_landed_reads(spark, path))


def bam_ingest(landed: DataFrame) -> DataFrame:
    """Typed read table: every record kept, repeats included, sample id first."""
    return with_sample_id(landed).select(*READ_COLUMNS, "landed_at")


def file_sample_ids(landed: DataFrame) -> DataFrame:
    """One row per alignment file: its sample id and record count."""
    return (landed.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_records"))
            .select("file_path", sample_id_from_path(F.col("file_path")).alias("sample_id"), "n_records"))


def parse_sam_lines(lines: DataFrame) -> DataFrame:
    """Typed read table from SAM text lines.

    ``lines`` has ``file_path`` and ``line``. Header lines (starting with '@')
    are dropped; the 11 fixed fields are typed and fields 12 onward become the
    tag list. A quality of '*' becomes null. Numeric fields that do not parse
    fail the job (ANSI casts).
    """
    body = lines.filter(~F.col("line").startswith("@"))
    fields = F.split(F.col("line"), "\t", -1)
    typed = body.select(
        sample_id_from_path(F.col("file_path")).alias("sample_id"),
        fields.getItem(0).alias("qname"),
        fields.getItem(1).cast("int").alias("flag"),
        fields.getItem(2).alias("rname"),
        fields.getItem(3).cast("bigint").alias("pos"),
        fields.getItem(4).cast("int").alias("mapq"),
        fields.getItem(5).alias("cigar"),
        fields.getItem(6).alias("rnext"),
        fields.getItem(7).cast("bigint").alias("pnext"),
        fields.getItem(8).cast("int").alias("tlen"),
        fields.getItem(9).alias("seq"),
        F.when(fields.getItem(10) == "*", F.lit(None).cast("string")).otherwise(fields.getItem(10)).alias("qual"),
        F.slice(fields, 12, F.greatest(F.size(fields) - 11, F.lit(0))).alias("tags"),
    )
    return typed


def read_sam_text(spark: SparkSession, path: str) -> DataFrame:
    """Typed read table from a folder of SAM text files (one file per sample)."""
    lines = (spark.read.text(path)
             .select(F.col("value").alias("line"), plain_path(F.col("_metadata.file_path")).alias("file_path")))
    return parse_sam_lines(lines)


def land_sam_lines(lines: DataFrame, out_path: str) -> DataFrame:
    """Parse SAM text lines and write the typed read table partitioned by sample_id."""
    typed = parse_sam_lines(lines)
    writer = typed.sortWithinPartitions("sample_id").write.mode("overwrite").partitionBy("sample_id")
    for field in ("qname", "seq", "qual", "tags.list.element"):
        # nearly every record has its own value, so a dictionary would be built only to be given up
        writer = writer.option(f"parquet.enable.dictionary#{field}", "false")
    writer.parquet(out_path)
    spark = lines.sparkSession
    with listing_in_few_tasks(spark):
        return spark.read.schema(typed.schema).parquet(out_path).select(*READ_COLUMNS)
