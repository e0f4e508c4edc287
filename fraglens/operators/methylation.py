"""Per-sample methylation summary from the XM call strings.

Each properly paired record contributes the calls of every 'XM:Z:' tag it
carries (both mates, overlap included). Counting happens per record with
string functions; the per-sample sums are a map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraglens.functions.columns import BIN_SIZE, CALL_LETTERS, bin_of, count_char, is_proper, safe_ratio, xm_values
from fraglens.operators.alignment import aligned_stretches, placed_signs, proper_records

SUMMARY_COLUMNS = ["sample_id", "cpg_meth_rate", "chg_meth_rate", "chh_meth_rate", "overall_meth_rate",
                   "total_cpg", "total_chg", "total_chh", "n_reads"]


def record_calls(reads: DataFrame) -> DataFrame:
    """Per record: call counts over all its XM tags (0 for non-proper records).

    The joined call string is computed in its own projection first; Spark
    keeps that projection separate rather than repeat the tag filtering
    once per counted letter.
    """
    proper = is_proper()
    with_calls = reads.select("sample_id", "flag", xm_values().alias("_xm")).select(
        "sample_id", "flag", F.array_join("_xm", "").alias("_calls"), F.size("_xm").alias("_n"))
    cols = [F.when(proper, count_char(F.col("_calls"), ch)).otherwise(0).cast("bigint").alias(name)
            for name, ch in CALL_LETTERS.items()]
    n_tags = F.when(proper, F.col("_n")).otherwise(0).cast("bigint").alias("n_tags")
    return with_calls.select("sample_id", *cols, n_tags)


def summarize_calls(calls: DataFrame) -> DataFrame:
    """Pooled rates and totals from per-sample (or per-record) call sums."""
    z, zu = F.col("cpg_meth"), F.col("cpg_unmeth")
    x, xu = F.col("chg_meth"), F.col("chg_unmeth")
    h, hu = F.col("chh_meth"), F.col("chh_unmeth")
    return calls.select(
        "sample_id",
        safe_ratio(z, z + zu).alias("cpg_meth_rate"),
        safe_ratio(x, x + xu).alias("chg_meth_rate"),
        safe_ratio(h, h + hu).alias("chh_meth_rate"),
        safe_ratio(z + x + h, z + zu + x + xu + h + hu).alias("overall_meth_rate"),
        (z + zu).alias("total_cpg"), (x + xu).alias("total_chg"), (h + hu).alias("total_chh"),
        F.col("n_tags").alias("n_reads"),
    )


def sample_call_sums(reads: DataFrame) -> DataFrame:
    """Per sample: the six call sums and the number of XM tags counted."""
    names = list(CALL_LETTERS) + ["n_tags"]
    return record_calls(reads).groupBy("sample_id").agg(*[F.sum(c).alias(c) for c in names])


def methylation_summary(reads: DataFrame) -> DataFrame:
    """One row per sample in the reads (zeros when it has no calls)."""
    return summarize_calls(sample_call_sums(reads))


def placed_calls(reads: DataFrame, bin_size: int = BIN_SIZE) -> DataFrame:
    """(sample_id, rname, bin, meth, unmeth): CpG calls per bin of the place that the CIGAR aligns them to.

    Calls of inserted and clipped bases do not count, nor do tags whose length differs from the CIGAR's
    number of read bases. A tag is cut into its aligned stretches, and these at bin borders, so a record
    gives a row or two instead of one for every base.
    """
    stretches = aligned_stretches(proper_records(reads, F.explode(xm_values()).alias("xm")), "xm")
    last = F.col("place") + F.col("length") - 1
    cut = stretches.withColumn("bin", F.explode(F.sequence(bin_of(F.col("place"), bin_size), bin_of(last, bin_size))))
    low = F.greatest(F.col("place"), F.col("bin") * bin_size)
    high = F.least(last, (F.col("bin") + 1) * bin_size - 1)
    calls = F.col("xm").substr((F.col("read") + low - F.col("place")).cast("int"), (high - low + 1).cast("int"))
    return (cut.select("sample_id", "rname", "bin", calls.alias("calls"))
            .groupBy("sample_id", "rname", "bin").agg(*[F.sum(count_char(F.col("calls"), CALL_LETTERS[name])).cast("long").alias(alias)
                                                       for name, alias in (("cpg_meth", "meth"), ("cpg_unmeth", "unmeth"))]))


def cpg_sites(reads: DataFrame) -> DataFrame:
    """(sample_id, rname, place, n_methylated, n_unmethylated, rate) of every cytosine with a CpG call.

    Calls are counted per place before the shuffle; the two cytosines of a CpG, one on each strand, stay apart.
    """
    calls = placed_signs(proper_records(reads, F.explode(xm_values()).alias("xm")), "xm", "Zz")
    counts = calls.groupBy("sample_id", "rname", "place").agg(F.count_if(F.col("sign") == "Z").alias("n_methylated"), F.count_if(F.col("sign") == "z").alias("n_unmethylated"))
    return counts.withColumn("rate", F.col("n_methylated") / (F.col("n_methylated") + F.col("n_unmethylated")))


def methylation_runs(reads: DataFrame) -> DataFrame:
    """(sample_id, methylated, run_length, n): how often neighbouring CpG calls of a fragment agree for how long.

    The calls of both mates are joined; a place where they disagree counts as if it had no call. Fragments are
    brought together once, and sorted rather than collected, so a name that many records share does no harm.
    """
    fragment = ["sample_id", "rname", "qname"]
    calls = placed_signs(proper_records(reads, "qname", F.explode(xm_values()).alias("xm")), "xm", "Zz").repartition(*fragment)
    sites = (calls.groupBy(*fragment, "place").agg(F.min("sign").alias("sign"), F.max("sign").alias("other"))
             .where(F.col("sign") == F.col("other")).select(*fragment, "place", (F.col("sign") == "Z").alias("methylated")))
    along = Window.partitionBy(*fragment).orderBy("place")
    changed = F.coalesce(F.col("methylated") != F.lag("methylated").over(along), F.lit(True)).cast("int")
    runs = (sites.withColumn("changed", changed).withColumn("run", F.sum("changed").over(along))
            .groupBy(*fragment, "run", "methylated").agg(F.count("*").alias("run_length")))
    return runs.groupBy("sample_id", "methylated", "run_length").agg(F.count("*").alias("n"))
