"""End-motif counts, the cohort vocabulary and per-sample motif frequencies.

Counts are a map-side partial aggregation per (sample, side, motif); the
vocabulary is a top-n per side over pooled counts, so only ``top_n`` names
per side ever reach the driver (to name the wide matrix columns).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraglens.operators.extract import end_motifs

SIDES = ("START", "END")
SIDE_PREFIX = {"START": "start_", "END": "end_"}


def motif_counts(reads: DataFrame, k: int = 4) -> DataFrame:
    """(sample_id, side, motif, n): records per end motif, repeats counted."""
    return (end_motifs(reads, k).groupBy("sample_id", "side", "motif")
            .agg(F.count(F.lit(1)).alias("n")))


def ranked_motifs(counts: DataFrame) -> DataFrame:
    """Rank within (sample, side): count descending, ties by motif descending."""
    w = Window.partitionBy("sample_id", "side").orderBy(F.col("n").desc(), F.col("motif").desc())
    return counts.withColumn("rank", F.row_number().over(w))


def motif_totals(counts: DataFrame) -> DataFrame:
    """(side, motif, total): counts pooled over all samples."""
    return counts.groupBy("side", "motif").agg(F.sum("n").alias("total"))


def distinct_motifs(counts: DataFrame) -> DataFrame:
    """Vocabulary size per side and the number of samples contributing to it."""
    return counts.groupBy("side").agg(
        F.count_distinct("motif").alias("n_motifs"),
        F.count_distinct("sample_id").alias("n_samples"),
    )


def top_motifs(totals: DataFrame, top_n: int = 20) -> DataFrame:
    """(side, rank, motif, total): the top_n motifs per side, ties by motif ascending."""
    w = Window.partitionBy("side").orderBy(F.col("total").desc(), F.col("motif").asc())
    return (totals.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= top_n)
            .select("side", F.col("rank").cast("int"), "motif", "total"))


def vocabulary_features(vocab: DataFrame) -> DataFrame:
    """(ordinal, side, rank, motif, feature) in matrix order: START ranks, then END ranks."""
    feature = F.concat(F.when(F.col("side") == "START", F.lit("start_")).otherwise(F.lit("end_")), F.col("motif"))
    order = Window.orderBy(F.when(F.col("side") == "START", 0).otherwise(1), "rank")
    # the vocabulary has at most 2 * top_n rows, so a global ordering is cheap
    return vocab.select("side", "rank", "motif", feature.alias("feature")) \
        .withColumn("ordinal", F.row_number().over(order))


def motif_frequencies(counts: DataFrame, vocab: DataFrame, samples: DataFrame) -> DataFrame:
    """(sample_id, feature, value) for every sample and vocabulary motif.

    value = the sample's count of the motif on that side over its count of
    all motifs on that side; 0 when absent or the side is empty. Features are
    rows, not columns, so motifs that differ only in case stay apart.
    """
    side_total = F.sum("n").over(Window.partitionBy("sample_id", "side"))
    freq = counts.select("sample_id", "side", "motif", (F.col("n") / side_total).alias("value"))
    names = vocabulary_features(vocab).orderBy("ordinal").collect()
    if not names:
        return counts.sparkSession.createDataFrame([], "sample_id string, feature string, value double")
    # the vocabulary has at most 2 * top_n entries
    entries = F.array(*[F.struct(*[F.lit(r[c]).alias(c) for c in ("side", "motif", "feature")]) for r in names])
    grid = samples.select("sample_id", F.explode(entries).alias("v")).select("sample_id", "v.*")
    return (grid.join(freq, ["sample_id", "side", "motif"], "left")
            .select("sample_id", "feature", F.coalesce("value", F.lit(0.0)).alias("value")))


def wide_motif_matrix(long: DataFrame, names: list[str]) -> DataFrame:
    """Wide motif block: sample_id, then one column per name; needs case-sensitive names (``exact_names``)."""
    if not names:
        return long.select("sample_id").distinct()
    return long.groupBy("sample_id").pivot("feature", names).agg(F.first("value")).select("sample_id", *[F.col(f"`{c}`") for c in names])


def motif_diversity(counts: DataFrame, samples: DataFrame) -> DataFrame:
    """Shannon entropy of each sample's end motifs per side, over that of equal shares.

    Only motifs made of A, C, G and T count; a side without any is null.
    """
    counts = counts.filter(F.col("motif").rlike("^[ACGT]{4}$"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("sample_id", "side"))
    entropy = counts.select("sample_id", "side", (share * F.ln(share)).alias("e"))

    def of(side: str) -> F.Column:
        # one motif alone gives 0, not -0; rounding must not lead above 1
        return F.least(F.lit(1.0), F.abs(F.sum(F.when(F.col("side") == side, F.col("e"))) / F.lit(math.log(256))))
    sides = entropy.groupBy("sample_id").agg(*[F.when(F.count_if(F.col("side") == s) > 0, of(s)).alias(f"{s.lower()}_diversity") for s in SIDES])
    return samples.select("sample_id").distinct().join(sides, "sample_id", "left")


def approx_top_motifs(reads: DataFrame, top_n: int = 20) -> DataFrame:
    """Cohort-wide top motifs per side in bounded memory.

    There are few different motifs of four bases, so counts combined before the shuffle are small, and
    they are exact.
    """
    counts = end_motifs(reads).groupBy("side", "motif").agg(F.count(F.lit(1)).alias("total"))
    return top_motifs(counts, top_n).withColumnRenamed("total", "est_total")
