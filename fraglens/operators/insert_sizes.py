"""Fragment-length summaries.

Everything goes through the per-sample length histogram: a partial
(map-side) aggregation to one row per (sample, length). Observed lengths are
bounded (a few thousand distinct values at most), so the exact moments and
rank-rule quantiles are computed on that small table, whatever the depth of
a sample; no task ever holds a sample's raw lengths.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraglens.operators.extract import insert_sizes

SUMMARY_COLUMNS = ["sample_id", "mean", "median", "stddev", "min", "max", "q25", "q75", "n_fragments"]


def length_histogram(reads: DataFrame) -> DataFrame:
    """(sample_id, insert_size, n): fragments of each length per sample."""
    return (insert_sizes(reads).groupBy("sample_id", "insert_size")
            .agg(F.count(F.lit(1)).alias("n")))


def size_ratio(reads: DataFrame, short: tuple[int, int] = (100, 150), long: tuple[int, int] = (151, 220)) -> DataFrame:
    """(sample_id, n_short, n_long, ratio) by fragment length, bounds included; the ratio is null without long ones."""
    size = F.col("insert_size")
    counts = insert_sizes(reads).groupBy("sample_id").agg(
        F.count_if(size.between(*short)).alias("n_short"), F.count_if(size.between(*long)).alias("n_long"))
    return counts.withColumn("ratio", F.when(F.col("n_long") > 0, F.col("n_short") / F.col("n_long")))


def periodicity(reads: DataFrame, shortest: int = 51, longest: int = 150, cycles: tuple[int, int] = (5, 20)) -> DataFrame:
    """(sample_id, cycles, n, power): how strongly short fragment lengths swing, by the number of waves in the range.

    The power is that of the lengths' Fourier sum at each whole number of waves, from 0 (even) to 1 (all in step). DNA wound
    around a nucleosome is cut every ten bases or so, which shows as 10 waves in 100 bases.
    """
    counts = length_histogram(reads).where(F.col("insert_size").between(shortest, longest)).withColumn("cycles", F.explode(F.sequence(F.lit(cycles[0]), F.lit(cycles[1]))))
    angle = 2 * math.pi * ((F.col("cycles") * F.col("insert_size")) % (longest - shortest + 1)) / (longest - shortest + 1)
    sums = counts.groupBy("sample_id", "cycles").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.cos(angle)).alias("a"), F.sum(F.col("n") * F.sin(angle)).alias("b"))
    power = (F.col("a") * F.col("a") + F.col("b") * F.col("b")) / (F.col("n").cast("double") * F.col("n"))
    return sums.select("sample_id", "cycles", "n", F.least(power, F.lit(1.0)).alias("power"))


def sizes_from_histogram(hist: DataFrame, rows_per_task: int = 1 << 22, least_tasks: int = 1) -> DataFrame:
    """(sample_id, insert_size) once per fragment, as ``insert_sizes`` gives it, from a length histogram.

    Frequent lengths are spread over several rows before they are repeated, so a deep sample is written by many tasks.
    """
    total = hist.agg(F.sum("n")).first()[0] or 0
    piece = max(1, rows_per_task // 64)
    pieces = hist.select("sample_id", "insert_size", "n", F.explode(F.expr(f"sequence(0, (n - 1) div {piece})")).alias("piece"))
    return (pieces.repartitionByRange(max(total // rows_per_task + 1, least_tasks), "sample_id", "insert_size", "piece")
            .select("sample_id", F.explode(F.expr(f"array_repeat(insert_size, cast(least({piece}, n - piece * {piece}) as int))")).alias("insert_size")))


def fragment_length_histogram(reads: DataFrame) -> DataFrame:
    """Length distribution per sample with each length's share of the sample."""
    hist = length_histogram(reads)
    total = F.sum("n").over(Window.partitionBy("sample_id"))
    return hist.select("sample_id", "insert_size", "n", (F.col("n") / total).alias("share"))


def summarize_histogram(hist: DataFrame) -> DataFrame:
    """Moments and rank-rule quantiles per sample from (sample_id, insert_size, n).

    On the sorted lengths numbered from 1: q25 is element floor(n/4) and q75
    element floor(3n/4), null when that index is 0; the median is the middle
    element, or the mean of the two middle ones for even n. SD is the
    population form, computed around the mean (two passes over the histogram).
    """
    by_sample = Window.partitionBy("sample_id")
    running = by_sample.orderBy("insert_size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = F.col("insert_size").cast("double")
    total = F.sum("n").over(by_sample)
    enriched = hist.select(
        "sample_id", "insert_size", "n",
        total.alias("total"),
        (F.sum(x * F.col("n")).over(by_sample) / total).alias("mu"),
        F.sum("n").over(running).alias("cum"),
    )
    n = F.col("total")
    enriched = enriched.select(
        "*",
        F.floor(n / 4).alias("r25"),
        F.floor(n * 3 / 4).alias("r75"),
        F.when(n % 2 == 1, (n + 1) / 2).otherwise(n / 2).alias("r_lo"),
        F.when(n % 2 == 1, (n + 1) / 2).otherwise(n / 2 + 1).alias("r_hi"),
    )

    def element(rank: str):
        return F.min(F.when(F.col("cum") >= F.col(rank), F.col("insert_size")))

    dev = x - F.col("mu")
    out = enriched.groupBy("sample_id").agg(
        F.first("mu").alias("mean"),
        ((element("r_lo") + element("r_hi")) / 2.0).alias("median"),
        F.sqrt(F.sum(dev * dev * F.col("n")) / F.first("total")).alias("stddev"),
        F.min("insert_size").alias("min"),
        F.max("insert_size").alias("max"),
        F.when(F.first("r25") > 0, element("r25")).alias("q25"),
        F.when(F.first("r75") > 0, element("r75")).alias("q75"),
        F.first("total").cast("bigint").alias("n_fragments"),
    )
    return out.select(*SUMMARY_COLUMNS)


def insert_size_stats(reads: DataFrame) -> DataFrame:
    """Per sample: mean, median, population SD, min, max, q25, q75, fragment count."""
    return summarize_histogram(length_histogram(reads))


def approx_insert_quantiles(reads: DataFrame, accuracy: int = 10000) -> DataFrame:
    """One-pass approximate quartiles per sample (rank error about n/accuracy).

    ``percentile_approx`` keeps a bounded sketch per sample and merges the
    map-side partial sketches, so a very deep sample costs no more memory
    than a shallow one.
    """
    lengths = insert_sizes(reads)
    qs = F.percentile_approx("insert_size", [0.25, 0.5, 0.75], accuracy)
    return (lengths.groupBy("sample_id")
            .agg(qs.alias("q"), F.count(F.lit(1)).alias("n_fragments"))
            .select("sample_id", F.col("q")[0].alias("q25"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q75"), "n_fragments"))
