"""Exact order statistics per group without holding a group in one task.

Values are first collapsed to (group, value, count), so ties cost nothing.
When groups are large, each group's value range is cut into buckets at
approximate quantiles (``percentile_approx``); cumulative counts are then
computed within buckets (bounded windows) and offset by the counts of the
earlier buckets (a small table). The element at any rank follows exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cumulative_counts(df: DataFrame, keys: list[str], value: str, rows_per_bucket: int = 5_000_000) -> DataFrame:
    """(keys..., value, cnt, cum, n): distinct values with running counts per group."""
    counted = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("cnt"))
    largest = counted.groupBy(*keys).agg(F.sum("cnt").alias("n")).agg(F.max("n")).first()[0] or 0
    buckets = max(1, -(-int(largest) // rows_per_bucket))
    if buckets == 1:
        w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return counted.select(*keys, value, "cnt", F.sum("cnt").over(w).alias("cum"),
                              F.sum("cnt").over(Window.partitionBy(*keys)).alias("n"))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.groupBy(*keys).agg(F.percentile_approx(value, probs, 10000).alias("bounds"))
    with_bucket = counted.join(bounds, keys).withColumn(
        "bucket", F.size(F.filter("bounds", lambda b: b < F.col(value))))
    per_bucket = with_bucket.groupBy(*keys, "bucket").agg(F.sum("cnt").alias("bucket_n"))
    before = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*keys, "bucket",
                                F.coalesce(F.sum("bucket_n").over(before), F.lit(0)).alias("offset"),
                                F.sum("bucket_n").over(Window.partitionBy(*keys)).alias("n"))
    inner = Window.partitionBy(*keys, "bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (with_bucket.join(offsets, keys + ["bucket"])
            .select(*keys, value, "cnt", (F.col("offset") + F.sum("cnt").over(inner)).alias("cum"), "n"))


def interpolated_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                           rows_per_bucket: int = 5_000_000) -> DataFrame:
    """Linearly interpolated quantiles: position (n-1)p on the sorted values.

    Returns keys, n and one column per entry of ``probs``.
    """
    cum = cumulative_counts(df, keys, value, rows_per_bucket)
    aggs = [F.first("n").alias("n")]
    for name, p in probs.items():
        pos = (F.col("n") - 1) * F.lit(p)
        lo_rank = F.floor(pos) + 1
        hi_rank = F.ceil(pos) + 1
        aggs += [F.min(F.when(F.col("cum") >= lo_rank, F.col(value))).alias(f"_{name}_lo"),
                 F.min(F.when(F.col("cum") >= hi_rank, F.col(value))).alias(f"_{name}_hi"),
                 F.first(pos - F.floor(pos)).alias(f"_{name}_frac")]
    out = cum.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col("n")]
    for name in probs:
        lo, hi, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        cols.append((lo + frac * (hi - lo)).alias(name))
    return out.select(*cols)
