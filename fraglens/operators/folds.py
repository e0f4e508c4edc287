"""Stratified, shuffled k-fold assignment per replicate.

Within a replicate, samples of each class are put in a seeded pseudo-random
order and dealt round-robin into folds, continuing from where the previous
class stopped; so every class and the folds themselves differ in size by at
most one. The order depends only on the seed and the sample id, never on the
input row order.

Ranking a class is done without one task holding the whole class: samples
are spread over hash buckets, bucket sizes give each bucket's offset (a
small table), and only a bucket is ranked row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stratified_folds(samples: DataFrame, k: int = 5, replicates: int = 20, seed: int = 42,
                     rows_per_bucket: int = 1_000_000) -> DataFrame:
    """(replicate, sample_id, label, fold) for replicates 0..replicates-1, seeded seed + r."""
    reps = samples.select("sample_id", "label",
                          F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("replicate"))
    h = F.xxhash64((F.lit(seed) + F.col("replicate")).cast("int"), F.col("sample_id"))
    largest = samples.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    # the top bits of the hash, so that going through buckets in order is going through hashes in order
    bits = max(0, (-(-int(largest) // rows_per_bucket) - 1).bit_length())
    buckets = 1 << bits
    keyed = reps.withColumn("h", h).withColumn("bucket", F.shiftright("h", 64 - bits) if bits else F.lit(0).cast("bigint"))
    sizes = keyed.groupBy("replicate", "label", "bucket").agg(F.count(F.lit(1)).alias("c"))
    before = Window.partitionBy("replicate").orderBy("label", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("replicate", "label", "bucket",
                           F.coalesce(F.sum("c").over(before), F.lit(0)).alias("offset"))
    inner = Window.partitionBy("replicate", "label", "bucket").orderBy("h", "sample_id")
    ranked = keyed.join(F.broadcast(offsets) if buckets * replicates < 100_000 else offsets,
                        ["replicate", "label", "bucket"])
    ranked = ranked.withColumn("position", F.col("offset") + F.row_number().over(inner) - 1)
    return ranked.select(F.col("replicate").cast("int"), "sample_id", F.col("label").cast("int"),
                         F.pmod(F.col("position"), F.lit(k)).cast("int").alias("fold"))
