"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.operators.joins import join_per_sample

PIECE = 32.0


def tempered_weights(docs: DataFrame, power: float = 0.7) -> DataFrame:
    """Weight of each ``source``: its number of documents to a ``power``; below 1, small sources gain."""
    return docs.groupBy("source").agg(F.pow(F.count("*"), F.lit(power)).alias("weight"))


def poisson(rate: F.Column, draw) -> F.Column:
    """Inverse of the Poisson distribution at hash-made uniform numbers.

    ``draw(i)`` gives the i-th uniform number of a row. A rate above ``PIECE`` is the sum of several
    equal smaller ones, so that no probability underflows.
    """
    pieces = F.greatest(F.ceil(rate / PIECE).cast("int"), F.lit(1))
    part = rate / pieces
    steps = F.sequence(F.lit(1), F.ceil(part + 12 * F.sqrt(part) + 20).cast("int"))

    def count(i: F.Column) -> F.Column:
        zero = F.exp(-part)
        start = F.struct(zero.alias("p"), zero.alias("below"), F.lit(0).alias("n"))

        def step(s: F.Column, k: F.Column) -> F.Column:
            p = s["p"] * part / k
            return F.when(s["below"] > draw(i), s).otherwise(
                F.struct(p.alias("p"), (s["below"] + p).alias("below"), k.alias("n")))
        return F.aggregate(steps, start, step, lambda s: s["n"])
    return F.aggregate(F.transform(F.sequence(F.lit(1), pieces), count), F.lit(0), lambda a, n: a + n)


def mix_sources(docs: DataFrame, weights: DataFrame, rows: int | None = None, seed: int = 0,
                copy_column: str | None = None) -> DataFrame:
    """Repeat or drop documents so that each source takes its share, in a globally shuffled order.

    ``weights`` has ``source`` and ``weight`` (any scale). The result has about ``rows`` rows (default: as
    many as ``docs``). A document of a source with n documents and share w is repeated a Poisson number of
    times with mean w * rows / n, so its count depends on the seed and its own doc_id only and does not
    change when others are added to the source at the same rate. Documents without doc_id are told apart
    by their text. A null source is a source of its own; sources without a positive weight go.

    Columns stay as they are, whatever their names; ``copy_column`` adds the number of the copy, from 1, and
    replaces a column of that name. Rows are dealt to partitions and sorted inside them by a hash of document
    and copy.
    """
    sizes = docs.groupBy("source").agg(F.count("*").alias("_size")).withColumnRenamed("source", "_source")
    weights = weights.where("weight > 0").groupBy("source").agg(F.sum("weight").alias("_weight"))
    sizes = sizes.join(weights, F.col("_source").eqNullSafe(F.col("source"))).drop("source")
    total = sizes.agg(F.sum("_weight").alias("w")).first()["w"] or 1.0
    rows = docs.count() if rows is None else rows
    rates = sizes.select(F.struct("_source").alias("_key"), (F.col("_weight") * (rows / total) / F.col("_size")).alias("_rate"))
    who = F.coalesce(F.col("doc.doc_id"), F.xxhash64("doc.text"))
    uniform = lambda i: F.shiftrightunsigned(F.xxhash64(F.lit(seed), who, i), 11) / F.lit(float(1 << 53))
    times = poisson(F.col("_rate"), uniform)
    mixed = (join_per_sample(docs.select(F.struct("*").alias("doc"), F.struct(F.col("source").alias("_source")).alias("_key")), rates, on="_key")
             .withColumn("_times", times).where("_times > 0")
             .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
             .withColumn("_order", F.xxhash64(F.lit(~seed), who, "_copy")))
    columns = [F.col("doc")[c].alias(c) for c in docs.columns if c != copy_column]
    copy = [F.col("_copy").alias(copy_column)] if copy_column else []
    return mixed.repartition("_order").sortWithinPartitions("_order").select(*columns, *copy)
