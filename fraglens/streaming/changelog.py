"""An upsert table kept as a change log of micro-batch outputs.

Each micro-batch writes the rows whose values changed to
``<table>/epoch=<batch id>``, replacing that folder if the batch runs again
after a failure, so a replayed batch never counts twice. The current table
is the latest row per key. ``compact`` folds all epochs up to a batch into
``<table>_snapshots/upto=<batch id>``; readers start from the newest
complete snapshot and add only the epochs after it, so reads stay bounded
however long the stream runs.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_epoch(df: DataFrame, table: str, epoch: int) -> None:
    """Write one micro-batch's changed rows, replacing that batch's folder."""
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/epoch={int(epoch)}")


def _snapshots(spark: SparkSession, table: str) -> list[int]:
    """Complete snapshot epochs of ``table``, newest first."""
    from fraglens.sources.sinks import is_complete, path_exists
    root = f"{table.rstrip('/')}_snapshots"
    if not path_exists(spark, root):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [st.getPath().getName() for st in fs.listStatus(hpath)]
    epochs = [int(n.split("=", 1)[1]) for n in names if n.startswith("upto=")]
    return sorted((e for e in epochs if is_complete(spark, f"{root}/upto={e}")), reverse=True)


def current(spark: SparkSession, table: str, schema: T.StructType, keys: list[str],
            upto_epoch: int | None = None) -> DataFrame:
    """Latest row per key; empty when nothing was written yet."""
    full = T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())])
    base = [e for e in _snapshots(spark, table) if upto_epoch is None or e <= upto_epoch]
    try:
        log = spark.read.schema(full).option("basePath", table).parquet(table)
    except AnalysisException:
        log = spark.createDataFrame([], full)
    if upto_epoch is not None:
        log = log.filter(F.col("epoch") <= upto_epoch)
    if base:
        snap = spark.read.schema(schema).parquet(f"{table.rstrip('/')}_snapshots/upto={base[0]}")
        log = log.filter(F.col("epoch") > base[0]).unionByName(snap.withColumn("epoch", F.lit(base[0]).cast("long")))
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = F.max_by(F.struct(*values), F.col("epoch"))
    return log.groupBy(*keys).agg(latest.alias("r")).select(*keys, *[F.col(f"r.{v}").alias(v) for v in values])


def compact(spark: SparkSession, table: str, schema: T.StructType, keys: list[str], upto_epoch: int) -> None:
    """Write the current table as of ``upto_epoch`` as a snapshot (idempotent)."""
    snapshot = current(spark, table, schema, keys, upto_epoch)
    snapshot.write.mode("overwrite").parquet(f"{table.rstrip('/')}_snapshots/upto={int(upto_epoch)}")
