"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import contextlib
import functools
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = "local[*]", app_name: str = "fraglens",
                  shuffle_partitions: int | None = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC clock, AQE, no UI.

    With ``master`` or ``shuffle_partitions`` None, what ``spark-submit`` or the cluster sets holds.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # streaming state (per-sample counters) lives in RocksDB, not on the JVM heap
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Uses the checkpoint folder the cluster names in ``spark.checkpoint.dir``.
    Only when none is configured (local runs, tests) a fresh folder is made
    and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    root = tempfile.mkdtemp(prefix="fraglens-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/") if sc.getCheckpointDir() else root


def fresh_subdir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job's outputs."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``fraglens`` importable in Python workers (once per application).

    Jobs with pandas UDFs or grouped pandas functions run library code in
    executor-side Python workers; the package is zipped on the driver and
    distributed with ``addPyFile``, as ``--py-files`` would do.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import zipfile
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="fraglens-pyfiles-"), "fraglens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def exact_names(job):
    """Run a job with column names told apart by case, as motif names must be; the setting is put back."""
    @functools.wraps(job)
    def run(*args, **kwargs):
        conf = SparkSession.active().conf
        before = conf.get("spark.sql.caseSensitive")
        conf.set("spark.sql.caseSensitive", "true")
        try:
            return job(*args, **kwargs)
        finally:
            conf.set("spark.sql.caseSensitive", before)
    return run


@contextlib.contextmanager
def listing_in_few_tasks(spark: SparkSession):
    """Open tables of many folders with a few listing tasks; by default Spark starts one for each folder. The setting is put back."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def persist_table(df, name: str):
    """Write ``df`` once to a fresh folder under the shared folder and read it back.

    Cuts the lineage of a small, often reused intermediate (a per-sample
    table) so later references read it instead of recomputing its plan, and
    a lost executor costs a re-read instead of a recomputation.
    """
    spark = df.sparkSession
    path = fresh_subdir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
