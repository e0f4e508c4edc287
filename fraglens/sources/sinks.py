"""Writers for published tables, per-sample folders and the best-set record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, sep: str = ",", header: bool = True, single_file: bool = False) -> None:
    """A delimited text table with a header.

    Tables with a bounded number of rows (feature-set results, classifier
    summaries, cohort statistics) can be written as one file with
    ``single_file``; per-sample tables are written by as many tasks as hold
    them, so no single task writes every sample. Values are written as they are, blanks at their ends included.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", header).option("sep", sep)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_parquet(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as Parquet."""
    df.write.mode("overwrite").parquet(path)


def write_per_sample(df: DataFrame, path: str, one_file_per_sample: bool = False, fmt: str = "parquet",
                     order_by: list | None = None) -> None:
    """Publish ``df`` in one folder per sample_id.

    Only the samples present in ``df`` are replaced (dynamic partition
    overwrite), so re-running a subset of samples leaves the others alone.
    Record-level outputs are written where they are, each task writing one
    file per sample it holds, so a very deep sample is written by many
    tasks. Per-sample summaries (a bounded number of rows per sample) are
    gathered into one file per sample, rows in ``order_by`` order.
    """
    if one_file_per_sample:
        out = df.repartition(writing_tasks(df.sparkSession), "sample_id").sortWithinPartitions("sample_id", *(order_by or []))
    else:
        out = df.sortWithinPartitions("sample_id")
    (out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("sample_id")
        .format(fmt).save(path))


def writing_tasks(spark: SparkSession) -> int:
    """How many tasks write small files: adaptive execution would leave them all to a few, as they hold few bytes."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)


def clear_samples(samples: DataFrame, path: str, empty: DataFrame) -> None:
    """Replace what an earlier run wrote for ``samples`` by the empty table ``empty``.

    For samples that are published again but have no rows of this kind any more; there are few of them.
    """
    spark = samples.sparkSession
    name = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    for row in samples.select("sample_id").distinct().toLocalIterator():
        folder = f"{path}/{name('sample_id', row['sample_id'])}"
        if path_exists(spark, folder):
            empty.drop("sample_id").limit(0).write.mode("overwrite").parquet(folder)


def write_json_record(spark: SparkSession, record: DataFrame, path: str) -> None:
    """Store a one-row table as a single JSON document."""
    record.coalesce(1).write.mode("overwrite").json(path)


def read_json_record(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a stored JSON record with a declared schema."""
    return spark.read.schema(schema).json(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can write to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """A Spark write to ``path`` committed (its _SUCCESS marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")
