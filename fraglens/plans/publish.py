"""Publishing per-sample extraction outputs in per-sample folders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fraglens.operators.insert_sizes import sizes_from_histogram
from fraglens.operators.joins import join_per_sample
from fraglens.operators.matrix import SampleAggregates, scan_aggregates
from fraglens.operators.methylation import summarize_calls
from fraglens.plans import tables
from fraglens.session import fresh_subdir
from fraglens.sources import sinks

KINDS = ("insert_sizes", "end_motifs", "methylation", "position_bins")


def publish_from_aggregates(spark: SparkSession, agg: SampleAggregates, out_dir: str, samples: DataFrame | None = None) -> dict[str, StructType]:
    """Like ``publish_samples``, from stored per-sample aggregates; no record is read again.

    Returns the schema of each kind. Nothing that was written is read back, as listing and opening a file for each sample
    takes as long as writing it; ``manifest`` does so where the counts are wanted.
    """
    keep = samples.select("sample_id").distinct() if samples is not None else None

    def only(df: DataFrame) -> DataFrame:
        return df if keep is None else df.join(keep, "sample_id", "left_semi")

    sources = {"insert_sizes": only(agg.lengths), "end_motifs": only(agg.motifs), "methylation": only(agg.calls), "position_bins": only(agg.bins)}
    outputs = sources | {"insert_sizes": sizes_from_histogram(sources["insert_sizes"], least_tasks=sinks.writing_tasks(spark)),
                         "methylation": summarize_calls(sources["methylation"])}
    for kind, df in outputs.items():
        path = _kind_path(out_dir, kind)
        order = [F.col("side").desc(), F.col("n").desc(), F.col("motif").desc()] if kind == "end_motifs" else None
        before = sinks.path_exists(spark, path)
        sinks.write_per_sample(df, path, one_file_per_sample=kind != "insert_sizes", order_by=order)
        if before:
            # only a sample that is published again can have lost its rows
            earlier = spark.read.schema(df.schema).parquet(path) if keep is None else keep.dropna()
            gone = earlier.select("sample_id").distinct().join(sources[kind].select("sample_id").distinct(), "sample_id", "left_anti")
            sinks.clear_samples(gone, path, df)
    return {kind: df.schema for kind, df in outputs.items()}


def publish_samples(spark: SparkSession, reads: DataFrame, out_dir: str,
                    samples: DataFrame | None = None) -> DataFrame:
    """Write each kind under ``out_dir/<kind>/sample_id=<id>/``, from one scan of the reads.

    With ``samples`` (a sample_id table) only those samples are processed and
    only their folders replaced; other samples' folders stay as they are.
    Returns the manifest (sample_id, kind, n_rows) of what was written,
    counted from the written files.
    """
    if samples is not None:
        reads = join_per_sample(reads, samples.select("sample_id").distinct(), "left_semi")
    agg = scan_aggregates(reads, fresh_subdir(spark, "publish_scan"))
    return manifest(spark, publish_from_aggregates(spark, agg, out_dir, samples), out_dir, samples)


def _kind_path(out_dir: str, kind: str) -> str:
    return f"{out_dir.rstrip('/')}/{kind}"


def manifest(spark: SparkSession, kinds: dict[str, StructType], out_dir: str, samples: DataFrame | None = None) -> DataFrame:
    """Rows by sample and kind (of ``samples``, if given), counted from the written files."""
    parts = []
    for kind, schema in kinds.items():
        written = spark.read.schema(schema).parquet(_kind_path(out_dir, kind))
        if samples is not None:
            written = written.join(samples.select("sample_id").distinct(), "sample_id", "left_semi")
        parts.append(written.groupBy("sample_id").agg(F.count(F.lit(1)).alias("n_rows")).select("sample_id", F.lit(kind).alias("kind"), "n_rows"))
    return reduce(DataFrame.unionByName, parts)


def per_sample_publish(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the four per-sample outputs of every sample; returns the manifest."""
    out_dir = out_dir or fresh_subdir(spark, "per_sample")
    return publish_samples(spark, tables.reads(spark, data_dir), out_dir)
