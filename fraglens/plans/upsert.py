"""Folding newly landed records into a stored labelled matrix.

The stored state is the set of additive per-sample aggregates (length
histogram, call sums, motif counts, region counts), not the reads. Merging
new records aggregates only those records and adds them to the state; the
matrix is then rebuilt from the merged aggregates, which equals a full
rebuild. The motif vocabulary is cohort-wide, so a batch may change motif
features of samples that received nothing; those rows count as updated.
Each state is named after the records it covers (cut time, latest arrival and
count), so one that stopped half-way is finished, a finished one is reused, and
new records or another cut time never meet a state made from other records.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraglens.operators import matrix
from fraglens.plans import tables
from fraglens.plans.publish import publish_from_aggregates
from fraglens.session import fresh_subdir
from fraglens.sources import sinks

STATE_TABLES = ("lengths", "calls", "motifs", "regions", "bins")


def save_state(spark: SparkSession, agg: matrix.SampleAggregates, path: str) -> matrix.SampleAggregates:
    """Store aggregates (unless already complete) and return the stored copy."""
    for name, df in agg.tables().items():
        if not sinks.is_complete(spark, f"{path}/{name}"):
            sinks.write_parquet(df, f"{path}/{name}")
    return load_state(spark, path)


def load_state(spark: SparkSession, path: str) -> matrix.SampleAggregates:
    """The stored per-sample aggregates at ``path``."""
    return matrix.SampleAggregates(*[spark.read.parquet(f"{path}/{name}") for name in STATE_TABLES])


def compare_matrices(old: DataFrame, new: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """New matrix rows with ``updated``: absent before, changed beyond rel_tol, or null on one side."""
    prev = old.select("sample_id", "feature", F.col("value").alias("old"), F.lit(True).alias("existed"))
    joined = new.join(prev, ["sample_id", "feature"], "left")
    a, b = F.col("value"), F.col("old")
    differs = F.abs(a - b) > F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b))
    updated = (F.col("existed").isNull() | (a.isNull() != b.isNull())
               | (a.isNotNull() & b.isNotNull() & differs))
    return joined.select("sample_id", "feature", "value", "disease_status", F.coalesce(updated, F.lit(False)).alias("updated"))


def merge_new_records(spark: SparkSession, new_reads: DataFrame, sheet_lines: DataFrame,
                      state_dir: str, out_dir: str, batch_id: str) -> DataFrame:
    """Merge one batch of records into the state at ``state_dir``; returns the compared matrix.

    Per-sample published outputs are replaced for the samples in the batch
    only, from the merged aggregates.
    """
    old_state = load_state(spark, state_dir)
    old = stored_matrix(spark, f"{state_dir}/matrix", old_state, sheet_lines)
    merged_dir = f"{out_dir}/state-{batch_id}"
    batch = matrix.scan_aggregates(new_reads, f"{merged_dir}/batch_aggregates")
    merged = save_state(spark, old_state.merge(batch), merged_dir)
    new = stored_matrix(spark, f"{merged_dir}/matrix", merged, sheet_lines)
    if not sinks.is_complete(spark, f"{merged_dir}/published"):
        publish_from_aggregates(spark, merged, f"{out_dir}/per_sample", batch.regions)
        spark.createDataFrame([("done",)], "status string").write.mode("overwrite").parquet(f"{merged_dir}/published")
    return compare_matrices(old, new)


def stored_matrix(spark: SparkSession, path: str, agg: matrix.SampleAggregates, sheet_lines: DataFrame) -> DataFrame:
    """The long matrix of ``agg``, stored once at ``path``."""
    if not sinks.is_complete(spark, path):
        sinks.write_parquet(matrix.matrix_from_aggregates(agg, sheet_lines).long, path)
    return spark.read.parquet(path)


def matrix_upsert(spark: SparkSession, data_dir: str, cut_time: str | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """Stored matrix of records landed before ``cut_time``, then merge of the rest.

    Without ``cut_time`` the 80th percentile of landing times is used, so that
    both parts hold records. Returns every row of the merged matrix with
    ``updated`` against the stored one.
    """
    out_dir = out_dir or fresh_subdir(spark, "matrix_upsert")
    reads = tables.reads(spark, data_dir)
    sheet = tables.sheet_lines(spark, data_dir)
    if cut_time is None:
        cut = reads.agg(F.percentile_approx("landed_at", 0.8).alias("t")).first()["t"]
    else:
        cut = datetime.fromisoformat(cut_time)
    cut_col = F.lit(cut)
    old_reads, new_reads = reads.filter(F.col("landed_at") < cut_col), reads.filter(F.col("landed_at") >= cut_col)
    covered = reads.agg(F.count_if(F.col("landed_at") < cut_col).alias("old"), F.count_if(F.col("landed_at") >= cut_col).alias("new"),
                        F.max(F.when(F.col("landed_at") >= cut_col, F.col("landed_at"))).cast("string").alias("upto")).first()
    digits = lambda value: "".join(ch for ch in str(value) if ch.isdigit())
    state_dir = f"{out_dir}/state-before-{digits(cut)}-{covered['old']}"
    if not all(sinks.is_complete(spark, f"{state_dir}/{name}") for name in STATE_TABLES):
        save_state(spark, matrix.scan_aggregates(old_reads, f"{state_dir}/scan"), state_dir)
    batch_id = f"{digits(cut)}-{covered['old']}-{digits(covered['upto'])}-{covered['new']}"
    if not sinks.is_complete(spark, f"{state_dir}/published") and not sinks.is_complete(spark, f"{out_dir}/state-{batch_id}/published"):
        publish_from_aggregates(spark, load_state(spark, state_dir), f"{out_dir}/per_sample")
        spark.createDataFrame([("done",)], "status string").write.mode("overwrite").parquet(f"{state_dir}/published")
    return merge_new_records(spark, new_reads, sheet, state_dir, out_dir, batch_id)
