"""Stops in the middle: a failing micro-batch and a failing full-run stage, then restarts."""

from __future__ import annotations

import tempfile

import pytest

from fraglens.plans import pipeline, sql_features, tables
from fraglens.streaming import changelog, incremental
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_dir, duck

SF = "sf0.01"


def test_stream_restarted_after_a_failed_batch_counts_each_record_once(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="landing-")
    (tables.landed_reads(spark, data_dir(SF)).repartitionByRange(4, "landed_at")
     .sortWithinPartitions("landed_at").write.parquet(f"{folder}/src"))
    real = changelog.write_epoch
    calls = {"n": 0}

    def failing(df, table, epoch):
        real(df, table, epoch)
        calls["n"] += 1
        if epoch == 2 and calls["n"] < 10:
            raise RuntimeError("simulated failure after the batch was written")

    monkeypatch.setattr(changelog, "write_epoch", failing)
    with pytest.raises(Exception):
        incremental.streaming_motif_counts(spark, f"{folder}/src", f"{folder}/out", f"{folder}/ckpt", 1)
    calls["n"] = 100
    final = incremental.streaming_motif_counts(spark, f"{folder}/src", f"{folder}/out", f"{folder}/ckpt", 1)
    assert_same_rows(rows_of_spark(final), rows_of_duck(duck(data_dir(SF)), sql_features.END_MOTIF_COUNTS))


def test_full_run_stopped_midway_resumes_to_the_same_tables(spark, monkeypatch):
    reads = tables.table_path(data_dir("sf0.001"), "aligned_reads")
    sheet = tables.table_path(data_dir("sf0.001"), "sample_sheet")
    clean = tempfile.mkdtemp(prefix="clean-")
    pipeline.full_run(spark, reads, sheet, clean, replicates=2).collect()

    stopped = tempfile.mkdtemp(prefix="stopped-")
    real = pipeline.Stages.table

    def stop_at_classification(self, name, build, sep=",", publish=True):
        if name == "classification_results":
            raise RuntimeError("simulated stop")
        return real(self, name, build, sep, publish)

    monkeypatch.setattr(pipeline.Stages, "table", stop_at_classification)
    with pytest.raises(RuntimeError):
        pipeline.full_run(spark, reads, sheet, stopped, replicates=2)
    monkeypatch.setattr(pipeline.Stages, "table", real)
    pipeline.full_run(spark, reads, sheet, stopped, replicates=2).collect()
    for name in ("all_features_combined", "feature_selection_results", "classification_results",
                 "feature_importances", "confusion_matrix", "cohort_box_stats", "discriminative_motifs"):
        a = spark.read.parquet(f"{clean}/stages/{name}")
        b = spark.read.parquet(f"{stopped}/stages/{name}")
        assert_same_rows(rows_of_spark(b), rows_of_spark(a))


def test_upsert_stopped_during_publish_resumes_without_double_counting(spark, monkeypatch):
    from fraglens.plans import upsert
    out = tempfile.mkdtemp(prefix="upsert-stop-")
    real = upsert.publish_from_aggregates
    calls = {"n": 0}

    def stop_on_second(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("simulated stop while publishing the merged samples")
        return real(*args, **kwargs)

    monkeypatch.setattr(upsert, "publish_from_aggregates", stop_on_second)
    with pytest.raises(RuntimeError):
        upsert.matrix_upsert(spark, data_dir(SF), out_dir=out)
    monkeypatch.setattr(upsert, "publish_from_aggregates", real)
    merged = upsert.matrix_upsert(spark, data_dir(SF), out_dir=out).collect()
    rebuild = rows_of_duck(duck(data_dir(SF)), sql_features.FRAGMENT_FEATURE_MATRIX)
    assert_same_rows([(r[0], r[1], r[2], r[3]) for r in merged], rebuild)
