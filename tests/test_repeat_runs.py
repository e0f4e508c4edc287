"""Runs repeated in the same output folder, ties, motif case and text values at the edges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fraglens.functions.learners import fit_forest
from fraglens.operators import evaluation, folds, matrix, motifs
from fraglens.plans import features, publish, selection, tables, upsert
from fraglens.session import exact_names
from fraglens.sources import sheet, sinks

from .conftest import data_dir
from .rows import reads_df, record

SMALL = "sf0.001"


def by_sample_and_feature(frame):
    return {(r.sample_id, r.feature): r.value for r in frame.collect()}


def test_matrix_upsert_with_other_cuts_in_one_folder(spark, tmp_path):
    expected = by_sample_and_feature(features.feature_matrix(spark, data_dir(SMALL)).long)
    for cut in ("2026-06-01", "2026-08-01", "2026-04-01"):
        found = by_sample_and_feature(upsert.matrix_upsert(spark, data_dir(SMALL), cut, str(tmp_path)))
        assert found.keys() == expected.keys()
        assert all(found[k] == pytest.approx(v, rel=1e-9) for k, v in expected.items() if v is not None)


def test_samples_without_fragments_lose_their_old_files(spark, tmp_path):
    reads = tables.reads(spark, data_dir(SMALL))
    name = reads.filter("flag & 2 != 0 and tlen > 0").first().sample_id
    publish.publish_samples(spark, reads, str(tmp_path)).count()
    again = publish.publish_samples(spark, reads.filter(F.col("sample_id") == name).withColumn("tlen", F.lit(0)), str(tmp_path),
                                    spark.createDataFrame([(name,)], "sample_id string"))
    assert "insert_sizes" not in {r.kind for r in again.collect()}


def test_equal_scores_summed_in_another_order_are_a_tie(spark):
    rows = [(1, "first", 3, 0.1 + (0.2 + 0.3)), (2, "second", 3, (0.1 + 0.2) + 0.3)]
    assert rows[0][3] != rows[1][3]
    summary = spark.createDataFrame(rows, "ordinal int, combination string, n_features int, best_f1_mean double") \
        .withColumn("best_f1_sd", F.lit(0.0)).withColumn("best_model", F.lit("LR"))
    members = spark.createDataFrame([(1, 1, "a"), (2, 1, "b")], "ordinal int, position int, feature string")
    assert evaluation.best_combination(summary, members, 1).first().combination == "first"
    assert [r.combination for r in evaluation.top_combinations(summary).orderBy("rank").collect()] == ["first", "second"]


def test_motifs_that_differ_in_case_stay_apart(spark, tmp_path):
    counts = spark.createDataFrame([("s", "START", "ACGT", 3), ("s", "START", "acgt", 1)], "sample_id string, side string, motif string, n long")
    long = motifs.motif_frequencies(counts, motifs.top_motifs(motifs.motif_totals(counts)), counts.select("sample_id").distinct())
    assert {r.feature: r.value for r in long.collect()} == {"start_ACGT": 0.75, "start_acgt": 0.25}
    write = exact_names(lambda: sinks.write_table(motifs.wide_motif_matrix(long, ["start_ACGT", "start_acgt"]), f"{tmp_path}/wide"))
    write()
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
    assert {r.value for r in spark.read.text(f"{tmp_path}/wide").collect()} == {"sample_id,start_ACGT,start_acgt", "s,0.75,0.25"}


def test_text_tables_keep_blanks_and_sheets_go_by_name(spark, tmp_path):
    sinks.write_table(spark.createDataFrame([("S1", "als ")], "Run string, disease_status string"), f"{tmp_path}/t")
    assert spark.read.csv(f"{tmp_path}/t", header=True).first().disease_status == "als "
    (tmp_path / "sheet.csv").write_text("Run,age,disease_status\nS1,60,als\n")
    row = sheet.load_sheet_csv(spark, str(tmp_path / "sheet.csv")).first()
    assert (row.Run, row.age, row.disease_status, row.sex) == ("S1", 60, "als", None)


def test_buckets_and_blocks_change_nothing(spark):
    samples = spark.range(200).select(F.col("id").cast("string").alias("sample_id"), (F.col("id") % 2).cast("int").alias("label"))
    rows = lambda size: sorted(map(tuple, folds.stratified_folds(samples, 5, 2, 42, size).collect()))
    assert rows(1_000_000) == rows(7)
    import numpy as np
    x, y = np.random.default_rng(0).random((40, 6)), np.arange(40) % 2
    whole, parts = fit_forest(x, y, 10)[0], fit_forest(x, y, 10, max_cells=1)[0]
    assert (whole.feature == parts.feature).all() and (whole.threshold == parts.threshold).all()


def test_entropy_and_size_ratio(spark):
    counts = spark.createDataFrame([("a", "START", "ACGT", 4), ("a", "START", "ACGA", 4), ("a", "START", "ACGN", 9), ("a", "END", "AAAA", 2)],
                                   "sample_id string, side string, motif string, n long")
    samples = spark.createDataFrame([("a",), ("b",)], "sample_id string")
    found = {r.sample_id: (r.start_diversity, r.end_diversity) for r in motifs.motif_diversity(counts, samples).collect()}
    assert found == {"a": (pytest.approx(0.125), 0.0), "b": (None, None)}
    from fraglens.operators.insert_sizes import size_ratio
    reads = spark.createDataFrame([("a", 2, n) for n in (99, 100, 150, 151, 220, 221, 167)] + [("b", 2, 120)], "sample_id string, flag int, tlen int")
    assert {r.sample_id: (r.n_short, r.n_long, r.ratio) for r in size_ratio(reads).collect()} == {"a": (2, 3, pytest.approx(2 / 3)), "b": (1, 0, None)}


def test_publishing_changed_samples_opens_no_file_of_the_others(spark, tmp_path):
    out = f"{tmp_path}/published"
    scan = lambda name, *records: matrix.scan_aggregates(reads_df(spark, records), f"{tmp_path}/{name}")
    publish.publish_from_aggregates(spark, scan("first", record(sample="S1"), record(sample="S2")), out)
    for kind in publish.KINDS:
        # a file made unreadable for the test
        with open(f"{out}/{kind}/sample_id=S2/damaged.parquet", "w") as f:
            f.write("not a table")
    changed = spark.createDataFrame([("S1",), ("S3",)], "sample_id string")
    # S1 has lost its motifs, S3 is new
    publish.publish_from_aggregates(spark, scan("second", record(sample="S1", seq="AC"), record(sample="S3")), out, changed)
    rows = lambda kind, sample: spark.read.parquet(f"{out}/{kind}/sample_id={sample}").count()
    assert {(k, s): rows(k, s) for k in publish.KINDS for s in ("S1", "S3")} == {
        (k, s): int((k, s) != ("end_motifs", "S1")) for k in publish.KINDS for s in ("S1", "S3")}


def test_classification_builds_the_matrix_once(spark, tmp_path, monkeypatch):
    built, real = [], selection.feature_matrix
    monkeypatch.setattr(selection, "feature_matrix", lambda *args: built.append(args) or real(*args))
    found = selection.best_set_classification(spark, data_dir(SMALL), str(tmp_path), replicates=1).collect()
    assert len(found) == 2 and len(built) == 1
