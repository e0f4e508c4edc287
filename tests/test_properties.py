"""Laws of the approximate, incremental, resumable and model jobs on the study tables."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraglens.functions.learners import fit_logistic
from fraglens.operators import quality
from fraglens.plans import features, publish, selection, sql_features, tables, upsert
from fraglens.plans.pipeline import full_run
from fraglens.streaming import incremental
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_dir, duck

SF = "sf0.01"


def _exact(sql):
    return rows_of_duck(duck(data_dir(SF)), sql)


def test_approx_insert_quantiles_rank_error(spark):
    got = {r["sample_id"]: r for r in features.approx_insert_quantiles(spark, data_dir(SF)).collect()}
    con = duck(data_dir(SF))
    lengths = con.execute(f"WITH {sql_features.READS} SELECT sample_id, list(tlen ORDER BY tlen) "
                          "FROM r WHERE flag & 2 = 2 AND tlen > 0 GROUP BY sample_id").fetchall()
    assert len(got) == len(lengths)
    for sample, xs in lengths:
        n, row = len(xs), got[sample]
        assert row["n_fragments"] == n and row["q25"] <= row["median"] <= row["q75"]
        for name, p in (("q25", 0.25), ("median", 0.5), ("q75", 0.75)):
            v = row[name]
            lo = sum(1 for x in xs if x < v) + 1
            hi = sum(1 for x in xs if x <= v)
            assert v in xs and lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_approx_top_motifs_bounds(spark):
    got = features.approx_top_motifs(spark, data_dir(SF)).collect()
    con = duck(data_dir(SF))
    totals = {(s, m): t for s, m, t in con.execute(
        f"WITH {sql_features.READS},{sql_features.MOTIF_CTE} SELECT side, motif, total FROM totals").fetchall()}
    for side in ("START", "END"):
        n_side = sum(t for (s, _), t in totals.items() if s == side)
        exact = sorted((t for (s, _), t in totals.items() if s == side), reverse=True)
        twentieth = exact[19]
        listed = [r for r in got if r["side"] == side]
        assert len(listed) == 20
        for r in listed:
            t = totals[(side, r["motif"])]
            assert t <= r["est_total"] <= t + 0.001 * n_side
            assert t >= twentieth - 0.002 * n_side
        names = {r["motif"] for r in listed}
        for (s, m), t in totals.items():
            if s == side and t >= twentieth + 0.002 * n_side:
                assert m in names


def test_downsample_keeps_whole_templates_exactly(spark):
    reads = tables.reads(spark, data_dir(SF))
    kept = quality.downsample_templates(reads, max_templates=50, seed=7).collect()
    again = quality.downsample_templates(reads, max_templates=50, seed=7).collect()
    assert sorted(map(repr, kept)) == sorted(map(repr, again))
    per_sample = {}
    for r in kept:
        per_sample.setdefault(r["sample_id"], set()).add(r["qname"])
    totals = {r["sample_id"]: r["t"] for r in reads.groupBy("sample_id").agg(F.count_distinct("qname").alias("t")).collect()}
    assert set(per_sample) == set(totals)
    for s, names in per_sample.items():
        assert len(names) == min(50, totals[s])
    chosen = {(r["sample_id"], r["qname"]) for r in kept}
    full = reads.select("sample_id", "qname").collect()
    assert len(kept) == sum(1 for r in full if (r["sample_id"], r["qname"]) in chosen)


def _landing(spark, n_files):
    folder = tempfile.mkdtemp(prefix="landing-")
    landed = tables.landed_reads(spark, data_dir(SF)).repartitionByRange(n_files, "landed_at")
    landed.sortWithinPartitions("landed_at").write.mode("overwrite").parquet(f"{folder}/all")
    parts = sorted(p for p in os.listdir(f"{folder}/all") if p.endswith(".parquet"))
    return folder, parts


def test_streaming_motif_counts_restart_equals_batch(spark):
    folder, parts = _landing(spark, 4)
    src = f"{folder}/src"
    os.makedirs(src)
    for p in parts[:2]:
        os.link(f"{folder}/all/{p}", f"{src}/{p}")
    out, ckpt = f"{folder}/out", f"{folder}/ckpt"
    incremental.streaming_motif_counts(spark, src, out, ckpt, max_files_per_trigger=1).count()
    for p in parts[2:]:
        os.link(f"{folder}/all/{p}", f"{src}/{p}")
    final = incremental.streaming_motif_counts(spark, src, out, ckpt, max_files_per_trigger=1)
    assert_same_rows(rows_of_spark(final), _exact(sql_features.END_MOTIF_COUNTS))


@pytest.mark.parametrize("job, sql", [
    (incremental.streaming_insert_stats, sql_features.INSERT_SIZE_STATS),
    (incremental.streaming_methylation, sql_features.METHYLATION_SUMMARY),
])
def test_streaming_summaries_equal_batch(spark, job, sql):
    folder, _ = _landing(spark, 3)
    final = job(spark, f"{folder}/all", f"{folder}/out", f"{folder}/ckpt", max_files_per_trigger=1)
    assert_same_rows(rows_of_spark(final), _exact(sql))


def test_streaming_landing_qc_counts_every_row(spark):
    folder, _ = _landing(spark, 3)
    final = incremental.streaming_landing_qc(spark, f"{folder}/all", f"{folder}/out", f"{folder}/ckpt", 1)
    assert sum(r["n_records"] for r in final.collect()) == tables.landed_reads(spark, data_dir(SF)).count()


def test_matrix_upsert_equals_full_rebuild(spark):
    merged = upsert.matrix_upsert(spark, data_dir(SF), out_dir=tempfile.mkdtemp(prefix="upsert-"))
    rows = merged.collect()
    rebuild = rows_of_duck(duck(data_dir(SF)), sql_features.FRAGMENT_FEATURE_MATRIX)
    assert_same_rows([(r[0], r[1], r[2], r[3]) for r in rows], rebuild)
    assert any(r["updated"] for r in rows) and not all(r["updated"] for r in rows)


def test_per_sample_publish_replaces_only_rerun_samples(spark):
    out = tempfile.mkdtemp(prefix="publish-")
    reads = tables.reads(spark, data_dir(SF))
    publish.publish_samples(spark, reads, out).count()
    before = {d: os.listdir(f"{out}/insert_sizes/{d}") for d in os.listdir(f"{out}/insert_sizes") if d.startswith("sample_id=")}
    one = reads.select("sample_id").distinct().orderBy("sample_id").limit(1)
    target = one.first()["sample_id"]
    manifest = publish.publish_samples(spark, reads, out, one).collect()
    assert {r["sample_id"] for r in manifest} == {target}
    after = {d: os.listdir(f"{out}/insert_sizes/{d}") for d in os.listdir(f"{out}/insert_sizes") if d.startswith("sample_id=")}
    changed = [d for d in before if before[d] != after[d]]
    assert changed == [f"sample_id={target}"]


def test_logistic_fit_reaches_the_optimum(spark):
    coef = {r["term"]: r["coefficient"] for r in selection.logistic_regression_fit(spark, data_dir(SF)).collect()}
    inputs = selection.ModelInputs(spark, data_dir(SF))
    members = inputs.set_members(selection.DEFAULT_SET)
    rows = inputs.subset(members).orderBy("sample_id").collect()
    X = np.array([r["x"] for r in rows], dtype=float)
    y = np.array([r["label"] for r in rows])
    beta = fit_logistic(X, y)
    assert set(coef) == set(members) | {"intercept"}
    assert math.isclose(coef["intercept"], beta[-1], abs_tol=1e-3)
    assert max(abs(coef[f] - b) for f, b in zip(members, beta[:-1])) < 1e-3


def test_forest_scores_importances_and_confusion_laws(spark):
    scores = selection.random_forest_fit(spark, data_dir(SF)).collect()
    assert all(0.0 <= r["probability"] <= 1.0 and r["prediction"] == int(r["probability"] > 0.5) for r in scores)
    imp = selection.feature_importances(spark, data_dir(SF), tempfile.mkdtemp(prefix="imp-")).collect()
    assert len(imp) == 60 and all(r["importance"] >= 0 for r in imp)
    assert math.isclose(sum(r["importance"] for r in imp), 1.0, rel_tol=1e-9)
    cm = selection.confusion_matrix(spark, data_dir(SF)).collect()
    assert len(cm) == 4 and sum(r["n"] for r in cm) == len(scores)
    correct = sum(r["n"] for r in cm if r["label"] == r["prediction"])
    assert all(math.isclose(r["accuracy"], correct / len(scores)) for r in cm)


def test_cross_val_predictions_laws(spark):
    preds = selection.cross_val_predictions(spark, data_dir(SF), replicates=2)
    folds = {(r["replicate"], r["sample_id"]): (r["fold"], r["label"]) for r in
             selection.stratified_folds(spark, data_dir(SF), tempfile.mkdtemp(prefix="folds-"), replicates=2).collect()}
    rows = preds.collect()
    keys = {(r["combination"], r["model"], r["replicate"], r["sample_id"]) for r in rows}
    assert len(keys) == len(rows) == 11 * 2 * 2 * (len(folds) // 2)
    assert all((r["fold"], r["label"]) == folds[(r["replicate"], r["sample_id"])] for r in rows)
    assert {r["prediction"] for r in rows} <= {0, 1}


def test_selection_and_classification_laws(spark):
    out = tempfile.mkdtemp(prefix="select-")
    table = selection.feature_set_selection(spark, data_dir(SF), out, replicates=3).collect()
    assert [r["combination"] for r in table][0] == "Insert Size Only" and len(table) == 11
    for r in table:
        assert 0 <= r["best_f1_mean"] <= 1
        assert r["best_f1_mean"] >= max(r["rf_f1_mean"], r["lr_f1_mean"]) - 1e-12
        assert (r["best_model"] == "RF") == (r["rf_f1_mean"] > r["lr_f1_mean"])
    result = selection.best_set_classification(spark, data_dir(SF), f"{out}/cls", f"{out}/best_features",
                                               replicates=3).collect()
    assert [r["Classifier"] for r in result] == ["Logistic Regression", "Random Forest"]
    assert all(r["N_Replicates"] == 3 for r in result)


def test_full_run_resumes_to_the_same_tables(spark):
    out = tempfile.mkdtemp(prefix="run-")
    first = {r["table_name"]: r["n_rows"] for r in full_run(
        spark, tables.table_path(data_dir(SF), "aligned_reads"), tables.table_path(data_dir(SF), "sample_sheet"),
        out, replicates=2).collect()}
    snapshot = spark.read.parquet(f"{out}/stages/feature_selection_results").collect()
    second = {r["table_name"]: r["n_rows"] for r in full_run(
        spark, tables.table_path(data_dir(SF), "aligned_reads"), tables.table_path(data_dir(SF), "sample_sheet"),
        out, replicates=2).collect()}
    assert first == second
    assert first["feature_selection_results"] == 11 and first["confusion_matrix"] == 4
    assert sorted(map(tuple, snapshot)) == sorted(map(tuple, spark.read.parquet(
        f"{out}/stages/feature_selection_results").collect()))


def test_change_log_snapshots_do_not_change_reads(spark):
    from pyspark.sql import types as T
    from fraglens.streaming import changelog
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    table = tempfile.mkdtemp(prefix="log-") + "/t"
    expected = {}
    for epoch in range(5):
        rows = [("a", epoch), (f"b{epoch}", epoch)]
        changelog.write_epoch(spark.createDataFrame(rows, schema), table, epoch)
        expected.update(dict(rows))
        if epoch == 2:
            before = sorted(map(tuple, changelog.current(spark, table, schema, ["k"]).collect()))
            changelog.compact(spark, table, schema, ["k"], 2)
            assert sorted(map(tuple, changelog.current(spark, table, schema, ["k"]).collect())) == before
    assert dict(map(tuple, changelog.current(spark, table, schema, ["k"]).collect())) == expected
    assert dict(map(tuple, changelog.current(spark, table, schema, ["k"], upto_epoch=1).collect())) == {
        "a": 1, "b0": 0, "b1": 1}
