"""Exact rules of the feature and evaluation operators on hand-made rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraglens.functions.stats import t_two_sided_p
from fraglens.operators import cohort, evaluation, extract, insert_sizes, matrix, methylation, motifs, positions
from fraglens.operators.folds import stratified_folds
from tests.rows import record, reads_df


def test_proper_pair_filter_tests_only_bit_2(spark):
    rows = [record(qname=f"q{f}", flag=f) for f in (99, 147, 97, 4, 1123)]
    kept = sorted(r["flag"] for r in extract.proper_pairs(reads_df(spark, rows)).collect())
    assert kept == [99, 147, 1123]


def test_tlen_zero_counts_only_for_methylation(spark):
    rows = [record(flag=99, tlen=0, tags=["XM:Z:Zz"])]
    df = reads_df(spark, rows)
    assert insert_sizes.insert_size_stats(df).count() == 0
    assert motifs.motif_counts(df).count() == 0
    meth = methylation.methylation_summary(df).first()
    assert (meth["total_cpg"], meth["n_reads"]) == (2, 1)


@pytest.mark.parametrize("sizes, expected", [
    ([100, 120, 150, 160, 170, 180, 330], (172.857142857, 160.0, 69.2231, 100, 170)),
    ([100, 200, 300, 400], (250.0, 250.0, 111.803398875, 100, 300)),
    ([100, 200, 300], (200.0, 200.0, 81.649658092, None, 200)),
])
def test_length_summary_rank_rule(spark, sizes, expected):
    rows = [record(qname=f"q{i}", tlen=s) for i, s in enumerate(sizes)]
    got = insert_sizes.insert_size_stats(reads_df(spark, rows)).first()
    mean, median, sd, q25, q75 = expected
    assert math.isclose(got["mean"], mean, rel_tol=1e-9)
    assert got["median"] == median
    assert math.isclose(got["stddev"], sd, rel_tol=1e-5)
    assert (got["q25"], got["q75"], got["n_fragments"]) == (q25, q75, len(sizes))


def test_end_motif_sides_and_short_reads(spark):
    rows = [record(qname="a", tlen=-150, seq="ACGTTT"), record(qname="b", tlen=150, seq="NAAAC"),
            record(qname="c", tlen=150, seq="ACG"), record(qname="d", tlen=150, seq="*")]
    got = sorted((r["side"], r["motif"], r["n"]) for r in motifs.motif_counts(reads_df(spark, rows)).collect())
    assert got == [("END", "ACGT", 1), ("START", "NAAA", 1)]


def test_motif_frequency_uses_all_motifs_as_denominator(spark):
    rows = ([record(qname=f"a{i}", seq="AAAAC") for i in range(6)] + [record(qname=f"t{i}", seq="TTTTC") for i in range(3)]
            + [record(qname="c", seq="CCCCA")])
    df = reads_df(spark, rows)
    counts = motifs.motif_counts(df)
    vocab = motifs.top_motifs(motifs.motif_totals(counts), 2)
    freq = {r["feature"]: r["value"] for r in
            motifs.motif_frequencies(counts, vocab, df.select("sample_id").distinct()).collect()}
    assert freq == {"start_AAAA": 0.6, "start_TTTT": 0.3}


def test_methylation_letters_and_missing_tags(spark):
    rows = [record(sample="S1", tags=["NM:i:0", "XM:Z:ZZz.Xxhhhh.U"]), record(sample="S2", tags=[])]
    got = {r["sample_id"]: r for r in methylation.methylation_summary(reads_df(spark, rows)).collect()}
    s1 = got["S1"]
    assert (s1["total_cpg"], s1["total_chg"], s1["total_chh"], s1["n_reads"]) == (3, 2, 4, 1)
    assert math.isclose(s1["cpg_meth_rate"], 2 / 3) and math.isclose(s1["chg_meth_rate"], 0.5)
    assert s1["chh_meth_rate"] == 0.0 and math.isclose(s1["overall_meth_rate"], 1 / 3)
    s2 = got["S2"]
    assert (s2["cpg_meth_rate"], s2["total_cpg"], s2["n_reads"]) == (0.0, 0, 0)
    calls = extract.methylation_calls(reads_df(spark, rows[:1])).first()
    assert [calls[c] for c in ("cpg_meth", "cpg_unmeth", "chg_meth", "chg_unmeth", "chh_meth", "chh_unmeth")] \
        == [2, 1, 1, 1, 0, 4]


def test_bins_and_regions(spark):
    rows = [record(qname=f"q{p}", pos=p) for p in (999_999, 1_000_000, 15_569_994, 15_569_995, 31_139_988, 31_139_989)]
    df = reads_df(spark, rows)
    coords = {r["start"]: (r["start_bin"], r["region"]) for r in extract.fragment_coordinates(df).collect()}
    assert coords[999_999][0] == 0 and coords[1_000_000][0] == 1
    assert [coords[p][1] for p in (15_569_994, 15_569_995, 31_139_988, 31_139_989)] == [1, 2, 2, 3]
    summary = positions.position_summary(df).first()
    assert (summary["region1_count"], summary["region2_count"], summary["region3_count"],
            summary["total_fragments"]) == (3, 2, 1, 6)
    assert sum(r["n"] for r in positions.position_bins(df).collect()) == 6


def test_standardize_population_sd_and_constant(spark):
    long = spark.createDataFrame([(f"s{i}", f, v, "als") for i, v in enumerate([1.0, 2.0, 3.0]) for f in ("a",)]
                                 + [(f"s{i}", "b", 5.0, "als") for i in range(3)] + [("s3", "a", None, "ctrl")],
                                 "sample_id string, feature string, value double, disease_status string")
    z = {(r["sample_id"], r["feature"]): r["z"] for r in matrix.standardize(long).collect()}
    assert math.isclose(z[("s0", "a")], -1.224744871, rel_tol=1e-8) and z[("s1", "a")] == 0.0
    assert z[("s3", "a")] is None and all(z[(f"s{i}", "b")] == 0.0 for i in range(3))


def test_folds_are_stratified_and_stable(spark):
    samples = spark.createDataFrame([(f"case{i}", 1) for i in range(12)] + [(f"ctrl{i}", 0) for i in range(10)],
                                    "sample_id string, label int")
    folds = stratified_folds(samples, 5, 3, 42).collect()
    for rep in range(3):
        rows = [r for r in folds if r["replicate"] == rep]
        assert len(rows) == 22
        sizes = sorted((sum(1 for r in rows if r["fold"] == f) for f in range(5)), reverse=True)
        assert sizes == [5, 5, 4, 4, 4]
        for label in (0, 1):
            per = [sum(1 for r in rows if r["fold"] == f and r["label"] == label) for f in range(5)]
            assert max(per) - min(per) <= 1
    again = stratified_folds(samples.orderBy(F.desc("sample_id")).repartition(3), 5, 3, 42).collect()
    assert sorted(map(tuple, folds)) == sorted(map(tuple, again))
    other = {(r["sample_id"], r["fold"]) for r in stratified_folds(samples, 5, 1, 7).collect()}
    assert other != {(r["sample_id"], r["fold"]) for r in folds if r["replicate"] == 0}


def _predictions(spark, rows):
    return spark.createDataFrame(rows, "combination string, model string, replicate int, fold int, "
                                       "sample_id string, label int, prediction int")


def test_fold_mean_f1_versus_pooled_f1(spark):
    rows = [("set", "lr", 0, 0, "a", 1, 1), ("set", "lr", 0, 1, "b", 1, 1),
            ("set", "lr", 0, 1, "c", 1, 0), ("set", "lr", 0, 1, "d", 1, 0)]
    preds = _predictions(spark, rows)
    assert math.isclose(evaluation.fold_f1_scores(preds).first()["f1"], 0.75)
    assert math.isclose(evaluation.pooled_metrics(preds).first()["f1"], 2 / 3)


def test_selection_summary_tie_goes_to_logistic_regression(spark):
    scores = spark.createDataFrame([("set", "rf", 0, 0.75), ("set", "rf", 1, 0.25), ("set", "lr", 0, 0.5),
                                    ("set", "lr", 1, 0.5)], "combination string, model string, replicate int, f1 double")
    sets = spark.createDataFrame([(1, "set", 3)], "ordinal int, combination string, n_features int")
    row = evaluation.selection_summary(scores, sets).first()
    assert math.isclose(row["best_f1_mean"], 0.625) and row["best_model"] == "LR"


def _cohort_long(spark, ctrl, case, feature="mean"):
    rows = [(f"c{i}", feature, float(v), "ctrl") for i, v in enumerate(ctrl)]
    rows += [(f"a{i}", feature, float(v), "als") for i, v in enumerate(case)]
    return spark.createDataFrame(rows, "sample_id string, feature string, value double, disease_status string")


def test_histogram_edges(spark):
    got = cohort.cohort_histograms(_cohort_long(spark, [0, 10], [3, 3])).collect()
    ctrl = {r["bucket"]: r["n"] for r in got if r["cohort"] == "ctrl"}
    assert ctrl[1] == 1 and ctrl[15] == 1 and sum(ctrl.values()) == 2 and len(ctrl) == 15
    case = [r for r in got if r["cohort"] == "als" and r["n"] > 0]
    assert len(case) == 1 and math.isclose(case[0]["lo"], 2.5 + 7 / 15)


def test_box_stats_whiskers_and_outliers(spark):
    row = cohort.cohort_box_stats(_cohort_long(spark, [1, 2, 3, 4, 100], [1, 2])).filter("cohort = 'ctrl'").first()
    assert (row["q1"], row["q2"], row["q3"], row["whisker_low"], row["whisker_high"], row["n_outliers"]) \
        == (2.0, 3.0, 4.0, 1.0, 4.0, 1)


def test_ttest_known_values(spark):
    row = cohort.cohort_ttest(_cohort_long(spark, [1, 2, 3], [4, 5, 6])).first()
    assert math.isclose(row["t"], -3.674235, rel_tol=1e-6) and row["df"] == 4
    assert math.isclose(row["p"], 0.021312, rel_tol=1e-4)
    flat = cohort.cohort_ttest(_cohort_long(spark, [1, 1], [1, 1])).first()
    assert flat["t"] is None and flat["p"] is None


@pytest.mark.parametrize("t, df, p", [(2.0, 10, 0.07338803), (1.96, 1e7, 0.04999579), (0.5, 1, 0.70483276),
                                      (0.0, 5, 1.0), (12.0, 3, 0.0012450158)])
def test_student_t_tail(t, df, p):
    assert math.isclose(t_two_sided_p(t, df), p, rel_tol=1e-5)


def test_discriminative_motifs_ties_keep_matrix_order(spark):
    rows = []
    for i, f in enumerate(["start_AAAA", "start_CCCC", "end_GGGG"]):
        rows += [(f"a{i}", f, 0.5, "als"), (f"c{i}", f, 0.25, "ctrl")]
    long = spark.createDataFrame(rows, "sample_id string, feature string, value double, disease_status string")
    order = matrix.feature_order(spark, ["start_AAAA", "start_CCCC", "end_GGGG"])
    got = [(r["rank"], r["label"]) for r in cohort.discriminative_motifs(long, order).collect()]
    assert sorted(got) == [(1, "S:AAAA"), (2, "S:CCCC"), (3, "E:GGGG")]


def test_learners_fit_the_objective_and_find_a_planted_signal():
    from fraglens.functions.learners import fit_forest, fit_logistic, predict_forest, predict_logistic
    rng = np.random.default_rng(3)
    X = rng.normal(size=(40, 6))
    X[:, 5] = 1.0
    y = (X[:, 0] > 0).astype(int)
    beta = fit_logistic(X, y)
    p = predict_logistic(beta, X)
    grad = np.r_[beta[:-1], 0.0] + np.hstack([X, np.ones((40, 1))]).T @ (p - y)
    assert np.abs(grad).max() < 1e-8
    trees, imp = fit_forest(X, y, 100, 5, 42)
    prob = predict_forest(trees, X)
    assert ((prob >= 0) & (prob <= 1)).all()
    assert ((prob > 0.5) == y).mean() > max(y.mean(), 1 - y.mean())
    assert math.isclose(imp.sum(), 1.0) and imp.argmax() == 0 and imp[5] == 0.0
