"""Scoring samples that took no part in training, against a direct computation from the matrix."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from fraglens.functions.learners import fit_logistic, predict_logistic
from fraglens.plans import features, sql_features, stored, transfer
from tests.conftest import data_dir, duck

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def table(spark):
    """The wide matrix with status and collection site, by sample."""
    long = features.feature_matrix(spark, data_dir(FOLDER)).long.toPandas()
    wide = long.pivot(index="sample_id", columns="feature", values="value")
    sheet = duck(data_dir(FOLDER)).execute(f"WITH {sql_features.SHEET_CTE.strip()} SELECT Run, disease_status, collection_site FROM sheet").df().set_index("Run")
    return wide.join(sheet)


def expected_scores(table: pd.DataFrame, training: pd.Series) -> pd.Series:
    x = table.drop(columns=["disease_status", "collection_site", "total_fragments"]).astype(float)
    fitted = x[training]
    spread = fitted.std(ddof=0).replace(0, np.nan)
    z = ((x - fitted.mean()) / spread).fillna(0).to_numpy()
    model = fit_logistic(z[training], (table["disease_status"][training] == "als").to_numpy().astype(int))
    return pd.Series(predict_logistic(model, z), table.index)[~training]


def test_new_samples_are_scored_by_the_labelled_ones(spark, table):
    found = transfer.score_new_samples(spark, data_dir(FOLDER)).toPandas().set_index("sample_id")
    expected = expected_scores(table, table["disease_status"].isin(["als", "ctrl"]))
    assert set(found.index) == set(expected.index) and len(found)
    assert np.allclose(found["probability"], expected[found.index], atol=1e-5)
    assert (found["prediction"] == (found["probability"] > 0.5)).all()


def test_each_site_is_scored_by_the_others(spark, table):
    known = table[table["disease_status"].isin(["als", "ctrl"])]
    found = transfer.site_holdout_validation(spark, data_dir(FOLDER)).toPandas().set_index("collection_site")
    assert set(found.index) == set(known["collection_site"])
    for site, row in found.iterrows():
        own = known["collection_site"] == site
        predicted = expected_scores(known, ~own) > 0.5
        case = known["disease_status"][own] == "als"
        hits = (predicted & case).sum()
        assert (row["n_samples"], row["n_case"]) == (own.sum(), case.sum())
        assert row["accuracy"] == pytest.approx((predicted == case).mean())
        assert row["sensitivity"] == pytest.approx(hits / case.sum() if case.any() else 0)
        assert row["f1"] == pytest.approx(2 * hits / (predicted.sum() + case.sum()) if predicted.any() or case.any() else 0)


def test_training_samples_of_one_class_give_no_score(spark):
    # made-up values
    long = spark.createDataFrame([("a", "x", 1.0, "als"), ("b", "x", 2.0, "als"), ("c", "x", 3.0, None)],
                                 "sample_id string, feature string, value double, disease_status string")
    status = long["disease_status"]
    rows = transfer.trained_scores(long, ["x"], status.isNotNull(), status.isNull()).collect()
    assert [tuple(r) for r in rows] == [("c", 0, None, None)]


def test_stored_matrix_in_any_column_order(spark, tmp_path):
    # made-up values; two motifs differ in case only
    random = np.random.default_rng(1)
    wide = pd.DataFrame({"start_acgt": random.normal(size=30), "disease_status": ["als", "ctrl", "als "] * 10, "median": 1.5,
                         "start_ACGT": [5.0, 1.0, 1.0] * 10, "sample_id": [f"s{k}" for k in range(30)], "mean": random.normal(size=30)})
    wide.loc[0, "mean"] = None
    (tmp_path / "matrix").mkdir()
    wide.to_csv(tmp_path / "matrix" / "part.csv", index=False)
    found = stored.analyse_matrix(spark, str(tmp_path / "matrix"), str(tmp_path / "out"), replicates=1).toPandas().set_index("feature")
    assert set(found.index) == {"start_acgt", "start_ACGT", "mean", "median"}
    for feature in found.index:
        for status in ("als", "ctrl"):
            assert found[f"mean_{status}"][feature] == pytest.approx(wide[feature][wide["disease_status"] == status].mean())
    assert found["importance"].sum() == pytest.approx(1) and found["importance"].idxmax() == "start_ACGT"
    assert found.index[found["in_best_set"]].isin(["start_acgt", "start_ACGT"]).all() and found["in_best_set"].sum() == 2
    written = {p.name for p in (tmp_path / "out").iterdir()}
    assert {"feature_selection_results", "best_features", "classification_results", "cohort_ttest", "cohort_box_stats", "discriminative_motifs"} <= written
