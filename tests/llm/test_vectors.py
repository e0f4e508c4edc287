"""Near-duplicate vectors and exact top-k search, against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from fraglens.llm import search, vectors

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"
ODD = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [1.0, None] * 8), (905, [1.0, 2.0]), (906, [float("inf")] * 16)]


def table(spark, rows):
    return spark.createDataFrame([(k, v, 1, "x") for k, v in rows], SCHEMA)


def clusters(count=300):
    random = np.random.default_rng(3)
    centres = random.standard_normal((12, 16))
    rows = centres[random.integers(0, 12, count)] + random.standard_normal((count, 16)) * 0.18
    rows[:40] = rows[0]
    return rows.astype(np.float32)


def test_links_match_all_pairs(spark):
    rows = clusters()
    found = {r.node: r for r in vectors.near_duplicate_vectors(table(spark, [(k, v.tolist()) for k, v in enumerate(rows)] + ODD), window=8).collect()}
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    counts = np.array([found[k].n_links for k in range(len(rows))])
    assert (counts <= links).all() and counts.sum() >= 0.98 * links.sum()
    assert all(found[k].component_id == 0 for k in range(40))
    assert all(found[k].n_links == 0 and found[k].kept for k, _ in ODD)


def narrow_pairs(count, pairs):
    """Vectors with a mean cosine of 0.7 to each other, the last ``pairs`` near to the first."""
    random = np.random.default_rng(5)
    rows = random.standard_normal((count, 64)) / 8
    rows[-pairs:] = rows[:pairs] + random.standard_normal((pairs, 64)) / 25
    return (rows * 0.3 ** 0.5 + 0.7 ** 0.5 / 8).astype(np.float32)


def test_pairs_in_a_narrow_group_are_found(spark):
    rows = narrow_pairs(3000, 300)
    found = vectors.near_duplicate_vectors(table(spark, [(k, v.tolist()) for k, v in enumerate(rows)]), passes=4, window=2)
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum() - len(rows)
    assert links >= 600 and 0.98 * links <= found.agg({"n_links": "sum"}).first()[0] <= links


def test_no_vectors(spark):
    assert vectors.near_duplicate_vectors(table(spark, [])).count() == 0


@pytest.mark.parametrize("page_rows", [16, 8192])
def test_search_matches_all_products(spark, monkeypatch, page_rows):
    monkeypatch.setattr(search, "PAGE_ROWS", page_rows)
    monkeypatch.setattr(search, "QUERY_ROWS", max(8, page_rows // 2))
    rows = np.floor(clusters().astype(float) * 4)
    data = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(rows)] + [(k, v) for k, v in ODD] + [(7, rows[7].tolist())], "node long, vector array<double>")
    found = search.top_k(data.where("node % 20 = 0"), data, 5).orderBy("query_id", "rank").collect()
    scores = rows @ rows.T
    np.fill_diagonal(scores, -np.inf)
    expected = [(q, n + 1, k, int(scores[q, k])) for q in range(0, len(rows), 20) for n, k in enumerate(np.argsort(-scores[q], kind="stable")[:5])]
    assert [tuple(r) for r in found] == expected


def test_search_with_few_or_no_vectors(spark):
    data = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [3.0])], "node long, vector array<double>")
    assert [tuple(r) for r in search.top_k(data.where("node = 0"), data, 5).collect()] == [(0, 1, 2, 3), (0, 2, 1, 2)]
    assert search.top_k(data.where("false"), data.where("false"), 5).count() == 0


def test_quantised_components_round_down(spark):
    row = table(spark, [(1, [0.5, -0.01])]).select(search.quantised("embedding").alias("v")).first()
    assert row.v == [32.0, -1.0]
