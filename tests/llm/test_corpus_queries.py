"""The corpus queries over the study tables with odd rows, each against a plain computation."""

from __future__ import annotations

import hashlib
import re
from zlib import crc32

import numpy as np
import pytest

from fraglens.llm import queries
from tests.conftest import data_dir

FOLDER = "odd"


@pytest.fixture(scope="module")
def texts(spark):
    return {r.doc_id: r.text for r in queries.table(spark, data_dir(FOLDER), "documents").collect()}


def vectors_of(spark):
    rows = queries.table(spark, data_dir(FOLDER), "embeddings").collect()
    return {r.vec_id: np.array(r.embedding, float) for r in rows if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)}, [r.vec_id for r in rows]


@pytest.mark.parametrize("query, folds, fold", [(queries.toxicity_scores, 4, 2), (queries.quality_scores, 5, 0)])
def test_scores(spark, texts, query, folds, fold):
    rows = query(spark, data_dir(FOLDER)).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % folds == fold) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)


def test_license_scan(spark, texts):
    for row in queries.license_scan(spark, data_dir(FOLDER)).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or ""))
        found = [(k, label) for p, label in queries.LICENSE_PHRASES.items() for k in range(len(words)) if words[k:k + len(p.split())] == p.split()]
        starts = [k for k, _ in found]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(found), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({x for _, x in found})) and {x for _, x in found} <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_most_similar_vectors(spark):
    vectors, _ = vectors_of(spark)
    whole = {k: np.floor(64 * v) for k, v in vectors.items()}
    expected = []
    for query in (k for k in whole if k % 20 == 0):
        best = sorted((-int(whole[query] @ v), k) for k, v in whole.items() if k != query)[:20]
        expected += [(query, n, k, -score) for n, (score, k) in enumerate(best, 1)]
    found = queries.most_similar_vectors(spark, data_dir(FOLDER)).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_near_duplicate_embeddings(spark):
    vectors, ids = vectors_of(spark)
    names = list(vectors)
    rows = np.array([vectors[k] / np.linalg.norm(vectors[k]) for k in names])
    near = rows @ rows.T >= 0.9
    links = dict(zip(names, near.sum(1) - 1))
    found = queries.near_duplicate_embeddings(spark, data_dir(FOLDER)).collect()
    assert sorted(r.vec_id for r in found) == sorted(ids)
    assert all(r.n_links == links.get(r.vec_id, 0) and r.kept == (r.component_id == r.vec_id) for r in found)


def test_archived_pages(spark):
    pages = {r.page_id: (r.html or "").encode() for r in queries.table(spark, data_dir(FOLDER), "pages").collect()}
    last = {}
    for k in sorted(pages):
        last[pages[k]] = k
    found = queries.archived_pages(spark, data_dir(FOLDER)).collect()
    assert len(found) == len(pages)
    for row in found:
        payload = pages[row.page_id]
        first = last[payload] if len(payload) >= 1000 and last[payload] != row.page_id else None
        assert (row.payload_bytes, row.payload_digest, row.record_type, row.refers_to) == (
            len(payload), hashlib.sha1(payload).hexdigest(), "response" if first is None else "revisit", first)
