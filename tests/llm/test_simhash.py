"""SimHash fingerprints, the trie join and near-duplicate groups, against direct computation."""

from __future__ import annotations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from fraglens.llm import simhash
from fraglens.llm.components import connected_components, local_roots

from .rows import documents


def by_hand(text):
    words = text.lower().split()
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64) if bits >> 63 else bits


@pytest.mark.parametrize("text", ["", " \n", "One", "one two", "a b c d a b c", "x " * 500])
def test_fingerprint_counts_every_shingle(text):
    assert simhash.fingerprint(text) == by_hand(text)


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    text = " ".join(map(str, range(400)))
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 7)
    assert simhash.fingerprint(text) == by_hand(text)


def clustered(count, seed=1):
    random = np.random.default_rng(seed)
    centres = random.integers(0, 1 << 63, 20, dtype=np.uint64) * np.uint64(2)
    flips = np.uint64(1) << random.integers(0, 64, (count, 3)).astype(np.uint64)
    return np.unique(centres[random.integers(0, 20, count)] ^ flips[:, 0] ^ flips[:, 1] ^ flips[:, 2])


@pytest.mark.parametrize("distance", [0, 1, 2, 4])
def test_trie_finds_all_close_pairs(distance):
    prints = clustered(600)
    near = np.bitwise_count(prints[:, None] ^ prints) <= distance
    assert set(zip(*simhash.trie_links(prints, prints, distance))) == set(zip(*np.nonzero(near)))


@pytest.mark.parametrize("subtree_rows", [4, 64, 8192])
def test_links_connect_what_is_close_however_tasks_are_cut(spark, subtree_rows):
    prints = clustered(500, 2)
    nodes = spark.createDataFrame([(k, int(p)) for k, p in enumerate(prints.view(np.int64))], "node long, bits long")
    links = simhash.linked_fingerprints(nodes, 2, subtree_rows).toPandas()
    near = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 2)
    assert (local_roots(len(prints), links.a.to_numpy(), links.b.to_numpy()) == local_roots(len(prints), *near)).all()


def test_groups_take_the_smallest_id(spark):
    docs = documents(spark, ["a b c d e", None, "A b c  d e", "", "something else entirely here"])
    docs = docs.union(docs.where("doc_id = 5")).union(docs.where("doc_id = 1").selectExpr("null", "text", "lang", "source", "n_chars", "score", "component_id"))
    rows = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert rows == [(0, None), (1, 1), (2, 2), (3, 1), (4, 2), (5, 5), (5, 5)]
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 5]


def test_no_documents(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k + 1, k) for k in range(10, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 10 for k in range(11, 41)} | {k: 100 for k in range(101, 130)}
