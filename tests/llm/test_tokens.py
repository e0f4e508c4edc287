"""Sampled segmentations: exact round trips, distinct samples and their distribution."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from fraglens.llm import tokens

from .rows import documents

TEXTS = ["the cat", "", None, "  two  spaces ", "line\nbreak\n\n", "naïve ▁ 漢字 🙂 \u0001", "a" * 3000, "word " * 800, "x"]


@pytest.fixture(scope="module")
def vocabulary():
    return tokens.Vocabulary(tokens.default_model())


def test_tokens_decode_to_the_text(spark):
    docs = documents(spark, TEXTS)
    encoded = tokens.encode(docs, tokens.default_model(), samples=3)
    rows = encoded.collect()
    assert all(r.restored for r in rows)
    assert Counter(r.doc_id for r in rows)[1] == 3 and len({tuple(r.tokens) for r in rows if r.doc_id == 1}) == 3
    text = {r.doc_id: r.text for r in tokens.decode(encoded.where("sample = 1"), tokens.default_model()).collect()}
    assert text == {k: t or "" for k, t in enumerate(TEXTS, 1)}
    again = tokens.encode(docs.where("doc_id = 1").repartition(1), tokens.default_model(), samples=3).collect()
    assert [r.tokens for r in again] == [r.tokens for r in rows if r.doc_id == 1]


def test_samples_follow_the_lattice_without_replacement(vocabulary):
    runs = 6000
    found = tokens.sample_segmentations(vocabulary, ["the cat"] * runs, list(range(runs)), 3)
    chance = {tuple(ids.tolist()): np.exp(score) for row in found for ids, score, _ in row}
    assert sum(chance.values()) == pytest.approx(1, abs=1e-3)
    first, second = (Counter(tuple(row[k][0].tolist()) for row in found) for k in (0, 1))
    for one, p in chance.items():
        assert first[one] / runs == pytest.approx(p, abs=0.03)
        after = sum(q * p / (1 - q) for other, q in chance.items() if other != one)
        assert second[one] / runs == pytest.approx(after, abs=0.03)
    best = max(chance, key=chance.get)
    weights = [1 / np.exp(inclusion) for row in found for ids, _, inclusion in row if tuple(ids.tolist()) == best]
    assert sum(weights) / runs == pytest.approx(1, abs=0.05)


def test_later_branches_are_not_lost(vocabulary, monkeypatch):
    text = ["the quick brown fox jumps over the lazy dog " * 30]
    usual = tokens.sample_segmentations(vocabulary, text, [5], 6)[0]
    monkeypatch.setattr(tokens, "STEPS_FIRST", 1)
    assert [s for _, s, _ in tokens.sample_segmentations(vocabulary, text, [5], 6)[0]] == [s for _, s, _ in usual]


def test_no_documents(spark):
    assert tokens.encode(documents(spark, []), tokens.default_model()).count() == 0
