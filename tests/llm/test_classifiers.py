"""Toxicity and quality: exact neighbours, the pair identity, and held-out accuracy on made-up texts."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np

from fraglens.llm import quality, toxicity

from .rows import documents


def labelled(spark, good, bad, count=160):
    random = np.random.default_rng(0)
    words = np.array([f"w{k}" for k in range(300)])
    texts = [" ".join([*random.choice(words, 30), *random.choice(bad if k % 4 == 0 else good, 3)]) for k in range(count)]
    docs = documents(spark, [*texts, None, "", "long " * 30000])
    labels = spark.createDataFrame([(k + 1, int(k % 4 == 0)) for k in range(count // 2)] + [(None, 1), (3, None)], "doc_id long, label int")
    return docs, labels, {k + 1: k % 4 == 0 for k in range(count // 2, count)}


def tf_idf(text, spread, count):
    """Unit TF-IDF vector of a text as a dictionary."""
    words = re.findall(r"\w+", text.lower())
    vector = {w: (1 + math.log(words.count(w))) * math.log(1 + count / spread.get(w, 1)) if w in spread else (1 + math.log(words.count(w))) * math.log(1 + count) for w in set(words)}
    length = math.sqrt(sum(x * x for x in vector.values()))
    return {w: x / length for w, x in vector.items()}


def index_of(texts, labels, neighbours):
    words, counts = zip(*map(toxicity.word_counts, texts))
    return toxicity.ExampleIndex(np.arange(len(texts)), np.array(labels), np.array([len(w) for w in words]), np.concatenate(words), np.concatenate(counts), neighbours)


def test_neighbours_are_those_of_plain_tf_idf():
    random = np.random.default_rng(2)
    for texts, near in (([" ".join(f"T{t}" for t in random.choice(40, 9)) for _ in range(300)], 7),
                        ([" ".join(f"w{t % 5000}" for t in random.zipf(1.3, 40)) for _ in range(700)], 9)):
        index = index_of(texts, [k % 5 == 0 for k in range(len(texts))], near)
        spread = Counter(w for t in texts for w in set(t.lower().split()))
        vectors = [tf_idf(t, spread, len(texts)) for t in texts]
        queries = [*texts[::60], "t1", "w1 w2 unheard w2", texts[3] + " unheard"]
        for query, (ids, cosine) in zip(queries, index.nearest(queries)):
            asked = tf_idf(query, spread, len(texts))
            exact = np.array([round(sum(x * v.get(w, 0) for w, x in asked.items()), 12) for v in vectors])
            expected = [k for k in np.lexsort((np.arange(len(texts)), -exact)) if exact[k] > 0][:near]
            assert np.allclose(cosine, exact[expected]) and np.allclose(exact[ids], exact[expected])


def test_words_do_not_tell_by_their_own_example_alone():
    index = index_of([f"own{k} shared" for k in range(40)], [k == 7 for k in range(40)], 5)
    terms = index._vector("own7")[0]
    assert index.telling(terms).all() and not index.telling(terms, 1).any()


def test_a_text_is_found_by_words_of_one_example(spark):
    texts = [f"a{k} b{k} c{k}" for k in range(40)]
    docs = documents(spark, texts + texts)
    labels = spark.createDataFrame([(k + 1, int(k % 4 == 0)) for k in range(40)], "doc_id long, label int")
    rows = toxicity.score_toxicity(docs, toxicity.fit_examples(docs, labels, "label")).where("doc_id > 40").collect()
    assert len(rows) == 40 and all(r.evidence[0] == r.doc_id - 40 for r in rows)


def test_examples_with_common_words_are_all_kept_within_the_bounds(spark):
    docs = documents(spark, [f"a{k} b{k} c{k} and so on" for k in range(40)])
    labels = spark.createDataFrame([(k + 1, int(k % 4 == 0)) for k in range(40)], "doc_id long, label int")
    ids = lambda **bounds: sorted(toxicity._unpacked(toxicity.fit_examples(docs, labels, "label", **bounds).packed).ids.tolist())
    assert ids() == list(range(1, 41))
    assert len(ids(most_examples=7)) == 7 and len(ids(most_words=60)) == 10 and ids(most_words=3) == []


def test_toxic_texts_are_found(spark):
    docs, labels, held_out = labelled(spark, ["fine", "kind", "calm"], ["vile", "nasty", "foul"])
    index = toxicity.fit_examples(docs, labels, "label")
    rows = {r.doc_id: r for r in toxicity.score_toxicity(docs, index).collect()}
    assert np.mean([(rows[k].toxicity >= 0.3) == toxic for k, toxic in held_out.items()]) > 0.97
    assert all(0 <= r.toxicity <= 1 for r in rows.values()) and len(rows) == docs.count()
    kept = toxicity.drop_toxic(docs, index)
    assert kept.columns == docs.columns and {161, 162, 163} <= {r.doc_id for r in kept.collect()}


def test_without_labels_every_text_gets_one_score(spark):
    docs, labels, _ = labelled(spark, ["fine"], ["vile"], 8)
    index = toxicity.fit_examples(docs, labels.where("false"), "label")
    assert len({r.toxicity for r in toxicity.score_toxicity(docs, index).collect()}) == 1
    machine = quality.fit_quality(docs, labels.where("false"), "label")
    assert {round(r.quality, 6) for r in quality.score_quality(docs, machine).collect()} <= {round(s, 6) for s in np.linspace(0, 1, 1000001)}
    assert quality.score_quality(docs.where("false"), machine).count() == toxicity.score_toxicity(docs.where("false"), index).count() == 0


def test_pairs_follow_from_sums():
    machine = quality.FactorisationMachine(30, 4, 1)
    machine.weights[:] = np.arange(30) / 50
    slots, values = np.array([1, 4, 7, 22]), np.array([0.5, 1.0, 0.25, 2.0])
    raw = machine.weights[slots] @ values + sum(
        machine.factors[slots[i]] @ machine.factors[slots[j]] * values[i] * values[j] for i, j in combinations(range(4), 2))
    assert np.isclose(machine.score(slots, values), 1 / (1 + np.exp(-raw)))


def test_quality_is_learnt(spark):
    docs, labels, held_out = labelled(spark, ["Fine.", "Kind,", "calm"], ["###", "$$$%%", "BUY!!"], 600)
    rows = {r.doc_id: r.quality for r in quality.score_quality(docs, quality.fit_quality(docs, labels, "label")).collect()}
    assert np.mean([(rows[k] >= 0.5) == bad for k, bad in held_out.items()]) > 0.95
    assert all(0 <= q <= 1 for q in rows.values())
