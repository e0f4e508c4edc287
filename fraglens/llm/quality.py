"""Text quality by a factorisation machine over hashed words, structure and metadata."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.llm.examples import labelled_sample
from fraglens.session import ship_package

MOST_EXAMPLES = 10_000
WORD_SLOTS = 1 << 14
LEVELS = 16
FACTORS = 8
EPOCHS = 8
LEAST_STEPS = 400
ROWS_AT_ONCE = 128

KINDS = np.full(256, 5)
KINDS[list(b" \t\r\n\v\f")] = 0
KINDS[list(range(65, 91))] = 1
KINDS[[*range(97, 123), *range(128, 256)]] = 2
KINDS[list(range(48, 58))] = 3
KINDS[list(b".,;:'\"()-")] = 4


def structure(text: str, words: list[str], distinct: int, stated_length: float) -> list[float]:
    """Statistics of a text, each from 0 to 1: sizes on a log scale, shares of characters, words and lines."""
    shares = np.bincount(KINDS[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)], minlength=6) / max(1, len(text.encode("utf-8", "replace")))
    lines = text.split("\n")
    stated = 0.0 if stated_length != stated_length else (1 + np.log2(1 + max(0.0, stated_length))) / 24
    return [np.log2(1 + len(text)) / 24, np.log2(1 + len(words)) / 24, *shares, distinct / max(1, len(words)),
            len(set(lines)) / len(lines), len(text) / (1 + len(words)) / 32, sum(len(w) < 3 for w in words) / max(1, len(words)), stated]


SLOTS = WORD_SLOTS + LEVELS * 13


def features(text: str | None, stated_length: float = float("nan")) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of a text's features: its distinct words, hashed, and the level of each statistic."""
    text = text if isinstance(text, str) else ""
    words = text.split()
    distinct = set(words)
    slots = np.unique(np.fromiter((crc32(w.encode("utf-8", "replace")) for w in distinct), np.int64, len(distinct)) % WORD_SLOTS)
    levels = np.clip(np.array(structure(text, words, len(distinct), stated_length)) * LEVELS, 0, LEVELS - 1).astype(np.int64)
    levels += WORD_SLOTS + LEVELS * np.arange(len(levels))
    return np.concatenate([slots, levels]), np.concatenate([np.full(len(slots), 1 / np.sqrt(max(1, len(slots)))), np.full(len(levels), 0.5)])


class FactorisationMachine:
    """Logistic model with a weight for each feature and a low-rank weight for each pair of features."""

    def __init__(self, slots: int = SLOTS, factors: int = FACTORS, seed: int = 0):
        self.bias, self.weights = 0.0, np.zeros(slots)
        self.factors = np.random.default_rng(seed).normal(0, 0.05, (slots, factors))

    def _raw(self, slots, values, starts):
        """Linear part plus half of (square of sums less sum of squares), the sum over all pairs."""
        scaled = self.factors[slots] * values[:, None]
        sums = np.add.reduceat(scaled, starts)
        pairs = 0.5 * (sums ** 2 - np.add.reduceat(scaled ** 2, starts)).sum(1)
        return self.bias + np.add.reduceat(self.weights[slots] * values, starts) + pairs, scaled, sums

    def score(self, slots: np.ndarray, values: np.ndarray) -> float:
        raw = self._raw(slots, values, np.array([0]))[0][0]
        return float(1 / (1 + np.exp(-np.clip(raw, -30, 30))))

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = EPOCHS, rate: float = 0.1,
            decay: float = 1e-4, seed: int = 0) -> FactorisationMachine:
        """Minimise the log loss by AdaGrad over shuffled batches, in more passes if the rows are few."""
        epochs = max(epochs, LEAST_STEPS * ROWS_AT_ONCE // max(1, len(rows)))
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        self.bias = float(np.log(share / (1 - share)))
        size, width = self.factors.shape
        past_weights, past_factors, random = np.full(size, 1e-6), np.full((size, width), 1e-6), np.random.default_rng(seed)
        for _ in range(epochs if 0 < labels.sum() < len(labels) else 0):
            order = random.permutation(len(rows))
            for k in range(0, len(order), ROWS_AT_ONCE):
                batch = order[k:k + ROWS_AT_ONCE]
                slots, values = (np.concatenate(x) for x in zip(*(rows[i] for i in batch)))
                counts = np.array([len(rows[i][0]) for i in batch])
                raw, scaled, sums = self._raw(slots, values, np.cumsum(counts) - counts)
                error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[batch]) / len(batch)
                self.bias -= rate * float(error.sum())
                pull = np.repeat(error, counts) * values
                used, place = np.unique(slots, return_inverse=True)
                step = np.bincount(place, pull) + decay * self.weights[used]
                past_weights[used] += step ** 2
                self.weights[used] -= rate * step / np.sqrt(past_weights[used])
                each = pull[:, None] * (np.repeat(sums, counts, axis=0) - scaled)
                step = np.stack([np.bincount(place, each[:, f]) for f in range(width)], 1) + decay * self.factors[used]
                past_factors[used] += step ** 2
                self.factors[used] -= 0.5 * rate * step / np.sqrt(past_factors[used])
        return self


def _length(docs: DataFrame) -> F.Column:
    return (F.col("n_chars").cast("double") if "n_chars" in docs.columns else F.lit(None).cast("double")).alias("n_chars")


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", most_examples: int = MOST_EXAMPLES) -> FactorisationMachine:
    """Machine fitted on at most ``most_examples`` labelled documents, whose features are made on the executors.

    Without labels, or with one label only, it gives every text the overall rate.
    """
    ship_package(docs.sparkSession)

    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            slots, values = zip(*map(features, batch["text"], batch["n_chars"])) if len(batch) else ((), ())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "slots": slots, "values": values})
    sample = labelled_sample(docs.select("doc_id", "text", _length(docs)), labels, label, most_examples, "text", "n_chars")
    rows = sample.mapInPandas(make, "doc_id long, label int, slots array<int>, values array<float>").toPandas().sort_values("doc_id")
    examples = [(np.array(s, np.int64), np.array(v, np.float64)) for s, v in zip(rows["slots"], rows["values"])]
    return FactorisationMachine().fit(examples, rows["label"].to_numpy(np.float64))


def score_quality(docs: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """``doc_id`` and ``quality`` (0 to 1) of every row, from its whole text and, if present, ``n_chars``.

    Null and empty texts are scored by their structure alone; a missing ``n_chars`` has a level of its own.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(machine)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": [
                shared.value.score(*features(t, n)) for t, n in zip(batch["text"], batch["n_chars"])]})
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", _length(docs)).mapInPandas(score, f"doc_id {kind}, quality double")
