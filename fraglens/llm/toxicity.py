"""Toxicity scores from the nearest labelled examples."""

from __future__ import annotations

import pickle
import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import compress, decompress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from fraglens.llm.examples import labelled_sample
from fraglens.session import persist_table, ship_package

MOST_EXAMPLES = 12_000
MOST_WORDS = 4_000_000
TELLING_CHI_SQUARE = 20.0
COMMON_SHARE = 1 / 16
FEW_EXAMPLES = 256
NEIGHBOURS = 50
LEAST_VOTE = 0.02
EVIDENCE = 10
BLOCK = 64
FIRST_BLOCKS = 8
TEXTS_AT_ONCE = 64
WORD = re.compile(r"\w+")


def word_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the different lower-case words of a whole text, and how often each occurs; none for null."""
    found = Counter(WORD.findall(text.lower()) if isinstance(text, str) else [])
    digests = b"".join(map(xxh3_64_digest, "\n".join(found).encode("utf-8", "surrogatepass").split(b"\n"))) if found else b""
    return np.frombuffer(digests, ">i8").astype(np.int64), np.fromiter(found.values(), np.int32, len(found))


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of several half-open ranges in a row, and the size of each range."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()), sizes


def _alike(rows: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Order in which similar rows stand together: halved along the widest direction down to single blocks."""
    if len(order) <= BLOCK or not rows.shape[1]:
        return order
    part = rows[order] - rows[order].mean(axis=0)
    spread = part.T @ part
    widest = spread[spread.diagonal().argmax()]
    for _ in range(8):
        widest = spread @ (widest / max(np.linalg.norm(widest), 1e-30))
    order = order[np.argsort(part @ widest, kind="stable")]
    half = -(-len(order) // BLOCK) // 2 * BLOCK
    return np.concatenate([_alike(rows, order[:half]), _alike(rows, order[half:])])


class ExampleIndex:
    """Inverted index over TF-IDF vectors of labelled examples, cut into blocks with maximum weights.

    Words are known by a 64-bit hash. Every word is indexed. Examples with similar common words, as
    those of one language, stand together, so that many blocks have low maxima for any one query. Terms of
    many examples would be in every block, so their part of the cosines is computed for all examples at
    once and enters the bounds exactly, as does that of terms of few examples.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, sizes: np.ndarray, words: np.ndarray, counts: np.ndarray, neighbours: int = NEIGHBOURS):
        """Examples by ``ids`` and ``labels``; each has as many of the ``words`` and their ``counts`` as ``sizes`` says."""
        self.neighbours = neighbours
        self.words, terms = np.unique(words, return_inverse=True)
        at = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
        self._file(ids, labels, terms, at, counts)
        order = _alike(self.rows.T.astype(np.float32), np.argsort(ids, kind="stable"))
        place = np.empty(len(ids), np.int32)
        place[order] = np.arange(len(ids))
        at = place[at]
        filed = np.lexsort((at, terms))
        found = ids[order], labels[order], terms[filed], at[filed], counts[filed]
        self._file(*found)
        self.packed = compress(pickle.dumps((self.words, neighbours, *map(_smallest, found))), 1)
        self.rate = (labels.sum() + 0.5) / (len(labels) + 1)

    def telling(self, terms: np.ndarray, own_label: int | None = None) -> np.ndarray:
        """Which terms depend on the label, by their chi-square statistic; if wanted without one example that has them."""
        out = own_label is not None
        n, all_toxic = len(self.ids) - out, self.labels.sum() - (own_label or 0)
        spread, toxic = self.spread[terms] - out, self.toxic[terms] - (own_label or 0)
        split = spread * (n - spread) * all_toxic * (n - all_toxic)
        return n * (n * toxic - spread * all_toxic) ** 2 > TELLING_CHI_SQUARE * split

    def _file(self, ids: np.ndarray, labels: np.ndarray, terms: np.ndarray, at: np.ndarray, counts: np.ndarray) -> None:
        """Lay out the weights: common terms as full rows, the others by term, and by block with maxima unless few have them."""
        self.ids, self.labels = ids, labels.astype(np.float64)
        self.spread = np.bincount(terms, minlength=len(self.words)).astype(np.float64)
        self.toxic = np.bincount(terms, self.labels[at], len(self.words))
        self.worth, self.unseen = np.log(1 + len(ids) / self.spread), np.log(1 + len(ids))
        self.tells = self.telling(np.arange(len(self.words)))
        self.common = np.full(len(self.words), -1, np.int32)
        common = np.flatnonzero(self.spread > len(ids) * COMMON_SHARE)
        self.common[common] = np.arange(len(common))
        weights = (1 + np.log(counts)) * self.worth[terms]
        weights /= np.sqrt(np.bincount(at, weights ** 2, len(ids)))[at]
        self.blocks, row = -(-len(ids) // BLOCK), self.common[terms]
        self.rows = np.zeros((self.common.max(initial=-1) + 1, self.blocks * BLOCK))
        self.rows[row[row >= 0], at[row >= 0]] = weights[row >= 0]
        order = np.flatnonzero(row < 0)
        order = order[np.argsort(terms[order], kind="stable")]
        terms, self.at, self.weight = terms[order], at[order], weights[order]
        self.term_start = np.searchsorted(terms, np.arange(len(self.words) + 1))
        middle = np.flatnonzero(np.diff(self.term_start) > FEW_EXAMPLES)
        self.middle = np.full(len(self.words), -1, np.int32)
        self.middle[middle] = np.arange(len(middle))
        cell, row = terms.astype(np.int64) * self.blocks + self.at // BLOCK, self.middle[terms]
        self.cell_start = np.searchsorted(cell, middle[:, None] * self.blocks + np.arange(self.blocks + 1)).astype(np.int32)
        self.highest = np.zeros((len(middle), self.blocks))
        np.maximum.at(self.highest, (row[row >= 0], self.at[row >= 0] // BLOCK), self.weight[row >= 0])

    def _vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Terms and weights of a text; words that no example has add to its length only."""
        words, counts = word_counts(text)
        terms = np.minimum(np.searchsorted(self.words, words), max(len(self.words) - 1, 0))
        known = self.words[terms] == words if len(self.words) else np.zeros(len(words), bool)
        weights = (1 + np.log(counts)) * np.where(known, self.worth[terms] if len(self.words) else 0, self.unseen)
        return terms[known], weights[known] / max(np.sqrt(weights @ weights), 1e-300)

    def nearest(self, texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and cosines of the examples nearest to each text that share a word with it; ties to the smaller id."""
        for best, cosine, _ in self._nearest([self._vector(t) for t in texts]):
            yield self.ids[best], cosine

    def _nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]], without: Iterable[int] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Nearest examples of each vector, their cosines and the part of those that telling words make; if wanted without one example each."""
        common = np.zeros((len(vectors), len(self.rows)))
        for k, (terms, weights) in enumerate(vectors):
            row = self.common[terms]
            common[k, row[row >= 0]] = weights[row >= 0]
        for (terms, weights), scores, left_out in zip(vectors, common @ self.rows, without or [-1] * len(vectors)):
            rare = self.common[terms] < 0
            best, cosine = self._search(terms[rare], weights[rare], scores, left_out)
            tell = self.tells[terms] if left_out < 0 else self.telling(terms, int(self.labels[left_out]))
            told = np.zeros(len(best))
            if tell.any():
                some = terms[tell & rare]
                told += self._products(self.term_start[some], self.term_start[some + 1], weights[tell & rare])[best]
                told += weights[tell & ~rare] @ self.rows[np.ix_(self.common[terms[tell & ~rare]], best)]
            yield best, cosine, told

    def _search(self, terms: np.ndarray, weights: np.ndarray, scores: np.ndarray, without: int) -> tuple[np.ndarray, np.ndarray]:
        """Add the other terms to the scores of the common ones, block by block.

        Blocks are visited by falling bound, first a few and then all that can hold a nearer example.
        """
        few = self.middle[terms] < 0
        scores = scores + self._products(self.term_start[terms[few]], self.term_start[terms[few] + 1], weights[few])
        rows, weights = self.middle[terms[~few]], weights[~few]
        starts, bound = self.cell_start[rows], scores.reshape(-1, BLOCK).max(axis=1) + weights @ self.highest[rows]
        order = np.argsort(-bound, kind="stable")
        best, cosine = np.empty(0, np.int64), np.empty(0)
        for now in (order[:FIRST_BLOCKS], order[FIRST_BLOCKS:]):
            worst = cosine[-1] - 1e-12 if len(best) == self.neighbours else 0.0
            now = np.sort(now[(bound[now] > 0) & (bound[now] >= worst)])
            total = scores + self._products(starts[:, now].ravel(), starts[:, now + 1].ravel(), np.repeat(weights, len(now)))
            hit = (now[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            hit = hit[(total[hit] > 0) & (total[hit] >= worst) & (hit != without)]
            best, cosine = np.concatenate([best, hit]), np.concatenate([cosine, total[hit].round(12)])
            if len(best) > self.neighbours:
                near = cosine >= np.partition(cosine, -self.neighbours)[-self.neighbours]
                best, cosine = best[near], cosine[near]
            nearest = np.lexsort((self.ids[best], -cosine))[:self.neighbours]
            best, cosine = best[nearest], cosine[nearest]
        return best, cosine

    def _products(self, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """For each position the sum of its filed weights in the given stretches, times the weight of each stretch."""
        found, sizes = _ranges(starts, ends)
        return np.bincount(self.at[found], np.repeat(weights, sizes) * self.weight[found], self.rows.shape[1])

    def _vote(self, best: np.ndarray, cosine: np.ndarray, told: np.ndarray) -> tuple[float, list[int]]:
        """Share of toxic neighbours, drawn towards the overall rate, and the ids of those that count most.

        Near ones count more, and so do those that are near because of telling words.
        """
        worth = (LEAST_VOTE + told / cosine) / (1.1 - np.minimum(cosine, 1))
        first = np.lexsort((self.ids[best], -worth))[:EVIDENCE]
        return float((worth @ self.labels[best] + self.rate) / (worth.sum() + 1)), self.ids[best[first]].tolist()

    def left_out_votes(self, block: int) -> Iterator[tuple[int, float, float | None]]:
        """Id, label and vote of each example of a block, judged by the others; no vote without neighbours."""
        places = range(block * BLOCK, min((block + 1) * BLOCK, len(self.ids)))
        inside = np.flatnonzero(self.at // BLOCK == block)
        rare = np.searchsorted(self.term_start, inside, "right") - 1
        common = np.flatnonzero(self.common >= 0)
        vectors = []
        for place in places:
            mine, row = self.at[inside] == place, self.rows[:, place]
            vectors.append((np.concatenate([common[row > 0], rare[mine]]), np.concatenate([row[row > 0], self.weight[inside[mine]]])))
        for place, (best, cosine, told) in zip(places, self._nearest(vectors, places)):
            yield int(self.ids[place]), float(self.labels[place]), self._vote(best, cosine, told)[0] if len(best) else None

    def votes(self, texts: Iterable[str | None]) -> Iterator[tuple[float | None, list[int]]]:
        """Vote and evidence for each text; no vote where no example shares a word with it."""
        texts = list(texts)
        for k in range(0, len(texts), TEXTS_AT_ONCE):
            for found in self._nearest([self._vector(t) for t in texts[k:k + TEXTS_AT_ONCE]]):
                yield self._vote(*found) if len(found[0]) else (None, [])


def _smallest(x: np.ndarray) -> np.ndarray:
    """The same whole numbers in the smallest type that holds them."""
    return x if x.min(initial=0) < 0 else x.astype(np.min_scalar_type(x.max(initial=0)))


def _unpacked(packed: bytes) -> ExampleIndex:
    index = ExampleIndex.__new__(ExampleIndex)
    index.words, index.neighbours, ids, *found = pickle.loads(decompress(packed))
    index._file(ids.astype(np.int64), *(x.astype(np.int32) for x in found))
    index.rate = (index.labels.sum() + 0.5) / (len(index.ids) + 1)
    return index


@dataclass
class FittedExamples:
    """A packed index and the fit of its votes to the labels.

    Each task lays the index out for itself and lets it go at its end, so that none stays behind in a worker that Spark uses again.
    """

    packed: bytes
    slope: float
    offset: float
    unknown: float

    def score(self, batches: Iterator[pd.Series]) -> Iterator[tuple[list[float], list[list[int]]]]:
        """For each batch of texts the probabilities that they are toxic, and the ids of the examples that say so."""
        index = _unpacked(self.packed)
        for texts in batches:
            votes, evidence = zip(*index.votes(texts)) if len(texts) else ((), ())
            yield [self.unknown if v is None else float(1 / (1 + np.exp(-(self.slope * np.log(v / (1 - v)) + self.offset)))) for v in votes], list(evidence)


def calibrated(votes: np.ndarray, labels: np.ndarray, rate: float) -> tuple[float, float, float]:
    """Slope and offset that fit votes of left-out examples to their labels by logistic regression, and the rate among those without a vote."""
    known = ~np.isnan(votes)
    fit, unknown = np.array([1.0, 0.0]), float((labels[~known].sum() + rate) / ((~known).sum() + 1))
    if known.any():
        x = np.stack([np.log(votes[known] / (1 - votes[known])), np.ones(known.sum())], 1)
        for _ in range(20):
            p = 1 / (1 + np.exp(-x @ fit))
            pull = 0.5 * (fit - [1.0, 0.0])
            fit = fit - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(2), x.T @ (p - labels[known]) + pull)
    return (*map(float, np.clip(fit, [0.1, -5], [5, 5])), unknown)


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        words, counts = zip(*map(word_counts, batch["text"])) if len(batch) else ((), ())
        yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "words": words, "counts": counts})


def _build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row with the packed index over all examples."""
    parts = [(b["doc_id"].to_numpy(), b["label"].to_numpy(), b["words"].map(len).to_numpy(),
              np.concatenate([np.empty(0, np.int64), *b["words"]]), np.concatenate([np.empty(0, np.int32), *b["counts"]])) for b in batches]
    columns = zip(*parts) if parts else [[np.empty(0, kind)] for kind in (np.int64, np.int32, np.int64, np.int64, np.int32)]
    index = ExampleIndex(*map(np.concatenate, columns))
    yield pd.DataFrame({"packed": [index.packed], "blocks": index.blocks, "rate": index.rate})


def fit_examples(docs: DataFrame, labels: DataFrame, label: str = "toxic", most_examples: int = MOST_EXAMPLES, most_words: int = MOST_WORDS) -> FittedExamples:
    """Index of labelled documents over all their words.

    The sample is bounded by ``most_examples`` documents and ``most_words`` different words, summed over documents;
    both are taken in the order of a hash of the id. Copies count as often as they occur. Without labels every text gets the overall rate.
    One task builds the index of this bounded sample; the driver only passes it on.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = persist_table(labelled_sample(docs, labels, label, most_examples, "text").mapInPandas(
        _count_words, "doc_id long, label int, words array<long>, counts array<int>").withColumn("turn", F.xxhash64("doc_id")), "example_words")
    held = Window.orderBy("turn", "doc_id").rowsBetween(Window.unboundedPreceding, 0)  # over one short row per example
    last = rows.select("turn", "doc_id", F.size("words").alias("n")).withColumn("n", F.sum("n").over(held)).where(F.col("n") <= most_words).agg(F.max("turn")).first()[0]
    kept = rows.where("false" if last is None else F.col("turn") <= last).drop("turn")
    built = kept.coalesce(1).mapInPandas(_build, "packed binary, blocks int, rate double").first()
    packed = bytes(built["packed"]) if built else next(_build(iter(())))["packed"][0]

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = _unpacked(packed)
        for batch in batches:
            for block in batch["id"]:
                yield pd.DataFrame(index.left_out_votes(block), columns=["doc_id", "label", "vote"]).astype({"vote": float})
    votes = spark.range(built["blocks"] if built else 0).mapInPandas(judge, "doc_id long, label double, vote double").toPandas().sort_values(["doc_id", "label", "vote"])
    return FittedExamples(packed, *calibrated(votes["vote"].to_numpy(), votes["label"].to_numpy(), built["rate"] if built else 0.5))


def score_toxicity(docs: DataFrame, examples: FittedExamples) -> DataFrame:
    """``doc_id``, ``toxicity`` (0 to 1) and ``evidence`` (ids of the nearest examples) of every row.

    Whole texts are scored, and nothing but the text. Null and empty texts, and texts that share no
    word with any example, get the rate of toxic examples among such texts and no evidence.
    """
    ship_package(docs.sparkSession)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = deque()

        def texts() -> Iterator[pd.Series]:
            for batch in batches:
                ids.append(batch["doc_id"])
                yield batch["text"]
        for scores, evidence in examples.score(texts()):
            yield pd.DataFrame({"doc_id": ids.popleft(), "toxicity": scores, "evidence": evidence})
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(score, f"doc_id {kind}, toxicity double, evidence array<long>")


def drop_toxic(docs: DataFrame, examples: FittedExamples, least: float = 0.3) -> DataFrame:
    """The documents whose toxicity is below ``least``, all columns unchanged; null texts are scored as empty."""
    ship_package(docs.sparkSession)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from (pd.Series(scores, dtype="float64") for scores, _ in examples.score(batches))
    return docs.where(F.pandas_udf(score, "double")("text") < least)
