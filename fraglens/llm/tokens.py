"""Sampled SentencePiece segmentations without replacement, and decoding.

The segmentations of a text form a lattice. Each gets its log probability plus Gumbel noise, and the k best
by that sum are a sample of k distinct segmentations. They are found best first: a set of segmentations
that share their first pieces has a maximum that can be drawn without listing the set, so the search only
opens the set that holds the next best one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fraglens.session import ship_package

SPACE = "▁"
CHARS_AT_ONCE = 1 << 20
STEP = np.uint64(0x9E3779B97F4A7C15)
NEVER = -np.inf
USUAL = 256
STEPS_FIRST = 256
MOST_NOISE = 38.0


def default_model() -> str:
    """The byte-pair SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def uniform(seeds: np.ndarray) -> np.ndarray:
    """A number between 0 and 1 for each 64-bit seed, by the finaliser of SplitMix64."""
    x = seeds.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(np.float64) * 2.0 ** -53 + 2.0 ** -54


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, one after the other."""
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


class Vocabulary:
    """Pieces of a SentencePiece model with log probabilities, held as a trie of sorted edges.

    A unigram model states its probabilities. The scores of a byte-pair model only order its pieces, so
    these get probabilities by Zipf's law. Characters without a piece are spelt in byte pieces.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids]
        pieces = [model.id_to_piece(i).replace(SPACE, " ") for i in ids]
        self.byte_ids = np.zeros(256, np.int64)
        spelt = [b""] * len(pieces)
        for i in ids:
            if model.is_byte(i):
                self.byte_ids[int(pieces[i][1:-1], 16)] = i
                spelt[i] = bytes([int(pieces[i][1:-1], 16)])
            elif not special[i]:
                spelt[i] = pieces[i].encode()
        self.sizes = np.array([len(x) for x in spelt])
        self.starts, self.bytes = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(spelt), np.uint8)
        usual = [i for i in ids if not special[i] and not model.is_byte(i)]
        scores = np.array([model.get_score(i) for i in usual])
        if len(scores) and scores[scores > -1e8].min(initial=0) < -100:
            scores = -np.log(np.arange(2, len(usual) + 2)) - np.log(np.log(len(usual) + 2))
        self.byte_score = scores.min(initial=-10.0) - 1
        whole = any(re.search(r"(?s)[^ ] |\n.|.\n", pieces[i]) for i in usual)
        self.units = re.compile(r"(?s).+" if whole else r"\n| *[^ \n]+| +")
        edges, self.piece, self.score = {}, [-1], [0.0]
        for i, score in zip(usual, scores.tolist()):
            node = 0
            for c in pieces[i]:
                node = edges.setdefault((node, ord(c)), len(edges) + 1)
            self.piece += [-1] * (len(edges) + 1 - len(self.piece))
            self.score += [0.0] * (len(edges) + 1 - len(self.score))
            self.piece[node], self.score[node] = i, score
        self.piece, self.score = np.array(self.piece), np.array(self.score)
        keys = sorted((node << 21 | c, to) for (node, c), to in edges.items())
        self.edges, self.to = (np.array(x, np.int64) for x in zip(*keys))
        self.usual = np.zeros((len(self.piece), USUAL), np.min_scalar_type(len(self.piece)))
        node, code = self.edges >> 21, self.edges & (1 << 21) - 1
        self.usual[node[code < USUAL], code[code < USUAL]] = self.to[code < USUAL]

    def step(self, node: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The trie nodes one character on, or 0; the edges of usual characters stand in a table."""
        to = self.usual[node, np.minimum(codes, USUAL - 1)].astype(np.int64)
        if len(rare := np.flatnonzero(codes >= USUAL - 1)):
            keys = node[rare] << 21 | codes[rare]
            place = np.minimum(np.searchsorted(self.edges, keys), len(self.edges) - 1)
            to[rare] = np.where(self.edges[place] == keys, self.to[place], 0)
        return to

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 bytes that piece ids stand for, without the space put before every text."""
        return self.bytes[ranges(self.starts[ids], self.sizes[ids])].tobytes()[1:]


class Lattice:
    """All segmentations of some distinct units of text; no piece crosses from one unit to the next.

    An option is a piece that may come next at a position. Options lie together by position, each with its
    probability given that the position is reached.
    """

    def __init__(self, vocabulary: Vocabulary, units: list[str]):
        codes = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        sizes = np.array([len(u) for u in units], np.int64)
        self.start = np.cumsum(sizes) - sizes
        left = np.repeat(self.start + sizes, sizes) - np.arange(len(codes))
        at, length, found = np.arange(len(codes)), 1, []
        node = vocabulary.step(np.zeros(len(codes), np.int64), codes)
        known = np.zeros(len(codes), bool)
        while len(at := at[alive := node > 0]):
            node = node[alive]
            real = vocabulary.piece[node] >= 0
            found.append((at[real], np.full(real.sum(), length), vocabulary.piece[node[real]], vocabulary.score[node[real]]))
            if length == 1:
                known[at[real]] = True
            inside = left[at] > length
            at, node = at[inside], node[inside]
            node = vocabulary.step(node, codes[at + length])
            length += 1
        spelt = np.flatnonzero(~known)
        bytes_of = 1 + (codes[spelt] > 0x7F) + (codes[spelt] > 0x7FF) + (codes[spelt] > 0xFFFF)
        found.append((spelt, np.ones(len(spelt), np.int64), -1 - codes[spelt], bytes_of * vocabulary.byte_score))
        self.count = sum(np.bincount(f[0], minlength=len(codes)) for f in found)
        order = np.argsort(left.astype(np.uint16) if left.max(initial=0) < 1 << 16 else left, kind="stable")
        self.options = np.empty(len(codes), np.int64)
        self.options[order] = np.cumsum(self.count[order]) - self.count[order]
        free, size = self.options.copy(), int(self.count.sum())
        at, length, piece, score = (np.empty(size, t) for t in (np.int64, np.int64, np.int64, np.float64))
        for where, *values in reversed(found):  # longer pieces first
            slot = free[where]
            free[where] += 1
            at[slot] = where
            for column, value in zip((length, piece, score), values):
                column[slot] = value
        odd = {int(p): vocabulary.byte_ids[list(chr(-1 - p).encode())] for p in np.unique(piece[piece < 0])}
        self.spelt, self.spelt_at, self.spelt_size = [piece], np.arange(len(piece)), np.ones(len(piece), np.int64)
        free = len(piece)
        for p, ids in odd.items():
            self.spelt_at[piece == p], self.spelt_size[piece == p] = free, len(ids)
            self.spelt.append(ids)
            free += len(ids)
        self.spelt = np.concatenate(self.spelt)
        self.at, self.next, self.over = at, at + length, left[at] == length
        total = np.zeros(len(codes) + 1)
        weight = np.empty(len(at))
        bounds = np.cumsum(np.bincount(left, self.count, left.max(initial=0) + 1)).astype(np.int64)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if a == b:
                continue
            here = at[a:b]
            first = np.flatnonzero(np.diff(here, prepend=-1))
            ahead = score[a:b] + np.where(self.over[a:b], 0, total[self.next[a:b]])
            counts = np.diff(first, append=b - a)
            top = np.maximum.reduceat(ahead, first)
            part = np.exp(ahead - np.repeat(top, counts))
            sums = np.add.reduceat(part, first)
            total[here[first]] = top + np.log(sums)
            weight[a:b] = part / np.repeat(sums, counts)
        self.weight = weight
        first, counts = self.options[order], self.count[order]
        total = np.cumsum(weight)
        self.below = total - np.repeat(total[first] - weight[first], counts)
        self.below[first + counts - 1] = 2.0
        with np.errstate(divide="ignore"):
            self.log, self.log_rest = np.log(weight), np.log1p(-np.minimum(weight, 1))
        self.log_rest[first[counts == 1]] = NEVER

    def ids(self, path: np.ndarray) -> np.ndarray:
        """Piece ids of options; a character without a piece gives the pieces of its bytes."""
        return self.spelt[ranges(self.spelt_at[path], self.spelt_size[path])]

    def draw(self, at: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """An option at each position, drawn by its probability."""
        option = self.options[at]
        wrong = np.flatnonzero(chance >= self.below[option])
        while len(wrong):
            option[wrong] += 1
            wrong = wrong[chance[wrong] >= self.below[option[wrong]]]
        return option

    def walk(self, at: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Options drawn from each position to the end of its unit, and how many there are for each."""
        active, steps, counts = np.arange(len(at)), [], np.zeros(len(at), np.int64)
        while len(active):
            seeds = seeds + STEP
            option = self.draw(at, uniform(seeds))
            steps.append((active, option))
            counts[active] += 1
            more = ~self.over[option]
            active, at, seeds = active[more], self.next[option[more]], seeds[more]
        starts, path = np.cumsum(counts) - counts, np.empty(counts.sum(), np.int64)
        for k, (who, option) in enumerate(steps):
            path[starts[who] + k] = option
        return path, counts


class Search:
    """Best-first search for the distinct segmentations of one text.

    A branch is the set of segmentations that follow a found one up to some step and then differ. Its best
    perturbed score is drawn from a Gumbel distribution cut off at the score of the set it is part of.
    """

    def __init__(self, lattice: Lattice, starts: np.ndarray, seed: int, count: int):
        self.lattice, self.starts, self.seed, self.count = lattice, starts, seed % (1 << 64), count
        self.best = float(-np.log(-np.log(uniform(np.array([self.seed], np.uint64))[0])))
        self.paths, self.before, self.branches, self.scores = [], [], [], []
        self.taken: dict[tuple[int, int], list[int]] = {}
        self.at = None

    def _seeds(self, count: int, purpose: int) -> np.ndarray:
        base = (self.seed ^ (2 * len(self.paths) + purpose + 1) * 0x2545F4914F6CDD1D) % (1 << 64)
        return np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95) ^ np.uint64(base)

    def _others(self, path: int, step: int) -> np.ndarray:
        """Options not yet taken where a path makes a step."""
        used = [int(self.paths[path][step]), *self.taken.get((path, step), [])]
        at = self.lattice.at[used[0]]
        first = int(self.lattice.options[at])
        return np.array([k for k in range(first, first + int(self.lattice.count[at])) if k not in used], np.int64)

    def open(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first steps of the next segmentation, and from where and with which seeds to draw the rest."""
        kept, starts = np.empty(0, np.int64), self.starts
        if self.at:
            path, step = self.at
            others = self._others(path, step)
            below = np.cumsum(self.lattice.weight[others])
            chance = uniform(self._seeds(1, 0) + STEP)[0] * below[-1]
            option = others[min(np.searchsorted(below, chance, "right"), len(others) - 1)]
            self.taken.setdefault(self.at, []).append(int(option))
            steps = self.paths[path][:step]
            kept, starts = np.append(steps, option), starts[self.lattice.over[steps].sum() + 1:]
            if not self.lattice.over[option]:
                starts = np.append(self.lattice.next[option], starts)
        return kept, starts, self._seeds(len(starts), 0)

    def add(self, kept: np.ndarray, rest: np.ndarray) -> None:
        """Record the segmentation that was drawn, and the branches that leave it."""
        path = np.concatenate([kept, rest])
        scores = self.lattice.log[path]
        before = np.cumsum(scores) - scores
        branches = self._leave(path, before, len(kept))
        if self.at:
            old, step = self.at
            others = self._others(old, step)
            left = np.log(self.lattice.weight[others].sum()) + self.before[old][step] if len(others) else NEVER
            self.branches[old][step] = self._cut(np.array([left]), uniform(self._seeds(1, 1) - STEP))[0]
        self.paths.append(path)
        self.before.append(before)
        self.branches.append(branches)
        self.scores.append(float(scores.sum()))
        tops = [(b.max(initial=NEVER), k) for k, b in enumerate(self.branches)]
        self.best, k = max(tops)
        self.at = (k, int(self.branches[k].argmax())) if self.best > NEVER else None

    def _leave(self, path: np.ndarray, before: np.ndarray, kept: int) -> np.ndarray:
        """Best scores of the branches after the kept steps, as many steps as can matter.

        Scores exceed the log probability of their branch by ``MOST_NOISE`` at most and that falls from step
        to step, so later branches cannot be among the ``count`` + 1 best once enough are better than that.
        """
        end = kept + STEPS_FIRST
        while True:
            steps = slice(kept, min(end, len(path)))
            best = self._cut(before[steps] + self.lattice.log_rest[path[steps]], uniform(self._seeds(len(path[steps]), 1)))
            enough = np.partition(best, -self.count - 1)[-self.count - 1] if len(best) > self.count else NEVER
            if end >= len(path) or before[end] + MOST_NOISE < enough:
                return np.concatenate([np.full(kept, NEVER), best])
            end = kept + 4 * (end - kept)

    def _cut(self, mass: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """Gumbel numbers around ``mass`` that do not exceed the score of the set just opened."""
        with np.errstate(invalid="ignore"):
            return np.where(mass > NEVER, mass - np.log(np.exp(mass - self.best) - np.log(chance)), NEVER)

    def inclusion(self, score: float) -> float:
        """Log probability that a segmentation scores above the best one left out."""
        ahead = score - self.best
        return ahead if ahead < -30 else float(np.log(-np.expm1(-np.exp(min(ahead, 700)))))


def sample_segmentations(vocabulary: Vocabulary, texts: list[str | None], seeds: list[int], count: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text up to ``count`` distinct segmentations: piece ids, log probability, log inclusion probability."""
    units = [vocabulary.units.findall(f" {t}") if t else [] for t in texts]
    index = {u: k for k, u in enumerate(dict.fromkeys(chain.from_iterable(units)))}
    lattice = Lattice(vocabulary, list(index))
    searches = [Search(lattice, lattice.start[np.fromiter(map(index.__getitem__, u), np.int64, len(u))], s, count) for u, s in zip(units, seeds)]
    active = searches
    for _ in range(count):
        opened = [s.open() for s in active]
        if not opened:
            break
        path, counts = lattice.walk(np.concatenate([o[1] for o in opened]), np.concatenate([o[2] for o in opened]))
        ends = np.concatenate([[0], np.cumsum(counts)])[np.cumsum([0, *(len(o[1]) for o in opened)])]
        for search, (kept, _, _), a, b in zip(active, opened, ends[:-1], ends[1:]):
            search.add(kept, path[a:b])
        active = [s for s in active if s.at]
    return [[(lattice.ids(p), score, s.inclusion(score)) for p, score in zip(s.paths, s.scores)] for s in searches]


def encode(docs: DataFrame, model_path: str, samples: int = 2, seed: int = 0, copy: F.Column | None = None) -> DataFrame:
    """Distinct sampled segmentations of every text into pieces of a SentencePiece model.

    Takes ``doc_id`` and ``text`` and returns one row per document and sample: ``doc_id``, ``sample`` (from 1,
    best perturbed score first), ``tokens`` (piece ids), ``log_probability``, ``log_inclusion`` (log
    probability of being in a sample this size, given the best score left out) and ``restored`` (whether the
    tokens decode to the text exactly). Draws depend on the seed and the doc_id only; rows without doc_id use
    their text, and ``copy``, if given, makes the draws of repeated documents differ. Null and empty texts have one segmentation, without tokens; so short texts may give fewer
    than ``samples`` rows.

    ``model_path`` is read on the driver; the vocabulary is sent to the executors.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(Vocabulary(model_path))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.utf8_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)) // CHARS_AT_ONCE
            for part in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(sizes)) + 1):
                if len(part):
                    yield _encoded(shared.value, batch.slice(part[0], len(part)), samples)
    rows = docs.select("doc_id", "text", F.xxhash64(F.lit(seed), F.coalesce(F.xxhash64("doc_id"), F.xxhash64("text")), *([] if copy is None else [copy])).alias("seed"))
    return rows.mapInArrow(run, f"doc_id {kind}, sample int, tokens array<int>, log_probability double, log_inclusion double, restored boolean")


def _encoded(vocabulary: Vocabulary, batch: pa.RecordBatch, samples: int) -> pa.RecordBatch:
    texts = batch["text"].to_pylist()
    found = sample_segmentations(vocabulary, texts, batch["seed"].to_pylist(), samples)
    rows = [(k, n, *f) for k, fs in enumerate(found) for n, f in enumerate(fs, 1)]
    row, number, tokens, score, inclusion = zip(*rows)
    source = [(t or "").encode() for t in texts]
    lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, tokens)]), pa.int32()), pa.array(np.concatenate(tokens), pa.int32()))
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"].take(pa.array(row)), pa.array(number, pa.int32()), lists, pa.array(score, pa.float64()), pa.array(inclusion, pa.float64()),
         pa.array([vocabulary.decode(t) == source[k] for k, t in zip(row, tokens)])],
        ["doc_id", "sample", "tokens", "log_probability", "log_inclusion", "restored"])


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """All columns of ``encoded`` with ``tokens`` turned back into ``text``; null tokens give null."""
    spark = encoded.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(Vocabulary(model_path))
    text = F.pandas_udf(lambda rows: rows.map(
        lambda t: None if t is None else shared.value.decode(np.asarray(t, np.int64)).decode("utf-8", "replace")), "string")
    return encoded.select(*(text("tokens").alias("text") if c == "tokens" else F.col(c) for c in encoded.columns))
