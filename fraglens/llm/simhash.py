"""Near-duplicate documents by SimHash fingerprints and a self-join of the binary trie over them."""

from __future__ import annotations

from itertools import islice, repeat
from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from fraglens.llm.components import connected_components, local_roots
from fraglens.session import persist_table, ship_package

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16
COMPARE_DIRECTLY = 16
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text, as a signed integer.

    A-Z are lower-cased and words are split at ASCII white space. Every shingle of ``shingle_words``
    words counts, repeats included; a shorter text is one shingle. Null and blank texts give zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(width))))
    ones, total = np.zeros(64, np.int64), 0
    while digests := b"".join(map(xxh64_digest, islice(shingles, SHINGLES_AT_ONCE), repeat(HASH_SEED))):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int32)
        total += len(bits)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def trie_links(left: np.ndarray, right: np.ndarray, max_distance: int, equal_bits: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of pairs left[i], right[j] that differ in at most ``max_distance`` bits.

    Both arrays are sorted and distinct, so a trie node is a range of positions. Pairs of nodes descend
    together, one bit a step; a pair whose paths already differ in more bits than allowed is dropped,
    and a pair with few fingerprints left below it is compared directly. All pairs whose first
    ``equal_bits`` bits agree are found; others need not be.
    """
    found = [(np.empty(0, np.int64),) * 2]
    whole = [np.array([x]) for x in (0, len(left), 0, len(right), 0)]
    todo = [(63, whole)] if len(left) and len(right) else []
    while todo:
        bit, nodes = todo.pop()
        a0, a1, b0, b1, differ = nodes
        direct = (a1 - a0) * (b1 - b0) <= COMPARE_DIRECTLY
        found.append(_compare(left, right, *(x[direct] for x in nodes[:4]), max_distance))
        a0, a1, b0, b1, differ = (x[~direct] for x in nodes)
        if not len(a0):
            continue
        a, b = _middle(left, a0, a1, bit), _middle(right, b0, b1, bit)
        below = [np.concatenate(x) for x in zip(
            (a0, a, b0, b, differ), (a, a1, b, b1, differ), (a0, a, b, b1, differ + 1), (a, a1, b0, b, differ + 1))]
        allowed = 0 if bit >= 64 - equal_bits else max_distance
        keep = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= allowed)
        below = [x[keep] for x in below]
        todo += [(bit - 1, [x[k:k + PAIRS_AT_ONCE] for x in below]) for k in range(0, len(below[0]), PAIRS_AT_ONCE)]
    return tuple(np.concatenate(x) for x in zip(*found))


def _middle(prints: np.ndarray, start: np.ndarray, end: np.ndarray, bit: int) -> np.ndarray:
    """Where, in each node's range, the fingerprints with ``bit`` set begin."""
    above = np.uint64((1 << 64) - (1 << (bit + 1)))
    return np.clip(np.searchsorted(prints, (prints[start] & above) | np.uint64(1 << bit)), start, end)


def _compare(left, right, a0, a1, b0, b1, max_distance):
    counts = (a1 - a0) * (b1 - b0)
    node = np.repeat(np.arange(len(counts)), counts)
    k = np.arange(len(node)) - np.repeat(np.cumsum(counts) - counts, counts)
    width = (b1 - b0)[node]
    i, j = a0[node] + k // width, b0[node] + k % width
    near = np.bitwise_count(left[i] ^ right[j]) <= max_distance
    return i[near], j[near]


def _subtree_links(max_distance: int):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("bits", key=lambda x: x.to_numpy().view(np.uint64), ignore_index=True)
        prints, node = rows["bits"].to_numpy().view(np.uint64), rows["node"].to_numpy()
        first = np.flatnonzero(~rows["second"].to_numpy())
        second = np.flatnonzero(rows["second"].to_numpy())
        second = second if len(second) else first
        i, j = trie_links(prints[first], prints[second], max_distance, 64 // (max_distance + 1))
        root = local_roots(len(node), first[i], second[j])
        linked = np.flatnonzero(root != np.arange(len(node)))
        return pd.DataFrame({"a": node[linked], "b": node[root[linked]]})
    return links


def linked_fingerprints(nodes: DataFrame, max_distance: int, subtree_rows: int = 1 << 13) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``max_distance`` bits.

    ``nodes`` has one row per distinct fingerprint: ``node`` (long) and ``bits`` (long). Of
    ``max_distance`` + 1 equal stretches of bits, two linked fingerprints agree in one at least. So there is
    a trie for each stretch, which starts with it and goes on around the fingerprint, and each pair is found
    below a node that both share. Subtrees of about ``subtree_rows`` fingerprints are tasks. A much larger
    one, as many near copies make, is dealt into parts, and each pair of parts is a task. A task returns
    links that span its groups, not every pair.
    """
    ship_package(nodes.sparkSession)
    stretch = 64 // (max_distance + 1)
    depth = min(stretch, max(1, ceil(log2(max(1, nodes.count()) / subtree_rows))))
    turned = [F.col("bits"), *(F.shiftleft("bits", k * stretch).bitwiseOR(F.shiftrightunsigned("bits", 64 - k * stretch))
                               for k in range(1, max_distance + 1))]
    placed = nodes.select("node", F.posexplode(F.array(*turned)).alias("trie", "bits")).withColumn(
        "prefix", F.shiftrightunsigned("bits", 64 - depth))
    parts = placed.groupBy("trie", "prefix").agg(F.ceil(F.count("*") / (4 * subtree_rows)).cast("int").alias("parts"))
    dealt = (placed.join(parts, ["trie", "prefix"]).withColumn("part", F.expr("cast(pmod(hash(node), parts) as int)"))
             .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)"))))
    task = F.struct("trie", "prefix", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    return (dealt.select(task.alias("task"), "node", "bits", (F.col("part") > F.col("other")).alias("second"))
            .groupBy("task").applyInPandas(_subtree_links(max_distance), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest doc_id that can be reached
    over fingerprints at most ``max_distance`` bits apart. Null, empty and blank texts share the
    fingerprint zero and are linked like any other. Repeated rows stay; a row without doc_id gets no
    component. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    print_of = F.pandas_udf(lambda texts: texts.map(lambda x: fingerprint(x if isinstance(x, str) else None, shingle_words)).astype("int64"), "long")
    prints = persist_table(docs.select("doc_id", print_of("text").alias("fingerprint")), "fingerprints")
    nodes = persist_table(prints.where("doc_id is not null").groupBy("fingerprint")
                          .agg(F.min("doc_id").alias("node")).withColumnRenamed("fingerprint", "bits"), "distinct_fingerprints")
    component = connected_components(linked_fingerprints(nodes, max_distance))
    groups = nodes.join(component, "node", "left").select(
        F.col("bits").alias("fingerprint"), F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group, all columns unchanged.

    Of rows that repeat a doc_id one stays. Rows without doc_id cannot be linked and stay.
    """
    groups = persist_table(near_duplicates(docs, shingle_words, max_distance), "near_duplicates")
    extra = groups.where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(extra, "doc_id", "left_anti").select(*docs.columns)
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    return (kept.join(repeated, "doc_id", "left_anti").select(*docs.columns)
            .unionByName(kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])))
