"""Exact top-k search by inner product in a paged M-tree."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraglens.llm.vectors import usable
from fraglens.session import persist_table, ship_package

PAGE_ROWS = 1 << 11
QUERY_ROWS = 1 << 13
QUERIES_AT_ONCE = 256
MOST_ROUTES = 1 << 12
MORE_PAGES = 8
SLACK = 1e-6


def quantised(column: str, scale: int = 64) -> F.Column:
    """Each component x as floor(scale * x), computed in double precision and kept as a double."""
    return F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("double"))


class Directory:
    """Upper levels of the tree: routing objects with one page each, and inner nodes over groups of them.

    Inner products become distances by one more coordinate that gives every stored vector the norm of
    the longest one; a query gets zero there. The nearest vector is then the one with the best product.
    """

    def __init__(self, routes: np.ndarray, longest: float):
        self.routes, self.longest = routes, longest
        self.height = np.sqrt(np.maximum(longest - (routes ** 2).sum(1), 0))
        self.radius = np.full(len(routes), -np.inf)
        self.parts = np.ones(len(routes), np.int64)

    def add_inner_nodes(self) -> None:
        """Group the pages that hold vectors around some of their routing objects; each node covers all below it."""
        self.nodes = []
        used = np.flatnonzero(self.radius >= 0)
        centres = used[:ceil(len(used) ** 0.5)]
        if len(used):
            apart = self.distances(self.routes[used], stored=True, pages=centres)
            for k, centre in enumerate(centres):
                mine = apart.argmin(1) == k
                if mine.any():
                    self.nodes.append((centre, (apart[mine, k] + self.radius[used[mine]]).max() * (1 + SLACK) + SLACK, used[mine]))

    def bounds(self, rows: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each query how near a vector of each page can be, and the distance to its routing object.

        Infinite for pages beyond ``reach``; those below an inner node that is beyond it are not looked at.
        """
        nearest, distance = np.full((2, len(rows), len(self.routes)), np.inf)
        if self.nodes:
            centres = self.distances(rows, stored=False, pages=np.array([n[0] for n in self.nodes]))
            for k, (_, radius, pages) in enumerate(self.nodes):
                some = np.flatnonzero(centres[:, k] - radius <= reach)
                at = np.ix_(some, pages)
                distance[at] = self.distances(rows[some], stored=False, pages=pages)
                nearest[at] = np.maximum(distance[at] - self.radius[pages], 0)
        nearest[nearest > reach[:, None]] = np.inf
        return nearest, distance

    def distances(self, rows: np.ndarray, stored: bool, pages: np.ndarray | slice = slice(None)) -> np.ndarray:
        norms = (rows ** 2).sum(1)
        height = np.sqrt(np.maximum(self.longest - norms, 0)) if stored else np.zeros(len(rows))
        squares = (norms + height ** 2)[:, None] + self.longest - 2 * (rows @ self.routes[pages].T + height[:, None] * self.height[pages])
        return np.sqrt(np.maximum(squares, 0))

    def reach(self, rows: np.ndarray, worst: np.ndarray) -> np.ndarray:
        """Distance within which a vector must lie to score at least ``worst``."""
        return np.sqrt(np.maximum((rows ** 2).sum(1) + self.longest - 2 * worst, 0)) * (1 + SLACK) + SLACK


def _by_width(batch: pd.DataFrame) -> Iterator[tuple[int, pd.DataFrame, np.ndarray]]:
    for width, part in batch.groupby(batch["vector"].map(len)):
        for k in range(0, len(part), QUERIES_AT_ONCE * 4):
            chunk = part.iloc[k:k + QUERIES_AT_ONCE * 4]
            yield width, chunk, np.stack(chunk["vector"].to_numpy())


def _assign(tree: dict[int, Directory]):
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, chunk, rows in _by_width(batch):
                distance = tree[width].distances(rows, stored=True)
                page = distance.argmin(1)
                yield chunk.assign(width=width, page=page, to_parent=distance[np.arange(len(page)), page])
    return assign


def _visits(tree: dict[int, Directory], done: int, count: int):
    """The next ``count`` pages of each query by rising bound, after the first ``done``, as far as they can hold a better result."""
    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, chunk, rows in _by_width(batch[batch["vector"].map(len).isin(list(tree))]):
                node = tree[width]
                nearest, distance = node.bounds(rows, node.reach(rows, chunk["worst"].to_numpy()))
                order = np.argsort(nearest, axis=1, kind="stable")[:, done:done + count]
                query, place = np.nonzero(np.isfinite(np.take_along_axis(nearest, order, 1)))
                page = order[query, place]
                repeats = node.parts[page]
                part = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
                query, page = np.repeat(query, repeats), np.repeat(page, repeats)
                for k in range(0, len(query), QUERY_ROWS):
                    cut = slice(k, k + QUERY_ROWS)
                    yield chunk.iloc[query[cut]].assign(
                        width=width, page=page[cut], part=part[cut], to_parent=distance[query[cut], page[cut]])
    return visits


def _search_page(tree: dict[int, Directory], k: int):
    def search(queries: pd.DataFrame, page: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "node": [], "score": []}).astype("int64")]
        if len(queries) and len(page):
            page = page.sort_values("to_parent", ignore_index=True)
            queries = queries.sort_values("to_parent", ignore_index=True)
            stored, ids, parent = np.stack(page["vector"].to_numpy()), page["node"].to_numpy(), page["to_parent"].to_numpy()
            node = tree[stored.shape[1]]
            for start in range(0, len(queries), QUERIES_AT_ONCE):
                some = queries.iloc[start:start + QUERIES_AT_ONCE]
                rows, own = np.stack(some["vector"].to_numpy()), some["query_id"].to_numpy()
                reach, away = node.reach(rows, some["worst"].to_numpy()), some["to_parent"].to_numpy()
                low = np.searchsorted(parent, (away - reach).min())
                high = np.searchsorted(parent, (away + reach).max(), "right")
                by_id = low + np.argsort(ids[low:high])
                scores = rows @ stored[by_id].T
                scores[own[:, None] == ids[by_id]] = -np.inf
                best = _best(scores, k)
                score = np.take_along_axis(scores, best, 1)
                real = score > -np.inf
                found.append(pd.DataFrame({"query_id": np.broadcast_to(own[:, None], best.shape)[real],
                                           "node": ids[by_id][best][real], "score": score[real].astype(np.int64)}))
        return pd.concat(found)
    return search


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of each row's k highest scores; of equal scores the earlier columns."""
    count = scores.shape[1]
    if count <= k:
        return np.broadcast_to(np.arange(count), scores.shape)
    if np.abs(scores[np.isfinite(scores)]).max(initial=0) * count >= 2.0 ** 52:
        return np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return np.argpartition(np.arange(count) - scores * count, k - 1, axis=1)[:, :k]


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both tables have ``node`` (long) and ``vector`` (array of whole numbers as doubles; results are exact
    while products stay below 2**53). Returns ``query_id``, ``rank`` from 1, ``node`` and ``score``; ties
    go to the smaller node, and a query never finds its own node. With fewer than ``k`` others, all are
    returned. Null, empty and non-finite vectors take no part, and only vectors of equal length meet.
    Of rows that repeat a node, one counts.

    Stored vectors are dealt to the page of their nearest routing object, a bounded sample. Each query visits pages by
    rising lower bound, first one and then more each round. After a round its k-th score so far bounds how far a better
    vector can lie, which rules out inner nodes and pages by covering radius and, inside a page, vectors by distance to the
    routing object. A page is sent only to the blocks of queries that visit it.
    """
    ship_package(vectors.sparkSession)
    clean = lambda x: x.where(usable("vector") & F.col("node").isNotNull()).groupBy("node").agg(F.min("vector").alias("vector"))
    stored, queries = persist_table(clean(vectors), "vectors"), persist_table(clean(queries), "queries")
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    sizes = stored.groupBy(F.size("vector").alias("width")).agg(F.max(squares).alias("longest"), F.count("*").alias("n")).collect()
    routes = min(MOST_ROUTES, ceil(sum(s["n"] for s in sizes) / PAGE_ROWS))
    sample = [r["vector"] for r in stored.orderBy(F.xxhash64("node"), "node").limit(routes).collect()]
    tree = {s["width"]: Directory(np.array([[0.0] * s["width"], *(v for v in sample if len(v) == s["width"])]), s["longest"]) for s in sizes}
    pages = persist_table(stored.mapInPandas(_assign(tree), "node long, vector array<double>, width int, page int, to_parent double"), "pages")
    for p in pages.groupBy("width", "page").agg(F.max("to_parent").alias("radius"), F.count("*").alias("n")).collect():
        tree[p["width"]].radius[p["page"]] = p["radius"] * (1 + SLACK)
        tree[p["width"]].parts[p["page"]] = ceil(p["n"] / (2 * PAGE_ROWS))
    for node in tree.values():
        node.add_inner_nodes()
    parts = pages.sparkSession.createDataFrame(
        [(w, p, int(n)) for w, node in tree.items() for p, n in enumerate(node.parts)] or [(0, 0, 1)], "width int, page int, parts int")
    pages = pages.join(F.broadcast(parts), ["width", "page"]).withColumn("part", F.expr("cast(pmod(hash(node), parts) as int)")).drop("parts")

    def searched(visits: DataFrame) -> DataFrame:
        key = ["width", "page", "part"]
        # one row for each part of a page that is visited
        blocks = F.broadcast(visits.groupBy(key).agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("blocks")))
        asking = visits.join(blocks, key).withColumn("block", F.expr("cast(pmod(hash(query_id), blocks) as int)")).drop("blocks")
        sent = pages.join(blocks, key).withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)"))).drop("blocks")
        return (asking.groupBy(*key, "block").cogroup(sent.groupBy(*key, "block"))
                .applyInPandas(_search_page(tree, k), "query_id long, node long, score long"))

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "node")
    asked = queries.select(F.col("node").alias("query_id"), "vector", F.lit(float("-inf")).alias("worst"))
    best, done, count = None, 0, 1
    while True:
        visits = persist_table(asked.mapInPandas(_visits(tree, done, count), "query_id long, vector array<double>, worst double, width int, page int, part int, to_parent double"), "visits")
        if best is not None and visits.isEmpty():
            return best
        found = searched(visits)
        found = found if best is None else found.unionByName(best.drop("rank"))
        best = persist_table(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "node", "score"), "best")
        last = best.where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("worst"))
        asked = asked.drop("worst").join(last, "query_id", "left").withColumn("worst", F.coalesce("worst", F.lit(float("-inf"))))
        done, count = done + count, count * MORE_PAGES
