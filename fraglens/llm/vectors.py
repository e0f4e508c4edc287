"""Near-duplicate vectors by sorted projection passes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.llm.components import connected_components, local_roots
from fraglens.session import persist_table, ship_package

PASSES = 32
FURTHER_PASSES = 16
WINDOW = 48
HASH_BITS = 64
ROWS_AT_ONCE = 1 << 14
BLOCK_ROWS = 1 << 12


def usable(column: str) -> F.Column:
    """Whether a vector is present, not empty, and has finite components only."""
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(column) > 0) & ~bad, F.lit(False))


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of norm one."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def sort_keys(rows: np.ndarray, passes: int, turn: int = 0) -> np.ndarray:
    """For each row and pass, the signs of random projections joined to one sortable number; new ones each turn."""
    planes = np.random.default_rng([rows.shape[1], turn]).standard_normal((rows.shape[1], passes * HASH_BITS))
    bits = (rows @ planes > 0).reshape(len(rows), passes, HASH_BITS)
    return np.packbits(bits, axis=2).view(">i8").reshape(len(rows), passes).astype(np.int64)


def _centres(groups: DataFrame) -> dict[int, np.ndarray]:
    """Mean direction of the vectors of each length."""
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, part in batch.groupby("width"):
                yield pd.DataFrame({"width": width, "at": range(width), "total": unit_rows(part["vector"]).sum(axis=0), "n": len(part)})
    found = (groups.select("vector", "width").mapInPandas(add_up, "width int, at int, total double, n long")
             .groupBy("width", "at").agg((F.sum("total") / F.sum("n")).alias("mean")).toPandas().sort_values("at"))
    return {int(width): part["mean"].to_numpy().round(9) for width, part in found.groupby("width")}


def _add_keys(passes: int, turn: int, centres: dict[int, np.ndarray]):
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, part in batch.groupby("width"):
                for k in range(0, len(part), ROWS_AT_ONCE // 4):
                    chunk = part.iloc[k:k + ROWS_AT_ONCE // 4]
                    yield chunk.assign(sort_keys=list(sort_keys(unit_rows(chunk["vector"]) - centres[width], passes, turn)))
    return add


def _window_links(least: float, window: int):
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tail = None
        for batch in batches:
            batch = pd.concat([tail, batch], ignore_index=True) if tail is not None else batch
            for _, run in batch.groupby(["pass", "width"], sort=False):
                rows, node = unit_rows(run["vector"]), run["node"].to_numpy()
                pairs = [np.empty((2, 0), np.int64)]
                for step in range(1, min(window, len(rows) - 1) + 1):
                    near = np.flatnonzero(np.einsum("ij,ij->i", rows[:-step], rows[step:]) >= least)
                    pairs.append(np.stack([near, near + step]))
                i, j = np.concatenate(pairs, axis=1)
                root = local_roots(len(rows), i, j)
                linked = np.flatnonzero(root != np.arange(len(rows)))
                yield pd.DataFrame({"a": node[linked], "b": node[root[linked]]})
            tail = batch.tail(window)
    return links


def _count_links(least: float):
    def count(rows: pd.DataFrame) -> pd.DataFrame:
        second = rows["second"].to_numpy()
        left, right = rows[~second], rows[second]
        same = right.empty
        right = left if same else right
        near = unit_rows(left["vector"]) @ unit_rows(right["vector"]).T >= least
        if same:
            np.fill_diagonal(near, False)
        counts = [pd.DataFrame({"node": left["node"], "links": near @ right["copies"].to_numpy()})]
        if not same:
            counts.append(pd.DataFrame({"node": right["node"], "links": near.T @ left["copies"].to_numpy()}))
        return pd.concat(counts)
    return count


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                           least_cosine: float = 0.9, passes: int = PASSES, window: int = WINDOW) -> DataFrame:
    """Near-duplicate group and number of partners of every vector.

    In each pass the distinct vectors are sorted by a string of random projection signs, taken from their
    mean so that vectors of one narrow direction are told apart, and each is compared with the next
    ``window`` vectors. After the first ``passes`` further ones follow until several in a row join nothing new. Pairs whose cosine in double precision is at least
    ``least_cosine`` are links; links of all passes are joined to components. Inside a component all
    pairs are then verified in blocks, so a group larger than the window still counts every partner.
    Pairs that no pass brings together are missed.

    Returns one row per input row: ``node`` (the id), ``n_links`` (other vectors linked directly,
    copies included), ``component_id`` (smallest id reachable) and ``kept`` (whether that is the row's
    own). Null, empty and zero vectors, and vectors with null or non-finite components, link with
    nothing, nor do vectors of different length. An empty table gives an empty result.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_column).cast("long").alias("node"), F.col(vector_column).alias("vector"))
    linkable = usable("vector") & F.exists("vector", lambda x: x != 0)
    groups = persist_table(
        rows.where(linkable).withColumn("vector", F.transform("vector", lambda x: x + F.lit(0).cast("float")))
        .groupBy("vector").agg(F.min("node").alias("node"), F.count("*").alias("copies"))
        .withColumn("width", F.size("vector")), "distinct_vectors")
    centres, turn = _centres(groups), 0
    component = connected_components(_pass_links(groups, centres, passes, turn, least_cosine, window))
    while True:
        turn += 1
        links = _pass_links(groups, centres, FURTHER_PASSES, turn, least_cosine, window)
        for end in ("a", "b"):
            links = (links.join(component.select(F.col("node").alias(end), F.col("component").alias("root")), end, "left")
                     .withColumn(end, F.coalesce("root", end)).drop("root"))
        links = persist_table(links.where("a != b").distinct(), "new_links")
        if links.isEmpty():
            break
        component = connected_components(links.unionByName(component.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    member = persist_table(
        groups.join(component, "node").unionByName(
            groups.join(component.select(F.col("component").alias("node")).distinct(), "node")
            .withColumn("component", F.col("node"))), "vector_members")
    counts = _partners(member, least_cosine)
    distinct = (groups.join(member.select("node", "component"), "node", "left").join(counts, "node", "left")
                .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "node").alias("component_id")))
    found = rows.withColumn("vector", F.when(linkable, F.transform("vector", lambda x: x + F.lit(0).cast("float"))))
    return (found.join(distinct, "vector", "left")
            .select("node", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "node").alias("component_id"))
            .withColumn("kept", F.expr("node <=> component_id")))


def _pass_links(groups: DataFrame, centres: dict[int, np.ndarray], passes: int, turn: int, least_cosine: float, window: int) -> DataFrame:
    """Links that one turn of sorted passes finds."""
    rows = groups.select("node", "vector", "width")
    keyed = rows.mapInPandas(_add_keys(passes, turn, centres), rows.withColumn("sort_keys", F.array(F.lit(0).cast("long"))).schema)
    order = ["pass", "width", "sort_key", "node"]
    return (keyed.select("node", "vector", "width", F.posexplode("sort_keys").alias("pass", "sort_key"))
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInPandas(_window_links(least_cosine, window), "a long, b long"))


def _partners(member: DataFrame, least_cosine: float) -> DataFrame:
    """Partners of each component member, all pairs compared in blocks of bounded size."""
    blocks = member.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    placed = member.join(blocks, "component").withColumn("block", F.expr("cast(pmod(hash(node), blocks) as int)"))
    dealt = placed.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        (F.col("block") > F.col("other")).alias("second"), "node", "vector", "copies")
    return (dealt.groupBy("component", "low", "high").applyInPandas(_count_links(least_cosine), "node long, links long")
            .groupBy("node").agg(F.sum("links").alias("links")))
