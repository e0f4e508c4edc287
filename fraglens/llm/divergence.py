"""How the words of each source differ from those of the other sources of its language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraglens.session import persist_table, ship_package

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
UNIT = 1_000_000_000
TERMS_AT_ONCE = 1 << 11
SOURCES_AT_ONCE = 1 << 8
BYTES_AT_ONCE = 1 << 22
#: Each byte of UTF-8 text as it stands in a term: letters in lower case, bytes of signs beyond ASCII as they are, 0 for all others.
TERM_BYTES = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else b * (b >= 128) for b in range(256)], np.uint8)


def _bounds(text: pa.LargeStringArray) -> np.ndarray:
    """Where each text starts among the bytes of all, and where the last one ends."""
    return np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch by source, about ``BYTES_AT_ONCE`` of text at a time, as long texts would fill the memory."""
    if batch.num_rows:
        batch = batch.sort_by([("lang", "ascending"), ("source", "ascending")])
        bounds = _bounds(batch["text"].cast(pa.large_string()))
        starts = np.flatnonzero(np.diff((bounds[:-1] - bounds[0]) // BYTES_AT_ONCE, prepend=-1))
        for start, stop in zip(starts, np.append(starts[1:], batch.num_rows)):
            yield batch.slice(start, stop - start)


def _terms(text: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray, pa.LargeStringArray]:
    """For each term in the texts the number of its text and its place in the third result, which has each term once.

    Works on the bytes of all texts at once; each text must end with a sign that is in no term.
    """
    bounds = _bounds(text)
    signs = TERM_BYTES[np.frombuffer(text.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]]
    inside = signs > 0
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    row = np.repeat(np.arange(len(text)), np.diff(np.searchsorted(edges[::2], bounds - bounds[0])))
    offsets = np.append(0, np.cumsum(edges[1::2] - edges[::2]))
    words = pa.LargeStringArray.from_buffers(len(row), pa.py_buffer(offsets), pa.py_buffer(signs[inside])).dictionary_encode()
    return row, words.indices.to_numpy(), words.dictionary


def _terms_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each source of a batch of texts uses each term (``n``), and in how many ``documents``."""
    for batch in (piece for batch in batches for piece in _pieces(batch)):
        lang, source = batch["lang"].dictionary_encode(), batch["source"].dictionary_encode()
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        row, term, names = _terms(batch["text"].cast(pa.large_string()))
        # each text and term once, with its number of occurrences, then summed by group
        pairs, n = np.unique(row * len(names) + term, return_counts=True)
        row, term = np.divmod(pairs, max(len(names), 1))
        pairs = group[row] * len(names) + term
        order = np.argsort(pairs, kind="stable")
        starts = np.flatnonzero(np.diff(pairs[order], prepend=-1))
        group, term = np.divmod(pairs[order[starts]], max(len(names), 1))
        of_lang, of_source = np.divmod(group, len(source.dictionary))
        sums = [np.add.reduceat(n[order], starts) if len(starts) else n, np.diff(np.append(starts, len(order)))]
        yield pa.RecordBatch.from_arrays([lang.dictionary.take(pa.array(of_lang)), source.dictionary.take(pa.array(of_source)),
                                          names.take(pa.array(term)).cast(pa.string()), *map(pa.array, sums)],
                                         ["lang", "source", "item", "n", "documents"])


def term_counts(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Occurrences of each kept term in each source: ``lang``, ``source``, ``item``, ``n``.

    ``docs`` has ``lang``, ``source`` and ``text`` without nulls. Terms are runs of letters and of signs beyond ASCII, with
    A-Z lower-cased. Each language keeps those in at least ``least_documents`` of its documents.
    """
    found = docs.select("lang", "source", F.concat("text", F.lit(" ")).alias("text")).mapInArrow(
        _terms_in_batches, "lang string, source string, item string, n long, documents long")
    # dealt by term, so that sources and languages are summed after one shuffle
    summed = found.repartition("lang", "item").groupBy("lang", "source", "item").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    return (summed.withColumn("documents", F.sum("documents").over(Window.partitionBy("lang", "item")))
            .where(F.col("documents") >= least_documents).select("lang", "source", "item", "n"))


def share(n: Column, total: Column, kept: Column) -> Column:
    """Smoothed share of a term in billionths, a whole number from 1."""
    part = (n + 2).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return F.when(kept > 0, 1 + F.call_function("div", part, (total + 2 * kept).cast("decimal(20,0)"))).otherwise(1)


def _distances(rows: pd.DataFrame) -> pd.DataFrame:
    """Distances of all pairs between two blocks of sources, over one bucket of terms.

    Terms that neither block uses enter once, with the first bucket, by their number.
    """
    alone = rows["item"].isna().to_numpy()
    source, names = pd.factorize(rows["source"])
    item, terms = pd.factorize(rows["item"])
    rest, second = np.empty(len(names), np.int64), np.empty(len(names), bool)
    rest[source[alone]], second[source[alone]] = rows["rest"][alone], rows["second"][alone]
    used = np.repeat(rest[:, None], len(terms), axis=1)
    used[source[~alone], item[~alone]] = rows["share"][~alone]
    unlike = lambda p, q: (p - q) ** 2 // (p + q)
    unused = rows["kept"].iloc[0] * (rows["bucket"].iloc[0] == 0) - len(terms)
    right, found = np.flatnonzero(second) if second.any() else np.arange(len(names)), []
    for left in np.flatnonzero(~second):
        others = right[right != left]
        value = unlike(used[left], used[others]).sum(axis=1) + unused * unlike(rest[left], rest[others])
        found.append(pd.DataFrame({"source": names[left], "item": names[others], "value": value}))
        if second.any():
            found.append(pd.DataFrame({"source": names[others], "item": names[left], "value": value}))
    return pd.concat(found).assign(lang=rows["lang"].iloc[0])[["lang", "source", "item", "value"]] if found else pd.DataFrame(columns=["lang", "source", "item", "value"])


def source_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum over all kept terms of (p - q)^2 / (p + q), rounded down for each, for every pair of sources of a language.

    ``shares`` has the terms that a source uses; of all others it has the share ``rest``. Only terms that one of two blocks of
    sources uses are laid out. Terms are dealt to buckets and sources to blocks, so a task holds a bounded table.
    """
    dealt = groups.select("lang", "source", "rest", "kept", F.ceil(F.greatest("kept", F.lit(1)) / TERMS_AT_ONCE).cast("int").alias("buckets"),
                          F.ceil(F.count("*").over(Window.partitionBy("lang")) / SOURCES_AT_ONCE).cast("int").alias("blocks"))
    dealt = dealt.withColumn("block", F.expr("cast(pmod(hash(source), blocks) as int)"))
    alone = dealt.withColumn("bucket", F.explode(F.expr("sequence(0, buckets - 1)"))).withColumns({"item": F.lit(None).cast("string"), "share": F.lit(None).cast("long")})
    used = shares.select("lang", "source", "item", "share").join(dealt, ["lang", "source"]).withColumn("bucket", F.expr("cast(pmod(hash(item), buckets) as int)"))
    rows = alone.unionByName(used).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "lang", "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        (F.col("block") > F.col("other")).alias("second"), "source", "item", "share", "rest", "kept")
    return (rows.groupBy("lang", "bucket", "low", "high").applyInPandas(_distances, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Which sources of a language differ most in their words, and by which words each stands out.

    Takes ``text``, ``lang`` and ``source``; nulls count as empty, other columns are ignored. Every group of language and source
    that occurs takes part, even without terms. Shares are smoothed by two more occurrences of each kept term. Returns
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` from 1: part 'pair' has every other source of the language with
    the distance to it, part 'term' the ``top_terms`` terms that the source uses more than its language, by their part in that
    distance. Ties go to the smaller item. All counts are whole numbers, so results are exact. An empty table gives none.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = persist_table(term_counts(docs, least_documents), "source_terms")
    kept = counts.groupBy("lang").agg(F.count_distinct("item").alias("kept"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    groups = persist_table(
        docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kept, "lang", "left")
        .select("lang", "source", zero("total"), zero("kept")).withColumn("rest", share(F.lit(0), F.col("total"), F.col("kept"))), "sources")
    shares = counts.join(groups, ["lang", "source"]).withColumn("share", share(F.col("n"), F.col("total"), F.col("kept")))
    whole = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    usual = counts.groupBy("lang", "item").agg(F.sum("n").alias("lang_n")).join(whole, "lang")
    standing = (shares.join(usual, ["lang", "item"]).withColumn("usual", share(F.col("lang_n"), F.col("lang_total"), F.col("kept"))).where("share > usual")
                .selectExpr("lang", "source", "'term' part", "item", "(share - usual) * (share - usual) div (share + usual) value"))
    pairs = source_distances(shares, groups).selectExpr("lang", "source", "'pair' part", "item", "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda frame: frame.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).unionByName(ranked(standing).where(F.col("rank") <= top_terms))


#: The same table by DuckDB over a view ``documents``.
SOURCE_AUDIT_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS row, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS words
    FROM documents),
found AS (SELECT row, lang, source, unnest(words) AS item FROM docs),
terms AS (SELECT lang, item FROM found GROUP BY ALL HAVING count(DISTINCT row) >= 10),
kept AS (SELECT lang, count(*) AS v FROM terms GROUP BY lang),
counts AS (SELECT lang, source, item, count(*) AS n FROM found JOIN terms USING (lang, item) GROUP BY ALL),
sources AS (
    SELECT g.lang, g.source, coalesce(sum(n), 0)::HUGEINT AS total FROM (SELECT DISTINCT lang, source FROM docs) g
    LEFT JOIN counts c ON g.lang = c.lang AND g.source = c.source GROUP BY ALL),
filled AS (
    SELECT s.lang, s.source, t.item, coalesce(n, 0) AS n,
           1 + 1000000000::HUGEINT * (coalesce(n, 0) + 2) // (total + 2 * v) AS p
    FROM sources s JOIN terms t ON s.lang = t.lang JOIN kept k ON k.lang = s.lang
    LEFT JOIN counts c ON c.lang = s.lang AND c.source = s.source AND c.item = t.item),
usual AS (
    SELECT lang, item, 1 + 1000000000::HUGEINT * (sum(n)::HUGEINT + 2) // (any_value(lang_total) + 2 * any_value(v)) AS q
    FROM filled JOIN (SELECT lang, sum(total)::HUGEINT AS lang_total FROM sources GROUP BY lang) USING (lang) JOIN kept USING (lang)
    GROUP BY lang, item),
pairs AS (
    SELECT a.lang, a.source, b.source AS item, coalesce(sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)), 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN filled x ON x.lang = a.lang AND x.source = a.source
    LEFT JOIN filled y ON y.lang = b.lang AND y.source = b.source AND y.item = x.item
    GROUP BY ALL),
standing AS (
    SELECT lang, source, item, (p - q) * (p - q) // (p + q) AS value FROM filled JOIN usual USING (lang, item) WHERE n > 0 AND p > q)
SELECT lang, source, 'pair' AS part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank FROM pairs
UNION ALL
SELECT lang, source, 'term', item, value::BIGINT, row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank
FROM standing QUALIFY rank <= 10
"""
