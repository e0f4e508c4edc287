"""Source divergence against DuckDB, on made-up rows and on the study tables."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd
import pytest

from fraglens.llm import divergence
from fraglens.llm.queries import source_divergence
from tests.conftest import data_dir

COLUMNS = ["lang", "source", "part", "item", "value", "rank"]


def in_duckdb(documents):
    con = duckdb.connect()
    con.register("documents", documents) if isinstance(documents, pd.DataFrame) else con.execute(f"CREATE VIEW documents AS FROM '{documents}'")
    return sorted(con.execute(divergence.SOURCE_AUDIT_SQL).fetchall())


@pytest.mark.parametrize("blocks", [2, 256])
def test_made_up_rows(spark, monkeypatch, blocks):
    monkeypatch.setattr(divergence, "SOURCES_AT_ONCE", blocks)
    monkeypatch.setattr(divergence, "TERMS_AT_ONCE", 4)
    random = np.random.default_rng(6)
    words = np.array(["the", "The", "é", "É", "日本", "x1y", "of", "rare", "don't", "\n", "z" * 300])
    rows = [(k, " ".join(random.choice(words, 12, p=[0.3] + [0.07] * 10)), ["en", "fr", None, "en\nx"][k % 4], f"s{k % 7}" if k % 9 else None) for k in range(200)]
    rows += [(500, None, "en", "silent"), (501, "", "xx", "a"), (502, "once", "xx", "b"), (None, "the " * 20000, "en", "s1"), (7, "the of", "en", "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", "1 share", "2 item", "3 n")
    found = divergence.audit_sources(docs).select(*COLUMNS).collect()
    assert sorted(map(tuple, found)) == in_duckdb(pd.DataFrame(rows, columns=["doc_id", "text", "lang", "source"]))


def test_study_tables(spark):
    assert sorted(map(tuple, source_divergence(spark, data_dir("odd")).select(*COLUMNS).collect())) == in_duckdb(f"{data_dir('odd')}/documents.parquet")


def test_no_terms(spark):
    empty = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.audit_sources(empty).isEmpty()


def test_texts_are_gone_through_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def noting(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    docs = spark.createDataFrame([("en", "a", "The cat, the CAT")] * 12 + [("en", "b", "the é")], "lang string, source string, text string")
    found = divergence.term_counts(docs.mapInPandas(noting, docs.schema)).collect()
    assert sorted(map(tuple, found)) == [("en", "a", "cat", 24), ("en", "a", "the", 24), ("en", "b", "the", 1)]
    assert seen.value == 13
