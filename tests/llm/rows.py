"""Small made-up document tables."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, component_id string"


def documents(spark, texts, first=1):
    """A documents table with columns whose names operators also use; some are null."""
    return spark.createDataFrame([(k, t, None, "ab"[k % 2], None if t is None else len(t), None, "x") for k, t in enumerate(texts, first)], SCHEMA)
