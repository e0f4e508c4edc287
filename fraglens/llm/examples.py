"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_fold(id_column: str, folds: int, fold: int) -> F.Column:
    """Whether a document belongs to a fold, by the CRC-32 of its id as text."""
    return F.crc32(F.col(id_column).cast("string")) % folds == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, *columns: str) -> DataFrame:
    """``doc_id``, ``label`` (0 or 1) and the named columns of at most ``most`` labelled documents.

    The sample is taken by a hash of the id, so its size bounds what a model is fitted on. Rows without
    id or label are passed over; of an id labelled twice the larger label counts.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).groupBy("doc_id")
              .agg(F.max(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", *columns).join(F.broadcast(chosen), "doc_id")
