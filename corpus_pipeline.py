"""From raw documents to sampled token sequences: five stages over a documents table.

Each stage reads what the one before it wrote. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraglens.llm import mixing, privacy, simhash, tokens, toxicity
from fraglens.plans.tables import table_path
from fraglens.session import persist_table


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the nearest labelled examples do not show to be toxic."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return toxicity.drop_toxic(docs, toxicity.fit_examples(docs, labels))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return privacy.redact(docs, privacy.fit_candidates(docs))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated so that small sources gain weight, in random order."""
    return mixing.mix_sources(docs, mixing.tempered_weights(docs))


def tokenised(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Distinct sampled token sequences of every document; repeated documents get sequences of their own, by their place in the table."""
    return tokens.encode(docs, tokens.default_model(), copy=F.monotonically_increasing_id())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("personal_data", without_personal_data),
    ("source_mixing", mixed),
    ("tokens", tokenised),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a data folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = persist_table(stage(spark, docs, data_dir), name)
    return docs
