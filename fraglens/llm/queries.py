"""The operators with production settings, applied to whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraglens.llm import (divergence, examples, licenses, mixing, quality, search, simhash, tokens, toxicity, urls,
                          vectors, warc, whitening)
from fraglens.plans.tables import table_path
from fraglens.session import fresh_subdir

HOST_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
              ("block", "net", "/es/"), ("block", "net", "/fr/")]
LICENSE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def most_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all others."""
    rows = table(spark, data_dir, "embeddings").where(vectors.usable("embedding")).select(
        F.col("vec_id").cast("long").alias("node"), search.quantised("embedding").alias("vector"))
    return search.top_k(rows.where("node % 20 = 0"), rows).withColumnRenamed("node", "vec_id")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group and number of partners of every vector."""
    return vectors.near_duplicate_vectors(table(spark, data_dir, "embeddings")).withColumnRenamed("node", "vec_id")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, repeated so that small sources gain weight, in random order."""
    docs = table(spark, data_dir, "documents")
    return mixing.mix_sources(docs, mixing.tempered_weights(docs), copy_column="copy")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    return urls.judge_urls(table(spark, data_dir, "pages"), HOST_RULES)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and read back, with payload size, digest and record type."""
    path = f"{fresh_subdir(spark, 'warc')}/archives"
    warc.write_warc(table(spark, data_dir, "pages"), path)
    number = lambda name: F.regexp_extract(name, "[0-9-]+$", 0).cast("long")
    stated = F.regexp_extract("digest", "^sha1:(.*)", 1)
    return warc.read_warc(spark, path).select(
        number("record_id").alias("page_id"), "payload_bytes",
        F.when(F.col("type") == "response", F.sha1("payload")).otherwise(base32_to_hex(stated)).alias("payload_digest"),
        F.col("type").alias("record_type"), F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"), "error")


def base32_to_hex(text: F.Column) -> F.Column:
    """A SHA-1 digest in base 32 as 40 lower-case hexadecimal digits."""
    bits = F.array_join(F.transform(F.split(text, ""), lambda c: F.lpad(F.bin(
        F.instr(F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"), c) - 1), 5, "0")), "")
    return F.lower(F.array_join(F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: F.lpad(
        F.conv(F.substring(bits, i * 20 + 1, F.lit(20)), 2, 16), 5, "0")), ""))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from labelled examples outside the held-out quarter."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = examples.in_fold("doc_id", 4, 2)
    index = toxicity.fit_examples(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs, index).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted"), "evidence")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, from labelled examples outside the held-out fifth."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = examples.in_fold("doc_id", 5, 0)
    machine = quality.fit_quality(docs, labels.where(~held_out))
    return quality.score_quality(docs, machine).select(
        "doc_id", held_out.alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= 0.3).cast("int").alias("predicted"))


def sampled_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two distinct sampled segmentations of every document, with their inclusion scores."""
    return tokens.encode(table(spark, data_dir, "documents"), tokens.default_model())


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on the 16 leading components of the table, uncorrelated and of unit variance."""
    # whole numbers, moved away from zero, make the sums exact
    whole = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("double") + 1_000_000)
    rows = table(spark, data_dir, "embeddings").where(vectors.usable("embedding")).select(F.col("vec_id").alias("node"), whole.alias("vector"))
    return whitening.whiten(rows, whitening.fit_whitening(rows)).select(
        F.col("node").alias("vec_id"), "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained"))).select(
        "vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", "col.whitened", "col.explained", "identity_error")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language by their words, and the words by which each source stands out."""
    return divergence.audit_sources(table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document, by number, place and label."""
    found = licenses.scan_licenses(table(spark, data_dir, "documents"), LICENSE_PHRASES).withColumn("base", F.filter("spans", lambda s: s["phrase"]))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform("base", lambda s: s["start"].cast("long"))
    return found.select("doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels("base").alias("base_labels"), labels("spans").alias("labels"),
                        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"))
