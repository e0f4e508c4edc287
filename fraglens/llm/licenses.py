"""License notices in texts, by votes of rolling word hashes for the places where a template lines up.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraglens.operators.joins import join_per_sample

#: Customary wordings of license notices, with the license each one names.
NOTICES = {
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "licensed under the GNU General Public License, version 2": "gpl-2.0",
    "licensed under the GNU General Public License, version 3": "gpl-3.0",
    "licensed under the GNU Lesser General Public License": "lgpl",
    "subject to the terms of the Mozilla Public License": "mpl",
    "Licensed under CC BY 4.0": "cc-by-4.0",
    "Licensed under CC BY-SA 4.0": "cc-by-sa-4.0",
    "Licensed under CC BY-NC 4.0": "cc-by-nc-4.0",
    "licensed under a Creative Commons Attribution": "creative-commons",
    "dedicated to the public domain": "public-domain",
}
GRAM_WORDS = 3
LEAST_SHARE = 0.8
WORDS_PER_SHIFT = 8
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column) -> Column:
    """Runs of digits, letters and signs beyond ASCII, with A-Z lower-cased; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def gram_hashes(words: Column, width: int) -> Column:
    """Hash of every run of ``width`` words, by the place where it starts."""
    at = lambda k: F.xxhash64(*(F.get(words, k + j) for j in range(width)))
    return F.when(F.size(words) >= width, F.transform(F.sequence(F.lit(0), F.size(words) - width), at)).otherwise(
        F.expr("cast(array() as array<bigint>)"))


def _templates(docs: DataFrame, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """Every template with its words, the width of its hashed runs and how far its places may drift."""
    rows = [(k, text, label, k < len(phrases)) for k, (text, label) in enumerate([*phrases.items(), *notices.items()])]
    words = docs.sparkSession.createDataFrame(rows, "template int, text string, label string, phrase boolean").withColumn("wanted", words_of(F.col("text")))
    return words.where(F.size("wanted") > 0).select(
        "template", "label", "phrase", "wanted", F.least(F.size("wanted"), F.lit(GRAM_WORDS)).alias("width"),
        F.when(F.col("phrase"), 0).otherwise(F.floor(F.size("wanted") / WORDS_PER_SHIFT)).cast("int").alias("drift"))


def aligned_places(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """Where templates may stand: ``key`` and ``places`` (template, first and last start) of texts that have any.

    ``docs`` has ``key`` and ``words``. The hashes of all runs of words meet those of the templates. Each
    meeting votes for the diagonal on which it lies, the place in the text less the place in the template.
    Votes are counted before rows are shuffled. Diagonals a few words apart, as an added or missing word
    makes, are one place, which needs votes for ``LEAST_SHARE`` of the template.
    """
    widths = range(1, GRAM_WORDS + 1)
    used = [r["width"] for r in templates.select("width").distinct().orderBy("width").collect()]
    if not used:
        return docs.select("key", F.expr("cast(array() as array<struct<template:int,first:int,last:int>>)").alias("places")).limit(0)
    filed = templates.select("template", "width", "drift", F.size("wanted").alias("size"), F.posexplode(F.coalesce(*(
        F.when(F.col("width") == w, gram_hashes(F.col("wanted"), w)) for w in widths))).alias("stand", "hash"))
    # the number of words is a column of its own, so that rows of hashes carry no array of words; an outer explode,
    # as Spark would otherwise make all hashes twice to pass over texts without any
    hashed = docs.select("key", F.size("words").alias("n_words"), F.concat(*(gram_hashes(F.col("words"), w) for w in used)).alias("hashes")).select(
        "key", "n_words", F.posexplode_outer("hashes").alias("at", "hash"))
    # hashes of one width follow those of the next smaller one
    before = sum((F.when(F.col("width") > w, F.greatest(F.col("n_words") - w + 1, F.lit(0))).otherwise(0) for w in used), F.lit(0))
    votes = (hashed.join(F.broadcast(filed), "hash")
             .groupBy("key", "template", "drift", "width", "size", (F.col("at") - before - F.col("stand")).alias("diagonal")).agg(F.count("*").alias("votes")))
    along = Window.partitionBy("key", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > F.col("drift"), F.lit(True))
    places = (votes.withColumn("apart", apart.cast("int")).withColumn("place", F.sum("apart").over(along))
              .groupBy("key", "template", "place", "width", "size").agg(F.min("diagonal").alias("first"), F.max("diagonal").alias("last"), F.sum("votes").alias("votes"))
              .where(F.col("votes") >= F.ceil(LEAST_SHARE * (F.col("size") - F.col("width") + 1))))
    return places.groupBy("key").agg(F.collect_list(F.struct("template", "first", "last")).alias("places"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str], notices: dict[str, str] = NOTICES) -> DataFrame:
    """License phrases and notices in every text.

    ``phrases`` and ``notices`` map wordings to labels. A phrase counts wherever its words stand next to each
    other. A notice may differ a little: a place counts if at least ``LEAST_SHARE`` of the template's runs of
    ``GRAM_WORDS`` words stand there; of overlapping notices the closest count. Case and punctuation do not matter.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row, repeated ones
    included: ``doc_id``, ``n_words`` and ``spans``, an array of (start, end, label, share, phrase) in words,
    end exclusive, by start. Null and empty texts have no words and no spans. An empty table gives none.
    """
    templates = _templates(docs, phrases, notices)
    known = templates.select(F.array_sort(F.collect_list(F.struct("template", "label", "phrase", "wanted", "width"))).alias("known")).first()["known"]
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    worded = keyed.select("doc_id", "key", words_of(F.col("text")).alias("words"))
    found = join_per_sample(worded, aligned_places(worded, templates), "left", on="key")
    none = F.expr("cast(array() as array<struct<start:int,end:int,label:string,share:double,phrase:boolean>>)")
    spans = [F.transform(F.filter("places", lambda p: p["template"] == t["template"]), _verified(F.col("words"), t)) for t in known]
    spans = F.filter(F.concat(none, *spans), lambda s: s["share"] >= F.when(s["phrase"], 1.0).otherwise(LEAST_SHARE))
    found = found.select("doc_id", F.size("words").cast("long").alias("n_words"), F.when(F.col("places").isNull(), none).otherwise(F.array_sort(spans)).alias("spans"))
    closer = lambda s: F.exists("spans", lambda o: ~o["phrase"] & (o["share"] > s["share"]) & (o["start"] < s["end"]) & (s["start"] < o["end"]))
    return found.withColumn("spans", F.filter("spans", lambda s: s["phrase"] | ~closer(s)))


def _verified(words: Column, template):
    """The span of a place, with the share of the template that stands there by its words."""
    wanted = template["wanted"]
    runs = sorted({" ".join(wanted[k:k + template["width"]]) for k in range(len(wanted) - template["width"] + 1)})

    def span(place: Column) -> Column:
        start = F.greatest(place["first"], F.lit(0))
        end = F.least(place["last"] + len(wanted), F.size(words))
        text = F.concat(F.lit(" "), F.array_join(F.slice(words, start + 1, end - start), " "), F.lit(" "))
        held = sum((text.contains(f" {run} ").cast("int") for run in runs), F.lit(0))
        share = F.when(text == f" {' '.join(wanted)} ", 1.0).otherwise(held / len(runs) if not template["phrase"] else 0.0)
        return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"), F.lit(template["label"]).alias("label"),
                        share.cast("double").alias("share"), F.lit(template["phrase"]).alias("phrase"))
    return span
