"""URL filters: pattern rules found by their rarest literal token."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TOKEN_BREAK = "[^\\p{L}\\p{N}]+"

#: Patterns over host and path of sites that sell, gamble, share stolen copies or exist for links only,
#: each with the whole tokens that any match contains.
UNWANTED = [
    (r"(^|[.-])cheap-[^./]+\.", ["cheap"]),
    (r"(^|[.-])pills[.-]", ["pills"]),
    (r"(^|[.-])casino[.-]", ["casino"]),
    (r"(^|[.-])spam[.-]", ["spam"]),
    (r"(^|[.-])link-farm[.-]", ["link", "farm"]),
    (r"(^|[.-])porn[.-]", ["porn"]),
    (r"(^|[.-])torrent[.-]", ["torrent"]),
    (r"/wp-login\.php$", ["wp", "login", "php"]),
]


def host_of(url: str) -> F.Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: str) -> F.Column:
    """Text from the end of the host to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], patterns: list[tuple[str, list[str]]] = UNWANTED) -> DataFrame:
    """Allow or block every page by its URL.

    ``rules`` are (action, host, path): one fits the host and its subdomains if the path starts with the
    rule's, which begins with ``/`` and may end inside a word; the longest that fits decides. Where none
    does, a fitting pattern blocks and all else is allowed. Each rule is filed under the one of its tokens that is rarest among all URLs; a URL is tested
    only against rules filed under its own tokens.

    Takes ``page_id`` and ``url`` and returns one row per input row: ``page_id``, ``host``, ``path``,
    ``rule`` (host and path of the deciding rule, or null), ``pattern`` (the blocking pattern, or null)
    and ``verdict``. A null URL or one without ``://`` has an empty host and path and is allowed.
    """
    spark = pages.sparkSession
    listed = [(f"{host}{path}", None, action, r"^([^/]*\.)?" + re.escape(host + path), len(host + path),
               re.findall(r"[^\W_]+(?=[\W_])", f"{host}{path}".lower())) for action, host, path in rules]
    filters = [(None, p, "block", p, 0, tokens) for p, tokens in patterns]
    known = F.broadcast(spark.createDataFrame(
        listed + filters, "rule string, pattern string, action string, test string, length int, tokens array<string>")
        .withColumn("token", F.explode("tokens")).drop("tokens"))

    split = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    tokens = (split.groupBy("host", "path").agg(F.count("*").alias("pages"))
              .withColumn("token", F.explode(F.array_distinct(F.split(F.lower(F.concat("host", "path")), TOKEN_BREAK)))))
    common = tokens.join(F.broadcast(known.select("token").distinct()), "token").groupBy("token").agg(F.sum("pages").alias("pages"))
    index = (known.join(common, "token", "left").groupBy("test", "rule", "pattern", "action", "length")
             .agg(F.min_by("token", F.struct(F.coalesce("pages", F.lit(0)), "token")).alias("token")))
    fits = (tokens.join(F.broadcast(index), "token").where("concat(host, path) rlike test").groupBy("host", "path")
            .agg(F.max(F.struct("length", "rule", "pattern", "action")).alias("best")))
    return split.join(fits, ["host", "path"], "left").select(
        "page_id", "host", "path", "best.rule", "best.pattern", F.coalesce("best.action", F.lit("allow")).alias("verdict"))
