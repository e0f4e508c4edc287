"""Source mixing, URL filters and web archives on small tables."""

from __future__ import annotations

import gzip
import hashlib
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fraglens.llm import mixing, urls, warc

from .rows import documents


@pytest.mark.parametrize("rate", [0.3, 4.0, 100.0])
def test_counts_are_poisson(spark, rate):
    uniform = lambda i: F.shiftrightunsigned(F.xxhash64("id", i), 11) / F.lit(float(1 << 53))
    counts = [r.n for r in spark.range(4000).select(mixing.poisson(F.lit(rate), uniform).alias("n")).collect()]
    mean = sum(counts) / len(counts)
    assert mean == pytest.approx(rate, abs=4 * math.sqrt(rate / 4000))
    assert sum((n - mean) ** 2 for n in counts) / len(counts) == pytest.approx(rate, rel=0.15)


def test_sources_get_their_share(spark):
    docs = documents(spark, [f"text {k}" for k in range(2000)]).withColumn("source", F.expr("case when doc_id % 10 = 0 then null when doc_id % 10 < 3 then 'b' when doc_id % 10 = 3 then 'z' else 'a' end"))
    weights = spark.createDataFrame([("a", 1.0), ("b", 2.0), (None, 1.0), ("none", 0.0), ("z", 0.0)], "source string, weight double")
    rows = mixing.mix_sources(docs, weights, rows=4000, copy_column="copy")
    assert rows.columns == [*docs.columns, "copy"]
    found = Counter(r.source for r in rows.collect())
    assert set(found) == {"a", "b", None}
    assert found["b"] == pytest.approx(2000, rel=0.15) and found[None] == pytest.approx(1000, rel=0.2)
    assert mixing.mix_sources(docs.where("false"), weights).count() == 0


def test_mixing_leaves_columns_of_any_name_alone(spark):
    docs = documents(spark, ["a", None, ""]).selectExpr("*", "'x' `_copy`", "'y' `_rate`", "'z' `a.b`", "'w' copy")
    rates = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "source string, weight double")
    rows = mixing.mix_sources(docs, rates, rows=60)
    assert rows.columns == docs.columns
    assert {(r["_copy"], r["_rate"], r["a.b"], r["copy"]) for r in rows.collect()} == {("x", "y", "z", "w")}
    copies = mixing.mix_sources(docs, rates, rows=60, copy_column="copy").collect()
    assert len(copies) == rows.count() and {type(r["copy"]) for r in copies} == {int}


def test_url_rules(spark):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/")]
    cases = {
        "http://WWW.Example.com/en/1?q": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://x.com": ("x.com", "", None, "allow"), "http://best-casino.org/#a": ("best-casino.org", "/", None, "block"),
        "http://casinox.org/a\nb": ("casinox.org", "/a\nb", None, "allow"), "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    rules = [*rules, ("block", "words.org", "/eng")]
    cases["http://words.org/english"] = ("words.org", "/english", "words.org/eng", "block")
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(cases)] + [(0, next(iter(cases)), "x")], "page_id long, url string, rule string")
    found = urls.judge_urls(pages, rules).collect()
    assert sorted((r.page_id, r.host, r.path, r.rule or "", r.verdict) for r in found) == sorted(
        (k, h, p, r or "", v) for k, (h, p, r, v) in [(0, next(iter(cases.values()))), *enumerate(cases.values())])
    assert urls.judge_urls(pages.where("false"), rules).count() == 0


def test_archives_give_pages_back(spark, tmp_path):
    html = ["é\r\n\r\nWARC/1.1\r\n" * 900, "short", None, "", "same " * 300, "same " * 300, "short", "漢" * 7001]
    pages = spark.createDataFrame([(k, f"http://a/{k}\r\nX: y", h, "x") for k, h in enumerate(html)] + [(4, "http://b", html[4], "x"), (None, "u", "v", "x")],
                                  "page_id long, url string, html string, digest string")
    warc.write_warc(pages, f"{tmp_path}/w", segment_bytes=1000)
    found = {r.record_id: r for r in warc.read_warc(spark, f"{tmp_path}/w").collect()}
    assert len(found) == len(html) and not any(r.error for r in found.values())
    for k, text in enumerate(html):
        row, payload = found[f"urn:page:{k}"], (text or "").encode()
        assert row.payload_bytes == len(payload)
        assert (row.type, row.refers_to) == (("revisit", "urn:page:5") if k == 4 else ("response", None))
        assert row.payload == (b"" if k == 4 else payload)


def test_missing_segments_are_reported(spark, tmp_path):
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + warc.chunked(b"a" * 5000)
    first = warc._record({"WARC-Type": "response", "WARC-Record-ID": "<r>", "WARC-Segment-Number": 1}, block[:2000])
    last = warc._record({"WARC-Type": "continuation", "WARC-Record-ID": "<s>", "WARC-Segment-Origin-ID": "<r>", "WARC-Segment-Number": 3,
                         "WARC-Segment-Total-Length": len(block)}, block[4000:])
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(first + b"\r\n\r\n") + gzip.compress(last + b"\r\n\r\n"))
    row, = warc.read_warc(spark, str(tmp_path)).collect()
    assert row.payload is None and "total length" in row.error


def test_a_cut_off_archive_gives_an_error(spark, tmp_path):
    records = [warc._record({"WARC-Type": "response", "WARC-Record-ID": f"<r{k}>"}, b"HTTP/1.1 200 OK\r\n\r\n" + bytes([97 + k]) * 3000) + b"\r\n\r\n" for k in range(3)]
    whole = b"".join(map(gzip.compress, records))
    (tmp_path / "cut.gz").write_bytes(whole[:-20])
    (tmp_path / "whole 1.gz").write_bytes(gzip.compress(b"".join(records[:2]).replace(b"<r", b"<w")))
    (tmp_path / "short.gz").write_bytes(gzip.compress(records[0].replace(b"<r", b"<s")[:-900]))
    found = warc.read_warc(spark, str(tmp_path)).collect()
    assert sorted(r.record_id for r in found if not r.error) == ["r0", "r1", "w0", "w1"]
    assert sorted(r.error.split()[0] for r in found if r.error) == ["cut.gz", "short.gz"] and all(r.record_id is None for r in found if r.error)


def test_digests_change_base(spark):
    from fraglens.llm.queries import base32_to_hex
    import base64
    digests = [hashlib.sha1(bytes([k])).digest() for k in range(20)]
    rows = spark.createDataFrame([(base64.b32encode(d).decode(), d.hex()) for d in digests], "a string, b string")
    assert all(r.x == r.b for r in rows.select(base32_to_hex(F.col("a")).alias("x"), "b").collect())
