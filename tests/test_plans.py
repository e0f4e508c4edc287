"""Physical plan shape of the record-level jobs: pruned scans, JVM-only expressions,
no window over raw reads, partial aggregation before every shuffle."""

from __future__ import annotations

import re

import pytest

from fraglens.operators import extract, insert_sizes, motifs, quality
from fraglens.plans import tables
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schema(df) -> set[str]:
    schema = re.search(r"ReadSchema: struct<([^>]*)>", _plan(df)).group(1)
    return {part.split(":")[0] for part in schema.split(",")}


def test_proper_pair_length_filter_reaches_the_scan(spark):
    df = extract.insert_sizes(tables.reads(spark, data_dir("sf0.001")))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", _plan(df)).group(1)
    assert "GreaterThan(tlen,0)" in pushed
