"""Builders for small hand-made read tables (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from fraglens.sources.reads import LANDED_READ_SCHEMA, with_sample_id

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def record(sample="S1", qname="q", flag=99, pos=1000, tlen=150, seq="ACGTACGT", tags=None,
           qual=None, landed_at=T0, pnext=0, rname="chr21"):
    path = f"/made/up/{sample}.deduplicated.sorted_ds10mill_chr21.bam"
    return (path, qname, flag, rname, pos, 42, "8M", "=", pnext, tlen, seq, qual,
            tags if tags is not None else ["NM:i:0"], landed_at)


def reads_df(spark, records):
    return with_sample_id(spark.createDataFrame(records, LANDED_READ_SCHEMA))
