"""Joining record-level tables to per-sample tables.

Sample depth is skewed: one sample may hold a third of all records. A
shuffle join on sample_id would send that sample's records to one task, so
per-sample tables are written once (lineage cut) and broadcast when their
row count, checked from the written table, is within ``max_broadcast_rows``.
Beyond that the join is a shuffle join, and adaptive execution splits the
skewed sample's partition (``spark.sql.adaptive.skewJoin.enabled``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.session import persist_table

MAX_BROADCAST_ROWS = 2_000_000


def join_per_sample(records: DataFrame, per_sample: DataFrame, how: str = "inner", on: str | list[str] = "sample_id",
                    max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join records to a per-sample table, broadcasting it when its checked size allows."""
    stored = persist_table(per_sample, "per_sample")
    side = F.broadcast(stored) if stored.count() <= max_broadcast_rows else stored
    return records.join(side, on, how)
