"""Shared fixtures: one local Spark session and DuckDB views over the study tables."""

from __future__ import annotations

import os
import sys
import tempfile

import duckdb
import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

TABLES = ("aligned_reads", "sample_sheet", "bam_headers", "result_lines")


def data_dir(name: str) -> str:
    """A scale folder (sf0.001, sf0.01, sf0.1) or the odd-rows folder under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from fraglens.session import build_session
    session = build_session("local[4]", "fraglens-tests", 8)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fraglens-test-ckpt-"))
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
