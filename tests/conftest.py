"""Shared fixtures: one local Spark session, the test-data folders and DuckDB
connections over them."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import duckdb
import pytest

from fantasy_spark.session import local_session
from fantasy_spark.sources.schemas import SOURCES


def data_dir(name: str) -> str:
    """A folder of test tables under ``TEST_DATA_DIR`` (sf0.001, sf0.01, sf0.1 or odd)."""
    root = os.environ["TEST_DATA_DIR"]
    return str(Path(root) / name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(
        "fantasy-spark-tests",
        shuffle_partitions=8,
        checkpoint_dir=tempfile.mkdtemp(prefix="fantasy-spark-tests-"),
    )
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con
