"""Shared fixtures: one local Spark session and the supplied table folders.

The folder holding the `sf0.001`, `sf0.01` and `sf0.1` table folders (and
`odd`, a small copy with NULLs, repeated rows and repeated keys) comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("trademarks", "trademarks_next", "trademark_lines", "trademark_deltas", "extract_manifest", "country_codes")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("markreg-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="markreg-tests-")
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def folder(request) -> str:
    return os.path.join(data_dir(), request.param)


@pytest.fixture(scope="session")
def duck_by_folder():
    cache: dict[str, duckdb.DuckDBPyConnection] = {}

    def get(path: str) -> duckdb.DuckDBPyConnection:
        if path not in cache:
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            for t in TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
            cache[path] = con
        return cache[path]

    return get


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def as_bag(rows) -> Counter:
    """Rows as a multiset of tuples, floats rounded."""
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(r) for r in con.execute(sql).fetchall()]
