"""Shared fixtures: one local Spark session, the table folders, DuckDB."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from aerolake.session import build_session

TABLES = ["flights", "passengers", "flight_delays", "feedback", "departures", "landing_files",
          "input_manifest", "products", "product_changes", "column_snapshots",
          "operated_flights", "feedback_flights", "item_files"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("aerolake-tests", "local[4]", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="run-warehouse-"),
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture
def tmp_path_str(tmp_path) -> str:
    return str(tmp_path)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return str(value)
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if type(value).__name__ == "Decimal":
        return float(value)
    return value


def as_multiset(rows) -> list:
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    """``df`` holds exactly the rows (as a multiset) and columns of ``sql``
    run by DuckDB over the tables of ``data_dir``."""
    res = duck(data_dir).execute(sql)
    expected = res.fetchall()
    assert df.columns == [d[0] for d in res.description]
    assert as_multiset(df.collect()) == as_multiset(expected)
