"""Landed objects: CSV and JSON parsing, listings, incremental selection
and the per-object ingest accounting."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os

import duckdb
import pytest

from aerolake import schemas
from aerolake.plans import landing

# Objects below hold made-up passengers, feedback and products for the tests.
T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def objects(spark, items):
    return spark.createDataFrame([(k, T0, c) for k, c in items], schemas.LANDING_FILES)


def _brute_force(data_dir, kind, cols, types, keep=lambda key, modified, content: True, src=False):
    """Records of the landed CSV objects, parsed with Python's csv module."""
    rows = duckdb.sql(f"SELECT object_key, modified_at, content FROM "
                      f"'{os.path.join(data_dir, 'landing_files.parquet')}'").fetchall()
    out = []
    for key, modified, content in rows:
        last = key.rsplit("/", 1)[-1]
        if not (key.startswith(f"landing/{kind}/") and key.endswith(".csv")) or last[:1] in "_.":
            continue
        if not keep(key, modified, content):
            continue
        records = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
        if not records:
            continue
        header = records[0]
        for rec in records[1:]:
            values = []
            for col, typ in zip(cols, types):
                v = rec[header.index(col)] if col in header else None
                v = None if v in ("", "NA") else v
                if v is not None and typ is not str:
                    try:
                        v = typ(v)
                    except ValueError:
                        v = None
                values.append(v)
            out.append(tuple(values) + ((key,) if src else ()))
    return sorted(out, key=repr)


def got(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


PASSENGER_COLS = (["passenger_id", "flight_number", "name", "nationality", "fare"],
                  [int, str, str, str, int])


@pytest.mark.parametrize("which", ["small", "odd"])
def test_landed_scans_match_python_csv(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert got(landing.run_csv_scan(spark, data_dir)) == _brute_force(
        data_dir, "flights", ["flight_number", "origin", "destination", "date", "capacity"],
        [str, str, str, dt.date.fromisoformat, int])
    assert got(landing.run_csv_multi_scan(spark, data_dir)) == _brute_force(
        data_dir, "feedback", ["feedback_id", "flight_number", "customer_id", "rating"],
        [int, str, str, int])
    assert got(landing.run_csv_dialect_scan(spark, data_dir)) == _brute_force(
        data_dir, "passengers", *PASSENGER_COLS, keep=lambda k, m, c: "\r\n" in c)
    cutoff = dt.datetime(2025, 7, 1)
    assert got(landing.run_incremental_scan(spark, data_dir, cutoff)) == _brute_force(
        data_dir, "passengers", *PASSENGER_COLS, keep=lambda k, m, c: m > cutoff, src=True)


def test_incremental_cutoff_is_strict_and_empty_selection_has_schema(spark):
    df = objects(spark, [("landing/passengers/dt=2025-03-01/a.csv",
                          "passenger_id,flight_number,name,nationality,fare\n1,A,B,C,2\n")])
    at_cutoff = landing.incremental_passengers(df, T0)
    assert at_cutoff.count() == 0
    assert at_cutoff.columns == ["passenger_id", "flight_number", "name", "nationality", "fare",
                                 "source_key"]
    assert landing.incremental_passengers(df, T0 - dt.timedelta(microseconds=1)).count() == 1


def test_ingest_accounting(spark, tmp_path_str):
    hdr = "passenger_id,flight_number,name,nationality,fare"
    df = objects(spark, [
        ("landing/passengers/dt=1/ok.csv", f"{hdr}\r\n1,A,\"x\ny\",C,2\r\n3,A,B,C,4\r\n"),
        ("landing/passengers/dt=1/hdr.csv", f"{hdr}\n"),
        ("landing/passengers/dt=1/empty.csv", ""),
        ("landing/passengers/dt=1/blank.csv", "\r\n\n"),
        ("landing/passengers/dt=1/bad.csv", "passenger_id,flight,name\n1,A,B\n"),
        ("landing/passengers/dt=1/_abc.done", ""),
        ("landing/passengers/dt=1/.abc.csv.tmp", "partial"),
        ("landing/products/dt=1/i.json", '[{"product_id": "P", "category": "c", "name": "n"}]'),
    ])
    acc = {r["object_key"].rsplit("/", 1)[-1]: (r["kind"], r["status"], r["records"])
           for r in landing.landing_typed_ingest(spark, df, tmp_path_str).collect()}
    assert acc == {
        "ok.csv": ("passengers", "loaded", 2), "hdr.csv": ("passengers", "header_only", 0),
        "empty.csv": ("passengers", "empty", 0), "bad.csv": ("passengers", "rejected", 0),
        "blank.csv": ("passengers", "rejected", 0),
        "_abc.done": ("marker", "skipped", 0), ".abc.csv.tmp": ("marker", "skipped", 0),
        "i.json": ("products", "loaded", 1)}
    assert spark.read.parquet(f"{tmp_path_str}/passengers").count() == 2
    assert spark.read.parquet(f"{tmp_path_str}/products").count() == 1
    assert sorted(r["object_key"] for r in spark.read.parquet(f"{tmp_path_str}/quarantine").collect()) == \
        ["landing/passengers/dt=1/bad.csv", "landing/passengers/dt=1/blank.csv"]


def test_missing_inputs_counts_empty_as_missing(spark):
    landed = objects(spark, [("a.csv", "h\n"), ("b.csv", "")])
    manifest = spark.createDataFrame(
        [(1, dt.date(2025, 1, 1), "a.csv"), (1, dt.date(2025, 1, 1), "b.csv"),
         (2, dt.date(2025, 1, 2), "c.csv"), (2, dt.date(2025, 1, 2), "c.csv")],
        schemas.INPUT_MANIFEST)
    got = sorted(tuple(r) for r in landing.missing_inputs(manifest, landed).collect())
    assert got == [(1, dt.date(2025, 1, 1), "b.csv"), (2, dt.date(2025, 1, 2), "c.csv")]


def test_arrival_lag_bounds_ignore_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        df = spark.createDataFrame([
            ("landing/feedback/dt=2025-03-30/a.csv", dt.datetime(2025, 4, 2, 0, 0), "x"),
            ("landing/feedback/dt=2025-03-30/b.csv", dt.datetime(2025, 4, 2, 0, 0, 1), "x"),
            ("landing/feedback/dt=2025-03-30/c.csv", dt.datetime(2025, 3, 29, 23, 0), "x"),
            ("landing/feedback/dt=2025-03-30/_m.done", dt.datetime(2025, 3, 30), ""),
            ("landing/feedback/undated.csv", dt.datetime(2025, 3, 30), "x")], schemas.LANDING_FILES)
        got = [tuple(r) for r in landing.arrival_lag(df).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [("feedback", 3, 1, 1, 1, pytest.approx(3 + 1 / 86400))]
