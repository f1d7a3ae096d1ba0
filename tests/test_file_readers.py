"""Readers of real files: header-aware CSV, CRLF dialect split across
tasks, modified-after selection, listings and SELECT over files."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from aerolake import schemas
from aerolake.sinks.writers import write_csv
from aerolake.sources import files
from aerolake.sources.tables import read_table

# Files below hold made-up passengers for the tests.
HDR = "passenger_id,flight_number,name,nationality,fare"


def write(path, text, when=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    if when is not None:
        stamp = when.replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (stamp, stamp))


def test_csv_folder_with_differing_header_orders(spark, tmp_path_str):
    write(f"{tmp_path_str}/a.csv", f"{HDR}\n1,AA1,Ana,ESP,3\n")
    write(f"{tmp_path_str}/b.csv", "fare,name,flight_number,passenger_id,nationality\r\n4,Ben,AA2,2,USA\r\n")
    rows = sorted(tuple(r) for r in files.read_csv_by_header(spark, tmp_path_str,
                                                             schemas.LANDED_PASSENGERS).collect())
    assert rows == [(1, "AA1", "Ana", "ESP", 3), (2, "AA2", "Ben", "USA", 4)]


def test_plain_reader_refuses_a_header_in_another_order(spark, tmp_path_str):
    write(f"{tmp_path_str}/a.csv", "fare,name,flight_number,passenger_id,nationality\n4,Ben,AA2,2,USA\n")
    with pytest.raises(Exception):
        files.read_csv(spark, tmp_path_str, schemas.LANDED_PASSENGERS).collect()


def test_crlf_dialect_rows_do_not_depend_on_split_size(spark, tmp_path_str):
    lines = [HDR] + [f"{i},AA{i % 7},\"Name, {i}\nsecond line\",ESP,{i}" for i in range(3000)]
    write(f"{tmp_path_str}/big.csv", "\r\n".join(lines) + "\r\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(16 * 1024))
        small = files.read_csv_dialect(spark, tmp_path_str, schemas.LANDED_PASSENGERS)
        assert small.rdd.getNumPartitions() > 1
        got_small = sorted(tuple(r) for r in small.collect())
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024 * 1024))
        whole = files.read_csv_dialect(spark, tmp_path_str, schemas.LANDED_PASSENGERS)
        assert whole.rdd.getNumPartitions() == 1
        got_whole = sorted(tuple(r) for r in whole.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got_small == got_whole and len(got_small) == 3000
    assert all("\r" not in r[2] for r in got_small)
    assert (5, "AA5", "Name, 5\nsecond line", "ESP", 5) in got_small


def test_modified_after_is_strict_and_empty_is_not_an_error(spark, tmp_path_str):
    cutoff = dt.datetime(2025, 7, 1)
    write(f"{tmp_path_str}/p/dt=1/old.csv", f"{HDR}\n1,A,B,C,1\n", cutoff - dt.timedelta(days=1))
    write(f"{tmp_path_str}/p/dt=2/new.csv", f"{HDR}\n2,A,B,C,2\n", cutoff + dt.timedelta(seconds=1))
    got = files.read_modified_after(spark, f"{tmp_path_str}/p", schemas.LANDED_PASSENGERS, cutoff)
    assert [r["passenger_id"] for r in got.collect()] == [2]
    none = files.read_modified_after(spark, f"{tmp_path_str}/p", schemas.LANDED_PASSENGERS,
                                     cutoff + dt.timedelta(days=1))
    assert none.count() == 0 and none.columns == schemas.LANDED_PASSENGERS.fieldNames()


def test_inventory_lists_without_contents(spark, tmp_path_str):
    write(f"{tmp_path_str}/landing/a/x.csv", "abc")
    write(f"{tmp_path_str}/landing/b/y.json", "[1]")
    write(f"{tmp_path_str}/landing/b/_marker.done", "")
    listing = files.inventory_files(spark, f"{tmp_path_str}/landing")
    rows = sorted((os.path.basename(r["path"]), os.path.basename(r["directory"]), r["size_bytes"])
                  for r in listing.collect())
    assert rows == [("x.csv", "a", 3), ("y.json", "b", 3)]
    assert "content" not in listing.columns


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_select_from_files(spark, small_dir, tmp_path_str, fmt):
    departures = read_table(spark, small_dir, "departures")
    path = os.path.join(tmp_path_str, fmt)
    if fmt == "csv":
        write_csv(departures, path)
    else:
        departures.write.format(fmt).option("timestampNTZFormat",
                                            "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").save(path)
    got = files.select_from_files(spark, path, fmt, "distance_km > 30", ["departure_id", "distance_km"],
                                  schema=schemas.DEPARTURES if fmt != "parquet" else None)
    expected = departures.where("distance_km > 30").select("departure_id", "distance_km")
    assert sorted(got.collect()) == sorted(expected.collect())


def test_crlf_files_map_columns_by_header(spark, tmp_path_str):
    a = [HDR] + [f"{i},AA{i % 7},\"Name, {i}\nline\",NA,{i}" for i in range(2000)]
    b = ["fare,name,passenger_id,nationality,flight_number"] + \
        [f",\" pad \",{10_000 + i},\"\",BB" for i in range(1500)]
    write(f"{tmp_path_str}/a.csv", "\r\n".join(a) + "\r\n")
    write(f"{tmp_path_str}/b.csv", "\r\n".join(b) + "\r\n")
    write(f"{tmp_path_str}/h.csv", HDR + "\r\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(8 * 1024))
        df = files.read_csv_by_header(spark, tmp_path_str, schemas.LANDED_PASSENGERS, line_sep="\r\n")
        rows = sorted(tuple(r) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 3500
    assert (5, "AA5", "Name, 5\nline", None, 5) in rows
    assert (10_003, "BB", " pad ", "", None) in rows


def test_crlf_file_with_an_unnamed_column(spark, tmp_path_str):
    write(f"{tmp_path_str}/a.csv", "passenger_id,,name\r\n1,x,Ana\r\n")
    rows = [tuple(r) for r in files.read_csv_by_header(
        spark, tmp_path_str, schemas.LANDED_PASSENGERS, line_sep="\r\n").collect()]
    assert rows == [(1, None, "Ana", None, None)]


def test_wide_crlf_file(spark, tmp_path_str):
    extra = [f"x{i}" for i in range(100)]
    header = ",".join(extra + ["fare", "passenger_id"])
    write(f"{tmp_path_str}/w.csv", header + "\r\n" + ",".join(["v"] * 100 + ["7", "42"]) + "\r\n")
    rows = [tuple(r) for r in files.read_csv_by_header(
        spark, tmp_path_str, schemas.LANDED_PASSENGERS, line_sep="\r\n").collect()]
    assert rows == [(42, None, None, None, 7)]


def test_modified_window(spark, tmp_path_str):
    start = dt.datetime(2025, 7, 1)
    for day in range(4):
        write(f"{tmp_path_str}/p/d{day}.csv", f"{HDR}\n{day},A,B,C,1\n", start + dt.timedelta(days=day))
    got = files.read_modified_after(spark, f"{tmp_path_str}/p", schemas.LANDED_PASSENGERS, start,
                                    before=start + dt.timedelta(days=3))
    assert sorted(r["passenger_id"] for r in got.collect()) == [1, 2]


def test_select_with_alias_and_quoted_names(spark, small_dir):
    from aerolake.sources.tables import table_path

    got = files.select_from_files(spark, table_path(small_dir, "departures"), "parquet",
                                  's."distance_km" > 30', alias="s", quoted_identifiers=True)
    expected = read_table(spark, small_dir, "departures").where("distance_km > 30")
    assert got.count() == expected.count()
    assert spark.conf.get("spark.sql.ansi.doubleQuotedIdentifiers") == "false"
    assert "GreaterThan(distance_km,30" in got._jdf.queryExecution().executedPlan().toString()


def test_large_file_without_free_text_is_read_by_several_tasks(spark, small_dir, tmp_path_str):
    from aerolake.schemas import DEPARTURES
    from aerolake.sinks.writers import write_csv
    from aerolake.sources.files import read_csv
    from aerolake.sources.tables import read_table

    departures = read_table(spark, small_dir, "departures")
    write_csv(departures.coalesce(1), f"{tmp_path_str}/csv")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        split = read_csv(spark, f"{tmp_path_str}/csv", DEPARTURES, multi_line=False)
        assert split.rdd.getNumPartitions() > 1
        assert sorted(map(str, split.collect())) == sorted(map(str, departures.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
