"""Streaming loads of landed CSV files: exactly once per file across
restarts, replay-safe table loads and a running summary."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from aerolake import schemas
from aerolake.streaming import landing_stream

# Files below hold made-up passengers and feedback for the tests.
HDR_P = "passenger_id,flight_number,name,nationality,fare"
HDR_F = "feedback_id,flight_number,customer_id,rating"


def land(root, key, content, when):
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(content)
    stamp = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc).timestamp() + when
    os.utime(path, (stamp, stamp))


def test_csv_to_parquet_once_per_file_across_restarts(spark, tmp_path_str):
    root = os.path.join(tmp_path_str, "lake")
    land(root, "landing/passengers/dt=1/a.csv", f"{HDR_P}\r\n1,AA1,Ana,ESP,10\r\n2,AA1,Ben,NA,\r\n", 1)
    land(root, "landing/passengers/dt=1/b.csv", f"fare,passenger_id,name,nationality,flight_number\n"
                                                f"5,3,\"Doe, \"\"J\"\"\",USA,AA2\n", 2)
    land(root, "landing/passengers/dt=1/h.csv", f"{HDR_P}\n", 3)
    land(root, "landing/passengers/dt=1/_x.done", "", 4)
    land(root, "landing/passengers/dt=1/.c.csv.tmp", "junk", 5)

    def run():
        return landing_stream.stream_csv_to_parquet(
            spark, f"{root}/landing/passengers", "landing/passengers/",
            schemas.LANDED_PASSENGERS, os.path.join(tmp_path_str, "out"),
            os.path.join(tmp_path_str, "cp"), max_files_per_trigger=1)

    first = sorted(tuple(r) for r in run().collect())
    assert first == [(1, "AA1", "Ana", "ESP", 10, "landing/passengers/dt=1/a.csv"),
                     (2, "AA1", "Ben", None, None, "landing/passengers/dt=1/a.csv"),
                     (3, "AA2", 'Doe, "J"', "USA", 5, "landing/passengers/dt=1/b.csv")]
    assert sorted(tuple(r) for r in run().collect()) == first  # restart, nothing new
    deeper = ["landing/passengers/d.csv", "landing/passengers/dt=2/d.csv", "landing/passengers/dt=2/late/d.csv"]
    for key in deeper:
        land(root, key, f"{HDR_P}\n4,AA3,Cy,PER,7\n", 10)
    final = sorted(tuple(r) for r in run().collect())
    assert final == first + [(4, "AA3", "Cy", "PER", 7, key) for key in deeper]


def test_table_load_is_replay_safe(spark, tmp_path_str):
    root = os.path.join(tmp_path_str, "lake")
    spark.sql("CREATE DATABASE IF NOT EXISTS stream_test LOCATION "
              f"'{os.path.join(tmp_path_str, 'db')}'")
    table = "stream_test.feedback_loaded"
    land(root, "landing/feedback/dt=1/a.csv", f"{HDR_F}\n1,AA1,0071234,4\n1,AA1,0071234,4\n", 1)

    def run():
        return landing_stream.stream_table_load(
            spark, f"{root}/landing/feedback", "landing/feedback/", schemas.LANDED_FEEDBACK,
            table, os.path.join(tmp_path_str, "cp"))

    assert sorted(tuple(r) for r in run().collect()) == [
        (1, "AA1", "0071234", 4, "landing/feedback/dt=1/a.csv")] * 2
    loader = landing_stream.make_table_loader(table, f"{table}_batches",
                                              ["feedback_id", "flight_number", "customer_id",
                                               "rating", "source_key"], os.path.join(tmp_path_str, "cp"))
    replayed = spark.createDataFrame([(9, "ZZ", "C", 1, "x")], "feedback_id bigint, flight_number "
                                     "string, customer_id string, rating int, source_key string")
    loader(replayed, 0)  # batch 0 was committed: skipped
    land(root, "landing/feedback/dt=2/b.csv", f"{HDR_F}\r\n2,AA2,C1,5\r\n", 5)
    rows = sorted(tuple(r) for r in run().collect())
    assert len(rows) == 3 and (9, "ZZ", "C", 1, "x") not in rows


def test_running_summary_survives_restart(spark, tmp_path_str):
    root = os.path.join(tmp_path_str, "lake")
    spark.sql("CREATE DATABASE IF NOT EXISTS stream_sum LOCATION "
              f"'{os.path.join(tmp_path_str, 'db')}'")
    table = "stream_sum.summary"
    land(root, "landing/feedback/dt=1/a.csv", f"{HDR_F}\n1,AA1,C,4\n2,AA1,C,NA\n3,,C,5\n", 1)

    def run():
        return landing_stream.stream_feedback_summary(
            spark, f"{root}/landing/feedback", "landing/feedback/", schemas.LANDED_FEEDBACK,
            table, os.path.join(tmp_path_str, "cp"))

    assert sorted(tuple(r) for r in run().collect()) == [("AA1", 1, 4.0)]
    land(root, "landing/feedback/dt=2/b.csv", f"{HDR_F}\n4,AA1,C,2\n5,AA2,C,NA\n", 5)
    assert sorted(tuple(r) for r in run().collect()) == [("AA1", 2, 3.0), ("AA2", 0, None)]
    assert sorted(tuple(r) for r in run().collect()) == [("AA1", 2, 3.0), ("AA2", 0, None)]


def test_uniform_csv_stream_splits_and_restarts(spark, tmp_path_str):
    root = os.path.join(tmp_path_str, "lake")
    land(root, "p/a.csv", f"{HDR_P}\r\n1,AA1,Ana,ESP,10\r\n2,AA1,\"Doe, J\",NA,\r\n", 1)

    def run():
        return landing_stream.stream_uniform_csv_to_parquet(
            spark, f"{root}/p/*.csv", schemas.LANDED_PASSENGERS, os.path.join(tmp_path_str, "out"),
            os.path.join(tmp_path_str, "cp"))

    first = sorted((r[0], r[2], r[3], r[4]) for r in run().collect())
    assert first == [(1, "Ana", "ESP", 10), (2, "Doe, J", None, None)]
    land(root, "p/b.csv", f"{HDR_P}\n3,AA2,Cy,PER,7\n", 5)
    assert sorted(r[0] for r in run().collect()) == [1, 2, 3]


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 2, 1, 0), (1, 3, 0, 2)])
def test_occupancy_is_the_same_in_any_order_of_arrival(spark, tmp_path_str, order):
    root, table = os.path.join(tmp_path_str, "lake"), f"stream_occupancy_{order[0]}.occupancy"
    spark.sql(f"CREATE DATABASE {table.partition('.')[0]} LOCATION '{tmp_path_str}/db'")
    header = "flight_number,origin,destination,date,capacity"
    files = [("landing/flights/a.csv", f"{header}\nAA1,X,Y,2025-01-01,4\nAA1,X,Y,2025-01-01,4\nAA1,X,Y,2025-01-02,0\n,X,Y,2025-01-01,4\n"),
             ("landing/flights/dt=1/b.csv", f"{header}\nAA2,X,Z,2025-01-01,NA\nAA3,X,Z,2025-01-01,9\naa1,X,Z,2025-01-01,9\n"),
             ("landing/passengers/dt=1/c.csv", f"{HDR_P}\n1,AA1,Ana,ESP,1\n1,AA1,Ana,ESP,1\n2,,Ben,ESP,1\n"),
             ("landing/passengers/dt=1/x/d.csv", f"{HDR_P}\n3,AA1,Cy,ESP,1\n4,AA2,Di,ESP,1\n")]
    for kind in ("flights", "passengers"):
        os.makedirs(f"{root}/landing/{kind}")
    for place in order:
        land(root, *files[place], 1)
        for _ in range(2):  # the second run is a restart with nothing new
            result = landing_stream.stream_occupancy(
                spark, f"{root}/landing/flights", f"{root}/landing/passengers", table, f"{tmp_path_str}/checkpoint")
    day = dt.date(2025, 1, 1)
    expected = [("AA1", "X", "Y", day, 4, 3, 75.0)] * 2 + [("AA1", "X", "Y", dt.date(2025, 1, 2), 0, 3, float("inf")), ("AA2", "X", "Z", day, None, 1, 0.0)]
    assert sorted(tuple(r) for r in result.collect()) == expected
