"""Parameter binding, the stamped summary load and the declared table."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from aerolake import session
from aerolake.catalog import sql
from aerolake.plans import delay_rating, occupancy
from aerolake.sources.tables import read_table


def test_bound_values_are_never_sql(spark, small_dir):
    sql.register_tables(spark, small_dir, ["flights"])
    # Made-up hostile parameter: it must match only a row with this exact text.
    hostile = "x' OR '1'='1"
    rows = sql.sql_query(spark, sql.SCHEDULE_BY_ORIGIN_AND_DATES,
                         {"origin": hostile, "date_from": dt.date(2025, 1, 1),
                          "date_to": dt.date(2025, 12, 31)})
    assert rows.count() == 0
    named = sql.sql_query(spark, "SELECT count(*) AS n FROM IDENTIFIER(:t)", {"t": "flights"})
    assert named.first()["n"] == read_table(spark, small_dir, "flights").count()


def test_parameterized_dates_are_inclusive(spark, small_dir):
    flights = read_table(spark, small_dir, "flights")
    day = flights.first()["date"]
    origin = flights.first()["origin"]
    got = sql.run_sql_parameterized(spark, small_dir, origin, day.isoformat(), day.isoformat())
    assert got.count() == flights.where((flights.origin == origin) & (flights.date == day)).count()


def test_stamped_load_laws(spark, small_dir, tmp_path_str):
    db = session.fresh_database(spark, "stamp_test")
    staging = os.path.join(tmp_path_str, "staging")
    summary = delay_rating.export_summary(spark, small_dir, db, staging)
    stamp = dt.datetime(2026, 1, 5, 8, 30, 0, 123456)
    table = f"{db}.lab"
    loaded = delay_rating.stamped_summary_load(spark, staging, table, "append", stamp,
                                               export_path=os.path.join(tmp_path_str, "export"))
    assert {r["date_insert"] for r in loaded.collect()} == {stamp}
    unstamped = loaded.drop("date_insert")
    assert unstamped.exceptAll(summary).count() == 0 and summary.exceptAll(unstamped).count() == 0
    again = delay_rating.stamped_summary_load(spark, staging, table, "overwrite")
    assert again.count() == summary.count() and len({r["date_insert"] for r in again.collect()}) == 1
    assert os.listdir(os.path.join(tmp_path_str, "export"))


def test_declared_table_load_shares_one_time(spark, small_dir):
    rows = sql.run_declared_table(spark, small_dir).collect()
    assert len(rows) == read_table(spark, small_dir, "flight_delays").count()
    assert len({r["date_insert"] for r in rows}) == 1 and rows[0]["date_insert"] is not None


def test_too_long_values_fail_declared_loads(spark):
    # Made-up flight number of 12 characters, the last two being spaces.
    rows = spark.createDataFrame([("AA00000001", "X"), ("AA00000002  ", "Y")], "flight_number string, origin string")
    table = f"{session.fresh_database(spark, 'limits')}.lab"
    sql.declare_lab_table(spark, table)
    with pytest.raises(Exception, match="takes 10 characters"):
        sql.insert_by_name(spark, table, rows)
    assert spark.table(table).count() == 0
    sql.insert_by_name(spark, table, rows.where("origin = 'X'"))
    assert [r.flight_number for r in spark.table(table).collect()] == ["AA00000001"]
    flights = spark.createDataFrame([("AA00000002  ", "X", "Y", None, 4)], "flight_number string, origin string, destination string, date date, capacity int")
    analysis = f"{session.fresh_database(spark, 'limits')}.flights_analysis"
    with pytest.raises(Exception, match="takes 10 characters"):
        occupancy.load_flights_analysis(spark, flights, flights, analysis)
    assert spark.table(analysis).count() == 0
