"""Seat occupancy per scheduled flight row.

Bookings are counted per flight number first (a partial aggregate in
every task, so the busiest flight number costs one row per task in the
shuffle), then attached to the schedule.  The schedule keeps all of its
rows; the count side has one row per flight number and is broadcast only
when adaptive execution measures it small enough.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake import session
from aerolake.functions.scalar import booked_rate, fill_missing, ratio_percent, round_half_up
from aerolake.operators.aggregate import group_count
from aerolake.catalog.sql import insert_by_name
from aerolake.operators.join import attach
from aerolake.sinks.writers import append_table, count_written, overwrite_table
from aerolake.sources.tables import read_table

KEY = "flight_number"
log = logging.getLogger(__name__)


def occupancy_all(flights: DataFrame, passengers: DataFrame) -> DataFrame:
    """Every schedule row with ``passenger_count`` and ``occupancy_rate``
    (count / capacity * 100, divided first, rounded half up to 2 places).

    Afterwards NULL capacity, count and rate become 0: no bookings give 0
    and 0.0, a NULL or zero capacity gives rate 0.0.  Rates above 100 stay.
    """
    counts = group_count(passengers, KEY, "passenger_count")
    joined = attach(flights, counts, KEY, "left")
    rated = joined.withColumn(
        "occupancy_rate", round_half_up(ratio_percent("passenger_count", "capacity"), 2))
    return fill_missing(rated, 0, subset=["capacity", "passenger_count", "occupancy_rate"])


def occupancy_booked(flights: DataFrame, passengers: DataFrame) -> DataFrame:
    """Schedule rows whose flight number has bookings, with the unrounded
    rate; a NULL capacity gives rate 0.0 (capacity stays NULL) and a zero
    capacity gives +Infinity."""
    counts = group_count(passengers, KEY, "passenger_count")
    joined = attach(flights, counts, KEY, "inner")
    return joined.withColumn("occupancy_rate", booked_rate(F.col("passenger_count"), F.col("capacity")))


def route_occupancy(occupancy: DataFrame) -> DataFrame:
    """Per (origin, destination) of ``occupancy_all`` rows: schedule rows,
    seats, bookings and the mean occupancy rate."""
    return occupancy.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("schedule_rows"),
        F.sum("capacity").cast("bigint").alias("seats"),
        F.sum("passenger_count").cast("bigint").alias("bookings"),
        F.avg("occupancy_rate").alias("average_occupancy"),
    )


def monthly_route_occupancy(occupancy: DataFrame) -> DataFrame:
    """Per (origin, destination) and calendar month of the schedule date of
    ``occupancy_all`` rows: schedule rows, seats, bookings and the mean
    occupancy rate, to follow seasonal load on each route."""
    return occupancy.groupBy(
        "origin", "destination", F.date_trunc("month", F.col("date")).cast("date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("schedule_rows"),
        F.sum("capacity").cast("bigint").alias("seats"),
        F.sum("passenger_count").cast("bigint").alias("bookings"),
        F.avg("occupancy_rate").alias("average_occupancy"),
    )


def run_occupancy_all(spark: SparkSession, data_dir: str, database: str | None = None,
                      table: str = "flights_occupancy") -> DataFrame:
    """Compute ``occupancy_all`` and overwrite ``database.table`` with it."""
    database = database or session.fresh_database(spark, "occupancy")
    result = occupancy_all(read_table(spark, data_dir, "flights"),
                           read_table(spark, data_dir, "passengers"))
    overwrite_table(result, f"{database}.{table}")
    return spark.table(f"{database}.{table}")


def append_occupancy_booked(spark: SparkSession, data_dir: str, table: str) -> int:
    """Append the ``occupancy_booked`` rows to ``table``; returns
    rows_inserted, counted from the write itself."""
    result = occupancy_booked(read_table(spark, data_dir, "flights"),
                              read_table(spark, data_dir, "passengers"))
    inserted = count_written(result, lambda df: append_table(df, table))
    log.info("appended %d occupancy rows to %s", inserted, table)
    return inserted


def run_occupancy_booked(spark: SparkSession, data_dir: str, database: str | None = None,
                         table: str = "flights_analysis") -> DataFrame:
    """Append ``occupancy_booked`` to a fresh occupancy table and return it."""
    database = database or session.fresh_database(spark, "occupancy")
    append_occupancy_booked(spark, data_dir, f"{database}.{table}")
    return spark.table(f"{database}.{table}")


FLIGHTS_ANALYSIS_DDL = """
CREATE TABLE IF NOT EXISTS {name} (
  flight_number VARCHAR(10), departure_city VARCHAR(50), arrival_city VARCHAR(50),
  capacity INT, passenger_count INT, occupancy_rate DOUBLE
) USING parquet
"""


def load_flights_analysis(spark: SparkSession, flights: DataFrame, passengers: DataFrame, table: str) -> None:
    """Append the ``occupancy_booked`` rows to the declared ``table``, created
    if absent.  A value that does not fit its column fails the whole load."""
    spark.sql(FLIGHTS_ANALYSIS_DDL.format(name=table))
    insert_by_name(spark, table, occupancy_booked(flights, passengers).select(
        "flight_number", F.col("origin").alias("departure_city"), F.col("destination").alias("arrival_city"),
        "capacity", "passenger_count", "occupancy_rate"))


def run_flights_analysis_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared table after one load into a fresh database."""
    table = f"{session.fresh_database(spark, 'analysis')}.flights_analysis"
    load_flights_analysis(spark, read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "passengers"), table)
    return spark.table(table)


def run_load_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row, ``rows_inserted``: the rows one ``occupancy_booked`` load
    appended."""
    database = session.fresh_database(spark, "occupancy")
    inserted = append_occupancy_booked(spark, data_dir, f"{database}.flights_analysis")
    return spark.createDataFrame([(inserted,)], "rows_inserted bigint")


def run_route_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule rows, seats, bookings and mean occupancy per route."""
    return route_occupancy(occupancy_all(read_table(spark, data_dir, "flights"),
                                         read_table(spark, data_dir, "passengers")))


def run_monthly_route_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule rows, seats, bookings and mean occupancy per route and month."""
    return monthly_route_occupancy(occupancy_all(read_table(spark, data_dir, "flights"),
                                                 read_table(spark, data_dir, "passengers")))


# Reference SQL (DuckDB dialect) over the same tables, used to test the jobs.
OCCUPANCY_ALL_SQL = """
WITH bookings AS (
  SELECT flight_number, count(*) AS n FROM passengers
  WHERE flight_number IS NOT NULL GROUP BY flight_number)
SELECT f.flight_number, f.origin, f.destination, f.date,
       coalesce(f.capacity, 0) AS capacity,
       coalesce(b.n, 0) AS passenger_count,
       coalesce(round(CASE WHEN f.capacity <> 0 THEN b.n::DOUBLE / f.capacity * 100 END, 2), 0.0)
         AS occupancy_rate
FROM flights f LEFT JOIN bookings b ON f.flight_number = b.flight_number
"""

FLIGHTS_ANALYSIS_SQL = """
SELECT f.flight_number, f.origin AS departure_city, f.destination AS arrival_city, f.capacity, CAST(p.n AS INT) AS passenger_count,
       CASE WHEN f.capacity IS NULL THEN 0.0::DOUBLE WHEN f.capacity = 0 THEN 'Infinity'::DOUBLE
            ELSE p.n::DOUBLE / f.capacity::DOUBLE * 100 END AS occupancy_rate
FROM flights f JOIN (SELECT flight_number, count(*) AS n FROM passengers GROUP BY 1) p ON f.flight_number = p.flight_number
"""

OCCUPANCY_BOOKED_SQL = """
WITH bookings AS (
  SELECT flight_number, count(*) AS n FROM passengers
  WHERE flight_number IS NOT NULL GROUP BY flight_number)
SELECT f.flight_number, f.origin, f.destination, f.date, f.capacity,
       b.n AS passenger_count,
       CASE WHEN f.capacity IS NULL THEN 0.0
            WHEN f.capacity = 0 THEN 'inf'::DOUBLE
            ELSE b.n::DOUBLE / f.capacity * 100 END AS occupancy_rate
FROM flights f JOIN bookings b ON f.flight_number = b.flight_number
"""

LOAD_ROW_COUNT_SQL = f"SELECT count(*) AS rows_inserted FROM ({OCCUPANCY_BOOKED_SQL})"

ROUTE_OCCUPANCY_SQL = f"""
SELECT origin, destination, count(*) AS schedule_rows, sum(capacity) AS seats,
       sum(passenger_count) AS bookings, avg(occupancy_rate) AS average_occupancy
FROM ({OCCUPANCY_ALL_SQL}) GROUP BY origin, destination
"""

MONTHLY_ROUTE_OCCUPANCY_SQL = f"""
SELECT origin, destination, date_trunc('month', date)::DATE AS month, count(*) AS schedule_rows,
       sum(capacity) AS seats, sum(passenger_count) AS bookings,
       avg(occupancy_rate) AS average_occupancy
FROM ({OCCUPANCY_ALL_SQL}) GROUP BY origin, destination, date_trunc('month', date)
"""
