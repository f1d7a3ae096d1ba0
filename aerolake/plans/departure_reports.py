"""Reports and derived columns over the departures extract.  Runners take
``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.functions.scalar import fill_missing, ratio_percent, weekday_hour
from aerolake.operators.aggregate import route_report, weekday_hour_report
from aerolake.operators.order import head
from aerolake.sources.tables import read_table


def _departures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "departures")


def run_grouped_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and price and distance statistics per route, busiest first."""
    return route_report(_departures(spark, data_dir))


def run_weekday_hour_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, mean price and mean distance per ISO weekday and hour."""
    return weekday_hour_report(_departures(spark, data_dir))


def run_head(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` departures by time, numbered."""
    return head(_departures(spark, data_dir), ["scheduled_departure", "departure_id"], n)


def run_ratio_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price per 100 km of every departure; NULL for zero or missing distance."""
    return _departures(spark, data_dir).select(
        "departure_id", ratio_percent("price", "distance_km").alias("price_per_100km"))


def run_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures with missing or NaN price and distance set to 0."""
    return fill_missing(_departures(spark, data_dir), 0)


def run_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO weekday and hour of every departure."""
    return weekday_hour(_departures(spark, data_dir).select("departure_id", "scheduled_departure"),
                        "scheduled_departure").drop("scheduled_departure")


# Reference SQL (DuckDB dialect) over the same tables, used to test the jobs.
GROUPED_REPORT_SQL = """
SELECT origin, destination, count(*) AS departures,
       avg(CASE WHEN NOT isnan(price) THEN price END) AS avg_price,
       min(CASE WHEN NOT isnan(price) THEN price END) AS min_price,
       max(CASE WHEN NOT isnan(price) THEN price END) AS max_price,
       sum(distance_km) AS total_km
FROM departures GROUP BY origin, destination
ORDER BY departures DESC, origin, destination
"""

WEEKDAY_HOUR_PRICE_REPORT_SQL = """
SELECT isodow(scheduled_departure)::INT AS weekday, hour(scheduled_departure)::INT AS hour,
       count(*) AS departures, avg(CASE WHEN NOT isnan(price) THEN price END) AS avg_price,
       avg(distance_km) AS avg_distance_km
FROM departures GROUP BY 1, 2
"""

HEAD_SQL = """
SELECT *, row_number() OVER (ORDER BY scheduled_departure, departure_id) AS position
FROM departures QUALIFY position <= 10
"""

RATIO_PERCENT_SQL = """
SELECT departure_id,
       CASE WHEN distance_km <> 0 THEN price / distance_km * 100 END AS price_per_100km
FROM departures
"""

FILL_MISSING_SQL = """
SELECT departure_id, flight_number, origin, destination, scheduled_departure,
       CASE WHEN price IS NULL OR isnan(price) THEN 0.0 ELSE price END AS price,
       CASE WHEN distance_km IS NULL OR isnan(distance_km) THEN 0.0 ELSE distance_km END AS distance_km
FROM departures
"""

WEEKDAY_HOUR_SQL = """
SELECT departure_id, isodow(scheduled_departure)::INT AS weekday,
       hour(scheduled_departure)::INT AS hour
FROM departures
"""
