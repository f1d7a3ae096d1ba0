"""Which flight numbers the airline's tables share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.sources.tables import read_table

TABLES = ["flights", "operated_flights", "flight_delays", "passengers", "feedback", "departures"]


def flight_number_coverage(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per flight number found in any of ``tables``, with the number of
    its rows in each.  Joins on the flight number leave out those with a 0."""
    counts = [table.where("flight_number IS NOT NULL").groupBy("flight_number").agg(F.count("*").alias(name)) for name, table in tables.items()]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts)
    return together.groupBy("flight_number").agg(*[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in tables])


def run_flight_number_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each flight number in schedule, operations, delays, bookings, feedback and departures."""
    return flight_number_coverage({name: read_table(spark, data_dir, name) for name in TABLES})


# Reference SQL (DuckDB dialect) over the same tables, used to test the job.
FLIGHT_NUMBER_COVERAGE_SQL = f"""
SELECT flight_number, {', '.join(f"count(*) FILTER (WHERE source = '{name}') AS {name}" for name in TABLES)}
FROM ({' UNION ALL '.join(f"SELECT flight_number, '{name}' AS source FROM {name}" for name in TABLES)})
WHERE flight_number IS NOT NULL GROUP BY flight_number
"""
