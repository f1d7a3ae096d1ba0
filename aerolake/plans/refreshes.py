"""Results that are kept between runs, each run adding only what is new.

A run at a time T takes the rows after the last run's time and not after T.
Its results and its time are stored in one step, so a run that fails is
simply repeated, and repeating one that succeeded changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from aerolake import session
from aerolake.operators.join import attach
from aerolake.operators.order import with_positions
from aerolake.schemas import PASSENGERS
from aerolake.sinks.parts import Parts, commit_parts, current_parts, read_parts, write_parts
from aerolake.sources.tables import read_table

RATING_SUMS = StructType([
    StructField("flight_number", StringType()), StructField("flight_date", DateType()),
    StructField("ratings", LongType()), StructField("total", LongType()), StructField("last_run", IntegerType())])
CODES = StructType([StructField("value", StringType()), StructField("code", IntegerType()), StructField("run", IntegerType())])
CODED = ("flight_number", "nationality")

# Times of the regular runs; a last one takes all the rest.
RUN_TIMES = [dt.datetime(2025, 4, 1), dt.datetime(2025, 7, 1), dt.datetime(2025, 10, 1), dt.datetime(2026, 1, 1)]


def _new_rows(rows: DataFrame, time: Column, parts: Parts, upto: dt.datetime) -> DataFrame | None:
    """The rows for a run at ``upto``; None if a run that late has been made."""
    if parts.mark is not None and upto.isoformat() <= parts.mark:
        return None
    as_time = lambda moment: F.lit(moment).cast("timestamp_ntz")
    new = rows.where(time <= as_time(upto.isoformat()))
    return new if parts.mark is None else new.where(time > as_time(parts.mark))


def refresh_ratings(spark: SparkSession, feedback: DataFrame, flight_days: DataFrame, path: str, upto: dt.datetime) -> None:
    """Merge the feedback of a run into the sums per flight and day at
    ``path``.  Only days with new ratings are written anew.  Repeated
    deliveries count once; feedback without a flight, day or rating is left out."""
    parts = current_parts(spark, path)
    new = _new_rows(feedback, F.col("submitted_at"), parts, upto)
    if new is None:
        return
    once = new.where("flight_number IS NOT NULL AND rating IS NOT NULL").select("feedback_id", "flight_number", "rating").dropDuplicates(["feedback_id"])
    rated = once.join(flight_days.where("flight_date IS NOT NULL"), "feedback_id")
    sums = rated.groupBy("flight_number", "flight_date").agg(
        F.count("*").alias("ratings"), F.sum("rating").cast("long").alias("total"), F.lit(parts.version + 1).alias("last_run"))
    # Written first, as the days that it touches decide what else is read.
    added = Parts(write_parts(sums, F.col("flight_date"), path), 0, None)
    stored = read_parts(spark, parts, RATING_SUMS, set(added.folders))
    merged = stored.unionByName(read_parts(spark, added, RATING_SUMS)).groupBy("flight_number", "flight_date").agg(
        F.sum("ratings").alias("ratings"), F.sum("total").alias("total"), F.max("last_run").alias("last_run"))
    commit_parts(spark, path, parts, write_parts(merged, F.col("flight_date"), path), upto.isoformat())


def rating_summary(spark: SparkSession, path: str) -> DataFrame:
    """Ratings, their mean and the last run that brought one, per flight and day."""
    sums = read_parts(spark, current_parts(spark, path), RATING_SUMS)
    return sums.select("flight_number", "flight_date", "ratings", (F.col("total") / F.col("ratings")).alias("average_rating"), "last_run")


def load_with_codes(spark: SparkSession, bookings: DataFrame, path: str, upto: dt.datetime) -> None:
    """Store the bookings of a run with integer codes for ``CODED`` columns.
    New values are numbered on from the highest code, in order of their code
    points; a code never changes.  NULL has none."""
    parts = current_parts(spark, path)
    new = _new_rows(bookings, F.col("booked_at"), parts, upto)
    if new is None:
        return
    run, folders = parts.version + 1, {}
    for column in CODED:
        known = read_parts(spark, parts, CODES, {part for part in parts.folders if part.startswith(f"{column}-")})
        first = (known.agg(F.max("code")).first()[0] or 0) + 1 if parts.folders and not known.isEmpty() else 0
        values = new.where(F.col(column).isNotNull()).select(F.col(column).alias("value")).distinct().join(known, "value", "left_anti")
        numbered = with_positions(values, [F.col("value")], "position")
        added = write_parts(numbered.select("value", (F.col("position") + (first - 1)).cast("int").alias("code"), F.lit(run).alias("run")),
                            F.lit(f"{column}-{run}"), path)
        folders |= added
        codes = known.unionByName(read_parts(spark, Parts(added, 0, None), CODES))
        new = attach(new, codes.select(F.col("value").alias(column), F.col("code").alias(f"{column}_code")), column)
    commit_parts(spark, path, parts, folders | write_parts(new, F.lit(f"bookings-{run}"), path), upto.isoformat())


def lasting_codes(spark: SparkSession, path: str) -> DataFrame:
    """The dictionaries: column_name, value, code and the run that gave it."""
    parts = current_parts(spark, path)
    tables = [read_parts(spark, parts, CODES, {p for p in parts.folders if p.startswith(f"{column}-")}).select(F.lit(column).alias("column_name"), "*")
              for column in CODED]
    return tables[0].unionByName(tables[1])


def coded_bookings(spark: SparkSession, path: str) -> DataFrame:
    """The stored bookings of all runs, with their codes."""
    parts = current_parts(spark, path)
    schema = StructType([*PASSENGERS.fields, *(StructField(f"{column}_code", IntegerType()) for column in CODED)])
    return read_parts(spark, parts, schema, {p for p in parts.folders if p.startswith("bookings-")})


def _last_time(rows: DataFrame, time: str) -> dt.datetime:
    """A time for the run that takes all the rest."""
    latest = rows.agg(F.max(time)).first()[0]
    return max(latest or RUN_TIMES[-1], RUN_TIMES[-1] + dt.timedelta(microseconds=1))


def run_rating_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating summary after four runs over the year and one for the rest."""
    path, feedback = session.new_work_dir(spark, "ratings"), read_table(spark, data_dir, "feedback")
    for upto in [*RUN_TIMES, _last_time(feedback, "submitted_at")]:
        refresh_ratings(spark, feedback, read_table(spark, data_dir, "feedback_flights"), path, upto)
    return rating_summary(spark, path)


def run_lasting_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both dictionaries after four loads over the year and one for the rest."""
    path, bookings = session.new_work_dir(spark, "codes"), read_table(spark, data_dir, "passengers")
    for upto in [*RUN_TIMES, _last_time(bookings, "booked_at")]:
        load_with_codes(spark, bookings, path, upto)
    return lasting_codes(spark, path)


# Reference SQL (DuckDB dialect) over the same tables, used to test the jobs.
_RUN = "1 + ({0} > '2025-04-01')::INT + ({0} > '2025-07-01')::INT + ({0} > '2025-10-01')::INT + ({0} > '2026-01-01')::INT"

RATING_REFRESH_SQL = f"""
SELECT flight_number, flight_date, count(*) AS ratings, avg(rating) AS average_rating, max({_RUN.format('submitted_at')}) AS last_run
FROM (SELECT DISTINCT * FROM feedback) JOIN feedback_flights USING (feedback_id)
WHERE flight_number IS NOT NULL AND flight_date IS NOT NULL AND rating IS NOT NULL
GROUP BY ALL
"""

LASTING_CODES_SQL = f"""
WITH v AS (
  SELECT 'flight_number' AS column_name, flight_number AS value, {_RUN.format('booked_at')} AS run FROM passengers
  UNION ALL SELECT 'nationality', nationality, {_RUN.format('booked_at')} FROM passengers),
first AS (SELECT column_name, value, min(run) AS run FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY run, value) - 1)::INT AS code, run FROM first
"""
