"""Per-flight reports over bookings, feedback and operated flights, and
the schedule listing.  Runners take ``(spark, data_dir)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake import session
from aerolake.functions.scalar import load_timestamp, round_ratio_half_up
from aerolake.operators import batched, encode
from aerolake.operators.aggregate import group_count, group_mean
from aerolake.operators.conform import TargetColumn, conform_to_schema
from aerolake.operators.join import attach_count, attach_group_mean, attach_mean
from aerolake.operators.order import tail, with_positions
from aerolake.operators.validate import rating_status
from aerolake.plans.delay_rating import delay_rating_summary
from aerolake.sinks.writers import append_table, overwrite_table
from aerolake.sources.tables import read_table

KEY = "flight_number"

# Shape of the declared flight_feedback_summary table.
FLIGHT_FEEDBACK_SUMMARY = [
    TargetColumn("flight_number", "string", 10),
    TargetColumn("origin", "string", 10),
    TargetColumn("destination", "string", 10),
    TargetColumn("average_delay", "double"),
    TargetColumn("average_rating", "double"),
]


def rounded_mean_rating(feedback: DataFrame) -> DataFrame:
    """Mean non-NULL rating per flight number, the exact quotient rounded
    half away from zero to 2 places."""
    return (feedback.where(F.col(KEY).isNotNull()).groupBy(KEY)
            .agg(round_ratio_half_up(F.sum("rating"), F.count("rating"), 2).alias("average_rating")))


def schedule_listing(flights: DataFrame) -> DataFrame:
    """The schedule ordered by date, capacity (largest first, NULL last),
    flight number and route, numbered 1..n in ``position``."""
    order = [F.col("date").asc(), F.col("capacity").desc_nulls_last(), F.col("flight_number").asc(),
             F.col("origin").asc(), F.col("destination").asc()]
    return with_positions(flights, order)


def validate_feedback(spark: SparkSession, feedback: DataFrame, database: str) -> DataFrame:
    """Check ratings (1 to 5) and flight numbers; valid rows go to the
    ``feedback_clean`` table, the rest with their status to
    ``feedback_quarantine``.  Returns every row with its status."""
    checked = rating_status(feedback).select("feedback_id", KEY, "rating", "status")
    overwrite_table(checked, f"{database}.feedback_checked")
    stored = spark.table(f"{database}.feedback_checked")
    append_table(stored.where(F.col("status") == "valid").drop("status"), f"{database}.feedback_clean")
    append_table(stored.where(F.col("status") != "valid"), f"{database}.feedback_quarantine")
    return stored


def dedupe_feedback(feedback: DataFrame) -> DataFrame:
    """Feedback with repeated deliveries collapsed: one row per
    ``feedback_id`` (rows sharing an id are copies of one submission).
    Shuffles on the id, which is spread evenly, so no task gets a hot key."""
    return feedback.dropDuplicates(["feedback_id"])


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def run_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings per flight number."""
    return group_count(_t(spark, data_dir, "passengers"), KEY, "passenger_count")


def run_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per flight number."""
    return group_mean(_t(spark, data_dir, "feedback"), KEY, "rating", "average_rating")


def run_round_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per flight number, rounded half up to two places."""
    return rounded_mean_rating(_t(spark, data_dir, "feedback"))


def run_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feedback rows of operated flight numbers with the mean delay of their flight number."""
    return attach_mean(_t(spark, data_dir, "feedback"), _t(spark, data_dir, "flight_delays"),
                       KEY, "delay_minutes", "average_delay", how="inner")


def run_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every departure with the number of bookings on its flight number."""
    return attach_count(_t(spark, data_dir, "departures"), _t(spark, data_dir, "passengers"),
                        KEY, "passenger_count", how="left")


def run_attach_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every operated-flight row with the mean delay of its flight number."""
    return attach_group_mean(_t(spark, data_dir, "flight_delays"), KEY, "delay_minutes",
                             "average_delay")


def run_load_timestamp(spark: SparkSession, data_dir: str,
                       load_time: dt.datetime = dt.datetime(2026, 1, 5, 8, 30, 0, 123456)) -> DataFrame:
    """Operated-flight rows stamped with one load time."""
    return load_timestamp(_t(spark, data_dir, "flight_delays"), load_time)


def run_feedback_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feedback with repeated deliveries collapsed."""
    return dedupe_feedback(_t(spark, data_dir, "feedback"))


def run_tail(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The last ``n`` feedback rows by submission time, numbered in time order."""
    return tail(_t(spark, data_dir, "feedback"), ["submitted_at", "feedback_id"], n)


def run_order_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """The schedule in report order, numbered."""
    return schedule_listing(_t(spark, data_dir, "flights"))


def run_feedback_rating_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feedback rows with a validation status; clean and quarantine tables written."""
    return validate_feedback(spark, _t(spark, data_dir, "feedback"),
                             session.fresh_database(spark, "feedback"))


def run_categorical_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode passengers' nationality; the dictionary is written next to the
    run's other outputs and the encoding reads it back from there."""
    passengers = _t(spark, data_dir, "passengers")
    path = f"{session.new_work_dir(spark, 'nationality-dictionary')}/dictionary"
    encode.build_dictionary(passengers, "nationality").write.parquet(path)
    encoded, _ = encode.categorical_encode(passengers, "nationality",
                                           dictionary=spark.read.parquet(path))
    return encoded


def run_batched_process(spark: SparkSession, data_dir: str, batch_rows: int = 10_000) -> DataFrame:
    """Name lengths of all passengers, computed in bounded Arrow batches."""
    passengers = _t(spark, data_dir, "passengers").select("passenger_id", "name")
    return batched.batched_process(passengers, batched.name_chars,
                                   "passenger_id bigint, name_chars int", batch_rows)


def run_conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delay and rating summary in the shape of the declared summary table."""
    summary = delay_rating_summary(_t(spark, data_dir, "flight_delays"), _t(spark, data_dir, "feedback"))
    return conform_to_schema(summary, FLIGHT_FEEDBACK_SUMMARY)


# Reference SQL (DuckDB dialect) over the same tables, used to test the jobs.
GROUP_COUNT_SQL = """
SELECT flight_number, count(*) AS passenger_count FROM passengers
WHERE flight_number IS NOT NULL GROUP BY flight_number
"""

GROUP_MEAN_SQL = """
SELECT flight_number, avg(rating) AS average_rating FROM feedback
WHERE flight_number IS NOT NULL GROUP BY flight_number
"""

ROUND_MEASURE_SQL = """
SELECT flight_number,
       round(sum(rating)::DECIMAL(38, 0) / count(rating)::DECIMAL(38, 0), 2)::DOUBLE AS average_rating
FROM feedback WHERE flight_number IS NOT NULL GROUP BY flight_number
"""

INNER_JOIN_SQL = """
SELECT f.feedback_id, f.flight_number, f.customer_id, f.rating, f.submitted_at, f.comment,
       d.a AS average_delay
FROM feedback f
JOIN (SELECT flight_number, avg(delay_minutes) AS a FROM flight_delays
      WHERE flight_number IS NOT NULL GROUP BY flight_number) d
  ON f.flight_number = d.flight_number
"""

LEFT_JOIN_SQL = """
SELECT d.departure_id, d.flight_number, d.origin, d.destination, d.scheduled_departure,
       d.price, d.distance_km, c.n AS passenger_count
FROM departures d
LEFT JOIN (SELECT flight_number, count(*) AS n FROM passengers
           WHERE flight_number IS NOT NULL GROUP BY flight_number) c
  ON d.flight_number = c.flight_number
"""

ATTACH_GROUP_MEAN_SQL = """
SELECT x.flight_number, x.origin, x.destination, x.delay_minutes, d.a AS average_delay
FROM flight_delays x
LEFT JOIN (SELECT flight_number, avg(delay_minutes) AS a FROM flight_delays
           WHERE flight_number IS NOT NULL GROUP BY flight_number) d
  ON x.flight_number = d.flight_number
"""

LOAD_TIMESTAMP_SQL = """
SELECT flight_number, origin, destination, delay_minutes,
       TIMESTAMP '2026-01-05 08:30:00.123456' AS date_insert
FROM flight_delays
"""

FEEDBACK_DEDUP_SQL = "SELECT DISTINCT * FROM feedback"

TAIL_SQL = """
SELECT feedback_id, flight_number, customer_id, rating, submitted_at, comment, 6 - r AS position
FROM (SELECT *, row_number() OVER (ORDER BY submitted_at DESC, feedback_id DESC) AS r FROM feedback)
WHERE r <= 5
"""

ORDER_BY_SQL = """
SELECT flight_number, origin, destination, date, capacity,
       row_number() OVER (ORDER BY date, capacity DESC NULLS LAST, flight_number, origin,
                                   destination) AS position
FROM flights
"""

FEEDBACK_RATING_VALIDATION_SQL = """
SELECT feedback_id, flight_number, rating,
       CASE WHEN flight_number IS NULL THEN 'null_flight'
            WHEN rating IS NULL THEN 'null_rating'
            WHEN rating NOT BETWEEN 1 AND 5 THEN 'out_of_range'
            ELSE 'valid' END AS status
FROM feedback
"""

CATEGORICAL_ENCODE_SQL = """
WITH d AS (
  SELECT nationality, (row_number() OVER (ORDER BY nationality) - 1)::INT AS code
  FROM (SELECT DISTINCT nationality FROM passengers WHERE nationality IS NOT NULL))
SELECT p.passenger_id, p.flight_number, p.name, p.nationality, p.fare, p.booked_at,
       d.code AS nationality_code
FROM passengers p LEFT JOIN d ON p.nationality = d.nationality
"""

BATCHED_PROCESS_SQL = """
SELECT passenger_id, length(name)::INT AS name_chars FROM passengers
"""

CONFORM_TO_SCHEMA_SQL = """
WITH d AS (SELECT flight_number, avg(delay_minutes) AS average_delay FROM flight_delays
           WHERE flight_number IS NOT NULL GROUP BY flight_number),
     r AS (SELECT flight_number, avg(rating) AS average_rating FROM feedback
           WHERE flight_number IS NOT NULL GROUP BY flight_number)
SELECT x.flight_number, x.origin, x.destination, d.average_delay, r.average_rating
FROM flight_delays x
LEFT JOIN d ON x.flight_number = d.flight_number
LEFT JOIN r ON x.flight_number = r.flight_number
"""
