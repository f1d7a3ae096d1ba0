"""Flights by day: what was scheduled, what was flown, and how it was rated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.sources.tables import read_table


def dated_feedback(feedback: DataFrame, feedback_flights: DataFrame) -> DataFrame:
    """Feedback with the day of the flight it is about, each submission once;
    feedback without a known day is left out."""
    once = feedback.select("feedback_id", "flight_number", "rating", "submitted_at").distinct()
    return once.join(feedback_flights.where("flight_date IS NOT NULL").distinct(), "feedback_id")


def flight_day_summary(flights: DataFrame, operated: DataFrame, feedback: DataFrame) -> DataFrame:
    """One row per flight number and day that was scheduled or flown, with its
    delay and the ratings of ``feedback`` (as :func:`dated_feedback` gives it).

    All sources are stacked and aggregated once, so a busy flight is
    pre-aggregated in every task and no join can be skewed by it.
    """
    scheduled = flights.select("flight_number", "date", F.lit(True).alias("scheduled"))
    flown = operated.select("flight_number", F.col("flight_date").alias("date"), F.lit(True).alias("operated"), "delay_minutes")
    rated = feedback.where("flight_number IS NOT NULL").select("flight_number", F.col("flight_date").alias("date"), "rating")
    stacked = scheduled.unionByName(flown, allowMissingColumns=True).unionByName(rated, allowMissingColumns=True)
    return stacked.groupBy("flight_number", "date").agg(
        F.coalesce(F.max("scheduled"), F.lit(False)).alias("scheduled"),
        F.coalesce(F.max("operated"), F.lit(False)).alias("operated"),
        F.max("delay_minutes").alias("delay_minutes"),
        F.count("rating").alias("ratings"),
        F.avg("rating").alias("average_rating"),
    ).where("scheduled OR operated")


def rating_arrival_days(feedback: DataFrame) -> DataFrame:
    """Ratings by the days between flight and submission, and the share that
    had arrived by then.  The running sum is over one row per day."""
    days = F.datediff(F.to_date("submitted_at"), "flight_date")
    counted = feedback.where("rating IS NOT NULL").groupBy(days.alias("days_after")).agg(F.count("*").alias("ratings"))
    upto = Window.orderBy("days_after").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return counted.withColumn("arrived_share", F.sum("ratings").over(upto) / F.sum("ratings").over(every))


def _dated_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return dated_feedback(read_table(spark, data_dir, "feedback"), read_table(spark, data_dir, "feedback_flights"))


def run_flight_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule, operation, delay and ratings of every flight day."""
    return flight_day_summary(read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "operated_flights"),
                              _dated_feedback(spark, data_dir))


def run_rating_arrival_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after the flight ratings arrive, to tell when a summary is complete."""
    return rating_arrival_days(_dated_feedback(spark, data_dir))


# Reference SQL (DuckDB dialect) over the same tables, used to test the jobs.
FLIGHT_DAY_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT flight_number, date FROM flights),
o AS (SELECT DISTINCT flight_number, flight_date AS date, delay_minutes FROM operated_flights),
r AS (
  SELECT f.flight_number, d.flight_date AS date, count(f.rating) AS ratings, avg(f.rating) AS average_rating
  FROM (SELECT DISTINCT feedback_id, flight_number, rating FROM feedback) f
  JOIN (SELECT DISTINCT * FROM feedback_flights) d USING (feedback_id)
  GROUP BY ALL)
SELECT flight_number, date, s.date IS NOT NULL AS scheduled, o.date IS NOT NULL AS operated, o.delay_minutes,
       coalesce(r.ratings, 0) AS ratings, r.average_rating
FROM s FULL JOIN o USING (flight_number, date) LEFT JOIN r USING (flight_number, date)
"""

RATING_ARRIVAL_DAYS_SQL = """
WITH counted AS (
  SELECT CAST(date_diff('day', d.flight_date, CAST(f.submitted_at AS DATE)) AS INT) AS days_after, count(*) AS ratings
  FROM (SELECT DISTINCT feedback_id, rating, submitted_at FROM feedback) f
  JOIN (SELECT DISTINCT * FROM feedback_flights) d USING (feedback_id)
  WHERE f.rating IS NOT NULL AND d.flight_date IS NOT NULL GROUP BY 1)
SELECT a.days_after, a.ratings,
       (SELECT sum(ratings) FROM counted b WHERE b.days_after <= a.days_after) / (SELECT sum(ratings) FROM counted) AS arrived_share
FROM counted a
"""
