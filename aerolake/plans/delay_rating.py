"""Mean delay and passenger rating per operated flight, and what follows
from them: the stamped load, correlation and delay bands.

Both means are per-flight-number aggregates (partially aggregated before
their shuffles) attached to the operated-flight rows, so a flight number
with a large share of rows never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake import fs, session
from aerolake.functions.scalar import load_timestamp
from aerolake.operators.aggregate import group_mean
from aerolake.operators.join import attach
from aerolake.schemas import DELAY_RATING_SUMMARY
from aerolake.sinks.writers import append_table, overwrite_table, write_csv
from aerolake.sources.files import read_csv
from aerolake.sources.tables import read_table, table_path

KEY = "flight_number"


def delay_rating_summary(delays: DataFrame, feedback: DataFrame) -> DataFrame:
    """Every ``flight_delays`` row with ``average_delay`` (mean non-NULL
    delay over rows with its flight number) and ``average_rating`` (mean
    non-NULL rating of its feedback, every row counted as given); both
    NULL for a NULL flight number."""
    mean_delay = group_mean(delays, KEY, "delay_minutes", "average_delay")
    mean_rating = group_mean(feedback, KEY, "rating", "average_rating")
    return attach(attach(delays, mean_delay, KEY), mean_rating, KEY)


def flight_means(delays: DataFrame, feedback: DataFrame) -> DataFrame:
    """Per non-NULL flight number present in both: mean delay and mean rating."""
    return (group_mean(delays, KEY, "delay_minutes", "average_delay")
            .join(group_mean(feedback, KEY, "rating", "average_rating"), on=KEY, how="inner"))


def delay_rating_correlation(delays: DataFrame, feedback: DataFrame) -> DataFrame:
    """One row: ``flight_numbers`` with both means, and the Pearson
    correlation of the two means over them (each flight number weighing
    once); NULL with fewer than two or a constant side."""
    means = flight_means(delays, feedback).where(
        F.col("average_delay").isNotNull() & F.col("average_rating").isNotNull())
    stats = means.agg(
        F.count(F.lit(1)).alias("flight_numbers"),
        F.corr("average_delay", "average_rating").alias("_r"),
        F.var_pop("average_delay").alias("_vx"),
        F.var_pop("average_rating").alias("_vy"),
    )
    defined = (F.col("flight_numbers") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return stats.select(F.col("flight_numbers").cast("bigint"),
                        F.when(defined, F.col("_r")).alias("correlation"))


def delay_band(mean_delay) -> F.Column:
    """Band of a mean delay in minutes: on_time (at most 0), 1_15, 16_60, over_60."""
    return (F.when(mean_delay <= 0, "on_time")
            .when(mean_delay <= 15, "1_15")
            .when(mean_delay <= 60, "16_60")
            .otherwise("over_60"))


def rating_by_delay_band(delays: DataFrame, feedback: DataFrame) -> DataFrame:
    """Feedback rows with a rating of 1-5 whose flight number has a mean
    delay, grouped by the delay band: rows and mean rating per band."""
    mean_delay = group_mean(delays, KEY, "delay_minutes", "average_delay").where(
        F.col("average_delay").isNotNull())
    rated = feedback.where(F.col("rating").between(1, 5)).select(KEY, "rating")
    banded = attach(rated, mean_delay, KEY, "inner").withColumn(
        "band", delay_band(F.col("average_delay")))
    return banded.groupBy("band").agg(F.count(F.lit(1)).alias("feedback_rows"),
                                      F.avg("rating").alias("average_rating"))


def route_delays(delays: DataFrame, late_after: int = 15) -> DataFrame:
    """Per (origin, destination) of the operated flights: rows, flights
    delayed more than ``late_after`` minutes, mean and largest delay (NULL
    delays skipped)."""
    delay = F.col("delay_minutes")
    return delays.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("operated_flights"),
        F.count(F.when(delay > late_after, 1)).alias("delayed_flights"),
        F.avg(delay).alias("average_delay"),
        F.max(delay).alias("max_delay"),
    )


def export_summary(spark: SparkSession, data_dir: str, database: str, staging: str,
                   table: str = "flight_feedback_summary") -> DataFrame:
    """Check both inputs exist (raising if not), overwrite ``table`` with the
    summary and stage the same rows as CSV with a header at ``staging``.

    The CSV is exported from the written table, so the summary is computed
    once for both outputs.
    """
    fs.require_paths(spark, [table_path(data_dir, "flight_delays"), table_path(data_dir, "feedback")])
    summary = delay_rating_summary(read_table(spark, data_dir, "flight_delays"),
                                   read_table(spark, data_dir, "feedback"))
    name = f"{database}.{table}"
    overwrite_table(summary, name)
    written = spark.table(name)
    write_csv(written, staging)
    return written


def run_delay_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delay and rating summary: overwrite its table and stage a CSV copy."""
    work = session.new_work_dir(spark, "delay-rating")
    database = session.fresh_database(spark, "summary")
    return export_summary(spark, data_dir, database, f"{work}/staging/summary_csv")


def read_staged_summary(spark: SparkSession, staging: str) -> DataFrame:
    """The staged summary CSV, read with the summary's declared types."""
    return read_csv(spark, staging, DELAY_RATING_SUMMARY)


def stamped_summary_load(spark: SparkSession, staging: str, table: str, mode: str = "append",
                         load_time: dt.datetime | None = None,
                         export_path: str | None = None) -> DataFrame:
    """Read the staged summary, stamp every row with one ``date_insert``
    and load it into ``table`` (``mode`` append or overwrite); optionally
    export the stamped rows as CSV too.  Returns the stamped rows as loaded.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    stamped = load_timestamp(read_staged_summary(spark, staging), load_time)
    (append_table if mode == "append" else overwrite_table)(stamped, table)
    loaded = spark.table(table)
    if export_path:
        write_csv(loaded, export_path)
    return loaded


def run_stamped_summary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the summary, then load it stamped into a fresh lab table."""
    work = session.new_work_dir(spark, "stamped-load")
    database = session.fresh_database(spark, "summary")
    staging = f"{work}/staging/summary_csv"
    export_summary(spark, data_dir, database, staging)
    return stamped_summary_load(spark, staging, f"{database}.flight_feedback_summary_lab")


def run_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of mean delay and mean rating over flight numbers."""
    return delay_rating_correlation(read_table(spark, data_dir, "flight_delays"),
                                    read_table(spark, data_dir, "feedback"))


def run_route_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operated flights, delayed flights and delays per route."""
    return route_delays(read_table(spark, data_dir, "flight_delays"))


def run_rating_by_delay_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating of feedback rows per delay band of their flight number."""
    return rating_by_delay_band(read_table(spark, data_dir, "flight_delays"),
                                read_table(spark, data_dir, "feedback"))


# Reference SQL (DuckDB dialect) over the same tables, used to test the jobs.
DELAY_RATING_SUMMARY_SQL = """
WITH d AS (SELECT flight_number, avg(delay_minutes) AS average_delay FROM flight_delays
           WHERE flight_number IS NOT NULL GROUP BY flight_number),
     r AS (SELECT flight_number, avg(rating) AS average_rating FROM feedback
           WHERE flight_number IS NOT NULL GROUP BY flight_number)
SELECT x.flight_number, x.origin, x.destination, x.delay_minutes, d.average_delay, r.average_rating
FROM flight_delays x
LEFT JOIN d ON x.flight_number = d.flight_number
LEFT JOIN r ON x.flight_number = r.flight_number
"""

DELAY_RATING_CORRELATION_SQL = """
WITH d AS (SELECT flight_number, avg(delay_minutes) AS x FROM flight_delays
           WHERE flight_number IS NOT NULL GROUP BY flight_number),
     r AS (SELECT flight_number, avg(rating) AS y FROM feedback
           WHERE flight_number IS NOT NULL GROUP BY flight_number),
     m AS (SELECT d.x, r.y FROM d JOIN r ON d.flight_number = r.flight_number
           WHERE d.x IS NOT NULL AND r.y IS NOT NULL)
SELECT count(*) AS flight_numbers,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM m
"""

RATING_BY_DELAY_BAND_SQL = """
WITH d AS (SELECT flight_number, avg(delay_minutes) AS a FROM flight_delays
           WHERE flight_number IS NOT NULL GROUP BY flight_number HAVING avg(delay_minutes) IS NOT NULL)
SELECT CASE WHEN d.a <= 0 THEN 'on_time' WHEN d.a <= 15 THEN '1_15'
            WHEN d.a <= 60 THEN '16_60' ELSE 'over_60' END AS band,
       count(*) AS feedback_rows, avg(f.rating) AS average_rating
FROM feedback f JOIN d ON f.flight_number = d.flight_number
WHERE f.rating BETWEEN 1 AND 5
GROUP BY 1
"""

ROUTE_DELAY_REPORT_SQL = """
SELECT origin, destination, count(*) AS operated_flights,
       count(*) FILTER (WHERE delay_minutes > 15) AS delayed_flights,
       avg(delay_minutes) AS average_delay, max(delay_minutes) AS max_delay
FROM flight_delays GROUP BY origin, destination
"""
