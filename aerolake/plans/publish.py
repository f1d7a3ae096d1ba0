"""Publishing and round trips: write a table in a given format or layout
and read it back, append or overwrite catalog tables, verify published
copies, select straight from stored files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake import session
from aerolake.functions.scalar import weekday_hour
from aerolake.operators.compare import content_digest, multiset_difference
from aerolake.plans.delay_rating import delay_rating_summary
from aerolake.schemas import DELAY_RATING_SUMMARY, FEEDBACK
from aerolake.sinks import writers
from aerolake.sources.files import read_csv, read_parquet, read_partitioned, select_from_files
from aerolake.sources.tables import read_table, table_path


class PublishMismatch(RuntimeError):
    """A published copy does not hold exactly the computed rows."""


def partitioned_departures(departures: DataFrame, path: str, codec: str = "snappy") -> None:
    """Write departures as Parquet partitioned by ISO weekday, then hour."""
    with_parts = weekday_hour(departures, "scheduled_departure")
    writers.write_partitioned(with_parts, path, ["weekday", "hour"], codec=codec)


def publish_and_verify(spark: SparkSession, computed: DataFrame, out_dir: str) -> DataFrame:
    """Publish ``computed`` as Parquet and as CSV under ``out_dir``, read
    both back with its schema and compare each with it as multisets: by digest,
    which moves no rows, and only where the digests differ row by row.

    Returns one row per format (rows_written, missing_rows, extra_rows) and
    raises :class:`PublishMismatch` when either copy differs.  The computed
    rows are checkpointed once (to the session's shared checkpoint folder),
    so both copies and the comparison see the same rows without recomputing
    them.
    """
    rows = computed.checkpoint(eager=True)
    schema = rows.schema
    digest = rows.agg(content_digest(rows)).first()
    results = []
    counts = {}
    for fmt in ("parquet", "csv"):
        path = f"{out_dir}/{fmt}"
        if fmt == "parquet":
            counts[fmt] = writers.count_written(rows, lambda df, p=path: writers.write_parquet(df, p))
            back = read_parquet(spark, path, schema)
        else:
            counts[fmt] = writers.count_written(rows, lambda df, p=path: writers.write_csv(df, p))
            back = read_csv(spark, path, schema)
        same = back.agg(content_digest(back)).first() == digest
        missing, extra = (0, 0) if same else multiset_difference(rows, back).first()
        results.append((fmt, counts[fmt], missing, extra))
    report = spark.createDataFrame(results, "format string, rows_written bigint, "
                                            "missing_rows bigint, extra_rows bigint")
    bad = [r for r in results if r[2] or r[3]]
    if bad:
        raise PublishMismatch(f"published copies differ from the computed rows: {bad}")
    return report


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def _work(spark, name):
    return session.new_work_dir(spark, name)


def run_parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The departures Parquet table as stored."""
    return read_parquet(spark, table_path(data_dir, "departures"))


def run_file_select(spark: SparkSession, data_dir: str, min_km: float = 30.0) -> DataFrame:
    """``SELECT * ... WHERE distance_km > min_km`` straight over the stored
    Parquet files; the predicate reaches the file scan."""
    return select_from_files(spark, table_path(data_dir, "departures"), "parquet",
                             f"distance_km > {float(min_km)!r}")


def run_csv_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feedback written as CSV and read back."""
    path = f"{_work(spark, 'csv-write')}/feedback_csv"
    writers.write_csv(_t(spark, data_dir, "feedback"), path)
    return read_csv(spark, path, FEEDBACK)


def run_parquet_write(spark: SparkSession, data_dir: str, codec: str = "zstd") -> DataFrame:
    """Passengers written as Parquet with ``codec`` and read back."""
    path = f"{_work(spark, 'parquet-write')}/passengers"
    writers.write_parquet(_t(spark, data_dir, "passengers"), path, codec)
    return spark.read.parquet(path)


def run_parquet_write_max_rows(spark: SparkSession, data_dir: str, max_rows: int = 100) -> DataFrame:
    """Departures written as Parquet with at most ``max_rows`` rows per file, read back."""
    path = f"{_work(spark, 'parquet-max-rows')}/departures"
    writers.write_parquet_max_rows(_t(spark, data_dir, "departures"), path, max_rows)
    return spark.read.parquet(path)


def run_parquet_write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures written partitioned by weekday and hour, read back."""
    path = f"{_work(spark, 'parquet-partitioned')}/departures"
    partitioned_departures(_t(spark, data_dir, "departures"), path)
    return read_partitioned(spark, path)


def run_sorted_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers written sorted by booking time, read back."""
    path = f"{_work(spark, 'sorted-write')}/passengers"
    writers.write_sorted(_t(spark, data_dir, "passengers"), path, "booked_at")
    return spark.read.parquet(path)


def run_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operated flights appended twice to a fresh catalog table."""
    table = f"`{session.fresh_database(spark, 'loads')}`.`flight_delays_copy`"
    rows = _t(spark, data_dir, "flight_delays")
    writers.append_table(rows, table)
    writers.append_table(rows, table)
    return spark.table(table)


def run_table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """A catalog table of another schema overwritten twice with operated flights."""
    table = f"`{session.fresh_database(spark, 'loads')}`.`flight_delays_copy`"
    # The table exists beforehand with another schema, which the overwrite replaces.
    writers.append_table(spark.range(3).withColumnRenamed("id", "previous_id"), table)
    rows = _t(spark, data_dir, "flight_delays")
    writers.overwrite_table(rows, table)
    writers.overwrite_table(rows, table)
    return spark.table(table)


def run_publish_and_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delay and rating summary published as Parquet and CSV and verified."""
    summary = delay_rating_summary(_t(spark, data_dir, "flight_delays"), _t(spark, data_dir, "feedback"))
    return publish_and_verify(spark, summary.select(*DELAY_RATING_SUMMARY.fieldNames()),
                              _work(spark, "publish"))


# Reference SQL (DuckDB dialect) over the same tables, used to test the jobs.
DEPARTURES_SQL = "SELECT * FROM departures"
FEEDBACK_SQL = "SELECT * FROM feedback"
PASSENGERS_SQL = "SELECT * FROM passengers"
FLIGHT_DELAYS_SQL = "SELECT * FROM flight_delays"
FLIGHT_DELAYS_TWICE_SQL = "SELECT * FROM flight_delays UNION ALL SELECT * FROM flight_delays"
DEPARTURES_OVER_30_KM_SQL = "SELECT * FROM departures WHERE distance_km > 30"
DEPARTURES_WITH_WEEKDAY_HOUR_SQL = """
SELECT *, isodow(scheduled_departure)::INT AS weekday, hour(scheduled_departure)::INT AS hour
FROM departures
"""
PUBLISH_AND_VERIFY_SQL = """
SELECT 'parquet' AS format, count(*) AS rows_written, 0::BIGINT AS missing_rows,
       0::BIGINT AS extra_rows FROM flight_delays
UNION ALL
SELECT 'csv', count(*), 0, 0 FROM flight_delays
"""
