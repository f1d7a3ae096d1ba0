"""SQL and catalog operations.

Three ways to deliver a SQL result, as a data lake offers them:

* ``ctas``   -- create-table-as-select into a temporary Parquet table at a
  path, read the stored result back, drop the table (files stay);
* ``unload`` -- write the result as Parquet to an empty path, catalog untouched;
* ``csv_result`` -- write CSV and read it back with the result's schema.

All run as distributed Spark jobs; results never pass through the driver.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from aerolake import fs, session
from aerolake.sinks.writers import write_csv
from aerolake.sources.files import read_csv
from aerolake.sources.tables import read_table

# The test query of the result-delivery jobs: seats and schedule rows per origin.
ORIGIN_SEATS_SQL = ("SELECT origin, COUNT(*) AS flights, SUM(capacity) AS seats "
                    "FROM flights GROUP BY origin")

SCHEDULE_BY_ORIGIN_AND_DATES = ("SELECT * FROM flights WHERE origin = :origin "
                                "AND date BETWEEN :date_from AND :date_to")


class NonEmptyTarget(FileExistsError):
    """The target path already holds files."""


class NestedColumns(TypeError):
    """A result with array, map or struct columns cannot be written as CSV."""


def register_tables(spark: SparkSession, data_dir: str, names: list[str]) -> None:
    """Expose tables of ``data_dir`` to SQL under their own names."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def sql_query(spark: SparkSession, query: str, args: dict | None = None) -> DataFrame:
    """Run SQL against registered tables; named ``:markers`` in ``query``
    are bound from ``args`` as values, never spliced into the text."""
    return spark.sql(query, args=args) if args else spark.sql(query)


def ctas(spark: SparkSession, query: str, database: str, location: str) -> DataFrame:
    """Materialize ``query`` as Parquet at ``location`` through a temporary
    table of ``database``, drop the table and return the stored rows."""
    table = f"`{database}`.`tmp_{uuid.uuid4().hex[:12]}`"
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{location}' AS {query}")
    spark.sql(f"DROP TABLE {table}")
    return spark.read.parquet(location)


def unload(spark: SparkSession, query: str, path: str) -> DataFrame:
    """Write the result of ``query`` as Parquet to ``path`` and return the
    stored rows.  A target holding files is refused before anything is
    written; the catalog is not touched."""
    if fs.has_files(spark, path):
        raise NonEmptyTarget(f"target path is not empty: {path}")
    spark.sql(query).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _nested(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, (ArrayType, MapType, StructType))]


def csv_result(spark: SparkSession, query: str, path: str) -> DataFrame:
    """Deliver the result of ``query`` as CSV files with a header at
    ``path`` and read it back with the result's own schema.  Results with
    nested columns are refused before anything is written."""
    result = spark.sql(query)
    nested = _nested(result.schema)
    if nested:
        raise NestedColumns(f"CSV cannot hold nested columns: {nested}")
    write_csv(result, path, mode="errorifexists")
    return read_csv(spark, path, result.schema)


def create_external_table(spark: SparkSession, database: str, table: str, path: str,
                          schema: StructType, source: str = "parquet") -> str:
    """Create ``database`` if absent and register files at ``path`` as an
    external table; returns the qualified name.  Dropping the table later
    leaves the files."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = f"`{database}`.`{table}`"
    spark.catalog.createTable(f"{database}.{table}", path=path, source=source, schema=schema)
    return name


# Column comments of the declared lab summary table.
LAB_TABLE_DDL = """
CREATE TABLE IF NOT EXISTS {name} (
  flight_number VARCHAR(10) COMMENT 'Flight number as scheduled',
  origin VARCHAR(50) COMMENT 'Departure airport code',
  destination VARCHAR(50) COMMENT 'Arrival airport code',
  average_delay DOUBLE COMMENT 'Mean delay in minutes of the flight number',
  average_rating DOUBLE COMMENT 'Mean passenger rating of the flight number',
  date_insert TIMESTAMP_NTZ DEFAULT localtimestamp() COMMENT 'Load time of the row'
) USING parquet
"""


def declare_lab_table(spark: SparkSession, name: str) -> None:
    """Create the typed, commented lab summary table unless it exists."""
    spark.sql(LAB_TABLE_DDL.format(name=name))


def insert_by_name(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Insert ``rows`` into ``table`` matching columns by name; columns the
    rows lack take their declared defaults (one value per statement).
    Values longer than a VARCHAR limit fail the whole insert, also if only
    spaces at their end are too many, which Spark would cut."""
    declared = spark.sql(f"DESCRIBE TABLE {table}").collect()
    limits = {c.col_name: re.fullmatch(r"varchar\((\d+)\)", c.data_type or "") for c in declared}
    for name in (c for c in rows.columns if limits.get(c)):
        most, value = int(limits[name][1]), F.col(name)
        message = F.concat(F.lit(f"{name} of {table} takes {most} characters, not: "), value)
        rows = rows.withColumn(name, F.when(F.char_length(value) > most, F.raise_error(message).cast("string")).otherwise(value))
    view = f"rows_{uuid.uuid4().hex[:12]}"
    rows.createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT INTO {table} BY NAME SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def run_sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seats and schedule rows per origin, by SQL over the registered ``flights`` table."""
    register_tables(spark, data_dir, ["flights"])
    return sql_query(spark, ORIGIN_SEATS_SQL)


def run_sql_ctas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The origin seat report materialized through a temporary Parquet table, read back."""
    register_tables(spark, data_dir, ["flights"])
    database = session.fresh_database(spark, "results")
    return ctas(spark, ORIGIN_SEATS_SQL, database,
                f"{session.new_work_dir(spark, 'ctas')}/result")


def run_sql_unload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The origin seat report exported as Parquet to a fresh path, read back."""
    register_tables(spark, data_dir, ["flights"])
    return unload(spark, ORIGIN_SEATS_SQL, f"{session.new_work_dir(spark, 'unload')}/result")


def run_sql_csv_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """The origin seat report delivered as CSV files, read back with its own schema."""
    register_tables(spark, data_dir, ["flights"])
    return csv_result(spark, ORIGIN_SEATS_SQL, f"{session.new_work_dir(spark, 'csv-result')}/result")


def run_sql_parameterized(spark: SparkSession, data_dir: str, origin: str = "EFS",
                          date_from: str = "2025-03-01", date_to: str = "2025-06-30") -> DataFrame:
    """Schedule rows of one origin within a date range, with the values bound as parameters."""
    import datetime as dt

    register_tables(spark, data_dir, ["flights"])
    return sql_query(spark, SCHEDULE_BY_ORIGIN_AND_DATES,
                     {"origin": origin, "date_from": dt.date.fromisoformat(date_from),
                      "date_to": dt.date.fromisoformat(date_to)})


def run_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the departures Parquet files as an external table, select
    from it, drop it, and return the selected rows (the files remain)."""
    from aerolake.schemas import DEPARTURES
    from aerolake.sources.tables import table_path

    database = session.fresh_database(spark, "lake")
    name = create_external_table(spark, database, "departures", table_path(data_dir, "departures"),
                                 DEPARTURES)
    rows = spark.sql(f"SELECT * FROM {name}")
    spark.sql(f"DROP TABLE {name}")
    return rows


def run_declared_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare the commented lab summary table and load the summary into it by name."""
    from aerolake.plans.delay_rating import delay_rating_summary

    database = session.fresh_database(spark, "lab")
    name = f"`{database}`.`flight_feedback_summary_lab`"
    declare_lab_table(spark, name)
    declare_lab_table(spark, name)  # a second declaration leaves the table as it is
    summary = delay_rating_summary(read_table(spark, data_dir, "flight_delays"),
                                   read_table(spark, data_dir, "feedback")).drop("delay_minutes")
    insert_by_name(spark, name, summary)
    return spark.table(name)


# Reference SQL (DuckDB dialect) over the same tables, used to test the jobs.
ORIGIN_SEATS_REFERENCE_SQL = ORIGIN_SEATS_SQL

SCHEDULE_BY_ORIGIN_AND_DATES_REFERENCE_SQL = """
SELECT * FROM flights WHERE origin = 'EFS' AND date BETWEEN DATE '2025-03-01' AND DATE '2025-06-30'
"""

DEPARTURES_SQL = "SELECT * FROM departures"
