"""Jobs over the landing area: typed scans of landed CSV and JSON objects,
incremental loads, listings, missing-input checks and the typed ingest
with per-object accounting.

The landing area is a table of objects (``object_key``, ``modified_at``,
``content``); see :mod:`aerolake.sources.landed`.  Every object is parsed
by the task that holds it, and its records are spread over the cluster
from there, so the work grows with the number of objects, not with any
single machine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake import schemas, session
from aerolake.sources.landed import (
    header_names, object_inventory, objects_modified_after, parse_csv_objects,
    parse_json_array_objects, records, select_objects,
)
from aerolake.sources.tables import read_table

PREFIX = "landing/"

# Columns each kind of landed CSV must carry, and the declared row types.
CSV_KINDS = {
    "passengers": schemas.LANDED_PASSENGERS,
    "feedback": schemas.LANDED_FEEDBACK,
    "flights": schemas.LANDED_FLIGHTS,
}
JSON_KINDS = {"products": schemas.LANDED_PRODUCTS}


def landed_csv(landing: DataFrame, kind: str, source_key: str | None = None,
               line_sep: str | None = None, spread_records: int | None = None) -> DataFrame:
    """Typed rows of every ``landing/<kind>/...csv`` object."""
    objects = select_objects(landing, f"{PREFIX}{kind}/", ".csv")
    return parse_csv_objects(objects, CSV_KINDS[kind], source_key=source_key, line_sep=line_sep,
                             spread_records=spread_records)


def crlf_objects(landing: DataFrame, kind: str) -> DataFrame:
    """``landing/<kind>/...csv`` objects whose lines end in CRLF: the first
    line break outside quotes is one."""
    objects = select_objects(landing, f"{PREFIX}{kind}/", ".csv")
    return objects.where(F.col("content").rlike(r'\A(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))*+\r\n'))


def landed_products(landing: DataFrame) -> DataFrame:
    """One row per element of every landed products JSON array."""
    objects = select_objects(landing, f"{PREFIX}products/", ".json")
    return parse_json_array_objects(objects, schemas.LANDED_PRODUCTS)


def incremental_passengers(landing: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Passenger records of CSV objects modified strictly after ``cutoff``,
    with the object key as ``source_key``."""
    recent = objects_modified_after(landing, cutoff)
    return landed_csv(recent, "passengers", source_key="source_key")


def missing_inputs(manifest: DataFrame, landing: DataFrame) -> DataFrame:
    """Distinct manifest rows whose object has not arrived or is empty
    (zero bytes).  A header-only object counts as present."""
    present = landing.where(F.octet_length("content") > 0).select("object_key")
    return (manifest.select("run_id", "run_date", "object_key")
            .join(present, on="object_key", how="left_anti")
            .select("run_id", "run_date", "object_key").distinct())


def object_kind(key: F.Column) -> F.Column:
    """The path segment after ``landing/``, or 'marker' for names starting
    with ``_`` or ``.``."""
    last = F.regexp_extract(key, r"([^/]*)$", 1)
    segment = F.regexp_extract(key, r"^landing/([^/]*)/", 1)
    return F.when(last.startswith("_") | last.startswith("."), "marker").otherwise(segment)


def _expected_header(kind: F.Column) -> F.Column:
    """The sorted column names a landed CSV of ``kind`` must carry."""
    expr = F.lit(None).cast("array<string>")
    for name, schema in CSV_KINDS.items():
        expr = F.when(kind == name, F.array_sort(F.array(*[F.lit(c) for c in schema.fieldNames()]))) \
            .otherwise(expr)
    return expr


def with_ingest_status(landing: DataFrame) -> DataFrame:
    """Add ``kind``, ``status`` and ``records`` to every object.

    Every value comes from the object's own key and content, so this is a
    projection: no join, no shuffle of object contents.
    """
    key, content = F.col("object_key"), F.col("content")
    kind = object_kind(key)
    recs = records(content)
    is_csv = kind.isin(*CSV_KINDS) & key.endswith(".csv")
    is_json = kind.isin(*JSON_KINDS) & key.endswith(".json")
    header_ok = F.array_sort(header_names(F.try_element_at(recs, F.lit(1)))) == _expected_header(kind)
    json_items = F.json_array_length(content)
    status = (F.when(kind == "marker", "skipped")
              .when(F.octet_length(content) == 0, "empty")
              .when(is_csv & header_ok & (F.size(recs) <= 1), "header_only")
              .when(is_csv & header_ok, "loaded")
              .when(is_json & json_items.isNotNull(), "loaded")
              .otherwise("rejected"))
    count = (F.when(status != "loaded", F.lit(0))
             .when(is_csv, F.size(recs) - 1)
             .otherwise(json_items)).cast("bigint")
    return landing.select("*", kind.alias("kind"), status.alias("status"), count.alias("records"))


def ingest_accounting(landing: DataFrame) -> DataFrame:
    """One row per object: kind, status ('skipped' marker, 'empty',
    'rejected', 'header_only' or 'loaded') and the records loaded."""
    return with_ingest_status(landing).select("object_key", "kind", "status", "records")


def landing_typed_ingest(spark: SparkSession, landing: DataFrame, out_dir: str,
                         spread_records: int | None = 100_000) -> DataFrame:
    """Ingest every landed object by kind into typed Parquet tables under
    ``out_dir/<kind>`` and quarantine the keys of rejected objects under
    ``out_dir/quarantine``.  Returns the per-object accounting.

    CSV records are rebalanced in blocks of ``spread_records`` before they
    are typed and written, so one very large object is spread over many
    tasks and the typed tables get evenly sized files.
    """
    checked = with_ingest_status(landing)

    def loaded(kind: str) -> DataFrame:
        # The kind test (a cheap key match) comes first, so the status and
        # its record split are evaluated only for objects of this kind.
        return checked.where(F.col("kind") == kind).where(F.col("status") == "loaded")

    for kind in CSV_KINDS:
        typed_rows = landed_csv(loaded(kind), kind, source_key="source_key", spread_records=spread_records)
        typed_rows.write.parquet(f"{out_dir}/{kind}")
    for kind, schema in JSON_KINDS.items():
        (parse_json_array_objects(loaded(kind), schema, source_key="source_key")
         .write.parquet(f"{out_dir}/{kind}"))
    accounting = checked.select("object_key", "kind", "status", "records")
    accounting.write.parquet(f"{out_dir}/accounting")
    stored = spark.read.parquet(f"{out_dir}/accounting")
    (stored.where(F.col("status") == "rejected").select("object_key", "kind")
     .write.parquet(f"{out_dir}/quarantine"))
    return stored


# Runners over a data folder holding the landing_files and input_manifest tables.

def run_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the landed flight schedule CSV files."""
    return landed_csv(read_table(spark, data_dir, "landing_files"), "flights")


def run_csv_multi_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of all landed feedback CSV files, columns matched by header name."""
    return landed_csv(read_table(spark, data_dir, "landing_files"), "feedback")


def run_csv_dialect_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the landed CRLF passenger CSV objects, the records of
    large ones spread over tasks."""
    objects = crlf_objects(read_table(spark, data_dir, "landing_files"), "passengers")
    return parse_csv_objects(objects, schemas.LANDED_PASSENGERS, header=True, line_sep="\r\n", spread_records=100_000)


def run_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the landed product JSON arrays."""
    return landed_products(read_table(spark, data_dir, "landing_files"))


def run_incremental_scan(spark: SparkSession, data_dir: str,
                         cutoff: dt.datetime = dt.datetime(2025, 7, 1)) -> DataFrame:
    """Passenger records of landed CSV files modified after ``cutoff``."""
    return incremental_passengers(read_table(spark, data_dir, "landing_files"), cutoff)


def run_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing area as a listing of objects."""
    return object_inventory(read_table(spark, data_dir, "landing_files"))


def run_missing_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected inputs per run that have not arrived or are empty."""
    return missing_inputs(read_table(spark, data_dir, "input_manifest"),
                          read_table(spark, data_dir, "landing_files"))


def run_landing_typed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ingest of the landing area with per-object accounting."""
    out = session.new_work_dir(spark, "landing-ingest")
    return landing_typed_ingest(spark, read_table(spark, data_dir, "landing_files"), out)


# Reference SQL (DuckDB dialect) over the same tables, used to test the jobs.
FILE_INVENTORY_SQL = """
SELECT object_key AS path, regexp_extract(object_key, '^(.*)/[^/]*$', 1) AS directory,
       strlen(content)::BIGINT AS size_bytes, modified_at
FROM landing_files
"""

MISSING_INPUTS_SQL = """
SELECT DISTINCT m.run_id, m.run_date, m.object_key
FROM input_manifest m
WHERE NOT EXISTS (SELECT 1 FROM landing_files l
                  WHERE l.object_key = m.object_key AND strlen(l.content) > 0)
"""


def arrival_lag(landing: DataFrame, on_time_days: int = 3) -> DataFrame:
    """Per landing kind, how objects arrived relative to the date of their
    ``dt=YYYY-MM-DD`` folder: ``on_time`` (from that midnight up to
    ``on_time_days`` days later, inclusive), ``late`` (after that) or
    ``early`` (before that midnight), with the largest lag in days.
    Markers and objects without a ``dt=`` folder are left out."""
    key = F.col("object_key")
    folder_day = F.try_to_date(F.regexp_extract(key, r"/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1),
                               "yyyy-MM-dd")
    start = folder_day.cast("timestamp_ntz")
    # Naive timestamps: the difference is wall-clock time, with no time-zone
    # or daylight-saving shift.
    lag_micros = F.timestamp_diff("MICROSECOND", start, F.col("modified_at"))
    day_micros = 86_400_000_000
    dated = (landing.select(object_kind(key).alias("kind"), lag_micros.alias("_lag"))
             .where((F.col("kind") != "marker") & F.col("_lag").isNotNull()))
    return dated.groupBy("kind").agg(
        F.count(F.lit(1)).alias("objects"),
        F.count(F.when((F.col("_lag") >= 0) & (F.col("_lag") <= on_time_days * day_micros), 1))
        .alias("on_time"),
        F.count(F.when(F.col("_lag") > on_time_days * day_micros, 1)).alias("late"),
        F.count(F.when(F.col("_lag") < 0, 1)).alias("early"),
        (F.max("_lag") / F.lit(float(day_micros))).alias("max_lag_days"),
    )


def run_landing_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late each landing feed delivers, per kind."""
    return arrival_lag(read_table(spark, data_dir, "landing_files"))


LANDING_ARRIVAL_LAG_SQL = """
WITH o AS (
  SELECT regexp_extract(object_key, '^landing/([^/]*)/', 1) AS kind,
         regexp_extract(object_key, '([^/]*)$', 1) AS last,
         try_strptime(regexp_extract(object_key, '/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), '%Y-%m-%d')
           AS day_start,
         modified_at
  FROM landing_files),
d AS (
  SELECT kind, epoch_us(modified_at) - epoch_us(day_start) AS lag FROM o
  WHERE day_start IS NOT NULL AND NOT (starts_with(last, '_') OR starts_with(last, '.')))
SELECT kind, count(*) AS objects,
       count(*) FILTER (WHERE lag >= 0 AND lag <= 3 * 86400000000) AS on_time,
       count(*) FILTER (WHERE lag > 3 * 86400000000) AS late,
       count(*) FILTER (WHERE lag < 0) AS early,
       max(lag) / 86400000000.0 AS max_lag_days
FROM d GROUP BY kind
"""
