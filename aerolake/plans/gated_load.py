"""Daily loads that wait for their input files.

Each run expects a set of files.  A run is loaded once all of them have
arrived, and held back as long as one is missing.  Runs may share files: a
shared file is loaded once and counts in every run that expects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake import session
from aerolake.plans.landing import CSV_KINDS, JSON_KINDS, object_kind
from aerolake.sources.landed import parse_csv_objects, parse_json_array_objects, records
from aerolake.sources.tables import read_table


def gate_runs(manifest: DataFrame, landing: DataFrame) -> DataFrame:
    """The distinct files that each run expects (run_id, object_key), with
    ``arrived`` (there and not empty) and ``held``: true if the run lacks any."""
    expected = manifest.select("run_id", "object_key").distinct()
    present = landing.where(F.octet_length("content") > 0).select("object_key", F.lit(True).alias("_there"))
    files = expected.join(present, "object_key", "left").select("run_id", "object_key", F.col("_there").isNotNull().alias("arrived"))
    runs = files.groupBy("run_id").agg((~F.min("arrived")).alias("held"))
    # NULL-safe, so that files without a run number are a run as well.
    return files.join(runs.withColumnRenamed("run_id", "_run"), F.col("run_id").eqNullSafe(F.col("_run"))).drop("_run")


def count_records(landing: DataFrame) -> DataFrame:
    """Data records of each object: those behind the header of a CSV file, or
    the elements of a JSON array."""
    content = F.col("content")
    in_csv = F.greatest(F.size(records(content)) - 1, F.lit(0))
    number = F.when(F.col("object_key").endswith(".csv"), in_csv).otherwise(F.coalesce(F.json_array_length(content), F.lit(0)))
    return landing.select("object_key", number.cast("bigint").alias("records"))


def gated_load(spark: SparkSession, manifest: DataFrame, landing: DataFrame, out_dir: str,
               spread_records: int | None = 100_000) -> DataFrame:
    """Load the files of all runs that are complete.

    Writes typed rows to ``out_dir/<kind>``, each file once, and the missing
    files of held runs to ``out_dir/missing``.  A file that only held runs
    expect is not loaded.  Returns one row per run: its expected and missing
    files, its status ('loaded' or 'held'), and the records loaded for it.
    """
    gate_runs(manifest, landing).write.parquet(f"{out_dir}/gate")
    gate = spark.read.parquet(f"{out_dir}/gate")
    gate.where("held AND NOT arrived").select("run_id", "object_key").write.parquet(f"{out_dir}/missing")

    wanted = gate.where("NOT held").select("object_key").distinct()
    files = landing.join(wanted, "object_key", "left_semi")
    for kind, schema in (CSV_KINDS | JSON_KINDS).items():
        of_kind = files.where(object_kind(F.col("object_key")) == kind)
        if kind in CSV_KINDS:
            rows = parse_csv_objects(of_kind.where(F.col("object_key").endswith(".csv")), schema, source_key="source_key", spread_records=spread_records)
        else:
            rows = parse_json_array_objects(of_kind.where(F.col("object_key").endswith(".json")), schema, source_key="source_key")
        rows.write.parquet(f"{out_dir}/{kind}")

    counted = gate.join(count_records(files), "object_key", "left")
    return counted.groupBy("run_id").agg(
        F.count("*").alias("expected_files"), F.count_if(~F.col("arrived")).alias("missing_files"),
        F.when(F.max("held"), "held").otherwise("loaded").alias("status"),
        F.when(F.max("held"), F.lit(0)).otherwise(F.coalesce(F.sum("records"), F.lit(0))).cast("bigint").alias("records"))


def run_gated_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The runs of the input manifest, loaded or held back."""
    return gated_load(spark, read_table(spark, data_dir, "input_manifest"), read_table(spark, data_dir, "landing_files"),
                      session.new_work_dir(spark, "gated-load"))


# Reference SQL (DuckDB dialect) over the same tables, used to test the job.
# Quoted values are blanked first, as they may hold line breaks.
GATED_DAILY_LOAD_SQL = r"""
WITH expected AS (SELECT DISTINCT run_id, object_key FROM input_manifest),
files AS (
  SELECT object_key,
         CASE WHEN object_key LIKE '%.csv' THEN
                greatest(0, len(list_filter(string_split_regex(regexp_replace(content, '"[^"]*"', 'q', 'g'), '\r?\n'), lambda x: x <> '')) - 1)
              ELSE coalesce(json_array_length(CASE WHEN json_valid(content) THEN content END), 0) END AS records
  FROM landing_files WHERE strlen(content) > 0),
runs AS (
  SELECT run_id, count(*) AS expected_files, count(*) FILTER (WHERE f.object_key IS NULL) AS missing_files, sum(f.records) AS records
  FROM expected e LEFT JOIN files f ON e.object_key = f.object_key GROUP BY run_id)
SELECT run_id, expected_files, missing_files, CASE WHEN missing_files > 0 THEN 'held' ELSE 'loaded' END AS status,
       CASE WHEN missing_files > 0 THEN 0 ELSE records END::BIGINT AS records
FROM runs
"""
