"""Loads of landed files into tables that persist between runs."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from aerolake import session
from aerolake.operators.keyed import keyed_put
from aerolake.schemas import LANDED_PASSENGERS, PRODUCTS
from aerolake.sources.landed import parse_csv_objects, parse_json_array_objects
from aerolake.sources.tables import read_table

_MARKS = "run int, mark timestamp_ntz, rows_path string"


def _finished_runs(spark: SparkSession, state_dir: str) -> list:
    """One row for each finished run, in order."""
    try:
        return spark.read.schema(_MARKS).parquet(f"{state_dir}/marks").orderBy("run").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []  # no run has finished yet


def load_bookings_since_last_run(spark: SparkSession, objects: DataFrame, state_dir: str, upto: dt.datetime) -> None:
    """Load the booking files that arrived after the last run's mark and not after ``upto``.

    The run's rows go to a folder of their own.  A run counts only once its
    mark, which names that folder, is stored: a failed run leaves no rows in
    the table, and the next one takes its files.  A run that is not later
    than the mark adds nothing.
    """
    runs = _finished_runs(spark, state_dir)
    if runs and upto <= runs[-1].mark:
        return
    as_time = lambda moment: F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    key, arrived = F.col("object_key"), F.col("modified_at")
    new = objects.where(key.startswith("landing/passengers/") & key.endswith(".csv") & (arrived <= as_time(upto)))
    if runs:
        new = new.where(arrived > as_time(runs[-1].mark))
    path = session.new_work_dir(spark, "bookings")
    rows = parse_csv_objects(new, LANDED_PASSENGERS, source_key="source_key")
    rows.withColumn("run", F.lit(len(runs) + 1)).write.parquet(path)
    spark.createDataFrame([(len(runs) + 1, upto, path)], _MARKS).coalesce(1).write.mode("append").parquet(f"{state_dir}/marks")


def loaded_bookings(spark: SparkSession, state_dir: str) -> DataFrame:
    """The rows of all finished runs, with ``source_key`` and ``run``."""
    schema = StructType([*LANDED_PASSENGERS.fields, StructField("source_key", StringType()), StructField("run", IntegerType())])
    paths = [run.rows_path for run in _finished_runs(spark, state_dir)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def run_load_since_last_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings after four runs over the year and one when every file has landed."""
    objects = read_table(spark, data_dir, "landing_files")
    state_dir = session.new_work_dir(spark, "booking-runs")
    last = objects.agg(F.max("modified_at")).first()[0]
    for upto in [*(dt.datetime(2025, month, 1) for month in (4, 7, 10, 12)), last]:
        if upto is not None:
            load_bookings_since_last_run(spark, objects, state_dir, upto)
    return loaded_bookings(spark, state_dir)


def item_puts(objects: DataFrame) -> DataFrame:
    """Every record of the CSV and JSON item files: the item's attributes,
    ``object_key``, ``modified_at`` and ``place``, its position in the file."""
    key = F.col("object_key")
    files = objects.where(key.startswith("landing/products/")).select(
        F.struct("modified_at", "object_key").alias("file"), "object_key", "content")
    in_csv = StructType([f for f in PRODUCTS.fields if f.name not in ("tags", "updated_at")])
    # Prices are read as text, so that both formats round in the same way.
    in_json = StructType([StructField("price", StringType()) if f.name == "price" else f for f in in_csv.fields] +
                         [StructField("tags", ArrayType(StringType()))])
    from_csv = parse_csv_objects(files.where(key.endswith(".csv")), in_csv, key_col="file", source_key="file", position="place")
    from_json = parse_json_array_objects(files.where(key.endswith(".json")), in_json, key_col="file", source_key="file", position="place")
    from_json = from_json.withColumn("price", F.col("price").try_cast(PRODUCTS["price"].dataType))
    return from_csv.unionByName(from_json, allowMissingColumns=True).select("*", "file.*").drop("file")


def put_item_files(spark: SparkSession, products: DataFrame, objects: DataFrame, out_dir: str) -> DataFrame:
    """Put the items of all files, the latest file and the last record of a key
    winning.  Writes the new state to ``out_dir/state`` and the puts without a
    whole key, with their file, to ``out_dir/rejected``; returns the state."""
    puts = item_puts(objects).withColumn("order", F.struct("object_key", "place"))
    state, rejected = keyed_put(products, puts, ["product_id", "category"], ["name", "price", "stock", "tags"],
                                time_col="modified_at", tie_col="order")
    rejected.drop("order").write.parquet(f"{out_dir}/rejected")
    state.write.parquet(f"{out_dir}/state")
    return spark.read.schema(state.schema).parquet(f"{out_dir}/state")


def run_item_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products after the landed item files."""
    columns = ["object_key", "modified_at", "content"]
    objects = read_table(spark, data_dir, "landing_files").select(columns).unionByName(read_table(spark, data_dir, "item_files").select(columns))
    return put_item_files(spark, read_table(spark, data_dir, "products"), objects, session.new_work_dir(spark, "item-files"))
