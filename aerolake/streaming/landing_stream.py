"""Streaming loads of landed CSV files.

Files are read by Spark's file stream source as whole texts, one row per
file, in modification-time order, and parsed with the same built-in
expressions as batch landed objects (:mod:`aerolake.sources.landed`), so
reordered headers, CRLF lines and quoted line breaks behave the same in
both.  The file source's checkpoint records which files each micro-batch
took, so a restarted stream neither repeats nor skips a file.  Names
starting with ``_`` or ``.`` (markers, temporary uploads) are never
listed.  Feeds whose files all share one header layout can use
:func:`stream_uniform_csv_to_parquet`, which reads with Spark's CSV reader
in split byte ranges instead of whole files.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerolake.functions.scalar import booked_rate
from aerolake.schemas import LANDED_FLIGHTS, LANDED_PASSENGERS
from aerolake.sources.landed import parse_csv_objects


# Files land late, also by months.  Spark's file source skips files that are
# older than the newest one by more than this, a week unless told otherwise.
MAX_FILE_AGE = "36500d"


def landed_objects_stream(spark: SparkSession, source: str, key_prefix: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of ``(object_key, modified_at, content)``, one row per CSV file
    below the folder ``source``, at any depth.  ``object_key`` is the file path
    from the last ``key_prefix`` on, as the objects are keyed in the store."""
    reader = (spark.readStream.format("text").option("wholetext", "true").option("maxFileAge", MAX_FILE_AGE)
              .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(source)
    # The path is percent-encoded; a plus sign in it stands for itself.
    path = F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))
    key = F.regexp_extract(path, r".*/(" + re.escape(key_prefix) + r".*)$", 1)
    return files.select(
        key.alias("object_key"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
        F.col("value").alias("content"),
    )


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_csv_to_parquet(spark: SparkSession, source: str, key_prefix: str, schema: StructType,
                          out_path: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the records of every newly landed CSV file to the Parquet
    dataset at ``out_path``, each file exactly once across restarts, with
    the object key in ``source_key``.

    Runs until all files present at start are processed
    (``availableNow``), then returns the dataset read back.
    """
    objects = landed_objects_stream(spark, source, key_prefix, max_files_per_trigger)
    rows = parse_csv_objects(objects, schema, source_key="source_key")
    query = (rows.writeStream.format("parquet").option("path", out_path)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(query)
    return spark.read.schema(rows.schema).parquet(out_path)


def stream_uniform_csv_to_parquet(spark: SparkSession, source: str, schema: StructType,
                                  out_path: str, checkpoint: str,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Append newly landed CSV files that all share one header layout to
    the Parquet dataset at ``out_path``, with the file path in
    ``source_key``.

    Spark's streaming CSV reader splits large files across tasks, unlike
    the whole-file parse of :func:`stream_csv_to_parquet`; a file whose
    header differs from ``schema`` stops the stream with an error instead
    of shifting values between columns.
    """
    from aerolake.sources.files import CSV_READ_OPTIONS

    reader = (spark.readStream.schema(schema)
              .options(**{**CSV_READ_OPTIONS, "multiLine": "false", "nullValue": "NA"})
              .option("maxFileAge", MAX_FILE_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.csv(source).withColumn("source_key", F.col("_metadata.file_path"))
    query = (rows.writeStream.format("parquet").option("path", out_path)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(query)
    return spark.read.schema(rows.schema).parquet(out_path)


def _committed(spark: SparkSession, log_table: str, batch: str) -> bool:
    return spark.table(log_table).where(F.col("load_batch") == batch).limit(1).count() > 0


def make_table_loader(table: str, log_table: str, columns: list[str], checkpoint: str):
    """A ``foreachBatch`` function loading each micro-batch into ``table``
    idempotently.

    Each batch is written into its own ``load_batch`` partition with a
    partition overwrite, so a replayed batch replaces exactly what its
    first attempt wrote; batches already recorded in ``log_table`` are
    skipped outright.  A batch is known by its stream's ``checkpoint`` and its
    number, as every new checkpoint counts from zero again.
    """
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        name = f"{stream}-{int(batch_id)}"
        if _committed(spark, log_table, name):
            return
        view = f"batch_rows_{uuid.uuid4().hex[:12]}"
        batch.select(*columns).createOrReplaceTempView(view)
        try:
            # A static partition spec replaces exactly this batch's partition.
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (load_batch = '{name}') "
                      f"SELECT {', '.join(f'`{c}`' for c in columns)} FROM {view}")
        finally:
            spark.catalog.dropTempView(view)
        spark.createDataFrame([(name,)], "load_batch string").write.mode("append").insertInto(log_table)

    return load


def prepare_load_tables(spark: SparkSession, table: str, log_table: str, schema: StructType) -> None:
    """Create the target table (partitioned by ``load_batch``) and its
    batch log unless they exist."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}, load_batch STRING) "
              f"USING parquet PARTITIONED BY (load_batch)")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {log_table} (load_batch STRING) USING parquet")


def stream_table_load(spark: SparkSession, source: str, key_prefix: str, schema: StructType,
                      table: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Load the typed records of newly landed CSV files into the catalog
    ``table`` (with ``source_key``), idempotent per micro-batch; returns the
    table's rows without the batch bookkeeping column."""
    objects = landed_objects_stream(spark, source, key_prefix, max_files_per_trigger)
    rows = parse_csv_objects(objects, schema, source_key="source_key")
    log_table = f"{table}_batches"
    prepare_load_tables(spark, table, log_table, rows.schema)
    loader = make_table_loader(table, log_table, rows.columns, checkpoint)
    query = (rows.writeStream.foreachBatch(loader).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    _run(query)
    # The micro-batches were written through the stream's own session; drop
    # any file listing this session cached for the table before reading it.
    spark.catalog.refreshTable(table)
    return spark.table(table).drop("load_batch")


def stream_feedback_summary(spark: SparkSession, source: str, key_prefix: str, schema: StructType,
                            table: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a running per-flight rating summary (ratings counted, mean
    rating) of landed feedback files in ``table``.

    The running counts and sums live in the stream's state store (keyed by
    flight number, restored from the checkpoint on restart); after each
    micro-batch the complete summary replaces the table, so replaying a
    batch rewrites the same state.
    """
    objects = landed_objects_stream(spark, source, key_prefix, max_files_per_trigger)
    rows = parse_csv_objects(objects, schema)
    running = (rows.where(F.col("flight_number").isNotNull()).groupBy("flight_number")
               .agg(F.count("rating").alias("ratings"), F.sum("rating").alias("rating_sum")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        summary = batch.select(
            "flight_number", F.col("ratings").cast("bigint").alias("ratings"),
            F.when(F.col("ratings") > 0, F.col("rating_sum") / F.col("ratings")).alias("average_rating"))
        summary.write.mode("overwrite").format("parquet").saveAsTable(table)

    query = (running.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(query)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def occupancy_events(spark: SparkSession, schedule_source: str, bookings_source: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Schedule and booking records as one stream: ``flight_number`` and, for
    schedule records only, ``scheduled`` with their other columns."""
    def records(source: str, prefix: str, schema: StructType) -> DataFrame:
        rows = parse_csv_objects(landed_objects_stream(spark, source, prefix, max_files_per_trigger), schema)
        return rows.where(F.col("flight_number").isNotNull())

    scheduled = F.struct("origin", "destination", "date", "capacity")
    flights = records(schedule_source, "landing/flights/", LANDED_FLIGHTS).select("flight_number", scheduled.alias("scheduled"))
    bookings = records(bookings_source, "landing/passengers/", LANDED_PASSENGERS)
    return flights.unionByName(bookings.select("flight_number"), allowMissingColumns=True)


def occupancy_of_counts(counts: DataFrame) -> DataFrame:
    """The occupancy of booked flights, from how often each event occurred
    (flight_number, scheduled, n): one row per schedule record, repeats kept."""
    booked = counts.where("scheduled IS NULL").select("flight_number", F.col("n").alias("passenger_count"))
    rows = counts.where("scheduled IS NOT NULL").join(booked, "flight_number")
    rows = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "n"))).select("flight_number", "scheduled.*", "passenger_count")
    return rows.withColumn("occupancy_rate", booked_rate(F.col("passenger_count"), F.col("capacity")))


def stream_occupancy(spark: SparkSession, schedule_source: str, bookings_source: str, table: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the occupancy of booked flights in ``table`` up to date while
    schedule and booking files land, in any order.

    Both inputs feed one keyed state, which counts equal schedule records and
    the bookings of each flight number: a record waits there for its
    counterpart however late that lands, and bookings are never stored one by
    one.  Each micro-batch publishes the whole result, so a replay changes
    nothing.  Runs until all files present at start are processed.
    """
    events = occupancy_events(spark, schedule_source, bookings_source, max_files_per_trigger)
    counts = events.groupBy("flight_number", "scheduled").agg(F.count(F.lit(1)).alias("n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The batch is read twice, by the join's two sides.
        batch.persist()
        try:
            occupancy_of_counts(batch).write.mode("overwrite").format("parquet").saveAsTable(table)
        finally:
            batch.unpersist()

    query = (counts.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(query)
    spark.catalog.refreshTable(table)
    return spark.table(table)
