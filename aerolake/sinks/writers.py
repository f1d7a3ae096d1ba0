"""Writers.  Every writer is one distributed write (each task writes its own
files through Spark's commit protocol); none gathers rows on the driver."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

# CSV options for a faithful round trip: a header, RFC 4180 quote escaping,
# spaces kept, microsecond timestamps.  Read back with
# aerolake.sources.files.CSV_READ_OPTIONS.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}

CODECS = {"none": "none", "uncompressed": "none", "snappy": "snappy",
          "gzip": "gzip", "zstd": "zstd", "lz4": "lz4"}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", **options: str) -> None:
    """Write a folder of CSV part files, each with a header line."""
    df.write.mode(mode).options(**{**CSV_WRITE_OPTIONS, **options}).csv(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write JSON Lines: one object per row, microsecond timestamps."""
    (df.write.mode(mode).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .option("ignoreNullFields", "true").json(path))


def write_parquet(df: DataFrame, path: str, codec: str = "snappy", mode: str = "errorifexists") -> None:
    """Write Parquet compressed with ``codec`` (none, snappy, gzip, zstd)."""
    if codec not in CODECS:
        raise ValueError(f"unknown codec {codec!r}; choose from {sorted(CODECS)}")
    df.write.mode(mode).option("compression", CODECS[codec]).parquet(path)


def write_parquet_max_rows(df: DataFrame, path: str, max_rows: int = 100,
                           mode: str = "errorifexists") -> None:
    """Write Parquet with no file holding more than ``max_rows`` rows; a task
    rolls over to a new file when it reaches the limit."""
    if max_rows < 1:
        raise ValueError("max_rows must be positive")
    df.write.mode(mode).option("maxRecordsPerFile", max_rows).parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str],
                      codec: str = "snappy", mode: str = "errorifexists") -> None:
    """Write Parquet into ``col=value`` folders.

    The ``rebalance`` hint on the partition columns sends each folder's rows
    to one task, so a folder gets few files, while adaptive execution splits
    a folder holding a large share of the rows over several tasks and merges
    small ones; unlike range partitioning this needs no sampling pass over
    the input.
    """
    (df.hint("rebalance", *partition_cols).write.mode(mode).option("compression", CODECS[codec])
     .partitionBy(*partition_cols).parquet(path))


def write_sorted(df: DataFrame, path: str, sort_col: str, mode: str = "errorifexists") -> None:
    """Write Parquet sorted by ``sort_col``: each file holds one range of the
    column, in ascending order, and ranges of different files do not
    overlap, so min/max statistics let readers skip files."""
    (df.repartitionByRange(F.col(sort_col)).sortWithinPartitions(sort_col)
     .write.mode(mode).parquet(path))


def write_compact(df: DataFrame, path: str, mode: str = "errorifexists", codec: str = "snappy") -> None:
    """Write Parquet in few, evenly sized files: the ``rebalance`` hint lets
    adaptive execution size the output partitions to the advisory partition
    size, merging small ones and splitting large ones."""
    df.hint("rebalance").write.mode(mode).option("compression", CODECS[codec]).parquet(path)


def append_table(df: DataFrame, table: str) -> None:
    """Append rows to a catalog table, creating it on first use; running the
    same load again adds the rows again."""
    df.write.mode("append").format("parquet").saveAsTable(table)


def overwrite_table(df: DataFrame, table: str) -> None:
    """Replace a catalog table, its schema included."""
    df.write.mode("overwrite").format("parquet").option("overwriteSchema", "true").saveAsTable(table)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
               mode: str = "overwrite", max_connections: int = 8,
               batch_size: int = 10_000) -> None:
    """Write to a database table over JDBC.

    At most ``max_connections`` tasks write at once (Spark coalesces the
    frame to that many partitions), each inserting in batches of
    ``batch_size``; overwrite truncates the table instead of dropping it,
    so its declared column types survive.
    """
    (df.write.mode(mode).format("jdbc")
     .option("url", url).option("dbtable", table)
     .option("numPartitions", max_connections).option("batchsize", batch_size)
     .option("truncate", "true")
     .options(**properties).save())


def copy_dataset(spark, source: str, target: str, partition_cols: list[str],
                 mode: str = "errorifexists") -> None:
    """Copy a partitioned Parquet dataset to ``target`` in parallel, keeping
    its ``col=value`` folder layout (rows and folders, not file names)."""
    data = spark.read.option("basePath", source).parquet(source)
    data.write.mode(mode).partitionBy(*partition_cols).parquet(target)


def count_written(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Run ``write`` on ``df`` and return the number of rows it wrote,
    counted while writing (an observed metric), without a second pass."""
    observation = Observation("rows_written")
    write(df.observe(observation, F.count(F.lit(1)).alias("rows")))
    return int(observation.get["rows"])
