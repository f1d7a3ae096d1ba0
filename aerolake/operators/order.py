"""Ordering: global sort with positions, top-k and bottom-k.

Positions over a whole table are computed without moving every row into
one task: the table is range-partitioned and sorted, each row gets its
partition and offset inside the partition, and a table of per-partition
row counts (one row per partition, so its size is bounded by the
partition count) turns those into global positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.scalar import row_hash

_PART_SHIFT = 33  # monotonically_increasing_id keeps the partition above bit 33


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """All rows of ``df`` sorted by ``order``, with ``name`` numbering them
    1..n.  Rows equal in every sort key may take each other's positions."""
    # A hash of each row's content is the last sort key: rows tied on every
    # key but different in content spread over range partitions instead of
    # piling into one task, and a recomputed row keeps its partition.
    order = [*order, row_hash(df).asc()]
    # One range exchange feeds both branches: the sorted rows, and a count
    # per range partition that needs no sort.  Spark reuses the exchange for
    # the second branch; where reuse is switched off, the ranged rows are
    # checkpointed so both branches see the same partitions.
    # The number of partitions is stated, as adaptive execution may merge
    # those of an exchange without one, and differently for each branch.
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(partitions, *order)
    if df.sparkSession.conf.get("spark.sql.exchange.reuse", "true").lower() != "true":
        ranged = ranged.checkpoint(eager=True)
    ordered = ranged.sortWithinPartitions(*order).withColumn("_rid", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_rid"), _PART_SHIFT)
    local = F.col("_rid").bitwiseAND(F.lit((1 << _PART_SHIFT) - 1))
    counts = ranged.groupBy(F.spark_partition_id().cast("bigint").alias("_part")).agg(
        F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before"))
    numbered = ordered.join(F.broadcast(offsets), part == offsets["_part"], "inner")
    position = (F.coalesce(F.col("_before"), F.lit(0)) + local + 1).cast("bigint")
    return numbered.select(*df.columns, position.alias(name))


def head(df: DataFrame, keys: list[str], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows by ascending ``keys`` with positions 1..n.

    ``orderBy().limit()`` plans as a top-k: each task keeps its own best
    ``n`` rows and only those are merged, so at most ``n`` rows per task
    move; numbering the ``n`` survivors is then trivial."""
    forward = [F.col(k).asc() for k in keys]
    top = df.orderBy(*forward).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*forward)).cast("bigint"))


def tail(df: DataFrame, keys: list[str], n: int, name: str = "position") -> DataFrame:
    """The last ``n`` rows by ascending ``keys``, numbered 1..n in ascending
    order (a top-k on the reversed order)."""
    forward = [F.col(k).asc() for k in keys]
    reverse = [F.col(k).desc() for k in keys]
    bottom = df.orderBy(*reverse).limit(n)
    return bottom.withColumn(name, F.row_number().over(Window.orderBy(*forward)).cast("bigint"))
