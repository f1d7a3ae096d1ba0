"""Late files, second streams, odd CSV values, time zones and merged partitions."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from aerolake.operators.order import with_positions
from aerolake.streaming.landing_stream import stream_table_load

SCHEMA = StructType([StructField("id", StringType()), StructField("name", StringType())])


def land(folder, key: str, text: str, days_old: int) -> None:
    path = folder / key
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    stamp = time.time() - days_old * 86_400
    os.utime(path, (stamp, stamp))


def test_streams_take_late_files_and_share_a_table(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS late_files")
    load = lambda n, source: stream_table_load(spark, f"{tmp_path}/{source}/landing/x/*.csv", "landing/x/", SCHEMA, "late_files.rows", f"{tmp_path}/checkpoint{n}")
    land(tmp_path / "a", "landing/x/new.csv", "id,name\n1,a\n", 0)
    load(1, "a")
    land(tmp_path / "a", "landing/x/a b+c.csv", "id,name\n2,b\n", 40)
    load(1, "a")
    land(tmp_path / "b", "landing/x/other.csv", "id,name\n3,c\n", 0)
    rows = load(2, "b").collect()
    assert {(r.id, r.source_key) for r in rows} == {("1", "landing/x/new.csv"), ("2", "landing/x/a b+c.csv"), ("3", "landing/x/other.csv")}
    assert len(rows) == 3
    spark.sql("DROP DATABASE late_files CASCADE")


def test_positions_hold_next_to_other_data(spark):
    numbered = with_positions(spark.range(200_000).select((F.col("id") * 7919 % 200_003).alias("v")), [F.col("v")]).select("position")
    other = spark.range(400_000).repartition(5).select((-F.col("id") - 1).cast(LongType()).alias("position"))
    found = numbered.unionByName(other).where("position > 0").agg(F.countDistinct("position").alias("n"), F.max("position").alias("last")).first()
    assert (found.n, found.last) == (200_000, 200_000)
