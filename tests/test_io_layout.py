"""Writers and catalog operations: what lands on disk and in the catalog."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aerolake import session
from aerolake.catalog import sql
from aerolake.plans import publish
from aerolake.schemas import DEPARTURES, FEEDBACK
from aerolake.sinks import writers
from aerolake.sources.files import read_csv, read_partitioned
from aerolake.sources.tables import read_table


def data_files(path):
    return [f for f in glob.glob(os.path.join(path, "**", "*.parquet"), recursive=True)]


@pytest.mark.parametrize("codec,expected", [("none", "UNCOMPRESSED"), ("snappy", "SNAPPY"),
                                            ("gzip", "GZIP"), ("zstd", "ZSTD")])
def test_parquet_codec_in_every_file(spark, small_dir, tmp_path_str, codec, expected):
    out = os.path.join(tmp_path_str, codec)
    writers.write_parquet(read_table(spark, small_dir, "passengers"), out, codec)
    files = data_files(out)
    assert files
    for f in files:
        meta = pq.ParquetFile(f).metadata
        assert {meta.row_group(0).column(i).compression for i in range(meta.num_columns)} == {expected}


def test_max_rows_per_file(spark, small_dir, tmp_path_str):
    out = os.path.join(tmp_path_str, "out")
    writers.write_parquet_max_rows(read_table(spark, small_dir, "departures"), out, 100)
    counts = [pq.ParquetFile(f).metadata.num_rows for f in data_files(out)]
    assert max(counts) <= 100 and sum(counts) == read_table(spark, small_dir, "departures").count()


def test_partition_folders_hold_only_their_rows(spark, small_dir, tmp_path_str):
    out = os.path.join(tmp_path_str, "out")
    publish.partitioned_departures(read_table(spark, small_dir, "departures"), out)
    folders = glob.glob(os.path.join(out, "weekday=*", "hour=*"))
    assert folders
    back = read_partitioned(spark, out)
    derived = back.select(((F.weekday("scheduled_departure") + 1) == F.col("weekday")).alias("w"),
                          (F.hour("scheduled_departure") == F.col("hour")).alias("h"))
    assert derived.where(~F.col("w") | ~F.col("h")).count() == 0
    for folder in folders:
        w = int(folder.split("weekday=")[1].split(os.sep)[0])
        h = int(folder.split("hour=")[1])
        rows = pq.read_table(folder).column("scheduled_departure").to_pylist()
        assert all(r.isoweekday() == w and r.hour == h for r in rows)


def test_sorted_files_cover_disjoint_ascending_ranges(spark, small_dir, tmp_path_str):
    # Keep the small test table in several range partitions (files).
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        writers.write_sorted(read_table(spark, small_dir, "passengers"),
                             os.path.join(tmp_path_str, "out"), "booked_at")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    ranges = []
    for f in data_files(os.path.join(tmp_path_str, "out")):
        values = pq.read_table(f).column("booked_at").to_pylist()
        assert values == sorted(values)
        ranges.append((values[0], values[-1]))
    ranges.sort()
    assert len(ranges) > 1
    assert all(prev[1] < nxt[0] for prev, nxt in zip(ranges, ranges[1:]))


def test_csv_round_trip_keeps_text_exactly(spark, odd_dir, tmp_path_str):
    feedback = read_table(spark, odd_dir, "feedback")
    out = os.path.join(tmp_path_str, "out")
    writers.write_csv(feedback, out)
    back = read_csv(spark, out, FEEDBACK)
    assert back.exceptAll(feedback).count() == 0 and feedback.exceptAll(back).count() == 0


def test_compact_union_writes_few_files(spark, small_dir, tmp_path_str):
    departures = read_table(spark, small_dir, "departures")
    parts = departures.repartition(50)
    out = os.path.join(tmp_path_str, "out")
    writers.write_compact(parts.unionByName(parts), out)
    assert len(data_files(out)) <= 4


def test_unload_refuses_non_empty_target(spark, small_dir, tmp_path_str):
    sql.register_tables(spark, small_dir, ["flights"])
    target = os.path.join(tmp_path_str, "result")
    os.makedirs(target)
    open(os.path.join(target, "existing.txt"), "w").close()
    before = [t.name for t in spark.catalog.listTables()]
    with pytest.raises(sql.NonEmptyTarget):
        sql.unload(spark, sql.ORIGIN_SEATS_SQL, target)
    assert os.listdir(target) == ["existing.txt"]
    assert [t.name for t in spark.catalog.listTables()] == before


def test_csv_result_refuses_nested_columns(spark, tmp_path_str):
    with pytest.raises(sql.NestedColumns):
        sql.csv_result(spark, "SELECT array(1, 2) AS a", os.path.join(tmp_path_str, "r"))
    assert not os.path.exists(os.path.join(tmp_path_str, "r"))


def test_csv_result_keeps_null_and_schema(spark, tmp_path_str):
    back = sql.csv_result(spark, "SELECT 'a' AS origin, 1L AS flights, CAST(NULL AS BIGINT) AS seats",
                          os.path.join(tmp_path_str, "r"))
    assert [tuple(r) for r in back.collect()] == [("a", 1, None)]
    assert back.schema["seats"].dataType.simpleString() == "bigint"


def test_ctas_leaves_catalog_as_before(spark, small_dir, tmp_path_str):
    sql.register_tables(spark, small_dir, ["flights"])
    db = session.fresh_database(spark, "ctas_test")
    before = sorted(t.name for t in spark.catalog.listTables(db))
    rows = sql.ctas(spark, sql.ORIGIN_SEATS_SQL, db, os.path.join(tmp_path_str, "r"))
    assert rows.count() > 0
    assert sorted(t.name for t in spark.catalog.listTables(db)) == before


def test_external_table_drop_leaves_files(spark, small_dir, tmp_path_str):
    path = os.path.join(tmp_path_str, "departures")
    read_table(spark, small_dir, "departures").write.parquet(path)
    db = f"ext_{os.path.basename(tmp_path_str)[-8:]}".replace("-", "_")
    name = sql.create_external_table(spark, db, "departures", path, DEPARTURES)
    assert spark.table(f"{db}.departures").count() == spark.read.parquet(path).count()
    spark.sql(f"DROP TABLE {name}")
    assert not spark.catalog.tableExists(f"{db}.departures")
    assert spark.read.parquet(path).count() > 0


def test_declared_table(spark, small_dir):
    name = f"{session.fresh_database(spark, 'lab_test')}.summary_lab"
    sql.declare_lab_table(spark, name)
    cols = {c.name: c for c in spark.catalog.listColumns(name)}
    assert all(c.description for c in cols.values())
    sql.declare_lab_table(spark, name)  # exists already: unchanged
    rows = spark.createDataFrame([("AA1", "A", "B", 1.0, 2.0)],
                                 "flight_number string, origin string, destination string, "
                                 "average_delay double, average_rating double")
    sql.insert_by_name(spark, name, rows)
    loaded = spark.table(name).collect()
    assert len(loaded) == 1 and loaded[0]["date_insert"] is not None
    too_long = rows.withColumn("flight_number", F.lit("X" * 11))
    with pytest.raises(Exception):
        sql.insert_by_name(spark, name, too_long)
    assert spark.table(name).count() == 1


def test_table_append_twice_and_overwrite_schema(spark, small_dir):
    appended = publish.run_table_append(spark, small_dir)
    delays = read_table(spark, small_dir, "flight_delays")
    assert appended.count() == 2 * delays.count()
    replaced = publish.run_table_overwrite(spark, small_dir)
    assert replaced.columns == delays.columns and replaced.count() == delays.count()


def test_publish_and_verify_detects_a_difference(spark, tmp_path_str):
    rows = spark.createDataFrame([("a", 1.0), ("a", 1.0), (None, None)], "k string, v double")
    report = {r["format"]: tuple(r)[1:] for r in publish.publish_and_verify(spark, rows, tmp_path_str).collect()}
    assert report == {"parquet": (3, 0, 0), "csv": (3, 0, 0)}
