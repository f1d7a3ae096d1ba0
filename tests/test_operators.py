"""Positions over a whole table, top-k, bounded batches, encoding,
reconciliation, conforming and scalar functions."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerolake.functions.scalar import (
    fill_missing, load_timestamp, ratio_percent, round_ratio_half_up, weekday_hour,
)
from aerolake.operators import batched, encode
from aerolake.operators.conform import SchemaMismatch, TargetColumn, conform_to_schema
from aerolake.operators.order import head, tail, with_positions


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(-5, 5), st.one_of(st.none(), st.integers(0, 3))),
                min_size=0, max_size=60))
def test_positions_number_rows_in_order(spark, rows):
    df = spark.createDataFrame(rows, "a int, b int").repartition(7)
    numbered = with_positions(df, [F.col("a").asc(), F.col("b").desc_nulls_last()]).collect()
    assert sorted(r["position"] for r in numbered) == list(range(1, len(rows) + 1))
    ordered = [(r["a"], r["b"]) for r in sorted(numbered, key=lambda r: r["position"])]
    assert ordered == sorted(rows, key=lambda t: (t[0], -(t[1] if t[1] is not None else -10)))


def test_positions_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.createDataFrame([(i % 13, i) for i in range(500)], "a int, b int").repartition(5)
        got = with_positions(df, [F.col("a").asc(), F.col("b").asc()]).collect()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
    assert sorted((r["position"], r["a"], r["b"]) for r in got) == \
        [(i + 1, a, b) for i, (a, b) in enumerate(sorted((i % 13, i) for i in range(500)))]


def test_head_and_tail(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(100)], "id long, g int").repartition(5)
    assert [(r["id"], r["position"]) for r in head(df, ["g", "id"], 3).orderBy("position").collect()] == \
        [(0, 1), (3, 2), (6, 3)]
    assert [(r["id"], r["position"]) for r in tail(df, ["g", "id"], 2).orderBy("position").collect()] == \
        [(95, 1), (98, 2)]


def test_batches_never_exceed_limit_and_result_is_independent(spark):
    df = spark.createDataFrame([(i, "é" * (i % 7) if i % 5 else None) for i in range(2_500)],
                               "passenger_id long, name string").coalesce(1)

    def checked(batch: pa.RecordBatch) -> pa.RecordBatch:
        assert batch.num_rows <= 64
        return batched.name_chars(batch)

    small = batched.batched_process(df, checked, "passenger_id long, name_chars int", 64)
    large = batched.batched_process(df, batched.name_chars, "passenger_id long, name_chars int", 10_000)
    assert sorted(small.collect()) == sorted(large.collect())
    assert dict(small.collect())[6] == 6 and dict(small.collect())[5] is None


def test_dictionary_codes(spark):
    df = spark.createDataFrame([("usa",), ("USA",), (None,), ("ARG",), ("USA",)], "nationality string")
    encoded, dictionary = encode.categorical_encode(df, "nationality")
    assert sorted((r["code"], r["value"]) for r in dictionary.collect()) == \
        [(0, "ARG"), (1, "USA"), (2, "usa")]
    assert sorted((r[0] or "", r[1] if r[1] is not None else -1) for r in encoded.collect()) == \
        [("", -1), ("ARG", 0), ("USA", 1), ("USA", 1), ("usa", 2)]


def test_conform_fails_before_output(spark):
    df = spark.createDataFrame([("AA1", "x")], "flight_number string, origin string")
    with pytest.raises(SchemaMismatch, match="destination"):
        conform_to_schema(df, [TargetColumn("flight_number", "string", 10),
                               TargetColumn("destination", "string", 10)])
    with pytest.raises(SchemaMismatch, match="origin"):
        conform_to_schema(df.withColumn("origin", F.lit("x" * 11)),
                          [TargetColumn("origin", "string", 10)])
    out = conform_to_schema(df, [TargetColumn("origin", "string", 10),
                                 TargetColumn("code", "string", 10, source="flight_number")])
    assert out.columns == ["origin", "code"] and out.first()["code"] == "AA1"


def test_scalar_functions(spark):
    df = spark.createDataFrame([(1, 2.0, 4.0), (2, float("nan"), 2.0), (3, 1.0, 0.0), (4, None, 1.0)],
                               "id int, price double, km double")
    got = {r["id"]: r["p"] for r in df.select("id", ratio_percent("price", "km").alias("p")).collect()}
    assert got[1] == 50.0 and got[2] != got[2] and got[3] is None and got[4] is None
    filled = {r["id"]: (r["price"], r["km"]) for r in fill_missing(df, 0).collect()}
    assert filled[2] == (0.0, 2.0) and filled[4] == (0.0, 1.0)
    ratios = spark.createDataFrame([(201, 40), (1, 8), (-1, 8), (7, 0), (2, 3)], "n long, d long")
    assert [r[0] for r in ratios.select(round_ratio_half_up("n", "d")).collect()] == \
        [5.03, 0.13, -0.13, None, 0.67]
    stamp = dt.datetime(2026, 1, 5, 8, 30, 0, 123456)
    assert {r["date_insert"] for r in load_timestamp(df, stamp).collect()} == {stamp}
    ts = spark.createDataFrame([(dt.datetime(2025, 1, 2, 23, 59),), (dt.datetime(2025, 1, 5, 0, 1),)],
                               "ts timestamp_ntz")
    assert [(r["weekday"], r["hour"]) for r in weekday_hour(ts, "ts").collect()] == [(4, 23), (7, 0)]


def test_positions_spread_a_hot_sort_value(spark):
    # A third of the rows share one sort value; they must not all land in one range partition.
    rows = [(0 if i % 3 == 0 else i, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, v int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = with_positions(df, [F.col("k").asc()])
        per_part = numbered.groupBy(F.spark_partition_id().alias("p")).count().collect()
        got = numbered.collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert max(r["count"] for r in per_part) < 1000
    assert sorted(r["position"] for r in got) == list(range(1, 3001))
    by_pos = sorted(got, key=lambda r: r["position"])
    assert [r["k"] for r in by_pos] == sorted(k for k, _ in rows)


def test_salted_attach_equals_plain_attach(spark):
    from aerolake.operators.join import attach_group_mean

    rows = [("HOT" if i % 3 else f"K{i % 11}", i % 17) for i in range(600)] + [(None, 5)]
    df = spark.createDataFrame(rows, "flight_number string, delay_minutes int")
    plain = attach_group_mean(df, "flight_number", "delay_minutes", "avg", salt_buckets=1)
    salted = attach_group_mean(df, "flight_number", "delay_minutes", "avg", salt_buckets=8)
    assert "_salt" in salted._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(salted.collect(), key=repr) == sorted(plain.collect(), key=repr)
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    try:
        automatic = attach_group_mean(df, "flight_number", "delay_minutes", "avg")
        assert "_salt" in automatic._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def test_scale_conf():
    from aerolake.session import scale_conf

    big = scale_conf(100 * 2 ** 40, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2 ** 40 // (128 * 2 ** 20)
    assert int(big["spark.sql.files.maxPartitionBytes"]) == 128 * 2 ** 20
    small = scale_conf(10 * 2 ** 20, 8)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(small["spark.sql.files.maxPartitionBytes"]) == 4 * 2 ** 20


def test_positions_with_a_map_column(spark):
    df = spark.createDataFrame([(i % 4, {"k": i}) for i in range(40)], "a int, m map<string,int>")
    got = with_positions(df, [F.col("a").asc()]).collect()
    assert sorted(r["position"] for r in got) == list(range(1, 41))
    assert [r["a"] for r in sorted(got, key=lambda r: r["position"])] == sorted(i % 4 for i in range(40))


def test_a_hot_key_spreads_over_tasks(spark):
    from aerolake.operators.join import attach_group_mean

    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = spark.range(40_000).selectExpr("id", "IF(id % 2 = 0, 'hot', CAST(id AS STRING)) AS key")
        joined = attach_group_mean(df, "key", "id", "avg")
        rows = joined.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
        assert rows[1] == 40_000 and rows[0] <= 40_000 / 5
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)
