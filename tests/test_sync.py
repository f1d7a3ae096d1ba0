"""Digests of rows, and copies kept equal to their source."""

from __future__ import annotations

import os

import pytest

from aerolake.operators.compare import content_digest
from aerolake.plans import publish

SCHEMA = "day string, n int, tags array<string>, note string"
# Made-up rows.
ROWS = [("d1", 1, ["a"], None), ("d1", 1, ["a"], None), ("d1", None, None, "x"), ("d2", 2, [None, "a"], ""), ("d3", 3, [], "y")]


def digest(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return df.agg(content_digest(df)).first()


def test_digest_ignores_order_only(spark):
    whole = digest(spark, ROWS)
    assert digest(spark, ROWS[::-1]) == whole
    changes = [ROWS[1:], [*ROWS, ROWS[0]], [*ROWS, ROWS[0], ROWS[0]], [*ROWS[:-1], ("d3", 3, [], None)], [*ROWS[:-1], ("d3", 3, None, "y")],
               [*ROWS[:3], ("d2", 2, ["a", None], ""), ROWS[4]], [*ROWS[:3], ("d2", 2, ["a"], ""), ROWS[4]], []]
    for rows in changes:
        assert digest(spark, rows) != whole


def files(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet") and "/log" not in folder}


def test_a_published_copy_that_differs_is_found(spark, tmp_path_str, monkeypatch):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "n int, name string")
    assert [tuple(r) for r in publish.publish_and_verify(spark, rows, f"{tmp_path_str}/good").collect()] == [("parquet", 3, 0, 0), ("csv", 3, 0, 0)]
    # A reader that sees one of two equal rows stands for a damaged copy.
    monkeypatch.setattr(publish, "read_csv", lambda *_: rows.distinct())
    with pytest.raises(publish.PublishMismatch, match="csv"):
        publish.publish_and_verify(spark, rows, f"{tmp_path_str}/bad")
