"""Physical plans: filters and projections reach the scan, partition
conditions select folders, aggregates run partially before shuffles."""

from __future__ import annotations

import glob
import os

from aerolake.plans import occupancy, publish
from aerolake.sinks.writers import copy_dataset
from aerolake.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_file_select_pushes_the_filter(spark, small_dir):
    text = plan(publish.run_file_select(spark, small_dir))
    assert "PushedFilters: [IsNotNull(distance_km), GreaterThan(distance_km,30.0)]" in text


def test_occupancy_counts_partially_and_reads_one_column(spark, small_dir):
    df = occupancy.occupancy_all(read_table(spark, small_dir, "flights"),
                                 read_table(spark, small_dir, "passengers"))
    text = plan(df)
    assert "partial_count" in text
    assert "ReadSchema: struct<flight_number:string>" in text
    assert "PushedFilters: [IsNotNull(flight_number)]" in text


def test_copy_keeps_folder_layout(spark, small_dir, tmp_path_str):
    source, target = os.path.join(tmp_path_str, "src"), os.path.join(tmp_path_str, "dst")
    publish.partitioned_departures(read_table(spark, small_dir, "departures"), source)
    copy_dataset(spark, source, target, ["weekday", "hour"])

    def folders(root):
        return {os.path.relpath(p, root) for p in glob.glob(os.path.join(root, "weekday=*", "hour=*"))}

    assert folders(source) == folders(target) and folders(source)
