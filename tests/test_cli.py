"""The command-line entry runs a job and writes its result."""

from __future__ import annotations

import os

from aerolake.__main__ import JOBS, main


def test_list_and_run(spark, small_dir, tmp_path_str, capsys):
    assert main(["list"]) == 0
    assert "occupancy_all" in capsys.readouterr().out.split()
    out = os.path.join(tmp_path_str, "routes")
    assert main(["route_report", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == JOBS["route_report"](spark, small_dir).count()
