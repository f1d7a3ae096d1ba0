"""The daily airline chain: stage order, side tables, reruns and failure."""

from __future__ import annotations

import os
import shutil

import pytest

from aerolake import session
from aerolake.plans.chain import StageFailed, airline_chain


def test_two_runs_double_the_append_tables(spark, small_dir, tmp_path_str):
    db = session.fresh_database(spark, "chain_test")
    staging = os.path.join(tmp_path_str, "staging")
    first = airline_chain(spark, small_dir, db, staging).collect()
    assert len({r["date_insert"] for r in first}) == 1
    counts = {t: spark.table(f"{db}.{t}").count()
              for t in ["flights_analysis", "flight_feedback_summary", "flight_feedback_summary_lab"]}
    airline_chain(spark, small_dir, db, staging)
    again = {t: spark.table(f"{db}.{t}").count() for t in counts}
    assert again == {"flights_analysis": 2 * counts["flights_analysis"],
                     "flight_feedback_summary": counts["flight_feedback_summary"],
                     "flight_feedback_summary_lab": 2 * counts["flight_feedback_summary_lab"]}


def test_missing_input_stops_the_chain(spark, small_dir, tmp_path_str):
    data = os.path.join(tmp_path_str, "data")
    os.makedirs(data)
    for t in ["flights", "passengers", "flight_delays"]:  # feedback never arrived
        shutil.copy(os.path.join(small_dir, f"{t}.parquet"), data)
    db = session.fresh_database(spark, "chain_fail")
    with pytest.raises(StageFailed) as info:
        airline_chain(spark, data, db, os.path.join(tmp_path_str, "staging"))
    assert info.value.stage == "delay_rating_summary"
    assert spark.catalog.tableExists(f"{db}.flights_analysis")
    assert not spark.catalog.tableExists(f"{db}.flight_feedback_summary_lab")
