"""The daily airline run: booked occupancy, the delay and rating summary,
then the stamped load -- three stages in one Spark application.

A stage that fails raises :class:`StageFailed` and later stages do not
start; finished stages are not rolled back.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from aerolake import session
from aerolake.plans.delay_rating import export_summary, stamped_summary_load
from aerolake.plans.occupancy import append_occupancy_booked


log = logging.getLogger(__name__)


class StageFailed(RuntimeError):
    """Raised when a stage of the chain fails; ``stage`` names it."""
    def __init__(self, stage: str, cause: BaseException):
        super().__init__(f"stage {stage!r} failed: {cause}")
        self.stage = stage


def airline_chain(spark: SparkSession, data_dir: str, database: str, staging: str,
                  load_time: dt.datetime | None = None) -> DataFrame:
    """Run the three stages against tables in ``database``:

    1. append ``occupancy_booked`` rows to ``flights_analysis``;
    2. overwrite ``flight_feedback_summary`` and stage it as CSV in a new
       folder of this run below ``staging``;
    3. append the staged rows, stamped with one ``date_insert``, to
       ``flight_feedback_summary_lab``.

    Returns the lab table.
    """
    staging = f"{staging.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    stages = [
        ("occupancy_booked",
         lambda: append_occupancy_booked(spark, data_dir, f"{database}.flights_analysis")),
        ("delay_rating_summary",
         lambda: export_summary(spark, data_dir, database, staging)),
        ("stamped_summary_load",
         lambda: stamped_summary_load(spark, staging, f"{database}.flight_feedback_summary_lab",
                                      mode="append", load_time=load_time)),
    ]
    for name, run in stages:
        log.info("stage %s: starting", name)
        try:
            run()
        except Exception as exc:
            log.error("stage %s failed; later stages will not run", name)
            raise StageFailed(name, exc) from exc
        log.info("stage %s: done", name)
    return spark.table(f"{database}.flight_feedback_summary_lab")


def run_airline_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """One run of the chain from empty tables in a fresh database."""
    database = session.fresh_database(spark, "airline")
    staging = f"{session.new_work_dir(spark, 'airline-chain')}/staging/summary_csv"
    return airline_chain(spark, data_dir, database, staging)
