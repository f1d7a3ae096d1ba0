"""Run one job from the command line.

    python -m aerolake list
    python -m aerolake <job> <data_dir> [--out PATH] [--show N]

``data_dir`` holds the input tables as ``<table>.parquet``.  The result is
written as Parquet to ``--out`` or, without it, its first rows are shown.
Cluster settings come from the usual Spark configuration (spark-defaults
or ``--conf`` of spark-submit); ``spark.checkpoint.dir`` must name a
folder shared by the cluster.
"""

from __future__ import annotations

import argparse
import sys

from aerolake.catalog import reconcile, sql
from aerolake.plans import (
    chain, delay_rating, departure_reports, flight_reports, landing, occupancy, products, publish,
)

JOBS = {
    "occupancy_all": occupancy.run_occupancy_all,
    "occupancy_booked": occupancy.run_occupancy_booked,
    "route_occupancy": occupancy.run_route_occupancy,
    "monthly_route_occupancy": occupancy.run_monthly_route_occupancy,
    "load_row_count": occupancy.run_load_row_count,
    "delay_rating_summary": delay_rating.run_delay_rating_summary,
    "stamped_summary_load": delay_rating.run_stamped_summary_load,
    "delay_rating_correlation": delay_rating.run_correlation,
    "rating_by_delay_band": delay_rating.run_rating_by_delay_band,
    "route_delays": delay_rating.run_route_delay_report,
    "airline_chain": chain.run_airline_chain,
    "landed_flights": landing.run_csv_scan,
    "landed_feedback": landing.run_csv_multi_scan,
    "landed_products": landing.run_json_scan,
    "landed_passengers_since": landing.run_incremental_scan,
    "landing_inventory": landing.run_file_inventory,
    "missing_inputs": landing.run_missing_inputs,
    "landing_arrival_lag": landing.run_landing_arrival_lag,
    "landing_typed_ingest": landing.run_landing_typed_ingest,
    "bookings_per_flight": flight_reports.run_group_count,
    "rating_per_flight": flight_reports.run_round_measure,
    "feedback_validation": flight_reports.run_feedback_rating_validation,
    "feedback_dedup": flight_reports.run_feedback_dedup,
    "schedule_listing": flight_reports.run_order_by,
    "route_report": departure_reports.run_grouped_report,
    "weekday_hour_report": departure_reports.run_weekday_hour_price_report,
    "key_violations": products.run_key_violations,
    "apply_puts": products.run_keyed_put,
    "apply_updates": products.run_keyed_update,
    "origin_seats": sql.run_sql_query,
    "catalog_reconcile": reconcile.run_catalog_reconcile,
    "publish_and_verify": publish.run_publish_and_verify,
}


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run one job and write or show its result."""
    parser = argparse.ArgumentParser(prog="python -m aerolake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error(f"unknown job or missing data_dir; jobs: {', '.join(sorted(JOBS))}")
    from aerolake.session import build_session

    spark = build_session(f"aerolake-{args.job}")
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
