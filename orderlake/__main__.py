"""Run one warehouse job from the command line.

    python -m orderlake <job> <landed-folder> [--show N]
    python -m orderlake daily-run <landed-folder> --warehouse <folder> [--landing <folder>]

or submit this module with `spark-submit`.  Jobs write under the cluster's
`spark.checkpoint.dir` and print their result (up to N rows, default 50).  `daily-run` is the
production load: one incremental run of all staging tables and marts into the named warehouse,
reading the marks its previous runs left there.  New landed rows are to come as new files, which it
loads into the raw tables first; it prints the row count of every table.  With
`--landing` it also loads what the change stream has landed in that folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from orderlake.plans import dashboard, quality, refresh, synthesis
from orderlake.sources.tables import Warehouse
from orderlake.streaming import jobs as streams
from orderlake.streaming.raw_tables import load_raw, read_all_raw

JOBS = {
    "daily-refresh": refresh.daily_refresh,
    "staging-full-build": refresh.staging_full_build,
    "marts-full-build": refresh.marts_full_build,
    "backfill-orders": refresh.staging_backfill_by_date,
    "late-update-drift": refresh.late_update_drift,
    "dashboard": dashboard.dashboard_refresh,
    "constraint-audit": quality.source_constraint_audit_job,
    "synthesize-orders": synthesis.order_synthesis,
    "land-change-stream": streams.change_stream_landing,
    "live-hourly-sales": streams.live_hourly_sales,
    "streamed-daily-refresh": streams.streamed_daily_refresh,
    "stream-staged-orders": streams.stream_staging_upsert,
}


def daily_run(spark: SparkSession, landed: str, warehouse: str, landing: str | None = None):
    """One daily run into a persistent warehouse; returns the row count of every table."""
    raw = f"{warehouse.rstrip('/')}/raw"
    load_raw(spark, raw, landed, landing)
    tables = refresh.daily_run(spark, Warehouse(spark, warehouse), read_all_raw(spark, raw), strict=False)
    return refresh.row_counts(tables)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="orderlake", description="Run an order-warehouse job.")
    parser.add_argument("job", choices=sorted([*JOBS, "daily-run"]))
    parser.add_argument("landed", help="folder holding the landed tables")
    parser.add_argument("--warehouse", help="warehouse folder for daily-run")
    parser.add_argument("--landing", help="landing area of the change stream, for daily-run")
    parser.add_argument("--show", type=int, default=50, help="rows of the result to print")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"orderlake-{args.job}").getOrCreate()
    if args.job == "daily-run":
        if not args.warehouse:
            parser.error("daily-run needs --warehouse")
        result = daily_run(spark, args.landed, args.warehouse, args.landing)
    else:
        result = JOBS[args.job](spark, args.landed)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
