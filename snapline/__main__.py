"""Command line for the daily jobs; run with ``spark-submit -m snapline`` or ``python -m snapline``.

  python -m snapline ingest-day --responses PATH --raw ROOT --warehouse ROOT --day YYYY-MM-DD
  python -m snapline ingest-endpoints --endpoints PATH --api URL --raw ROOT --warehouse ROOT --day YYYY-MM-DD
  python -m snapline backfill   --raw ROOT --warehouse ROOT --first-load 2026-02-01T00:00:00
  python -m snapline stage      --warehouse ROOT [--out PATH]
"""

from __future__ import annotations

import argparse
import logging
from datetime import datetime, timedelta

from snapline.plans import ingest
from snapline.plans.staging import stage_issues
from snapline.plans.warehouse_reports import run_data_tests
from snapline.session import build_session
from snapline.sources.raw import read_raw_layer


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="snapline")
    sub = parser.add_subparsers(dest="command", required=True)
    day = sub.add_parser("ingest-day", help="land, load, stage and test one day")
    day.add_argument("--responses", required=True, help="Parquet response log")
    fetch = sub.add_parser("ingest-endpoints", help="fetch all listed repositories, then land, load, stage and test")
    fetch.add_argument("--endpoints", required=True, help="Parquet list of repositories")
    fetch.add_argument("--api", required=True, help="base URL of the API; the token comes from ISSUES_API_TOKEN")
    for one in (day, fetch):
        one.add_argument("--raw", required=True, help="raw layer root")
        one.add_argument("--warehouse", required=True, help="warehouse table root")
        one.add_argument("--day", required=True, help="ingestion day, YYYY-MM-DD (UTC)")
        one.add_argument("--loaded-at", help="load time (default: the day after, 00:00)")
    back = sub.add_parser("backfill", help="load every raw day into the warehouse")
    back.add_argument("--raw", required=True)
    back.add_argument("--warehouse", required=True)
    back.add_argument("--first-load", required=True, help="load time of the first day")
    back.add_argument("--days-per-job", type=int)
    back.add_argument("--resume", help="name of this backfill; a call with the name of a stopped one goes on with it")
    stage = sub.add_parser("stage", help="show the staging view and the data tests")
    stage.add_argument("--warehouse", required=True)
    stage.add_argument("--out", help="write the staging rows as Parquet here")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO)
    spark = build_session(app_name=f"snapline-{args.command}")
    if args.command in ("ingest-day", "ingest-endpoints"):
        loaded_at = (datetime.fromisoformat(args.loaded_at) if args.loaded_at
                     else datetime.fromisoformat(args.day) + timedelta(days=1))
        if args.command == "ingest-endpoints":
            result = ingest.ingest_endpoints(spark, spark.read.parquet(args.endpoints), args.api, args.raw,
                                             args.warehouse, args.day, loaded_at)
            result.rejected_endpoints.show(truncate=False)
            result.data_tests.show(truncate=False)
            return 0 if result.rejected_endpoints.isEmpty() else 1
        result = ingest.ingest_day(spark, spark.read.parquet(args.responses), args.raw,
                                   args.warehouse, args.day, loaded_at)
        result.data_tests.show(truncate=False)
        return 1 if result.rejected else 0
    if args.command == "backfill":
        days = ingest.backfill_warehouse(spark, read_raw_layer(spark, args.raw), args.warehouse,
                                         datetime.fromisoformat(args.first_load),
                                         days_per_job=args.days_per_job, resume=args.resume)
        logging.info("loaded %d days", len(days))
        return 0
    warehouse = ingest.read_warehouse(spark, args.warehouse)
    staged = stage_issues(warehouse)
    if args.out:
        staged.write.mode("overwrite").parquet(args.out)
    run_data_tests(warehouse, staged).show(truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
