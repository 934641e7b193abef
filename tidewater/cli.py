"""Run one job over a table folder and write its result, for spark-submit.

    spark-submit --py-files tidewater.zip tidewater/cli.py hourly_aggregation \\
        --tables s3a://bucket/tables --out s3a://bucket/reports/hourly

``--list`` prints the job names.  Jobs are the ``<name>_job`` functions of the
plan and streaming modules.  ``--out`` must be a new folder.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession

MODULES = [
    "tidewater.plans.trip_reports",
    "tidewater.plans.trip_table",
    "tidewater.plans.trip_durations",
    "tidewater.plans.log_searches",
    "tidewater.plans.log_upkeep",
    "tidewater.plans.error_reviews",
    "tidewater.plans.log_pipeline",
    "tidewater.plans.panels",
    "tidewater.plans.metric_history",
    "tidewater.plans.rule_checks",
    "tidewater.streaming.log_volume",
    "tidewater.streaming.counter_rate",
    "tidewater.streaming.log_ingest",
    "tidewater.streaming.alerts",
]


def jobs() -> dict:
    """Job name to its ``(spark, tables_dir) -> DataFrame`` function."""
    found = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run a tidewater job over a table folder.")
    parser.add_argument("job", nargs="?", help="job name, e.g. hourly_aggregation")
    parser.add_argument("--tables", help="folder holding one <table>.parquet per raw table")
    parser.add_argument("--out", help="new folder to write the result to")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables or not args.out:
        parser.error("give a known job, --tables and --out (see --list)")
    spark = SparkSession.builder.appName(f"tidewater-{args.job}").getOrCreate()
    available[args.job](spark, args.tables).write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
