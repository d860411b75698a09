"""Command line: run the daily publication, or any job, on a Spark session.

    spark-submit --py-files fiberlens.zip fiberlens/__main__.py publish --base /data/sources --target /data/footprint \\
        --table analytics.fiber_footprint --as-of 2024-06-15
    spark-submit --py-files fiberlens.zip fiberlens/__main__.py run office_fiber_availability --base /data/sources \\
        --out /data/reports/office_fiber_availability
    python -m fiberlens list

Session settings (master, memory, checkpoint directory …) come from the launcher; shuffle and
split sizes that it leaves unset follow from the size of the input.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from fiberlens import jobs, session

_NOT_JOBS = {"as_date", "Rules", "Sources", "run_folder"}


def available_jobs() -> dict:
    """Public job functions of ``fiberlens.jobs`` by name."""
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and name not in _NOT_JOBS and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fiberlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the runnable jobs")
    pub = sub.add_parser("publish", help="build and publish the day's footprint")
    pub.add_argument("--base", required=True, help="folder holding <table>.parquet sources")
    pub.add_argument("--target", required=True, help="folder of the year=/month=/day= footprint")
    pub.add_argument("--table", required=True, help="catalog table to recreate over the folder")
    pub.add_argument("--as-of", default=None, help="run date, YYYY-MM-DD (default today)")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("--base", required=True)
    run.add_argument("--out", required=True, help="output folder (replaced)")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(available_jobs().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"fiberlens-{args.command}").getOrCreate()
    session.apply_settings(spark, session.scale_settings(session.input_bytes(spark, [args.base])))
    if args.command == "publish":
        report = jobs.publish_footprint_day(
            spark, args.base, target=args.target, table=args.table, as_of=args.as_of or dt.date.today()
        )
        report.show(truncate=False)
        return 0
    job = available_jobs().get(args.job)
    if job is None:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    job(spark, args.base).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
