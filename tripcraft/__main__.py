"""Run one report from the command line and write it as CSV.

    python -m tripcraft monthly_business_totals /data/trips --output /data/out/monthly --show 20
    python -m tripcraft long_wait_days /data/trips --set month=2 --set threshold=240 --show 20
    spark-submit --py-files tripcraft.zip tripcraft/__main__.py top_pickup_boroughs s3a://bucket/trips \
        --output s3a://bucket/out/top_pickup_boroughs

The session comes from the environment (``spark-submit`` settings or a local
session); set ``spark.checkpoint.dir`` for reports that keep state.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import inspect
import sys

from tripcraft import jobs
from tripcraft.sources.files import write_csv


def available_reports() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "state_dir"
    )


def report_settings(report: str, pairs: list[str]) -> dict[str, object]:
    """Arguments of a report from 'name=value' texts, read as the report declares them."""
    readers = {"int": int, "float": float, "str": str, "_dt.date": _dt.date.fromisoformat, "_dt.datetime": _dt.datetime.fromisoformat}
    known = list(inspect.signature(getattr(jobs, report)).parameters.values())[2:]
    kinds = {p.name: readers[str(p.annotation).removesuffix(" | None")] for p in known}
    settings = {}
    for pair in pairs:
        name, _, value = pair.partition("=")
        if name not in kinds:
            raise ValueError(f"{report} has no setting {name!r}; it has {', '.join(kinds) or 'none'}")
        settings[name] = kinds[name](value)
    return settings


def main(argv: list[str] | None = None) -> int:
    reports = available_reports()
    parser = argparse.ArgumentParser(
        prog="tripcraft", description="Run one trip report.", epilog="reports: " + ", ".join(reports)
    )
    parser.add_argument("report", choices=reports, metavar="report", help="name of the report to run")
    parser.add_argument("data_dir", help="folder holding <table>.parquet files, or trip_records.csv and zone_lookup.csv")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a setting of the report, such as k=10")
    parser.add_argument("--output", help="write the result as CSV with a header to this folder")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    try:
        settings = report_settings(args.report, args.set)
    except ValueError as error:
        parser.error(str(error))

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tripcraft-{args.report}").getOrCreate()
    result = getattr(jobs, args.report)(spark, args.data_dir, **settings)
    if args.output:
        write_csv(result, args.output, header=True)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
