"""Run one job over a folder of stored tables.

    python -m wxledger <job> <folder> [--output PATH] [--show N]
    python -m wxledger incremental_weather_load <folder> --run-day 2024-03-15 --store PATH
    python -m wxledger daily_fetch <folder> --store PATH --station 90000100001

The result is written as Parquet to ``--output`` when given, else its first
rows are shown.  ``python -m wxledger --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from wxledger import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wxledger", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--run-day", help="day that a daily job runs for")
    parser.add_argument("--store", help="live store that a daily job extends")
    parser.add_argument("--station", action="append", help="id that daily_fetch asks for; may be repeated")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.folder:
        parser.error("give a job name from --list and a table folder")
    options = {name: value for name, value in (("run_day", args.run_day), ("store", args.store), ("ids", args.station)) if value}
    if unknown := set(options) - set(inspect.signature(getattr(jobs, args.job)).parameters):
        parser.error(f"{args.job} takes no {' or '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"wxledger-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.folder, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
