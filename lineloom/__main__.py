"""Run one named job from the command line.

    python -m lineloom column_lineage /data/tables --output /reports/column_lineage
    python -m lineloom pair_events /data/tables --show 20
    python -m lineloom --list

Jobs read their parquet tables from the given folder. Without ``--output`` the result is
shown; with it the result is written as parquet (or CSV with ``--format csv``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from lineloom.jobs import archive, lineage, messages, page_views, payroll, runs
from lineloom.session import build_session

MODULES = (lineage, archive, messages, runs, payroll, page_views)


def available_jobs() -> dict:
    """Every public job function of the job modules that takes ``(spark, tables_dir)``."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m lineloom", description="Run one lineloom job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--output", help="write the result to this folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--conf", action="append", default=[], help="extra key=value Spark settings")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name, fn in sorted(jobs.items()):
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:40s} {summary}")
        return 0
    if not args.job or not args.tables_dir or args.job not in jobs:
        parser.error("give a job name from --list and a tables folder")
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, app_name=f"lineloom-{args.job}", **conf)
    result = jobs[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").format(args.format).option("header", "true").save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
