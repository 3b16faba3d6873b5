"""Command-line runner: ``python -m reelstats JOB TABLES_DIR OUTPUT``.

Runs one job over a folder of landed tables and writes its result as Parquet at
OUTPUT (``--list`` prints the available jobs). Jobs are the public functions of
``reelstats.plans`` that take ``(spark, tables_dir)``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelstats.plans import listing, processing, reports, serving

PLAN_MODULES = (processing, listing, reports, serving)


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public plan functions whose first two parameters are ``spark, tables_dir``."""
    jobs = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m reelstats", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder with one Parquet dataset per table")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--list", action="store_true", help="print the available jobs")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name, fn in sorted(jobs.items()):
            summary = " ".join((inspect.getdoc(fn) or "").split("\n\n")[0].split())
            print(f"{name:32s} {summary}")
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("JOB, TABLES_DIR and OUTPUT are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    from reelstats.session import build_session
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.tables_dir)
    result.write.mode("errorifexists").parquet(args.output)
    print(f"{args.job}: wrote {spark.read.parquet(args.output).count()} rows to {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
