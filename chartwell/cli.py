"""Command line: run one published job and save or show its result.

    spark-submit --py-files chartwell.zip chartwell/cli.py fct_genre_by_year /data/landing --out /data/out/genre
    python -m chartwell --list

Jobs are the public ``(spark, tables_dir)`` functions of ``chartwell.jobs`` and
``chartwell.streaming.jobs``. Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chartwell.jobs import approximate, audit, identity, insights, maintenance, quality, reports, warehouse
from chartwell.session import build_session
from chartwell.streaming import files as streaming_files
from chartwell.streaming import jobs as streaming

JOB_MODULES = [warehouse, reports, audit, quality, insights, maintenance, approximate, identity, streaming,
               streaming_files]


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public functions whose first two parameters are ``spark`` and ``tables_dir``."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="chartwell", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the landed tables as Parquet")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            print(f"{name:40s} {(inspect.getdoc(jobs[name]) or '').splitlines()[0]}")
        return
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir")
    spark = build_session(app_name=f"chartwell-{args.job}")
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
