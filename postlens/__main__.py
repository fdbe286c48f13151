"""Run one job from the command line.

    python -m postlens JOB TABLES_DIR [--rows N] [--out PATH] [--conf KEY=VALUE ...]

Shows the first rows of the result, or writes the whole result as parquet
to ``--out``. ``python -m postlens --list`` names every job.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from postlens.plans import catalog


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m postlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--rows", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--out", help="write the whole result as parquet here instead of showing it")
    parser.add_argument("--state", help="folder in which a stream job keeps its progress, to go on from it next time")
    parser.add_argument("--conf", action="append", default=[], help="Spark setting KEY=VALUE (repeatable)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = catalog.jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing TABLES_DIR; see --list")
    builder = SparkSession.builder.appName(f"postlens-{args.job}").config("spark.ui.enabled", "false")
    for item in args.conf:
        key, _, value = item.partition("=")
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = jobs[args.job](spark, args.tables_dir, **({"state": args.state} if args.state else {}))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
