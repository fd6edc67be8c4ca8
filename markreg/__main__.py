"""Run one job from the command line: `python -m markreg JOB FOLDER [--show N] [--out PATH]`.

JOB is a function of `markreg.jobs`; FOLDER holds the register tables.  The
result is shown (`--show`, default 20 rows) or written as parquet (`--out`).
With `--table NAME`, JOB is `load_files`: the CSV extract files in FOLDER are
appended to that table of the session's catalog.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from markreg import jobs
from markreg.plans.loads import load_files


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "workspace"
    }


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m markreg", description=__doc__)
    parser.add_argument("job", choices=["load_files", *sorted(known)])
    parser.add_argument("folder")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--table")
    args = parser.parse_args(argv)
    if (args.job == "load_files") != bool(args.table):
        parser.error("load_files needs --table, and no other job takes it")
    spark = SparkSession.builder.appName(f"markreg-{args.job}").getOrCreate()
    if args.table:
        loaded = load_files(spark, args.folder, args.table)
        print(f"{args.table} now has {loaded} rows")
        return
    result = known[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
