"""Run a job from the command line and write its result as Parquet.

    python -m legwork list
    python -m legwork run longest_runs --tables /data/tables --out /data/out/longest_runs

Jobs are the functions of ``legwork.plans`` that take ``(spark, tables_dir)``.
The output folder must not exist yet. The session comes from
``SparkSession.builder.getOrCreate()``, so ``spark-submit`` settings apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from legwork.plans import flights, generated, incremental, ingest, regression, vehicles

_MODULES = (flights, vehicles, ingest, regression, generated, incremental)


def jobs() -> dict:
    """Public functions of the plan modules whose parameters start with (spark, tables_dir)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="legwork")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", required=True, help="new folder for the Parquet result")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").split("\n")[0]
            print(f"{name:28s} {doc}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see `python -m legwork list`")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"legwork {args.job}").getOrCreate()
    available[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
