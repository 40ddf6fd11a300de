"""Run one job from the command line.

    python -m meteoloom JOB FOLDER [--show N] [--output PATH]

``JOB`` is a job name such as ``daily_metrics`` or ``gated_refresh`` (the
functions ``<JOB>_job`` in ``meteoloom.plans``); ``FOLDER`` holds the input
tables. The result is shown, or written as Parquet to ``--output``. The
session is whatever ``spark-submit`` or the environment configures; set
``spark.checkpoint.dir`` to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import importlib
import sys

PLAN_MODULES = ["daily", "quality", "history", "loads", "ingest", "replay", "runs", "streams", "models"]


def find_job(name: str):
    for module in PLAN_MODULES:
        mod = importlib.import_module(f"meteoloom.plans.{module}")
        fn = getattr(mod, f"{name}_job", None)
        if fn is not None:
            return fn
    return None


def job_names() -> list[str]:
    names = []
    for module in PLAN_MODULES:
        mod = importlib.import_module(f"meteoloom.plans.{module}")
        names += [n[: -len("_job")] for n in dir(mod) if n.endswith("_job")]
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="meteoloom", description="Run one meteoloom job.")
    parser.add_argument("job", help="job name; 'list' prints them all")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--output", help="write the result as Parquet to this path instead")
    parser.add_argument("--ui", action="store_true", help="keep Spark's web UI on (off by default)")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(job_names()))
        return 0
    fn = find_job(args.job)
    if fn is None or args.folder is None:
        parser.error(f"unknown job {args.job!r} or missing folder; try 'list'")
    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"meteoloom-{args.job}")
    if not args.ui:
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    result = fn(spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
