"""Daily runs on one set of tables, each continuing from what the run before left.

The tables live in a warehouse folder together with ``daily_runs``, the record
of all runs so far. A new process that opens the same folder goes on after the
last recorded run. A run that was interrupted before its record was written is
repeated: its load and its history step change nothing the second time.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoloom.operators import history as H
from meteoloom.operators import loads as L
from meteoloom.plans.history import SNAPSHOT_RUN_TS, release_blocked_run, snapshot_run
from meteoloom.plans.quality import rebuild_and_check
from meteoloom.sources import payloads as P
from meteoloom.sources.publish import Warehouse, new_workspace
from meteoloom.sources.tables import read_history, read_payloads, read_raw

#: Time between a load and the transform run that follows it.
TRANSFORM_AFTER = datetime.timedelta(minutes=10)

RUNS = """run_at timestamp_ntz, loaded boolean, failed_checks long, history_extended boolean, raw_rows long, summary_rows long,
          history_keys long, load_failures array<string>"""


def run_day(wh: Warehouse, payloads: DataFrame, run_at: datetime.datetime) -> tuple:
    """Load one fetch run, rebuild and check the derived tables, and extend the history if all checks pass.

    A load that fails changes no table. Returns the run's row of ``daily_runs``.
    """
    rows, failed = P.good_loads(payloads.where(F.col("fetched_at") == F.lit(str(run_at)).cast("timestamp_ntz")), keep=wh.publish)
    reasons = [reason for found in failed.collect() for reason in found["reasons"]]
    failed_checks, extended = None, False
    if not reasons:
        raw = wh.publish(L.upsert_loads(wh.table("weather_raw"), rows), "weather_raw")
        built, history = rebuild_and_check(wh, raw), wh.table("forecast_history")
        failed_checks = built["checks"].where("NOT passed").count()
        extended = failed_checks == 0
        transform_at = run_at + TRANSFORM_AFTER
        if extended and (H.latest_start(history) or datetime.datetime.min) < transform_at:
            snapshot_run(wh, history, built["staged"], str(transform_at), built["tasks"])
        built["staged"].unpersist()
    sizes = [wh.table("weather_raw").count(), wh.table("location_summary").count(), wh.table("forecast_history").select("weather_id").distinct().count()]
    return run_at, not reasons, failed_checks, extended, *sizes, reasons


def continue_runs(wh: Warehouse, payloads: DataFrame) -> DataFrame:
    """Run every fetch run that is later than the last recorded one, in order; returns the record of all runs.

    The warehouse must hold ``weather_raw``, ``location_summary`` and ``forecast_history``.
    """
    last = wh.table("daily_runs").agg(F.max("run_at")).first()[0] if wh.exists("daily_runs") else None
    for day in payloads.select("fetched_at").distinct().orderBy("fetched_at").collect():  # one row a day
        if last is None or day["fetched_at"] > last:
            row = wh.spark.createDataFrame([run_day(wh, payloads, day["fetched_at"])], RUNS)
            wh.publish(wh.table("daily_runs").union(row) if wh.exists("daily_runs") else row, "daily_runs")
    return wh.table("daily_runs")


def start_runs(wh: Warehouse, raw: DataFrame, history: DataFrame, run_ts: str) -> None:
    """Fill a warehouse with the tables that daily runs continue from, without raw rows that block the checks."""
    built = release_blocked_run(wh, raw, history, run_ts)
    if built["failed_checks"]:
        wh.publish(built["history"], "forecast_history")


def continued_daily_runs_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per daily run: whether it loaded and extended the history, failed checks, and the tables' sizes after it."""
    wh = new_workspace(spark, "continued_daily_runs")
    start_runs(wh, read_raw(spark, folder), read_history(spark, folder), SNAPSHOT_RUN_TS)
    return continue_runs(wh, read_payloads(spark, folder)).drop("load_failures")
