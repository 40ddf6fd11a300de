"""Jobs that replay landed loads: the per-load history, the summary as it
stood after each load day, the incremental metrics refresh and the full
daily cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoloom import schemas
from meteoloom.operators import loads as L
from meteoloom.operators import metrics as M
from meteoloom.operators import replay as R
from meteoloom.operators import staging as S
from meteoloom.operators import tails as T
from meteoloom.plans.history import gated_refresh
from meteoloom.plans.ingest import attach_raw, ingest
from meteoloom.sources.parts import PartedTable, by_city
from meteoloom.sources.publish import Warehouse, new_workspace
from meteoloom.sources.tables import conform_batch, read_history, read_loads, read_payloads, read_raw

DAILY_CYCLE_RUN_TS = "2026-03-20 06:10:00"


def replay_snapshot_runs_job(spark: SparkSession, folder: str) -> DataFrame:
    """The history after one snapshot run per landed load, written once, atomically."""
    wh = new_workspace(spark, "replay_snapshot_runs")
    history = R.replay_history(read_raw(spark, folder), read_history(spark, folder), read_loads(spark, folder))
    return wh.publish(history, "forecast_history")


def summary_by_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """The location summary as it stood at the end of each UTC day with a load."""
    wh = new_workspace(spark, "summary_by_run")
    return R.summaries_as_of(read_raw(spark, folder), read_loads(spark, folder), keep=wh.publish)


def refresh_metrics_incrementally(raw: PartedTable, metrics: PartedTable, loads: DataFrame) -> DataFrame:
    """Apply new loads to the raw table and recompute only what they can change.

    Both tables are kept in parts by city, and only parts that hold a loaded
    city are read and rewritten. A load touches a city only from the earliest day it
    carries, so the metrics before that day stay as they are, and only the tail is
    recomputed, with the last 30 unchanged rows as window context and
    the dry spell running into the tail carried over (``operators.tails``).
    """
    touched = raw.parts_of(loads)
    raw.replace(L.upsert_loads(raw.read(touched), loads), touched)
    kept, tail = T.refreshed_metrics(metrics.read(touched), raw.read(touched), loads)
    # The kept rows are read part by part; only the others have to be brought to their parts.
    return metrics.replace(kept.unionByName(metrics.gathered(tail)), touched, gather=False)


def incremental_metrics_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = new_workspace(spark, "incremental_metrics_refresh")
    raw = PartedTable(wh, "weather_raw", schemas.RAW, by_city())
    metrics = PartedTable(wh, "daily_metrics", schemas.METRICS, by_city())
    parted = raw.replace(read_raw(spark, folder)).withColumn("part", raw.part)
    metrics.replace(M.daily_metrics(S.stage(parted, "part", along=()), by=("part", "city")), gather=False)
    return refresh_metrics_incrementally(raw, metrics, conform_batch(read_loads(spark, folder)))


def daily_cycle(wh: Warehouse, payloads: DataFrame, history: DataFrame, run_ts: str) -> dict[str, DataFrame]:
    """Load saved responses, rebuild and check every derived table, extend the history when clean."""
    loaded = ingest(wh, payloads)
    built = gated_refresh(wh, loaded["raw"], history, run_ts)
    built["load_failures"] = loaded["failures"]
    return built


def daily_cycle_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = new_workspace(spark, "daily_cycle")
    attach_raw(wh, spark, folder)
    return daily_cycle(wh, read_payloads(spark, folder), read_history(spark, folder), DAILY_CYCLE_RUN_TS)["summary"]


