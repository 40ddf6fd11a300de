"""Staging, daily metrics and the per-city summary over a folder of tables.

Each ``*_job(spark, folder)`` reads the raw table from ``folder`` and returns
a DataFrame. The SQL constants state what some of them return, over tables
registered under their own names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoloom.operators import metrics as M
from meteoloom.operators import staging as S
from meteoloom.operators import summary as Y
from meteoloom.operators.climate import monthly_normals
from meteoloom.sources.publish import Warehouse, new_workspace
from meteoloom.sources.tables import read_raw

DASHBOARD_CITIES = ["Port Velmora"]
DASHBOARD_FIRST = "2025-12-01"
DASHBOARD_LAST = "2026-02-28"

ORDERED_LISTING_SQL = "select * from weather_raw order by city, weather_date"

DEDUPE_LATEST_SQL = """
select * from weather_raw
qualify row_number() over (partition by city, weather_date
        order by ingested_at desc nulls last, latitude desc nulls last, longitude desc nulls last,
                 temperature_max desc nulls last, temperature_min desc nulls last,
                 temperature_mean desc nulls last, precipitation_sum desc nulls last,
                 precipitation_hours desc nulls last, wind_speed_max desc nulls last,
                 is_forecast desc nulls last) = 1
"""

UNUSABLE_ROWS_SQL = """
select * from weather_raw
where temperature_mean is null and (temperature_max is null or temperature_min is null)
"""


# ---------------------------------------------------------------- building blocks


def staged_from(spark: SparkSession, folder: str) -> DataFrame:
    return S.stage(read_raw(spark, folder))


def metrics_from(spark: SparkSession, folder: str) -> DataFrame:
    return M.daily_metrics(staged_from(spark, folder))


def publish_metrics(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Fully replace the metrics table; returns it as published."""
    return warehouse.publish(M.daily_metrics(staged), "daily_metrics")


def publish_summary(warehouse: Warehouse, metrics: DataFrame) -> DataFrame:
    """Fully replace the summary table from the (published) metrics."""
    return warehouse.publish(Y.location_summary(metrics), "location_summary")


# ---------------------------------------------------------------- jobs


def stage_weather_job(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows, exposed as a view rather than stored."""
    wh = new_workspace(spark, "stage_weather")
    return wh.view(staged_from(spark, folder), "staged_weather")


def daily_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and publish the metrics table, return it as published."""
    wh = new_workspace(spark, "daily_metrics")
    return publish_metrics(wh, staged_from(spark, folder))


def location_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild metrics and summary tables; return the summary as published."""
    wh = new_workspace(spark, "location_summary")
    metrics = publish_metrics(wh, staged_from(spark, folder))
    return publish_summary(wh, metrics)


def moving_averages_job(spark: SparkSession, folder: str) -> DataFrame:
    return M.moving_averages(staged_from(spark, folder))


def trailing_baseline_job(spark: SparkSession, folder: str) -> DataFrame:
    return M.trailing_baseline(staged_from(spark, folder))


def anomalies_job(spark: SparkSession, folder: str) -> DataFrame:
    return M.anomalies(staged_from(spark, folder))


def rolling_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return M.rolling_totals(staged_from(spark, folder))


def dry_spells_job(spark: SparkSession, folder: str) -> DataFrame:
    return M.dry_spells(staged_from(spark, folder))


def latest_observed_job(spark: SparkSession, folder: str) -> DataFrame:
    return Y.latest_observed(metrics_from(spark, folder))


def recent_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return Y.recent_stats(metrics_from(spark, folder))


def forecast_outlook_job(spark: SparkSession, folder: str) -> DataFrame:
    return Y.forecast_outlook(metrics_from(spark, folder))


def longest_dry_spells_job(spark: SparkSession, folder: str) -> DataFrame:
    return Y.longest_dry_spells(metrics_from(spark, folder))


def dashboard_slice_job(spark: SparkSession, folder: str) -> DataFrame:
    return Y.dashboard_slice(
        metrics_from(spark, folder), DASHBOARD_CITIES, DASHBOARD_FIRST, DASHBOARD_LAST
    )


def series_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    return Y.series_gaps(staged_from(spark, folder))


def ordered_listing_job(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table by city, then day (binary string order = code points)."""
    return read_raw(spark, folder).orderBy("city", "weather_date")


def dedupe_latest_job(spark: SparkSession, folder: str) -> DataFrame:
    from meteoloom import schemas

    return S.keep_latest(read_raw(spark, folder), schemas.KEY).select(*schemas.RAW_COLUMNS)


def unusable_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return S.unusable_rows(read_raw(spark, folder))


def climate_normals_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's months against the same calendar month of earlier years."""
    return monthly_normals(S.stage(read_raw(spark, folder)))
