"""Per-city summary of the metrics: latest observed day, last 30 days, outlook.

All parts are grouped by city, so over a metrics plan that is already
partitioned by city they add no shuffle. The summary is anchored on each city's own latest observed
date, never on the clock, and rows with a NULL forecast flag belong to
neither half.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoloom.functions import round2

RECENT_DAYS = 30

LATEST_FIELDS = {
    "latest_observed_date": "weather_date",
    "latest_temp_mean": "temperature_mean",
    "latest_temp_ma_7d": "temp_ma_7d",
    "latest_temp_anomaly": "temp_anomaly",
    "latest_temp_anomaly_label": "temp_anomaly_label",
    "current_dry_spell_days": "dry_spell_length_days",
}


def observed(metrics: DataFrame) -> DataFrame:
    return metrics.filter(F.col("is_forecast") == F.lit(False))


def forecast(metrics: DataFrame) -> DataFrame:
    return metrics.filter(F.col("is_forecast") == F.lit(True))


SERIES = ("city",)


def latest_observed(metrics: DataFrame, by=SERIES) -> DataFrame:
    """Each city's newest observed row with its headline metrics."""
    picked = observed(metrics).groupBy(*by).agg(
        F.max_by(F.struct(*[F.col(src).alias(dst) for dst, src in LATEST_FIELDS.items()]), F.col("weather_date")).alias("_l")
    )
    return picked.select(*by, *[F.col(f"_l.{dst}").alias(dst) for dst in LATEST_FIELDS])


def trailing_days(metrics: DataFrame, days: int = RECENT_DAYS, by=SERIES) -> DataFrame:
    """Observed rows within ``days`` calendar days up to the city's latest observed day."""
    obs = observed(metrics)
    anchor = F.max("weather_date").over(Window.partitionBy(*by))
    return obs.withColumn("_anchor", anchor).filter(
        F.col("weather_date") > F.date_sub(F.col("_anchor"), days)
    )


def recent_stats(metrics: DataFrame, days: int = RECENT_DAYS, by=SERIES) -> DataFrame:
    return trailing_days(metrics, days, by).groupBy(*by).agg(
        round2(F.avg("temperature_mean")).alias("avg_temp_30d"),
        F.max("temperature_max").alias("max_temp_30d"),
        F.min("temperature_min").alias("min_temp_30d"),
        round2(F.sum("precipitation_mm")).alias("total_rain_30d_mm"),
        F.sum("is_dry_day").cast("bigint").alias("dry_days_30d"),
        F.max("dry_spell_length_days").alias("longest_dry_spell_30d"),
    )


def forecast_outlook(metrics: DataFrame, by=SERIES) -> DataFrame:
    """Over all forecast rows, with no date bound."""
    return forecast(metrics).groupBy(*by).agg(
        round2(F.avg("temperature_mean")).alias("forecast_avg_temp"),
        F.max("temperature_max").alias("forecast_max_temp"),
        round2(F.sum("precipitation_mm")).alias("forecast_total_rain_mm"),
    )


def location_summary(metrics: DataFrame, by=SERIES, days: int = RECENT_DAYS) -> DataFrame:
    """One row per city with an observed row; outlook columns NULL without forecasts.

    All sixteen columns come from one grouped pass: each part aggregates only
    the rows its condition selects (aggregates skip NULLs), so the latest
    row, the 30-day statistics and the outlook need no joins, and over a
    metrics plan partitioned by city no shuffle either.
    """
    is_obs = F.col("is_forecast") == F.lit(False)
    is_fc = F.col("is_forecast") == F.lit(True)
    anchor = F.max(F.when(is_obs, F.col("weather_date"))).over(Window.partitionBy(*by))
    rows = metrics.withColumn("_recent", is_obs & (F.col("weather_date") > F.date_sub(anchor, days)))
    recent = F.col("_recent")

    def when_recent(c: str):
        return F.when(recent, F.col(c))

    def when_fc(c: str):
        return F.when(is_fc, F.col(c))

    latest = F.struct(*[F.col(src).alias(dst) for dst, src in LATEST_FIELDS.items()])
    agg = rows.groupBy(*by).agg(
        F.max_by(latest, F.when(is_obs, F.col("weather_date"))).alias("_l"),
        F.count_if(is_obs).alias("_n_obs"),
        round2(F.avg(when_recent("temperature_mean"))).alias("avg_temp_30d"),
        F.max(when_recent("temperature_max")).alias("max_temp_30d"),
        F.min(when_recent("temperature_min")).alias("min_temp_30d"),
        round2(F.sum(when_recent("precipitation_mm"))).alias("total_rain_30d_mm"),
        F.sum(when_recent("is_dry_day")).cast("bigint").alias("dry_days_30d"),
        F.max(when_recent("dry_spell_length_days")).alias("longest_dry_spell_30d"),
        round2(F.avg(when_fc("temperature_mean"))).alias("forecast_avg_temp"),
        F.max(when_fc("temperature_max")).alias("forecast_max_temp"),
        round2(F.sum(when_fc("precipitation_mm"))).alias("forecast_total_rain_mm"),
    )
    return agg.filter(F.col("_n_obs") > 0).select(
        *by,
        *[F.col(f"_l.{dst}").alias(dst) for dst in LATEST_FIELDS],
        "avg_temp_30d",
        "max_temp_30d",
        "min_temp_30d",
        "total_rain_30d_mm",
        "dry_days_30d",
        "longest_dry_spell_30d",
        "forecast_avg_temp",
        "forecast_max_temp",
        "forecast_total_rain_mm",
    )


def longest_dry_spells(metrics: DataFrame) -> DataFrame:
    """Each city's longest run of dry rows (the earliest on ties), with its dates.

    A dry row's spell started at the latest dry row that followed a wet row
    (or opened the series); one running ``last`` carries that date forward.
    The longest spell's last row has the greatest running length, so one
    grouped ``max_by`` per city picks it, without materialising spells.
    """
    w = Window.partitionBy("city").orderBy("weather_date")
    opens = F.when(
        (F.col("is_dry_day") == 1) & (F.coalesce(F.lag("is_dry_day").over(w), F.lit(0)) == 0),
        F.col("weather_date"),
    )
    dry = (
        metrics.select("city", "weather_date", "is_dry_day", "dry_spell_length_days")
        .withColumn("_open", opens)
        .withColumn(
            "_start",
            F.last("_open", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .filter(F.col("is_dry_day") == 1)
    )
    best = dry.groupBy("city").agg(
        F.max_by(
            F.struct(
                F.col("dry_spell_length_days").alias("rows"),
                F.col("_start").alias("start"),
                F.col("weather_date").alias("end"),
            ),
            # Longest first; among equals the earliest, hence the negated day number.
            F.struct(F.col("dry_spell_length_days"), -F.unix_date(F.col("weather_date"))),
        ).alias("b")
    )
    return best.select(
        "city",
        F.col("b.rows").alias("longest_spell_rows"),
        F.col("b.start").alias("spell_start"),
        F.col("b.end").alias("spell_end"),
        (F.datediff(F.col("b.end"), F.col("b.start")) + 1).alias("spell_days"),
    )


def approx_anomaly_quantiles(metrics: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per city, approximate median and 90th percentile of the anomaly (rank error 1/accuracy)."""
    q = F.percentile_approx("temp_anomaly", [0.5, 0.9], accuracy)
    return (
        metrics.filter(F.col("temp_anomaly").isNotNull())
        .groupBy("city")
        .agg(q.alias("_q"), F.count("temp_anomaly").alias("n_values"))
        .select("city", F.col("_q")[0].alias("anomaly_p50"), F.col("_q")[1].alias("anomaly_p90"), "n_values")
    )


def series_gaps(staged: DataFrame) -> DataFrame:
    """Stretches of missing days in each city's staged series.

    Windows count rows, not days, so a gap silently stretches every window
    that spans it; this lists each gap with its first and last missing day.
    """
    w = Window.partitionBy("city").orderBy("weather_date")
    prev = F.lag("weather_date").over(w)
    steps = staged.select("city", "weather_date", prev.alias("_prev"))
    return steps.filter(F.datediff("weather_date", "_prev") > 1).select(
        "city",
        F.date_add("_prev", 1).alias("gap_start"),
        F.date_sub("weather_date", 1).alias("gap_end"),
        (F.datediff("weather_date", "_prev") - 1).alias("missing_days"),
    )


def dashboard_slice(metrics: DataFrame, cities: list[str], first: str, last: str) -> DataFrame:
    """Chart series for chosen cities and dates, filtered after the windows.

    The city filter refers only to the window partition column, so Catalyst
    pushes it below the windows into the Parquet scan; the date filter stays
    above them, so the first rows of the range still see earlier days.
    """
    return (
        metrics.filter(F.col("city").isin(cities))
        .filter(F.col("weather_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
        .select(
            "city",
            "weather_date",
            "data_type",
            "temperature_mean",
            "temp_ma_7d",
            "temp_ma_30d",
            "temp_anomaly",
            "temp_anomaly_label",
            "rainfall_7d_mm",
            "rainfall_30d_mm",
            "dry_spell_length_days",
        )
        .orderBy("city", "weather_date")
    )
