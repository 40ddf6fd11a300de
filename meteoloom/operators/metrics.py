"""Daily metrics per city: moving averages, anomaly, rolling rain, dry spells.

Every window is partitioned by city and ordered by day, and frames count
rows, not days: a missing date stretches the frame, and forecast rows feed
later averages and spells like observed ones. All windows share one
partitioning and one sort order, so the whole table needs a single shuffle on
city and a single sort; the dry-spell step reads the running row number of
the first layer instead of re-partitioning by spell group.

A city adds about 365 rows a year, so the per-city window partitions stay
small and even however many locations there are; parallelism comes from the
number of cities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoloom.functions import round2, to_nine_places

DRY_DAY_THRESHOLD_MM = 1.0
MA_SIZES = (3, 7, 30)
RAIN_SIZES = (7, 30)
BASELINE_ROWS = 30
MIN_BASELINE_ROWS = 14

# Anomaly bands in degrees Celsius, checked in this order.
MUCH_WARMER = "Much warmer than normal"
WARMER = "Warmer than normal"
MUCH_COOLER = "Much cooler than normal"
COOLER = "Cooler than normal"
NEAR_NORMAL = "Near normal"


SERIES = ("city",)


def series_window(by=SERIES, order: str = "weather_date") -> Window:
    """Rows of one series (by default one city) in day order."""
    return Window.partitionBy(*by).orderBy(order)


def with_dry_flag(df: DataFrame, threshold: float = DRY_DAY_THRESHOLD_MM) -> DataFrame:
    """1 when the day's rain is strictly below the threshold, else 0."""
    return df.withColumn(
        "is_dry_day", F.when(F.col("precipitation_mm") < threshold, 1).otherwise(0).cast("int")
    )


def moving_average_columns(col: str = "temperature_mean", sizes=MA_SIZES, by=SERIES) -> list:
    w = series_window(by)
    return [
        round2(F.avg(col).over(w.rowsBetween(1 - n, Window.currentRow))).alias(f"temp_ma_{n}d")
        for n in sizes
    ]


def rolling_total_columns(col: str = "precipitation_mm", sizes=RAIN_SIZES, by=SERIES) -> list:
    w = series_window(by)
    return [
        round2(F.sum(col).over(w.rowsBetween(1 - n, Window.currentRow))).alias(f"rainfall_{n}d_mm")
        for n in sizes
    ]


def baseline_columns(col: str = "temperature_mean", size: int = BASELINE_ROWS, by=SERIES) -> list:
    """Mean, sample deviation and count of up to ``size`` earlier rows."""
    frame = series_window(by).rowsBetween(-size, -1)
    return [
        F.avg(col).over(frame).alias("baseline_mean"),
        F.stddev_samp(col).over(frame).alias("baseline_stddev"),
        F.count(col).over(frame).alias("baseline_days"),
    ]


def anomaly_columns(min_rows: int = MIN_BASELINE_ROWS) -> list:
    """Anomaly, z-score and label from the baseline columns.

    The difference is taken to 9 decimals once; the label compares that
    value, not the rounded anomaly, so 0.996 prints as 1.0 but is near normal.
    """
    d = to_nine_places(F.col("temperature_mean") - F.col("baseline_mean"))
    enough = F.col("baseline_days") >= min_rows
    return [
        F.when(enough, F.round(d, 2).cast("double")).alias("temp_anomaly"),
        F.when(
            enough & (F.col("baseline_stddev") > 0),
            round2(d.cast("double") / F.col("baseline_stddev")),
        ).alias("temp_anomaly_zscore"),
        F.when(~enough, F.lit(None).cast("string"))
        .when(d >= 3, MUCH_WARMER)
        .when(d >= 1, WARMER)
        .when(d <= -3, MUCH_COOLER)
        .when(d <= -1, COOLER)
        .otherwise(NEAR_NORMAL)
        .alias("temp_anomaly_label"),
    ]


def dry_spell_columns(by=SERIES, carry: str | None = None) -> list:
    """Consecutive dry rows ending at each row; 0 on a wet row.

    ``_rn`` is the row's position in its series; the spell is the distance to
    the last wet row at or before it. With no wet row yet, it is the row count
    plus ``carry`` -- the spell already running when the series starts (0 for
    a whole history; the last spell of the unchanged rows for a recomputed
    tail).
    """
    w = series_window(by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_wet = F.max(F.when(F.col("is_dry_day") == 0, F.col("_rn"))).over(w)
    carried = F.coalesce(F.col(carry), F.lit(0)) if carry else F.lit(0)
    run = F.when(last_wet.isNull(), F.col("_rn") + carried).otherwise(F.col("_rn") - last_wet)
    return [
        F.when(F.col("is_dry_day") == 1, run)
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("dry_spell_length_days")
    ]


def with_windows(staged: DataFrame, threshold: float = DRY_DAY_THRESHOLD_MM, by=SERIES) -> DataFrame:
    """First window layer: everything computed straight off the ordered series."""
    flagged = with_dry_flag(staged, threshold)
    return flagged.select(
        "*",
        *moving_average_columns(by=by),
        *baseline_columns(by=by),
        *rolling_total_columns(by=by),
        F.row_number().over(series_window(by)).alias("_rn"),
    )


def daily_metrics(
    staged: DataFrame,
    threshold: float = DRY_DAY_THRESHOLD_MM,
    by=SERIES,
    carry: str | None = None,
    keep: tuple = (),
) -> DataFrame:
    """The 24-column metrics table, one row per staged row.

    ``by`` names the series: the city, or extra leading columns (such as an
    as-of date) when several versions of each city are computed at once.
    ``carry`` names a column with a dry spell already running before the
    series' first row, and ``keep`` columns pass through untouched; both serve
    recomputing only the tail of a series.
    """
    layered = with_windows(staged, threshold, by)
    extra = [c for c in by if c != "city"]
    return layered.select(
        *extra,
        *keep,
        "weather_id",
        "city",
        "latitude",
        "longitude",
        "weather_date",
        "is_forecast",
        F.when(F.col("is_forecast"), F.lit("Forecast")).otherwise(F.lit("Observed")).alias("data_type"),
        "temperature_max",
        "temperature_min",
        "temperature_mean",
        (F.col("temperature_max") - F.col("temperature_min")).alias("diurnal_range"),
        "precipitation_mm",
        "precipitation_hours",
        "wind_speed_max_kmh",
        "temp_ma_3d",
        "temp_ma_7d",
        "temp_ma_30d",
        *anomaly_columns(),
        "rainfall_7d_mm",
        "rainfall_30d_mm",
        "is_dry_day",
        *dry_spell_columns(by, carry),
    )


def moving_averages(staged: DataFrame) -> DataFrame:
    return staged.select("weather_id", "city", "weather_date", *moving_average_columns())


def trailing_baseline(staged: DataFrame) -> DataFrame:
    return staged.select("weather_id", "city", "weather_date", *baseline_columns())


def anomalies(staged: DataFrame) -> DataFrame:
    base = staged.select("weather_id", "city", "weather_date", "temperature_mean", *baseline_columns())
    return base.select("weather_id", "city", "weather_date", *anomaly_columns())


def rolling_totals(staged: DataFrame) -> DataFrame:
    return staged.select("weather_id", "city", "weather_date", *rolling_total_columns())


def dry_spells(staged: DataFrame, threshold: float = DRY_DAY_THRESHOLD_MM) -> DataFrame:
    flagged = with_dry_flag(staged, threshold).withColumn("_rn", F.row_number().over(series_window()))
    return flagged.select("weather_id", "city", "weather_date", "is_dry_day", *dry_spell_columns())
