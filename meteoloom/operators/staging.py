"""Cleaning the raw table into one usable row per city and day.

Order matters: unusable rows are dropped *before* the newest row per key is
chosen, so an older usable row beats a newer row that has no temperature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoloom import schemas
from meteoloom.functions import is_usable, weather_id

ROWS_PER_TASK = 500_000


def usable_rows(raw: DataFrame) -> DataFrame:
    """Rows with a mean, or with both a maximum and a minimum."""
    return raw.filter(is_usable())


def unusable_rows(raw: DataFrame) -> DataFrame:
    """Rows staging drops: no mean and at least one of max and min missing."""
    return raw.filter(~is_usable())


def with_faults(raw: DataFrame) -> DataFrame:
    """Raw rows with ``faults``: why a row must fail the data checks, or NULL.

    A comparison with a missing value is no fault.
    """
    faults = F.array_compact(F.array(
        F.when(F.col("temperature_min") > F.col("temperature_max"), "min_above_max"),
        F.when(F.col("precipitation_sum") < 0, "negative_precipitation"),
    ))
    return raw.select(*schemas.RAW_COLUMNS, F.when(F.size(faults) > 0, faults).alias("faults"))


def keep_latest(df: DataFrame, keys: list[str], order: str = "ingested_at") -> DataFrame:
    """One row per key: the one with the greatest ``order`` value.

    Ties on ``order`` are broken by the remaining columns, so the pick is
    repeatable. A ``row_number() = 1`` filter plans as a map-side partial
    top-1 before the shuffle on the key, so heavily repeated keys are
    reduced before they travel.
    """
    rest = [c for c in df.columns if c not in keys and c != order]
    w = Window.partitionBy(*keys).orderBy(
        F.col(order).desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in rest]
    )
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def tasks_for(raw: DataFrame) -> int | None:
    """How many tasks shall hold the staged rows of a large table, or None where the session's own number will do.

    Staged rows that are cached keep their number of tasks, so it has to grow with the table.
    """
    tasks = -(-raw.count() // ROWS_PER_TASK)
    return tasks if tasks > int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def stage(raw: DataFrame, *extra: str, along: tuple = ("city",), tasks: int | None = None) -> DataFrame:
    """The staged view: usable, newest per (city, day), keyed, filled, renamed.

    ``extra`` columns (such as an as-of date) lead the key, so several
    versions of the raw table are staged at once. The rows are shuffled on
    ``extra`` and ``along``, to ``tasks`` tasks if given; all rows of a city must agree in ``along``.
    """
    usable = usable_rows(raw.select(*extra, *schemas.RAW_COLUMNS))
    # A raw table holds few copies of a key, so its rows travel once, by city:
    # the pick and all per-city windows downstream share that shuffle and its
    # sort, and no unshuffled file is sorted whole.
    latest = keep_latest(usable.repartition(*[tasks] * bool(tasks), *extra, *along), [*extra, *schemas.KEY])
    return to_staged(latest, *extra)


def filled_mean() -> Column:
    """The mean, or else the middle of maximum and minimum; a row without it is not usable."""
    return F.coalesce(F.col("temperature_mean"), (F.col("temperature_max") + F.col("temperature_min")) / 2)


def to_staged(rows: DataFrame, *extra: str) -> DataFrame:
    """Raw rows in staged form: id, filled mean, zero-filled precipitation, renamed wind."""
    return rows.select(
        *extra,
        weather_id().alias("weather_id"),
        "city",
        "latitude",
        "longitude",
        "weather_date",
        "temperature_max",
        "temperature_min",
        filled_mean().alias("temperature_mean"),
        F.coalesce(F.col("precipitation_sum"), F.lit(0.0)).alias("precipitation_mm"),
        F.coalesce(F.col("precipitation_hours"), F.lit(0.0)).alias("precipitation_hours"),
        F.col("wind_speed_max").alias("wind_speed_max_kmh"),
        "is_forecast",
        "ingested_at",
    )
