"""Data-quality checks on the staged rows, the metrics and the summary.

Each check returns its violating rows and passes when there are none. The
combined report (``run_checks``) computes all fifteen failure counts with one
aggregate per table plus one grouped count per unique key, so only fifteen
numbers ever reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCEPTED_DATA_TYPES = ["Observed", "Forecast"]

# (target, key column) pairs whose key must be unique.
UNIQUE_KEYS = [("staged", "weather_id"), ("metrics", "weather_id"), ("summary", "city")]

# (target, column) pairs that must never be NULL.
REQUIRED = [
    ("staged", "weather_id"),
    ("staged", "city"),
    ("staged", "weather_date"),
    ("staged", "temperature_mean"),
    ("staged", "precipitation_mm"),
    ("metrics", "weather_id"),
    ("metrics", "city"),
    ("metrics", "dry_spell_length_days"),
    ("summary", "city"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicated_values(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` seen in more than one row, with their count."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    return _union(
        [
            duplicated_values(tables[target], col).select(
                F.lit(target).alias("target"),
                F.col(col).cast("string").alias("value"),
                "occurrences",
            )
            for target, col in UNIQUE_KEYS
        ]
    )


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Exactly one row per required column: its NULL count (0 passes)."""
    parts = []
    for target in dict.fromkeys(t for t, _ in REQUIRED):
        cols = [c for t, c in REQUIRED if t == target]
        counts = tables[target].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(
            counts.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(
                                F.lit(target).alias("target"),
                                F.lit(c).alias("column_name"),
                                F.col(c).cast("bigint").alias("null_rows"),
                            )
                            for c in cols
                        ]
                    )
                ).alias("r")
            ).select("r.*")
        )
    return _union(parts)


def _not_accepted(col: str = "data_type", values=ACCEPTED_DATA_TYPES):
    return F.col(col).isNotNull() & ~F.col(col).isin(values)


def check_accepted(metrics: DataFrame, col: str = "data_type", values=ACCEPTED_DATA_TYPES) -> DataFrame:
    """Distinct non-NULL values outside the accepted list, with their row counts."""
    return (
        metrics.filter(_not_accepted(col, values))
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _min_above_max():
    return F.col("temperature_min") > F.col("temperature_max")


def check_min_max(staged: DataFrame) -> DataFrame:
    return staged.filter(_min_above_max()).select("weather_id", "temperature_min", "temperature_max")


def _metric_out_of_range():
    return (
        (F.col("precipitation_mm") < 0)
        | (F.col("dry_spell_length_days") < 0)
        | (F.col("rainfall_7d_mm") < F.col("precipitation_mm") - 0.01)
    )


def check_metric_ranges(metrics: DataFrame) -> DataFrame:
    """Negative rain, negative spell, or a 7-day total below the day's own rain."""
    return metrics.filter(_metric_out_of_range()).select("weather_id")


def run_checks(staged: DataFrame, metrics: DataFrame, summary: DataFrame) -> DataFrame:
    """All fifteen checks as (target, check_name, failures, passed)."""
    tables = {"staged": staged, "metrics": metrics, "summary": summary}

    def row(target: str, name: str, value) -> "F.Column":
        return F.struct(
            F.lit(target).alias("target"),
            F.lit(name).alias("check_name"),
            value.cast("bigint").alias("failures"),
        )

    per_table = {
        "staged": [
            ("not_null_weather_id", F.count_if(F.col("weather_id").isNull())),
            ("not_null_city", F.count_if(F.col("city").isNull())),
            ("not_null_weather_date", F.count_if(F.col("weather_date").isNull())),
            ("not_null_temperature_mean", F.count_if(F.col("temperature_mean").isNull())),
            ("not_null_precipitation_mm", F.count_if(F.col("precipitation_mm").isNull())),
            ("min_not_above_max", F.count_if(_min_above_max())),
        ],
        "metrics": [
            ("not_null_weather_id", F.count_if(F.col("weather_id").isNull())),
            ("not_null_city", F.count_if(F.col("city").isNull())),
            ("not_null_dry_spell_length_days", F.count_if(F.col("dry_spell_length_days").isNull())),
            ("accepted_data_type", F.count_distinct(F.when(_not_accepted(), F.col("data_type")))),
            ("metric_ranges", F.count_if(_metric_out_of_range())),
        ],
        "summary": [("not_null_city", F.count_if(F.col("city").isNull()))],
    }
    parts = []
    for target, checks in per_table.items():
        aggs = tables[target].agg(*[expr.alias(name) for name, expr in checks])
        parts.append(
            aggs.select(F.explode(F.array(*[row(target, n, F.col(n)) for n, _ in checks])).alias("r")).select("r.*")
        )
    for target, col in UNIQUE_KEYS:
        dup = duplicated_values(tables[target], col).agg(F.count(F.lit(1)).alias("n"))
        parts.append(dup.select(row(target, f"unique_{col}", F.col("n")).alias("r")).select("r.*"))
    return _union(parts).withColumn("passed", F.col("failures") == 0)


def check_history_integrity(history: DataFrame) -> DataFrame:
    """History keys with several open versions, empty intervals or overlaps.

    Versions are ``[valid_from, valid_to)``; NULL ``valid_to`` is open-ended.
    Sorted by start, a non-empty version overlaps an earlier one exactly when
    it starts before the latest end seen so far, so one ordered window per key
    finds overlaps without comparing pairs.
    """
    far = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")
    key = Window.partitionBy("weather_id")
    ordered = key.orderBy("valid_from").rowsBetween(Window.unboundedPreceding, -1)
    nonempty = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))
    end = F.when(nonempty, F.coalesce(F.col("valid_to"), far))
    flagged = history.select(
        "weather_id",
        F.count(F.lit(1)).over(key).alias("versions"),
        F.count_if(F.col("valid_to").isNull()).over(key).alias("open"),
        (~nonempty).alias("bad"),
        (nonempty & (F.col("valid_from") < F.max(end).over(ordered))).alias("overlap"),
    )
    per_key = flagged.groupBy("weather_id").agg(
        F.first("versions").alias("versions"),
        (F.first("open") > 1).alias("several_open"),
        F.max("bad").alias("bad_interval"),
        F.max("overlap").alias("overlap"),
    )
    problems = F.array(
        F.when(F.col("several_open"), F.lit("several_open")),
        F.when(F.col("bad_interval"), F.lit("bad_interval")),
        F.when(F.col("overlap"), F.lit("overlap")),
    )
    return (
        per_key.select("weather_id", "versions", F.explode(problems).alias("problem"))
        .filter(F.col("problem").isNotNull())
        .select("weather_id", "problem", "versions")
    )
