"""Type-2 history of staged rows.

A version opens when a tracked column (max, min, mean, precipitation, wind,
forecast flag) differs from the key's open version, NULL to or from a value
counting as a change; the previous open version closes at the same instant.
Precipitation hours, coordinates and load time are stored but not tracked,
so they go stale inside a version. A key that leaves the staged rows stays
open.

Open versions are shuffled by city, as the staged rows already are, and a
handful of window aggregates over each city's keys decide their fate. Closed versions never change again, so they
pass by without a shuffle, however long the history grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoloom import schemas
from meteoloom.functions.columns import round2, to_nine_places

TRACKED = schemas.TRACKED


def _ts(value: str) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def _compared(history: DataFrame, staged: DataFrame, tasks: int | None = None) -> DataFrame:
    """Open versions and staged rows of each key side by side, with the key's verdict.

    Adds ``_side`` (0 history, 1 staged), ``_open_versions`` and ``_changed`` (the staged row must open a version).
    """
    h = history.select(*schemas.HISTORY_COLUMNS).where("valid_to IS NULL").repartition(*[tasks] * bool(tasks), "city").withColumn("_side", F.lit(0))
    s = staged.select(*schemas.STAGED_COLUMNS)
    for c in ("scd_id", "updated_at", "valid_from", "valid_to"):
        s = s.withColumn(c, F.lit(None).cast(schemas.HISTORY[c].dataType))
    s = s.withColumn("_side", F.lit(1))
    both = h.unionByName(s)

    key = Window.partitionBy("city", "weather_id")
    is_open = F.col("_side") == 0
    staged_vals = F.first(F.when(F.col("_side") == 1, F.struct(*TRACKED)), ignorenulls=True).over(key)
    differs = is_open & ~F.struct(*TRACKED).eqNullSafe(staged_vals)
    with_flags = both.select(
        "*",
        F.count_if(is_open).over(key).alias("_open_versions"),
        F.max(F.col("_side")).over(key).alias("_has_staged"),
        F.max(differs.cast("int")).over(key).alias("_any_differs"),
    )
    return with_flags.withColumn(
        "_changed",
        (F.col("_has_staged") == 1)
        & ((F.col("_open_versions") == 0) | (F.coalesce(F.col("_any_differs"), F.lit(0)) == 1)),
    )


def detect_changes(history: DataFrame, staged: DataFrame) -> DataFrame:
    """Each staged key as 'new', 'changed' or 'unchanged', with its open versions."""
    cmp = _compared(history, staged).filter(F.col("_side") == 1)
    return cmp.select(
        "weather_id",
        F.when(F.col("_open_versions") == 0, F.lit("new"))
        .when(F.col("_changed"), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
        .alias("change"),
        F.col("_open_versions").cast("bigint").alias("open_versions"),
    )


def latest_start(history: DataFrame):
    """The greatest ``valid_from`` in the history (one small aggregate)."""
    return history.agg(F.max("valid_from").alias("m")).collect()[0]["m"]


def apply_snapshot(history: DataFrame, staged: DataFrame, run_ts: str, check: bool = True, tasks: int | None = None) -> DataFrame:
    """The whole new history after one run at ``run_ts``.

    Changed keys get every open version closed at ``run_ts`` and one new
    version opened; all other rows stay as they were. The version id is the
    MD5 of the key and the run time, unique because a key opens at most one
    version per run. ``run_ts`` must be later than every existing start.
    ``tasks`` is what the rows were staged with, so that they need not move again.
    """
    if check:
        last = latest_start(history)
        if last is not None and str(last) >= _normal(run_ts):
            raise ValueError(f"run time {run_ts} is not after the latest version start {last}")
    cmp = _compared(history, staged, tasks)
    run = _ts(run_ts)
    new = F.col("_side") == 1
    current = cmp.filter((F.col("_side") == 0) | F.col("_changed")).select(
        *schemas.STAGED_COLUMNS,
        F.when(new, F.md5(F.concat_ws("|", F.col("weather_id"), run.cast("string"))))
        .otherwise(F.col("scd_id"))
        .alias("scd_id"),
        F.when(new, run).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(new, run).otherwise(F.col("valid_from")).alias("valid_from"),
        F.when(~new & F.col("_changed"), run).alias("valid_to"),
    )
    return current.unionByName(history.select(*schemas.HISTORY_COLUMNS).where("valid_to IS NOT NULL"))


def _normal(ts: str) -> str:
    """``yyyy-MM-dd HH:mm:ss`` text, comparable with ``str(datetime)``."""
    return ts.replace("T", " ")


def judge_versions(history: DataFrame) -> DataFrame:
    """Every version with what a repair does to it.

    ``repair`` is ``empty`` for a version that ends before it starts or at
    that instant, ``repeated_start`` for one whose key has a version with the
    same start that is valid longer, ``overlap`` for one that reaches past the
    next start, and NULL for a sound one. The first two are removed; the third ends at
    ``next_start``. Versions of a key are few, so one ordered window decides all.
    """
    far = _ts("9999-12-31 00:00:00")
    empty = F.coalesce(F.col("valid_to") <= F.col("valid_from"), F.lit(False))
    # Within one start the longest version comes first and empty ones come last; the other columns make the choice repeatable.
    key = Window.partitionBy("weather_id").orderBy("valid_from", empty, F.coalesce("valid_to", far).desc(), *schemas.HISTORY_COLUMNS)
    repeated = F.coalesce(F.lag("valid_from").over(key) == F.col("valid_from"), F.lit(False))
    judged = history.select(*schemas.HISTORY_COLUMNS, F.when(empty, "empty").when(repeated, "repeated_start").alias("_removed"))
    later = key.rowsBetween(1, Window.unboundedFollowing)
    judged = judged.withColumn("next_start", F.min(F.when(F.col("_removed").isNull(), F.col("valid_from"))).over(later))
    overlap = F.coalesce("valid_to", far) > F.col("next_start")
    return judged.withColumn("repair", F.coalesce("_removed", F.when(overlap, "overlap"))).drop("_removed")


def repaired(judged: DataFrame) -> DataFrame:
    """The history without removed versions, and with overlaps cut short; nothing else changes."""
    end = F.when(F.col("repair") == "overlap", F.col("next_start")).otherwise(F.col("valid_to"))
    return judged.where("repair IS NULL OR repair = 'overlap'").withColumn("valid_to", end).select(*schemas.HISTORY_COLUMNS)


def history_as_of(history: DataFrame, as_of: str) -> DataFrame:
    t = _ts(as_of)
    return history.filter(
        (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    )


def forecast_to_observed_flips(history: DataFrame) -> DataFrame:
    """When each day turned from forecast to observed, and how far off the forecast was.

    Keys with two versions sharing a start are left out, since their order is
    unknown.
    """
    key = Window.partitionBy("weather_id")
    ordered = key.orderBy("valid_from")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    fc = F.col("is_forecast") == F.lit(True)
    v = history.select(
        "weather_id",
        "city",
        "weather_date",
        "valid_from",
        "is_forecast",
        "temperature_mean",
        F.count_if(fc).over(before).alias("_fc_before"),
        F.last(F.when(fc, F.col("temperature_mean")), ignorenulls=True).over(before).alias("_last_fc"),
        F.count(F.lit(1)).over(Window.partitionBy("weather_id", "valid_from")).alias("_same_start"),
    )
    v = v.withColumn("_dup", F.max("_same_start").over(key))
    flips = v.filter((F.col("is_forecast") == F.lit(False)) & (F.col("_fc_before") > 0) & (F.col("_dup") == 1))
    first = flips.groupBy("weather_id").agg(
        F.min_by(
            F.struct("city", "weather_date", "valid_from", "_fc_before", "_last_fc", "temperature_mean"),
            F.col("valid_from"),
        ).alias("f")
    )
    return first.select(
        "weather_id",
        F.col("f.city").alias("city"),
        F.col("f.weather_date").alias("weather_date"),
        F.col("f.valid_from").alias("flipped_at"),
        F.col("f._fc_before").cast("bigint").alias("forecast_versions"),
        F.col("f._last_fc").alias("last_forecast_mean"),
        F.col("f.temperature_mean").alias("observed_mean"),
        (F.col("f.temperature_mean") - F.col("f._last_fc")).alias("forecast_error"),
    )


def forecast_ranges(history: DataFrame, today: str) -> DataFrame:
    """The range that 80 % of past errors with the same lead time give each forecast, as known at noon of ``today``.

    A version counts at every noon it was the newest valid one. Errors are counted by value
    before they are ranked, so a lead time's ranking has one row for each different
    error. Keys with two versions sharing a start are left out.
    """
    keys = history.groupBy("weather_id").agg(
        F.expr("max_by(temperature_mean, valid_from) FILTER (WHERE NOT is_forecast)").alias("observed"),
        (F.count("*") == F.count_distinct("valid_from")).alias("_ordered"),
    ).where("_ordered")
    day = F.lit(today).cast("date")
    first = F.expr("to_date(valid_from + INTERVAL '12' HOUR - INTERVAL '0.000001' SECOND)")
    last = F.least(F.expr("to_date(valid_to - INTERVAL '12' HOUR - INTERVAL '0.000001' SECOND)"), F.col("weather_date"), day)
    noons = F.when(first <= last, F.sequence(first, last))
    version = F.struct("city", "weather_date", "is_forecast", "temperature_mean")
    known = history.withColumn("day", F.explode(noons)).groupBy("weather_id", "day").agg(F.max_by(version, "valid_from").alias("v"))
    known = known.select("weather_id", "day", "v.*").where("is_forecast").withColumn("lead_days", F.date_diff("weather_date", "day"))

    past = known.where(F.col("day") < day).join(keys, "weather_id").withColumn("error", to_nine_places(F.col("observed") - F.col("temperature_mean")))
    counts = past.where("error IS NOT NULL").groupBy("lead_days", "error").agg(F.count("*").alias("n"))
    lead = Window.partitionBy("lead_days")
    ranked = counts.withColumn("upto", F.sum("n").over(lead.orderBy("error"))).withColumn("past_errors", F.sum("n").over(lead))
    quantiles = ranked.groupBy("lead_days").agg(
        F.max("past_errors").alias("past_errors"),
        F.expr("min(error) FILTER (WHERE 10 * upto >= past_errors)").cast("double").alias("low"),
        F.expr("min(error) FILTER (WHERE 10 * upto >= 9 * past_errors)").cast("double").alias("high"),
    )
    now = known.where(F.col("day") == day).join(keys.select("weather_id"), "weather_id").join(quantiles, "lead_days", "left")
    mean = F.col("temperature_mean")
    return now.select(
        "weather_id", "city", "weather_date", "lead_days", mean.alias("forecast_mean"), round2(mean + F.col("low")).alias("low_mean"),
        round2(mean + F.col("high")).alias("high_mean"), F.coalesce("past_errors", F.lit(0)).cast("long").alias("past_errors"),
    )
