"""Load batches: conflicts, latest row per key, upsert, audits and forecast skill.

A load is the set of rows sharing one ``ingested_at``. Identical repeated
rows (a batch landed twice) count once everywhere. Load rows are grouped by
(city, day) or by load, never by city alone, so a location that is refreshed
far more often than the others spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meteoloom import schemas

KEY = schemas.KEY
VALUES = [c for c in schemas.RAW_COLUMNS if c not in KEY]  # the 10 non-key columns
MEASURES_AND_FLAGS = [c for c in VALUES if c != "ingested_at"]


def per_load_key(loads: DataFrame) -> DataFrame:
    """One row per (city, day, load) with the row's values and a conflict flag.

    Identical copies collapse; two different rows in one load set
    ``_conflict``. Min and max of the value struct agree exactly when every
    copy is the same row. The rows travel once, by (city, day), which a
    following grouping by key shares.
    """
    vals = F.struct(*MEASURES_AND_FLAGS)
    grouped = loads.select(*schemas.RAW_COLUMNS).repartition(*KEY).groupBy(*KEY, "ingested_at").agg(
        F.min(vals).alias("_lo"), F.max(vals).alias("_hi")
    )
    return grouped.select(
        *KEY,
        "ingested_at",
        F.col("_hi").alias("_v"),
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("_conflict"),
    )


def fail_on_conflict(flag: Column, value: Column) -> Column:
    """``value``, or a runtime error when ``flag`` holds; keeps the guard in the plan."""
    return F.when(flag, F.raise_error(F.lit("a load holds two different rows for one city and day"))).otherwise(value)


def latest_per_key(loads: DataFrame, strict: bool = True) -> DataFrame:
    """Each key's row from the latest load holding it, all 12 raw columns.

    With ``strict`` a load that holds two different rows for any key (not
    only the latest) makes the job fail when the result is evaluated.
    """
    per = per_load_key(loads)
    best = per.groupBy(*KEY).agg(
        F.max_by(F.struct(F.col("ingested_at"), F.col("_v")), F.col("ingested_at")).alias("_b"),
        F.max(F.col("_conflict").cast("int")).alias("_any_conflict"),
    )
    # The guard sits on a value column: the key columns pass through untouched,
    # so the result keeps its partitioning on the key for a following join.
    loaded_at = F.col("_b.ingested_at")
    if strict:
        loaded_at = fail_on_conflict(F.col("_any_conflict") == 1, loaded_at)
    return best.select(
        "city",
        F.col("_b._v.latitude").alias("latitude"),
        F.col("_b._v.longitude").alias("longitude"),
        "weather_date",
        *[F.col(f"_b._v.{c}").alias(c) for c in schemas.RAW_MEASURES],
        F.col("_b._v.is_forecast").alias("is_forecast"),
        loaded_at.alias("ingested_at"),
    )


def upsert(target: DataFrame, latest: DataFrame) -> DataFrame:
    """Merge one row per key into ``target`` by (city, weather_date).

    Matched keys get all ten other columns overwritten, NULLs included (a key
    repeated in the target stays repeated, as identical rows); new keys are
    inserted once; every other target row is kept.

    Both sides are read and shuffled once, by city, so staging the result adds no
    shuffle. In each key's window the load row comes first and hands
    its values to the target's rows; it stays itself only where there are none.
    """
    sides = target.select(*schemas.RAW_COLUMNS, F.lit(1).alias("_side")).unionByName(
        latest.select(*schemas.RAW_COLUMNS, F.lit(0).alias("_side"))
    )
    key = Window.partitionBy(*KEY).orderBy("_side")
    loaded = F.first(F.when(F.col("_side") == 0, F.struct(*VALUES))).over(key)
    merged = sides.repartition("city").select(
        "*", loaded.alias("_new"), F.lead("_side").over(key).isNotNull().alias("_followed")
    ).filter((F.col("_side") == 1) | ~F.col("_followed"))
    from_load = F.col("_new").isNotNull()
    return merged.select(*[
        F.when(from_load, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c not in KEY else c for c in schemas.RAW_COLUMNS
    ])


def upsert_loads(target: DataFrame, loads: DataFrame) -> DataFrame:
    """Apply every load in ascending load time: the latest load holding a key wins."""
    return upsert(target, latest_per_key(loads))


def row_counts(loads: DataFrame) -> DataFrame:
    """Each distinct row (NULL equal to NULL) with its number of copies, ``_n``."""
    return loads.select(*schemas.RAW_COLUMNS).groupBy(*schemas.RAW_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n")
    )


def load_audit(loads: DataFrame) -> DataFrame:
    """Per load: rows landed, distinct rows, cities, forecast rows, missing means, date range."""
    return load_audit_from_counts(row_counts(loads))


def load_audit_from_counts(counts: DataFrame) -> DataFrame:
    """``load_audit`` from row counts that may list one row several times."""
    distinct = counts.groupBy(*schemas.RAW_COLUMNS).agg(F.sum("_n").alias("_n"))
    return distinct.groupBy("ingested_at").agg(
        F.sum("_n").cast("bigint").alias("landed_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("city").alias("cities"),
        F.count_if(F.col("is_forecast") == F.lit(True)).alias("forecast_rows"),
        F.count_if(F.col("temperature_mean").isNull()).alias("null_mean_rows"),
        F.min("weather_date").alias("first_date"),
        F.max("weather_date").alias("last_date"),
    )


def approx_distinct_keys(loads: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct (city, day) per load; one pass, no shuffle of keys."""
    return loads.groupBy("ingested_at").agg(
        F.approx_count_distinct(F.struct("city", "weather_date"), rsd=rsd).alias("approx_keys")
    )


def forecast_revisions(loads: DataFrame) -> DataFrame:
    """How each (city, day)'s forecast changed across the loads that carried it."""
    fc = loads.select(*schemas.RAW_COLUMNS).filter(F.col("is_forecast") == F.lit(True))
    per_load = fc.groupBy(*KEY, "ingested_at").agg(
        F.first("temperature_mean").alias("_m"),
        F.min("temperature_mean").alias("_lo"),
        F.max("temperature_mean").alias("_hi"),
    )
    out = per_load.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("forecast_loads"),
        F.min("ingested_at").alias("first_forecast_at"),
        F.max("ingested_at").alias("last_forecast_at"),
        F.min_by(F.struct("_m"), F.col("ingested_at")).alias("_first"),
        F.max_by(F.struct("_m"), F.col("ingested_at")).alias("_last"),
        F.min("_lo").alias("min_mean"),
        F.max("_hi").alias("max_mean"),
    )
    return out.select(
        *KEY,
        "forecast_loads",
        "first_forecast_at",
        "last_forecast_at",
        F.col("_first._m").alias("first_mean"),
        F.col("_last._m").alias("last_mean"),
        "min_mean",
        "max_mean",
        (F.col("max_mean") - F.col("min_mean")).alias("mean_spread"),
    )


def forecast_errors(loads: DataFrame) -> DataFrame:
    """Every forecast F with the key's latest observed value O, its lead in days and its day."""
    rows = loads.select(*schemas.RAW_COLUMNS).dropDuplicates()
    has_mean = F.col("temperature_mean").isNotNull()
    obs = (
        rows.filter((F.col("is_forecast") == F.lit(False)) & has_mean)
        .groupBy(*KEY)
        .agg(F.max_by(F.col("temperature_mean"), F.col("ingested_at")).alias("_o"))
    )
    fc = rows.filter((F.col("is_forecast") == F.lit(True)) & has_mean).select(
        *KEY, "ingested_at", F.col("temperature_mean").alias("_f")
    )
    return fc.join(obs, KEY).select(
        "city",
        "weather_date",
        F.datediff(F.col("weather_date"), F.to_date(F.col("ingested_at"))).alias("lead_days"),
        (F.col("_f") - F.col("_o")).alias("error"),
    )


def forecast_accuracy(loads: DataFrame) -> DataFrame:
    return forecast_errors(loads).groupBy("city", "lead_days").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.avg(F.abs("error")).alias("mean_abs_error"),
        F.avg("error").alias("bias"),
    )


def forecast_bias_alerts(loads: DataFrame, max_lead: int = 3, days: int = 7, threshold: float = 0.5) -> DataFrame:
    """Each city's mean forecast error over its last ``days`` days with short-lead forecasts.

    The window ends at the city's own latest such day. Errors are summed per
    day first, so a city's window holds one row a day however often it loads.
    """
    per_day = forecast_errors(loads).filter(F.col("lead_days") <= max_lead).groupBy(*KEY).agg(
        F.sum("error").alias("_error"), F.count(F.lit(1)).alias("_n")
    )
    last = F.max("weather_date").over(Window.partitionBy("city"))
    recent = per_day.withColumn("_last", last).filter(F.col("weather_date") > F.date_sub("_last", days))
    bias = F.round(F.sum("_error") / F.sum("_n"), 9)
    return recent.groupBy("city").agg(
        F.max("_last").alias("window_end"), F.sum("_n").alias("forecasts"), bias.alias("recent_bias")
    ).withColumn("is_alert", F.abs("recent_bias") > threshold)


def forecast_skill_by_month(loads: DataFrame) -> DataFrame:
    """Forecast error per city, lead time and calendar month of the forecast day."""
    month = F.trunc(F.col("weather_date"), "month").alias("month")
    return forecast_errors(loads).groupBy("city", "lead_days", month).agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.avg(F.abs("error")).alias("mean_abs_error"),
        F.avg("error").alias("bias"),
    )


def approx_forecast_error_quantiles(loads: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx(F.abs("error"), [0.5, 0.9], accuracy)
    return (
        forecast_errors(loads)
        .groupBy("lead_days")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("lead_days", "n", F.col("_q")[0].alias("abs_error_p50"), F.col("_q")[1].alias("abs_error_p90"))
    )


def raw_duplicate_keys(raw: DataFrame) -> DataFrame:
    """Keys stored more than once, and whether the newest copies disagree.

    Copies collapse in a partially aggregated count of distinct rows before
    anything is shuffled by key.
    """
    distinct = raw.select(*schemas.RAW_COLUMNS).groupBy(*schemas.RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_time = distinct.groupBy(*KEY, "ingested_at").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    per_key = per_time.groupBy(*KEY).agg(
        F.sum("_rows").cast("bigint").alias("row_count"),
        F.sum("_distinct").cast("bigint").alias("distinct_rows"),
        (F.max_by(F.col("_distinct"), F.col("ingested_at")) >= 2).alias("latest_tied"),
    )
    return per_key.filter(F.col("row_count") > 1)


def raw_freshness(raw: DataFrame, as_of: str, max_age_hours: float) -> DataFrame:
    at = F.lit(as_of).cast("timestamp_ntz")
    last = raw.groupBy("city").agg(F.max("ingested_at").alias("last_ingested_at"))
    age = F.timestamp_diff("MICROSECOND", F.col("last_ingested_at"), at) / 3.6e9
    return last.select("city", "last_ingested_at", age.alias("age_hours")).withColumn(
        "is_stale", F.col("age_hours") > max_age_hours
    )
