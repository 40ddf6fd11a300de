"""Model jobs: seasonal curves, temperature forecasts and the dry-day classifier, each checked against what was observed later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoloom import schemas
from meteoloom.operators import loads as L
from meteoloom.operators import metrics as M
from meteoloom.operators import models as Mo
from meteoloom.operators import staging as S
from meteoloom.sources.publish import new_workspace
from meteoloom.sources.tables import conform_batch, read_loads, read_raw, read_table


def seasonal_temperature_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return Mo.seasonal_temperature_model(S.stage(read_raw(spark, folder)))


def latest_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows after the landed loads; of two disagreeing rows in one load, one counts instead of stopping the job."""
    return _merged(read_raw(spark, folder), conform_batch(read_loads(spark, folder)))


def _merged(raw: DataFrame, loads: DataFrame) -> DataFrame:
    return S.stage(L.upsert(raw, L.latest_per_key(loads, strict=False)))


def observed_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """City, day and mean temperature of the observed rows of ``latest_staged``.

    Means are filled before tables are merged, so no other measure is shuffled.
    """
    narrow = {c: F.lit(None).cast("double") for c in ("latitude", "longitude", *schemas.RAW_MEASURES)} | {"temperature_mean": S.filled_mean()}
    tables = read_raw(spark, folder), conform_batch(read_loads(spark, folder))
    staged = _merged(*(table.withColumns(narrow) for table in tables))
    return staged.where("is_forecast = false").select("city", "weather_date", "temperature_mean", "is_forecast")


def observed_later(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """One known value of ``column`` per city and day from the loads that landed afterwards."""
    later = read_table(spark, folder, "later_loads").where("is_forecast = false")
    return later.groupBy("city", "weather_date").agg(F.max(column).alias("observed")).where("observed IS NOT NULL")


def temperature_forecast_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts for the 15 days after each city's last observed one, beside what was observed later.

    The model is saved as ``temperature_curves`` and ``temperature_weights``,
    its mean absolute error per lead time as ``temperature_forecast_errors``.
    """
    wh = new_workspace(spark, "temperature_forecast_model")
    observed = wh.publish(observed_temperatures(spark, folder), "observed_days")
    curves, weights = Mo.train_temperature_forecast(observed)
    curves, weights = wh.publish(curves, "temperature_curves"), wh.publish(weights, "temperature_weights")
    later = observed_later(spark, folder, "temperature_mean").withColumnRenamed("observed", "observed_mean")
    found = Mo.forecast_temperature(observed, curves, weights).join(later, ["city", "weather_date"], "left")
    found = wh.publish(found, "temperature_forecasts")
    error = F.avg(F.abs(F.col("predicted_mean") - F.col("observed_mean")))
    wh.publish(found.groupBy("lead_days").agg(error.alias("mean_abs_error"), F.count("observed_mean").alias("days")), "temperature_forecast_errors")
    return found


def observed_examples(metrics: DataFrame) -> DataFrame:
    """Examples of two observed days in a row: the training set."""
    return Mo.dry_day_examples(metrics).where("next_day AND is_forecast = false AND target_is_forecast = false")


def dry_day_classifier(raw: DataFrame, latest: DataFrame) -> DataFrame:
    """Train on the raw table's observed days; score every forecast day of the ``latest`` staged rows.

    ``forecast_dry`` is the forecast's own dry flag, for comparison.
    """
    examples = observed_examples(M.daily_metrics(S.stage(raw))).select(*Mo.FEATURES, "label").persist()  # every training step reads them
    model = Mo.train_dry_day_classifier(examples)
    examples.unpersist()
    scored = Mo.score_dry_days(model, Mo.dry_day_examples(M.daily_metrics(latest)).where("target_is_forecast"))
    return scored.select(
        "city", F.col("target_date").alias("weather_date"), "p_dry", "predicted_dry", "forecast_dry"
    )


def dry_day_verification_job(spark: SparkSession, folder: str) -> DataFrame:
    """The classifier's probability and the feed's forecast for each forecast day that was observed later.

    The share of right calls of either goes to ``dry_day_calls``.
    """
    wh = new_workspace(spark, "dry_day_verification")
    scored = dry_day_classifier(read_raw(spark, folder), latest_staged(spark, folder))
    found = wh.publish(scored.join(observed_later(spark, folder, "precipitation_sum"), ["city", "weather_date"]).select(
        "city", "weather_date", F.col("p_dry").alias("dry_probability"), (F.col("forecast_dry") == 1).alias("forecast_dry"),
        (F.col("observed") < M.DRY_DAY_THRESHOLD_MM).alias("observed_dry"),
    ), "dry_day_verification")
    right = {"classifier_right": (F.col("dry_probability") > 0.5) == F.col("observed_dry"), "feed_right": F.col("forecast_dry") == F.col("observed_dry")}
    wh.publish(found.agg(*(F.avg(hit.cast("double")).alias(name) for name, hit in right.items()), F.count("*").alias("days")), "dry_day_calls")
    return found


def dry_day_classifier_job(spark: SparkSession, folder: str) -> DataFrame:
    return dry_day_classifier(read_raw(spark, folder), latest_staged(spark, folder))
