"""Models over the daily series: a seasonal temperature curve and a dry-day classifier.

The seasonal fit is ordinary least squares with three coefficients, so the
normal equations need only nine sums per city; they come from one grouped
aggregate (partial aggregation, no per-row Python) and the 3x3 system is
solved in column expressions. The classifier is Spark ML logistic
regression, trained with distributed gradient steps over all rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

YEAR_DAYS = 365.25
MIN_FIT_ROWS = 60


def _det3(a, b, c, d, e, f, g, h, i) -> Column:
    """Determinant of the 3x3 matrix [[a, b, c], [d, e, f], [g, h, i]]."""
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def seasonal_temperature_model(staged: DataFrame, min_rows: int = MIN_FIT_ROWS) -> DataFrame:
    """Per city: mean = intercept + sin_coef*sin(2*pi*j/365.25) + cos_coef*cos(...).

    ``j`` is the day of the year; only observed rows are fitted, and cities
    with fewer than ``min_rows`` of them are left out. The residual sum of
    squares follows from the same sums (``y'y - beta'X'y`` at the solution).
    """
    theta = F.lit(2 * math.pi / YEAR_DAYS) * F.dayofyear("weather_date")
    obs = staged.filter(F.col("is_forecast") == F.lit(False)).select(
        "city",
        F.sin(theta).alias("s"),
        F.cos(theta).alias("c"),
        F.col("temperature_mean").alias("y"),
    ).filter(F.col("y").isNotNull())
    sums = obs.groupBy("city").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("s").alias("ss1"),
        F.sum("c").alias("sc1"),
        F.sum(F.col("s") * F.col("s")).alias("sss"),
        F.sum(F.col("c") * F.col("c")).alias("scc"),
        F.sum(F.col("s") * F.col("c")).alias("ssc"),
        F.sum("y").alias("sy"),
        F.sum(F.col("s") * F.col("y")).alias("ssy"),
        F.sum(F.col("c") * F.col("y")).alias("scy"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
    ).filter(F.col("n") >= min_rows)
    n, s1, c1 = F.col("n").cast("double"), F.col("ss1"), F.col("sc1")
    sss, scc, ssc = F.col("sss"), F.col("scc"), F.col("ssc")
    sy, ssy, scy = F.col("sy"), F.col("ssy"), F.col("scy")
    det = _det3(n, s1, c1, s1, sss, ssc, c1, ssc, scc)
    b0 = _det3(sy, s1, c1, ssy, sss, ssc, scy, ssc, scc) / det
    b1 = _det3(n, sy, c1, s1, ssy, ssc, c1, scy, scc) / det
    b2 = _det3(n, s1, sy, s1, sss, ssy, c1, ssc, scy) / det
    fitted = sums.select("city", "n", "syy", "sy", "ssy", "scy", b0.alias("intercept"), b1.alias("sin_coef"), b2.alias("cos_coef"))
    sse = F.col("syy") - (F.col("intercept") * F.col("sy") + F.col("sin_coef") * F.col("ssy") + F.col("cos_coef") * F.col("scy"))
    return fitted.select(
        "city",
        "intercept",
        "sin_coef",
        "cos_coef",
        F.col("n").alias("rows_used"),
        F.sqrt(F.greatest(sse, F.lit(0.0)) / F.col("n")).alias("rmse"),
    )


# ------------------------------------------------------------ temperature forecast

LEADS = 15
RECENT = {"week": 7, "month": 30}


def _curve(theta_of: Column) -> Column:
    theta = F.lit(2 * math.pi / YEAR_DAYS) * F.dayofyear(theta_of)
    return F.col("intercept") + F.col("sin_coef") * F.sin(theta) + F.col("cos_coef") * F.cos(theta)


def _departures(observed: DataFrame, curves: DataFrame) -> DataFrame:
    """Each observed day's departure from its city's seasonal curve, and the mean departure of its last 7 and 30 rows.

    A city without a curve departs from zero instead.
    """
    rows = observed.select("city", "weather_date", "temperature_mean").join(curves, "city", "left")
    curve = F.coalesce(_curve(F.col("weather_date")), F.lit(0.0))
    series = Window.partitionBy("city").orderBy("weather_date")
    return rows.withColumn("departure", F.col("temperature_mean") - curve).withColumns({
        name: F.avg("departure").over(series.rowsBetween(1 - n, 0)) for name, n in RECENT.items()
    })


def train_temperature_forecast(observed: DataFrame, leads: int = LEADS) -> tuple[DataFrame, DataFrame]:
    """(seasonal curve per city, weights per lead time) from observed staged rows.

    A day's temperature is forecast as the curve on that day plus a share of
    how far the last week and the last month departed from it. The two shares
    of each lead time come from least squares over all cities: five sums per
    lead time, from one grouped aggregate.
    """
    curves = seasonal_temperature_model(observed).select("city", "intercept", "sin_coef", "cos_coef")
    day = F.datediff("weather_date", F.lit("1970-01-01").cast("date"))
    series = Window.partitionBy("city").orderBy(day)
    ahead = [F.first("departure").over(series.rangeBetween(k, k)) for k in range(1, leads + 1)]
    examples = _departures(observed, curves).where("intercept IS NOT NULL").select(*RECENT, F.array(*ahead).alias("ahead"))
    examples = examples.select(*RECENT, F.posexplode("ahead").alias("lead", "y"))
    sums = examples.where("y IS NOT NULL").groupBy((F.col("lead") + 1).alias("lead_days")).agg(*(
        F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a, b in (("week", "week"), ("week", "month"), ("month", "month"), ("week", "y"), ("month", "y"))
    ))
    det = F.expr("week_week * month_month - week_month * week_month")
    return curves, sums.select(
        "lead_days",
        F.when(det > 0, F.expr("week_y * month_month - month_y * week_month") / det).otherwise(0.0).alias("week_weight"),
        F.when(det > 0, F.expr("month_y * week_week - week_y * week_month") / det).otherwise(0.0).alias("month_weight"),
    )


def forecast_temperature(observed: DataFrame, curves: DataFrame, weights: DataFrame, leads: int = LEADS) -> DataFrame:
    """``predicted_mean`` of every city for the calendar days after its last observed one.

    A city with too few rows for a curve is forecast as the mean of its last 30 rows.
    """
    last = _departures(observed, curves).groupBy("city").agg(F.max_by(F.struct(
        "weather_date", "intercept", "sin_coef", "cos_coef", *RECENT
    ), "weather_date").alias("last")).select("city", "last.*")
    days = last.withColumn("lead_days", F.explode(F.sequence(F.lit(1), F.lit(leads)))).withColumn("weather_date", F.expr("date_add(weather_date, lead_days)"))
    predicted = _curve(F.col("weather_date")) + F.coalesce(F.expr("week * week_weight + month * month_weight"), F.col("month"))
    return days.join(weights, "lead_days", "left").select("city", "weather_date", "lead_days", F.coalesce(predicted, "month").alias("predicted_mean"))


# ------------------------------------------------------------ dry-day classifier

FEATURES = [
    "is_dry_day",
    "dry_spell_length_days",
    "precipitation_mm",
    "precipitation_hours",
    "rainfall_7d_mm",
    "rainfall_30d_mm",
    "temperature_mean",
    "diurnal_range",
    "temp_anomaly",
    "wind_speed_max_kmh",
    "season_sin",
    "season_cos",
]


def dry_day_examples(metrics: DataFrame) -> DataFrame:
    """Each metrics row as ``target_date``, with the row of its city before it as features.

    ``label`` is 1.0 when the target is dry. ``next_day`` says whether the
    features are from the day before; after missing days they are older.
    Missing feature values, and those of a city's first row, are 0.
    """
    before = Window.partitionBy("city").orderBy("weather_date")
    theta = F.lit(2 * math.pi / YEAR_DAYS) * F.dayofyear("weather_date")
    rows = metrics.withColumns({"season_sin": F.sin(theta), "season_cos": F.cos(theta)})
    rows = rows.withColumn("_before", F.lag(F.struct("weather_date", "is_forecast", *FEATURES)).over(before))
    return rows.select(
        "city",
        F.col("_before.is_forecast").alias("is_forecast"),
        *[F.coalesce(F.col(f"_before.{c}").cast("double"), F.lit(0.0)).alias(c) for c in FEATURES],
        F.coalesce(F.datediff("weather_date", "_before.weather_date") == 1, F.lit(False)).alias("next_day"),
        F.col("weather_date").alias("target_date"),
        F.col("is_forecast").alias("target_is_forecast"),
        F.col("is_dry_day").cast("double").alias("label"),
    )


def train_dry_day_classifier(examples: DataFrame, max_iter: int = 50, reg: float = 0.01):
    """Scaled features and a logistic regression, as one Spark ML pipeline."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw_features"),
            StandardScaler(inputCol="_raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg),
        ]
    )
    return pipeline.fit(examples)


def score_dry_days(model, examples: DataFrame) -> DataFrame:
    """Probability that each example's next day is dry, and the 0/1 prediction."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(examples)
    return scored.select(
        "city",
        "target_date",
        "target_is_forecast",
        vector_to_array("probability")[1].alias("p_dry"),
        F.col("prediction").cast("int").alias("predicted_dry"),
        F.col("label").cast("int").alias("forecast_dry"),
    )
