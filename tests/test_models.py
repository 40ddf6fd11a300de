"""Seasonal fit against numpy least squares; classifier on held-out days."""

import math
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meteoloom import schemas
from meteoloom.operators import metrics as M
from meteoloom.operators import models as Mo
from meteoloom.operators import staging as S
from meteoloom.plans import daily as D
from meteoloom.plans import models as P
from meteoloom.sources.tables import read_raw, read_table
from tests import weather as W


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_seasonal_fit_matches_least_squares(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    staged = pd.DataFrame([
        (r["city"], r["weather_date"].timetuple().tm_yday, r["temperature_mean"]) for r in W.staged(W.raw_rows(folder)) if r["is_forecast"] is False
    ], columns=["city", "j", "y"])
    want = {}
    for city, g in staged.groupby("city"):
        if len(g) < 60:
            continue
        theta = 2 * math.pi * g["j"].to_numpy() / 365.25
        x = np.column_stack([np.ones(len(g)), np.sin(theta), np.cos(theta)])
        beta, *_ = np.linalg.lstsq(x, g["y"].to_numpy(), rcond=None)
        rmse = math.sqrt(np.mean((g["y"].to_numpy() - x @ beta) ** 2))
        want[city] = (*beta, len(g), rmse)
    got = {r.city: r for r in P.seasonal_temperature_model_job(spark, folder).collect()}
    assert set(got) == set(want)
    for city, (b0, b1, b2, n, rmse) in want.items():
        r = got[city]
        assert r.rows_used == n
        for a, b in [(r.intercept, b0), (r.sin_coef, b1), (r.cos_coef, b2), (r.rmse, rmse)]:
            assert a == pytest.approx(b, rel=1e-6, abs=1e-6)


def test_classifier_beats_or_matches_majority_on_held_out_days(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    examples = P.observed_examples(M.daily_metrics(S.stage(read_raw(spark, folder))))
    cutoff = "2025-09-01"
    train = examples.filter(F.col("target_date") < cutoff)
    test = examples.filter(F.col("target_date") >= cutoff)
    model = Mo.train_dry_day_classifier(train)
    scored = Mo.score_dry_days(model, test)
    stats = scored.agg(
        F.avg((F.col("predicted_dry") == F.col("forecast_dry")).cast("double")).alias("acc"),
        F.avg("forecast_dry").alias("dry_rate"),
        F.count(F.lit(1)).alias("n"),
    ).collect()[0]
    majority = max(stats.dry_rate, 1 - stats.dry_rate)
    assert stats.n > 1000
    assert stats.acc >= majority - 0.01


def test_classifier_scores_every_forecast_day(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = P.dry_day_classifier_job(spark, folder)
    assert got.columns == ["city", "weather_date", "p_dry", "predicted_dry", "forecast_dry"]
    rows = got.collect()
    assert rows and all(0.0 <= r.p_dry <= 1.0 for r in rows)
    ahead = P.latest_staged(spark, folder).where("is_forecast").select("city", "weather_date").collect()
    assert sorted((r.city, r.weather_date) for r in rows) == sorted(map(tuple, ahead))


def test_days_after_a_gap_and_first_days_are_examples_but_not_for_training(spark):
    days = [(d, d > 5, 0.0) for d in (1, 2, 5, 6, 9)]
    raw = [("A", 0.0, 0.0, date(2026, 1, d), 9.0, 1.0, 5.0, rain, 0.0, 3.0, ahead, datetime(2026, 1, 5)) for d, ahead, rain in days]
    metrics = M.daily_metrics(S.stage(spark.createDataFrame(raw, schemas.RAW)))
    assert {r.target_date.day: r.next_day for r in Mo.dry_day_examples(metrics).collect()} == {1: False, 2: True, 5: False, 6: True, 9: False}
    assert [r.target_date.day for r in P.observed_examples(metrics).collect()] == [2]


def known_later(spark, folder: str, column: str) -> dict:
    rows = read_table(spark, folder, "later_loads").where(f"is_forecast = false AND {column} IS NOT NULL").collect()
    return {(r.city, r.weather_date): r[column] for r in rows}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_temperature_forecasts_beat_the_mean_of_the_last_rows(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    observed = [r for r in P.latest_staged(spark, folder).where("is_forecast = false").toPandas().to_dict("records")]
    recent = {s[-1]["city"]: (s[-1]["weather_date"], W.mean([r["temperature_mean"] for r in s[-30:]])) for s in W.series(observed)}
    found = P.temperature_forecast_model_job(spark, folder).collect()
    assert sorted((r.city, r.weather_date, r.lead_days) for r in found) == sorted((c, d + timedelta(k), k) for c, (d, _) in recent.items() for k in range(1, 16))
    later = known_later(spark, folder, "temperature_mean")
    assert {(r.city, r.weather_date) for r in found if r.observed_mean is not None} == {(r.city, r.weather_date) for r in found} & set(later)
    seen = [(abs(r.predicted_mean - r.observed_mean), abs(recent[r.city][1] - r.observed_mean)) for r in found if r.observed_mean is not None]
    assert seen and sum(a for a, _ in seen) < sum(b for _, b in seen)


def test_short_series_are_forecast_as_their_mean(spark):
    rows = [("A", date(2026, 1, d), float(d), False) for d in (1, 2, 6)]
    staged = spark.createDataFrame(rows, "city string, weather_date date, temperature_mean double, is_forecast boolean")
    found = Mo.forecast_temperature(staged, *Mo.train_temperature_forecast(staged)).collect()
    assert [(r.weather_date.day, r.predicted_mean) for r in sorted(found, key=lambda r: r.lead_days)] == [(d, 3.0) for d in range(7, 22)]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_dry_day_probabilities_are_near_the_best_constant_one(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    latest, later = P.latest_staged(spark, folder).toPandas(), known_later(spark, folder, "precipitation_sum")
    share = (latest[latest["is_forecast"].eq(False)]["precipitation_mm"] < 1.0).mean()
    found = P.dry_day_verification_job(spark, folder).collect()
    ahead = {(r["city"], r["weather_date"]): r["precipitation_mm"] < 1.0 for r in latest[latest["is_forecast"].eq(True)].to_dict("records")}
    assert {(r.city, r.weather_date): r.forecast_dry for r in found} == {k: dry for k, dry in ahead.items() if k in later}
    assert found and sum((r.dry_probability - r.observed_dry) ** 2 - (share - r.observed_dry) ** 2 for r in found) <= 0.02 * len(found)


def test_climate_normals_equal_plain_python(spark, data_dir):
    months = defaultdict(list)
    for r in W.staged(W.raw_rows(f"{data_dir}/sf0.001")):
        if r["is_forecast"] is False:
            months[r["city"], r["weather_date"].replace(day=1)].append(r)
    want = {}
    for (city, month), days in months.items():
        earlier = [r for (c, m), old in months.items() if c == city and m.month == month.month and m.year < month.year for r in old]
        row = [len(days), len(earlier)]
        for column in ("temperature_mean", "precipitation_mm"):
            own, normal = W.mean([r[column] for r in days]), W.mean([r[column] for r in earlier])
            row += [W.two(own), W.two(normal), None if normal is None else W.two(own - normal)]
        want[city, month] = row
    got = {(r.city, r.month): [
        r.observed_days, r.normal_days, r.avg_temp, r.normal_temp, r.temp_departure, r.rain_per_day_mm, r.normal_rain_per_day_mm, r.rain_departure_mm,
    ] for r in D.climate_normals_report_job(spark, f"{data_dir}/sf0.001").collect()}
    assert got == want and any(row[1] for row in got.values())
