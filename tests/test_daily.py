"""Staging, metrics and summary jobs against plain Python, and raw-table listings against SQL."""

import pytest

from meteoloom import schemas
from meteoloom.plans import daily as D
from tests import weather as W
from tests.helpers import assert_same_rows, duck, rows_of

STAGED, METRICS, SUMMARY = W.staged, lambda raw: W.metrics(W.staged(raw)), lambda raw: W.summary(W.metrics(W.staged(raw)))

CASES = [
    (D.stage_weather_job, STAGED), (D.daily_metrics_job, METRICS), (D.location_summary_job, SUMMARY),
    (D.moving_averages_job, METRICS), (D.trailing_baseline_job, METRICS), (D.anomalies_job, METRICS),
    (D.rolling_totals_job, METRICS), (D.dry_spells_job, METRICS), (D.latest_observed_job, SUMMARY),
    (D.recent_stats_job, SUMMARY),
    (D.forecast_outlook_job, lambda raw: [r for r in SUMMARY(raw) if r["forecast_total_rain_mm"] is not None]),
    (D.longest_dry_spells_job, lambda raw: W.longest_dry_spells(METRICS(raw))),
    (D.series_gaps_job, lambda raw: W.series_gaps(W.staged(raw))),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,expected", CASES, ids=[c[0].__name__ for c in CASES])
def test_equals_plain_python(spark, data_dir, scale, job, expected):
    folder = f"{data_dir}/{scale}"
    got = job(spark, folder)
    assert_same_rows(got, W.table(expected(W.raw_rows(folder)), got.columns))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(D.dedupe_latest_job, D.DEDUPE_LATEST_SQL), (D.unusable_rows_job, D.UNUSABLE_ROWS_SQL)])
def test_matches_reference_sql(spark, data_dir, scale, job, sql):
    folder = f"{data_dir}/{scale}"
    assert_same_rows(job(spark, folder), duck(folder).execute(sql).df())


def test_ordered_listing(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got, want = D.ordered_listing_job(spark, folder), duck(folder).execute(D.ORDERED_LISTING_SQL).df()
    assert_same_rows(got, want)
    assert rows_of(got.toPandas()[schemas.KEY]) == rows_of(want[schemas.KEY])


def test_dashboard_slice_filters_after_the_windows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = D.dashboard_slice_job(spark, folder)
    rows = [r for r in METRICS(W.raw_rows(folder)) if r["city"] in D.DASHBOARD_CITIES and D.DASHBOARD_FIRST <= str(r["weather_date"]) <= D.DASHBOARD_LAST]
    assert_same_rows(got, W.table(rows, got.columns))
