"""Checks, history and load-batch jobs against reference SQL, plus bound checks
for the approximate aggregates."""

import pytest
from pyspark.sql import functions as F

from meteoloom.plans import history as Hi
from meteoloom.plans import loads as Lo
from meteoloom.plans import quality as Q
from meteoloom.sources.publish import new_workspace
from meteoloom.sources.tables import read_history, read_raw
from tests import weather as W
from tests.helpers import assert_same_rows, duck

CASES = [
    (Q.check_history_integrity_job, Q.CHECK_HISTORY_INTEGRITY_SQL),
    (Q.raw_freshness_job, Q.RAW_FRESHNESS_SQL),
    (Q.raw_duplicate_keys_job, Q.RAW_DUPLICATE_KEYS_SQL),
    (Q.location_conflicts_job, Q.LOCATION_CONFLICTS_SQL),
    (Q.location_name_variants_job, Q.LOCATION_NAME_VARIANTS_SQL),
    (Hi.history_as_of_job, Hi.HISTORY_AS_OF_SQL),
    (Hi.forecast_ranges_job, Hi.FORECAST_RANGES_SQL),
    (Hi.forecast_to_observed_flips_job, Hi.FORECAST_TO_OBSERVED_FLIPS_SQL),
    (Hi.repair_history_job, Hi.REPAIR_HISTORY_SQL),
    (Lo.load_audit_job, Lo.LOAD_AUDIT_SQL),
    (Lo.forecast_revisions_job, Lo.FORECAST_REVISIONS_SQL),
    (Lo.forecast_accuracy_job, Lo.FORECAST_ACCURACY_SQL),
    (Lo.forecast_skill_by_month_job, Lo.FORECAST_SKILL_BY_MONTH_SQL),
    (Lo.forecast_bias_alerts_job, Lo.FORECAST_BIAS_ALERTS_SQL),
    (Lo.conform_batch_job, Lo.CONFORM_BATCH_SQL),
]

# Jobs that must fail on the odd tables, whose loads hold conflicting rows.
STRICT_LOAD_CASES = [
    (Lo.upsert_daily_job, Lo.UPSERT_DAILY_SQL),
    (Lo.rebuild_raw_from_loads_job, Lo.REBUILD_RAW_FROM_LOADS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, job, sql):
    folder = f"{data_dir}/{scale}"
    assert_same_rows(job(spark, folder), duck(folder).execute(sql).df())


@pytest.mark.parametrize("job,sql", STRICT_LOAD_CASES, ids=[c[0].__name__ for c in STRICT_LOAD_CASES])
def test_load_merge_matches_reference_sql(spark, data_dir, job, sql):
    folder = f"{data_dir}/sf0.01"
    assert_same_rows(job(spark, folder), duck(folder).execute(sql).df())


@pytest.mark.parametrize("job", [c[0] for c in STRICT_LOAD_CASES])
def test_conflicting_load_fails_the_job(spark, data_dir, job):
    with pytest.raises(Exception, match="two different rows"):
        job(spark, f"{data_dir}/odd").collect()


@pytest.fixture(scope="module")
def built(data_dir):
    rows = W.staged(W.raw_rows(f"{data_dir}/sf0.001"))
    return rows, W.metrics(rows), W.summary(W.metrics(rows))


def test_all_checks_count_what_plain_python_counts(spark, data_dir, built):
    folder = f"{data_dir}/sf0.001"
    want = W.failures(*built)
    got = {(r.target, r.check_name): (r.failures, r.passed) for r in Q.run_checks_job(spark, folder).collect()}
    assert got == {k: (n, n == 0) for k, n in want.items()} and len(got) == 15
    nulls = {(r.target, f"not_null_{r.column_name}"): r.null_rows for r in Q.check_not_null_job(spark, folder).collect()}
    assert nulls == {k: n for k, n in want.items() if k[1].startswith("not_null")}
    assert Q.check_unique_job(spark, folder).count() == 0 and Q.check_accepted_job(spark, folder).count() == 0
    assert {r.weather_id for r in Q.check_min_max_job(spark, folder).collect()} == {r["weather_id"] for r in W.min_above_max(built[0])}
    assert {r.weather_id for r in Q.check_metric_ranges_job(spark, folder).collect()} == {r["weather_id"] for r in W.out_of_range(built[1])}


@pytest.mark.parametrize("job,sql", [(Hi.detect_changes_job, Hi.DETECT_CHANGES_SQL), (Hi.snapshot_history_job, Hi.SNAPSHOT_HISTORY_SQL)])
def test_history_over_staged_rows_matches_sql(spark, data_dir, built, job, sql):
    folder = f"{data_dir}/sf0.001"
    con = duck(folder)
    con.register("staged", W.table(built[0], list(built[0][0])))
    assert_same_rows(job(spark, folder), con.execute(sql).df())


def test_gate_extends_the_history_only_when_every_check_passes(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    history = read_history(spark, folder)
    clean = read_raw(spark, folder).where(
        "coalesce(temperature_min <= temperature_max, true) and coalesce(precipitation_sum >= 0, true)"
    )
    done = Hi.gated_refresh(new_workspace(spark, "clean"), clean, history, Hi.SNAPSHOT_RUN_TS)
    assert done["failed_checks"] == 0
    assert done["history"].where(f"valid_from = timestamp_ntz'{Hi.SNAPSHOT_RUN_TS}'").count() > 0
    bad = clean.withColumn("temperature_min", F.expr("if(weather_date = date'2026-02-01', temperature_max + 1, temperature_min)"))
    blocked = Hi.gated_refresh(new_workspace(spark, "blocked"), bad, history, Hi.SNAPSHOT_RUN_TS)
    assert blocked["failed_checks"] > 0
    assert blocked["history"].exceptAll(history).count() == 0 and blocked["history"].count() == history.count()


def _rank_ok(values, v, p):
    n = len(values)
    le = sum(1 for x in values if x <= v)
    lt = sum(1 for x in values if x < v)
    return le >= p * n - 0.01 * n and lt <= p * n + 0.01 * n


def test_approx_distinct_keys_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = dict(
        duck(folder)
        .execute("select ingested_at, count(distinct (city, weather_date)) from daily_loads group by 1")
        .fetchall()
    )
    got = Lo.approx_distinct_keys_job(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[r.ingested_at]
        assert abs(r.approx_keys - e) <= 0.05 * e


def test_approx_anomaly_quantiles_within_rank_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact: dict[str, list] = {}
    for r in W.metrics(W.staged(W.raw_rows(folder))):
        if r["temp_anomaly"] is not None:
            exact.setdefault(r["city"], []).append(r["temp_anomaly"])
    got = Q_rows = Lo.approx_anomaly_quantiles_job(spark, folder).collect()
    assert {r.city for r in Q_rows} == set(exact)
    for r in got:
        vals = exact[r.city]
        assert r.n_values == len(vals)
        assert _rank_ok(vals, r.anomaly_p50, 0.5) and _rank_ok(vals, r.anomaly_p90, 0.9)


def test_approx_forecast_error_quantiles_within_rank_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    errs = duck(folder).execute(
        Lo.FORECAST_ACCURACY_SQL.split("select f.city")[0]
        + "select cast(f.weather_date - cast(f.ingested_at as date) as integer), list(abs(f - o)) "
        "from f join o using (city, weather_date) group by 1"
    ).fetchall()
    exact = {k: v for k, v in errs}
    got = Lo.approx_forecast_error_quantiles_job(spark, folder).collect()
    assert {r.lead_days for r in got} == set(exact)
    for r in got:
        vals = exact[r.lead_days]
        assert r.n == len(vals)
        assert _rank_ok(vals, r.abs_error_p50, 0.5) and _rank_ok(vals, r.abs_error_p90, 0.9)
