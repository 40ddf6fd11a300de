"""Physical-plan checks: shuffles stay few, nothing runs as per-row Python,
and filters reach the Parquet scan."""

import re

import pytest

from meteoloom.operators import history as H
from meteoloom.operators import loads as L
from meteoloom.operators import metrics as M
from meteoloom.operators import replay as R
from meteoloom.operators import staging as S
from meteoloom.operators import summary as Y
from meteoloom.plans import daily as D
from meteoloom.plans import models, quality
from meteoloom.sources.parts import PartedTable, by_city
from meteoloom.sources.publish import new_workspace
from meteoloom.sources.tables import conform_batch, read_history, read_loads, read_raw

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition|RoundRobinPartitioning)", plan))


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_metrics_and_summary_share_the_staging_shuffles(spark, folder):
    metrics = M.daily_metrics(S.stage(read_raw(spark, folder)))
    # One shuffle on city serves the pick of the newest row and all windows.
    assert _exchanges(_plan(metrics)) == 1
    # The summary is grouped by city on top of that and adds no shuffle.
    assert _exchanges(_plan(Y.location_summary(metrics))) == 1


@pytest.mark.parametrize(
    "build",
    [
        lambda s, f: M.daily_metrics(S.stage(read_raw(s, f))),
        lambda s, f: Y.location_summary(M.daily_metrics(S.stage(read_raw(s, f)))),
        lambda s, f: L.upsert_loads(read_raw(s, f), conform_batch(read_loads(s, f))),
        lambda s, f: H.apply_snapshot(read_history(s, f), S.stage(read_raw(s, f)), "2026-03-02 06:10:00", check=False),
        lambda s, f: R.replay_history(read_raw(s, f), read_history(s, f), read_loads(s, f), check=False),
        lambda s, f: L.load_audit(read_loads(s, f)),
    ],
    ids=["metrics", "summary", "upsert", "snapshot", "replay", "audit"],
)
def test_core_plans_run_on_the_jvm(spark, folder, build):
    assert not PYTHON_NODES.search(_plan(build(spark, folder)))


def test_snapshot_is_one_shuffle_by_key_over_history_and_staged(spark, folder):
    plan = _plan(H.apply_snapshot(read_history(spark, folder), S.stage(read_raw(spark, folder)), "2026-03-02 06:10:00", check=False))
    assert len(re.findall(r"hashpartitioning\(city#\d+, \d+\)", plan)) == 2
    # Staging contributes its own shuffle; the comparison adds exactly one, of the open versions.
    assert _exchanges(plan) == 2


def test_load_rows_are_shuffled_once(spark, folder):
    assert _exchanges(_plan(L.latest_per_key(read_loads(spark, folder)))) == 1


def test_upsert_and_staging_shuffle_the_raw_table_once(spark, folder):
    latest = L.latest_per_key(read_loads(spark, folder))
    # One shuffle of the load rows, one of the raw table with the latest of them.
    assert _exchanges(_plan(M.daily_metrics(S.stage(L.upsert(read_raw(spark, folder), latest))))) == 2


def test_replay_shuffles_each_table_once(spark, folder):
    plan = _plan(R.replay_history(read_raw(spark, folder), read_history(spark, folder), read_loads(spark, folder), check=False))
    assert _exchanges(plan) == 3


def test_dashboard_city_filter_reaches_the_scan(spark, folder):
    plan = D.dashboard_slice_job(spark, folder)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert re.search(r"PushedFilters: \[[^\n]*EqualTo\(city,Port Velmora\)", plan)
    assert "weather_date" not in re.search(r"PushedFilters: \[([^\n]*)\]", plan).group(1)


def test_scans_read_only_needed_columns(spark, folder):
    plan = _plan(L.raw_freshness(read_raw(spark, folder), "2026-03-02 06:00:00", 36.0))
    assert re.search(r"ReadSchema: struct<city:string,ingested_at:timestamp_ntz>", plan)


def test_checks_leave_the_staged_rows_cached_for_the_history(spark, folder):
    staged = quality.rebuild_and_check(new_workspace(spark, "cached"), read_raw(spark, folder).limit(100))["staged"]
    assert staged.storageLevel.useMemory
    staged.unpersist()


def test_staged_rows_spread_over_more_tasks_as_they_grow(spark, folder, monkeypatch):
    monkeypatch.setattr(S, "ROWS_PER_TASK", 10)
    built = quality.rebuild_and_check(new_workspace(spark, "grown"), read_raw(spark, folder).limit(100))
    assert built["staged"].rdd.getNumPartitions() == built["tasks"] == 10
    # The history run brings the open versions to them, and shuffles nothing else.
    plan = _plan(H.apply_snapshot(read_history(spark, folder), built["staged"], "2026-03-02 06:10:00", check=False, tasks=built["tasks"]))
    assert len(re.findall(r"Exchange hashpartitioning\(city#\d+, 10\), REPARTITION_BY_NUM", plan.split("InMemoryRelation")[0])) == 1
    assert not re.search(r"hashpartitioning[^\n]*ENSURE_REQUIREMENTS", plan)
    built["staged"].unpersist()


def test_temperature_model_reads_no_other_measures(spark, folder):
    plan = _plan(models.observed_temperatures(spark, folder))
    assert "temperature_mean" in plan and not re.search(r"ReadSchema: [^\n]*(precipitation|wind|latitude)", plan)


def test_classifier_trains_on_cached_examples(spark, folder, monkeypatch):
    train, seen = models.Mo.train_dry_day_classifier, []
    monkeypatch.setattr(models.Mo, "train_dry_day_classifier", lambda rows: seen.append((rows, rows.storageLevel.useMemory)) or train(rows))
    models.dry_day_classifier_job(spark, folder)
    rows, cached = seen[0]
    assert cached and not rows.storageLevel.useMemory


def test_rows_in_parts_are_written_without_another_shuffle(spark):
    table = PartedTable(new_workspace(spark, "parts"), "numbers", spark.createDataFrame([], "city string, n int").schema, by_city(4))
    rows = spark.createDataFrame([(f"city {i}", i) for i in range(20)], "city string, n int").coalesce(1)
    found = table.replace(rows, gather=False)
    assert sorted(found.collect()) == sorted(rows.collect())
    assert len(found.inputFiles()) == len(table.folders())
