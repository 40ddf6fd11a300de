"""Repairing a history, releasing blocked runs, fetching in rounds, and daily runs over several processes."""

import datetime
import io
import json
import random
import subprocess
import sys
import urllib.error

import pytest
from pyspark.sql import functions as F

from meteoloom import schemas
from meteoloom.operators import history as H
from meteoloom.operators.checks import check_history_integrity
from meteoloom.operators.locations import build_requests
from meteoloom.plans import history as Hi
from meteoloom.plans import runs as R
from meteoloom.sources import fetch
from meteoloom.sources.publish import Warehouse, new_workspace, workspace_root
from meteoloom.sources.tables import read_history, read_payloads, read_raw
from tests import weather as W
from tests.helpers import assert_same_rows, duck, rows_of

START = datetime.datetime(2026, 1, 1)


def damaged(keys: int) -> list[tuple]:
    """Versions with random starts and ends, made up for the test."""
    draw, out = random.Random(3), []
    for key in range(keys):
        for version in range(draw.randint(1, 6)):
            begin = draw.randrange(8)
            end = draw.choice([None, begin + draw.randint(-2, 6), begin + draw.randint(1, 3)])
            out.append((f"k{key}", f"{key}-{version}", *(None if d is None else START + datetime.timedelta(days=d) for d in (begin, end))))
    return out


def repaired(rows: list[tuple]) -> set[tuple]:
    """Start and end of every version left, key by key."""
    out = set()
    for key in {r[0] for r in rows}:
        longest = {}
        for _, _, begin, end in (r for r in rows if r[0] == key and (r[3] is None or r[3] > r[2])):
            longest[begin] = max(longest.get(begin, begin), end or datetime.datetime.max)
        starts = sorted(longest)
        for begin, following in zip(starts, [*starts[1:], datetime.datetime.max]):
            end = min(longest[begin], following)
            out.add((key, begin, None if end == datetime.datetime.max else end))
    return out


def test_random_damage_is_repaired(spark):
    rows = damaged(300)
    filled = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.HISTORY if f.name not in ("weather_id", "scd_id", "valid_from", "valid_to")]
    history = spark.createDataFrame(rows, "weather_id string, scd_id string, valid_from timestamp_ntz, valid_to timestamp_ntz").select("*", *filled)
    wh = new_workspace(spark, "repair")
    found = Hi.repair_history(wh, history)
    assert {tuple(r) for r in found.select("weather_id", "valid_from", "valid_to").collect()} == repaired(rows)
    assert check_history_integrity(found).count() == 0
    repairs = wh.table("history_repairs")
    assert repairs.where("repair <> 'overlap'").count() == len(rows) - found.count()
    assert repairs.drop("repair").exceptAll(history.select(*repairs.drop("repair").columns)).count() == 0
    assert H.judge_versions(found).where("repair IS NOT NULL").count() == 0


def test_released_run_extends_the_history_without_faulty_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    raw = W.raw_rows(folder)
    faulty = [r for r in raw if (r["precipitation_sum"] or 0) < 0 or (None not in (r["temperature_min"], r["temperature_max"]) and r["temperature_min"] > r["temperature_max"])]
    staged = W.staged([r for r in raw if r not in faulty])
    metrics = W.metrics(staged)
    assert faulty and not any(W.failures(staged, metrics, W.summary(metrics)).values())
    con = duck(folder)
    con.register("staged", W.table(staged, list(staged[0])))
    wh = new_workspace(spark, "release")
    built = Hi.release_blocked_run(wh, read_raw(spark, folder), read_history(spark, folder), Hi.SNAPSHOT_RUN_TS)
    assert_same_rows(built["history"], con.execute(Hi.SNAPSHOT_HISTORY_SQL).df())
    aside, kept = wh.table("raw_set_aside"), wh.table("weather_raw")
    assert aside.count() == len(faulty) and aside.where("size(faults) = 0").count() == 0
    assert kept.union(aside.drop("faults")).exceptAll(read_raw(spark, folder)).count() == 0 and kept.count() + aside.count() == len(raw)


def body(days: int = 2, **changes) -> str:
    daily = {"time": [f"2026-03-{17 + i}" for i in range(days)]} | {v: [1.0 * i for i in range(days)] for v in schemas.API_DAILY_VARIABLES}
    return json.dumps({"utc_offset_seconds": 0, "daily": daily | changes})


def replies(later: tuple[int, str]):
    """Answers made up for the test: Late fails twice, first by status, then by a short array."""

    def call(row: dict) -> tuple[int, str]:
        late = {1: (500, "busy"), 2: (200, body(precipitation_sum=[1.0])), 3: later}
        return late[row["attempt"]] if row["city"] == "Late" else (200, body()) if row["attempt"] == 1 else (500, "asked again")

    return call


def test_transport_turns_answers_and_errors_into_a_status(monkeypatch):
    row = {"latitude": 1.5, "longitude": -2.0, "daily_vars": "a,b", "past_days": 92, "forecast_days": 16, "timezone": "auto",
           "temperature_unit": "celsius", "precipitation_unit": "mm"}
    asked = []

    class Answer(io.BytesIO):
        status = 200

    def urlopen(url, timeout):
        asked.append((url, timeout))
        if len(asked) == 2:
            raise urllib.error.HTTPError(url, 429, "slow down", {}, io.BytesIO(b"wait"))
        if len(asked) == 3:
            raise TimeoutError("too slow")
        return Answer("é".encode())

    monkeypatch.setattr(fetch.urllib.request, "urlopen", urlopen)
    call = fetch.http_transport("https://weather.example/v1", timeout=5)
    assert [call(row) for _ in range(3)] == [(200, "é"), (429, "wait"), (0, '{"error": true, "reason": "too slow"}')]
    assert asked[0] == (
        "https://weather.example/v1?latitude=1.5&longitude=-2.0&daily=a%2Cb&past_days=92&forecast_days=16&timezone=auto"
        "&temperature_unit=celsius&precipitation_unit=mm", 5,
    )


NEXT_PROCESS = """
import sys
from pyspark.sql import SparkSession
from meteoloom.plans.runs import continue_runs
from meteoloom.sources.publish import Warehouse
from meteoloom.sources.tables import read_payloads
root, folder = sys.argv[1:]
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.session.timeZone", "UTC").getOrCreate())
continue_runs(Warehouse(spark, root, "runs"), read_payloads(spark, folder)).count()
"""


def test_a_new_process_continues_where_the_last_one_stopped(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    payloads, whole, parted = read_payloads(spark, folder), new_workspace(spark, "runs"), f"{workspace_root(spark)}/parted-runs"
    first_days = payloads.where("fetched_at < timestamp_ntz '2026-03-18 00:00:00'")
    for wh, days in ((whole, payloads), (Warehouse(spark, parted, "runs_before"), first_days)):
        R.start_runs(wh, read_raw(spark, folder), read_history(spark, folder), Hi.SNAPSHOT_RUN_TS)
        R.continue_runs(wh, days)
    subprocess.run([sys.executable, "-c", NEXT_PROCESS, parted, folder], check=True, timeout=600)
    again = Warehouse(spark, parted, "runs_after")
    for table in ("daily_runs", "weather_raw", "location_summary", "forecast_history"):
        one, other = (sorted(map(str, rows_of(wh.table(table).toPandas()))) for wh in (whole, again))
        assert one == other and one
    runs = whole.table("daily_runs").orderBy("run_at").collect()
    assert len(runs) == payloads.select("fetched_at").distinct().count()
    assert all(r["loaded"] == (not r["load_failures"]) == (r["failed_checks"] is not None) for r in runs)
