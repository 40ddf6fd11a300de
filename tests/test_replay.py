"""Set-based replays against their step-by-step definitions."""

import hashlib

import pandas as pd
import pytest

from meteoloom import schemas
from meteoloom.plans import loads as Lo
from meteoloom.plans import replay as Rp
from tests import weather as W
from tests.helpers import assert_same_rows, duck, rows_of

TRACKED_IDX = [5, 6, 7, 8, 10, 11]  # tracked columns' positions in a staged tuple


def _usable(r):
    return r[6] is not None or (r[4] is not None and r[5] is not None)


def _sort_key(r):
    # Newest first, then the remaining columns descending with NULLs last,
    # the same repeatable tie-break the library uses.
    vals = [r[11], r[1], r[2], r[4], r[5], r[6], r[7], r[8], r[9], r[10]]
    return tuple((v is not None, v if v is not None else 0) for v in vals)


def _staged(rows):
    """Staged tuple of a key from its raw rows, or None."""
    good = [r for r in rows if _usable(r)]
    if not good:
        return None
    r = max(good, key=_sort_key)
    mean = r[6] if r[6] is not None else (r[4] + r[5]) / 2
    wid = f"{r[0]}|{r[3]:%Y-%m-%d}"
    return (wid, r[0], r[1], r[2], r[3], r[4], r[5], mean, r[7] or 0.0, r[8] or 0.0, r[9], r[10], r[11])


def _same(a, b):
    return all(a[i] == b[i] for i in TRACKED_IDX)


def _step_by_step(folder):
    con = duck(folder)
    raw = rows_of(con.execute("select * from weather_raw").df())
    hist = [list(r) for r in rows_of(con.execute("select * from forecast_snapshot").df())]
    loads = rows_of(con.execute("select distinct * from daily_loads").df())
    state = {}
    for r in raw:
        state.setdefault((r[0], r[3]), []).append(r)
    by_load = {}
    for r in loads:
        by_load.setdefault(r[11], []).append(r)
    for run in sorted(by_load):
        for r in by_load[run]:
            key = (r[0], r[3])
            state[key] = [r] * max(len(state.get(key, [])), 1)
        open_by_id = {}
        for h in hist:
            if h[16] is None:
                open_by_id.setdefault(h[0], []).append(h)
        text = f"{run:%Y-%m-%d %H:%M:%S}"
        for rows in state.values():
            s = _staged(rows)
            if s is None:
                continue
            opened = open_by_id.get(s[0], [])
            if opened and all(_same(o, s) for o in opened):
                continue
            for o in opened:
                o[16] = run
            scd = hashlib.md5(f"{s[0]}|{text}".encode()).hexdigest()
            hist.append(list(s) + [scd, run, run, None])
    return [tuple(h) for h in hist]


def test_replay_matches_step_by_step(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    want = sorted(rows_of(pd.DataFrame(_step_by_step(folder))), key=repr)
    got = sorted(rows_of(Rp.replay_snapshot_runs_job(spark, folder).toPandas()), key=repr)
    assert len(got) == len(want)
    assert got == want


def summary_of(raw_df) -> pd.DataFrame:
    """The location summary of a raw table, in plain Python."""
    return W.table(W.summary(W.metrics(W.staged(W.records(raw_df)))), schemas.SUMMARY_COLUMNS)


def test_summary_by_run_matches_per_day_rebuild(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    con = duck(folder)
    days = [d for (d,) in con.execute("select distinct cast(ingested_at as date) from daily_loads order by 1").fetchall()]
    parts = []
    for day in days:
        upsert = Lo.UPSERT_DAILY_SQL.replace(
            "select distinct * from daily_loads",
            f"select distinct * from daily_loads where ingested_at < date '{day}' + interval 1 day",
        )
        raw_d = con.execute(upsert).df()
        summary = summary_of(raw_d)
        summary.insert(0, "as_of_date", pd.Timestamp(day))
        parts.append(summary)
    want = pd.concat(parts, ignore_index=True)
    assert_same_rows(Rp.summary_by_run_job(spark, folder), want)


def test_incremental_refresh_equals_full_rebuild(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    raw_after = duck(folder).execute(Lo.UPSERT_DAILY_SQL).df()
    want = W.table(W.metrics(W.staged(W.records(raw_after))), schemas.METRICS.names)
    assert_same_rows(Rp.incremental_metrics_refresh_job(spark, folder), want)


@pytest.mark.parametrize("job", [Rp.replay_snapshot_runs_job, Rp.summary_by_run_job])
def test_conflicting_load_fails(spark, data_dir, job):
    with pytest.raises(Exception, match="two different rows"):
        job(spark, f"{data_dir}/odd").collect()


def test_tail_refresh_applied_twice_changes_nothing(spark, data_dir):
    from meteoloom.operators import loads as L
    from meteoloom.operators import metrics as M
    from meteoloom.operators import staging as S
    from meteoloom.operators import tails as T
    from meteoloom.sources.tables import conform_batch, read_loads, read_raw

    folder = f"{data_dir}/sf0.001"
    raw, loads = read_raw(spark, folder), conform_batch(read_loads(spark, folder))
    existing = spark.createDataFrame(M.daily_metrics(S.stage(raw)).collect(), M.daily_metrics(S.stage(raw)).schema)
    raw_after = spark.createDataFrame(L.upsert_loads(raw, loads).collect(), raw.schema)
    once = T.refresh_metrics(existing, raw_after, loads)
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = T.refresh_metrics(once, L.upsert_loads(raw_after, loads), loads)
    assert_same_rows(twice, once.toPandas())
    assert_same_rows(once, M.daily_metrics(S.stage(raw_after)).toPandas())
