"""Properties over small generated tables (values are random, made up for the tests)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meteoloom import schemas
from meteoloom.operators import history as H
from meteoloom.operators import loads as L
from meteoloom.operators import metrics as M
from meteoloom.operators import staging as S
from meteoloom.operators import summary as Y

D0 = dt.date(2026, 1, 1)
T0 = dt.datetime(2026, 1, 10, 6, 0)

values = st.one_of(st.none(), st.floats(min_value=-30, max_value=40, allow_nan=False).map(lambda x: round(x, 1)))
rain = st.one_of(st.none(), st.sampled_from([0.0, 0.5, 1.0, 2.3, 10.0]))
row = st.tuples(
    st.sampled_from(["A", "B", "b", "B "]),
    st.integers(0, 40),
    values,
    values,
    values,
    rain,
    st.one_of(st.none(), st.booleans()),
    st.integers(0, 3),
)
tables = st.lists(row, min_size=1, max_size=60)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def to_raw(spark, rows):
    data = [
        (c, 1.0, 2.0, D0 + dt.timedelta(d), mx, mn, mean, r, None, None, fc, T0 + dt.timedelta(hours=h))
        for c, d, mx, mn, mean, r, fc, h in rows
    ]
    return spark.createDataFrame(data, schemas.RAW)


def canon(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


@SETTINGS
@given(tables)
def test_metrics_do_not_depend_on_row_order_or_partitions(spark, rows):
    # Rows that tie on the load time for one key differ only where the pick is
    # free; drop such ties so the comparison is exact.
    seen, unique = set(), []
    for r in rows:
        if (r[0], r[1], r[7]) not in seen:
            seen.add((r[0], r[1], r[7]))
            unique.append(r)
    a = to_raw(spark, unique)
    b = to_raw(spark, list(reversed(unique))).repartition(5)
    assert canon(M.daily_metrics(S.stage(a))) == canon(M.daily_metrics(S.stage(b)))
    assert canon(Y.location_summary(M.daily_metrics(S.stage(a)))) == canon(
        Y.location_summary(M.daily_metrics(S.stage(b)))
    )


@SETTINGS
@given(tables, tables)
def test_upsert_twice_equals_once(spark, target_rows, load_rows):
    target = to_raw(spark, target_rows)
    # One load time per generated load, and one row per key within it.
    by_key = {}
    for r in load_rows:
        by_key[(r[0], r[1])] = r[:7] + (0,)
    loads = to_raw(spark, list(by_key.values()))
    once = L.upsert_loads(target, loads)
    once_rows = canon(once)
    twice = L.upsert_loads(spark.createDataFrame(once_rows, schemas.RAW), loads)
    assert canon(twice) == once_rows
    assert len({(r[0], r[3]) for r in once_rows}) == len({(r[0], r[1]) for r in target_rows} | set(by_key))


@SETTINGS
@given(tables)
def test_repeated_snapshot_adds_nothing_and_keeps_one_open_version(spark, rows):
    staged = S.stage(to_raw(spark, rows))
    empty = spark.createDataFrame([], schemas.HISTORY)
    first = spark.createDataFrame(H.apply_snapshot(empty, staged, "2026-02-01 00:00:00").collect(), schemas.HISTORY)
    second = H.apply_snapshot(first, staged, "2026-02-02 00:00:00")
    assert canon(second) == canon(first)
    opens = [r.weather_id for r in first.collect() if r.valid_to is None]
    assert len(opens) == len(set(opens)) == staged.count()


@SETTINGS
@given(
    st.lists(st.sampled_from([0.0, 0.0, 0.0, 0.5, 3.0]), min_size=5, max_size=70),
    st.integers(0, 69),
    st.lists(st.sampled_from([0.0, 4.0]), min_size=0, max_size=10),
)
def test_tail_recompute_equals_full_recompute(spark, rains, cut, new_rains):
    from meteoloom.operators import tails as T

    # One city's series; days from ``cut`` on are replaced by a load, whose
    # rains are made up here, and the rest stays.
    cut = min(cut, len(rains) - 1)
    base_rows = [("A", 1.0, 2.0, D0 + dt.timedelta(i), 20.0, 10.0, 15.0 + i % 7, r, None, None, False, T0)
                 for i, r in enumerate(rains)]
    new_rows = [("A", 1.0, 2.0, D0 + dt.timedelta(cut + i), 20.0, 10.0, 12.0, r, None, None, i > 3, T0)
                for i, r in enumerate(new_rains)]
    after = [r for r in base_rows if r[3] < D0 + dt.timedelta(cut)] + new_rows
    full = M.daily_metrics(S.stage(spark.createDataFrame(after, schemas.RAW)))
    base = M.daily_metrics(S.stage(spark.createDataFrame(base_rows, schemas.RAW)))
    bounds = spark.createDataFrame([("A", D0 + dt.timedelta(cut))], "city string, _from date")
    context, carry = T.head_context(base, bounds)
    tail_staged = S.stage(spark.createDataFrame(new_rows, schemas.RAW)) if new_rows else S.stage(
        spark.createDataFrame([], schemas.RAW)
    )
    tail = T.tail_metrics(context, carry, tail_staged, ("city",))
    want = [r for r in canon(full) if r[4] >= D0 + dt.timedelta(cut)]
    assert canon(tail.select(*schemas.METRICS_COLUMNS)) == want
