"""Hand-worked cases on tiny tables built here (location names and values are
made up for the tests). Each case pins one rule that is easy to get wrong."""

import datetime as dt
import json

import pytest

from meteoloom import schemas
from meteoloom.operators import checks as C
from meteoloom.operators import history as H
from meteoloom.operators import loads as L
from meteoloom.operators import metrics as M
from meteoloom.operators import replay as R
from meteoloom.operators import staging as S
from meteoloom.operators import summary as Y
from meteoloom.sources.fetch import fetch_payloads

D0 = dt.date(2026, 1, 1)
T1 = dt.datetime(2026, 1, 10, 6, 0)
T2 = dt.datetime(2026, 1, 11, 6, 0)


def _f(x):
    return None if x is None else float(x)


def raw_row(city, day, mx=None, mn=None, mean=None, rain=None, hours=None, wind=None, fc=False, at=T1, lat=1.0, lon=2.0):
    return (city, lat, lon, day, _f(mx), _f(mn), _f(mean), _f(rain), _f(hours), _f(wind), fc, at)


def raw_df(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW)


# ------------------------------------------------------------ staging


def test_staging_filters_before_it_picks_the_newest(spark):
    d = [D0 + dt.timedelta(days=i) for i in range(5)]
    rows = [
        raw_row("A", d[0], 20, 10, 14, 2.0, at=T1),
        raw_row("A", d[0], 21, 11, 16, 0.5, at=T2),
        raw_row("A", d[1], 20, 11, None, None),
        raw_row("A", d[2], 20, None, None, 1.0),
        raw_row("A", d[3], None, None, 12, 1.0),
        raw_row("A", d[4], 18, 8, 13, 0.0, at=T1),
        raw_row("A", d[4], None, None, None, 9.0, at=T2),
    ]
    got = {r.weather_date: r for r in S.stage(raw_df(spark, rows)).collect()}
    assert set(got) == {d[0], d[1], d[3], d[4]}
    assert got[d[0]].weather_id == "A|2026-01-01" and got[d[0]].temperature_mean == 16
    assert got[d[1]].temperature_mean == 15.5 and got[d[1]].precipitation_mm == 0.0
    assert got[d[4]].temperature_mean == 13  # the newer row has no temperature
    metrics = {r.weather_date: r for r in M.daily_metrics(S.stage(raw_df(spark, rows))).collect()}
    assert metrics[d[3]].diurnal_range is None


def test_city_names_are_exact_keys(spark):
    # Composed and decomposed forms of one name, and a lower-case spelling with a trailing space.
    rows = [
        raw_row("\u00c5lesund", D0, mean=1.0),
        raw_row("A\u030alesund", D0, mean=2.0),
        raw_row("\u00e5lesund ", D0, mean=3.0),
    ]
    got = S.stage(raw_df(spark, rows)).collect()
    assert len(got) == 3


# ------------------------------------------------------------ windows


def test_rolling_windows_count_rows_and_include_forecasts(spark):
    # Dates have a gap after row 4 and rows 7-8 are forecasts; results must not care.
    days = [D0, D0 + dt.timedelta(1), D0 + dt.timedelta(2), D0 + dt.timedelta(3), D0 + dt.timedelta(9),
            D0 + dt.timedelta(10), D0 + dt.timedelta(11), D0 + dt.timedelta(12)]
    means = [10, 12, 14, 16, 18, 20, 22, 24]
    rains = [0, 0.9, 1.0, 0, None, 5.0, 2.0, 0.2]
    rows = [raw_row("A", d, mean=m, rain=r, fc=i >= 6) for i, (d, m, r) in enumerate(zip(days, means, rains))]
    got = sorted(M.daily_metrics(S.stage(raw_df(spark, rows))).collect(), key=lambda r: r.weather_date)
    assert [r.temp_ma_3d for r in got] == [10, 11, 12, 14, 16, 18, 20, 22]
    assert [r.temp_ma_7d for r in got] == [10, 11, 12, 13, 14, 15, 16, 18]
    assert [r.rainfall_7d_mm for r in got] == [0, 0.9, 1.9, 1.9, 1.9, 6.9, 8.9, 9.1]
    assert [r.is_dry_day for r in got] == [1, 1, 0, 1, 1, 0, 0, 1]
    assert [r.dry_spell_length_days for r in got] == [1, 2, 0, 1, 2, 0, 0, 1]
    assert [r.data_type for r in got][-2:] == ["Forecast", "Forecast"]


@pytest.mark.parametrize(
    "last,anomaly,z,label",
    [
        (13, 3.0, 2.89, "Much warmer than normal"),
        (11, 1.0, 0.96, "Warmer than normal"),
        (10.996, 1.0, 0.96, "Near normal"),
        (9, -1.0, -0.96, "Cooler than normal"),
        (7, -3.0, -2.89, "Much cooler than normal"),
    ],
)
def test_anomaly_bands_use_the_unrounded_difference(spark, last, anomaly, z, label):
    means = [9 if i % 2 == 0 else 11 for i in range(14)] + [last]
    rows = [raw_row("A", D0 + dt.timedelta(i), mean=m) for i, m in enumerate(means)]
    got = sorted(M.daily_metrics(S.stage(raw_df(spark, rows))).collect(), key=lambda r: r.weather_date)
    assert all(r.temp_anomaly is None and r.temp_anomaly_label is None for r in got[:14])
    assert (got[14].temp_anomaly, got[14].temp_anomaly_zscore, got[14].temp_anomaly_label) == (anomaly, z, label)


def test_flat_baseline_gives_no_zscore_but_a_label(spark):
    rows = [raw_row("A", D0 + dt.timedelta(i), mean=10.0) for i in range(14)] + [
        raw_row("A", D0 + dt.timedelta(14), mean=12.0)
    ]
    last = max(M.daily_metrics(S.stage(raw_df(spark, rows))).collect(), key=lambda r: r.weather_date)
    assert (last.temp_anomaly, last.temp_anomaly_zscore, last.temp_anomaly_label) == (2.0, None, "Warmer than normal")


def test_rounding_takes_nine_decimals_then_halves_away_from_zero(spark):
    rows = [raw_row("A", D0, mean=1.005), raw_row("A", D0 + dt.timedelta(1), mean=-1.015)]
    got = sorted(M.moving_averages(S.stage(raw_df(spark, rows))).collect(), key=lambda r: r.weather_date)
    assert got[0].temp_ma_3d == 1.01  # the double 1.005 is 1.00499999...; 9 decimals first
    assert got[1].temp_ma_3d == -0.01  # (1.005 - 1.015) / 2 = -0.005 -> away from zero


# ------------------------------------------------------------ summary


def _forty_two_days(spark, city="A"):
    rows = []
    for i in range(1, 43):
        fc = i > 40
        rain = {41: 2.0, 42: 3.5}.get(i, 0.0)
        rows.append(raw_row(city, D0 + dt.timedelta(i - 1), mx=i + 5, mn=i - 5, mean=i, rain=rain, fc=fc))
    return rows


def test_summary_is_anchored_on_the_latest_observed_day(spark):
    rows = _forty_two_days(spark) + [
        raw_row("OnlyForecast", D0, mean=1.0, fc=True),
        raw_row("NullFlag", D0, mean=1.0, fc=None),
        raw_row("OnlyObserved", D0, mean=5.0),
    ]
    got = {r.city: r for r in Y.location_summary(M.daily_metrics(S.stage(raw_df(spark, rows)))).collect()}
    assert set(got) == {"A", "OnlyObserved"}
    a = got["A"]
    assert a.latest_observed_date == dt.date(2026, 2, 9)
    assert (a.latest_temp_mean, a.latest_temp_ma_7d, a.latest_temp_anomaly) == (40, 37, 15.5)
    assert a.latest_temp_anomaly_label == "Much warmer than normal" and a.current_dry_spell_days == 40
    assert (a.avg_temp_30d, a.max_temp_30d, a.min_temp_30d, a.total_rain_30d_mm) == (25.5, 45, 6, 0)
    assert (a.dry_days_30d, a.longest_dry_spell_30d) == (30, 40)
    assert (a.forecast_avg_temp, a.forecast_max_temp, a.forecast_total_rain_mm) == (41.5, 47, 5.5)
    o = got["OnlyObserved"]
    assert (o.forecast_avg_temp, o.forecast_max_temp, o.forecast_total_rain_mm) == (None, None, None)


def test_stale_forecast_rows_count_in_the_outlook(spark):
    rows = [raw_row("A", D0, mean=1.0, fc=True), raw_row("A", D0 + dt.timedelta(1), mean=3.0)]
    got = Y.location_summary(M.daily_metrics(S.stage(raw_df(spark, rows)))).collect()[0]
    assert got.forecast_avg_temp == 1.0


def test_longest_dry_spell_prefers_the_earliest_of_equals(spark):
    rains = [0, 0, 5, 0, 0, 5, 0]
    rows = [raw_row("A", D0 + dt.timedelta(i * (2 if i >= 3 else 1)), mean=1.0, rain=r) for i, r in enumerate(rains)]
    got = Y.longest_dry_spells(M.daily_metrics(S.stage(raw_df(spark, rows)))).collect()[0]
    assert (got.longest_spell_rows, got.spell_start, got.spell_end, got.spell_days) == (2, D0, D0 + dt.timedelta(1), 2)


# ------------------------------------------------------------ upsert


def _means(rows):
    return sorted((r.weather_date, r.temperature_mean) for r in rows)


def test_upsert_overwrites_with_nulls_inserts_and_keeps(spark):
    d1, d2, d3 = D0, D0 + dt.timedelta(1), D0 + dt.timedelta(2)
    target = raw_df(spark, [raw_row("A", d1, mean=10.0), raw_row("A", d2, mean=11.0), raw_row("A", d2, mean=11.0)])
    batch = raw_df(spark, [raw_row("A", d2, mean=None, at=T2), raw_row("A", d3, mean=12.0, at=T2)])
    once = L.upsert_loads(target, batch).collect()
    assert _means(once) == [(d1, 10.0), (d2, None), (d2, None), (d3, 12.0)]
    twice = L.upsert_loads(raw_df(spark, [tuple(r) for r in once]), batch).collect()
    assert _means(twice) == _means(once)
    empty = L.upsert_loads(target, raw_df(spark, [])).collect()
    assert _means(empty) == _means(target.collect())


def test_later_load_wins_whatever_the_row_order(spark):
    target = raw_df(spark, [raw_row("A", D0, mean=1.0)])
    batch = raw_df(spark, [raw_row("A", D0, mean=3.0, at=T2), raw_row("A", D0, mean=2.0, at=T1)])
    assert _means(L.upsert_loads(target, batch).collect()) == [(D0, 3.0)]


def test_conflicting_rows_in_one_load_fail(spark):
    target = raw_df(spark, [raw_row("A", D0, mean=1.0)])
    batch = raw_df(spark, [raw_row("A", D0, mean=3.0, at=T1), raw_row("A", D0, mean=4.0, at=T1)])
    with pytest.raises(Exception, match="two different rows"):
        L.upsert_loads(target, batch).collect()


def test_null_key_fails_the_batch(spark):
    from meteoloom.sources.tables import conform_batch

    batch = raw_df(spark, [raw_row(None, D0, mean=1.0)])
    with pytest.raises(Exception, match="NULL city"):
        conform_batch(batch).collect()


# ------------------------------------------------------------ history


def _staged(spark, **kw):
    base = dict(mx=20.0, mn=10.0, mean=10.0, rain=0.0, hours=1.0, wind=5.0, fc=True)
    base.update(kw)
    return S.stage(raw_df(spark, [raw_row("A", D0, **base)]))


def test_history_tracks_only_the_six_columns(spark):
    runs = [
        ("2026-01-01 06:10:00", {}),
        ("2026-01-02 06:10:00", {"hours": 7.0, "at": T2}),
        ("2026-01-03 06:10:00", {"mean": 11.0}),
        ("2026-01-04 06:10:00", {"mean": 11.0, "wind": None}),
        ("2026-01-05 06:10:00", {"mean": 11.0, "wind": None, "fc": False}),
    ]
    hist = spark.createDataFrame([], schemas.HISTORY)
    counts = []
    for ts, change in runs:
        hist = spark.createDataFrame(H.apply_snapshot(hist, _staged(spark, **change), ts).collect(), schemas.HISTORY)
        counts.append(hist.count())
    assert counts == [1, 1, 2, 3, 4]
    rows = sorted(hist.collect(), key=lambda r: r.valid_from)
    assert rows[0].precipitation_hours == 1.0  # stale untracked column kept
    assert [r.valid_to for r in rows[:-1]] == [r.valid_from for r in rows[1:]]
    assert rows[-1].valid_to is None
    # A key absent from the staged rows stays open.
    empty = S.stage(raw_df(spark, []))
    assert H.apply_snapshot(hist, empty, "2026-01-06 06:10:00").count() == 4


def test_snapshot_rejects_a_run_time_not_after_the_history(spark):
    hist = H.apply_snapshot(spark.createDataFrame([], schemas.HISTORY), _staged(spark), "2026-01-02 00:00:00")
    hist = spark.createDataFrame(hist.collect(), schemas.HISTORY)
    with pytest.raises(ValueError):
        H.apply_snapshot(hist, _staged(spark, mean=12.0), "2026-01-01 00:00:00")


def test_replay_equals_one_run_per_load(spark):
    raw = raw_df(spark, [raw_row("A", D0, mean=10.0, at=dt.datetime(2025, 12, 31))])
    loads = raw_df(spark, [
        raw_row("A", D0, mean=11.0, at=T1),
        raw_row("A", D0, mean=11.0, at=T1 + dt.timedelta(hours=1)),
        raw_row("A", D0, mean=None, at=T1 + dt.timedelta(hours=2)),  # unusable: no staged row then
        raw_row("A", D0, mean=12.0, at=T2),
    ])
    hist = spark.createDataFrame([], schemas.HISTORY)
    got = sorted(R.replay_history(raw, hist, loads).collect(), key=lambda r: r.valid_from)
    assert [(r.temperature_mean, r.valid_from, r.valid_to) for r in got] == [
        (11.0, T1, T2),
        (12.0, T2, None),
    ]


# ------------------------------------------------------------ checks


def test_checks_fire_on_bad_rows_and_pass_on_edges(spark):
    staged = spark.createDataFrame(
        [("x", "A", D0, 10.0, 0.0, 11.0, 10.0), ("x", "A", D0, 10.0, 0.0, 10.0, 10.0),
         (None, "A", D0, 10.0, 0.0, None, 5.0), (None, "", D0, 10.0, 0.0, 1.0, None)],
        "weather_id string, city string, weather_date date, temperature_mean double, precipitation_mm double, "
        "temperature_min double, temperature_max double",
    )
    metrics = spark.createDataFrame(
        [("m1", "A", "observed", -0.1, 1, 0.0), ("m2", "A", None, 0.0, -1, 0.0),
         ("m3", "A", "Observed", 5.0, 0, 4.98), ("m4", "A", "Forecast", 5.004, 0, 5.0)],
        "weather_id string, city string, data_type string, precipitation_mm double, "
        "dry_spell_length_days bigint, rainfall_7d_mm double",
    )
    summary = spark.createDataFrame([("A",), ("A",), (None,)], "city string")
    tables = {"staged": staged, "metrics": metrics, "summary": summary}
    assert {(r.target, r.value, r.occurrences) for r in C.check_unique(tables).collect()} == {
        ("staged", "x", 2), ("summary", "A", 2)
    }
    nulls = {(r.target, r.column_name): r.null_rows for r in C.check_not_null(tables).collect()}
    assert len(nulls) == 9 and nulls[("staged", "weather_id")] == 2 and nulls[("staged", "city")] == 0
    assert [(r.value, r.rows) for r in C.check_accepted(metrics).collect()] == [("observed", 1)]
    assert [r.weather_id for r in C.check_min_max(staged).collect()] == ["x"]
    assert sorted(r.weather_id for r in C.check_metric_ranges(metrics).collect()) == ["m1", "m2", "m3"]
    report = {(r.target, r.check_name): r.failures for r in C.run_checks(staged, metrics, summary).collect()}
    assert len(report) == 15
    assert report[("staged", "unique_weather_id")] == 1 and report[("metrics", "metric_ranges")] == 3
    assert report[("metrics", "accepted_data_type")] == 1 and report[("summary", "not_null_city")] == 1


def test_history_integrity_finds_overlaps_without_pairs(spark):
    def ts(h):
        return dt.datetime(2026, 1, 1, h)

    rows = [
        ("k1", ts(1), ts(3)), ("k1", ts(2), None),      # overlap
        ("k2", ts(1), ts(2)), ("k2", ts(2), None),      # clean
        ("k3", ts(1), None), ("k3", ts(5), None),       # two open, overlap
        ("k4", ts(3), ts(3)), ("k4", ts(3), None),      # empty interval, no overlap
    ]
    hist = spark.createDataFrame(
        [(k, "A", 0.0, 0.0, D0, None, None, 1.0, 0.0, 0.0, None, True, ts(0), "id", f, f, t) for k, f, t in rows],
        schemas.HISTORY,
    )
    got = {(r.weather_id, r.problem) for r in C.check_history_integrity(hist).collect()}
    assert got == {("k1", "overlap"), ("k3", "several_open"), ("k3", "overlap"), ("k4", "bad_interval")}


# ------------------------------------------------------------ payloads


def _body(offset=None, **arrays):
    # A made-up API response body for the test.
    daily = {"time": ["2026-01-09", "2026-01-10", "2026-01-11"]}
    for v in schemas.API_DAILY_VARIABLES:
        daily[v] = [1.0, None, 3.0]
    daily.update(arrays)
    body = {"daily": daily}
    if offset is not None:
        body["utc_offset_seconds"] = offset
    return json.dumps(body)


# ------------------------------------------------------------ locations


def test_location_list_reads_json_or_falls_back_to_defaults(spark, tmp_path):
    from meteoloom.operators import locations as N

    # A made-up location list for the test, in the JSON array form.
    path = tmp_path / "locations.json"
    path.write_text(json.dumps([
        {"city": "Harbor Point", "latitude": 10.5, "longitude": -20.25},
        {"city": "Harbor Point", "latitude": 10.5, "longitude": -20.25},
        {"city": "Null Coords", "latitude": None, "longitude": None},
    ]))
    got = N.read_locations(spark, str(path))
    assert got.schema == schemas.LOCATIONS
    requests = N.build_requests(got).collect()
    assert len(requests) == 3  # repeated entries are each fetched
    assert requests[0].daily_vars == ",".join(schemas.API_DAILY_VARIABLES)
    assert (requests[0].past_days, requests[0].forecast_days, requests[0].timezone) == (92, 16, "auto")
    defaults = N.read_locations(spark).collect()
    assert len(defaults) == 2 and all(r.latitude is not None for r in defaults)


def test_forecast_bias_window_hangs_on_each_citys_own_days(spark):
    day = lambda d: dt.date(2026, 1, d)
    rows = []
    for city, errors in {"A": {1: 9.0, 8: 1.0, 14: 0.5}, "B": {2: -0.4, 3: -0.6}}.items():
        for d, error in errors.items():
            issued = dt.datetime(2026, 1, d) - dt.timedelta(days=2)
            rows.append(raw_row(city, day(d), mean=10.0 + error, fc=True, at=issued))
            rows.append(raw_row(city, day(d), mean=90.0, fc=True, at=issued - dt.timedelta(days=2)))
            rows.append(raw_row(city, day(d), mean=10.0, at=issued + dt.timedelta(days=5)))
    found = L.forecast_bias_alerts(raw_df(spark, rows + rows[:3])).collect()
    assert {r["city"]: tuple(r)[1:] for r in found} == {"A": (day(14), 2, 0.75, True), "B": (day(3), 2, -0.5, False)}


def test_stale_by_half_a_second(spark):
    rows = [raw_row("A", dt.date(2026, 1, 1), mean=1.0, at=dt.datetime(2026, 1, 1, 11, 59, 59, 500_000))]
    assert L.raw_freshness(raw_df(spark, rows), "2026-01-03 00:00:00", 36.0).first()["is_stale"]


def test_failed_requests_are_sent_again(spark):
    def transport(row: dict) -> tuple[int, str]:
        row["tries"] = row.get("tries", 0) + 1
        return (200, "{}") if row["tries"] > row["failures"] else (503, "busy")

    requests = spark.createDataFrame([("A", 1.0, 2.0, 0), ("B", 1.0, 2.0, 2), ("C", 1.0, 2.0, 3)], "city string, latitude double, longitude double, failures int")
    found = fetch_payloads(requests, "2026-01-01 06:00:00.7", transport).collect()
    assert {r["city"]: r["status"] for r in found} == {"A": 200, "B": 200, "C": 503}
    assert {r["fetched_at"] for r in found} == {dt.datetime(2026, 1, 1, 6)}
