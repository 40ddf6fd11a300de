"""History jobs: change detection, one snapshot run, the gated transform run,
point-in-time reads and forecast-to-observed flips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoloom import schemas
from meteoloom.operators import history as H
from meteoloom.operators import staging as S
from meteoloom.plans.quality import rebuild_and_check
from meteoloom.sources.publish import Warehouse, new_workspace
from meteoloom.sources.tables import read_history, read_raw

SNAPSHOT_RUN_TS = "2026-03-02 06:10:00"
AS_OF = "2026-02-15 12:00:00"
RANGES_DAY = "2026-03-01"

_TRACKED_SAME = " and ".join(
    f"o.{c} is not distinct from s.{c}"
    for c in ["temperature_max", "temperature_min", "temperature_mean", "precipitation_mm", "wind_speed_max_kmh", "is_forecast"]
)

# These two read the staged rows as a table named ``staged``.
DETECT_CHANGES_SQL = f"""
with o as (select * from forecast_snapshot where valid_to is null)
select s.weather_id,
  case when count(o.weather_id) = 0 then 'new'
       when bool_or(not ({_TRACKED_SAME})) then 'changed'
       else 'unchanged' end as change,
  cast(count(o.weather_id) as bigint) as open_versions
from staged s left join o on s.weather_id = o.weather_id
group by s.weather_id
"""

HISTORY_AS_OF_SQL = f"""
select * from forecast_snapshot
where valid_from <= timestamp '{AS_OF}' and (valid_to is null or timestamp '{AS_OF}' < valid_to)
"""

FORECAST_RANGES_SQL = f"""
with h as (select * from forecast_snapshot
           qualify count(*) over (partition by weather_id) = count(distinct valid_from) over (partition by weather_id)),
days as (select cast(d as date) as day from generate_series(timestamp '2015-01-01', timestamp '{RANGES_DAY}', interval 1 day) t(d)),
k as (select h.*, day, weather_date - day as lead_days from h join days
      on valid_from <= day + interval 12 hour and (valid_to is null or day + interval 12 hour < valid_to) and day <= weather_date
      qualify row_number() over (partition by weather_id, day order by valid_from desc) = 1),
o as (select weather_id, arg_max_null(temperature_mean, valid_from) as o from h where not is_forecast group by all),
q as (select lead_days, count(*) as n, quantile_disc(e, 0.1) as low, quantile_disc(e, 0.9) as high
      from (select lead_days, round(o - temperature_mean, 9) as e from k join o using (weather_id) where is_forecast and day < date '{RANGES_DAY}')
      where e is not null group by all)
select weather_id, city, weather_date, cast(lead_days as integer) as lead_days, temperature_mean as forecast_mean,
  round(cast(temperature_mean + low as decimal(28, 9)), 2)::double as low_mean,
  round(cast(temperature_mean + high as decimal(28, 9)), 2)::double as high_mean, coalesce(n, 0) as past_errors
from k left join q using (lead_days) where is_forecast and day = date '{RANGES_DAY}'
"""

SNAPSHOT_HISTORY_SQL = f"""
with o as (select * from forecast_snapshot where valid_to is null),
cmp as (
  select s.weather_id, count(o.weather_id) as n_open, bool_or(not ({_TRACKED_SAME})) as differs
  from staged s left join o on s.weather_id = o.weather_id group by s.weather_id
),
ch as (select weather_id from cmp where n_open = 0 or differs)
select h.* replace (
  case when h.valid_to is null and h.weather_id in (select weather_id from ch)
       then timestamp '{SNAPSHOT_RUN_TS}' else h.valid_to end as valid_to)
from forecast_snapshot h
union all
select s.*, md5(s.weather_id || '|' || '{SNAPSHOT_RUN_TS}') as scd_id,
  timestamp '{SNAPSHOT_RUN_TS}' as updated_at, timestamp '{SNAPSHOT_RUN_TS}' as valid_from,
  cast(null as timestamp) as valid_to
from staged s where s.weather_id in (select weather_id from ch)
"""

REPAIR_HISTORY_SQL = f"""
with kept as (
  select * from forecast_snapshot where valid_to is null or valid_to > valid_from
  qualify row_number() over (partition by weather_id, valid_from
    order by coalesce(valid_to, timestamp '9999-12-31') desc, {", ".join(f"{c} nulls first" for c in schemas.HISTORY_COLUMNS)}) = 1
),
followed as (select *, lead(valid_from) over (partition by weather_id order by valid_from) as next_start from kept)
select * exclude (next_start) replace (
  case when coalesce(valid_to, timestamp '9999-12-31') > next_start then next_start else valid_to end as valid_to)
from followed
"""

FORECAST_TO_OBSERVED_FLIPS_SQL = """
with v as (
  select *,
    count(*) over (partition by weather_id, valid_from) as same_start,
    count(*) filter (where is_forecast) over (partition by weather_id order by valid_from
      rows between unbounded preceding and 1 preceding) as fc_before,
    last_value(case when is_forecast then temperature_mean end ignore nulls) over (
      partition by weather_id order by valid_from rows between unbounded preceding and 1 preceding) as last_fc
  from forecast_snapshot
),
bad as (select distinct weather_id from v where same_start > 1)
select weather_id, city, weather_date, valid_from as flipped_at, cast(fc_before as bigint) as forecast_versions,
  last_fc as last_forecast_mean, temperature_mean as observed_mean, temperature_mean - last_fc as forecast_error
from v
where not is_forecast and fc_before > 0 and weather_id not in (select weather_id from bad)
qualify row_number() over (partition by weather_id order by valid_from) = 1
"""


def detect_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    return H.detect_changes(read_history(spark, folder), S.stage(read_raw(spark, folder)))


def history_as_of_job(spark: SparkSession, folder: str) -> DataFrame:
    return H.history_as_of(read_history(spark, folder), AS_OF)


def forecast_to_observed_flips_job(spark: SparkSession, folder: str) -> DataFrame:
    return H.forecast_to_observed_flips(read_history(spark, folder))


def snapshot_run(wh: Warehouse, history: DataFrame, staged: DataFrame, run_ts: str, tasks: int | None = None) -> DataFrame:
    """One snapshot run: the whole new history, published all or nothing."""
    return wh.publish(H.apply_snapshot(history, staged, run_ts, tasks=tasks), "forecast_history")


def snapshot_history_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = new_workspace(spark, "snapshot_history")
    return snapshot_run(wh, read_history(spark, folder), S.stage(read_raw(spark, folder)), SNAPSHOT_RUN_TS)


def gated_refresh(wh: Warehouse, raw: DataFrame, history: DataFrame, run_ts: str) -> dict[str, DataFrame]:
    """The transform run.

    Rebuild the staged view, metrics and summary; run and record the fifteen
    checks on what was published; extend the history only if all pass. A
    failing check leaves the history as it was, while the rebuilt marts stay
    published (checks run after the rebuild). Only the fifteen check counts
    reach the driver.
    """
    built = rebuild_and_check(wh, raw)
    failed = built["checks"].filter("not passed").count()
    if failed == 0:
        built["history"] = snapshot_run(wh, history, built["staged"], run_ts, built["tasks"])
    else:
        built["history"] = history
    built["staged"].unpersist()
    built["failed_checks"] = failed
    return built


def gated_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = new_workspace(spark, "gated_refresh")
    return gated_refresh(wh, read_raw(spark, folder), read_history(spark, folder), SNAPSHOT_RUN_TS)["history"]


def repair_history(wh: Warehouse, history: DataFrame) -> DataFrame:
    """Mend the versions that interrupted runs left open or overlapping.

    What is removed or cut short goes to ``history_repairs`` first, as it was
    and with the reason. The repaired history is published all or nothing.
    """
    judged = H.judge_versions(history)
    wh.publish(judged.where("repair IS NOT NULL").drop("next_start"), "history_repairs")
    return wh.publish(H.repaired(judged), "forecast_history")


def repair_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return repair_history(new_workspace(spark, "repair_history"), read_history(spark, folder))


def release_blocked_run(wh: Warehouse, raw: DataFrame, history: DataFrame, run_ts: str) -> dict[str, DataFrame]:
    """Repeat a transform run that its checks blocked, without the raw rows that blocked it.

    Rows with a minimum above the maximum or with negative rain move to
    ``raw_set_aside`` with their reasons; all others stay in ``weather_raw``.
    Then the run goes its usual way, checks included, so the history grows
    only if nothing else is wrong.
    """
    judged = S.with_faults(raw)
    wh.publish(judged.where("faults IS NOT NULL"), "raw_set_aside")
    sound = wh.publish(judged.where("faults IS NULL").drop("faults"), "weather_raw")
    return gated_refresh(wh, sound, history, run_ts)


def release_blocked_run_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = new_workspace(spark, "release_blocked_run")
    return release_blocked_run(wh, read_raw(spark, folder), read_history(spark, folder), SNAPSHOT_RUN_TS)["history"]


def forecast_ranges_job(spark: SparkSession, folder: str) -> DataFrame:
    return H.forecast_ranges(read_history(spark, folder), RANGES_DAY)
