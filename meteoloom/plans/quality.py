"""Data-quality jobs: the fifteen checks, history integrity, raw-table health,
and location-list reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoloom.operators import checks as C
from meteoloom.operators import loads as L
from meteoloom.operators import locations as N
from meteoloom.operators import metrics as M
from meteoloom.operators import staging as S
from meteoloom.operators import summary as Y
from meteoloom.sources.publish import Warehouse, new_workspace
from meteoloom.sources.tables import read_history, read_raw, read_table

CHECK_HISTORY_INTEGRITY_SQL = """
with h as (select *, row_number() over () as rid from forecast_snapshot),
k as (
  select weather_id, count(*) as versions,
    count(*) filter (where valid_to is null) as open_n,
    count(*) filter (where valid_to <= valid_from) as bad_n
  from h group by weather_id
),
ov as (
  select distinct a.weather_id from h a join h b
    on a.weather_id = b.weather_id and a.rid < b.rid
  where (a.valid_to is null or a.valid_to > a.valid_from)
    and (b.valid_to is null or b.valid_to > b.valid_from)
    and a.valid_from < coalesce(b.valid_to, timestamp '9999-12-31')
    and b.valid_from < coalesce(a.valid_to, timestamp '9999-12-31')
)
select weather_id, 'several_open' as problem, cast(versions as bigint) as versions from k where open_n > 1
union all select weather_id, 'bad_interval', versions from k where bad_n > 0
union all select k.weather_id, 'overlap', versions from k join ov using (weather_id)
"""

FRESHNESS_AS_OF = "2026-03-02 06:00:00"
FRESHNESS_MAX_AGE_HOURS = 36.0

RAW_FRESHNESS_SQL = """
select city, max(ingested_at) as last_ingested_at,
  (epoch(timestamp '2026-03-02 06:00:00') - epoch(max(ingested_at))) / 3600.0 as age_hours,
  (epoch(timestamp '2026-03-02 06:00:00') - epoch(max(ingested_at))) / 3600.0 > 36 as is_stale
from weather_raw group by city
"""

RAW_DUPLICATE_KEYS_SQL = """
with k as (select city, weather_date, count(*) as n from weather_raw group by all having count(*) > 1),
d as (select distinct * from weather_raw),
dk as (select city, weather_date, count(*) as distinct_rows, max(ingested_at) as mx from d group by all),
lt as (
  select d.city, d.weather_date, count(*) as at_max from d join dk using (city, weather_date)
  where d.ingested_at = dk.mx group by all
)
select k.city, k.weather_date, cast(k.n as bigint) as row_count,
  cast(dk.distinct_rows as bigint) as distinct_rows, lt.at_max >= 2 as latest_tied
from k join dk using (city, weather_date) join lt using (city, weather_date)
"""

LOCATION_CONFLICTS_SQL = """
select city, count(*) as entries,
  count(distinct coalesce(cast(latitude as varchar), 'null') || ',' || coalesce(cast(longitude as varchar), 'null')) as places
from locations group by city having count(*) > 1
"""

LOCATION_NAME_VARIANTS_SQL = """
with n as (select distinct city from locations)
select lower(trim(nfc_normalize(city))) as canonical, count(*) as names, list_sort(list(city)) as variants
from n group by 1 having count(*) > 1
"""


def _rebuilt(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    staged = S.stage(read_raw(spark, folder))
    metrics = M.daily_metrics(staged)
    return {"staged": staged, "metrics": metrics, "summary": Y.location_summary(metrics)}


def check_unique_job(spark: SparkSession, folder: str) -> DataFrame:
    return C.check_unique(_rebuilt(spark, folder))


def check_not_null_job(spark: SparkSession, folder: str) -> DataFrame:
    return C.check_not_null(_rebuilt(spark, folder))


def check_accepted_job(spark: SparkSession, folder: str) -> DataFrame:
    return C.check_accepted(_rebuilt(spark, folder)["metrics"])


def check_min_max_job(spark: SparkSession, folder: str) -> DataFrame:
    return C.check_min_max(_rebuilt(spark, folder)["staged"])


def check_metric_ranges_job(spark: SparkSession, folder: str) -> DataFrame:
    return C.check_metric_ranges(_rebuilt(spark, folder)["metrics"])


def rebuild_and_check(wh: Warehouse, raw: DataFrame) -> dict[str, DataFrame]:
    """The transform run's first half: staged view, published marts, recorded checks.

    Each check reads the table it is about: the staged view, and the metrics
    and summary as published, so the windows run once. The check results are
    published too. The staged rows stay cached, because a history run reads them
    next, with ``tasks``; the caller calls ``unpersist`` on them in the end.
    """
    tasks = S.tasks_for(raw)
    staged = wh.view(S.stage(raw, tasks=tasks), "staged_weather").persist()
    metrics = wh.publish(M.daily_metrics(staged), "daily_metrics")
    summary = wh.publish(Y.location_summary(metrics), "location_summary")
    results = wh.publish(C.run_checks(staged, metrics, summary), "check_results")
    return {"staged": staged, "metrics": metrics, "summary": summary, "checks": results, "tasks": tasks}


def run_checks_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = new_workspace(spark, "run_checks")
    built = rebuild_and_check(wh, read_raw(spark, folder))
    built["staged"].unpersist()
    return built["checks"]


def check_history_integrity_job(spark: SparkSession, folder: str) -> DataFrame:
    return C.check_history_integrity(read_history(spark, folder))


def raw_freshness_job(spark: SparkSession, folder: str) -> DataFrame:
    return L.raw_freshness(read_raw(spark, folder), FRESHNESS_AS_OF, FRESHNESS_MAX_AGE_HOURS)


def raw_duplicate_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return L.raw_duplicate_keys(read_raw(spark, folder))


def location_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    return N.location_conflicts(read_table(spark, folder, "locations"))


def location_name_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    return N.location_name_variants(read_table(spark, folder, "locations"))
