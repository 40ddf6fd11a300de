"""Jobs over the landed load batches: upsert, rebuild, conform, audits and
forecast skill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoloom.operators import loads as L
from meteoloom.operators import metrics as M
from meteoloom.operators import staging as S
from meteoloom.operators import summary as Y
from meteoloom.sources.publish import new_workspace
from meteoloom.sources.tables import conform_batch, read_loads, read_raw

_LATEST_LOAD_ROWS = """
latest as (
  select * from (select distinct * from daily_loads)
  qualify row_number() over (partition by city, weather_date order by ingested_at desc) = 1
)
"""

_VALUES = [
    "latitude", "longitude", "temperature_max", "temperature_min", "temperature_mean",
    "precipitation_sum", "precipitation_hours", "wind_speed_max", "is_forecast", "ingested_at",
]

UPSERT_DAILY_SQL = f"""
with {_LATEST_LOAD_ROWS}
select coalesce(t.city, l.city) as city,
  {", ".join(f"case when l.city is not null then l.{c} else t.{c} end as {c}" for c in _VALUES[:2])},
  coalesce(t.weather_date, l.weather_date) as weather_date,
  {", ".join(f"case when l.city is not null then l.{c} else t.{c} end as {c}" for c in _VALUES[2:])}
from weather_raw t full outer join latest l on t.city = l.city and t.weather_date = l.weather_date
"""

REBUILD_RAW_FROM_LOADS_SQL = f"with {_LATEST_LOAD_ROWS} select * from latest"

CONFORM_BATCH_SQL = "select * from daily_loads"

LOAD_AUDIT_SQL = """
with d as (select *, count(*) as n from daily_loads group by all)
select ingested_at, cast(sum(n) as bigint) as landed_rows, count(*) as distinct_rows,
  count(distinct city) as cities, count(*) filter (where is_forecast) as forecast_rows,
  count(*) filter (where temperature_mean is null) as null_mean_rows,
  min(weather_date) as first_date, max(weather_date) as last_date
from d group by ingested_at
"""

FORECAST_REVISIONS_SQL = """
with d as (select distinct * from daily_loads where is_forecast),
pl as (
  select city, weather_date, ingested_at, first(temperature_mean) as m,
    min(temperature_mean) as lo, max(temperature_mean) as hi
  from d group by all
)
select city, weather_date, count(*) as forecast_loads, min(ingested_at) as first_forecast_at,
  max(ingested_at) as last_forecast_at, arg_min_null(m, ingested_at) as first_mean,
  arg_max_null(m, ingested_at) as last_mean, min(lo) as min_mean, max(hi) as max_mean,
  max(hi) - min(lo) as mean_spread
from pl group by city, weather_date
"""

FORECAST_ACCURACY_SQL = """
with d as (select distinct * from daily_loads),
o as (
  select city, weather_date, arg_max(temperature_mean, ingested_at) as o from d
  where not is_forecast and temperature_mean is not null group by all
),
f as (select city, weather_date, ingested_at, temperature_mean as f from d
      where is_forecast and temperature_mean is not null)
select f.city, cast(f.weather_date - cast(f.ingested_at as date) as integer) as lead_days,
  count(*) as forecasts, avg(abs(f - o)) as mean_abs_error, avg(f - o) as bias
from f join o using (city, weather_date) group by all
"""


FORECAST_SKILL_BY_MONTH_SQL = FORECAST_ACCURACY_SQL.replace(
    "select f.city, cast(f.weather_date - cast(f.ingested_at as date) as integer) as lead_days,",
    "select f.city, cast(f.weather_date - cast(f.ingested_at as date) as integer) as lead_days,\n"
    "  cast(date_trunc('month', f.weather_date) as date) as month,",
)


FORECAST_BIAS_ALERTS_SQL = FORECAST_ACCURACY_SQL.split("select f.city")[0] + """
, e as (select f.city, weather_date, f - o as error from f join o using (city, weather_date)
        where f.weather_date - cast(f.ingested_at as date) <= 3),
r as (select *, max(weather_date) over (partition by city) as last from e qualify weather_date > last - 7)
select city, max(last) as window_end, count(*) as forecasts, round(avg(error), 9) as recent_bias,
  abs(round(avg(error), 9)) > 0.5 as is_alert
from r group by city
"""


def upsert_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every landed load to the raw table and publish it all or nothing."""
    wh = new_workspace(spark, "upsert_daily")
    merged = L.upsert_loads(read_raw(spark, folder), conform_batch(read_loads(spark, folder)))
    return wh.publish(merged, "weather_raw")


def rebuild_raw_from_loads_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = new_workspace(spark, "rebuild_raw_from_loads")
    return wh.publish(L.latest_per_key(conform_batch(read_loads(spark, folder))), "weather_raw")


def conform_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    return conform_batch(read_loads(spark, folder))


def load_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return L.load_audit(read_loads(spark, folder))


def approx_distinct_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return L.approx_distinct_keys(read_loads(spark, folder))


def forecast_revisions_job(spark: SparkSession, folder: str) -> DataFrame:
    return L.forecast_revisions(read_loads(spark, folder))


def forecast_accuracy_job(spark: SparkSession, folder: str) -> DataFrame:
    return L.forecast_accuracy(read_loads(spark, folder))


def forecast_skill_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return L.forecast_skill_by_month(read_loads(spark, folder))


def forecast_bias_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Recent short-lead bias per city; the cities beyond the threshold also go to ``forecast_alerts``."""
    wh = new_workspace(spark, "forecast_bias_alerts")
    found = wh.publish(L.forecast_bias_alerts(read_loads(spark, folder)), "forecast_bias")
    wh.publish(found.filter("is_alert"), "forecast_alerts")
    return found


def approx_forecast_error_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return L.approx_forecast_error_quantiles(read_loads(spark, folder))


def approx_anomaly_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return Y.approx_anomaly_quantiles(M.daily_metrics(S.stage(read_raw(spark, folder))))
