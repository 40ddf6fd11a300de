"""Fixed schemas of every table the jobs read or write.

Tables are always read with these schemas (matched by column name, never
inferred), so a landed file with an extra, missing or retyped column fails
or is conformed in one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = ["city", "weather_date"]

# The six daily measures, in the order the API returns them and the raw
# table stores them.
API_DAILY_VARIABLES = [
    "temperature_2m_max",
    "temperature_2m_min",
    "temperature_2m_mean",
    "precipitation_sum",
    "precipitation_hours",
    "wind_speed_10m_max",
]
RAW_MEASURES = [
    "temperature_max",
    "temperature_min",
    "temperature_mean",
    "precipitation_sum",
    "precipitation_hours",
    "wind_speed_max",
]

LOCATIONS = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

PAYLOADS = T.StructType(
    [
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# The part of an API response body that the load reads.
PAYLOAD_BODY = T.StructType(
    [
        T.StructField("utc_offset_seconds", T.IntegerType()),
        T.StructField(
            "daily",
            T.StructType(
                [T.StructField("time", T.ArrayType(T.StringType()))]
                + [T.StructField(v, T.ArrayType(T.DoubleType())) for v in API_DAILY_VARIABLES]
            ),
        ),
    ]
)

RAW = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("weather_date", T.DateType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in RAW_MEASURES]
    + [
        T.StructField("is_forecast", T.BooleanType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)
RAW_COLUMNS = RAW.fieldNames()

STAGED = T.StructType(
    [
        T.StructField("weather_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("weather_date", T.DateType()),
        T.StructField("temperature_max", T.DoubleType()),
        T.StructField("temperature_min", T.DoubleType()),
        T.StructField("temperature_mean", T.DoubleType()),
        T.StructField("precipitation_mm", T.DoubleType()),
        T.StructField("precipitation_hours", T.DoubleType()),
        T.StructField("wind_speed_max_kmh", T.DoubleType()),
        T.StructField("is_forecast", T.BooleanType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)
STAGED_COLUMNS = STAGED.fieldNames()

METRICS = T.StructType(
    [
        T.StructField("weather_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("weather_date", T.DateType()),
        T.StructField("is_forecast", T.BooleanType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("temperature_max", T.DoubleType()),
        T.StructField("temperature_min", T.DoubleType()),
        T.StructField("temperature_mean", T.DoubleType()),
        T.StructField("diurnal_range", T.DoubleType()),
        T.StructField("precipitation_mm", T.DoubleType()),
        T.StructField("precipitation_hours", T.DoubleType()),
        T.StructField("wind_speed_max_kmh", T.DoubleType()),
        T.StructField("temp_ma_3d", T.DoubleType()),
        T.StructField("temp_ma_7d", T.DoubleType()),
        T.StructField("temp_ma_30d", T.DoubleType()),
        T.StructField("temp_anomaly", T.DoubleType()),
        T.StructField("temp_anomaly_zscore", T.DoubleType()),
        T.StructField("temp_anomaly_label", T.StringType()),
        T.StructField("rainfall_7d_mm", T.DoubleType()),
        T.StructField("rainfall_30d_mm", T.DoubleType()),
        T.StructField("is_dry_day", T.IntegerType()),
        T.StructField("dry_spell_length_days", T.LongType()),
    ]
)
METRICS_COLUMNS = METRICS.fieldNames()

SUMMARY = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("latest_observed_date", T.DateType()),
        T.StructField("latest_temp_mean", T.DoubleType()),
        T.StructField("latest_temp_ma_7d", T.DoubleType()),
        T.StructField("latest_temp_anomaly", T.DoubleType()),
        T.StructField("latest_temp_anomaly_label", T.StringType()),
        T.StructField("current_dry_spell_days", T.LongType()),
        T.StructField("avg_temp_30d", T.DoubleType()),
        T.StructField("max_temp_30d", T.DoubleType()),
        T.StructField("min_temp_30d", T.DoubleType()),
        T.StructField("total_rain_30d_mm", T.DoubleType()),
        T.StructField("dry_days_30d", T.LongType()),
        T.StructField("longest_dry_spell_30d", T.LongType()),
        T.StructField("forecast_avg_temp", T.DoubleType()),
        T.StructField("forecast_max_temp", T.DoubleType()),
        T.StructField("forecast_total_rain_mm", T.DoubleType()),
    ]
)
SUMMARY_COLUMNS = SUMMARY.fieldNames()

HISTORY = T.StructType(
    STAGED.fields
    + [
        T.StructField("scd_id", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("valid_to", T.TimestampNTZType()),
    ]
)
HISTORY_COLUMNS = HISTORY.fieldNames()

# Columns whose change opens a new history version. Precipitation hours,
# coordinates and load time are stored but not tracked.
TRACKED = [
    "temperature_max",
    "temperature_min",
    "temperature_mean",
    "precipitation_mm",
    "wind_speed_max_kmh",
    "is_forecast",
]
