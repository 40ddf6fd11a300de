"""The location list: reading it, API requests, duplicate and variant names.

Names are keys and compared exactly; these reports exist to show where
the list itself would produce conflicting or split series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoloom import schemas
from meteoloom.functions import canonical_name

# The list used when no location list is configured.
DEFAULT_LOCATIONS = [
    ("San Jose", 37.3382, -121.8863),
    ("New York", 40.7128, -74.0060),
]

PAST_DAYS = 92
FORECAST_DAYS = 16


def read_locations(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Location records from JSON or Parquet with a fixed schema; defaults when no path."""
    if path is None:
        return spark.createDataFrame(DEFAULT_LOCATIONS, schemas.LOCATIONS)
    reader = spark.read.schema(schemas.LOCATIONS)
    if path.endswith(".json"):
        return reader.option("multiLine", True).json(path)
    return reader.parquet(path)


def build_requests(
    locations: DataFrame, past_days: int = PAST_DAYS, forecast_days: int = FORECAST_DAYS
) -> DataFrame:
    """One request per entry, repeats included: coordinates, variables, horizon, zone, units."""
    return locations.select(
        "city",
        "latitude",
        "longitude",
        F.array_join(F.array(*[F.lit(v) for v in schemas.API_DAILY_VARIABLES]), ",").alias("daily_vars"),
        F.lit(past_days).cast("int").alias("past_days"),
        F.lit(forecast_days).cast("int").alias("forecast_days"),
        F.lit("auto").alias("timezone"),
        F.lit("celsius").alias("temperature_unit"),
        F.lit("mm").alias("precipitation_unit"),
    )


def location_conflicts(locations: DataFrame) -> DataFrame:
    """Names listed more than once and how many distinct places they name."""
    return (
        locations.groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            # A struct is never NULL, so a NULL coordinate counts as one value.
            F.count_distinct(F.struct("latitude", "longitude")).alias("places"),
        )
        .filter(F.col("entries") > 1)
    )


def location_name_variants(locations: DataFrame) -> DataFrame:
    """Canonical forms reached by two or more distinct exact names."""
    names = locations.select("city").distinct().withColumn("canonical", canonical_name(F.col("city")))
    return (
        names.groupBy("canonical")
        .agg(F.count(F.lit(1)).alias("names"), F.array_sort(F.collect_list("city")).alias("variants"))
        .filter(F.col("names") > 1)
    )
