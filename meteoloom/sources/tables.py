"""Reading the input tables with fixed schemas.

Every table is a Parquet file or folder named after the table inside a
folder of tables. Reading by an explicit schema means column pruning and
filter pushdown reach the Parquet scan, and nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoloom import schemas

TABLE_SCHEMAS = {
    "locations": schemas.LOCATIONS,
    "payloads": schemas.PAYLOADS,
    "weather_raw": schemas.RAW,
    "daily_loads": schemas.RAW,
    "later_loads": schemas.RAW,
    "forecast_snapshot": schemas.HISTORY,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table by name with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_raw")


def read_loads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "daily_loads")


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "forecast_snapshot")


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "payloads")


def conform_batch(df: DataFrame) -> DataFrame:
    """Select the raw columns by name, cast to the raw schema, and fail on a NULL key.

    The key guard sits inside the projection that produces ``city`` and
    ``weather_date``, so it cannot be pruned away: any action over the result
    (a write, a count) raises before anything is committed.
    """
    cols = []
    for field in schemas.RAW.fields:
        c = F.col(field.name).cast(field.dataType)
        if field.name in schemas.KEY:
            c = F.when(
                F.col("city").isNull() | F.col("weather_date").isNull(),
                F.raise_error(F.lit("load batch has a row with a NULL city or weather_date")),
            ).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)
