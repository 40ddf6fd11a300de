"""Climate normals: each month of a city against the same calendar month of earlier years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoloom.functions import round2


def monthly_normals(staged: DataFrame) -> DataFrame:
    """One row per city and month with observed days: its means, the normals, and the departures from them.

    Days are summed per month first, and running sums over the months of
    earlier years give the normals, in which every day counts alike. Later
    years never change an earlier month's row. Without earlier years, normals
    and departures are NULL.
    """
    months = staged.where("is_forecast = false").groupBy("city", F.trunc("weather_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("observed_days"), F.sum("temperature_mean").alias("_temp"), F.sum("precipitation_mm").alias("_rain")
    )
    earlier = Window.partitionBy("city", F.month("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    known = months.withColumns({
        "normal_days": F.coalesce(F.sum("observed_days").over(earlier), F.lit(0)),
        "_normal_temp": F.sum("_temp").over(earlier) / F.sum("observed_days").over(earlier),
        "_normal_rain": F.sum("_rain").over(earlier) / F.sum("observed_days").over(earlier),
        "_temp": F.col("_temp") / F.col("observed_days"),
        "_rain": F.col("_rain") / F.col("observed_days"),
    })
    return known.select(
        "city", "month", "observed_days", round2(F.col("_temp")).alias("avg_temp"), round2(F.col("_rain")).alias("rain_per_day_mm"),
        "normal_days", round2(F.col("_normal_temp")).alias("normal_temp"), round2(F.col("_normal_rain")).alias("normal_rain_per_day_mm"),
        round2(F.col("_temp") - F.col("_normal_temp")).alias("temp_departure"), round2(F.col("_rain") - F.col("_normal_rain")).alias("rain_departure_mm"),
    )
