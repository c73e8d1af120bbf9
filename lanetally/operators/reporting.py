"""Chart views of detection results, and attribution of anomalies to bad weather."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nanvl

from lanetally.functions.clock import time_to_slot
from lanetally.functions.labels import strip
from lanetally.functions.reasons import WEATHER
from lanetally.operators.features import total_count
from lanetally.operators.lookup import LookupTable

WEATHER_SCHEMA = "device_id string, observed_at timestamp_ntz, rain_mm double, snow_cm double, wind_kmh double, visibility_m double"


@dataclass(frozen=True)
class WeatherThresholds:
    """Thresholds for classifying an hour's weather as bad: moderate rain, settling snow, a gale, or fog.

    Null, NaN and negative readings, which stations send when a sensor is broken, never count as bad weather.
    """

    rain_mm: float = 2.5
    snow_cm: float = 0.5
    wind_kmh: float = 62.0
    visibility_m: float = 1000.0

    def observed(self) -> Column:
        return (
            (nanvl("rain_mm", lit(0.0)) >= self.rain_mm)
            | (nanvl("snow_cm", lit(0.0)) >= self.snow_cm)
            | (nanvl("wind_kmh", lit(0.0)) >= self.wind_kmh)
            | ((col("visibility_m") >= 0) & (col("visibility_m") < self.visibility_m))
        )


def apply_weather_reason(
    report_df: DataFrame,
    weather_df: DataFrame,
    thresholds: WeatherThresholds = WeatherThresholds(),
) -> DataFrame:
    """Set the reason to ``weather`` where bad weather was observed at the row's device in the same hour."""
    device_id = strip(col("device_id")).alias("device_id")
    bad_hours = weather_df.where(thresholds.observed()).select(
        device_id, time_to_slot("observed_at", 60).alias("_hour")
    )
    bad_hours = LookupTable(
        bad_hours.dropna().distinct().withColumn("_weather", lit(WEATHER))
    )
    joined_df = bad_hours.join(
        report_df.withColumn("_hour", time_to_slot("start_time", 60)),
        ["device_id", "_hour"],
        "left",
    )
    return joined_df.withColumn("reason", coalesce("_weather", "reason")).drop(
        "_hour", "_weather"
    )


def flags_over_time(scored_df: DataFrame, *facets: str) -> DataFrame:
    """Return the total count, number of flagged rows and ``has_anomaly`` per facet value and ``start_time``."""
    for column in (*facets, "start_time"):
        scored_df = scored_df.where(col(column).isNotNull())
    flagged_rows = F.sum("label")
    return scored_df.groupBy(*facets, "start_time").agg(
        total_count(),
        flagged_rows.alias("flagged_rows"),
        (flagged_rows > 0).alias("has_anomaly"),
    )


def overlay_flagged_points(
    series_df: DataFrame, points_df: DataFrame, facet: str
) -> DataFrame:
    """Join a series to its flagged points, returning one row per point and one row per unflagged timestamp.

    This is a left join, written as an inner join plus an anti join so that skewed timestamps can be salted.
    """
    join_keys = [facet, "start_time"]
    flagged_keys_df = points_df.select(*join_keys).distinct()
    flagged_df = (
        LookupTable(series_df.join(flagged_keys_df, join_keys))
        .join(points_df, join_keys)
        .withColumn("has_anomaly", lit(True))
    )
    unflagged_df = series_df.join(flagged_keys_df, join_keys, "left_anti").withColumn(
        "has_anomaly", lit(False)
    )
    return unflagged_df.unionByName(flagged_df, allowMissingColumns=True)
