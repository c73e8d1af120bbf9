"""Rollup of raw feed rows into 15-minute counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, window

from lanetally.functions.clock import STEP_MINUTES, minutes_interval
from lanetally.functions.labels import (
    device_identity,
    movement_label,
    fill_missing_name,
)
from lanetally.sources.counts import GRAIN, VALUE_COLUMNS
from lanetally.sources.feeds import GATE_FEED, OD_FEED, FeedSchema, Feeds

SOURCE_FEED_KEYS = ("source_name", "feed")


def truncated_count() -> Column:
    """Return a movement's count truncated toward zero, or null if it is missing, non-finite or overflows a long."""
    return col("vehicle_count").try_cast("long")


def get_invalid_counts(od_df: DataFrame) -> DataFrame:
    """Return the raw movements whose count is null or cannot be cast to a long."""
    return od_df.where(truncated_count().isNull())


def is_bucketable(feed_schema: FeedSchema) -> Column:
    """Return whether a raw row has the non-null category and start time needed to assign it to a bucket."""
    return col("category").isNotNull() & col(feed_schema.start).isNotNull()


def od_readings(od_df: DataFrame) -> DataFrame:
    """Convert valid movements to readings. An interval's full count goes to its start time, regardless of length."""
    return _select_readings(
        od_df.where(truncated_count().isNotNull()),
        OD_FEED,
        movement_label(*OD_FEED.places),
        truncated_count(),
    )


def gate_readings(gate_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Convert valid crossings to readings with a count of 1 each, including any ``extra_columns``."""
    return _select_readings(
        gate_df,
        GATE_FEED,
        fill_missing_name("gate_name"),
        lit(1).cast("long"),
        *extra_columns,
    )


def union_feed_readings(feeds: Feeds) -> DataFrame:
    """Union the readings of both feeds. The ``feed`` column identifies where each row came from."""
    return od_readings(feeds.od).unionByName(gate_readings(feeds.gate))


def floor_to_buckets(readings_df: DataFrame) -> DataFrame:
    """Floor each reading's ``start_time`` to the start of its 15-minute bucket."""
    return readings_df.withColumn(
        "start_time", window("start_time", f"{STEP_MINUTES} minutes")["start"]
    )


def roll_up(
    readings_df: DataFrame,
    apart: Sequence[str] = SOURCE_FEED_KEYS,
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Sum readings by direction, category, 15-minute bucket, device and the extra grouping columns in ``apart``.

    ``measures`` are additional aggregates. Partial aggregation runs before the single shuffle, so a hot device or
    bucket does not cause skew.
    """
    measures = measures or {}
    return (
        floor_to_buckets(readings_df)
        .groupBy(*apart, *GRAIN)
        .agg(
            F.sum("vehicle_count").alias("vehicle_count"),
            *(value.alias(name) for name, value in measures.items()),
        )
        .withColumn("end_time", col("start_time") + minutes_interval(STEP_MINUTES))
        .withColumn("interval_minutes", lit(float(STEP_MINUTES)))
        .select(*apart, *VALUE_COLUMNS, *measures)
    )


def gate_counts_with_duration(gate_df: DataFrame) -> DataFrame:
    """Return gate counts with ``crossing_seconds``, the mean crossing duration excluding negative durations.

    Durations are summed as decimals so that the mean does not depend on row order.
    """
    seconds = (col(GATE_FEED.end) - col(GATE_FEED.start)).cast("decimal(19,6)")
    readings_df = gate_readings(gate_df, when(seconds >= 0, seconds).alias("seconds"))
    return roll_up(
        readings_df,
        measures={
            "crossing_seconds": F.sum("seconds").cast("double") / F.count("seconds")
        },
    )


def _select_readings(
    raw_df: DataFrame,
    feed_schema: FeedSchema,
    direction: Column,
    count: Column,
    *extra_columns: Column,
) -> DataFrame:
    return raw_df.where(is_bucketable(feed_schema)).select(
        "source_name",
        lit(feed_schema.name).alias("feed"),
        direction.alias("direction"),
        "category",
        col(feed_schema.start).alias("start_time"),
        device_identity(feed_schema.host, "port").alias("device_id"),
        count.alias("vehicle_count"),
        "received_at",
        *extra_columns,
    )
