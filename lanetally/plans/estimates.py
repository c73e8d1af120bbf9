"""Approximate aggregation jobs that use fixed-size sketches, for tables where exact results are too expensive."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    date_sub,
    explode,
    flatten,
    inline,
    lit,
    percentile_approx,
    pmod,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    weekday,
    xxhash64,
)

from lanetally.detectors.base import ANOMALY_QUANTILE, meets_threshold
from lanetally.functions.clock import seconds_between
from lanetally.operators.forecasting import forecast_errors
from lanetally.operators.quantiles import approx_quantiles
from lanetally.operators.rollup import gate_readings
from lanetally.operators.series import build_gap_free_series
from lanetally.plans.inputs import CountOptions, read_prepared_counts
from lanetally.runtime import materialize
from lanetally.sources.feeds import GATE_FEED, FEED_SCHEMAS, read_feed
from lanetally.sources.models import read_forecaster

# Each theta sketch retains 2**14 hashes: it is exact below that cardinality and within about 1% above it.
DISTINCT_SKETCH_BITS = 14

# Gates are hash-partitioned across this many sketches, so no single task has to merge all input splits' sketches.
FREQUENT_ITEM_SKETCHES = 32


def approx_forecast_threshold(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = "base",
    quantile: float = ANOMALY_QUANTILE,
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Estimate the forecast detector's threshold across all directions and count the buckets it would flag.

    The threshold's rank error is at most 0.01%.
    """
    series_df = build_gap_free_series(
        read_prepared_counts(spark, data_dir, **options), "direction"
    )
    errors_df = materialize(
        forecast_errors(series_df, read_forecaster(spark, data_dir, model)).select(
            "anomaly_score"
        )
    )
    (threshold,) = errors_df.agg(
        percentile_approx("anomaly_score", quantile, 10_000)
    ).first()
    return errors_df.agg(
        count("*").alias("scored_buckets"),
        lit(threshold).cast("double").alias("threshold"),
        count_if(meets_threshold("anomaly_score", threshold, tolerance=0)).alias(
            "flagged_buckets"
        ),
    )


def approx_count_percentiles(
    spark: SparkSession,
    data_dir: str,
    *,
    levels: Sequence[float] = (0.25, 0.5, 0.75, 0.99),
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Estimate ``vehicle_count`` percentiles per category and hour of day, with a rank error of at most 0.1%."""
    counts_df = read_prepared_counts(spark, data_dir, **options).dropna(
        subset=["category", "start_time"]
    )
    quantiles_df = approx_quantiles(
        counts_df, ["category", "hour"], "vehicle_count", levels, accuracy=1000
    )
    return quantiles_df.withColumnRenamed("rows", "stored_rows")


def approx_feed_delay(
    spark: SparkSession, data_dir: str, *, levels: Sequence[float] = (0.5, 0.95, 0.99)
) -> DataFrame:
    """Estimate percentiles of arrival delay per source and feed, in seconds after each row's end time.

    Use the result to choose how long buckets stay open for late data.
    """
    od_df, gate_df = (
        read_feed(spark, data_dir, schema).select(
            "source_name",
            lit(schema.name).alias("feed"),
            seconds_between(schema.end, "received_at").alias("delay"),
        )
        for schema in FEED_SCHEMAS
    )
    quantiles_df = approx_quantiles(
        od_df.unionByName(gate_df),
        ["source_name", "feed"],
        "delay",
        levels,
        accuracy=2000,
    )
    return quantiles_df.withColumnsRenamed(
        {"rows": "measured_rows", "estimate": "delay_seconds"}
    )


def approx_active_series(
    spark: SparkSession, data_dir: str, **options: Unpack[CountOptions]
) -> DataFrame:
    """Estimate the number of distinct devices and count series that reported per day and per week.

    Weekly estimates merge the daily sketches, so the input is scanned only once.
    """
    is_complete = (
        col("start_time").isNotNull()
        & col("device_id").isNotNull()
        & col("category").isNotNull()
    )
    key_cols = {
        "device": ["device_id"],
        "series": ["device_id", "direction", "category"],
    }
    sketches = [
        theta_sketch_agg(xxhash64(*key), DISTINCT_SKETCH_BITS).alias(n)
        for n, key in key_cols.items()
    ]
    counts_df = read_prepared_counts(spark, data_dir, **options).where(is_complete)
    daily_df = counts_df.groupBy("date").agg(count("*").alias("rows"), *sketches)
    span_starts = create_map(
        lit("day"), col("date"), lit("week"), date_sub("date", weekday("date"))
    )
    merged_sketches = {
        name: theta_union_agg(name, DISTINCT_SKETCH_BITS) for name in key_cols
    }
    return (
        daily_df.select("*", explode(span_starts).alias("span", "span_start"))
        .groupBy("span", "span_start")
        .agg(
            F.sum("rows").alias("stored_rows"),
            *(
                theta_sketch_estimate(sketch).alias(f"{name}_estimate")
                for name, sketch in merged_sketches.items()
            ),
        )
    )


def approx_heavy_directions(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find the gates with at least ``share`` of all crossings (heavy hitters) in one pass over the raw feed.

    Frequent-items sketches use constant memory regardless of the number of gates. Their error is below 5%
    of ``share``, so a cutoff at 90% of ``share`` produces no false negatives.
    """
    cutoff_share = 0.9 * share
    num_candidates = math.ceil(2 / cutoff_share)
    top_k = call_function(
        "approx_top_k", col("direction"), lit(num_candidates), lit(40 * num_candidates)
    )
    return (
        gate_readings(read_feed(spark, data_dir, GATE_FEED))
        .groupBy(pmod(F.hash("direction"), lit(FREQUENT_ITEM_SKETCHES)))
        .agg(top_k.alias("frequent"), count("*").alias("crossings"))
        .agg(
            flatten(collect_list("frequent")).alias("frequent"),
            F.sum("crossings").alias("all_crossings"),
        )
        .select(
            inline("frequent").alias("direction", "crossing_estimate"), "all_crossings"
        )
        .where(col("crossing_estimate") >= cutoff_share * col("all_crossings"))
    )
