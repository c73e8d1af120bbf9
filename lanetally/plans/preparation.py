"""Jobs that transform stored counts into inputs for detectors and models."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from lanetally.functions.reasons import anomaly_reason
from lanetally.models.forecasters import CONTEXT_LENGTH
from lanetally.models.lstm import DEFAULT_SEQ_LEN
from lanetally.operators.profile import explode_facets
from lanetally.operators.series import (
    bucket_totals,
    compute_coverage,
    build_gap_free_series,
    impute_gaps,
    with_output_columns,
)
from lanetally.operators.sliding import build_scaled_series, with_window_arrays
from lanetally.plans.inputs import CountOptions, read_prepared_counts, read_counts
from lanetally.sources.counts import TimeBound


def load_counts_filtered(
    spark: SparkSession,
    data_dir: str,
    *,
    category: str | None = "car",
    start: TimeBound = "2024-03-11 06:00:00",
    end: TimeBound = "2024-03-17 09:00:00",
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Read one category's rows with a start time between ``start`` and ``end``. An empty value disables that filter."""
    return read_counts(
        spark, data_dir, category=category, start=start, end=end, **options
    )


def calendar_features(
    spark: SparkSession, data_dir: str, **options: Unpack[CountOptions]
) -> DataFrame:
    """Return every stored row with its weekday, hour and date, and the anomaly reason it would get if flagged."""
    return read_prepared_counts(spark, data_dir, **options).withColumn(
        "reason", anomaly_reason()
    )


def regular_series(
    spark: SparkSession,
    data_dir: str,
    *,
    group_by: str = "direction",
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Resample each group (by default, direction) to a gap-free 15-minute series, filling empty buckets with 0."""
    series_df = build_gap_free_series(
        read_prepared_counts(spark, data_dir, **options), group_by
    )
    return with_output_columns(series_df, group_by).select(
        group_by, "bucket_start", "total_count", "stored_rows"
    )


def series_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    context_length: int = CONTEXT_LENGTH,
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Report the completeness of each category and direction series, and whether it is long enough to forecast."""
    faceted_df = explode_facets(read_counts(spark, data_dir, **options)).where(
        col("facet_value").isNotNull()
    )
    group_key = struct(
        col("facet").alias("grouped_by"), col("facet_value").alias("group_value")
    )
    coverage_df = compute_coverage(
        bucket_totals(faceted_df.withColumn("group", group_key), "group"),
        context_length,
    )
    return coverage_df.select("series.*", "*").drop("series")


def sliding_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    length: int = DEFAULT_SEQ_LEN,
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Return the sliding window of scaled counts ending at each row that has enough history in its category."""
    return with_window_arrays(
        build_scaled_series(read_counts(spark, data_dir, **options), "category"), length
    ).select(
        "id",
        col("series").alias("category"),
        col("position").alias("row_position"),
        col("window").alias("scaled_values"),
    )


def forecast_contexts(
    spark: SparkSession,
    data_dir: str,
    *,
    context_length: int = CONTEXT_LENGTH,
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Pair each category's buckets with the context window a forecaster would use to predict them."""
    series_df = build_gap_free_series(
        read_counts(spark, data_dir, **options), "category"
    ).drop("stored_rows")
    points_df = series_df.withColumnRenamed("total_count", "value")
    windows_df = with_output_columns(
        with_window_arrays(points_df, context_length + 1), "category"
    )
    context = F.slice("window", 1, context_length).alias("context_values")
    return windows_df.select(
        "category", "bucket_start", col("value").alias("total_count"), context
    )


def gap_imputed_series(
    spark: SparkSession, data_dir: str, **options: Unpack[CountOptions]
) -> DataFrame:
    """Impute gaps in each device's series from its average traffic, so that outages do not understate totals."""
    observed_df = read_counts(spark, data_dir, **options).where(
        col("vehicle_count").isNotNull()
    )
    imputed_df = impute_gaps(build_gap_free_series(observed_df, "device_id"))
    return with_output_columns(imputed_df, "device_id").select(
        "device_id", "bucket_start", "filled_count", "imputed"
    )
