"""Jobs for forecasting series and for running and tuning the forecast-error anomaly detector."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile,
    sqrt,
    struct,
    when,
)

from lanetally.detectors import ForecastDetector
from lanetally.detectors.base import ANOMALY_QUANTILE, meets_threshold
from lanetally.detectors.seasonal import fit_and_score
from lanetally.functions.clock import SLOTS_PER_DAY
from lanetally.models.forecasters import CONTEXT_LENGTH, LagForecaster, MedianForecaster
from lanetally.operators.forecasting import (
    forecast_ahead,
    forecast_errors,
    forecasts_by_model,
)
from lanetally.operators.lookup import LookupTable
from lanetally.operators.quantiles import exact_quantiles
from lanetally.operators.series import (
    bucket_totals,
    build_gap_free_series,
    with_output_columns,
)
from lanetally.plans.inputs import CountOptions, read_prepared_counts, read_counts
from lanetally.runtime import materialize, create_small_df
from lanetally.sources.models import (
    select_median_forecasters,
    read_forecast_models,
    read_forecaster,
)

DAILY_LAG_FORECASTER = LagForecaster(SLOTS_PER_DAY)

# Epsilon added to the maximum error to give the reported threshold when the quantile is 0 and nothing may be flagged.
NEGLIGIBLE_WEIGHT = 1e-8


def one_step_forecast(
    spark: SparkSession, data_dir: str, **options: Unpack[CountOptions]
) -> DataFrame:
    """Return each supplied model's one-step-ahead median forecast for every direction and bucket."""
    models = select_median_forecasters(read_forecast_models(spark, data_dir))
    model_levels = [(name, model.quantile_level) for name, model in models.items()]
    levels_df = broadcast(
        create_small_df(spark, model_levels, "model_name string, quantile_level double")
    )
    forecasts_df = forecasts_by_model(
        build_gap_free_series(
            read_prepared_counts(spark, data_dir, **options), "direction"
        ),
        models,
    )
    return with_output_columns(
        forecasts_df.join(levels_df, "model_name"), "direction"
    ).select(
        "model_name",
        "direction",
        "bucket_start",
        "quantile_level",
        "total_count",
        "forecast",
    )


def forecast_day_ahead(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = "base",
    steps: int = SLOTS_PER_DAY,
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Recursively forecast ``steps`` buckets (24 hours by default) past each direction's last bucket."""
    buckets_df = bucket_totals(
        read_prepared_counts(spark, data_dir, **options), "direction"
    )
    forecasts_df = forecast_ahead(
        buckets_df, read_forecaster(spark, data_dir, model), steps
    )
    return with_output_columns(forecasts_df, "direction").select(
        "direction", "steps_ahead", "bucket_start", "forecast"
    )


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = "base",
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Backtest a supplied model against two naive baselines, reporting MAE, RMSE and bias per direction."""
    forecasters = {
        "previous_bucket": LagForecaster(1),
        "previous_day": DAILY_LAG_FORECASTER,
        model: read_forecaster(spark, data_dir, model),
    }
    series_df = build_gap_free_series(
        read_prepared_counts(spark, data_dir, **options), "direction"
    )
    forecasts_df = forecasts_by_model(series_df, forecasters)
    error = col("forecast") - col("total_count")
    return (
        forecasts_df.where(col("position") > CONTEXT_LENGTH)
        .groupBy(
            col("series").alias("direction"), col("model_name").alias("forecaster")
        )
        .agg(
            count("*").alias("scored_buckets"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
            avg(error).alias("bias"),
        )
    )


def forecast_row_scores(
    spark: SparkSession, data_dir: str, **options: Unpack[CountOptions]
) -> DataFrame:
    """Score and label each row by how far its direction's total deviates from the same bucket a day earlier."""
    detection = ForecastDetector(DAILY_LAG_FORECASTER).detect(
        read_prepared_counts(spark, data_dir, **options), "direction"
    )
    return detection.scored().select("id", "anomaly_score", "label")


def context_median_scores(
    spark: SparkSession, data_dir: str, **options: Unpack[CountOptions]
) -> DataFrame:
    """Score each category's buckets against the rolling median of their history. No trained model is required."""
    detection = ForecastDetector(MedianForecaster()).detect(
        read_counts(spark, data_dir, **options), "category"
    )
    threshold = lit(detection.threshold).cast("double").alias("threshold")
    return with_output_columns(detection.verdicts, "category").select(
        "category",
        "bucket_start",
        "total_count",
        "forecast",
        "anomaly_score",
        threshold,
        "flagged",
    )


def forecast_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    levels: Sequence[float] = (0.5, 0.9, 0.95, 0.99, 0.999),
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Count the buckets and rows each quantile level would flag, to help choose a manageable alert volume."""
    series_df = build_gap_free_series(
        read_counts(spark, data_dir, **options), "category"
    )
    errors_df = materialize(
        forecast_errors(series_df, DAILY_LAG_FORECASTER).select(
            "anomaly_score", "stored_rows"
        )
    )
    *thresholds, max_error = exact_quantiles(errors_df, "anomaly_score", [*levels, 1])
    level_stats = []
    for level, threshold in zip(levels, thresholds):
        is_flagged = meets_threshold("anomaly_score", threshold)
        level_stats.append(
            struct(
                lit(float(level)).alias("quantile_level"),
                lit(max_error + NEGLIGIBLE_WEIGHT if threshold == 0 else threshold)
                .cast("double")
                .alias("threshold"),
                count_if(is_flagged).alias("flagged_buckets"),
                coalesce(F.sum(when(is_flagged, col("stored_rows"))), lit(0)).alias(
                    "flagged_rows"
                ),
            )
        )
    return errors_df.agg(array(*level_stats).alias("outcomes")).select(
        inline("outcomes")
    )


def forecast_group_thresholds(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = "base",
    quantile: float = ANOMALY_QUANTILE,
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Return the buckets flagged by per-direction thresholds, so high-volume directions do not dominate alerts."""
    series_df = build_gap_free_series(
        read_prepared_counts(spark, data_dir, **options), "direction"
    )
    errors_df = materialize(
        forecast_errors(series_df, read_forecaster(spark, data_dir, model))
    )
    # Long gaps repeat the same error, so pre-aggregate duplicates and compute a frequency-weighted percentile.
    score_counts_df = errors_df.groupBy("series", "anomaly_score").count()
    thresholds_df = score_counts_df.groupBy("series").agg(
        percentile("anomaly_score", quantile, col("count")).alias("threshold")
    )
    joined_df = LookupTable(thresholds_df).join(errors_df, ["series"], spread_by="slot")
    return with_output_columns(
        joined_df.where(meets_threshold("anomaly_score", col("threshold"))), "direction"
    ).select("direction", "bucket_start", "total_count", "anomaly_score", "threshold")


def detector_agreement(
    spark: SparkSession, data_dir: str, **options: Unpack[CountOptions]
) -> DataFrame:
    """Count the buckets per category flagged by the seasonal detector, the forecast detector, both or neither."""
    seasonal_df = fit_and_score(
        bucket_totals(read_counts(spark, data_dir, **options), "category")
    )
    series_df = seasonal_df.select(
        "series", "position", "total_count", col("flagged").alias("by_season")
    )
    scored_df, _ = ForecastDetector(DAILY_LAG_FORECASTER).judge_series(series_df)
    seasonal_flag = col("by_season")
    forecast_flag = col("flagged")
    return (
        scored_df.where(col("forecast").isNotNull())
        .groupBy(col("series").alias("category"))
        .agg(
            count_if(seasonal_flag & forecast_flag).alias("both_flagged"),
            count_if(seasonal_flag & ~forecast_flag).alias("seasonal_only"),
            count_if(~seasonal_flag & forecast_flag).alias("forecast_only"),
            count_if(~seasonal_flag & ~forecast_flag).alias("neither_flagged"),
        )
    )
