"""Jobs that fit daily and weekly seasonal profiles and analyze anomalous buckets."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when

from lanetally.detectors.seasonal import SeasonalModel, fit_and_score
from lanetally.functions.clock import (
    SLOTS_PER_DAY,
    STEP_MINUTES,
    time_to_slot,
    slot_to_time,
    timestamp_ntz_literal,
)
from lanetally.operators.incidents import (
    find_top_contributors,
    find_episodes,
    group_incidents,
    find_outages,
)
from lanetally.operators.lookup import LookupTable
from lanetally.operators.series import bucket_totals, with_output_columns
from lanetally.plans.inputs import (
    DEFAULT_CUTOFF,
    CountOptions,
    read_prepared_counts,
    read_counts,
)
from lanetally.runtime import materialize
from lanetally.sources.store import Warehouse

MODEL_TABLE = "seasonal_model_by_direction"


def seasonal_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Fit and save each direction's daily profile and outlier fence so later runs can score new data."""
    counts_df = read_prepared_counts(spark, data_dir, **options)
    model = _save_and_reload(
        SeasonalModel.fit(counts_df, "direction"), Warehouse(spark, output_dir)
    )
    return model.profile.select(
        col("series").alias("direction"),
        "phase",
        slot_to_time("first_slot").alias("first_bucket"),
        "buckets",
        "mean_count",
        "fence",
    )


def seasonal_score_new_period(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: str = DEFAULT_CUTOFF,
    output_dir: str | None = None,
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Fit and save a model on rows before ``cutoff``, then use it to label rows at or after ``cutoff``.

    ``has_model`` distinguishes rows scored as normal from rows whose direction has no fitted profile.
    """
    counts_df = read_prepared_counts(spark, data_dir, **options)
    before_cutoff = col("start_time") < timestamp_ntz_literal(cutoff)
    model = _save_and_reload(
        SeasonalModel.fit(counts_df.where(before_cutoff), "direction"),
        Warehouse(spark, output_dir),
    )
    holdout_df = counts_df.where(~before_cutoff).withColumn(
        "slot", time_to_slot("start_time")
    )
    bucket_scores_df = model.score_buckets(
        bucket_totals(holdout_df, "direction")
    ).withColumnRenamed("series", "direction")
    join_keys = ["direction", "slot"]
    label = when(col("flagged"), 1).otherwise(0)
    scored_df = LookupTable(bucket_scores_df.select(*join_keys, "flagged")).join(
        holdout_df, join_keys, "left"
    )
    return scored_df.select(
        "id",
        "direction",
        col("flagged").isNotNull().alias("has_model"),
        label.cast("double").alias("anomaly_score"),
        label.alias("label"),
    )


def seasonal_robust_refit(
    spark: SparkSession,
    data_dir: str,
    *,
    passes: int = 5,
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Refit each direction's daily profile with anomalies excluded so spikes do not bias the baseline."""
    profile_df = SeasonalModel.fit(
        read_prepared_counts(spark, data_dir, **options), "direction", passes=passes
    ).profile
    minute_of_day = (
        pmod(col("first_slot") + col("phase"), lit(SLOTS_PER_DAY)) * STEP_MINUTES
    )
    return profile_df.select(
        col("series").alias("direction"),
        minute_of_day.cast("int").alias("minute_of_day"),
        "mean_count",
        "fence",
        "flagged_buckets",
    )


def seasonal_bucket_scores(
    spark: SparkSession, data_dir: str, **options: Unpack[CountOptions]
) -> DataFrame:
    """Score every bucket against its category's daily profile. Empty buckets reveal outages that row-level scores miss."""
    buckets_df = materialize(
        bucket_totals(read_counts(spark, data_dir, **options), "category")
    )
    return with_output_columns(fit_and_score(buckets_df), "category").select(
        "category",
        "bucket_start",
        "total_count",
        "stored_rows",
        "expected_count",
        "residual",
        "fence",
        "flagged",
    )


def seasonal_weekly_anomalies(
    spark: SparkSession, data_dir: str, **options: Unpack[CountOptions]
) -> DataFrame:
    """Return buckets that deviate from their category's weekly profile, which accounts for day-of-week effects."""
    buckets_df = bucket_totals(read_counts(spark, data_dir, **options), "category")
    flagged_df = fit_and_score(buckets_df, period=7 * SLOTS_PER_DAY).where("flagged")
    return with_output_columns(flagged_df, "category").select(
        "category", "bucket_start", "total_count", "expected_count", "fence"
    )


def seasonal_hourly_by_device(
    spark: SparkSession, data_dir: str, **options: Unpack[CountOptions]
) -> DataFrame:
    """Return hours with abnormally high or low counts for each device, which can indicate a faulty sensor."""
    buckets_df = bucket_totals(
        read_counts(spark, data_dir, **options), "device_id", step_minutes=60
    )
    flagged_df = fit_and_score(buckets_df, step_minutes=60, period=24).where("flagged")
    side = when(col("total_count") > col("expected_count"), "high").otherwise("low")
    return with_output_columns(flagged_df, "device_id", step_minutes=60).select(
        "device_id",
        "bucket_start",
        "total_count",
        "expected_count",
        "fence",
        side.alias("side"),
    )


def anomaly_episodes(
    spark: SparkSession, data_dir: str, **options: Unpack[CountOptions]
) -> DataFrame:
    """Merge each direction's consecutive anomalous buckets into one episode, so a long traffic jam raises one alert."""
    return find_episodes(
        _flagged_direction_buckets(read_prepared_counts(spark, data_dir, **options))
    ).select(
        col("series").alias("direction"),
        slot_to_time("first_slot").alias("episode_start"),
        slot_to_time(col("last_slot") + 1).alias("episode_end"),
        "buckets",
        "total_count",
        "peak_residual",
    )


def anomaly_incident_groups(
    spark: SparkSession, data_dir: str, **options: Unpack[CountOptions]
) -> DataFrame:
    """Group anomalous buckets into incidents when they overlap or are adjacent in time and share a direction or device."""
    counts_df = read_prepared_counts(spark, data_dir, **options)
    incidents_df = with_output_columns(
        group_incidents(_flagged_direction_buckets(counts_df), counts_df, "direction"),
        "direction",
    )
    incident_direction = col("incident_series").alias("incident_direction")
    return incidents_df.select(
        "direction",
        "bucket_start",
        "incident_start",
        incident_direction,
        "incident_buckets",
    )


def anomaly_contributors(
    spark: SparkSession,
    data_dir: str,
    *,
    devices: int = 3,
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Return the devices that deviate most from their expected count in each anomalous category bucket."""
    counts_df = read_counts(spark, data_dir, **options)
    ranked_df = find_top_contributors(
        fit_and_score(bucket_totals(counts_df, "category")),
        counts_df,
        "category",
        devices,
    )
    return with_output_columns(ranked_df, "category").select(
        "category",
        "bucket_start",
        "device_rank",
        "device_id",
        "device_count",
        "expected_count",
    )


def device_outages(
    spark: SparkSession,
    data_dir: str,
    *,
    min_buckets: int = 8,
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Return gaps of at least ``min_buckets`` (two hours by default) in which a device counted nothing before resuming."""
    active_df = bucket_totals(
        read_counts(spark, data_dir, **options).where(col("vehicle_count") > 0),
        "device_id",
    )
    return find_outages(active_df, min_buckets).withColumnRenamed("series", "device_id")


def _flagged_direction_buckets(rows: DataFrame) -> DataFrame:
    return fit_and_score(bucket_totals(rows, "direction")).where("flagged")


def _save_and_reload(model: SeasonalModel, warehouse: Warehouse) -> SeasonalModel:
    table = warehouse.table(MODEL_TABLE)
    model.save(table)
    return SeasonalModel.load(table)
