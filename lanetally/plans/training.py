"""Jobs that train models on the stored counts, save them, and run inference with the saved models."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from lanetally.detectors import IsolationForest
from lanetally.functions.clock import slot_to_time, timestamp_ntz_literal
from lanetally.models.lstm import (
    DEFAULT_HIDDEN_SIZE,
    DEFAULT_NUM_LAYERS,
    DEFAULT_SEQ_LEN,
)
from lanetally.operators.forecasting import with_forecasts
from lanetally.operators.series import bucket_totals, fill_gaps, with_output_columns
from lanetally.operators.sliding import build_scaled_series
from lanetally.operators.training import (
    fit_linear_forecaster,
    reconstruction_error,
    build_sequence_examples,
    train_lstm,
)
from lanetally.plans.forecasts import DAILY_LAG_FORECASTER
from lanetally.plans.inputs import DEFAULT_CUTOFF, CountOptions, read_prepared_counts
from lanetally.runtime import materialize
from lanetally.sources.models import read_forecaster, save_checkpoint, save_forecaster
from lanetally.sources.store import Warehouse


def forest_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Fit an isolation forest on all vehicle counts, save it with its threshold, and return its nodes."""
    table = Warehouse(spark, output_dir).table("isolation_forest")
    IsolationForest.fit(read_prepared_counts(spark, data_dir, **options)).save(table)
    return table.read().drop("feature")


def forest_score_new_period(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = ("vehicle_count", "weekday", "hour"),
    cutoff: str = DEFAULT_CUTOFF,
    output_dir: str | None = None,
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Fit and save an isolation forest on rows before ``cutoff``, then use it to score all rows.

    With calendar features included, a count that is normal at noon can be anomalous at night.
    """
    counts_df = read_prepared_counts(spark, data_dir, **options)
    before_cutoff = col("start_time") < timestamp_ntz_literal(cutoff)
    table = Warehouse(spark, output_dir).table("isolation_forest_before_cutoff")
    IsolationForest.fit(counts_df.where(before_cutoff), features).save(table)
    scored_df = IsolationForest.load(table).detect(counts_df).scored()
    return scored_df.select(
        "id",
        coalesce(before_cutoff, lit(False)).alias("in_training"),
        "anomaly_score",
        "label",
    )


def forecaster_train(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str = "trained",
    cutoff: str = DEFAULT_CUTOFF,
    output_dir: str | None = None,
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Train a linear forecaster on all directions before ``cutoff`` and return its forecasts for the holdout period.

    The model is saved as one row in the same format as the pretrained forecasters. ``baseline`` is the count at
    the same time on the previous day.
    """
    counts_df = read_prepared_counts(spark, data_dir, **options)
    series_df = fill_gaps(
        materialize(bucket_totals(counts_df, "direction").drop("stored_rows"))
    )
    before_cutoff = slot_to_time("slot") < timestamp_ntz_literal(cutoff)
    warehouse = Warehouse(spark, output_dir)
    save_forecaster(
        warehouse, name, fit_linear_forecaster(series_df.where(before_cutoff))
    )
    forecaster = read_forecaster(spark, warehouse.folder, name)
    forecasts_df = with_forecasts(
        series_df, {"baseline": DAILY_LAG_FORECASTER, "forecast": forecaster}
    )
    return with_output_columns(
        forecasts_df.where(~before_cutoff & col("forecast").isNotNull()), "direction"
    ).select(
        "direction",
        "bucket_start",
        "total_count",
        col("baseline").cast("long").alias("baseline"),
        "forecast",
    )


def lstm_train_checkpoint(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str = "trained",
    group_by: str = "category",
    seq_len: int = DEFAULT_SEQ_LEN,
    hidden_size: int = DEFAULT_HIDDEN_SIZE,
    num_layers: int = DEFAULT_NUM_LAYERS,
    epochs: int = 3,
    output_dir: str | None = None,
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Train the LSTM detector's network on all rows, using the same scaling and ordering as inference.

    Saves one row in the same format as the pretrained checkpoints and returns it with its training error.
    The number of training steps is the same for every table, and the weights do not depend on the cluster.
    """
    examples = build_sequence_examples(
        build_scaled_series(read_prepared_counts(spark, data_dir, **options), group_by),
        seq_len,
    )
    checkpoint = train_lstm(examples, hidden_size, num_layers, epochs)
    row_count, training_error = reconstruction_error(examples, checkpoint)
    metrics = {
        "training_rows": lit(row_count).cast("long"),
        "training_error": lit(training_error).cast("double"),
    }
    return save_checkpoint(Warehouse(spark, output_dir), name, checkpoint).withColumns(
        metrics
    )
