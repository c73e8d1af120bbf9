"""Load and save model weights as table rows. Supplied and trained models use the same schemas."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lanetally.models.forecasters import CONTEXT_LENGTH, LinearForecaster
from lanetally.models.lstm import LstmCheckpoint
from lanetally.models.transformer import PatchTransformer, tensor_shapes
from lanetally.models.weights import load_weights, serialize_weights
from lanetally.runtime import collect_bounded, create_small_df
from lanetally.sources.store import StoredTable, Warehouse

STATE_SCHEMA = "state_dict array<struct<tensor_name string, shape array<int>, weights array<float>>>"
CHECKPOINT_SCHEMA = f"checkpoint_name string, seq_len int, hidden_size int, num_layers int, {STATE_SCHEMA}"
FORECASTER_SCHEMA = "model_name string, quantile_level double, intercept double, lag_weights array<double>, spike_factor double"
TRANSFORMER_SCHEMA = (
    "model_name string, context_length int, patch_size int, hidden_size int, num_heads int, num_layers int, "
    f"quantile_levels array<double>, {STATE_SCHEMA}"
)
MAX_FORECASTER_ROWS = 10_000


def read_checkpoint(spark: SparkSession, model_dir: str, name: str) -> LstmCheckpoint:
    """Load and validate the named LSTM checkpoint."""
    checkpoints = _read_model_table(
        spark, model_dir, "lstm_checkpoints", CHECKPOINT_SCHEMA
    )
    rows = collect_bounded(
        checkpoints.where(col("checkpoint_name") == name),
        1,
        f"checkpoint named {name!r}",
    )
    if not rows:
        raise LookupError(f"there is no checkpoint named {name!r}")
    row = rows[0]
    return LstmCheckpoint.from_state(
        row.state_dict, row.seq_len, row.hidden_size, row.num_layers
    )


def read_forecast_models(spark: SparkSession, model_dir: str) -> DataFrame:
    """Read the linear forecasters, one row per model and quantile level."""
    return _read_model_table(spark, model_dir, "forecast_models", FORECASTER_SCHEMA)


def select_median_forecasters(models: DataFrame) -> dict[str, LinearForecaster]:
    """Return each model's forecaster for the quantile level nearest 0.5 (the lower on ties), with at most 256 lags."""
    truncated_models = models.withColumn(
        "lag_weights", F.slice("lag_weights", 1, CONTEXT_LENGTH)
    )
    rows = collect_bounded(
        truncated_models, MAX_FORECASTER_ROWS, "rows of forecast models"
    )
    rows.sort(
        key=lambda row: (row.model_name, _median_distance_key(row.quantile_level))
    )
    median_rows = (
        next(model_rows)
        for _, model_rows in groupby(rows, key=lambda row: row.model_name)
    )
    return {
        row.model_name: LinearForecaster(
            row.intercept, tuple(row.lag_weights), row.quantile_level, row.spike_factor
        )
        for row in median_rows
    }


def read_forecaster(spark: SparkSession, model_dir: str, name: str) -> LinearForecaster:
    """Load the median forecaster of the named model."""
    forecasters = select_median_forecasters(
        read_forecast_models(spark, model_dir).where(col("model_name") == name)
    )
    if not forecasters:
        raise LookupError(f"there is no forecast model named {name!r}")
    return forecasters[name]


def read_transformer(
    spark: SparkSession, model_dir: str, name: str
) -> PatchTransformer:
    """Load and validate the named transformer, using the quantile nearest 0.5 and at most 256 context buckets."""
    models = _read_model_table(
        spark, model_dir, "transformer_models", TRANSFORMER_SCHEMA
    )
    rows = collect_bounded(
        models.where(col("model_name") == name), 1, f"transformer named {name!r}"
    )
    if not rows:
        raise LookupError(f"there is no transformer named {name!r}")
    (
        _,
        max_context_length,
        patch_size,
        hidden_size,
        num_heads,
        num_layers,
        levels,
        state_dict,
    ) = rows[0]
    weights = load_weights(
        state_dict,
        tensor_shapes(
            max_context_length // patch_size,
            patch_size,
            hidden_size,
            num_layers,
            len(levels),
        ),
    )
    context_length = min(max_context_length, CONTEXT_LENGTH) // patch_size * patch_size
    return PatchTransformer(
        weights,
        num_heads,
        num_layers,
        levels.index(min(levels, key=_median_distance_key)),
        context_length,
    )


def save_checkpoint(
    warehouse: Warehouse, name: str, checkpoint: LstmCheckpoint
) -> DataFrame:
    """Upsert a checkpoint by name into the warehouse's ``lstm_checkpoints`` table and return its row."""
    hyperparameters = (
        checkpoint.seq_len,
        checkpoint.hidden_size,
        checkpoint.num_layers,
    )
    row = (name, *hyperparameters, serialize_weights(checkpoint.tensors))
    return _upsert_model(warehouse.table("lstm_checkpoints", CHECKPOINT_SCHEMA), row)


def save_forecaster(
    warehouse: Warehouse, name: str, model: LinearForecaster
) -> DataFrame:
    """Upsert a forecaster by name into the warehouse's ``forecast_models`` table and return its row."""
    row = (
        name,
        model.quantile_level,
        model.intercept,
        model.lag_weights,
        model.spike_factor,
    )
    return _upsert_model(warehouse.table("forecast_models", FORECASTER_SCHEMA), row)


def _median_distance_key(level: float) -> tuple[float, float]:
    """Return a sort key that orders quantile levels by distance from 0.5, the lower first on ties."""
    # Round so that 0.3 and 0.7 tie; in binary floating point 0.7 is slightly nearer to 0.5.
    return round(abs(level - 0.5), 12), level


def _upsert_model(table: StoredTable, row: tuple) -> DataFrame:
    existing_df = table.read()
    name_matches = col(existing_df.columns[0]) == row[0]
    table.replace(
        existing_df.where(~name_matches).union(
            create_small_df(table.spark, [row], existing_df.schema)
        )
    )
    return table.read().where(name_matches)


def _read_model_table(
    spark: SparkSession, model_dir: str, name: str, schema: str
) -> DataFrame:
    """Read the table written to ``model_dir`` by a training job, falling back to the supplied ``<name>.parquet``."""
    table = Warehouse(spark, model_dir).table(name)
    return (
        table.read()
        if table.version
        else spark.read.schema(schema).parquet(f"{model_dir}/{name}.parquet")
    )
