"""Distributed model training over full tables.

All trainers follow the same pattern: each task aggregates its partition of the examples into a model-sized
vector, and Spark sums those vectors. The result collected on the driver scales with the model, not the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    floor,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from lanetally.models import lstm_gradient
from lanetally.models.forecasters import CONTEXT_LENGTH, LinearForecaster, robust_peak
from lanetally.models.lstm import LstmCheckpoint
from lanetally.models.weights import Weights, run_adam, flatten
from lanetally.operators.sliding import WindowBatch, map_windows
from lanetally.runtime import (
    materialize_as_table,
    materialize_with_metrics,
    get_parallelism,
)

SEED = 42

# Optimizer steps per epoch. This is fixed, so the minibatch size grows with the table.
MINIBATCHES = 16
LEARNING_RATE = 0.01
# The regression is a plain sum, so the task count does not affect it. This size keeps task retries cheap.
POINTS_PER_TASK = 20_000_000
# Number of sequences a task passes through the network at a time.
_CHUNK_SEQUENCES = 64

_VECTOR_SCHEMA = "index long, value double"

Fold = Callable[[Iterator[np.ndarray]], np.ndarray]
Examples = Callable[[Fold], np.ndarray]


class SequenceDataset(NamedTuple):
    """Materialized training sequences (``values``), partitioned by ``minibatch``."""

    tiles: DataFrame
    length: int

    def add_up(self, aggregate_fn: Fold, minibatch: int | None = None) -> np.ndarray:
        """Apply ``aggregate_fn`` to each partition and sum the resulting vectors.

        Uses all sequences unless ``minibatch`` is given. Short sequences are padded with NaN.
        """
        length = self.length

        def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for batch in batches:
                matrix = batch["values"].flatten().to_numpy().reshape(-1, length)
                yield from np.split(
                    matrix, range(_CHUNK_SEQUENCES, len(matrix), _CHUNK_SEQUENCES)
                )

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _vector_to_record_batch(aggregate_fn(iter_chunks(batches)))

        sequences_df = (
            self.tiles
            if minibatch is None
            else self.tiles.where(col("minibatch") == minibatch)
        )
        padding = array_repeat(lit(float("nan")), length - F.size("values"))
        padded_df = sequences_df.select(concat("values", padding).alias("values"))
        return _sum_vectors(padded_df.mapInArrow(aggregate_partition, _VECTOR_SCHEMA))


def build_forecast_examples(
    series_df: DataFrame, context_length: int = CONTEXT_LENGTH
) -> Examples:
    """Return a function that aggregates over the sliding windows of gap-free series.

    Each window is a full context followed by its target. Windows are built inside the tasks and never stored.
    """
    value = col("total_count").cast("double").alias("value")
    points_df, metrics = materialize_with_metrics(
        series_df.select("series", "position", value), count=count("*")
    )
    num_tasks = max(
        series_df.sparkSession.sparkContext.defaultParallelism,
        -(-metrics["count"] // POINTS_PER_TASK),
    )

    def aggregate_windows(aggregate_fn: Fold) -> np.ndarray:
        def aggregate_partition(
            batches: Iterator[WindowBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _vector_to_record_batch(
                aggregate_fn(
                    batch.full_windows(context_length + 1)[1] for batch in batches
                )
            )

        return _sum_vectors(
            map_windows(
                points_df,
                context_length + 1,
                aggregate_partition,
                _VECTOR_SCHEMA,
                num_tasks,
            )
        )

    return aggregate_windows


def build_sequence_examples(points_df: DataFrame, length: int) -> SequenceDataset:
    """Split position-indexed series into non-overlapping sequences, so each point belongs to exactly one.

    Sequences are assigned to minibatches by hashing their series and index. Every minibatch is spread across all tasks.
    """
    values = sort_array(collect_list(struct("position", "value")))["value"]
    sequences_df = (
        points_df.withColumn("tile", floor((col("position") - 1) / length))
        .repartition(get_parallelism(points_df.sparkSession), "series", "tile")
        .groupBy("series", "tile")
        .agg(values.alias("values"))
        .select(
            "values",
            pmod(xxhash64("series", "tile"), lit(MINIBATCHES)).alias("minibatch"),
        )
    )
    return SequenceDataset(materialize_as_table(sequences_df, "minibatch")[0], length)


def fit_linear_forecaster(
    series_df: DataFrame,
    lags: int = CONTEXT_LENGTH,
    spike_factor: float = 5.0,
    ridge: float = 0.01,
) -> LinearForecaster:
    """Fit one ridge regression of each bucket on the previous ``lags`` buckets, over all series in a single pass.

    Spikes are clipped in both contexts and targets, since a single outlier would otherwise dominate the fit.
    ``ridge`` is scaled by the mean sum of squares of the lag features, so it is independent of traffic volume.
    """
    size = lags + 2

    def accumulate_gram_matrix(batches: Iterator[np.ndarray]) -> np.ndarray:
        total = np.zeros((size, size))
        for windows in batches:
            limit = spike_factor * robust_peak(windows[:, :-1])
            design = np.column_stack(
                [np.ones(len(windows)), np.clip(windows, -limit, limit)]
            )
            total += design.T @ design
        return total[np.triu_indices(size)]

    upper = np.zeros((size, size))
    upper[np.triu_indices(size)] = build_forecast_examples(series_df, lags)(
        accumulate_gram_matrix
    )
    if not upper[0, 0]:
        return LinearForecaster(
            0.0, (1.0, *[0.0] * (lags - 1)), spike_factor=spike_factor
        )
    gram = (upper + np.triu(upper, 1).T)[:-1, :-1]
    penalty = np.diag([0.0, *[ridge * max(np.diag(gram)[1:].mean(), 1)] * lags])
    intercept, *coefs_oldest_first = np.linalg.solve(
        gram + penalty, upper[:-1, -1]
    ).tolist()
    return LinearForecaster(
        intercept, tuple(reversed(coefs_oldest_first)), spike_factor=spike_factor
    )


def train_lstm(
    examples: SequenceDataset, hidden_size: int, num_layers: int, epochs: int
) -> LstmCheckpoint:
    """Train a reconstruction LSTM from random weights, with ``MINIBATCHES`` steps per epoch.

    Gradients are summed across tasks in double precision, so the task count does not affect the trained weights.
    """

    def compute_gradient(weights: Weights, step: int) -> np.ndarray:
        total = examples.add_up(
            partial(_compute_gradient_vector, weights), step % MINIBATCHES
        )
        return total[1:] / total[0] if total[0] else np.zeros(1)

    initial_weights = lstm_gradient.init_weights(hidden_size, num_layers, SEED)
    weights = run_adam(
        initial_weights, compute_gradient, epochs * MINIBATCHES, LEARNING_RATE
    )
    return LstmCheckpoint(examples.length, hidden_size, num_layers, weights)


def reconstruction_error(
    examples: SequenceDataset, checkpoint: LstmCheckpoint
) -> tuple[int, float | None]:
    """Return the number of points in ``examples`` and the checkpoint's mean squared error on them."""

    def sum_squared_error(chunks: Iterator[np.ndarray]) -> np.ndarray:
        return np.array(lstm_gradient.accumulate_error(checkpoint.tensors, chunks))

    total = examples.add_up(sum_squared_error).tolist()
    return int(total[0]), total[1] / total[0] if total[0] else None


def _compute_gradient_vector(
    weights: Weights, chunks: Iterator[np.ndarray]
) -> np.ndarray:
    """Return the point count followed by the flattened gradient of the summed squared error."""
    num_points, gradients = lstm_gradient.accumulate_gradient(weights, chunks)
    return np.concatenate([[num_points], flatten(gradients, weights)])


def _vector_to_record_batch(vector: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"index": np.arange(len(vector)), "value": vector})


def _sum_vectors(vectors_df: DataFrame) -> np.ndarray:
    """Return the element-wise sum of the per-task vectors, or a single zero if there were no tasks."""
    total = (
        vectors_df.groupBy("index")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("index")
    )
    return total["value"].to_numpy() if len(total) else np.zeros(1)
