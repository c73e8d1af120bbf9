import tracemalloc
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, sqrt, variance

from lanetally.models import lstm_gradient
from lanetally.models.forecasters import LinearForecaster
from lanetally.models.lstm import LstmCheckpoint
from lanetally.models.weights import run_adam, flatten
from lanetally.operators.series import build_gap_free_series
from lanetally.operators.sliding import build_scaled_series
from lanetally.operators.training import (
    LEARNING_RATE,
    MINIBATCHES,
    fit_linear_forecaster,
    reconstruction_error,
    build_sequence_examples,
    train_lstm,
)
from lanetally.plans import reports, training
from lanetally.plans.inputs import read_prepared_counts
from lanetally.sources.models import read_checkpoint, read_forecaster, save_forecaster
from tests import brute_force, tables
from tests.compare import assert_same_rows


def assert_matches_numerical_gradient(gradients, loss_fn, weights):
    rng = np.random.default_rng(0)
    for name, tensor in weights.items():
        delta = 1e-6 * rng.normal(size=tensor.shape)
        loss_diff = loss_fn(weights | {name: tensor + delta}) - loss_fn(
            weights | {name: tensor - delta}
        )
        assert 2 * np.sum(gradients[name] * delta) == pytest.approx(
            loss_diff, rel=1e-4
        ), name


def to_float64(weights):
    return {name: tensor.astype(float) for name, tensor in weights.items()}


def test_lstm_gradient_matches_numerical_gradient_with_padded_sequence():
    weights = to_float64(lstm_gradient.init_weights(3, 2, seed=1))
    sequences = np.random.default_rng(1).random((4, 7))
    errors = brute_force.compute_lstm_errors(
        LstmCheckpoint(7, 3, 2, weights), sequences
    )
    assert lstm_gradient.squared_error(weights, sequences) == pytest.approx(
        7 * errors.sum()
    )
    sequences[0, 4:] = np.nan
    gradients = lstm_gradient.compute_gradient(weights, sequences)
    assert_matches_numerical_gradient(
        gradients, lambda w: lstm_gradient.squared_error(w, sequences) / 25, weights
    )


def test_backpropagation_peak_memory_stays_close_to_activation_size():
    weights = to_float64(lstm_gradient.init_weights(64, 2, seed=1))
    sequences = np.random.default_rng(1).random((32, 96))
    # Activations cached per point, layer and unit: the input, four gates, cell state, its tanh and hidden state.
    activation_bytes = sequences.nbytes * 2 * 64 * 8
    tracemalloc.start()
    try:
        lstm_gradient.compute_gradient(weights, sequences)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.2 * activation_bytes


def test_gradient_accumulation_does_not_leak_state_between_chunks():
    weights = to_float64(lstm_gradient.init_weights(3, 2, seed=1))
    sequences = np.random.default_rng(1).random((8, 7))
    sequences[4, 2:] = np.nan
    num_points, gradients = lstm_gradient.accumulate_gradient(
        weights, np.split(sequences, [3, 6])
    )
    assert num_points == 51
    assert_matches_numerical_gradient(
        gradients, lambda w: lstm_gradient.squared_error(w, sequences), weights
    )


def compute_rmse(forecasts_df, column):
    return forecasts_df.agg(
        sqrt(avg(F.pow(col(column) - col("total_count"), 2)))
    ).first()[0]


def test_trained_forecaster_beats_previous_day_baseline_on_holdout_week(
    spark, any_tables, warehouse
):
    forecasts_df = training.forecaster_train(
        spark, any_tables, output_dir=warehouse.folder
    )
    assert compute_rmse(forecasts_df, "forecast") < 0.9 * compute_rmse(
        forecasts_df, "baseline"
    )
    assert (
        reports.anomaly_report(
            spark, any_tables, model="trained", model_dir=warehouse.folder
        ).count()
        > 0
    )


def test_save_forecaster_overwrites_only_model_with_same_name(spark, warehouse):
    for name, intercept in (("a", 1.0), ("b", 2.0), ("a", 3.0)):
        save_forecaster(
            warehouse, name, LinearForecaster(intercept, (1.0,), spike_factor=5.0)
        )
    stored = [read_forecaster(spark, warehouse.folder, name) for name in "ab"]
    assert stored == [
        LinearForecaster(intercept, (1.0,), spike_factor=5.0)
        for intercept in (3.0, 2.0)
    ]


def test_future_rows_do_not_leak_into_earlier_forecasts(
    spark, awkward_tables, tmp_path, setting
):
    spike_rows = [
        tables.make_count_row(slot, 5000, id=-slot) for slot in range(1200, 1300)
    ]
    modified_dir = tables.write(
        tmp_path,
        traffic_counts=tables.make_edge_case_tables()["traffic_counts"] + spike_rows,
    )

    def collect_forecasts(data_dir):
        up_to_cutoff = col("bucket_start") <= lit(
            str(tables.MONDAY + 1200 * tables.STEP)
        ).cast("timestamp_ntz")
        return (
            training.forecaster_train(spark, data_dir)
            .where(up_to_cutoff)
            .drop("total_count")
            .toArrow()
        )

    expected = collect_forecasts(awkward_tables)
    with setting("spark.sql.shuffle.partitions", "11"):
        assert_same_rows(collect_forecasts(modified_dir), expected)


def test_fit_and_next_forecast_are_robust_to_single_outlier(spark):
    counts = [10 + 5 * (slot % 4) for slot in range(3000)]
    counts[700] = 2**31
    counts_df = tables.make_counts_df(
        spark, [tables.make_count_row(slot, count) for slot, count in enumerate(counts)]
    )
    forecaster = fit_linear_forecaster(
        build_gap_free_series(counts_df, "direction"), lags=32
    )
    before_spike, after_spike = forecaster.predict(
        np.array([counts[100:132], counts[669:701]], dtype=float)
    )
    assert before_spike == pytest.approx(counts[132], abs=0.5)
    assert after_spike == pytest.approx(counts[701], abs=10)


def test_trained_lstm_reconstructs_holdout_data_better_than_untrained_lstm(
    spark, sample_tables, awkward_tables, warehouse
):
    config = {"seq_len": 12, "hidden_size": 8, "num_layers": 2}
    saved_df = training.lstm_train_checkpoint(
        spark, sample_tables, **config, epochs=6, output_dir=warehouse.folder
    )
    assert (
        saved_df.first().training_rows
        == read_prepared_counts(spark, sample_tables).dropna(subset="category").count()
    )

    holdout = build_sequence_examples(
        build_scaled_series(read_prepared_counts(spark, awkward_tables), "direction"),
        12,
    )
    untrained = LstmCheckpoint(
        **config, tensors=lstm_gradient.init_weights(8, 2, seed=42)
    )
    zeroed = LstmCheckpoint(
        **config,
        tensors={name: 0 * tensor for name, tensor in untrained.tensors.items()}
    )
    errors = [
        reconstruction_error(holdout, checkpoint)[1]
        for checkpoint in (untrained, zeroed)
    ]
    assert reconstruction_error(
        holdout, read_checkpoint(spark, warehouse.folder, "trained")
    )[1] < 0.5 * min(errors)


def test_lstm_trained_with_defaults_explains_most_variance_in_device_series(
    spark, sample_tables, warehouse
):
    training.lstm_train_checkpoint(spark, sample_tables, output_dir=warehouse.folder)
    device_series_df = build_scaled_series(
        read_prepared_counts(spark, sample_tables), "device_id"
    )
    checkpoint = read_checkpoint(spark, warehouse.folder, "trained")
    _, error = reconstruction_error(
        build_sequence_examples(device_series_df, checkpoint.seq_len), checkpoint
    )
    assert error < 0.3 * device_series_df.agg(variance("value")).first()[0]


def test_lstm_training_is_independent_of_task_count(
    spark, awkward_tables, setting, monkeypatch
):
    series_df = build_scaled_series(
        read_prepared_counts(spark, awkward_tables), "category"
    )
    initial_weights = lstm_gradient.init_weights(4, 1, seed=42)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    for n_tasks in (1, 4, 16):
        with setting("spark.sql.shuffle.partitions", str(n_tasks)), setting(
            "spark.sql.files.maxPartitionBytes", "1m"
        ):
            examples = build_sequence_examples(series_df, 12)
            # A minibatch of this table has about 40 sequences, so with 16 tasks a few receive no data.
            assert (
                n_tasks / 2
                < examples.add_up(lambda chunks: np.ones(1), minibatch=3)
                <= n_tasks
            )
            actual = train_lstm(examples, 4, 1, epochs=1).tensors

        minibatches = defaultdict(list)
        for values, minibatch_id in examples.tiles.collect():
            minibatches[minibatch_id].append(values + [np.nan] * (12 - len(values)))

        def compute_minibatch_gradient(weights, step, minibatches=minibatches):
            return flatten(
                lstm_gradient.compute_gradient(weights, np.array(minibatches[step])),
                initial_weights,
            )

        expected = run_adam(
            initial_weights, compute_minibatch_gradient, MINIBATCHES, LEARNING_RATE
        )
        assert flatten(actual, initial_weights) == pytest.approx(
            flatten(expected, initial_weights), abs=1e-7
        )
