"""Reusing LSTM computation across overlapping windows must not change the scores."""

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from lanetally.detectors import LstmDetector
from lanetally.models import lstm
from lanetally.models.lstm import LstmCheckpoint, tensor_shapes
from tests import brute_force, tables


def make_lstm_checkpoint(forget_bias, precision="float32"):
    rng = np.random.default_rng(0)
    tensors = {
        name: rng.uniform(-0.2, 0.2, shape).astype("float32")
        for name, shape in tensor_shapes(32, 2).items()
    }
    for layer in range(2):
        tensors[f"lstm.bias_ih_l{layer}"][32:64] = forget_bias
    return LstmCheckpoint(96, 32, 2, tensors, precision)


def make_sliding_windows(*lengths):
    rng = np.random.default_rng(1)
    return np.vstack(
        [sliding_window_view(rng.random(length), 96) for length in lengths]
    )


@pytest.mark.parametrize("forget_bias", [-2, 0, 10])
@pytest.mark.parametrize(
    ("precision", "tolerance"), [("float64", 1e-12), ("float32", 1e-6)]
)
def test_sliding_errors_match_reference_across_forget_biases(
    forget_bias, precision, tolerance
):
    checkpoint = make_lstm_checkpoint(forget_bias, precision)
    windows = make_sliding_windows(600, 96, 130)
    errors = checkpoint.sliding_errors(windows)
    assert errors == pytest.approx(
        brute_force.compute_lstm_errors(checkpoint, windows), rel=tolerance
    )
    assert (
        checkpoint.sliding_errors(windows[500:510]).tolist() == errors[500:510].tolist()
    )


def test_sliding_errors_match_reference_with_input_dependent_forget_gate():
    checkpoint = make_lstm_checkpoint(-3)
    checkpoint.tensors["lstm.weight_ih_l0"][32:64] = 15
    windows = sliding_window_view(
        np.repeat([0.0, 1.0, 0.0, 1.0, 0.0], [480, 120, 200, 40, 800]), 96
    )
    assert checkpoint.sliding_errors(windows) == pytest.approx(
        brute_force.compute_lstm_errors(checkpoint, windows), rel=1e-5
    )


def test_low_forget_bias_reduces_computed_timesteps(monkeypatch):
    step_counts = []
    original_read = lstm._BatchedLstm.read
    monkeypatch.setattr(
        lstm._BatchedLstm,
        "read",
        lambda self, inputs: step_counts.append(inputs.size)
        or original_read(self, inputs),
    )
    windows = make_sliding_windows(2000)
    make_lstm_checkpoint(-2).sliding_errors(windows)
    assert 0 < sum(step_counts) < 0.4 * windows.size


def test_flagged_scores_exactly_match_per_window_errors(spark):
    counts = np.random.default_rng(2).integers(0, 65, 2000)
    rows = [
        tables.make_count_row(slot, int(count), id=slot)
        for slot, count in enumerate(counts)
    ]
    detector = LstmDetector(make_lstm_checkpoint(-2), quantile=0.9)
    flagged_rows = (
        detector.detect(tables.make_counts_df(spark, rows), "category")
        .flagged()
        .orderBy("start_time")
        .collect()
    )
    window_errors = detector.checkpoint.reconstruction_errors(
        sliding_window_view(counts / 64, 96)
    )
    assert [row.anomaly_score for row in flagged_rows] == window_errors[
        window_errors >= np.quantile(window_errors, 0.9)
    ].tolist()
