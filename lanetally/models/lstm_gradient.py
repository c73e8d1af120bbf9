"""Weight initialisation and backpropagation through time for the reconstruction LSTM.

Shorter training sequences are padded at the end with NaN.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from lanetally.models.lstm import tensor_shapes
from lanetally.models.weights import Weights

_PARAM_NAMES = ("weight_ih", "weight_hh", "bias_ih", "bias_hh")


def init_weights(hidden_size: int, num_layers: int, seed: int) -> Weights:
    """Return small random weights and zero biases, since random biases would dominate the often tiny scaled counts."""
    rng = np.random.default_rng(seed)
    return {
        name: (
            rng.uniform(-1, 1, shape) * (0 if "bias" in name else shape[-1] ** -0.5)
        ).astype(np.float32)
        for name, shape in tensor_shapes(hidden_size, num_layers).items()
    }


def squared_error(weights: Weights, sequences: np.ndarray) -> float:
    """Return the squared reconstruction error, summed over all time steps."""
    return accumulate_error(weights, [sequences])[1]


def compute_gradient(weights: Weights, sequences: np.ndarray) -> Weights:
    """Return the gradient of the mean squared error per time step."""
    num_points, grads = accumulate_gradient(weights, [sequences])
    return {name: grad / num_points for name, grad in grads.items()}


def accumulate_error(
    weights: Weights, chunks: Iterable[np.ndarray]
) -> tuple[int, float]:
    """Return the number of data points and the total squared error across chunks of sequences."""
    layers = _build_layers(weights)
    num_points = 0
    total_error = 0.0
    for sequences in chunks:
        num_points += int(np.isfinite(sequences).sum())
        total_error += float(
            np.square(_compute_residuals(weights, layers, sequences), dtype=float).sum()
        )
    return num_points, total_error


def accumulate_gradient(
    weights: Weights, chunks: Iterable[np.ndarray]
) -> tuple[int, Weights]:
    """Return the number of data points and the gradient of the total squared error across chunks of sequences."""
    layers, num_points = _build_layers(weights), 0
    grads = {name: np.zeros(weights[name].shape) for name in ("fc.weight", "fc.bias")}
    for sequences in chunks:
        num_points += int(np.isfinite(sequences).sum())
        d_output = 2 * _compute_residuals(weights, layers, sequences)
        grads["fc.weight"] += (
            (layers[-1].hidden[1:] @ d_output[:, :, None]).sum(axis=0).T
        )
        grads["fc.bias"] += d_output.sum()
        for step in reversed(range(len(d_output))):
            d_x = weights["fc.weight"].T * d_output[step]
            for layer in reversed(layers):
                d_x = layer.backward(step, d_x)
    for layer in layers:
        grads |= layer.slopes()
    return num_points, grads


class _LstmLayer:
    """An LSTM layer that stores its activations by step, unit and sequence, and accumulates weight gradients.

    Each step is computed in place while it is in the CPU cache, and chunks of the same shape reuse the buffers.
    """

    def __init__(self, weights: Weights, number: int):
        self.names = [f"lstm.{param}_l{number}" for param in _PARAM_NAMES]
        weight_ih, weight_hh, bias_ih, bias_hh = (weights[name] for name in self.names)
        fused = np.column_stack([weight_ih, weight_hh, bias_ih + bias_hh])
        in_gate, forget_gate, cell_gate, out_gate = np.split(fused, 4)
        # sigmoid(x) = (1 + tanh(x / 2)) / 2, so a single tanh computes all four gates.
        self.to_gates = np.vstack(
            [in_gate / 2, forget_gate / 2, cell_gate, out_gate / 2]
        )
        self.from_gates = np.ascontiguousarray(fused[:, :-1].T)
        self.d_fused = np.zeros(fused.shape)
        self.d_step = np.empty_like(fused)
        self.units, self.shape = weight_hh.shape[1], None

    def begin(self, num_steps: int, batch_size: int) -> None:
        """Prepare the buffers for a chunk. Index 0 of ``cells`` and ``hidden`` holds the initial zero state."""
        dtype = self.to_gates.dtype
        if self.shape != (num_steps, batch_size):
            self.shape = num_steps, batch_size
            self.stacked = np.zeros(
                (num_steps + 1, self.to_gates.shape[1], batch_size), dtype
            )
            self.stacked[:, -1] = 1
            self.hidden = self.stacked[:, -self.units - 1 : -1]
            self.gates = np.empty((num_steps, 4, self.units, batch_size), dtype)
            self.cells, self.squashed = np.zeros(
                (2, num_steps + 1, self.units, batch_size), dtype
            )
            self.d_gates = np.empty_like(self.gates[0])
        self.d_hidden, self.d_cell = np.zeros((2, self.units, batch_size), dtype)

    def forward(self, step: int, x: np.ndarray) -> np.ndarray:
        """Run the forward pass for one time step and return the hidden state."""
        stacked = self.stacked[step]
        gates = self.gates[step]
        stacked[: -self.units - 1] = x
        np.matmul(self.to_gates, stacked, out=gates.reshape(4 * self.units, -1))
        in_gate, forget_gate, cell_gate, out_gate = np.tanh(gates, out=gates)
        for sigmoid_gates in (gates[:2], out_gate):
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
        cell = np.multiply(forget_gate, self.cells[step], out=self.cells[step + 1])
        cell += in_gate * cell_gate
        return np.multiply(
            out_gate, np.tanh(cell, out=self.squashed[step]), out=self.hidden[step + 1]
        )

    def backward(self, step: int, d_output: np.ndarray) -> np.ndarray:
        """Backpropagate one time step and return the input gradient. Must be called in reverse step order."""
        gates = self.gates[step]
        d_gates = self.d_gates
        tanh_cell = self.squashed[step]
        in_gate, forget_gate, cell_gate, out_gate = gates
        d_state = d_output + self.d_hidden
        self.d_cell += d_state * (out_gate - self.hidden[step + 1] * tanh_cell)
        d_in_gate, d_forget_gate, d_cell_gate, d_out_gate = np.subtract(
            1, gates, out=d_gates
        )
        gated_d_cell = self.d_cell * in_gate
        self.d_cell *= forget_gate
        d_in_gate *= gated_d_cell * cell_gate
        d_forget_gate *= self.d_cell * self.cells[step]
        d_cell_gate *= gated_d_cell * (1 + cell_gate)
        d_out_gate *= d_state * self.hidden[step + 1]
        d_gates = d_gates.reshape(4 * self.units, -1)
        self.d_fused += np.matmul(d_gates, self.stacked[step].T, out=self.d_step)
        d_stacked = self.from_gates @ d_gates
        self.d_hidden = d_stacked[-self.units :]
        return d_stacked[: -self.units]

    def slopes(self) -> Weights:
        """Return the gradients accumulated so far, keyed by tensor name."""
        d_ih, d_hh, d_bias = np.split(self.d_fused, [-self.units - 1, -1], axis=1)
        return dict(zip(self.names, (d_ih, d_hh, d_bias[:, 0], d_bias[:, 0])))


def _build_layers(weights: Weights) -> list[_LstmLayer]:
    return [
        _LstmLayer(weights, index)
        for index in range(sum("weight_ih" in name for name in weights))
    ]


def _compute_residuals(
    weights: Weights, layers: list[_LstmLayer], sequences: np.ndarray
) -> np.ndarray:
    """Return reconstruction minus target, indexed by step and sequence, with 0 at missing steps."""
    targets = sequences.T.astype(weights["fc.bias"].dtype)
    for layer in layers:
        layer.begin(*targets.shape)
    for step, x in enumerate(np.nan_to_num(targets)):
        for layer in layers:
            x = layer.forward(step, x)
    return np.nan_to_num(
        weights["fc.weight"][0] @ layers[-1].hidden[1:] + weights["fc.bias"] - targets
    )
