"""A stacked LSTM with a linear output at every time step, used to reconstruct its input window."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lanetally.models.weights import (
    InvalidCheckpointError,
    StoredTensor,
    Weights,
    load_weights,
)

# Defaults for checkpoints that do not specify their dimensions.
DEFAULT_SEQ_LEN = 96
DEFAULT_HIDDEN_SIZE = 64
DEFAULT_NUM_LAYERS = 2

# Hidden units times windows per forward step, sized so that the arrays fit in the CPU cache.
_CHUNK_CELLS = 16_384
# Comparing the states of adjacent runs costs about half a step, so only check periodically.
_CONVERGENCE_CHECK_INTERVAL = 8


def tensor_shapes(hidden_size: int, num_layers: int) -> dict[str, tuple[int, ...]]:
    """Return the checkpoint's tensor shapes by PyTorch name. Gate order is input, forget, cell, output."""
    gate_size = 4 * hidden_size
    shapes: dict[str, tuple[int, ...]] = {}
    for layer in range(num_layers):
        shapes[f"lstm.weight_ih_l{layer}"] = (gate_size, hidden_size if layer else 1)
        shapes[f"lstm.weight_hh_l{layer}"] = (gate_size, hidden_size)
        shapes[f"lstm.bias_ih_l{layer}"] = (gate_size,)
        shapes[f"lstm.bias_hh_l{layer}"] = (gate_size,)
    return {**shapes, "fc.weight": (1, hidden_size), "fc.bias": (1,)}


@dataclass(frozen=True, eq=False)
class LstmCheckpoint:
    """Validated LSTM weights with their window length and inference ``precision``.

    ``float32`` is up to twice as fast as ``float64``, with a relative score error of about 1e-6.
    """

    seq_len: int
    hidden_size: int
    num_layers: int
    tensors: Weights
    precision: str = "float64"

    def __post_init__(self):
        if self.precision not in ("float32", "float64"):
            raise ValueError(
                f"the precision must be float32 or float64, not {self.precision!r}"
            )

    @classmethod
    def from_state(
        cls,
        state: Sequence[StoredTensor],
        seq_len: int | None = None,
        hidden_size: int | None = None,
        num_layers: int | None = None,
    ) -> LstmCheckpoint:
        """Build a checkpoint from flattened tensors, rejecting missing or extra tensors and shape mismatches."""
        seq_len = DEFAULT_SEQ_LEN if seq_len is None else seq_len
        hidden_size = DEFAULT_HIDDEN_SIZE if hidden_size is None else hidden_size
        num_layers = DEFAULT_NUM_LAYERS if num_layers is None else num_layers
        if min(seq_len, hidden_size, num_layers) < 1:
            raise InvalidCheckpointError(
                "window length, hidden size and layers must be positive"
            )
        return cls(
            seq_len,
            hidden_size,
            num_layers,
            load_weights(state, tensor_shapes(hidden_size, num_layers)),
        )

    def reconstruction_errors(self, windows: np.ndarray) -> np.ndarray:
        """Return the mean squared reconstruction error of each window.

        Chunks are padded to a fixed size, so a window's score does not depend on the rest of the batch.
        """
        layers = self._fused_layers()
        chunk_size = self._chunk_size()
        errors = np.empty(len(windows))
        for start in range(0, len(windows), chunk_size):
            chunk = windows[start : start + chunk_size]
            inputs = np.zeros((windows.shape[1], chunk_size), self.precision)
            inputs[:, : len(chunk)] = chunk.T
            outputs = self._runs(layers).read(inputs)
            errors[start : start + chunk_size] = self._errors(
                outputs.T[: len(chunk)], chunk
            )
        return errors

    def sliding_errors(self, windows: np.ndarray) -> np.ndarray:
        """Compute ``reconstruction_errors``, up to rounding, reusing work across overlapping sliding windows.

        An LSTM run starts at every value. Once a run's state converges to that of the run started one value later,
        their outputs match, so only the later run is needed. A window is complete when all runs started within it
        have converged; if they never do, they continue to the window's end. Each score depends only on its own window.
        """
        seq_len = windows.shape[1]
        first_check = np.finfo(self.precision).nmant + 1
        # A forget gate of 0.5 drops one bit per step, so runs rarely converge in fewer steps than there are mantissa bits.
        if seq_len <= first_check or not len(windows):
            return self.reconstruction_errors(windows)
        values, starts = _merge_overlapping_windows(windows)
        # Chunks overlap by one run, so that each run can be compared with the next.
        layers = self._fused_layers()
        stride = self._chunk_size() - 1
        lstms = {pos: self._runs(layers) for pos in range(0, len(values), stride)}
        inputs = sliding_window_view(
            np.pad(values.astype(self.precision), (0, stride + seq_len)), stride + 1
        )
        outputs = np.zeros((seq_len, len(lstms) * stride), self.precision)
        differs = np.ones(len(lstms) * stride, bool)
        errors = np.empty(len(windows))
        pending = np.arange(len(windows))
        for t0, t1 in pairwise(
            [0, *range(first_check, seq_len, _CONVERGENCE_CHECK_INTERVAL), seq_len]
        ):
            offsets, remaining = starts[pending], seq_len - t1
            for pos, lstm in lstms.items():
                if ((offsets < pos + stride) & (offsets + remaining >= pos)).any():
                    outputs[t0 : t1 - 1, pos : pos + stride] = lstm.read(
                        inputs[pos + t0 : pos + t1 - 1]
                    )[:, :-1]
                    prev_state = lstm.state()
                    outputs[t1 - 1, pos : pos + stride] = lstm.read(
                        inputs[pos + t1 - 1 : pos + t1]
                    )[0, :-1]
                    differs[pos : pos + stride] = lstm.differs_from_next(prev_state)
            done = ~sliding_window_view(differs, remaining)[offsets].any(axis=1)
            prefixes = outputs[: t1 - 1, offsets[done]].T
            suffixes = sliding_window_view(outputs[t1 - 1], remaining + 1)
            errors[pending[done]] = self._errors(
                np.hstack([prefixes, suffixes[offsets[done]]]), windows[pending[done]]
            )
            pending = pending[~done]
        return errors

    def _errors(self, outputs: np.ndarray, windows: np.ndarray) -> np.ndarray:
        return np.square(
            np.ascontiguousarray(outputs, dtype=float)
            + self.tensors["fc.bias"]
            - windows
        ).mean(axis=1)

    def _chunk_size(self) -> int:
        return max(_CHUNK_CELLS // self.hidden_size // 64, 1) * 64

    def _runs(self, layers: list[np.ndarray]) -> _BatchedLstm:
        return _BatchedLstm(
            layers, self.tensors["fc.weight"][0], self._chunk_size(), self.precision
        )

    def _fused_layers(self) -> list[np.ndarray]:
        """Return each layer's fused matrix, upcast to float64 if scores would otherwise depend on batch position."""
        layers = [
            self._fused_layer(layer).astype(self.precision)
            for layer in range(self.num_layers)
        ]
        if all(
            _is_matmul_column_invariant(layer.shape, self._chunk_size(), self.precision)
            for layer in layers
        ):
            return layers
        return [layer.astype(float) for layer in layers]

    def _fused_layer(self, layer: int) -> np.ndarray:
        """Build one matrix mapping (input, hidden state, 1) to the gates, ordered input, forget, output, cell.

        The first three are halved: sigmoid(x) = (1 + tanh(x / 2)) / 2, so a single tanh computes all four gates.
        """
        weight_ih, weight_hh, bias_ih, bias_hh = (
            self.tensors[f"lstm.{param}_l{layer}"]
            for param in ("weight_ih", "weight_hh", "bias_ih", "bias_hh")
        )
        bias = bias_ih.astype(float) + bias_hh
        in_gate, forget_gate, cell_gate, out_gate = np.split(
            np.column_stack([weight_ih, weight_hh, bias]), 4
        )
        return np.vstack([in_gate / 2, forget_gate / 2, out_gate / 2, cell_gate])


class _BatchedLstm:
    """A stateful LSTM forward pass over a batch of sequences, one per column, starting from zero state."""

    def __init__(
        self,
        layers: list[np.ndarray],
        output_weights: np.ndarray,
        columns: int,
        kind: str,
    ):
        self.layers = layers
        self.output = output_weights
        self.units = len(output_weights)
        self.inputs = [np.zeros((layer.shape[1], columns), kind) for layer in layers]
        for stacked in self.inputs:
            stacked[-1] = 1
        self.hidden = [stacked[-self.units - 1 : -1] for stacked in self.inputs]
        self.cells = np.zeros((len(layers), self.units, columns), kind)
        self.gates = np.empty((4 * self.units, columns), kind)

    def read(self, inputs: np.ndarray) -> np.ndarray:
        """Advance one time step per input row and return the outputs. The caller must add the output bias."""
        gates = self.gates
        sigmoid_gates = self.gates[: 3 * self.units]
        in_gate, forget_gate, out_gate, cell_gate = np.split(gates, 4)
        outputs = np.empty(inputs.shape, inputs.dtype)
        for step, x in enumerate(inputs):
            for layer, stacked, hidden, cell in zip(
                self.layers, self.inputs, self.hidden, self.cells
            ):
                stacked[: -self.units - 1] = x
                np.tanh(np.matmul(layer, stacked, out=gates), out=gates)
                sigmoid_gates *= 0.5
                sigmoid_gates += 0.5
                cell_gate *= in_gate
                cell *= forget_gate
                cell += cell_gate
                x = np.tanh(cell, out=hidden)
                x *= out_gate
            np.matmul(self.output, x, out=outputs[step])
        return outputs

    def state(self) -> np.ndarray:
        """Return a copy of the cell and hidden states, each indexed by layer, unit and column."""
        return np.array([self.cells, self.hidden])

    def differs_from_next(self, prev_state: np.ndarray) -> np.ndarray:
        """Flag columns whose state differs from the next column's ``prev_state`` by more than one step's rounding error.

        The tolerance is relative: it scales with each unit's cell state and the terms summed into it, however small.
        """
        scales = [
            np.abs(layer[-self.units :]) @ np.abs(stacked)
            for layer, stacked in zip(self.layers, self.inputs)
        ]
        tolerance = (
            2
            * np.finfo(prev_state.dtype).eps
            * (np.minimum(scales, 1) + np.abs(self.cells))
        )
        return ~(
            np.abs(self.state()[..., :-1] - prev_state[..., 1:]) <= tolerance[..., :-1]
        ).all(axis=(0, 1, 2))


@cache
def _is_matmul_column_invariant(
    shape: tuple[int, int], columns: int, kind: str
) -> bool:
    """Check whether matrix multiplication on this machine gives identical results for identical columns.

    OpenBLAS's single-precision AVX2 kernel does not: its rounding depends on the column's position.
    """
    rng = np.random.default_rng(0)
    product = rng.standard_normal(shape, kind) @ np.tile(
        rng.standard_normal((shape[1], 1), kind), columns
    )
    return bool((product == product[:, :1]).all())


def _merge_overlapping_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the windows and return the values with each window's start offset.

    A window that equals the previous one shifted by one step adds only its last value.
    """
    is_new = np.ones(windows.shape, bool)
    is_new[1:, :-1] = (windows[1:, :-1] != windows[:-1, 1:]).any(axis=1, keepdims=True)
    return windows[is_new], np.cumsum(is_new.sum(axis=1)) - windows.shape[1]
