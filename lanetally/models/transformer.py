"""A pretrained transformer forecaster whose weights are supplied in a table."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lanetally.models.forecasters import CONTEXT_LENGTH
from lanetally.models.weights import Weights

# Contexts per forward pass, sized so that the arrays fit in the CPU cache.
_CHUNK_CONTEXTS = 64


def tensor_shapes(
    max_patches: int, patch_size: int, dim: int, layers: int, levels: int
) -> dict[str, tuple[int, ...]]:
    """Return the tensor shapes of a transformer that reads up to ``max_patches`` and forecasts ``levels`` quantiles."""
    attention = dict.fromkeys(("query", "key", "value", "output"), (dim, dim))
    per_layer = {
        "norm1": (dim,),
        "norm2": (dim,),
        **attention,
        "up": (2 * dim, dim),
        "down": (dim, 2 * dim),
    }
    return {
        "embed.weight": (dim, patch_size),
        "embed.bias": (dim,),
        "position": (max_patches, dim),
        **{
            f"layer{layer}.{name}": shape
            for layer in range(layers)
            for name, shape in per_layer.items()
        },
        "head.weight": (levels, dim),
        "head.bias": (levels,),
    }


@dataclass(frozen=True, eq=False)
class PatchTransformer:
    """An encoder over patches of the standardised context (Nie et al., "A Time Series is Worth 64 Words", 2023).

    The forecast for the quantile at index ``level`` is computed from the final hidden state of the latest patch.
    """

    weights: Weights
    heads: int
    layers: int
    level: int
    context_length: int

    def predict(self, contexts: np.ndarray) -> np.ndarray:
        mean = contexts.mean(axis=1)
        std = contexts.std(axis=1)
        forecasts = mean.copy()
        non_constant = np.flatnonzero(std > 0)
        weights = {name: tensor.astype(float) for name, tensor in self.weights.items()}
        for start in range(0, len(non_constant), _CHUNK_CONTEXTS):
            indices = non_constant[start : start + _CHUNK_CONTEXTS]
            scaled = np.arcsinh(
                (contexts[indices] - mean[indices, None]) / std[indices, None]
            )
            forecasts[indices] += std[indices] * np.sinh(self._forward(weights, scaled))
        return forecasts

    def _forward(self, weights: Weights, scaled: np.ndarray) -> np.ndarray:
        patches = scaled.reshape(len(scaled), -1, weights["embed.weight"].shape[1])
        position_embeddings = weights["position"][: patches.shape[1]][::-1]
        states = (
            _linear(weights["embed.weight"], patches)
            + weights["embed.bias"]
            + position_embeddings
        )
        for layer in range(self.layers):
            params = {
                name.removeprefix(f"layer{layer}."): tensor
                for name, tensor in weights.items()
            }
            normed = _rms_norm(states) * params["norm1"]
            # The output head only reads the latest patch, so the last layer can skip the others.
            active = slice(-1, None) if layer == self.layers - 1 else slice(None)
            states = states[:, active] + _linear(
                params["output"], self._attend(params, normed[:, active], normed)
            )
            states += _linear(
                params["down"],
                np.maximum(
                    _linear(params["up"], _rms_norm(states) * params["norm2"]), 0
                ),
            )
        return (
            states[:, -1] @ weights["head.weight"][self.level]
            + weights["head.bias"][self.level]
        )

    def _attend(
        self, params: Weights, query_states: np.ndarray, kv_states: np.ndarray
    ) -> np.ndarray:
        queries, keys, values = (
            _linear(params[name], states)
            .reshape(*states.shape[:2], self.heads, -1)
            .swapaxes(1, 2)
            for name, states in (
                ("query", query_states),
                ("key", kv_states),
                ("value", kv_states),
            )
        )
        scores = queries @ keys.swapaxes(2, 3) / np.sqrt(keys.shape[3])
        exp_scores = np.exp(scores - scores.max(axis=3, keepdims=True))
        return (
            (exp_scores @ values / exp_scores.sum(axis=3, keepdims=True))
            .swapaxes(1, 2)
            .reshape(query_states.shape)
        )


def _linear(weight: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    return (inputs.reshape(-1, inputs.shape[-1]) @ weight.T).reshape(
        *inputs.shape[:-1], -1
    )


def _rms_norm(states: np.ndarray) -> np.ndarray:
    return states / np.sqrt(np.square(states).mean(axis=-1, keepdims=True) + 1e-6)
