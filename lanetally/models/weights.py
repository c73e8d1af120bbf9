"""Validation, serialisation and Adam optimisation (Kingma and Ba, 2015) of named weight tensors."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence

import numpy as np

Weights = dict[str, np.ndarray]
StoredTensor = tuple[str, Sequence[int], Sequence[float]]

# Adam's beta1 and beta2 are lower than usual because each step is a Spark job and there are only a few dozen.
_MEAN_DECAY, _SQUARE_DECAY = 0.8, 0.95


class InvalidCheckpointError(ValueError):
    """Raised when stored tensors do not match the model architecture."""


def load_weights(
    state: Sequence[StoredTensor], shapes: Mapping[str, tuple[int, ...]]
) -> Weights:
    """Deserialise flattened tensors, rejecting missing or extra tensors, shape mismatches and non-finite values."""
    expected = Counter(shapes.keys())
    found = Counter(name for name, _, _ in state)
    if expected != found:
        raise InvalidCheckpointError(
            f"missing tensors: {list(expected - found)}; extra tensors: {list(found - expected)}"
        )
    weights = {}
    for name, shape, raw_values in state:
        values = np.array([] if raw_values is None else raw_values, dtype=np.float32)
        if tuple(shape or ()) != shapes[name] or values.size != math.prod(shapes[name]):
            raise InvalidCheckpointError(
                f"misshapen tensor {name}: {shape} with {values.size} values, not {shapes[name]}"
            )
        if not np.isfinite(values).all():
            raise InvalidCheckpointError(
                f"tensor {name} holds values that are not finite"
            )
        weights[name] = values.reshape(shapes[name])
    return weights


def serialize_weights(weights: Weights) -> list[StoredTensor]:
    """Return each tensor's name, shape and values, flattened in row-major order."""
    return [
        (name, list(tensor.shape), tensor.ravel().tolist())
        for name, tensor in weights.items()
    ]


def flatten(weights: Weights, template: Weights) -> np.ndarray:
    """Concatenate all tensors into one vector, in the key order of ``template``."""
    return np.concatenate([weights[name].ravel() for name in template])


def unflatten(vector: np.ndarray, template: Weights) -> Weights:
    """Split ``vector`` into views with the names and shapes of ``template``."""
    parts = np.split(
        vector, np.cumsum([tensor.size for tensor in template.values()])[:-1]
    )
    return {
        name: part.reshape(tensor.shape)
        for (name, tensor), part in zip(template.items(), parts)
    }


def run_adam(
    weights: Weights,
    grad_fn: Callable[[Weights, int], np.ndarray],
    num_steps: int,
    lr: float,
) -> Weights:
    """Run Adam for ``num_steps`` steps, decaying the learning rate linearly to 0.

    ``grad_fn`` takes the current weights and the step index, and returns the flattened gradient.
    """
    params = flatten(weights, weights).astype(float)
    exp_avg = np.zeros_like(params)
    exp_avg_sq = np.zeros_like(params)
    for step in range(num_steps):
        grad = grad_fn(unflatten(params, weights), step)
        exp_avg += (1 - _MEAN_DECAY) * (grad - exp_avg)
        exp_avg_sq += (1 - _SQUARE_DECAY) * (grad * grad - exp_avg_sq)
        denom = np.sqrt(exp_avg_sq / (1 - _SQUARE_DECAY ** (step + 1))) + 1e-8
        params = (
            params
            - lr
            * (1 - step / num_steps)
            * exp_avg
            / (1 - _MEAN_DECAY ** (step + 1))
            / denom
        )
    return unflatten(params.astype(np.float32), weights)
