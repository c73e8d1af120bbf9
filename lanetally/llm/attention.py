"""Gated attention over bags of feature vectors (Ilse, Tomczak and Welling, 2018).

Bags are stored contiguously: ``instances`` holds their concatenated rows and ``sizes`` their lengths. Bags must be
non-empty.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from lanetally.llm.words import sizes_to_offsets
from lanetally.models.weights import Weights

EMBEDDING_SIZE = 32
ATTENTION_SIZE = 16


class ForwardResult(NamedTuple):
    """Outputs of a forward pass. The first four fields are per instance, and the last two are per bag."""

    embedded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


def forward(
    weights: Weights, instances: np.ndarray, sizes: np.ndarray
) -> ForwardResult:
    offsets = sizes_to_offsets(sizes)[:-1]
    embedded = np.tanh(instances @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(embedded @ weights["content"])
    gate = _sigmoid(embedded @ weights["gate"])
    relevance = (content * gate) @ weights["relevance"]
    attention = np.exp(
        relevance - np.repeat(np.maximum.reduceat(relevance, offsets), sizes)
    )
    attention /= np.repeat(np.add.reduceat(attention, offsets), sizes)
    pooled = np.add.reduceat(attention[:, None] * embedded, offsets)
    return ForwardResult(
        embedded,
        content,
        gate,
        attention,
        pooled,
        _sigmoid(pooled @ weights["head"] + weights["head_bias"]),
    )


def compute_gradient(
    weights: Weights, instances: np.ndarray, sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean cross-entropy loss over bags with respect to the weights."""
    embedded, content, gate, attention, pooled, probability = forward(
        weights, instances, sizes
    )
    error = (probability - labels) / len(labels)
    weighted_error = attention * np.repeat(error, sizes)
    grad_relevance = weighted_error * (
        embedded @ weights["head"] - np.repeat(pooled @ weights["head"], sizes)
    )
    grad_product = np.outer(grad_relevance, weights["relevance"])
    grad_content = grad_product * gate * (1 - content**2)
    grad_gate = grad_product * content * gate * (1 - gate)
    grad_embedded = grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
    grad_encoder = (grad_embedded + np.outer(weighted_error, weights["head"])) * (
        1 - embedded**2
    )
    return {
        "encoder": instances.T @ grad_encoder,
        "encoder_bias": grad_encoder.sum(axis=0),
        "content": embedded.T @ grad_content,
        "gate": embedded.T @ grad_gate,
        "relevance": grad_relevance @ (content * gate),
        "head": error @ pooled,
        "head_bias": error.sum(keepdims=True),
    }


def init_weights(num_features: int, rng: np.random.Generator) -> Weights:
    """Initialize the hidden layers randomly and the head to zero, so every bag starts with probability 0.5."""

    def init_layer(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    return {
        "encoder": init_layer(num_features, EMBEDDING_SIZE),
        "encoder_bias": np.zeros(EMBEDDING_SIZE),
        "content": init_layer(EMBEDDING_SIZE, ATTENTION_SIZE),
        "gate": init_layer(EMBEDDING_SIZE, ATTENTION_SIZE),
        "relevance": init_layer(ATTENTION_SIZE),
        "head": np.zeros(EMBEDDING_SIZE),
        "head_bias": np.zeros(1),
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
