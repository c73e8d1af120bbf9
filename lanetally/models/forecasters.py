"""One-step-ahead forecasters. Any object with a ``context_length`` and a ``predict`` method can be used as one."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

import numpy as np

CONTEXT_LENGTH = 256

# A context's robust peak uses its eighth largest value: eight readings span two hours, longer than a glitch lasts.
ROBUST_PEAK_RANK = 8


class Forecaster(Protocol):
    """Predicts a bucket from the preceding ``context_length`` buckets."""

    context_length: int

    def predict(self, contexts: np.ndarray) -> np.ndarray:
        """Return one forecast per row of ``contexts``, whose values are ordered from oldest to newest."""


@dataclass(frozen=True)
class LagForecaster:
    """Predicts the value observed ``lag`` buckets earlier; a lag of 96 is the same time on the previous day."""

    lag: int
    context_length: int = CONTEXT_LENGTH

    def __post_init__(self):
        if not 1 <= self.lag <= self.context_length:
            raise ValueError(
                f"the lag must lie within the context of {self.context_length}, got {self.lag}"
            )

    def predict(self, contexts: np.ndarray) -> np.ndarray:
        return contexts[:, -self.lag]


@dataclass(frozen=True)
class MedianForecaster:
    """Predicts the median of the context."""

    context_length: int = CONTEXT_LENGTH

    def predict(self, contexts: np.ndarray) -> np.ndarray:
        return np.median(contexts, axis=1)


@dataclass(frozen=True)
class LinearForecaster:
    """A linear autoregressive model with an intercept, where the k-th weight applies to the value at lag k.

    If ``spike_factor`` is set, the context is first clipped to that multiple of its robust peak, so that
    a single outlier does not distort the following days' forecasts.
    """

    intercept: float
    lag_weights: tuple[float, ...]
    quantile_level: float = 0.5
    spike_factor: float | None = None

    @property
    def context_length(self) -> int:
        return len(self.lag_weights)

    def predict(self, contexts: np.ndarray) -> np.ndarray:
        if self.spike_factor is not None:
            limit = self.spike_factor * robust_peak(contexts)
            contexts = np.clip(contexts, -limit, limit)
        return self.intercept + contexts @ np.array(self.lag_weights[::-1], dtype=float)


def robust_peak(contexts: np.ndarray) -> np.ndarray:
    """Return a column vector with each context's peak magnitude, robust to a few outliers and at least 1."""
    rank = min(ROBUST_PEAK_RANK, contexts.shape[1])
    return 1 + np.partition(np.abs(contexts), -rank, axis=1)[:, [-rank]]
