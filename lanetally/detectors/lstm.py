"""LSTM detector: flags the rows whose trailing windows have the highest reconstruction error."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from lanetally.detectors.base import ANOMALY_QUANTILE, Detection, meets_threshold
from lanetally.models.lstm import LstmCheckpoint
from lanetally.operators.numbering import with_ids
from lanetally.operators.quantiles import exact_quantiles
from lanetally.operators.sliding import (
    WindowFunction,
    apply_to_selected_windows,
    apply_to_windows,
    build_scaled_series,
)
from lanetally.runtime import materialize
from lanetally.sources.counts import SORT_COLUMNS

# Maximum rows per task. With the default network, this limits recomputation after executor loss to a few minutes.
TASK_ROWS = 500_000
# Relative margin below the threshold for rescoring: 100 times a score's float32 relative error of about 1e-6.
ROUNDING_MARGIN = 1e-4


@dataclass(frozen=True)
class LstmDetector:
    """Scores raw rows, rather than buckets, with a supplied checkpoint; no training is performed."""

    checkpoint: LstmCheckpoint
    quantile: float = ANOMALY_QUANTILE

    def detect(self, df: DataFrame, group_by: str) -> Detection:
        """Score each row with the reconstruction error of its trailing window, using one threshold for all groups.

        The first rows of a group have no full window, so they get a null score and are excluded from the threshold.
        Timestamp ties are broken by ``id``, or by the row's values if there is no ``id`` column.
        """
        columns = df.columns
        df = with_ids(df, SORT_COLUMNS)
        scores = self._scores(build_scaled_series(df, group_by))
        (threshold,) = exact_quantiles(scores, "anomaly_score", [self.quantile])
        results = scores.withColumn(
            "flagged", meets_threshold("anomaly_score", threshold, tolerance=0)
        )
        return Detection(df, results, {"id": col("id")}, threshold, columns=columns)

    def _scores(self, points: DataFrame) -> DataFrame:
        """Return the ``id`` and ``anomaly_score`` of each point.

        In float32, sharing computation between windows affects the last digits of a score. Windows near or above the
        threshold are therefore rescored independently, so this rounding affects neither the threshold nor reports.
        """
        errors = with_reconstruction_errors(points, self.checkpoint)
        score = col("anomaly_score")
        if self.checkpoint.precision == "float64":
            return materialize(errors.select("id", score))
        errors = materialize(errors)
        (threshold,) = exact_quantiles(errors, "anomaly_score", [self.quantile])
        if not threshold:
            return errors.select("id", score)
        needs_rescore = meets_threshold(
            "anomaly_score", threshold, tolerance=ROUNDING_MARGIN * threshold
        )
        window_ends = errors.where(needs_rescore)
        rescore_fn = WindowFunction(
            self.checkpoint.seq_len, self.checkpoint.reconstruction_errors
        )
        rescored = apply_to_selected_windows(
            points,
            window_ends,
            {"anomaly_score": rescore_fn},
            -(-window_ends.count() // TASK_ROWS),
        )
        return (
            errors.where(~needs_rescore)
            .select("id", score)
            .union(materialize(rescored.select("id", score)))
        )


def with_reconstruction_errors(
    points: DataFrame, checkpoint: LstmCheckpoint
) -> DataFrame:
    """Add ``anomaly_score`` to indexed, scaled points. The score is null for points without a full trailing window."""
    num_points, num_windows = points.agg(
        count("*"), count_if(col("position") >= checkpoint.seq_len)
    ).first()
    # Shared computation starts a forward pass at every point, which is wasteful for series barely longer than a window.
    error_fn = (
        checkpoint.sliding_errors
        if 2 * num_windows > num_points
        else checkpoint.reconstruction_errors
    )
    window_fn = WindowFunction(checkpoint.seq_len, error_fn)
    return apply_to_windows(
        points, {"anomaly_score": window_fn}, min_tasks=-(-num_points // TASK_ROWS)
    )
