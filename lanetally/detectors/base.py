"""Shared detector components: the interface, the result type and the global error threshold check."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from lanetally.functions.reasons import anomaly_reason
from lanetally.operators.lookup import LookupTable
from lanetally.sources.columns import raw_column

ANOMALY_QUANTILE = 0.99

# Floating-point tolerance for sums and means, whose rounding depends on aggregation order.
TOLERANCE = 1e-9


@dataclass(frozen=True, eq=False)
class Detection:
    """The result of running a detector on a DataFrame of traffic counts.

    ``verdicts`` holds ``anomaly_score`` and ``flagged`` at the detector's granularity: per bucket, row or
    feature vector. ``keys`` defines the join keys from ``rows`` to ``verdicts``. ``skipped`` lists the series
    that were too short to score. ``columns`` selects the columns of ``rows`` to output (all by default); result
    columns overwrite input columns with the same name.
    """

    rows: DataFrame
    verdicts: DataFrame
    keys: Mapping[str, Column]
    threshold: float | None = None
    skipped: DataFrame | None = None
    columns: Sequence[str] | None = None

    def scored(self) -> DataFrame:
        """Return each input row once, with ``anomaly_score`` and ``label``. Both are 0 for unscored rows."""
        joined = self._joined(self.verdicts.where(col("anomaly_score") != 0), "left")
        return joined.select(
            *self._shown("anomaly_score", "label"),
            *score_and_label("_score", "_flagged"),
        )

    def flagged(self) -> DataFrame:
        """Return the flagged rows with ``anomaly_score``. Cheaper than ``scored`` because few keys are flagged."""
        joined = self._joined(self.verdicts.where("flagged"), "inner")
        return joined.select(
            *self._shown("anomaly_score"), col("_score").alias("anomaly_score")
        )

    def report(self) -> DataFrame:
        """Return the flagged rows with their ``anomaly_score`` and most likely ``reason``."""
        weekday = "weekday" if "weekday" in self.rows.columns else None
        return (
            self.flagged()
            .drop("reason")
            .withColumn("reason", anomaly_reason(weekday=weekday))
        )

    def _shown(self, *excluded: str) -> list[Column]:
        return [
            raw_column(name)
            for name in self.columns or self.rows.columns
            if name.lower() not in excluded
        ]

    def _joined(self, scores: DataFrame, how: str) -> DataFrame:
        scores = scores.select(*self.keys, "anomaly_score", "flagged").toDF(
            *self.keys, "_score", "_flagged"
        )
        if "id" in self.keys:
            return self.rows.join(LookupTable(scores).hinted, "id", how)
        key_aliases = {name: f"_unit_{name}" for name in self.keys}
        keyed_df = self.rows.withColumns(
            {key_aliases[name]: key for name, key in self.keys.items()}
        )
        return LookupTable(scores.withColumnsRenamed(key_aliases)).join(
            keyed_df, list(key_aliases.values()), how
        )


class Detector(Protocol):
    """A fitted or loaded model that can score any DataFrame of traffic counts."""

    def detect(self, df: DataFrame, group_by: str) -> Detection:
        """Detect anomalies in ``df``, treating each value of ``group_by`` as a separate series."""


def score_and_label(
    score_col: str = "anomaly_score", flag_col: str = "flagged"
) -> tuple[Column, Column]:
    """Build the ``anomaly_score`` and ``label`` output columns, defaulting both to 0 for unscored rows."""
    return coalesce(score_col, lit(0.0)).alias("anomaly_score"), when(
        col(flag_col), 1
    ).otherwise(0).alias("label")


def meets_threshold(
    score_col: str, threshold: Column | float | None, tolerance: float = TOLERANCE
) -> Column:
    """Return whether ``score_col`` is at or above the threshold.

    A zero or null threshold flags nothing. A threshold of 0 means that nearly all errors are 0, so applying it
    would flag every row.
    """
    cutoff = lit(threshold).cast("double")
    return coalesce((cutoff > 0) & (col(score_col) >= cutoff - tolerance), lit(False))
