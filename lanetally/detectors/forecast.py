"""Forecast detector: flags the buckets with the largest one-step-ahead forecast errors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lanetally.detectors.base import ANOMALY_QUANTILE, Detection, meets_threshold
from lanetally.functions.clock import STEP_MINUTES, time_to_slot
from lanetally.models.forecasters import Forecaster
from lanetally.operators.features import total_count
from lanetally.operators.forecasting import with_forecasts
from lanetally.operators.numbering import with_row_number
from lanetally.operators.quantiles import exact_quantiles
from lanetally.operators.series import build_gap_free_series
from lanetally.runtime import materialize


@dataclass(frozen=True)
class ForecastDetector:
    """Scores buckets with a supplied forecaster; no training is performed.

    Buckets are flagged against one global threshold: a quantile of the errors across all series, including gaps.
    With ``step_minutes=None``, each series uses its distinct timestamps, without bucketing or gap filling.
    """

    forecaster: Forecaster
    quantile: float = ANOMALY_QUANTILE
    step_minutes: int | None = STEP_MINUTES

    def detect(self, df: DataFrame, group_by: str) -> Detection:
        """Score each row with its bucket's absolute error. ``verdicts`` also includes each bucket's ``forecast``."""
        if self.step_minutes is None:
            series = _build_observed_series(df, group_by)
            slot = col("start_time")
        else:
            series = build_gap_free_series(df, group_by, self.step_minutes)
            slot = time_to_slot("start_time", self.step_minutes)
        scored_series, threshold = self.judge_series(series)
        results = scored_series.where(col("forecast").isNotNull())
        series_lengths = scored_series.groupBy("series").agg(
            F.max("position").alias("points")
        )
        skipped = series_lengths.where(col("points") <= self.forecaster.context_length)
        return Detection(
            df, results, {"series": col(group_by), "slot": slot}, threshold, skipped
        )

    def judge_series(self, series: DataFrame) -> tuple[DataFrame, float | None]:
        """Add ``forecast``, ``anomaly_score`` and ``flagged`` to gap-free series; also return the threshold.

        Computing the threshold takes several passes, so the forecasts are materialized to run inference only once.
        """
        forecasts = materialize(with_forecasts(series, {"forecast": self.forecaster}))
        errors = forecasts.withColumn(
            "anomaly_score", F.abs(col("total_count") - col("forecast"))
        )
        (threshold,) = exact_quantiles(errors, "anomaly_score", [self.quantile])
        return (
            errors.withColumn("flagged", meets_threshold("anomaly_score", threshold)),
            threshold,
        )


def _build_observed_series(df: DataFrame, group_by: str) -> DataFrame:
    valid_df = df.where(col(group_by).isNotNull() & col("start_time").isNotNull())
    totals = valid_df.groupBy(
        col(group_by).alias("series"), col("start_time").alias("slot")
    ).agg(total_count())
    return with_row_number(totals, ["series"], ["slot"])
