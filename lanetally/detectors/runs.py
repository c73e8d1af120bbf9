"""Select a detector and a grouping by name."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from lanetally.detectors.base import ANOMALY_QUANTILE, Detection, Detector
from lanetally.detectors.forecast import ForecastDetector
from lanetally.detectors.forest import IsolationForest
from lanetally.detectors.lstm import LstmDetector
from lanetally.detectors.seasonal import SeasonalModel
from lanetally.functions.clock import SLOTS_PER_DAY, STEP_MINUTES
from lanetally.models.forecasters import Forecaster
from lanetally.models.lstm import LstmCheckpoint
from lanetally.operators.features import group_columns
from lanetally.runtime import run_concurrently

# Bucket detectors score buckets and need only their totals; the other detectors score individual rows.
BUCKET_DETECTORS = ("seasonal", "forecast")
DETECTORS = (*BUCKET_DETECTORS, "lstm", "isolation_forest")

SuppliedModel = Forecaster | LstmCheckpoint | SeasonalModel | IsolationForest | None


@dataclass(frozen=True)
class DetectorConfig:
    """A detector's name and settings. Each detector ignores the settings that do not apply to it.

    ``forecast`` and ``lstm`` require a ``model``. The other two are fitted on the input unless a model is supplied.
    """

    name: str
    model: SuppliedModel = None
    step_minutes: int = STEP_MINUTES
    period: int = SLOTS_PER_DAY
    quantile: float = ANOMALY_QUANTILE
    features: Sequence[str] = ("vehicle_count",)

    def __post_init__(self):
        if self.name not in DETECTORS:
            raise ValueError(
                f"unknown detector {self.name!r}; choose from {', '.join(DETECTORS)}"
            )
        if self.model is None and self.name in ("forecast", "lstm"):
            raise ValueError(f"the {self.name} detector needs a model")

    def fit(self, df: DataFrame, group_by: str) -> Detector:
        if self.name == "seasonal":
            return self.model or SeasonalModel.fit(
                df, group_by, self.step_minutes, self.period
            )
        if self.name == "isolation_forest":
            return self.model or IsolationForest.fit(df, self.features)
        if self.name == "forecast":
            return ForecastDetector(self.model, self.quantile, self.step_minutes)
        return LstmDetector(self.model, self.quantile)

    def detect_by(
        self, df: DataFrame, grouping: str = "category"
    ) -> dict[str, Detection]:
        """Run detection independently for each grouping column. Only the seasonal model is refitted per column."""
        columns = group_columns(grouping)
        shared_detector = None if self.name == "seasonal" else self.fit(df, columns[0])
        if self.name == "isolation_forest":
            return dict.fromkeys(columns, shared_detector.detect(df))
        runs = [
            partial((shared_detector or self.fit(df, column)).detect, df, column)
            for column in columns
        ]
        return dict(zip(columns, run_concurrently(df.sparkSession, *runs)))
