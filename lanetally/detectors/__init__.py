"""The four anomaly detectors. Each is fitted or loaded once and can then score any DataFrame of traffic counts."""

from lanetally.detectors.base import Detection, Detector
from lanetally.detectors.forecast import ForecastDetector
from lanetally.detectors.forest import IsolationForest
from lanetally.detectors.lstm import LstmDetector
from lanetally.detectors.seasonal import SeasonalModel

__all__ = [
    "Detection",
    "Detector",
    "ForecastDetector",
    "IsolationForest",
    "LstmDetector",
    "SeasonalModel",
]
