"""Feature preparation for anomaly detection on count rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, hour, lit, to_date, weekday

from lanetally.functions.labels import UNKNOWN_DIRECTION, fill_missing_direction

# Maps each accepted grouping name to its columns. "both" means two independent runs.
GROUPINGS = {
    "category": ("category",),
    "direction": ("direction",),
    "origin": ("direction",),
    "both": ("category", "direction"),
}


def with_features(counts: DataFrame) -> DataFrame:
    """Fill missing directions and, if ``start_time`` exists, add ``weekday`` (Monday is 0), ``hour`` and ``date``."""
    features = {
        "direction": (
            fill_missing_direction()
            if "direction" in counts.columns
            else lit(UNKNOWN_DIRECTION)
        )
    }
    if "start_time" in counts.columns:
        features |= {
            "weekday": weekday("start_time"),
            "hour": hour("start_time"),
            "date": to_date("start_time"),
        }
    return counts.withColumns(features)


def group_columns(grouping: str) -> tuple[str, ...]:
    """Return the columns to group by, one per detection run. Case and surrounding whitespace are ignored."""
    name = grouping.strip().lower()
    if name not in GROUPINGS:
        raise ValueError(
            f"unknown grouping {grouping!r}; choose from {', '.join(GROUPINGS)}"
        )
    return GROUPINGS[name]


def count_or_zero() -> Column:
    """Return ``vehicle_count``, treating null as zero traffic."""
    return coalesce("vehicle_count", lit(0))


def total_count() -> Column:
    """Return the sum of ``vehicle_count`` as ``total_count``, or 0 if all values are null."""
    return coalesce(F.sum("vehicle_count"), lit(0)).alias("total_count")
