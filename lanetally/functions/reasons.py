"""Rules for assigning the most likely reason to a flagged row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from lanetally.functions.clock import SATURDAY

# Reason codes used in reports. "weekday" means the day of the week explains the anomaly, i.e. it falls on a weekend.
DATA_LACK = "data_lack"
WEEKDAY = "weekday"
WEATHER = "weather"
UNKNOWN = "unknown"

LOW_COUNT_THRESHOLD = 10


def anomaly_reason(
    count_col: str = "vehicle_count", weekday: str | None = "weekday"
) -> Column:
    """Return the reason code of the first matching rule: zero or null count, weekend, low count, otherwise unknown.

    Pass ``weekday=None`` for a table without calendar columns; only the first rule then applies.
    """
    reason = when(coalesce(count_col, lit(0)) == 0, DATA_LACK)
    if weekday is not None:
        reason = reason.when(col(weekday) >= SATURDAY, WEEKDAY).when(
            col(count_col) < LOW_COUNT_THRESHOLD, DATA_LACK
        )
    return reason.otherwise(UNKNOWN)
