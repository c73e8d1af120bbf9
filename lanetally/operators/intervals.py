"""Merge overlapping or nearby intervals into runs (gaps and islands)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def with_run_start(
    intervals: DataFrame, key: str, start_col: str, end_col: str, pause: Column | int
) -> DataFrame:
    """Add ``run_start``, the start of the run that each interval belongs to.

    A new run begins when an interval starts at least ``pause`` after all previous intervals have ended. All
    intervals for a key are processed in one task, so pre-aggregate them to a few per time step.
    """
    window = Window.partitionBy(key).orderBy(start_col, end_col)
    prev_end = F.max(end_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
    marked = intervals.withColumn(
        "run_start",
        when(prev_end.isNull() | (col(start_col) >= prev_end + pause), col(start_col)),
    )
    return marked.withColumn("run_start", F.max("run_start").over(window))
