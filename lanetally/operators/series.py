"""Time series built from count rows.

All series share one long-format table: ``series`` (the group), ``slot``, ``total_count`` and ``stored_rows``. Rows
are aggregated per bucket before any partitioning by series. This limits skew: a series has at most one row per
time step (35,136 per year), even if its group contains a third of all count rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from lanetally.functions.clock import (
    SLOTS_PER_DAY,
    STEP_MINUTES,
    is_weekend,
    time_to_slot,
    slot_to_time,
)
from lanetally.operators.features import total_count
from lanetally.runtime import get_parallelism

_SEQUENCE_LIMIT = 4096


def bucket_totals(
    counts_df: DataFrame, group_by: str, step_minutes: int = STEP_MINUTES
) -> DataFrame:
    """Sum counts per group and bucket, excluding rows with a null group or start time."""
    # Spark infers no filters on non-nullable columns, so all consumers of the result can reuse one scan.
    slot = coalesce(time_to_slot("start_time", step_minutes), lit(0))
    return (
        counts_df.where(col(group_by).isNotNull() & col("start_time").isNotNull())
        .groupBy(col(group_by).alias("series"), slot.alias("slot"))
        .agg(total_count(), count("*").alias("stored_rows"))
    )


def explode_range(df: DataFrame, name: str, first: Column, last: Column) -> DataFrame:
    """Explode each ``series`` row into one row per integer from ``first`` to ``last``. Requires ``first <= last``.

    The range is split into chunks that are repartitioned across all tasks, so an outlier timestamp decades away
    causes neither a huge array nor a straggler task.
    """
    chunk_start = col("_piece")
    chunks_df = df.withColumn(
        "_piece", explode(sequence(first, last, lit(_SEQUENCE_LIMIT)))
    )
    repartitioned_df = chunks_df.repartition(
        get_parallelism(df.sparkSession), "series", floor(chunk_start / _SEQUENCE_LIMIT)
    )
    chunk_values = sequence(
        chunk_start, least(chunk_start + (_SEQUENCE_LIMIT - 1), last)
    )
    return repartitioned_df.withColumn(name, explode(chunk_values)).drop("_piece")


def fill_gaps(buckets_df: DataFrame) -> DataFrame:
    """Fill the gaps between each series' first and last bucket, and add a 1-based ``position``.

    All measures are 0 in filled rows. Each bucket generates the missing slots after it, avoiding a time grid join.
    """
    series_window = Window.partitionBy("series").orderBy("slot")
    ranges_df = buckets_df.withColumns(
        {
            "first_slot": F.first("slot").over(
                series_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "reach": coalesce(lead("slot").over(series_window) - 1, "slot"),
        }
    ).withColumnRenamed("slot", "own_slot")
    measures = [name for name in buckets_df.columns if name not in ("series", "slot")]
    is_observed = col("slot") == col("own_slot")
    return explode_range(ranges_df, "slot", col("own_slot"), col("reach")).select(
        "series",
        "slot",
        (col("slot") - col("first_slot") + 1).alias("position"),
        *(when(is_observed, col(name)).otherwise(0).alias(name) for name in measures),
    )


def build_gap_free_series(
    counts_df: DataFrame, group_by: str, step_minutes: int = STEP_MINUTES
) -> DataFrame:
    """Return each group's bucket totals with gaps filled with zeros."""
    return fill_gaps(bucket_totals(counts_df, group_by, step_minutes))


def with_output_columns(
    series_df: DataFrame, group_by: str, step_minutes: int = STEP_MINUTES
) -> DataFrame:
    """Format a series table for output: rename ``series`` to the group column and add ``bucket_start``."""
    return series_df.withColumnRenamed("series", group_by).withColumn(
        "bucket_start", slot_to_time("slot", step_minutes)
    )


def impute_gaps(series_df: DataFrame) -> DataFrame:
    """Add ``filled_count``, imputing gaps with the observed mean for that time of day and day type (weekday/weekend)."""
    observed_count = when(col("stored_rows") > 0, col("total_count").cast("double"))
    seasonal_window = Window.partitionBy(
        "series", pmod("slot", lit(SLOTS_PER_DAY)), is_weekend(slot_to_time("slot"))
    )
    return series_df.withColumns(
        {
            "filled_count": coalesce(
                observed_count, avg(observed_count).over(seasonal_window)
            ),
            "imputed": observed_count.isNull(),
        }
    )


def compute_coverage(buckets_df: DataFrame, context_length: int) -> DataFrame:
    """Return each series' time span, number of non-empty buckets and number of available forecast windows."""
    num_points = F.max("slot") - F.min("slot") + 1
    return buckets_df.groupBy("series").agg(
        slot_to_time(F.min("slot")).alias("first_bucket"),
        slot_to_time(F.max("slot")).alias("last_bucket"),
        num_points.alias("points"),
        count("*").alias("filled_points"),
        greatest(num_points - context_length, lit(0)).alias("forecast_windows"),
        (num_points <= context_length).alias("skipped"),
        F.sum("stored_rows").alias("stored_rows"),
    )
