"""Distributed row numbering for groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from lanetally.operators.lookup import LookupTable
from lanetally.runtime import materialize


def with_ids(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a sequential ``id`` column if there is none, ordered by the ``order_by`` columns present in ``df``."""
    if "id" in df.columns:
        return df
    sort_keys = [
        col(name).alias(f"key_{index}")
        for index, name in enumerate(order_by)
        if name in df.columns
    ]
    packed_df = df.select(lit(0).alias("table"), *sort_keys, struct("*").alias("row"))
    numbered_df = with_row_number(packed_df, ["table"], packed_df.columns[1:-1])
    return numbered_df.select(col("position").alias("id"), "row.*")


def with_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    extremes_of: str | None = None,
) -> DataFrame:
    """Add ``position``, equivalent to ``row_number`` per group, without shuffling a whole group to one task.

    Rows are range-partitioned and sorted, so a large group can span many partitions, each offset by the number of
    preceding rows in the group. ``order_by`` should be unique within a group. If ``extremes_of`` is set, that
    column's group minimum and maximum are added as ``lowest`` and ``highest`` without an extra pass.
    """
    sorted_df = materialize(
        df.repartitionByRange(*group_by, *order_by)
        .sortWithinPartitions(*group_by, *order_by)
        .withColumns(
            {"_stretch": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(*group_by)
    running_count = F.sum(count("*")).over(group_window.orderBy("_stretch"))
    aggregates = [(running_count - F.max("_serial")).alias("_shift")]
    if extremes_of:
        aggregates.append(F.min(F.min(extremes_of)).over(group_window).alias("lowest"))
        aggregates.append(F.max(F.max(extremes_of)).over(group_window).alias("highest"))
    join_keys = [*group_by, "_stretch"]
    joined_df = sorted_df.join(
        LookupTable(sorted_df.groupBy(*join_keys).agg(*aggregates)).hinted, join_keys
    )
    return joined_df.withColumn("position", col("_serial") + col("_shift")).drop(
        "_stretch", "_serial", "_shift"
    )
