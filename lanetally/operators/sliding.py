"""Sliding windows over series of any length.

The input has a ``series``, a contiguous 1-based ``position`` and a ``value``. Each series is split into overlapping
blocks: the last points of a block are copied into the next, so every window fits within one block. This
distributes even a single long series across the cluster, and only points are shuffled, never windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    explode,
    floor,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from lanetally.operators.features import count_or_zero
from lanetally.operators.lookup import LookupTable
from lanetally.operators.numbering import with_row_number
from lanetally.runtime import get_parallelism
from lanetally.sources.counts import tie_breaker_columns

# Small blocks balance the load across tasks. A block is at least eight windows long, so the overlap is at most 1/8.
BLOCK_POINTS = 512


class WindowFunction(NamedTuple):
    """``apply`` takes a matrix with one window of ``width`` values per row and returns one number per row."""

    width: int
    apply: Callable[[np.ndarray], np.ndarray]


class WindowBatch(NamedTuple):
    """A batch of points, the surrounding ``values`` in series order, and each point's index (``place``) in them."""

    points: pa.RecordBatch
    values: np.ndarray
    place: np.ndarray

    def full_windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the points that end a full window, and a matrix with one such window per row."""
        is_full = self.points["position"].to_numpy() >= width
        return (
            is_full,
            sliding_window_view(self.values, width)[self.place[is_full] - (width - 1)],
        )


def min_max_scale(value: Column, min_value: Column, max_value: Column) -> Column:
    """Scale ``value`` so that ``min_value`` maps to 0 and ``max_value`` to 1. Returns 0 if the two are equal."""
    min_double = min_value.cast("double")
    return when(
        max_value > min_value, (value - min_double) / (max_value - min_double)
    ).otherwise(0.0)


def build_scaled_series(rows: DataFrame, group_by: str) -> DataFrame:
    """Build a series from each group's raw rows, ordered by time and then id, with counts min-max scaled per group."""
    tie_breakers = tie_breaker_columns(rows)
    points_df = rows.where(col(group_by).isNotNull()).select(
        col(group_by).alias("series"),
        "start_time",
        *tie_breakers,
        count_or_zero().alias("value"),
    )
    numbered_df = with_row_number(
        points_df,
        ["series"],
        [asc_nulls_last("start_time"), *tie_breakers],
        extremes_of="value",
    )
    scaled_value = min_max_scale(col("value"), col("lowest"), col("highest"))
    return numbered_df.select("series", "position", "id", scaled_value.alias("value"))


def with_window_arrays(points_df: DataFrame, width: int) -> DataFrame:
    """Keep the points that end a full window and add that window as the ``window`` array, oldest value first."""
    passthrough_columns = [
        name for name in points_df.columns if name not in ("series", "position")
    ]
    blocks_df = (
        _explode_overlapping_blocks(points_df, width)
        .groupBy("series", "block")
        .agg(
            sort_array(collect_list(struct("position", *passthrough_columns))).alias(
                "points"
            )
        )
        .withColumn("values", col("points.value").cast("array<double>"))
    )
    # The first width - 1 points of a block are either overlap from the previous block or the start of the series.
    exploded_df = blocks_df.select(
        "series", "values", posexplode("points").alias("index", "point")
    )
    window = F.slice("values", col("index") - width + 2, width)
    return exploded_df.where(col("index") >= width - 1).select(
        "series", "point.*", window.alias("window")
    )


def with_lag(points_df: DataFrame, name: str, column: str, lag: int) -> DataFrame:
    """Add ``name`` with the value of ``column`` from ``lag`` positions earlier, or null if there is no such point."""
    lagged_value = F.lag(column, lag).over(
        Window.partitionBy("series", "block").orderBy("position")
    )
    lagged_df = _explode_overlapping_blocks(points_df, lag + 1).withColumn(
        name, lagged_value
    )
    return lagged_df.where(col("block") == _block_index(col("position"), lag + 1)).drop(
        "block"
    )


def apply_to_windows(
    points_df: DataFrame,
    functions: Mapping[str, WindowFunction],
    min_tasks: int = 1,
    only: Column | bool = True,
) -> DataFrame:
    """Add one column per function with its result for the window ending at each point, or null if it is incomplete.

    Points for which ``only`` is false still contribute to other points' windows, but are not returned.
    The job fails if a function does not return exactly one result per window.
    """
    max_width = max(function.width for function in functions.values())
    passthrough_fields = [field for field in points_df.schema if field.name != "value"]
    passthrough_columns = [field.name for field in passthrough_fields]

    def evaluate_batches(batches: Iterator[WindowBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result = batch.points.select(passthrough_columns)
            for name, (width, apply) in functions.items():
                is_full, windows = batch.full_windows(width)
                values = np.zeros(len(is_full))
                if len(windows):
                    values[is_full] = apply_checked(apply, windows)
                result = result.append_column(name, pa.array(values, mask=~is_full))
            yield result

    schema = StructType(
        passthrough_fields + [StructField(name, DoubleType()) for name in functions]
    )
    return map_windows(
        points_df,
        max_width,
        evaluate_batches,
        schema,
        max(min_tasks, get_parallelism(points_df.sparkSession)),
        only,
    )


def apply_to_selected_windows(
    points_df: DataFrame,
    window_ends_df: DataFrame,
    functions: Mapping[str, WindowFunction],
    min_tasks: int = 1,
) -> DataFrame:
    """Run ``apply_to_windows`` for the series and positions in ``window_ends_df``, sorting only nearby points."""
    tile = floor(
        col("position") / max(function.width for function in functions.values())
    )
    required_tiles = LookupTable(
        window_ends_df.select(
            "series", explode(array(tile - 1, tile)).alias("tile")
        ).distinct()
    )
    nearby_df = (
        points_df.withColumn("tile", tile)
        .join(required_tiles.hinted, ["series", "tile"])
        .drop("tile")
    )
    selected_df = window_ends_df.select(
        "series", "position", lit(True).alias("chosen")
    ).hint("merge")
    joined_df = nearby_df.join(selected_df, ["series", "position"], "left")
    return apply_to_windows(
        joined_df, functions, min_tasks, only=col("chosen").isNotNull()
    ).drop("chosen")


def map_windows(
    points_df: DataFrame,
    width: int,
    function: Callable[[Iterator[WindowBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
    num_partitions: int,
    only: Column | bool = True,
) -> DataFrame:
    """Like ``mapInArrow``, but each batch also exposes the windows of up to ``width`` values ending at its points."""

    def to_window_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[WindowBatch]:
        lookback = np.zeros(width - 1)
        for batch in batches:
            values = np.concatenate([lookback, batch["value"].to_numpy()])
            lookback = values[len(batch) :]
            output_mask = batch["own"].to_numpy(zero_copy_only=False)
            if output_mask.any():
                yield WindowBatch(
                    batch.filter(output_mask),
                    values,
                    np.flatnonzero(output_mask) + (width - 1),
                )

    partition_id = pmod(F.hash("series") + col("block"), lit(num_partitions)).cast(
        "int"
    )
    return (
        _explode_overlapping_blocks(points_df, width)
        .repartitionById(num_partitions, partition_id)
        .sortWithinPartitions(
            xxhash64("series", "block"), "series", "block", "position"
        )
        .select(
            *points_df.columns,
            ((col("block") == _block_index(col("position"), width)) & only).alias(
                "own"
            ),
        )
        .mapInArrow(lambda batches: function(to_window_batches(batches)), schema)
    )


def apply_checked(
    apply: Callable[[np.ndarray], np.ndarray], windows: np.ndarray
) -> np.ndarray:
    """Call ``apply`` and validate that it returns exactly one result per window."""
    results = np.ravel(apply(windows))
    if len(results) != len(windows):
        raise ValueError(
            f"the model returned {len(results)} results for {len(windows)} windows"
        )
    return results


def _block_index(position: Column, width: int) -> Column:
    return floor((position - 1) / max(BLOCK_POINTS, 8 * width))


def _explode_overlapping_blocks(points_df: DataFrame, width: int) -> DataFrame:
    position = col("position")
    block_indices = sequence(
        _block_index(position, width), _block_index(position + (width - 1), width)
    )
    return points_df.withColumn("block", explode(block_indices))
