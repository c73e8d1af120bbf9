"""Scalable exact and approximate quantiles.

Spark's ``percentile`` collects every distinct value in a single task. Exact quantiles are instead computed from
a histogram, refining only the bins that contain a target rank. This usually takes two passes and never more
than six, and each pass returns a bounded number of bins.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    map_from_arrays,
    percentile_approx,
    signum,
    when,
)

BINS_PER_DOUBLING = 32
BINS_PER_SPLIT = 4096


class _Bin(NamedTuple):
    low: float
    high: float
    weight: int
    rows: int


def exact_quantiles(
    df: DataFrame, column: str, levels: Sequence[float], weight: str | None = None
) -> list[float | None]:
    """Return the linearly interpolated quantiles of ``column``, or ``None`` for each level if it has no values.

    Nulls are ignored. ``weight`` optionally names a column of frequency weights. ``df`` is scanned more
    than once, so materialize it first if it is expensive to compute.
    """
    if not all(0 <= level <= 1 for level in levels):
        raise ValueError(f"quantile levels must lie from 0 to 1, got {list(levels)}")
    values_df = df.select(
        col(column).cast("double").alias("value"),
        (col(weight) if weight else lit(1)).alias("weight"),
    ).where(col("value").isNotNull() & (col("weight") > 0))
    bins = _compute_histogram(
        values_df, signum("value"), floor(log2(F.abs("value")) * BINS_PER_DOUBLING)
    )
    if not bins:
        return [None] * len(levels)
    if not all(math.isfinite(bin_.low) and math.isfinite(bin_.high) for bin_ in bins):
        raise ValueError(f"{column} holds values that are not finite")

    max_rank = sum(bin_.weight for bin_ in bins) - 1
    positions = [Fraction(str(level)) * max_rank for level in levels]
    value_by_rank = _find_values_at_ranks(
        values_df,
        bins,
        {rank for pos in positions for rank in (math.floor(pos), math.ceil(pos))},
    )
    bounds = [
        (value_by_rank[math.floor(pos)], value_by_rank[math.ceil(pos)], float(pos % 1))
        for pos in positions
    ]
    return [lower + (upper - lower) * fraction for lower, upper, fraction in bounds]


def approx_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    levels: Sequence[float],
    accuracy: int,
) -> DataFrame:
    """Return one ``estimate`` per group and ``quantile_level``, with a rank error of at most ``rows / accuracy``."""
    levels = [float(level) for level in levels]
    estimates = percentile_approx(col(column).cast("double"), levels, accuracy)
    estimates_df = (
        df.where(col(column).isNotNull())
        .groupBy(*group_by)
        .agg(
            count("*").alias("rows"),
            map_from_arrays(lit(levels), estimates).alias("at_level"),
        )
        .select("*", explode("at_level").alias("quantile_level", "estimate"))
    )
    return estimates_df.select(*group_by, "quantile_level", "rows", "estimate")


def _find_values_at_ranks(
    values_df: DataFrame, bins: list[_Bin], ranks: set[int]
) -> dict[int, float]:
    """Return the value at each zero-based rank by splitting its bin until it contains one distinct value."""
    value = col("value")
    while True:
        cumulative_weights = list(accumulate(bin_.weight for bin_ in bins))
        bin_by_rank = {
            rank: bins[bisect_right(cumulative_weights, rank)] for rank in ranks
        }
        bins_to_split = sorted(
            {bin_ for bin_ in bin_by_rank.values() if bin_.low < bin_.high}
        )
        if not bins_to_split:
            return {rank: bin_.low for rank, bin_ in bin_by_rank.items()}
        parent_key = coalesce(
            *(
                when(value.between(bin_.low, bin_.high), bin_.low)
                for bin_ in bins_to_split
            )
        )
        sub_key = coalesce(
            *(
                when(value.between(bin_.low, bin_.high), _sub_bin_index(bin_))
                for bin_ in bins_to_split
            )
        )
        sub_bins = _compute_histogram(
            values_df.where(parent_key.isNotNull()), parent_key, sub_key
        )
        bins = sorted([bin_ for bin_ in bins if bin_ not in bins_to_split] + sub_bins)


def _sub_bin_index(parent: _Bin) -> Column:
    if parent.rows <= BINS_PER_SPLIT:
        return col("value")
    return floor(
        (col("value") - parent.low) / (parent.high - parent.low) * BINS_PER_SPLIT
    ).cast("double")


def _compute_histogram(
    values_df: DataFrame, coarse_key: Column, fine_key: Column
) -> list[_Bin]:
    histogram_df = values_df.groupBy(
        coarse_key.alias("coarse"), fine_key.alias("fine")
    ).agg(F.min("value"), F.max("value"), F.sum("weight"), count("*"))
    return sorted(_Bin(*row) for row in histogram_df.drop("coarse", "fine").collect())
