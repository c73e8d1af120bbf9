"""Traffic profile aggregations: totals over time, by direction, by hour and between zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    coalesce,
    col,
    collect_list,
    create_map,
    desc,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    max_by,
    pmod,
    sequence,
    struct,
    to_date,
    transform,
    try_divide,
    try_element_at,
    when,
)

from lanetally.functions.clock import SLOTS_PER_DAY, STEP_MINUTES, slot_to_time
from lanetally.functions.labels import (
    device_identity,
    fill_missing_direction,
    fill_missing_name,
)
from lanetally.operators.features import total_count
from lanetally.operators.numbering import with_row_number
from lanetally.operators.rollup import is_bucketable, truncated_count
from lanetally.runtime import create_small_df
from lanetally.sources.feeds import OD_FEED

WEEKDAYS = 7
HOURS = 24
SLOTS_PER_HOUR = 60 // STEP_MINUTES

RANKING_SCHEMA = "direction_rank int, direction string, direction_total bigint"

Ranking = list[tuple[int, str, int]]


def totals_by(counts_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``total_count`` grouped by ``columns``, excluding rows with a null in any of them."""
    for column in columns:
        counts_df = counts_df.where(col(column).isNotNull())
    return counts_df.groupBy(*columns).agg(total_count())


def get_top_directions(counts_df: DataFrame, limit: int) -> Ranking:
    """Return the rank, name and total of the busiest directions, breaking ties by ascending name."""
    top_rows = (
        totals_by(counts_df, "direction")
        .orderBy(desc("total_count"), "direction")
        .take(limit)
    )
    return [(rank, *row) for rank, row in enumerate(top_rows, start=1)]


def get_ranked_series(counts_df: DataFrame, ranking: Ranking) -> DataFrame:
    """Return totals over time for the ranked directions. The direction filter is pushed down to the scan."""
    filtered_df = counts_df.where(
        col("direction").isin([direction for _, direction, _ in ranking])
    )
    ranks_df = broadcast(
        create_small_df(counts_df.sparkSession, ranking, RANKING_SCHEMA)
    )
    return totals_by(filtered_df, "direction", "start_time").join(ranks_df, "direction")


def weekday_hour_totals(counts_df: DataFrame) -> DataFrame:
    """Return ``total_count`` for all 168 hours of the week, with 0 for hours that have no counts."""
    hourly_df = counts_df.select(
        F.weekday("start_time").alias("weekday"),
        F.hour("start_time").alias("hour"),
        "vehicle_count",
    )
    zero_rows = [
        (weekday, hour, 0) for weekday in range(WEEKDAYS) for hour in range(HOURS)
    ]
    zeros_df = create_small_df(
        counts_df.sparkSession, zero_rows, "weekday int, hour int, vehicle_count bigint"
    )
    return totals_by(hourly_df.unionByName(zeros_df), "weekday", "hour")


def hourly_shares(counts_df: DataFrame, group_by: str) -> DataFrame:
    """Return each group's ``total_count`` of positive counts and its 24 ``shares`` by hour of day."""
    hourly_df = counts_df.where(col("vehicle_count") > 0).withColumn(
        "hour", F.hour("start_time")
    )
    grouped = totals_by(hourly_df, group_by, "hour").groupBy(group_by)
    totals_df = grouped.agg(
        F.sum("total_count").alias("total_count"),
        map_from_entries(collect_list(struct("hour", "total_count"))).alias("at_hour"),
    )
    shares = transform(
        sequence(lit(0), lit(HOURS - 1)),
        lambda hour: coalesce(try_element_at("at_hour", hour), lit(0))
        / col("total_count"),
    )
    return totals_df.select(group_by, "total_count", shares.alias("shares"))


def explode_facets(counts_df: DataFrame) -> DataFrame:
    """Emit each row once per ``facet`` (category and direction) with its ``facet_value``, so both share one scan."""
    facets = create_map(
        lit("category"), col("category"), lit("direction"), fill_missing_direction()
    )
    return counts_df.select("*", explode(facets).alias("facet", "facet_value"))


def with_name_and_size_ranks(totals_df: DataFrame) -> DataFrame:
    """Rank each facet's values by name and by ``total_count``. Both rankings share one distributed sort."""
    sort_keys = create_map(
        lit("name"), lit(0).cast("long"), lit("size"), col("total_count")
    )
    exploded_df = totals_df.select("*", explode(sort_keys).alias("order", "size"))
    ranked_df = with_row_number(
        exploded_df, ["facet", "order"], [desc("size"), "facet_value"]
    )
    return ranked_df.groupBy(*totals_df.columns).agg(
        *(
            F.max(when(col("order") == by, col("position"))).alias(f"{by}_position")
            for by in ("name", "size")
        )
    )


def find_peak_hours(buckets_df: DataFrame) -> DataFrame:
    """Find the four consecutive buckets with the most traffic per series and day, taking the earliest on ties.

    Gaps are not filled. Apart from hours that contain a bucket, only two kinds of hour can be the earliest peak:
    the first hour of the day, and an hour starting right after a bucket with a negative total.
    """
    days_df = buckets_df.withColumn(
        "midnight", col("slot") - pmod("slot", lit(SLOTS_PER_DAY))
    )
    midnight = col("midnight")
    earliest = greatest(col("slot") - (SLOTS_PER_HOUR - 1), midnight)
    latest = least(
        col("slot") + (col("total_count") < 0).cast("int"),
        midnight + SLOTS_PER_DAY - SLOTS_PER_HOUR,
    )
    start_slots = sequence(earliest, latest)
    start_slots = when(
        earliest > midnight, array_append(start_slots, midnight)
    ).otherwise(start_slots)
    candidates_df = days_df.repartition("series", "midnight").withColumn(
        "start", explode(start_slots)
    )

    within_hour = (col("slot") - col("start")).between(0, SLOTS_PER_HOUR - 1)
    hourly_df = candidates_df.groupBy("series", "midnight", "start").agg(
        F.sum(when(within_hour, col("total_count")).otherwise(0)).alias("hour_count"),
        F.sum(when(col("start") == col("midnight"), col("total_count"))).alias(
            "day_count"
        ),
    )
    return hourly_df.groupBy(
        "series", to_date(slot_to_time("midnight")).alias("date")
    ).agg(
        slot_to_time(max_by("start", struct("hour_count", -col("start")))).alias(
            "peak_start"
        ),
        F.max("hour_count").alias("peak_count"),
        F.sum("day_count").alias("day_count"),
    )


def zone_flows(od_df: DataFrame) -> DataFrame:
    """Sum movements per device, origin and destination, and add each destination's share of the origin total."""
    flows_df = (
        od_df.where(is_bucketable(OD_FEED) & truncated_count().isNotNull())
        .groupBy(
            device_identity(OD_FEED.host, "port").alias("device_id"),
            *(fill_missing_name(z).alias(z) for z in OD_FEED.places),
        )
        .agg(F.sum(truncated_count()).alias("total_count"))
    )
    origin_totals_df = flows_df.groupBy("device_id", "origin").agg(
        F.sum("total_count").alias("origin_total")
    )
    joined_df = flows_df.join(origin_totals_df, ["device_id", "origin"])
    return joined_df.withColumn(
        "origin_share", try_divide("total_count", "origin_total")
    )
