"""Jobs that aggregate typical traffic patterns into chart-ready tables."""

from __future__ import annotations

from functools import partial, reduce
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from lanetally.functions.labels import truncate_label
from lanetally.operators.clustering import cluster_vectors
from lanetally.operators.features import total_count, with_features
from lanetally.operators.profile import (
    HOURS,
    RANKING_SCHEMA,
    explode_facets,
    hourly_shares,
    find_peak_hours,
    get_ranked_series,
    get_top_directions,
    totals_by,
    weekday_hour_totals,
    with_name_and_size_ranks,
    zone_flows,
)
from lanetally.operators.series import bucket_totals
from lanetally.plans.inputs import CountOptions, read_counts
from lanetally.runtime import run_concurrently, materialize, create_small_df
from lanetally.sources.columns import conform_to_schema
from lanetally.sources.feeds import OD_FEED, read_feed
from lanetally.sources.store import Warehouse

PROFILE_SCHEMA = "section string, label string, start_time timestamp_ntz, weekday int, hour int, total_count bigint"


def traffic_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    listed_directions: int = 10,
    plotted_directions: int = 5,
    output_dir: str | None = None,
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Write the tables for the overview charts and return their union, labelled by section.

    The sections are traffic over time, overall and for the busiest directions; traffic by category; traffic by
    weekday and hour; and the direction ranking. All but the per-direction series come from a single scan.
    """
    counts_df = read_counts(spark, data_dir, **options)
    dimensions = ["start_time", "category", "direction"]
    subtotals_df = materialize(
        counts_df.groupingSets([[name] for name in dimensions], *dimensions).agg(
            total_count().alias("vehicle_count")
        )
    )
    ranking = get_top_directions(
        subtotals_df, max(listed_directions, plotted_directions)
    )
    top_directions_df = create_small_df(
        spark, ranking[:listed_directions], RANKING_SCHEMA
    )
    sections = {
        "total": totals_by(subtotals_df, "start_time"),
        "direction_series": get_ranked_series(counts_df, ranking[:plotted_directions]),
        "category": totals_by(subtotals_df, "category"),
        "heatmap": weekday_hour_totals(subtotals_df),
        "top_direction": top_directions_df.withColumnRenamed(
            "direction_total", "total_count"
        ),
    }
    warehouse = Warehouse(spark, output_dir)

    def write_section(section: str) -> DataFrame:
        section_df = warehouse.save(f"profile_{section}", sections[section]).withColumn(
            "section", lit(section)
        )
        return conform_to_schema(
            section_df.withColumnsRenamed({"category": "label", "direction": "label"}),
            PROFILE_SCHEMA,
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, *(partial(write_section, section) for section in sections)
        ),
    )


def top_direction_series(
    spark: SparkSession,
    data_dir: str,
    *,
    directions: int = 5,
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Return the time series of the busiest directions, with their rank and a truncated label for chart legends."""
    counts_df = read_counts(spark, data_dir, **options)
    return get_ranked_series(
        counts_df, get_top_directions(counts_df, directions)
    ).select(
        "direction",
        "start_time",
        "direction_rank",
        "direction_total",
        truncate_label("direction").alias("short_label"),
        "total_count",
    )


def facet_series(
    spark: SparkSession, data_dir: str, **options: Unpack[CountOptions]
) -> DataFrame:
    """Return the time series of every category and direction, without resampling.

    If every category is null, one overall series replaces the category series so that the chart is not blank.
    """
    counts_df = read_counts(spark, data_dir, **options)
    faceted_df = explode_facets(counts_df.where(col("start_time").isNotNull()))
    if not counts_df.where(col("category").isNotNull()).isEmpty():
        faceted_df = faceted_df.where(col("facet_value").isNotNull())
    return faceted_df.groupBy("facet", "facet_value", "start_time").agg(total_count())


def facet_totals(
    spark: SparkSession, data_dir: str, **options: Unpack[CountOptions]
) -> DataFrame:
    """Return the row count and total traffic of every category and direction, ranked by name and by volume."""
    faceted_df = explode_facets(read_counts(spark, data_dir, **options)).where(
        col("facet_value").isNotNull()
    )
    totals_df = faceted_df.groupBy("facet", "facet_value").agg(
        count("*").alias("stored_rows"), total_count()
    )
    return with_name_and_size_ranks(totals_df)


def weekday_hour_pivot(
    spark: SparkSession, data_dir: str, **options: Unpack[CountOptions]
) -> DataFrame:
    """Pivot traffic into a dense grid with one row per weekday (Monday is 0) and columns ``h00`` to ``h23``."""
    totals_df = weekday_hour_totals(read_counts(spark, data_dir, **options))
    pivoted_df = (
        totals_df.groupBy("weekday")
        .pivot("hour", list(range(HOURS)))
        .sum("total_count")
    )
    return pivoted_df.toDF("weekday", *(f"h{hour:02d}" for hour in range(HOURS)))


def od_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's origin-destination flows between zones, as totals and as shares of the origin total."""
    return zone_flows(read_feed(spark, data_dir, OD_FEED))


def daily_peak_hour(
    spark: SparkSession, data_dir: str, **options: Unpack[CountOptions]
) -> DataFrame:
    """Return the peak hour per direction and day, at 15-minute resolution, along with the daily total."""
    buckets_df = bucket_totals(
        with_features(read_counts(spark, data_dir, **options)), "direction"
    )
    return find_peak_hours(buckets_df).withColumnRenamed("series", "direction")


def direction_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = 4,
    output_dir: str | None = None,
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Cluster directions by their hourly traffic distribution, and write the cluster centroids."""
    profiles_df = hourly_shares(
        with_features(read_counts(spark, data_dir, **options)), "direction"
    )
    assignments_df, centroids = cluster_vectors(profiles_df, "shares", clusters)
    centroids_df = create_small_df(
        spark, enumerate(centroids.tolist()), "cluster_id int, shares array<double>"
    )
    Warehouse(spark, output_dir).save("direction_cluster_centres", centroids_df)
    return assignments_df.select(
        "direction", "total_count", "cluster_id", "centre_distance"
    )
