import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    lit,
    nullif,
    row_number,
    spark_partition_id,
    when,
)

from lanetally.operators import clustering, quantiles, sliding
from lanetally.operators.clustering import cluster_vectors
from lanetally.operators.components import connected_components
from lanetally.operators.numbering import with_row_number
from lanetally.operators.reporting import WEATHER_SCHEMA, apply_weather_reason
from lanetally.operators.series import build_gap_free_series
from lanetally.plans.inputs import read_prepared_counts
from lanetally.plans.profiles import direction_profile_clusters, facet_series
from lanetally.plans.seasonal import anomaly_contributors, anomaly_incident_groups
from lanetally.plans.seasonal_sql import (
    FLAGGED_DIRECTION_BUCKETS,
    MOST_DEVIATING_DEVICES,
)
from lanetally.runtime import create_small_df
from tests import brute_force, tables
from tests.compare import assert_matches_sql, collect_sorted_rows, run_sql

QUANTILE_LEVELS = [0, 0.25, 0.5, 0.95, 0.99, 1]


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.floats(-1e12, 1e12) | st.sampled_from([0.0, 3.0]), st.integers(1, 4)
        ),
        min_size=1,
    )
)
def test_weighted_quantiles_match_numpy(spark, weighted_values):
    actual = quantiles.exact_quantiles(
        create_small_df(spark, weighted_values, "x double, n int"),
        "x",
        QUANTILE_LEVELS,
        weight="n",
    )
    assert actual == pytest.approx(
        np.quantile(np.repeat(*zip(*weighted_values)), QUANTILE_LEVELS),
        rel=1e-9,
        abs=1e-3,
    )


def test_quantiles_of_skewed_values_are_exact_after_multiple_splits(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "BINS_PER_SPLIT", 8)
    values = [1 + 0.01 * 0.9**power for power in range(300)] + [1.0] * 150
    df = create_small_df(spark, [(value,) for value in [*values, None]], "x double")
    assert quantiles.exact_quantiles(df, "x", QUANTILE_LEVELS) == pytest.approx(
        np.quantile(values, QUANTILE_LEVELS), rel=1e-15
    )


def test_quantiles_handle_empty_and_integer_input_and_reject_nan(spark):
    assert quantiles.exact_quantiles(spark.range(0), "id", [0.5]) == [None]
    assert quantiles.exact_quantiles(spark.range(1, 101), "id", [0.99]) == [99.01]
    with pytest.raises(ValueError, match="not finite"):
        quantiles.exact_quantiles(
            create_small_df(spark, [(1.0,), (float("nan"),)], "x double"), "x", [0.5]
        )


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_row_number_matches_window_function_and_splits_skewed_group(
    spark, setting, broadcast_limit
):
    group = when(col("id") % 2 == 0, -1).otherwise(col("id") % 7).alias("group")
    df = spark.range(4000).select(
        "id", group, nullif(col("id") % 3, lit(0)).alias("time")
    )
    order_by = [asc_nulls_last("time"), "id"]
    group_window = Window.partitionBy("group")
    position = row_number().over(group_window.orderBy(*order_by))
    expected_df = df.select(
        "id", position, F.min("id").over(group_window), F.max("id").over(group_window)
    )
    with (
        setting("spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit),
    ):
        numbered_df = with_row_number(df, ["group"], order_by, extremes_of="id")
        assert collect_sorted_rows(
            numbered_df, "id", "position", "lowest", "highest"
        ) == sorted(map(tuple, expected_df.collect()))
        assert (
            numbered_df.where("group = -1")
            .select(spark_partition_id())
            .distinct()
            .count()
            > 2
        )


def test_sliding_windows_span_block_and_batch_boundaries(spark, setting, monkeypatch):
    monkeypatch.setattr(sliding, "BLOCK_POINTS", 16)
    lengths = {"long": 100, "block": 32, "exact": 4, "short": 3}
    rows = [
        (name, pos, float(pos * length))
        for name, length in lengths.items()
        for pos in range(1, length + 1)
    ]
    points_df = create_small_df(
        spark, rows, "series string, position bigint, value double"
    )

    def expected_window(name, pos, width):
        return (
            [float(n * lengths[name]) for n in range(pos - width + 1, pos + 1)]
            if pos >= width
            else None
        )

    arrays = collect_sorted_rows(
        sliding.with_window_arrays(points_df, 4), "series", "position", "window"
    )
    assert arrays == sorted(
        (name, pos, expected_window(name, pos, 4)) for name, pos, _ in rows if pos >= 4
    )

    functions = {
        f"sum{width}": sliding.WindowFunction(
            width, lambda windows: windows.sum(axis=1)
        )
        for width in (1, 4)
    }
    with setting("spark.sql.execution.arrow.maxRecordsPerBatch", "2"):
        sums = collect_sorted_rows(sliding.apply_to_windows(points_df, functions))
    assert sums == sorted(
        (name, pos, value, sum(expected_window(name, pos, 4)) if pos >= 4 else None)
        for name, pos, value in rows
    )


def test_gap_fill_for_outlier_timestamp_is_split_across_partitions(spark):
    outlier_slot = -30 * 365 * 96
    rows = [
        tables.make_count_row(slot, count)
        for slot, count in ((outlier_slot, 1), (0, 2), (0, 3), (3, None))
    ]
    series_df = build_gap_free_series(tables.make_counts_df(spark, rows), "category")
    summary = series_df.agg(
        F.count("*"), F.max("position"), F.sum("total_count"), F.sum("stored_rows")
    ).first()
    assert tuple(summary) == (4 - outlier_slot, 4 - outlier_slot, 6, 4)
    assert (
        max(
            size
            for _, size in series_df.groupBy(spark_partition_id()).count().collect()
        )
        < -outlier_slot / 4
    )


@pytest.mark.parametrize("batch_edges", [1, 40, 10_000])
def test_connected_components_of_chain_star_and_random_graphs(
    spark, setting, batch_edges
):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(80)] + [(100, 101 + n) for n in range(60)]
    edges += [tuple(rng.sample(range(200, 320), 2)) for _ in range(70)]
    nodes_by_component = {}
    with setting("spark.sql.execution.arrow.maxRecordsPerBatch", batch_edges):
        for node, component in connected_components(
            create_small_df(spark, edges, "a bigint, b bigint")
        ).collect():
            nodes_by_component.setdefault(component, []).append(node)
    undirected_edges = {frozenset(edge) for edge in edges}
    expected = brute_force.find_connected_components(
        set().union(*undirected_edges),
        lambda a, b: frozenset((a, b)) in undirected_edges,
    )
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_incident_groups_match_brute_force_flood_fill(spark, any_tables):
    flagged_buckets = run_sql(FLAGGED_DIRECTION_BUCKETS, any_tables).to_pylist()
    expected = brute_force.find_incidents(
        flagged_buckets, read_prepared_counts(spark, any_tables).toArrow().to_pylist()
    )
    assert any(
        direction != first_direction for direction, _, _, first_direction, _ in expected
    )
    assert collect_sorted_rows(anomaly_incident_groups(spark, any_tables)) == expected


def test_anomaly_contributors_rank_missing_device_above_busier_devices(spark, tmp_path):
    baseline_counts = {f"busy{n}": 100 + n for n in range(8)} | {"quiet": 20}
    rows = [
        tables.make_count_row(day * 96, count, device_id=device)
        for day in range(10)
        for device, count in baseline_counts.items()
        if (day, device) != (4, "quiet")
    ]
    data_dir = tables.write(tmp_path, traffic_counts=tables.assign_ids(rows))
    contributors_df = anomaly_contributors(spark, data_dir)
    assert (1, "quiet", 0) in collect_sorted_rows(
        contributors_df, "device_rank", "device_id", "device_count"
    )
    assert_matches_sql(contributors_df, MOST_DEVIATING_DEVICES, data_dir)


def assert_kmeans_converged(vectors, clusters, distances):
    vectors, clusters = np.array(vectors), np.array(clusters)
    assert sorted(set(clusters)) == list(range(min(4, len(np.unique(vectors, axis=0)))))
    centroids = np.array(
        [vectors[clusters == cluster].mean(axis=0) for cluster in np.unique(clusters)]
    )
    centroid_distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(vectors)), clusters], abs=1e-4
    )
    assert distances == pytest.approx(centroid_distances.min(axis=1), abs=1e-4)


def test_direction_clusters_converge_and_are_deterministic(
    spark, any_tables, warehouse, setting
):
    hourly_counts = {}
    for row in (
        read_prepared_counts(spark, any_tables)
        .where("vehicle_count > 0 AND hour IS NOT NULL")
        .collect()
    ):
        hourly_counts.setdefault(row.direction, np.zeros(24))[
            row.hour
        ] += row.vehicle_count
    result = collect_sorted_rows(
        direction_profile_clusters(spark, any_tables, output_dir=warehouse.folder)
    )
    directions, totals, clusters, distances = zip(*result)
    assert dict(zip(directions, totals)) == {
        direction: counts.sum() for direction, counts in hourly_counts.items()
    }
    assert_kmeans_converged(
        [
            hourly_counts[direction] / hourly_counts[direction].sum()
            for direction in directions
        ],
        clusters,
        distances,
    )
    assert warehouse.table("direction_cluster_centres").read().count() == 4
    with setting("spark.sql.shuffle.partitions", "3"):
        assert (
            collect_sorted_rows(direction_profile_clusters(spark, any_tables)) == result
        )


@pytest.mark.parametrize("distinct", [2, 120])
def test_clustering_converges_with_few_or_many_distinct_vectors(spark, distinct):
    vectors = np.random.default_rng(2).random((distinct, 3)).tolist()
    df = create_small_df(
        spark, [(vector,) for vector in vectors * 2], "shape array<double>"
    )
    assignments_df, _ = clustering.cluster_vectors(df, "shape", 4)
    assert_kmeans_converged(*zip(*collect_sorted_rows(assignments_df)))


def test_empty_cluster_is_reinitialized(spark, monkeypatch):
    monkeypatch.setattr(
        clustering,
        "_starting_centres",
        lambda *_: np.array([[0.0], [1.0], [500.0], [900.0]]),
    )
    df = create_small_df(
        spark,
        [([value],) for value in (0.0, 1.0, 5.0, 6.0, 20.0)],
        "shape array<double>",
    )
    assert_kmeans_converged(
        *zip(*collect_sorted_rows(clustering.cluster_vectors(df, "shape", 4)[0]))
    )


def test_facet_series_falls_back_to_overall_series_when_categories_are_null(
    spark, tmp_path
):
    rows = [
        tables.make_count_row(0, count, direction, category=None)
        for count, direction in ((2, "a"), (3, ""))
    ]
    series_df = facet_series(
        spark, tables.write(tmp_path, traffic_counts=tables.assign_ids(rows))
    )
    expected = [
        ("category", None, 5),
        ("direction", "a", 2),
        ("direction", "unknown", 3),
    ]
    assert (
        collect_sorted_rows(series_df, "facet", "facet_value", "total_count")
        == expected
    )


def test_weather_reason_applies_only_to_matching_device_and_hour(spark):
    rows = [
        tables.make_count_row(slot, 50, device_id=device)
        for device in ("wet", "dry", None)
        for slot in (3, 4)
    ]
    report_df = tables.make_counts_df(spark, rows).withColumn("reason", lit("unknown"))
    # Synthetic observations: rain, then fog in the same hour; drizzle; and an all-NaN reading.
    weather_rows = [
        ("wet", tables.MONDAY, 5.0, None, None, None),
        ("wet", tables.MONDAY + tables.STEP, 0.0, 0.0, 5.0, 300.0),
        ("dry", tables.MONDAY, 0.3, 0.0, 20.0, 9000.0),
        ("dry", tables.MONDAY, *[float("nan")] * 4),
    ]
    enriched_df = apply_weather_reason(
        report_df, create_small_df(spark, weather_rows, WEATHER_SCHEMA)
    )
    assert [
        reason for _, reason in collect_sorted_rows(enriched_df, "id", "reason")
    ] == ["weather"] + ["unknown"] * 5


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("lanetally.operators.clustering.MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="still moving"):
        cluster_vectors(
            spark.range(20).select(array(F.pow("id", 2)).alias("vector")), "vector", 2
        )
