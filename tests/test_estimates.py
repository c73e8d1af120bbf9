"""Check that each approximate aggregate is within its error bound of the exact result."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, sequence, when

from lanetally.plans import estimates
from lanetally.plans.shared_sql import (
    BASE_ERRORS_CTE,
    READINGS_CTE,
    featured_cte,
    regular_series_cte,
)
from lanetally.sources.feeds import GATE_FEED
from tests import tables
from tests.compare import assert_matches_sql, collect_sorted_rows, run_sql


def assert_within_rank_error(values, level, estimate, rank_error):
    values = np.array(values)
    assert values.min() <= estimate <= values.max()
    assert np.sum(values < estimate) <= (level + rank_error) * len(values) + 1
    assert np.sum(values <= estimate) >= (level - rank_error) * len(values) - 1


def assert_quantiles_per_group(actual, exact_values, levels, rank_error):
    groups = defaultdict(list)
    for *key, value in zip(*exact_values.to_pydict().values()):
        groups[tuple(key)].append(value)
    assert [row[:3] for row in actual] == sorted(
        (*key, level) for key in groups for level in levels
    )
    for *key, level, group_size, estimate in actual:
        assert group_size == len(groups[tuple(key)])
        assert_within_rank_error(groups[tuple(key)], level, estimate, rank_error)


def test_count_percentiles_are_within_rank_error(spark, any_tables):
    sql = "FROM (SELECT category, hour(start_time), vehicle_count FROM traffic_counts) WHERE COLUMNS(*) IS NOT NULL"
    actual = collect_sorted_rows(estimates.approx_count_percentiles(spark, any_tables))
    assert_quantiles_per_group(
        actual, run_sql(sql, any_tables), (0.25, 0.5, 0.75, 0.99), 0.001
    )


def test_feed_delay_percentiles_are_within_rank_error(spark, any_tables):
    sql = """FROM (
        SELECT source_name, 'od', date_diff('microsecond', endtime, received_at) / 1e6 AS delay FROM od_matrix UNION ALL
        SELECT source_name, 'gate', date_diff('microsecond', trajectory_end_time, received_at) / 1e6 FROM gate_data)
        WHERE delay IS NOT NULL"""
    actual = collect_sorted_rows(estimates.approx_feed_delay(spark, any_tables))
    assert_quantiles_per_group(
        actual, run_sql(sql, any_tables), (0.5, 0.95, 0.99), 0.0005
    )


def test_forecast_threshold_is_within_rank_error(spark, any_tables):
    sql = f"WITH {regular_series_cte('direction')}, {BASE_ERRORS_CTE} SELECT anomaly_score FROM errors"
    errors = run_sql(sql, any_tables)["anomaly_score"].to_numpy()
    scored_count, threshold, flagged_count = estimates.approx_forecast_threshold(
        spark, any_tables
    ).first()
    assert (scored_count, flagged_count) == (len(errors), np.sum(errors >= threshold))
    assert_within_rank_error(errors, 0.99, threshold, 0.0001)


def test_active_series_count_is_exact_at_low_cardinality(spark, any_tables):
    sql = f"""WITH {featured_cte()}
        SELECT span, date_trunc(span, date)::DATE AS span_start, count(*) AS stored_rows,
               count(DISTINCT device_id) AS device_estimate,
               count(DISTINCT (device_id, direction, category)) AS series_estimate
        FROM (SELECT *, unnest(['day', 'week']) AS span FROM featured)
        WHERE date IS NOT NULL AND device_id IS NOT NULL AND category IS NOT NULL GROUP BY ALL"""
    assert_matches_sql(
        estimates.approx_active_series(spark, any_tables), sql, any_tables
    )


def test_active_series_estimate_ignores_duplicates_at_high_cardinality(spark, tmp_path):
    template_df = tables.make_counts_df(spark, [tables.make_count_row(0, 1)])
    devices_df = template_df.withColumn(
        "id", explode(sequence(lit(1).cast("long"), lit(100_000)))
    )
    devices_df = devices_df.withColumn("device_id", col("id").cast("string"))
    results = []
    for batch_df in (devices_df, devices_df.where("id % 3 = 0").repartition(3)):
        batch_df.write.mode("append").parquet(f"{tmp_path}/traffic_counts.parquet")
        active_df = estimates.approx_active_series(spark, str(tmp_path))
        results.append(
            collect_sorted_rows(active_df, "device_estimate", "series_estimate")
        )
    assert results[0] == results[1]
    assert np.array(results[0]) == pytest.approx(100_000, rel=0.03)


def assert_heavy_hitter_directions(spark, data_dir):
    sql = f"WITH {READINGS_CTE} SELECT direction, count(*) FROM readings WHERE feed = 'gate' GROUP BY ALL"
    exact_counts = dict(zip(*run_sql(sql, data_dir).to_pydict().values()))
    total = sum(exact_counts.values())
    actual = collect_sorted_rows(estimates.approx_heavy_directions(spark, data_dir))
    assert {
        direction for direction, count in exact_counts.items() if count >= 0.01 * total
    } <= {direction for direction, _, _ in actual}
    for direction, estimate, crossings in actual:
        assert (
            crossings == total
            and exact_counts[direction] >= 0.008 * total
            and abs(estimate - exact_counts[direction]) <= 0.0005 * total
        )


def test_heavy_hitter_directions_are_within_error_bound(spark, any_tables):
    assert_heavy_hitter_directions(spark, any_tables)


def test_heavy_hitter_directions_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    bucket = col("id") % 1000
    gate_name = (
        when(bucket < 10, "one percent")
        .when(bucket < 17, "less")
        .when(bucket < 350, "a third")
    )
    gate_name = gate_name.otherwise(col("id").cast("string"))
    values = {
        "gate_name": gate_name,
        "category": lit("car"),
        GATE_FEED.start: lit("2024"),
    }
    columns = [
        values.get(column, lit(None)).cast(dtype).alias(column)
        for column, dtype in GATE_FEED.columns.items()
    ]
    spark.range(300_000).select(*columns).write.parquet(f"{tmp_path}/gate_data.parquet")
    assert_heavy_hitter_directions(spark, tables.write(tmp_path, od_matrix=[]))
