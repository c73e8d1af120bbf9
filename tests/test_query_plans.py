"""Tests for the physical plan properties that determine whether the jobs scale."""

import inspect
import re

import pytest
from pyspark.sql.functions import col, expr, lit, nullif, spark_partition_id, when

from lanetally.cli import discover_jobs
from lanetally.detectors import SeasonalModel
from lanetally.operators.lookup import LookupTable
from lanetally.plans import ingest, preparation, profiles, reports, seasonal
from tests import tables
from tests.compare import assert_same_rows
from tests.events import logged_work

JOBS_REQUIRING_OTHER_INPUT = (
    "ingest_databases",
    "rebuild_and_detect",
    "fold_partial_results",
)


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_filters_are_pushed_down_to_scan(spark, sample_tables, setting):
    with setting("spark.sql.maxMetadataStringLength", "1000"):
        plan = get_final_plan(preparation.load_counts_filtered(spark, sample_tables))
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", plan)
    for condition in (
        "EqualTo(category,car)",
        "GreaterThanOrEqual(start_time",
        "LessThanOrEqual(start_time",
    ):
        assert condition in pushed_filters.group(1)


def test_rollup_uses_single_shuffle_partial_aggregation_and_column_pruning(
    spark, sample_tables
):
    plan = get_final_plan(ingest.gate_rollup(spark, sample_tables))
    assert plan.count("Exchange") == 1 and "partial_sum" in plan
    assert "trajectory_end_time" not in plan and "received_at" not in plan


@pytest.mark.parametrize("group_by", ["category", "direction"])
def test_seasonal_fit_and_detect_share_one_scan_and_stay_in_jvm(
    spark, sample_tables, group_by
):
    counts_df = preparation.read_prepared_counts(spark, sample_tables)
    flagged_df = (
        SeasonalModel.fit(counts_df, group_by)
        .detect(counts_df, group_by)
        .verdicts.where("flagged")
    )
    plan = get_final_plan(flagged_df.select("series", "slot", "anomaly_score"))
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Arrow|Broadcast|SinglePartition", plan)


@pytest.mark.parametrize(
    "job",
    [
        seasonal.seasonal_weekly_anomalies,
        seasonal.seasonal_hourly_by_device,
        seasonal.seasonal_robust_refit,
        seasonal.anomaly_episodes,
        preparation.series_coverage,
        profiles.od_flow_matrix,
    ],
)
def test_table_is_scanned_once(spark, sample_tables, job):
    assert get_final_plan(job(spark, sample_tables)).count("FileScan") == 1


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (reports.detector_run_summary, 8),
        (reports.forest_anomaly_report, 3),
        (reports.forecast_anomaly_report, 2),
    ],
)
def test_jobs_stay_within_scan_limit(spark, sample_tables, tmp_path, job, scans):
    with logged_work(spark, tmp_path / "events") as metrics:
        job(spark, sample_tables).collect()
    assert (
        0
        < metrics.rows_read // preparation.read_counts(spark, sample_tables).count()
        <= scans
    )


@pytest.mark.parametrize(
    ("limit", "join"),
    [("16k", "BroadcastHashJoin"), ("15k", "SortMergeJoin"), ("-1", "SortMergeJoin")],
)
def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(
    spark, setting, limit, join
):
    with setting("spark.sql.autoBroadcastJoinThreshold", limit):
        assert join in get_final_plan(
            LookupTable(spark.range(1000)).join(spark.range(5000), ["id"])
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_avoids_skew_when_lookup_is_too_large_to_broadcast(spark, setting, how):
    bucket = col("id") % 5
    join_key = (
        when(bucket < 2, 8)
        .when(bucket == 2, None)
        .when(bucket == 3, -1)
        .otherwise(col("id"))
    )
    skewed_df = spark.range(20_000).withColumn("key", join_key)
    lookup_df = spark.range(0, 20_000, 4).select(
        nullif("id", lit(0)).alias("key"), col("id").alias("found")
    )
    expected_df = skewed_df.join(
        lookup_df.withColumnRenamed("key", "other"), expr("key <=> other"), how
    ).drop("other")
    with (
        setting("spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting("spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        joined_df = LookupTable(lookup_df).join(skewed_df, ["key"], how)
        assert_same_rows(joined_df.toArrow(), expected_df.toArrow())
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


@pytest.mark.parametrize(("words", "let_through"), [(1 << 22, 5_000), (8, 100_000)])
def test_bloom_filter_keeps_all_matches_without_shuffle(
    spark, monkeypatch, words, let_through
):
    monkeypatch.setattr("lanetally.operators.lookup.MAX_FILTER_WORDS", words)
    df = spark.range(100_000).select(nullif("id", lit(0)).cast("int").alias("id"))
    keys_df = df.where("id IS NULL OR id % 25 = 0").select(col("id").cast("long"))
    candidates_df, unmatched_df = LookupTable(keys_df).sieve(df, ["id"])
    assert (
        keys_df.subtract(candidates_df).isEmpty()
        and candidates_df.count() <= let_through
    )
    assert (
        candidates_df.count() + unmatched_df.count() == 100_000
        and "Exchange hash" not in get_final_plan(unmatched_df)
    )


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    reference_tables = (
        "feed_sources",
        "forecast_models",
        "lstm_checkpoints",
        "transformer_models",
    )
    rows_by_table = {
        name: rows if name in reference_tables else []
        for name, rows in tables.make_edge_case_tables().items()
    }
    return tables.write(tmp_path_factory.mktemp("empty"), **rows_by_table)


def test_jobs_that_read_counts_respect_table_option(spark, empty_tables):
    for job in (
        job
        for name, job in discover_jobs().items()
        if name not in JOBS_REQUIRING_OTHER_INPUT
    ):
        source = inspect.getsource(job)
        if re.search(
            r"(stored|prepared)_counts\(spark, data_dir|anomaly_report\(spark, data_dir,|count_flow",
            source,
        ):
            with pytest.raises(Exception, match="elsewhere.parquet"):
                job(spark, empty_tables, table="elsewhere")
