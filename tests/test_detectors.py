from datetime import timedelta
from functools import partial
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col

from lanetally.detectors import (
    ForecastDetector,
    IsolationForest,
    LstmDetector,
    SeasonalModel,
)
from lanetally.detectors.runs import DETECTORS, DetectorConfig
from lanetally.models.forecasters import LagForecaster, LinearForecaster
from lanetally.models.lstm import LstmCheckpoint
from lanetally.plans import reports, reports_sql, seasonal, shared_sql, training
from lanetally.plans.inputs import read_prepared_counts
from lanetally.sources.models import read_checkpoint, read_transformer
from tests import brute_force, tables
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)


def make_series_df(spark, counts, **overrides):
    return tables.make_counts_df(
        spark,
        [
            tables.make_count_row(slot, count, **overrides)
            for slot, count in enumerate(counts)
        ],
    )


def collect_flagged_counts(detector, df):
    return [
        count
        for (count,) in collect_sorted_rows(
            detector.detect(df, "category").flagged(), "vehicle_count"
        )
    ]


@pytest.mark.parametrize("name", DETECTORS)
def test_each_row_is_scored_once_regardless_of_partitioning_or_join_strategy(
    spark, awkward_tables, setting, name
):
    counts_df = read_prepared_counts(spark, awkward_tables)
    model = reports.resolve_model(spark, awkward_tables, name, None)

    def fit_and_score(df):
        return (
            DetectorConfig(name, model)
            .fit(df, "category")
            .detect(df, "category")
            .scored()
            .toArrow()
        )

    baseline = fit_and_score(counts_df)
    assert_same_rows(
        baseline.drop_columns(["anomaly_score", "label"]), counts_df.toArrow()
    )
    assert set(baseline["label"].to_pylist()) == {0, 1}
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"), setting(
        "spark.sql.session.timeZone", "Asia/Beirut"
    ):
        assert_same_rows(fit_and_score(counts_df.repartition(5)), baseline)


def test_config_rejects_unknown_detector_and_missing_model():
    with pytest.raises(ValueError, match="unknown detector"):
        DetectorConfig("prophecy")
    with pytest.raises(ValueError, match="needs a model"):
        DetectorConfig("lstm")


def test_report_applies_custom_step_period_and_filters(spark, awkward_tables):
    options = {
        "step_minutes": 30,
        "period": 48,
        "category": "van",
        "start": "2024-03-20",
    }
    report_df = reports.anomaly_report(
        spark, awkward_tables, detector="seasonal", grouping="origin", **options
    )
    predicate = "category = 'van' AND start_time >= DATE '2024-03-20'"
    sql = f"""WITH {shared_sql.regular_series_cte("direction", predicate, minutes=30)}, {shared_sql.seasonal_cte(48)}
        SELECT id FROM featured JOIN seasonal
        ON grp = direction AND bucket_start = {shared_sql.time_bucket_sql("start_time", 30)} WHERE flagged AND {predicate}"""
    assert report_df.count() > 0
    assert_matches_sql(report_df.select("id"), sql, awkward_tables)


def test_spike_biases_seasonal_baseline_unless_fitted_in_multiple_passes(spark):
    counts = [20] * (14 * 96)
    counts[500] = 160
    series_df = make_series_df(spark, counts)
    assert collect_flagged_counts(
        SeasonalModel.fit(series_df, "category"), series_df
    ) == [20] * 13 + [160]

    counts = [20 + (slot // 96 + slot) % 5 for slot in range(14 * 96)]
    counts[500] = 90
    series_df = make_series_df(spark, counts)
    assert (
        len(collect_flagged_counts(SeasonalModel.fit(series_df, "category"), series_df))
        > 1
    )
    assert collect_flagged_counts(
        SeasonalModel.fit(series_df, "category", passes=3), series_df
    ) == [90]


def test_saved_seasonal_model_preserves_step_and_skips_unseen_groups_and_slots(
    spark, warehouse
):
    hourly_model = SeasonalModel.fit(
        make_series_df(spark, [5] * 8), "category", step_minutes=60, period=24
    )
    hourly_model.save(warehouse.table("model"))
    next_day_rows = [
        tables.make_count_row(96, 20),
        tables.make_count_row(100, 21),
        tables.make_count_row(104, 99),
    ]
    counts_df = tables.make_counts_df(
        spark, [*next_day_rows, tables.make_count_row(96, 98, category="unseen")]
    )
    assert collect_flagged_counts(
        SeasonalModel.load(warehouse.table("model")), counts_df
    ) == [21]


def test_report_uses_saved_seasonal_model(spark, tmp_path, warehouse):
    def write_two_day_series(count):
        rows = tables.assign_ids(
            [tables.make_count_row(slot, count) for slot in range(192)]
        )
        return tables.write(tmp_path / str(count), traffic_counts=rows)

    seasonal.seasonal_fit(spark, write_two_day_series(20), output_dir=warehouse.folder)
    run_report = partial(
        reports.anomaly_report,
        spark,
        write_two_day_series(50),
        detector="seasonal",
        grouping="direction",
    )
    assert run_report().count() == 0
    assert (
        run_report(model=seasonal.MODEL_TABLE, model_dir=warehouse.folder).count()
        == 192
    )


@pytest.mark.parametrize(
    ("errors", "threshold", "flagged"),
    [
        (range(1, 101), 99.01, [100]),
        ([0] * 200 + [5], 0, []),
        ([3] * 4, 3, [3] * 4),
        ([], None, []),
    ],
)
def test_forecast_detector_applies_pooled_threshold(spark, errors, threshold, flagged):
    detector = ForecastDetector(LinearForecaster(0.0, (0.0,)))
    series_df = make_series_df(spark, [7, *errors])
    assert detector.detect(series_df, "category").threshold == threshold
    assert collect_flagged_counts(detector, series_df) == flagged


def test_short_series_are_reported_as_skipped(spark, awkward_tables, warehouse):
    reports.forecast_anomaly_report(spark, awkward_tables, output_dir=warehouse.folder)
    assert collect_sorted_rows(
        warehouse.table("forecast_report_by_category_skipped").read()
    ) == [("test", 192), ("young", 40)]
    assert warehouse.table("forecast_report_by_category").marks["threshold"] > 0


def test_series_uses_distinct_timestamps_when_step_is_none(spark):
    readings = [(0, 1), (1, 2), (1, 3), (900, 4)]
    rows = [
        tables.make_count_row(tables.MONDAY + timedelta(minutes=minute), count)
        for minute, count in readings
    ]
    detector = ForecastDetector(LagForecaster(1, context_length=1), step_minutes=None)
    scored_df = detector.detect(tables.make_counts_df(spark, rows), "category").scored()
    assert collect_sorted_rows(
        scored_df, "vehicle_count", "anomaly_score", "label"
    ) == [(1, 0, 0), (2, 4, 1), (3, 4, 1), (4, 1, 0)]


def test_raises_when_forecaster_returns_too_few_predictions(spark):
    faulty_forecaster = SimpleNamespace(
        context_length=2, predict=lambda contexts: contexts[1:, 0]
    )
    with pytest.raises(Exception, match="returned 2 results for 3 windows"):
        ForecastDetector(faulty_forecaster).detect(
            make_series_df(spark, range(5)), "category"
        )


@pytest.mark.parametrize(
    ("name", "context_length"), [("standard", 256), ("compact", 128)]
)
def test_supplied_transformers_match_reference_implementation(
    spark, sample_tables, name, context_length
):
    (model,) = run_sql(
        f"FROM transformer_models WHERE model_name = '{name}'", sample_tables
    ).to_pylist()
    median_index = np.abs(np.array(model["quantile_levels"]) - 0.5).round(9).argmin()
    forecaster = read_transformer(spark, sample_tables, name)
    contexts = (
        np.random.default_rng(0).poisson(9, (70, context_length))
        * (np.arange(70) != 3)[:, None]
        + 2.0
    )
    expected = [
        brute_force.compute_transformer_forecasts(model, context)[median_index]
        for context in contexts
    ]
    assert forecaster.context_length == context_length and forecaster.predict(
        contexts
    ) == pytest.approx(expected)


def test_transformer_report_flags_largest_errors(spark, awkward_tables):
    (model,) = run_sql("FROM transformer_models", awkward_tables).to_pylist()
    series_sql = f"WITH {shared_sql.regular_series_cte('category')}, {shared_sql.HISTORIES_CTE} FROM histories WHERE pos > 24"
    errors = {
        (bucket["grp"], bucket["bucket_start"]): abs(
            bucket["total_count"]
            - brute_force.compute_transformer_forecasts(
                model, np.array(bucket["history"][-24:])
            )[1]
        )
        for bucket in run_sql(series_sql, awkward_tables).to_pylist()
    }
    row_buckets = run_sql(
        f"SELECT id, category, {shared_sql.time_bucket_sql('start_time')} FROM traffic_counts",
        awkward_tables,
    )
    scores = {
        id_: errors.get(tuple(bucket), 0)
        for id_, *bucket in map(dict.values, row_buckets.to_pylist())
    }
    threshold = np.quantile(list(errors.values()), 0.99)
    actual = dict(
        collect_sorted_rows(
            reports.transformer_forecast_report(spark, awkward_tables),
            "id",
            "anomaly_score",
        )
    )
    assert actual and actual == pytest.approx(
        {id_: score for id_, score in scores.items() if score >= threshold}
    )


def test_lstm_partition_count_scales_with_row_count(spark, awkward_tables, monkeypatch):
    baseline_df = reports.lstm_row_scores(spark, awkward_tables)
    monkeypatch.setattr("lanetally.detectors.lstm.TASK_ROWS", 300)
    repartitioned_df = reports.lstm_row_scores(spark, awkward_tables)
    assert (
        repartitioned_df.rdd.getNumPartitions()
        > baseline_df.count() / 300
        > baseline_df.rdd.getNumPartitions()
    )
    assert_same_rows(repartitioned_df.toArrow(), baseline_df.toArrow())


def test_zero_weight_lstm_error_equals_mean_squared_input():
    state = [
        (name, shape, [0.0] * len(weights))
        for name, shape, weights in tables.make_random_state_dict(2, 1)
    ]
    errors = LstmCheckpoint.from_state(state, 3, 2, 1).reconstruction_errors(
        np.array([[0, 0.5, 1]])
    )
    assert errors == pytest.approx([5 / 12])


def test_full_size_lstm_matches_reference_regardless_of_batching(spark, sample_tables):
    checkpoint = read_checkpoint(spark, sample_tables, "standard")
    windows = np.random.default_rng(0).random((300, 96))
    errors = checkpoint.reconstruction_errors(windows)
    assert errors == pytest.approx(
        brute_force.compute_lstm_errors(checkpoint, windows), rel=1e-6
    )
    assert (
        checkpoint.reconstruction_errors(windows[259:266]).tolist()
        == errors[259:266].tolist()
    )


def assert_flags_top_percent(flagged_ids, scores):
    threshold = np.quantile(list(scores.values()), 0.99)
    required_ids = {
        id_ for id_, score in scores.items() if score > threshold * (1 + 1e-5)
    }
    allowed_ids = {
        id_ for id_, score in scores.items() if score > threshold * (1 - 1e-5)
    }
    assert flagged_ids and required_ids <= flagged_ids <= allowed_ids


def test_lstm_row_scores_match_reference(spark, any_tables):
    rows = read_prepared_counts(spark, any_tables).toArrow().to_pylist()
    scores = brute_force.compute_lstm_scores(
        read_checkpoint(spark, any_tables, "compact"), rows, "direction"
    )
    actual = collect_sorted_rows(reports.lstm_row_scores(spark, any_tables))
    expected = {row["id"]: scores.get(row["id"], 0) for row in rows}
    assert {id_: score for id_, score, _ in actual} == pytest.approx(expected, rel=1e-9)
    assert_flags_top_percent({id_ for id_, _, label in actual if label}, scores)


@pytest.mark.parametrize(
    ("precision", "tolerance"), [("float64", 1e-9), ("float32", 1e-5)]
)
def test_lstm_report_matches_reference(spark, awkward_tables, precision, tolerance):
    rows = read_prepared_counts(spark, awkward_tables).toArrow().to_pylist()
    scores = brute_force.compute_lstm_scores(
        read_checkpoint(spark, awkward_tables, "standard"), rows, "category"
    )
    report_df = reports.lstm_anomaly_report(spark, awkward_tables, precision=precision)
    actual = dict(collect_sorted_rows(report_df, "id", "anomaly_score"))
    assert actual == pytest.approx({id_: scores[id_] for id_ in actual}, rel=tolerance)
    assert_flags_top_percent(set(actual), scores)


def test_groups_shorter_than_window_score_zero(spark):
    detector = LstmDetector(
        LstmCheckpoint.from_state(tables.make_random_state_dict(2, 1), 4, 2, 1)
    )
    scored_df = detector.detect(make_series_df(spark, [1, 50, 2]), "category").scored()
    assert collect_sorted_rows(scored_df, "anomaly_score", "label") == [(0, 0)] * 3


def test_forest_nodes_form_valid_trees(spark, any_tables, warehouse):
    nodes_df = training.forest_fit(spark, any_tables, output_dir=warehouse.folder)
    nodes = {(node.tree_id, node.node_id): node for node in nodes_df.collect()}
    assert [nodes[tree_id, 1].sample_rows for tree_id in range(100)] == [256] * 100
    for (tree_id, node_id), node in nodes.items():
        assert node.depth == node_id.bit_length() - 1
        assert (node.split_value is None) == (
            node.min_value == node.max_value or node.depth == 8
        )
        assert node_id == 1 or nodes[tree_id, node_id // 2].split_value is not None
        if node.split_value is not None:
            left = nodes[tree_id, 2 * node_id]
            right = nodes[tree_id, 2 * node_id + 1]
            assert left.sample_rows + right.sample_rows == node.sample_rows
            assert (left.min_value, right.max_value) == (node.min_value, node.max_value)
            assert left.max_value <= node.split_value < right.min_value

    def compute_expected_score(count):
        total_path_length = 0
        for tree_id in range(100):
            node = nodes[tree_id, 1]
            while node.split_value is not None:
                node = nodes[tree_id, 2 * node.node_id + (count > node.split_value)]
            total_path_length += node.depth + brute_force.average_path_length(
                node.sample_rows
            )
        return 2 ** (-total_path_length / 100 / brute_force.average_path_length(256))

    report_rows = reports.forest_anomaly_report(
        spark, any_tables, output_dir=warehouse.folder
    ).collect()
    for count, actual_score in {
        (row.vehicle_count or 0, row.anomaly_score) for row in report_rows
    }:
        assert actual_score == pytest.approx(compute_expected_score(count))
    threshold = warehouse.table("isolation_forest").marks["threshold"]
    assert threshold == pytest.approx(
        np.quantile([row.anomaly_score for row in report_rows], 0.95)
    )
    assert all(
        row.label == (row.anomaly_score > threshold) == (row.reason is not None)
        for row in report_rows
    )
    assert (
        warehouse.table("isolation_forest_report").read().count()
        == sum(row.label for row in report_rows)
        > 0
    )


def test_forest_scores_approximate_larger_reference_forest(spark, any_tables):
    features_df = (
        read_prepared_counts(spark, any_tables)
        .select("id", "vehicle_count", "weekday", "hour")
        .fillna(0)
    )
    scored_pdf = (
        training.forest_score_new_period(spark, any_tables)
        .join(features_df, "id")
        .toPandas()
    )
    points = scored_pdf[["vehicle_count", "weekday", "hour"]].to_numpy(float)
    expected = brute_force.compute_isolation_scores(
        points[scored_pdf.in_training], points, trees=600
    )
    assert np.abs(scored_pdf.anomaly_score - expected).max() < 0.06
    threshold = np.quantile(scored_pdf.anomaly_score[scored_pdf.in_training], 0.95)
    assert scored_pdf.label.tolist() == (scored_pdf.anomaly_score > threshold).tolist()


def test_trees_sample_uniformly_from_large_table(spark):
    counts_df = spark.range(400_000).withColumn(
        "vehicle_count", (col("id") >= 300_000).cast("long")
    )
    nodes_df = IsolationForest.fit(counts_df).nodes
    assert (
        collect_sorted_rows(nodes_df.where("node_id = 1"), "sample_rows")
        == [(256,)] * 100
    )
    last_quarter_counts = np.array(
        collect_sorted_rows(nodes_df.where("node_id = 3"), "sample_rows")
    )
    assert last_quarter_counts.mean() == pytest.approx(64, abs=3)
    assert last_quarter_counts.std() == pytest.approx(np.sqrt(256 * 3 / 16), rel=0.3)


def test_trees_sample_rows_independently(spark):
    counts_df = spark.range(400_000).select(col("id").alias("vehicle_count"))
    roots_df = IsolationForest.fit(counts_df, trees=1000, sample_rows=2).nodes.where(
        "node_id = 1"
    )
    samples = np.ravel(collect_sorted_rows(roots_df, "min_value", "max_value"))
    assert (
        len(samples) == 2000
        and len(set(samples)) > 1980
        and samples.mean() == pytest.approx(200_000, rel=0.05)
    )


@pytest.mark.parametrize("counts", [[4], [4] * 30, [None, 0]])
def test_forest_scores_constant_counts_as_one_half(spark, counts):
    series_df = make_series_df(spark, counts)
    assert set(
        collect_sorted_rows(
            IsolationForest.fit(series_df).detect(series_df).scored(),
            "anomaly_score",
            "label",
        )
    ) == {(0.5, 0)}


def test_run_summary_matches_reports(spark, awkward_tables):
    runs = reports.detector_run_summary(spark, awkward_tables).collect()
    summary = {(run.detector, run.grouped_by): run for run in runs}
    input_table = read_prepared_counts(spark, awkward_tables).toArrow()
    assert len(summary) == 8
    for (_, column), run in summary.items():
        assert (run.input_rows, run.group_count) == (
            len(input_table),
            len(input_table[column].drop_null().unique()),
        )
    flagged_counts = {key: run.flagged_rows for key, run in summary.items()}
    seasonal_groupings = run_sql(reports_sql.REPORTS_OF_BOTH_GROUPINGS, awkward_tables)[
        "grouped_by"
    ].to_pylist()
    assert all(
        flagged_counts["seasonal", column] == seasonal_groupings.count(column)
        for column in ("category", "direction")
    )
    assert flagged_counts["forecast", "category"] == len(
        run_sql(reports_sql.FORECAST_REPORT, awkward_tables)
    )
    assert (
        flagged_counts["lstm", "direction"]
        == reports.lstm_row_scores(spark, awkward_tables).where("label = 1").count()
    )
    assert (
        flagged_counts["isolation_forest", "category"]
        == flagged_counts["isolation_forest", "direction"]
        <= 0.05 * len(input_table) + 1
    )


def test_overlay_writes_separate_tables_per_grouping(spark, awkward_tables, warehouse):
    options = {"detector": "isolation_forest", "grouping": "both"}
    reports.anomaly_overlay(
        spark, awkward_tables, **options, output_dir=warehouse.folder
    )
    for group_col in ("category", "direction"):
        series_df, points_df, overlay_df = (
            warehouse.table(f"{name}_by_{group_col}").read()
            for name in ("plain_series", "flagged_points", "overlay")
        )
        assert sorted(
            set(collect_sorted_rows(overlay_df, *series_df.columns))
        ) == collect_sorted_rows(series_df)
        assert collect_sorted_rows(
            overlay_df.where("has_anomaly"), "id"
        ) == collect_sorted_rows(
            points_df.dropna(subset=[group_col, "start_time"]), "id"
        )
