"""Jobs that run an anomaly detector on the count table and report the flagged rows with reasons."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from typing import Unpack

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, when

from lanetally.detectors import (
    Detection,
    ForecastDetector,
    IsolationForest,
    LstmDetector,
    SeasonalModel,
)
from lanetally.detectors.base import ANOMALY_QUANTILE, score_and_label
from lanetally.detectors.runs import (
    BUCKET_DETECTORS,
    DETECTORS,
    DetectorConfig,
    SuppliedModel,
)
from lanetally.functions.clock import SLOTS_PER_DAY, STEP_MINUTES, timestamp_ntz_literal
from lanetally.functions.reasons import anomaly_reason
from lanetally.operators.features import group_columns, with_features
from lanetally.operators.loading import load_sources
from lanetally.operators.merging import compute_fingerprint, merge_report
from lanetally.operators.profile import totals_by
from lanetally.operators.reporting import (
    WEATHER_SCHEMA,
    apply_weather_reason,
    flags_over_time,
    overlay_flagged_points,
)
from lanetally.operators.rollup import (
    union_feed_readings,
    roll_up,
    gate_counts_with_duration,
)
from lanetally.operators.series import bucket_totals, with_output_columns
from lanetally.plans.ingest import quarantine_unusable_counts
from lanetally.plans.inputs import (
    DEFAULT_CUTOFF,
    CountOptions,
    resolve_prepared_columns,
    read_source_counts,
    get_column_mapping,
    read_prepared_counts,
)
from lanetally.runtime import run_concurrently, materialize, create_small_df
from lanetally.sources.columns import conform_to_schema
from lanetally.sources.counts import (
    GRAIN,
    VALUE_COLUMNS,
    conform_counts,
    match_count_columns,
    get_count_table,
)
from lanetally.sources.feeds import (
    GATE_FEED,
    make_pooled_feed_reader,
    read_feed,
    read_feeds,
)
from lanetally.sources.models import read_checkpoint, read_forecaster, read_transformer
from lanetally.sources.registry import read_sources
from lanetally.sources.store import Warehouse

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = "detector string, grouped_by string, input_rows bigint, group_count bigint, flagged_rows bigint"
TARGET_REPORT_SCHEMA = (
    "target_table string, rows_written bigint, direction string, category string, start_time timestamp_ntz, "
    "device_id string, vehicle_count bigint, anomaly_score double, reason string"
)


def resolve_model(
    spark: SparkSession, folder: str, detector: str, model: str | SuppliedModel
) -> SuppliedModel:
    """Return ``model`` if it is already a model object; otherwise load it by name from ``folder``.

    Without a name, ``forecast`` and ``lstm`` load their default model, and the other two detectors get ``None``.
    """
    if not isinstance(model, str | None):
        return model
    if detector == "forecast":
        return read_forecaster(spark, folder, model or "base")
    if detector == "lstm":
        return read_checkpoint(spark, folder, model or "standard")
    model_cls = {"seasonal": SeasonalModel, "isolation_forest": IsolationForest}.get(
        detector
    )
    return (
        model_cls.load(Warehouse(spark, folder).table(model))
        if model_cls and model
        else None
    )


def store_report(
    detection: Detection,
    warehouse: Warehouse,
    name: str,
    shown: DataFrame | None = None,
) -> DataFrame:
    """Write and return a detection's report, or the custom view of it passed as ``shown``.

    The threshold is saved as table metadata. Skipped series are written to a separate ``<name>_skipped`` table.
    """
    report_table = warehouse.table(name)
    actions = [
        lambda: report_table.replace(
            shown or detection.report(), {"threshold": detection.threshold}
        )
    ]
    if detection.skipped is not None:
        actions.append(
            lambda: warehouse.table(f"{name}_skipped").replace(detection.skipped)
        )
    flagged_count, *skipped_counts = run_concurrently(warehouse.spark, *actions)
    log.info(
        "%s: %d rows flagged, threshold %s, %d series skipped",
        name,
        flagged_count,
        detection.threshold,
        sum(skipped_counts),
    )
    return report_table.read()


def write_anomaly_reports(
    rows: DataFrame,
    warehouse: Warehouse,
    choice: DetectorConfig,
    grouping: str = "category",
) -> dict[str, DataFrame]:
    """Run a detector for each grouping column, then write the reports and return them keyed by column."""
    detections = choice.detect_by(rows, grouping)
    actions = [
        partial(store_report, detection, warehouse, f"{choice.name}_report_by_{column}")
        for column, detection in detections.items()
    ]
    return dict(zip(detections, run_concurrently(warehouse.spark, *actions)))


def anomaly_report(
    spark: SparkSession,
    data_dir: str,
    *,
    detector: str = "forecast",
    grouping: str = "category",
    model: str | SuppliedModel = None,
    model_dir: str | None = None,
    step_minutes: int = STEP_MINUTES,
    period: int = SLOTS_PER_DAY,
    quantile: float = ANOMALY_QUANTILE,
    features: Sequence[str] = ("vehicle_count",),
    output_dir: str | None = None,
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Detect and report anomalies for the given table, detector and grouping.

    ``model`` names a pretrained or saved model in ``model_dir``, which defaults to ``data_dir``. Each report is
    written with all input columns. With both groupings, the category report is returned. The isolation forest's
    ``features`` can be any of the table's numeric columns, as well as ``weekday`` and ``hour``.
    """
    model = resolve_model(spark, model_dir or data_dir, detector, model)
    counts_df = read_prepared_counts(spark, data_dir, **options)
    features = resolve_prepared_columns(
        features, counts_df, get_column_mapping(options)
    )
    config = DetectorConfig(detector, model, step_minutes, period, quantile, features)
    return next(
        iter(
            write_anomaly_reports(
                counts_df, Warehouse(spark, output_dir), config, grouping
            ).values()
        )
    )


def seasonal_anomaly_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Report the rows in buckets that deviate from their category's daily seasonality, each with a reason."""
    return anomaly_report(
        spark, data_dir, detector="seasonal", output_dir=output_dir, **options
    )


def forecast_anomaly_report(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | SuppliedModel = "base",
    output_dir: str | None = None,
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Report the rows in the top 1% of category buckets by forecast error, using a pretrained forecaster."""
    return anomaly_report(
        spark,
        data_dir,
        detector="forecast",
        model=model,
        output_dir=output_dir,
        **options,
    )


def forecast_unbucketed_report(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = "base",
    output_dir: str | None = None,
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Build the forecast report on each category's raw timestamps, for sensors with irregular intervals.

    Counts with equal timestamps are summed. Timestamps are not floored and gaps are not filled, so missing data is
    not treated as zero traffic.
    """
    detector = ForecastDetector(
        read_forecaster(spark, data_dir, model), step_minutes=None
    )
    detection = detector.detect(
        read_prepared_counts(spark, data_dir, **options), "category"
    )
    return store_report(
        detection, Warehouse(spark, output_dir), "unbucketed_forecast_report"
    )


def transformer_forecast_report(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = "standard",
    output_dir: str | None = None,
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Report the rows in the top 1% of category buckets by forecast error, using a pretrained transformer.

    ``model`` names a row of ``transformer_models``. The job runs inference only.
    """
    forecaster = read_transformer(spark, data_dir, model)
    return anomaly_report(
        spark,
        data_dir,
        detector="forecast",
        model=forecaster,
        output_dir=output_dir,
        **options,
    )


def lstm_anomaly_report(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | SuppliedModel = "standard",
    precision: str = "float32",
    output_dir: str | None = None,
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Report the top 1% of rows by a pretrained LSTM's reconstruction error on per-category sliding windows.

    Inference runs in single precision, matching the weights, unless ``precision`` is ``float64``.
    """
    checkpoint = replace(
        resolve_model(spark, data_dir, "lstm", model), precision=precision
    )
    return anomaly_report(
        spark,
        data_dir,
        detector="lstm",
        model=checkpoint,
        output_dir=output_dir,
        **options,
    )


def lstm_row_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = "compact",
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Score and label every row by a pretrained LSTM's reconstruction error on per-direction sliding windows."""
    detector = LstmDetector(read_checkpoint(spark, data_dir, model))
    # Every row has a direction and therefore its own prediction, so no join back to the input is needed.
    predictions_df = detector.detect(
        read_prepared_counts(spark, data_dir, **options), "direction"
    ).verdicts
    return predictions_df.select("id", *score_and_label())


def forest_row_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = ("vehicle_count",),
    output_dir: str | None = None,
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Score every row with an isolation forest on any numeric columns, adding a reason for the most anomalous 5%.

    Missing or non-numeric features are rejected. The flagged rows are written as the report, and all rows are
    returned; both outputs keep all input columns.
    """
    counts_df = read_prepared_counts(spark, data_dir, **options)
    detection = IsolationForest.fit(
        counts_df,
        resolve_prepared_columns(features, counts_df, get_column_mapping(options)),
    ).detect(counts_df)
    store_report(detection, Warehouse(spark, output_dir), "isolation_forest_report")
    return (
        detection.scored()
        .drop("reason")
        .withColumn("reason", when(col("label") == 1, anomaly_reason()))
    )


def forest_anomaly_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Score every row's vehicle count with an isolation forest, adding a reason for the most anomalous 5%.

    The flagged rows are written as the report with all their columns; scores are returned for all rows.
    """
    scored_df = forest_row_scores(spark, data_dir, output_dir=output_dir, **options)
    return scored_df.select("id", "vehicle_count", "anomaly_score", "label", "reason")


def forest_own_columns_report(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "timed_gate_counts",
    output_dir: str | None = None,
) -> DataFrame:
    """Detect gate traffic with anomalous volume or crossing time, such as congestion at a normal vehicle count.

    Writes the gate counts with their mean ``crossing_seconds`` as a count table, and runs ``forest_row_scores`` on it.
    """
    warehouse = Warehouse(spark, output_dir)
    features = ("vehicle_count", "crossing_seconds")
    get_count_table(warehouse, table).replace(
        gate_counts_with_duration(read_feed(spark, data_dir, GATE_FEED))
    )
    scored_df = forest_row_scores(
        spark,
        warehouse.folder,
        table=table,
        features=features,
        output_dir=warehouse.folder,
    )
    return scored_df.select(
        "source_name",
        *VALUE_COLUMNS,
        "crossing_seconds",
        "anomaly_score",
        "label",
        "reason",
    )


def report_on_external_table(
    table: DataFrame,
    column_mapping: Mapping[str, str],
    choice: DetectorConfig,
    group_by: str,
    warehouse: Warehouse,
) -> DataFrame:
    """Write and return the anomaly report for an external count table, preserving its columns and their names.

    ``column_mapping`` maps source column names to canonical names where they differ. A missing direction becomes
    ``unknown``. The calendar features, score and reason are appended, replacing source columns with the same names.
    """
    source_names = match_count_columns(table.columns, column_mapping)
    counts_df = with_features(
        conform_counts(table.withColumn("_as_kept", struct("*")), column_mapping)
    )
    choice = replace(
        choice,
        features=resolve_prepared_columns(choice.features, counts_df, column_mapping),
    )
    detection = choice.fit(counts_df, group_by).detect(counts_df, group_by)

    derived_cols = ["weekday", "hour", "date", "anomaly_score", "reason"]
    source_cols = {
        name: col("_as_kept")[name]
        for name in table.columns
        if name.lower() not in derived_cols
    }
    output_cols = source_cols | {
        source_names.get("direction", "direction"): col("direction")
    }
    report_df = detection.report().select(
        *(column.alias(name) for name, column in output_cols.items()), *derived_cols
    )
    return store_report(detection, warehouse, "outside_table_report", report_df)


def outside_table_report(
    spark: SparkSession,
    data_dir: str,
    *,
    detector: str = "forecast",
    group_by: str = "category",
    model: str | SuppliedModel = None,
    model_dir: str | None = None,
    features: Sequence[str] = ("vehicle_count",),
    output_dir: str | None = None,
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Validate an external count table and report its anomalies using the source column names.

    The table can be in files or a SQL database and does not need ids. Map its columns with the ``*_column`` options.
    """
    config = DetectorConfig(
        detector,
        resolve_model(spark, model_dir or data_dir, detector, model),
        features=features,
    )
    source_df = read_source_counts(spark, data_dir, **options)
    return report_on_external_table(
        source_df,
        get_column_mapping(options),
        config,
        group_by,
        Warehouse(spark, output_dir),
    )


def report_both_groupings(
    spark: SparkSession,
    data_dir: str,
    *,
    grouping: str = "both",
    output_dir: str | None = None,
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Return the union of the seasonal reports by category and by direction. A row can appear in either or both."""
    counts_df = read_prepared_counts(spark, data_dir, **options)
    reports = write_anomaly_reports(
        counts_df, Warehouse(spark, output_dir), DetectorConfig("seasonal"), grouping
    )
    columns = [
        "grouped_by",
        "id",
        "group_value",
        "start_time",
        "vehicle_count",
        "reason",
    ]
    tagged_reports = (
        report_df.withColumns(
            {"grouped_by": lit(column), "group_value": col(column)}
        ).select(*columns)
        for column, report_df in reports.items()
    )
    return reduce(DataFrame.unionByName, tagged_reports)


def detector_run_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    detectors: tuple[str, ...] = DETECTORS,
    grouping: str = "both",
    forecaster: str = "base",
    checkpoint: str = "compact",
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Count the flagged rows per detector and grouping, to compare detectors before choosing one.

    The bucket detectors share one materialized aggregate per grouping. Flagged rows are counted directly from the
    predictions, which avoids a join back to the input rows.
    """
    counts_df = read_prepared_counts(spark, data_dir, **options)
    columns = group_columns(grouping)
    models = {"forecast": forecaster, "lstm": checkpoint}

    def aggregate_buckets(column: str) -> DataFrame:
        buckets_df = with_output_columns(bucket_totals(counts_df, column), column)
        return materialize(
            buckets_df.withColumnsRenamed(
                {"bucket_start": "start_time", "total_count": "vehicle_count"}
            )
        )

    def compute_input_stats() -> Row:
        return counts_df.agg(
            count("*").alias("rows"),
            *(count_distinct(name).alias(name) for name in columns),
        ).first()

    input_stats, *bucket_dfs = run_concurrently(
        spark,
        compute_input_stats,
        *(partial(aggregate_buckets, column) for column in columns),
    )

    def count_flagged_rows(detector: str) -> list[int]:
        config = DetectorConfig(
            detector, resolve_model(spark, data_dir, detector, models.get(detector))
        )
        if detector in BUCKET_DETECTORS:
            detections = (
                config.fit(df, column).detect(df, column)
                for df, column in zip(bucket_dfs, columns)
            )
            return [
                detection.flagged().agg(F.sum("stored_rows")).first()[0] or 0
                for detection in detections
            ]
        rows_per_prediction = col("rows") if detector == "isolation_forest" else lit(1)
        detections = config.detect_by(counts_df, grouping).values()
        return [
            detection.verdicts.where("flagged")
            .agg(F.sum(rows_per_prediction))
            .first()[0]
            or 0
            for detection in detections
        ]

    counts_per_detector = run_concurrently(
        spark, *(partial(count_flagged_rows, detector) for detector in detectors)
    )
    summary = [
        (detector, column, input_stats.rows, input_stats[column], flagged_count)
        for detector, flagged_counts in zip(detectors, counts_per_detector)
        for column, flagged_count in zip(columns, flagged_counts)
    ]
    return create_small_df(spark, summary, SUMMARY_SCHEMA)


def ingest_and_detect_per_target(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = "base",
    output_dir: str | None = None,
) -> DataFrame:
    """Run a full load of every source into its target table, and report each table's anomalies.

    The forecast detector scores each table independently, with its own threshold and its own saved report.
    Reruns overwrite the tables, so rows are never double-counted.
    """
    warehouse = Warehouse(spark, output_dir)
    reader = make_pooled_feed_reader(read_feeds(spark, data_dir))
    detector = ForecastDetector(read_forecaster(spark, data_dir, model))
    rows_written = Counter()
    for load_result in load_sources(
        reader, read_sources(spark, data_dir), warehouse, replace=True
    ):
        rows_written[load_result.target] += load_result.rows

    def write_table_report(table: str) -> DataFrame:
        detection = detector.detect(
            read_prepared_counts(spark, warehouse.folder, table=table), "category"
        )
        metadata_cols = {
            "target_table": lit(table),
            "rows_written": lit(rows_written[table]),
        }
        return conform_to_schema(
            store_report(detection, warehouse, f"{table}_report").withColumns(
                metadata_cols
            ),
            TARGET_REPORT_SCHEMA,
        )

    reports = run_concurrently(
        spark, *(partial(write_table_report, table) for table in +rows_written)
    )
    return reduce(
        DataFrame.union, reports, create_small_df(spark, [], TARGET_REPORT_SCHEMA)
    )


def feeds_to_anomaly_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline end to end: aggregate the raw feeds, write the counts, and report their seasonal anomalies."""
    warehouse = Warehouse(spark, output_dir)
    feeds = read_feeds(spark, data_dir)
    table = get_count_table(warehouse, "feed_counts")
    run_concurrently(
        spark,
        lambda: table.replace(roll_up(union_feed_readings(feeds))),
        lambda: quarantine_unusable_counts(feeds.od, warehouse),
    )
    report_df = write_anomaly_reports(
        with_features(table.read()), warehouse, DetectorConfig("seasonal")
    )["category"]
    return report_df.select("source_name", "feed", *GRAIN, "vehicle_count", "reason")


def anomaly_overlay(
    spark: SparkSession,
    data_dir: str,
    *,
    detector: str = "seasonal",
    grouping: str = "category",
    model: str | SuppliedModel = None,
    model_dir: str | None = None,
    output_dir: str | None = None,
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Write each group's series, its flagged points and an overlay of the two, and return the overlay.

    With both groupings, the table names are suffixed with the grouping and the category overlay is returned.
    """
    counts_df = read_prepared_counts(spark, data_dir, **options)
    warehouse = Warehouse(spark, output_dir)
    model = resolve_model(spark, model_dir or data_dir, detector, model)
    detections = DetectorConfig(detector, model).detect_by(counts_df, grouping)

    def write_overlay(facet: str) -> DataFrame:
        suffix = f"_by_{facet}" if len(detections) > 1 else ""
        point_columns = [facet, "start_time", "id", "vehicle_count", "reason"]
        series_df, points_df = run_concurrently(
            spark,
            lambda: warehouse.save(
                f"plain_series{suffix}", totals_by(counts_df, facet, "start_time")
            ),
            lambda: warehouse.save(
                f"flagged_points{suffix}",
                detections[facet].report().select(*point_columns),
            ),
        )
        return warehouse.save(
            f"overlay{suffix}", overlay_flagged_points(series_df, points_df, facet)
        )

    return run_concurrently(
        spark, *(partial(write_overlay, facet) for facet in detections)
    )[0]


def bucket_anomaly_flags(
    spark: SparkSession, data_dir: str, **options: Unpack[CountOptions]
) -> DataFrame:
    """Return network-wide traffic over time, flagging the times at which any direction has a seasonal anomaly."""
    counts_df = read_prepared_counts(spark, data_dir, **options)
    return flags_over_time(_run_seasonal_detection(counts_df, "direction").scored())


def reason_counts(
    spark: SparkSession, data_dir: str, **options: Unpack[CountOptions]
) -> DataFrame:
    """Count the rows flagged by the seasonal detector per direction and reason."""
    report_df = _run_seasonal_detection(
        read_prepared_counts(spark, data_dir, **options), "direction"
    ).report()
    return report_df.groupBy("direction", "reason").agg(
        count("*").alias("flagged_rows")
    )


def report_preview(
    spark: SparkSession,
    data_dir: str,
    *,
    rows: int = 10,
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Return the first rows of the seasonal report in load order, along with the report's total row count."""
    report_df = _run_seasonal_detection(
        read_prepared_counts(spark, data_dir, **options), "category"
    ).report()
    preview_df = (
        report_df.select("id", "vehicle_count", "anomaly_score", "reason")
        .orderBy("id")
        .limit(rows)
    )
    return preview_df.withColumn("report_rows", lit(report_df.count()).cast("long"))


def report_refresh_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: str = DEFAULT_CUTOFF,
    output_dir: str | None = None,
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Merge the latest seasonal report into a history table that tracks anomalies as new, kept or withdrawn.

    The first run for an output directory seeds the table with the report on the rows before ``cutoff``. Every run
    then merges in the report on all current rows, unless their fingerprint is unchanged since the last merge.
    """
    counts_df = read_prepared_counts(spark, data_dir, **options).select(
        "id", "category", "start_time", "vehicle_count"
    )
    history_table = Warehouse(spark, output_dir).table("seasonal_report_history")
    pending_runs = (
        {}
        if history_table.version
        else {
            f"rows before {cutoff}": counts_df.where(
                col("start_time") < timestamp_ntz_literal(cutoff)
            )
        }
    )
    if (fingerprint := compute_fingerprint(counts_df)) != history_table.marks.get(
        "run"
    ):
        pending_runs[fingerprint] = counts_df
    reports = run_concurrently(
        spark,
        *(
            _run_seasonal_detection(df, "category").flagged
            for df in pending_runs.values()
        ),
    )
    for run_id, flagged_df in zip(pending_runs, reports):
        merge_report(history_table, flagged_df.drop("anomaly_score"), run_id)
    return history_table.read()


def weather_reason_report(
    spark: SparkSession,
    data_dir: str,
    *,
    weather: str | None = None,
    output_dir: str | None = None,
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Build the seasonal report, with the reason ``weather`` for rows whose device had bad weather in that clock hour.

    ``weather`` is the path to the observations and defaults to ``weather_observations.parquet`` in ``data_dir``.
    """
    weather_df = spark.read.schema(WEATHER_SCHEMA).parquet(
        weather or f"{data_dir}/weather_observations.parquet"
    )
    report_df = _run_seasonal_detection(
        read_prepared_counts(spark, data_dir, **options), "category"
    ).report()
    return Warehouse(spark, output_dir).save(
        "weather_reason_report", apply_weather_reason(report_df, weather_df)
    )


def _run_seasonal_detection(rows: DataFrame, group_by: str) -> Detection:
    return SeasonalModel.fit(rows, group_by).detect(rows, group_by)
