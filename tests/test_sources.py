from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lanetally.detectors.runs import DETECTORS
from lanetally.models.lstm import LstmCheckpoint
from lanetally.models.weights import InvalidCheckpointError
from lanetally.operators.rollup import od_readings, roll_up
from lanetally.plans.exports import export_line_quarantine, ingest_export_files
from lanetally.plans.exports_sql import HEADER_FINDINGS
from lanetally.plans.ingest import gate_rollup
from lanetally.plans.inputs import read_counts
from lanetally.plans.preparation import calendar_features
from lanetally.plans.reports import anomaly_report, outside_table_report
from lanetally.runtime import create_small_df
from lanetally.sources.columns import SchemaMismatchError
from lanetally.sources.counts import conform_counts, get_count_table
from lanetally.sources.feeds import GATE_FEED, OD_FEED, conform_feed, read_feed
from lanetally.sources.models import (
    select_median_forecasters,
    read_checkpoint,
    read_forecast_models,
    read_forecaster,
)
from lanetally.sources.registry import Source, select_source, read_sources
from tests import tables
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql

LEGACY_COLUMN_NAMES = {"vehicle_count": "count", "interval_minutes": "interval"}


def write_without_column(path, table_name, rows, column):
    pq.write_table(
        pa.Table.from_pylist(rows, tables.SCHEMAS[table_name]).drop_columns(column),
        path,
    )


def test_conform_feed_normalizes_column_names_and_types(spark):
    rows = [
        ("A", 7, "car", "2024-03-31 02:20:00", " cam ", count, 8080.0)
        for count in ("2.7", "3.9", "n/a")
    ]
    schema = "ORIGIN string, Destination int, Category string, StartTime string, DeviceID string, Count string, Port double"
    counts_df = roll_up(
        od_readings(conform_feed(create_small_df(spark, rows, schema), OD_FEED)),
        apart=[],
    )
    bucket = datetime(2024, 3, 31, 2, 15), datetime(2024, 3, 31, 2, 30)
    assert collect_sorted_rows(counts_df) == [
        ("A - 7", "car", *bucket, 15.0, "cam:8080", 5)
    ]


def test_rejects_feeds_with_missing_or_duplicate_required_columns(spark, tmp_path):
    assert (
        GATE_FEED.match(["Device ID", "Name", "Category", "Trajectory Start Time"])[
            "device_id"
        ]
        == "Device ID"
    )
    with pytest.raises(SchemaMismatchError, match="lacks the columns starttime"):
        OD_FEED.match(
            ["Origin", "Destination", "Category", "Start Time", "DeviceID", "Count"]
        )
    with pytest.raises(SchemaMismatchError, match="repeats the columns gate_name"):
        GATE_FEED.match([*GATE_FEED.columns, "NAME"])
    write_without_column(
        tmp_path / "gate_data.parquet",
        "gate_data",
        [tables.make_crossing_row()],
        "category",
    )
    with pytest.raises(SchemaMismatchError, match="category"):
        read_feed(spark, str(tmp_path), GATE_FEED)


def test_reads_feed_with_port_column_in_only_some_files(spark, tmp_path):
    (tmp_path / "gate_data.parquet").mkdir()
    write_without_column(
        tmp_path / "gate_data.parquet" / "0.parquet",
        "gate_data",
        [tables.make_crossing_row()],
        "port",
    )
    tables.write(tmp_path, gate_data=[tables.make_crossing_row(port="80")])
    assert collect_sorted_rows(gate_rollup(spark, str(tmp_path)), "device_id") == [
        ("cam",),
        ("cam:80",),
    ]


def test_missing_direction_column_defaults_to_unknown(spark, tmp_path):
    rows = tables.assign_ids([tables.make_count_row(0, 5)])
    write_without_column(
        tmp_path / "traffic_counts.parquet", "traffic_counts", rows, "direction"
    )
    assert collect_sorted_rows(
        calendar_features(spark, str(tmp_path)), "direction"
    ) == [("unknown",)]


def test_conform_counts_applies_custom_column_mapping(spark):
    raw_df = create_small_df(
        spark,
        [("2024-03-04 08:00:00", 4, "bus")],
        "seen string, Count int, kind string",
    )
    counts_df = conform_counts(raw_df, {"seen": "start_time", "kind": "category"})
    assert collect_sorted_rows(
        counts_df, "start_time", "vehicle_count", "category"
    ) == [(datetime(2024, 3, 4, 8), 4, "bus")]


def test_legacy_column_names_produce_same_report(spark, awkward_tables, tmp_path):
    legacy_df = read_counts(spark, awkward_tables).withColumnsRenamed(
        LEGACY_COLUMN_NAMES
    )
    legacy_df.write.parquet(f"{tmp_path}/traffic_counts.parquet")
    reports = (
        anomaly_report(spark, str(data_dir), detector="seasonal")
        for data_dir in (tmp_path, awkward_tables)
    )
    assert_same_rows(*(report_df.toArrow() for report_df in reports))


@pytest.mark.parametrize("column", ["start_time", "vehicle_count", "category"])
def test_rejects_count_table_missing_required_column(spark, tmp_path, column):
    write_without_column(
        tmp_path / "traffic_counts.parquet",
        "traffic_counts",
        [tables.make_count_row(0, 5)],
        column,
    )
    with pytest.raises(SchemaMismatchError, match=column):
        calendar_features(spark, str(tmp_path))


def test_rejects_misspelled_columns_and_options(spark, awkward_tables):
    with pytest.raises(SchemaMismatchError, match="vehicle_count"):
        calendar_features(spark, awkward_tables, count_column="cuont")
    with pytest.raises(TypeError, match="tabel"):
        calendar_features(spark, awkward_tables, tabel="other")


@pytest.mark.parametrize("detector", DETECTORS)
def test_external_table_report_needs_no_ids_and_ignores_row_and_column_order(
    spark, awkward_tables, tmp_path, detector
):
    column_mapping = {
        "start_time": "seen.at",
        "category": "Kind",
        "end_time": "start_time",
        **LEGACY_COLUMN_NAMES,
    }
    table = (
        read_counts(spark, awkward_tables)
        .drop("id", "direction")
        .withColumnsRenamed(column_mapping)
        .toArrow()
    )
    pq.write_table(table, tmp_path / "one.parquet")
    pq.write_table(
        table[::-1].select(table.column_names[::-1]), tmp_path / "other.parquet"
    )
    options = {
        "detector": detector,
        "model_dir": awkward_tables,
        "time_column": "seen.at",
        "category_column": "kind",
    }
    report_df, reversed_report_df = (
        outside_table_report(spark, str(tmp_path), table=name, **options)
        for name in ("one", "other")
    )
    assert report_df.columns == [
        *table.column_names,
        "direction",
        "weekday",
        "hour",
        "date",
        "anomaly_score",
        "reason",
    ]
    assert set(collect_sorted_rows(report_df, "direction")) == {("unknown",)}
    assert_same_rows(
        report_df.toArrow(), reversed_report_df.toArrow().select(report_df.columns)
    )
    report_with_ids_df = anomaly_report(spark, str(tmp_path), table="other", **options)
    assert len(set(collect_sorted_rows(report_with_ids_df, "id"))) == report_df.count()


def test_filters_are_optional_and_prune_day_partitions(spark, warehouse):
    rows = [tables.make_count_row(slot, slot) for slot in (0, 96, 132, 133, 192)] + [
        tables.make_count_row(None, -1)
    ]
    get_count_table(warehouse, "stored").append(tables.make_counts_df(spark, rows))

    def read_filtered(*filters):
        options = dict(zip(("category", "start", "end"), filters))
        return read_counts(spark, warehouse.folder, table="stored", **options)

    morning_df = read_filtered("car", date(2024, 3, 19), "2024-03-19 09:00:00")
    assert collect_sorted_rows(morning_df, "vehicle_count") == [(96,), (132,)]
    morning_df.collect()
    assert (
        morning_df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numFiles")
        .value()
        == 1
    )
    assert [
        read_filtered("", "", None).count(),
        read_filtered(None, "2024-03-20").count(),
        read_filtered("Car").count(),
    ] == [6, 1, 0]


def test_target_table_precedence():
    assert Source("s", "north-db live").target() == "traffic_counts_from_north_db_live"
    assert Source("s", "db", " ").target(default_table="everyone") == "everyone"
    assert Source("s", "db", " own ").target(default_table="everyone") == "own"
    assert Source("s", "db", "own").target("asked", "everyone") == "asked"
    assert Source("s", "", "own").target("asked") is None


def test_select_source_defaults_to_first_source(spark, awkward_tables):
    sources = read_sources(spark, awkward_tables)
    assert [select_source(sources).name, select_source(sources, "c").name] == ["a", "c"]
    with pytest.raises(LookupError, match="nowhere"):
        select_source(sources, "nowhere")


def test_checkpoints_use_stored_or_default_hyperparameters(spark, sample_tables):
    checkpoints = [
        read_checkpoint(spark, sample_tables, name) for name in ("standard", "compact")
    ]
    assert [(c.seq_len, c.hidden_size, c.num_layers) for c in checkpoints] == [
        (96, 64, 2),
        (24, 8, 1),
    ]
    with pytest.raises(LookupError):
        read_checkpoint(spark, sample_tables, "absent")


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda state: state[:-1], r"missing tensors: \['fc.bias'\]"),
        (lambda state: [*state, state[-1]], r"extra tensors: \['fc.bias'\]"),
        (lambda state: [*state[:-1], ("fc.bias", (1, 1), [0.0])], "misshapen"),
        (lambda state: [*state[:-1], ("fc.bias", (1,), [0.0, 0.0])], "misshapen"),
        (lambda state: [*state[:-1], ("fc.bias", None, None)], "misshapen"),
        (lambda state: [*state[:-1], ("fc.bias", (1,), [None])], "not finite"),
    ],
)
def test_rejects_corrupt_checkpoints(damage, complaint):
    with pytest.raises(InvalidCheckpointError, match=complaint):
        LstmCheckpoint.from_state(damage(tables.make_random_state_dict(3, 1)), 6, 3, 1)


def test_forecasters_use_quantile_level_nearest_median(spark, awkward_tables):
    models = select_median_forecasters(read_forecast_models(spark, awkward_tables))
    actual = {
        name: (model.quantile_level, model.context_length)
        for name, model in models.items()
    }
    assert actual == {"base": (0.3, 256), "long": (0.9, 256), "short": (0.5, 2)}
    with pytest.raises(LookupError):
        read_forecaster(spark, awkward_tables, "absent")


def test_each_export_line_is_routed_to_exactly_one_table(spark, any_tables, warehouse):
    export_line_quarantine(spark, any_tables, output_dir=warehouse.folder)
    table_names = ("export_bad_lines", "export_od_rows", "export_gate_rows")
    routed_lines = [
        line
        for name in table_names
        for line in collect_sorted_rows(
            warehouse.table(name).read(), "export_id", "line_number"
        )
    ]
    files = run_sql(HEADER_FINDINGS, any_tables).to_pylist()
    assert (
        len(routed_lines)
        == len(set(routed_lines))
        == sum(file["data_lines"] for file in files if file["accepted"])
    )


def test_export_ingest_quarantines_invalid_files_lines_and_counts(
    spark, tmp_path, warehouse
):
    # Synthetic files: one lacks required columns; the other has a valid line, a malformed line and an int64 overflow.
    lines = [
        f"A;B;car;2024-04-01 10:00:00;cam;{count}" for count in ("4", "many", "9" * 30)
    ]
    body = "\n".join(["origin;destination;category;starttime;deviceid;count", *lines])
    data_dir = tables.write(
        tmp_path, feed_exports=[(1, "a", "od", "nothing;useful"), (2, "a", "od", body)]
    )
    assert collect_sorted_rows(
        ingest_export_files(spark, data_dir, output_dir=warehouse.folder),
        "vehicle_count",
    ) == [(4,)]
    assert collect_sorted_rows(
        warehouse.table("export_rejected_files").read(), "body"
    ) == [("nothing;useful",)]
    assert collect_sorted_rows(
        warehouse.table("export_bad_lines").read(), "line_number"
    ) == [(3,)]
    assert collect_sorted_rows(
        warehouse.table("export_unusable_counts").read(), "line_number"
    ) == [(4,)]
