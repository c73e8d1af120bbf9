"""Test how ingest jobs affect stored tables on reruns, crashes and source failures."""

import logging
from datetime import timedelta

import pytest

from lanetally.operators.merging import merge_report
from lanetally.plans import ingest, ingest_sql
from lanetally.plans.inputs import read_counts, get_or_create_working_table
from lanetally.plans.reports import (
    feeds_to_anomaly_report,
    report_refresh_merge,
    seasonal_anomaly_report,
)
from lanetally.runtime import create_small_df
from lanetally.sources.counts import GRAIN, get_count_table
from lanetally.sources.store import Warehouse
from lanetally.streaming.counts import fold_partial_results
from tests import tables
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.events import logged_work
from tests.stops import crash_at_commit

INVALID_ROW_COUNT = 9
INVALID_ROWS_SQL = "FROM od_matrix WHERE isfinite(vehicle_count) IS NOT TRUE"


def test_append_preserves_existing_rows_and_assigns_higher_ids(
    spark, awkward_tables, warehouse
):
    existing_df = read_counts(spark, awkward_tables)
    max_id = max(collect_sorted_rows(existing_df, "id"))[0]
    first_run_df = ingest.ingest_source_append(
        spark, awkward_tables, output_dir=warehouse.folder
    )
    second_run_df = ingest.ingest_source_append(
        spark, awkward_tables, output_dir=warehouse.folder
    )
    assert_same_rows(
        second_run_df.where(f"id <= {max_id}").toArrow(), existing_df.toArrow()
    )
    assert (
        len(set(collect_sorted_rows(second_run_df, "id")))
        == 2 * first_run_df.count() - existing_df.count()
    )


@pytest.mark.parametrize("source", ["faulty", "unset"])
def test_replace_leaves_table_unchanged_when_source_is_rejected(
    spark, awkward_tables, source
):
    result_df = ingest.ingest_source_replace(spark, awkward_tables, source=source)
    assert_matches_sql(result_df, "FROM traffic_counts", awkward_tables)
    with pytest.raises(ValueError, match="was not loaded"):
        ingest.ingest_source_replace(spark, awkward_tables, source=source, strict=True)


def test_unknown_source_raises_lookup_error(spark, awkward_tables):
    with pytest.raises(LookupError):
        ingest.ingest_source_append(spark, awkward_tables, source="unregistered")


def test_sources_are_routed_to_targets_and_shared_target_is_replaced_once(
    spark, awkward_tables, warehouse
):
    for _ in range(2):
        outcomes_df = ingest.ingest_all_sources(
            spark, awkward_tables, replace=True, output_dir=warehouse.folder
        )
    rows_written = {row.source_name: row.rows_written for row in outcomes_df.collect()}
    sources_by_target = {
        "shared/é": ["b", "c"],
        "traffic_counts_from_a_db_live": ["a"],
        "traffic_counts_from_silent": [],
    }
    for target, sources in sources_by_target.items():
        row_counts_df = warehouse.table(target).read().groupBy("source_name").count()
        assert collect_sorted_rows(row_counts_df) == [
            (source, rows_written[source]) for source in sources
        ]


def test_runtime_failure_in_one_source_does_not_block_others(
    spark, tmp_path, warehouse
):
    movements = [tables.make_movement_row(9e18, source_name="b")] * 2 + [
        tables.make_movement_row(1.0, source_name=n) for n in "acd"
    ]
    registry = [(name, position, name, None) for position, name in enumerate("abcd")]
    data_dir = tables.write(
        tmp_path, od_matrix=movements, gate_data=[], feed_sources=registry
    )
    outcomes_df = ingest.ingest_all_sources(
        spark, data_dir, table="all", output_dir=warehouse.folder
    )
    assert [
        status
        for _, status in collect_sorted_rows(outcomes_df, "source_name", "status")
    ] == ["ok", "error", "ok", "ok"]
    source_by_id = dict(
        collect_sorted_rows(
            get_count_table(warehouse, "all").read(), "id", "source_name"
        )
    )
    assert sorted(source_by_id.values()) == ["a", "c", "d"]


def test_full_refresh_preserves_existing_rows_when_all_sources_fail(spark, tmp_path):
    counts = tables.assign_ids([tables.make_count_row(0, 1)])
    feeds = {"od_matrix": [tables.make_movement_row(None)], "gate_data": []}
    data_dir = tables.write(
        tmp_path, **feeds, feed_sources=[("a", 1, "a", None)], traffic_counts=counts
    )
    assert_matches_sql(
        ingest.ingest_all_replace_shared(spark, data_dir),
        "FROM traffic_counts",
        data_dir,
    )


@pytest.mark.parametrize(
    "job", [ingest.ingest_source_replace, ingest.ingest_all_replace_shared]
)
def test_successful_replace_writes_only_new_rows(spark, awkward_tables, tmp_path, job):
    with logged_work(spark, tmp_path / "events") as metrics:
        result_df = job(spark, awkward_tables)
    assert metrics.rows_written == result_df.count() > 0


@pytest.mark.parametrize("job", [ingest.ingest_source_append])
def test_retained_rows_are_written_once(spark, awkward_tables, tmp_path, job):
    with logged_work(spark, tmp_path / "events") as metrics:
        result_df = job(spark, awkward_tables)
    assert metrics.rows_written == max(
        result_df.count(), read_counts(spark, awkward_tables).count()
    )


@pytest.fixture
def only_feeds(tmp_path):
    feeds = {
        "od_matrix": [tables.make_movement_row(4.0)],
        "gate_data": [tables.make_crossing_row()],
    }
    return tables.write(
        tmp_path / "feeds", **feeds, feed_sources=[("a", 1, "a-db", None)]
    )


@pytest.mark.parametrize(
    "job",
    [
        ingest.ingest_source_append,
        ingest.ingest_source_replace,
        ingest.ingest_all_replace_shared,
        ingest.ingest_upsert_by_grain,
        ingest.backfill_one_day,
    ],
)
@pytest.mark.parametrize("table", ["traffic_counts", "north side"])
def test_initial_load_creates_target_table(spark, only_feeds, warehouse, job, table):
    assert collect_sorted_rows(
        job(spark, only_feeds, table=table, output_dir=warehouse.folder),
        "vehicle_count",
    ) == [(1,), (4,)]
    assert read_counts(spark, warehouse.folder, table=table).count() == 2


@pytest.mark.parametrize(
    ("table", "target"), [("named", "named"), (None, "traffic_counts_from_a_db")]
)
def test_single_source_load_reports_rows_written(
    spark, only_feeds, warehouse, caplog, table, target
):
    with caplog.at_level(logging.INFO, "lanetally"):
        outcome_df = ingest.ingest_source(
            spark, only_feeds, table=table, output_dir=warehouse.folder
        )
    assert collect_sorted_rows(outcome_df, "target_table", "rows_written") == [
        (target, 2)
    ]
    assert f"a: wrote 2 rows to {target}" in caplog.messages


@pytest.mark.parametrize(
    "job", [ingest.ingest_all_replace_shared, ingest.ingest_source_append]
)
def test_storage_error_fails_job_and_preserves_existing_rows(
    spark, awkward_tables, warehouse, monkeypatch, job
):
    get_or_create_working_table(awkward_tables, warehouse)
    unwritable_path = f"{awkward_tables}/feed_sources.parquet/0.parquet/load"
    monkeypatch.setattr(Warehouse, "new_load_folder", lambda _: unwritable_path)
    with pytest.raises(Exception, match="0.parquet"):
        job(spark, awkward_tables, output_dir=warehouse.folder)
    stored_df = read_counts(spark, warehouse.folder).drop("source_name", "feed")
    assert_matches_sql(stored_df, "FROM traffic_counts", awkward_tables)


@pytest.mark.parametrize("job", [ingest.od_rollup, feeds_to_anomaly_report])
def test_invalid_counts_are_quarantined(spark, awkward_tables, warehouse, job):
    job(spark, awkward_tables, output_dir=warehouse.folder)
    assert_matches_sql(
        warehouse.table(ingest.QUARANTINE_TABLE).read(),
        INVALID_ROWS_SQL,
        awkward_tables,
    )


def test_interrupted_load_resumes_without_reloading(spark, awkward_tables, warehouse):
    def run_ingest():
        return ingest.ingest_resumable(
            spark, awkward_tables, output_dir=warehouse.folder
        )

    with crash_at_commit(3) as failed_commits:
        run_ingest()
    partial_df = get_count_table(warehouse).read()
    assert failed_commits and set(collect_sorted_rows(partial_df, "source_name")) == {
        ("a",),
        ("b",),
    }

    assert_matches_sql(
        run_ingest(), ingest_sql.STORED_ROWS_PER_SOURCE_AND_DAY, awkward_tables
    )
    completed_table = get_count_table(warehouse)
    assert set(partial_df.inputFiles()) < set(completed_table.read().inputFiles())
    run_ingest()
    assert get_count_table(warehouse).version == completed_table.version


def test_upsert_is_idempotent(spark, awkward_tables, warehouse):
    first_run_df = ingest.ingest_upsert_by_grain(
        spark, awkward_tables, output_dir=warehouse.folder
    )
    assert set(collect_sorted_rows(first_run_df, "outcome")) == {
        ("inserted",),
        ("kept",),
        ("updated",),
    }
    snapshot = get_count_table(warehouse).read().toArrow()
    second_run_df = ingest.ingest_upsert_by_grain(
        spark, awkward_tables, output_dir=warehouse.folder
    )
    assert_same_rows(get_count_table(warehouse).read().toArrow(), snapshot)
    assert set(collect_sorted_rows(second_run_df, "outcome")) == {
        ("kept",),
        ("updated",),
    }
    assert warehouse.table(ingest.QUARANTINE_TABLE).read().count() == INVALID_ROW_COUNT


def test_daily_loads_recover_from_crash_and_are_idempotent(
    spark, awkward_tables, warehouse
):
    def run_ingest(through=None):
        return ingest.ingest_daily_increments(
            spark, awkward_tables, through=through, output_dir=warehouse.folder
        )

    first_day = tables.FEED_START.date()
    assert max(collect_sorted_rows(run_ingest(through=first_day), "last_load")) == (
        first_day,
    )
    with crash_at_commit(2, "incremental_counts") as failed_commits:
        run_ingest()
    assert failed_commits and warehouse.table("incremental_counts").marks[
        "loaded_through"
    ] == str(first_day + timedelta(1))
    for _ in range(2):
        assert_matches_sql(
            run_ingest(), ingest_sql.COUNTS_WITH_LOAD_DATES, awkward_tables
        )
    assert (
        warehouse.table("incremental_unusable_counts").read().count()
        == INVALID_ROW_COUNT
    )


def test_daily_loads_lose_no_rows_when_date_or_timestamp_spans_batches(
    spark, tmp_path, warehouse
):
    source_tables = tables.make_edge_case_tables()
    feeds = {
        name: sorted(source_tables[name], key=lambda row: row["received_at"])
        for name in ("od_matrix", "gate_data")
    }
    invalid_index = next(
        index
        for index, row in enumerate(feeds["od_matrix"])
        if row["vehicle_count"] is None
    )
    duplicate_index = feeds["gate_data"].index(source_tables["gate_data"][-1])
    batch_bounds = {
        "od_matrix": [0, invalid_index + 2, 100, 100, 400, None],
        "gate_data": [0, duplicate_index + 9, duplicate_index + 30, 1200, 1200, None],
    }
    for batch_id in range(5):
        batch = {
            name: rows[slice(*batch_bounds[name][batch_id : batch_id + 2])]
            for name, rows in feeds.items()
        }
        data_dir = tables.write(tmp_path / "data", **batch)
        loaded_df = ingest.ingest_daily_increments(
            spark, data_dir, output_dir=warehouse.folder
        )
        assert_matches_sql(loaded_df, ingest_sql.COUNTS_WITH_LOAD_DATES, data_dir)
        assert_matches_sql(
            warehouse.table("incremental_unusable_counts").read(),
            INVALID_ROWS_SQL,
            data_dir,
        )
        if batch_id == 1:
            fold_partial_results(
                spark, warehouse.folder, table="incremental_counts", since="2024-03-31"
            )


def test_daily_loads_have_low_write_amplification(spark, sample_tables, tmp_path):
    with logged_work(spark, tmp_path / "events") as metrics:
        row_count = ingest.ingest_daily_increments(spark, sample_tables).count()
    assert row_count <= metrics.rows_written < 1.2 * row_count


def test_backfill_rerun_gives_same_counts_and_preserves_ids_on_other_days(
    spark, awkward_tables, warehouse
):
    for _ in range(2):
        result_df = ingest.backfill_one_day(
            spark, awkward_tables, output_dir=warehouse.folder
        )
    assert_matches_sql(
        result_df.drop("id"), ingest_sql.COUNTS_AFTER_BACKFILL, awkward_tables
    )
    other_days_filter = "CAST(start_time AS DATE) IS DISTINCT FROM DATE '2024-03-31'"
    assert_matches_sql(
        result_df.where(other_days_filter),
        f"FROM traffic_counts WHERE {other_days_filter}",
        awkward_tables,
    )
    assert warehouse.table(ingest.QUARANTINE_TABLE).read().count() == INVALID_ROW_COUNT


def test_detection_reads_ingested_table(spark, awkward_tables, warehouse, tmp_path):
    stored_df = ingest.ingest_source_append(
        spark, awkward_tables, output_dir=warehouse.folder
    )
    stored_df.write.parquet(f"{tmp_path}/traffic_counts.parquet")
    reports = [
        collect_sorted_rows(seasonal_anomaly_report(spark, data_dir), "id", *GRAIN)
        for data_dir in (warehouse.folder, tmp_path)
    ]
    assert reports[0] and reports[0] == reports[1]
    monday_dfs = [
        read_counts(spark, data_dir, end="2024-03-18 12:00")
        for data_dir in (warehouse.folder, awkward_tables)
    ]
    assert collect_sorted_rows(monday_dfs[0], "id") == collect_sorted_rows(
        monday_dfs[1], "id"
    )


def test_merge_report_tracks_status_across_runs(spark, warehouse):
    table = warehouse.table("report")

    def merge_and_collect(run_id, *ids):
        merge_report(
            table,
            create_small_df(
                spark, [(id_, run_id) for id_ in ids], "id bigint, seen int"
            ),
            run_id,
        )
        return collect_sorted_rows(table.read())

    merge_and_collect(1, 1, 2)
    assert (
        merge_and_collect(2, 2, 3)
        == merge_and_collect(2, 2, 3)
        == [(1, 1, "withdrawn"), (2, 2, "kept"), (3, 2, "new")]
    )
    assert merge_and_collect(3, 1, 3) == [
        (1, 3, "new"),
        (2, 2, "withdrawn"),
        (3, 3, "kept"),
    ]


def test_report_refresh_merges_new_rows_and_is_idempotent(spark, tmp_path, warehouse):
    rows = tables.make_edge_case_tables()["traffic_counts"]
    cutoff = tables.MONDAY + timedelta(days=10)
    new_ids = {
        row["id"] for row in rows if row["start_time"] and row["start_time"] >= cutoff
    }

    def refresh_report():
        return dict(
            collect_sorted_rows(
                report_refresh_merge(spark, data_dir, output_dir=warehouse.folder),
                "id",
                "status",
            )
        )

    data_dir = tables.write(
        tmp_path / "data",
        traffic_counts=[row for row in rows if row["id"] not in new_ids],
    )
    before = refresh_report()
    assert refresh_report() == before
    tables.write(data_dir, traffic_counts=[row for row in rows if row["id"] in new_ids])
    after = refresh_report()
    flagged_ids = {
        id_
        for (id_,) in collect_sorted_rows(
            seasonal_anomaly_report(spark, data_dir), "id"
        )
    }
    assert {
        id_ for id_, status in after.items() if status != "withdrawn"
    } == flagged_ids
    assert {after[id_] for id_ in flagged_ids & new_ids} == {
        "new"
    } and before.keys() <= after.keys()
    assert refresh_report() == after
