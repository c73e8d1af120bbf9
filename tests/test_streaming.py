"""Streaming results must match batch results regardless of micro-batch boundaries, arrival order or restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from lanetally.plans import reports, reports_sql
from lanetally.plans.inputs import read_counts
from lanetally.streaming import counts
from tests import tables
from tests.compare import assert_matches_sql, collect_sorted_rows, run_sql
from tests.stops import crash_at_commit

CUTOFF = datetime(2024, 3, 25)
TIME_COLUMNS = {
    "traffic_counts": "start_time",
    "gate_data": "trajectory_start_time",
    "od_matrix": "starttime",
}


def make_input_batches():
    """Split the edge-case tables into three batches: history and early rows, later rows, and random late arrivals."""
    rows_by_table = tables.make_edge_case_tables()
    rng = random.Random(3)
    batches = [
        {
            name: rows
            for name, rows in rows_by_table.items()
            if name not in TIME_COLUMNS
        },
        {},
        {},
    ]
    for name, column in TIME_COLUMNS.items():
        split_time = (
            datetime(2024, 3, 29, 7)
            if name == "traffic_counts"
            else datetime(2024, 4, 1, 0, 10)
        )
        for row in rows_by_table[name]:
            event_time = row[column] or CUTOFF
            batch_index = (
                0
                if event_time < CUTOFF
                else 2 if rng.random() < 0.2 else int(event_time >= split_time)
            )
            batches[batch_index].setdefault(name, []).append(row)
    return batches


def run_with_restarts(run_stream):
    """Run a stream, crashing and restarting it after each commit until it has nothing left to commit."""
    for _ in range(20):
        with crash_at_commit(2) as failed_commits:
            result = run_stream()
        if not failed_commits:
            return result
    pytest.fail("the stream makes no progress between stops")


def run_job_per_batch(job, spark, tmp_path, warehouse):
    for batch_index, batch in enumerate(make_input_batches()):
        data_dir = tables.write(tmp_path / "data", **batch)

        def run_stream():
            return job(spark, data_dir, output_dir=warehouse.folder)

        yield data_dir, (
            run_with_restarts(run_stream) if batch_index == 1 else run_stream()
        )


def test_late_and_invalid_rows_are_written_to_side_tables_exactly_once(
    spark, awkward_tables, warehouse
):
    for job in (counts.stream_late_crossings, counts.stream_feeds_to_count_table):
        run_with_restarts(
            lambda job=job: job(spark, awkward_tables, output_dir=warehouse.folder)
        )
    late_rows_sql = """FROM gate_data WHERE category IS NOT NULL
        AND received_at > time_bucket(INTERVAL 15 MINUTES, trajectory_start_time) + INTERVAL 75 MINUTES"""
    assert_matches_sql(
        warehouse.table("late_crossings").read(), late_rows_sql, awkward_tables
    )
    invalid_rows_sql = "FROM od_matrix WHERE isfinite(vehicle_count) IS NOT TRUE"
    assert_matches_sql(
        warehouse.table("streamed_counts_unusable").read(),
        invalid_rows_sql,
        awkward_tables,
    )


def load_sample_feeds(sample_tables, predicate="true"):
    clauses = f"WHERE {predicate} ORDER BY received_at"
    return {
        name: run_sql(f"FROM {name} {clauses}", sample_tables).to_pylist()
        for name in ("od_matrix", "gate_data")
    }


@pytest.fixture(scope="module")
def twenty_files(tmp_path_factory, sample_tables):
    """Write the historical counts, then a day of crossings and a week of counts in twenty files each."""
    rows_by_table = tables.make_edge_case_tables()
    data_dir = tmp_path_factory.mktemp("twenty")
    rows = sorted(
        (row for row in rows_by_table["traffic_counts"] if row["start_time"]),
        key=lambda row: row["start_time"],
    )
    crossings = load_sample_feeds(sample_tables, "received_at::DATE = '2024-04-02'")[
        "gate_data"
    ]
    incoming_rows = {
        "gate_data": crossings,
        "traffic_counts": [row for row in rows if row["start_time"] >= CUTOFF],
    }
    history = [row for row in rows if row["start_time"] < CUTOFF]
    tables.write(
        data_dir,
        od_matrix=[],
        traffic_counts=history,
        lstm_checkpoints=rows_by_table["lstm_checkpoints"],
    )
    for name, rows in incoming_rows.items():
        for part in range(20):
            tables.write(
                data_dir,
                **{name: rows[len(rows) * part // 20 : len(rows) * (part + 1) // 20]},
            )
    return str(data_dir), {name: len(rows) for name, rows in incoming_rows.items()}


def test_detectors_read_feed_stream_output(spark, awkward_tables, warehouse):
    counts.stream_feeds_to_count_table(
        spark, awkward_tables, output_dir=warehouse.folder
    )
    report_df = reports.seasonal_anomaly_report(
        spark, warehouse.folder, table="streamed_counts"
    )
    columns = [
        "direction",
        "category",
        "start_time",
        "device_id",
        "vehicle_count",
        "reason",
    ]
    expected_sql = f"SELECT {', '.join(columns)} FROM ({reports_sql.REPORT_ON_FEEDS})"
    assert not report_df.isEmpty()
    assert_matches_sql(report_df[columns], expected_sql, awkward_tables)


def test_stream_with_trigger_interval_keeps_running_and_processes_new_files(
    spark, tmp_path, warehouse
):
    data_dir = tables.write(tmp_path / "data", gate_data=[tables.make_crossing_row()])

    def wait_for_commit(version):
        deadline = time.monotonic() + 60
        while warehouse.table("device_sessions").version < version:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        options = {"every": "200 milliseconds", "output_dir": warehouse.folder}
        future = pool.submit(counts.stream_device_sessions, spark, data_dir, **options)
        try:
            wait_for_commit(1)
            tables.write(tmp_path / "next", gate_data=[tables.make_crossing_row()] * 2)
            (tmp_path / "data/gate_data.parquet/1.parquet").hardlink_to(
                tmp_path / "next/gate_data.parquet/0.parquet"
            )
            wait_for_commit(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
        assert collect_sorted_rows(future.result(), "crossings") == [(3,)]
