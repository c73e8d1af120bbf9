"""Source files that are rewritten, renamed or compacted after ingestion must not cause silent row loss or duplication."""

import os
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lanetally.plans import ingest
from lanetally.streaming import counts
from tests import tables
from tests.events import logged_work

FEED_JOBS = [ingest.ingest_daily_increments, counts.stream_feeds_to_count_table]


def make_crossing_rows(day, num_rows=3, **overrides):
    return [
        tables.make_crossing_row(
            received_at=datetime(2024, 4, day, microsecond=n), **overrides
        )
        for n in range(num_rows)
    ]


def sum_vehicle_counts(df):
    return sum(row.vehicle_count for row in df.collect())


def overwrite_column(path, column, value):
    """Set a column to a constant. The file is written uncompressed, so its size depends only on the value's length."""
    table = pq.read_table(path)
    updated_table = table.set_column(
        table.column_names.index(column), column, pa.array([value] * len(table))
    )
    pq.write_table(updated_table, path, compression="none")


def compact_table(table_dir):
    """Simulate data lake compaction by merging a table's files into one. Return the replaced files' bytes by path."""
    original_files = {path: path.read_bytes() for path in Path(table_dir).iterdir()}
    pq.write_table(
        pa.concat_tables(map(pq.read_table, original_files)),
        f"{table_dir}/compacted.parquet",
    )
    for path in original_files:
        path.unlink()
    return original_files


def test_ingested_file_can_be_archived_when_one_row_is_redelivered(
    spark, tmp_path, warehouse
):
    data_dir = tables.write(
        tmp_path / "data", gate_data=make_crossing_rows(1), od_matrix=[]
    )
    counts.stream_feeds_to_count_table(spark, data_dir, output_dir=warehouse.folder)
    tables.write(
        data_dir,
        gate_data=[
            *make_crossing_rows(1, 1),
            *make_crossing_rows(1, gate_name="other"),
            *make_crossing_rows(2),
        ],
    )
    Path(f"{data_dir}/gate_data.parquet/0.parquet").unlink()
    assert (
        sum_vehicle_counts(
            counts.stream_feeds_to_count_table(
                spark, data_dir, output_dir=warehouse.folder
            )
        )
        == 10
    )


def test_only_file_with_changed_mtime_is_reread_once(spark, tmp_path, warehouse):
    def measure_rows_read(run_name):
        with logged_work(spark, tmp_path / run_name) as metrics:
            stored_df = counts.stream_feeds_to_count_table(
                spark, data_dir, output_dir=warehouse.folder
            )
        assert sum_vehicle_counts(stored_df) == 1_100
        return metrics.rows_read

    data_dir = tables.write(
        tmp_path / "data", gate_data=make_crossing_rows(1, 100), od_matrix=[]
    )
    tables.write(data_dir, gate_data=make_crossing_rows(2, 1_000))
    measure_rows_read("first")
    os.utime(f"{data_dir}/gate_data.parquet/0.parquet")
    assert 100 <= measure_rows_read("touched") < 200
    assert measure_rows_read("again") < 100
