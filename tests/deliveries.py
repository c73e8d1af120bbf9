"""Helpers for splitting the sample feeds into incrementally arriving files."""

from pathlib import Path

import pyarrow.parquet as pq

from tests.compare import run_sql

FEED_TABLES = ("od_matrix", "gate_data")


def append_feed_files(sample_tables: str, data_dir: Path, where: str = "true") -> str:
    """Add one file with the rows matching ``where`` to each feed in ``data_dir``."""
    for name in FEED_TABLES:
        feed_dir = data_dir / f"{name}.parquet"
        feed_dir.mkdir(parents=True, exist_ok=True)
        rows = run_sql(f"FROM {name} WHERE {where} ORDER BY received_at", sample_tables)
        pq.write_table(rows, feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet")
    return str(data_dir)


def build_arrival_filter(cutoff: str) -> str:
    """Build a SQL predicate for rows arriving before ``cutoff``, with the busiest source lagging by six hours."""
    lag = "CASE WHEN source_name = (SELECT mode(source_name) FROM gate_data) THEN 6 ELSE 0 END"
    return f"(received_at + to_hours({lag}) < TIMESTAMP '{cutoff}')"
