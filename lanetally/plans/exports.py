"""Jobs that validate and ingest feed exports delivered as text files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, array_remove, col, size

from lanetally.operators.rollup import union_feed_readings, roll_up, get_invalid_counts
from lanetally.runtime import run_concurrently, materialize
from lanetally.sources.counts import GRAIN
from lanetally.sources.exports import (
    get_rejected_lines,
    check_headers,
    parse_lines,
    read_exports,
    get_rejected_files,
    select_valid_rows,
)
from lanetally.sources.feeds import FEED_SCHEMAS, Feeds
from lanetally.sources.store import Warehouse, partition_by_day

BAD_LINES_TABLE = "export_bad_lines"


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's header, reporting whether it can be ingested and any missing or duplicate columns."""
    data_line_count = size(array_remove("lines", "")) - (col("lines")[0] != "").cast(
        "int"
    )
    return check_headers(read_exports(spark, data_dir)).select(
        "export_id",
        "missing_columns",
        "repeated_columns",
        array_contains("header", "port").alias("has_port"),
        data_line_count.cast("long").alias("data_lines"),
        "accepted",
    )


def export_line_quarantine(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the accepted files' valid lines as typed feed rows, then return the quarantined invalid lines."""
    warehouse = Warehouse(spark, output_dir)
    lines_df = materialize(parse_lines(check_headers(read_exports(spark, data_dir))))
    tables = {BAD_LINES_TABLE: get_rejected_lines(lines_df)} | {
        f"export_{schema.name}_rows": select_valid_rows(lines_df, schema)
        for schema in FEED_SCHEMAS
    }
    return run_concurrently(
        spark, *(partial(warehouse.save, name, df) for name, df in tables.items())
    )[0]


def ingest_export_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write and return the 15-minute counts from all files, quarantining rejected files, lines and counts."""
    warehouse = Warehouse(spark, output_dir)
    files_df = check_headers(read_exports(spark, data_dir))
    lines_df = materialize(parse_lines(files_df))
    feeds = Feeds(*(select_valid_rows(lines_df, schema) for schema in FEED_SCHEMAS))
    table = warehouse.table("export_counts", split=partition_by_day("start_time"))
    run_concurrently(
        spark,
        lambda: table.replace(
            roll_up(union_feed_readings(feeds), apart=["feed"]).select(
                "feed", *GRAIN, "vehicle_count"
            )
        ),
        lambda: warehouse.save("export_rejected_files", get_rejected_files(files_df)),
        lambda: warehouse.save(BAD_LINES_TABLE, get_rejected_lines(lines_df)),
        lambda: warehouse.save("export_unusable_counts", get_invalid_counts(feeds.od)),
    )
    return table.read()
