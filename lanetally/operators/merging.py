"""Write operations on stored tables: upserts, compaction and report merges."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    struct,
    when,
    xxhash64,
)

from lanetally.operators.lookup import LookupTable
from lanetally.operators.repeats import repeated_values
from lanetally.runtime import materialize_with_metrics
from lanetally.sources.columns import raw_column
from lanetally.sources.counts import COUNT_COLUMNS, GRAIN
from lanetally.sources.store import StoredTable

log = logging.getLogger(__name__)

COMPACTED_VERSION = "compacted_version"


def upsert_by_grain(table: StoredTable, updates_df: DataFrame) -> DataFrame:
    """Upsert counts, replacing all stored rows with the same grain key. Only the affected days are rewritten.

    Each updated row inherits the lowest id of the rows it replaces. Returns the inherited ids.
    """
    updates_df, metrics = materialize_with_metrics(
        updates_df, days=collect_set(table.split.period())
    )
    stored_df = table.read(metrics["days"])
    matches = LookupTable(
        stored_df.groupBy(*GRAIN)
        .agg(F.min("id").alias("id"))
        .join(updates_df, GRAIN, "left_semi")
    )
    unchanged_df = matches.join(stored_df, GRAIN, "left_anti")
    upserted_df = updates_df.join(matches.hinted, GRAIN, "left")
    table.replace_periods(
        unchanged_df.unionByName(upserted_df, allowMissingColumns=True), metrics["days"]
    )
    return matches.hinted.select("id")


def compact_table(
    counts_df: DataFrame, table: StoredTable, archive_table: StoredTable
) -> DataFrame:
    """Overwrite ``table`` with ``counts_df`` deduplicated on every column except the id, keeping the lowest id.

    Returns the retained rows with their number of ``copies``. Duplicates are appended to ``archive_table`` first,
    once per table version, so an interruption between the two writes loses no data.
    """
    values = struct(
        *(raw_column(name) for name in counts_df.columns if name != "id")
    ).alias("values")
    packed_df = counts_df.select("id", values)
    duplicate_lookup = repeated_values(packed_df, ["values"])
    if archive_table.marks.get(COMPACTED_VERSION) != table.version:
        duplicates_df = duplicate_lookup.join(packed_df, ["values"]).where(
            col("id") > col("first_id")
        )
        archive_table.append(
            duplicates_df.select("id", "values.*"), {COMPACTED_VERSION: table.version}
        )
    row_count = table.replace(
        counts_df.join(
            LookupTable(archive_table.read_last_written().select("id")).hinted,
            "id",
            "left_anti",
        )
    )
    log.info("compaction kept %d rows", row_count)
    copies_df = duplicate_lookup.hinted.select(col("first_id").alias("id"), "copies")
    return (
        table.read()
        .select(*COUNT_COLUMNS)
        .join(copies_df, "id", "left")
        .fillna({"copies": 1})
    )


def compute_fingerprint(df: DataFrame) -> str:
    """Return an order-independent fingerprint that changes whenever a row is added, removed or modified."""
    count, checksum = df.agg(
        F.count("*"), F.sum(xxhash64(*df.columns).cast("decimal(38,0)"))
    ).first()
    return f"{count} rows, checksum {checksum}"


def merge_report(
    report_table: StoredTable, flagged_df: DataFrame, run_key: str | int
) -> None:
    """Merge the rows flagged by a detection run into a stored report on ``id``.

    ``status`` marks each row as ``new``, ``kept`` from the previous run, or ``withdrawn``. ``run_key`` identifies
    the run's input; the merge is skipped if it matches that of the previous run.
    """
    if run_key == report_table.marks.get("run"):
        return
    merged_df = flagged_df.withColumn("status", lit("new"))
    if report_table.version:
        detail_columns = [name for name in flagged_df.columns if name != "id"]
        previous_df = report_table.read().select(
            "id", struct(*detail_columns).alias("before"), "status"
        )
        joined_df = previous_df.join(
            flagged_df.select("id", struct(*detail_columns).alias("now")), "id", "full"
        )
        status = when(col("now").isNull(), "withdrawn").when(
            col("status") != "withdrawn", "kept"
        )
        merged_df = joined_df.select(
            "id",
            coalesce("now", "before").alias("row"),
            status.otherwise("new").alias("status"),
        )
        merged_df = merged_df.select("id", "row.*", "status")
    report_table.replace(merged_df, {"run": run_key})
