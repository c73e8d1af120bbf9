"""Jobs that aggregate the raw feeds into 15-minute count tables.

In per-source loads, a single invalid count rejects the whole source, while other sources still load. Loads over
all feed rows instead quarantine invalid rows in the ``unusable_counts`` table and aggregate the rest.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date, when

from lanetally.functions.clock import (
    MINUTES_PER_DAY,
    minutes_interval,
    timestamp_ntz_literal,
)
from lanetally.operators.loading import (
    Outcome,
    Staged,
    load_sources,
    load_unfinished_sources,
    outcome_table,
    publish_sources,
    stage_sources,
    targets_of,
)
from lanetally.operators.merging import upsert_by_grain
from lanetally.operators.rollup import (
    union_feed_readings,
    gate_readings,
    od_readings,
    roll_up,
    get_invalid_counts,
)
from lanetally.plans.inputs import read_original_counts, get_or_create_working_table
from lanetally.runtime import run_concurrently
from lanetally.sources.counts import (
    COUNT_COLUMNS,
    COUNT_TABLE,
    VALUE_COLUMNS,
    get_count_table,
)
from lanetally.sources.feeds import (
    GATE_FEED,
    FEED_SCHEMAS,
    OD_FEED,
    Feeds,
    make_pooled_feed_reader,
    read_feed,
    read_feeds,
)
from lanetally.sources.registry import Source, select_source, read_sources
from lanetally.sources.store import Warehouse, partition_by_day
from lanetally.streaming.increments import DailyIncrementLoader

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "unusable_counts"


def quarantine_unusable_counts(
    od_df: DataFrame, warehouse: Warehouse, day: str | None = None
) -> None:
    """Overwrite the quarantine table, or only its ``day`` partition, with the OD rows that have invalid counts."""
    table = warehouse.table(QUARANTINE_TABLE, split=partition_by_day(OD_FEED.start))
    row_count = (
        table.replace_periods(get_invalid_counts(od_df), [day])
        if day
        else table.replace(get_invalid_counts(od_df))
    )
    log.info("set aside %d rows with unusable counts in %s", row_count, table.path)


def od_rollup(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Sum origin-destination counts by source, direction, category, 15-minute bucket and device."""
    od_df = read_feed(spark, data_dir, OD_FEED)
    quarantine_unusable_counts(od_df, Warehouse(spark, output_dir))
    return roll_up(od_readings(od_df), apart=["source_name"])


def gate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gate crossings by source, gate, category, 15-minute bucket and device."""
    return roll_up(
        gate_readings(read_feed(spark, data_dir, GATE_FEED)), apart=["source_name"]
    )


def ingest_source(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    table: str | None = None,
    replace: bool = False,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Load one source, by default the first registered, and report ``rows_written`` or the error.

    Counts are written to ``table``, or to the source's own target table, which is created if missing. A rejected
    source writes nothing; with ``strict`` it also fails the job, so the failure is visible to a scheduler.
    """
    source_config = select_source(read_sources(spark, data_dir), source)
    warehouse = Warehouse(spark, output_dir)
    (outcome,) = _load_into_seeded_table(
        data_dir,
        [source_config],
        warehouse,
        source_config.target(table) or table,
        replace,
    )
    if strict and outcome.error:
        raise ValueError(f"{source_config.name} was not loaded: {outcome.error}")
    return outcome_table(spark, [outcome])


def ingest_source_append(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    table: str = COUNT_TABLE,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Append one source's counts to a count table using ``ingest_source``, and return the table.

    This is not idempotent: new rows are never merged with existing ones, so reloading feed rows double-counts them.
    """
    warehouse = Warehouse(spark, output_dir)
    ingest_source(
        spark,
        data_dir,
        source=source,
        table=table,
        strict=strict,
        output_dir=warehouse.folder,
    )
    return get_count_table(warehouse, table).read().select(*COUNT_COLUMNS)


def ingest_source_replace(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    table: str = COUNT_TABLE,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite a count table from one source and return it. Existing rows are kept if the source is rejected."""
    warehouse = Warehouse(spark, output_dir)
    ingest_source(
        spark,
        data_dir,
        source=source,
        table=table,
        replace=True,
        strict=strict,
        output_dir=warehouse.folder,
    )
    return get_count_table(warehouse, table).read().select(*COUNT_COLUMNS)


def ingest_all_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str | None = None,
    default_table: str | None = None,
    replace: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Load every registered source into its target table, and report each source's row count or error."""
    reader = make_pooled_feed_reader(read_feeds(spark, data_dir))
    sources = read_sources(spark, data_dir)
    outcomes = load_sources(
        reader, sources, Warehouse(spark, output_dir), table, default_table, replace
    )
    return outcome_table(spark, outcomes)


def ingest_all_replace_shared(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = COUNT_TABLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite one table with the counts from all sources and return it.

    A single commit is used, so sources cannot overwrite each other. Existing rows are kept if every source fails.
    """
    warehouse = Warehouse(spark, output_dir)
    _load_into_seeded_table(
        data_dir, read_sources(spark, data_dir), warehouse, table, replace=True
    )
    return get_count_table(warehouse, table).read().select(*COUNT_COLUMNS)


def ingest_resumable(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = COUNT_TABLE,
    sources_per_commit: int = 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Load all sources into one table, resuming any earlier run that wrote to ``output_dir``.

    Returns the stored row count and total vehicle count per source and day.
    """
    warehouse = Warehouse(spark, output_dir)
    reader = make_pooled_feed_reader(read_feeds(spark, data_dir))
    load_unfinished_sources(
        reader, read_sources(spark, data_dir), warehouse, table, sources_per_commit
    )
    by_source_and_day = (
        get_count_table(warehouse, table)
        .read()
        .groupBy("source_name", to_date("start_time").alias("date"))
    )
    return by_source_and_day.agg(
        count("*").alias("stored_rows"), F.sum("vehicle_count").alias("total_count")
    )


def ingest_upsert_by_grain(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = COUNT_TABLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the feeds' counts into the count table, so that reloading is idempotent.

    Returns the table with each row's ``outcome`` (kept, updated or inserted) and its previous id.
    """
    warehouse = Warehouse(spark, output_dir)
    feeds = read_feeds(spark, data_dir)
    target_table, _ = run_concurrently(
        spark,
        lambda: get_or_create_working_table(data_dir, warehouse, table),
        lambda: quarantine_unusable_counts(feeds.od, warehouse),
    )
    first_new_id = target_table.next_id()
    updated_df = upsert_by_grain(
        target_table, roll_up(union_feed_readings(feeds), apart=[])
    )
    merged_df = target_table.read().join(
        updated_df.withColumn("updated", lit(True)), "id", "left"
    )
    is_inserted = col("id") >= first_new_id
    outcome = (
        when(is_inserted, "inserted").when(col("updated"), "updated").otherwise("kept")
    )
    return merged_df.select(
        *VALUE_COLUMNS,
        outcome.alias("outcome"),
        when(~is_inserted, col("id")).alias("old_id"),
    )


def ingest_daily_increments(
    spark: SparkSession,
    data_dir: str,
    *,
    through: str | date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally load new data, adding late-arriving rows to their existing buckets, and return the table.

    Progress is tracked per file, so the job can run at any time of day and a source may lag the others by any amount.
    Files modified, renamed or compacted after loading are rejected. ``through`` is the last received date to load;
    later rows are deferred to a future run. Each load appends partial sums, which are aggregated on read.
    """
    loader = DailyIncrementLoader(Warehouse(spark, output_dir))
    loader.take_new_files(data_dir)
    loader.load(through)
    return loader.table.read()


def backfill_one_day(
    spark: SparkSession,
    data_dir: str,
    *,
    day: str | date = "2024-03-31",
    table: str = COUNT_TABLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Recompute one day from the raw feeds, including all late-arriving rows, and return the full count table."""
    day = date.fromisoformat(str(day)).isoformat()
    warehouse = Warehouse(spark, output_dir)
    day_start = timestamp_ntz_literal(day)
    day_feeds = Feeds(
        *(
            feed_df.where(
                (col(schema.start) >= day_start)
                & (col(schema.start) < day_start + minutes_interval(MINUTES_PER_DAY))
            )
            for feed_df, schema in zip(read_feeds(spark, data_dir), FEED_SCHEMAS)
        )
    )
    target_table, _ = run_concurrently(
        spark,
        lambda: get_or_create_working_table(data_dir, warehouse, table),
        lambda: quarantine_unusable_counts(day_feeds.od, warehouse, day),
    )
    row_count = target_table.replace_periods(
        roll_up(union_feed_readings(day_feeds)), [day]
    )
    log.info("%s now has %d rows", day, row_count)
    return target_table.read().select(*COUNT_COLUMNS)


def _load_into_seeded_table(
    data_dir: str,
    sources: Sequence[Source],
    warehouse: Warehouse,
    table: str | None,
    replace: bool,
) -> list[Outcome]:
    """Load sources into a table, seeding it on first use from the table of the same name in ``data_dir``.

    Seed rows are copied only if they will be retained: concurrently with the rollup when appending, or when an
    overwrite has no successfully staged source.
    """
    spark = warehouse.spark
    target_table = get_count_table(warehouse, table) if table else None
    seed_df = (
        read_original_counts(spark, data_dir, table)
        if target_table and not target_table.version
        else None
    )
    if not seed_df:
        return load_sources(
            make_pooled_feed_reader(read_feeds(spark, data_dir)),
            sources,
            warehouse,
            table,
            replace=replace,
        )

    def stage_loads() -> Staged:
        feeds, (max_id,) = run_concurrently(
            spark,
            lambda: read_feeds(spark, data_dir),
            lambda: [0] if replace else seed_df.agg(F.max("id")).first(),
        )
        return stage_sources(
            make_pooled_feed_reader(feeds),
            targets_of(sources, table),
            warehouse,
            (max_id or 0) + 1,
        )

    staged, *_ = run_concurrently(
        spark, stage_loads, *([] if replace else [lambda: target_table.copy(seed_df)])
    )
    if replace and not staged.loads:
        target_table.copy(seed_df)
    return publish_sources(staged, warehouse, replace)
