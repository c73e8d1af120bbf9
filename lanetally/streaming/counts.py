"""Streaming jobs that maintain counts, sessions and rankings. Each returns its table once it has caught up.

Spark tracks input files by name, so rows appended to a file would be lost and rows moved to another would be counted
twice. Each stream therefore logs its files in a ``*_deliveries`` table and refuses to restart if either has happened.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    lit,
    row_number,
    to_date,
)

from lanetally.functions.clock import (
    STEP_MINUTES,
    floor_time,
    minutes_interval,
    time_to_slot,
)
from lanetally.functions.labels import device_identity
from lanetally.operators.lookup import LookupTable
from lanetally.operators.profile import totals_by
from lanetally.operators.repeats import per_distinct_row
from lanetally.operators.rollup import (
    union_feed_readings,
    gate_readings,
    is_bucketable,
    roll_up,
)
from lanetally.plans.inputs import CountOptions
from lanetally.runtime import run_concurrently, materialize
from lanetally.sources.columns import to_ddl
from lanetally.sources.counts import (
    COUNT_COLUMNS,
    GRAIN,
    RUNNING_TOTALS_MERGE,
    VALUE_COLUMNS,
    get_count_table,
)
from lanetally.sources.feeds import GATE_FEED
from lanetally.sources.partials import MergeSpec, make_sum_merge_spec
from lanetally.sources.store import Warehouse, partition_by_day, partition_by_hour
from lanetally.streaming.runner import (
    Batch,
    Flow,
    count_flow,
    delivery_flow,
    feed_stream,
    feed_streams,
    quarantine_flow,
    run_flows,
)

STREAMED_COUNTS_TABLE = "streamed_counts"
SESSION_SCHEMA = "device_id string, first_crossing timestamp_ntz, last_crossing timestamp_ntz, crossings bigint"
PUNCTUALITY_SCHEMA = "source_name string, category string, bucket_start timestamp_ntz, on_time_count bigint, late_count bigint"
RANKING_SCHEMA = "date date, direction_rank int, direction string, total_count bigint"

_SESSION_MERGE_SPEC = MergeSpec(
    {"first_crossing": "min", "last_crossing": "max", "crossings": "sum"}
)


def stream_feeds_to_count_table(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = STREAMED_COUNTS_TABLE,
    every: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain 15-minute counts per source and feed. Late rows are added to their bucket regardless of delay.

    The output is a regular count table, so detectors can read it and other streams can consume it. Readers see one
    row per bucket, with the id first assigned to it, regardless of how its rows were spread across batches.
    """
    warehouse = Warehouse(spark, output_dir)
    feeds = feed_streams(spark, data_dir)
    counts_table = get_count_table(warehouse, table, RUNNING_TOTALS_MERGE)
    run_flows(
        warehouse,
        Flow(
            table,
            union_feed_readings(feeds),
            lambda batch: batch.append(counts_table, roll_up(batch.rows)),
        ),
        quarantine_flow(warehouse, f"{table}_unusable", feeds.od),
        delivery_flow(warehouse, f"{table}_deliveries", data_dir, feeds),
        every=every,
    )
    return counts_table.read().select("source_name", "feed", *VALUE_COLUMNS)


def stream_gate_dedup_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    every: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain 15-minute gate counts, deduplicating crossings no matter how often or how late they are resent.

    A resent crossing keeps its start time, so each batch reads only the hour partitions in which its crossings start.
    """
    warehouse = Warehouse(spark, output_dir)
    dedup_columns = {
        name: data_type
        for name, data_type in GATE_FEED.columns.items()
        if name != "received_at"
    }
    seen_table = warehouse.table(
        "distinct_crossings", to_ddl(dedup_columns), partition_by_hour(GATE_FEED.start)
    )
    schema = to_ddl({name: COUNT_COLUMNS[name] for name in (*GRAIN, "vehicle_count")})
    counts_table = warehouse.table(
        "distinct_gate_counts",
        schema,
        partition_by_day("start_time"),
        make_sum_merge_spec("vehicle_count"),
    )

    def get_new_crossings(df: DataFrame) -> DataFrame:
        if not seen_table.version:
            return per_distinct_row(df, list(dedup_columns))
        start_times = LookupTable(per_distinct_row(df, [GATE_FEED.start]))
        (hours,) = start_times.frame.agg(collect_set(seen_table.split.period())).first()
        # The prefilter can return a few extra stored crossings; they are not new, so they are dropped below.
        existing_df = materialize(
            start_times.sieve(seen_table.read(hours), [GATE_FEED.start])[0]
        )
        combined_df = df.withColumn("is_new", lit(True)).unionByName(
            existing_df.withColumn("is_new", lit(False))
        )
        return (
            per_distinct_row(
                combined_df, list(dedup_columns), F.every("is_new").alias("is_new")
            )
            .where("is_new")
            .drop("is_new")
        )

    def process_batch(batch: Batch) -> None:
        if batch.is_due(seen_table):
            seen_table.append(get_new_crossings(batch.rows), batch.mark)
        crossings_df = seen_table.read_last_written().withColumn(
            "received_at", lit(None)
        )
        batch.append(counts_table, roll_up(gate_readings(crossings_df), apart=[]))

    flow, file_log_flow = _build_gate_flows(
        warehouse, "distinct_gate_counts", data_dir, process_batch
    )
    run_flows(
        warehouse,
        flow.taking(is_bucketable(GATE_FEED), *dedup_columns),
        file_log_flow,
        every=every,
    )
    return counts_table.read()


def stream_late_crossings(
    spark: SparkSession,
    data_dir: str,
    *,
    grace_minutes: int = 60,
    every: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Close each bucket ``grace_minutes`` after its end, and store late crossings unaggregated for a backfill.

    Lateness is based on when the source received a row, so it does not depend on when the stream runs.
    """
    warehouse = Warehouse(spark, output_dir)
    keys = ["source_name", "category", "bucket_start"]
    merge_spec = make_sum_merge_spec("on_time_count", "late_count")
    counts_table = warehouse.table(
        "punctual_counts",
        PUNCTUALITY_SCHEMA,
        partition_by_day("bucket_start"),
        merge_spec,
    )
    late_table = warehouse.table(
        "late_crossings", to_ddl(GATE_FEED.columns), partition_by_day(GATE_FEED.start)
    )
    deadline = col("bucket_start") + minutes_interval(STEP_MINUTES + grace_minutes)
    is_late = coalesce(col("received_at") > deadline, lit(False))

    def process_batch(batch: Batch) -> None:
        counts_df = batch.rows.groupBy(*keys).agg(
            count_if(~is_late).alias("on_time_count"),
            count_if(is_late).alias("late_count"),
        )
        run_concurrently(
            spark,
            lambda: batch.append(counts_table, counts_df),
            lambda: batch.append(late_table, batch.rows.where(is_late)),
        )

    flow, file_log_flow = _build_gate_flows(
        warehouse, "punctual_counts", data_dir, process_batch
    )
    bucket_start = floor_time(GATE_FEED.start).alias("bucket_start")
    run_flows(
        warehouse,
        flow.taking(is_bucketable(GATE_FEED), "*", bucket_start),
        file_log_flow,
        every=every,
    )
    return counts_table.read()


def stream_device_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    pause_minutes: int = 30,
    every: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Sessionize crossings per device. A gap of ``pause_minutes`` ends a session; a late crossing can merge two.

    Crossings are first pre-aggregated into time slots too short to contain a session gap.
    Each batch appends the sessions formed by its own crossings, and sessions within the gap are merged on read.
    """
    warehouse = Warehouse(spark, output_dir)
    merge_spec = _SESSION_MERGE_SPEC._replace(
        interval=("first_crossing", "last_crossing"), pause_minutes=pause_minutes
    )
    sessions_table = warehouse.table(
        "device_sessions", SESSION_SCHEMA, merge=merge_spec
    )
    if sessions_table.merge.pause_minutes != pause_minutes:
        raise ValueError(
            f"the stored sessions end after a pause of {sessions_table.merge.pause_minutes} minutes"
        )
    slot = time_to_slot(
        "first_crossing", STEP_MINUTES if pause_minutes >= STEP_MINUTES else 1
    )

    def process_batch(batch: Batch) -> None:
        partial_sessions_df = _SESSION_MERGE_SPEC.apply(
            batch.rows.withColumn("step", slot)
        ).drop("step")
        batch.append(sessions_table, merge_spec.apply(partial_sessions_df))

    start_time = col(GATE_FEED.start)
    flow, file_log_flow = _build_gate_flows(
        warehouse, "device_sessions", data_dir, process_batch
    )
    crossings_flow = flow.taking(
        start_time.isNotNull(),
        device_identity(GATE_FEED.host, "port").alias("device_id"),
        start_time.alias("first_crossing"),
        start_time.alias("last_crossing"),
        lit(1).alias("crossings"),
    )
    run_flows(warehouse, crossings_flow, file_log_flow, every=every)
    return sessions_table.read()


def stream_top_directions(
    spark: SparkSession,
    data_dir: str,
    *,
    directions: int = 10,
    every: str | None = None,
    output_dir: str | None = None,
    **options: Unpack[CountOptions],
) -> DataFrame:
    """Maintain the top directions per day. All totals are stored, as a late row can move any direction into the top N."""
    warehouse = Warehouse(spark, output_dir)
    totals_table = warehouse.table(
        "daily_direction_totals",
        split=partition_by_day("date"),
        merge=make_sum_merge_spec("total_count"),
    )
    ranking_table = warehouse.table(
        "daily_top_directions", RANKING_SCHEMA, partition_by_day("date")
    )
    rank = row_number().over(
        Window.partitionBy("date").orderBy(desc("total_count"), "direction")
    )

    def process_batch(batch: Batch) -> None:
        df = batch.rows.withColumn("date", to_date("start_time"))
        batch.append(totals_table, totals_by(df, "date", "direction"))
        if batch.is_due(ranking_table):
            (days,) = (
                totals_table.read_last_written()
                .agg(collect_set(totals_table.split.period()))
                .first()
            )
            ranked_df = totals_table.read(days).withColumn("direction_rank", rank)
            ranking_table.replace_periods(
                ranked_df.where(col("direction_rank") <= directions), days, batch.mark
            )

    flow = count_flow(
        "daily_top_directions", warehouse, data_dir, process_batch, **options
    )
    run_flows(
        warehouse,
        flow.taking(lit(True), "direction", "start_time", "vehicle_count"),
        every=every,
    )
    return ranking_table.read()


def fold_partial_results(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = STREAMED_COUNTS_TABLE,
    since: str | None = None,
) -> DataFrame:
    """Compact the partial aggregates appended by a stream or the daily load to one row per key, and return the table.

    ``data_dir`` is that job's output directory and is modified in place. Run this periodically, while that job is
    paused, to keep the file count low. For a table partitioned by day, ``since`` limits compaction to that date and
    later. Query results do not change, but any stream that consumes the table must restart from scratch.
    """
    target_table = Warehouse(spark, data_dir).table(table)
    if not target_table.merge:
        raise ValueError(f"{target_table.path} is not a table of partial results")
    if target_table.split and since:
        target_table.replace_periods(
            target_table.read(since=since), target_table.periods(since)
        )
    else:
        target_table.replace(target_table.read())
    return target_table.read()


def _build_gate_flows(
    warehouse: Warehouse,
    name: str,
    data_dir: str,
    process_batch: Callable[[Batch], None],
) -> tuple[Flow, Flow]:
    """Return a flow that processes the gate feed and a flow that logs its input files."""
    gate_stream = feed_stream(warehouse.spark, data_dir, GATE_FEED)
    return Flow(name, gate_stream, process_batch), delivery_flow(
        warehouse, f"{name}_deliveries", data_dir, [gate_stream], [GATE_FEED]
    )
