"""Incremental daily loads that ingest each file exactly once, regardless of its arrival time or event times.

Spark's file source tracks processed files and supplies only new ones. Their counts are staged in one directory per
received date, and loading a date renames its directory into the table. A directory is either staged or committed, so
an interruption can neither lose nor duplicate rows.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from lanetally.operators.rollup import union_feed_readings, floor_to_buckets
from lanetally.sources.columns import conform_to_schema
from lanetally.sources.counts import GRAIN
from lanetally.sources.partials import MergeSpec
from lanetally.sources.store import (
    NULL_PARTITION,
    StagedLoad,
    Warehouse,
    partition_by_day,
    write_staged_load,
)
from lanetally.streaming.runner import (
    Batch,
    Flow,
    delivery_flow,
    feed_streams,
    quarantine_flow,
    run_flows,
)

log = logging.getLogger(__name__)

LOAD_WATERMARK_KEY = "loaded_through"
INCREMENT_SCHEMA = (
    "feed string, direction string, category string, start_time timestamp_ntz, device_id string, "
    "vehicle_count bigint, first_load date, last_load date"
)
_INCREMENT_MERGE_SPEC = MergeSpec(
    {"vehicle_count": "sum", "first_load": "min", "last_load": "max"}
)


class DailyIncrementLoader:
    """Incrementally loads ``<name>_counts``, along with ``<name>_deliveries`` and ``<name>_unusable_counts``."""

    def __init__(self, warehouse: Warehouse, name: str = "incremental"):
        self.table = warehouse.table(
            f"{name}_counts",
            INCREMENT_SCHEMA,
            partition_by_day("start_time"),
            _INCREMENT_MERGE_SPEC,
        )
        self._warehouse = warehouse
        self._name = name
        self._waiting = warehouse.path(f"{name}_counts_waiting")

    def take_new_files(self, data_dir: str) -> None:
        """Aggregate and stage the feed files not yet processed, and quarantine their invalid rows."""
        warehouse = self._warehouse
        feeds = feed_streams(self._warehouse.spark, data_dir)
        run_flows(
            warehouse,
            Flow(f"{self._name}_counts", union_feed_readings(feeds), self._stage),
            quarantine_flow(warehouse, f"{self._name}_unusable_counts", feeds.od),
            delivery_flow(warehouse, f"{self._name}_deliveries", data_dir, feeds),
        )

    def load(self, end_date: str | date | None = None) -> None:
        """Commit staged data through the optional ``end_date``, one received date per commit, oldest first.

        Rows with a null ``received_at`` are loaded last, and only if no ``end_date`` is given.
        """
        last_partition = (
            date.fromisoformat(str(end_date)).isoformat()
            if end_date
            else NULL_PARTITION
        )
        staged_dirs = self._warehouse.files.glob(
            f"{self._waiting}/batch=*/received_on=*"
        )
        for day, staged_dir in sorted(
            (staged_dir.rpartition("=")[2], staged_dir) for staged_dir in staged_dirs
        ):
            if day <= last_partition:
                metadata = (
                    {}
                    if day == NULL_PARTITION
                    else {
                        LOAD_WATERMARK_KEY: max(
                            day, self.table.marks.get(LOAD_WATERMARK_KEY, "")
                        )
                    }
                )
                self.table.publish(StagedLoad(staged_dir, self.table.schema), metadata)
                log.info("loaded the rows received on %s", day)

    def _stage(self, batch: Batch) -> None:
        fs = self._warehouse.files
        batch_dir = f"{self._waiting}/batch={batch.number}"
        if not fs.exists(batch_dir):
            increments_df = _aggregate_by_received_date(batch.rows)
            load = write_staged_load(
                increments_df,
                self._warehouse.new_load_folder(),
                self.table.split,
                apart=["received_on"],
            )
            fs.move(load.folder, batch_dir)


def _aggregate_by_received_date(readings_df: DataFrame) -> DataFrame:
    totals_df = (
        floor_to_buckets(readings_df)
        .groupBy("feed", *GRAIN, to_date("received_at").alias("received_on"))
        .agg(F.sum("vehicle_count").alias("vehicle_count"))
        .withColumns(dict.fromkeys(("first_load", "last_load"), col("received_on")))
    )
    return conform_to_schema(totals_df, INCREMENT_SCHEMA, kept=["received_on"])
