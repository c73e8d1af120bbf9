"""Schema and I/O for the count table, which has one row per direction, category, 15-minute bucket and device per load."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import greatest, length

from lanetally.functions.clock import timestamp_ntz_literal
from lanetally.sources.columns import (
    conform_to_schema,
    to_ddl,
    match_columns,
    normalize_column_name,
    raw_column,
)
from lanetally.sources.partials import MergeSpec
from lanetally.sources.store import (
    LAST_ID,
    StagedLoad,
    StoredTable,
    Warehouse,
    partition_by_day,
    write_staged_load,
)

COUNT_TABLE = "traffic_counts"

COUNT_COLUMNS = {
    "id": "bigint",
    "direction": "string",
    "category": "string",
    "start_time": "timestamp_ntz",
    "end_time": "timestamp_ntz",
    "interval_minutes": "double",
    "device_id": "string",
    "vehicle_count": "bigint",
}
VALUE_COLUMNS = [name for name in COUNT_COLUMNS if name != "id"]
GRAIN = ["direction", "category", "start_time", "device_id"]
# Sort order used to assign ids when a table has none.
SORT_COLUMNS = [
    "start_time",
    "category",
    "direction",
    "device_id",
    "vehicle_count",
    "end_time",
    "interval_minutes",
]
REQUIRED_COLUMNS = ("start_time", "vehicle_count", "category")

# Tables written by this package also include lineage columns.
STORED_COLUMNS = {**COUNT_COLUMNS, "source_name": "string", "feed": "string"}

# Legacy column names used by older SQL count tables.
COUNT_ALIASES = {"interval": "interval_minutes", "count": "vehicle_count"}

# Maximum string lengths, in characters, that a SQL count table accepts.
MAX_TEXT_LENGTHS = {"direction": 255, "category": 100, "device_id": 150}

# Merge rules for the partial aggregates of a streaming table. Each bucket keeps its first assigned id.
RUNNING_TOTALS_MERGE = MergeSpec({"id": "min", "vehicle_count": "sum"})
_BATCH_ASSIGNED_IDS = "given_by_batch"

TimeBound = str | date | None


def match_count_columns(
    source_cols: Collection[str],
    renames: Mapping[str, str] | None = None,
    what: str = "the count table",
    needed: Collection[str] = REQUIRED_COLUMNS,
) -> dict[str, str]:
    """Map canonical column names to a count table's source names. ``renames`` gives source-to-canonical overrides.

    By default, a table missing the time, count or category column is rejected, as every result would silently be empty.
    """
    overrides = {
        normalize_column_name(source): target
        for source, target in (renames or {}).items()
    }
    default_names = (*COUNT_COLUMNS, *COUNT_ALIASES)
    shadowed = {
        name: ""
        for name in default_names
        if COUNT_ALIASES.get(name, name) in overrides.values()
    }
    return match_columns(
        source_cols, COUNT_COLUMNS, needed, COUNT_ALIASES | shadowed | overrides, what
    )


def conform_counts(
    raw_df: DataFrame, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Conform an external count table to the canonical schema. A missing ``id`` is omitted; other missing columns are null.

    Extra source columns are appended unchanged. Any whose name collides with a canonical column gets the
    prefix ``own_``.
    """
    column_mapping = match_count_columns(raw_df.columns, renames)
    target_cols = COUNT_COLUMNS if "id" in column_mapping else VALUE_COLUMNS
    extra_cols = [
        name for name in raw_df.columns if name not in column_mapping.values()
    ]
    prefixed_names = {
        name: f"own_{name}" for name in extra_cols if name.lower() in COUNT_COLUMNS
    }
    schema = to_ddl({name: COUNT_COLUMNS[name] for name in target_cols})
    return conform_to_schema(
        raw_df.withColumnsRenamed(prefixed_names),
        schema,
        column_mapping,
        [prefixed_names.get(name, name) for name in extra_cols],
    )


def exceeds_text_limits() -> Column:
    """Return a predicate matching rows with a string too long for a SQL count table."""
    return (
        greatest(*(length(name) - limit for name, limit in MAX_TEXT_LENGTHS.items()))
        > 0
    )


def filter_counts(
    counts_df: DataFrame,
    category: str | None = None,
    start: TimeBound = None,
    end: TimeBound = None,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Filter by category and by bucket start time between ``start`` and ``end``, inclusive.

    An empty value disables that filter. All three predicates are pushed down to the Parquet or JDBC scan.
    """
    category_col, time_col = (
        raw_column((column_mapping or {}).get(name, name))
        for name in ("category", "start_time")
    )
    if category:
        counts_df = counts_df.where(category_col.cast("string") == category)
    if start:
        counts_df = counts_df.where(
            time_col.cast("timestamp_ntz") >= timestamp_ntz_literal(start)
        )
    if end:
        counts_df = counts_df.where(
            time_col.cast("timestamp_ntz") <= timestamp_ntz_literal(end)
        )
    return counts_df


class CountTable(StoredTable):
    """A writable count table, partitioned by day, that assigns missing ids and preserves extra columns."""

    def next_id(self) -> int:
        """Return the next id above the table's high-water mark."""
        return self.marks.get(LAST_ID, 0) + 1

    def copy(self, source_df: DataFrame) -> None:
        """Append the rows of another count table.

        A multi-file source is copied without a shuffle, since each file covers only a few days. A single-file
        source is repartitioned by day, as one task would otherwise write every day sequentially.
        """
        is_single_file = len(source_df.inputFiles()) == 1
        self.publish(
            write_counts(
                source_df,
                self._beside("_incoming"),
                self.next_id(),
                gather=is_single_file,
            )
        )

    def _write(self, df: DataFrame) -> StagedLoad:
        return write_counts(df, self._beside("_incoming"), self.next_id())


def get_count_table(
    warehouse: Warehouse, name: str = COUNT_TABLE, merge: MergeSpec | None = None
) -> CountTable:
    """Return the warehouse's count table called ``name``, ignoring leading and trailing whitespace."""
    path = f"{warehouse.path(name.strip())}.parquet"
    return CountTable(
        warehouse.spark,
        path,
        to_ddl(STORED_COLUMNS),
        partition_by_day("start_time"),
        merge,
    )


def write_counts(
    counts_df: DataFrame,
    staging_dir: str,
    first_id: int,
    extra_partition_cols: Sequence[str] = (),
    gather: bool = True,
) -> StagedLoad:
    """Stage counts in the count table's storage layout, assigning new ids starting at ``first_id``."""
    extra_cols = [
        name for name in counts_df.columns if name.lower() not in STORED_COLUMNS
    ]
    conformed_df = conform_to_schema(
        counts_df,
        to_ddl(STORED_COLUMNS),
        {name.lower(): name for name in counts_df.columns},
        extra_cols,
    )
    return write_staged_load(
        conformed_df,
        staging_dir,
        partition_by_day("start_time"),
        first_id,
        extra_partition_cols,
        gather,
    )


def read_raw_counts(
    spark: SparkSession,
    data_dir: str,
    table: str = COUNT_TABLE,
    start: TimeBound = None,
    end: TimeBound = None,
) -> DataFrame:
    """Read ``<table>.parquet`` with its original columns, pruning day partitions to the range if a job wrote the table."""
    stored_table = Warehouse(spark, data_dir).table(table.strip())
    if not stored_table.version:
        return spark.read.parquet(f"{data_dir}/{table}.parquet")
    df = (
        stored_table.read(since=start, until=end)
        if stored_table.split == partition_by_day("start_time")
        else stored_table.read()
    )
    return (
        df.withMetadata("id", {_BATCH_ASSIGNED_IDS: True})
        if stored_table.merge and "id" in df.columns
        else df
    )


def tie_breaker_columns(counts_df: DataFrame) -> list[str]:
    """Return the sort keys for rows with equal timestamps: ``id``, preceded by value columns if ids depend on stream batching."""
    value_cols = (
        (*SORT_COLUMNS[1:], "source_name", "feed")
        if counts_df.schema["id"].metadata.get(_BATCH_ASSIGNED_IDS)
        else ()
    )
    return [*(name for name in value_cols if name in counts_df.columns), "id"]
