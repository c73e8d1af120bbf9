"""Shared helpers that all jobs use to locate, validate and read count tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import TypedDict, Unpack

from pyspark.sql import DataFrame, SparkSession

from lanetally.operators.features import with_features
from lanetally.operators.numbering import with_ids
from lanetally.runtime import materialize
from lanetally.sources.columns import normalize_column_name
from lanetally.sources.counts import (
    COUNT_ALIASES,
    COUNT_TABLE,
    SORT_COLUMNS,
    CountTable,
    TimeBound,
    conform_counts,
    match_count_columns,
    get_count_table,
    filter_counts,
    read_raw_counts,
)
from lanetally.sources.jdbc import DatabaseConnections, read_raw_database_counts
from lanetally.sources.store import Warehouse

# Default train/test split date for jobs that fit on earlier rows and score later ones.
DEFAULT_CUTOFF = "2024-03-25"


class CountOptions(TypedDict, total=False):
    """Input options accepted by every job that reads counts. See ``read_counts`` for details."""

    table: str
    connections: str | DatabaseConnections | None
    category: str | None
    start: TimeBound
    end: TimeBound
    time_column: str | None
    count_column: str | None
    category_column: str | None
    direction_column: str | None


def get_column_mapping(options: CountOptions) -> dict[str, str]:
    """Map the source column names given in the options to their canonical names."""
    canonical_names = {
        "time": "start_time",
        "count": "vehicle_count",
        "category": "category",
        "direction": "direction",
    }
    return {
        source: name
        for role, name in canonical_names.items()
        if (source := options.get(f"{role}_column"))
    }


def resolve_prepared_columns(
    columns: Sequence[str], df: DataFrame, column_mapping: Mapping[str, str]
) -> list[str]:
    """Resolve a count table's source column names to their names in the prepared ``df``."""
    overrides = {
        normalize_column_name(source): canonical
        for source, canonical in column_mapping.items()
    }
    name_lookup = (
        COUNT_ALIASES
        | {normalize_column_name(name): name for name in df.columns}
        | overrides
    )
    return [
        (
            name
            if name in df.columns
            else name_lookup.get(normalize_column_name(name), name)
        )
        for name in columns
    ]


def read_source_counts(
    spark: SparkSession, data_dir: str, **options: Unpack[CountOptions]
) -> DataFrame:
    """Read, validate and filter a count table, keeping its source schema. A database table is read only once."""
    if unknown := options.keys() - CountOptions.__annotations__:
        raise TypeError(f"unknown options: {', '.join(sorted(unknown))}")
    table = options.get("table") or COUNT_TABLE
    column_mapping = get_column_mapping(options)
    connections, *filters = (
        options.get(name) for name in ("connections", "category", "start", "end")
    )
    if connections:
        return materialize(
            read_raw_database_counts(
                spark,
                DatabaseConnections.of(connections).target,
                table,
                column_mapping,
                *filters,
            )
        )
    raw_df = read_raw_counts(spark, data_dir, table, *filters[1:])
    return filter_counts(
        raw_df, *filters, match_count_columns(raw_df.columns, column_mapping, table)
    )


def read_counts(
    spark: SparkSession, data_dir: str, **options: Unpack[CountOptions]
) -> DataFrame:
    """Read the count ``table`` from ``data_dir`` or, if ``connections`` is given, from the target database.

    The ``category``, ``start`` and ``end`` filters are pushed down to the scan. The four ``*_column`` options map
    source columns to the canonical names, and extra columns are passed through. A table without a time, count or
    category column is rejected. If the table has no ids, they are assigned in value order, which requires a sort.
    """
    return with_ids(
        conform_counts(
            read_source_counts(spark, data_dir, **options), get_column_mapping(options)
        ),
        SORT_COLUMNS,
    )


def read_prepared_counts(
    spark: SparkSession, data_dir: str, **options: Unpack[CountOptions]
) -> DataFrame:
    """Read the count table and add calendar features and default directions. This is the input to every detector."""
    return with_features(read_counts(spark, data_dir, **options))


def read_original_counts(
    spark: SparkSession, data_dir: str, name: str = COUNT_TABLE
) -> DataFrame | None:
    """Read the named count table from ``data_dir``, or return ``None`` if it does not exist."""
    source = Warehouse(spark, data_dir)
    candidate_paths = {
        f"{source.folder}/{name}.parquet",
        f"{source.path(name.strip())}.parquet",
    }
    return (
        read_counts(spark, data_dir, table=name)
        if any(map(source.files.holds_data, candidate_paths))
        else None
    )


def get_or_create_working_table(
    data_dir: str, warehouse: Warehouse, name: str = COUNT_TABLE
) -> CountTable:
    """Return a count table in ``warehouse``, seeded on first use from the same-named table in ``data_dir``, if any."""
    table = get_count_table(warehouse, name)
    if not table.version and (
        original_df := read_original_counts(warehouse.spark, data_dir, name)
    ):
        table.copy(original_df)
    return table
