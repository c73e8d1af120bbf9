"""Schemas and readers for the two raw sensor feeds: aggregated origin-destination counts and gate crossing events."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, NumericType, StructType

from lanetally.runtime import run_concurrently
from lanetally.sources.columns import (
    conform_to_schema,
    to_ddl,
    match_columns,
    raw_column,
)


@dataclass(frozen=True)
class FeedSchema:
    """The schema of a feed. ``aliases`` maps the sensors' column names to the canonical names."""

    name: str
    table: str
    columns: Mapping[str, str]
    aliases: Mapping[str, str]
    start: str
    end: str
    host: str
    places: tuple[str, ...]

    @property
    def sensor_columns(self) -> list[str]:
        """The columns sent by the sensor; ``source_name`` and ``received_at`` are added at ingestion."""
        return [
            name for name in self.columns if name not in ("source_name", "received_at")
        ]

    @property
    def needed(self) -> list[str]:
        """The columns required to compute counts from the feed."""
        return [name for name in self.sensor_columns if name not in ("port", self.end)]

    def match(self, actual_columns: list[str]) -> dict[str, str]:
        return match_columns(
            actual_columns,
            self.columns,
            self.needed,
            self.aliases,
            f"the {self.name} feed",
        )


OD_FEED = FeedSchema(
    name="od",
    table="od_matrix",
    columns={
        "deviceid": "string",
        "port": "string",
        "origin": "string",
        "destination": "string",
        "category": "string",
        "starttime": "timestamp_ntz",
        "endtime": "timestamp_ntz",
        "vehicle_count": "double",
        "source_name": "string",
        "received_at": "timestamp_ntz",
    },
    aliases={"count": "vehicle_count"},
    start="starttime",
    end="endtime",
    host="deviceid",
    places=("origin", "destination"),
)

GATE_FEED = FeedSchema(
    name="gate",
    table="gate_data",
    columns={
        "device_id": "string",
        "port": "string",
        "gate_name": "string",
        "category": "string",
        "trajectory_start_time": "timestamp_ntz",
        "trajectory_end_time": "timestamp_ntz",
        "source_name": "string",
        "received_at": "timestamp_ntz",
    },
    aliases={"name": "gate_name"},
    start="trajectory_start_time",
    end="trajectory_end_time",
    host="device_id",
    places=("gate_name",),
)

FEED_SCHEMAS = (OD_FEED, GATE_FEED)


class Feeds(NamedTuple):
    """The OD and gate DataFrames, each conformed to its declared schema."""

    od: DataFrame
    gate: DataFrame

    def where(self, condition: Column) -> Feeds:
        return Feeds(self.od.where(condition), self.gate.where(condition))


# Returns the feed rows for the given source names.
FeedReader = Callable[[Sequence[str]], Feeds]


def make_pooled_feed_reader(feeds: Feeds) -> FeedReader:
    """Create a reader for sources that share one pair of feed tables."""
    return lambda source_names: feeds.where(col("source_name").isin(list(source_names)))


def conform_feed(raw_df: DataFrame, layout: FeedSchema) -> DataFrame:
    """Rename and cast a feed's columns to its schema. Missing optional columns, such as the port, are null."""
    column_map = layout.match(raw_df.columns)
    port_column = column_map.get("port")
    count_column = column_map.get("vehicle_count")
    if port_column and isinstance(raw_df.schema[port_column].dataType, NumericType):
        raw_df = raw_df.withColumn(
            port_column, raw_column(port_column).try_cast("long")
        )
    if count_column and not isinstance(
        raw_df.schema[count_column].dataType, NumericType
    ):
        raw_df = raw_df.withColumn(
            count_column, raw_column(count_column).try_cast("double")
        )
    return conform_to_schema(raw_df, to_ddl(layout.columns), column_map)


def resolve_feed_file_schema(
    spark: SparkSession, path: str, layout: FeedSchema
) -> StructType:
    """Return the read schema for a feed's Parquet files.

    One file's footer is validated first, because Parquet would read a missing required column as null.
    Optional columns are always included, as they may be present in only some of the files.
    """
    schema = spark.read.parquet(path).schema
    column_map = layout.match(schema.names)
    for name, data_type in layout.columns.items():
        if name not in column_map:
            schema = schema.add(name, DataType.fromDDL(data_type))
    return schema


def read_feed(spark: SparkSession, data_dir: str, layout: FeedSchema) -> DataFrame:
    """Read one feed's rows for all sources."""
    path = f"{data_dir}/{layout.table}.parquet"
    return conform_feed(
        spark.read.schema(resolve_feed_file_schema(spark, path, layout)).parquet(path),
        layout,
    )


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    return Feeds(
        *run_concurrently(
            spark,
            *(partial(read_feed, spark, data_dir, layout) for layout in FEED_SCHEMAS),
        )
    )
