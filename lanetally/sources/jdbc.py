"""Read feeds and read or write count tables over JDBC. The caller supplies connection options and credentials.

JDBC converts timestamps through the JVM's time zone, so run the JVMs in UTC to preserve wall-clock times.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import reduce
from itertools import accumulate
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, monotonically_increasing_id
from pyspark.sql.types import StringType

from lanetally.runtime import collect_bounded, materialize, materialize_with_metrics
from lanetally.sources.counts import (
    MAX_TEXT_LENGTHS,
    VALUE_COLUMNS,
    TimeBound,
    conform_counts,
    match_count_columns,
    filter_counts,
    exceeds_text_limits,
)
from lanetally.sources.feeds import (
    GATE_FEED,
    OD_FEED,
    FeedSchema,
    FeedReader,
    Feeds,
    conform_feed,
)

# The table or view name of each feed in a source database.
FEED_TABLES = {OD_FEED.name: "od_matrix_view", GATE_FEED.name: "gate_data"}

OUT_OF_RANGE_MESSAGE = "rows have a name that is too long or a count beyond 32 bits"

# Column types and the row count function for the standard SQL and SQL Server dialects.
_STANDARD_TYPES = {
    "identity": "BIGINT GENERATED BY DEFAULT AS IDENTITY",
    "text": "VARCHAR",
    "time": "TIMESTAMP",
    "count": "COUNT",
}
_SQL_SERVER_TYPES = {
    "identity": "BIGINT IDENTITY(1,1)",
    "text": "NVARCHAR",
    "time": "DATETIME2",
    "count": "COUNT_BIG",
}

# The number of days in the years 1 to 9999.
_MAX_DAYS = 3_652_059


class CountValidationError(ValueError):
    """Raised when some count rows fail validation, in which case nothing is written."""


@dataclass(frozen=True)
class JdbcConfig:
    """A JDBC URL, Spark JDBC options and the maximum number of concurrent connections."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8


@dataclass(frozen=True)
class DatabaseConnections:
    """JDBC configs for the target database, which holds the count tables, and for each source database."""

    target: JdbcConfig
    sources: Mapping[str, JdbcConfig] = field(default_factory=dict)

    @classmethod
    def of(cls, config_or_path: str | DatabaseConnections) -> DatabaseConnections:
        """Return an instance as is, or load local JSON: ``{"target": {"url": ..., "options": ...}, "sources": ...}``."""
        if isinstance(config_or_path, DatabaseConnections):
            return config_or_path
        config = json.loads(Path(config_or_path).read_text(encoding="utf-8"))
        sources = {
            name: JdbcConfig(**source)
            for name, source in config.get("sources", {}).items()
        }
        return cls(JdbcConfig(**config["target"]), sources)


def read_database_feeds(
    spark: SparkSession, database: JdbcConfig, source_name: str | None = None
) -> Feeds:
    """Read both feeds from one source database, matching column names case-insensitively.

    The source keeps receiving rows, so the OD feed is materialized to make validation and counting see the same rows.
    """

    def read_table(layout: FeedSchema) -> DataFrame:
        table = FEED_TABLES[layout.name]
        time_column = layout.match(_read_jdbc(spark, database, table).columns)[
            layout.start
        ]
        feed = conform_feed(
            _read_range_partitioned(spark, database, table, time_column), layout
        )
        return feed.withColumn("source_name", lit(source_name)) if source_name else feed

    return Feeds(materialize(read_table(OD_FEED)), read_table(GATE_FEED))


def make_database_feed_reader(
    spark: SparkSession, databases: Mapping[str, JdbcConfig]
) -> FeedReader:
    """Create a reader for sources that each have their own database. ``databases`` is keyed by source name."""

    def read(source_names: Sequence[str]) -> Feeds:
        if missing_sources := [name for name in source_names if name not in databases]:
            raise ConnectionError(
                f"no connection is given for {', '.join(missing_sources)}"
            )
        source_feeds = [
            read_database_feeds(spark, databases[name], name) for name in source_names
        ]
        return Feeds(
            *(reduce(DataFrame.unionByName, dfs) for dfs in zip(*source_feeds))
        )

    return read


def read_raw_database_counts(
    spark: SparkSession,
    database: JdbcConfig,
    table: str,
    column_overrides: Mapping[str, str] | None = None,
    category: str | None = None,
    start: TimeBound = None,
    end: TimeBound = None,
) -> DataFrame:
    """Read the rows of a SQL count table that pass ``filter_counts``, keeping the table's original columns.

    Filters are pushed down to the database, and only matching rows are counted and partitioned across connections.
    Timestamps stored as strings are filtered by ISO date in the database, then by exact time in Spark.
    """
    schema = _read_jdbc(spark, database, _quote_identifier(table)).schema
    column_map = match_count_columns(schema.names, column_overrides, table)
    time_column = column_map["start_time"]
    is_text = isinstance(schema[time_column].dataType, StringType)
    predicates = (
        _build_text_time_predicates if is_text else _build_timestamp_predicates
    )(_quote_identifier(time_column), start, end)
    if category and isinstance(schema[column_map["category"]].dataType, StringType):
        predicates.append(
            f"{_quote_identifier(column_map['category'])} = {_format_string_literal(spark, database, category)}"
        )
    prefiltered_df = _read_range_partitioned(
        spark, database, _quote_identifier(table), time_column, predicates
    )
    return filter_counts(prefiltered_df, category, start, end, column_map)


def read_database_counts(
    spark: SparkSession,
    database: JdbcConfig,
    table: str,
    column_overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a SQL count table with canonical column names."""
    return conform_counts(
        read_raw_database_counts(spark, database, table, column_overrides),
        column_overrides,
    )


def create_count_table(spark: SparkSession, database: JdbcConfig, table: str) -> None:
    """Create a count table with an identity primary key, if it does not already exist."""
    with _transaction(spark, database) as connection:
        if not _table_exists(connection, table):
            _create_table(connection, database, table)


def exceeds_column_limits() -> Column:
    """Return a predicate for count rows whose values do not fit the SQL count table's column types."""
    return exceeds_text_limits() | col("vehicle_count").try_cast("int").isNull()


def write_database_counts(
    counts: DataFrame, database: JdbcConfig, table: str, replace: bool = False
) -> int:
    """Validate counts, write them with ``write_counts_via_staging``, and return the row count."""
    counts_with_id = counts.select(
        monotonically_increasing_id().alias("id"), *VALUE_COLUMNS
    )
    counts_with_id, metrics = materialize_with_metrics(
        counts_with_id, rows=count("*"), misfits=count_if(exceeds_column_limits())
    )
    if metrics["misfits"]:
        raise CountValidationError(f"{metrics['misfits']} {OUT_OF_RANGE_MESSAGE}")
    write_counts_via_staging(counts_with_id, metrics["rows"], database, table, replace)
    return metrics["rows"]


def write_counts_via_staging(
    counts: DataFrame,
    row_count: int,
    database: JdbcConfig,
    table: str,
    replace: bool = False,
) -> None:
    """Append ``counts`` to a SQL table or, with ``replace``, recreate the table regardless of its existing schema.

    Tasks write to a staging table in parallel; if it exceeds ``row_count``, retried rows are deduplicated using ``id``.
    One transaction then drops, creates and loads the target. On databases with transactional DDL, such as
    SQL Server, PostgreSQL and Derby, this is atomic: an interruption leaves either the old table or the new one.
    """
    spark = counts.sparkSession
    staging_table = f"staging_{uuid.uuid4().hex}"
    with _transaction(spark, database) as connection:
        target_exists = _table_exists(connection, table)
        _create_table(connection, database, staging_table, numbered=False)
    try:
        is_append = target_exists and not replace
        target_columns = (
            _read_jdbc(spark, database, _quote_identifier(table)).columns
            if is_append
            else VALUE_COLUMNS
        )
        column_map = match_count_columns(
            target_columns, what=table, needed=VALUE_COLUMNS
        )
        writer = counts.select("id", *VALUE_COLUMNS).write.option(
            "numPartitions", database.connections
        )
        writer.jdbc(
            database.url,
            _quote_identifier(staging_table),
            "append",
            dict(database.options),
        )
        with _transaction(spark, database) as connection:
            statement = connection.createStatement()
            count_result = statement.executeQuery(
                f"SELECT {_get_dialect_types(database)['count']}(*) FROM {_quote_identifier(staging_table)}"
            )
            distinct = (
                "DISTINCT"
                if count_result.next() and count_result.getLong(1) > row_count
                else ""
            )
            if target_exists and replace:
                statement.executeUpdate(f"DROP TABLE {_quote_identifier(table)}")
            if not is_append:
                _create_table(connection, database, table)
            statement.executeUpdate(
                f"INSERT INTO {_quote_identifier(table)} ({', '.join(_quote_identifier(column_map[name]) for name in VALUE_COLUMNS)}) "
                f"SELECT {', '.join(map(_quote_identifier, VALUE_COLUMNS))} FROM (SELECT {distinct} * FROM {_quote_identifier(staging_table)}) s"
            )
    finally:
        with _transaction(spark, database) as connection:
            connection.createStatement().executeUpdate(
                f"DROP TABLE {_quote_identifier(staging_table)}"
            )


def _read_jdbc(
    spark: SparkSession,
    database: JdbcConfig,
    table: str,
    predicates: list[str] | None = None,
) -> DataFrame:
    options = {"preferTimestampNTZ": "true", "fetchsize": "10000", **database.options}
    return spark.read.jdbc(
        database.url, table, predicates=predicates, properties=options
    )


def _read_range_partitioned(
    spark: SparkSession,
    database: JdbcConfig,
    table: str,
    time_column: str,
    predicates: Sequence[str] = (),
) -> DataFrame:
    """Read the rows matching the SQL ``predicates`` in parallel, in time-range partitions of roughly equal size.

    Bounds come from daily row counts computed in the database, so outlier timestamps do not cause partition skew.
    """
    time, bounds = _quote_identifier(time_column), []
    if database.connections > 1:
        is_text = isinstance(
            _read_jdbc(spark, database, table).schema[time_column].dataType, StringType
        )
        date_expr = (
            f"{{fn SUBSTRING({time}, 1, 10)}}" if is_text else f"CAST({time} AS DATE)"
        )
        stats_query = (
            f"(SELECT MIN(seen) AS earliest, MAX(seen) AS latest, {_get_dialect_types(database)['count']}(*) AS held "
            f"FROM (SELECT {time} AS seen, {date_expr} AS seen_on FROM {table} "
            f"WHERE {' AND '.join([f'{time} IS NOT NULL', *predicates])}) timed GROUP BY seen_on) days"
        )
        daily_stats = _read_jdbc(spark, database, stats_query).toDF(
            "earliest", "latest", "held"
        )
        bounds = _compute_partition_bounds(
            collect_bounded(daily_stats, _MAX_DAYS, "days"), database.connections
        )
    inner_ranges = [
        f"{time} >= {lower} AND {time} < {upper}"
        for lower, upper in zip(bounds, bounds[1:])
    ]
    ranges = (
        [
            f"({time} < {bounds[0]} OR {time} IS NULL)",
            *inner_ranges,
            f"{time} >= {bounds[-1]}",
        ]
        if bounds
        else ["1 = 1"]
    )
    return _read_jdbc(
        spark,
        database,
        table,
        [" AND ".join([time_range, *predicates]) for time_range in ranges],
    )


def _compute_partition_bounds(
    daily_stats: Sequence[Row], num_partitions: int
) -> list[str]:
    """Return SQL literals that bound equal-sized partitions, assuming rows are uniformly distributed within a day."""
    daily_stats = sorted(
        day
        for day in daily_stats
        if _parse_datetime(day.earliest) and _parse_datetime(day.latest)
    )
    cumulative_counts = list(accumulate(day.held for day in daily_stats))
    bounds = set()
    for partition_index in range(1, num_partitions if daily_stats else 0):
        row_offset = cumulative_counts[-1] * partition_index / num_partitions
        day_index = bisect_right(cumulative_counts, row_offset)
        earliest, latest, row_count = daily_stats[day_index]
        bound = _parse_datetime(latest) - (
            _parse_datetime(latest) - _parse_datetime(earliest)
        ) * ((cumulative_counts[day_index] - row_offset) / row_count)
        if isinstance(earliest, str):
            bounds.add(
                f"'{bound.isoformat('T' if 'T' in earliest else ' ', 'seconds')}'"
            )
        else:
            bounds.add(_format_timestamp_literal(bound.replace(microsecond=0)))
    return sorted(bounds)


def _build_timestamp_predicates(
    time: str, start: TimeBound, end: TimeBound
) -> list[str]:
    bounds = {">=": _parse_datetime(start), "<=": _parse_datetime(end)}
    return [
        f"{time} {operator} {_format_timestamp_literal(bound)}"
        for operator, bound in bounds.items()
        if bound
    ]


def _build_text_time_predicates(
    time: str, start: TimeBound, end: TimeBound
) -> list[str]:
    """Build predicates that exclude ISO timestamps outside the date range. Other formats are left to Spark."""
    start_time = _parse_datetime(start)
    end_time = _parse_datetime(end)
    bounds = {
        ">=": start_time,
        "<": end_time
        and end_time.date() < datetime.max.date()
        and end_time + timedelta(days=1),
    }
    non_iso_predicate = (
        f"{time} NOT LIKE '____-__-__ %' AND {time} NOT LIKE '____-__-__T%'"
    )
    return [
        f"({time} {operator} '{bound.date()}' OR {non_iso_predicate})"
        for operator, bound in bounds.items()
        if bound
    ]


def _parse_datetime(value: TimeBound) -> datetime | None:
    """Convert a date, datetime or ISO string to a naive datetime, or return ``None`` if it is empty or invalid."""
    try:
        return datetime.fromisoformat(str(value)).replace(tzinfo=None)
    except ValueError:
        return None


def _format_timestamp_literal(timestamp: datetime) -> str:
    return f"{{ts '{timestamp.isoformat(' ')}'}}"


def _format_string_literal(spark: SparkSession, database: JdbcConfig, text: str) -> str:
    """Quote and escape a string using Spark's JDBC dialect for the database."""
    return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
        database.url
    ).compileValue(text)


def _table_exists(connection: Any, table: str) -> bool:
    result_set = connection.getMetaData().getTables(
        None, connection.getSchema(), table, None
    )
    try:
        while result_set.next():
            if result_set.getString("TABLE_NAME") == table:
                return True
        return False
    finally:
        result_set.close()


def _create_table(
    connection: Any, database: JdbcConfig, table: str, numbered: bool = True
) -> None:
    """Create a count table. If ``numbered`` is true, ``id`` is an identity primary key."""
    dialect_types = _get_dialect_types(database)
    id_column = (
        f'"id" {dialect_types["identity"]} PRIMARY KEY' if numbered else '"id" BIGINT'
    )
    # Databases measure string length in UTF-16 code units, and one character can take two.
    column_types = {
        name: f"{dialect_types['text']}({2 * limit})"
        for name, limit in MAX_TEXT_LENGTHS.items()
    }
    column_types |= dict.fromkeys(("start_time", "end_time"), dialect_types["time"])
    column_types |= {"interval_minutes": "DOUBLE PRECISION", "vehicle_count": "INTEGER"}
    columns_ddl = ", ".join(
        f"{_quote_identifier(name)} {column_types[name]}" for name in VALUE_COLUMNS
    )
    connection.createStatement().executeUpdate(
        f"CREATE TABLE {_quote_identifier(table)} ({id_column}, {columns_ddl})"
    )


def _get_dialect_types(database: JdbcConfig) -> Mapping[str, str]:
    return (
        _SQL_SERVER_TYPES
        if database.url.startswith("jdbc:sqlserver:")
        else _STANDARD_TYPES
    )


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


@contextmanager
def _transaction(spark: SparkSession, database: JdbcConfig) -> Iterator[Any]:
    """Yield a connection for statements that Spark's writer cannot issue. Commit on success, roll back on error."""
    properties = spark._jvm.java.util.Properties()
    for name, value in database.options.items():
        properties.setProperty(name, value)
    connection = spark._jvm.java.sql.DriverManager.getConnection(
        database.url, properties
    )
    connection.setAutoCommit(False)
    try:
        yield connection
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        connection.close()
