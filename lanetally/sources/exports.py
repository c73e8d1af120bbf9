"""Parse feed export files: a header line followed by unquoted ``;``-delimited lines.

Each file is parsed using its own header, because column case, spacing and order vary between senders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    replace,
    sequence,
    size,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from lanetally.sources.feeds import FEED_SCHEMAS, OD_FEED, FeedSchema

EXPORT_SCHEMA = "export_id bigint, source_name string, feed string, body string"
SEPARATOR = ";"

# Lines are parsed in chunks of this size, so that a very large file is distributed across tasks.
PAGE_LINES = 1000

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?\z"
)
_DECIMAL_PATTERN = r"\A-?\d+(\.\d+)?\z"

# The union of the sensor columns of both feeds.
_COLUMN_TYPES = {
    name: layout.columns[name]
    for layout in FEED_SCHEMAS
    for name in layout.sensor_columns
}
_HEADER_NAMES = {
    canonical: alias
    for layout in FEED_SCHEMAS
    for alias, canonical in layout.aliases.items()
}


def read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed exports, one row per delivered file."""
    return spark.read.schema(EXPORT_SCHEMA).parquet(f"{data_dir}/feed_exports.parquet")


def check_headers(exports: DataFrame) -> DataFrame:
    """Add each file's ``lines``, normalised ``header``, header validation errors and ``accepted`` flag."""
    body = replace(coalesce("body", lit("")), lit("\r\n"), lit("\n"))
    header = split(
        translate(lower(substring_index(body, "\n", 1)), " ", "_"), SEPARATOR
    )
    required = _select_by_feed(
        lambda layout: lit(
            sorted(_HEADER_NAMES.get(name, name) for name in layout.needed)
        )
    )
    duplicates = F.filter(
        required, lambda name: size("header") - size(array_remove("header", name)) > 1
    )
    header_errors = {
        "missing_columns": concat_ws(",", array_except(required, "header")),
        "repeated_columns": concat_ws(",", duplicates),
    }
    files = exports.withColumns(
        {"lines": split(body, "\n"), "header": header}
    ).withColumns(header_errors)
    return files.withColumn(
        "accepted", required.isNotNull() & (concat(*header_errors) == "")
    )


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse each non-empty data line of the accepted files into typed values and its first error (``problem``).

    ``line_text`` is retained only for invalid lines. Materialize the result before filtering it, or Spark
    re-parses each line for every predicate.
    """
    lines = _extract_data_lines(files.where("accepted")).withColumn(
        "fields", split("line_text", SEPARATOR)
    )
    raw_fields = {
        name: nullif(get("fields", col(f"place.{name}")), lit(""))
        for name in _COLUMN_TYPES
    }
    parsed_fields = {
        name: _parse_column(name, data_type)
        for name, data_type in _COLUMN_TYPES.items()
    }
    error_code = (
        when(size("fields") != col("width"), "field_count")
        .when(col("category").isNull(), "no_category")
        .when(col("start_text").isNull(), "no_start")
        .when(_select_by_feed(lambda layout: col(layout.start)).isNull(), "bad_start")
        .when(
            (col("feed") == OD_FEED.name) & ~col("count_text").rlike(_DECIMAL_PATTERN),
            "bad_count",
        )
    )
    return (
        lines.withColumns(raw_fields)
        .withColumn("count_text", coalesce("vehicle_count", lit("")))
        .withColumns(
            {
                "start_text": _select_by_feed(lambda layout: col(layout.start)),
                **parsed_fields,
            }
        )
        .withColumn("problem", error_code)
        .withColumn("line_text", when(col("problem").isNotNull(), col("line_text")))
        .select(
            "export_id",
            "source_name",
            "feed",
            "line_number",
            "problem",
            "line_text",
            *parsed_fields,
        )
    )


def select_valid_rows(lines: DataFrame, layout: FeedSchema) -> DataFrame:
    """Return one feed's valid lines in that feed's schema, with their export ID and line number."""
    valid_lines = lines.where((col("feed") == layout.name) & col("problem").isNull())
    null_received_at = lit(None).cast("timestamp_ntz").alias("received_at")
    return valid_lines.select(
        "export_id",
        "line_number",
        *layout.sensor_columns,
        "source_name",
        null_received_at,
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with the rejection reason."""
    return lines.where(col("problem").isNotNull()).select(
        "export_id", "line_number", "problem", "line_text"
    )


def get_rejected_files(files: DataFrame) -> DataFrame:
    """Return the files that failed header validation, with their header errors and full body."""
    rejected = files.where(~col("accepted"))
    return rejected.select(
        "export_id",
        "source_name",
        "feed",
        "missing_columns",
        "repeated_columns",
        "body",
    )


def _extract_data_lines(files: DataFrame) -> DataFrame:
    """Explode files into numbered lines with the header's field count (``width``) and column indices (``place``)."""
    indices = (
        (array_position("header", _HEADER_NAMES.get(n, n)) - 1).cast("int").alias(n)
        for n in _COLUMN_TYPES
    )
    file_columns = ["export_id", "source_name", "feed", "place", "width"]
    chunks = (
        files.withColumns({"place": struct(*indices), "width": size("header")})
        .withColumn(
            "first_line", explode(sequence(lit(1), size("lines"), lit(PAGE_LINES)))
        )
        .select(
            *file_columns,
            "first_line",
            F.slice("lines", col("first_line"), PAGE_LINES).alias("lines"),
        )
        .repartition("export_id", "first_line")
    )
    return (
        chunks.select(
            *file_columns,
            "first_line",
            posexplode("lines").alias("offset", "line_text"),
        )
        .withColumn("line_number", col("first_line") + col("offset"))
        .where((col("line_number") > 1) & (col("line_text") != ""))
    )


def _select_by_feed(build_expr: Callable[[FeedSchema], Column]) -> Column:
    return coalesce(
        *(
            when(col("feed") == layout.name, build_expr(layout))
            for layout in FEED_SCHEMAS
        )
    )


def _parse_column(column: str, data_type: str) -> Column:
    """Parse a string column as ``data_type``, or null if invalid. A regex runs first, as a cast is too permissive."""
    text = col(column)
    if data_type == "double":
        # Casting to double, or to a decimal with too small a scale, could round a count up before it is truncated.
        truncated = regexp_extract(text, r"-?\d+(\.\d{1,18})?", 0)
        return when(text.rlike(_DECIMAL_PATTERN), truncated.try_cast("decimal(38,18)"))
    return (
        when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(data_type))
        if data_type == "timestamp_ntz"
        else text
    )
