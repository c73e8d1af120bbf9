"""Column mapping and schema alignment for external tables."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType


class SchemaMismatchError(ValueError):
    """Raised when a required column is missing, duplicated or of the wrong type."""


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def raw_column(name: str) -> Column:
    """Reference a column by its literal name, quoted so it can contain dots or spaces."""
    return col("`" + name.replace("`", "``") + "`")


def conform_to_schema(
    df: DataFrame,
    schema: StructType | str,
    column_mapping: Mapping[str, str] | None = None,
    kept: Iterable[str] = (),
) -> DataFrame:
    """Select and cast the columns in ``schema``, filling missing columns with nulls.

    ``column_mapping`` maps target names to source names. Columns in ``kept`` are appended unchanged.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    columns: list[Column | str] = []
    for field in StructType.fromDDL(schema) if isinstance(schema, str) else schema:
        name = (column_mapping or {}).get(field.name, field.name)
        if name == field.name and source_types.get(name) == field.dataType:
            columns.append(name)
        else:
            columns.append(
                (raw_column(name) if name in source_types else lit(None))
                .cast(field.dataType)
                .alias(field.name)
            )
    return df.select(*columns, *map(raw_column, kept))


def merge_schemas(schema: StructType, new_schema: StructType) -> StructType:
    """Return ``schema`` with any new columns from ``new_schema`` appended. Type changes are rejected."""
    existing_types = {
        field.name.lower(): field.dataType.simpleString() for field in schema
    }
    for field in new_schema:
        if existing_types.get(field.name.lower()) not in (
            None,
            field.dataType.simpleString(),
        ):
            raise SchemaMismatchError(
                f"the column {field.name} is stored as {existing_types[field.name.lower()]}"
            )
    return StructType(
        [
            *schema,
            *(
                field
                for field in new_schema
                if field.name.lower() not in existing_types
            ),
        ]
    )


def normalize_column_name(name: str) -> str:
    return name.lower().replace(" ", "_")


def match_columns(
    source_cols: Iterable[str],
    target_cols: Collection[str],
    required_cols: Collection[str],
    aliases: Mapping[str, str],
    description: str,
) -> dict[str, str]:
    """Map each target column present in the source table to its source name.

    Matching is case-insensitive and treats spaces as underscores, so ``Device ID`` matches ``device_id`` while
    ``Start Time`` does not match ``starttime``.
    """
    candidates: dict[str, list[str]] = {name: [] for name in target_cols}
    for source_col in source_cols:
        normalized = normalize_column_name(source_col)
        candidates.get(aliases.get(normalized, normalized), []).append(source_col)
    missing = sorted(name for name in required_cols if not candidates[name])
    if missing:
        raise SchemaMismatchError(
            f"{description} lacks the columns {', '.join(missing)}"
        )
    duplicates = sorted(name for name in required_cols if len(candidates[name]) > 1)
    if duplicates:
        raise SchemaMismatchError(
            f"{description} repeats the columns {', '.join(duplicates)}"
        )
    return {name: matches[0] for name, matches in candidates.items() if matches}
