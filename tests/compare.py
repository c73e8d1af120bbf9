"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    assert_same_rows(df.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows match. Floating-point values are compared within ``tolerance``."""
    assert actual.column_names == expected.column_names
    assert [_format_arrow_type(field.type) for field in actual.schema] == [
        _format_arrow_type(field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    exact_cols = [
        field.name
        for field in actual.schema
        if "double" not in _format_arrow_type(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in exact_cols
        + [f.name for f in actual.schema if _format_arrow_type(f.type) == "double"]
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if name in exact_cols:
            assert actual_col.equals(expected_col), _describe_first_difference(
                actual, expected, name
            )
            continue
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.is_null().equals(expected_col.is_null()), name
        np.testing.assert_allclose(
            actual_col.to_numpy(),
            expected_col.to_numpy(),
            rtol=tolerance,
            atol=tolerance,
            err_msg=name,
        )


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    return sorted(
        (tuple(row) for row in df.select(*columns or df.columns).collect()),
        key=_nulls_first_key,
    )


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _format_arrow_type(arrow_type: pa.DataType) -> str:
    return (
        f"list of {arrow_type.value_type}"
        if pa.types.is_list(arrow_type)
        else str(arrow_type)
    )


def _describe_first_difference(
    actual: pa.Table, expected: pa.Table, column: str
) -> str:
    pairs = zip(actual.to_pylist(), expected.to_pylist())
    return next(
        f"{actual_row} is not {expected_row}"
        for actual_row, expected_row in pairs
        if actual_row[column] != expected_row[column]
    )
