"""Column expression helpers shared by the text operators."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    lit,
    regexp_extract,
    sequence,
    transform,
    translate,
    when,
)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns with the same names.

    The struct is evaluated once per row: wrapping it in a generator stops the optimizer from inlining the expression
    into downstream filters or projections.
    """
    temp_col = f"fields_{uuid.uuid4().hex}"
    exploded = df.withColumn(temp_col, explode_outer(array(struct_col)))
    return exploded.withColumns(
        {name: col(temp_col)[name] for name in exploded.schema[temp_col].dataType.names}
    ).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding per-element evaluation in higher-order functions."""
    return transform(array(value), lambda bound: body(bound))[0]


def indices(start: Column | int, stop: Column) -> Column:
    """Return the integers from ``start`` up to but excluding ``stop``. Unlike ``sequence``, it never counts down."""
    return when(stop > start, sequence(lit(start), stop - 1)).otherwise(
        array().cast("array<int>")
    )


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(regexp_extract(null_to_empty(url), "://([^/?#]*)", 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)
