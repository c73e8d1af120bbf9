"""Helpers for checkpointing, bounded collects and concurrent Spark actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, count, lit, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from lanetally.sources.files import HadoopFileSystem

MAX_CONCURRENT_ACTIONS = 8
TASK_BYTES = 16 << 20

_FIELD_BYTES = 16
_checkpoint_setup_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _checkpoint_setup_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if not (
                current_dir
                and current_dir.startswith(
                    f"{HadoopFileSystem(spark, configured_dir).root}/"
                )
            ):
                sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="lanetally-"))
        return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame, *partition_cols: str) -> tuple[DataFrame, int]:
    """Write ``df`` to the checkpoint directory as Parquet and return the reloaded DataFrame and its row count.

    Use this for state carried between loop iterations. A checkpoint inherits its plan's size estimate and joins
    multiply estimates, so the number of digits would double each iteration until query planning stalls. Reading
    from files resets the estimate to the actual size.
    """
    spark = df.sparkSession
    observation = Observation()
    path = f"{get_checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    df.observe(observation, count("*").alias("rows")).write.partitionBy(
        *partition_cols
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path), observation.get["rows"]


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and evaluate the given aggregates in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df), observation.get


def materialize_coalesced(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and coalesce ``df``, and return it with its estimated size in bytes (0 if empty).

    Spark combines small input files into one task but reads each checkpoint file in a separate task. Coalescing
    avoids tiny tasks once the data has shrunk, as in later loop iterations. The target partition count is never
    below the number of cores. Map columns are not supported.
    """
    row_bytes = sum(
        _estimate_bytes(col(field.name), field.dataType) for field in df.schema
    )
    materialized_df, metrics = materialize_with_metrics(df, size=F.sum(row_bytes))
    size_bytes = metrics["size"] or 0
    return (
        materialized_df.coalesce(
            max(
                df.sparkSession.sparkContext.defaultParallelism,
                -(-size_bytes // TASK_BYTES),
            )
        ),
        size_bytes,
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small table, such as settings or model parameters, raising ``ValueError`` if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small, single-partition DataFrame via Arrow so reading it does not require a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy stages that Spark must not coalesce based on data size.

    This is the number of cores or the configured number of shuffle partitions, whichever is larger.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _estimate_bytes(column: Column, data_type: DataType) -> Column:
    """Return an upper bound on a value's size within a row, in bytes."""
    fixed_bytes = lit(_FIELD_BYTES).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_bytes(column[field.name], field.dataType)
                for field in data_type
            ),
            fixed_bytes,
        )
    if isinstance(data_type, ArrayType):
        return coalesce(
            aggregate(
                column,
                fixed_bytes,
                lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
            ),
            fixed_bytes,
        )
    if not isinstance(data_type, AtomicType):
        raise TypeError("maps cannot be measured")
    return (
        fixed_bytes + coalesce(octet_length(column), lit(0))
        if isinstance(data_type, StringType | BinaryType)
        else fixed_bytes
    )
