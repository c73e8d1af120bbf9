"""Partitioned Parquet tables with atomic commits, so an interrupted job neither loses nor duplicates rows.

    counts.parquet/generation-7/stored_load=9/stored_day=2024-03-31/part-00000.parquet

Spark's own overwrite deletes before it writes, and its append can fail partway. Here Spark writes each load to a
staging directory, and a single rename commits it together with its metadata (``marks``), such as the last processed
batch. A full overwrite creates a new generation, and the rename switches the whole table to it. Spark handles
partition discovery and pruning. Nothing is deleted: overwritten data is archived in ``_replaced`` next to the table.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from typing import Any, NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    format_string,
    hour,
    lit,
    monotonically_increasing_id,
    to_date,
)
from pyspark.sql.types import StructType

from lanetally.runtime import get_checkpoint_dir, create_small_df
from lanetally.sources.columns import conform_to_schema, merge_schemas
from lanetally.sources.files import HadoopFileSystem
from lanetally.sources.partials import MergeSpec

log = logging.getLogger(__name__)

# Partition columns: the load that wrote the row, and its day or hour if the table is partitioned by time.
LOAD = "stored_load"
DAY = "stored_day"
HOUR = "stored_hour"
# Rows with a null timestamp are stored under Spark's default name for a null partition.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Metadata keys maintained by the table itself: the highest assigned id, and the last load that overwrote rows.
LAST_ID, LAST_REWRITE = "last_id", "last_rewrite"

_METADATA_FILE = "_marks.json"
_OVERWRITE_NOTICE = (
    "Days of this table are being replaced. If that job has stopped, run it again."
)

CommitMetadata = Mapping[str, Any]


class PartitionSpec(NamedTuple):
    """A table's partitioning: by the ``DAY`` or ``HOUR`` of a ``time`` column."""

    unit: str
    time: str

    def period(self) -> Column:
        """Return each row's partition value, such as ``2024-03-31`` or ``2024-03-31T05``."""
        day = to_date(self.time).cast("string")
        partition_value = (
            day
            if self.unit == DAY
            else concat(day, format_string("T%02d", hour(self.time)))
        )
        return coalesce(partition_value, lit(NULL_PARTITION))

    def among(self, partitions: Collection[str]) -> Column:
        return coalesce(self.unit, lit(NULL_PARTITION)).isin(list(partitions))


def partition_by_day(time_col: str) -> PartitionSpec:
    return PartitionSpec(DAY, time_col)


def partition_by_hour(time_col: str) -> PartitionSpec:
    return PartitionSpec(HOUR, time_col)


class StagedLoad(NamedTuple):
    """Files that have been written but not yet committed to a table."""

    folder: str
    schema: StructType
    rows: int = 0
    last_id: int | None = None


def write_staged_load(
    df: DataFrame,
    staging_dir: str,
    split: PartitionSpec | None = None,
    first_id: int | None = None,
    apart: Sequence[str] = (),
    rebalance: bool = True,
) -> StagedLoad:
    """Write ``df`` to a new staging directory, partitioned by the ``apart`` columns and then by ``split``.

    ``rebalance`` costs a shuffle but produces fewer files. If ``first_id`` is set, rows with a null ``id`` get unique,
    though not consecutive, ids starting from it. Ids are assigned after the last shuffle, so a retried task cannot
    duplicate another task's ids.
    """
    df, partition_cols = df.drop(LOAD, DAY, HOUR), (
        [*apart, split.unit] if split else list(apart)
    )
    if split:
        df = df.withColumn(split.unit, split.period())
    if partition_cols and rebalance:
        df = df.hint("rebalance", *partition_cols)
    metrics = [count("*").alias("rows")]
    if first_id is not None:
        df = df.withColumn(
            "id", coalesce("id", monotonically_increasing_id() + first_id)
        )
        metrics.append(F.max("id").alias(LAST_ID))
    observation = Observation()
    df.observe(observation, *metrics).write.partitionBy(*partition_cols).parquet(
        staging_dir
    )
    return StagedLoad(
        staging_dir,
        StructType([field for field in df.schema if field.name not in partition_cols]),
        **observation.get,
    )


class StoredTable:
    """A single-writer table. The first load creates it and fixes its partitioning (``split``).

    It uses the declared schema if given, otherwise that of the written data. With a ``merge`` spec, each load holds
    partial aggregates, one row per key. ``version`` is the latest load number, or 0 if the table does not exist yet.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        split: PartitionSpec | None = None,
        merge: MergeSpec | None = None,
    ):
        self.spark = spark
        self._files = HadoopFileSystem(spark, path)
        self.path = self._files.root
        self.folder, self.version = self._newest()
        self._declared = self._schema = StructType.fromDDL(schema) if schema else None
        self.split = split
        self.merge = merge
        self.marks = {}
        self._outdated = []
        if self.version:
            commit = json.loads(
                self._files.read_text(
                    f"{self.folder}/{LOAD}={self.version}/{_METADATA_FILE}"
                )
            )
            self._schema = StructType.fromJson(commit["schema"])
            self.marks = commit["marks"]
            self.split = commit["split"] and PartitionSpec(*commit["split"])
            self._outdated = commit["outdated"]
            self.merge = MergeSpec(*commit["merge"]) if commit["merge"] else merge

    @property
    def schema(self) -> StructType:
        if self._schema is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return self._schema

    def read(
        self,
        partitions: Collection[str] | None = None,
        since: str | date | None = None,
        until: str | date | None = None,
    ) -> DataFrame:
        """Read the table, optionally filtered to the given day or hour partitions or to an inclusive date range."""
        if not self.version:
            return create_small_df(self.spark, [], self.schema)
        df = self._scan(self.folder)
        if self._outdated:
            df = df.where(
                (col(LOAD) >= self.version) | ~self.split.among(self._outdated)
            )
        if partitions is not None:
            df = df.where(self.split.among(partitions))
        if since:
            df = df.where(to_date(self.split.unit) >= to_date(lit(str(since))))
        if until:
            df = df.where(to_date(self.split.unit) <= to_date(lit(str(until))))
        df = df.where(col(LOAD) <= self.version).drop(LOAD, DAY, HOUR)
        return (
            self.merge.apply(df)
            if self.merge and self.version > _parse_sequence_number(self.folder)
            else df
        )

    def read_last_written(self) -> DataFrame:
        """Read the rows written by the latest load."""
        return self._scan(f"{self.folder}/{LOAD}={self.version}").drop(LOAD, DAY, HOUR)

    def periods(self, since: str | date) -> list[str]:
        """List the non-empty day or hour partitions on or after ``since``."""
        return (
            self.read(since=since).agg(collect_set(self.split.period())).first()[0]
            if self.version
            else []
        )

    def append(self, df: DataFrame, metadata: CommitMetadata | None = None) -> int:
        """Append ``df`` and return the number of rows written."""
        return self.publish(self._write(df), metadata)

    def replace(self, df: DataFrame, metadata: CommitMetadata | None = None) -> int:
        """Overwrite the whole table with ``df`` and return the number of rows written."""
        return self.publish(self._write(df), metadata, replacing=True)

    def replace_periods(
        self,
        df: DataFrame,
        partitions: Collection[str],
        metadata: CommitMetadata | None = None,
    ) -> int:
        """Clear the given day or hour partitions and append ``df``. Other files are neither read nor rewritten."""
        return self.publish(self._write(df), metadata, outdated=partitions)

    def mark(self, metadata: CommitMetadata) -> None:
        """Commit metadata without adding any rows."""
        self.publish(StagedLoad(self._beside("_incoming"), self.schema), metadata)

    def publish(
        self,
        load: StagedLoad,
        metadata: CommitMetadata | None = None,
        replacing: bool = False,
        outdated: Collection[str] = (),
    ) -> int:
        """Commit a staged load by renaming it: append, or overwrite the ``outdated`` partitions or the whole table."""
        if self._newest()[1] != self.version:
            raise FileExistsError(f"{self.path} was changed by another writer")
        if not self.version and self._files.holds_data(self.path):
            raise FileExistsError(
                f"{self.path} holds files that were not stored by this library"
            )
        self._retire()

        next_version = self.version + 1
        is_new_generation = replacing or not self.version
        schema, outdated = (
            (load.schema, [])
            if is_new_generation
            else (merge_schemas(self.schema, load.schema), list(outdated))
        )
        metadata = {**self.marks, **(metadata or {})}
        if load.last_id is not None:
            metadata[LAST_ID] = max(load.last_id, metadata.get(LAST_ID, 0))
        if self.version and (replacing or outdated):
            metadata[LAST_REWRITE] = next_version
        layout = {
            "schema": schema.jsonValue(),
            "split": self.split,
            "merge": self.merge,
            "outdated": outdated,
        }
        self._files.write_text(
            f"{load.folder}/{_METADATA_FILE}", json.dumps({"marks": metadata, **layout})
        )

        if outdated:
            # A file outside the partition layout makes plain Parquet readers fail instead of returning duplicates.
            self._files.write_text(
                f"{self.folder}/changing/notice.parquet", _OVERWRITE_NOTICE
            )
        generation_dir = self._beside("_incoming") if is_new_generation else self.folder
        self._files.move(load.folder, f"{generation_dir}/{LOAD}={next_version}")
        if is_new_generation:
            self._files.move(generation_dir, f"{self.path}/generation-{next_version}")
            self.folder = f"{self.path}/generation-{next_version}"
        self.version, self.marks, self._schema, self._outdated = (
            next_version,
            metadata,
            schema,
            outdated,
        )
        log.info("committed load %d of %s", next_version, self.path)
        self._retire()
        return load.rows

    def _write(self, df: DataFrame) -> StagedLoad:
        conformed_df = (
            df if self._declared is None else conform_to_schema(df, self._declared)
        )
        return write_staged_load(conformed_df, self._beside("_incoming"), self.split)

    def _scan(self, path: str) -> DataFrame:
        schema = (
            StructType([*self.schema])
            .add(LOAD, "long")
            .add(self.split.unit if self.split else DAY, "string")
        )
        return (
            self.spark.read.schema(schema)
            .option("ignoreInvalidPartitionPaths", True)
            .parquet(path)
        )

    def _retire(self) -> None:
        """Archive the data overwritten by the latest load. ``read`` does not depend on this cleanup."""
        if not self.version:
            return
        stale_paths = self._files.glob(f"{self.folder}/changing")
        if self.marks.get(LAST_REWRITE) == self.version:
            partition_glob = f"{self.folder}/*/*={{{','.join(self._outdated)}}}"
            candidates = self._files.glob(
                partition_glob if self._outdated else f"{self.path}/generation-*"
            )
            stale_paths[:0] = [
                path
                for path in candidates
                if path != self.folder and f"/{LOAD}={self.version}/" not in path
            ]
        archive_dir = self._beside("_replaced")
        for path in stale_paths:
            self._files.move(path, archive_dir + path.removeprefix(self.path))

    def _newest(self) -> tuple[str | None, int]:
        generation_dir = max(
            self._files.glob(f"{self.path}/generation-*"),
            key=_parse_sequence_number,
            default=None,
        )
        return generation_dir, (
            max(
                map(
                    _parse_sequence_number,
                    self._files.glob(f"{generation_dir}/{LOAD}=*"),
                )
            )
            if generation_dir
            else 0
        )

    def _beside(self, hidden_dir: str) -> str:
        """Return a unique path for this table under a hidden sibling directory."""
        parent, _, name = self.path.rpartition("/")
        return f"{parent}/{hidden_dir}/{name}-{uuid.uuid4().hex}"


class Warehouse:
    """A folder of stored tables, laid out like a data folder. By default a new one under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, root_dir: str | None = None):
        self.spark = spark
        self.files = HadoopFileSystem(
            spark,
            str(root_dir or f"{get_checkpoint_dir(spark)}/output-{uuid.uuid4().hex}"),
        )
        self.folder = self.files.root

    def path(self, name: str) -> str:
        """Return the path for ``name``. Names can come from data, so they are escaped to prevent path traversal and hidden paths."""
        return f"{self.folder}/" + re.sub(
            "^_", "%5F", quote(name, safe="").replace(".", "%2E")
        )

    def new_load_folder(self) -> str:
        """Return a unique staging directory for a single write shared by several loads."""
        return f"{self.folder}/_incoming/{uuid.uuid4().hex}"

    def table(
        self,
        name: str,
        schema: str | None = None,
        split: PartitionSpec | None = None,
        merge: MergeSpec | None = None,
    ) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.path(name)}.parquet", schema, split, merge
        )

    def save(
        self, name: str, df: DataFrame, metadata: CommitMetadata | None = None
    ) -> DataFrame:
        """Overwrite the named table with ``df`` and read it back."""
        table = self.table(name)
        table.replace(df, metadata)
        return table.read()


def _parse_sequence_number(path: str) -> int:
    return int(re.search(r"\d+$", path)[0])
