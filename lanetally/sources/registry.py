"""The registry of source databases and their target tables."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from lanetally.runtime import collect_bounded

REGISTRY_SCHEMA = "source_name string, list_position bigint, database_name string, target_table string"
MAX_SOURCES = 100_000
DERIVED_TABLE_PREFIX = "traffic_counts_from_"


@dataclass(frozen=True)
class Source:
    """A registered source. Without a database name it is misconfigured and cannot be loaded."""

    name: str
    database: str | None
    own_table: str | None = None

    def target(
        self, table: str | None = None, default_table: str | None = None
    ) -> str | None:
        """Resolve the target table: ``table``, ``own_table``, ``default_table``, then one named after the database."""
        if not self.database:
            return None
        derived_table = DERIVED_TABLE_PREFIX + re.sub("[ -]", "_", self.database)
        candidates = (
            (candidate or "").strip()
            for candidate in (table, self.own_table, default_table)
        )
        return next(filter(None, candidates), derived_table)


def read_sources(spark: SparkSession, data_dir: str) -> list[Source]:
    """Read all registered sources, ordered by list position."""
    registry = spark.read.schema(REGISTRY_SCHEMA).parquet(
        f"{data_dir}/feed_sources.parquet"
    )
    entries = sorted(
        collect_bounded(registry, MAX_SOURCES, "sources"),
        key=lambda e: (e.list_position, e.source_name),
    )
    return [
        Source(entry.source_name, entry.database_name, entry.target_table)
        for entry in entries
    ]


def select_source(sources: Sequence[Source], name: str | None = None) -> Source:
    """Return the named source, or the first source if no name is given."""
    matches = [source for source in sources if not name or source.name == name]
    if not matches:
        raise LookupError(
            f"no source named {name!r} is registered"
            if name
            else "no source is registered"
        )
    return matches[0]
