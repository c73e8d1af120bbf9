"""Merge-on-read tables: each load appends partial aggregates, which are merged at read time.

Append cost scales with the size of the load, whereas in-place updates would rewrite every day with late-arriving data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function

from lanetally.functions.clock import minutes_interval
from lanetally.operators.intervals import with_run_start


class MergeSpec(NamedTuple):
    """The aggregate function for each column in ``measures``; all other columns form the grouping key.

    If ``interval`` names two measures as start and end, each key's rows are sessionized with gap ``pause_minutes``.
    """

    measures: Mapping[str, str]
    interval: Sequence[str] = ()
    pause_minutes: int = 0

    def apply(self, partials: DataFrame) -> DataFrame:
        """Merge partial aggregates. The result does not depend on how the rows were split into partials."""
        columns = partials.columns
        group_keys = [name for name in columns if name not in self.measures]
        if self.interval:
            partials = with_run_start(
                partials,
                *group_keys,
                *self.interval,
                minutes_interval(self.pause_minutes),
            )
            group_keys.append("run_start")
        agg_exprs = (
            call_function(agg_function, name).alias(name)
            for name, agg_function in self.measures.items()
        )
        return partials.groupBy(*group_keys).agg(*agg_exprs).select(*columns)


def make_sum_merge_spec(*measures: str) -> MergeSpec:
    return MergeSpec(dict.fromkeys(measures, "sum"))
