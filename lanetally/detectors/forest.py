"""Isolation forest detector: flags the rows whose feature vectors are isolated by the fewest random splits.

A single scan counts the rows per distinct feature vector. Traffic counts have low cardinality, so this aggregate is
much smaller than the input. Each tree samples from it independently, the trees are built in parallel, and only the
distinct vectors are scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit, pmod, when, xxhash64
from pyspark.sql.types import NumericType

from lanetally.detectors.base import Detection
from lanetally.models.trees import PackedTrees, build_tree
from lanetally.operators.quantiles import exact_quantiles
from lanetally.runtime import materialize, create_small_df
from lanetally.sources.columns import SchemaMismatchError, raw_column
from lanetally.sources.store import StoredTable

NUM_TREES = 100
SAMPLE_ROWS = 256
CONTAMINATION = 0.05
SEED = 42

# Distinct feature vectors are hash-partitioned into this many groups, and rows are indexed within each group.
_NUM_INDEX_GROUPS = 1024

_NODE_SCHEMA = pa.schema(
    [
        (name, pa.int32())
        for name in ("tree_id", "node_id", "depth", "sample_rows", "feature")
    ]
    + [(name, pa.float64()) for name in ("min_value", "max_value", "split_value")]
)
_NODE_DDL = ", ".join(
    f"{field.name} {'int' if field.type == pa.int32() else 'double'}"
    for field in _NODE_SCHEMA
)


@dataclass(frozen=True, eq=False)
class IsolationForest:
    """A fitted forest: its node table, its feature columns and the score above which a row is flagged.

    The node table has fewer than ``2 * trees * sample_rows`` rows, regardless of the training set size.
    """

    nodes: DataFrame
    features: tuple[str, ...]
    threshold: float | None = None
    # The training DataFrame and its feature vectors' scores, reused when ``detect`` is called on the same DataFrame.
    training: tuple[DataFrame, DataFrame] | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str] = ("vehicle_count",),
        trees: int = NUM_TREES,
        sample_rows: int = SAMPLE_ROWS,
        contamination: float = CONTAMINATION,
        seed: int = SEED,
    ) -> IsolationForest:
        """Fit on the numeric ``features`` of all rows, independent of row order, partitioning and other columns."""
        feature_cols = _build_feature_columns(df, features)
        aliases = list(feature_cols)

        def fit_tree(sample: pa.Table) -> pa.Table:
            tree_id = sample["tree_id"][0].as_py()
            nodes = build_tree(
                _to_feature_matrix(sample, aliases),
                np.random.default_rng([seed, tree_id]),
            )
            return pa.Table.from_pylist(
                [{"tree_id": tree_id, **node._asdict()} for node in nodes], _NODE_SCHEMA
            )

        value_counts = materialize(_count_distinct_values(df, feature_cols))
        samples = _sample_rows_per_tree(value_counts, aliases, trees, sample_rows, seed)
        forest = cls(
            materialize(samples.groupBy("tree_id").applyInArrow(fit_tree, _NODE_DDL)),
            tuple(features),
        )
        scores = materialize(forest._with_scores(value_counts))
        (threshold,) = exact_quantiles(
            scores, "anomaly_score", [1 - contamination], weight="rows"
        )
        return replace(forest, threshold=threshold, training=(df, scores))

    def detect(self, df: DataFrame, group_by: str | None = None) -> Detection:
        """Score each row from 0 to 1, where higher is more anomalous. All groups share the same forest."""
        is_anomaly = (
            lit(False)
            if self.threshold is None
            else F.col("anomaly_score") > self.threshold
        )
        feature_cols = _build_feature_columns(df, self.features)
        if self.training and self.training[0] is df:
            scores = self.training[1]
        else:
            scores = self._with_scores(_count_distinct_values(df, feature_cols))
        return Detection(
            df, scores.withColumn("flagged", is_anomaly), feature_cols, self.threshold
        )

    def save(self, table: StoredTable) -> None:
        table.replace(
            self.nodes, {"features": list(self.features), "threshold": self.threshold}
        )

    @classmethod
    def load(cls, table: StoredTable) -> IsolationForest:
        return cls(
            table.read(), tuple(table.marks["features"]), table.marks["threshold"]
        )

    def _with_scores(self, value_counts: DataFrame) -> DataFrame:
        aliases = _get_feature_aliases(self.features)
        nodes = self.nodes.toArrow()
        if not len(nodes):
            return value_counts.withColumn("anomaly_score", lit(0.5))
        packed = PackedTrees.from_nodes(nodes)

        def add_path_lengths(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "path",
                    pa.array(
                        packed.mean_relative_path(_to_feature_matrix(batch, aliases))
                    ),
                )

        path_lengths = value_counts.mapInArrow(
            add_path_lengths, value_counts.schema.toDDL() + ", path double"
        )
        return path_lengths.withColumn(
            "anomaly_score", F.pow(lit(2.0), -F.col("path"))
        ).drop("path")


def _get_feature_aliases(features: Sequence[str]) -> list[str]:
    return [f"feature_{index}" for index in range(len(features))]


def _build_feature_columns(df: DataFrame, features: Sequence[str]) -> dict[str, Column]:
    """Return the features cast to double, keyed by positional alias. Null and non-finite values become 0."""
    if not features:
        raise ValueError("a forest needs at least one feature column")
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    for name in features:
        if name not in numeric_cols:
            reason = "is not numeric" if name in df.columns else "is missing"
            raise SchemaMismatchError(
                f"the feature {name} {reason}; choose from {', '.join(numeric_cols)}"
            )
    double_cols = (raw_column(name).cast("double") for name in features)
    finite_cols = (
        when(F.abs(col) < math.inf, col).otherwise(0.0) for col in double_cols
    )
    return dict(zip(_get_feature_aliases(features), finite_cols))


def _count_distinct_values(df: DataFrame, feature_cols: dict[str, Column]) -> DataFrame:
    """Return each distinct feature vector with its row count in the ``rows`` column."""
    return df.groupBy(*(col.alias(name) for name, col in feature_cols.items())).agg(
        count("*").alias("rows")
    )


def _to_feature_matrix(
    batch: pa.Table | pa.RecordBatch, columns: Sequence[str]
) -> np.ndarray:
    return np.column_stack([batch[name].to_numpy() for name in columns])


def _sample_rows_per_tree(
    value_counts: DataFrame, columns: Sequence[str], trees: int, size: int, seed: int
) -> DataFrame:
    """For each ``tree_id``, sample the feature vectors of ``size`` input rows uniformly without replacement.

    Rows are implicitly indexed by hash group and then by feature vector. Each tree samples its own row indices, and
    this small set is range-joined to the feature vectors on their cumulative row counts.
    """
    grouped = value_counts.withColumn(
        "group", pmod(xxhash64(*columns), lit(_NUM_INDEX_GROUPS))
    )
    groups, sizes = (
        np.array(sorted(grouped.groupBy("group").sum("rows").collect()), np.int64)
        .reshape(-1, 2)
        .T
    )
    ends = np.cumsum(sizes)
    total_rows = int(sizes.sum())
    samples = []
    for tree_id in range(trees):
        row_idx = np.random.default_rng([seed, tree_id, 1]).choice(
            total_rows, min(size, total_rows), replace=False
        )
        group_idx = np.searchsorted(ends, row_idx, "right")
        samples += zip(
            [tree_id] * size,
            groups[group_idx].tolist(),
            (row_idx - (ends - sizes)[group_idx]).tolist(),
        )
    samples_df = broadcast(
        create_small_df(
            value_counts.sparkSession,
            samples,
            "tree_id int, group bigint, number bigint",
        )
    )
    ranges_df = grouped.withColumn(
        "end", F.sum("rows").over(Window.partitionBy("group").orderBy(*columns))
    )
    return ranges_df.join(samples_df, "group").where(
        F.col("number").between(F.col("end") - F.col("rows"), F.col("end") - 1)
    )
