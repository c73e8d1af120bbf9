"""Candidate generation for set similarity joins using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

Each run starts with all sets in one bucket. A bucket splits into a few branches, each of which samples some sketch
positions; sets with the same tokens at those positions go to the same child bucket. Small buckets are compared by brute
force. Large buckets are split recursively, unless their average similarity is so high that splitting would only
replicate their sets. Runs are repeated until the target recall is reached.

Candidates are returned as groups rather than pairs, so n near-duplicates produce about n rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    xxhash64,
)

from lanetally.llm.shingles import SKETCH_TOKENS, TOKEN_BYTES
from lanetally.llm.words import (
    build_list_array,
    mix64,
    build_struct_array,
    runs,
    expand_run_indices,
)
from lanetally.operators.components import local_connected_components
from lanetally.operators.lookup import LookupTable
from lanetally.runtime import materialize_as_table, materialize_coalesced

SMALL_BUCKET_SIZE = 128
# About PROBES sets are sampled from each large bucket to estimate its average similarity. Splitting stops once their
# mean agreement reaches ALIKE_SHARE of the candidate threshold, as chance matches alone then connect all of its sets.
PROBES, ALIKE_SHARE = 24, 0.8
# The initial number of runs assumes this depth; more runs are added if a bucket is split deeper.
EXPECTED_DEPTH = 3


@dataclass(frozen=True)
class PathParams:
    """Bucket splitting parameters and run count for a similarity ``threshold`` and target ``recall``."""

    threshold: float
    recall: float

    @property
    def tokens(self) -> int:
        """Tokens sampled per branch, chosen so that a pair at the threshold collides about half the time."""
        return round(
            min(8.0, max(1.0, math.log(0.5) / math.log(min(self.threshold, 0.99))))
        )

    @property
    def branches(self) -> int:
        """Branching factor, chosen so that collisions grow with depth at the threshold but decay for dissimilar pairs."""
        return math.ceil(1.5 / self.threshold**self.tokens)

    @property
    def least_agreement(self) -> int:
        """Minimum matching sketch tokens for a candidate pair. This filter uses 10% of the false negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_chances()), (1 - self.recall) / 10
            )
        )

    def runs(self, depth: int) -> int:
        """Return the runs needed for a pair at the threshold to collide at ``depth`` with probability ``recall``."""
        collision_prob = np.linspace(0, 1, SKETCH_TOKENS + 1) ** self.tokens
        miss_prob = 0.0
        for _ in range(depth):
            miss_prob = (1 - collision_prob * (1 - miss_prob)) ** self.branches
        miss_prob[: self.least_agreement] = 1
        agreement_pmf = self._agreement_chances()
        n_runs = 1
        while agreement_pmf @ miss_prob**n_runs > 1 - self.recall:
            n_runs += 1
        return n_runs

    def _agreement_chances(self) -> np.ndarray:
        size, prob = SKETCH_TOKENS, self.threshold
        return np.array(
            [
                math.comb(size, n) * prob**n * (1 - prob) ** (size - n)
                for n in range(size + 1)
            ]
        )


class Candidates(NamedTuple):
    """Groups of potentially similar sets. Each row links set ``b`` to its group's representative, ``a``.

    In ``small``, each ``group`` is a connected component of matching sketches within a small bucket. ``alike`` holds
    the large, high-similarity buckets that were not split.
    """

    small: DataFrame
    alike: DataFrame

    @property
    def edges(self) -> DataFrame:
        return self.small.select("a", "b").union(self.alike)


def find_candidates(
    sets: DataFrame, params: PathParams, small_bucket_size: int = SMALL_BUCKET_SIZE
) -> Candidates:
    """Group ``sets`` (``id``, ``sketch``) so that pairs that may reach the similarity threshold share a group."""
    small_dfs = []
    dense_edge_dfs = []
    completed_runs = 0
    depth = EXPECTED_DEPTH
    while completed_runs < (required_runs := params.runs(depth)):
        root_buckets = explode(
            sequence(lit(completed_runs), lit(required_runs - 1)).cast("array<long>")
        )
        frontier = sets.select("id", "sketch", root_buckets.alias("bucket"))
        level = 0
        while frontier is not None:
            frontier = _split_buckets(
                frontier, params, small_bucket_size, small_dfs, dense_edge_dfs
            )
            level = level + 1
        completed_runs = required_runs
        depth = max(depth, level)
    groups = _compare_small_buckets(reduce(DataFrame.union, small_dfs), sets, params)
    return Candidates(
        groups,
        reduce(DataFrame.union, dense_edge_dfs, groups.select("a", "b").limit(0)),
    )


def _split_buckets(
    frontier: DataFrame,
    params: PathParams,
    small_bucket_size: int,
    small_dfs: list[DataFrame],
    dense_edge_dfs: list[DataFrame],
) -> DataFrame | None:
    """Split buckets by one level and return the rows that need further splitting, or None if there are none.

    Appends small buckets to ``small_dfs`` and the edges of large, high-similarity buckets to ``dense_edge_dfs``.
    """
    branched = frontier.withColumn(
        "bucket",
        explode(
            array(*(_child_bucket_id("bucket", n) for n in range(params.branches)))
        ),
    )
    tokens = [
        _get_sketch_token(
            col("sketch"), pmod(_child_bucket_id("bucket", n), lit(SKETCH_TOKENS))
        )
        for n in range(params.tokens)
    ]
    bucketed = branched.withColumn("bucket", xxhash64("bucket", *tokens))

    large_buckets = LookupTable(
        bucketed.groupBy("bucket")
        .agg(count("*").alias("size"))
        .where(col("size") > small_bucket_size)
    )
    if large_buckets.is_empty:
        small_dfs.append(bucketed.select("bucket", "id"))
        return None
    with_size = large_buckets.join(bucketed, ["bucket"], "left")
    small_dfs.append(with_size.where(col("size").isNull()).select("bucket", "id"))

    large_rows, _ = materialize_coalesced(with_size.where(col("size").isNotNull()))
    sampled = large_rows.where(pmod(xxhash64("id", "bucket"), "size") < PROBES)
    sampled_sketches = sort_array(
        collect_list(struct(xxhash64("sketch"), "sketch"))
    ).sketch.alias("seen")
    bucket_samples = sampled.groupBy("bucket").agg(
        F.min("id").alias("hub"), sampled_sketches
    )
    dense_buckets = bucket_samples.where(
        _mean_agreement(col("seen")) >= ALIKE_SHARE * params.least_agreement
    )
    with_hub = LookupTable(dense_buckets.drop("seen")).join(
        large_rows, ["bucket"], "left"
    )
    dense_edge_dfs.append(
        with_hub.where(col("hub").isNotNull()).select(
            col("hub").alias("a"), col("id").alias("b")
        )
    )
    remaining, row_count = materialize_as_table(
        with_hub.where(col("hub").isNull()).drop("size", "hub")
    )
    return remaining if row_count else None


def _child_bucket_id(bucket_col: str, seed: int) -> Column:
    return xxhash64(bucket_col, lit(seed))


def _get_sketch_token(sketch: Column, index: Column) -> Column:
    return substring(sketch, (index * TOKEN_BYTES + 1).cast("int"), TOKEN_BYTES)


def _mean_agreement(sketches: Column) -> Column:
    """Return the mean number of matching tokens between consecutive sketches, or null for a single sketch."""

    def count_matches_with_next(sketch: Column, index: Column) -> Column:
        positions = sequence(lit(0), lit(SKETCH_TOKENS - 1))
        next_sketch = get(sketches, index + 1)
        return F.size(
            F.filter(
                positions,
                lambda pos: _get_sketch_token(sketch, pos)
                == _get_sketch_token(next_sketch, pos),
            )
        )

    total = aggregate(
        transform(sketches, count_matches_with_next), lit(0), lambda acc, x: acc + x
    )
    return try_divide(total, F.size(sketches) - 1)


def _compare_small_buckets(
    bucketed: DataFrame, sets: DataFrame, params: PathParams
) -> DataFrame:
    """Compare sketches within each small bucket, deduplicating buckets first as many paths yield the same members."""
    members = sort_array(collect_list("id")).alias("members")
    groups = (
        bucketed.repartition("bucket")
        .groupBy("bucket")
        .agg(members)
        .where(F.size("members") > 1)
    )
    deduplicated = groups.groupBy("members").agg(F.min("bucket").alias("bucket"))
    with_sketch = deduplicated.select("bucket", explode("members").alias("id")).join(
        sets.select("id", "sketch"), "id"
    )
    collected_sets = collect_list(struct("id", "sketch")).alias("sets")
    buckets = with_sketch.repartition("bucket").groupBy("bucket").agg(collected_sets)

    def compare_batch(bucket_sets: pa.Array) -> pa.Array:
        sizes = bucket_sets.value_lengths().to_numpy()
        find_edges = partial(_find_connecting_edges, params.least_agreement)
        return pa.concat_arrays(
            [
                find_edges(bucket_sets[start:stop])
                for start, stop in runs(sizes, 64 * SMALL_BUCKET_SIZE)
            ]
        )

    edges_udf = arrow_udf(
        compare_batch, "array<struct<group long, a long, b long>>"
    ).asNondeterministic()
    # Materialize, since another Python UDF in the same task would double each executor's Python workers and memory.
    return materialize_coalesced(
        buckets.select(edges_udf("sets").alias("edges")).select(inline("edges"))
    )[0]


def _find_connecting_edges(least_agreement: int, buckets: pa.Array) -> pa.Array:
    sets = buckets.flatten()
    sizes = buckets.value_lengths().to_numpy()
    sketches = np.frombuffer(
        b"".join(sets.field("sketch").to_pylist()), np.uint16
    ).reshape(len(sets), -1)
    bucket_index, position = expand_run_indices(sizes)
    n_following = sizes[bucket_index] - 1 - position
    pairs = []
    for offset in range(1, sizes.max()):
        left = np.flatnonzero(n_following >= offset)
        left = left[
            (sketches[left] == sketches[left + offset]).sum(axis=1, dtype=np.uint8)
            >= least_agreement
        ]
        pairs.append([left, left + offset])
    roots = local_connected_components(len(sets), *np.hstack(pairs))
    ids = sets.field("id").to_numpy()
    # The group ID is a hash of the member IDs, so the same sets found in different buckets form one group.
    group_ids = np.zeros(len(sets), np.uint64)
    np.add.at(group_ids, roots, mix64(ids.astype(np.uint64) + np.uint64(1)))
    matched = np.flatnonzero(np.bincount(roots)[roots] > 1)
    rows = build_struct_array(
        group=group_ids[roots[matched]].view(np.int64),
        a=ids[roots[matched]],
        b=ids[matched],
    )
    return build_list_array(bucket_index[matched], rows, len(buckets))
