"""Build many Merkle trees in parallel and traverse them to generate inclusion proofs.

Digests are lowercase hex SHA-256. A node's digest is the hash of its concatenated child digests. A leaf is addressed
by its ``tree`` and its ``rank`` in that tree; the base-``fan_out`` digits of the rank give the path from the root.
"""

from __future__ import annotations

from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_insert,
    call_function,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    lit,
    sha2,
    size,
    sort_array,
    struct,
)

from lanetally.operators.lookup import LookupTable
from lanetally.runtime import materialize_coalesced

# Each path step holds the index of the selected child and the digests of its siblings.
PATH_DDL = "array<struct<place int, siblings array<string>>>"


class MerkleForest(NamedTuple):
    """``nodes`` holds each internal node's ``digest``, ``children`` and ``height``; ``tops`` holds each tree's root."""

    nodes: DataFrame
    tops: DataFrame


def combine_digests(digests: Column | str) -> Column:
    return sha2(concat_ws("", digests), 256)


def build_forest(leaves: DataFrame, fan_out: int) -> MerkleForest:
    """Build the trees bottom-up from ``leaves`` (``tree``, ``rank``, ``digest``), hashing groups of ``fan_out`` nodes.

    The last group of a level may be smaller. Each level costs one shuffle, with at most ``fan_out`` rows per key.
    """
    nodes, roots, level = [], [], leaves
    children = sort_array(collect_list(struct("rank", "digest"))).digest.alias(
        "children"
    )
    child_is_root = (col("rank") == 0) & (size("children") == 1)
    for height in count(1):
        parents, _ = materialize_coalesced(
            level.groupBy("tree", _parent_rank(fan_out).alias("rank")).agg(children)
        )
        level_roots = parents.where(child_is_root).select(
            "tree", lit(height - 1), col("children")[0]
        )
        level = parents.where(~child_is_root).withColumn(
            "digest", combine_digests("children")
        )
        roots.append(level_roots.toDF("tree", "height", "digest"))
        nodes.append(level.select("digest", "children", lit(height).alias("height")))
        if level.isEmpty():
            return MerkleForest(
                reduce(DataFrame.union, nodes), reduce(DataFrame.union, roots)
            )


def trace_paths(forest: MerkleForest, requests: DataFrame, fan_out: int) -> DataFrame:
    """Add the leaf ``digest`` and root-to-leaf ``path`` to each request (``tree``, ``rank``).

    ``forest.tops`` must include a ``path`` column, used as the prefix. Nodes are looked up by digest alone. Requests
    with a common path prefix are grouped, so each node is expanded once regardless of how many pass through it.
    """
    by_height = [requests.select("tree", "rank")]
    max_height = forest.tops.agg(F.max("height")).first()[0] or 0
    for _ in range(max_height):
        by_node = by_height[-1].groupBy("tree", _parent_rank(fan_out).alias("rank"))
        by_height.append(
            materialize_coalesced(
                by_node.agg(collect_set(_child_index(fan_out)).alias("digits"))
            )[0]
        )

    def get_roots_at(height: int) -> DataFrame:
        roots = forest.tops.where(col("height") == height)
        return roots.select("tree", lit(0).cast("long").alias("rank"), "digest", "path")

    resolved = requests.join(get_roots_at(0), ["tree", "rank"])
    frontier = get_roots_at(max_height)
    for height in range(max_height, 0, -1):
        node_lookup = LookupTable(
            forest.nodes.where(col("height") == height).drop("height")
        )
        expanded = node_lookup.join(
            materialize_coalesced(frontier)[0], ["digest"], spread_by="rank"
        )
        if height == 1:
            parents = expanded.withColumnRenamed("rank", "parent")
            joined = requests.withColumn("parent", _parent_rank(fan_out)).join(
                parents.hint("merge"), ["tree", "parent"]
            )
            return resolved.unionByName(
                joined.select(
                    *requests.columns, *_descend_one_level(_child_index(fan_out))
                )
            )
        branches = expanded.join(by_height[height], ["tree", "rank"]).withColumn(
            "digit", explode("digits")
        )
        child_rank = (col("rank") * fan_out + col("digit")).alias("rank")
        frontier = branches.select(
            "tree", child_rank, *_descend_one_level(col("digit"))
        ).union(get_roots_at(height - 1))
    return resolved


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root hash from a leaf digest and its proof, which is the path in leaf-to-root order."""

    def hash_parent(digest: Column, step: Column) -> Column:
        return combine_digests(array_insert(step.siblings, step.place + 1, digest))

    return aggregate(proof, leaf, hash_parent)


def _descend_one_level(child_idx: Column) -> tuple[Column, Column]:
    """Return the ``digest`` of the selected child, and the ``path`` extended with its index and siblings."""
    siblings = concat(
        F.slice("children", 1, child_idx),
        F.slice("children", child_idx + 2, size("children")),
    )
    step = struct(child_idx.alias("place"), siblings.alias("siblings"))
    return col("children")[child_idx].alias("digest"), concat(
        "path", array(step)
    ).alias("path")


def _parent_rank(fan_out: int) -> Column:
    return call_function("div", col("rank"), lit(fan_out))


def _child_index(fan_out: int) -> Column:
    return (col("rank") % fan_out).cast("int")
