"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from lanetally.operators.lookup import LookupTable
from lanetally.runtime import materialize_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` ID to every ``node`` of the undirected edges ``(a, b)``, ignoring self-loops.

    The graph is contracted until no edges remain. The first pass merges nodes into their lowest neighbour,
    which resolves star graphs immediately. Later passes randomise the node order (Bögeholz, Brand and Todor, 2020),
    so even a long chain needs only a logarithmic number of passes.
    """
    contractions: list[LookupTable] = []
    edges, num_edges = materialize_as_table(_reduce_edges(edges))
    while num_edges or not contractions:
        node_mapping = LookupTable(_min_neighbours(edges, draw=len(contractions)))
        contractions.append(node_mapping)
        # Only the hub of a star can be a skewed join key.
        hubs_mapped = (
            node_mapping.join(edges.toDF("node", "id"), ["node"])
            .select("into", "id")
            .toDF("a", "node")
        )
        contracted_edges = hubs_mapped.join(
            node_mapping.hinted, "node"
        ).withColumnRenamed("into", "b")
        edges, num_edges = materialize_as_table(_reduce_edges(contracted_edges))

    components = contractions.pop()
    for node_mapping in reversed(contractions):
        joined = components.join(
            node_mapping.frame.toDF("id", "node"), ["node"], "left"
        )
        components = LookupTable(
            joined.select("id", coalesce("into", "node")).toDF("node", "into")
        )
    return components.frame.toDF("node", "component")


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes`` - 1 of an in-memory graph with the lowest node ID in their component."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return parent


def _reduce_edges(edges: DataFrame) -> DataFrame:
    """Replace each batch of edges with equivalent star graphs, as a map-side combine before the shuffle."""
    valid_edges = edges.select(col("a").cast("long"), col("b").cast("long")).where(
        col("a") != col("b")
    )
    return valid_edges.mapInArrow(_to_star_edges, "a long, b long")


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, indices = np.unique(
            np.concatenate([batch["a"].to_numpy(), batch["b"].to_numpy()]),
            return_inverse=True,
        )
        hubs = nodes[local_connected_components(len(nodes), *indices.reshape(2, -1))]
        yield pa.record_batch({"a": hubs[hubs != nodes], "b": nodes[hubs != nodes]})


def _min_neighbours(edges: DataFrame, draw: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours under this pass's ordering, in column ``into``."""

    def sort_key(column: str) -> Column:
        return xxhash64(column, lit(draw)) if draw else col(column)

    min_endpoint = when(sort_key("a") < sort_key("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("into")
    )
    return candidates.groupBy("node").agg(
        min_by("into", sort_key("into")).alias("into")
    )
