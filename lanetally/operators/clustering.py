"""Deterministic k-means that is independent of partitioning and never returns an empty cluster.

MLlib's k-means guarantees neither. Here every random draw is a hash of a vector, and each Lloyd iteration is
a single aggregation over all rows that collects only the centres to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    desc,
    lit,
    log,
    posexplode,
    sqrt,
    transform,
    xxhash64,
    zip_with,
)

from lanetally.runtime import materialize

# Each iteration lowers the sum of squares, so the centres converge; the limit only guards against rounding cycles.
MAX_ITERATIONS = 10_000
CONVERGENCE_TOLERANCE = 1e-4


def cluster_vectors(
    rows: DataFrame, column: str, num_clusters: int, seed: int = 42
) -> tuple[DataFrame, np.ndarray]:
    """Cluster on the array ``column``; return the rows with ``cluster_id`` and ``centre_distance``, and the centres.

    Fewer than ``num_clusters`` clusters are returned only if there are fewer distinct vectors.
    """
    rows = materialize(rows)
    centres = _starting_centres(rows, column, num_clusters, seed)
    if not len(centres):
        return (
            rows.withColumns({"cluster_id": lit(0), "centre_distance": lit(0.0)}),
            centres,
        )
    for _ in range(MAX_ITERATIONS):
        new_centres = _update_centres(
            _assign_clusters(rows, column, centres), column, centres
        )
        if np.linalg.norm(new_centres - centres, axis=1).max() <= CONVERGENCE_TOLERANCE:
            return _assign_clusters(rows, column, centres), centres
        centres = new_centres
    raise RuntimeError(
        f"the centres were still moving after {MAX_ITERATIONS} iterations"
    )


def _assign_clusters(rows: DataFrame, column: str, centres: np.ndarray) -> DataFrame:
    def distance_to(centre: Column) -> Column:
        squared_diffs = zip_with(column, centre, lambda x, y: (x - y) * (x - y))
        return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))

    distances = rows.withColumn(
        "distances", transform(array(*map(lit, centres)), distance_to)
    )
    min_distance = array_min("distances")
    cluster_id = (array_position("distances", min_distance) - 1).cast("int")
    return distances.withColumns(
        {"cluster_id": cluster_id, "centre_distance": min_distance}
    ).drop("distances")


def _update_centres(
    assigned: DataFrame, column: str, centres: np.ndarray
) -> np.ndarray:
    """Return each cluster's mean. The first empty cluster is reinitialised at the row furthest from its centre."""
    exploded = assigned.select(
        "cluster_id", posexplode(column).alias("dimension", "value")
    )
    new_centres = centres.copy()
    empty_clusters = set(range(len(centres)))
    # Use decimals because, unlike doubles, their sum does not depend on row order.
    exact_mean = avg(col("value").cast("decimal(28,15)")).cast("double")
    for cluster_id, dimension, mean in (
        exploded.groupBy("cluster_id", "dimension").agg(exact_mean).collect()
    ):
        new_centres[cluster_id, dimension] = mean
        empty_clusters.discard(cluster_id)
    if empty_clusters:
        new_centres[min(empty_clusters)] = assigned.orderBy(
            desc("centre_distance"), column
        ).first()[column]
    return new_centres


def _starting_centres(
    rows: DataFrame, column: str, num_clusters: int, seed: int
) -> np.ndarray:
    """Choose the initial centres with k-means++ (Arthur and Vassilvitskii, 2007).

    Rows are sampled in proportion to their squared distance to the nearest centre. Each row gets an exponentially
    distributed sort key with that rate and the smallest key is selected, so each draw is a single top-1 query.
    """
    centres: list[list[float]] = []
    candidates = rows.withColumn("centre_distance", lit(1.0))
    for draw in range(num_clusters):
        uniform = xxhash64(column, lit(seed), lit(draw)) / 2.0**64 + 0.5
        sort_key = -log(uniform) / F.pow("centre_distance", 2)
        sampled_row = (
            candidates.where(col("centre_distance") > 0)
            .orderBy(sort_key)
            .select(column)
            .first()
        )
        if sampled_row is None:
            break
        centres.append(sampled_row[column])
        candidates = _assign_clusters(rows, column, np.array(centres))
    return np.array(centres)
