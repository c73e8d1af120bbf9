"""Verify candidate shingle sets by exact Jaccard similarity and count their matches.

Connected candidates form a neighbourhood, which is compared within a single task if it fits. An oversized one may be
a long chain in which each set has few matches, so its sets are compared only within their small buckets.

That leaves the dense clusters (the ``crowd`` column): large buckets of similar sets. A cluster is split into blocks
that are compared pairwise without materializing candidate pairs. Two optimizations keep this cheap. First, each set is
shuffled as its symmetric difference from a centre, which preserves every similarity. Second, by the triangle
inequality, sets in the *core* zone around the centre are all similar to each other and to no set in the *far* zone, so
they are compared only with the *rim* zone in between. A million close variants of one text need no pairwise comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from lanetally.llm.chosen_paths import Candidates
from lanetally.llm.columns import with_struct_fields
from lanetally.llm.words import build_struct_array
from lanetally.operators.components import (
    connected_components,
    local_connected_components,
)
from lanetally.operators.lookup import LookupTable
from lanetally.runtime import materialize_coalesced, get_parallelism

# Target shingles per block. Each set counts as at least the square root of this, which also bounds the sets per block.
BLOCK_SHINGLES = 1 << 19
# Approximate number of sets sampled for a centre, which consists of the shingles found in a majority of them.
CENTRE_SAMPLE_SIZE = 15

_FAR, _RIM, _CORE = range(3)
_SHINGLE_BATCH_SIZE = 2_048
_MATCHES_TYPE = pa.list_(pa.struct(dict.fromkeys(("id", "links", "hub"), pa.int64())))


def find_exact_links(
    members: DataFrame,
    candidates: Candidates,
    threshold: float,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Compare ``members`` (``id``, ``neighbourhood``, ``copies``, ``size``, ``shingles``) with their candidates.

    Returns rows (``id``, ``links``, ``hub``), possibly several per set. A set's ``links`` sum to the total ``copies``
    of all other sets whose similarity to it meets the threshold. The edges from ``id`` to ``hub`` form the same
    connected components as the matching pairs.
    """
    oversized = _find_oversized_neighbourhoods(members, block_shingles)
    if oversized.is_empty:
        return _find_neighbourhood_links(members, oversized, threshold, block_shingles)
    clusters = LookupTable(connected_components(candidates.alike).toDF("id", "crowd"))
    annotated = oversized.join(members, ["neighbourhood"], "left").join(
        clusters.hinted, "id", "left"
    )
    is_split = col("sets").isNotNull()
    updated_cols = {
        "neighbourhood": when(is_split, col("crowd")).otherwise(col("neighbourhood")),
        "split": is_split,
    }
    members, _ = materialize_coalesced(
        annotated.withColumns(updated_cols).drop("sets", "crowd")
    )
    grouped = members.dropna(subset="neighbourhood").drop("split")
    neighbourhood_links = _find_neighbourhood_links(
        grouped,
        _find_oversized_neighbourhoods(grouped, block_shingles),
        threshold,
        block_shingles,
    )
    return neighbourhood_links.union(
        _find_bucket_links(members.where("split"), candidates.small, threshold)
    )


def _find_oversized_neighbourhoods(
    members: DataFrame, block_shingles: int
) -> LookupTable:
    load = F.sum(_estimate_load(block_shingles)).alias("load")
    totals = members.groupBy("neighbourhood").agg(count("*").alias("sets"), load)
    return LookupTable(totals.where(col("load") > block_shingles).drop("load"))


def _find_bucket_links(
    members: DataFrame, small_buckets: DataFrame, threshold: float
) -> DataFrame:
    """Return links between sets that share a small bucket but not a cluster, deduplicated across buckets."""

    def compare_buckets(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_find_similar_pairs(threshold, bucket.values) for bucket in batch],
            _MATCHES_TYPE,
        )

    clustered = members.withColumn("crowd", coalesce("neighbourhood", "id"))
    memberships = small_buckets.select("group", col("b").alias("id")).join(
        clustered.select("id", "crowd").hint("merge"), "id"
    )
    has_multiple_clusters = (F.min("crowd") < F.max("crowd")).alias("needed")
    mixed_buckets = (
        memberships.groupBy("group")
        .agg(collect_set("id").alias("ids"), has_multiple_clusters)
        .where("needed")
    )
    bucket_members = mixed_buckets.select("group", explode("ids").alias("id")).join(
        clustered.hint("merge"), "id"
    )
    sets_agg = collect_list(struct("id", "crowd", "copies", "size", "shingles")).alias(
        "sets"
    )
    buckets = (
        bucket_members.repartition(get_parallelism(members.sparkSession), "group")
        .groupBy("group")
        .agg(sets_agg)
    )
    compare_udf = arrow_udf(
        compare_buckets, "array<struct<id long, links long, hub long>>"
    ).asNondeterministic()
    return (
        buckets.select(compare_udf("sets").alias("found"))
        .select(inline("found"))
        .distinct()
    )


def _find_similar_pairs(
    threshold: float, sets: pa.StructArray
) -> list[tuple[int, int, int]]:
    ids, cluster_ids, copies, sizes = (
        sets.field(name).to_numpy() for name in ("id", "crowd", "copies", "size")
    )
    all_idx = np.arange(len(sets))
    is_similar = _meets_jaccard_threshold(
        sets.field("shingles").to_pylist(), sizes, all_idx, all_idx, threshold
    )
    left_idx, right_idx = np.nonzero(is_similar & (cluster_ids[:, None] != cluster_ids))
    return list(
        zip(ids[left_idx].tolist(), copies[right_idx].tolist(), ids[right_idx].tolist())
    )


def _find_neighbourhood_links(
    members: DataFrame, oversized: LookupTable, threshold: float, block_shingles: int
) -> DataFrame:
    """Return links between all similar sets within each neighbourhood."""
    single_block_cols = {"block": lit(0), "partner": lit(0)}
    if oversized.is_empty:
        return _compare_blocks(members.withColumns(single_block_cols), threshold)
    annotated = oversized.join(members, ["neighbourhood"], "left")
    zoned = _assign_zones(
        annotated.where(col("sets").isNotNull()), threshold, block_shingles
    )

    # Blocks are numbered by zone, from far to core. Each is paired with the blocks of its own and adjacent zones,
    # except that core blocks are not paired with each other.
    n_far, n_rim, n_core = (col(f"blocks_{zone}") for zone in (_FAR, _RIM, _CORE))
    first_block, n_blocks = (
        array(*by_zone)[col("zone")]
        for by_zone in ([lit(0), n_far, n_far + n_rim], [n_far, n_rim, n_core])
    )
    partner_start = when(col("zone") == _CORE, n_far).otherwise(0)
    partner_end = n_far + n_rim + when(col("zone") == _RIM, n_core).otherwise(0)
    paired = (
        zoned.where(partner_end > partner_start)
        .withColumn("block", first_block + pmod(xxhash64("id"), n_blocks))
        .withColumn("partner", explode(sequence(partner_start, partner_end - 1)))
    )
    blocks = (
        annotated.where(col("sets").isNull())
        .withColumns(single_block_cols)
        .unionByName(paired, allowMissingColumns=True)
    )
    core_members = zoned.where(col("zone") == _CORE)
    core_links = core_members.select(
        "id", (col("core_copies") - col("copies")).alias("links"), "hub"
    )
    return _compare_blocks(blocks, threshold).unionByName(core_links)


def _estimate_load(block_shingles: int) -> Column:
    return greatest(length("shingles") / 8, lit(block_shingles**0.5))


def _assign_zones(
    members: DataFrame, threshold: float, block_shingles: int
) -> DataFrame:
    """Delta-encode ``shingles`` against the centre, and add the ``zone`` and the neighbourhood's block layout."""

    def compute_centres(sample_batch: pa.Array) -> pa.Array:
        return pa.array(
            [_get_majority_shingles(sets.as_py()) for sets in sample_batch], pa.binary()
        )

    def encode_batch(shingles: pa.Array, centres: pa.Array) -> pa.Array:
        encoded = [
            _delta_encode(shingle_set.as_py(), centre.as_py() or b"", threshold)
            for shingle_set, centre in zip(shingles, centres)
        ]
        differences, zones = zip(*encoded)
        return build_struct_array(
            shingles=pa.array(differences, pa.binary()),
            zone=pa.array(zones, pa.int32()),
        )

    sampled = members.where(
        pmod(xxhash64("id", "neighbourhood"), "sets") < CENTRE_SAMPLE_SIZE
    )
    samples = sampled.groupBy("neighbourhood").agg(
        collect_list("shingles").alias("sample")
    )
    centres = LookupTable(
        samples.select(
            "neighbourhood",
            arrow_udf(compute_centres, "binary")("sample").alias("centre"),
        )
    )
    encoded_col = arrow_udf(encode_batch, "shingles binary, zone int")(
        "shingles", "centre"
    )
    with_centres = centres.join(members, ["neighbourhood"], "left")
    zoned, _ = materialize_coalesced(
        with_struct_fields(with_centres, encoded_col).drop("centre")
    )

    def sum_in_zone(zone: int, value: Column) -> Column:
        return F.sum(when(col("zone") == zone, value).otherwise(0))

    layouts = zoned.groupBy("neighbourhood").agg(
        *(
            ceil(
                sum_in_zone(zone, _estimate_load(block_shingles)) / block_shingles
            ).alias(f"blocks_{zone}")
            for zone in range(3)
        ),
        sum_in_zone(_CORE, col("copies")).alias("core_copies"),
        F.min(when(col("zone") == _CORE, col("id"))).alias("hub"),
    )
    return LookupTable(layouts).join(zoned, ["neighbourhood"])


def _get_majority_shingles(sets: list[bytes]) -> bytes:
    shingles, counts = np.unique(
        np.frombuffer(b"".join(sets), np.uint64), return_counts=True
    )
    return shingles[2 * counts > len(sets)].tobytes()


def _delta_encode(
    shingles: bytes, centre: bytes, threshold: float
) -> tuple[bytes, int]:
    """Return a set's symmetric difference from the centre, and its zone.

    If two sets are missing m and m' of the centre's c shingles and have e and e' extra ones, their intersection is at
    least c - m - m' and their union at most c + e + e'. They meet the threshold t if each satisfies
    m + t * e <= (1 - t) * c / 2, which defines the core.
    """
    set_hashes = np.frombuffer(shingles, np.uint64)
    centre_hashes = np.frombuffer(centre, np.uint64)
    difference = np.setxor1d(set_hashes, centre_hashes, assume_unique=True)
    n_extra = (len(difference) + len(set_hashes) - len(centre_hashes)) // 2
    n_missing = len(difference) - n_extra
    max_distance = 1 - threshold
    core_radius = max_distance / (2 * threshold)
    epsilon = 1e-9
    if n_missing + threshold * n_extra < max_distance * len(centre_hashes) / 2 * (
        1 - epsilon
    ):
        return difference.tobytes(), _CORE
    is_far = (
        len(difference) / (len(centre_hashes) + n_extra)
        > core_radius + max_distance + epsilon
    )
    return difference.tobytes(), _FAR if is_far else _RIM


def _compare_blocks(blocks: DataFrame, threshold: float) -> DataFrame:
    def compare_block_pair(sets: pa.Table) -> pa.Table:
        return _compare_sets(threshold, sets)

    pair_key = least("block", "partner").alias("low"), greatest(
        "block", "partner"
    ).alias("high")
    block_pairs = blocks.select(
        "neighbourhood", *pair_key, "block", "id", "copies", "size", "shingles"
    )
    return block_pairs.groupBy("neighbourhood", "low", "high").applyInArrow(
        compare_block_pair, "id long, links long, hub long"
    )


def _compare_sets(threshold: float, sets: pa.Table) -> pa.Table:
    ids, copies, sizes, block = (
        sets[name].to_numpy() for name in ("id", "copies", "size", "block")
    )
    low = sets["low"][0].as_py()
    high = sets["high"][0].as_py()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)

    is_similar = _meets_jaccard_threshold(
        sets["shingles"].to_pylist(), sizes, left, right, threshold
    ) & (left[:, None] != right)
    links = np.zeros(len(sets), np.int64)
    links[left], links[right] = is_similar @ copies[right], copies[left] @ is_similar
    left_idx, right_idx = np.nonzero(is_similar)
    hubs = ids[local_connected_components(len(sets), left[left_idx], right[right_idx])]
    return pa.table(
        {"id": ids[links > 0], "links": links[links > 0], "hub": hubs[links > 0]}
    )


def _meets_jaccard_threshold(
    sets: list[bytes],
    sizes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
) -> np.ndarray:
    distances = _compute_pairwise_distances(sets, left, right)
    size_sums = sizes[left, None] + sizes[right]
    return (size_sums - distances) / (size_sums + distances) >= threshold


def _compute_pairwise_distances(
    sets: list[bytes], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the symmetric difference size for every (left, right) pair of sets, using binary matrix products."""
    lengths = np.array([len(shingles) // 8 for shingles in sets])
    shingles = np.frombuffer(b"".join(sets), np.uint64)
    order = np.argsort(shingles, kind="stable")
    is_group_start = np.concatenate(
        [[True], shingles[order[1:]] != shingles[order[:-1]], [True]]
    )[: len(shingles) + 1]
    is_shared = ~(is_group_start[:-1] & is_group_start[1:])
    row_idx = np.repeat(np.arange(len(sets)), lengths)[order[is_shared]]
    col_idx = np.cumsum(is_group_start[:-1][is_shared]) - 1

    intersection_sizes = np.zeros((len(left), len(right)))
    for start in range(0, col_idx[-1] + 1 if len(col_idx) else 0, _SHINGLE_BATCH_SIZE):
        batch = slice(*np.searchsorted(col_idx, [start, start + _SHINGLE_BATCH_SIZE]))
        incidence = np.zeros((len(sets), col_idx[batch][-1] + 1 - start), np.float32)
        incidence[row_idx[batch], col_idx[batch] - start] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    return lengths[left, None] + lengths[right] - 2 * intersection_sizes
