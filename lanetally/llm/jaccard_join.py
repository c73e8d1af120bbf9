"""Near-duplicate removal using a self-join of documents on the Jaccard similarity of their word shingles.

Identical shingle sets are deduplicated first. The Chosen Path algorithm then uses compact sketches to group the sets
into candidate neighbourhoods, and only texts in a neighbourhood are re-read for exact comparison.
"""

from __future__ import annotations

from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from lanetally.llm.chosen_paths import SMALL_BUCKET_SIZE, PathParams, find_candidates
from lanetally.llm.columns import with_struct_fields
from lanetally.llm.exact_links import BLOCK_SHINGLES, find_exact_links
from lanetally.llm.shingles import SHINGLE_WORDS, fingerprints, compute_shingle_sets
from lanetally.llm.words import shard_udf
from lanetally.operators.components import connected_components
from lanetally.operators.lookup import LookupTable
from lanetally.runtime import materialize_coalesced

THRESHOLD = 0.8
RECALL = 0.999


def compute_jaccard_classes(
    documents: DataFrame,
    *,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = RECALL,
    small_bucket: int = SMALL_BUCKET_SIZE,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``class_id``, ``n_links`` and ``class_size`` for each row.

    Two rows are linked if the Jaccard similarity of their full ``text`` shingles is at least ``threshold``. ``n_links``
    counts a row's matches, including exact duplicates. A class is a connected component, identified by its lowest
    ``doc_id``. There are no false positives. A pair exactly at the threshold is found with probability at least
    ``recall``, and more similar pairs with much higher probability. A very long text needs up to 14 times its size in
    memory during shingling, and eight bytes per word during comparison.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A text with fewer than
    ``shingle_words`` words only matches texts with the same words, and a text with no words only matches the same
    characters. Null and blank texts are duplicates of each other, as are repeated rows. Rows with a null ``doc_id``
    are dropped.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the recall between 0 and 1"
        )
    texts = documents.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    texts = texts.withColumn("version", xxhash64("text"))
    sketch_udf = shard_udf(
        partial(fingerprints, shingle_words), "digest binary, size long, sketch binary"
    )
    sketches, _ = materialize_coalesced(
        with_struct_fields(texts, sketch_udf("text")).drop("text")
    )
    first_row_aggs = F.min("doc_id").alias("doc_id"), min_by("version", "doc_id").alias(
        "version"
    )
    deduplicated = sketches.groupBy("digest", "size", "sketch").agg(
        count("*").alias("copies"), *first_row_aggs
    )
    unique_sets, _ = materialize_coalesced(
        deduplicated.withColumn("id", monotonically_increasing_id())
    )

    candidates = find_candidates(
        unique_sets, PathParams(threshold, recall), small_bucket
    )
    neighbourhoods = connected_components(candidates.edges).toDF("id", "neighbourhood")
    members = _with_shingles(
        unique_sets.drop("digest", "sketch").join(neighbourhoods, "id"),
        texts,
        shingle_words,
    )
    links, _ = materialize_coalesced(
        find_exact_links(members, candidates, threshold, block_shingles)
    )

    class_lookup = LookupTable(_assign_classes(unique_sets, links))
    assigned = class_lookup.join(
        sketches.select("doc_id", "digest"), ["digest"], "left", spread_by="doc_id"
    )
    defaults = {"class_id": col("doc_id"), "n_links": lit(0), "class_size": lit(1)}
    return assigned.select(
        "doc_id",
        *(coalesce(name, default).alias(name) for name, default in defaults.items()),
    )


def drop_near_duplicates(documents: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each class from ``compute_jaccard_classes``, with all its columns.

    Rows with a null ``doc_id`` were not compared and are kept. Rows with the same id and text are deduplicated. Only
    rows whose id may be dropped or duplicated are shuffled.
    """
    is_canonical = bool_or(col("doc_id") == col("class_id")).alias("stays")
    id_stats = classes.groupBy("doc_id").agg(is_canonical, count("*").alias("rows"))
    affected_ids = LookupTable(
        id_stats.where(~col("stays") | (col("rows") > 1)).drop("rows")
    )
    rows = documents.select(col("doc_id").cast("long"), struct("*").alias("row"))
    candidates, unaffected = affected_ids.sieve(
        rows.dropna(subset="doc_id"), ["doc_id"]
    )
    retained = candidates.join(
        affected_ids.hinted.where(~col("stays")), "doc_id", "left_anti"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", xxhash64("row.text")).orderBy("doc_id")
    )
    deduplicated = (
        retained.union(rows.where(col("doc_id").isNull()))
        .withColumn("place", row_number)
        .where(col("place") == 1)
    )
    return unaffected.union(deduplicated.drop("place")).select("row.*")


def _assign_classes(unique_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return the class and link count of each shingle set with exact or near duplicates, keyed by ``digest``."""
    components = connected_components(
        links.select(col("hub").alias("a"), col("id").alias("b"))
    )
    dfs = (
        unique_sets.select("id", "digest", "doc_id", "copies"),
        links.drop("hub"),
        components.toDF("id", "component"),
    )
    set_stats = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        .groupBy("id")
        .agg(
            *(F.max(name).alias(name) for name in ("digest", "doc_id", "copies")),
            coalesce(F.max("component"), col("id")).alias("component"),
            (coalesce(F.sum("links"), lit(0)) + F.max("copies") - 1).alias("n_links"),
        )
    )
    linked, _ = materialize_coalesced(set_stats.where(col("n_links") > 0))
    classes = linked.groupBy("component").agg(
        F.min("doc_id").alias("class_id"), F.sum("copies").alias("class_size")
    )
    return (
        LookupTable(classes)
        .join(linked, ["component"])
        .select("digest", "class_id", "n_links", "class_size")
    )


def _with_shingles(
    members: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Re-read one text per set and add its shingles. ``version`` distinguishes texts that share a ``doc_id``."""
    lookup = LookupTable(members)
    join_keys = ["doc_id", "version"]
    member_texts = (
        lookup.sieve(texts, ["doc_id"])[0]
        .join(lookup.hinted, join_keys)
        .dropDuplicates(join_keys)
    )
    shingles = shard_udf(partial(_serialize_shingle_sets, shingle_words), "binary")(
        "text"
    )
    return materialize_coalesced(
        member_texts.select(
            "id", "neighbourhood", "copies", "size", shingles.alias("shingles")
        )
    )[0]


def _serialize_shingle_sets(width: int, shard: pa.Array) -> pa.Array:
    return pa.array(map(bytes, compute_shingle_sets(shard, width)), pa.binary())
