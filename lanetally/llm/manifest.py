"""Merkle manifest for a dataset: a root hash that identifies its exact content, and an inclusion proof for each row.

Rows are sorted into one tree per shard, and the shard subroots form the leaves of a top-level tree. Digests are
shuffled and stored instead of row contents. Ranking uses a distributed sort, so it tolerates heavily skewed shards.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    flatten,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    reverse,
    sha2,
    struct,
    when,
)

from lanetally.llm import merkle
from lanetally.operators.lookup import LookupTable
from lanetally.operators.numbering import with_row_number
from lanetally.runtime import materialize_coalesced, create_small_df
from lanetally.sources.columns import raw_column

EMPTY_ROOT = hashlib.sha256().hexdigest()


class ManifestLayout(NamedTuple):
    """The ``fields`` hashed into each leaf, the ``shard`` column, and the sort ``key`` within each shard."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    shard: str = "lang"
    fan_out: int = 8

    def leaf(self) -> Column:
        """Hash a row's fields as strings, encoding each as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""
        values = (raw_column(name).cast("string") for name in self.fields)
        length_prefixed = (
            concat(octet_length(value).cast("string"), lit(":"), value)
            for value in values
        )
        return sha2(
            concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256
        )


class Manifest:
    """A manifest's tables and ``root`` hash, loaded from ``path``.

    ``leaves`` holds each row's ``key``, ``leaf``, ``tree`` and ``rank``. ``shards`` maps each ``tree`` to its ``shard``
    and ``subroot``. ``nodes`` maps each internal ``digest`` to its ``children``, which deduplicates identical subtrees.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.root, self._height, layout_json = spark.read.parquet(
            f"{path}/root"
        ).first()
        self.layout = ManifestLayout(*json.loads(layout_json))
        self.leaves, self.shards = (
            spark.read.parquet(f"{path}/{name}") for name in ("leaves", "shards")
        )
        self.nodes = spark.read.schema(
            "digest string, children array<string>, height int"
        ).parquet(f"{path}/nodes")

    @classmethod
    def build(
        cls, df: DataFrame, path: str, layout: ManifestLayout = ManifestLayout()
    ) -> Manifest:
        """Write the manifest of ``df`` to a new directory. The root is written last, so a partial build cannot load.

        Keys and shards sort ascending with nulls first, and strings compare by UTF-8 bytes. Key ties are broken by
        leaf digest, and each duplicate row gets its own leaf. Null and empty fields hash differently, other columns
        are ignored, and text of any length is hashed in full in the JVM. An empty table's root is ``EMPTY_ROOT``.
        """
        if layout.fan_out < 2:
            raise ValueError("a node needs room for at least two children")
        spark = df.sparkSession
        rank = (col("position") - 1).alias("rank")

        def write_and_reload(name: str, table: DataFrame) -> DataFrame:
            table.write.parquet(f"{path}/{name}")
            return spark.read.schema(table.schema).parquet(f"{path}/{name}")

        # Wrap the shard in a struct to make the join null-safe.
        hashed = df.select(
            struct(raw_column(layout.shard).alias("name")),
            raw_column(layout.key),
            layout.leaf(),
        )
        hashed, _ = materialize_coalesced(hashed.toDF("shard", "key", "leaf"))
        shard_names = hashed.select(lit(0).alias("all"), "shard").distinct()
        tree_ids = LookupTable(
            with_row_number(shard_names, ["all"], ["shard"]).select(
                "shard", rank.alias("tree")
            )
        )
        ranked = with_row_number(
            tree_ids.join(hashed, ["shard"], spread_by="leaf").drop("shard"),
            ["tree"],
            ["key", "leaf"],
        )
        leaves = write_and_reload("leaves", ranked.select("key", "leaf", "tree", rank))

        shard_forest = merkle.build_forest(
            leaves.withColumnRenamed("leaf", "digest"), layout.fan_out
        )
        shard_roots = shard_forest.tops.join(tree_ids.hinted, "tree").select(
            "tree", "shard.name", "height", "digest"
        )
        shards = write_and_reload(
            "shards",
            shard_roots.toDF("tree", "shard", "height", "subroot").hint("rebalance"),
        )
        subroots = shards.select(lit(0), "tree", "subroot").toDF(
            "tree", "rank", "digest"
        )
        root_tree = merkle.build_forest(subroots, layout.fan_out)

        shard_forest.nodes.union(root_tree.nodes).distinct().write.partitionBy(
            "height"
        ).parquet(f"{path}/nodes")
        root, height = root_tree.tops.select("digest", "height").first() or (
            EMPTY_ROOT,
            0,
        )
        root_df = create_small_df(
            spark,
            [(root, height, json.dumps(layout))],
            "root string, height int, layout string",
        )
        root_df.write.parquet(f"{path}/root")
        return cls(spark, path)

    def proofs(self, requests: DataFrame) -> DataFrame:
        """Add the ``subroot``, ``leaf`` and ``proof`` to each request (``tree``, ``rank``) by traversing from the root.

        A proof has one step per level, ordered from leaf to root. Each step holds the siblings of the node on the path
        and that node's index (``place``) among them. Requests must be rows of ``leaves``.
        """
        fan_out = self.layout.fan_out
        spark = requests.sparkSession
        root_df = create_small_df(
            spark, [(0, self._height, self.root)], "tree int, height int, digest string"
        )
        root_tree = merkle.MerkleForest(
            self.nodes, root_df.withColumn("path", array().cast(merkle.PATH_DDL))
        )
        shards = self.shards.select(lit(0), "tree", "height").toDF(
            "tree", "rank", "below"
        )
        subroots = merkle.trace_paths(root_tree, shards, fan_out).select(
            "rank", "below", "digest", "path"
        )
        shard_forest = merkle.MerkleForest(
            self.nodes,
            materialize_coalesced(subroots.toDF("tree", "height", "digest", "path"))[0],
        )

        subroot_lookup = LookupTable(
            shard_forest.tops.select("tree", col("digest").alias("subroot"))
        )
        passthrough = struct(
            *(
                raw_column(name)
                for name in requests.drop("subroot", "leaf", "proof").columns
            )
        ).alias("own")
        with_subroots = subroot_lookup.join(
            requests.select(col("tree").cast("long"), "rank", passthrough),
            ["tree"],
            spread_by="rank",
        )
        traced = merkle.trace_paths(shard_forest, with_subroots, fan_out)
        return traced.select(
            "own.*",
            "subroot",
            col("digest").alias("leaf"),
            reverse("path").alias("proof"),
        )

    def verify(self, df: DataFrame) -> DataFrame:
        """Verify arbitrary rows against the root hash, without needing the rest of the dataset.

        Returns each row's key, the manifest's ``leaf``, ``subroot``, ``root`` and ``proof`` for that key, the
        ``folded_root`` recomputed from the row and that proof, and a ``verified`` flag. If a key has several leaves,
        the first with a matching digest is used, falling back to the key's first leaf. A row whose key is not in the
        manifest gets nulls and fails verification.
        """
        key = raw_column(self.layout.key).cast(self.leaves.schema["key"].dataType)
        hashed = df.select(key, self.layout.leaf(), monotonically_increasing_id()).toDF(
            "key", "leaf", "id"
        )
        first_position = F.min(struct("tree", "rank")).alias("place")
        by_leaf = LookupTable(self.leaves.groupBy("key", "leaf").agg(first_position))
        leaf_matches, _ = materialize_coalesced(
            by_leaf.join(materialize_coalesced(hashed)[0], ["key", "leaf"], "left")
        )
        by_key = LookupTable(self.leaves.groupBy("key").agg(first_position))
        key_matches = by_key.join(
            leaf_matches.where(col("place").isNull()).drop("place"), ["key"], "left"
        )
        located = leaf_matches.where(col("place").isNotNull()).unionByName(key_matches)
        located, _ = materialize_coalesced(
            located.select("key", col("leaf").alias("shown"), "place.*")
        )

        in_manifest = col("tree").isNotNull()
        with_proofs = self.proofs(located.where(in_manifest)).unionByName(
            located.where(~in_manifest), allowMissingColumns=True
        )
        with_roots = with_proofs.withColumns(
            {
                "root": lit(self.root),
                "folded_root": merkle.compute_root_from_proof("shown", "proof"),
            }
        )
        verified = col("folded_root").eqNullSafe(col("root")).alias("verified")
        result_cols = "leaf", "subroot", "root", "proof", "folded_root", verified
        return with_roots.select(col("key").alias(self.layout.key), *result_cols)

    def differences(self, df: DataFrame) -> DataFrame:
        """Return the keys where ``df`` differs from the full dataset. Proofs cannot detect missing or duplicated rows.

        ``n_missing`` counts a key's rows found only in the manifest, and ``n_extra`` those found only in ``df``,
        including duplicates. ``change`` is ``missing``, ``extra``, or ``changed`` if both apply. The result is empty
        if and only if ``df`` would produce the same root. Null is a valid key, and row contents are never shuffled.
        """
        key = raw_column(self.layout.key).cast(self.leaves.schema["key"].dataType)
        hashed = df.select(key, self.layout.leaf(), lit(1))
        combined = self.leaves.select("key", "leaf", lit(-1).alias("surplus")).union(
            hashed
        )
        surplus = col("surplus")
        mismatches = (
            combined.groupBy("key", "leaf")
            .agg(F.sum(surplus).alias("surplus"))
            .where(surplus != 0)
        )
        missing, extra = (
            F.sum(greatest(delta, lit(0))) for delta in (-surplus, surplus)
        )
        change = (
            when(extra == 0, "missing").when(missing == 0, "extra").otherwise("changed")
        )
        by_key = mismatches.groupBy(col("key").alias(self.layout.key))
        return by_key.agg(
            change.alias("change"), missing.alias("n_missing"), extra.alias("n_extra")
        )


def proof_digest(proof: str = "proof") -> Column:
    """Hash a proof's sibling digests, in order, into a compact fingerprint."""
    return merkle.combine_digests(flatten(col(proof).siblings))
