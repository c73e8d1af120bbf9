"""Mix sources according to target weights, where a document may belong to multiple sources.

Word counts are aggregated by membership pattern, a min-cost flow allocates each pattern's words to its sources, and
documents are sampled in seeded order. Planning shuffles sizes instead of text, bucketed so that large sources do not
cause skew. Nearly all buckets are sampled in full, so a small table of bucket ranges assigns most copies map-side.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    from_json,
    get,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from lanetally.llm.flow import Pattern, compute_capped_targets, solve_min_cost_flow
from lanetally.llm.words import (
    NON_WHITESPACE_BYTES,
    TokenizedShard,
    build_list_array,
    shard_udf,
)
from lanetally.operators.lookup import LookupTable
from lanetally.runtime import (
    collect_bounded,
    materialize,
    materialize_coalesced,
    create_small_df,
)

MAX_EPOCHS = 3
MAX_PATTERNS = 100_000
BUCKET_DOCUMENTS = 4_096

_ROW_KEY = ["id_hash", "row_hash"]


class Mixer:
    """Computes corpus word counts once, so that mixes with any weights can be planned without rereading the text.

    A row's ``size`` is the number of words in its ``text``, split on ASCII whitespace, or 0 if the text is null.
    ``sources`` is an array of source names, defaulting to the row's ``source``. Null is a valid name, but a row with a
    null or empty array has no source and is never sampled. Duplicate rows are counted separately, and a very long text
    is processed in a single task.

    The flow is solved in driver memory, with one node per distinct set of sources. ``max_patterns`` guards against
    unexpectedly high cardinality, such as ids passed as sources; raise it as far as memory allows.
    """

    def __init__(
        self,
        documents: DataFrame,
        sources: Column | None = None,
        max_patterns: int = MAX_PATTERNS,
    ):
        source_names = (array("source") if sources is None else sources).cast(
            "array<string>"
        )
        pattern = coalesce(to_json(array_sort(array_distinct(source_names))), lit("[]"))
        self._documents = documents
        self._pattern = pattern.alias("pattern")
        word_count = shard_udf(_count_words, "long")("text")
        self._rows = materialize(
            documents.select(
                "doc_id", _row_hash(), self._pattern, word_count.alias("size")
            )
        )
        totals = self._rows.groupBy("pattern").agg(
            F.sum("size").alias("size"), count("*").alias("documents")
        )
        self._patterns = sorted(
            collect_bounded(totals, max_patterns, "membership patterns")
        )

    @property
    def source_sizes(self) -> dict[str | None, int]:
        """The word count per source, sorted by name in code point order with null last."""
        sizes = Counter()
        for row in self._patterns:
            sizes.update(dict.fromkeys(_parse_pattern(row.pattern), row.size))
        return dict(
            sorted(sizes.items(), key=lambda entry: (entry[0] is None, entry[0]))
        )

    def targets(
        self,
        weights: Mapping[str | None, float],
        share: float = 1.0,
        max_epochs: int = MAX_EPOCHS,
    ) -> dict[str | None, float]:
        """Return each source's target word count for a mix ``share`` times the corpus. Unweighted sources get none."""
        return compute_capped_targets(
            self.source_sizes,
            weights,
            share * sum(row.size for row in self._patterns),
            max_epochs,
        )

    def plan(
        self,
        targets: Mapping[str | None, float],
        max_epochs: int = MAX_EPOCHS,
        seed: int = 0,
        bucket_documents: int = BUCKET_DOCUMENTS,
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``sources``, ``size``, source per copy (``drawn_for``) and words ``taken``.

        Documents are sampled whole, at most ``max_epochs`` times, and never if they have no words. Each pattern's
        contribution to a source is within half a document of its allocation, and usually within a few words. The plan
        is deterministic given the rows and seed. ``row_hash`` distinguishes different texts that share a ``doc_id``.
        """
        sampled = self._drawn(targets, max_epochs, seed, bucket_documents)
        sources = from_json("pattern", "array<string>")
        sampled_words = col("size") * size("drawn_for")
        return sampled.select(
            "doc_id",
            sources.alias("sources"),
            "size",
            "drawn_for",
            sampled_words.alias("taken"),
            "row_hash",
        )

    def mix(
        self,
        targets: Mapping[str | None, float],
        max_epochs: int = MAX_EPOCHS,
        seed: int = 0,
        bucket_documents: int = BUCKET_DOCUMENTS,
    ) -> DataFrame:
        """Return one document row per copy in the ``plan``, with its zero-based ``epoch`` and ``drawn_for`` source.

        These two columns replace any existing ones with the same names. Duplicates by ``doc_id`` and text are merged
        into one row that receives all their copies. Only duplicates and some rows of the buckets where an allocation
        ends are shuffled. Other rows stay in their input partitions, so interleaving the sources is left to packing.
        """
        sampled = self._drawn(targets, max_epochs, seed, bucket_documents).where(
            col("size") > 0
        )
        sampled = sampled.select(
            _id_hash(), "row_hash", "pattern", sort_array("drawn_for").alias("copies")
        )
        plan_df, _ = materialize_coalesced(
            self._bucketed(sampled, seed, bucket_documents)
        )
        ranges = _build_bucket_ranges(plan_df)
        overrides = _build_copy_overrides(_with_default_copies(plan_df, ranges))

        non_blank = self._documents.where(col("text").rlike(r"\S"))
        rows = non_blank.select(
            _id_hash(), _row_hash(), self._pattern, struct("*").alias("row")
        )
        rows = _with_default_copies(
            self._bucketed(rows, seed, bucket_documents), ranges
        )
        candidates, unmatched = overrides.sieve(rows, _ROW_KEY)
        row_number = F.row_number().over(
            Window.partitionBy(*_ROW_KEY).orderBy("pattern")
        )
        deduplicated = (
            candidates.withColumn("place", row_number)
            .where(col("place") == 1)
            .join(overrides.hinted, _ROW_KEY, "left")
        )
        resolved = unmatched.select("row", "usual").union(
            deduplicated.select("row", coalesce("copies", "usual"))
        )
        resolved = resolved.select(
            col("row").dropFields("epoch", "drawn_for").alias("row"), "usual"
        )
        return resolved.select("row.*", posexplode("usual").alias("epoch", "drawn_for"))

    def _bucketed(self, df: DataFrame, seed: int, bucket_documents: int) -> DataFrame:
        """Add each row's seeded hash (``draw``) and the resulting ``bucket`` within its pattern."""
        bucket_counts = [
            (row.pattern, -(-row.documents // bucket_documents))
            for row in self._patterns
        ]
        bucket_counts_df = broadcast(
            create_small_df(
                df.sparkSession, bucket_counts, "pattern string, buckets long"
            )
        )
        df = df.join(bucket_counts_df, "pattern").withColumn(
            "draw", xxhash64("row_hash", lit(seed))
        )
        return df.withColumn("bucket", pmod("draw", "buckets"))

    def _drawn(
        self,
        targets: Mapping[str | None, float],
        max_epochs: int,
        seed: int,
        bucket_documents: int,
    ) -> DataFrame:
        """Return the per-row word counts with ``drawn_for``, the sources each row is sampled for."""
        sizes = {_parse_pattern(row.pattern): row.size for row in self._patterns}
        flow = solve_min_cost_flow(
            sizes,
            {source: round(target) for source, target in targets.items()},
            max_epochs,
        )
        allocations = {
            row.pattern: (row.size, flow[_parse_pattern(row.pattern)])
            for row in self._patterns
        }

        def sample_bucket(rows: pa.Table, bucket: pa.Table) -> pa.Table:
            return _sample_bucket(allocations, rows, bucket)

        rows = self._bucketed(self._rows, seed, bucket_documents)
        start_offset = F.sum(F.sum("size")).over(
            Window.partitionBy("pattern").orderBy("bucket")
        ) - F.sum("size")
        bucket_offsets = materialize(
            rows.groupBy("pattern", "bucket")
            .agg(start_offset)
            .toDF("of", "number", "start")
        )
        schema = f"{self._rows.schema.toDDL()}, drawn_for array<string>"
        return (
            rows.groupBy("pattern", "bucket")
            .cogroup(bucket_offsets.groupBy("of", "number"))
            .applyInArrow(sample_bucket, schema)
        )


def _build_bucket_ranges(plan_df: DataFrame) -> LookupTable:
    """Build each pattern's bucket range per distinct ``copies`` value. The table scales with sources, not rows."""
    ranges = plan_df.groupBy("pattern", "copies").agg(
        F.min("bucket").alias("first"), F.max("bucket").alias("last")
    )
    return LookupTable(
        ranges.groupBy("pattern").agg(
            collect_list(struct("first", "last", "copies")).alias("ranges")
        )
    )


def _with_default_copies(df: DataFrame, ranges: LookupTable) -> DataFrame:
    """Add each row's default copies (``usual``), taken from the first range that contains its bucket."""
    matching_ranges = F.filter(
        "ranges", lambda span: col("bucket").between(span["first"], span["last"])
    )
    joined = ranges.join(df, ["pattern"], spread_by="row_hash")
    return joined.withColumn("usual", get(matching_ranges, 0)["copies"]).drop("ranges")


def _build_copy_overrides(plan_df: DataFrame) -> LookupTable:
    """Build a lookup of merged ``copies`` for rows that are duplicated or differ from their bucket's default."""
    merged_copies = sort_array(flatten(collect_list("copies"))).alias("copies")
    needs_override = ((count("*") > 1) | bool_or(col("copies") != col("usual"))).alias(
        "unusual"
    )
    return LookupTable(
        plan_df.groupBy(*_ROW_KEY)
        .agg(merged_copies, needs_override)
        .where("unusual")
        .drop("unusual")
    )


def _id_hash() -> Column:
    return xxhash64("doc_id").alias("id_hash")


def _row_hash() -> Column:
    return xxhash64("doc_id", "text").alias("row_hash")


def _parse_pattern(pattern: str) -> Pattern:
    return tuple(json.loads(pattern))


def _count_words(shard: pa.Array) -> pa.Array:
    return pa.array(TokenizedShard(shard, NON_WHITESPACE_BYTES).counts)


def _sample_bucket(
    allocations: Mapping[str, tuple[int, dict]], rows: pa.Table, bucket: pa.Table
) -> pa.Table:
    """Sample documents from one bucket of a pattern.

    The pattern's buckets occupy consecutive word offsets, repeated once per epoch, and each source is allocated a
    contiguous interval of those offsets. A bucket that falls entirely within an interval is assigned to that source.
    """
    rows = rows.sort_by("draw")
    sizes, (pattern_size, source_quotas) = (
        rows["size"].to_numpy(),
        allocations[bucket["of"][0].as_py()],
    )
    boundaries = np.cumsum([0, *source_quotas.values()])
    copies = [np.empty((0, 2), np.int64)]
    for start in range(
        bucket["start"][0].as_py(), boundaries[-1], max(pattern_size, 1)
    ):
        available, carryover = sizes > 0, 0
        for source_idx, budget in enumerate(
            np.diff(boundaries.clip(start, start + sizes.sum()))
        ):
            if budget:
                selected = _select_within_budget(
                    sizes, np.flatnonzero(available), carryover + budget
                )
                available[selected], carryover = (
                    False,
                    carryover + budget - sizes[selected].sum(),
                )
                copies.append(
                    np.column_stack([selected, np.full(len(selected), source_idx)])
                )
    row_idx, source_idx = np.concatenate(copies).T
    order = np.argsort(row_idx, kind="stable")
    drawn_for = build_list_array(
        row_idx[order],
        pa.array(list(source_quotas), pa.string()).take(source_idx[order]),
        len(rows),
    )
    return rows.select(["doc_id", "row_hash", "pattern", "size"]).append_column(
        "drawn_for", drawn_for
    )


def _select_within_budget(
    sizes: np.ndarray, candidates: np.ndarray, budget: int
) -> np.ndarray:
    """Greedily select candidates that fit, then add the smallest skipped one if that gets closer to the budget."""
    if sizes[candidates].sum() <= budget:
        return candidates
    selected, skipped = [], []
    for candidate in candidates:
        if sizes[candidate] <= budget:
            selected.append(candidate)
            budget -= sizes[candidate]
        else:
            skipped.append(candidate)
    smallest = min(skipped, key=sizes.__getitem__, default=None)
    if smallest is not None and sizes[smallest] < 2 * budget:
        selected.append(smallest)
    return np.array(selected, np.int64)
