"""Detect benchmark text in training documents so that it can be removed before training.

Each task builds an FM-index over one shard of its documents at a time and searches it for the benchmark's n-grams.
The documents are not shuffled, and words are matched exactly.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from lanetally.llm.columns import indices, let, with_struct_fields
from lanetally.llm.fm_index import ABSENT, PADDING, FmIndex
from lanetally.llm.words import (
    ALPHANUMERIC_BYTES,
    SHARD_BYTES,
    TokenizedShard,
    build_list_array,
    sizes_to_offsets,
    build_struct_array,
    runs,
    shard_udf,
    expand_run_indices,
)
from lanetally.runtime import materialize, materialize_with_metrics

WINDOW_WORDS = 10

# Bytes of benchmark text that a task searches for at once.
BLOCK_BYTES = 8 << 20
# Maximum bytes of benchmark text per broadcast. Encoded as word ids, it uses about as much memory in each worker.
BROADCAST_BYTES = 256 << 20

_SPANS_DDL = "array<struct<first_word long, end_word long, start long, end long>>"
_DOCUMENT_END, _FIRST_WORD = 1, 2


class _BenchmarkBlock(NamedTuple):
    """A batch of benchmark items. ``words`` holds indices into ``vocabulary``; item ``i`` starts at ``first[i]``."""

    vocabulary: pa.Array
    words: np.ndarray
    first: np.ndarray
    item_ids: pa.Array


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Flag the words in each row's ``text`` that match a window of a ``benchmark`` item (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased; null text has no words. A
    window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Adds or replaces:

    - ``n_words``, ``n_hit`` (the number of flagged words) and ``contaminated``
    - ``spans``: the sorted, merged runs of flagged words, as word offsets (``first_word``, ``end_word``) and code
      point offsets (``start``, ``end``), zero-based and end-exclusive
    - ``items``: the distinct ids of the matched items, sorted as strings. An item with a null id only flags words.

    Each shard is indexed once and searched for every benchmark block, so increase ``shard_bytes`` for a large
    benchmark. The benchmark's size is computed first, and every ``broadcast_bytes`` of it requires one pass over the
    documents. A very long text gets its own shard and uses up to 14 times its size in memory. Rows are processed
    independently, so duplicate rows get identical results.
    """
    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).dropna(subset="text")
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    items, metrics = materialize_with_metrics(items.distinct(), size=F.sum(item_bytes))
    num_passes = -(-(metrics["size"] or 1) // broadcast_bytes)
    result = documents.withColumns(
        {"spans": array().cast(_SPANS_DDL), "items": array().cast("array<string>")}
    )
    for pass_idx in range(num_passes):
        pass_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_passes)) == pass_idx
        ).toArrow()
        block_bounds = list(
            runs(pc.binary_length(pass_items["text"]).to_numpy(), block_bytes)
        ) or [(0, 0)]
        # Broadcasts pickle classes by name, so use plain tuples to avoid needing this package on the executors.
        blocks = [
            tuple(_build_benchmark_block(pass_items[start:stop]))
            for start, stop in block_bounds
        ]
        search = partial(
            _search_shard,
            documents.sparkSession.sparkContext.broadcast(blocks),
            window_words,
        )
        hits = shard_udf(
            search,
            f"n_words long, spans {_SPANS_DDL}, items array<string>",
            shard_bytes,
        )("text")
        result = with_struct_fields(
            materialize(result) if pass_idx else result,
            let(hits, _merge_with_previous_hits),
        )
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda total, span: total + span.end_word - span.first_word,
    )
    return result.withColumns({"n_hit": n_hit, "contaminated": size("spans") > 0})


def replace_contaminated_spans(replacement: str = "\n") -> Column:
    """Return ``text`` with each of the ``spans`` from ``find_contamination`` replaced. Null text stays null."""

    def get_clean_segment(index: Column) -> Column:
        start = coalesce(get("spans", index - 1).end, lit(0))
        end = coalesce(get("spans", index).start, F.length("text"))
        return substring("text", start + 1, end - start)

    segments = transform(indices(0, size("spans") + 1), get_clean_segment)
    return when(size("spans") > 0, array_join(segments, replacement)).otherwise(
        col("text")
    )


def _merge_with_previous_hits(hits: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField("end_word", greatest(last.end_word, span.end_word))
        extended = extended.withField("end", greatest(last.end, span.end))
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        return when(span.first_word <= last.end_word, merged).otherwise(
            array_append(acc, span)
        )

    merged_spans = aggregate(
        sort_array(concat("spans", hits.spans)), array().cast(_SPANS_DDL), merge_span
    )
    spans = when(size("spans") > 0, merged_spans).otherwise(hits.spans)
    items = sort_array(array_compact(array_union("items", hits["items"])))
    return struct(
        hits.n_words.alias("n_words"), spans.alias("spans"), items.alias("items")
    )


def _build_benchmark_block(items: pa.Table) -> _BenchmarkBlock:
    words = TokenizedShard(
        items["text"].combine_chunks().cast(pa.large_binary()), ALPHANUMERIC_BYTES
    )
    encoded = words.strings().dictionary_encode()
    item_ids = pa.array(items["item_id"].to_pylist(), pa.string())
    return _BenchmarkBlock(
        encoded.dictionary, encoded.indices.to_numpy(), words.first, item_ids
    )


def _search_shard(
    blocks: Broadcast[list[tuple]], width: int, shard: pa.Array
) -> pa.Array:
    words = TokenizedShard(shard, ALPHANUMERIC_BYTES)
    encoded = words.strings().dictionary_encode()
    index = FmIndex(
        np.insert(
            encoded.indices.to_numpy() + _FIRST_WORD, words.first[1:], _DOCUMENT_END
        )
    )

    occurrences, matched_docs, item_ids = [], [], []
    for block in map(_BenchmarkBlock._make, blocks.value):
        item_idx, phrases = _get_candidate_windows(block, width, encoded.dictionary)
        matched_rows, ranges = index.search_backward(phrases)
        # Identical windows have the same suffix range, so deduplicate them and locate each only once.
        window_keys = np.vstack(
            [ranges, (phrases[matched_rows] != PADDING).sum(axis=1)]
        )
        unique_windows, inverse = np.unique(window_keys, axis=1, return_inverse=True)
        window_idx, position = index.locate(unique_windows[:2])
        doc_idx = (
            np.searchsorted(
                words.first + np.arange(len(words.first)), position, "right"
            )
            - 1
        )
        occurrences.append(
            [
                doc_idx,
                position - doc_idx,
                position - doc_idx + unique_windows[2][window_idx],
            ]
        )

        item_window_idx, item_idx = _deduplicate_pairs(inverse, item_idx[matched_rows])
        doc_idx, window_idx = _deduplicate_pairs(doc_idx, window_idx)
        window_items = build_list_array(
            item_window_idx, pa.array(item_idx), unique_windows.shape[1]
        ).take(window_idx)
        doc_idx, item_idx = _deduplicate_pairs(
            doc_idx[window_items.value_parent_indices().to_numpy()],
            window_items.flatten().to_numpy(),
        )
        matched_docs.append(doc_idx)
        item_ids.append(block.item_ids.take(item_idx))

    order = np.argsort(doc_idx := np.concatenate(matched_docs))
    return build_struct_array(
        n_words=words.counts,
        spans=_merge_spans(words, *np.hstack(occurrences)),
        items=build_list_array(
            doc_idx[order], pa.concat_arrays(item_ids).take(order), len(shard)
        ),
    )


def _get_candidate_windows(
    block: _BenchmarkBlock, width: int, shard_vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the item index and padded row of symbols for each window whose words all occur in the shard."""
    symbols = (
        pc.add(pc.index_in(block.vocabulary, shard_vocabulary), _FIRST_WORD)
        .fill_null(ABSENT)
        .to_numpy()[block.words]
    )
    counts = np.diff(block.first)
    absent_before = sizes_to_offsets(symbols == ABSENT)
    item_idx, offset = expand_run_indices(
        np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    )
    start = block.first[item_idx] + offset
    length = np.minimum(counts[item_idx], width)
    is_candidate = absent_before[start + length] == absent_before[start]
    columns = np.arange(width)
    rows = (
        symbols.take(start[is_candidate, None] + columns, mode="clip")
        if is_candidate.any()
        else np.empty((0, width), int)
    )
    return item_idx[is_candidate], np.where(
        columns < length[is_candidate, None], rows, PADDING
    )


def _merge_spans(
    words: TokenizedShard,
    doc_idx: np.ndarray,
    first_word: np.ndarray,
    end_word: np.ndarray,
) -> pa.Array:
    """Merge overlapping or adjacent matches within each document."""
    order = np.argsort(first_word)
    doc_idx = doc_idx[order]
    first_word = first_word[order]
    max_end = np.maximum.accumulate(end_word[order])
    is_span_start = np.ones(len(order), bool)
    is_span_start[1:] = (first_word[1:] > max_end[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    doc_idx = doc_idx[is_span_start]
    first_word = first_word[is_span_start]
    end_word = max_end[np.roll(is_span_start, -1)]

    continuation_bytes = np.flatnonzero(
        np.frombuffer(words.data, np.uint8) & 0xC0 == 0x80
    )
    byte_offsets = np.array(
        [words.text_starts[doc_idx], words.starts[first_word], words.ends[end_word - 1]]
    )
    doc_start, start, end = byte_offsets - np.searchsorted(
        continuation_bytes, byte_offsets
    )
    word_offset = words.first[doc_idx]
    spans = build_struct_array(
        first_word=first_word - word_offset,
        end_word=end_word - word_offset,
        start=start - doc_start,
        end=end - doc_start,
    )
    return build_list_array(doc_idx, spans, len(words.counts))


def _deduplicate_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left.astype(np.int64) << 32 | right), 1 << 32)
