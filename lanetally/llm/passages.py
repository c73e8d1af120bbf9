"""Split texts into passages and extract a vocabulary-free feature vector for each."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from lanetally.llm.words import (
    SHARD_BYTES,
    NON_WHITESPACE_BYTES,
    TokenizedShard,
    mix64,
    sizes_to_offsets,
    runs,
    expand_run_indices,
    rolling_hashes,
)

PASSAGE_WORDS = 48
WORD_BUCKETS = 128

# Byte classes: lowercase, uppercase, digits, spaces, newlines, non-ASCII, one per punctuation mark, and a catch-all.
_BYTE_CLASSES = [
    *(
        chars.encode()
        for chars in (
            string.ascii_lowercase,
            string.ascii_uppercase,
            string.digits,
            " \t",
            "\n\r",
        )
    ),
    bytes(range(128, 256)),
    *(mark.encode() for mark in string.punctuation),
    bytes(range(256)),
]
_BYTE_TO_CLASS = bytes(
    next(i for i, byte_class in enumerate(_BYTE_CLASSES) if byte in byte_class)
    for byte in range(256)
)
_NUM_LENGTH_CLASSES = 8
_NUM_REPETITION_FEATURES = 3

# Feature vector layout: style features, followed by hashed term frequencies.
NUM_STYLE_FEATURES = (
    len(_BYTE_CLASSES) + _NUM_LENGTH_CLASSES + _NUM_REPETITION_FEATURES + 1
)
NUM_FEATURES = NUM_STYLE_FEATURES + WORD_BUCKETS


def extract_passage_features(shard: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage in the shard, and the passage count of each text.

    Each text is split evenly into non-overlapping passages of at most ``PASSAGE_WORDS`` words, covering every word.
    """
    words = TokenizedShard(shard, NON_WHITESPACE_BYTES)
    passage_counts = -(-words.counts // PASSAGE_WORDS)
    if not len(words):
        return np.zeros((0, NUM_FEATURES), np.float32), passage_counts
    doc_idx, passage_idx = expand_run_indices(passage_counts)
    passage_starts = (
        words.first[doc_idx]
        + passage_idx * words.counts[doc_idx] // passage_counts[doc_idx]
    )
    lengths = np.diff(passage_starts, append=len(words))

    hashes = words.hashes()
    passage_ids = np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths)
    adjacent_repeats = hashes == np.roll(hashes, 1)
    adjacent_repeats[passage_starts] = False
    trigram_repeats = _is_duplicate(
        rolling_hashes(hashes, 3) + mix64(words.owners().astype(np.uint64)),
        _get_last_word_indices(words, 2),
    )
    repeat_counts = [
        np.add.reduceat(flags, passage_starts)
        for flags in (
            adjacent_repeats,
            _is_duplicate(hashes + mix64(passage_ids)),
            trigram_repeats,
        )
    ]

    features = [
        _compute_byte_fractions(words, passage_starts, lengths),
        _compute_class_fractions(
            np.minimum((words.ends - words.starts) // 2, _NUM_LENGTH_CLASSES - 1),
            lengths,
            _NUM_LENGTH_CLASSES,
        ),
        np.column_stack(repeat_counts) / lengths[:, None],
        lengths[:, None] / PASSAGE_WORDS,
        _compute_class_fractions(
            (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64), lengths, WORD_BUCKETS
        ),
    ]
    return np.sqrt(np.hstack(features, dtype=np.float32)), passage_counts


def _compute_class_fractions(
    class_ids: np.ndarray, lengths: np.ndarray, num_classes: int
) -> np.ndarray:
    """Return the fraction of each class within consecutive segments of the given ``lengths``."""
    fractions = np.empty((len(lengths), num_classes), np.float32)
    offsets = sizes_to_offsets(lengths)
    for start, stop in runs(lengths, SHARD_BYTES):
        flat_idx = np.repeat(np.arange(stop - start) * num_classes, lengths[start:stop])
        flat_idx += class_ids[offsets[start] : offsets[stop]]
        fractions[start:stop] = np.bincount(
            flat_idx, minlength=(stop - start) * num_classes
        ).reshape(-1, num_classes)
    fractions /= np.maximum(lengths, 1)[:, None]
    return fractions


def _compute_byte_fractions(
    words: TokenizedShard, passage_starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    boundaries = np.column_stack(
        [words.starts[passage_starts], words.ends[passage_starts + lengths - 1]]
    ).ravel()
    class_ids = np.frombuffer(words.data.translate(_BYTE_TO_CLASS), np.uint8)[
        boundaries[0] : boundaries[-1]
    ]
    passages_and_gaps = _compute_class_fractions(
        class_ids, np.diff(boundaries), len(_BYTE_CLASSES)
    )
    return passages_and_gaps[::2]


def _get_last_word_indices(words: TokenizedShard, num_words: int) -> np.ndarray:
    doc_idx, offset_from_end = expand_run_indices(np.minimum(words.counts, num_words))
    return sizes_to_offsets(words.counts)[doc_idx + 1] - 1 - offset_from_end


def _is_duplicate(
    keys: np.ndarray, ignored_idx: np.ndarray | None = None
) -> np.ndarray:
    """Return a mask of duplicate keys. Each key's low bits are replaced with its index to avoid an argsort."""
    index_bits = np.uint64(len(keys).bit_length())
    packed = (keys >> index_bits << index_bits) | np.arange(len(keys), dtype=np.uint64)
    packed = np.sort(packed if ignored_idx is None else np.delete(packed, ignored_idx))
    duplicate_idx = np.flatnonzero((packed[1:] ^ packed[:-1]) >> index_bits == 0)
    mask = np.zeros(len(keys), bool)
    mask[
        packed[np.concatenate([duplicate_idx, duplicate_idx + 1])]
        & ((np.uint64(1) << index_bits) - np.uint64(1))
    ] = True
    return mask
