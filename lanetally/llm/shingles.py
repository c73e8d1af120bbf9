"""Hashed word shingle sets and their MinHash sketches."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

from lanetally.llm.words import (
    ALPHANUMERIC_BYTES,
    TokenizedShard,
    mix64,
    sizes_to_offsets,
    build_struct_array,
    rolling_hashes,
)

SHINGLE_WORDS = 5

# Number of MinHash values per sketch. Each uses its own hash function and is truncated to two bytes.
SKETCH_TOKENS = 128
TOKEN_BYTES = 2


def compute_shingle_sets(shard: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than ``width`` words yields one shingle. A text without words yields one shingle of its
    non-whitespace characters, so no set is empty.
    """
    words = TokenizedShard(shard, ALPHANUMERIC_BYTES)
    # Pad each text with zeros so that its windows do not extend into the next text.
    window_hashes = rolling_hashes(
        np.insert(words.hashes(), np.repeat(words.first[1:], width), 0), width
    )
    shingle_sets = []
    for text_idx, n_words in enumerate(words.counts.tolist()):
        if n_words:
            start = words.first[text_idx] + text_idx * width
            shingles = np.sort(
                window_hashes[start : start + max(n_words - width + 1, 1)]
            )
            shingle_sets.append(
                shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]
            )
        else:
            shingle_sets.append(
                np.frombuffer(
                    set_digest(b"".join(shard[text_idx].as_py().split())), np.uint64, 1
                )
            )
    return shingle_sets


def set_digest(shingles: np.ndarray | bytes) -> bytes:
    return hashlib.sha256(shingles).digest()[:16]


def fingerprints(width: int, shard: pa.Array) -> pa.Array:
    """Return the ``digest``, ``size`` and MinHash ``sketch`` of each text's shingle set.

    Equal sets have equal digests. Two sketches match at each position with probability equal to the Jaccard
    similarity of their sets.
    """
    shingle_sets = compute_shingle_sets(shard, width)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    hashes = np.concatenate(shingle_sets).astype(np.uint32)
    starts = sizes_to_offsets(sizes)[:-1]
    multipliers = (
        mix64(np.arange(1, SKETCH_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    min_hashes = np.column_stack(
        [np.minimum.reduceat(hashes * multiplier, starts) for multiplier in multipliers]
    )
    return build_struct_array(
        digest=pa.array(map(set_digest, shingle_sets), pa.binary()),
        size=sizes,
        sketch=pa.array(map(bytes, min_hashes.astype(np.uint16)), pa.binary()),
    )
