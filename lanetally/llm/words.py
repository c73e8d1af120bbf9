"""Vectorized sharding and word tokenization of Arrow text batches, without creating a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

# Limits intermediate arrays to tens of megabytes, regardless of Spark's batch size.
SHARD_BYTES = 1 << 20

# Word alphabets: everything except ASCII whitespace, or ASCII letters and digits plus all non-ASCII bytes.
NON_WHITESPACE_BYTES = bytes(byte for byte in range(256) if byte not in b" \t\n\v\f\r")
ALPHANUMERIC_BYTES = (string.digits + string.ascii_letters).encode() + bytes(
    range(128, 256)
)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def shard_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    shard_bytes: int = SHARD_BYTES,
) -> Callable:
    """Create an Arrow UDF from ``func``, which takes one shard of texts and returns one value per text."""

    def map_shards(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(shard) for shard in shards(texts, shard_bytes)])

    # The UDF is deterministic; the flag only stops Spark from duplicating the call into a filter on its result.
    udf = arrow_udf(map_shards, return_type).asNondeterministic()

    def apply_udf(text: Column | str) -> Column:
        return udf((col(text) if isinstance(text, str) else text).cast("string"))

    return apply_udf


def shards(texts: pa.Array, shard_bytes: int = SHARD_BYTES) -> Iterator[pa.Array]:
    """Yield shards of consecutive whole texts as UTF-8 bytes, about ``shard_bytes`` each. Nulls become empty."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    for start, stop in runs(lengths + 1, shard_bytes):
        yield texts[start:stop].cast(pa.large_binary()).fill_null(b"")


def runs(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` ranges whose sizes sum to at most ``limit``. An oversized item gets its own range."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, stop
        start = stop


class TokenizedShard:
    """The words of one shard, stored as byte ranges into ``data``, where a newline precedes and follows each text.

    Text ``i`` starts at byte ``text_starts[i]`` and contains words ``first[i]`` to ``first[i + 1]`` (exclusive).
    """

    def __init__(self, shard: pa.Array, alphabet: bytes):
        self.data = b"\n".join([b"", *shard.to_pylist(), b""])
        self.text_starts = 1 + sizes_to_offsets(pc.binary_length(shard).to_numpy() + 1)
        self._gaps = bytes(range(256)).translate(None, alphabet)
        is_word_byte = np.frombuffer(
            self.data.translate(bytes(byte in alphabet for byte in range(256))), bool
        )
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self) -> pa.Array:
        """Return the words with ASCII letters lowercased."""
        buffers = sizes_to_offsets(
            self.ends - self.starts
        ), self.data.lower().translate(None, self._gaps)
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word with ASCII letters lowercased, computed in eight-byte chunks."""
        padded = self.data.lower() + bytes(8)
        chunks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        masks = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)
        lengths = self.ends - self.starts
        hashes = mix64(
            chunks[self.starts] & masks[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        word_idx, chunk_idx = expand_run_indices((lengths[long_words] - 1) // 8)
        word_idx = long_words[word_idx]
        offsets = 8 * (chunk_idx + 1)
        tail_chunks = (
            chunks[self.starts[word_idx] + offsets]
            & masks[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(tail_chunks + offsets.astype(np.uint64) * _GOLDEN_RATIO),
        )
        return hashes


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` values starting at each position, truncated at the end of the array."""
    combined = hashes.copy()
    for step in range(1, width):
        combined[:-step] *= _GOLDEN_RATIO
        combined[:-step] += hashes[step:]
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_run_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the run index and the position within that run for every item of consecutive runs."""
    run_idx = np.repeat(np.arange(len(sizes)), sizes)
    return run_idx, np.arange(len(run_idx)) - sizes_to_offsets(sizes)[run_idx]


def build_list_array(
    row_indices: np.ndarray, values: pa.Array, n_rows: int
) -> pa.Array:
    """Group ``values`` into one list for each of ``n_rows`` rows. The values must be sorted by row index."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(row_indices, minlength=n_rows)).astype(np.int32),
        values,
    )


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
