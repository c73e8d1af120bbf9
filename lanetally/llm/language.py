"""Language identification with hyperdimensional letter profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random sign vector. A trigram is encoded by rotating each letter's vector by its position and
multiplying them elementwise (binding). A text is the sum of its trigrams (bundling), and a language is the sum of its
texts. The model is therefore one vector per language, regardless of corpus or alphabet size.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from lanetally.llm.columns import with_struct_fields
from lanetally.llm.words import sizes_to_offsets, build_struct_array, shard_udf, shards
from lanetally.runtime import collect_bounded

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 5_000

# Texts per batch: small enough that trigram keys fit in 63 bits and the vectors take only a few megabytes.
_TEXT_BATCH_SIZE = 512
# Trigrams are counted in chunks of this many characters to bound the sort size for very long texts.
_CHARACTERS_AT_ONCE = 1 << 21
# Unit vectors are summed in fixed point so that the model does not depend on summation order.
_FIXED_POINT_SCALE = 1 << 20
# Maximum number of bits that can be summed in a uint8 without overflow.
_ROW_BATCH_SIZE = 255


@dataclass(frozen=True)
class LanguageProfiles:
    """One L2-normalized prototype vector per language, sorted by language name."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, dimensions: int = DIMENSIONS
    ) -> LanguageProfiles:
        """Fit one prototype per ``lang`` by summing ``text`` profiles, weighting rows equally regardless of length.

        Rows with a null language or no letters are skipped. Each task emits only one partial sum per language.
        """
        if dimensions <= 0 or dimensions % 64:
            raise ValueError("dimensions must be a multiple of 64")
        examples = documents.select(
            col("text").cast("string"), col("lang").cast("string")
        ).dropna(subset="lang")
        partial_sums = examples.mapInArrow(
            partial(_sum_profiles_by_language, dimensions),
            "lang string, total array<long>",
        )
        exploded = partial_sums.select(
            "lang", posexplode("total").alias("dimension", "total")
        )
        totals = exploded.groupBy("lang", "dimension").agg(
            F.sum("total").alias("total")
        )
        vectors = totals.groupBy("lang").agg(
            sort_array(collect_list(struct("dimension", "total"))).total
        )
        rows = sorted(collect_bounded(vectors, MAX_LANGUAGES, "languages"))
        prototypes = np.array([total for _, total in rows], np.float64).reshape(
            len(rows), dimensions
        )
        return cls(tuple(language for language, _ in rows), _l2_normalize(prototypes))

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add or replace ``lang_pred``, the language most similar to the full ``text``, without a shuffle.

        ``score`` is the cosine similarity to that language's prototype, floored at 0. Ties are broken by language name.
        Null texts and texts with no letters get ``und`` with a score of 0, as do all texts if the model has no
        languages. Duplicate rows get identical results. A very long text needs up to 14 times its size in task memory.
        """
        predict = partial(_predict_nearest_language, self.languages, self.prototypes)
        return with_struct_fields(
            documents, shard_udf(predict, "lang_pred string, score double")("text")
        )


def compute_text_profiles(texts: list[bytes], dimensions: int) -> np.ndarray:
    """Return the L2-normalized profile of each text, or a zero vector for a text with no letters.

    A trigram's weight grows by one each time its count doubles, so that repeated words do not dominate the profile.
    """
    alphabet, keys, counts = _count_trigrams(texts)
    alphabet_size = len(alphabet)
    text_ids, trigrams = np.divmod(keys, alphabet_size**3)
    trigrams, trigram_ids = np.unique(trigrams, return_inverse=True)

    # A set bit encodes a negative sign, so XOR is equivalent to multiplication.
    letter_hashes = b"".join(
        hashlib.shake_128(letter.encode()).digest(dimensions // 8)
        for letter in alphabet
    )
    signs = np.frombuffer(letter_hashes, np.uint8).reshape(alphabet_size, -1)
    first, second, third = np.unravel_index(trigrams, (alphabet_size,) * 3)
    trigram_vectors = (
        np.roll(signs, 2, axis=1)[first]
        ^ np.roll(signs, 1, axis=1)[second]
        ^ signs[third]
    )

    weights = np.frexp(counts)[1]
    rows_by_text = np.split(
        np.repeat(trigram_ids, weights),
        sizes_to_offsets(weights)[np.searchsorted(text_ids, range(1, len(texts)))],
    )
    is_letter = np.array([letter.isalpha() for letter in alphabet])
    profiles = np.zeros((len(texts), dimensions))
    for text_id in np.unique(text_ids[is_letter[second[trigram_ids]]]):
        rows = rows_by_text[text_id]
        n_negative = np.zeros(dimensions, np.int32)
        for start in range(0, len(rows), _ROW_BATCH_SIZE):
            n_negative += np.unpackbits(
                trigram_vectors[rows[start : start + _ROW_BATCH_SIZE]], axis=1
            ).sum(axis=0, dtype=np.uint8)
        profiles[text_id] = len(rows) - 2 * n_negative
    return _l2_normalize(profiles)


def _count_trigrams(texts: list[bytes]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the lowercase alphabet in use, and the keys and per-text counts of trigrams centered on a letter.

    Each key encodes the text index and three letter ids as digits in base ``len(alphabet)``. Non-letters have id 0.
    """
    padded = [f" {text.decode(errors='replace').lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    offsets = sizes_to_offsets(list(map(len, padded)))
    letter_ids = np.zeros(code_points.max() + 1, np.int64)
    letter_ids[code_points] = 1
    letter_codes = [
        code
        for code in np.flatnonzero(letter_ids)
        if unicodedata.category(chr(code))[0] in "LM"
    ]
    base, letter_ids[:] = len(letter_codes) + 1, 0
    letter_ids[letter_codes] = np.arange(1, base)

    def count_chunk(start: int) -> tuple[np.ndarray, np.ndarray]:
        letters = letter_ids[code_points[start : start + _CHARACTERS_AT_ONCE + 2]]
        text_ids = np.repeat(
            np.arange(len(texts)), np.diff(offsets.clip(start, start + len(letters)))
        )
        keys = (
            (text_ids[1:-1] * base + letters[:-2]) * base + letters[1:-1]
        ) * base + letters[2:]
        return np.unique(keys[letters[1:-1] != 0], return_counts=True)

    return [" ", *map(chr, letter_codes)], *reduce(
        _merge_counts, map(count_chunk, range(0, len(code_points), _CHARACTERS_AT_ONCE))
    )


def _merge_counts(
    *tallies: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*tallies))
    keys, inverse = np.unique(keys, return_inverse=True)
    return keys, np.bincount(inverse, counts)


def _iter_profile_batches(shard: pa.Array, dimensions: int) -> Iterator[np.ndarray]:
    for start in range(0, len(shard), _TEXT_BATCH_SIZE):
        yield compute_text_profiles(
            shard[start : start + _TEXT_BATCH_SIZE].to_pylist(), dimensions
        )


def _sum_profiles_by_language(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        profiles = (
            row
            for shard in shards(batch["text"])
            for block in _iter_profile_batches(shard, dimensions)
            for row in block
        )
        for language, profile in zip(batch["lang"].to_pylist(), profiles, strict=True):
            if profile.any():
                sums[language] = sums.get(language, 0) + np.rint(
                    profile * _FIXED_POINT_SCALE
                ).astype(np.int64)
        if len(sums) > MAX_LANGUAGES:
            raise ValueError(f"expected at most {MAX_LANGUAGES} languages")
    if sums:
        yield pa.record_batch({"lang": list(sums), "total": list(sums.values())})


def _predict_nearest_language(
    languages: tuple[str, ...], prototypes: np.ndarray, shard: pa.Array
) -> pa.Array:
    label_indices, scores = [], []
    for profiles in _iter_profile_batches(shard, prototypes.shape[1]):
        # The last column is a sentinel for UNDETERMINED, selected exactly when there are no letters or no prototypes.
        similarities = np.column_stack(
            [profiles @ prototypes.T, np.where(profiles.any(axis=1), -2, 2)]
        )
        label_indices.append(similarities.argmax(axis=1))
        scores.append(similarities[:, :-1].max(axis=1, initial=0).round(9))
    labels = pa.array([*languages, UNDETERMINED])
    return build_struct_array(
        lang_pred=labels.take(np.concatenate(label_indices)),
        score=np.concatenate(scores),
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
