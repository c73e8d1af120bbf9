"""Detect licence notices using a positional inverted index of their rarest words.

One pass over the corpus computes the document frequency of each template word. Each template is then indexed by its
words with the highest inverse document frequency (IDF), along with their offsets. A scan looks up only those words,
keeps candidate positions where enough postings align, and verifies the key phrases there. Text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    lit,
    sort_array,
)

from lanetally.llm.columns import with_struct_fields
from lanetally.llm.license_templates import TEMPLATES, Template
from lanetally.llm.words import (
    ALPHANUMERIC_BYTES,
    TokenizedShard,
    build_list_array,
    build_struct_array,
    shard_udf,
    shards,
)

POSTINGS_PER_TEMPLATE = 12
# Position tolerance, in words, for postings and key phrases after the first. Allows for insertions such as a name.
SLACK_WORDS = 6
# Minimum weighted fraction of a template's postings that must align for a match.
MIN_SCORE = 0.6

_MATCHES_DDL = "array<struct<word long, template int, label string, score double>>"


class _Phrase(NamedTuple):
    words: np.ndarray
    offset: int


class _Postings(NamedTuple):
    """A template's indexed words, offsets and weights. The first is the anchor: its first key phrase's rarest word."""

    label: str
    words: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    key_phrases: list[_Phrase]


@dataclass(frozen=True)
class LicenseIndex:
    """The template vocabulary and per-template postings. The index size is independent of the corpus size."""

    vocabulary: pa.Array
    postings: list[_Postings]

    @classmethod
    def fit(
        cls, documents: DataFrame, templates: Sequence[Template] = TEMPLATES
    ) -> LicenseIndex:
        """Build the index, weighting template words by IDF over ``text``. An empty corpus gives uniform weights."""
        vocabulary = _tokenize(
            " ".join(template.text for template in templates)
        ).unique()
        texts = documents.select(col("text").cast("string"))
        partial_counts = texts.mapInArrow(
            partial(_count_document_frequencies, vocabulary),
            "word long, documents long",
        )
        doc_freqs = np.zeros(len(vocabulary) + 1)
        for word_id, count in partial_counts.groupBy("word").sum("documents").collect():
            doc_freqs[word_id] = count
        idf = np.log((doc_freqs[-1] + 2) / (doc_freqs[:-1] + 1))
        return cls(
            vocabulary,
            [_build_postings(template, vocabulary, idf) for template in templates],
        )

    def scan(self, documents: DataFrame) -> DataFrame:
        """Detect licence notices in the full ``text`` of each row.

        Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null text has no words.
        Adds or replaces ``n_words``, ``matches``, the matched ``labels`` and the highest ``score``. Each match holds
        the zero-based ``word`` offset of its first key phrase, its ``template`` index, ``label`` and ``score``. Rows
        with no match get empty ``matches`` and ``labels`` and a score of 0. Rows are scanned independently, so
        duplicates get identical results. A very long text needs up to 14 times its size in task memory.
        """
        scan_udf = shard_udf(
            partial(_scan_shard, self.vocabulary, self.postings),
            f"n_words long, matches {_MATCHES_DDL}",
        )
        matches = col("matches")
        max_score = coalesce(array_max(matches.score), lit(0.0))
        return with_struct_fields(documents, scan_udf("text")).withColumns(
            {"labels": format_match_labels(matches), "score": max_score}
        )


def format_match_labels(matches: Column) -> Column:
    """Return the distinct labels in ``matches`` as a sorted, comma-separated string."""
    return array_join(sort_array(array_distinct(matches.label)), ",")


def _tokenize(text: str) -> pa.Array:
    return TokenizedShard(pa.array([text.encode()]), ALPHANUMERIC_BYTES).strings()


def _encode_words(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy()


def _count_document_frequencies(
    vocabulary: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency of each vocabulary word, with the total document count in an extra last row."""
    counts = np.zeros(len(vocabulary) + 1, np.int64)
    for shard in (shard for batch in batches for shard in shards(batch["text"])):
        words = TokenizedShard(shard, ALPHANUMERIC_BYTES)
        word_ids = _encode_words(words.strings(), vocabulary)
        doc_word_keys = np.sort(
            (words.owners() * len(counts) + word_ids)[word_ids >= 0]
        )
        counts += np.bincount(
            doc_word_keys[np.diff(doc_word_keys, prepend=-1) > 0] % len(counts),
            minlength=len(counts),
        )
        counts[-1] += len(shard)
    yield pa.record_batch({"word": np.arange(len(counts)), "documents": counts})


def _build_postings(
    template: Template, vocabulary: pa.Array, idf: np.ndarray
) -> _Postings:
    word_ids = _encode_words(_tokenize(template.text), vocabulary)
    phrases = []
    for phrase in template.key_phrases or [template.text]:
        phrase_ids = _encode_words(_tokenize(phrase), vocabulary)
        offsets = [
            start
            for start in range(len(word_ids))
            if np.array_equal(word_ids[start : start + len(phrase_ids)], phrase_ids)
        ]
        if not len(phrase_ids) or not offsets:
            raise ValueError(
                f"the notice for {template.label} lacks its key phrase {phrase!r}"
            )
        phrases.append(_Phrase(phrase_ids, offsets[0]))
    anchor_offset = phrases[0].offset + idf[phrases[0].words].argmax()
    other_offsets = [
        offset
        for offset in np.argsort(-idf[word_ids], kind="stable")
        if offset != anchor_offset
    ]
    offsets = np.array([anchor_offset, *other_offsets][:POSTINGS_PER_TEMPLATE])
    weights = idf[word_ids[offsets]]
    return _Postings(
        template.label, word_ids[offsets], offsets, weights / weights.sum(), phrases
    )


class _Occurrences:
    """The positions of each indexed word within a tokenized shard."""

    def __init__(
        self, words: TokenizedShard, word_ids: np.ndarray, indexed_ids: np.ndarray
    ):
        self.first, self.numbers = words.first, word_ids
        positions = np.flatnonzero(np.isin(word_ids, indexed_ids, kind="table"))
        self.positions = positions[np.argsort(word_ids[positions], kind="stable")]
        self.bounds = np.searchsorted(
            word_ids[self.positions], np.arange(indexed_ids.max() + 2)
        )

    def of(self, word_id: int) -> np.ndarray:
        return self.positions[self.bounds[word_id] : self.bounds[word_id + 1]]

    def matches(self, notice: _Postings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document index, first key phrase offset and score of each match.

        Every match must contain the anchor word, so its occurrences are used as the candidates.
        """
        anchors = self.of(notice.words[0])
        doc_idx = np.searchsorted(self.first, anchors, "right") - 1
        origin = anchors - notice.offsets[0]
        score = np.zeros(len(anchors))
        for word_id, offset, weight in zip(
            notice.words, notice.offsets, notice.weights
        ):
            low = np.maximum(origin + offset - SLACK_WORDS, self.first[doc_idx])
            high = np.minimum(
                origin + offset + SLACK_WORDS + 1, self.first[doc_idx + 1]
            )
            score += weight * (
                np.searchsorted(self.of(word_id), low)
                < np.searchsorted(self.of(word_id), high)
            )

        hits = np.flatnonzero(score >= MIN_SCORE)
        for phrase_idx, phrase in enumerate(notice.key_phrases):
            shifts = range(-SLACK_WORDS, SLACK_WORDS + 1) if phrase_idx else [0]
            starts = origin[hits] + phrase.offset
            hits = hits[
                np.any(
                    [
                        self._stands(phrase.words, starts + shift, doc_idx[hits])
                        for shift in shifts
                    ],
                    axis=0,
                )
            ]
        return (
            doc_idx[hits],
            origin[hits] + notice.key_phrases[0].offset - self.first[doc_idx[hits]],
            score[hits].round(9),
        )

    def _stands(
        self, phrase: np.ndarray, starts: np.ndarray, doc_idx: np.ndarray
    ) -> np.ndarray:
        in_bounds = (starts >= self.first[doc_idx]) & (
            starts + len(phrase) <= self.first[doc_idx + 1]
        )
        return in_bounds & (
            self.numbers.take(starts[:, None] + np.arange(len(phrase)), mode="clip")
            == phrase
        ).all(axis=1)


def _scan_shard(
    vocabulary: pa.Array, postings: list[_Postings], shard: pa.Array
) -> pa.Array:
    words = TokenizedShard(shard, ALPHANUMERIC_BYTES)
    indexed_ids = np.concatenate([notice.words for notice in postings])
    occurrences = _Occurrences(
        words, _encode_words(words.strings(), vocabulary), indexed_ids
    )
    template_matches = [occurrences.matches(notice) for notice in postings]
    template_idx = np.repeat(
        np.arange(len(postings), dtype=np.int32),
        [len(doc_idx) for doc_idx, _, _ in template_matches],
    )
    doc_idx, word_offset, score = map(np.concatenate, zip(*template_matches))
    order = np.lexsort([template_idx, word_offset, doc_idx])
    labels = pa.array([notice.label for notice in postings]).take(template_idx[order])
    matches = build_struct_array(
        word=word_offset[order],
        template=template_idx[order],
        label=labels,
        score=score[order],
    )
    return build_struct_array(
        n_words=words.counts,
        matches=build_list_array(doc_idx[order], matches, len(shard)),
    )
