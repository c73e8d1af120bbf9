"""Tests for token encoding and sequence packing. All texts are synthetic."""

import os
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lanetally.llm import jobs
from lanetally.llm.packing import pack_sequences
from lanetally.llm.tiers import Tiers, pack_windows, group_windows_by_step
from lanetally.llm.token_ids import DEFAULT_TOKENIZER, TokenEncoder
from lanetally.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    generate_text,
    make_texts_df,
)


@cache
def both_encoders(name=DEFAULT_TOKENIZER):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return (
        TokenEncoder(path),
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids,
    )


@settings(deadline=None)
@given(
    st.lists(
        st.text()
        | st.sampled_from(
            [" ", "\n", "'s", "'LL", " the", "12", "\xa0", "<|endoftext|>"]
        )
    )
)
def test_fast_encoder_matches_reference_tokenizer(parts):
    encoder, tokenize = both_encoders()
    assert encoder.encode("".join(parts)).tolist() == tokenize("".join(parts))


@pytest.mark.parametrize(
    ("name", "spaces"), [(DEFAULT_TOKENIZER, 1_100_000), ("word_bpe_49k.json", 2)]
)
def test_fast_encoder_falls_back_to_tokenizer_when_unsupported(name, spaces):
    encoder, tokenize = both_encoders(name)
    text = f"Some Words{' ' * spaces}apart <|endoftext|>"
    assert encoder.encode(text).tolist() == tokenize(text)


@given(
    st.lists(st.integers(1, 70) | st.sampled_from([1, 4, 8, 16, 17, 32]), max_size=200),
    st.integers(0, 3),
)
def test_packs_each_token_once_with_at_most_one_underfilled_window_and_step(
    lengths, slack
):
    tiers = Tiers((8, 16, 32), devices=2, slack=slack)
    steps = list(group_windows_by_step(pack_windows(lengths, tiers), tiers))
    windows = [window for step in steps for _, window in step]
    positions = [
        (piece.document, piece.start + n)
        for w in windows
        for piece in w.pieces
        for n in range(piece.length)
    ]
    assert sorted(positions) == [
        (document, n) for document, length in enumerate(lengths) for n in range(length)
    ]
    assert all(
        0 < sum(piece.length for piece in window.pieces) == window.used <= window.size
        for window in windows
    )
    assert sum(window.gap > slack for window in windows) <= 1 and not any(
        w.gap for w in windows if w.size < 32
    )

    assert all(len({window.size for _, window in step}) == 1 for step in steps)
    tokens = [
        [
            sum(window.size for assigned, window in step if assigned == device)
            for device in range(2)
        ]
        for step in steps
    ]
    assert len(tokens) - tokens.count([32, 32]) <= 1


def test_short_documents_backfill_long_windows_or_stay_in_their_tier():
    windows = pack_windows(
        [900] * 3 + [124] * 3 + [400, 112] * 2 + [64] * 16, Tiers(devices=1)
    )
    layouts = Counter(
        (window.size, *(piece.length for piece in window.pieces)) for window in windows
    )
    assert layouts == {
        (1024, 900, 124): 3,
        (512, 400, 112): 2,
        (256, 64, 64, 64, 64): 4,
    }
    with pytest.raises(ValueError, match="divide"):
        Tiers((300, 1024))


def test_balanced_steps_have_less_device_skew_than_random_assignment():
    rng, tiers = np.random.default_rng(0), Tiers()
    steps = list(
        group_windows_by_step(
            pack_windows(
                (rng.lognormal(5.5, 1.0, 5000) + 1).astype(int).tolist(), tiers
            ),
            tiers,
        )
    )
    costs = np.array(
        [
            [
                sum(w.cost for assigned, w in step if assigned == device)
                for device in range(8)
            ]
            for step in steps
        ]
    )
    shuffled = rng.permutation(costs.ravel()).reshape(costs.shape)
    assert {step[0][1].size for step in steps} == set(tiers.sizes)
    assert (
        costs.max(axis=1).mean() < 1.02 * costs.mean()
        and shuffled.max(axis=1).mean() > 1.5 * costs.mean()
    )


def test_sample_documents_pack_losslessly_with_low_padding_and_few_splits(
    spark, sample_tables
):
    texts, (_, tokenize) = (
        collect_ordered_by_id(
            jobs.read_table(spark, sample_tables, "documents"), "text"
        ),
        both_encoders(),
    )
    ids = [np.array([*tokenize(text), 0], "<u4") for text in texts]
    pieces = jobs.document_pieces(spark, sample_tables)
    pieces = pieces.collect()
    tokens_by_doc = Counter()
    tokens_by_sequence = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = ids[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            tokens_by_doc[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(token_ids[piece.start :][: piece.length])
        tokens_by_doc[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == tokens_by_sequence[piece.sequence_id, piece.context_size]
        tokens_by_sequence[piece.sequence_id, piece.context_size] += piece.length
    assert tokens_by_doc == dict(enumerate(map(len, ids)))
    assert all(
        tokens == size or tokens < size == 1024
        for (_, size), tokens in tokens_by_sequence.items()
    )
    assert tokens_by_sequence.total() > 0.995 * sum(
        size for _, size in tokens_by_sequence
    )
    assert len(pieces) < 1.1 * sum(-(-len(token_ids) // 1024) for token_ids in ids)


def test_edge_case_duplicate_and_long_texts_round_trip_through_packing(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 60_000)]),
        (None, "no id"),
        *[(-1, "again")] * 3000,
    ]
    sequences = pack_sequences(
        create_small_df(spark, rows, "doc_id long, text string"),
        TokenEncoder(),
        block_bytes=40_000,
    )
    actual = Counter()
    duplicates_per_block = defaultdict(int)
    for sequence in sequences.collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sequence.n_tokens
        for piece in sequence.pieces:
            actual.update(
                (piece.doc_id, piece.start + n, ids[piece.offset + n])
                for n in range(piece.length)
            )
            duplicates_per_block[sequence.sequence_id >> 32] += piece.doc_id == -1
    _, tokenize = both_encoders()
    assert actual == Counter(
        (doc_id, *indexed_token)
        for doc_id, text in rows
        for indexed_token in enumerate([*tokenize(text), 0])
    )
    assert max(duplicates_per_block.values()) < 500


def test_packing_depends_on_seed_but_not_partitioning(spark):
    def pack_and_collect(df, seed=0):
        return collect_ordered_by_id(
            pack_sequences(df, TokenEncoder(), seed=seed, block_bytes=30_000),
            "ids",
            "step_id",
            "device",
        )

    documents = make_texts_df(
        spark, [generate_text(seed % 70, 100) for seed in range(200)]
    )
    assert (
        pack_and_collect(documents.repartition(5))
        == pack_and_collect(documents)
        != pack_and_collect(documents, seed=1)
    )
