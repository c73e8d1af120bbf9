import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from lanetally.llm.words import (
    ALPHANUMERIC_BYTES,
    NON_WHITESPACE_BYTES,
    TokenizedShard,
    shards,
)

TEXTS = st.lists(
    st.none() | st.text("aAbZ9_. \t\n\x00é\U0001f600", max_size=40),
    min_size=1,
    max_size=8,
)
PATTERNS = {
    NON_WHITESPACE_BYTES: rb"[^ \t-\r]+",
    ALPHANUMERIC_BYTES: rb"[0-9a-z\x80-\xff]+",
}


@given(TEXTS, st.sampled_from(list(PATTERNS)), st.integers(1, 100))
def test_sharded_tokenization_matches_regex(texts, alphabet, shard_bytes):
    actual = []
    for shard in shards(pa.array(["skipped", *texts], pa.string())[1:], shard_bytes):
        words = TokenizedShard(shard, alphabet)
        strings = words.strings().to_pylist()
        actual += [
            strings[start:end] for start, end in zip(words.first, words.first[1:])
        ]
        assert (
            len(set(strings))
            == len(set(words.hashes()))
            == len(set(zip(strings, words.hashes())))
        )
    assert actual == [
        re.findall(PATTERNS[alphabet], (text or "").encode().lower()) for text in texts
    ]


def test_hash_depends_on_every_byte_of_long_word():
    variants = [
        b"a" * position + b"b" + b"a" * (99 - position) for position in range(100)
    ]
    assert (
        len(set(TokenizedShard(pa.array(variants), NON_WHITESPACE_BYTES).hashes()))
        == 100
    )
