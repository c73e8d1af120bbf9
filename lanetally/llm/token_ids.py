"""Turning texts into the ids of a tokenizer file in the JSON format of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from contextlib import suppress
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Where byte-level BPE cuts a text before it merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class TokenEncoder:
    """A tokenizer that travels with its tasks. ``path`` is a local file, by default one in ``$TOKENIZER_DIR``.

    A plain byte-level BPE is run by ``tiktoken``, which gives the same ids five times as fast.
    """

    def __init__(self, path: str | None = None):
        self._description = Path(
            path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER
        ).read_text("utf-8")

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text. No special token is added, and the name of one in the text is ordinary text."""
        if self._byte_bpe:
            # Its pattern matcher gives up on about a million spaces in a row.
            with suppress(ValueError):
                return self._byte_bpe.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._description)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _byte_bpe(self) -> tiktoken.Encoding | None:
        ranks = _extract_bpe_ranks(json.loads(self._description))
        return ranks and tiktoken.Encoding(
            "own",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )


def _extract_bpe_ranks(description: dict) -> dict[bytes, int] | None:
    """Each token's bytes and id, if the tokenizer does nothing but byte-level BPE and its ids follow its merges."""
    model = description["model"]
    cutter = description.get("pre_tokenizer") or {}
    extras = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    extras += [
        description.get("normalizer"),
        cutter.get("add_prefix_space"),
        not cutter.get("use_regex", True),
    ]
    extras += [not token["special"] for token in description.get("added_tokens", ())]
    if (model.get("type"), cutter.get("type")) != ("BPE", "ByteLevel") or any(extras):
        return None

    # Printable bytes stand for themselves, and the others take the characters from 256 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    to_byte = dict(zip(printable, printable)) | dict(
        enumerate(sorted({*range(256)} - {*printable}), start=256)
    )
    merged = [
        "".join(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]
    ids = [model["vocab"].get(token) for token in (*map(chr, to_byte), *merged)]
    if None in ids or ids[256:] != sorted(set(ids[256:])):
        return None
    return {
        token.translate(to_byte).encode("latin-1"): id_
        for token, id_ in zip((*map(chr, to_byte), *merged), ids)
    }
