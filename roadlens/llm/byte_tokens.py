"""Byte-level BPE, run by tiktoken with the ids of a tokenizers file."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
from tiktoken import Encoding
from tokenizers import Tokenizer

#: How byte-level BPE splits a text before it merges bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space of this length may overflow the stack on which tiktoken matches the pattern.
LONG_BLANKS = 1 << 17
LONG_BLANK_RUN = re.compile(r"(?<!\s)\s{%d}" % LONG_BLANKS)


def _has_long_blanks(text: str) -> bool:
    return len(text) >= LONG_BLANKS and LONG_BLANK_RUN.search(text) is not None


class ByteEncoder:
    """Encodes several times faster than the tokenizers library, which takes over where tiktoken would fail.

    The vocabulary numbers its tokens in the order of the merges, so the ids are the merge ranks.
    With ``special`` the strings of special tokens in a text become those tokens, else they are plain text.
    """

    def __init__(self, tokenizer_file: str, special: bool = True) -> None:
        with open(tokenizer_file, encoding="utf-8") as file:
            held = json.load(file)
        # The file shows bytes that are not printable as the characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
        reserved = {t["content"]: t["id"] for t in held["added_tokens"]}
        self.ranks = {bytes(byte_of[c] for c in token): i for token, i in held["model"]["vocab"].items() if token not in reserved}
        self._fast = Encoding("byte-bpe", pat_str=WORD_PATTERN, mergeable_ranks=self.ranks, special_tokens=reserved if special else {})
        self._allowed = set(reserved) if special else set()
        self._file = tokenizer_file

    def encode(self, text: str) -> list[int]:
        if _has_long_blanks(text):
            return self._slow.encode(text, add_special_tokens=False).ids
        return self._fast.encode(text, allowed_special=self._allowed, disallowed_special=())

    def encode_array(self, text: str) -> np.ndarray:
        if _has_long_blanks(text):
            return np.array(self.encode(text), dtype=np.uint32)
        return self._fast.encode_to_numpy(text, allowed_special=self._allowed, disallowed_special=())

    @property
    def _slow(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(self._file)
        tokenizer.encode_special_tokens = not self._allowed
        return tokenizer


@lru_cache(maxsize=4)
def byte_encoder(tokenizer_file: str, special: bool = True) -> ByteEncoder:
    return ByteEncoder(tokenizer_file, special)
