"""A byte-level BPE tokenizer read from a ``tokenizers`` JSON file.

Encoding gives the ids that ``Tokenizer.encode(text, add_special_tokens=False)``
gives: special strings inside a text become their special id. Ordinary texts go
through tiktoken, which merges the same vocabulary several times faster; texts
with a very long unbroken run go through ``tokenizers``, whose merge loop stays
near-linear there.
"""

from __future__ import annotations

import json
import re
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How byte-level BPE splits a text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
_LONG_RUN = re.compile(r"\S{1000}|\s{1000}")
# A space after a visible ASCII character always starts a new piece of the split
# above, and no special string holds a space: encoding both sides of such a
# place separately gives the ids of the whole text.
_SAFE_PLACE = re.compile(r"(?<=[!-~]) ")


def byte_of_letter() -> dict[str, int]:
    """Byte-level BPE writes every byte as a printable letter: itself, or one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = byte_of_letter()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): number
                 for token, number in spec["model"]["vocab"].items() if token not in special}
        merged = [spec["model"]["vocab"]["".join(pair if isinstance(pair, list) else pair.split(" "))]
                  for pair in spec["model"]["merges"]]
        plain = spec["pre_tokenizer"]
        if (plain["type"] != "ByteLevel" or plain["add_prefix_space"] or spec["normalizer"]
                or merged != sorted(merged)):
            raise ValueError("not a plain byte-level BPE whose ids follow the order of its merges")
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._definition = definition
        self._fast = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                       special_tokens=special)
        size = 1 + max([*ranks.values(), *special.values()])
        self.token_bytes = np.zeros(size, np.int64)  # bytes of text that each id stands for
        for token, number in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
            self.token_bytes[number] = len(token)

    def encode(self, text: str) -> np.ndarray:
        if _LONG_RUN.search(text):
            return np.array(self._library.encode(text, add_special_tokens=False).ids, np.uint32)
        return self._fast.encode_to_numpy(text, allowed_special="all")

    @cached_property
    def _plain(self) -> Tokenizer:
        library = Tokenizer.from_str(self._definition)
        library.encode_special_tokens = True
        library.no_truncation()
        library.no_padding()
        return library

    def encode_plain(self, text: str) -> list[int]:
        """The same with special strings as plain text."""
        if _LONG_RUN.search(text):
            return self._plain.encode(text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(text)

    def decode(self, ids: np.ndarray) -> str:
        return self._fast.decode_bytes(ids.tolist()).decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def byte_bpe(definition: str) -> ByteBpe:
    """The tokenizer of a definition, built once per worker."""
    return ByteBpe(definition)


def safe_pieces(text: str, size: int) -> list[str]:
    """Cuts a text into pieces of about ``size`` characters that encode independently.

    Without a safe place a piece grows until the next one.
    """
    pieces, start = [], 0
    while len(text) - start > size:
        place = _SAFE_PLACE.search(text, start + size)
        if not place:
            break
        pieces.append(text[start:place.start()])
        start = place.start()
    pieces.append(text[start:])
    return pieces
