"""A BPE tokenizer with word ends, read from a ``tokenizers`` JSON file.

It gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``. Such a
tokenizer drops white space and marks the last letter of every piece of a word.
Here the mark is a zero byte after the piece, so that tiktoken, which merges the
same vocabulary several times faster, joins it to that letter first. Texts with
special strings, zero bytes or very long words go through ``tokenizers``.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from closingbell.llm.byte_bpe import byte_of_letter

LONG = 1_000  # characters of a piece that tiktoken is too slow for


class WordBpe:
    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, letters = spec["model"], byte_of_letter()
        end = model["end_of_word_suffix"]
        special = [token["content"] for token in spec["added_tokens"]]
        self._rare = regex.compile("|".join(map(regex.escape, ["\0", *special])))
        merged = [model["vocab"]["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
        split, plain = spec["pre_tokenizer"]["pretokenizers"]
        if not end or merged != sorted(merged) or plain["type"] != "ByteLevel" or split["behavior"] != "Removed":
            raise ValueError("not a BPE with word ends whose ids follow the order of its merges")
        ranks = {bytes(letters[c] for c in token.removesuffix(end)) + b"\0" * token.endswith(end): number
                 for token, number in model["vocab"].items() if token not in special}
        self._piece = regex.compile(split["pattern"]["Regex"])
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._normalizer = self._library.normalizer  # composes letters and lower-cases them
        self._fast = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if not self._rare.search(text):
            # Python writes a capital sigma at the end of a word in another way; all else is the same.
            simple = text.isascii() or ("\u03a3" not in text and unicodedata.is_normalized("NFC", text))
            plain = text.lower() if simple else self._normalizer.normalize_str(text)
            pieces = []
            for word in plain.split(" "):
                if word.isalpha():  # one piece, as most are
                    pieces.append(word)
                else:
                    pieces += self._piece.findall(word)
            if max(map(len, pieces), default=0) <= LONG:
                return self._fast.encode_to_numpy("\0".join([*pieces, ""]))
        return np.array(self._library.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=2)
def word_bpe(definition: str) -> WordBpe:
    """The tokenizer of a definition, built once per worker."""
    return WordBpe(definition)
