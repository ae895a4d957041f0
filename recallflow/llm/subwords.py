"""Subword ids of text, with the ids of each word kept for its next use.

The tokenizer drops white space and never joins text across it, so the ids of
a text are the ids of its white-space-separated words in order.
"""

from __future__ import annotations

import os
import re
from pathlib import Path

import numpy as np

VOCABULARY = "word_bpe_49k.json"
CACHED_WORDS = 800_000
LONGEST_CACHED = 48
STOPS = ".,;:!?"
# Lower-case words that the tokenizer's normalizer leaves as they are and its pattern keeps whole.
PLAIN = re.compile("[a-zß-öø-ÿ]+").fullmatch


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else the next from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b if b in printable else 256 + others.index(b)) for b in range(256)}


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer's definition; ``path`` defaults to the word-level BPE file in ``TOKENIZER_DIR``."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).read_text(encoding="utf-8")


class WordIds(dict):
    """From a word's UTF-8 bytes to its ids as little-endian unsigned 32-bit numbers."""

    def __init__(self, definition: str, capacity: int = CACHED_WORDS):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.capacity = capacity

    def __missing__(self, word: bytes) -> bytes:
        lowered = word.lower()
        if lowered != word and b"<|" not in word:
            ids = self[lowered]  # the tokenizer lower-cases; only its special tokens are case-sensitive
        else:
            text = word.decode("utf-8")
            if len(text) > 1 and text[-1] in STOPS and text[-2].isalpha():
                ids = self[text[:-1].encode()] + self[text[-1].encode()]
            else:
                ids = self.whole(text)
        if len(word) <= LONGEST_CACHED:
            self[word] = ids
        return ids

    def whole(self, text: str) -> bytes:
        if PLAIN(text):
            ids = [t.id for t in self.model.tokenize(text.encode().decode("latin-1").translate(self.letters))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def text(self, data: bytes) -> bytes:
        """The ids of a whole text."""
        if len(self) > self.capacity:
            self.clear()
        return b"".join(map(self.__getitem__, data.split()))
