"""Public tokenizer vocabularies.

Their files lie in a folder that the caller names, by default the one in
``TOKENIZER_DIR``. A process loads each of them once.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from itertools import chain

import numpy as np

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache
def byte_bpe(folder: str | None = None) -> ByteBpe:
    """The vocabulary, loaded once in each process."""
    return ByteBpe(folder)


@lru_cache
def piece_bpe(folder: str | None = None) -> PieceBpe:
    """The vocabulary, loaded once in each process."""
    return PieceBpe(folder)


class ByteBpe:
    """The byte-level vocabulary of 50,257 ids."""

    def __init__(self, folder: str | None = None):
        import tiktoken

        with open(tokenizer_file("byte_bpe_50k.tiktoken", folder), "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        self.model = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.line_end = ranks[b"\n"]
        # Ids that are only a part of a character.
        self.partial = np.zeros(max(ranks.values()) + 1, bool)
        for token, i in ranks.items():
            try:
                token.decode()
            except UnicodeDecodeError:
                self.partial[i] = True

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; special tokens in it are ordinary text."""
        return self.model.encode_to_numpy(text, disallowed_special=())

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, each with a blank before it, and their numbers. The words hold no ASCII white space."""
        # One call for all: a line end between two words is a token of its own.
        if not any(c.isspace() for c in set("".join(words))):
            ids = self.encode("".join(f" {w}\n" for w in words))
            ends = np.flatnonzero(ids == self.line_end)
            return ids[ids != self.line_end], np.diff(ends, prepend=-1) - 1
        each = [self.encode(" " + w) for w in words]
        return np.concatenate(each), np.fromiter(map(len, each), np.int64, len(each))


class PieceBpe:
    """The vocabulary of 32,000 pieces that spells unknown characters as bytes."""

    def __init__(self, folder: str | None = None):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model", folder))
        self.partial = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, each with a blank before it, and their numbers."""
        each = self.model.encode(words, num_threads=1)
        return np.fromiter(chain.from_iterable(each), np.uint32), np.fromiter(map(len, each), np.int64, len(each))
