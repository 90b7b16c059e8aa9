"""Token ids of texts from a public byte-level tokenizer file.

The vocabulary is read with ``tokenizers``, and ``tiktoken``, which needs a
fifth of the time, gives the same ids.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How byte-level tokenizers cut a text before they look for tokens.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def spelling() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file: visible
    Latin-1 characters for themselves, the next ones from 256 on for the rest."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokens:
    """Encodes texts; names of special tokens in them are ordinary text."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.slow = Tokenizer.from_file(path)
        self.slow.encode_special_tokens = True
        self.size = self.slow.get_vocab_size()
        byte_of = spelling()
        ranks = {bytes(byte_of[c] for c in token): i
                 for token, i in self.slow.get_vocab(with_added_tokens=False).items()}
        self.fast = tiktoken.Encoding("file", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text; none for NULL or an empty one."""
        if not text:
            return np.empty(0, np.uint32)
        try:
            return self.fast.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # hundreds of thousands of spaces in a row
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)


@cache
def byte_tokens(path: str) -> ByteTokens:
    return ByteTokens(path)
