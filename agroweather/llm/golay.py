"""The perfect binary Golay code of length 23, used as a fuzzy hash.

Every 23-bit word lies within 3 bits of exactly one of the 4096 codewords.
Two words that differ in at most 2 bits have a word between them that is at
most 1 bit from each, so the codewords nearest to a word and to its 23
one-bit neighbours (1 or 6 different ones) always share a member."""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

LENGTH, CHECK_BITS = 23, 11
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
FLIPS = np.array([0] + [1 << i for i in range(LENGTH)], dtype=np.int64)


def _remainder(word: int) -> int:
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - CHECK_BITS)
    return word


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The remainder each bit contributes, and the error pattern of at most 3
    bits that each remainder stands for."""
    bits = [_remainder(1 << i) for i in range(LENGTH)]
    errors = np.zeros(1 << CHECK_BITS, dtype=np.int64)
    for size in (1, 2, 3):
        for places in combinations(range(LENGTH), size):
            remainder = 0
            for i in places:
                remainder ^= bits[i]
            errors[remainder] = sum(1 << i for i in places)
    return np.array(bits, dtype=np.int64), errors


def nearest_codeword(words: np.ndarray) -> np.ndarray:
    """The 12-bit index of the codeword within 3 bits of each word."""
    bits, errors = _tables()
    remainder = np.zeros_like(words)
    for i in range(LENGTH):
        remainder ^= np.where(words >> i & 1, bits[i], 0)
    return (words ^ errors[remainder]) >> CHECK_BITS


def fuzzy_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word the codeword indices it is found under: (row, index)."""
    near = np.sort(nearest_codeword(words[:, None] ^ FLIPS), axis=1)
    fresh = np.ones(near.shape, dtype=bool)
    fresh[:, 1:] = near[:, 1:] != near[:, :-1]
    rows, columns = np.nonzero(fresh)
    return rows, near[rows, columns]
