"""Fuzzy keys from the binary Golay code of length 23.

Every 23-bit word lies within three bits of exactly one code word.  The keys
of a word are the numbers of the code words nearest to it and to each of its
23 neighbours at one bit's distance.  Two words that differ in at most two
bits share a key: the word halfway between them is a neighbour of both.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np

BITS = 23
# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, the code's generator polynomial.
GENERATOR = 0b101011100011


def _remainder(word: int) -> int:
    for shift in range(BITS - 12, -1, -1):
        if word >> (shift + 11) & 1:
            word ^= GENERATOR << shift
    return word


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainder of every word, and the error of up to three bits that leaves a given remainder."""
    remainders = np.zeros(1, np.uint16)
    for bit in range(BITS):
        remainders = np.concatenate((remainders, remainders ^ np.uint16(_remainder(1 << bit))))
    errors = np.zeros(2048, np.uint32)
    for size in (1, 2, 3):
        for bits in combinations(range(BITS), size):
            error = sum(1 << bit for bit in bits)
            errors[remainders[error]] = error
    return remainders, errors


def nearest(words: np.ndarray) -> np.ndarray:
    """Number (12 bits) of the code word nearest to each 23-bit word."""
    remainders, errors = _tables()
    return (words ^ errors[remainders[words]]) >> np.uint32(11)


def fuzzy_keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position in ``words``, key) of every distinct key of every word."""
    around = words[:, None] ^ np.concatenate(([0], 1 << np.arange(BITS))).astype(np.uint32)
    keys = np.sort(nearest(around), axis=1)
    new = np.concatenate((np.ones((len(words), 1), bool), keys[:, 1:] != keys[:, :-1]), axis=1)
    return np.nonzero(new)[0], keys[new]
