"""Keys by which two 23-bit words that differ in at most one bit always meet.

The perfect binary Golay code has a codeword within 3 bits of every 23-bit
word.  A word's keys are the index of that codeword and, if it is exactly 3 bits
away, of the five codewords 4 bits away.  Flipping one bit of a word either keeps
its nearest codeword or moves to one of the five.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

#: Generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
KEYS = 6


def _remainders() -> np.ndarray:
    """Remainder of i * x^11 modulo the generator, for all 12-bit i."""
    table = np.zeros(4096, dtype=np.int64)
    for i in range(4096):
        r = i << 11
        for bit in range(22, 10, -1):
            if r >> bit & 1:
                r ^= GENERATOR << (bit - 11)
        table[i] = r
    return table


REMAINDERS = _remainders()


def _syndrome(words: np.ndarray) -> np.ndarray:
    return words & 2047 ^ REMAINDERS[words >> 11]


def _errors() -> np.ndarray:
    """For each syndrome, what to flip to reach the codewords of the keys; -1 fills up."""
    table = np.full((2048, KEYS), -1, dtype=np.int64)
    filled = np.zeros(2048, dtype=np.int64)
    for weight in range(5):
        for places in combinations(range(23), weight):
            error = sum(1 << p for p in places)
            s = int(_syndrome(np.array([error]))[0])
            if weight < 4 or int(table[s, 0]).bit_count() == 3:
                table[s, filled[s]] = error
                filled[s] += 1
    return table


ERRORS = _errors()


def codeword_keys(words: np.ndarray) -> np.ndarray:
    """A row of ``KEYS`` codeword indices (0 to 4095, or -1) for each 23-bit word."""
    errors = ERRORS[_syndrome(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> 11)
