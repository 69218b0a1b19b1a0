"""Hashes of many byte or word ranges at once, on numpy arrays.

With prefix sums P[i] = sum of t[x_j] * b^j over j < i (modulo 2^64), the hash
of a range is (P[end] - P[start]) * b^-start: equal ranges hash alike wherever
they stand, and any number of ranges costs two look-ups each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)
#: One odd random number per byte value, so that runs of zero bytes count too.
BYTE_CODES = np.random.default_rng(20240229).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Texts are joined up to about this many bytes, so that the arrays stay small.
BLOCK_BYTES = 1 << 20

_powers: dict[str, np.ndarray] = {}


def _powers_of(name: str, base: int, n: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES * 2), base % 2**64, dtype=np.uint64)
        steps[0] = 1
        have = _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """P of the module's description for a row of 64-bit codes; one longer than the row."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _powers_of("up", BASE, len(codes)), out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the ranges [start, end)."""
    down = _powers_of("down", pow(BASE, -1, 2**64), len(sums))
    h = (sums[ends] - sums[starts]) * down[starts]
    h ^= h >> np.uint64(32)
    h *= MIX
    return h ^ (h >> np.uint64(29))


def window_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every range of ``size`` consecutive codes."""
    n = max(0, len(sums) - size)
    h = (sums[size:] - sums[:n]) * _powers_of("down", pow(BASE, -1, 2**64), len(sums))[:n]
    h ^= h >> np.uint64(32)
    h *= MIX
    return h ^ (h >> np.uint64(29))


def blocks(texts: Iterable[bytes], size: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of about ``size`` bytes together, each with the index of its first text."""
    first, part, total = 0, [], 0
    for i, text in enumerate(texts):
        if part and total + len(text) > size:
            yield first, part
            first, part, total = i, [], 0
        part.append(text)
        total += len(text) + 1
    if part:
        yield first, part


def slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """A batch in short parts, so that few texts are held as Python objects at once."""
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts with a line feed after each, as one byte array, and where each begins (one more entry at the end)."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    starts = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=starts[1:])
    return data, starts


def runs(member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True."""
    edge = np.flatnonzero(np.diff(member, prepend=False, append=False))
    return edge[::2], edge[1::2]
