"""Vectorised words, shingles and their 64-bit hashes for chunks of texts.

A word is a run of bytes other than space and the control characters 9 to 13;
those bytes never occur inside a multi-byte UTF-8 character, so words are found
in the encoded text.  Two different words share a hash with a probability of
about 2**-64.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ODD = 0x9E3779B97F4A7C15
_BLOCK = 1 << 19  # bytes of text whose words are hashed together
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every bit depends on all others."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@cache
def _byte_values(lower: bool) -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
    if lower:
        values[65:91] = values[97:123]
    return values


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of an odd number and of its inverse."""
    return _block_powers() if size <= _BLOCK else _new_powers(size)


@cache
def _block_powers() -> tuple[np.ndarray, np.ndarray]:
    return _new_powers(_BLOCK)


def _new_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_ODD, -1, 2**64)
    out = []
    for base in (_ODD, inverse):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


@dataclass
class Words:
    """Words of a chunk: byte bounds in ``data``, hashes, and each row's range of words."""

    data: np.ndarray
    begins: np.ndarray  # the bytes of row r, and a space, begin at begins[r]
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray  # row r has the words rows[r] to rows[r + 1]


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts with a space after each, and where each begins."""
    joined = b" ".join([b"" if x is None else x for x in texts.cast(pa.binary()).to_pylist()] + [b""])
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    begins = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(lengths + 1, out=begins[1:])
    return np.frombuffer(joined, np.uint8), begins


def words_of(texts: pa.Array, lower: bool) -> Words:
    """The words of each text; ``lower`` makes the hashes ignore the case of A to Z."""
    data, begins = _bytes_of(texts)
    space = _SPACES[data]
    edge = np.flatnonzero(np.diff(np.concatenate(([True], space, [True])).astype(np.int8)))
    starts, ends = edge[::2], edge[1::2]
    hashes, done = np.empty(len(starts), np.uint64), 0
    while done < len(starts):  # a block holds whole words, at least one
        first = starts[done]
        last = max(done + 1, int(np.searchsorted(ends, first + _BLOCK, side="right")))
        size = int(ends[last - 1] - first)
        power, inverse = _powers(size)
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(_byte_values(lower)[data[first:first + size]] * power[:size], out=total[1:])
        a, b = starts[done:last] - first, ends[done:last] - first
        hashes[done:last] = mixed((total[b] - total[a]) * inverse[a])
        done = last
    return Words(data, begins, starts, ends, hashes, np.searchsorted(starts, begins))


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words, without regard to where texts end."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - n + 1, np.uint64)
    for j in range(n):
        total = total * np.uint64(_ODD) + words[j:len(words) - n + 1 + j]
    return mixed(total)


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its ``n``-word shingles, case of A-Z ignored.

    A text of fewer words is one shingle; one without words has none.
    """
    words = words_of(texts, lower=True)
    runs = run_hashes(words.hashes, n)
    sets = []
    for a, b in zip(words.rows[:-1].tolist(), words.rows[1:].tolist()):
        if b - a >= n:
            sets.append(np.unique(runs[a:b - n + 1]))
        elif b > a:
            sets.append(mixed(run_hashes(words.hashes[a:b], b - a) + np.uint64(b - a)))
        else:
            sets.append(runs[:0])
    return sets
