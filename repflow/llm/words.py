"""Hashes of the words of a text and of runs of words, without a Python loop.

A word is a run of characters other than ASCII white space. A hash is a polynomial
over bytes (or over word hashes) modulo 2**64, taken from running sums: the sum over a
stretch, divided by the base to the power of its start, doesn't depend on where the
stretch lies. Hashes are the same in every process.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that their order is as good as random."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


#: A random number for each byte.
BYTES = mixed(np.arange(1, 257, dtype=np.uint64))


def _power(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(1 << 14, 1 << n.bit_length())
        known = np.full(size, base, np.uint64)
        known[0] = 1
        known = _powers[base] = np.multiply.accumulate(known)
    return known[:n]


def stretch_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The polynomial of ``values`` over each stretch, whatever its place."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=total[1:])
    return (total[end] - total[start]) * _power(_INVERSE, len(values) + 1)[start]


def word_bounds(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in UTF-8 bytes."""
    edge = np.ones(len(raw) + 2, bool)
    edge[1:-1] = _SPACE[raw]
    turn = np.flatnonzero(edge[1:] != edge[:-1])
    return turn[::2], turn[1::2]


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for each word of ``text`` (NULL: none)."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    start, end = word_bounds(raw)
    return mixed(stretch_hashes(BYTES[raw], start, end))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, by its first word."""
    start = np.arange(max(len(words) - size + 1, 0))
    return mixed(stretch_hashes(words, start, start + size))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` successive values (none if there are fewer)."""
    if len(values) < width:
        return values[:0]
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = np.minimum(values[: len(values) - step], values[step:]), done + step
    return values
