"""Sets of word shingles as 64-bit hashes."""

from __future__ import annotations

import numpy as np

WORDS = 5

_RNG = np.random.default_rng(20240304)
_BYTE_VALUES = _RNG.integers(0, 2 ** 64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    if len(_POWERS[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2 ** 64))):
            factors = np.full(2 * n, base, dtype=np.uint64)
            factors[0] = 1
            _POWERS[i] = np.cumprod(factors)
    return _POWERS[0][:n], _POWERS[1][:n]


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all prefixes of some bytes, from the empty one on.  That of
    the bytes from i to j is ``(sums[j] - sums[i]) * down[i]``."""
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:-1], out=sums[1:])
    return sums, down


def shingles(text: str | None) -> np.ndarray:
    """The distinct runs of five words of a text, as sorted hashes.

    Words lie between ASCII white space; A-Z count as lower case.  Fewer than
    five words are one run; a null text, or one without words, has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    data = np.frombuffer(b" ".join(words) + b" ", dtype=np.uint8)
    sums, down = prefix_hashes(data)
    ends = np.flatnonzero(data == 32) + 1
    starts = np.concatenate([[0], ends[:-1]])
    run = min(WORDS, len(words))
    first, last = starts[:len(words) - run + 1], ends[run - 1:]
    return distinct(mix((sums[last] - sums[first]) * down[first]))[0]


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values, and how often each occurs."""
    values = np.sort(values)
    begins = np.flatnonzero(np.concatenate([np.ones(min(1, len(values)), bool), values[1:] != values[:-1]]))
    return values[begins], np.diff(begins, append=len(values))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the differences between hashes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))
