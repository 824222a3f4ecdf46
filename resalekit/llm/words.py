"""Vectorised hashing of the words of a text and of runs of words.

A word is a run of bytes other than space and the control characters 9 to 13.
Hashes are 64 bits wide and the same on every machine.
"""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_random = np.random.default_rng(20240229)
_EXACT = _random.integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]
_STEP = 0x9E3779B97F4A7C15
_UNSTEP = pow(_STEP, -1, 2**64)
_BLOCK = 1 << 20
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_UP, _DOWN = _powers(_STEP, _BLOCK), _powers(_UNSTEP, _BLOCK)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return (x ^ (x >> np.uint64(29))) * _MIX


def word_spans(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word."""
    gap = np.ones(len(raw) + 2, bool)
    gap[1:-1] = _SPACE[raw]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    return edges[::2], edges[1::2]


def word_hashes(raw: np.ndarray, fold_case: bool = True, spans: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """A hash per word, by prefix sums of a polynomial over the bytes; A-Z may count as a-z."""
    global _UP, _DOWN
    starts, ends = word_spans(raw) if spans is None else spans
    out = np.empty(len(starts), np.uint64)
    values = _FOLDED if fold_case else _EXACT
    done = 0
    while done < len(starts):
        base = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, base + _BLOCK, side="right")))
        size = int(ends[upto - 1] - base)
        if size > len(_UP):  # one word longer than a block
            _UP, _DOWN = _powers(_STEP, size), _powers(_UNSTEP, size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[raw[base : base + size]] * _UP[:size], out=sums[1:])
        first = starts[done:upto] - base
        out[done:upto] = (sums[ends[done:upto] - base] - sums[first]) * _DOWN[first]
        done = upto
    return mix(out + (ends - starts).astype(np.uint64))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash per run of ``size`` words; with fewer words, one for the whole sequence; none without words."""
    size = min(size, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total = total * np.uint64(_STEP) + words[i : i + n]
    return mix(total)
