"""Sets of hashed word shingles, computed with numpy over the bytes of a text."""

from __future__ import annotations

import numpy as np

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
#: Powers of the base and of its inverse; as long as the longest text met so far.
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(name: str, base: int, n: int) -> np.ndarray:
    if len(_powers[name]) < n:
        steps = np.full(max(n, 1 << 16), base, _U64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps)
    return _powers[name][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that all their bits depend on all input bits."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def word_spans(data: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of each word in the bytes of a text.

    Words are runs of bytes that ``separators`` (256 flags) doesn't mark.
    """
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    space = np.concatenate([[True], separators[data], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    summed = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * _power("up", _BASE, len(data)))])
    shift = _power("down", pow(_BASE, -1, 2**64), len(data))
    return starts, ends, mix((summed[ends] - summed[starts]) * shift[starts])


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word; words are runs without ASCII white space, A-Z lower-cased."""
    return word_spans(np.frombuffer(text.encode().lower(), np.uint8), _SPACE)[2]


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words.

    A text with fewer words is one shingle of all it has; null or no words give an empty set.
    """
    hashes = word_hashes(text or "")
    size = min(words, len(hashes))
    if not size:
        return hashes
    runs = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        runs = mix(runs + hashes[k : k + len(runs)])
    return np.unique(runs)
