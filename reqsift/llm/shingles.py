"""Word shingles of whole texts as sets of 64-bit hashes, for many texts at once.

Words are runs of anything but ASCII white space, with A-Z lower-cased. A text's
set holds its distinct runs of ``SHINGLE_WORDS`` words; a shorter text has its
whole word sequence as its one shingle; a text without words has an empty set.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5
SIMILARITY = (75, 100)  # linked when 100 * |A & B| >= 75 * |A | B|

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so invertible modulo 2**64
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (xor-shift and multiply, twice)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


@functools.lru_cache(maxsize=4)
def _power_table(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1), modulo 2**64."""
    return _power_table(int(base), 1 << max(18, n.bit_length()))[:n]


def word_hashes(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(start byte, hash) of every word of ``raw``.

    A word's hash is a polynomial in its bytes, taken from running sums over the
    whole buffer, so no word is touched one at a time.
    """
    data = _LOWER[np.frombuffer(raw, dtype=np.uint8)]
    white = _WHITE[data]
    edge = np.flatnonzero(np.diff(np.concatenate(([True], white, [True])).astype(np.int8)))
    start, end = edge[::2], edge[1::2]
    if not len(start):
        return start, np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=sums[1:])
    value = (sums[end] - sums[start]) * _powers(_INVERSE, len(data))[start]
    return start, mix(value ^ (end - start).astype(np.uint64))


def shingle_sets(texts: list[str | None], block_bytes: int = 1 << 17) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order; null is an empty text."""
    block: list[bytes] = []
    size = 0
    for text in texts:
        raw = (text or "").encode("utf-8", "surrogatepass")
        if block and size + len(raw) > block_bytes:
            yield from _block_sets(block)
            block, size = [], 0
        block.append(raw)
        size += len(raw) + 1
    if block:
        yield from _block_sets(block)


def _block_sets(block: list[bytes]) -> Iterator[np.ndarray]:
    start, words = word_hashes(b" ".join(block))
    bounds = np.searchsorted(start, np.cumsum([0] + [len(b) + 1 for b in block]))
    runs = mix(words)
    for k in range(1, SHINGLE_WORDS):
        runs[:-k] = mix(runs[:-k] + words[k:]) if len(words) > k else runs[:-k]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        if hi - lo >= SHINGLE_WORDS:
            yield np.unique(runs[lo : hi - SHINGLE_WORDS + 1])
        elif hi > lo:
            whole = np.array([hi - lo], dtype=np.uint64)
            for at in range(lo, hi):
                whole = mix(whole + words[at])
            yield whole
        else:
            yield np.zeros(0, dtype=np.uint64)
