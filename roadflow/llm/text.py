"""Word hashes of whole texts, computed on the bytes with NumPy.

Words are maximal runs of bytes other than space and the controls 0x09-0x0D,
after lower-casing A-Z. A word's hash is a 64-bit polynomial over its bytes,
taken from running sums, so the cost does not depend on the number of words.
"""

from __future__ import annotations

import numpy as np

WORD = r"[^\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of text that are hashed at once, so that long texts need no long tables.
STRETCH = 1 << 18
_powers = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """The first n powers of ``base`` modulo 2**64. The first STRETCH of them are kept, more are made each time."""
    if n <= STRETCH and base in _powers:
        return _powers[base][:n]
    steps = np.full(max(STRETCH, n), base, np.uint64)
    steps[0] = 1
    found = np.multiply.accumulate(steps)
    if n <= STRETCH:
        _powers[base] = found
    return found[:n]


def words(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of each word of the UTF-8 text; null gives no words."""
    data = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    first, end = edges[::2], edges[1::2]
    hashes, done = np.empty(len(first), np.uint64), 0
    while done < len(first):
        stop = max(done + 1, int(np.searchsorted(end, first[done] + STRETCH, "right")))
        start, size = first[done], end[stop - 1] - first[done]
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((data[start : start + size].astype(np.uint64) + np.uint64(1)) * _power(_BASE, size), out=sums[1:])
        a, b = first[done:stop] - start, end[done:stop] - start
        # a word's place in the text does not matter
        hashes[done:stop] = mix((sums[b] - sums[a]) * _power(_INVERSE, size)[a])
        done = stop
    return hashes, first, end


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; none if there are fewer words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + hashes[i : i + n]
    return mix(total)


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """The set of word shingles as sorted 64-bit hashes.

    A text with fewer words counts as one shingle; one without words has none.
    """
    hashes = words(text)[0]
    return np.unique(grams(hashes, min(size, len(hashes)))) if len(hashes) else hashes
