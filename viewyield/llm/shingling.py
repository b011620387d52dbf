"""Hashes of substrings, words and word shingles of a text, a whole array at a time.

The hash of bytes i to j is a difference of two prefix sums of a polynomial in an
odd base, which has an inverse modulo 2**64; so every substring's hash costs the
same, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np

SHINGLE = 5

# Bytes of short texts that are hashed together; their arrays fit a processor's cache.
TOGETHER = 50_000

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (BASE, INVERSE):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return out[0], out[1]


class SubstringHashes:
    """Hashes of any substrings of ``data``, by start and end."""

    def __init__(self, data: bytes):
        n = len(data)
        size = 1 << max(16, (n + 1).bit_length())
        powers, self.inverse = _powers(size)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_byte_values()[np.frombuffer(data, np.uint8)] * powers[:n], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))

    def of_length(self, size: int) -> np.ndarray:
        """Hashes of the substrings of one length, from each start."""
        count = max(len(self.sums) - size, 0)
        return mix((self.sums[size:] - self.sums[:count]) * self.inverse[:count] + np.uint64(size))


def run_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` values in a row, in their order."""
    powers, inverse = _powers(1 << max(16, (len(values) + 1).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers[:len(values)], dtype=np.uint64)])
    count = max(len(sums) - size, 0)
    return mix((sums[size:] - sums[:count]) * inverse[:count])


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the values from each start to its end, in their order."""
    powers, inverse = _powers(1 << max(16, (len(values) + 1).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values) * powers[:len(values)], dtype=np.uint64)])
    return mix((sums[end] - sums[start]) * inverse[start])


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """True for each code point that is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words between ASCII white space."""
    letter = np.concatenate([[False], ~_SPACE[np.frombuffer(data, np.uint8)], [False]])
    edges = np.flatnonzero(letter[1:] != letter[:-1])
    return edges[::2], edges[1::2]


def _shingles_of_words(words: np.ndarray) -> np.ndarray:
    size = min(SHINGLE, len(words))
    count = len(words) - size + 1 if size else 0
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total = mix(total + words[k:k + count])
    return total


def shingle_hashes(text: str | None) -> np.ndarray:
    """A hash for each five words in a row, A to Z in lower case; fewer words make one shingle, none make none."""
    data = (text or "").encode("utf-8").lower()  # on bytes, lower() changes A to Z alone
    return _shingles_of_words(SubstringHashes(data).of(*word_bounds(data)))


def shingles_of_texts(texts: Iterable[bytes]) -> Iterator[np.ndarray]:
    """``shingle_hashes`` of each UTF-8 text in turn. Short texts are hashed together, which takes less time."""
    held: list[bytes] = []
    size = 0
    for text in texts:
        held.append(text)
        size += len(text) + 1
        if size > TOGETHER:
            yield from _joined_shingles(held)
            held, size = [], 0
    if held:
        yield from _joined_shingles(held)


def _joined_shingles(texts: list[bytes]) -> Iterator[np.ndarray]:
    data = b" ".join(texts).lower()
    start, end = word_bounds(data)
    words = SubstringHashes(data).of(start, end)
    shingles = _shingles_of_words(words)
    first = np.searchsorted(start, np.cumsum([0] + [len(text) + 1 for text in texts])).tolist()
    for a, b in pairwise(first):
        # Those that begin in a text's last words reach into the next one.
        yield shingles[a:b - SHINGLE + 1] if b - a >= SHINGLE else _shingles_of_words(words[a:b])
