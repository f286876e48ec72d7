"""Vectorised hashing of words and of windows of consecutive words.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. All hashes are 64-bit polynomials, so equal words (or windows) always hash alike, and
two different ones collide with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_WORD_BASE = np.uint64(0x9E3779B97F4A7C15)
_WINDOW_BASE = np.uint64(0xD1342543DE82EF95)
#: Texts are hashed together in pieces of about this many bytes, so that the arrays stay in the cache.
PIECE_BYTES = 1 << 18

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _WORD_BASE)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown as needed."""

    def __init__(self, base: np.uint64):
        self.base, self.inverse = base, np.uint64(pow(int(base), -1, 1 << 64))
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_WORD_POWERS, _WINDOW_POWERS = _Powers(_WORD_BASE), _Powers(_WINDOW_BASE)


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers | None = None) -> np.ndarray:
    """The polynomial (Rabin-Karp) hash of ``codes[start:end]`` for every pair, from one running sum."""
    powers = powers or _WORD_POWERS
    up, down = powers.upto(len(codes) + 1)
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


class WindowSums:
    """Compares any two stretches of a sequence of hashes in constant time."""

    def __init__(self, codes: np.ndarray):
        up, self._down = _WINDOW_POWERS.upto(len(codes) + 1)
        self._total = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(mix(codes) * up[:-1], out=self._total[1:])

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the stretches of ``length`` codes that begin at ``a`` and at ``b``, not before it, are equal."""
        first, second = self._total[a + length] - self._total[a], self._total[b + length] - self._total[b]
        return first == second * self._down[b - a]


class Words(NamedTuple):
    """The words of several texts, in order."""

    raw: np.ndarray  #: bytes of all texts, joined by spaces
    starts: np.ndarray  #: where each word begins in ``raw``
    ends: np.ndarray  #: where each word ends
    hashes: np.ndarray
    text_at: np.ndarray  #: number of the first word of each text, and of all words at the end

    def spans(self) -> Iterator[tuple[int, int]]:
        """First word and end of each text."""
        return zip(self.text_at[:-1].tolist(), self.text_at[1:].tolist())


def split_words(texts: list[bytes], lower: bool = False) -> Words:
    """Find and hash all words; ``lower`` folds A-Z to a-z first."""
    raw = np.frombuffer(b" ".join([b"", *texts, b""]), dtype=np.uint8)
    if lower:
        raw = _LOWER[raw]
    space = _IS_SPACE[raw]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    text_at = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts]))
    return Words(raw, starts, ends, range_hashes(_BYTE_CODE[raw], starts, ends), text_at)


def hash_bytes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``raw[start:end]`` for every pair, equal to those of words with the same bytes."""
    return range_hashes(_BYTE_CODE[raw], starts, ends)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all windows of ``length`` consecutive words (none if there are fewer words)."""
    starts = np.arange(max(0, len(words) - length + 1))
    return range_hashes(words, starts, starts + length, _WINDOW_POWERS)


def windows_by_text(texts: list[bytes], length: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each text in order: its number of words, and the hashes of its windows of ``length`` words."""
    for piece in pieces(texts):
        words = split_words(piece)
        windows = window_hashes(words.hashes, length)
        for start, end in words.spans():
            yield end - start, windows[start:max(start, end - length + 1)]


def shingles_by_text(texts: list[bytes], length: int, lower: bool = False) -> Iterator[np.ndarray]:
    """For each text its sorted distinct shingle hashes; fewer words than ``length`` make one shingle of all."""
    for piece in pieces(texts):
        words = split_words(piece, lower)
        windows = window_hashes(words.hashes, length)
        for start, end in words.spans():
            if start < end < start + length:
                yield window_hashes(words.hashes[start:end], end - start)
            else:
                yield np.unique(windows[start:max(start, end - length + 1)])


def pieces(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Consecutive texts in lists of about ``PIECE_BYTES``; a longer text stands alone."""
    piece, size = [], 0
    for text in texts:
        if piece and size + len(text) > PIECE_BYTES:
            yield piece
            piece, size = [], 0
        piece.append(text)
        size += len(text)
    if piece:
        yield piece
