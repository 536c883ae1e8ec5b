"""Words of whole Arrow text columns as numpy arrays, without a Python object per word.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z
lower-cased.  Every word gets a 64-bit hash: a polynomial over its bytes, taken
from one running sum over the buffer, then mixed.  The hash depends on the
word's bytes alone, so tasks on different machines agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
BLOCK_BYTES = 1 << 21


def _word_bytes() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    keep = np.zeros(256, bool)
    keep[ord("0"):ord("9") + 1] = keep[ord("a"):ord("z") + 1] = keep[ord("A"):ord("Z") + 1] = True
    keep[128:] = True
    table[ord("A"):ord("Z") + 1] += 32
    return np.where(keep, table, 0).astype(np.uint8)


WORD_BYTES = _word_bytes()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of the splitmix generator)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the base and of its inverse, grown to the longest block seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            factors = np.full((2, n), [[_BASE], [_INVERSE]], np.uint64)
            factors[:, 0] = 1
            self.up, self.down = np.multiply.accumulate(factors, axis=1)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


@dataclass
class Words:
    """Words of a run of texts; text i has words[offsets[i]:offsets[i + 1]]."""

    hashes: np.ndarray   # uint64 per word
    offsets: np.ndarray  # words before each text, and in total
    starts: np.ndarray   # first byte of each word in data
    ends: np.ndarray
    data: np.ndarray     # lower-cased bytes, 0 where no word is

    def of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offsets in them; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a column into runs of at most ``most`` bytes (or one longer text): bounds memory."""
    _, offsets = text_bytes(texts)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield start, stop
        start = stop


def words(texts: pa.Array) -> Words:
    raw, offsets = text_bytes(texts)
    data = WORD_BYTES[raw]
    inside = data > 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = offsets[:-1] < offsets[1:]
    begin, end = offsets[:-1][full], offsets[1:][full] - 1
    first[begin] = inside[begin]  # words never span two texts
    last[end] = inside[end]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _POWERS.get(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * up[:-1], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data)


def shingles(w: Words, size: int, whole_if_shorter: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words, and where each text's begin.

    A text with fewer words, but not none, has one shingle of all its words
    (or none at all, if ``whole_if_shorter`` is off).
    """
    counts = np.diff(w.offsets)
    n = np.maximum(counts - size + 1, 0)
    if whole_if_shorter:
        n = np.where((counts > 0) & (counts < size), 1, n)
    offsets = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(offsets[-1]) + np.repeat(w.offsets[:-1] - offsets[:-1], n)
    stop = np.repeat(w.offsets[1:], n)
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate([w.hashes, np.zeros(size, np.uint64)])
    for i in range(size):
        term = padded[at + i]
        if whole_if_shorter:
            term = np.where(at + i < stop, term, np.uint64(0))
        out = out * np.uint64(_BASE) + term
    return mix(out), offsets
