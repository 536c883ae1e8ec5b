"""Numbers that describe a text's form, whatever its language and length."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from snapline.llm.words import BLOCK_BYTES, blocks, mix, shingles, text_bytes, words

_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".?", "comma": b",;:", "shout": b"!",
    "bar": b"|/\\<>[]{}", "sign": b"#$%&*@^~=+_", "blank": b" \t\r", "line": b"\n",
}
NAMES = [*_CLASSES, "foreign", "words", "word_length", "short_words", "long_words", "echo", "distinct", "repeated",
         "gap", "busiest", "mixed"]
SPAN = 32  # words


def _table() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for i, chars in enumerate(_CLASSES.values()):
        table[list(chars)] = i + 1
    return table


_CLASS_OF = _table()


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return np.diff(total[offsets])


def text_stats(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text, in the order of NAMES; zeros for null and wordless texts."""
    out = [np.zeros((0, len(NAMES)), np.float32)]
    for start, stop in blocks(texts, BLOCK_BYTES):
        out.append(_block_stats(texts.slice(start, stop - start)))
    return np.concatenate(out)


def _block_stats(texts: pa.Array) -> np.ndarray:
    raw, at = text_bytes(texts)
    w = words(texts)
    size, count = np.maximum(np.diff(at), 1), np.diff(w.offsets)
    n = np.maximum(count, 1)
    kind = _CLASS_OF[raw]
    share = [_sums(kind == i + 1, at) / size for i in range(len(_CLASSES))]
    length = w.ends - w.starts
    owner = w.of()
    echo = np.zeros(len(owner), bool)
    echo[1:] = (w.hashes[1:] == w.hashes[:-1]) & (owner[1:] == owner[:-1])

    def distinct(keys: np.ndarray, of: np.ndarray) -> np.ndarray:
        """Distinct keys per text, told apart by keys mixed with the text's number."""
        unique = np.unique(mix(keys ^ mix(of.astype(np.uint64))) >> np.uint64(24) | of.astype(np.uint64) << np.uint64(40))
        return np.bincount((unique >> np.uint64(40)).astype(np.int64), minlength=len(count))

    threes, three_at = shingles(w, 3)
    of_three = np.repeat(np.arange(len(count)), np.diff(three_at))
    # Bytes between words tell prose from lists and decoration; their spread, even from mixed.
    gap = np.zeros(len(owner))
    gap[1:] = np.where(owner[1:] == owner[:-1], w.starts[1:] - w.ends[:-1], 1)
    odd = (gap > 2) | echo | (_CLASS_OF[raw[w.ends - 1]] == 1)
    span = (np.arange(len(owner)) - w.offsets[owner]) // SPAN
    first = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (span[1:] != span[:-1])][:len(owner)])
    busy = (np.add.reduceat(odd, first, dtype=np.int64) / np.diff(np.r_[first, len(owner)])) if len(first) else np.zeros(0)
    busiest = np.zeros(len(count))
    np.maximum.at(busiest, owner[first], busy)
    mixed = np.bincount(owner[first], busy > 0.3, len(count)) / np.maximum(np.bincount(owner[first], minlength=len(count)), 1)
    columns = [*share, _sums(raw >= 128, at) / size, np.log1p(count), np.bincount(owner, length, len(count)) / n,
               np.bincount(owner, length <= 3, len(count)) / n, np.bincount(owner, length > 12, len(count)) / n,
               np.bincount(owner, echo, len(count)) / n, distinct(w.hashes, owner) / n,
               1 - distinct(threes, of_three) / np.maximum(np.diff(three_at), 1),
               np.bincount(owner, np.minimum(gap, 8), len(count)) / n, busiest, mixed]
    return np.where(count[:, None] > 0, np.stack(columns, axis=1), 0).astype(np.float32)
