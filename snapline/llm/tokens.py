"""Token ids of whole texts under a byte-level BPE vocabulary file.

Reads the JSON files of the ``tokenizers`` library and gives the ids that library
gives.  Words repeat, so the ids of short runs between blanks are kept and joined.
"""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters with the Unicode property White_Space, as in the split pattern.
BLANK = " \\t-\\r\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# No token spans the place where a blank follows another character.
RUNS = re.compile(f"[{BLANK}]*[^{BLANK}]+|[{BLANK}]+")
MOST_KEPT, LONGEST_KEPT = 300_000, 40


def _byte_of_character() -> dict[str, int]:
    """Vocabulary files write bytes as printable characters: others are moved beyond 255."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    def __init__(self, vocabulary: str) -> None:
        """``vocabulary``: the content of the JSON file."""
        spec, byte = json.loads(vocabulary), _byte_of_character()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        self._bpe = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._special = list(special)
        self._bytes = np.zeros(self._bpe.n_vocab, np.int64)
        for token, i in ranks.items():
            self._bytes[i] = len(token)
        self._kept: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        if len(self._kept) > MOST_KEPT:
            self._kept.clear()
        runs = [RUNS.findall(text) for text in texts]
        new = self._encode_runs(list(set().union(*runs).difference(self._kept)))
        self._kept.update(new)
        out = [b"".join(map(self._kept.__getitem__, r)) for r in runs]
        for run in [r for r in new if len(r) > LONGEST_KEPT]:
            del self._kept[run]
        for i, text in enumerate(texts):
            if any(s in text for s in self._special):
                out[i] = np.array(self._bpe.encode(text, allowed_special="all"), "<u4").tobytes()
        return out

    def _encode_runs(self, runs: list[str]) -> dict[str, bytes]:
        """Runs that begin with a blank are encoded together, then cut at their ends."""
        joined = [r for r in runs if r[0].isspace() and not r.isspace() and not "\x1c" <= r[0] <= "\x1f"]
        together = set(joined)
        out = {r: np.array(self._bpe.encode_ordinary(r), "<u4").tobytes() for r in runs if r not in together}
        if joined:
            ids = np.array(self._bpe.encode_ordinary("".join(joined)), "<u4")
            ends = np.cumsum([len(r.encode()) for r in joined])
            cuts = np.searchsorted(np.cumsum(self._bytes[ids]), ends) + 1
            start = 0
            for run, cut in zip(joined, cuts.tolist()):
                out[run] = ids[start:cut].tobytes()
                start = cut
        return out
