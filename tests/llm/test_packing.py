import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from snapline.llm.packing import best_fit, default_tokenizer, evolve, pack
from snapline.llm.tokens import Encoder
from tests.llm.rows import docs, prose

ODD = ["", "  ", " a", "a ", "a   b", "a\n\n b", "x<|endoftext|>y", "don't  we'll\t\tgo\x1c\x1dz \x1c q", "½²³ 12a", " x  y",
       "a\x85b\xa0c \xa0d", "日本語 テキスト", "\r\n\r\n x", "'s 's", "\x1f\x1f a", "a​ b ﻿ x", "y" * 3000]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


def ids(tokenizer, text):
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")


def test_ids_are_those_of_the_tokenizer(tokenizer):
    with open(default_tokenizer(), encoding="utf-8") as file:
        encoder = Encoder(file.read())
    for _ in range(2):  # the second time from what it has kept
        assert [e + b"\0" * 4 for e in encoder.encode(ODD)] == [ids(tokenizer, t).tobytes() for t in ODD]


def test_documents_come_back_whole(spark, tokenizer):
    rows = [(1, None), (2, ""), (3, "short"), (3, "short"), (None, "no id"), (5, prose(3000, 1))] + [
        (10 + i, prose(20 + 7 * i, i)) for i in range(60)]
    pieces = pack(docs(spark, rows), default_tokenizer(), most=256, share_rows=20).collect()
    sequences, by_doc = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == p.length and zlib.crc32(np.array(p.ids, "<u4").tobytes()) == p.ids_crc32
        sequences[p.sequence_id].append((p.offset, p.length))
        by_doc[p.doc_id].append(p)
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(by_doc[3]) == 2
    for doc, text in rows:
        if doc != 3:
            own = sorted(by_doc[doc], key=lambda p: p.piece)
            assert sum([p.ids for p in own], []) == ids(tokenizer, text).tolist()
            assert all(p.length == 256 for p in own[1:])
    assert len(sequences) <= 1.05 * sum(p.length for p in pieces) / 256 + 1


def test_empty_table(spark):
    assert pack(docs(spark, []), default_tokenizer()).collect() == []


def test_evolution_never_loses_to_best_fit():
    lengths = np.random.default_rng(2).integers(300, 700, 400)
    first, room = np.zeros(400, np.int64), []
    best_fit(lengths, np.argsort(-lengths, kind="stable"), first, room, 1000)
    found = evolve(lengths, 1000, seed=1, generations=20)
    assert np.bincount(found, lengths).max() <= 1000
    assert found.max() <= first.max()
    assert sorted(set(found)) == list(range(found.max() + 1))
