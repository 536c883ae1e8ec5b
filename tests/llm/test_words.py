import re

import numpy as np
import pyarrow as pa

from snapline.llm.words import blocks, shingles, words

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEXTS = ["The cat, the CAT!", None, "", "  ", "Ünï-code ÄÖ x2", "end", "a", "日本語 text", "x" * 5000 + " y"]


def expected(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_words_match_the_pattern_and_hash_alike():
    found = words(pa.array(TEXTS))
    plain = [expected(t) for t in TEXTS]
    assert np.diff(found.offsets).tolist() == [len(w) for w in plain]
    seen = {}
    for word, value in zip([w for ws in plain for w in ws], found.hashes.tolist()):
        assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)


def test_hashes_do_not_depend_on_neighbours_or_slices():
    whole, part = words(pa.array(TEXTS)), words(pa.array(TEXTS).slice(4, 3))
    assert part.hashes.tolist() == whole.hashes[whole.offsets[4]:whole.offsets[7]].tolist()


def test_shingles_of_short_texts():
    found = words(pa.array(["a b c", "a b", "", "a b c d"]))
    keys, offsets = shingles(found, 3)
    assert np.diff(offsets).tolist() == [1, 1, 0, 2]
    assert keys[0] == keys[2]
    assert np.diff(shingles(found, 3, whole_if_shorter=False)[1]).tolist() == [1, 0, 0, 2]


def test_blocks_cover_all_rows():
    texts = pa.array(["x" * n for n in (3, 50, 1, 0, 7, 200, 0)])
    cuts = list(blocks(texts, 20))
    assert [a for a, _ in cuts] == [0, *[b for _, b in cuts[:-1]]] and cuts[-1][1] == len(texts)
    assert list(blocks(pa.array([], pa.string()))) == []
