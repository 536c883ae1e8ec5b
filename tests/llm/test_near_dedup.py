import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from snapline.llm import near_dedup
from snapline.llm.components import components
from snapline.llm.near_dedup import _bags, bag_signatures, drop_copies, run_near_dedup, text_classes, text_key
from snapline.llm.words import words
from tests.llm.rows import docs, prose


def edited(text, places, seed):
    rng, out = random.Random(seed), text.split()
    for i in rng.sample(range(len(out)), places):
        out[i] = f"new{rng.random()}"
    return " ".join(out)


BASE = prose(300, 1)
ROWS = [
    (7, BASE), (3, BASE.upper()), (9, edited(BASE, 3, 1)), (4, edited(BASE, 150, 2)), (11, prose(300, 2)),
    (20, "two words"), (21, "Two, words!"), (22, "other words"), (30, None), (31, None), (32, ""), (33, "!!!"), (34, "!!!"),
    (40, "na " * 500), (41, "na " * 520), (42, "na " * 90), (None, BASE), (50, prose(4, 5)), (50, prose(90, 6)), (51, prose(90, 6)),
]
CLASSES = {7: 3, 3: 3, 9: 3, 4: 4, 11: 11, 20: 20, 21: 20, 22: 22, 30: 30, 31: 31, 32: 32, 33: 33, 34: 34, 40: 40, 41: 40, 42: 42,
           None: 3, 51: 50}


def test_classes_of_odd_rows(spark, tmp_path):
    docs(spark, ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    got = run_near_dedup(spark, str(tmp_path)).collect()
    assert len(got) == len(ROWS)
    assert {r.doc_id: r.class_id for r in got if r.doc_id != 50} == CLASSES


def test_one_document_of_each_class_stays(spark):
    kept = drop_copies(docs(spark, ROWS))
    assert kept.columns == docs(spark, []).columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 11, 20, 22, 30, 31, 32, 33, 34, 40, 42, 50, 50]


def test_large_group_of_variants_is_one_class(spark):
    """Variants of one text are less alike than each is to the original."""
    rows = [(0, BASE)] + [(i, edited(BASE, 5, i)) for i in range(1, 150)]
    found = docs(spark, rows).select("doc_id", text_key().alias("text_key")).join(text_classes(docs(spark, rows)), "text_key")
    assert {r.class_id for r in found.collect()} == {0}


def test_pairs_in_a_family_with_a_shared_passage(spark):
    """Members are 0.75 alike, the two of a pair 0.83, so bands hold many classes."""
    passage = prose(430, 10)
    rows = [(i, f"{passage} {prose(24, 1000 + i // 2)} {prose(46, 2000 + i)}") for i in range(160)]
    frame = docs(spark, rows)
    found = frame.select("doc_id", text_key().alias("text_key")).join(text_classes(frame), "text_key").collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i in range(160)}


def test_empty_table(spark):
    assert drop_copies(docs(spark, [])).collect() == []


@pytest.mark.parametrize("edits", [10, 40])
def test_signatures_estimate_weighted_similarity(edits):
    """Repeated words give shingles counts above one, as in the texts' bags."""
    text = " ".join(prose(60, 3).split() * 5)
    pair = pa.array([text, edited(text, edits, 4)])
    owner, keys, counts = _bags(words(pair), 5)
    a, b = ({k: n for o, k, n in zip(owner, keys, counts) if o == i} for i in (0, 1))
    exact = sum(min(n, b.get(k, 0)) for k, n in a.items()) / sum(max(a.get(k, 0), b.get(k, 0)) for k in {*a, *b})
    found = bag_signatures(owner, keys, counts, 2, 4000)
    assert np.isfinite(found).all()
    assert (found[0] == found[1]).mean() == pytest.approx(exact, abs=0.04)


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(0, 20)] + [(100, i) for i in range(101, 140)] + [(200, 200), (300, 301), (301, 300)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len({found[i] for i in range(21)}) == 1 and len({found[i] for i in range(100, 140)}) == 1
    assert len(set(found.values())) == 3 and found[300] == found[301]
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_few_texts_of_a_family_are_compared(spark, monkeypatch):
    """Texts of common sections are 0.4 to 0.7 alike: all near copies are found without comparing most pairs."""
    passage, sections, rng = prose(120, 10), [prose(40, 100 + i) for i in range(24)], random.Random(1)
    texts = [" ".join([passage, *(sections[j] for j in sorted(rng.sample(range(24), 12)))]) for _ in range(150)]
    texts += [edited(t, 6, i) for i, t in enumerate(texts[:20])]
    compared, verified = [], near_dedup._verified
    monkeypatch.setattr(near_dedup, "_verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(pairs, *rest))
    frame = docs(spark, list(enumerate(texts)))
    found = {r.doc_id: r.class_id for r in frame.select("doc_id", text_key().alias("text_key")).join(text_classes(frame), "text_key").collect()}

    bags = [Counter(zip(*(t.split()[i:] for i in range(5)))) for t in texts]
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total() and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    assert found == dict(enumerate(root)) and len(set(root)) < 155
    # Each round with centres compares a text at most once a band; only the last step could compare all pairs.
    *rounds, last = compared
    assert max(rounds) <= near_dedup.BANDS * len(texts) and last < 0.03 * len(texts) ** 2 / 2
