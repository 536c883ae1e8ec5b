import re

import pytest

from snapline.llm.decontaminate import drop_contaminated, item_hits
from tests.llm.rows import docs, prose

LONG = prose(30, 1)
ITEMS = [(1, LONG), (2, "Two words"), (3, None), (4, "?!"), (10, " ".join(LONG.split()[5:20])), (11, "the"), (12, "two, words")]
ROWS = [
    (1, LONG.upper()), (2, prose(400, 2) + " " + " ".join(LONG.split()[3:17]) + " " + prose(100, 3)), (3, " ".join(LONG.split()[:12])),
    (4, None), (5, ""), (6, "..."), (7, "two WORDS two words the two"), (8, prose(50, 4)), (8, "the " * 300), (None, "the end"),
    (9, "two words"), (9, "two words"), (12, "x" * 100_000 + " two words"),
]


def words(text):
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


def brute(rows, items):
    windows = [(str(i), w[a:a + 13]) for i, t in items for w in [words(t)] for a in range(max(len(w) - 12, min(len(w), 1)))]
    out = set()
    for doc, text in rows:
        own, hit, found = words(text), set(), set()
        for item, window in windows:
            for a in range(len(own) - len(window) + 1):
                if own[a:a + len(window)] == window:
                    hit |= set(range(a, a + len(window)))
                    found.add(item)
        out.add((doc, len(own), len(hit), tuple(sorted(found)), len(hit) > 0 and 20 * len(hit) >= len(own)))
    return out


@pytest.fixture
def items(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


def test_matches_brute_force_on_odd_rows(spark, items):
    out = item_hits(docs(spark, ROWS), items).collect()
    assert {(r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated) for r in out} == brute(ROWS, ITEMS)
    assert len(out) == len(set(ROWS))


def test_drops_only_contaminated_rows(spark, items):
    kept = drop_contaminated(docs(spark, ROWS), items)
    assert kept.columns == docs(spark, []).columns
    tainted = {(d, n) for d, n, *_, bad in brute(ROWS, ITEMS) if bad}
    assert sorted((r.doc_id or 0, len(r.text or "")) for r in kept.collect()) == sorted(
        (d or 0, len(t or "")) for d, t in ROWS if (d, len(words(t))) not in tainted)


def test_empty_tables(spark, items):
    assert item_hits(docs(spark, []), items).collect() == []
    assert [r.n_hit for r in item_hits(docs(spark, [(1, "the")]), items.limit(0)).collect()] == [0]
