import re
from collections import defaultdict

from snapline.llm.line_dedup import BLANKS, dedup_lines
from tests.llm.rows import docs

ROWS = [
    (5, "A shared line here\nonly five"), (2, "\ta SHARED line here \nshort\na shared line here"), (3, "short\nA Shared Line Here"),
    (9, None), (10, ""), (11, "\n\n"), (12, "ÄRGER über alles\nx"), (13, "Ärger über alles"), (14, "ÄRGER über alles"),
    (None, "a shared line here"), (None, "lines without an id"), (15, "lines without an id"), (15, "lines without an id\nother text here"),
    (20, "z" * 200_000), (21, "z" * 200_000 + "\nmore of it here"),
]


def brute(rows):
    low = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(BLANKS))
    rank = lambda doc: 2**63 - 1 if doc is None else doc
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[low(line)].add(rank(doc))
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(low(x)) < 10 or len(holders[low(x)]) < 2 or min(holders[low(x)]) == rank(doc)]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def result(frame):
    return sorted(((r.doc.doc_id, r.doc.text, r.n_lines, r.n_dropped) for r in frame.collect()), key=repr)


def test_matches_brute_force_on_odd_rows(spark):
    out = dedup_lines(docs(spark, ROWS))
    assert result(out) == brute(ROWS)
    assert out.select("doc.*").columns == docs(spark, ROWS).columns


def test_full_filter_changes_nothing(spark):
    """A tiny filter suspects every line; the exact step still decides."""
    assert result(dedup_lines(docs(spark, ROWS).repartition(3), filter_bits=6)) == brute(ROWS)


def test_empty_table(spark):
    assert dedup_lines(docs(spark, [])).collect() == []
