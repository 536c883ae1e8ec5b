"""Searches from the stored index against scores of every text, and against what a search may read."""

import math
import re
from collections import Counter

import pytest

from snapline.plans import search

SCHEMA = "id long, title string, body string"
# Made-up issues with repeats, marks, other scripts, odd case and texts without words.
ISSUES = [(1, "Crash on start", "crash CRASH, again"), (2, "start", None), (3, None, "café crash"), (4, "Café", "naïve"), (5, "...", "!?"),
          (6, "crash", "start"), (7, "crash", "start"), (8, "ошибка Ошибка", "x1 x1y"), (9, None, None)] + [(i, "crash", f"w{i % 7} " * (i % 5)) for i in range(20, 60)]


def brute(searches, hits):
    split = lambda t: re.findall(r"(?:[^\W_]|[̀-ͯ])+", (t or "").lower())
    docs = {i: split(t) + split(b) for i, t, b in ISSUES}
    mean = sum(map(len, docs.values())) / len(docs)
    out = []
    for s in dict.fromkeys(searches):
        scores = {}
        for w in set(split(s)):
            known = [i for i, d in docs.items() if w in d]
            for i in known:
                f = Counter(docs[i])[w]
                scores[i] = scores.get(i, 0) + math.log(1 + (len(docs) - len(known) + .5) / (len(known) + .5)) * 2.2 * f / (f + .3 + .9 * len(docs[i]) / mean)
        best = sorted((-round(v, 6), i) for i, v in scores.items())[:hits]
        out += [(s, n + 1, i, dict((a, t) for a, t, _ in ISSUES)[i], -v) for n, (v, i) in enumerate(best)]
    return sorted(out)


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("search") / "index")
    search.write_search_index(spark.createDataFrame(ISSUES, SCHEMA), root)
    return root


@pytest.mark.parametrize("hits", [1, 5, 100])
def test_ranks_equal_scoring_every_issue(spark, index, hits):
    searches = ["crash start", "START, crash crash!", "café", "ошибка x1", "nothing here", "", "?!", "crash start"]
    assert sorted(map(tuple, search.search_issues(spark, index, searches, hits).collect())) == brute(searches, hits)


def test_a_search_reads_only_its_words(spark, index):
    plan = search.search_issues(spark, index, ["crash"])._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan" in line]
    entries = [line[line.index("PartitionFilters"):] for line in scans if "index/words" in line]
    assert entries
    for entry in entries:
        assert "folder" in entry.split("PushedFilters")[0] and "word" in entry.split("PushedFilters")[1].split("ReadSchema")[0]
    assert "body" not in plan


def test_no_issues(spark, tmp_path):
    root = str(tmp_path / "index")
    search.write_search_index(spark.createDataFrame([], SCHEMA), root)
    assert search.search_issues(spark, root, ["crash"]).collect() == []
