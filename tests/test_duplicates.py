"""Similar issues against a comparison of all pairs."""

import random
from itertools import combinations

import pytest

from snapline.plans import duplicates
from tests.oracle import assert_same

SCHEMA = "repository_url string, id long, title string, body string"


def all_pairs(rows, threshold):
    sets = [(repo, i, set(f"{title or ''} {body or ''}".lower().split())) for repo, i, title, body in rows]
    out = {}
    for (ra, a, x), (rb, b, y) in combinations(sets, 2):
        if ra == rb and x and y and len(x & y) / len(x | y) >= threshold:
            out[min(a, b), max(a, b)] = (ra, len(x & y) / len(x | y))
    return out


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 1.0])
def test_every_pair_is_found(spark, threshold):
    """Made-up issues: families with small edits, copies, empty texts, and one large repository."""
    rnd = random.Random(7)
    vocabulary = [f"w{int(rnd.paretovariate(0.6))}" for _ in range(400)]
    rows = [("big", 9001, None, None), ("big", 9002, " ", "\r\n"), ("big", 9003, "One", None), ("big", 9004, None, "one\r\nONE")]
    for i in range(220):
        base = rnd.sample(vocabulary, rnd.randint(1, 40)) if i % 4 == 0 else rows[-1][3].split()
        words = [w if rnd.random() > 0.15 else rnd.choice(vocabulary) for w in base]
        rows.append((rnd.choice(["big", "big", "big", "small"]), i, rnd.choice([None, "Crash"]), " ".join(words)))
    got = duplicates.find_duplicate_issues(spark.createDataFrame(rows, SCHEMA), threshold)
    assert {(r.id, r.duplicate_id): (r.repository_url, r.similarity) for r in got.collect()} == all_pairs(rows, threshold)


def rows_of_joins(df):
    """Rows that each join gave when ``df`` was collected."""
    todo, rows = [df._jdf.queryExecution().executedPlan()], []
    while todo:
        node = todo.pop()
        kind = node.getClass().getSimpleName()
        if "Join" in kind:
            rows.append(node.metrics().apply("numOutputRows").value())
        if kind == "AdaptiveSparkPlanExec":
            todo.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            todo.append(node.plan())
        else:
            todo += [node.children().apply(i) for i in range(node.children().size())]
    return rows


def test_unlike_issues_are_ruled_out_within_the_join(spark):
    """Made-up issues of one repository and a small vocabulary: most pairs share a word, hardly any is alike."""
    rnd = random.Random(3)
    rows = [("r", i, None, " ".join(rnd.sample([f"w{k}" for k in range(300)], 30))) for i in range(400)]
    rows += [("r", 1000 + i, "Again", rows[i][3]) for i in range(10)]
    got = duplicates.find_duplicate_issues(spark.createDataFrame(rows, SCHEMA))
    assert {(r.id, r.duplicate_id) for r in got.collect()} == set(all_pairs(rows, 0.5)) >= {(i, 1000 + i) for i in range(10)}
    joins = rows_of_joins(got)
    assert joins and max(joins) < 10 * len(rows)


def test_without_issues(spark):
    assert duplicates.find_duplicate_issues(spark.createDataFrame([], SCHEMA)).collect() == []


def test_against_reference_sql(spark, medium_dir):
    assert_same(duplicates.run_find_duplicate_issues(spark, medium_dir), medium_dir, duplicates.FIND_DUPLICATE_ISSUES_SQL)
