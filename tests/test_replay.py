"""Fetching from recorded answers, compared with a plain-Python client that asks one url at a time."""

import random
from datetime import datetime, timezone

import pytest

from snapline.sources.replay import replay_scan

BASE = "https://api.example"
NOON = datetime(2026, 1, 31, 12, tzinfo=timezone.utc)
RECORDED = ("exchange_id long, url string, answered_at timestamp, status int, retry_after string, "
            "ratelimit_remaining string, ratelimit_reset long, link string, body string")


def first(name):
    return f"{BASE}/repos/acme/{name}/issues?per_page=10"


def answer(url, status=200, to=None, retry_after=None, remaining="9", reset=None):
    link = f'<{BASE}/first>; rel="first", <{to}>; rel="next"' if to else None
    return (url, NOON, status, retry_after, remaining, reset, link)


def fetch(answers, name, cap):
    """One endpoint's rows, by the rules in words: every request asks the next answer of its url."""
    asked, url, rows = {}, first(name), []
    for page in range(1, cap + 1):
        retries, waited = 0, 0.0
        while True:
            of_url = [(i, a) for i, a in enumerate(answers) if a[0] == url]
            if not of_url:
                return [(0, None, None, None, False, 404)]
            i, (_, _, status, retry_after, remaining, reset, link) = of_url[min(asked.get(url, 0), len(of_url) - 1)]
            asked[url] = asked.get(url, 0) + 1
            if status == 200:
                break
            limited = status == 429 or (status == 403 and remaining == "0")
            if not limited or retries == 5 or retry_after == "soon":
                return [(0, None, None, None, False, status)]
            retries += 1
            waited += (float(retry_after) if retry_after else max(1.0, reset - NOON.timestamp()) if reset else 2.0 ** retries)
        url = link.split("<")[2].split(">")[0] if link else None
        rows.append((page, f"body {i}", retries, waited, bool(url) and page == cap, None))
        if not url:
            break
    return rows


def check(spark, answers, names, cap=1000):
    recorded = spark.createDataFrame([(i, *a, f"body {i}") for i, a in enumerate(answers)], RECORDED)
    listed = spark.createDataFrame([(i, "acme", n, 10) for i, n in enumerate(names)],
                                   "endpoint_id long, owner string, repo string, per_page int")
    got = {}
    for r in replay_scan(listed, recorded, BASE, cap).collect():
        got.setdefault(r.endpoint_id, []).append(tuple(r)[1:])
    assert {i: sorted(rows, key=lambda r: r[0]) for i, rows in got.items()} == {
        i: fetch(answers, n, cap) for i, n in enumerate(names)}


def test_chains_retries_and_failures(spark):
    """Answers made up for the test: chains of 1 to 9 pages, waits of each kind, each way to fail."""
    long = [answer(first("long"), to="p2")] + [answer(f"p{i}", to=f"p{i + 1}") for i in range(2, 9)] + [answer("p9")]
    limited = [answer(first("slow"), 429, retry_after="1.5"), answer(first("slow"), 403, remaining="0", reset=int(NOON.timestamp()) + 40),
               answer(first("slow"), 403, remaining="0", reset=5), answer(first("slow"), 429), answer(first("slow"))]
    sixth = [answer(first("sixth"), 429)] * 6 + [answer(first("sixth"))]
    stuck = [answer(first("stuck"), 403, remaining="0")]
    others = [answer(first("soon"), 429, retry_after="soon"), answer(first("soon")), answer(first("down"), 500), answer(first("down")),
              answer(first("denied"), 403), answer(first("dangling"), to="nowhere")]
    check(spark, long + limited + sixth + stuck + others,
          ["long", "slow", "sixth", "stuck", "soon", "down", "denied", "dangling", "unrecorded"])


def test_loops_run_to_the_cap(spark):
    """A page that links to itself, a loop of three urls, and a url that answers otherwise when asked again."""
    itself = [answer(first("self"), to="s2"), answer("s2", to="s2")]
    loop = [answer(first("loop"), to="a"), answer("a", to="b"), answer("b", 429, retry_after="2"), answer("b", to="c"), answer("c", to="a")]
    leaves = [answer(first("leaves"), to="x"), answer("x", to="y"), answer("x", to="y"), answer("x", to="z"), answer("y", to="x"), answer("z")]
    fails = [answer(first("fails"), to="v"), answer("v", to="v"), answer("v", to="v"), answer("v", 500)]
    check(spark, itself + loop + leaves + fails, ["self", "loop", "leaves", "fails"], cap=17)
    check(spark, itself + loop + leaves + fails, ["self", "loop", "leaves", "fails"], cap=1)


@pytest.mark.parametrize("seed", [1, 2])
def test_random_recordings(spark, seed):
    rnd = random.Random(seed)
    names = [f"r{i}" for i in range(6)]
    urls = [first(n) for n in names] + [f"u{i}" for i in range(8)]
    answers = [answer(rnd.choice(urls), rnd.choice([200] * 9 + [429, 403]), rnd.choice(urls + [None]), None, "0") for _ in range(60)]
    check(spark, answers, names, cap=12)


def test_no_answers_and_no_endpoints(spark):
    check(spark, [], ["lost"])
    check(spark, [answer(first("a"))], [])
