"""The REST scan against a scripted transport (no network)."""

import json

import pytest

from snapline.sources import rest


class Scripted:
    """A made-up API: a list of responses per URL, served in order."""

    def __init__(self, script):
        self.script = {k: list(v) for k, v in script.items()}
        self.calls = []

    def get(self, url, headers):
        self.calls.append((url, headers))
        return self.script[url].pop(0)


def ok(body, link=None):
    headers = {"Link": link} if link else {}
    return rest.Response(200, headers, json.dumps(body))


BASE = "https://api.example"
FIRST = f"{BASE}/repos/acme/widgets/issues?per_page=100"
SECOND = f"{BASE}/repos/acme/widgets/issues?page=2"


def run(script, cap=1000, now=1000.0):
    t = Scripted(script)
    waits = []
    pages = list(rest.fetch_endpoint(t, BASE, "acme", "widgets", 100, "secret-for-test", cap,
                                     sleep=waits.append, clock=lambda: now))
    return t, pages, waits


def test_two_linked_pages():
    t, pages, _ = run({FIRST: [ok([{"id": 1}, {"id": 2}, {"id": 3}], f'<{SECOND}>; rel="next"')],
                       SECOND: [ok([{"id": 4}, {"id": 5}], f'<{FIRST}>; rel="prev"')]})
    assert len(t.calls) == 2
    assert [p[2] for p in pages] == [1, 2]
    assert sum(len(json.loads(p[3])) for p in pages) == 5
    assert t.calls[0][1]["Authorization"] == "Bearer secret-for-test"
    assert "per_page" not in t.calls[1][0]


@pytest.mark.parametrize("first", [
    rest.Response(429, {}, "{}"),
    rest.Response(403, {"X-RateLimit-Remaining": "0"}, "{}"),
])
def test_rate_limited_is_retried(first):
    t, pages, waits = run({FIRST: [first, ok([])]})
    assert len(pages) == 1 and waits == [2.0]


@pytest.mark.parametrize("status,headers", [(403, {"X-RateLimit-Remaining": "12"}), (404, {}),
                                            (500, {})])
def test_other_errors_fail(status, headers):
    with pytest.raises(rest.FetchFailed):
        run({FIRST: [rest.Response(status, headers, "{}")]})


def test_wait_precedence():
    r = rest.Response(429, {"Retry-After": "30", "X-RateLimit-Reset": "5000"}, "")
    assert rest.wait_seconds(r, 1, 1000.0) == 30.0
    assert rest.wait_seconds(rest.Response(429, {"Retry-After": "0"}, ""), 1, 0) == 0.0
    for reset, want in ((1060, 60.0), (990, 1.0), (1000, 1.0)):
        r = rest.Response(429, {"X-RateLimit-Reset": str(reset)}, "")
        assert rest.wait_seconds(r, 1, 1000.0) == want
    with pytest.raises(rest.FetchFailed):
        rest.wait_seconds(rest.Response(429, {"Retry-After": "soon"}, ""), 1, 0)


def test_endless_rate_limit_gives_six_requests():
    with pytest.raises(rest.FetchFailed):
        t = Scripted({FIRST: [rest.Response(429, {}, "{}")] * 6})
        waits = []
        list(rest.fetch_endpoint(t, BASE, "acme", "widgets", 100, None, 1000, sleep=waits.append))
    assert len(t.calls) == 6 and waits == [2.0, 4.0, 8.0, 16.0, 32.0]


def test_self_link_stops_at_cap():
    t, pages, _ = run({FIRST: [ok([], f'<{FIRST}>; rel="next"')]}, cap=1)
    assert len(t.calls) == 1 and pages[0][4] is True


def test_scan_runs_on_executors(spark):
    script = {f"{BASE}/repos/{o}/{r}/issues?per_page=50": [ok([{"id": i}])]
              for i, (o, r) in enumerate([("acme", "a"), ("acme", "b"), ("zeta", "c")])}
    eps = spark.createDataFrame([("acme", "a", 50), ("acme", "b", 50), ("zeta", "c", 50)],
                                "owner string, repo string, per_page int")
    pages = rest.rest_paginated_scan(eps, BASE, transport=Scripted(script), max_tasks=2)
    got = sorted((r.owner, r.repo, r.page, json.loads(r.body)[0]["id"]) for r in pages.collect())
    assert got == [("acme", "a", 1, 0), ("acme", "b", 1, 1), ("zeta", "c", 1, 2)]
    assert "token" not in " ".join(pages.columns)
