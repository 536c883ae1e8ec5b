import pytest

from snapline.plans import fetch_reports as fr
from snapline.sources import responses as rs
from tests.oracle import assert_same

CASES = [
    ("rate_limit_waits", rs.run_rate_limit_waits, rs.RATE_LIMIT_WAITS_SQL),
    ("fetch_issue_pages", rs.run_fetch_issue_pages, rs.FETCH_ISSUE_PAGES_SQL),
    ("run_outcomes", rs.run_run_outcomes, rs.RUN_OUTCOMES_SQL),
    ("validate_endpoints", fr.run_validate_endpoints, fr.VALIDATE_ENDPOINTS_SQL),
    ("endpoint_fetch_history", fr.run_endpoint_fetch_history, fr.ENDPOINT_FETCH_HISTORY_SQL),
    ("page_fill_report", fr.run_page_fill_report, fr.PAGE_FILL_REPORT_SQL),
    ("fetch_quota_forecast", fr.run_fetch_quota_forecast, fr.FETCH_QUOTA_FORECAST_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_fetch_matches_sql(spark, data_root, folder, name, run, sql):
    d = f"{data_root}/{folder}"
    assert_same(run(spark, d), d, sql)


def test_endpoint_rules(spark):
    # Made-up endpoint list: page sizes at and beyond the bounds, blanks, case variants.
    rows = [(1, "acme", "w", 1), (2, "acme", "x", 50), (3, "acme", "y", 100), (4, "acme", "z", None),
            (5, "acme", "a", 0), (6, "acme", "b", -5), (7, "acme", "c", 101),
            (8, " ACME ", "W", 30), (9, "acme", "w", 30), (10, "  ", "q", 10)]
    eps = spark.createDataFrame(rows, "endpoint_id long, owner string, repo string, per_page int")
    got = {r.endpoint_id: r for r in fr.validate_endpoints(eps).collect()}
    assert [got[i].valid for i in range(1, 11)] == [True, True, True, True, False, False, False,
                                                    True, True, False]
    assert got[4].per_page_used == 100
    assert (got[8].owner_norm, got[8].repo_norm) == ("acme", "w")
    assert got[8].duplicate_of == 1 and got[9].duplicate_of == 1 and got[1].duplicate_of is None
    fetched = {r.endpoint_id for r in fr.endpoints_to_fetch(eps).collect()}
    assert fetched == {1, 2, 3, 4}


def _log(spark, runs):
    """Made-up response logs: run_id -> list of (page, attempt, status, retry_after, remaining, link)."""
    from datetime import datetime, timedelta
    rows, rid = [], 0
    for run_id, responses in runs.items():
        t0 = datetime(2026, 1, 15, 12, 0, 0)
        for seq, (page, attempt, status, retry_after, remaining, link) in enumerate(responses, 1):
            rid += 1
            rows.append((rid, run_id, "acme", "w", f"https://api.example/x?per_page=2&page={page}",
                         seq, page, attempt, t0 + timedelta(seconds=seq), status, retry_after,
                         remaining, None, link, "[1, 2]" if status == 200 else "{}"))
    return spark.createDataFrame(rows, "response_id long, run_id long, owner string, repo string, "
                                       "request_url string, request_seq int, page int, attempt int, "
                                       "requested_at timestamp, status int, retry_after string, "
                                       "ratelimit_remaining string, ratelimit_reset long, "
                                       "link string, body string")


NEXT = '<https://api.example/x?page=9>; rel="next"'
PREV = '<https://api.example/x?page=1>; rel="prev"'


def test_run_outcomes_by_hand(spark):
    from snapline.sources import responses as rs
    log = _log(spark, {
        1: [(1, a, 429, None, None, None) for a in range(1, 7)],           # six 429s
        2: [(1, 1, 200, None, "9", NEXT), (2, 1, 429, "soon", "9", None)],  # unusable wait
        3: [(p, 1, 200, None, "9", NEXT) for p in (1, 2, 3)],               # reaches cap 2
        4: [(1, 1, 200, None, "9", NEXT)],                                  # log ends
        5: [(1, 1, 200, None, "9", NEXT), (2, 1, 200, None, "9", PREV)],    # prev-only stops
    })
    out = {r.run_id: r for r in rs.run_outcomes(log, cap=2).collect()}
    assert (out[1].outcome, out[1].failure_status, out[1].rate_limited, out[1].total_wait) == \
        ("failed", 429, 6, 62.0)
    assert (out[2].outcome, out[2].failure_status, out[2].pages_ok) == ("failed", 429, 1)
    assert (out[3].outcome, out[3].pages_ok) == ("truncated", 2)
    assert (out[4].outcome, out[4].pages_ok) == ("truncated", 1)  # a next link remains
    assert (out[5].outcome, out[5].pages_ok) == ("complete", 2)
    pages = {(r.run_id, r.page): r.truncated for r in rs.fetch_issue_pages(log, cap=2).collect()}
    assert pages == {(3, 1): False, (3, 2): True, (4, 1): True, (5, 1): False, (5, 2): False}


def test_rate_limit_waits_by_hand(spark):
    from datetime import datetime, timezone

    from snapline.sources import responses as rs
    t = datetime(2026, 1, 15, 12, 0, 0, tzinfo=timezone.utc)
    now = int(t.timestamp())
    # Made-up rate-limited responses: (id, attempt, status, retry_after, remaining, reset).
    cases = [(1, 1, 429, "30", None, now + 5000), (2, 1, 429, "0", None, None),
             (3, 1, 429, None, None, now + 60), (4, 1, 429, None, None, now - 10),
             (5, 1, 403, None, "0", now), (6, 3, 429, None, None, None),
             (7, 2, 429, "1.5", None, None), (8, 1, 429, "soon", None, None),
             (9, 6, 429, None, None, None), (10, 1, 403, None, "7", None)]
    rows = [(i, 1, "o", "r", "u", i, 1, a, t, s, ra, rem, reset, None, "{}")
            for i, a, s, ra, rem, reset in cases]
    log = spark.createDataFrame(rows, "response_id long, run_id long, owner string, repo string, "
                                      "request_url string, request_seq int, page int, attempt int, "
                                      "requested_at timestamp, status int, retry_after string, "
                                      "ratelimit_remaining string, ratelimit_reset long, "
                                      "link string, body string")
    got = {r.response_id: (r.wait_seconds, r.source) for r in rs.rate_limit_waits(log).collect()}
    assert got == {1: (30.0, "retry_after"), 2: (0.0, "retry_after"), 3: (60.0, "reset"),
                   4: (1.0, "reset"), 5: (1.0, "reset"), 6: (8.0, "backoff"),
                   7: (1.5, "retry_after"), 8: (None, "invalid"), 9: (None, "exhausted")}
