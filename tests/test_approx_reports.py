"""Approximate and random reports are checked against exact results and bounds."""

import math

from pyspark.sql import functions as F

from snapline.plans import repo_reports as rr


def test_approx_distinct_authors_within_bound(spark, medium_dir):
    approx = {r.repository_url: r.authors_est for r in rr.run_approx_distinct_authors(spark, medium_dir).collect()}
    exact = {r.repository_url: r.authors for r in rr.run_distinct_authors_by_repo(spark, medium_dir).collect()}
    assert approx.keys() == exact.keys()
    for repo, n in exact.items():
        assert abs(approx[repo] - n) <= max(0.05 * n, 2)


def test_approx_percentiles_rank_error(spark, medium_dir):
    cur = rr.current_from_dir(spark, medium_dir)
    hours = {}
    for r in rr._close_hours(cur).collect():
        hours.setdefault(r.repository_url, []).append(r.hours)
    got = rr.approx_time_to_close_percentiles(cur).collect()
    assert {r.repository_url for r in got} == set(hours)
    for r in got:
        vals = sorted(hours[r.repository_url])
        n = len(vals)
        assert r.closed == n
        for p, v in ((0.5, r.p50_hours), (0.9, r.p90_hours)):
            ranks = [i for i, x in enumerate(vals) if math.isclose(x, v, rel_tol=1e-9, abs_tol=1e-9)]
            assert ranks, "estimate must be an observed value"
            assert min(abs(i - p * (n - 1)) for i in ranks) <= 0.01 * n + 1


def test_sample_is_repeatable_and_sized(spark, data_root):
    d = f"{data_root}/sf0.1"
    a = {r.id for r in rr.run_sample_issues_for_review(spark, d).collect()}
    b = {r.id for r in rr.run_sample_issues_for_review(spark, d).collect()}
    assert a == b
    cur = rr.current_from_dir(spark, d)
    open_rows = cur.where(F.col("state") == "open")
    per_repo = {r.repository_url: r["count"] for r in open_rows.groupBy("repository_url").count().collect()}
    sample = rr.sample_issues_for_review(cur, 0.05, 7)
    assert sample.join(open_rows.select("id"), "id", "left_anti").count() == 0
    got = {r.repository_url: r["count"] for r in sample.groupBy("repository_url").count().collect()}
    f = 0.05
    for repo, n in per_repo.items():
        k = got.get(repo, 0)
        assert abs(k - n * f) <= 3 * math.sqrt(n * f * (1 - f)) + 1
    other = {r.id for r in rr.sample_issues_for_review(cur, 0.05, 11).collect()}
    assert other != a
