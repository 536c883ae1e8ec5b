import pytest

from snapline.plans import repo_reports as rr
from tests.oracle import assert_same

CASES = [
    ("repo_issue_summary", rr.run_repo_issue_summary, rr.REPO_ISSUE_SUMMARY_SQL),
    ("author_association_mix", rr.run_author_association_mix, rr.AUTHOR_ASSOCIATION_MIX_SQL),
    ("bot_activity", rr.run_bot_activity, rr.BOT_ACTIVITY_SQL),
    ("closed_by_others", rr.run_closed_by_others, rr.CLOSED_BY_OTHERS_SQL),
    ("distinct_authors_by_repo", rr.run_distinct_authors_by_repo, rr.DISTINCT_AUTHORS_BY_REPO_SQL),
    ("first_time_contributions", rr.run_first_time_contributions, rr.FIRST_TIME_CONTRIBUTIONS_SQL),
    ("issue_type_mix", rr.run_issue_type_mix, rr.ISSUE_TYPE_MIX_SQL),
    ("lock_reason_report", rr.run_lock_reason_report, rr.LOCK_REASON_REPORT_SQL),
    ("state_reason_mix", rr.run_state_reason_mix, rr.STATE_REASON_MIX_SQL),
    ("issue_number_gaps", rr.run_issue_number_gaps, rr.ISSUE_NUMBER_GAPS_SQL),
    ("repo_activity_rollup", rr.run_repo_activity_rollup, rr.REPO_ACTIVITY_ROLLUP_SQL),
    ("reaction_breakdown", rr.run_reaction_breakdown, rr.REACTION_BREAKDOWN_SQL),
    ("body_text_profile", rr.run_body_text_profile, rr.BODY_TEXT_PROFILE_SQL),
    ("blocked_issues", rr.run_blocked_issues, rr.BLOCKED_ISSUES_SQL),
    ("sub_issue_progress", rr.run_sub_issue_progress, rr.SUB_ISSUE_PROGRESS_SQL),
    ("stale_open_issues", rr.run_stale_open_issues, rr.STALE_OPEN_ISSUES_SQL),
    ("issue_age_buckets", rr.run_issue_age_buckets, rr.ISSUE_AGE_BUCKETS_SQL),
    ("weekly_created_vs_closed", rr.run_weekly_created_vs_closed, rr.WEEKLY_CREATED_VS_CLOSED_SQL),
    ("time_to_close_by_repo", rr.run_time_to_close_by_repo, rr.TIME_TO_CLOSE_BY_REPO_SQL),
    ("pull_request_merge_stats", rr.run_pull_request_merge_stats, rr.PULL_REQUEST_MERGE_STATS_SQL),
    ("top_reacted_issues", rr.run_top_reacted_issues, rr.TOP_REACTED_ISSUES_SQL),
    ("top_authors_by_repo", rr.run_top_authors_by_repo, rr.TOP_AUTHORS_BY_REPO_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, folder, name, run, sql):
    d = f"{data_root}/{folder}"
    assert_same(run(spark, d), d, sql)


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_exact_percentiles_on_a_skewed_group(spark, reuse):
    """Made-up values; the ranks must not depend on Spark computing a shuffle only once."""
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    import random

    from snapline.operators.quantiles import exact_percentiles
    rng = random.Random(3)
    rows = [("hot", rng.random() * 100) for _ in range(3000)] + \
           [(f"g{i}", float(v)) for i in range(20) for v in range(i + 1)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.p50, r.p90) for r in
           exact_percentiles(df, "g", "v", [0.5, 0.9], ["p50", "p90"], partitions=7).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    for g, vals in groups.items():
        vals.sort()
        n = len(vals)
        for p, want in ((0.5, got[g][1]), (0.9, got[g][2])):
            pos = p * (n - 1)
            lo, hi = int(pos // 1), int(-(-pos // 1))
            exact = vals[lo] + (vals[hi] - vals[lo]) * (pos - lo)
            assert abs(exact - want) < 1e-9
        assert got[g][0] == n
    spark.conf.unset("spark.sql.exchange.reuse")
