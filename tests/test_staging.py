from datetime import datetime

from pyspark.sql import functions as F

from snapline.plans import staging
from tests.oracle import assert_same

JSON = ("labels_json", "assignees_json")


def test_stage_issues_matches_sql(spark, medium_dir):
    df = staging.run_stage_issues(spark, medium_dir)
    assert df.columns == staging.STAGING_COLUMNS
    assert_same(df, medium_dir, staging.STAGE_ISSUES_SQL, JSON)
    assert spark.table(staging.STAGING_VIEW).count() == df.count()


def test_stage_issues_as_of_matches_sql(spark, medium_dir):
    df = staging.run_stage_issues_as_of(spark, medium_dir)
    assert_same(df, medium_dir, staging.STAGE_ISSUES_AS_OF_SQL, JSON)


def _wh(spark, rows):
    cols = ["id", "ingestion_date", "_loaded_at", "updated_at", "title"]
    return spark.createDataFrame(rows, cols)


def test_latest_loaded_wins_and_null_load_time_ranks_first(spark):
    d = lambda s: datetime.fromisoformat(s)
    rows = [
        # an old day reloaded last wins over a newer day
        (1, d("2026-01-01").date(), d("2026-01-09 00:00"), d("2025-01-01"), "old-reloaded"),
        (1, d("2026-01-02").date(), d("2026-01-03 00:00"), d("2025-01-02"), "newer-day"),
        # a null load time ranks above every known one
        (2, d("2026-01-01").date(), None, d("2025-01-01"), "unknown-load"),
        (2, d("2026-01-02").date(), d("2026-01-03 00:00"), d("2025-01-02"), "known-load"),
        # equal load times: the later day, then the later update
        (3, d("2026-01-01").date(), d("2026-01-05 00:00"), d("2025-01-05"), "earlier-day"),
        (3, d("2026-01-02").date(), d("2026-01-05 00:00"), d("2025-01-01"), "later-day"),
    ]
    cur = staging.current_issues(_wh(spark, rows))
    got = {r.id: r.title for r in cur.collect()}
    assert got == {1: "old-reloaded", 2: "unknown-load", 3: "later-day"}


def test_current_rows_plan_has_one_shuffle(spark, small_dir):
    df = staging.current_issues(spark.read.parquet(f"{small_dir}/warehouse_issues.parquet"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 1


def test_as_of_excludes_unknown_load_times(spark):
    d = lambda s: datetime.fromisoformat(s)
    rows = [
        (1, d("2026-01-01").date(), None, d("2025-01-01"), "unknown"),
        (1, d("2026-01-02").date(), d("2026-01-03 00:00"), d("2025-01-02"), "known"),
        (2, d("2026-01-05").date(), d("2026-01-06 00:00"), d("2025-01-05"), "too-late"),
    ]
    df = _wh(spark, rows).withColumns({
        c: F.lit(None).cast("string") for c in (
            "node_id", "number", "body", "state", "state_reason", "locked", "draft",
            "pull_request", "author_association", "active_lock_reason", "comments", "user",
            "assignee", "closed_by", "milestone", "reactions", "sub_issues_summary", "labels",
            "assignees", "created_at", "closed_at")})
    got = {r.issue_id: r.title for r in
           staging.stage_issues_as_of(df, datetime(2026, 1, 4)).collect()}
    assert got == {1: "known"}
