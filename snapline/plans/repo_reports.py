"""Per-repository reports over the current issue rows.

Every report starts from ``current_issues`` (one row per issue id, chosen
exactly as the staging view chooses it) and groups by repository.  Grouping
keys are low-cardinality, so each report is one shuffle of partially
aggregated rows on top of the one shuffle that picks current rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from snapline.functions.json import json_fields
from snapline.functions.timestamps import hours_between, iso_to_utc
from snapline.operators.quantiles import exact_percentiles
from snapline.plans.staging import CURRENT_ROWS_SQL, current_issues
from snapline.sources.tables import warehouse_issues
from snapline.session import apply_required_conf

# Author associations that mark a first contribution to a repository.
FIRST_TIMER_ASSOCIATIONS = ("FIRST_TIME_CONTRIBUTOR", "FIRST_TIMER")

# Default reference time for age and staleness reports.
DEFAULT_AS_OF = datetime(2026, 1, 31, 0, 0, 0)

_USER = {"id": T.LongType(), "login": T.StringType(), "type": T.StringType()}


def current_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_required_conf(spark)
    return current_issues(warehouse_issues(spark, data_dir))


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _is_open() -> Column:
    return F.col("state") == "open"


# --- summaries ---------------------------------------------------------------

def repo_issue_summary(current: DataFrame) -> DataFrame:
    """Issues, pull requests, open, closed, draft and locked items per repository."""
    return (current.groupBy("repository_url").agg(
        F.count(F.lit(1)).alias("items"),
        _count_if(F.col("pull_request").isNotNull()).alias("pull_requests"),
        _count_if(_is_open()).alias("open"),
        _count_if(F.col("state") == "closed").alias("closed"),
        _count_if(F.col("draft")).alias("drafts"),
        _count_if(F.col("locked")).alias("locked"))
        .withColumn("pr_share", F.col("pull_requests") / F.col("items")))


def author_association_mix(current: DataFrame) -> DataFrame:
    """How current issues split by the author's association, per repository."""
    counts = current.groupBy("repository_url", "author_association").agg(
        F.count(F.lit(1)).alias("items"))
    # The window runs over already aggregated rows: a handful per repository.
    total = F.sum("items").over(Window.partitionBy("repository_url"))
    return counts.withColumn("share", F.col("items") / total)


def bot_activity(current: DataFrame) -> DataFrame:
    """Issues opened by automation accounts (user.type 'Bot') per repository."""
    user = json_fields("user", _USER)
    df = current.select("repository_url", user.alias("u"))
    is_bot = F.col("u.type") == "Bot"
    return (df.groupBy("repository_url").agg(
        _count_if(is_bot).alias("bot_items"),
        F.count_distinct(F.when(is_bot, F.col("u.id"))).alias("bot_authors"),
        F.count(F.lit(1)).alias("_items"))
        .select("repository_url", "bot_items", "bot_authors",
                (F.col("bot_items") / F.col("_items")).alias("bot_share")))


def closed_by_others(current: DataFrame) -> DataFrame:
    """Closed issues, and how many were closed by someone other than their author."""
    df = current.where(F.col("state") == "closed").select(
        "repository_url", json_fields("user", _USER).alias("u"),
        json_fields("closed_by", _USER).alias("c"))
    has_closer = F.col("c.id").isNotNull()
    return (df.groupBy("repository_url").agg(
        F.count(F.lit(1)).alias("closed"),
        _count_if(has_closer).alias("with_closer"),
        _count_if(has_closer & (F.col("c.id") != F.col("u.id"))).alias("by_others"))
        .withColumn("share", F.when(F.col("with_closer") > 0,
                                    F.col("by_others") / F.col("with_closer"))))


def distinct_authors_by_repo(current: DataFrame) -> DataFrame:
    """Exact distinct authors, and distinct first-time contributors, per repository."""
    df = current.select("repository_url", "author_association",
                        json_fields("user", _USER).alias("u"))
    first = F.col("author_association").isin(*FIRST_TIMER_ASSOCIATIONS)
    return df.groupBy("repository_url").agg(
        F.count_distinct(F.col("u.id")).alias("authors"),
        F.count_distinct(F.when(first, F.col("u.id"))).alias("first_timers"))


def first_time_contributions(current: DataFrame) -> DataFrame:
    """Pull requests by first-time contributors, and how many were merged."""
    pr = json_fields("pull_request", {"merged_at": T.StringType()})
    df = (current.where(F.col("pull_request").isNotNull()
                        & F.col("author_association").isin(*FIRST_TIMER_ASSOCIATIONS))
          .select("repository_url", pr.alias("p"), json_fields("user", _USER).alias("u")))
    return df.groupBy("repository_url").agg(
        F.count(F.lit(1)).alias("prs"),
        _count_if(F.col("p.merged_at").isNotNull()).alias("merged"),
        F.count_distinct(F.col("u.id")).alias("authors"))


def issue_type_mix(current: DataFrame) -> DataFrame:
    """Issues (not pull requests) by declared issue type; untyped ones under null."""
    df = current.where(F.col("pull_request").isNull()).select(
        "repository_url", "state",
        json_fields("type", {"name": T.StringType()})["name"].alias("type_name"))
    return df.groupBy("repository_url", "type_name").agg(
        F.count(F.lit(1)).alias("items"), _count_if(_is_open()).alias("open"))


def lock_reason_report(current: DataFrame) -> DataFrame:
    """Locked issues by lock reason; a null reason is its own group."""
    return (current.where(F.col("locked"))
            .groupBy("repository_url", "active_lock_reason")
            .agg(F.count(F.lit(1)).alias("items")))


def state_reason_mix(current: DataFrame) -> DataFrame:
    """Issues by state and the reason recorded for it."""
    return (current.groupBy("repository_url", "state", "state_reason")
            .agg(F.count(F.lit(1)).alias("items")))


def issue_number_gaps(current: DataFrame) -> DataFrame:
    """Issue numbers missing between the smallest and largest current number."""
    return (current.groupBy("repository_url").agg(
        F.min("number").alias("min_number"), F.max("number").alias("max_number"),
        F.count_distinct("number").alias("present"))
        .withColumn("missing", F.col("max_number") - F.col("min_number") + 1 - F.col("present")))


def repo_activity_rollup(current: DataFrame) -> DataFrame:
    """Current and open issues by owner and repository, by owner, and in total.

    ``level`` is 2 for owner and repository, 1 for an owner, 0 for the total.
    """
    parts = F.split(F.col("repository_url"), "/")
    df = current.select(F.element_at(parts, -2).alias("owner"),
                        F.element_at(parts, -1).alias("repo"), "state")
    return (df.rollup("owner", "repo").agg(
        F.count(F.lit(1)).alias("items"), _count_if(_is_open()).alias("open"),
        F.grouping_id().alias("_gid"))
        .select((F.lit(2) - F.bit_count("_gid")).cast("int").alias("level"),
                "owner", "repo", "items", "open"))


def reaction_breakdown(current: DataFrame) -> DataFrame:
    """Reaction totals of each kind, and rows whose total disagrees with the kinds."""
    kinds = ["thumbs_up", "thumbs_down", "laugh", "hooray", "confused", "heart", "rocket", "eyes"]
    r = json_fields("reactions", {k: T.LongType() for k in ["total_count"] + kinds})
    df = current.select("repository_url", r.alias("r"))
    val = {k: F.coalesce(F.col(f"r.{k}"), F.lit(0)) for k in ["total_count"] + kinds}
    kind_sum = sum((val[k] for k in kinds[1:]), val[kinds[0]])
    aggs = [F.sum(val[k]).alias(k) for k in ["total_count"] + kinds]
    aggs.append(_count_if(val["total_count"] != kind_sum).alias("mismatched"))
    return df.groupBy("repository_url").agg(*aggs)


def body_text_profile(current: DataFrame) -> DataFrame:
    """Missing, empty, CRLF and non-ASCII bodies, and body length spread."""
    body = F.col("body")
    n_chars = F.char_length(body)
    return current.groupBy("repository_url").agg(
        F.count(F.lit(1)).alias("items"),
        _count_if(body.isNull()).alias("null_bodies"),
        _count_if(body == "").alias("empty_bodies"),
        _count_if(F.instr(body, "\r\n") > 0).alias("crlf_bodies"),
        _count_if(body.rlike("[^\\x00-\\x7F]")).alias("non_ascii_bodies"),
        F.max(n_chars).cast("long").alias("max_chars"),
        F.avg(n_chars).alias("mean_chars"))


# --- issue lists ---------------------------------------------------------------

def blocked_issues(current: DataFrame) -> DataFrame:
    """Open issues blocked by others according to their dependency summary."""
    d = json_fields("issue_dependencies_summary",
                    {"blocked_by": T.LongType(), "total_blocked_by": T.LongType()})
    return (current.where(_is_open()).select("id", "repository_url", "number", d.alias("d"))
            .where(F.col("d.total_blocked_by") > 0)
            .select("id", "repository_url", "number", F.col("d.blocked_by").alias("blocked_by"),
                    F.col("d.total_blocked_by").alias("total_blocked_by")))


def sub_issue_progress(current: DataFrame) -> DataFrame:
    """Issues with sub-issues: completion, and whether the reported percent agrees."""
    s = json_fields("sub_issues_summary", {"total": T.LongType(), "completed": T.LongType(),
                                           "percent_completed": T.LongType()})
    df = (current.select("id", "repository_url", s.alias("s")).where(F.col("s.total") > 0)
          .select("id", "repository_url", F.col("s.total").alias("total"),
                  F.col("s.completed").alias("completed"),
                  F.col("s.percent_completed").alias("percent")))
    expected = F.floor(F.lit(100) * F.col("completed") / F.col("total"))
    ok = ((F.col("percent") == expected) & (F.col("completed") >= 0)
          & (F.col("completed") <= F.col("total")))
    return df.withColumn("consistent", F.coalesce(ok, F.lit(False)))


def stale_open_issues(current: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                      days: int = 30) -> DataFrame:
    """Open issues not updated for at least ``days`` days before ``as_of``."""
    ref = F.lit(as_of).cast("timestamp_ntz")
    cutoff = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(F.lit(days))
    stale_days = F.floor(hours_between(F.col("updated_at"), ref) / 24).cast("int")
    return (current.where(_is_open() & F.col("updated_at").isNotNull()
                          & (F.col("updated_at") < cutoff))
            .select("id", "repository_url", "number", "updated_at",
                    stale_days.alias("days_stale")))


def issue_age_buckets(current: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Open issues by age at ``as_of``: <7d, 7-30d, 30-90d, 90-365d, >365d."""
    age = hours_between(F.col("created_at"), F.lit(as_of).cast("timestamp_ntz")) / 24
    bucket = (F.when(age < 7, "<7d").when(age < 30, "7-30d").when(age < 90, "30-90d")
              .when(age < 365, "90-365d").otherwise(">365d"))
    return (current.where(_is_open()).select("repository_url", bucket.alias("bucket"))
            .groupBy("repository_url", "bucket").agg(F.count(F.lit(1)).alias("items")))


def weekly_created_vs_closed(current: DataFrame) -> DataFrame:
    """Issues created and closed per repository and ISO week (Monday start)."""
    def week(c):
        return F.date_trunc("week", F.col(c)).cast("date")
    events = current.select("repository_url", F.explode(F.array(
        F.struct(F.lit("created").alias("kind"), week("created_at").alias("week")),
        F.struct(F.lit("closed").alias("kind"), week("closed_at").alias("week")))).alias("e"))
    return (events.where(F.col("e.week").isNotNull())
            .groupBy("repository_url", F.col("e.week").alias("week")).agg(
                _count_if(F.col("e.kind") == "created").alias("created"),
                _count_if(F.col("e.kind") == "closed").alias("closed")))


def time_to_close_by_repo(current: DataFrame) -> DataFrame:
    """Hours to close: count, mean, median and 90th percentile per repository.

    Percentiles are exact (linear interpolation between closest ranks) and
    computed by ``exact_percentiles``, which never holds a repository's values
    in one task.  For a cheaper estimate use ``approx_time_to_close_percentiles``.
    """
    df = _close_hours(current)
    stats = df.groupBy("repository_url").agg(F.count(F.lit(1)).alias("closed"),
                                             F.avg("hours").alias("mean_hours"))
    pct = exact_percentiles(df, "repository_url", "hours", [0.5, 0.9],
                            ["p50_hours", "p90_hours"])
    return (stats.join(pct, "repository_url")
            .select("repository_url", "closed", "mean_hours", "p50_hours", "p90_hours"))


def _close_hours(current: DataFrame) -> DataFrame:
    return (current.where(F.col("closed_at").isNotNull() & F.col("created_at").isNotNull())
            .select("repository_url",
                    hours_between(F.col("created_at"), F.col("closed_at")).alias("hours")))


def approx_time_to_close_percentiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of hours to close from a mergeable quantile sketch.

    ``percentile_approx`` returns observed values whose rank error is at most
    n / accuracy, and merges partial sketches, so no task holds a whole group.
    """
    df = _close_hours(current)
    return (df.groupBy("repository_url").agg(
        F.count(F.lit(1)).alias("closed"),
        F.percentile_approx("hours", [0.5, 0.9], accuracy).alias("_p"))
        .select("repository_url", "closed", F.col("_p")[0].alias("p50_hours"),
                F.col("_p")[1].alias("p90_hours")))


def pull_request_merge_stats(current: DataFrame) -> DataFrame:
    """Pull requests merged, closed unmerged or open, and median hours to merge."""
    pr = json_fields("pull_request", {"merged_at": T.StringType()})
    df = (current.where(F.col("pull_request").isNotNull())
          .select("repository_url", "state", "created_at",
                  iso_to_utc(pr["merged_at"]).alias("merged_at")))
    merged = F.col("merged_at").isNotNull()
    counts = df.groupBy("repository_url").agg(
        F.count(F.lit(1)).alias("prs"), _count_if(merged).alias("merged"),
        _count_if((F.col("state") == "closed") & ~merged).alias("closed_unmerged"),
        _count_if(_is_open()).alias("open"))
    hours = df.where(merged).select(
        "repository_url", hours_between(F.col("created_at"), F.col("merged_at")).alias("h"))
    median = exact_percentiles(hours, "repository_url", "h", [0.5], ["median_merge_hours"])
    return (counts.join(median.drop("n"), "repository_url", "left")
            .select("repository_url", "prs", "merged", "closed_unmerged", "open",
                    "median_merge_hours"))


def top_reacted_issues(current: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` issues with the most reactions per repository.

    ``row_number() <= k`` becomes a ``WindowGroupLimit`` that keeps only k rows
    per repository in each map task before the shuffle.
    """
    total = F.coalesce(json_fields("reactions", {"total_count": T.LongType()})["total_count"],
                       F.lit(0))
    df = current.select("repository_url", "id", "number", total.alias("reactions_total"))
    w = Window.partitionBy("repository_url").orderBy(
        F.col("reactions_total").desc(), F.col("number").asc(), F.col("id").asc())
    return (df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("repository_url", "rank", "id", "number", "reactions_total"))


def top_authors_by_repo(current: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` authors with the most current issues and pull requests per repository."""
    df = current.select("repository_url", "pull_request",
                        json_fields("user", _USER)["id"].alias("author_id"))
    counts = (df.where(F.col("author_id").isNotNull())
              .groupBy("repository_url", "author_id").agg(
                  F.count(F.lit(1)).alias("items"),
                  _count_if(F.col("pull_request").isNotNull()).alias("prs")))
    w = Window.partitionBy("repository_url").orderBy(F.col("items").desc(),
                                                      F.col("author_id").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("repository_url", "rank", "author_id", "items", "prs"))


def sample_issues_for_review(current: DataFrame, fraction: float = 0.05,
                             seed: int = 7) -> DataFrame:
    """A repeatable Bernoulli sample of open issues.

    Each row is kept when a seeded hash of its id falls below ``fraction``, so
    the sample does not depend on partitioning or task order.
    """
    scale = 1 << 40
    u = F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(scale)) / F.lit(float(scale))
    return (current.where(_is_open()).where(u < F.lit(fraction))
            .select("id", "repository_url", "number", "title"))


def approx_distinct_authors(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct authors per repository from a HyperLogLog++ sketch."""
    df = current.select("repository_url", json_fields("user", _USER)["id"].alias("author_id"))
    return df.groupBy("repository_url").agg(
        F.approx_count_distinct("author_id", rsd).alias("authors_est"))


# --- entry points ------------------------------------------------------------

def _runner(fn):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(current_from_dir(spark, data_dir))
    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = fn.__doc__
    return run


run_repo_issue_summary = _runner(repo_issue_summary)
run_author_association_mix = _runner(author_association_mix)
run_bot_activity = _runner(bot_activity)
run_closed_by_others = _runner(closed_by_others)
run_distinct_authors_by_repo = _runner(distinct_authors_by_repo)
run_first_time_contributions = _runner(first_time_contributions)
run_issue_type_mix = _runner(issue_type_mix)
run_lock_reason_report = _runner(lock_reason_report)
run_state_reason_mix = _runner(state_reason_mix)
run_issue_number_gaps = _runner(issue_number_gaps)
run_repo_activity_rollup = _runner(repo_activity_rollup)
run_reaction_breakdown = _runner(reaction_breakdown)
run_body_text_profile = _runner(body_text_profile)
run_blocked_issues = _runner(blocked_issues)
run_sub_issue_progress = _runner(sub_issue_progress)
run_stale_open_issues = _runner(stale_open_issues)
run_issue_age_buckets = _runner(issue_age_buckets)
run_weekly_created_vs_closed = _runner(weekly_created_vs_closed)
run_time_to_close_by_repo = _runner(time_to_close_by_repo)
run_approx_time_to_close_percentiles = _runner(approx_time_to_close_percentiles)
run_pull_request_merge_stats = _runner(pull_request_merge_stats)
run_top_reacted_issues = _runner(top_reacted_issues)
run_top_authors_by_repo = _runner(top_authors_by_repo)
run_sample_issues_for_review = _runner(sample_issues_for_review)
run_approx_distinct_authors = _runner(approx_distinct_authors)


# --- reference SQL (DuckDB dialect) over a view named warehouse_issues ---------

def _with_current(body: str) -> str:
    return "WITH" + CURRENT_ROWS_SQL + ",\n" + body


_J = """
j AS (
  SELECT *,
    TRY_CAST(json_extract_string("user", '$.id') AS BIGINT) AS u_id,
    json_extract_string("user", '$.type') AS u_type,
    TRY_CAST(json_extract_string(closed_by, '$.id') AS BIGINT) AS c_id
  FROM cur
)
"""

# Per-repository counts of issues, pull requests, open, closed, drafts, locked.
REPO_ISSUE_SUMMARY_SQL = _with_current("""
s AS (
  SELECT repository_url, count(*) AS items,
         count(*) FILTER (WHERE pull_request IS NOT NULL) AS pull_requests,
         count(*) FILTER (WHERE state = 'open') AS open,
         count(*) FILTER (WHERE state = 'closed') AS closed,
         count(*) FILTER (WHERE draft) AS drafts,
         count(*) FILTER (WHERE locked) AS locked
  FROM cur GROUP BY repository_url)
SELECT *, pull_requests / items AS pr_share FROM s""")

# Share of each author association per repository.
AUTHOR_ASSOCIATION_MIX_SQL = _with_current("""
s AS (SELECT repository_url, author_association, count(*) AS items
      FROM cur GROUP BY ALL)
SELECT *, items / sum(items) OVER (PARTITION BY repository_url) AS share FROM s""")

# Issues by bot accounts per repository.
BOT_ACTIVITY_SQL = _with_current(_J + """
SELECT repository_url,
       count(*) FILTER (WHERE u_type = 'Bot') AS bot_items,
       count(DISTINCT CASE WHEN u_type = 'Bot' THEN u_id END) AS bot_authors,
       (count(*) FILTER (WHERE u_type = 'Bot')) / count(*) AS bot_share
FROM j GROUP BY repository_url""")

# Closed issues closed by someone other than the author.
CLOSED_BY_OTHERS_SQL = _with_current(_J + """,
s AS (
  SELECT repository_url, count(*) AS closed,
         count(*) FILTER (WHERE c_id IS NOT NULL) AS with_closer,
         count(*) FILTER (WHERE c_id IS NOT NULL AND c_id <> u_id) AS by_others
  FROM j WHERE state = 'closed' GROUP BY repository_url)
SELECT *, CASE WHEN with_closer > 0 THEN by_others / with_closer END AS share FROM s""")

# Exact distinct authors and first-time contributors.
DISTINCT_AUTHORS_BY_REPO_SQL = _with_current(_J + """
SELECT repository_url, count(DISTINCT u_id) AS authors,
       count(DISTINCT CASE WHEN author_association IN ('FIRST_TIME_CONTRIBUTOR', 'FIRST_TIMER')
                      THEN u_id END) AS first_timers
FROM j GROUP BY repository_url""")

# Pull requests by first-time contributors.
FIRST_TIME_CONTRIBUTIONS_SQL = _with_current(_J + """
SELECT repository_url, count(*) AS prs,
       count(*) FILTER (WHERE json_extract_string(pull_request, '$.merged_at') IS NOT NULL) AS merged,
       count(DISTINCT u_id) AS authors
FROM j WHERE pull_request IS NOT NULL
  AND author_association IN ('FIRST_TIME_CONTRIBUTOR', 'FIRST_TIMER')
GROUP BY repository_url""")

# Issues by declared type.
ISSUE_TYPE_MIX_SQL = _with_current("""
t AS (SELECT repository_url, state, json_extract_string("type", '$.name') AS type_name
      FROM cur WHERE pull_request IS NULL)
SELECT repository_url, type_name, count(*) AS items,
       count(*) FILTER (WHERE state = 'open') AS open
FROM t GROUP BY ALL""")

# Locked issues by lock reason.
LOCK_REASON_REPORT_SQL = _with_current("""
x AS (SELECT 1)
SELECT repository_url, active_lock_reason, count(*) AS items
FROM cur WHERE locked GROUP BY ALL""")

# Issues by state and state reason.
STATE_REASON_MIX_SQL = _with_current("""
x AS (SELECT 1)
SELECT repository_url, state, state_reason, count(*) AS items FROM cur GROUP BY ALL""")

# Missing issue numbers per repository.
ISSUE_NUMBER_GAPS_SQL = _with_current("""
s AS (SELECT repository_url, min(number) AS min_number, max(number) AS max_number,
             count(DISTINCT number) AS present FROM cur GROUP BY repository_url)
SELECT *, max_number - min_number + 1 - present AS missing FROM s""")

# Rollup of current and open issues by owner and repository.
REPO_ACTIVITY_ROLLUP_SQL = _with_current("""
p AS (SELECT string_split(repository_url, '/') AS parts, state FROM cur),
q AS (SELECT parts[-2] AS owner, parts[-1] AS repo, state FROM p)
SELECT CAST(2 - (CASE WHEN GROUPING(owner) = 1 THEN 1 ELSE 0 END)
              - (CASE WHEN GROUPING(repo) = 1 THEN 1 ELSE 0 END) AS INTEGER) AS level,
       owner, repo, count(*) AS items, count(*) FILTER (WHERE state = 'open') AS open
FROM q GROUP BY ROLLUP (owner, repo)""")

_KINDS = ["total_count", "thumbs_up", "thumbs_down", "laugh", "hooray", "confused", "heart",
          "rocket", "eyes"]

# Reaction totals by kind.
REACTION_BREAKDOWN_SQL = _with_current("""
r AS (SELECT repository_url, """ + ", ".join(
    f"coalesce(TRY_CAST(json_extract_string(reactions, '$.{k}') AS BIGINT), 0) AS {k}"
    for k in _KINDS) + """ FROM cur)
SELECT repository_url, """ + ", ".join(f"sum({k}) AS {k}" for k in _KINDS) + """,
       count(*) FILTER (WHERE total_count <> """ + " + ".join(_KINDS[1:]) + """) AS mismatched
FROM r GROUP BY repository_url""")

# Body text profile.
BODY_TEXT_PROFILE_SQL = _with_current("""
x AS (SELECT 1)
SELECT repository_url, count(*) AS items,
       count(*) FILTER (WHERE body IS NULL) AS null_bodies,
       count(*) FILTER (WHERE body = '') AS empty_bodies,
       count(*) FILTER (WHERE strpos(body, chr(13) || chr(10)) > 0) AS crlf_bodies,
       count(*) FILTER (WHERE regexp_matches(body, '[^\\x00-\\x7F]')) AS non_ascii_bodies,
       max(length(body)) AS max_chars, avg(length(body)) AS mean_chars
FROM cur GROUP BY repository_url""")

# Open issues blocked by others.
BLOCKED_ISSUES_SQL = _with_current("""
d AS (SELECT id, repository_url, number,
        TRY_CAST(json_extract_string(issue_dependencies_summary, '$.blocked_by') AS BIGINT) AS blocked_by,
        TRY_CAST(json_extract_string(issue_dependencies_summary, '$.total_blocked_by') AS BIGINT) AS total_blocked_by
      FROM cur WHERE state = 'open')
SELECT * FROM d WHERE total_blocked_by > 0""")

# Issues with sub-issues and whether the reported percent agrees.
SUB_ISSUE_PROGRESS_SQL = _with_current("""
s AS (SELECT id, repository_url,
        TRY_CAST(json_extract_string(sub_issues_summary, '$.total') AS BIGINT) AS total,
        TRY_CAST(json_extract_string(sub_issues_summary, '$.completed') AS BIGINT) AS completed,
        TRY_CAST(json_extract_string(sub_issues_summary, '$.percent_completed') AS BIGINT) AS percent
      FROM cur)
SELECT *, coalesce(percent = floor(100 * completed / total) AND completed BETWEEN 0 AND total,
                   false) AS consistent
FROM s WHERE total > 0""")

# Open issues not updated for 30 days before 2026-01-31.
STALE_OPEN_ISSUES_SQL = _with_current("""
x AS (SELECT 1)
SELECT id, repository_url, number, updated_at,
       CAST(floor((epoch(TIMESTAMP '2026-01-31 00:00:00') - epoch(updated_at)) / 86400) AS INTEGER)
         AS days_stale
FROM cur WHERE state = 'open' AND updated_at IS NOT NULL
  AND updated_at < TIMESTAMP '2026-01-31 00:00:00' - INTERVAL 30 DAY""")

# Open issues by age bucket at 2026-01-31.
ISSUE_AGE_BUCKETS_SQL = _with_current("""
a AS (SELECT repository_url,
        (epoch(TIMESTAMP '2026-01-31 00:00:00') - epoch(created_at)) / 86400 AS age
      FROM cur WHERE state = 'open'),
b AS (SELECT repository_url, CASE WHEN age < 7 THEN '<7d' WHEN age < 30 THEN '7-30d'
        WHEN age < 90 THEN '30-90d' WHEN age < 365 THEN '90-365d' ELSE '>365d' END AS bucket
      FROM a)
SELECT repository_url, bucket, count(*) AS items FROM b GROUP BY ALL""")

# Issues created and closed per ISO week.
WEEKLY_CREATED_VS_CLOSED_SQL = _with_current("""
e AS (SELECT repository_url, CAST(date_trunc('week', created_at) AS DATE) AS week, 'c' AS kind FROM cur
      UNION ALL
      SELECT repository_url, CAST(date_trunc('week', closed_at) AS DATE), 'x' FROM cur
      WHERE closed_at IS NOT NULL)
SELECT repository_url, week, count(*) FILTER (WHERE kind = 'c') AS created,
       count(*) FILTER (WHERE kind = 'x') AS closed
FROM e WHERE week IS NOT NULL GROUP BY ALL""")

# Exact hours-to-close statistics.
TIME_TO_CLOSE_BY_REPO_SQL = _with_current("""
h AS (SELECT repository_url, (epoch(closed_at) - epoch(created_at)) / 3600.0 AS hours
      FROM cur WHERE closed_at IS NOT NULL AND created_at IS NOT NULL)
SELECT repository_url, count(*) AS closed, avg(hours) AS mean_hours,
       quantile_cont(hours, 0.5) AS p50_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM h GROUP BY repository_url""")

# Pull request merge statistics.
PULL_REQUEST_MERGE_STATS_SQL = _with_current("""
p AS (SELECT repository_url, state, created_at,
        TRY_CAST(json_extract_string(pull_request, '$.merged_at') AS TIMESTAMPTZ) AS merged_at
      FROM cur WHERE pull_request IS NOT NULL)
SELECT repository_url, count(*) AS prs, count(merged_at) AS merged,
       count(*) FILTER (WHERE state = 'closed' AND merged_at IS NULL) AS closed_unmerged,
       count(*) FILTER (WHERE state = 'open') AS open,
       quantile_cont((epoch(merged_at) - epoch(created_at)) / 3600.0, 0.5) AS median_merge_hours
FROM p GROUP BY repository_url""")

# Five most reacted issues per repository.
TOP_REACTED_ISSUES_SQL = _with_current("""
r AS (SELECT repository_url, id, number,
        coalesce(TRY_CAST(json_extract_string(reactions, '$.total_count') AS BIGINT), 0)
          AS reactions_total FROM cur)
SELECT repository_url, CAST(rank AS INTEGER) AS rank, id, number, reactions_total FROM (
  SELECT *, row_number() OVER (PARTITION BY repository_url
                               ORDER BY reactions_total DESC, number, id) AS rank FROM r)
WHERE rank <= 5""")

# Three most active authors per repository.
TOP_AUTHORS_BY_REPO_SQL = _with_current(_J + """,
c AS (SELECT repository_url, u_id AS author_id, count(*) AS items,
        count(*) FILTER (WHERE pull_request IS NOT NULL) AS prs
      FROM j WHERE u_id IS NOT NULL GROUP BY ALL)
SELECT repository_url, CAST(rank AS INTEGER) AS rank, author_id, items, prs FROM (
  SELECT *, row_number() OVER (PARTITION BY repository_url ORDER BY items DESC, author_id) AS rank
  FROM c) WHERE rank <= 3""")
