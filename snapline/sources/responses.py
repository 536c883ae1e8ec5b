"""Pages from a log of paginated HTTP responses.

Each fetch run of one endpoint logs its responses in request order.  The
paging rules decide which responses count: a rate-limited response (429, or
403 with no remaining quota) is retried up to five times, a page succeeds
when its final response is a 200, the run follows ``rel="next"`` links until
there is none, ``cap`` pages are read or the log ends, and it fails on any
other error status, a sixth rate-limited response or an unusable Retry-After.

All rules are window expressions over one shuffle of the responses' metadata by ``run_id``.  A run holds
at most ``cap`` pages of at most six responses, so every window group is
bounded by the cap, however large the log is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from snapline.functions.http import (MAX_RETRIES, has_next_link, is_rate_limited,
                                     retry_after_is_number, wait_seconds, wait_source)
from snapline.session import apply_required_conf
from snapline.sources.tables import api_responses

DEFAULT_PAGE_CAP = 1000

_BIG = 1 << 30


def rate_limit_waits(responses: DataFrame) -> DataFrame:
    """One row per rate-limited response: the wait before retrying and its source."""
    rl = is_rate_limited(F.col("status"), F.col("ratelimit_remaining"))
    args = (F.col("attempt"), F.col("retry_after"), F.col("ratelimit_reset"))
    return responses.where(rl).select(
        "response_id", "run_id", "attempt",
        wait_seconds(*args, F.col("requested_at")).alias("wait_seconds"),
        wait_source(*args).alias("source"))


def page_states(responses: DataFrame, cap: int = DEFAULT_PAGE_CAP) -> DataFrame:
    """One row per run and page with the page's outcome and the run's paging decision.

    Columns: run_id, owner, repo, run_day, page, response_id (its final
    response), has_next, page_ok, fail_status, end_page (last page the run reads), run_failed and truncated_end
    (the run stops at ``end_page`` with a next link still present).
    """
    rl = is_rate_limited(F.col("status"), F.col("ratelimit_remaining"))
    bad_wait = rl & F.col("retry_after").isNotNull() & ~retry_after_is_number(F.col("retry_after"))
    exhausted = rl & (F.col("attempt") > MAX_RETRIES)
    hard_error = ~rl & (F.col("status") != 200)
    r = (responses.repartition("run_id")
         .withColumn("_fail", bad_wait | exhausted | hard_error)
         .withColumn("_fail_status", F.when(bad_wait | exhausted, F.lit(429))
                     .otherwise(F.col("status"))))

    by_run = Window.partitionBy("run_id")
    r = (r.withColumn("run_day", F.to_date(F.min("requested_at").over(by_run)))
         .withColumn("_first", F.min_by(F.struct("owner", "repo"), "request_seq").over(by_run)))
    pages = r.groupBy("run_id", "page").agg(
        F.first("run_day").alias("run_day"), F.first("_first").alias("_first"),
        F.max_by(F.struct("status", "link", "response_id"), "request_seq").alias("_final"),
        F.min_by(F.col("_fail_status"), F.when(F.col("_fail"), F.col("request_seq")))
        .alias("_first_fail_status"),
        F.max(F.col("_fail").cast("int")).alias("_any_fail"))
    pages = pages.select(
        "run_id", F.col("_first.owner").alias("owner"), F.col("_first.repo").alias("repo"),
        "run_day", "page", F.col("_final.response_id").alias("response_id"),
        has_next_link(F.col("_final.link")).alias("has_next"),
        ((F.col("_any_fail") == 0) & (F.col("_final.status") == 200)).alias("page_ok"),
        F.coalesce("_first_fail_status", F.col("_final.status")).alias("_status"))

    stop = F.col("page_ok") & (~F.col("has_next") | (F.col("page") >= cap))
    run_w = Window.partitionBy("run_id")
    pages = (pages
             .withColumn("_stop_page", F.min(F.when(stop, F.col("page"))).over(run_w))
             .withColumn("_fail_page", F.min(F.when(~F.col("page_ok"), F.col("page"))).over(run_w))
             .withColumn("_last_page", F.max("page").over(run_w)))
    end_page = F.least(F.coalesce("_stop_page", "_last_page"), F.lit(cap))
    failed = F.col("_fail_page").isNotNull() & (F.col("_fail_page") <= F.col("end_page"))
    pages = (pages.withColumn("end_page", end_page)
             .withColumn("run_failed", failed)
             .withColumn("fail_status", F.max(F.when(F.col("page") == F.col("_fail_page"),
                                                      F.col("_status"))).over(run_w)))
    end_next = F.max(F.when(F.col("page") == F.col("end_page"), F.col("has_next"))).over(run_w)
    return pages.withColumn("truncated_end", F.coalesce(end_next, F.lit(False))).drop("_status")


def fetch_issue_pages(responses: DataFrame, cap: int = DEFAULT_PAGE_CAP) -> DataFrame:
    """The successful pages of every run that did not fail, page 1 upward.

    ``truncated`` marks a run's last page when it still has a next link.
    """
    p = page_states(responses, cap)
    chosen = (p.where(~F.col("run_failed") & (F.col("page") <= F.col("end_page")))
              .select("run_id", "owner", "repo", "page", "response_id",
                      ((F.col("page") == F.col("end_page")) & F.col("truncated_end"))
                      .alias("truncated")))
    # Bodies join by response, which spreads the pages of a large run over many tasks.
    return (chosen.join(responses.select("response_id", "body"), "response_id")
            .select("run_id", "owner", "repo", "page", "body", "truncated"))


def run_outcomes(responses: DataFrame, cap: int = DEFAULT_PAGE_CAP) -> DataFrame:
    """Per run: requests, pages obtained, rate limiting, total wait and outcome."""
    rl = is_rate_limited(F.col("status"), F.col("ratelimit_remaining"))
    wait = F.when(rl, wait_seconds(F.col("attempt"), F.col("retry_after"),
                                   F.col("ratelimit_reset"), F.col("requested_at")))
    stats = responses.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(rl).alias("rate_limited"),
        F.coalesce(F.sum(wait), F.lit(0.0)).alias("total_wait"))
    p = page_states(responses, cap)
    usable = (F.col("page") <= F.col("end_page")) & F.col("page_ok") & (
        F.col("_fail_page").isNull() | (F.col("page") < F.col("_fail_page")))
    runs = p.groupBy("run_id").agg(
        F.first("owner").alias("owner"), F.first("repo").alias("repo"),
        F.first("run_day").alias("run_day"), F.count_if(usable).alias("pages_ok"),
        F.first("run_failed").alias("_failed"), F.first("truncated_end").alias("_cut_off"),
        F.first("fail_status").alias("_fail_status"))
    outcome = (F.when(F.col("_failed"), "failed").when(F.col("_cut_off"), "truncated")
               .otherwise("complete"))
    return (runs.join(stats, "run_id")
            .select("run_id", "owner", "repo", "run_day", "requests", "pages_ok", "rate_limited",
                    "total_wait", outcome.alias("outcome"),
                    F.when(F.col("_failed"), F.col("_fail_status")).cast("int")
                    .alias("failure_status")))


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_required_conf(spark)
    return api_responses(spark, data_dir)


def run_rate_limit_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_limit_waits(_responses(spark, data_dir))


def run_fetch_issue_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch_issue_pages(_responses(spark, data_dir))


def run_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_outcomes(_responses(spark, data_dir))


# --- reference SQL (DuckDB dialect) over a view named api_responses -----------

_NUM = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

_RL = """
r AS (
  SELECT *, (status = 429 OR (status = 403 AND coalesce(ratelimit_remaining = '0', false))) AS rl
  FROM api_responses),
w AS (
  SELECT *,
    CASE WHEN NOT rl THEN NULL
         WHEN attempt > 5 THEN 'exhausted'
         WHEN retry_after IS NOT NULL AND regexp_matches(retry_after, '""" + _NUM + """')
           THEN 'retry_after'
         WHEN retry_after IS NOT NULL THEN 'invalid'
         WHEN ratelimit_reset IS NOT NULL THEN 'reset'
         ELSE 'backoff' END AS source
  FROM r),
wv AS (
  SELECT *,
    CASE source WHEN 'retry_after' THEN CAST(trim(retry_after) AS DOUBLE)
                WHEN 'reset' THEN greatest(1.0, ratelimit_reset - epoch(requested_at))
                WHEN 'backoff' THEN pow(2.0, attempt) END AS wait_seconds
  FROM w)"""

# Wait before each retry of a rate-limited response.
RATE_LIMIT_WAITS_SQL = "WITH" + _RL + """
SELECT response_id, run_id, attempt, wait_seconds, source FROM wv WHERE rl"""

_PAGES = _RL + """,
f AS (
  SELECT *, coalesce(source IN ('invalid', 'exhausted'), false) OR (NOT rl AND status <> 200)
            AS fail FROM wv),
p AS (
  SELECT run_id, page, arg_max(status, request_seq) AS fstatus,
         arg_max_null(link, request_seq) AS flink, arg_max_null(body, request_seq) AS body,
         bool_or(fail) AS any_fail,
         arg_min_null(CASE WHEN source IN ('invalid', 'exhausted') THEN 429 ELSE status END,
                      CASE WHEN fail THEN request_seq END) AS first_fail_status
  FROM f GROUP BY 1, 2),
q AS (
  SELECT *, NOT any_fail AND fstatus = 200 AS ok,
         coalesce(regexp_matches(flink, 'rel="?next"?'), false) AS has_next FROM p),
s AS (
  SELECT *, min(CASE WHEN ok AND (NOT has_next OR page >= 1000) THEN page END) OVER pw AS stop_page,
         min(CASE WHEN NOT ok THEN page END) OVER pw AS fail_page,
         max(page) OVER pw AS last_page
  FROM q WINDOW pw AS (PARTITION BY run_id)),
e AS (SELECT *, least(coalesce(stop_page, last_page), 1000) AS end_page FROM s),
ee AS (SELECT *, fail_page IS NOT NULL AND fail_page <= end_page AS run_failed,
         max(CASE WHEN page = end_page THEN has_next END) OVER (PARTITION BY run_id) AS end_next,
         max(CASE WHEN page = fail_page THEN coalesce(first_fail_status, fstatus) END)
           OVER (PARTITION BY run_id) AS fail_status
       FROM e),
runs AS (SELECT run_id, arg_min(owner, request_seq) AS owner, arg_min(repo, request_seq) AS repo,
           CAST(min(requested_at) AS DATE) AS run_day FROM api_responses GROUP BY 1)"""

# Successful pages of runs that did not fail.
FETCH_ISSUE_PAGES_SQL = "WITH" + _PAGES + """
SELECT ee.run_id, owner, repo, page, body, page = end_page AND end_next AS truncated
FROM ee JOIN runs USING (run_id) WHERE NOT run_failed AND page <= end_page"""

# Outcome of every fetch run.
RUN_OUTCOMES_SQL = "WITH" + _PAGES + """,
st AS (SELECT run_id, count(*) AS requests, count(*) FILTER (WHERE rl) AS rate_limited,
         coalesce(sum(CASE WHEN rl THEN wait_seconds END), 0.0) AS total_wait FROM wv GROUP BY 1),
o AS (SELECT run_id, bool_or(run_failed) AS failed, max(fail_status) AS fail_status,
        coalesce(bool_or(end_next), false) AS cut_off,
        count(*) FILTER (WHERE page <= end_page AND ok AND (fail_page IS NULL OR page < fail_page))
          AS pages_ok
      FROM ee GROUP BY 1)
SELECT o.run_id, owner, repo, run_day, requests, pages_ok, rate_limited, total_wait,
       CASE WHEN failed THEN 'failed' WHEN cut_off THEN 'truncated' ELSE 'complete' END AS outcome,
       CAST(CASE WHEN failed THEN fail_status END AS INTEGER) AS failure_status
FROM o JOIN st USING (run_id) JOIN runs USING (run_id)"""
