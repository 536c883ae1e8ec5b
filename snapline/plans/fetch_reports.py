"""Reports over endpoints and fetch runs: what to fetch and how fetching went."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from snapline.functions.http import query_param
from snapline.session import apply_required_conf
from snapline.sources.responses import (_PAGES, fetch_issue_pages, page_states, run_outcomes)
from snapline.sources.tables import api_responses, endpoint_batches, endpoints

DEFAULT_PER_PAGE = 100
MAX_PER_PAGE = 100


def normalize_key(col: Column) -> Column:
    """Owner or repository name trimmed of outer blanks and lower-cased."""
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def validate_endpoints(eps: DataFrame) -> DataFrame:
    """Check the endpoint list: names present, page size 1-100 (default 100), duplicates.

    ``duplicate_of`` names the smallest valid endpoint id with the same
    normalized owner and repository when that is another row.  Only valid
    rows without ``duplicate_of`` are fetched.
    """
    df = eps.select("endpoint_id", normalize_key(F.col("owner")).alias("owner_norm"),
                    normalize_key(F.col("repo")).alias("repo_norm"),
                    F.coalesce(F.col("per_page"), F.lit(DEFAULT_PER_PAGE)).cast("int")
                    .alias("per_page_used"))
    valid = (F.coalesce(F.col("owner_norm") != "", F.lit(False))
             & F.coalesce(F.col("repo_norm") != "", F.lit(False))
             & F.col("per_page_used").between(1, MAX_PER_PAGE))
    df = df.withColumn("valid", valid)
    first_valid = F.min(F.when(F.col("valid"), F.col("endpoint_id"))).over(
        Window.partitionBy("owner_norm", "repo_norm"))
    return df.withColumn("duplicate_of", F.when(first_valid != F.col("endpoint_id"), first_valid))


def endpoints_to_fetch(eps: DataFrame) -> DataFrame:
    """The valid, de-duplicated endpoints: owner, repo and page size to request."""
    return (validate_endpoints(eps).where(F.col("valid") & F.col("duplicate_of").isNull())
            .select(F.col("endpoint_id"), F.col("owner_norm").alias("owner"),
                    F.col("repo_norm").alias("repo"), F.col("per_page_used").alias("per_page")))


def endpoint_fetch_history(responses: DataFrame) -> DataFrame:
    """Per endpoint: runs, completed and failed runs, last completed day, records fetched."""
    outcomes = run_outcomes(responses)
    pages = fetch_issue_pages(responses).select(
        "run_id", F.coalesce(F.json_array_length("body"), F.lit(0)).alias("_records"))
    per_run = pages.groupBy("run_id").agg(F.sum("_records").alias("_records"))
    df = (outcomes.join(per_run, "run_id", "left")
          .select(normalize_key(F.col("owner")).alias("owner"),
                  normalize_key(F.col("repo")).alias("repo"), "run_day", "outcome", "_records"))
    ok = F.col("outcome") != "failed"
    return df.groupBy("owner", "repo").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(ok).alias("complete"),
        F.count_if(~ok).alias("failed"),
        F.max(F.when(ok, F.col("run_day"))).alias("last_complete_day"),
        F.coalesce(F.sum(F.when(ok, F.col("_records"))), F.lit(0)).cast("long").alias("records"))


def page_fill_report(responses: DataFrame) -> DataFrame:
    """Pages short of the requested page size although more pages follow."""
    per_page = (responses.groupBy("run_id")
                .agg(F.min_by("request_url", "request_seq").alias("_url"))
                .select("run_id", query_param(F.col("_url"), "per_page").alias("per_page")))
    p = page_states(responses)
    records = responses.select("response_id", F.json_array_length("body").cast("int").alias("records"))
    return (p.where(~F.col("run_failed") & (F.col("page") < F.col("end_page")))
            .select("run_id", "page", "response_id").join(records, "response_id").join(per_page, "run_id")
            .where(F.col("records").isNull() | (F.col("records") < F.col("per_page")))
            .select("run_id", "page", "per_page", "records"))


def fetch_quota_forecast(eps: DataFrame, batches: DataFrame, responses: DataFrame) -> DataFrame:
    """Per group of endpoints that share a token: the requests a daily run needs and the quota last seen.

    An endpoint needs as many requests as its latest successful run had pages, and one if it has no such
    run (``unmeasured``).  Endpoints without a group form one with a null ``batch_id``.  Only endpoints
    that would be fetched count.  ``enough`` is null while no quota was seen.
    """
    repo = [normalize_key(F.col(c)).alias(c) for c in ("owner", "repo")]
    started = responses.groupBy("run_id").agg(F.min("requested_at").alias("_started"))
    latest = (run_outcomes(responses).where("outcome <> 'failed'").join(started, "run_id")
              .groupBy(*repo).agg(F.max_by("pages_ok", F.struct("_started", "run_id")).alias("_pages")))
    quota = (responses.where(F.col("ratelimit_remaining").rlike(r"^\s*[0-9]+\s*$")).groupBy(*repo)
             .agg(F.max(F.struct("requested_at", "response_id", F.trim("ratelimit_remaining").cast("long").alias("left"))).alias("_quota")))
    groups = batches.groupBy("endpoint_id").agg(F.max("batch_id").alias("batch_id"))
    per_batch = (endpoints_to_fetch(eps).join(groups, "endpoint_id", "left")
                 .join(latest, ["owner", "repo"], "left").join(quota, ["owner", "repo"], "left")
                 .groupBy("batch_id").agg(
                     F.count("*").alias("endpoints"), F.count_if(F.col("_pages").isNull()).alias("unmeasured"),
                     F.sum(F.coalesce("_pages", F.lit(1))).alias("requests"), F.max("_quota")["left"].alias("remaining")))
    return per_batch.withColumn("enough", F.col("requests") <= F.col("remaining"))


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_required_conf(spark)
    return api_responses(spark, data_dir)


def run_validate_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_required_conf(spark)
    return validate_endpoints(endpoints(spark, data_dir))


def run_endpoint_fetch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return endpoint_fetch_history(_responses(spark, data_dir))


def run_page_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_fill_report(_responses(spark, data_dir))


def run_fetch_quota_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch_quota_forecast(endpoints(spark, data_dir), endpoint_batches(spark, data_dir), _responses(spark, data_dir))


# --- reference SQL (DuckDB dialect) --------------------------------------------

# Endpoint checks over a view named endpoints.
VALIDATE_ENDPOINTS_SQL = """
WITH n AS (
  SELECT endpoint_id, lower(regexp_replace(owner, '^\\s+|\\s+$', '', 'g')) AS owner_norm,
         lower(regexp_replace(repo, '^\\s+|\\s+$', '', 'g')) AS repo_norm,
         CAST(coalesce(per_page, 100) AS INTEGER) AS per_page_used FROM endpoints),
v AS (SELECT *, coalesce(owner_norm <> '' AND repo_norm <> '', false)
                AND per_page_used BETWEEN 1 AND 100 AS valid FROM n),
m AS (SELECT *, min(CASE WHEN valid THEN endpoint_id END)
                  OVER (PARTITION BY owner_norm, repo_norm) AS first_valid FROM v)
SELECT endpoint_id, owner_norm, repo_norm, per_page_used, valid,
       CASE WHEN first_valid <> endpoint_id THEN first_valid END AS duplicate_of FROM m"""

_JLEN = ("CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' "
         "THEN json_array_length(body) END")

# Fetch history per normalized endpoint, over a view named api_responses.
ENDPOINT_FETCH_HISTORY_SQL = "WITH" + _PAGES + """,
o AS (SELECT run_id, bool_or(run_failed) AS failed FROM ee GROUP BY 1),
rec AS (SELECT run_id, sum(coalesce(""" + _JLEN + """, 0)) AS records
        FROM ee WHERE NOT run_failed AND page <= end_page GROUP BY 1),
x AS (SELECT lower(regexp_replace(owner, '^\\s+|\\s+$', '', 'g')) AS owner,
        lower(regexp_replace(repo, '^\\s+|\\s+$', '', 'g')) AS repo, run_day, failed, records
      FROM o JOIN runs USING (run_id) LEFT JOIN rec USING (run_id))
SELECT owner, repo, count(*) AS runs, count(*) FILTER (WHERE NOT failed) AS complete,
       count(*) FILTER (WHERE failed) AS failed,
       max(CASE WHEN NOT failed THEN run_day END) AS last_complete_day,
       CAST(coalesce(sum(CASE WHEN NOT failed THEN records END), 0) AS BIGINT) AS records
FROM x GROUP BY ALL"""

# Short pages followed by more pages.
PAGE_FILL_REPORT_SQL = "WITH" + _PAGES + """,
pp AS (SELECT run_id, CAST(nullif(regexp_extract(arg_min(request_url, request_seq),
          '[?&]per_page=([0-9]+)', 1), '') AS INTEGER) AS per_page FROM api_responses GROUP BY 1),
g AS (SELECT run_id, page, end_page, CAST(""" + _JLEN + """ AS INTEGER) AS records
      FROM ee WHERE NOT run_failed AND page <= end_page)
SELECT run_id, page, per_page, records FROM g JOIN pp USING (run_id)
WHERE page < end_page AND (records IS NULL OR records < per_page)"""

# Requests needed per token group against the quota last seen, over views named endpoints, endpoint_batches and api_responses.
FETCH_QUOTA_FORECAST_SQL = "WITH" + _PAGES + """,
valid AS (""" + VALIDATE_ENDPOINTS_SQL + """),
o AS (SELECT run_id, count(*) FILTER (WHERE page <= end_page AND ok) AS pages_ok FROM ee GROUP BY 1 HAVING NOT bool_or(run_failed)),
last_run AS (
  SELECT lower(trim(owner)) AS owner_norm, lower(trim(repo)) AS repo_norm, pages_ok
  FROM o JOIN runs USING (run_id) JOIN (SELECT run_id, min(requested_at) AS started FROM api_responses GROUP BY 1) USING (run_id)
  QUALIFY row_number() OVER (PARTITION BY lower(trim(owner)), lower(trim(repo)) ORDER BY started DESC, run_id DESC) = 1),
listed AS (
  SELECT endpoint_id, owner_norm, repo_norm, batch_id, pages_ok FROM valid LEFT JOIN endpoint_batches USING (endpoint_id)
  LEFT JOIN last_run USING (owner_norm, repo_norm) WHERE valid AND duplicate_of IS NULL),
seen AS (
  SELECT batch_id, CAST(ratelimit_remaining AS BIGINT) AS remaining
  FROM listed JOIN api_responses r ON lower(trim(r.owner)) = owner_norm AND lower(trim(r.repo)) = repo_norm
  WHERE regexp_full_match(ratelimit_remaining, '[0-9]+')
  QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY requested_at DESC, response_id DESC) = 1)
SELECT g.*, remaining, requests <= remaining AS enough
FROM (SELECT batch_id, count(*) AS endpoints, count(*) FILTER (WHERE pages_ok IS NULL) AS unmeasured,
             CAST(sum(coalesce(pages_ok, 1)) AS BIGINT) AS requests FROM listed GROUP BY 1) g
LEFT JOIN seen ON g.batch_id IS NOT DISTINCT FROM seen.batch_id"""
