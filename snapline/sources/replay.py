"""Replay recorded answers of a paginated listing in place of the live API.

``replay_scan`` fetches every listed repository as ``rest_paginated_scan`` does, but each request is
answered from a table of recorded exchanges: the n-th request that a fetch makes of a url gets the
url's n-th recorded answer, and after the last one that answer again.  A url without a record answers
404.  Waits are added up instead of slept.

The pages of a listing hang together only by the ``next`` links in the answers, so no column says
which rows belong to one fetch.  The chains are therefore followed by joins:

1. ``settle_visits`` deals the answers by url and settles each page's retries there, which leaves one
   row per url and visit (the first visit of a url, the second, ...).
2. ``_follow`` walks from all first urls at once and doubles its stride with each join, so a listing of
   n pages takes about log2(n) joins.  A chain that comes back to a url goes round for good; its
   further laps are written out without joins.
3. A url may answer its second visit with another link than its first.  ``_walk`` compares the walked
   links with those of the actual visits and walks on from the first one that differs.

Only urls, links and page numbers take part in this; the bodies join once, at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from snapline.functions.http import MAX_RETRIES, is_rate_limited, next_url, wait_seconds, wait_source
from snapline.operators.sinks import stored
from snapline.plans.fetch_reports import endpoints_to_fetch
from snapline.session import apply_required_conf
from snapline.sources.responses import DEFAULT_PAGE_CAP
from snapline.sources.tables import endpoints, recorded_api

RECORDED_API_URL = "https://api.forge.example"

# What a url without a recorded answer returns.
NOT_FOUND = 404


def settle_visits(recorded: DataFrame, cap: int = DEFAULT_PAGE_CAP) -> DataFrame:
    """What each visit of a recorded url ends in: one row per url and visit (1, 2, ...).

    A visit takes the url's next answers until a 200, or fails with ``failure``, the status of its
    last answer.  ``exchange_id`` names the successful answer and ``next`` its next link.  After the
    recorded answers one more visit gives what every later one gets: the last answer again.
    ``last_visit`` is that visit's number.
    """
    by_url = Window.partitionBy("url").orderBy("exchange_id")
    # A fetch makes at most this many requests, so tasks need not pass on more answers of one url.
    usable = recorded.drop("body").withColumn("_n", F.row_number().over(by_url)).where(
        F.col("_n") <= cap * (MAX_RETRIES + 1))
    done = F.coalesce(F.count_if(F.col("status") == 200).over(by_url.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = usable.withColumn("visit", (done + 1).cast("int"))
    rows = rows.withColumn("attempt", F.row_number().over(Window.partitionBy("url", "visit").orderBy("exchange_id")))
    limited = is_rate_limited(F.col("status"), F.col("ratelimit_remaining"))
    headers = (F.col("attempt"), F.col("retry_after"), F.col("ratelimit_reset"))
    fails = F.when(limited, wait_source(*headers).isin("invalid", "exhausted")).otherwise(F.col("status") != 200)
    visits = rows.groupBy("url", "visit").agg(
        F.min(F.when(fails, F.struct("attempt", "status"))).alias("_fail"),
        F.max(F.when(F.col("status") == 200, F.struct("exchange_id", next_url(F.col("link")).alias("next")))).alias("_ok"),
        F.max(F.struct("attempt", "status")).alias("_last"),
        F.coalesce(F.sum(F.when(limited, wait_seconds(*headers, F.col("answered_at")))), F.lit(0.0)).alias("waited"))
    # Without a 200 the last, rate-limited answer repeats until the retries are used up.
    failure = F.coalesce("_fail.status", F.when(F.col("_ok").isNull(), F.col("_last.status")))
    last = F.max("visit").over(Window.partitionBy("url"))
    visits = visits.select("url", "visit", failure.cast("int").alias("failure"), "_ok.exchange_id", "_ok.next",
                           (F.col("_last.attempt") - 1).alias("retries"), "waited", last.alias("_recorded"))
    again = F.struct((F.col("visit") + 1).alias("visit"), F.lit(0).alias("retries"), F.lit(0.0).alias("waited"))
    here = F.struct("visit", "retries", "waited")
    both = F.when(F.col("visit") == F.col("_recorded"), F.array(here, again)).otherwise(F.array(here))
    return (visits.withColumn("_v", F.explode(both))
            .select("url", "_v.visit", "failure", "exchange_id", "next", "_v.retries", "_v.waited",
                    (F.col("_recorded") + 1).alias("last_visit")))


def _follow(starts: DataFrame, links: DataFrame, cap: int) -> DataFrame:
    """Urls (endpoint_id, page, url) of the chains that begin at ``starts`` and follow ``links``.

    ``links`` (url, next) has at most one row per url.  Pages stop at ``cap``.
    """
    paths = starts.select("endpoint_id", F.col("page").alias("_first"), F.lit(0).alias("_n"), "url")
    looping = paths.select("endpoint_id").limit(0)
    stride = 1
    while stride < cap:
        ahead = (paths.join(looping, "endpoint_id", "left_anti").join(links, "url")
                 .select("endpoint_id", "_first", (F.col("_n") + stride).alias("_n"), F.col("next").alias("url"))
                 .where(F.col("_first") + F.col("_n") <= cap))
        ahead = stored(ahead, "links-ahead")
        if ahead.isEmpty():
            break
        paths = stored(paths.union(ahead), "link-chains")
        looping = paths.groupBy("endpoint_id", "url").count().where("count > 1").select("endpoint_id").distinct()
        onward = links.select(F.col("url").alias("next"), F.col("next").alias("_far"))
        links = stored(links.join(onward, "next").select("url", F.col("_far").alias("next")), "link-strides")
        stride *= 2
    # A repeated url closes a lap from its first place; the lap's pages recur until the cap.
    same = Window.partitionBy("endpoint_id", "url").orderBy("_n")
    whole = Window.partitionBy("endpoint_id")
    closes = F.when(F.row_number().over(same) == 2, F.struct("_n", F.lag("_n").over(same).alias("_from")))
    laps = paths.withColumn("_closes", closes).withColumn("_lap", F.min("_closes").over(whole))
    places = (F.when(F.col("_lap").isNull() | (F.col("_n") < F.col("_lap._from")), F.array("_n"))
              .when(F.col("_n") < F.col("_lap._n"),
                    F.sequence(F.col("_n"), F.greatest(F.col("_n"), F.lit(cap) - F.col("_first")),
                               F.col("_lap._n") - F.col("_lap._from"))))
    return laps.select("endpoint_id", "url", "_first", F.explode(places).alias("_n")).select(
        "endpoint_id", (F.col("_first") + F.col("_n")).alias("page"), "url")


def _walk(first_urls: DataFrame, visits: DataFrame, cap: int) -> DataFrame:
    """Every page request of every fetch with the outcome of its visit.

    ``first_urls`` has endpoint_id and url.  Pages after a failed one may still be listed.
    """
    links = visits.where("visit = 1 and failure is null and next is not null").select("url", "next")
    counts = visits.where("visit = 1").select("url", "last_visit")
    by_page = Window.partitionBy("endpoint_id").orderBy("page")
    known = None
    starts = first_urls.select("endpoint_id", F.lit(1).alias("page"), "url")
    while True:
        ahead = _follow(starts, links, cap)
        # Earlier pages of the same fetch count as visits of their urls.
        pages = ahead if known is None else known.join(starts, "endpoint_id", "left_semi").union(ahead)
        nth = F.row_number().over(Window.partitionBy("endpoint_id", "url").orderBy("page"))
        pages = (pages.withColumn("_nth", nth).join(counts, "url", "left")
                 .withColumn("visit", F.least("_nth", "last_visit"))
                 .join(visits.drop("last_visit"), ["url", "visit"], "left")
                 .withColumn("failure", F.when(F.col("last_visit").isNull(), NOT_FOUND).otherwise(F.col("failure"))))
        strays = (F.col("failure").isNull() & (F.col("page") < cap)
                  & ~F.col("next").eqNullSafe(F.lead("url").over(by_page)))
        pages = pages.withColumn("_strays", strays)
        pages = stored(pages.withColumn("_until", F.min(F.when(F.col("_strays"), F.col("page"))).over(Window.partitionBy("endpoint_id")))
                       .where("_until is null or page <= _until")
                       .select("endpoint_id", "page", "url", "failure", "exchange_id", "next", "retries", "waited", "_strays"), "walked")
        outcome = pages if known is None else outcome.join(starts, "endpoint_id", "left_anti").union(pages)
        known = outcome.select("endpoint_id", "page", "url")
        starts = stored(pages.where("_strays and next is not null")
                        .select("endpoint_id", (F.col("page") + 1).alias("page"), F.col("next").alias("url")), "strays")
        if starts.isEmpty():
            return outcome


def replay_scan(to_fetch: DataFrame, recorded: DataFrame, base_url: str = RECORDED_API_URL,
                cap: int = DEFAULT_PAGE_CAP) -> DataFrame:
    """Pages of every repository in ``to_fetch`` (endpoint_id, owner, repo, per_page), from recorded answers.

    One row per page with its body as received, the retries it took and the seconds to wait before
    them; ``truncated`` marks page ``cap`` if a next link remains.  A fetch that failed gives one row
    of page 0 with the status that ended it and nothing else.
    """
    visits = stored(settle_visits(recorded, cap), "settled-visits")
    url = F.concat(F.lit(base_url.rstrip("/") + "/repos/"), "owner", F.lit("/"), "repo", F.lit("/issues?per_page="), F.col("per_page").cast("string"))
    walked = _walk(to_fetch.select("endpoint_id", url.alias("url")), visits, cap)
    failed = walked.where("failure is not null").groupBy("endpoint_id").agg(F.min_by("failure", "page").alias("failure_status"))
    fetched = (walked.join(failed, "endpoint_id", "left_anti")
               .join(recorded.select("exchange_id", "body"), "exchange_id")
               .select("endpoint_id", "page", "body", "retries", "waited",
                       ((F.col("page") == cap) & F.col("next").isNotNull()).alias("truncated"),
                       F.lit(None).cast("int").alias("failure_status")))
    gone = failed.select("endpoint_id", F.lit(0).alias("page"), F.lit(None).cast("string").alias("body"),
                         F.lit(None).cast("int").alias("retries"), F.lit(None).cast("double").alias("waited"),
                         F.lit(False).alias("truncated"), "failure_status")
    return fetched.union(gone)


def run_replay_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every valid repository of the stored list from the recorded answers."""
    apply_required_conf(spark)
    return replay_scan(endpoints_to_fetch(endpoints(spark, data_dir)), recorded_api(spark, data_dir))
