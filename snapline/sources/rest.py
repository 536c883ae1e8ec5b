"""Fetch paginated issue listings from a REST API on the executors.

``rest_paginated_scan`` takes a DataFrame of endpoints (owner, repo,
per_page) and returns a DataFrame of pages (owner, repo, page, body,
truncated).  Endpoints are spread over at most ``max_tasks`` tasks, since all
requests share one token's quota; each task follows one endpoint's ``next``
links serially, so scale comes from many endpoints.

Rules per endpoint: ``per_page`` is sent on the first request only; a 429, or
a 403 with ``X-RateLimit-Remaining: 0``, is retried up to five times after
waiting ``Retry-After`` seconds, else until ``X-RateLimit-Reset`` (at least
1 s), else 2**attempt seconds; any other non-200 status, a non-numeric
Retry-After or a sixth rate-limited response fails the scan; the scan stops
at a page without a ``next`` link or after ``cap`` pages (the last page is then
marked ``truncated``).

The token is read from an environment variable on the executor and never
enters rows, plans or logs.  Every action on the returned DataFrame calls the
API again, so write it once (``fetch_pages_to``) and work from the copy.
"""

from __future__ import annotations

import os
import re
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from snapline.functions.http import MAX_RETRIES, NUMBER_PATTERN

PAGES_SCHEMA = "owner string, repo string, page int, body string, truncated boolean, failure string"

_NEXT = re.compile(r'<([^>]+)>\s*;\s*rel="?next"?')

# Media type and API version the issue-listing API expects, sent on every request.
DEFAULT_HEADERS = {"Accept": "application/vnd.github+json", "X-GitHub-Api-Version": "2022-11-28"}
_NUMBER = re.compile(NUMBER_PATTERN)


@dataclass
class Response:
    status: int
    headers: dict[str, str]
    body: str


class UrllibTransport:
    """HTTP GET with the standard library; picklable, so it can run on executors."""

    def __init__(self, timeout: float = 30.0):
        self.timeout = timeout

    def get(self, url: str, headers: dict[str, str]) -> Response:
        req = urllib.request.Request(url, headers=headers, method="GET")
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as r:
                return Response(r.status, dict(r.headers), r.read().decode("utf-8"))
        except urllib.error.HTTPError as e:
            return Response(e.code, dict(e.headers or {}), e.read().decode("utf-8", "replace"))


class FetchFailed(RuntimeError):
    """A page could not be fetched; the whole scan fails."""


def is_rate_limited(resp: Response) -> bool:
    remaining = _header(resp.headers, "X-RateLimit-Remaining")
    return resp.status == 429 or (resp.status == 403 and remaining == "0")


def wait_seconds(resp: Response, attempt: int, now: float) -> float:
    """Seconds to wait before retry ``attempt`` (1-based) of a rate-limited response."""
    retry_after = _header(resp.headers, "Retry-After")
    if retry_after is not None:
        if not _NUMBER.match(retry_after):
            raise FetchFailed(f"unusable Retry-After header: {retry_after!r}")
        return float(retry_after)
    reset = _header(resp.headers, "X-RateLimit-Reset")
    if reset is not None:
        return max(1.0, float(reset) - now)
    return float(2 ** attempt)


def next_link(resp: Response) -> str | None:
    m = _NEXT.search(_header(resp.headers, "Link") or "")
    return m.group(1) if m else None


def _header(headers: dict[str, str], name: str) -> str | None:
    for k, v in headers.items():
        if k.lower() == name.lower():
            return v
    return None


def fetch_endpoint(transport, base_url: str, owner: str, repo: str, per_page: int,
                   token: str | None, cap: int, sleep: Callable[[float], None] = time.sleep,
                   clock: Callable[[], float] = time.time,
                   params: dict[str, str] | None = None,
                   headers: dict[str, str] | None = None) -> Iterator[tuple]:
    """Yield (owner, repo, page, body, truncated) for every page of one endpoint."""
    headers = dict(DEFAULT_HEADERS if headers is None else headers)
    if token:
        headers["Authorization"] = f"Bearer {token}"
    query = {"per_page": str(per_page), **(params or {})}
    url = (f"{base_url.rstrip('/')}/repos/{urllib.parse.quote(owner)}/"
           f"{urllib.parse.quote(repo)}/issues?{urllib.parse.urlencode(query)}")
    for page in range(1, cap + 1):
        resp = _get_with_retries(transport, url, headers, sleep, clock)
        url = next_link(resp)
        yield owner, repo, page, resp.body, bool(url) and page == cap
        if not url:
            return


def _get_with_retries(transport, url, headers, sleep, clock) -> Response:
    for attempt in range(0, MAX_RETRIES + 1):
        resp = transport.get(url, headers)
        if resp.status == 200:
            return resp
        if not is_rate_limited(resp):
            raise FetchFailed(f"status {resp.status} for {url}")
        if attempt == MAX_RETRIES:
            break
        sleep(wait_seconds(resp, attempt + 1, clock()))
    raise FetchFailed(f"still rate limited after {MAX_RETRIES} retries: {url}")


def rest_paginated_scan(endpoints: DataFrame, base_url: str, transport=None,
                        token_env: str = "ISSUES_API_TOKEN", cap: int = 1000,
                        max_tasks: int = 8, params: dict[str, str] | None = None,
                        scan_id: str = "", headers: dict[str, str] | None = None,
                        report_failures: bool = False) -> DataFrame:
    """Pages of every endpoint, fetched on executors (see the module notes).

    Columns: run_id (per endpoint and ``scan_id``), owner, repo, page, body,
    truncated, failure.  A page that cannot be fetched fails the scan.  With
    ``report_failures`` its endpoint ends with a row of page 0 that gives the
    reason in ``failure`` instead; the pages before it are then incomplete.
    Each page leaves its task before the next is fetched.
    """
    transport = transport or UrllibTransport()

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = os.environ.get(token_env)
        schema = pa.schema([("owner", pa.string()), ("repo", pa.string()), ("page", pa.int32()),
                            ("body", pa.string()), ("truncated", pa.bool_()), ("failure", pa.string())])

        def row(*values) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, values))], schema=schema)

        for batch in batches:
            cols = batch.to_pydict()
            for owner, repo, per_page in zip(cols["owner"], cols["repo"], cols["per_page"]):
                try:
                    for page in fetch_endpoint(transport, base_url, owner, repo, per_page or 100,
                                               token, cap, params=params, headers=headers):
                        yield row(*page, None)
                except FetchFailed as exc:
                    if not report_failures:
                        raise
                    yield row(owner, repo, 0, None, False, str(exc))

    spread = endpoints.select("owner", "repo", F.col("per_page").cast("int")).repartition(
        max_tasks, "owner", "repo")
    pages = spread.mapInArrow(fetch, PAGES_SCHEMA)
    # One fetch run per endpoint and scan: a stable id lets the pages flow into
    # validation and landing like pages taken from a response log.
    return pages.select(F.xxhash64("owner", "repo", F.lit(scan_id)).alias("run_id"), "*")


def fetch_pages_to(pages: DataFrame, path: str) -> DataFrame:
    """Write fetched pages once and return the stored copy, so later steps do not refetch."""
    pages.write.mode("errorifexists").parquet(path)
    return pages.sparkSession.read.parquet(path)
