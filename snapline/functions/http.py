"""Expressions over HTTP response metadata: rate limits, waits and Link headers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Retries allowed after a rate-limited response (so six requests per page).
MAX_RETRIES = 5

# A Retry-After value that is a plain (optionally decimal) number.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def is_rate_limited(status: Column, remaining: Column) -> Column:
    """A 429, or a 403 whose X-RateLimit-Remaining is exactly "0"."""
    return (status == 429) | ((status == 403) & F.coalesce(remaining == "0", F.lit(False)))


def retry_after_is_number(retry_after: Column) -> Column:
    return retry_after.rlike(NUMBER_PATTERN)


def wait_source(attempt: Column, retry_after: Column, reset: Column) -> Column:
    """Which rule sets the wait: retry_after, invalid, reset, backoff or exhausted."""
    return (F.when(attempt > MAX_RETRIES, "exhausted")
            .when(retry_after.isNotNull() & retry_after_is_number(retry_after), "retry_after")
            .when(retry_after.isNotNull(), "invalid")
            .when(reset.isNotNull(), "reset")
            .otherwise("backoff"))


def wait_seconds(attempt: Column, retry_after: Column, reset: Column,
                 requested_at: Column) -> Column:
    """Seconds to wait before retrying a rate-limited response.

    Retry-After wins when present; else the time until X-RateLimit-Reset, at
    least 1 s; else 2 to the power of the attempt.  A non-numeric Retry-After
    or a sixth rate-limited response has no wait: the run fails.
    """
    now = F.unix_micros(requested_at) / F.lit(1e6)
    source = wait_source(attempt, retry_after, reset)
    return (F.when(source == "retry_after", F.trim(retry_after).cast("double"))
            .when(source == "reset", F.greatest(F.lit(1.0), reset.cast("double") - now))
            .when(source == "backoff", F.pow(F.lit(2.0), attempt.cast("double"))))


def has_next_link(link: Column) -> Column:
    """Whether a Link header carries a rel="next" entry."""
    return F.coalesce(link.rlike(r'rel="?next"?'), F.lit(False))


def next_url(link: Column) -> Column:
    """The url of a Link header's rel="next" entry (null when there is none)."""
    return F.nullif(F.regexp_extract(link, r'<([^>]+)>\s*;\s*rel="?next"?', 1), F.lit(""))


def query_param(url: Column, name: str) -> Column:
    """Integer value of a query parameter of a URL (null when absent)."""
    return F.nullif(F.regexp_extract(url, rf"[?&]{name}=([0-9]+)", 1), F.lit("")).cast("int")
