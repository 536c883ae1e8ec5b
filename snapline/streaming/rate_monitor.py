"""Responses and rate-limited responses per repository in ten-minute windows.

Every response must count however late it arrives, so the job keeps no
window state and no watermark: each micro-batch pre-aggregates its own rows
per (owner, repo, window) and appends those partial counts; the result is the
sum of partial counts per key.  Memory per batch is bounded by the batch, and
the stored partials are already aggregated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from snapline.functions.http import is_rate_limited
from snapline.plans.fetch_reports import normalize_key
from snapline.session import apply_required_conf, work_dir
from snapline.sources.tables import table_path
from snapline.streaming.common import parquet_stream, run_to_end, write_batch

WINDOW = "10 minutes"


def window_counts(responses: DataFrame) -> DataFrame:
    """Partial counts of one batch of responses per owner, repo and window."""
    rl = is_rate_limited(F.col("status"), F.col("ratelimit_remaining"))
    return (responses.groupBy(normalize_key(F.col("owner")).alias("owner"),
                              normalize_key(F.col("repo")).alias("repo"),
                              F.window("requested_at", WINDOW).start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("responses"), F.count_if(rl).alias("rate_limited"),
                 F.count_if(~rl & (F.col("status") >= 400)).alias("errors")))


def read_monitor(spark: SparkSession, root: str) -> DataFrame:
    """The monitor's result: partial counts summed per key."""
    parts = spark.read.parquet(root)
    return parts.groupBy("owner", "repo", "window_start").agg(
        F.sum("responses").alias("responses"), F.sum("rate_limited").alias("rate_limited"),
        F.sum("errors").alias("errors"))


def start_rate_limit_monitor(spark: SparkSession, source: str, output_root: str,
                             checkpoint: str, files_per_trigger: int | None = None,
                             available_now: bool = True):
    schema = spark.read.parquet(source).schema
    stream = parquet_stream(spark, source, schema, files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(window_counts(batch), output_root, batch_id)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_stream_rate_limit_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_required_conf(spark)
    base = work_dir(spark, "rate-monitor")
    out = os.path.join(base, "counts")
    run_to_end(start_rate_limit_monitor(spark, table_path(data_dir, "api_responses"), out,
                                        os.path.join(base, "checkpoint")))
    return read_monitor(spark, out)


# Reference SQL (DuckDB) over a view named api_responses.
STREAM_RATE_LIMIT_MONITOR_SQL = """
SELECT lower(regexp_replace(owner, '^\\s+|\\s+$', '', 'g')) AS owner,
       lower(regexp_replace(repo, '^\\s+|\\s+$', '', 'g')) AS repo,
       CAST(time_bucket(INTERVAL 10 MINUTE, CAST(requested_at AS TIMESTAMP)) AS TIMESTAMP) AS window_start,
       count(*) AS responses,
       count(*) FILTER (WHERE status = 429 OR (status = 403 AND ratelimit_remaining = '0'))
         AS rate_limited,
       count(*) FILTER (WHERE NOT (status = 429 OR (status = 403 AND coalesce(ratelimit_remaining = '0', false)))
                        AND status >= 400) AS errors
FROM api_responses GROUP BY ALL"""
