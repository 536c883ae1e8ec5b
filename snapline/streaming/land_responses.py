"""Land fetch runs into the raw layer as their responses stream in.

Each micro-batch is first stored as it arrived.  The job keeps the responses
of runs that are still open as a *pending* state, written as one version per
micro-batch.  Batch ``n`` reads version ``n - 1`` plus its own responses, so
its work is bounded by the open runs and the batch, never by the history of
the stream.  Over those responses it applies
the batch paging rules:

* a run is *finished* once it has failed (an error status, an unusable
  Retry-After or a sixth rate-limited response) or has stopped (a page
  without a next link, or the page cap);
* a run still waiting for a retry or for its next page stays pending;
* when the input ends, ``flush`` lands the pending runs as the log left them
  (a run whose log just ends keeps the pages it has).  They stay pending, so
  if more responses arrive later the runs go on, and what the flush landed
  no longer counts.

A finished run that did not fail and whose records all pass the contract is
conformed and written to the raw layer under its run day, with its run,
page and position.  Finished runs go to a ledger, and responses of a run
already in the ledger are dropped, so a run is landed once.  Every output is
written as partition ``_batch=n`` and version ``n`` is rebuilt only from
version ``n - 1``, so a batch replayed after a restart rewrites exactly its
own files: no record is lost or landed twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from snapline.contract import ISSUE_FIELDS, raw_schema
from snapline.functions.http import MAX_RETRIES, is_rate_limited, retry_after_is_number
from snapline.operators.conform import conform, structs_as_json
from snapline.operators.sinks import table_exists
from snapline.operators.validate import with_violations
from snapline.session import apply_required_conf, work_dir
from snapline.sources.pages import page_records
from snapline.sources.responses import DEFAULT_PAGE_CAP, fetch_issue_pages, page_states
from snapline.sources.tables import table_path
from snapline.streaming.common import parquet_stream, run_to_end, write_batch

# A flush after micro-batch n writes its output as batch FLUSH_BATCH + n.
FLUSH_BATCH = 1 << 40

_LEDGER_SCHEMA = "run_id long, run_day date, failed boolean, _batch long"


def _read_or_empty(spark: SparkSession, root: str, schema: str) -> DataFrame:
    if table_exists(spark, root):
        return spark.read.schema(schema).parquet(root)
    return spark.createDataFrame([], schema)


def _batch_versions(spark: SparkSession, root: str) -> list[int]:
    """The ``_batch=n`` partition numbers present under ``root``."""
    if not table_exists(spark, root):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(hpath)
                  if st.isDirectory() and st.getPath().getName().startswith("_batch="))


def _pending_version(spark: SparkSession, pending_root: str, version: int | None,
                     schema) -> DataFrame | None:
    """Pending responses of version ``version``, or None when there are none."""
    path = os.path.join(pending_root, f"_batch={version}") if version is not None else None
    if path and table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return None


def finished_runs(responses: DataFrame, cap: int, final: bool) -> DataFrame:
    """run_id, run_day and ``failed`` for the runs whose outcome is settled."""
    rl = is_rate_limited(F.col("status"), F.col("ratelimit_remaining"))
    retryable = (rl & (F.col("attempt") <= MAX_RETRIES)
                 & (F.col("retry_after").isNull() | retry_after_is_number(F.col("retry_after"))))
    last = responses.groupBy("run_id").agg(
        F.max_by(retryable, "request_seq").alias("_waiting_retry"),
        F.to_date(F.min("requested_at")).alias("run_day"))
    states = page_states(responses, cap).groupBy("run_id").agg(
        F.first("run_failed").alias("failed"),
        F.max(F.col("_stop_page").isNotNull()).alias("_stopped"))
    runs = states.join(last, "run_id")
    if final:
        return runs.select("run_id", "run_day", "failed")
    settled = (~F.col("_waiting_retry") & (F.col("failed") | F.col("_stopped")))
    return runs.where(settled).select("run_id", "run_day", "failed")


def land_finished(spark: SparkSession, responses: DataFrame, state_root: str, raw_root: str,
                  batch_id: int, final: bool = False, cap: int = DEFAULT_PAGE_CAP) -> None:
    """Settle the runs among ``responses``: land the finished valid ones, keep the rest pending.

    The settled runs (one small row per run) are written to the ledger first
    and read back, so later steps reuse them instead of recomputing the
    paging rules; records are parsed and validated once, in the raw write.
    """
    ledger_root = os.path.join(state_root, "ledger")
    pending_root = os.path.join(state_root, "pending")
    ledger = _read_or_empty(spark, ledger_root, _LEDGER_SCHEMA)
    # Runs that a flush landed are still open.
    earlier = ledger.where((F.col("_batch") != batch_id) & (F.col("_batch") < FLUSH_BATCH))
    open_runs = responses.join(earlier.select("run_id"), "run_id", "left_anti")
    write_batch(finished_runs(open_runs, cap, final), ledger_root, batch_id)
    done = _read_or_empty(spark, ledger_root, _LEDGER_SCHEMA).where(F.col("_batch") == batch_id)
    ok_runs = done.where(~F.col("failed")).select("run_id", "run_day")
    landed = open_runs.join(ok_runs.select("run_id"), "run_id", "left_semi")
    records = with_violations(page_records(fetch_issue_pages(landed, cap)))
    # Runs with any invalid record land nothing; the window keeps it to one pass.
    bad_run = F.max(F.size("_violations")).over(Window.partitionBy("run_id")) > 0
    clean = records.withColumn("_bad_run", bad_run).where(~F.col("_bad_run"))
    rows = (conform(clean).join(ok_runs, "run_id")
            .select("run_id", "page", "pos", *ISSUE_FIELDS,
                    F.date_format("run_day", "yyyy-MM-dd").alias("ingestion_date")))
    write_batch(rows, raw_root, batch_id, extra_partitions=("ingestion_date",))
    if not final:
        still_open = open_runs.join(done.select("run_id"), "run_id", "left_anti")
        write_batch(still_open, pending_root, batch_id)


def start_land_responses(spark: SparkSession, source: str, raw_root: str, state_root: str,
                         checkpoint: str, files_per_trigger: int | None = None,
                         available_now: bool = True, cap: int = DEFAULT_PAGE_CAP):
    schema = spark.read.parquet(source).schema
    stream = parquet_stream(spark, source, schema, files_per_trigger)
    pending_root = os.path.join(state_root, "pending")
    incoming_root = os.path.join(state_root, "incoming")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch is stored once and read back: later steps then read files
        # instead of re-running the stream source, and lineage stops here.
        write_batch(batch, incoming_root, batch_id)
        incoming = _pending_version(spark, incoming_root, batch_id, schema)
        previous = _pending_version(spark, pending_root, batch_id - 1 if batch_id else None,
                                    schema)
        if incoming is None and previous is None:
            return
        parts = [p for p in (previous, incoming) if p is not None]
        responses = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        land_finished(spark, responses, state_root, raw_root, batch_id, cap=cap)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def flush(spark: SparkSession, raw_root: str, state_root: str, schema,
          cap: int = DEFAULT_PAGE_CAP) -> None:
    """End of input so far: land every pending run as its log stands."""
    last = _last_batch(spark, state_root)
    pending = _pending_version(spark, os.path.join(state_root, "pending"), last, schema)
    if pending is not None:
        land_finished(spark, pending, state_root, raw_root, FLUSH_BATCH + last, final=True, cap=cap)


def _last_batch(spark: SparkSession, state_root: str) -> int | None:
    """The newest micro-batch that brought responses."""
    return max(_batch_versions(spark, os.path.join(state_root, "incoming")), default=None)


def landed_schema():
    """Landed rows: run, page and position, the declared fields, then the partitions."""
    from pyspark.sql import types as T
    fields = [T.StructField("run_id", T.LongType()), T.StructField("page", T.IntegerType()),
              T.StructField("pos", T.IntegerType())]
    fields += [f for f in raw_schema().fields]
    fields.append(T.StructField("_batch", T.LongType()))
    return T.StructType(fields)


def read_landed(spark: SparkSession, raw_root: str, state_root: str) -> DataFrame:
    """Landed records keyed by run, page and position; nested fields as JSON text.

    Of the flushes only one made since the last micro-batch counts.
    """
    if table_exists(spark, raw_root):
        flushed = FLUSH_BATCH + (_last_batch(spark, state_root) or 0)
        df = (spark.read.schema(landed_schema()).parquet(raw_root)
              .where((F.col("_batch") < FLUSH_BATCH) | (F.col("_batch") == flushed)))
    else:
        df = spark.createDataFrame([], landed_schema())
    return structs_as_json(df.select("run_id", "page", "pos", *ISSUE_FIELDS,
                                     F.to_date("ingestion_date").alias("ingestion_date")))


def run_stream_land_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_required_conf(spark)
    base = work_dir(spark, "land-stream")
    raw_root = os.path.join(base, "raw")
    state = os.path.join(base, "state")
    source = table_path(data_dir, "api_responses")
    run_to_end(start_land_responses(spark, source, raw_root, state,
                                    os.path.join(base, "checkpoint")))
    flush(spark, raw_root, state, spark.read.parquet(source).schema)
    return read_landed(spark, raw_root, state)
