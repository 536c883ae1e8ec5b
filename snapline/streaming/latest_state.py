"""Maintain the current state of every issue from a stream of warehouse rows.

A streaming aggregation keeps, per issue id in the state store, the best row
seen so far under the staging order (unknown load time first, then the latest
``_loaded_at``, the later day, the later update): ``max_by`` over the row,
which is merged partially before the shuffle.  In update mode each
micro-batch emits only the ids whose best row changed; those rows are
appended to a keyed table with the batch number, and the table's current
content is the row of each id from its latest batch.  Rows that arrive after
a later-loaded row of their id never change the state.  The checkpoint holds
the state and the stream position, so a restarted job resumes where it
stopped, and a replayed batch rewrites only its own output partition.
``compact_latest_state`` folds the batches into one snapshot so that reads
stay bounded by the number of issues rather than the number of updates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from snapline.contract import WAREHOUSE_COLUMNS, warehouse_schema
from snapline.operators.latest import latest_per_key
from snapline.plans.staging import staging_projection
from snapline.operators.sinks import table_exists
from snapline.session import apply_required_conf, work_dir
from snapline.sources.tables import table_path
from snapline.streaming.common import parquet_stream, run_to_end, write_batch

# Folder for compacted snapshots; names starting with "_" are skipped when the
# batch partitions are listed.
COMPACTED = "_compacted"

# A timestamp later than any load time: rows of unknown load time rank first.
_UNKNOWN = "TIMESTAMP_NTZ '9999-12-31 00:00:00'"


def load_order_key():
    return F.struct(F.expr(f"coalesce(_loaded_at, {_UNKNOWN})").alias("loaded"),
                    F.col("ingestion_date"), F.col("updated_at"))


def best_rows(rows: DataFrame) -> DataFrame:
    """Per id, the best row so far (a streaming aggregation in update mode)."""
    return (rows.groupBy("id")
            .agg(F.max_by(F.struct(*WAREHOUSE_COLUMNS), load_order_key()).alias("row"))
            .select("row.*"))


def _compactions(spark: SparkSession, root: str) -> list[int]:
    """Batch numbers up to which compacted snapshots exist under ``root``."""
    folder = os.path.join(root, COMPACTED)
    if not table_exists(spark, folder):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(hpath)
                  if st.isDirectory() and st.getPath().getName().startswith("upto="))


def read_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """The maintained table: each id's row from its latest batch, as warehouse rows.

    When a compacted snapshot exists, only it and the batches after it are
    read (the older batch partitions are pruned by the ``_batch`` filter).
    """
    rows = spark.read.parquet(root)
    done = _compactions(spark, root)
    if done:
        upto = done[-1]
        snapshot = (spark.read.parquet(os.path.join(root, COMPACTED, f"upto={upto}"))
                    .withColumn("_batch", F.lit(upto).cast("long")))
        rows = rows.where(F.col("_batch") > upto).unionByName(snapshot)
    return latest_per_key(rows, ["id"], [F.col("_batch").desc()]).select(*WAREHOUSE_COLUMNS)


def compact_latest_state(spark: SparkSession, root: str) -> int | None:
    """Write the current table as one snapshot so later reads skip the older batches.

    Returns the batch number the snapshot covers (None when there is nothing
    to compact).  Run it between micro-batches or while the stream is stopped;
    when no batch arrived since the last snapshot it does nothing.
    """
    if not table_exists(spark, root):
        return None
    batches = spark.read.parquet(root).agg(F.max("_batch").alias("b")).first().b
    if batches is None:
        return None
    done = _compactions(spark, root)
    if done and done[-1] >= batches:
        return done[-1]
    # Pin the snapshot to the batches seen above, even if more arrive meanwhile.
    rows = spark.read.parquet(root).where(F.col("_batch") <= batches)
    if done:
        upto = done[-1]
        rows = rows.where(F.col("_batch") > upto).unionByName(
            spark.read.parquet(os.path.join(root, COMPACTED, f"upto={upto}"))
            .withColumn("_batch", F.lit(upto).cast("long")))
    latest = latest_per_key(rows, ["id"], [F.col("_batch").desc()]).select(*WAREHOUSE_COLUMNS)
    latest.write.mode("overwrite").parquet(os.path.join(root, COMPACTED, f"upto={batches}"))
    return int(batches)


def start_latest_issue_state(spark: SparkSession, source: str, output_root: str,
                             checkpoint: str, files_per_trigger: int | None = None,
                             available_now: bool = True):
    stream = parquet_stream(spark, source, warehouse_schema(), files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output_root, batch_id)

    writer = (best_rows(stream).writeStream.outputMode("update").foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_stream_latest_issue_state(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_required_conf(spark)
    base = work_dir(spark, "latest-state")
    out = os.path.join(base, "state")
    run_to_end(start_latest_issue_state(spark, table_path(data_dir, "warehouse_issues"), out,
                                        os.path.join(base, "checkpoint")))
    return staging_projection(read_latest_state(spark, out))
