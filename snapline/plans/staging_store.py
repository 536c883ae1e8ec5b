"""A stored staging table, kept current as warehouse days are loaded or reloaded.

``stage_issues`` ranks the whole history of every issue.  Here the chosen rows are stored, and a load
of one day only works on the issues that it can affect: those of the new day, and those whose stored
row came from the day that was replaced.

* An issue whose stored row came from another day keeps the better one of that row and its new row.
  No history is read for it.
* An issue whose stored row came from the replaced day is ranked again over the other days, first by
  load time, day and update alone; whole rows are then read only from the days that hold a winner.

Each refresh adds one part with the rows that changed, and with the ids that no day holds any more.
Readers see the parts of one published list, the latest part winning per issue, so a refresh shows
at once or not at all.  ``compact_staging`` folds the parts into one; refreshes do so by themselves
when ``MAX_PARTS`` have gathered.
"""

from __future__ import annotations

import logging
import os
import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from snapline.operators.latest import latest_per_key, loaded_order, loaded_rank
from snapline.operators.sinks import stored
from snapline.operators.versions import current_days, publish
from snapline.plans.ingest import load_raw_to_warehouse, read_warehouse
from snapline.plans.staging import STAGING_COLUMNS, current_issues, staging_projection

log = logging.getLogger(__name__)

# Parts that readers merge before a refresh folds them into one.
MAX_PARTS = 16

_ORDER = ("_loaded_at", "ingestion_date", "updated_at")


def create_staging(spark: SparkSession, warehouse: DataFrame, staging_root: str) -> None:
    """Store the staging rows of the whole warehouse as a new table at ``staging_root``."""
    if current_days(spark, staging_root):
        raise FileExistsError(staging_root)
    _add_part(spark, staging_projection(current_issues(warehouse)).withColumn("_gone", F.lit(False)), staging_root)


def read_staging(spark: SparkSession, staging_root: str) -> DataFrame:
    """The published staging rows, one per issue."""
    parts = current_days(spark, staging_root)
    if not parts:
        raise FileNotFoundError(f"no staging table at {staging_root}")
    schema = _part_schema(spark, staging_root, parts)
    folders = {load.split("=", 1)[1]: part for part, load in parts.items()}
    rows = (spark.read.schema(T.StructType(schema.fields + [T.StructField("load", T.StringType())]))
            .option("basePath", staging_root).parquet(*[os.path.join(staging_root, load) for load in parts.values()]))
    if len(parts) > 1:
        number = F.create_map(*[F.lit(x) for pair in folders.items() for x in pair])[F.col("load")]
        rows = latest_per_key(rows.withColumn("_part", number), ["issue_id"], [F.col("_part").desc()])
    return rows.where(~F.col("_gone")).select(*STAGING_COLUMNS)


def refresh_staging(spark: SparkSession, raw: DataFrame, warehouse_root: str, staging_root: str,
                    day: date | str, loaded_at: datetime) -> int:
    """Load raw day ``day`` into the warehouse and bring the stored staging table up to date.

    Returns the number of issues whose staging row changed or went.  A day
    without raw rows changes nothing.  If the job stops between the load and
    the publishing, the old staging table stays and a rerun completes it.
    """
    day = day if isinstance(day, str) else day.isoformat()
    if not load_raw_to_warehouse(spark, raw, warehouse_root, day, loaded_at):
        return 0
    changes = stored(_changes(read_warehouse(spark, warehouse_root), read_staging(spark, staging_root), day), "staging-changes")
    changed = changes.count()
    if changed:
        _add_part(spark, changes, staging_root)
        if len(current_days(spark, staging_root)) > MAX_PARTS:
            compact_staging(spark, staging_root)
    log.info("%d staging rows changed after the load of %s", changed, day)
    return changed


def _changes(warehouse: DataFrame, staged: DataFrame, day: str) -> DataFrame:
    """Staging rows to replace after a load of ``day``; ``_gone`` marks ids that no day holds."""
    on_day = F.col("ingestion_date") == F.lit(day).cast("date")
    replaced = staged.where(on_day).select(F.col("issue_id").alias("id"))
    history = warehouse.where(~on_day)
    winners = stored(history.select("id", *_ORDER).join(replaced, "id", "left_semi")
                     .groupBy("id").agg(F.max(loaded_rank()).alias("_rank")), "earlier-winners")
    # At most one row per calendar day; the filter keeps all other days from being read.
    days = [r.d for r in winners.select(F.col("_rank.ingestion_date").alias("d")).distinct().collect()]
    earlier = (history.where(F.col("ingestion_date").isin(days)).join(winners, "id")
               .where(loaded_rank().eqNullSafe(F.col("_rank"))).select(*warehouse.columns))
    best = staging_projection(current_issues(warehouse.where(on_day).union(earlier)))
    stays = (staged.where(~on_day).select("issue_id", loaded_rank().alias("_stored"))
             .join(best.select("issue_id", loaded_rank().alias("_new")), "issue_id")
             .where(F.col("_stored") >= F.col("_new")).select("issue_id"))
    lost = (replaced.join(best.select(F.col("issue_id").alias("id")), "id", "left_anti")
            .select(*[(F.col("id") if c == "issue_id" else F.lit(None).cast(best.schema[c].dataType)).alias(c)
                      for c in STAGING_COLUMNS], F.lit(True).alias("_gone")))
    return best.join(stays, "issue_id", "left_anti").withColumn("_gone", F.lit(False)).select(
        *STAGING_COLUMNS, "_gone").union(lost)


def compact_staging(spark: SparkSession, staging_root: str) -> None:
    """Fold all parts of the staging table into one; its rows stay the same."""
    _add_part(spark, read_staging(spark, staging_root).withColumn("_gone", F.lit(False)), staging_root,
              list(current_days(spark, staging_root)))


def _add_part(spark: SparkSession, rows: DataFrame, staging_root: str, replaces: list[str] = ()) -> None:
    load = f"load={uuid.uuid4().hex}"
    rows.select(*STAGING_COLUMNS, "_gone").write.parquet(os.path.join(staging_root, load))
    number = max((int(p) for p in current_days(spark, staging_root)), default=0) + 1
    publish(spark, staging_root, {f"{number:09d}": load}, dropped=replaces)


def _part_schema(spark: SparkSession, staging_root: str, parts: dict[str, str]) -> T.StructType:
    return spark.read.parquet(os.path.join(staging_root, parts[max(parts)])).schema
