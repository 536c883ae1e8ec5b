"""Jobs that take data out of the stored layers: pruning old snapshots and erasing users.

``prune_warehouse``  drop old daily rows that the staging view does not need
``erase_users``      empty the personal records of given users in the raw layer and the warehouse

Both rewrite only the days that change and publish the warehouse's new days in one step.  Replaced
day folders stay on disk, as after every load; ``superseded_folders`` lists them for deletion.
"""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from snapline.contract import raw_schema, warehouse_schema
from snapline.functions.json import KEEP_NULLS
from snapline.operators.latest import loaded_rank
from snapline.operators.sinks import replace_partitions, stored
from snapline.operators.versions import publish, superseded_folders, write_version
from snapline.plans.ingest import read_warehouse
from snapline.sources.raw import read_raw_layer

log = logging.getLogger(__name__)


def prune_warehouse(spark: SparkSession, warehouse_root: str, keep_days: int = 7) -> int:
    """Drop rows older than the last ``keep_days`` days unless they are an issue's current row.

    Days count back from the latest loaded day.  Where rows of an old day tie
    for the current one, one of them stays.  The staging view is the same
    before and after.  Returns the number of rows dropped; when there is
    nothing to drop, nothing is written.
    """
    warehouse = read_warehouse(spark, warehouse_root)
    latest = warehouse.agg(F.max("ingestion_date")).first()[0]
    if latest is None:
        return 0
    old = warehouse.where(F.col("ingestion_date") <= F.date_sub(F.lit(latest), keep_days))
    # The winners are found without reading the issues' texts; whole rows are read of old days only.
    winners = warehouse.groupBy(F.col("id").alias("_id")).agg(F.max(loaded_rank()).alias("_rank"))
    current = old.join(winners, F.col("id").eqNullSafe(F.col("_id")) & loaded_rank().eqNullSafe(F.col("_rank")))
    one = F.row_number().over(Window.partitionBy("id").orderBy("ingestion_date"))
    kept = current.withColumn("_one", one).where("_one = 1").select(*warehouse.columns)

    before = {r.day: r.n for r in old.groupBy(F.col("ingestion_date").cast("string").alias("day")).agg(F.count("*").alias("n")).collect()}
    kept = stored(kept, "pruned-days")
    after = {r.day: r.n for r in kept.groupBy(F.col("ingestion_date").cast("string").alias("day")).agg(F.count("*").alias("n")).collect()}
    shrunk = [day for day, rows in before.items() if after.get(day, 0) < rows]
    if not shrunk:
        return 0
    _, days = write_version(kept.where(F.col("ingestion_date").cast("string").isin(shrunk)), warehouse_root, warehouse_schema())
    publish(spark, warehouse_root, days, dropped=shrunk)
    dropped = sum(before[day] - after.get(day, 0) for day in shrunk)
    log.info("dropped %d rows of %d days from %s", dropped, len(shrunk), warehouse_root)
    return dropped


# --- erasing users -------------------------------------------------------------

# Fields that hold one user record; milestones hold one more as their creator, assignees a list.
SINGLE_USERS = ("user", "assignee", "closed_by")


def erase_users(spark: SparkSession, raw_root: str, warehouse_root: str, users: Collection[int]) -> DataFrame:
    """Null every value of the given users' records in both layers; rows, lists and texts stay.

    Returns one row per layer and day: its rows, the rows with an erased
    record, and the erased records.  Only days with such records are
    rewritten: warehouse days are published in one step, and the clean rows of
    raw days are stored apart before they replace the days, so a stopped job
    loses none.  Days that an earlier load or this job replaced still lie in
    the warehouse's superseded folders; a warning names how many, and erasure is
    complete once they are deleted.
    """
    users = sorted({int(u) for u in users})
    raw, warehouse = read_raw_layer(spark, raw_root), read_warehouse(spark, warehouse_root)
    report = stored(_found(raw, _raw_matches(users), "raw")
                    .union(_found(warehouse, _json_matches(users), "warehouse")), "erased-users")
    # One row per calendar day and layer.
    changed = {layer: [r.ingestion_date for r in report.where("changed > 0").collect() if r.layer == layer]
               for layer in ("raw", "warehouse")}
    if changed["warehouse"]:
        part = warehouse.where(F.col("ingestion_date").cast("string").isin(changed["warehouse"]))
        _, days = write_version(_erase_json(part, users), warehouse_root, warehouse_schema())
        publish(spark, warehouse_root, days)
    if changed["raw"]:
        clean = stored(_erase_raw(raw.where(F.col("ingestion_date").isin(changed["raw"])), users), "clean-raw-days")
        log.info("clean rows of %d raw days are stored in %s until they are in place", len(changed["raw"]), clean.inputFiles()[:1])
        replace_partitions(clean, raw_root, raw_schema())
    stale = superseded_folders(spark, warehouse_root)
    if stale:
        log.warning("%d superseded day folders of %s may hold older copies of erased records; delete them", len(stale), warehouse_root)
    return report


def _found(rows: DataFrame, matches: Column, layer: str) -> DataFrame:
    """Per day: rows, rows with matching user records, and those records."""
    return (rows.select(F.col("ingestion_date").cast("string").alias("ingestion_date"), matches.alias("_n"))
            .groupBy(F.lit(layer).alias("layer"), "ingestion_date")
            .agg(F.count("*").alias("rows"), F.count_if(F.col("_n") > 0).alias("changed"), F.sum("_n").cast("long").alias("erased")))


def _one(found: Column) -> Column:
    return F.when(found, 1).otherwise(0)


def _raw_matches(users: list[int]) -> Column:
    single = [_one(F.col(c)["id"].isin(users)) for c in (*SINGLE_USERS, "milestone.creator")]
    listed = F.coalesce(F.size(F.filter("assignees", lambda u: u["id"].isin(users))), F.lit(0))
    return sum(single, F.greatest(listed, F.lit(0)))


def _erase_raw(rows: DataFrame, users: list[int]) -> DataFrame:
    """Raw rows with the users' records emptied: the record stays, its values are null."""
    user = rows.schema["user"].dataType
    empty = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in user.fields])

    def erase(record: Column) -> Column:
        return F.when(record["id"].isin(users), empty).otherwise(record)

    creator = F.col("milestone").withField("creator", erase(F.col("milestone.creator")))
    return rows.withColumns({**{c: erase(F.col(c)) for c in SINGLE_USERS},
                             "assignees": F.transform("assignees", erase),
                             "milestone": F.when(F.col("milestone").isNotNull(), creator)})


_OBJECT = "map<string,variant>"


def _is_one_of(record: Column, users: list[int]) -> Column:
    """Whether a user record, read as a map of its keys, has one of the ids."""
    return F.coalesce(F.try_variant_get(record["id"], "$", "bigint").isin(users), F.lit(False))


def _creator(milestone: Column) -> Column:
    return F.from_json(F.to_json(milestone["creator"]), _OBJECT)


def _json_matches(users: list[int]) -> Column:
    single = [_one(_is_one_of(F.from_json(F.col(c), _OBJECT), users)) for c in SINGLE_USERS]
    creator = _one(_is_one_of(_creator(F.from_json("milestone", _OBJECT)), users))
    listed = F.size(F.filter(F.from_json("assignees", f"array<{_OBJECT}>"), lambda u: _is_one_of(u, users)))
    return sum(single, creator) + F.greatest(F.coalesce(listed, F.lit(0)), F.lit(0))


def _emptied(record: Column) -> Column:
    return F.transform_values(record, lambda k, v: F.lit(None).cast("variant"))


def _erase_json(rows: DataFrame, users: list[int]) -> DataFrame:
    """Warehouse rows with the users' records emptied; other JSON texts stay as they are."""
    out = {}
    for c in SINGLE_USERS:
        record = F.from_json(F.col(c), _OBJECT)
        out[c] = F.when(_is_one_of(record, users), F.to_json(_emptied(record), KEEP_NULLS)).otherwise(F.col(c))
    milestone = F.from_json("milestone", _OBJECT)
    creator = _creator(milestone)
    blank = F.parse_json(F.to_json(_emptied(creator), KEEP_NULLS))
    out["milestone"] = F.when(_is_one_of(creator, users), F.to_json(F.transform_values(
        milestone, lambda k, v: F.when(k == "creator", blank).otherwise(v)), KEEP_NULLS)).otherwise(F.col("milestone"))
    listed = F.from_json("assignees", f"array<{_OBJECT}>")
    out["assignees"] = F.when(F.exists(listed, lambda u: _is_one_of(u, users)), F.to_json(F.transform(
        listed, lambda u: F.when(_is_one_of(u, users), _emptied(u)).otherwise(u)), KEEP_NULLS)).otherwise(F.col("assignees"))
    return rows.withColumns(out)
