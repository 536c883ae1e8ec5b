"""Issue history from the raw layer's daily snapshots.

The raw layer lists an issue once per ingestion day it was fetched (and
sometimes twice).  A *snapshot* is, per id and day, the row with the latest
``updated_at`` instant.  History reports compare each snapshot with the same
issue's snapshot on its previous day, with windows partitioned by issue id:
one issue has at most one snapshot per calendar day, so a window group is
bounded by the number of days, never by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from snapline.contract import ISSUE_FIELDS, WAREHOUSE_JSON_FIELDS, WAREHOUSE_TIMESTAMP_FIELDS
from snapline.functions.timestamps import iso_to_utc
from snapline.operators.latest import latest_per_key
from snapline.operators.transforms import nested_to_json, parse_timestamps, raw_date
from snapline.session import apply_required_conf
from snapline.sources.raw import read_raw_partition
from snapline.sources.tables import raw_issues, warehouse_issues

# Fields whose change between snapshots is tracked, in report order.
TRACKED_FIELDS = ["state", "title", "body", "comments", "locked", "labels", "assignee",
                  "milestone", "closed_at"]

# Default day for single-partition reads.
DEFAULT_DAY = "2026-01-20"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_required_conf(spark)
    return raw_issues(spark, data_dir)


def with_day_and_update(raw: DataFrame) -> DataFrame:
    return raw.withColumn("day", raw_date()).withColumn("_updated", iso_to_utc(F.col("updated_at")))


def daily_snapshots(raw: DataFrame) -> DataFrame:
    """Per id and ingestion day, the row with the latest ``updated_at`` instant.

    The (id, day) window is limited to one row per group on both sides of its
    shuffle, so even an issue repeated millions of times on one day reaches
    its reducer as one row per map task; the per-id windows of the history
    reports then shuffle only these snapshots (at most one per id and day).
    """
    return latest_per_key(with_day_and_update(raw), ["id", "day"],
                          [F.col("_updated").desc_nulls_last()])


def latest_raw_per_issue(raw: DataFrame) -> DataFrame:
    """The newest raw snapshot of each issue: latest day, then latest update."""
    df = latest_per_key(with_day_and_update(raw), ["id"],
                        [F.col("day").desc(), F.col("_updated").desc_nulls_last()])
    return df.select("id", F.col("day").alias("ingestion_date"), "state", "comments",
                     "updated_at", "closed_at")


def _tracked(df: DataFrame) -> DataFrame:
    names = F.array_sort(F.array_distinct(F.filter(
        F.transform(F.col("labels"), lambda x: x["name"]), lambda n: n.isNotNull())))
    return df.select("id", "day", "repository_url", "state", "title", "body", "comments", "locked",
                     names.alias("labels"), F.col("assignee.login").alias("assignee"),
                     F.col("milestone.id").alias("milestone"), "closed_at")


def _changes(raw: DataFrame) -> DataFrame:
    """Snapshots with their previous day and the list of tracked fields that changed."""
    snaps = _tracked(daily_snapshots(raw))
    w = Window.partitionBy("id").orderBy("day")
    prev = {c: F.lag(c).over(w) for c in TRACKED_FIELDS}
    changed = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(prev[c]), F.lit(c))
                                 for c in TRACKED_FIELDS]), lambda x: x.isNotNull())
    return (snaps.withColumn("prev_date", F.lag("day").over(w))
            .withColumn("changed", F.when(F.col("prev_date").isNotNull(), changed)))


def issue_change_log(raw: DataFrame) -> DataFrame:
    """For each snapshot after an issue's first, the tracked fields that changed."""
    return (_changes(raw).where(F.size(F.col("changed")) > 0)
            .select("id", F.col("day").alias("ingestion_date"), "prev_date", "changed"))


def issue_history_scd2(raw: DataFrame) -> DataFrame:
    """A versioned history per issue: a new version wherever a tracked field changed."""
    starts = _changes(raw).where(F.col("prev_date").isNull() | (F.size(F.col("changed")) > 0))
    w = Window.partitionBy("id").orderBy("day")
    return (starts.withColumn("version", F.row_number().over(w).cast("int"))
            .withColumn("valid_to", F.lead("day").over(w))
            .select("id", "version", F.col("day").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current"), "state", "title", "comments"))


def state_transitions(raw: DataFrame) -> DataFrame:
    """Every change of state between consecutive snapshots, reopenings flagged."""
    snaps = daily_snapshots(raw).select("id", "day", "state")
    w = Window.partitionBy("id").orderBy("day")
    df = (snaps.withColumn("from_state", F.lag("state").over(w))
          .withColumn("_n", F.row_number().over(w)))
    return (df.where((F.col("_n") > 1) & ~F.col("state").eqNullSafe(F.col("from_state")))
            .select("id", F.col("day").alias("ingestion_date"), "from_state",
                    F.col("state").alias("to_state"),
                    ((F.col("from_state") == "closed") & (F.col("state") == "open"))
                    .alias("reopened")))


def issue_label_history(raw: DataFrame) -> DataFrame:
    """Labels added to and removed from each issue between consecutive daily snapshots.

    Label sets are the distinct non-null names on each snapshot (case and
    blanks kept).  One row per snapshot after an issue's first where the set
    changed; ``added`` and ``removed`` are sorted.
    """
    snaps = _tracked(daily_snapshots(raw)).select("id", "day", "labels")
    w = Window.partitionBy("id").orderBy("day")
    df = snaps.withColumn("prev", F.lag("labels").over(w)).withColumn(
        "prev_date", F.lag("day").over(w))
    added = F.array_sort(F.array_except("labels", "prev"))
    removed = F.array_sort(F.array_except("prev", "labels"))
    return (df.where(F.col("prev_date").isNotNull())
            .select("id", F.col("day").alias("ingestion_date"), "prev_date",
                    added.alias("added"), removed.alias("removed"))
            .where((F.size("added") > 0) | (F.size("removed") > 0)))


def reopen_rate_by_repo(raw: DataFrame) -> DataFrame:
    """Per repository: issues seen closed, how many were later reopened, and reopenings.

    Built on the state changes between consecutive daily snapshots; an issue
    counts for the repository of its latest snapshot.
    """
    snaps = daily_snapshots(raw).select("id", "day", "state", "repository_url")
    w = Window.partitionBy("id").orderBy("day")
    df = snaps.withColumn("_prev", F.lag("state").over(w)).withColumn(
        "_repo", F.last("repository_url").over(w.rowsBetween(Window.unboundedPreceding,
                                                             Window.unboundedFollowing)))
    reopened = (F.col("_prev") == "closed") & (F.col("state") == "open")
    per_issue = df.groupBy("id", "_repo").agg(
        F.max(F.coalesce(F.col("state") == "closed", F.lit(False))).alias("_closed"),
        F.count_if(F.coalesce(reopened, F.lit(False))).alias("_reopenings"))
    return (per_issue.groupBy(F.col("_repo").alias("repository_url")).agg(
        F.count_if("_closed").alias("closed_issues"),
        F.count_if(F.col("_reopenings") > 0).alias("reopened_issues"),
        F.sum("_reopenings").alias("reopenings"))
        .where(F.col("closed_issues") > 0)
        .withColumn("reopen_rate", F.col("reopened_issues") / F.col("closed_issues")))


def comment_growth(raw: DataFrame) -> DataFrame:
    """How each issue's comment count moved between its first and last snapshot."""
    snaps = daily_snapshots(raw)
    return (snaps.groupBy("id").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.min_by("comments", "day").alias("first_comments"),
        F.max_by("comments", "day").alias("last_comments"),
        F.count(F.lit(1)).alias("snapshots"))
        .select("id", "first_day", "last_day", "first_comments", "last_comments",
                (F.col("last_comments") - F.col("first_comments")).alias("growth"), "snapshots"))


def daily_issue_counts(raw: DataFrame) -> DataFrame:
    """Issues listed per repository and day, split into open, closed and pull requests."""
    snaps = daily_snapshots(raw)

    def count_if(c: Column) -> Column:
        return F.count_if(F.coalesce(c, F.lit(False)))

    return snaps.groupBy("repository_url", F.col("day").alias("ingestion_date")).agg(
        F.count(F.lit(1)).alias("listed"), count_if(F.col("state") == "open").alias("open"),
        count_if(F.col("state") == "closed").alias("closed"),
        count_if(F.col("pull_request").isNotNull()).alias("pull_requests"))


def disappeared_issues(raw: DataFrame) -> DataFrame:
    """Issues that dropped out of a repository listing that kept being fetched."""
    snaps = daily_snapshots(raw).select("id", "day", "state", "repository_url")
    last = snaps.groupBy("id").agg(
        F.max("day").alias("last_seen"),
        F.max_by(F.struct("state", "repository_url"), "day").alias("_last"))
    repo_days = snaps.groupBy("repository_url").agg(F.max("day").alias("repo_last_day"))
    df = last.select("id", F.col("_last.repository_url").alias("repository_url"), "last_seen",
                     F.col("_last.state").alias("last_state"))
    return (df.join(repo_days, "repository_url")
            .where(F.col("repo_last_day") > F.col("last_seen"))
            .select("id", "repository_url", "last_seen", "last_state", "repo_last_day"))


def issue_presence_span(raw: DataFrame) -> DataFrame:
    """Per issue, its first and last listed day and the listed days it was missing.

    Each calendar day with any rows gets an ordinal; the days in an issue's
    span are the difference of the ordinals of its first and last day.  The
    day table has one row per calendar day.
    """
    rows = raw.select("id", raw_date().alias("day"))
    per_id = rows.groupBy("id").agg(F.min("day").alias("first_seen"),
                                    F.max("day").alias("last_seen"),
                                    F.count_distinct("day").alias("days_seen"))
    days = rows.select("day").distinct().withColumn(
        "ordinal", F.row_number().over(Window.orderBy("day")))
    first = days.select(F.col("day").alias("first_seen"), F.col("ordinal").alias("_o1"))
    last = days.select(F.col("day").alias("last_seen"), F.col("ordinal").alias("_o2"))
    return (per_id.join(first, "first_seen").join(last, "last_seen")
            .select("id", "first_seen", "last_seen", "days_seen",
                    (F.col("_o2") - F.col("_o1") + 1 - F.col("days_seen")).cast("long")
                    .alias("gaps")))


def late_snapshot_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose update time is older than one seen for the issue on an earlier day."""
    rows = with_day_and_update(raw).select("id", "day", "_updated").distinct()
    per_day = rows.groupBy("id", "day").agg(F.max("_updated").alias("_day_max"))
    earlier = Window.partitionBy("id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    prev = per_day.withColumn("prev_max", F.max("_day_max").over(earlier))
    return (rows.join(prev, ["id", "day"])
            .where(F.col("_updated") < F.col("prev_max"))
            .select("id", F.col("day").alias("ingestion_date"),
                    F.col("_updated").alias("updated_at"), "prev_max"))


def raw_repeat_rows(raw: DataFrame) -> DataFrame:
    """Per raw day: rows, distinct rows (all 37 columns, nulls equal), repeated ids.

    Two rows can only be equal when they share day and id, so whole rows are
    compared only within the (day, id) pairs that occur twice or more.
    """
    per_id = raw.groupBy("ingestion_date", "id").agg(F.count(F.lit(1)).alias("_n"))
    repeated = per_id.where(F.col("_n") >= 2)
    distinct_in_repeats = (raw.join(repeated.select("ingestion_date", "id"),
                                    ["ingestion_date", "id"], "left_semi")
                           .groupBy("ingestion_date", "id")
                           .agg(F.count_distinct(F.struct(*ISSUE_FIELDS)).alias("_d")))
    per_id = (per_id.join(distinct_in_repeats, ["ingestion_date", "id"], "left")
              .withColumn("_d", F.coalesce(F.col("_d"), F.lit(1))))
    return (per_id.groupBy(raw_date().alias("ingestion_date")).agg(
        F.sum("_n").alias("rows"), F.sum("_d").alias("distinct_rows"),
        F.count_if(F.col("_n") >= 2).alias("repeated_ids")))


def reconcile_raw_vs_warehouse(raw: DataFrame, warehouse: DataFrame) -> DataFrame:
    """For days in both layers: row counts, ids on one side only, ids whose update differs."""
    r = (raw.select("id", raw_date().alias("day"), iso_to_utc(F.col("updated_at")).alias("u"))
         .groupBy("day", "id").agg(F.count(F.lit(1)).alias("r_rows"), F.max("u").alias("r_max")))
    w = (warehouse.select("id", F.col("ingestion_date").alias("day"), F.col("updated_at").alias("u"))
         .groupBy("day", "id").agg(F.count(F.lit(1)).alias("w_rows"), F.max("u").alias("w_max")))
    both = r.join(w, ["day", "id"], "full")
    out = both.groupBy(F.col("day").alias("ingestion_date")).agg(
        F.coalesce(F.sum("r_rows"), F.lit(0)).alias("raw_rows"),
        F.coalesce(F.sum("w_rows"), F.lit(0)).alias("warehouse_rows"),
        F.count_if(F.col("w_rows").isNull()).alias("only_raw"),
        F.count_if(F.col("r_rows").isNull()).alias("only_warehouse"),
        F.count_if(F.col("r_rows").isNotNull() & F.col("w_rows").isNotNull()
                   & ~F.col("r_max").eqNullSafe(F.col("w_max"))).alias("changed"))
    return out.where((F.col("raw_rows") > 0) & (F.col("warehouse_rows") > 0))


def parse_raw_timestamps(raw: DataFrame) -> DataFrame:
    """id, day and the three top-level datetimes as zoneless UTC timestamps."""
    return parse_timestamps(raw.select("id", raw_date().alias("ingestion_date"),
                                       *WAREHOUSE_TIMESTAMP_FIELDS))


def raw_nested_to_json(raw: DataFrame) -> DataFrame:
    """id, day and the 14 JSON columns as the warehouse stores them."""
    return nested_to_json(raw).select("id", raw_date().alias("ingestion_date"),
                                      *WAREHOUSE_JSON_FIELDS)


def _runner(fn):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(_raw(spark, data_dir))
    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = fn.__doc__
    return run


run_latest_raw_per_issue = _runner(latest_raw_per_issue)
run_issue_change_log = _runner(issue_change_log)
run_issue_history_scd2 = _runner(issue_history_scd2)
run_state_transitions = _runner(state_transitions)
run_comment_growth = _runner(comment_growth)
run_issue_label_history = _runner(issue_label_history)
run_reopen_rate_by_repo = _runner(reopen_rate_by_repo)
run_daily_issue_counts = _runner(daily_issue_counts)
run_disappeared_issues = _runner(disappeared_issues)
run_issue_presence_span = _runner(issue_presence_span)
run_late_snapshot_rows = _runner(late_snapshot_rows)
run_raw_repeat_rows = _runner(raw_repeat_rows)
run_parse_timestamps = _runner(parse_raw_timestamps)
run_nested_to_json = _runner(raw_nested_to_json)


def run_read_raw_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_partition(_raw(spark, data_dir), DEFAULT_DAY)


def run_reconcile_raw_vs_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile_raw_vs_warehouse(_raw(spark, data_dir), warehouse_issues(spark, data_dir))


# --- reference SQL (DuckDB dialect) over views raw_issues and warehouse_issues ---

_SNAP = """
snap AS (
  SELECT *, CAST(ingestion_date AS DATE) AS day,
         CAST(CAST(updated_at AS TIMESTAMPTZ) AS TIMESTAMP) AS upd
  FROM raw_issues
  QUALIFY row_number() OVER (PARTITION BY id, ingestion_date ORDER BY upd DESC NULLS LAST) = 1
)"""

_TRACK = _SNAP + """,
t AS (
  SELECT id, day, state, title, body, comments, locked,
         list_sort(list_distinct(list_transform(labels, lambda x: x.name))) AS labels,
         assignee.login AS assignee, milestone.id AS milestone, closed_at
  FROM snap),
c AS (
  SELECT t.*, lag(day) OVER w AS prev_date,
    list_filter([
      CASE WHEN state IS DISTINCT FROM lag(state) OVER w THEN 'state' END,
      CASE WHEN title IS DISTINCT FROM lag(title) OVER w THEN 'title' END,
      CASE WHEN body IS DISTINCT FROM lag(body) OVER w THEN 'body' END,
      CASE WHEN comments IS DISTINCT FROM lag(comments) OVER w THEN 'comments' END,
      CASE WHEN locked IS DISTINCT FROM lag(locked) OVER w THEN 'locked' END,
      CASE WHEN labels IS DISTINCT FROM lag(labels) OVER w THEN 'labels' END,
      CASE WHEN assignee IS DISTINCT FROM lag(assignee) OVER w THEN 'assignee' END,
      CASE WHEN milestone IS DISTINCT FROM lag(milestone) OVER w THEN 'milestone' END,
      CASE WHEN closed_at IS DISTINCT FROM lag(closed_at) OVER w THEN 'closed_at' END],
      lambda x: x IS NOT NULL) AS changed
  FROM t WINDOW w AS (PARTITION BY id ORDER BY day))"""

# Tracked-field changes between consecutive snapshots.
ISSUE_CHANGE_LOG_SQL = "WITH" + _TRACK + """
SELECT id, day AS ingestion_date, prev_date, changed FROM c
WHERE prev_date IS NOT NULL AND len(changed) > 0"""

# Versioned issue history.
ISSUE_HISTORY_SCD2_SQL = "WITH" + _TRACK + """,
s AS (SELECT * FROM c WHERE prev_date IS NULL OR len(changed) > 0)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, day AS valid_from,
       lead(day) OVER w AS valid_to, lead(day) OVER w IS NULL AS is_current,
       state, title, comments
FROM s WINDOW w AS (PARTITION BY id ORDER BY day)"""

# State changes between consecutive snapshots.
STATE_TRANSITIONS_SQL = "WITH" + _SNAP + """,
l AS (SELECT id, day, state, lag(state) OVER w AS from_state, row_number() OVER w AS n
      FROM snap WINDOW w AS (PARTITION BY id ORDER BY day))
SELECT id, day AS ingestion_date, from_state, state AS to_state,
       coalesce(from_state = 'closed' AND state = 'open', false) AS reopened
FROM l WHERE n > 1 AND state IS DISTINCT FROM from_state"""

# Labels added and removed between consecutive snapshots.
ISSUE_LABEL_HISTORY_SQL = "WITH" + _SNAP + """,
t AS (SELECT id, day, list_sort(list_distinct(list_transform(labels, lambda x: x.name))) AS labels
      FROM snap),
l AS (SELECT id, day, labels, lag(labels) OVER w AS prev, lag(day) OVER w AS prev_date
      FROM t WINDOW w AS (PARTITION BY id ORDER BY day)),
d AS (SELECT id, day AS ingestion_date, prev_date,
        list_sort(list_filter(labels, lambda x: NOT list_contains(prev, x))) AS added,
        list_sort(list_filter(prev, lambda x: NOT list_contains(labels, x))) AS removed
      FROM l WHERE prev_date IS NOT NULL)
SELECT * FROM d WHERE len(added) > 0 OR len(removed) > 0"""

# Reopenings per repository.
REOPEN_RATE_BY_REPO_SQL = "WITH" + _SNAP + """,
l AS (SELECT id, day, state, lag(state) OVER w AS prev,
        last(repository_url) OVER (PARTITION BY id ORDER BY day
          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS repo
      FROM snap WINDOW w AS (PARTITION BY id ORDER BY day)),
i AS (SELECT id, repo, bool_or(coalesce(state = 'closed', false)) AS closed,
        count(*) FILTER (WHERE prev = 'closed' AND state = 'open') AS reopenings
      FROM l GROUP BY id, repo),
r AS (SELECT repo AS repository_url, count(*) FILTER (WHERE closed) AS closed_issues,
        count(*) FILTER (WHERE reopenings > 0) AS reopened_issues, sum(reopenings) AS reopenings
      FROM i GROUP BY repo)
SELECT *, reopened_issues / closed_issues AS reopen_rate FROM r WHERE closed_issues > 0"""

# First and last comment counts per issue.
COMMENT_GROWTH_SQL = "WITH" + _SNAP + """
SELECT id, min(day) AS first_day, max(day) AS last_day,
       arg_min_null(comments, day) AS first_comments, arg_max_null(comments, day) AS last_comments,
       arg_max_null(comments, day) - arg_min_null(comments, day) AS growth, count(*) AS snapshots
FROM snap GROUP BY id"""

# Listed, open, closed and pull requests per repository and day.
DAILY_ISSUE_COUNTS_SQL = "WITH" + _SNAP + """
SELECT repository_url, day AS ingestion_date, count(*) AS listed,
       count(*) FILTER (WHERE state = 'open') AS open,
       count(*) FILTER (WHERE state = 'closed') AS closed,
       count(*) FILTER (WHERE pull_request IS NOT NULL) AS pull_requests
FROM snap GROUP BY ALL"""

# Issues that dropped out of a listing.
DISAPPEARED_ISSUES_SQL = "WITH" + _SNAP + """,
l AS (SELECT id, max(day) AS last_seen, arg_max_null(state, day) AS last_state,
        arg_max_null(repository_url, day) AS repository_url FROM snap GROUP BY id),
r AS (SELECT repository_url, max(day) AS repo_last_day FROM snap GROUP BY 1)
SELECT l.id, l.repository_url, l.last_seen, l.last_state, r.repo_last_day
FROM l JOIN r USING (repository_url) WHERE r.repo_last_day > l.last_seen"""

# Presence span and missing days per issue.
ISSUE_PRESENCE_SPAN_SQL = """
WITH r AS (SELECT id, CAST(ingestion_date AS DATE) AS day FROM raw_issues),
days AS (SELECT DISTINCT day FROM r),
p AS (SELECT id, min(day) AS first_seen, max(day) AS last_seen, count(DISTINCT day) AS days_seen
      FROM r GROUP BY id)
SELECT id, first_seen, last_seen, days_seen,
       (SELECT count(*) FROM days d WHERE d.day BETWEEN p.first_seen AND p.last_seen) - days_seen
         AS gaps
FROM p"""

# Stale listings.
LATE_SNAPSHOT_ROWS_SQL = """
WITH r AS (SELECT DISTINCT id, CAST(ingestion_date AS DATE) AS day,
             CAST(CAST(updated_at AS TIMESTAMPTZ) AS TIMESTAMP) AS upd FROM raw_issues),
p AS (SELECT a.id, a.day, a.upd, (SELECT max(b.upd) FROM r b WHERE b.id = a.id AND b.day < a.day)
        AS prev_max FROM r a)
SELECT id, day AS ingestion_date, upd AS updated_at, prev_max FROM p WHERE upd < prev_max"""

# Repeated rows per raw day.
RAW_REPEAT_ROWS_SQL = """
WITH d AS (SELECT ingestion_date, count(*) AS distinct_rows
           FROM (SELECT DISTINCT * FROM raw_issues) GROUP BY 1),
a AS (SELECT ingestion_date, count(*) AS rows FROM raw_issues GROUP BY 1),
i AS (SELECT ingestion_date, count(*) AS repeated_ids FROM
        (SELECT ingestion_date, id FROM raw_issues GROUP BY 1, 2 HAVING count(*) >= 2) GROUP BY 1)
SELECT CAST(a.ingestion_date AS DATE) AS ingestion_date, a.rows, d.distinct_rows,
       coalesce(i.repeated_ids, 0) AS repeated_ids
FROM a JOIN d USING (ingestion_date) LEFT JOIN i USING (ingestion_date)"""

# Raw against warehouse per day.
RECONCILE_RAW_VS_WAREHOUSE_SQL = """
WITH r AS (SELECT CAST(ingestion_date AS DATE) AS day, id, count(*) AS r_rows,
             max(CAST(CAST(updated_at AS TIMESTAMPTZ) AS TIMESTAMP)) AS r_max
           FROM raw_issues GROUP BY 1, 2),
w AS (SELECT ingestion_date AS day, id, count(*) AS w_rows, max(updated_at) AS w_max
      FROM warehouse_issues GROUP BY 1, 2),
b AS (SELECT coalesce(r.day, w.day) AS day, r.r_rows, w.w_rows, r.r_max, w.w_max
      FROM r FULL OUTER JOIN w ON r.day = w.day AND r.id = w.id)
SELECT day AS ingestion_date, coalesce(sum(r_rows), 0) AS raw_rows,
       coalesce(sum(w_rows), 0) AS warehouse_rows,
       count(*) FILTER (WHERE w_rows IS NULL) AS only_raw,
       count(*) FILTER (WHERE r_rows IS NULL) AS only_warehouse,
       count(*) FILTER (WHERE r_rows IS NOT NULL AND w_rows IS NOT NULL
                        AND r_max IS DISTINCT FROM w_max) AS changed
FROM b GROUP BY day HAVING sum(r_rows) > 0 AND sum(w_rows) > 0"""

# Newest raw snapshot per issue.
LATEST_RAW_PER_ISSUE_SQL = """
SELECT id, CAST(ingestion_date AS DATE) AS ingestion_date, state, comments, updated_at, closed_at
FROM raw_issues
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingestion_date DESC,
  CAST(updated_at AS TIMESTAMPTZ) DESC NULLS LAST) = 1"""

# Top-level datetimes as UTC timestamps.
PARSE_TIMESTAMPS_SQL = """
SELECT id, CAST(ingestion_date AS DATE) AS ingestion_date,
       CAST(CAST(created_at AS TIMESTAMPTZ) AS TIMESTAMP) AS created_at,
       CAST(CAST(updated_at AS TIMESTAMPTZ) AS TIMESTAMP) AS updated_at,
       CAST(CAST(closed_at AS TIMESTAMPTZ) AS TIMESTAMP) AS closed_at
FROM raw_issues"""

# The 14 warehouse JSON columns.
NESTED_TO_JSON_SQL = """
SELECT id, CAST(ingestion_date AS DATE) AS ingestion_date,
       CAST(to_json("user") AS VARCHAR) AS "user", CAST(to_json(labels) AS VARCHAR) AS labels,
       CAST(to_json(assignees) AS VARCHAR) AS assignees,
       CAST(to_json(milestone) AS VARCHAR) AS milestone,
       CAST(to_json(assignee) AS VARCHAR) AS assignee, issue_field_values,
       CAST(to_json("type") AS VARCHAR) AS "type",
       CAST(to_json(pull_request) AS VARCHAR) AS pull_request,
       CAST(to_json(closed_by) AS VARCHAR) AS closed_by,
       CAST(to_json(reactions) AS VARCHAR) AS reactions, performed_via_github_app,
       CAST(to_json(pinned_comment) AS VARCHAR) AS pinned_comment,
       CAST(to_json(sub_issues_summary) AS VARCHAR) AS sub_issues_summary,
       CAST(to_json(issue_dependencies_summary) AS VARCHAR) AS issue_dependencies_summary
FROM raw_issues"""

_STRUCT_JSON = ", ".join(
    f'CAST(to_json("{c}") AS VARCHAR) AS "{c}"' if c in (
        "user", "labels", "assignees", "milestone", "assignee", "type", "pull_request",
        "closed_by", "reactions", "sub_issues_summary", "issue_dependencies_summary")
    else f'"{c}"' for c in ISSUE_FIELDS)

# One raw day with nested fields as JSON text.
READ_RAW_PARTITION_SQL = (
    "SELECT " + _STRUCT_JSON + ", CAST(ingestion_date AS DATE) AS ingestion_date "
    "FROM raw_issues WHERE ingestion_date = '" + DEFAULT_DAY + "'")

# JSON columns of the nested-to-JSON and partition-read outputs.
NESTED_JSON_COLUMNS = ("user", "labels", "assignees", "milestone", "assignee",
                       "issue_field_values", "type", "pull_request", "closed_by", "reactions",
                       "performed_via_github_app", "pinned_comment", "sub_issues_summary",
                       "issue_dependencies_summary")
