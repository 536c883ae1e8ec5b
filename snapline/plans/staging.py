"""The staging view: the current state of every issue.

The warehouse keeps one row per issue per loaded day.  The *current* row of an
issue is its most recently loaded one (a row whose load time is unknown ranks
first), then the later ingestion day, then the later update.  Staging
flattens that row into 30 typed columns.

Note that "latest" means latest *loaded*: reloading an old day makes its rows
win again.  ``stage_issues_as_of`` answers what the view showed at a given
load time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from snapline.functions.json import json_fields
from snapline.operators.latest import latest_per_key, loaded_order
from snapline.operators.transforms import presence_flag
from snapline.sources.tables import warehouse_issues

STAGING_VIEW = "stg_issues"

STAGING_COLUMNS = [
    "issue_id", "issue_node_id", "issue_number", "title", "issue_body", "state",
    "state_reason", "locked", "is_draft", "is_pull_request", "author_association",
    "active_lock_reason", "comments_count", "author_id", "author_login", "assignee_id",
    "assignee_login", "closed_by_id", "closed_by_login", "milestone_id", "milestone_title",
    "reactions_total_count", "sub_issues_total", "labels_json", "assignees_json",
    "created_at", "updated_at", "closed_at", "ingestion_date", "_loaded_at",
]

_ID_LOGIN = {"id": T.LongType(), "login": T.StringType()}


def current_issues(warehouse: DataFrame) -> DataFrame:
    """The current warehouse row of every issue id, all columns kept."""
    return latest_per_key(warehouse, ["id"], loaded_order())


def scalar_fields(df: DataFrame) -> DataFrame:
    """Add the ten scalar staging fields pulled out of the JSON columns.

    Each JSON column is parsed once into a narrow struct of the keys needed.
    """
    user = json_fields("user", _ID_LOGIN)
    assignee = json_fields("assignee", _ID_LOGIN)
    closer = json_fields("closed_by", _ID_LOGIN)
    milestone = json_fields("milestone", {"id": T.LongType(), "title": T.StringType()})
    reactions = json_fields("reactions", {"total_count": T.LongType()})
    subs = json_fields("sub_issues_summary", {"total": T.LongType()})
    return (df
            .withColumn("_u", user).withColumn("_a", assignee).withColumn("_c", closer)
            .withColumn("_m", milestone).withColumn("_r", reactions).withColumn("_s", subs)
            .withColumn("author_id", F.col("_u.id")).withColumn("author_login", F.col("_u.login"))
            .withColumn("assignee_id", F.col("_a.id"))
            .withColumn("assignee_login", F.col("_a.login"))
            .withColumn("closed_by_id", F.col("_c.id"))
            .withColumn("closed_by_login", F.col("_c.login"))
            .withColumn("milestone_id", F.col("_m.id"))
            .withColumn("milestone_title", F.col("_m.title"))
            .withColumn("reactions_total_count", F.col("_r.total_count"))
            .withColumn("sub_issues_total", F.col("_s.total"))
            .drop("_u", "_a", "_c", "_m", "_r", "_s"))


def staging_projection(current: DataFrame) -> DataFrame:
    """Rename, flatten and order the 30 staging columns of current rows."""
    df = scalar_fields(current)
    return df.select(
        F.col("id").alias("issue_id"), F.col("node_id").alias("issue_node_id"),
        F.col("number").alias("issue_number"), "title", F.col("body").alias("issue_body"),
        "state", "state_reason", "locked", F.col("draft").alias("is_draft"),
        presence_flag("pull_request").alias("is_pull_request"), "author_association",
        "active_lock_reason", F.col("comments").alias("comments_count"), "author_id",
        "author_login", "assignee_id", "assignee_login", "closed_by_id", "closed_by_login",
        "milestone_id", "milestone_title", "reactions_total_count", "sub_issues_total",
        F.col("labels").alias("labels_json"), F.col("assignees").alias("assignees_json"),
        "created_at", "updated_at", "closed_at", "ingestion_date", "_loaded_at",
    )


# The selection, renaming and ordering of the 30 staging columns.
project_staging_columns = staging_projection


def stage_issues(warehouse: DataFrame, view_name: str | None = STAGING_VIEW) -> DataFrame:
    """Current row per issue, flattened; published as a temporary view when named."""
    staged = staging_projection(current_issues(warehouse))
    if view_name:
        staged.createOrReplaceTempView(view_name)
    return staged


def stage_issues_as_of(warehouse: DataFrame, as_of: datetime) -> DataFrame:
    """The staging view as it stood at load time ``as_of``.

    Rows of unknown load time are left out, since nobody can say whether they
    were loaded by then.
    """
    known = warehouse.where(F.col("_loaded_at").isNotNull()
                            & (F.col("_loaded_at") <= F.lit(as_of).cast("timestamp_ntz")))
    return staging_projection(current_issues(known))


# Default point in time for the as-of view: noon of the tenth warehouse day.
DEFAULT_AS_OF = datetime(2026, 1, 10, 12, 0, 0)


def run_stage_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_issues(warehouse_issues(spark, data_dir))


def run_stage_issues_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_issues_as_of(warehouse_issues(spark, data_dir), DEFAULT_AS_OF)


# Reference SQL (DuckDB dialect) over a view named warehouse_issues.

# Current row of every issue id.
CURRENT_ROWS_SQL = """
cur AS (
  SELECT * FROM warehouse_issues
  QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY _loaded_at DESC NULLS FIRST, ingestion_date DESC, updated_at DESC) = 1
)"""

_STAGING_SELECT_SQL = """
SELECT id AS issue_id, node_id AS issue_node_id, number AS issue_number, title,
       body AS issue_body, state, state_reason, locked, draft AS is_draft,
       pull_request IS NOT NULL AS is_pull_request, author_association, active_lock_reason,
       comments AS comments_count,
       TRY_CAST(json_extract_string("user", '$.id') AS BIGINT) AS author_id,
       json_extract_string("user", '$.login') AS author_login,
       TRY_CAST(json_extract_string(assignee, '$.id') AS BIGINT) AS assignee_id,
       json_extract_string(assignee, '$.login') AS assignee_login,
       TRY_CAST(json_extract_string(closed_by, '$.id') AS BIGINT) AS closed_by_id,
       json_extract_string(closed_by, '$.login') AS closed_by_login,
       TRY_CAST(json_extract_string(milestone, '$.id') AS BIGINT) AS milestone_id,
       json_extract_string(milestone, '$.title') AS milestone_title,
       TRY_CAST(json_extract_string(reactions, '$.total_count') AS BIGINT) AS reactions_total_count,
       TRY_CAST(json_extract_string(sub_issues_summary, '$.total') AS BIGINT) AS sub_issues_total,
       labels AS labels_json, assignees AS assignees_json,
       created_at, updated_at, closed_at, ingestion_date, _loaded_at
FROM cur"""

# The staging view.
STAGE_ISSUES_SQL = "WITH" + CURRENT_ROWS_SQL + _STAGING_SELECT_SQL

# The staging view at the default point in time.
STAGE_ISSUES_AS_OF_SQL = (
    "WITH" + CURRENT_ROWS_SQL.replace(
        "SELECT * FROM warehouse_issues",
        "SELECT * FROM warehouse_issues WHERE _loaded_at IS NOT NULL "
        "AND _loaded_at <= TIMESTAMP '2026-01-10 12:00:00'")
    + _STAGING_SELECT_SQL)
