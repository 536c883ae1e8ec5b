"""Reports over the labels, people and milestones on current issue rows.

Nested JSON columns are parsed with narrow schemas and exploded into one row
per element, then grouped.  Where a report needs an attribute "from the most
recently loaded row", it uses ``max_by`` with a load-order key, which is a
partial (map-side) aggregate: no task ever holds a whole group.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from snapline.functions.json import json_array_elements, json_fields
from snapline.functions.timestamps import iso_to_utc
from snapline.plans.repo_reports import DEFAULT_AS_OF, current_from_dir
from snapline.plans.staging import CURRENT_ROWS_SQL

_LABEL = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("color", T.StringType()), T.StructField("description", T.StringType()),
    T.StructField("default", T.BooleanType()),
])
_USER = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("login", T.StringType()),
    T.StructField("type", T.StringType()),
])

# A timestamp later than any load time: rows of unknown load time rank first.
_UNKNOWN_LOAD_RANK = datetime(9999, 12, 31, 0, 0, 0)


def load_rank() -> Column:
    """Order key for "the row with the greatest _loaded_at, nulls first"."""
    return F.coalesce(F.col("_loaded_at"), F.lit(_UNKNOWN_LOAD_RANK).cast("timestamp_ntz"))


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _label_names(current: DataFrame) -> DataFrame:
    """One row per current row and distinct label name it carries (nulls kept once)."""
    names = F.array_distinct(F.transform(json_array_elements("labels", _LABEL), lambda x: x["name"]))
    return current.select("id", "repository_url", "state", F.explode(names).alias("label_name"))


def label_usage(current: DataFrame) -> DataFrame:
    """Current and open issues per repository and label name (case and blanks kept)."""
    return (_label_names(current).groupBy("repository_url", "label_name").agg(
        F.count(F.lit(1)).alias("issues"), _count_if(F.col("state") == "open").alias("open")))


def label_catalog(current: DataFrame) -> DataFrame:
    """Every label id seen per repository, with its latest attributes and usage."""
    df = current.select("id", "repository_url", load_rank().alias("_rank"),
                        F.explode(json_array_elements("labels", _LABEL)).alias("l"))
    return (df.groupBy("repository_url", F.col("l.id").alias("label_id")).agg(
        F.count_distinct("id").alias("issues"),
        F.max_by(F.col("l"), F.col("_rank")).alias("_latest"))
        .select("repository_url", "label_id", F.col("_latest.name").alias("name"),
                F.col("_latest.color").alias("color"),
                F.col("_latest.description").alias("description"),
                F.col("_latest.default").alias("is_default"), "issues"))


def label_cooccurrence(current: DataFrame) -> DataFrame:
    """Pairs of label names carried together by current issues, with how often.

    Pairs are formed within one issue's own label set (a handful of names),
    never across rows, and counted with a partial aggregate.
    """
    names = F.array_sort(F.array_distinct(F.filter(
        F.transform(json_array_elements("labels", _LABEL), lambda x: x["name"]),
        lambda n: n.isNotNull())))
    pairs = F.flatten(F.transform(names, lambda a, i: F.transform(
        F.slice(names, i + 2, F.greatest(F.size(names), F.lit(1))),
        lambda b: F.struct(a.alias("label_a"), b.alias("label_b")))))
    return (current.select("repository_url", F.explode(pairs).alias("p"))
            .groupBy("repository_url", F.col("p.label_a").alias("label_a"),
                     F.col("p.label_b").alias("label_b"))
            .agg(F.count(F.lit(1)).alias("items")))


def normalize_name(col: Column) -> Column:
    """Trim outer white space (Unicode) and lower-case."""
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


def label_name_variants(current: DataFrame) -> DataFrame:
    """Label names in a repository that differ only by case or outer blanks."""
    df = (_label_names(current).where(F.col("label_name").isNotNull())
          .withColumn("name_norm", normalize_name(F.col("label_name"))))
    return (df.groupBy("repository_url", "name_norm").agg(
        F.array_sort(F.collect_set("label_name")).alias("variants"),
        F.count_distinct("id").alias("issues"))
        .where(F.size("variants") >= 2))


def approx_top_labels(current: DataFrame, support: float = 0.01,
                      max_items_tracked: int = 10000) -> DataFrame:
    """Most used label names with approximate counts from a frequent-items sketch.

    ``approx_top_k`` merges per-partition sketches; with ``max_items_tracked``
    counters its count error stays far below 0.1% of all assignments, and
    keeping the top ``2 / support`` names covers every name above ``support``.
    """
    names = _label_names(current).where(F.col("label_name").isNotNull())
    k = int(round(2 / support))
    top = names.agg(F.expr(
        f"approx_top_k(label_name, {k}, {max_items_tracked})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("label_name"), F.col("t.count").cast("long").alias("count_est"))


def assignee_workload(current: DataFrame) -> DataFrame:
    """Open issues and pull requests currently assigned to each person."""
    df = (current.where(F.col("state") == "open")
          .select("id", "repository_url", F.col("pull_request").isNotNull().alias("is_pr"),
                  load_rank().alias("_rank"),
                  F.explode(json_array_elements("assignees", _USER)).alias("a"))
          .where(F.col("a.id").isNotNull()))
    return df.groupBy(F.col("a.id").alias("assignee_id")).agg(
        F.max_by(F.col("a.login"), F.col("_rank")).alias("login"),
        F.count_distinct(F.when(~F.col("is_pr"), F.col("id"))).alias("open_issues"),
        F.count_distinct(F.when(F.col("is_pr"), F.col("id"))).alias("open_prs"),
        F.count_distinct("repository_url").alias("repos"))


def user_directory(current: DataFrame) -> DataFrame:
    """Every user on current issues as author, assignee or closer."""
    def role(expr: Column, name: str) -> Column:
        return F.array(F.struct(expr.alias("u"), F.lit(name).alias("role")))

    def single(c: str) -> Column:
        return F.from_json(c, _USER)

    listed = F.transform(json_array_elements("assignees", _USER),
                         lambda u: F.struct(u.alias("u"), F.lit("assignee").alias("role")))
    appearances = F.concat(role(single("user"), "author"), role(single("assignee"), "assignee"),
                           role(single("closed_by"), "closer"),
                           F.coalesce(listed, F.array().cast(
                               "array<struct<u:struct<id:bigint,login:string,type:string>,role:string>>")))
    df = (current.select("id", load_rank().alias("_rank"), F.explode(appearances).alias("x"))
          .where(F.col("x.u.id").isNotNull()))
    return (df.groupBy(F.col("x.u.id").alias("user_id")).agg(
        F.max_by(F.struct(F.col("x.u.login").alias("login"), F.col("x.u.type").alias("type")),
                 F.col("_rank")).alias("_who"),
        F.array_sort(F.collect_set("x.role")).alias("roles"),
        F.count_distinct("id").alias("items"))
        .select("user_id", F.col("_who.login").alias("login"), F.col("_who.type").alias("type"),
                "roles", "items"))


_MILESTONE = {"id": T.LongType(), "title": T.StringType(), "open_issues": T.LongType(),
              "closed_issues": T.LongType(), "state": T.StringType(), "due_on": T.StringType()}


def milestone_progress(current: DataFrame) -> DataFrame:
    """Open and closed current issues per milestone, beside its own counters."""
    df = (current.where(F.col("milestone").isNotNull())
          .select("state", load_rank().alias("_rank"), json_fields("milestone", _MILESTONE).alias("m")))
    out = df.groupBy(F.col("m.id").alias("milestone_id")).agg(
        F.max_by(F.col("m"), F.col("_rank")).alias("_latest"),
        _count_if(F.col("state") == "open").alias("open_items"),
        _count_if(F.col("state") == "closed").alias("closed_items"))
    done = F.col("open_items") + F.col("closed_items")
    return out.select(
        "milestone_id", F.col("_latest.title").alias("title"), "open_items", "closed_items",
        F.when(done > 0, F.lit(100.0) * F.col("closed_items") / done).alias("pct_closed"),
        F.col("_latest.open_issues").alias("reported_open"),
        F.col("_latest.closed_issues").alias("reported_closed"))


def overdue_milestones(current: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Open milestones past their due date that still have open current issues."""
    df = (current.where(F.col("milestone").isNotNull())
          .select("state", load_rank().alias("_rank"), json_fields("milestone", _MILESTONE).alias("m")))
    out = df.groupBy(F.col("m.id").alias("milestone_id")).agg(
        F.max_by(F.col("m"), F.col("_rank")).alias("_latest"),
        _count_if(F.col("state") == "open").alias("open_items"))
    due = iso_to_utc(F.col("_latest.due_on"))
    return (out.where((F.col("_latest.state") == "open") & due.isNotNull()
                      & (due < F.lit(as_of).cast("timestamp_ntz")) & (F.col("open_items") > 0))
            .select("milestone_id", F.col("_latest.title").alias("title"), due.alias("due_on"),
                    "open_items"))


def flatten_issue_field_values(current: DataFrame) -> DataFrame:
    """One row per current issue and element of its custom field values."""
    elems = F.try_variant_get(F.try_parse_json(F.col("issue_field_values")), "$", "array<variant>")
    df = current.select("id", F.posexplode(elems).alias("pos", "e"))
    fid = F.try_variant_get(F.col("e"), "$.field_id", "variant")
    kind = F.schema_of_variant(fid)
    integral = kind == "BIGINT"  # a JSON integer literal, not 12.0
    value = F.try_variant_get(F.col("e"), "$.value", "variant")
    return df.select(
        "id", F.col("pos").cast("int").alias("pos"),
        F.when(integral, F.try_variant_get(fid, "$", "bigint")).alias("field_id"),
        F.when(value.isNotNull(), F.to_json(value)).alias("value"))


def _runner(fn):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(current_from_dir(spark, data_dir))
    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = fn.__doc__
    return run


run_label_usage = _runner(label_usage)
run_label_catalog = _runner(label_catalog)
run_label_cooccurrence = _runner(label_cooccurrence)
run_label_name_variants = _runner(label_name_variants)
run_approx_top_labels = _runner(approx_top_labels)
run_assignee_workload = _runner(assignee_workload)
run_user_directory = _runner(user_directory)
run_milestone_progress = _runner(milestone_progress)
run_overdue_milestones = _runner(overdue_milestones)
run_flatten_issue_field_values = _runner(flatten_issue_field_values)


# --- reference SQL (DuckDB dialect) over a view named warehouse_issues ---------

def _with_current(body: str) -> str:
    return "WITH" + CURRENT_ROWS_SQL + ",\n" + body


_RANK = "coalesce(_loaded_at, TIMESTAMP '9999-12-31 00:00:00')"

_LABEL_ROWS = """
le AS (SELECT id, repository_url, state, """ + _RANK + """ AS rk,
         unnest(CAST(json_extract(labels, '$[*]') AS JSON[])) AS l FROM cur),
ln AS (SELECT DISTINCT id, repository_url, state, json_extract_string(l, '$.name') AS label_name
       FROM le)"""

# Current and open issues per label name.
LABEL_USAGE_SQL = _with_current(_LABEL_ROWS + """
SELECT repository_url, label_name, count(*) AS issues,
       count(*) FILTER (WHERE state = 'open') AS open
FROM ln GROUP BY ALL""")

# Label catalogue with latest attributes.
LABEL_CATALOG_SQL = _with_current(_LABEL_ROWS + """,
lc AS (SELECT id, repository_url, rk, TRY_CAST(json_extract_string(l, '$.id') AS BIGINT) AS label_id,
         {'name': json_extract_string(l, '$.name'), 'color': json_extract_string(l, '$.color'),
          'description': json_extract_string(l, '$.description'),
          'is_default': TRY_CAST(json_extract_string(l, '$.default') AS BOOLEAN)} AS a
       FROM le),
g AS (SELECT repository_url, label_id, count(DISTINCT id) AS issues, arg_max_null(a, rk) AS a
      FROM lc GROUP BY ALL)
SELECT repository_url, label_id, a.name AS name, a.color AS color, a.description AS description,
       a.is_default AS is_default, issues FROM g""")

# Label pairs on the same issue.
LABEL_COOCCURRENCE_SQL = _with_current(_LABEL_ROWS + """,
nn AS (SELECT * FROM ln WHERE label_name IS NOT NULL)
SELECT a.repository_url, a.label_name AS label_a, b.label_name AS label_b, count(*) AS items
FROM nn a JOIN nn b ON a.id = b.id AND a.label_name < b.label_name
GROUP BY ALL""")

# Label names that differ only by case or outer blanks.
LABEL_NAME_VARIANTS_SQL = _with_current(_LABEL_ROWS + """,
nv AS (SELECT id, repository_url, label_name,
         lower(regexp_replace(label_name, '^\\s+|\\s+$', '', 'g')) AS name_norm
       FROM ln WHERE label_name IS NOT NULL)
SELECT repository_url, name_norm, list_sort(list(DISTINCT label_name)) AS variants,
       count(DISTINCT id) AS issues
FROM nv GROUP BY ALL HAVING count(DISTINCT label_name) >= 2""")

_USER_ROWS = """
ap AS (
  SELECT id, """ + _RANK + """ AS rk, "user" AS u, 'author' AS role FROM cur
  UNION ALL SELECT id, """ + _RANK + """, assignee, 'assignee' FROM cur
  UNION ALL SELECT id, """ + _RANK + """, closed_by, 'closer' FROM cur
  UNION ALL SELECT id, """ + _RANK + """, unnest(CAST(json_extract(assignees, '$[*]') AS JSON[])),
                   'assignee' FROM cur),
apu AS (SELECT id, rk, role, TRY_CAST(json_extract_string(u, '$.id') AS BIGINT) AS user_id,
          {'login': json_extract_string(u, '$.login'), 'type': json_extract_string(u, '$.type')} AS who
        FROM ap)"""

# Directory of users on current issues.
USER_DIRECTORY_SQL = _with_current(_USER_ROWS + """,
g AS (SELECT user_id, arg_max_null(who, rk) AS who, list_sort(list(DISTINCT role)) AS roles,
        count(DISTINCT id) AS items FROM apu WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, who.login AS login, who.type AS type, roles, items FROM g""")

# Open work per assignee.
ASSIGNEE_WORKLOAD_SQL = _with_current("""
a AS (SELECT id, repository_url, pull_request IS NOT NULL AS is_pr, """ + _RANK + """ AS rk,
        unnest(CAST(json_extract(assignees, '$[*]') AS JSON[])) AS u
      FROM cur WHERE state = 'open'),
b AS (SELECT *, TRY_CAST(json_extract_string(u, '$.id') AS BIGINT) AS assignee_id,
        json_extract_string(u, '$.login') AS login FROM a)
SELECT assignee_id, arg_max_null(login, rk) AS login,
       count(DISTINCT CASE WHEN NOT is_pr THEN id END) AS open_issues,
       count(DISTINCT CASE WHEN is_pr THEN id END) AS open_prs,
       count(DISTINCT repository_url) AS repos
FROM b WHERE assignee_id IS NOT NULL GROUP BY assignee_id""")

_MILESTONE_ROWS = """
m AS (SELECT state, """ + _RANK + """ AS rk,
        TRY_CAST(json_extract_string(milestone, '$.id') AS BIGINT) AS milestone_id,
        {'title': json_extract_string(milestone, '$.title'),
         'open_issues': TRY_CAST(json_extract_string(milestone, '$.open_issues') AS BIGINT),
         'closed_issues': TRY_CAST(json_extract_string(milestone, '$.closed_issues') AS BIGINT),
         'state': json_extract_string(milestone, '$.state'),
         'due_on': json_extract_string(milestone, '$.due_on')} AS a
      FROM cur WHERE milestone IS NOT NULL),
g AS (SELECT milestone_id, arg_max_null(a, rk) AS a,
        count(*) FILTER (WHERE state = 'open') AS open_items,
        count(*) FILTER (WHERE state = 'closed') AS closed_items
      FROM m GROUP BY milestone_id)"""

# Milestone progress beside its own counters.
MILESTONE_PROGRESS_SQL = _with_current(_MILESTONE_ROWS + """
SELECT milestone_id, a.title AS title, open_items, closed_items,
       CASE WHEN open_items + closed_items > 0
            THEN 100.0 * closed_items / (open_items + closed_items) END AS pct_closed,
       a.open_issues AS reported_open, a.closed_issues AS reported_closed
FROM g""")

# Overdue open milestones with open issues at 2026-01-31.
OVERDUE_MILESTONES_SQL = _with_current(_MILESTONE_ROWS + """,
d AS (SELECT *, CAST(TRY_CAST(a.due_on AS TIMESTAMPTZ) AS TIMESTAMP) AS due FROM g)
SELECT milestone_id, a.title AS title, due AS due_on, open_items FROM d
WHERE a.state = 'open' AND due IS NOT NULL AND due < TIMESTAMP '2026-01-31 00:00:00'
  AND open_items > 0""")

# Custom field values, one row per element.
FLATTEN_ISSUE_FIELD_VALUES_SQL = _with_current("""
e AS (SELECT id, CAST(json_extract(issue_field_values, '$[*]') AS JSON[]) AS arr FROM cur
      WHERE json_type(issue_field_values) = 'ARRAY'),
x AS (SELECT id, unnest(range(len(arr))) AS pos, unnest(arr) AS el FROM e)
SELECT id, CAST(pos AS INTEGER) AS pos,
       CASE WHEN json_type(el, '$.field_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(el, '$.field_id') AS BIGINT) END AS field_id,
       CAST(json_extract(el, '$.value') AS VARCHAR) AS value
FROM x""")
