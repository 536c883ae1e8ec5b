"""The issue record contract.

One declarative description of an issue record drives everything that needs
its shape: the raw layer's nested Spark schema, the warehouse's JSON columns,
the staging projection and the validation rules (required fields, declared
kinds, enumerations and wire-name aliases).

Field kinds:
  string, long, boolean   scalars
  datetime                ISO 8601 text in the raw layer
  json_array, json_object untyped values, kept as JSON text
  a Record                a nested record (optionally a list of them)
"""

from __future__ import annotations

from dataclasses import dataclass, field as dc_field

from pyspark.sql import types as T

STRING = "string"
LONG = "long"
BOOLEAN = "boolean"
DATETIME = "datetime"
JSON_ARRAY = "json_array"
JSON_OBJECT = "json_object"

# The two values an issue or milestone state may take.
STATES = ("open", "closed")


@dataclass(frozen=True)
class Field:
    name: str
    kind: object  # one of the kind strings above, or a Record
    required: bool = True
    is_list: bool = False
    wire_name: str | None = None  # key on the wire when it differs from ``name``
    enum: tuple[str, ...] | None = None

    @property
    def key(self) -> str:
        """The JSON key this field has in a fetched record."""
        return self.wire_name or self.name

    @property
    def is_record(self) -> bool:
        return isinstance(self.kind, Record)


@dataclass(frozen=True)
class Record:
    name: str
    fields: tuple[Field, ...] = dc_field(default_factory=tuple)

    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]


def _f(name, kind, required=True, **kw) -> Field:
    return Field(name, kind, required, **kw)


def _opt(name, kind, **kw) -> Field:
    return Field(name, kind, False, **kw)


USER = Record("User", tuple(
    [_f("login", STRING), _f("id", LONG), _f("node_id", STRING)]
    + [_f(n, STRING) for n in (
        "avatar_url", "gravatar_id", "url", "html_url", "followers_url", "following_url",
        "gists_url", "starred_url", "subscriptions_url", "organizations_url", "repos_url",
        "events_url", "received_events_url", "type", "user_view_type")]
    + [_f("site_admin", BOOLEAN)]
))

LABEL = Record("Label", (
    _f("id", LONG), _f("node_id", STRING), _f("url", STRING), _f("name", STRING),
    _f("color", STRING), _f("default", BOOLEAN), _opt("description", STRING),
))

MILESTONE = Record("Milestone", (
    _f("url", STRING), _f("html_url", STRING), _f("labels_url", STRING), _f("id", LONG),
    _f("node_id", STRING), _f("number", LONG), _f("title", STRING),
    _opt("description", STRING), _opt("creator", USER), _f("open_issues", LONG),
    _f("closed_issues", LONG), _f("state", STRING, enum=STATES), _f("created_at", DATETIME),
    _f("updated_at", DATETIME), _opt("due_on", DATETIME), _opt("closed_at", DATETIME),
))

# Reaction counters; ``+1`` and ``-1`` are renamed on arrival.
REACTIONS = Record("Reactions", (
    _f("url", STRING), _f("total_count", LONG),
    _f("thumbs_up", LONG, wire_name="+1"), _f("thumbs_down", LONG, wire_name="-1"),
    _f("laugh", LONG), _f("hooray", LONG), _f("confused", LONG), _f("heart", LONG),
    _f("rocket", LONG), _f("eyes", LONG),
))

PULL_REQUEST = Record("PullRequest", (
    _f("url", STRING), _f("html_url", STRING), _f("diff_url", STRING),
    _f("patch_url", STRING), _opt("merged_at", DATETIME),
))

SUB_ISSUES = Record("SubIssues", (
    _f("total", LONG), _f("completed", LONG), _f("percent_completed", LONG),
))

DEPENDENCIES = Record("Dependencies", (
    _f("blocked_by", LONG), _f("total_blocked_by", LONG), _f("blocking", LONG),
    _f("total_blocking", LONG),
))

ISSUE_TYPE = Record("IssueType", (
    _f("id", LONG), _f("node_id", STRING), _f("name", STRING), _opt("description", STRING),
    _opt("color", STRING), _f("created_at", DATETIME), _f("updated_at", DATETIME),
    _f("is_enabled", BOOLEAN),
))

ISSUE = Record("Issue", (
    _f("url", STRING), _f("repository_url", STRING), _f("labels_url", STRING),
    _f("comments_url", STRING), _f("events_url", STRING), _f("html_url", STRING),
    _f("id", LONG), _f("node_id", STRING), _f("number", LONG), _f("title", STRING),
    _f("user", USER), _f("labels", LABEL, is_list=True), _f("state", STRING, enum=STATES),
    _f("locked", BOOLEAN), _f("assignees", USER, is_list=True), _opt("milestone", MILESTONE),
    _f("comments", LONG), _f("created_at", DATETIME), _f("updated_at", DATETIME),
    _opt("closed_at", DATETIME), _opt("assignee", USER), _f("author_association", STRING),
    _f("issue_field_values", JSON_ARRAY), _opt("type", ISSUE_TYPE),
    _opt("active_lock_reason", STRING), _opt("draft", BOOLEAN),
    _opt("pull_request", PULL_REQUEST), _opt("body", STRING), _opt("closed_by", USER),
    _f("reactions", REACTIONS), _f("timeline_url", STRING),
    _opt("performed_via_github_app", JSON_OBJECT), _opt("state_reason", STRING),
    _opt("pinned_comment", STRING), _opt("sub_issues_summary", SUB_ISSUES),
    _opt("issue_dependencies_summary", DEPENDENCIES),
))

_SCALAR_TYPES = {
    STRING: T.StringType(), LONG: T.LongType(), BOOLEAN: T.BooleanType(),
    DATETIME: T.StringType(), JSON_ARRAY: T.StringType(), JSON_OBJECT: T.StringType(),
}


def spark_type(f: Field) -> T.DataType:
    """Raw-layer type of a field: records nest, datetimes and untyped JSON stay text."""
    if f.is_record:
        base: T.DataType = record_struct(f.kind)
    else:
        base = _SCALAR_TYPES[f.kind]
    return T.ArrayType(base, True) if f.is_list else base


def record_struct(record: Record) -> T.StructType:
    return T.StructType([T.StructField(f.name, spark_type(f), True) for f in record.fields])


ISSUE_FIELDS = ISSUE.field_names()

# Nested (struct or list-of-struct) issue fields.
STRUCT_FIELDS = [f.name for f in ISSUE.fields if f.is_record]

# Issue fields the warehouse stores as JSON text: every nested field, the two
# untyped ones and ``pinned_comment`` (a string stored as a JSON literal).
WAREHOUSE_JSON_FIELDS = [
    "user", "labels", "assignees", "milestone", "assignee", "issue_field_values", "type",
    "pull_request", "closed_by", "reactions", "performed_via_github_app", "pinned_comment",
    "sub_issues_summary", "issue_dependencies_summary",
]

# Top-level datetimes that become timestamps in the warehouse.
WAREHOUSE_TIMESTAMP_FIELDS = ["created_at", "updated_at", "closed_at"]


def raw_schema(with_date: bool = True) -> T.StructType:
    """The raw layer: 36 nested issue fields, then ``ingestion_date`` as text."""
    fields = [T.StructField(f.name, spark_type(f), True) for f in ISSUE.fields]
    if with_date:
        fields.append(T.StructField("ingestion_date", T.StringType(), True))
    return T.StructType(fields)


def warehouse_schema() -> T.StructType:
    """The warehouse table: JSON text for nested fields, zoneless timestamps."""
    out = []
    for f in ISSUE.fields:
        if f.name in WAREHOUSE_JSON_FIELDS:
            dt: T.DataType = T.StringType()
        elif f.name in WAREHOUSE_TIMESTAMP_FIELDS:
            dt = T.TimestampNTZType()
        else:
            dt = spark_type(f)
        out.append(T.StructField(f.name, dt, True))
    out.append(T.StructField("ingestion_date", T.DateType(), True))
    out.append(T.StructField("_loaded_at", T.TimestampNTZType(), True))
    return T.StructType(out)


WAREHOUSE_COLUMNS = [f.name for f in warehouse_schema().fields]
