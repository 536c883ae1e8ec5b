import pytest

from snapline.plans import history as h
from tests.oracle import assert_same

J = h.NESTED_JSON_COLUMNS
RAW_J = tuple(c for c in J if c != "pinned_comment")
CASES = [
    ("latest_raw_per_issue", h.run_latest_raw_per_issue, h.LATEST_RAW_PER_ISSUE_SQL, ()),
    ("issue_change_log", h.run_issue_change_log, h.ISSUE_CHANGE_LOG_SQL, ()),
    ("issue_history_scd2", h.run_issue_history_scd2, h.ISSUE_HISTORY_SCD2_SQL, ()),
    ("state_transitions", h.run_state_transitions, h.STATE_TRANSITIONS_SQL, ()),
    ("comment_growth", h.run_comment_growth, h.COMMENT_GROWTH_SQL, ()),
    ("issue_label_history", h.run_issue_label_history, h.ISSUE_LABEL_HISTORY_SQL, ()),
    ("reopen_rate_by_repo", h.run_reopen_rate_by_repo, h.REOPEN_RATE_BY_REPO_SQL, ()),
    ("daily_issue_counts", h.run_daily_issue_counts, h.DAILY_ISSUE_COUNTS_SQL, ()),
    ("disappeared_issues", h.run_disappeared_issues, h.DISAPPEARED_ISSUES_SQL, ()),
    ("issue_presence_span", h.run_issue_presence_span, h.ISSUE_PRESENCE_SPAN_SQL, ()),
    ("late_snapshot_rows", h.run_late_snapshot_rows, h.LATE_SNAPSHOT_ROWS_SQL, ()),
    ("raw_repeat_rows", h.run_raw_repeat_rows, h.RAW_REPEAT_ROWS_SQL, ()),
    ("reconcile_raw_vs_warehouse", h.run_reconcile_raw_vs_warehouse,
     h.RECONCILE_RAW_VS_WAREHOUSE_SQL, ()),
    ("parse_timestamps", h.run_parse_timestamps, h.PARSE_TIMESTAMPS_SQL, ()),
    ("nested_to_json", h.run_nested_to_json, h.NESTED_TO_JSON_SQL, J),
    ("read_raw_partition", h.run_read_raw_partition, h.READ_RAW_PARTITION_SQL, RAW_J),
]


@pytest.mark.parametrize("name,run,sql,json_cols", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_matches_sql(spark, data_root, folder, name, run, sql, json_cols):
    d = f"{data_root}/{folder}"
    assert_same(run(spark, d), d, sql, json_cols)


def test_offset_converted_to_utc(spark):
    df = spark.createDataFrame([("2026-01-01T10:00:00+02:00", "2026-01-01T10:00:00.25Z", None)],
                               "created_at string, updated_at string, closed_at string")
    from snapline.operators.transforms import parse_timestamps
    r = parse_timestamps(df).first()
    assert str(r.created_at) == "2026-01-01 08:00:00"
    assert str(r.updated_at) == "2026-01-01 10:00:00.250000"
    assert r.closed_at is None


def test_change_log_and_versions_by_hand(spark, small_dir):
    from datetime import date

    from pyspark.sql import functions as F
    base = spark.read.parquet(f"{small_dir}/raw_issues.parquet").limit(1)
    label_t = base.schema["labels"].dataType.elementType

    def label(name):
        return F.struct(*[(F.lit(name) if f.name == "name" else F.lit(None)).cast(f.dataType)
                          .alias(f.name) for f in label_t.fields])

    def day(d, title, names, closed):
        return (base.withColumn("id", F.lit(77).cast("long"))
                .withColumn("ingestion_date", F.lit(d)).withColumn("title", F.lit(title))
                .withColumn("labels", F.array(*[label(n) for n in names]))
                .withColumn("closed_at", F.lit(closed).cast("string"))
                .withColumn("updated_at", F.lit(d + "T00:00:00Z")))
    raw = (day("2026-01-10", "t", ["a"], None).unionByName(day("2026-01-11", "t2", ["a"], None))
           .unionByName(day("2026-01-12", "t2", ["b", "a"], "2026-01-12T01:00:00Z")))
    log = {r.ingestion_date: r.changed for r in h.issue_change_log(raw).collect()}
    assert log == {date(2026, 1, 11): ["title"], date(2026, 1, 12): ["labels", "closed_at"]}
    versions = [(r.version, r.valid_from, r.valid_to, r.is_current, r.title)
                for r in h.issue_history_scd2(raw).orderBy("version").collect()]
    assert versions == [(1, date(2026, 1, 10), date(2026, 1, 11), False, "t"),
                        (2, date(2026, 1, 11), date(2026, 1, 12), False, "t2"),
                        (3, date(2026, 1, 12), None, True, "t2")]
    labels = {r.ingestion_date: (r.added, r.removed) for r in h.issue_label_history(raw).collect()}
    assert labels == {date(2026, 1, 12): (["b"], [])}
