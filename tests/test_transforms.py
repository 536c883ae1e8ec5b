"""Edge cases of the raw-to-warehouse transforms and the staging extraction."""

import json

from pyspark.sql import functions as F

from snapline.contract import raw_schema
from snapline.operators.transforms import nested_to_json, presence_flag
from snapline.plans.staging import scalar_fields


def _raw_row(spark, small_dir, **over):
    raw = spark.read.parquet(f"{small_dir}/raw_issues.parquet").limit(1)
    for k, v in over.items():
        raw = raw.withColumn(k, v)
    return raw


def test_null_record_stays_sql_null_and_flag_is_false(spark, small_dir):
    pr_type = raw_schema()["pull_request"].dataType
    row = nested_to_json(_raw_row(spark, small_dir, pull_request=F.lit(None).cast(pr_type),
                                  pinned_comment=F.lit('say "hi"'))).select(
        "pull_request", presence_flag("pull_request").alias("flag"), "pinned_comment").first()
    assert row.pull_request is None and row.flag is False
    assert json.loads(row.pinned_comment) == 'say "hi"'


def test_null_nested_field_keeps_its_key(spark, small_dir):
    reactions = F.struct(*[F.lit(None).cast("string").alias("url")]
                         + [F.lit(1).cast("long").alias(k) for k in (
                             "total_count", "thumbs_up", "thumbs_down", "laugh", "hooray",
                             "confused", "heart", "rocket", "eyes")])
    row = nested_to_json(_raw_row(spark, small_dir, reactions=reactions)).first()
    parsed = json.loads(row.reactions)
    assert "url" in parsed and parsed["url"] is None and parsed["thumbs_up"] == 1


def test_scalar_fields_from_json(spark):
    # Made-up warehouse JSON values: present, JSON null, SQL NULL and missing keys.
    rows = [('{"id": 5000000001, "login": " Mixed Case "}', "null", None,
             '{"id": 7, "title": "v1"}', '{"total_count": 3}', '{"completed": 1}')]
    df = spark.createDataFrame(rows, "user string, assignee string, closed_by string, "
                                     "milestone string, reactions string, sub_issues_summary string")
    r = scalar_fields(df).first()
    assert r.author_id == 5000000001 and r.author_login == " Mixed Case "
    assert r.assignee_id is None and r.closed_by_login is None
    assert r.milestone_id == 7 and r.milestone_title == "v1"
    assert r.reactions_total_count == 3 and r.sub_issues_total is None
