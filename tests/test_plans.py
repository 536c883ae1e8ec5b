"""Physical-plan properties the jobs rely on at scale."""
from snapline.plans import history, staging
from snapline.sources.responses import fetch_issue_pages, run_outcomes

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas",
                "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_rows_limit_both_sides_of_one_exchange(spark, small_dir):
    wh = spark.read.parquet(f"{small_dir}/warehouse_issues.parquet")
    plan = _plan(staging.current_issues(wh))
    assert plan.count("Exchange hashpartitioning(id") == 1
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan


def test_report_reads_only_needed_columns(spark, small_dir):
    from snapline.plans.repo_reports import repo_issue_summary
    wh = spark.read.parquet(f"{small_dir}/warehouse_issues.parquet")
    plan = _plan(repo_issue_summary(staging.current_issues(wh)))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "body" not in schema and "labels" not in schema


def test_snapshots_are_reduced_before_their_shuffle(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/raw_issues.parquet")
    for df in (history.issue_change_log(raw), history.issue_history_scd2(raw),
               history.state_transitions(raw)):
        plan = _plan(df)
        assert plan.count("Exchange hashpartitioning") == 2
        first_exchange = plan.rindex("Exchange hashpartitioning")
        assert "Partial" in plan[first_exchange:]


def test_paging_rules_read_no_bodies(spark, small_dir):
    log = spark.read.parquet(f"{small_dir}/api_responses.parquet")
    assert "body" not in _plan(run_outcomes(log))
    schemas = [line.split("ReadSchema: ")[1] for line in _plan(fetch_issue_pages(log)).split("\n") if "ReadSchema" in line]
    assert len(schemas) == 2 and "struct<response_id:bigint,body:string>" in schemas
    assert sum("body" in s for s in schemas) == 1
