import pytest

from snapline.plans import entity_reports as er
from tests.oracle import assert_same

CASES = [
    ("label_usage", er.run_label_usage, er.LABEL_USAGE_SQL, ()),
    ("label_catalog", er.run_label_catalog, er.LABEL_CATALOG_SQL, ()),
    ("label_cooccurrence", er.run_label_cooccurrence, er.LABEL_COOCCURRENCE_SQL, ()),
    ("label_name_variants", er.run_label_name_variants, er.LABEL_NAME_VARIANTS_SQL, ()),
    ("assignee_workload", er.run_assignee_workload, er.ASSIGNEE_WORKLOAD_SQL, ()),
    ("user_directory", er.run_user_directory, er.USER_DIRECTORY_SQL, ()),
    ("milestone_progress", er.run_milestone_progress, er.MILESTONE_PROGRESS_SQL, ()),
    ("overdue_milestones", er.run_overdue_milestones, er.OVERDUE_MILESTONES_SQL, ()),
    ("flatten_issue_field_values", er.run_flatten_issue_field_values,
     er.FLATTEN_ISSUE_FIELD_VALUES_SQL, ("value",)),
]


@pytest.mark.parametrize("name,run,sql,json_cols", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, folder, name, run, sql, json_cols):
    d = f"{data_root}/{folder}"
    assert_same(run(spark, d), d, sql, json_cols)


def test_approx_top_labels_covers_frequent_names(spark, data_root):
    d = f"{data_root}/sf0.1"
    cur = er.current_from_dir(spark, d)
    names = er._label_names(cur).where("label_name is not null")
    exact = {r.label_name: r["count"] for r in names.groupBy("label_name").count().collect()}
    n = sum(exact.values())
    got = {r.label_name: r.count_est for r in er.approx_top_labels(cur).collect()}
    for name, c in exact.items():
        if c >= 0.01 * n:
            assert name in got
    for name, est in got.items():
        assert abs(est - exact[name]) <= 0.001 * n


def test_label_pairs_by_hand(spark):
    import json

    # Made-up current rows: one issue repeats a label and has a nameless label.
    def labels(*names):
        return json.dumps([{"id": i, "name": n} for i, n in enumerate(names)])
    rows = [(1, "r", labels("b", "a", "b", None)), (2, "r", labels("a", "b", "C")),
            (3, "s", labels("a"))]
    cur = spark.createDataFrame(rows, "id long, repository_url string, labels string")
    got = {(r.repository_url, r.label_a, r.label_b): r.items
           for r in er.label_cooccurrence(cur).collect()}
    assert got == {("r", "a", "b"): 2, ("r", "C", "a"): 1, ("r", "C", "b"): 1}
