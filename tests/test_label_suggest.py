"""Label suggestions are checked by held-out accuracy against a majority baseline."""

from pyspark.sql import functions as F

from snapline.plans import label_suggest as ls
from snapline.plans.repo_reports import current_from_dir


def test_held_out_accuracy_beats_majority(spark, data_root):
    cur = current_from_dir(spark, f"{data_root}/sf0.1")
    labelled = cur.where(F.size(ls.label_names(cur)) > 0)
    held = F.pmod(F.xxhash64("id"), F.lit(5)) == 0
    train_rows, test_rows = labelled.where(~held), labelled.where(held)
    model = ls.train(train_rows)
    top1 = {r.id: r.label_name for r in ls.score(test_rows, model, 1).collect()}
    truth = {r.id: set(r.names) for r in test_rows.select("id", ls.label_names(test_rows)
                                                          .alias("names")).collect()}
    hits = sum(1 for i, names in truth.items() if top1.get(i) in names)
    # Baseline: always suggest the repository's most common training label.
    per_repo = (train_rows.select("repository_url", F.explode(ls.label_names(train_rows)).alias("l"))
                .groupBy("repository_url", "l").count())
    best = {}
    for r in per_repo.collect():
        if r["count"] > best.get(r.repository_url, ("", 0))[1]:
            best[r.repository_url] = (r.l, r["count"])
    repo_of = {r.id: r.repository_url for r in test_rows.select("id", "repository_url").collect()}
    base = sum(1 for i, names in truth.items() if best.get(repo_of[i], ("",))[0] in names)
    assert hits > base


def test_suggestions_only_for_unlabelled(spark, data_root):
    cur = current_from_dir(spark, f"{data_root}/sf0.01")
    out = ls.suggest_issue_labels(cur)
    unl = cur.where(F.size(ls.label_names(cur)) == 0).select("id")
    assert out.join(unl, "id", "left_anti").count() == 0
    assert out.groupBy("id").count().where("count > 3").count() == 0
