"""The whole pipeline over a small made-up corpus."""

import corpus_pipeline
from snapline.llm.tables import documents, stored
from tests.llm.rows import docs, prose


def test_each_stage_takes_effect(spark, tmp_path):
    item = prose(40, 999)
    shout = lambda i: prose(60, i).upper().replace(" ", "!! ")
    rows = [(i, shout(i) if i % 4 == 0 else f"{prose(60, i)}.\nThe same notice on every page.") for i in range(1, 161)]
    near = prose(200, 500)
    rows += [(301, near), (302, near.replace("w1", "v1", 2)), (303, f"{item} {prose(30, 7)}"), (304, None), (None, prose(50, 8))]
    path = str(tmp_path)
    docs(spark, rows).select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(1, 161)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")

    kept, columns = documents(spark, path), documents(spark, path).columns
    ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, kept, path), "stage")
        assert kept.columns == columns
        ids.append({r.doc_id for r in kept.select("doc_id").collect()})
    good, lines, copies, clean = ids
    assert not any(i % 4 == 0 for i in good if i and i <= 160) and {301, 302, 303} <= good == lines
    assert lines - copies == {302} and copies - clean == {303}
    assert kept.filter("text like '%same notice%'").count() == 1
    assert {r.doc_id for r in corpus_pipeline.run(spark, path).select("doc_id").collect()} == clean
