import numpy as np

from snapline.llm.neighbours import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "s") for i, v in rows], SCHEMA)


def test_recall_over_several_blocks(spark):
    vectors = np.random.default_rng(1).normal(size=(1500, 24)).astype(np.float32)
    frame = table(spark, list(enumerate(vectors.tolist())))
    out = nearest_vectors(frame, frame.filter("vec_id % 50 = 0"), block_rows=600, query_rows=20).collect()
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    scores = units @ units.T
    np.fill_diagonal(scores, -2)
    found = {}
    for row in out:
        assert abs(row.score - scores[row.query_id, row.vec_id]) < 1e-12
        found.setdefault(row.query_id, set()).add(row.vec_id)
    assert len(found) == 30 and all(len(v) == 5 for v in found.values())
    assert np.mean([len(found[q] & set(np.argsort(-scores[q])[:5].tolist())) / 5 for q in found]) >= 0.9


def test_ties_copies_and_vectors_without_direction(spark):
    rows = [(0, [1, 0]), *((i, [2, 0]) for i in range(30, 10, -1)), (40, [0, 1]), (41, [-1, 0]), (41, [-1, 0]), (50, [0, 0]), (51, None),
            (52, [1, None]), (53, [float("nan"), 1]), (54, [float("inf"), 1]), (60, [1, 2, 3]), (None, [1, 0])]
    frame = table(spark, rows)
    out = nearest_vectors(frame, frame.filter("vec_id in (0, 11, 41, 50, 52, 60)")).collect()
    found = {}
    for row in sorted(out, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(row.query_id, []).append(row.vec_id)
    assert found == {0: [11, 12, 13, 14, 15], 11: [0, 12, 13, 14, 15], 41: [40, 0, 11, 12, 13]}


def test_scaled_copies_tie(spark):
    frame = table(spark, [(0, [1, 2]), *((60 - i, [3 * 2**i, 5 * 2**i]) for i in range(40))])
    out = nearest_vectors(frame, frame.filter("vec_id = 0")).collect()
    assert [r.vec_id for r in sorted(out, key=lambda r: r.rank)] == [21, 22, 23, 24, 25]


def test_many_ties_of_different_directions_go_to_smaller_ids(spark):
    size = 41
    rows = [(0, [1] + [0] * 40), *((100 - i, [1] + [int(j == i) for j in range(1, size)]) for i in range(1, size))]
    frame = table(spark, rows)
    out = nearest_vectors(frame, frame.filter("vec_id = 0")).collect()
    assert [r.vec_id for r in sorted(out, key=lambda r: r.rank)] == [60, 61, 62, 63, 64]


def test_scores_are_those_of_the_original_vectors(spark):
    vectors = np.random.default_rng(3).normal(size=(300, 16)).astype(np.float32) * 1e15
    frame = table(spark, list(enumerate(vectors.tolist())))
    x = vectors.astype(float)
    norm = np.sqrt((x * x).sum(axis=1))
    for row in nearest_vectors(frame, frame.filter("vec_id % 50 = 0")).collect():
        assert row.score == (x[row.query_id] * x[row.vec_id]).sum() / (norm[row.query_id] * norm[row.vec_id])


def test_empty_tables(spark):
    frame = table(spark, [(0, [1, 0])])
    assert nearest_vectors(frame.limit(0), frame).collect() == nearest_vectors(frame, frame).collect() == []
