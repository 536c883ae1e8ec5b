import numpy as np
import pytest

from snapline.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, x string, value string, n long"


def table(spark, rows):
    return spark.createDataFrame([(i, v, "x", "v", 1) for i, v in rows], SCHEMA)


def by_id(df, name):
    out = {}
    for r in df.collect():
        out.setdefault(r.vec_id, {})[r.component] = r[name]
    return {i: [v[k] for k in sorted(v)] for i, v in out.items()}


@pytest.mark.parametrize("scales", [np.linspace(3, 1, 12), np.geomspace(200, 0.02, 12)])
def test_against_eigenvectors_of_the_covariance(spark, scales):
    rng = np.random.default_rng(5)
    vectors = ((rng.normal(size=(400, 12)) * scales) @ np.linalg.qr(rng.normal(size=(12, 12)))[0] + 3).astype(np.float32)
    rows = [(i, v) for i, v in enumerate(vectors.tolist())] + [(1000 + i, vectors[0].tolist()) for i in range(300)]
    out = whiten(table(spark, rows)).cache()

    x = np.floor(256 * vectors.astype(float)).astype(np.int64)
    n, s = len(x), x.sum(axis=0)
    centred = x - s / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    want = centred @ axes[:, :4] / np.sqrt(values[:4])
    got = by_id(out, "whitened")
    assert len(got) == 700 and got[1007] == got[0]
    mine = np.array([got[i] for i in range(n)])
    assert np.allclose(mine * np.sign((mine * want).sum(axis=0)), want, atol=1e-8)
    first = out.first()
    assert first.n == n and first.identity_error < 1e-9
    assert np.allclose(by_id(out, "explained")[0], values[:4] / values.sum())
    assert {i: int(d[0]) for i, d in by_id(out, "deviation").items() if i < n} == {
        i: sum((n * int(a) - int(b)) ** 2 for a, b in zip(row, s)) for i, row in enumerate(x)}


def test_dependent_dimensions_have_no_component(spark):
    rng = np.random.default_rng(6)
    a, b = rng.integers(-50, 50, (2, 90)) / 16
    out = whiten(table(spark, [(i, [x, y, x + y, 1.0, -y]) for i, (x, y) in enumerate(zip(a.tolist(), b.tolist()))]))
    assert {len(v) for v in by_id(out, "whitened").values()} == {2}
    assert abs(sum(by_id(out, "explained")[0]) - 1) < 1e-9 and out.first().identity_error < 1e-6


def test_odd_rows(spark):
    odd = [(5, None), (6, [1.0, None]), (7, [float("nan"), 1.0]), (8, [float("-inf"), 1.0]), (9, [])]
    rows = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (2, [0.0, 1.0]), (None, [3.0, 1.0]), (3, [1.0, 2.0, 3.0]), (4, [3.0, 2.0, 2.0])]
    got = by_id(whiten(table(spark, rows + odd)), "n")
    assert got == {1: [3, 3], 2: [3, 3], None: [3, 3], 3: [2], 4: [2]}
    assert whiten(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect() == []
    assert whiten(table(spark, odd)).collect() == whiten(table(spark, [])).collect() == []
