import numpy as np
import pytest

from snapline.llm.hard_negatives import exact_products, hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, x string, row string, size int"


def table(spark, rows):
    return spark.createDataFrame([(i, label, v, "x", "r", 1) for i, label, v in rows], SCHEMA)


def brute(rows, every, scale=256):
    rows = sorted((i, label, [int(np.floor(scale * float(np.float32(c)))) for c in v]) for i, label, v in rows)
    out = []
    for a, label, x in rows:
        if a % every:
            continue
        ranked = sorted(((-sum(p * q for p, q in zip(x, y)), i, other) for i, other, y in rows if i != a and len(y) == len(x)))
        for ps, p, _ in [r for r in ranked if r[2] == label][:5]:
            window = [r for r in ranked if r[2] != label and 50 * -ps <= 100 * -r[0] <= 95 * -ps][:3]
            out += [(a, p, k + 1, n, -ps, -ns) for k, (ns, n, _) in enumerate(window)]
    return sorted(out)


@pytest.mark.parametrize("size,most", [(3, 300), (64, 2**20), (2500, 2**10)])
def test_products_are_exact(size, most):
    rng = np.random.default_rng(size)
    a, b = rng.integers(-most, most + 1, (7, size)), rng.integers(-most, most + 1, (9, size))
    a[0], b[0] = most, -most
    assert (exact_products(a, b) == a @ b.T).all()


def test_products_too_large_are_refused():
    with pytest.raises(OverflowError):
        exact_products(np.full((1, 2), 2**31), np.full((1, 2), 2**31))


def test_all_blocks_against_brute_force(spark):
    """Coarse components, so that many scores tie; one label holds most rows."""
    rng = np.random.default_rng(3)
    rows = [(i, int(rng.choice([0, 0, 0, 1, 2])), (rng.integers(-3, 4, 6) / 8 + 0.25).tolist()) for i in range(600)]
    got = hard_negatives(table(spark, rows), "vec_id % 20 = 0", block_rows=150, anchor_rows=7).collect()
    assert sorted(map(tuple, got)) == brute(rows, 20)


def test_odd_rows(spark):
    usable = [(0, 1, [1.0, 1.0]), (1, 1, [1.0, 0.5]), (2, 2, [0.5, 0.5]), (3, 2, [0.5, 0.5]), (4, 3, [-1.0, -1.0]), (20, 1, [1.0, 2.0, 3.0])]
    odd = [(5, None, [1.0, 1.0]), (6, 1, None), (7, 1, [1.0, None]), (8, 2, [float("nan"), 1.0]), (9, 2, [float("inf"), 1.0]), (10, 2, []), (None, 2, [0.5, 0.5])]
    got = hard_negatives(table(spark, usable + odd + [usable[2], usable[0]]), "vec_id % 20 = 0").collect()
    assert sorted(map(tuple, got)) == brute(usable, 20)
    assert [r.negative_id for r in got] == [2, 3]
    assert hard_negatives(table(spark, usable).limit(0), "vec_id % 20 = 0").collect() == []
