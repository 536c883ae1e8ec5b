"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Vectors are whole numbers, and scores are their exact inner products.  Floating-point matrix products
are fast but round large sums, and exact integer products have no fast routine.  So the products are
taken in a residue number system: both matrices modulo several small primes, each pair multiplied in
float32, where every sum stays below 2^24 and is therefore exact.  The remainders together determine
the signed score (Chinese remainder theorem).

Anchors are compared with all rows in blocks, twice: once to find each anchor's best rows of its own
label, and once for the best rows of other labels whose score lies in the window that a positive's
score sets.  A block passes on only its best few rows for each anchor; the best of those are the best
of all, so nothing is lost to the limit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapline.llm.tables import stored
from snapline.llm.whole_vectors import SCALE, finite, matrix, whole

PRIMES = (251, 241, 239, 233, 229, 227, 223, 211)
_AT_ONCE = 1024         # components that one float32 product may sum up: 1024 * 125^2 < 2^24
BLOCK_ROWS = 16_384     # rows that a task compares
ANCHOR_ROWS = 4_096     # anchors that it compares them with; each row is sent once per such group
_SLICE = 256            # anchors scored together
POSITIVES, NEGATIVES = 5, 3
LEAST, MOST = 50, 95    # window of a negative's score, in hundredths of the positive's


def _remainders(x: np.ndarray, prime: int) -> np.ndarray:
    """The remainders nearest to zero, which keeps sums of their products small."""
    rest = np.mod(x, prime)
    return np.where(rest > prime // 2, rest - prime, rest).astype(np.float32)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of whole-number matrices, exact; raises OverflowError where a score may pass 2^61."""
    bound = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    known, score = 1, np.zeros((len(a), len(b)), np.int64)
    for prime in PRIMES:
        if known > 2 * bound:
            break
        x, y = _remainders(a, prime), _remainders(b, prime)
        rest = np.zeros(score.shape, np.int64)
        for at in range(0, a.shape[1], _AT_ONCE):
            rest += (x[:, at:at + _AT_ONCE] @ y[:, at:at + _AT_ONCE].T).astype(np.int64)
        # Raise the score by a multiple of what is known until it has this remainder too.
        score += known * np.mod((rest - score) % prime * pow(known, -1, prime), prime)
        known *= prime
    if known <= 2 * bound:
        raise OverflowError("components are too large for exact 64-bit scores")
    return np.where(score > known // 2, score - known, score)


def _best(scores: np.ndarray, allowed: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(anchors, columns) of the highest allowed scores, one rank at a time; ties to the first column."""
    lowest = np.iinfo(np.int64).min
    left = np.where(allowed, scores, lowest)
    every = np.arange(len(left))
    for _ in range(min(most, left.shape[1])):
        column = left.argmax(axis=1)
        found = left[every, column] > lowest
        if not found.any():
            return
        yield every[found], column[found]
        left[every, column] = lowest


def _compare(pick: Callable, schema: pa.Schema):
    """A task's work: ``pick`` chooses from the scores of some anchors with the block's rows in vec_id order."""
    def run(key: tuple, rows: pa.Table, anchors: pa.Table) -> pa.Table:
        size, parts = key[0].as_py(), []
        rows = rows.sort_by("vec_id")
        ids, labels, x = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["x"], size)
        for at in range(0, len(anchors) if len(rows) else 0, _SLICE):
            some = anchors.slice(at, _SLICE)
            scores = exact_products(matrix(some["x"], size), x)
            other = some["label"].to_numpy()[:, None] != labels
            own = some["vec_id"].to_numpy()[:, None] == ids
            parts += pick(some, ids, scores, other, own)
        return pa.concat_tables(parts).cast(schema) if parts else schema.empty_table()
    return run


_POSITIVE = pa.schema({"anchor_id": pa.int64(), "positive_id": pa.int64(), "positive_score": pa.int64()})
_NEGATIVE = pa.schema({"anchor_id": pa.int64(), "positive_id": pa.int64(), "positive_score": pa.int64(),
                       "negative_id": pa.int64(), "negative_score": pa.int64()})


def _pick_positives(most: int):
    def pick(anchors, ids, scores, other, own):
        names = anchors["vec_id"].to_numpy()
        for who, column in _best(scores, ~other & ~own, most):
            yield pa.table([names[who], ids[column], scores[who, column]], schema=_POSITIVE)
    return pick


def _pick_negatives(most: int, least: int, highest: int):
    def pick(anchors, ids, scores, other, own):
        names = anchors["vec_id"].to_numpy()
        positives = anchors["positives"].to_pylist()
        for nth in range(max(map(len, positives), default=0)):
            who = np.array([i for i, p in enumerate(positives) if len(p) > nth])
            positive = np.array([(positives[i][nth]["positive_id"], positives[i][nth]["positive_score"]) for i in who], np.int64)
            hundredths = 100 * scores[who]
            inside = (hundredths >= least * positive[:, 1:]) & (hundredths <= highest * positive[:, 1:])
            for some, column in _best(scores[who], other[who] & inside, most):
                yield pa.table([names[who[some]], positive[some, 0], positive[some, 1], ids[column], scores[who[some], column]], schema=_NEGATIVE)
    return pick


def _first(found: DataFrame, group: list[str], score: str, name: str, most: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), name)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least: int = LEAST, highest: int = MOST, scale: int = SCALE,
                   block_rows: int = BLOCK_ROWS, anchor_rows: int = ANCHOR_ROWS) -> DataFrame:
    """Hard negatives for every anchor and each of its best ``positives`` rows of the same label.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` is a SQL condition on vec_id.  Negatives
    are the highest-scoring rows of another label whose score is ``least`` to ``highest`` hundredths of
    the positive's.  Equal scores go to the smaller vec_id.

    Rows without vec_id or label, and vectors that are null, empty or hold null or non-finite
    components, take no part.  A repeated vec_id counts once, with its smallest label and vector.  Only
    vectors with as many components are compared.  Other columns are not used.  Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score; pairs without a
    negative have no row.
    """
    rows = (finite(vectors).where("vec_id is not null and label is not null")
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), whole("embedding", scale).alias("x")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.x"))
    rows = stored(rows, "labelled-vectors")
    anchors = rows.where(is_anchor)
    blocks, groups = max(-(-rows.count() // block_rows), 1), max(-(-anchors.count() // anchor_rows), 1)

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return df.select(F.size("x").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other), *df.columns)

    keys = ["size", "block", "part"]

    def compared(some: DataFrame, pick: Callable, schema: pa.Schema) -> DataFrame:
        columns = ", ".join(f"{name} long" for name in schema.names)
        return (dealt(rows, "block", blocks, "part", groups).groupBy(*keys)
                .cogroup(dealt(some, "part", groups, "block", blocks).groupBy(*keys))
                .applyInArrow(_compare(pick, schema), columns))

    best = _first(compared(anchors, _pick_positives(positives), _POSITIVE), ["anchor_id"], "positive_score", "positive_id", positives)
    by_anchor = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    paired = stored(anchors.join(by_anchor, "vec_id"), "anchors")
    found = compared(paired, _pick_negatives(negatives, least, highest), _NEGATIVE)
    return (_first(found, ["anchor_id", "positive_id", "positive_score"], "negative_score", "negative_id", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
