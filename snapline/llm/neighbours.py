"""Nearest vectors by cosine, searched in forests of hash prefixes.

A tree cuts space by random planes through the origin; the sides on which a vector
lies, in order, are its hash string.  Rows are sorted by that string, so all rows that
share a prefix with a query lie side by side.  A query starts in every tree at the
longest prefixes and ascends in all trees together: each level up shortens the prefix
and adds rows.  It stops once a row nearer than the worst one it holds would hardly
have stayed hidden: two vectors at angle a share a prefix of n bits in one of t trees
with probability 1 - (1 - (1 - a / pi)^n)^t.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapline.llm.tables import stored
from snapline.sources.tables import read_table

TREES, BITS = 16, 24
MISS = 0.03             # accepted chance that a nearer row stays hidden
BLOCK_ROWS = 20_000     # rows in one forest
QUERY_ROWS = 2_000      # queries that search it together
QUERY_EVERY, NEAREST = 50, 5
_SPARE = 8              # rows kept beyond the nearest until exact scores settle ties
_TIE = 1e-12            # cosines of unit vectors that differ by less may be equal


def _vectors(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return np.concatenate([np.zeros(0), *(c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks)]
                          ).astype(float).reshape(-1, size)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


class Forest:
    """Sorted hash strings of a block of unit vectors, one array per tree."""

    def __init__(self, units: np.ndarray, trees: int = TREES, bits: int = BITS, seed: int = 17) -> None:
        self.planes = np.random.default_rng(seed).normal(size=(trees, units.shape[1], bits))
        self.bits = bits
        self.order, self.codes = [], []
        for code in self._hash(units):
            order = np.argsort(code, kind="stable")
            self.order.append(order)
            self.codes.append(code[order])
        self.units = units

    def _hash(self, units: np.ndarray) -> np.ndarray:
        weights = 1 << np.arange(self.bits - 1, -1, -1)
        return np.stack([(units @ p > 0) @ weights for p in self.planes])

    def search(self, queries: np.ndarray, most: int, miss: float = MISS) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of each query's ``most`` nearest found, nearest first; -1 and -inf where none is."""
        rows = np.full((len(queries), most), -1)
        near = np.full((len(queries), most), -np.inf)
        codes = self._hash(queries)
        seen = np.zeros((2, len(self.order), len(queries)), np.int64)  # per tree, the run looked at so far
        live = np.arange(len(queries))
        for depth in range(self.bits, -1, -1):
            shift = self.bits - depth
            for tree, (order, sorted_codes) in enumerate(zip(self.order, self.codes)):
                prefix = codes[tree][live] >> shift
                low = np.searchsorted(sorted_codes, prefix << shift)
                high = np.searchsorted(sorted_codes, (prefix + 1) << shift)
                grown = high - low > seen[1, tree, live] - seen[0, tree, live]
                # Queries with one prefix look at one run of rows together.
                _, first, group = np.unique(prefix[grown], return_index=True, return_inverse=True)
                some, lows, highs = live[grown], low[grown][first], high[grown][first]
                by_group = np.split(some[np.argsort(group, kind="stable")], np.cumsum(np.bincount(group))[:-1]) if len(some) else []
                for who, a, b in zip(by_group, lows, highs):
                    self._look(queries, who, order[a:b], rows, near)
                seen[:, tree, live] = low, high
            angle = np.arccos(np.clip(near[live, -1], -1, 1))
            hidden = (1 - (1 - angle / np.pi) ** depth) ** len(self.order)
            live = live[(hidden > miss) | np.isinf(near[live, -1])]
            if not len(live):
                break
        return rows, near

    def _look(self, queries: np.ndarray, who: np.ndarray, found: np.ndarray, rows: np.ndarray, near: np.ndarray) -> None:
        most = rows.shape[1]
        scores = queries[who] @ self.units[found].T
        if len(found) > 2 * most:
            best = np.argpartition(-scores, 2 * most, axis=1)[:, :2 * most]
        else:
            best = np.broadcast_to(np.arange(len(found)), scores.shape)
        new_rows = np.concatenate([rows[who], found[best]], axis=1)
        new_near = np.concatenate([near[who], np.take_along_axis(scores, best, axis=1)], axis=1)
        by_row = np.argsort(new_rows, axis=1, kind="stable")  # a row found again counts once
        new_rows, new_near = (np.take_along_axis(x, by_row, axis=1) for x in (new_rows, new_near))
        new_near[:, 1:][new_rows[:, 1:] == new_rows[:, :-1]] = -np.inf
        top = np.argsort(-new_near, axis=1, kind="stable")[:, :most]
        near[who] = np.take_along_axis(new_near, top, axis=1)
        rows[who] = np.where(np.isinf(near[who]), -1, np.take_along_axis(new_rows, top, axis=1))


def _cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def _first(query: np.ndarray, vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` nearest of these rows, those with smaller ids first where scores are equal."""
    return rows[np.lexsort((ids[rows], -_cosine(query[None, :], vectors[rows])))[:most]]


def _search_block(nearest: int, miss: float):
    def run(key: tuple, rows: pa.Table, queries: pa.Table) -> pa.Table:
        size = key[0].as_py()
        if not len(rows) or not len(queries):
            return _RESULT.empty_table()
        vectors, wanted = _vectors(rows["vector"], size), _vectors(queries["vector"], size)
        ids, query_ids = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        most = min(nearest + 1 + _SPARE, len(rows))
        units = _unit(vectors)
        found, near = Forest(units).search(_unit(wanted), most, miss)
        who, at = np.nonzero(found >= 0)
        row = found[who, at]
        if most < len(rows):
            # Ties that reach to the last row kept may go on, so these queries look at all rows of the block.
            tied = np.flatnonzero(near[:, nearest] <= near[:, -1] + _TIE)
            keep = ~np.isin(who, tied)
            more = [_first(wanted[i], vectors, ids, np.flatnonzero(units @ _unit(wanted[i:i + 1])[0] >= near[i, nearest] - _TIE), nearest + 1)
                    for i in tied]
            who = np.concatenate([who[keep], np.repeat(tied, [len(m) for m in more])])
            row = np.concatenate([row[keep], *more])
        other = ids[row] != query_ids[who]
        return pa.table({"query_id": query_ids[who][other], "vec_id": ids[row][other],
                         "score": _cosine(wanted[who], vectors[row])[other]}, schema=_RESULT)
    return run


_RESULT = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()})


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, vector) that have a direction: no null, NaN or infinite component, and not all zero."""
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
            .filter("vec_id is not null and vector is not null")
            .filter(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
            .filter(F.exists("vector", lambda x: x != 0)))


def _scaled(vector: str):
    """The vector divided by a power of two near its largest component.

    This changes no digit of a cosine, keeps squares in range and makes copies of some multiples.
    """
    power = F.least(F.floor(F.log2(F.array_max(F.transform(vector, F.abs)))), F.lit(1023))
    return F.transform(F.array(F.pow(F.lit(2.0), power)), lambda scale: F.transform(vector, lambda x: x / scale))[0]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST, miss: float = MISS,
                    block_rows: int = BLOCK_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """For each query its ``nearest`` rows by cosine: query_id, rank, vec_id and score.

    Both tables hold vec_id and embedding; a row with the query's own vec_id is never its
    result.  Rows are dealt to blocks by their id, and every query searches the forest of
    every block, in groups of bounded size.  Only vectors with as many components are
    compared.  Equal scores go to the smaller vec_id.  A vec_id that repeats counts once,
    with its nearest vector; a repeated query uses its smallest vector.  Vectors without a
    direction take part on neither side, so such queries have no rows.
    """
    size = F.size("vector").alias("size")
    # Of equal vectors, only those with the smallest ids can be among the nearest.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    rows = stored(usable(vectors).withColumn("vector", _scaled("vector")).withColumn("copy", F.dense_rank().over(copies))
                  .filter(F.col("copy") <= nearest + 1).drop("copy"), "vectors")
    asked = stored(usable(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
                   .withColumn("vector", _scaled("vector")), "queries")
    blocks, groups = max(-(-rows.count() // block_rows), 1), max(-(-asked.count() // query_rows), 1)

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return df.select(size, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(own), "vec_id", "vector",
                         F.explode(F.expr(f"sequence(0L, {others - 1}L)")).alias(other))

    keys = ["size", "block", "part"]
    found = (dealt(rows, "block", blocks, "part", groups).groupBy(*keys)
             .cogroup(dealt(asked, "part", groups, "block", blocks).groupBy(*keys))
             .applyInArrow(_search_block(nearest, miss), "query_id long, vec_id long, score double"))
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= nearest)
            .select("query_id", "rank", "vec_id", "score"))


def run_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, searched among all."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0))
