"""Score documents for quality by kernel ridge regression on their form.

Random Fourier features turn a document's statistics into cosines whose products
approximate a Gaussian kernel.  Ridge regression on them only needs sums over the
labelled rows, so each partition adds up its own share of the normal equations.
Isotonic regression on labelled rows kept aside turns the fit into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.llm.labels import fold
from snapline.llm.tables import documents, stored
from snapline.llm.text_stats import NAMES, text_stats
from snapline.sources.tables import read_table

FEATURES = 256
RIDGE = 1e-2
FOLDS, HELD_OUT, CALIBRATION = 5, 0, 1
REJECT_BELOW = 0.3
SUMS = 16     # tasks that add up the partitions' sums before the driver does
STEPS = 1000  # distinct fits that calibration tells apart


def _matrix(stats: pa.Array) -> np.ndarray:
    return stats.flatten().to_numpy(zero_copy_only=False).reshape(len(stats), len(NAMES)).astype(float)


def _stats(texts: pa.Array) -> pa.Array:
    rows = text_stats(texts)
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * len(NAMES), pa.array(rows.ravel()))


@dataclass
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    fits: np.ndarray    # calibration: rising fits
    scores: np.ndarray  # and the share of good documents at each

    def features(self, stats: pa.Array) -> np.ndarray:
        z = np.clip((_matrix(stats) - self.mean) / self.spread, -6, 6)
        waves = np.cos(z @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, np.ones(len(z))])

    def fit(self, stats: pa.Array) -> np.ndarray:
        return np.clip(self.features(stats) @ self.weights, 0, 1)

    def score(self, stats: pa.Array) -> np.ndarray:
        return np.interp(self.fit(stats), self.fits, self.scores)


def isotonic(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The rising sequence nearest to ``values`` (pool adjacent violators)."""
    pools: list[list[float]] = []
    for value, count in zip(values, counts):
        pools.append([value, count, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, c, n = pools.pop()
            last = pools[-1]
            pools[-1] = [(last[0] * last[1] + v * c) / (last[1] + c), last[1] + c, last[2] + n]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def _normal_equations(model: QualityModel):
    size = len(model.phases) + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            x = model.features(batch.column(0))
            total += x.T @ np.column_stack([x, batch.column(1).to_numpy(zero_copy_only=False)])
        yield pa.record_batch({"sums": pa.array([total.tobytes()], pa.binary())})
    return run


def _add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for part in batch.column(0).to_pylist():
            total = np.frombuffer(part) if total is None else total + np.frombuffer(part)
    yield pa.record_batch({"sums": pa.array([] if total is None else [total.tobytes()], pa.binary())})


def document_stats(docs: DataFrame) -> DataFrame:
    """(doc_id, part, stats) of every row: its fold and the statistics of its whole text."""
    stats = F.arrow_udf(_stats, "array<float>")
    return stored(docs.select("doc_id", fold(FOLDS).alias("part"), stats("text").alias("stats")), "document-stats")


def train_quality(stats: DataFrame, labels: DataFrame, features: int = FEATURES, seed: int = 11) -> QualityModel:
    """Learn from the rows of ``document_stats`` and labels (doc_id, quality: 1 good, 0 bad, null unknown).

    Statistics are standardised over all rows.  Labelled rows of part CALIBRATION set
    the scores and those of other parts the weights, but part HELD_OUT teaches nothing.
    Without labels to learn from, every score is 0.5.
    """
    rows = stats.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id")
    rng = np.random.default_rng(seed)
    each = [f(F.col("stats")[i].cast("double")) for f in (F.avg, F.stddev_pop) for i in range(len(NAMES))]
    mean, spread = np.nan_to_num(np.array(stats.agg(*each).first(), dtype=float)).reshape(2, -1)
    model = QualityModel(mean, np.where(spread > 0, spread, 1), rng.normal(size=(len(NAMES), features)) / np.sqrt(len(NAMES)),
                         rng.random(features) * 2 * np.pi, np.zeros(features + 1), np.array([0.0, 1.0]), np.array([0.5, 0.5]))
    labelled = rows.filter("label is not null").select("stats", F.col("label").cast("double").alias("label"), "part")
    sums = (labelled.filter(~F.col("part").isin(HELD_OUT, CALIBRATION)).select("stats", "label")
            .mapInArrow(_normal_equations(model), "sums binary")
            .repartition(SUMS).mapInArrow(_add_up, "sums binary").collect())
    total = sum((np.frombuffer(r.sums) for r in sums), np.zeros((features + 1) * (features + 2))).reshape(features + 1, -1)
    if not total[-1, -2]:
        return model
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * np.eye(features + 1), total[:, -1])
    fit = F.arrow_udf(lambda stats: pa.array(model.fit(stats)), "double")
    steps = np.array([tuple(r) for r in labelled.filter(F.col("part") == CALIBRATION)
                      .select(F.round(fit("stats") * STEPS).alias("step"), "label")
                      .groupBy("step").agg(F.count("*"), F.avg("label")).orderBy("step").collect()], dtype=float)
    if len(steps):
        model.fits, model.scores = steps[:, 0] / STEPS, isotonic(steps[:, 2], steps[:, 1])
    else:  # nothing to calibrate with: the fit is the score
        model.scores = model.fits
    return model


def keep_good(docs: DataFrame, labels: DataFrame, least: float = REJECT_BELOW) -> DataFrame:
    """The rows whose text scores at least ``least``, with all their columns.

    Null, empty and wordless texts have all statistics zero and are scored like others.
    """
    model = train_quality(document_stats(docs), labels)
    score = F.arrow_udf(lambda texts: pa.array(model.score(_stats(texts))), "double")
    return docs.filter(score("text") >= least)


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from 0 to 1, and whether it is good enough to keep."""
    stats = document_stats(documents(spark, data_dir))
    model = train_quality(stats, read_table(spark, data_dir, "labels"))
    score = F.arrow_udf(lambda rows: pa.array(model.score(rows)), "double")
    return (stats.select("doc_id", (F.col("part") == HELD_OUT).alias("held_out"), score("stats").alias("score"))
            .withColumn("predicted", (F.col("score") >= REJECT_BELOW).cast("int")))
