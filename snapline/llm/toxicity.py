"""Score documents for toxicity by averaged subword embeddings and a linear softmax.

A text is the bag of the 3 to 5 byte sequences inside its words, word ends marked.
Each sequence has a learned vector, and the mean of a text's vectors goes into a
softmax; vectors and softmax are trained together.  A misspelt or inflected word
that no labelled text holds still shares most sequences with the words it is like.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.llm.labels import fold
from snapline.llm.tables import documents
from snapline.llm.words import WORD_BYTES, blocks, text_bytes
from snapline.sources.tables import read_table

SIZES = (3, 4, 5)
BUCKET_BITS = 18
DIMENSIONS = 8
# Training takes at most this many labelled documents of each class, chosen by a hash of their id.
MOST_PER_CLASS = 4000
STEPS, MOST_EPOCHS, RATE = 36_000, 12, 1.0
# A text's mean includes this many neutral sequences, so that a few odd words alone decide little.
NEUTRAL = 100
FOLDS, HELD_OUT = 5, 0
TOXIC_FROM = 0.5


def subwords(texts: pa.Array, sizes: tuple[int, ...] = SIZES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each size, where sequences begin, their buckets, and where each text's bytes begin.

    A sequence lies within a word and the byte on either side, which is 0 there.
    """
    raw, at = text_bytes(texts)
    n = len(at) - 1
    # Two empty bytes between texts, so that no sequence spans them.
    data = np.zeros(len(raw) + 2 * n + max(sizes), np.uint8)
    data[np.arange(len(raw)) + np.repeat(2 * np.arange(n) + 1, np.diff(at))] = WORD_BYTES[raw]
    starts = at + 2 * np.arange(n + 1)
    wide, filled, length = data.astype(np.uint32), data > 0, starts[-1]
    for size in sizes:
        inside = filled[1:length + 1].copy()
        for i in range(2, size - 1):
            inside &= filled[i:length + i]
        begin = np.flatnonzero(inside)
        code = np.full(len(begin), size, np.uint32)
        for i in range(size):
            code = code * np.uint32(0x01000193) + wide[begin + i]
        code ^= code >> np.uint32(15)
        code *= np.uint32(0x85EBCA6B)
        yield begin, code >> np.uint32(32 - BUCKET_BITS), starts


def bags(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct buckets and their shares of its sequences."""
    out = []
    for start, stop in blocks(texts):
        parts = [(b, np.searchsorted(begin, starts)) for begin, b, starts in subwords(texts.slice(start, stop - start))]
        for i in range(stop - start):
            own, n = np.unique(np.concatenate([b[at[i]:at[i + 1]] for b, at in parts]), return_counts=True)
            out.append((own, (n / (n.sum() + NEUTRAL)).astype(np.float32)))
    return out


def train(texts: pa.Array, labels: np.ndarray, epochs: int | None = None, rate: float = RATE,
          seed: int = 5) -> tuple[np.ndarray, float]:
    """Train vectors and softmax by stochastic gradient steps; return each bucket's log-odds and the bias.

    With two classes the softmax over a mean of vectors is the logistic function of the
    mean of the vectors' products with the difference of the class weights.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.normal(scale=1 / DIMENSIONS, size=(1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    squares = np.full(1 << BUCKET_BITS, 1e-6, np.float32)
    weights, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    weights[1] = 1
    texts_bags = bags(texts)
    epochs = epochs or min(MOST_EPOCHS, -(-STEPS // max(len(texts_bags), 1)))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(texts_bags)):
            buckets, share = texts_bags[i]
            if not len(buckets):
                continue
            rows = vectors[buckets]
            mean = share @ rows
            odds = weights @ mean + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[int(labels[i])] -= 1
            pull = error @ weights
            squares[buckets] += share * share * (pull @ pull)
            vectors[buckets] = rows - (step * share / np.sqrt(squares[buckets]))[:, None] * pull
            weights -= 0.1 * step * np.outer(error, mean)
            bias -= 0.1 * step * error
    return vectors @ (weights[1] - weights[0]), float(bias[1] - bias[0])


def score(texts: pa.Array, odds: np.ndarray, bias: float) -> np.ndarray:
    out = [np.zeros(0)]
    for start, stop in blocks(texts):
        total, count = np.zeros((2, stop - start))
        for begin, buckets, starts in subwords(texts.slice(start, stop - start)):
            at = np.searchsorted(begin, starts)
            total += np.diff(np.concatenate([[0], np.cumsum(odds[buckets], dtype=float)])[at])
            count += np.diff(at)
        out.append(1 / (1 + np.exp(-total / (count + NEUTRAL) - bias)))
    return np.concatenate(out)


def train_toxicity(docs: DataFrame, labels: DataFrame, most_per_class: int = MOST_PER_CLASS) -> tuple[np.ndarray, float]:
    """Learn from at most ``most_per_class`` toxic and as many clean documents outside the held-out fold.

    ``labels`` holds doc_id and toxic (1, 0 or null for unknown).
    """
    known = labels.filter(fold(FOLDS) != HELD_OUT).select("doc_id", "toxic").distinct()
    chosen = [known.filter(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_per_class)
              for kind in (0, 1)]
    sample = chosen[0].union(chosen[1])  # small whatever the size of the tables
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).orderBy("doc_id", "toxic").toArrow())
    if not len(rows):
        return np.zeros(1 << BUCKET_BITS, np.float32), 0.0
    return train(rows["text"].combine_chunks(), rows["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, labels: DataFrame, **how) -> DataFrame:
    """Each row as ``doc`` (the input row) with held_out and score, the chance that it is toxic.

    Null, empty and wordless texts get the score of a text without any evidence; without
    labels every score is 0.5.  Repeated rows are scored alike.  Other columns stay in ``doc``.
    """
    odds, bias = train_toxicity(docs, labels, **how)
    model = docs.sparkSession.sparkContext.broadcast(odds)
    toxic = F.arrow_udf(lambda texts: pa.array(score(texts, model.value, bias)), "double")
    return docs.select(F.struct("*").alias("doc"), (fold(FOLDS) == HELD_OUT).alias("held_out"), toxic("text").alias("score"))


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from 0 to 1, and whether it counts as toxic."""
    out = score_toxicity(documents(spark, data_dir).select("doc_id", "text"), read_table(spark, data_dir, "labels"))
    return out.select("doc.doc_id", "held_out", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
