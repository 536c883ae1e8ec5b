"""Tell the language of documents with a bidirectional recurrent network over their bytes.

The network reads every word of a text and labels each of its bytes with a language.
The document's probabilities are the means over all labelled bytes.  A word's labels
depend on the word alone, so tasks keep the sums of the words they have read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapline.llm.gru import LONGEST, ByteTagger
from snapline.llm.labels import fold
from snapline.llm.tables import documents
from snapline.llm.words import blocks, words

# Training reads at most this many documents of each language, chosen by a hash of their id.
MOST_PER_LANGUAGE = 400
STEPS = 400
LOWEST = -50  # level of the smallest hashes, one in 2**50
FOLDS, HELD_OUT = 4, 2
UNKNOWN = "und"
MOST_KEPT = 400_000


def _distinct(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text of each piece, number of its distinct piece, bytes and lengths of the distinct ones, their hashes).

    Words longer than the network's sequences are cut into pieces of full length.
    """
    w = words(texts)
    length = w.ends - w.starts
    cuts = -(-length // LONGEST)
    part = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
    start = np.repeat(w.starts, cuts) + part * LONGEST
    size = np.minimum(np.repeat(w.ends, cuts) - start, LONGEST)
    keys = np.repeat(w.hashes, cuts) + part.astype(np.uint64)
    unique, at, number = np.unique(keys, return_index=True, return_inverse=True)
    padded = np.concatenate([w.data, np.zeros(LONGEST, np.uint8)])
    data = padded[start[at][:, None] + np.arange(LONGEST)]
    size = size[at]
    data[np.arange(LONGEST) >= size[:, None]] = 0
    return np.repeat(w.of(), cuts), number, data, size, unique


class LanguageModel:
    def __init__(self, languages: list[str], tagger: ByteTagger) -> None:
        self.languages, self.tagger = languages, tagger
        self._forget()

    def _forget(self) -> None:
        self._keys, self._sums = np.zeros(0, np.uint64), np.zeros((0, len(self.languages)), np.float32)

    def _read(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Sums of label probabilities over each piece's bytes."""
        out = np.zeros((len(data), len(self.languages)), np.float32)
        order = np.argsort(lengths, kind="stable")  # pieces of like length share a batch
        for rows in np.split(order, range(4096, len(order), 4096)):
            width = lengths[rows].max(initial=0)
            found = self.tagger.probabilities(data[rows, :width], lengths[rows])
            out[rows] = (found * (np.arange(width)[:, None] < lengths[rows])[:, :, None]).sum(axis=0)
        return out

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Language probabilities of each text; equal ones for a text without words."""
        out = [np.zeros((0, len(self.languages)))]
        for start, stop in blocks(texts):
            text, number, data, lengths, keys = _distinct(texts.slice(start, stop - start))
            at = np.minimum(np.searchsorted(self._keys, keys), max(len(self._keys) - 1, 0))
            known = self._keys[at] == keys if len(self._keys) else np.zeros(len(keys), bool)
            sums = np.zeros((len(keys), len(self.languages)), np.float32)
            sums[known] = self._sums[at[known]]
            sums[~known] = self._read(data[~known], lengths[~known])
            if len(self._keys) > MOST_KEPT:
                self._forget()
                known[:] = False
            where = np.searchsorted(self._keys, keys[~known])
            self._keys, self._sums = (np.insert(old, where, new[~known], axis=0)
                                      for old, new in ((self._keys, keys), (self._sums, sums)))
            total = np.stack([np.bincount(text, sums[number, i], stop - start)
                              for i in range(len(self.languages))], axis=1) + 1e-9
            out.append(total / total.sum(axis=1, keepdims=True))
        return np.concatenate(out)


def train(texts: pa.Array, languages: list[str], steps: int = STEPS) -> LanguageModel:
    """Fit the network to words, each with the shares of the languages that use it."""
    names = sorted(set(languages))
    labels = np.searchsorted(names, languages)
    keys, data, lengths, counts = [], [], [], []
    for start, stop in blocks(texts):
        text, number, d, n, k = _distinct(texts.slice(start, stop - start))
        own = np.zeros((len(k), len(names)))
        np.add.at(own, (number, labels[start:stop][text]), 1)
        for held, new in ((keys, k), (data, d), (lengths, n), (counts, own)):
            held.append(new)
    _, first, number = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    total = np.zeros((len(first), len(names)))
    np.add.at(total, number, np.concatenate(counts))
    rates = total / np.maximum(total.sum(axis=0), 1)  # languages count alike, however much text they have
    tagger = ByteTagger(len(names))
    if len(first) and len(names) > 1:
        tagger.fit(np.concatenate(data)[first], np.concatenate(lengths)[first],
                   (rates / rates.sum(axis=1, keepdims=True)).astype(np.float32), np.sqrt(rates.sum(axis=1)), steps)
    return LanguageModel(names, tagger)


def train_language(docs: DataFrame, most_per_language: int = MOST_PER_LANGUAGE, steps: int = STEPS) -> LanguageModel | None:
    """Learn from text and lang outside the held-out fold; None if no row has both."""
    known = (docs.filter(fold(FOLDS) != HELD_OUT).filter("lang is not null and text is not null")
             .select("doc_id", "lang", F.xxhash64("doc_id").alias("place")))
    # Each level holds half of the hashes that are left, so the counts of the levels tell where the first
    # documents of a language end.  Only those are ranked, however many the language has.
    known = known.withColumn("level", F.greatest(F.floor(F.log2(F.col("place") / 2.0**63 + 1)), F.lit(LOWEST)))
    before = Window.partitionBy("lang").orderBy("level").rowsBetween(Window.unboundedPreceding, -1)
    levels = (known.groupBy("lang", "level").count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
              .filter(F.col("before") < most_per_language).select("lang", "level"))
    order = Window.partitionBy("lang").orderBy("place", "doc_id")
    chosen = (known.join(F.broadcast(levels), ["lang", "level"])
              .withColumn("n", F.row_number().over(order)).filter(F.col("n") <= most_per_language)
              .select("doc_id", "lang").distinct())
    # A few documents of each language, whatever the size of the table.
    rows = (docs.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])
            .groupBy("doc_id", "lang").agg(F.min("text").alias("text")).orderBy("doc_id", "lang").toArrow())
    return train(rows["text"].combine_chunks(), rows["lang"].to_pylist(), steps) if len(rows) else None


def detect_language(docs: DataFrame, **how) -> DataFrame:
    """Each row as ``doc`` (the input row) with held_out, lang_pred and score, its probability.

    ``docs`` holds doc_id, text and lang, null where unknown.  A text that is null or has
    no letter is ``und`` with score 0, and so are all texts if no row has a lang to learn
    from.  Repeated rows are labelled alike.  Other columns stay in ``doc``.
    """
    model = train_language(docs, **how)
    kind = "struct<lang: string, score: double>"

    def label(texts: pa.Array) -> pa.Array:
        found = model.probabilities(texts)
        return pa.StructArray.from_arrays(
            [pa.array([model.languages[i] for i in found.argmax(axis=1)], pa.string()), pa.array(found.max(axis=1))], ["lang", "score"])

    found = F.arrow_udf(label, kind)("text") if model else F.lit(None).cast(kind)
    has_letter = F.coalesce(F.col("doc.text").rlike(r"\p{L}"), F.lit(False))
    return (docs.select(F.struct("*").alias("doc"), (fold(FOLDS) == HELD_OUT).alias("held_out"), found.alias("found"))
            .select("doc", "held_out",
                    F.when(has_letter, F.coalesce("found.lang", F.lit(UNKNOWN))).otherwise(UNKNOWN).alias("lang_pred"),
                    F.when(has_letter, F.coalesce("found.score", F.lit(0.0))).otherwise(0.0).alias("score")))


def run_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, with its probability."""
    docs = detect_language(documents(spark, data_dir).select("doc_id", "text", "lang"))
    return docs.select("doc.doc_id", "held_out", "lang_pred", "score")
