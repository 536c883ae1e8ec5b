"""Find passages of benchmark items in documents by a prefix-filtered set join.

An item is cut into windows of 13 consecutive words.  A document can hold a
window only if it holds every shingle of it, so one shingle is enough to look
for: the rarest in the whole corpus.  Where a document has that shingle, its
place in the window fixes where the window would begin and end, and the words
there are compared with the window's.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.llm.tables import documents, stored
from snapline.llm.words import Words, blocks, shingles, words
from snapline.sources.tables import read_table

WINDOW = 13
SHINGLE = 3
# Bits of the filter over the items' shingles: 1 MB, whatever the number of items.
# More items than about a million fill it, which costs shuffle but no result.
FILTER_BITS = 23
MIN_SHARE = 20  # a document is contaminated if at least 1 / 20 of its words are hit


def _int64(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _lists(rows: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), _int64(rows))


def _item_windows(size: int, shingle: int):
    """(item_id, words, place, key): each window's shingles, where they begin and their hashes."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = words(batch.column(1))
            out = {"item": [], "words": [], "place": [], "key": []}
            for i in range(len(batch)):
                own = found.hashes[found.offsets[i]:found.offsets[i + 1]]
                for start in range(max(len(own) - size + 1, min(len(own), 1))):
                    window = own[start:start + size]
                    one = Words(window, np.array([0, len(window)]), *[window] * 3)
                    keys, _ = shingles(one, min(shingle, len(window)))
                    out["item"] += [i] * len(keys)
                    out["words"] += [window.view(np.int64)] * len(keys)
                    out["place"] += range(len(keys))
                    out["key"] += keys.view(np.int64).tolist()
            yield pa.record_batch({"item_id": batch.column(0).take(pa.array(out["item"], pa.int64())),
                                   "words": pa.array(out["words"], pa.list_(pa.int64())),
                                   "place": pa.array(out["place"], pa.int32()),
                                   "key": pa.array(out["key"], pa.int64())})
    return run


def shingle_filter(keys: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """A one-hash Bloom filter of ``key``, built by Spark in 64-bit pieces."""
    at = F.shiftrightunsigned("key", 64 - bits)
    rows = (keys.select(F.shiftright(at, 6).alias("piece"), F.expr(f"shiftleft(1L, int(shiftrightunsigned(key, {64 - bits}) & 63))").alias("bit"))
            .groupBy("piece").agg(F.bit_or("bit").alias("bits")).collect())  # at most 2^bits / 64 rows
    out = np.zeros(1 << (bits - 6), np.int64)
    for row in rows:
        out[row.piece] = row.bits
    return out.view(np.uint64)


def _shingles_in(found: Words, wanted: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text, first word, hash) of the shingles of 1 to ``size`` words that the filter may hold."""
    shift = np.uint64(64 - (len(wanted) * 64).bit_length() + 1)
    for n in range(1, size + 1):
        keys, offsets = shingles(found, n, whole_if_shorter=False)
        at = keys >> shift
        hit = np.flatnonzero((wanted[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1))
        text = np.searchsorted(offsets, hit, side="right") - 1
        yield text, found.offsets[text] + hit - offsets[text], keys[hit]


def _counts(wanted: Broadcast, size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in blocks(batch.column(0)):
                found = words(batch.column(0).slice(start, stop - start))
                keys = np.concatenate([k for _, _, k in _shingles_in(found, wanted.value, size)])
                keys, n = np.unique(keys, return_counts=True)
                yield pa.record_batch({"key": _int64(keys), "n": pa.array(n, pa.int64())})
    return run


def _candidates(wanted: Broadcast, size: int, window: int):
    """A row for each document (n_words set), and one for each place that may lie in a window.

    A place carries the words around it that a window through it can cover.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in blocks(batch.column(1)):
                part = batch.slice(start, stop - start)
                found = words(part.column(1))
                text, at, keys = map(np.concatenate, zip(*_shingles_in(found, wanted.value, size)))
                low = np.maximum(at - window + 1, found.offsets[text])
                high = np.minimum(at + window, found.offsets[text + 1])
                offsets = np.concatenate([[0], np.cumsum(high - low)])
                near = np.arange(offsets[-1]) + np.repeat(low - offsets[:-1], high - low)
                own = pa.nulls(len(part), pa.int64())
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(np.diff(found.offsets), pa.int64()), own, pa.nulls(len(part), pa.int32()),
                    own, pa.nulls(len(part), pa.list_(pa.int64()))], names=_PLACES)
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(text)), pa.nulls(len(at), pa.int64()),
                    pa.array(at - found.offsets[text], pa.int64()), pa.array(at - low, pa.int32()), _int64(keys),
                    _lists(found.hashes[near], offsets)], names=_PLACES)
    return run


def _row(doc_id: str, text_hash: Column | str) -> Column:
    """Tells rows apart, also those with one doc_id or none."""
    return F.struct(F.col(doc_id).cast("long").alias("doc_id"), text_hash).alias("row")


_PLACES = ["row", "n_words", "at", "before", "key", "near"]


def item_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """Per document, how many of its words lie inside item windows, and of which items.

    Returns doc_id, text_hash (tells rows with one doc_id apart), n_words, n_hit and
    items (sorted item ids as text).  Words are compared by 64-bit hashes, all words of
    a window at once.  An item with fewer than ``window`` words is one window; null and
    wordless texts have none.  Rows that repeat doc_id and text count as one document.
    """
    spark = docs.sparkSession
    parts = stored(items.select(F.col("item_id").cast("string").alias("item_id"), "text")
                   .mapInArrow(_item_windows(window, shingle),
                               "item_id string, words array<long>, place int, key long"), "item-windows")
    wanted = spark.sparkContext.broadcast(shingle_filter(parts.select("key").distinct()))
    counts = (docs.select("text").mapInArrow(_counts(wanted, shingle), "key long, n long")
              .groupBy("key").agg(F.sum("n").alias("n")))
    # The necessary prefix of a window is its rarest shingle; none is needed if the corpus lacks one.
    rarest = stored(parts.select("words", "place", "key").distinct().join(counts, "key", "left")
                    .groupBy("words").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "key", "place")).alias("p"))
                    .filter("p.n > 0").select("words", "p.key", "p.place"), "item-prefixes")
    prefixes = spark.sparkContext.broadcast(shingle_filter(rarest.select("key")))
    places = stored(docs.select(_row("doc_id", F.xxhash64("text").alias("text_hash")), "text").mapInArrow(
        _candidates(prefixes, shingle, window),
        "row struct<doc_id: long, text_hash: long>, n_words long, at long, before int, key long, near array<long>"),
        "item-candidates")
    matches = stored(
        places.filter("key is not null").join(rarest, "key")
        .filter("place <= before and slice(near, before - place + 1, size(words)) = words")
        .select("row", (F.col("at") - F.col("place")).alias("start"), F.size("words").alias("length"), "words"),
        "item-matches")
    # Words covered by overlapping windows count once: each adds what lies after the furthest end so far.
    covered = (matches.groupBy("row").agg(F.collect_set(F.struct("start", "length")).alias("spans"))
               .select("row", F.aggregate(
                   F.array_sort("spans"), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
                   lambda a, s: F.struct(
                       (a["n"] + F.greatest(F.lit(0), s["start"] + s["length"] - F.greatest(a["end"], s["start"]))).alias("n"),
                       F.greatest(a["end"], s["start"] + s["length"]).alias("end")))["n"].alias("n_hit")))
    owners = (matches.select("row", "words").distinct()
              .join(parts.select("words", "item_id").distinct(), "words")
              .groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    return (places.filter("key is null").groupBy("row").agg(F.max("n_words").alias("n_words"))
            .join(covered, "row", "left").join(owners, "row", "left")
            .select("row.*", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"))
            .withColumn("contaminated", F.expr(f"n_hit > 0 and {MIN_SHARE} * n_hit >= n_words")))


def drop_contaminated(docs: DataFrame, items: DataFrame, **how) -> DataFrame:
    """The rows that hold no more than the allowed share of benchmark words, with all their columns."""
    tainted = item_hits(docs, items, **how).filter("contaminated").select(_row("doc_id", "text_hash"))
    rows = docs.select(F.struct("*").alias("doc"), _row("doc_id", F.xxhash64("text").alias("text_hash")))
    return rows.join(tainted, "row", "left_anti").select("doc.*")


def run_decontaminate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words and items it shares with the benchmark and whether that is too much."""
    hits = item_hits(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
