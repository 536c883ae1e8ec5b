"""Pack documents into as few training sequences as possible by a grouping genetic algorithm.

A solution is a set of sequences.  Crossover takes whole well-filled sequences from
one parent and adds the other parent's sequences that share no document with them;
documents that lost their sequence go where they fit best.  Islands evolve apart in
tasks of their own, each over one bounded share of the documents.  The best solution
of each island then migrates into a joint population, which evolves on.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.llm.tables import documents, stored
from snapline.llm.tokens import Encoder
from snapline.llm.words import blocks

SEQUENCE = 2048
END = 0             # id that closes every document
SHARE = 6000        # documents that one population packs, on average
ISLANDS = 2
POPULATION, GENERATIONS = 4, 6
WELL_FILLED = 0.99  # emptier sequences are packed again, with those of other shares

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> Encoder:
    return Encoder(vocabulary)


def _pieces(vocabulary: Broadcast, most: int, with_ids: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        end = np.array([END], "<u4").tobytes()
        for batch in batches:
            for start, stop in blocks(batch.column(1)):
                part = batch.slice(start, stop - start)
                rows = []
                for doc, ids in zip(part.column(0).to_pylist(),
                                    encoder.encode([t or "" for t in part.column(1).to_pylist()])):
                    ids += end
                    total = len(ids) // 4
                    # The first piece takes what does not fill a whole sequence.
                    cuts = [0, *range(total % most or most, total + 1, most)]
                    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        own = ids[4 * a:4 * b]
                        rows.append((doc, i, a, b - a, zlib.crc32(own), own))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)]
                if with_ids:
                    flat = np.frombuffer(b"".join(r[5] for r in rows), np.int32)
                    ends = np.concatenate([[0], np.cumsum([r[3] for r in rows])]).astype(np.int32)
                    columns[5] = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
                yield pa.record_batch(columns[:5 + with_ids], [*_NAMES, "ids"][:5 + with_ids])
    return run


_NAMES = ["doc_id", "piece", "start", "length", "ids_crc32"]
_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]


def best_fit(lengths: np.ndarray, order: np.ndarray, bins: np.ndarray, room: list[int], most: int) -> None:
    """Put items, in this order, where the least room remains; open a bin where none fits.

    ``bins`` (the bin of each item) and ``room`` (free space of each bin) are changed in place.
    """
    free = sorted((r, b) for b, r in enumerate(room) if r)
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        at = bisect_left(free, (length, -1))
        if at < len(free):
            left, chosen = free.pop(at)
        else:
            left, chosen = most, len(room)
            room.append(most)
        bins[item] = chosen
        room[chosen] = left - length
        if left > length:
            insort(free, (left - length, chosen))


def _cross(lengths: np.ndarray, first: np.ndarray, second: np.ndarray, most: int, rng) -> np.ndarray:
    """A child with half of the first parent's well-filled bins and what fits of the second's."""
    fill = np.bincount(first, lengths)
    chosen = (fill >= np.median(fill)) & (rng.random(len(fill)) < 0.5)
    injected = chosen[first]
    broken = np.zeros(second.max() + 1, bool)
    broken[second[injected]] = True
    whole = ~injected & ~broken[second]
    label = np.where(injected, first, second + len(fill))
    placed = injected | whole
    child = np.zeros(len(lengths), np.int64)
    _, child[placed] = np.unique(label[placed], return_inverse=True)
    room = (most - np.bincount(child[placed], lengths[placed])).astype(int).tolist() if placed.any() else []
    rest = np.flatnonzero(~placed)
    best_fit(lengths, rest[np.argsort(-lengths[rest], kind="stable")], child, room, most)
    return child


def _quality(lengths: np.ndarray, bins: np.ndarray) -> tuple[int, float]:
    """Fewer bins first, then fuller ones: squares reward uneven filling, which leaves room to merge."""
    fill = np.bincount(bins, lengths)
    return -len(fill), float(np.square(fill).sum())


def evolve(lengths: np.ndarray, most: int, seed: int, migrants: Iterable[np.ndarray] = (),
           population: int = POPULATION, generations: int = GENERATIONS) -> np.ndarray:
    """The bin of each item in the best packing found; stops early at the smallest possible count."""
    rng = np.random.default_rng(seed)
    pool = list(migrants)
    fewest = -(-int(lengths.sum()) // most)
    while len(pool) < population and not any(p.max() + 1 == fewest for p in pool):
        key = lengths * (1 + (0.1 * rng.random(len(lengths)) if pool else 0))  # the first in order of size
        bins = np.zeros(len(lengths), np.int64)
        best_fit(lengths, np.argsort(-key, kind="stable"), bins, [], most)
        pool.append(bins)
    for _ in range(generations):
        pool.sort(key=lambda p: _quality(lengths, p), reverse=True)
        if pool[0].max() + 1 == fewest or len(pool) < 2:
            break
        pool = pool[:population] + [_cross(lengths, pool[0], p, most, rng) for p in pool[1:population]]
    return max(pool, key=lambda p: _quality(lengths, p))


def _island(most: int):
    """Each island's best packing of its share, over the lengths in falling order."""
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        share, island = (k.as_py() for k in key)
        lengths = np.sort(rows["length"].to_numpy())[::-1]
        bins = evolve(lengths, most, seed=island)
        return pa.table({"share": pa.array([share], pa.int64()), "bins": [bins.astype("<i4").tobytes()]})
    return run


def _settle(most: int):
    """Evolve the islands' best packings on and place every piece."""
    def run(key: tuple, rows: pa.Table, elites: pa.Table) -> pa.Table:
        lengths = rows["length"].to_numpy()
        order = np.argsort(-lengths, kind="stable")
        migrants = [np.frombuffer(b, "<i4").astype(np.int64) for b in elites["bins"].to_pylist()]
        bins = np.zeros(len(lengths), np.int64)
        bins[order] = evolve(lengths[order], most, seed=ISLANDS, migrants=migrants)
        by_bin = np.argsort(bins, kind="stable")
        before = np.cumsum(lengths[by_bin]) - lengths[by_bin]
        first = np.flatnonzero(np.r_[True, np.diff(bins[by_bin]) > 0])
        offsets = np.zeros(len(bins), np.int64)
        offsets[by_bin] = before - np.repeat(before[first], np.diff(np.r_[first, len(bins)]))
        fill = np.bincount(bins, lengths)[bins].astype(np.int64)
        out = rows.drop_columns(["share"])
        share = rows["share"].to_numpy()
        return (out.append_column("sequence_id", pa.array((share << 32) + bins))
                .append_column("offset", pa.array(offsets)).append_column("fill", pa.array(fill)))
    return run


def _pack_once(pieces: DataFrame, count: int, most: int, share_rows: int, first_share: int) -> DataFrame:
    """Pack pieces that are shorter than a sequence; adds sequence_id, offset and fill."""
    shares = -(-count // share_rows)
    kind = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "ids_crc32", "length"), F.lit(shares)) + first_share)
    elites = (dealt.select("share", "length", F.explode(F.sequence(F.lit(1), F.lit(ISLANDS))).alias("island"))
              .groupBy("share", "island").applyInArrow(_island(most), "share long, bins binary"))
    return (dealt.groupBy("share").cogroup(elites.groupBy("share"))
            .applyInArrow(_settle(most), f"{kind}, sequence_id long, offset long, fill long"))


def pack(docs: DataFrame, tokenizer: str, most: int = SEQUENCE, with_ids: bool = True,
         share_rows: int = SHARE) -> DataFrame:
    """Token pieces of all documents with their place in sequences of at most ``most`` tokens.

    ``tokenizer`` is the path of a byte-level BPE vocabulary of the ``tokenizers``
    library, read on the driver.  A document is its ids and a closing id 0; a null text
    is empty, so it has that one id.  Only documents longer than a sequence are cut: all
    their pieces but the first fill a sequence.

    Returns doc_id, piece, start (ids of the document before it), length, ids_crc32, ids
    (if ``with_ids``), sequence_id and offset (its place there, without gaps).  Repeated
    rows and doc_ids are packed like any others; other columns of the input are not used.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    pieces = stored(docs.select("doc_id", "text").mapInArrow(
        _pieces(vocabulary, most, with_ids), PIECE + ", ids array<int>" * with_ids), "pieces")
    full = (pieces.filter(F.col("length") == most)
            .withColumn("sequence_id", -1 - F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")))
    short = pieces.filter(F.col("length") < most)
    count = short.count()
    if not count:
        return full
    packed = stored(_pack_once(short, count, most, share_rows, 0), "packed")
    good = packed.filter(F.col("fill") >= WELL_FILLED * most).drop("fill")
    loose = packed.filter(F.col("fill") < WELL_FILLED * most).drop("sequence_id", "offset", "fill")
    left = loose.count()
    again = _pack_once(loose, left, most, share_rows, 1 << 30).drop("fill") if left and count > share_rows else (
        packed.filter(F.col("fill") < WELL_FILLED * most).drop("fill"))
    return full.unionByName(good).unionByName(again)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return pack(documents(spark, data_dir), default_tokenizer(), with_ids=False)
