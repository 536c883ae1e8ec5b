"""Drop lines that repeat across documents, keeping each where it occurs first.

Most lines occur once, so most never leave their task.  A first pass sets two
Bloom filters over the hashes of all lines: one for lines seen once, one for
lines seen twice.  Only lines that the second filter suspects are shuffled, to
confirm repeats exactly and to choose the document that keeps the line.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.llm.tables import documents, id_or_last, stored
from snapline.llm.words import mix

BLANKS = " \t\n\v\f\r"
MIN_CHARS = 10
# 2^27 bits are 16 MB, the most that the driver gathers and each task holds.  At
# 16 bits a line they suit eight million distinct lines; with more, the filter
# suspects more lines, which costs shuffle but never a wrong result.
FILTER_BITS = 27
SEGMENT_BITS = 20

_UPPER = re.compile("[A-Z]+")


def line_key(line: str) -> str:
    """The line without outer ASCII blanks and with A-Z lower-cased."""
    line = line.strip(BLANKS)
    if line.isascii():
        return line.lower()
    return _UPPER.sub(lambda m: m[0].lower(), line)


def digest(key: str) -> bytes:
    return hashlib.blake2b(key.encode(), digest_size=16).digest()


def _keys(text: str | None, min_chars: int) -> list[bytes]:
    """Digests of a text's distinct keys that are long enough to be judged."""
    return [digest(k) for k in {line_key(x) for x in (text or "").split("\n")} if len(k) >= min_chars]


def _bits(digests: list[bytes], filter_bits: int) -> np.ndarray:
    """Two filter positions of each key, one row per key."""
    hashes = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
    return (mix(hashes) >> np.uint64(64 - filter_bits)).astype(np.int64)


def _positions(min_chars: int, filter_bits: int, segment_bits: int):
    """Filter positions that each batch of texts sets, by segment of the filter."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [d for text in batch.column(0).to_pylist() for d in _keys(text, min_chars)]
            at = np.sort(_bits(found, filter_bits).ravel())
            segments, first = np.unique(at >> segment_bits, return_index=True)
            parts = np.split((at & ((1 << segment_bits) - 1)).astype(np.uint32), first[1:])
            yield pa.record_batch({"segment": pa.array(segments, pa.int64()),
                                   "positions": pa.array([p.tobytes() for p in parts][:len(segments)], pa.binary())})
    return run


def _twice_seen(segment_bits: int):
    """Merge positions into the once-seen and twice-seen filters; return the latter's segments."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, positions in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if segment not in once:
                    once[segment], twice[segment] = np.zeros((2, 1 << segment_bits), bool)
                at = np.frombuffer(positions, np.uint32)
                again = at[1:][at[1:] == at[:-1]]  # two documents of one batch
                twice[segment][again] = True
                twice[segment][at] |= once[segment][at]
                once[segment][at] = True
        yield pa.record_batch({"segment": pa.array(twice, pa.int64()),
                               "bits": pa.array([np.packbits(x).tobytes() for x in twice.values()], pa.binary())})
    return run


def repeat_filter(docs: DataFrame, min_chars: int = MIN_CHARS, filter_bits: int = FILTER_BITS,
                  segment_bits: int = SEGMENT_BITS) -> np.ndarray:
    """The twice-seen Bloom filter over all lines, packed to 2^filter_bits / 8 bytes."""
    segment_bits = min(segment_bits, filter_bits)
    segments = 1 << (filter_bits - segment_bits)
    rows = (docs.select("text")
            .mapInArrow(_positions(min_chars, filter_bits, segment_bits), "segment long, positions binary")
            .repartition(segments, "segment")
            .mapInArrow(_twice_seen(segment_bits), "segment long, bits binary")
            .collect())  # at most the filter's own size
    out = np.zeros((segments, (1 << segment_bits) // 8), np.uint8)
    for row in rows:
        out[row.segment] = np.frombuffer(row.bits, np.uint8)
    return out.ravel()


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, filter_bits: int = FILTER_BITS) -> DataFrame:
    """(id, keys): per document, digests of the lines it loses to an earlier document."""
    seen = docs.sparkSession.sparkContext.broadcast(repeat_filter(docs, min_chars, filter_bits))

    def suspects(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = seen.value
        for batch in batches:
            ids, keys = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = _keys(text, min_chars)
                ids += [doc] * len(found)
                keys += found
            at = _bits(keys, filter_bits)
            hit = ((bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).all(axis=1)
            keep = pa.array(hit, pa.bool_())
            yield pa.record_batch({"id": pa.array(ids, pa.int64()).filter(keep),
                                   "key": pa.array(keys, pa.binary()).filter(keep)})

    found = stored(docs.select(id_or_last().alias("id"), "text").mapInArrow(suspects, "id long, key binary"),
                   "line-suspects")
    # Stored, so that the join below can split a line that very many documents hold.
    repeats = stored(found.groupBy("key").agg(F.min("id").alias("keeper"), F.max("id").alias("last"))
                     .filter("keeper < last").select("key", "keeper"), "line-repeats")
    return (found.join(repeats, "key").filter("id > keeper")
            .groupBy("id").agg(F.collect_set("key").alias("keys")))


def _without(texts: pa.Array, keys: pa.Array) -> pa.Array:
    kept, lines, dropped = [], [], []
    for text, gone in zip(texts.to_pylist(), keys.to_pylist()):
        parts = (text or "").split("\n")
        stay = parts
        if gone:
            gone = set(gone)
            stay = [x for x in parts if digest(line_key(x)) not in gone]
        kept.append("\n".join(stay))
        lines.append(len(parts))
        dropped.append(len(parts) - len(stay))
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(lines, pa.int64()),
                                       pa.array(dropped, pa.int64())], ["text", "n_lines", "n_dropped"])


def dedup_lines(docs: DataFrame, min_chars: int = MIN_CHARS, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Each row as ``doc`` (the input row, its text without repeated lines), n_lines and n_dropped.

    Lines are compared by their key (see line_key).  A key of at least ``min_chars``
    characters that at least two documents hold stays only in the document with the
    smallest doc_id, there on all its lines.  A null or empty text is one empty line.
    Rows with one doc_id are one document; so are rows without one, which come last.
    Other columns of the input stay in ``doc`` whatever their names.
    """
    gone = repeated_lines(docs, min_chars, filter_bits)
    rows = docs.select(F.struct("*").alias("doc"), id_or_last().alias("id"))
    without = F.arrow_udf(_without, "struct<text: string, n_lines: long, n_dropped: long>")
    return (rows.join(gone, "id", "left")
            .select("doc", without("doc.text", "keys").alias("kept"))
            .select(F.col("doc").withField("text", F.col("kept.text")).alias("doc"),
                    "kept.n_lines", "kept.n_dropped"))


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many lines it has and loses as repeats, and a digest of what stays."""
    out = dedup_lines(documents(spark, data_dir).select("doc_id", "text"))
    return out.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("doc.text", 256).alias("kept_sha256"))
