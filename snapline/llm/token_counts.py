"""Number of tokens of whole texts, counted without encoding most of their words.

A byte-level BPE tokenizer cuts a text into pre-tokens, mostly a word with the blank before it, and
merges the bytes of each into tokens.  What a pre-token becomes depends on its bytes alone.  So before
any text is read, every string of the vocabulary is encoded by itself; those that come out as a single
token are single tokens wherever they are a pre-token.  They count as one by a lookup.  Only other
parts of a text are merged, by the tokenizer itself, and their counts are kept for when they recur.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snapline.llm.tables import documents
from snapline.llm.tokens import BLANK, LONGEST_KEPT, MOST_KEPT
from snapline.llm.words import blocks

LIMIT = 512         # tokens above which a text is marked as over the limit

# A plain word ends a pre-token where a blank or ASCII punctuation follows.  All else up to the next
# blank stays together: a blank that follows another character always begins a pre-token.
PARTS = re.compile(rf" ?[A-Za-z]+(?=[{BLANK}!-/:-@\[-`{{-~]|\Z)|[{BLANK}]*[^{BLANK}]+|[{BLANK}]+")


def single_tokens(tokenizer: Tokenizer) -> list[str]:
    """The vocabulary's strings that the tokenizer encodes as one token when they stand alone."""
    ids = range(tokenizer.get_vocab_size(with_added_tokens=False))
    strings = sorted({s for s in tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False) if s and "�" not in s})
    encoded = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    return [s for s, e in zip(strings, encoded) if len(e) == 1]


class Counter:
    """Counts the tokens of texts; ``single`` are the strings known to be one token."""

    def __init__(self, tokenizer: Tokenizer, single: Iterable[str]) -> None:
        self._tokenizer = tokenizer
        self._single = dict.fromkeys(single, 1)
        self._known = dict(self._single)
        self._added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def count(self, texts: list[str]) -> list[int]:
        if len(self._known) > len(self._single) + MOST_KEPT:
            self._known = dict(self._single)
        parts = [PARTS.findall(text) for text in texts]
        rest = list(set().union(*parts).difference(self._known))
        self._known.update(zip(rest, self._merge(rest)))
        counts = [sum(map(self._known.__getitem__, p)) for p in parts]
        for part in rest:
            if len(part) > LONGEST_KEPT:
                del self._known[part]
        # Added tokens are found before the text is cut into pre-tokens, so such texts are encoded whole.
        for i, text in enumerate(texts):
            if any(a in text for a in self._added):
                counts[i] = self._merge([text])[0]
        return counts

    def _merge(self, parts: list[str]) -> list[int]:
        return [len(e) for e in self._tokenizer.encode_batch_fast(parts, add_special_tokens=False)]


@lru_cache(maxsize=1)
def _counter(vocabulary: str, single: tuple[str, ...]) -> Counter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return Counter(Tokenizer.from_str(vocabulary), single)


def _count(shared: Broadcast, id_type: pa.DataType):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(*shared.value)
        for batch in batches:
            for start, stop in blocks(batch.column(1)):
                part = batch.slice(start, stop - start)
                texts = pc.fill_null(part.column(1), "")
                yield pa.record_batch([part.column(0).cast(id_type), pc.binary_length(texts).cast(pa.int64()),
                                       pa.array(np.array(counter.count(texts.to_pylist()), np.int64))],
                                      ["doc_id", "n_bytes", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = LIMIT) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_tokens, and over_limit if it has more than ``limit``.

    ``tokenizer`` is the path of a byte-level BPE file of the ``tokenizers`` library, read on the
    driver; counts equal that library's, without tokens added at the ends.  Strings of added tokens
    inside a text count as the library counts them.  A null or empty text has no bytes and no tokens.
    Repeated rows are counted each; a null doc_id stays null.  Other columns are not used.
    """
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = file.read()
    # Bounded by the size of the vocabulary.
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, tuple(single_tokens(Tokenizer.from_str(vocabulary)))))
    counted = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .mapInArrow(_count(shared, pa.int64()), "doc_id long, n_bytes long, n_tokens long"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(documents(spark, data_dir), default_tokenizer())
