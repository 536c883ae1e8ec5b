"""Small made-up document tables, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, doc struct<text: string>, id long, key string"


def docs(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents of (doc_id, text[, lang]), with further columns whose names operators also use."""
    return spark.createDataFrame([(r[0], r[1], r[2] if len(r) > 2 else None, "s", None, (r[1],), 1, "k") for r in rows], DOCUMENT)


def prose(words: int, seed: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))
