"""Keep one row per key: the first by a given ordering.

Expressed as ``row_number() = 1`` over a window, which Catalyst turns into a
``WindowGroupLimit`` on both sides of the single shuffle by key: each map
task already keeps only its best row per key, so even a key holding a third
of all rows reaches its reducer as one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Rows of ``df`` that rank first within their ``keys`` under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


# Ordering that picks the current warehouse row of an issue: the most recently
# loaded one (a row of unknown load time ranks first), then the later day,
# then the later update.
def loaded_order() -> list[Column]:
    return [F.col("_loaded_at").desc_nulls_first(), F.col("ingestion_date").desc_nulls_last(),
            F.col("updated_at").desc_nulls_last()]


def loaded_rank() -> Column:
    """``loaded_order`` as one value: the current row of an issue has the greatest.

    Its maximum is a partial aggregate, for jobs that need only to know which row wins.
    """
    return F.struct(F.col("_loaded_at").isNull().alias("_unknown"), "_loaded_at", "ingestion_date", "updated_at")
