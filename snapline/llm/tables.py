"""Shared handling of document tables: reading, storing between steps, column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.session import work_dir
from snapline.sources.tables import read_table

# Rows without an id take part as one document that comes after all others.
NO_ID = 2**63 - 1


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step's rows to the shared work folder and read them back.

    This cuts the lineage: a lost executor costs a re-read instead of the steps
    before, and later joins see the true size of the table.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_or_last(column: str = "doc_id"):
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))
