"""Read the stored tables of a dataset folder.

A dataset folder holds one Parquet file (or directory) per table:
``endpoints``, ``endpoint_batches``, ``api_responses``, ``recorded_api``, ``raw_issues`` and
``warehouse_issues``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table; column pruning and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(data_dir, name))


def endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "endpoints")


def api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def endpoint_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "endpoint_batches")


def recorded_api(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "recorded_api")


def raw_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_issues")


def warehouse_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warehouse_issues")
