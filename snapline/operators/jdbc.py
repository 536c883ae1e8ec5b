"""Replace one day of an external SQL table in a single database transaction.

Spark's JDBC writer commits per task, so a direct write could leave a day
half replaced.  Instead the rows are written in parallel to a scratch table,
and one transaction on the driver deletes the day from the target and
inserts it from the scratch table; an error rolls the whole step back and
the old day stays.  The day is passed as a bound parameter, never spliced
into SQL text.
"""

from __future__ import annotations

import logging
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def _props(spark: SparkSession, properties: dict[str, str]):
    jprops = spark.sparkContext._jvm.java.util.Properties()
    for k, v in properties.items():
        jprops.setProperty(k, v)
    return jprops


def _quoted(name: str, quote: str = '"') -> str:
    return quote + name.replace(quote, 2 * quote) + quote


def replacement_sql(table: str, scratch: str, columns: list[str], partition_col: str,
                    column_casts: dict[str, str] | None = None, quote: str = '"') -> tuple[str, str]:
    """The delete and the insert of one replacement; every column name is quoted."""
    names = [_quoted(c, quote) for c in columns]
    values = [(column_casts or {}).get(c, "{}").format(n) for c, n in zip(columns, names)]
    return (f"DELETE FROM {table} WHERE {_quoted(partition_col, quote)} = ?",
            f"INSERT INTO {table} ({', '.join(names)}) SELECT {', '.join(values)} FROM {scratch}")


def replace_partition_jdbc(spark: SparkSession, rows: DataFrame, url: str, table: str,
                           day: date, properties: dict[str, str] | None = None,
                           partition_col: str = "ingestion_date",
                           column_casts: dict[str, str] | None = None,
                           write_partitions: int = 8, quote: str = '"') -> int:
    """Replace ``table``'s rows of ``day`` with ``rows``; returns the inserted row count.

    ``column_casts`` maps a column to an SQL cast template applied in the
    insert, e.g. ``{"labels": "CAST({} AS jsonb)"}`` for a JSON column.
    ``quote`` is the database's quote for names.  The scratch table is dropped
    whether the load succeeds or fails.
    """
    if day is None:
        raise ValueError(f"{partition_col} must not be null")
    properties = dict(properties or {})
    scratch = f"{table}_load_{uuid.uuid4().hex[:10]}"
    delete_sql, insert_sql = replacement_sql(table, scratch, rows.columns, partition_col, column_casts, quote)
    jvm = spark.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url, _props(spark, properties))
    try:
        rows.repartition(write_partitions).write.jdbc(url, scratch, mode="overwrite", properties=properties)
        conn.setAutoCommit(False)
        try:
            delete = conn.prepareStatement(delete_sql)
            delete.setDate(1, jvm.java.sql.Date.valueOf(day.isoformat()))
            delete.executeUpdate()
            inserted = conn.prepareStatement(insert_sql).executeUpdate()
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.setAutoCommit(True)
    finally:
        try:
            conn.createStatement().executeUpdate(f"DROP TABLE IF EXISTS {scratch}")
        finally:
            conn.close()
    log.info("replaced %s=%s in %s with %d rows", partition_col, day, table, inserted)
    return int(inserted)


def read_jdbc_table(spark: SparkSession, url: str, table: str,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read the external table back; zoneless timestamps stay zoneless."""
    return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .option("preferTimestampNTZ", "true").options(**(properties or {})).load())
