"""Row transforms between the raw layer and the warehouse."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, functions as F

from snapline.contract import (ISSUE_FIELDS, STRUCT_FIELDS, WAREHOUSE_COLUMNS,
                               WAREHOUSE_TIMESTAMP_FIELDS)
from snapline.functions.json import string_to_json_literal, struct_to_json
from snapline.functions.timestamps import iso_to_utc


def parse_timestamps(df: DataFrame, columns=WAREHOUSE_TIMESTAMP_FIELDS) -> DataFrame:
    """Turn ISO 8601 text columns into zoneless UTC timestamps; nested datetimes stay text."""
    return df.withColumns({c: iso_to_utc(F.col(c)) for c in columns})


def structs_to_json(df: DataFrame, columns=STRUCT_FIELDS) -> DataFrame:
    """Nested record columns as JSON text with every declared key; SQL NULL stays NULL."""
    return df.withColumns({c: struct_to_json(c) for c in columns})


def nested_to_json(df: DataFrame) -> DataFrame:
    """The 14 warehouse JSON columns from raw rows.

    Records become JSON text with every key (null fields as JSON null); the
    untyped ``issue_field_values`` and ``performed_via_github_app`` already are
    JSON text and pass through; ``pinned_comment`` becomes a JSON string literal.
    """
    return structs_to_json(df).withColumn("pinned_comment",
                                          string_to_json_literal("pinned_comment"))


def raw_date(col: str = "ingestion_date"):
    """The raw layer's ``YYYY-MM-DD`` partition text as a date."""
    return F.to_date(F.col(col), "yyyy-MM-dd")


def stamp_ingestion_date(df: DataFrame, day: date, as_text: bool = False) -> DataFrame:
    """Stamp every row with the run's day (a date, or 'YYYY-MM-DD' text for the raw layer)."""
    value = F.lit(day.isoformat() if isinstance(day, date) else day)
    return df.withColumn("ingestion_date", value if as_text else value.cast("date"))


def stamp_loaded_at(df: DataFrame, loaded_at: datetime) -> DataFrame:
    """Stamp every row of one load with the same load time (a parameter, not the clock)."""
    return df.withColumn("_loaded_at", F.lit(loaded_at).cast("timestamp_ntz"))


def presence_flag(col: str):
    """True when the column is not SQL NULL; never null itself."""
    return F.col(col).isNotNull()


def to_warehouse_rows(raw: DataFrame, day: date, loaded_at: datetime) -> DataFrame:
    """Raw rows of one day as warehouse rows, stamped with the day and load time."""
    df = parse_timestamps(nested_to_json(raw.select(*ISSUE_FIELDS)))
    df = stamp_loaded_at(stamp_ingestion_date(df, day), loaded_at)
    return df.select(*WAREHOUSE_COLUMNS)
