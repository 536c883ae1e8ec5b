"""Raw day files of writers that infer column types, and the SQL of day replacement."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from snapline.operators.jdbc import replacement_sql


def _day(root, day, columns):
    (root / f"ingestion_date={day}").mkdir(parents=True)
    pq.write_table(pa.table(columns), root / f"ingestion_date={day}" / "part.parquet")


def test_replacement_sql_quotes_reserved_names():
    delete, insert = replacement_sql("wh.issues", "scratch", ["id", "user", "labels"], "ingestion_date", {"labels": "CAST({} AS jsonb)"})
    assert delete == 'DELETE FROM wh.issues WHERE "ingestion_date" = ?'
    assert insert == ('INSERT INTO wh.issues ("id", "user", "labels") SELECT "id", "user", CAST("labels" AS jsonb) FROM scratch')
