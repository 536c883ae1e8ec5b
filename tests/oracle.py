"""Compare a Spark result with reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import json
import math
import os
from collections import Counter
from datetime import date, datetime

import duckdb

TABLES = ("endpoints", "endpoint_batches", "api_responses", "raw_issues", "warehouse_issues")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, json_col: bool):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if json_col and isinstance(v, str):
        return json.dumps(json.loads(v), sort_keys=True)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, False) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), json_col)
    return v


def rows_of(records, columns, json_cols=()):
    return Counter(tuple(_norm(r[c], c in json_cols) for c in columns) for r in records)


def spark_rows(df, json_cols=()):
    cols = df.columns
    return cols, rows_of([r.asDict(recursive=True) for r in df.collect()], cols, json_cols)


def duck_rows(data_dir: str, sql: str, columns, json_cols=()):
    con = duck(data_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    recs = [dict(zip(names, row)) for row in res.fetchall()]
    return rows_of(recs, columns, json_cols)


def assert_same(df, data_dir: str, sql: str, json_cols=()):
    cols, got = spark_rows(df, json_cols)
    want = duck_rows(data_dir, sql, cols, json_cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
