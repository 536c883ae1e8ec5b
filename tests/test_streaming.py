"""Streaming jobs end equal to their batch counterparts, across restarts."""

import json
import os

from pyspark.sql import functions as F
from snapline.sources.responses import fetch_issue_pages, run_outcomes
from snapline.streaming import rate_monitor as rm
from tests.oracle import assert_same


def _split(df, folder, key, parts):
    """Write ``df`` as several files, one per hash bucket of ``key``, in separate steps."""
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part-{i}")
        df.where(F.pmod(F.hash(key), F.lit(parts)) == i).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _stage_files(spark, src_paths, dest):
    """Move one written part into the watched folder (copy of its parquet files)."""
    os.makedirs(dest, exist_ok=True)
    for p in src_paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                with open(os.path.join(p, name), "rb") as fin, \
                        open(os.path.join(dest, f"{os.path.basename(p)}-{name}"), "wb") as fout:
                    fout.write(fin.read())


def test_rate_monitor_matches_sql(spark, medium_dir):
    df = rm.run_stream_rate_limit_monitor(spark, medium_dir)
    assert_same(df, medium_dir, rm.STREAM_RATE_LIMIT_MONITOR_SQL)
