"""Pruning old snapshots and erasing users, compared with plain-Python readings of the rows."""

import json
import os
from datetime import date

import pytest
from snapline.plans import retention


def rows_of(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def rank(row):
    lowest = date.min
    return (row["_loaded_at"] is None, str(row["_loaded_at"]), row["ingestion_date"] or lowest, str(row["updated_at"] or ""))


def test_prune_an_empty_table(spark, tmp_path):
    assert retention.prune_warehouse(spark, str(tmp_path / "none")) == 0


def erased(row, users, parse):
    """The row with matching user records emptied, and how many there were."""
    count = 0

    def blank(record):
        nonlocal count
        if not record or record["id"] not in users:
            return record
        count += 1
        return dict.fromkeys(record)

    row = {k: parse(v) if k in ("user", "assignee", "closed_by", "milestone", "assignees") else v for k, v in row.items()}
    for name in ("user", "assignee", "closed_by"):
        row[name] = blank(row[name])
    row["assignees"] = [blank(u) for u in row["assignees"]] if row["assignees"] else row["assignees"]
    if row["milestone"]:
        row["milestone"] = {**row["milestone"], "creator": blank(row["milestone"]["creator"])}
    return row, count


def canon(row):
    return json.dumps(row, sort_keys=True, default=str)
