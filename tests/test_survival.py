"""The share of issues still open, by hand and against reference SQL."""

from datetime import date, datetime, timedelta

from snapline.plans import survival
from tests.oracle import assert_same

SCHEMA = "repository_url string, created_at timestamp_ntz, closed_at timestamp_ntz, ingestion_date date"


def test_open_issues_count_while_they_were_seen(spark):
    start, seen = datetime(2026, 1, 1, 12), date(2026, 1, 11)  # seen open for 9.5 days
    closed = lambda days: start + timedelta(days=days)
    rows = [("a", start, closed(d), seen) for d in (0.5, 2, 2.9, 9, 12)] + [("a", start, None, seen)] * 2 + [("a", start, None, date(2026, 1, 4))]
    rows += [("a", start, start - timedelta(1), seen), ("a", start, None, date(2026, 1, 1)), ("b", start, None, seen)]
    rows += [("plain", start, closed(d), seen) for d in (1, 1, 3, 8)]
    got = {(r.repository_url, r.days): (r.at_risk, r.closed, round(r.share_open, 9))
           for r in survival.time_to_close_survival(spark.createDataFrame(rows, SCHEMA)).collect()}
    shares = [7 / 8, 7 / 8 * 5 / 7, 7 / 8 * 5 / 7 * 3 / 4, 0]
    assert got == {("a", 0): (8, 1, round(shares[0], 9)), ("a", 2): (7, 2, round(shares[1], 9)), ("a", 9): (4, 1, round(shares[2], 9)),
                   ("a", 12): (1, 1, 0.0), ("plain", 1): (4, 2, 0.5), ("plain", 3): (2, 1, 0.25), ("plain", 8): (1, 1, 0.0)}


def test_against_reference_sql(spark, medium_dir):
    assert_same(survival.run_time_to_close_survival(spark, medium_dir), medium_dir, survival.TIME_TO_CLOSE_SURVIVAL_SQL)
