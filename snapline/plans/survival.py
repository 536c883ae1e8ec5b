"""How long issues stay open, with those that haven't closed yet counted fairly.

Leaving open issues out would make closing look faster than it is.  Here each issue counts as open for as
long as it was seen open, and the share still open is the product of the shares that survived each day on
which an issue closed (the Kaplan-Meier estimate).

Issues are first counted per repository and number of days, in part before the shuffle.  The running sums
then go over at most one row per day of a repository's life, however many issues it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from snapline.functions.timestamps import epoch_micros
from snapline.plans.staging import CURRENT_ROWS_SQL, current_issues
from snapline.session import apply_required_conf
from snapline.sources.tables import warehouse_issues

_DAY = 86_400_000_000  # microseconds


def time_to_close_survival(current: DataFrame) -> DataFrame:
    """Per repository and number of full days after which an issue closed: at_risk, closed and share_open.

    An issue is followed from its creation until it closed, or else until the start of the day on which
    it was last seen open.  Issues that end before they begin are left out.
    """
    start, closed = epoch_micros(F.col("created_at")), epoch_micros(F.col("closed_at"))
    end = F.coalesce(closed, epoch_micros(F.col("ingestion_date").cast("timestamp_ntz")))
    followed = (current.select("repository_url", start.alias("_start"), end.alias("_end"), F.col("closed_at").isNotNull().alias("_closed"))
                .where("_end >= _start"))
    per_day = (followed.groupBy("repository_url", F.floor((F.col("_end") - F.col("_start")) / _DAY).alias("days"))
               .agg(F.count("*").alias("_issues"), F.count_if("_closed").alias("closed")))
    by_days = Window.partitionBy("repository_url").orderBy("days")
    at_risk = F.sum("_issues").over(by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    days = per_day.withColumn("at_risk", at_risk).where("closed > 0")
    share = F.product(1 - F.col("closed") / F.col("at_risk")).over(by_days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return days.select("repository_url", "days", "at_risk", "closed", share.alias("share_open"))


def run_time_to_close_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survival table of current issues, pull requests included."""
    apply_required_conf(spark)
    return time_to_close_survival(current_issues(warehouse_issues(spark, data_dir)))


# Reference SQL (DuckDB dialect) over a view named warehouse_issues: each day's issues at risk are counted anew.
TIME_TO_CLOSE_SURVIVAL_SQL = "WITH" + CURRENT_ROWS_SQL + """,
f AS (
  SELECT repository_url, closed_at IS NOT NULL AS closed,
         epoch_us(coalesce(closed_at, CAST(ingestion_date AS TIMESTAMP))) - epoch_us(created_at) AS us FROM cur),
d AS (SELECT repository_url, closed, us // 86400000000 AS days FROM f WHERE us >= 0),
c AS (
  SELECT repository_url, days, count(*) AS closed,
         (SELECT count(*) FROM d r WHERE r.repository_url = d.repository_url AND r.days >= d.days) AS at_risk
  FROM d WHERE closed GROUP BY ALL)
SELECT repository_url, days, at_risk, closed,
       (SELECT product(1 - e.closed / e.at_risk) FROM c e WHERE e.repository_url = c.repository_url AND e.days <= c.days) AS share_open
FROM c"""
