"""Exact percentiles per group without holding a group in one task.

Percentiles use linear interpolation between closest ranks: for ``n``
values sorted ascending, percentile ``p`` sits at position ``p * (n - 1)``
(0-based) and interpolates between the values at its floor and ceiling.

The values are range-partitioned by (group, value), so a large group is split
across many tasks in value order.  Each task counts its rows per group; a
running sum over those small counts gives every task's starting rank within
each group; each row's global rank is then its task-local rank plus that
offset, and only the rows at the wanted ranks are kept and combined.  No
task ever holds more than one range partition, however skewed the groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from snapline.session import work_dir


def exact_percentiles(df: DataFrame, group: str, value: str, percentiles: Sequence[float],
                      names: Sequence[str], partitions: int | None = None) -> DataFrame:
    """One row per group: the count ``n`` and each percentile as a named column."""
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    vals = df.select(F.col(group).alias("_g"), F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull())
    # Ranges are drawn by sampling, so they are written once: both uses below then see the same ones.
    path = work_dir(spark, "ranked-values")
    (vals.repartitionByRange(parts, "_g", "_v").withColumn("_pid", F.spark_partition_id())
     .write.parquet(path))
    ranked = spark.read.schema("_g %s, _v double, _pid int" % vals.schema["_g"].dataType.simpleString()).parquet(path)

    counts = ranked.groupBy("_g", "_pid").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy("_g").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.withColumn("_offset", F.coalesce(F.sum("_c").over(before), F.lit(0)))
               .withColumn("_n", F.sum("_c").over(Window.partitionBy("_g"))))

    local = Window.partitionBy("_g", "_pid").orderBy("_v")
    ranked = (ranked.withColumn("_local", F.row_number().over(local) - 1)
              .join(offsets.select("_g", "_pid", "_offset", "_n"), ["_g", "_pid"]))
    ranked = ranked.withColumn("_rank", F.col("_offset") + F.col("_local"))

    wanted = F.lit(False)
    for p in percentiles:
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        wanted = wanted | (F.col("_rank") == F.floor(pos)) | (F.col("_rank") == F.ceil(pos))
    picked = ranked.where(wanted)

    aggs = [F.first("_n").alias("n")]
    for p, name in zip(percentiles, names):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo = F.max(F.when(F.col("_rank") == F.floor(pos), F.col("_v")))
        hi = F.max(F.when(F.col("_rank") == F.ceil(pos), F.col("_v")))
        frac = F.first(pos - F.floor(pos))
        aggs.append((lo + (hi - lo) * frac).alias(name))
    return picked.groupBy(F.col("_g").alias(group)).agg(*aggs)
