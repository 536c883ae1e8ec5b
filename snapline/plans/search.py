"""Search over the titles and bodies of issues, from an index stored once.

The index lists, for every word, the issues that have it and how often.  It is split into folders by the
word's hash and sorted by word within them, so a search reads only the entries of its own words and never
the issues' texts.  Issues are ranked by BM25: rare words count more, repeats count less and less, and
long texts need more of them.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from snapline.plans.staging import CURRENT_ROWS_SQL, current_issues
from snapline.session import apply_required_conf, work_dir
from snapline.sources.tables import warehouse_issues

DEFAULT_SEARCHES = ("crash regression", "timeout cache", "security token leak")
DEFAULT_HITS = 10
FOLDERS = 64        # of the word index
# How soon repeats of a word stop counting, and how much a text's length matters.
REPEATS, LENGTH = 1.2, 0.75


def words(text: Column) -> Column:
    """Runs of letters, marks and numbers in lower case, repeats kept; null has none."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))


def _folder(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(FOLDERS)).cast("int")


def write_search_index(current: DataFrame, root: str) -> None:
    """Store a new index of ``current`` issues (one row per id) at ``root``: words, titles and totals."""
    spark = current.sparkSession
    text = F.concat(words(F.col("title")), words(F.col("body")))
    lengths = current.select("id", "title", F.size(text).cast("long").alias("length"))
    lengths.write.parquet(os.path.join(root, "issues"))
    stored = spark.read.schema(lengths.schema).parquet(os.path.join(root, "issues"))
    stored.agg(F.count("*").alias("issues"), F.avg("length").alias("mean_length")).write.parquet(os.path.join(root, "totals"))
    # A text's repeats are counted within its row, so only distinct words are shuffled.
    entries = (current.select("id", text.alias("_words")).withColumn("length", F.size("_words").cast("long"))
               .select("id", "length", "_words", F.explode(F.array_distinct("_words")).alias("word"))
               .select(_folder(F.col("word")).alias("folder"), "word", "id", "length",
                       F.size(F.filter("_words", lambda w: w == F.col("word"))).cast("long").alias("times")))
    # Ranges split a common word over several files; sampling decides them from the words alone.
    (entries.repartitionByRange("folder", "word", "id").sortWithinPartitions("folder", "word")
     .write.partitionBy("folder").parquet(os.path.join(root, "words")))


def search_issues(spark: SparkSession, root: str, searches: Sequence[str], hits: int = DEFAULT_HITS) -> DataFrame:
    """The ``hits`` best issues for each search: search, rank, id, title and score.

    An issue needs at least one of the search's words.  Scores are rounded to six decimals; equal ones
    go to the smaller id.
    """
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(words(F.col("search")))).alias("word"))
    # As many words as were typed in; their literals prune the index's folders and row groups.
    wanted = asked.select("word", _folder(F.col("word")).alias("folder")).distinct().collect()
    entries = (spark.read.schema("word string, id long, length long, times long, folder int").parquet(os.path.join(root, "words"))
               .where(F.col("folder").isin([r.folder for r in wanted]) & F.col("word").isin([r.word for r in wanted])))
    totals = spark.read.parquet(os.path.join(root, "totals")).first()
    known = entries.groupBy("word").agg(F.count("*").alias("_known"))
    rarity = F.log(1 + (F.lit(totals.issues) - F.col("_known") + 0.5) / (F.col("_known") + 0.5))
    size = 1 - LENGTH + LENGTH * F.col("length") / F.lit(totals.mean_length)
    part = rarity * (REPEATS + 1) * F.col("times") / (F.col("times") + REPEATS * size)
    scored = (entries.join(F.broadcast(asked.join(known, "word")), "word")
              .groupBy("search", "id").agg(F.round(F.sum(part), 6).alias("score")))
    order = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= hits)
    titles = spark.read.parquet(os.path.join(root, "issues")).select("id", "title")
    return titles.join(F.broadcast(best), "id").select("search", "rank", "id", "title", "score")


def run_search_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the current issues, then answer the default searches from the index."""
    apply_required_conf(spark)
    root = work_dir(spark, "search-index")
    write_search_index(current_issues(warehouse_issues(spark, data_dir)), root)
    return search_issues(spark, root, DEFAULT_SEARCHES)


# Reference SQL (DuckDB dialect) over a view named warehouse_issues: the default searches score every text.
SEARCH_ISSUES_SQL = "WITH" + CURRENT_ROWS_SQL + """,
t AS (
  SELECT id, title, regexp_extract_all(lower(coalesce(title, '') || ' ' || coalesce(body, '')), '[\\p{L}\\p{M}\\p{N}]+') AS words
  FROM cur),
q AS (SELECT search, unnest(string_split(search, ' ')) AS word
      FROM (VALUES ('crash regression'), ('timeout cache'), ('security token leak')) s(search)),
a AS (SELECT count(*) AS issues, avg(len(words)) AS mean FROM t),
h AS (SELECT search, word, id, title, len(words) AS length, len(list_filter(words, lambda w: w = word)) AS times FROM q, t),
n AS (SELECT word, count(DISTINCT id) AS known FROM h WHERE times > 0 GROUP BY 1),
r AS (
  SELECT search, id, any_value(title) AS title,
         round(sum(ln(1 + (issues - known + 0.5) / (known + 0.5)) * 2.2 * times / (times + 0.3 + 0.9 * length / mean)), 6) AS score
  FROM h JOIN n USING (word), a WHERE times > 0 GROUP BY search, id)
SELECT search, CAST(row_number() OVER (PARTITION BY search ORDER BY score DESC, id) AS INTEGER) AS rank, id, title, score
FROM r QUALIFY rank <= 10"""
