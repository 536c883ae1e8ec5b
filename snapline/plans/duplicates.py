"""Issues of one repository whose texts are so alike that one probably reports the other again.

An exact set-similarity join: every pair at or above the threshold is found, without comparing all
issues of a repository.  Each issue's words are ordered from the rarest to the most common.  Two sets
that are alike enough must share a word near the front of both, so only the front words join, on
(repository, word), which also splits a large repository over many tasks.  Each word brings a bitmap of
its issue's words along: lengths and bitmaps rule out nearly all pairs within the join, and word positions
most of the others before any whole text is compared.  Issues with the same words take part as one and
are paired off at the end.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from snapline.operators.sinks import stored
from snapline.plans.staging import CURRENT_ROWS_SQL, current_issues
from snapline.session import apply_required_conf
from snapline.sources.tables import warehouse_issues

DEFAULT_THRESHOLD = 0.5

# Columns of 64 bits each that hold the bitmap of a word set.  Together they tell sets of up to about 350 words apart.
MARKS = [f"_m{i}" for i in range(8)]


def word_set(*texts: str) -> Column:
    """The distinct lower-cased pieces between white space in the text columns; null counts as empty."""
    return F.array_distinct(F.filter(F.split(F.lower(F.concat_ws(" ", *texts)), r"\s+"), lambda w: w != ""))


def find_duplicate_issues(current: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Pairs of ``current`` issues (one row per id) of a repository with a word-set similarity of ``threshold`` or more.

    Similarity is the number of shared words divided by the number of words that either has.  Issues
    without words are in no pair.  Returns repository_url, id, duplicate_id (the larger) and similarity.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    issues = (current.select("repository_url", "id", word_set("title", "body").alias("words"))
              .where(F.size("words") > 0)
              .select("repository_url", "id", "words", F.sha2(F.array_join(F.array_sort("words"), " "), 256).alias("_text")))
    issues = stored(issues, "issue-words")
    members = issues.groupBy("repository_url", "_text").agg(F.min("id").alias("set_id"))
    members = stored(issues.drop("words").join(members, ["repository_url", "_text"]).select("repository_url", "id", "set_id"), "equal-issues")
    sets = issues.join(members.where("id = set_id").select("id"), "id", "left_semi").select("repository_url", "id", "words")

    alike = _similar_sets(sets, threshold)
    left = members.select(F.col("set_id").alias("a"), F.col("id").alias("_x"))
    right = members.select("repository_url", F.col("set_id").alias("b"), F.col("id").alias("_y"))
    across = alike.join(left, "a").join(right, "b").select("repository_url", "_x", "_y", "similarity")
    same = (left.join(right, F.col("a") == F.col("b")).where("_x < _y")
            .select("repository_url", "_x", "_y", F.lit(1.0).alias("similarity")))
    return across.union(same).select("repository_url", F.least("_x", "_y").alias("id"),
                                     F.greatest("_x", "_y").alias("duplicate_id"), "similarity")


def _front(share: float) -> Column:
    """Words at the front of a set of ``n`` of which one must be shared if ``share`` of the set is."""
    return F.col("n") - F.ceil(F.col("n") * share - 1e-9) + 1


def _marks(words: str) -> list[Column]:
    """A bitmap of the hashed words in the array column ``words``: each word sets one of its places.

    Two bitmaps differ in no more places than there are words that only one of the two sets has.
    """
    places = F.transform(words, lambda word: F.pmod(word, F.lit(64 * len(MARKS))).cast("int"))
    one = F.lit(1).cast("long")
    return [F.aggregate(F.filter(places, lambda place: F.floor(place / 64) == i), F.lit(0).cast("long"),
                        lambda marks, place: marks.bitwiseOR(F.call_function("shiftleft", one, place % 64))).alias(name)
            for i, name in enumerate(MARKS)]


def _similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of different word sets (repository_url, id, words) with their similarity."""
    # A word of a repository stands as one hash; if two ever have the same, more pairs are compared, none is lost.
    words = (sets.select("repository_url", "id", F.explode("words").alias("word"))
             .select("id", F.xxhash64("repository_url", "word").alias("word")))
    known = words.groupBy("word").agg(F.count("*").alias("_known"))
    order = F.array_sort(F.collect_list(F.struct("_known", "word")))
    ordered = (words.join(known, "word").groupBy("id").agg(order.alias("_order"))
               .select("id", F.size("_order").alias("n"), "_order", *_marks("_order.word")))
    # A word that no other set has can join nothing, but keeps its place in the order.
    front = stored(ordered.select("id", "n", *MARKS, F.posexplode(F.slice("_order", 1, _front(threshold).cast("int"))).alias("_at", "_word"))
                   .where("_word._known > 1")
                   .select("id", "n", *MARKS, "_word.word", (F.col("_at") + 1).alias("_at")), "rare-words")

    # ``a`` is the smaller set (by size, then id); the share of it that must be known again is larger.
    a = front.where(F.col("_at") <= _front(2 * threshold / (1 + threshold))).select(
        "word", F.col("id").alias("a"), F.col("n").alias("na"), F.col("_at").alias("ia"), *[F.col(m).alias("a" + m) for m in MARKS])
    b = front.select("word", F.col("id").alias("b"), F.col("n").alias("nb"), F.col("_at").alias("ib"), *[F.col(m).alias("b" + m) for m in MARKS])
    smaller = (F.col("na") < F.col("nb")) | ((F.col("na") == F.col("nb")) & (F.col("a") < F.col("b")))
    needed = F.ceil((F.col("na") + F.col("nb")) * (threshold / (1 + threshold)) - 1e-9)
    differing = reduce(add, [F.bit_count(F.col("a" + m).bitwiseXOR(F.col("b" + m))) for m in MARKS])
    # Checked within the join, so that only pairs that are probably alike are shuffled.
    pairs = (a.join(b, "word")
             .where(smaller & (F.col("na") >= F.col("nb") * threshold - 1e-9) & (differing <= F.col("na") + F.col("nb") - 2 * needed))
             .groupBy("a", "b", "na", "nb").agg(F.count("*").alias("_shared"), F.max("ia").alias("_ia"), F.max("ib").alias("_ib")))
    # Words shared beyond the last common front word stand behind it in both sets.
    possible = F.col("_shared") + F.least(F.col("na") - F.col("_ia"), F.col("nb") - F.col("_ib"))
    texts = sets.select("repository_url", "id", "words")
    both = F.size(F.array_intersect("_wa", "_wb"))
    return (pairs.where(possible >= needed).select("a", "b", "na", "nb")
            .join(texts.withColumnsRenamed({"repository_url": "_ra", "id": "a", "words": "_wa"}), "a")
            .join(texts.withColumnsRenamed({"repository_url": "_rb", "id": "b", "words": "_wb"}), "b")
            .where("_ra = _rb")
            .withColumn("similarity", both / (F.col("na") + F.col("nb") - both))
            .where(F.col("similarity") >= threshold).select("a", "b", "similarity"))


def run_find_duplicate_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of current issues, pull requests included, at the default threshold."""
    apply_required_conf(spark)
    return find_duplicate_issues(current_issues(warehouse_issues(spark, data_dir)))


# Reference SQL (DuckDB dialect) over a view named warehouse_issues: all pairs of a repository are compared.
FIND_DUPLICATE_ISSUES_SQL = "WITH" + CURRENT_ROWS_SQL + """,
w AS (
  SELECT repository_url, id, list_distinct(list_filter(
    regexp_split_to_array(lower(coalesce(title, '') || ' ' || coalesce(body, '')), '\\s+'), lambda x: x <> '')) AS words
  FROM cur),
p AS (
  SELECT a.repository_url, a.id, b.id AS duplicate_id, len(list_intersect(a.words, b.words)) AS shared,
         len(a.words) + len(b.words) AS total
  FROM w a JOIN w b ON a.repository_url = b.repository_url AND a.id < b.id
  WHERE 2 * len(a.words) >= len(b.words) AND 2 * len(b.words) >= len(a.words) AND len(a.words) > 0 AND len(b.words) > 0)
SELECT repository_url, id, duplicate_id, CAST(shared AS DOUBLE) / (total - shared) AS similarity
FROM p WHERE shared >= 0.5 * (total - shared)"""
