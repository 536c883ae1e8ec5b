"""Suggest labels for unlabelled issues from labelled issues' titles and bodies.

A Bernoulli naive Bayes model per repository, built and applied entirely
with DataFrame aggregations and joins:

* each current issue becomes its set of distinct word tokens (title and body,
  lower-cased, letters and digits, two characters or more);
* training counts, per repository, how many labelled issues carry each label
  (``n_label``) and how many of those contain each token (``n_label_token``);
* an unlabelled issue's tokens are joined to those counts on (repository,
  token), so a label is scored only against the issues that share evidence
  with it:

      score = log(n_label / n_repo) + sum_tokens log(n_label_token + 1)
              - tokens * log(n_label + 2)

  which is the smoothed log-likelihood of the issue's tokens under the
  label, up to a term that is equal for every label.

The joins are on (repository, token), so no task holds a whole repository,
and the per-issue ranking runs over that issue's candidate labels only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from snapline.functions.json import json_array_elements
from snapline.plans.repo_reports import current_from_dir

_LABEL = T.StructType([T.StructField("name", T.StringType())])

TOKEN_PATTERN = r"[^\p{L}\p{N}]+"
MIN_TOKEN_LENGTH = 2


def issue_tokens(issues: DataFrame) -> Column:
    text = F.lower(F.concat_ws(" ", F.col("title"), F.col("body")))
    return F.array_distinct(F.filter(F.split(text, TOKEN_PATTERN),
                                     lambda t: F.length(t) >= MIN_TOKEN_LENGTH))


def label_names(issues: DataFrame) -> Column:
    return F.array_distinct(F.filter(F.transform(json_array_elements("labels", _LABEL),
                                                 lambda x: x["name"]),
                                     lambda n: n.isNotNull()))


def train(labelled: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(n_repo, n_label, n_label_token) count tables from labelled issues."""
    docs = labelled.select("repository_url", issue_tokens(labelled).alias("tokens"),
                           label_names(labelled).alias("labels"))
    n_repo = docs.groupBy("repository_url").agg(F.count(F.lit(1)).alias("n_repo"))
    per_label = docs.select("repository_url", "tokens", F.explode("labels").alias("label_name"))
    n_label = per_label.groupBy("repository_url", "label_name").agg(
        F.count(F.lit(1)).alias("n_label"))
    n_label_token = (per_label.select("repository_url", "label_name",
                                      F.explode("tokens").alias("token"))
                     .groupBy("repository_url", "token", "label_name")
                     .agg(F.count(F.lit(1)).alias("n_label_token")))
    return n_repo, n_label, n_label_token


def score(unlabelled: DataFrame, model: tuple[DataFrame, DataFrame, DataFrame],
          top_k: int = 3) -> DataFrame:
    """The ``top_k`` labels per unlabelled issue by naive Bayes score."""
    n_repo, n_label, n_label_token = model
    docs = unlabelled.select("id", "repository_url", issue_tokens(unlabelled).alias("tokens"))
    lengths = docs.select("id", F.size("tokens").alias("n_tokens"))
    tokens = docs.select("id", "repository_url", F.explode("tokens").alias("token"))
    evidence = (tokens.join(n_label_token, ["repository_url", "token"])
                .groupBy("id", "repository_url", "label_name")
                .agg(F.sum(F.log1p(F.col("n_label_token").cast("double"))).alias("_evidence")))
    scored = (evidence.join(n_label, ["repository_url", "label_name"])
              .join(n_repo, "repository_url").join(lengths, "id")
              .withColumn("score", F.log(F.col("n_label") / F.col("n_repo")) + F.col("_evidence")
                          - F.col("n_tokens") * F.log(F.col("n_label") + F.lit(2.0))))
    w = Window.partitionBy("id").orderBy(F.col("score").desc(), F.col("label_name"))
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_k)
            .select("id", "repository_url", F.col("rank").cast("int").alias("rank"),
                    "label_name", "score"))


def suggest_issue_labels(current: DataFrame, top_k: int = 3) -> DataFrame:
    """Label suggestions for current issues without labels, learned from labelled ones."""
    has_labels = F.size(label_names(current)) > 0
    labelled = current.where(has_labels)
    unlabelled = current.where(~F.coalesce(has_labels, F.lit(False)))
    return score(unlabelled, train(labelled), top_k)


def run_suggest_issue_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return suggest_issue_labels(current_from_dir(spark, data_dir))
