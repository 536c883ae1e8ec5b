"""Held-out accuracy and odd rows of the learned operators, on made-up texts."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from snapline.llm.gru import ByteTagger
from snapline.llm.language import detect_language
from snapline.llm.quality import HELD_OUT, document_stats, isotonic, keep_good, train_quality
from snapline.llm.toxicity import score_toxicity
from tests.llm.rows import docs, prose

ODD = [(9001, None), (9002, ""), (9003, "?!"), (None, "some words here"), (9004, "w1 " * 60_000), (1, "w1 w2"), (1, "w1 w2")]


def held_out(doc, folds=5, fold=0):
    return doc is not None and zlib.crc32(str(doc).encode()) % folds == fold


def syllables(kind, words, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(kind) for _ in range(rng.randint(1, 4))) for _ in range(words))


def test_quality_separates_shouting_from_prose(spark):
    rows = [(i, prose(80, i) + "." if i % 3 else prose(80, i).upper().replace(" ", "!! ")) for i in range(1, 300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0) if i % 7 else None) for i, _ in rows] + [(5000, 1), (None, 1)],
                                   "doc_id long, quality int")
    kept = keep_good(docs(spark, rows + ODD), labels)
    assert kept.columns == docs(spark, []).columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert np.mean([(i in ids) == (i % 3 > 0) for i, _ in rows if held_out(i)]) >= 0.95


def test_quality_without_labels_or_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert keep_good(docs(spark, ODD), labels).count() == len(ODD)
    assert keep_good(docs(spark, []), labels).collect() == []
    stats = document_stats(docs(spark, ODD))
    assert train_quality(stats, labels).score(pa.array([[0.0] * 20], pa.list_(pa.float32())))[0] == 0.5
    assert {r.doc_id for r in stats.filter(f"part = {HELD_OUT}").collect()} == {d for d, _ in ODD if held_out(d)}


def test_isotonic_pools_violators():
    assert isotonic(np.array([0, 0.5, 0.3, 1]), np.array([1, 1, 3, 1])).tolist() == [0, 0.35, 0.35, 1]


def test_toxicity_knows_misspellings(spark):
    """The insults are made up; the misspelt one is in no labelled text."""
    rng = random.Random(1)
    rows = []
    for i in range(1, 500):
        words = prose(40, i).split()
        if i % 2:
            words[rng.randrange(40)] = words[rng.randrange(40)] = rng.choice(["grobnik", "zwarfel"])
        rows.append((i, " ".join(words)))
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows] + [(1, None)], "doc_id long, toxic int")
    new = [(9100, prose(40, 9100)), (9101, prose(38, 9101) + " grobnnik grobnik's")]
    out = score_toxicity(docs(spark, rows + ODD + new), labels).collect()
    scores = {r.doc.doc_id: r.score for r in out}
    assert len(out) == len(rows + ODD + new) and all(0 <= r.score <= 1 for r in out)
    assert np.mean([(scores[i] >= 0.5) == i % 2 for i, _ in rows if held_out(i)]) >= 0.95
    assert scores[9101] > 0.5 > scores[9100]
    assert all(r.held_out == held_out(r.doc.doc_id) for r in out)


def test_toxicity_without_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in score_toxicity(docs(spark, ODD), labels).collect()} == {0.5}
    assert score_toxicity(docs(spark, []), labels).collect() == []


def test_language_of_held_out_documents(spark):
    kinds = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ei"], "cc": ["été", "oi", "ñe"]}
    rows = [(i, syllables(list(kinds.values())[i % 3], 30, i), list(kinds)[i % 3]) for i in range(240)]
    odd = [(d, t, None) for d, t in ODD] + [(9200, "123 456", "aa"), (9201, "ungeischung " * 9000, None)]
    out = detect_language(docs(spark, rows + odd), steps=60).collect()
    found = {r.doc.doc_id: r.lang_pred for r in out}
    assert len(out) == len(rows + odd)
    assert np.mean([found[i] == lang for i, _, lang in rows if held_out(i, 4, 2)]) >= 0.95
    assert [found[i] for i in (9001, 9002, 9003, 9200, 9201)] == ["und"] * 4 + ["bb"]


def test_language_without_examples(spark):
    assert {r.lang_pred for r in detect_language(docs(spark, ODD)).collect()} == {"und"}
    assert detect_language(docs(spark, [])).collect() == []


@pytest.mark.parametrize("part", ["inf", "stateb", "out"])
def test_network_gradients(part):
    rng = np.random.default_rng(1)
    net = ByteTagger(3, hidden=4)
    net.parts = {k: v.astype(float) for k, v in net.parts.items()}
    data, lengths, targets = rng.integers(1, 255, (5, 6)), np.array([6, 3, 1, 5, 2]), rng.dirichlet(np.ones(3), 5)

    def loss():
        inside = (np.arange(6) < lengths[:, None]).T
        return -(targets[None] * np.log(net.probabilities(data, lengths))).sum(axis=2)[inside].mean()

    found = net.gradients(data, lengths, targets)[part]
    at = np.unravel_index(np.abs(found).argmax(), found.shape)
    net.parts[part][at] += 1e-3
    up = loss()
    net.parts[part][at] -= 2e-3
    assert found[at] == pytest.approx((up - loss()) / 2e-3, rel=1e-3)
