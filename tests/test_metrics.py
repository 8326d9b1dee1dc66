"""Ranking metrics and ordered operators against brute force on small made-up scores."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from riskloom.operators import metrics


def _rows():
    # Made-up scored rows with tied scores across classes and a repeated score within a class.
    scores = [0.9, 0.8, 0.8, 0.7, 0.7, 0.7, 0.5, 0.4, 0.4, 0.2, 0.1, 0.1]
    labels = [1, 1, 0, 1, 0, 0, 1, 0, 0, 1, 0, 0]
    return [(i + 1, s, y) for i, (s, y) in enumerate(zip(scores, labels))]


def test_roc_auc_equals_pair_count(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "uid long, score double, label int")
    pos = [s for _, s, y in rows if y == 1]
    neg = [s for _, s, y in rows if y == 0]
    pairs = [1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg)]
    assert metrics.auc_value(df) == pytest.approx(sum(pairs) / len(pairs))


def test_roc_points_and_tpr_at_fpr(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "uid long, score double, label int")
    pts = metrics.roc_points(df).orderBy(F.desc("score"), "uid").collect()
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    n_pos = sum(r[2] for r in rows)
    n_neg = len(rows) - n_pos
    cp = cn = 0
    expect = []
    for uid, _, y in ordered:
        cp += y
        cn += 1 - y
        expect.append((uid, cp, cn, cp / n_pos, cn / n_neg))
    assert [(r["uid"], r["cum_pos"], r["cum_neg"]) for r in pts] == [e[:3] for e in expect]
    targets = (0.001, 0.2, 0.5)
    got = {r["target"]: r["tpr"] for r in metrics.tpr_at_fpr(metrics.roc_points(df), targets).collect()}
    for t in targets:
        best = min(range(len(expect)), key=lambda i: (abs(expect[i][4] - t), i))
        assert got[t] == pytest.approx(expect[best][3])


def test_metric_is_null_when_a_class_is_missing(spark):
    df = spark.createDataFrame([(1, 0.3, 1), (2, 0.6, 1)], "uid long, score double, label int")
    assert metrics.weighted_tpr(metrics.roc_points(df)).first()["weighted_tpr"] is None
    assert metrics.auc_value(df) is None


def test_sign_and_threshold_accuracy(spark):
    df = spark.createDataFrame([(0.7, 1, 1), (-0.2, 0, -1), (0.0, 1, 1), (0.4, 0, -1)],
                               "score double, label int, y int")
    assert metrics.sign_accuracy(df, "score", "y").first()["sign_accuracy"] == pytest.approx(2.5 / 4)
    acc = metrics.threshold_accuracy(df.withColumn("p", (F.col("score") + 1) / 2), "p", "label").first()
    assert acc["accuracy"] == pytest.approx(0.75)
