"""Boosted trees: fold scores, early stopping, and the same model however the rows lie or the fit is cut."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from riskloom.plans import factorization
from table_dirs import odd_dir


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 3))
    y = (x[:, 0] + x[:, 1] * (x[:, 0] > 0) + 0.3 * rng.normal(size=300) > 0).astype(int)
    values = [(i, int(y[i]), i % 3, float(x[i, 0]), float(x[i, 1]), None if i % 9 == 0 else float(x[i, 2])) for i in range(300)]
    return spark.createDataFrame(values, "uid long, tag int, fold int, a double, b double, c double").cache()


def scores(fitted, rows):
    return {r["uid"]: r["probabilities"] for r in fitted.score(rows, "uid").collect()}


def test_repeated_ratings_are_examples_of_their_own(spark):
    _, labels = factorization.rating_examples(spark, odd_dir())
    ratings = spark.read.parquet(f"{odd_dir()}/user_ratings.parquet")
    assert ratings.count() > ratings.distinct().count()
    assert labels.count() == labels.select("id").distinct().count() == ratings.count()
