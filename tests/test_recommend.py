"""Recommendations against a full ranking of all pairs, on small made-up ratings."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import recommend
from riskloom.plans import factorization
from table_dirs import small_dir


def test_best_items_equal_a_full_ranking(spark, monkeypatch):
    monkeypatch.setattr(recommend, "RATERS", 7)
    monkeypatch.setattr(recommend, "ITEMS", 5)
    draw = np.random.default_rng(4)
    user, item = draw.integers(-2, 3, (20, 3)).astype(float), draw.integers(-2, 3, (17, 3)).astype(float)
    weight = draw.integers(0, 3, 17).astype(float)  # small whole numbers, so that many scores tie
    rated = {(0, i) for i in range(17)} | {(1, i) for i in range(12)} | {(int(u), int(i)) for u, i in draw.integers(2, 17, (40, 2))}
    users = spark.createDataFrame([(i, 0.5, v.tolist()) for i, v in enumerate(user)], "user long, w double, v array<double>")
    items = spark.createDataFrame([(i, float(weight[i]), v.tolist()) for i, v in enumerate(item)], "item long, w double, v array<double>")
    found = recommend.top_items(users, items, spark.createDataFrame(sorted(rated) * 2, "user long, item long"), 6)
    expected = set()
    for u in range(20):
        scores = sorted((-(0.5 + weight[i] + user[u] @ item[i]), i) for i in range(17) if (u, i) not in rated)
        expected |= {(u, rank, i, -s) for rank, (s, i) in enumerate(scores[:6], 1)}
    assert {tuple(r) for r in found.collect()} == expected


@pytest.fixture
def many_tasks(spark):
    """Small shuffles keep all their tasks, as those of large tables do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_blocks_meet_when_spread_over_many_tasks(spark, monkeypatch, many_tasks):
    monkeypatch.setattr(recommend, "RATERS", 7)
    monkeypatch.setattr(recommend, "ITEMS", 2)  # so small that some blocks of items are empty
    users = spark.createDataFrame([(u, 0.0, [1.0]) for u in range(40)], "user long, w double, v array<double>")
    items = spark.createDataFrame([(i, float(i), [0.0]) for i in range(9)], "item long, w double, v array<double>")
    rated = spark.createDataFrame([(u, 8) for u in range(0, 40, 2)], "user long, item long")
    found = {(r["user"], r["rank"], r["item"]) for r in recommend.top_items(users, items, rated, 2).collect()}
    assert found == {(u, rank, 8 - rank + u % 2) for u in range(40) for rank in (1, 2)}


def test_a_large_block_is_ranked_with_ties_and_unknown_items(spark):
    items = spark.range(3000).select(F.col("id").alias("item"), (F.col("id") % 7).cast("double").alias("w"), F.array(F.lit(0.0)).alias("v"))
    users = spark.range(1200).select(F.col("id").alias("user"), F.lit(0.0).alias("w"), F.array(F.lit(1.0)).alias("v"))
    rated = spark.createDataFrame([(u, i) for u in range(0, 1200, 3) for i in (6, 20, 5000)], "user long, item long")
    found = {(r["user"], r["rank"], r["item"]) for r in recommend.top_items(users, items, rated, 3).collect()}
    assert found == {(u, rank, i) for u in range(1200) for rank, i in enumerate((6, 13, 20) if u % 3 else (13, 27, 34), 1)}


def test_quality_of_lists(spark):
    lists = spark.createDataFrame([(1, 1, 7), (1, 2, 8), (1, 3, 9), (2, 1, 7)], "user long, rank int, item long")
    liked = spark.createDataFrame([(1, 8), (1, 5), (2, 6), (3, 7)], "user long, item long")
    [row] = recommend.ranking_quality(lists, liked).collect()
    assert tuple(row) == (3, 1, pytest.approx(1 / 6), pytest.approx(1 / np.log2(3) / (1 + 1 / np.log2(3)) / 3))
    assert tuple(recommend.ranking_quality(lists, liked.limit(0)).first()) == (0, 0, None, None)


def test_rating_model_beats_the_mean_and_recommends_unrated_items(spark):
    coded, model = factorization._rating_model(spark, small_dir())
    test = model.predict(coded.where("split = 'test'")).agg(
        F.avg(F.pow(F.col("prediction") - F.col("rating"), 2)), F.avg(F.pow(F.col("rating") - model.mean, 2))).first()
    assert test[0] < test[1]
    lists = factorization._recommended(coded, model).toPandas()
    rated = {(r.user_id, r.item_id) for r in coded.where("split = 'base'").select("user_id", "item_id").collect()}
    assert not rated & set(zip(lists.user_id, lists.item_id)) and not lists.duplicated(["user_id", "item_id"]).any()
    assert (lists.sort_values("rank").groupby("user_id").prediction.diff().dropna() <= 1e-9).all()
    assert lists.groupby("user_id").size().eq(10).all() and set(lists.user_id) == {u for u, _ in rated}


def test_most_rated_items_find_liked_ones_over_many_tasks(spark, many_tasks):
    quality = {r["recommender"]: r for r in factorization.recommendation_quality(spark, small_dir()).collect()}
    ratings = spark.read.parquet(f"{small_dir()}/user_ratings.parquet").toPandas()
    base = ratings[ratings.split == "base"][["user_id", "item_id"]].drop_duplicates()
    order = sorted(base.item_id.value_counts().items(), key=lambda n: (-n[1], n[0]))
    rated = base.groupby("user_id").item_id.agg(set)
    liked = ratings[(ratings.split == "test") & (ratings.rating >= 4) & ratings.user_id.isin(rated.index)]
    hits = sum(len({i for i, _ in [n for n in order if n[0] not in rated[user]][:10]} & set(items))
               for user, items in liked.groupby("user_id").item_id)
    assert (quality["popular"]["raters"], quality["popular"]["hits"]) == (liked.user_id.nunique(), hits)
    assert quality["model"]["raters"] == liked.user_id.nunique()
