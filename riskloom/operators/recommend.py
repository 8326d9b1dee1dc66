"""Rating model as parameter tables, and the best items of every rater.

The model is a factorization machine on one rater and one item:
``mean + rater weight + item weight + <rater factors, item factors>``.  All
parameters come from alternating least squares, so they are grouped sums and
small equations per rater and per item, and stay in tables.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import ensure_checkpoint_dir, written

_SIDES = ("user", "item")
#: Most raters and items that one task compares with each other.
RATERS, ITEMS = 20_000, 5_000


@dataclass
class RatingModel:
    mean: float
    user: DataFrame     # user, w, v
    item: DataFrame     # item, w, v

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction`` to rows with ``user`` and ``item``; unknown ones have no weight and no factors."""
        u, i = (getattr(self, s).select(s, F.col("w").alias(f"w_{s}"), F.col("v").alias(f"v_{s}")) for s in _SIDES)
        joined = rows.join(u, "user", "left").join(i, "item", "left")
        product = F.aggregate(F.zip_with("v_user", "v_item", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda a, b: a + b)
        parts = [F.lit(self.mean), *[F.coalesce(c, F.lit(0.0)) for c in (F.col("w_user"), F.col("w_item"), product)]]
        return joined.withColumn("prediction", sum(parts[1:], parts[0])).select(*rows.columns, "prediction")


def fit_ratings(ratings: DataFrame, factors: int = 10, penalty: float = 0.2, shrink: float = 5.0, turns: int = 10,
                seed: int = 2018) -> RatingModel:
    """Fit the model to ``ratings`` (user, item: numbers below 2 to the 31; rating); repeated rows count each time.

    Weights are mean errors, drawn to zero as if ``shrink`` more ratings had none.
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    mean = float(ratings.agg(F.avg("rating")).first()[0] or 0.0)
    left = ratings.select("user", "item", (F.col("rating") - mean).cast("double").alias("left"))
    weights = {}
    for side in ("item", "user"):
        found = left.groupBy(side).agg((F.sum("left") / (F.count("*") + shrink)).alias("w"))
        weights[side] = written(found, "rating-weights")
        left = left.join(weights[side], side).withColumn("left", F.col("left") - F.col("w")).drop("w")
    als = ALS(rank=factors, maxIter=turns, regParam=penalty, userCol="user", itemCol="item", ratingCol="left", seed=seed)
    model = als.fit(written(left, "rating-errors"))

    def parameters(side: str, found: DataFrame) -> DataFrame:
        v = found.select(F.col("id").cast("long").alias(side), F.col("features").alias("v"))
        return written(weights[side].withColumn(side, F.col(side).cast("long")).join(v, side), "rating-parameters")

    return RatingModel(mean, parameters("user", model.userFactors), parameters("item", model.itemFactors))


def top_items(users: DataFrame, items: DataFrame, rated: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best items that each rater has not rated: user, rank, item, score.

    ``users`` has user, w and v, and ``items`` item, w and v; the score is the
    sum of both weights and the product of the factors v, ties going to the
    smaller item.  ``rated`` has user and item.  Blocks of raters meet blocks of
    items, and each block hands on ``k`` items per rater.
    """
    parts, blocks = (-(-df.count() // size) or 1 for df, size in ((users, RATERS), (items, ITEMS)))
    known = rated.groupBy("user").agg(F.collect_set("item").alias("rated"))  # no longer than the list of items
    # Of one type on both sides: equal numbers of different types are dealt to different tasks.
    part, block = (F.pmod(F.xxhash64(side), F.lit(n)).cast("int").alias(name)
                   for side, n, name in (("user", parts, "part"), ("item", blocks, "block")))
    left = users.join(known, "user", "left").select("user", "w", "v", "rated", part,
                                                    F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    right = items.select("item", "w", "v", block, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))

    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        return np.array(column.to_pylist(), float)

    def best(raters: pa.Table, items: pa.Table) -> pa.Table:
        items = items.sort_by("item")
        number, weight, factors = items["item"].to_numpy(), items["w"].to_numpy(), matrix(items["v"])
        names, out = ["user", "item", "score"], []
        for chunk in raters.to_batches(max_chunksize=500) if len(number) else []:
            score = chunk["w"].to_numpy()[:, None] + weight + matrix(chunk["v"]) @ factors.T
            row, seen = pc.list_parent_indices(chunk["rated"]).to_numpy(), pc.list_flatten(chunk["rated"]).to_numpy()
            place = np.searchsorted(number, seen).clip(max=len(number) - 1)
            here = number[place] == seen
            score[row[here], place[here]] = -np.inf
            np.fmax(score, -np.inf, out=score)
            # All scores that reach the k-th best of their rater, so that ties are settled by item.
            least = np.partition(score, -min(k, len(number)), axis=1)[:, -min(k, len(number)), None]
            row, place = np.nonzero((score >= least) & (score > -np.inf))
            order = np.lexsort((place, -score[row, place], row))
            row, place = row[order], place[order]
            first = np.arange(len(row)) - np.searchsorted(row, row) < k
            row, place = row[first], place[first]
            out.append(pa.table([chunk["user"].take(pa.array(row)).cast("int64"), pa.array(number[place].astype(np.int64)),
                                 pa.array(score[row, place])], names=names))
        return pa.concat_tables(out) if out else pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names=names)

    found = left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInArrow(
        best, "user long, item long, score double")
    place = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), F.asc("item")))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("user", "rank", "item", "score")


def ranking_quality(lists: DataFrame, liked: DataFrame, k: int = 10) -> DataFrame:
    """How well ``lists`` (user, rank, item) find the distinct pairs ``liked`` (user, item): one row.

    Raters with a liked pair count: raters, hits, recall and ndcg, the last two as means over raters.
    """
    gain = 1 / F.log2(F.col("rank") + 1)
    ideal = F.aggregate(F.sequence(F.lit(1), F.least(F.col("n"), F.lit(k)).cast("int")), F.lit(0.0),
                        lambda total, rank: total + 1 / F.log2(rank + 1))
    per_user = (liked.join(lists, ["user", "item"], "left").groupBy("user")
                .agg(F.count("*").alias("n"), F.count("rank").alias("found"), F.coalesce(F.sum(gain), F.lit(0.0)).alias("gain")))
    return per_user.agg(F.count("*").alias("raters"), F.coalesce(F.sum("found"), F.lit(0)).alias("hits"),
                        F.avg(F.col("found") / F.col("n")).alias("recall"), F.avg(F.col("gain") / ideal).alias("ndcg"))
