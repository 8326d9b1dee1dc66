"""Splitting jobs over the labelled accounts and the numeric records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import splits
from riskloom.plans import inputs

SEED = 2018


def holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded 10% holdout of labelled accounts."""
    return splits.holdout_split(inputs.tags(spark, base_dir), "uid", 0.1, SEED)


HOLDOUT_SPLIT_SQL = """
SELECT uid, tag, row_number() OVER (ORDER BY md5('2018:' || uid), uid) <= ceil(count(*) OVER () * 0.1)
  AS is_holdout FROM tags
"""


def stratified_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five seeded folds of labelled accounts keeping the class ratio."""
    return splits.stratified_folds(inputs.tags(spark, base_dir), "uid", "tag", 5, SEED)


STRATIFIED_FOLDS_SQL = """
SELECT uid, tag, CAST((row_number() OVER (PARTITION BY tag ORDER BY md5('2018:' || uid), uid) - 1) % 5 AS INTEGER)
  AS fold FROM tags
"""


def shuffled_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Epochs 0-2 of seeded mini-batches of 100 train records."""
    train = inputs.health_records(spark, base_dir).where("split = 'train'")
    return splits.shuffled_batches(train, "record_id", (0, 1, 2), 100, SEED)


SHUFFLED_BATCHES_SQL = """
SELECT record_id, epoch, CAST(floor((row_number() OVER (PARTITION BY epoch
  ORDER BY md5('2018:' || epoch || ':' || record_id), record_id) - 1) / 100) AS INTEGER) AS batch
FROM health_records, (SELECT unnest([0, 1, 2]) AS epoch) e WHERE split = 'train'
"""
