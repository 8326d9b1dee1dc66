"""Loading the project's tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.tables import read_table


def operations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "operations")


def transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "transactions")


def tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tags")


def score_template(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "score_template")


def user_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_ratings")


def health_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "health_records")


def stacked_logs(spark: SparkSession, base_dir: str, columns=("uid", "day", "time", "split")) -> DataFrame:
    """Both logs' rows under a ``log`` column ('op' or 'trans'), projected to ``columns``."""
    ops = operations(spark, base_dir).select(F.lit("op").alias("log"), *columns)
    trans = transactions(spark, base_dir).select(F.lit("trans").alias("log"), *columns)
    return ops.unionByName(trans)


def spine_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct accounts of the labels and the score template."""
    return tags(spark, base_dir).select("uid").unionByName(
        score_template(spark, base_dir).select("uid")).distinct()
