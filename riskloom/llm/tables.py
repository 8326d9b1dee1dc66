"""Readers, intermediate tables and broadcasts shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import written
from riskloom.sources.tables import table_path


def read_columns(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of a table below ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name)).select(*columns)


#: Rows of one number each that are safe to send to every executor.
MOST_SENT = 1_000_000


#: Names a row of a table that ``keyed`` returns.
ROW_KEY = "_row_key"


def keyed(docs: DataFrame) -> DataFrame:
    """Add ``_row_key``, a number of each row's own, in the order of doc_id.

    That is the doc_id itself if all rows have one and none is repeated.
    Otherwise rows are sorted and numbered, those without a doc_id last, and
    written, so that each keeps its number however often the table is read.
    """
    own = docs.withColumn(ROW_KEY, F.col("doc_id").cast("long"))
    if not own.groupBy(ROW_KEY).count().where(f"count > 1 or {ROW_KEY} is null").head(1):
        return own
    order = [F.asc_nulls_last("doc_id"), F.asc(ROW_KEY)]  # the second spreads rows with one doc_id, or none, over tasks
    numbered = (docs.withColumn(ROW_KEY, F.monotonically_increasing_id()).repartitionByRange(*order)
                .sortWithinPartitions(*order).withColumn(ROW_KEY, F.monotonically_increasing_id()))
    return written(numbered, "keyed-rows")


def without(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows of ``docs`` that ``rejected`` does not return, with all columns.

    ``rejected`` gets the rows with a doc_id of their own each, so a decision
    holds for its row alone, also where ids are missing or repeated.
    """
    rows = keyed(docs)
    judged = rows.withColumn("doc_id", F.col(ROW_KEY)).drop(ROW_KEY)
    keys = written(rejected(judged).select(F.col("doc_id").alias(ROW_KEY)).distinct(), "rejected")
    if keys.count() <= MOST_SENT:
        keys = F.broadcast(keys)
    return rows.join(keys, ROW_KEY, "left_anti").select(*docs.columns)
