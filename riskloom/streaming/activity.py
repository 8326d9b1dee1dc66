"""Live per-account activity from the logs read as streams.

Both jobs are stateful streaming aggregations without a watermark: a row that
arrives late or out of order still updates its own group, and nothing is
dropped for lateness.  Progress and state are checkpointed, so a restarted
query resumes from the last committed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.sources.schemas import OPERATIONS, TRANSACTIONS
from riskloom.streaming.changelog import current_table, read_stream, start_changelog, use_rocksdb_state

DAILY_KEYS = ["uid", "split", "day"]
DAILY_VALUES = ["n", "n_success", "last_time"]
TOTAL_KEYS = ["uid", "split"]
TOTAL_VALUES = ["n", "amt_sum", "amt_max", "last_day"]


def daily_activity(ops: DataFrame) -> DataFrame:
    """Per account, split and day: rows, successful rows and the latest time.

    ``last_time`` is the greatest non-null ``time`` text in byte order; the
    same expression serves a batch DataFrame or a stream.
    """
    return ops.groupBy(*DAILY_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("success") == 1, True)).alias("n_success"),
        F.max("time").alias("last_time"),
    )


def transaction_totals(trans: DataFrame) -> DataFrame:
    """Per account and split: rows, sum and maximum of real amounts, latest day."""
    amt = F.when(~F.isnan("trans_amt"), F.col("trans_amt"))
    return trans.groupBy(*TOTAL_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(amt), F.lit(0.0)).alias("amt_sum"),
        F.max(amt).alias("amt_max"),
        F.max("day").alias("last_day"),
    )


def start_daily_activity(spark: SparkSession, source: str, table_path: str, checkpoint_path: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         rocksdb: bool = True) -> StreamingQuery:
    """Stream operation files under ``source`` into the daily activity table."""
    if rocksdb:
        use_rocksdb_state(spark)
    ops = read_stream(spark, source, OPERATIONS, max_files_per_trigger)
    return start_changelog(daily_activity(ops), table_path, checkpoint_path, available_now)


def start_transaction_totals(spark: SparkSession, source: str, table_path: str, checkpoint_path: str,
                             max_files_per_trigger: int | None = None, available_now: bool = True,
                             rocksdb: bool = True) -> StreamingQuery:
    """Stream transaction files under ``source`` into the running totals table."""
    if rocksdb:
        use_rocksdb_state(spark)
    trans = read_stream(spark, source, TRANSACTIONS, max_files_per_trigger)
    return start_changelog(transaction_totals(trans), table_path, checkpoint_path, available_now)


def daily_activity_table(spark: SparkSession, table_path: str) -> DataFrame:
    return current_table(spark, table_path, DAILY_KEYS, DAILY_VALUES)


def transaction_totals_table(spark: SparkSession, table_path: str) -> DataFrame:
    return current_table(spark, table_path, TOTAL_KEYS, TOTAL_VALUES)
