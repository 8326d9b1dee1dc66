"""Incremental jobs: logs read as streams, and a feature table merged day by day.

Each job writes its table and checkpoints below a new folder of the shared
storage root (``spark.checkpoint.dir``) unless given its own folders, runs
until the input present now is consumed, and returns the current table read
back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans import inputs
from riskloom.plans.ingest import _EPOCH_SQL, _VALID_LOG_SQL
from riskloom.session import fresh_dir
from riskloom.sources.tables import table_path
from riskloom.streaming import activity, devices, gaps, upsert


def streaming_daily_activity(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Per account, split and day: operation count, successes and latest time, kept by a stream."""
    work = work_dir or fresh_dir(spark, "daily-activity")
    query = activity.start_daily_activity(spark, table_path(base_dir, "operations"), f"{work}/table",
                                          f"{work}/checkpoint", max_files_per_trigger)
    query.awaitTermination()
    return activity.daily_activity_table(spark, f"{work}/table")


def streaming_transaction_totals(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Per account and split: payment count, amount sum and maximum, latest day, kept by a stream."""
    work = work_dir or fresh_dir(spark, "transaction-totals")
    query = activity.start_transaction_totals(spark, table_path(base_dir, "transactions"), f"{work}/table",
                                              f"{work}/checkpoint", max_files_per_trigger)
    query.awaitTermination()
    return activity.transaction_totals_table(spark, f"{work}/table")


def feature_table_upsert(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-account operation features merged one (split, day) batch at a time, in day order."""
    root = work_dir or fresh_dir(spark, "feature-table")
    upsert.merge_all(spark, root, inputs.operations(spark, base_dir))
    return upsert.feature_table(spark, root)


def feature_table_upsert_transactions(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-account features of operations and payments, both logs merged one (split, day) batch at a time."""
    root = work_dir or fresh_dir(spark, "account-features")
    return upsert.merge_all(spark, root, inputs.operations(spark, base_dir), inputs.transactions(spark, base_dir))


def streaming_event_gaps(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Seconds since the previous and to the next event of the same account and log, kept by a stream."""
    work = work_dir or fresh_dir(spark, "event-gaps")
    query = gaps.start_event_gaps(spark, table_path(base_dir, "operations"), table_path(base_dir, "transactions"),
                                  f"{work}/table", f"{work}/checkpoint", max_files_per_trigger)
    query.awaitTermination()
    return gaps.event_gaps_table(spark, f"{work}/table")


def streaming_shared_devices(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Devices that more than one account has used, with the time of the second, kept by a stream."""
    work = work_dir or fresh_dir(spark, "shared-devices")
    query = devices.start_shared_devices(spark, table_path(base_dir, "operations"), table_path(base_dir, "transactions"),
                                         f"{work}/table", f"{work}/checkpoint", max_files_per_trigger)
    query.awaitTermination()
    return devices.shared_devices_table(spark, f"{work}/table")


STREAMING_SHARED_DEVICES_SQL = f"""
WITH e AS (SELECT device_code1, uid, {_EPOCH_SQL} AS t FROM operations {_VALID_LOG_SQL}
           UNION ALL SELECT device_code1, uid, {_EPOCH_SQL} FROM transactions {_VALID_LOG_SQL}),
f AS (SELECT device_code1, uid, min(t) AS t FROM e WHERE trim(device_code1) <> '' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY device_code1 ORDER BY t, uid) AS k FROM f)
SELECT device_code1, count(*) AS accounts, min(t) FILTER (WHERE k = 2) AS shared_at
FROM r GROUP BY device_code1 HAVING count(*) > 1
"""

STREAMING_DAILY_ACTIVITY_SQL = """
SELECT uid, split, day, count(*) AS n, count(*) FILTER (WHERE success = 1) AS n_success,
  max(time COLLATE "C") AS last_time FROM operations GROUP BY uid, split, day
"""

STREAMING_TRANSACTION_TOTALS_SQL = """
SELECT uid, split, count(*) AS n,
  coalesce(sum(trans_amt) FILTER (WHERE NOT isnan(trans_amt)), 0) AS amt_sum,
  max(trans_amt) FILTER (WHERE NOT isnan(trans_amt)) AS amt_max, max(day) AS last_day
FROM transactions GROUP BY uid, split
"""

FEATURE_TABLE_UPSERT_SQL = """
SELECT uid, count(*) AS n_ops, count(DISTINCT device_code1) AS n_device_code1,
  min(day) AS first_day, max(day) AS last_day FROM operations GROUP BY uid
"""

FEATURE_TABLE_UPSERT_TRANSACTIONS_SQL = """
WITH o AS (
  SELECT uid, count(*) AS n_ops, count(DISTINCT device_code1) AS n_device_code1,
    min(day) AS first_day, max(day) AS last_day FROM operations GROUP BY uid),
t AS (
  SELECT uid, count(*) AS n_trans,
    coalesce(sum(trans_amt) FILTER (WHERE NOT isnan(trans_amt)), 0) AS amt_sum FROM transactions GROUP BY uid)
SELECT * FROM o FULL JOIN t USING (uid)
"""
