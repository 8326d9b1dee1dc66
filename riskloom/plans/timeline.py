"""Jobs on what an account does in a short time: the pace of its payments, and its sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.trailing import trailing_members, trailing_sums, with_session_start
from riskloom.plans import inputs
from riskloom.plans.ingest import _EPOCH_SQL, _VALID_LOG_SQL
from riskloom.sources.ingest import validate_operations, validate_transactions

HOUR, DAY = 3600, 86400
SESSION_PAUSE = 1800


def payment_velocity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per payment: payments and amounts of its account in the last hour and day, and accounts on its device in a day.

    A burst of payments, or a device from which many accounts pay, is an early
    sign of fraud.  A blank device has no count.
    """
    pays = validate_transactions(inputs.transactions(spark, base_dir)).clean.select(
        "uid", "time_stamp", "trans_amt", "device_code1")
    pace = trailing_sums(pays.withColumns({"n": F.lit(1), "amt": F.col("trans_amt")}), ["uid"],
                         {"hour": HOUR, "day": DAY}, ["n", "amt"])
    devices = trailing_members(pays.where(F.trim("device_code1") != ""), "device_code1", "uid", DAY, "device_accounts_day")
    return (pays.join(pace, ["uid", "time_stamp"]).join(devices, ["device_code1", "time_stamp"], "left")
            .select("uid", "time_stamp", "trans_amt", "n_hour", F.coalesce("amt_hour", F.lit(0.0)).alias("amt_hour"),
                    "n_day", F.coalesce("amt_day", F.lit(0.0)).alias("amt_day"), "device_accounts_day"))


PAYMENT_VELOCITY_SQL = f"""
WITH pay AS (SELECT uid, device_code1, CASE WHEN isnan(trans_amt) THEN NULL ELSE trans_amt END AS trans_amt,
                    {_EPOCH_SQL} AS time_stamp, row_number() OVER () AS id FROM transactions {_VALID_LOG_SQL}),
pace AS (
  SELECT p.id, count(*) FILTER (WHERE q.time_stamp > p.time_stamp - 3600) AS n_hour,
         coalesce(sum(q.trans_amt) FILTER (WHERE q.time_stamp > p.time_stamp - 3600), 0) AS amt_hour,
         count(*) AS n_day, coalesce(sum(q.trans_amt), 0) AS amt_day
  FROM pay p JOIN pay q ON q.uid = p.uid AND q.time_stamp > p.time_stamp - 86400 AND q.time_stamp <= p.time_stamp
  GROUP BY p.id),
device AS (
  SELECT p.id, count(DISTINCT q.uid) AS device_accounts_day
  FROM pay p JOIN pay q ON q.device_code1 = p.device_code1 AND trim(p.device_code1) <> ''
    AND q.time_stamp > p.time_stamp - 86400 AND q.time_stamp <= p.time_stamp
  GROUP BY p.id)
SELECT uid, time_stamp, trans_amt, n_hour, amt_hour, n_day, amt_day, device_accounts_day
FROM pay JOIN pace USING (id) LEFT JOIN device USING (id)
"""


def account_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits of each account over both logs; half an hour without any event ends one."""
    ops = validate_operations(inputs.operations(spark, base_dir)).clean
    pays = validate_transactions(inputs.transactions(spark, base_dir)).clean
    events = ops.select("uid", "time_stamp", "device_code1", F.lit(True).alias("is_op"), F.lit(None).cast("double").alias("trans_amt")).unionByName(
        pays.select("uid", "time_stamp", "device_code1", F.lit(False).alias("is_op"), "trans_amt"))
    device = F.when(F.trim("device_code1") != "", F.col("device_code1"))
    return with_session_start(events, ["uid"], SESSION_PAUSE).groupBy("uid", "started").agg(
        F.max("time_stamp").alias("ended"), F.count_if("is_op").alias("n_ops"), F.count_if(~F.col("is_op")).alias("n_trans"),
        F.coalesce(F.sum("trans_amt"), F.lit(0.0)).alias("amt_sum"), F.count_distinct(device).alias("n_devices"))


ACCOUNT_SESSIONS_SQL = f"""
WITH e AS (
  SELECT uid, device_code1, {_EPOCH_SQL} AS time_stamp, 1 AS op, NULL AS amt FROM operations {_VALID_LOG_SQL}
  UNION ALL
  SELECT uid, device_code1, {_EPOCH_SQL}, 0, CASE WHEN isnan(trans_amt) THEN NULL ELSE trans_amt END
  FROM transactions {_VALID_LOG_SQL}),
gaps AS (SELECT *, time_stamp - lag(time_stamp) OVER (PARTITION BY uid ORDER BY time_stamp) AS gap FROM e),
s AS (SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap > 1800) OVER (PARTITION BY uid ORDER BY time_stamp) AS k FROM gaps)
SELECT uid, min(time_stamp) AS started, max(time_stamp) AS ended, sum(op) AS n_ops, sum(1 - op) AS n_trans,
  coalesce(sum(amt), 0) AS amt_sum, count(DISTINCT device_code1) FILTER (WHERE trim(device_code1) <> '') AS n_devices
FROM s GROUP BY uid, k
"""
