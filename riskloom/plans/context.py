"""Jobs that put accounts and payments in context: linked accounts, known devices, drift between splits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskloom.functions.scalars import nan_to_null
from riskloom.operators.components import connected_components
from riskloom.operators.ordered import running_totals
from riskloom.plans import inputs
from riskloom.plans.ingest import _EPOCH_SQL, _VALID_LOG_SQL
from riskloom.sources.ingest import validate_operations, validate_transactions
from riskloom.sources.schemas import OPERATIONS, TRANSACTIONS

DEVICE_CODES = ["device_code1", "device_code2", "device_code3"]


def linked_account_rings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rings of accounts that share device codes, directly or through others.

    Every account of a code is linked to the code's smallest account, so a very
    common code costs one link per account.  Blank codes link nothing.
    """
    logs = [t.select("uid", *DEVICE_CODES) for t in
            (inputs.operations(spark, base_dir), inputs.transactions(spark, base_dir))]
    seen = logs[0].unionByName(logs[1])
    uses = seen.unpivot(["uid"], DEVICE_CODES, "kind", "code").where(F.trim("code") != "").distinct()
    first = uses.groupBy("kind", "code").agg(F.min("uid").alias("first"))
    links = uses.join(first, ["kind", "code"]).select(F.col("uid").alias("a"), F.col("first").alias("b"))
    rings = connected_components(links).select(F.col("node").alias("uid"), F.col("component").alias("ring_id"))

    accounts = (seen.select("uid").distinct().join(rings, "uid", "left")
                .join(inputs.tags(spark, base_dir).select("uid", "tag", F.lit(1).alias("labelled")), "uid", "left")
                .select("uid", F.coalesce("ring_id", "uid").alias("ring_id"), "labelled", "tag"))
    sizes = accounts.groupBy("ring_id").agg(
        F.count("*").alias("ring_size"), F.count("labelled").alias("n_labelled"),
        F.count(F.when(F.col("tag") == 1, 1)).alias("n_risky"))
    return accounts.join(sizes, "ring_id").select("uid", "ring_id", "ring_size", "n_labelled", "n_risky")


def payment_context(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per payment: seconds since the account's latest operation, and whether device and address were known.

    The latest operation is looked up within account and hour, and the hours
    before are carried over from one row each, so a busy account is spread over
    many tasks.
    """
    ops = validate_operations(inputs.operations(spark, base_dir)).clean
    pays = validate_transactions(inputs.transactions(spark, base_dir)).clean.select(
        "uid", "time_stamp", "trans_amt", "device_code1", "ip1", F.lit(True).alias("is_payment"))
    events = (ops.select("uid", "time_stamp", F.col("time_stamp").alias("op_time")).distinct()
              .unionByName(pays, allowMissingColumns=True)
              .withColumn("hour", F.floor(F.col("time_stamp") / 3600)))

    earlier = Window.partitionBy("uid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy("uid", "hour").agg(F.max("op_time").alias("last_op"))
               .select("uid", "hour", F.max("last_op").over(earlier).alias("carried")))
    so_far = (Window.partitionBy("uid", "hour").orderBy("time_stamp")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    out = (events.withColumn("latest", F.max("op_time").over(so_far)).where("is_payment")
           .join(carried, ["uid", "hour"]))
    for code in ("device_code1", "ip1"):
        first = ops.where(F.col(code).isNotNull()).groupBy("uid", code).agg(F.min("time_stamp").alias(f"{code}_since"))
        out = out.join(first, ["uid", code], "left")

    def known(code: str):
        return F.when(F.col(code).isNotNull(), F.coalesce(F.col(f"{code}_since") <= F.col("time_stamp"), F.lit(False)))

    return out.select("uid", "time_stamp", "trans_amt",
                      (F.col("time_stamp") - F.coalesce("latest", "carried")).alias("since_op"),
                      known("device_code1").alias("known_device"), known("ip1").alias("known_ip"))


PAYMENT_CONTEXT_SQL = f"""
WITH op AS (SELECT uid, device_code1, ip1, {_EPOCH_SQL} AS time_stamp FROM operations {_VALID_LOG_SQL}),
pay AS (SELECT uid, device_code1, ip1, CASE WHEN isnan(trans_amt) THEN NULL ELSE trans_amt END AS trans_amt,
               {_EPOCH_SQL} AS time_stamp, row_number() OVER () AS n FROM transactions {_VALID_LOG_SQL})
SELECT any_value(p.uid) AS uid, any_value(p.time_stamp) AS time_stamp, any_value(p.trans_amt) AS trans_amt,
       any_value(p.time_stamp) - max(o.time_stamp) AS since_op,
       CASE WHEN any_value(p.device_code1) IS NOT NULL
            THEN coalesce(bool_or(o.device_code1 = p.device_code1), false) END AS known_device,
       CASE WHEN any_value(p.ip1) IS NOT NULL THEN coalesce(bool_or(o.ip1 = p.ip1), false) END AS known_ip
FROM pay p LEFT JOIN op o ON o.uid = p.uid AND o.time_stamp <= p.time_stamp GROUP BY p.n
"""

_LOGS = {"operations": OPERATIONS, "transactions": TRANSACTIONS}
#: (table, column, whether it holds text) of everything that can drift.
_DRIFTING = [(table, f.name, isinstance(f.dataType, StringType)) for table, schema in _LOGS.items()
             for f in schema.fields if f.name not in ("uid", "time", "split")]


def _value_counts(spark: SparkSession, base_dir: str, text: bool) -> DataFrame:
    """Rows of either split per table, column and value; null and NaN are no values."""
    parts = []
    for table, read in (("operations", inputs.operations), ("transactions", inputs.transactions)):
        names = [c for t, c, is_text in _DRIFTING if t == table and is_text == text]
        values = [F.col(c) if text else nan_to_null(F.col(c).cast("double")).alias(c) for c in names]
        parts.append(read(spark, base_dir).select("split", *values).unpivot(["split"], names, "column_name", "value")
                     .withColumn("table_name", F.lit(table)))
    return (reduce(DataFrame.unionByName, parts).where("value is not null and split in ('train', 'score')")
            .groupBy("table_name", "column_name", "value")
            .agg(F.count_if(F.col("split") == "train").alias("train"),
                 F.count_if(F.col("split") == "score").alias("score")))


def split_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each log column's values in the scoring split have moved from the training split.

    ``unseen_share`` is the share of scoring values that training never had.
    ``distance`` is the total variation distance of text and the largest gap
    between the cumulative shares of numbers; both are null without values in
    either split.
    """
    key = ["table_name", "column_name"]
    text = _value_counts(spark, base_dir, text=True)
    totals = text.groupBy(key).agg(F.sum("train").alias("train_total"), F.sum("score").alias("score_total"))
    numbers = running_totals(_value_counts(spark, base_dir, text=False),
                             {"train_upto": F.col("train"), "score_upto": F.col("score")},
                             [F.col("value")], key, with_totals=True)

    def share(part: str, total: str):
        return F.try_divide(F.col(part), F.col(total))

    unseen = (F.sum(F.when(F.col("train") == 0, F.col("score")).otherwise(0)))
    moved = text.join(F.broadcast(totals), key).groupBy(*key, "train_total", "score_total").agg(
        unseen.alias("unseen"),
        (F.sum(F.abs(share("train", "train_total") - share("score", "score_total"))) / 2).alias("distance"))
    shifted = (numbers.withColumnsRenamed({"train_upto_total": "train_total", "score_upto_total": "score_total"})
               .groupBy(*key, "train_total", "score_total").agg(
                   unseen.alias("unseen"),
                   F.max(F.abs(share("train_upto", "train_total") - share("score_upto", "score_total")))
                   .alias("distance")))
    both = (F.col("train_total") > 0) & (F.col("score_total") > 0)
    columns = spark.createDataFrame([c[:2] for c in _DRIFTING], "table_name string, column_name string")
    return columns.join(moved.unionByName(shifted), key, "left").select(
        *key, F.when(both, share("unseen", "score_total")).alias("unseen_share"),
        F.when(both, F.least("distance", F.lit(1.0))).alias("distance"))


def _drift_sql(table: str, column: str, text: bool) -> str:
    value = column if text else f"CASE WHEN isnan({column}::DOUBLE) THEN NULL ELSE {column}::DOUBLE END"
    distance = "sum(abs(t / tt - s / ss)) / 2" if text else "max(abs(t_upto / tt - s_upto / ss))"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name,
       CASE WHEN max(tt) > 0 AND max(ss) > 0 THEN sum(CASE WHEN t = 0 THEN s ELSE 0 END) / max(ss) END AS unseen_share,
       CASE WHEN max(tt) > 0 AND max(ss) > 0 THEN {distance} END AS distance
FROM (SELECT t, s, sum(t) OVER () AS tt, sum(s) OVER () AS ss,
             sum(t) OVER (ORDER BY v) AS t_upto, sum(s) OVER (ORDER BY v) AS s_upto
      FROM (SELECT {value} AS v, count(*) FILTER (split = 'train') AS t, count(*) FILTER (split = 'score') AS s
            FROM {table} WHERE split IN ('train', 'score') GROUP BY 1) WHERE v IS NOT NULL)"""


SPLIT_DRIFT_REPORT_SQL = " UNION ALL ".join(_drift_sql(*c) for c in _DRIFTING)
