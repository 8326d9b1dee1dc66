"""Jobs over the raw logs: profiles, cleaning, per-row keys and joins.

Each job takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns a DataFrame.  ``*_SQL`` constants state the same
result in SQL over the tables as views; the tests compare the two.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import aggregates as agg
from riskloom.operators import clean, joins, profile
from riskloom.plans import inputs
from riskloom.session import fresh_dir
from riskloom.sources.schemas import OPERATIONS, TRANSACTIONS

log = logging.getLogger(__name__)


def _missing_sql(field) -> str:
    """SQL test that a value is missing: NULL, or NaN for floating columns."""
    if field.dataType.simpleString() == "double":
        return f"({field.name} IS NULL OR isnan({field.name}))"
    return f"({field.name} IS NULL)"


def _share_sql(field, split: str) -> str:
    return (f"avg(CASE WHEN split = '{split}' THEN CASE WHEN {_missing_sql(field)} THEN 1.0 ELSE 0.0 END END)")


def column_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null share of every log column per split, its type, and whether both logs have it."""
    return profile.column_null_profile({
        "operations": inputs.operations(spark, base_dir),
        "transactions": inputs.transactions(spark, base_dir),
    })


_LOGS = (("operations", OPERATIONS), ("transactions", TRANSACTIONS))

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f"{_share_sql(f, 'train')} AS null_share_train, {_share_sql(f, 'score')} AS null_share_score, "
    f"{str(f.name in OPERATIONS.names and f.name in TRANSACTIONS.names).upper()} AS in_both FROM {t}"
    for t, schema in _LOGS for f in schema.fields)


def drop_sparse_columns(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Which log columns the train split marks too sparse (null share >= 0.5).

    Both logs are written without those columns, as ``operations`` and
    ``transactions`` below ``folder`` (default: a new one, named in the log).
    """
    folder, decided = folder or fresh_dir(spark, "dense-logs"), []
    for name, table in (("operations", inputs.operations(spark, base_dir)),
                        ("transactions", inputs.transactions(spark, base_dir))):
        decided.append(profile.sparse_columns(table, name).cache())
        profile.drop_marked_columns(table, decided[-1]).write.parquet(f"{folder}/{name}.parquet")
    log.warning("logs without sparse columns written to %s", folder)
    return decided[0].unionByName(decided[1])


DROP_SPARSE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, {_share_sql(f, 'train')} AS train_null_share, "
    f"{_share_sql(f, 'train')} >= 0.5 AS dropped FROM {t}"
    for t, schema in _LOGS for f in schema.fields if f.name != "uid")


def tag_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, share and rank of each label value."""
    return profile.value_shares(inputs.tags(spark, base_dir), "tag")


TAG_BALANCE_SQL = """
SELECT tag, n, n / sum(n) OVER () AS share,
       CAST(row_number() OVER (ORDER BY n DESC, tag) AS INTEGER) AS rank
FROM (SELECT tag, count(*) AS n FROM tags WHERE tag IS NOT NULL GROUP BY tag)
"""


def mode_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency and rank of each operation kind over both splits."""
    return profile.value_counts(inputs.operations(spark, base_dir), "mode").select("mode", "n", "rank")


MODE_VALUE_COUNTS_SQL = """
SELECT mode, n, CAST(row_number() OVER (ORDER BY n DESC, mode) AS INTEGER) AS rank
FROM (SELECT mode, count(*) AS n FROM operations WHERE mode IS NOT NULL GROUP BY mode)
"""


def row_null_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per operation row: null fields and their share of the row's 21 fields."""
    ops = inputs.operations(spark, base_dir)
    return clean.row_null_stats(ops, "op_").select("uid", "day", "time", "op_row_null", "op_lv_row_null")


_ROW_NULLS_SQL = " + ".join(f"CAST({_missing_sql(f)} AS INTEGER)" for f in OPERATIONS.fields)

ROW_NULL_STATS_SQL = (
    f"SELECT uid, day, time, CAST({_ROW_NULLS_SQL} AS INTEGER) AS op_row_null, "
    f"({_ROW_NULLS_SQL}) / {len(OPERATIONS.fields)}.0 AS op_lv_row_null FROM operations")


def fill_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The transaction log with every null or NaN replaced by -1 (text '-1')."""
    return clean.fill_missing(inputs.transactions(spark, base_dir))


def _filled_sql(field) -> str:
    if field.dataType.simpleString() == "double":
        return f"CASE WHEN {_missing_sql(field)} THEN -1.0 ELSE {field.name} END AS {field.name}"
    if field.dataType.simpleString() == "string":
        return f"coalesce({field.name}, '-1') AS {field.name}"
    return f"coalesce({field.name}, -1) AS {field.name}"


FILL_MISSING_SQL = "SELECT " + ", ".join(_filled_sql(f) for f in TRANSACTIONS.fields) + " FROM transactions"


def distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every account in either log and which logs it appears in."""
    return clean.distinct_keys({
        "operations": inputs.operations(spark, base_dir).select("uid"),
        "transactions": inputs.transactions(spark, base_dir).select("uid"),
    })


DISTINCT_USERS_SQL = """
SELECT uid, bool_or(o) AS in_operations, bool_or(t) AS in_transactions FROM (
  SELECT DISTINCT uid, true AS o, false AS t FROM operations
  UNION ALL SELECT DISTINCT uid, false, true FROM transactions) GROUP BY uid
"""


def first_row_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's first operation (day, then time) and its special-day flag."""
    return clean.first_row_per_key(inputs.operations(spark, base_dir).select("uid", "day", "time"))


FIRST_ROW_PER_USER_SQL = """
SELECT uid, arg_min(day, (day, time IS NULL, time)) AS day,
       arg_min(time, (day, time IS NULL, time)) AS time,
       CASE WHEN min(day) IN (7, 14, 21, 28) THEN 1 ELSE 0 END AS is_high_act
FROM operations GROUP BY uid
"""


def activity_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account, its operation hours in time order and its days, joined with ':'."""
    return agg.activity_sequences(inputs.operations(spark, base_dir).select("uid", "day", "time"))


ACTIVITY_SEQUENCES_SQL = """
SELECT uid,
  string_agg(CASE WHEN regexp_full_match(substr(time, 1, 2), '([01][0-9]|2[0-3])')
                  THEN CAST(CAST(substr(time, 1, 2) AS INTEGER) AS VARCHAR) END, ':'
             ORDER BY day, time) AS hour_seq,
  string_agg(CAST(day AS VARCHAR), ':' ORDER BY day) AS day_seq
FROM operations GROUP BY uid
"""


def operation_composite_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per operation row: device, MAC, address and subnet composite keys."""
    ops = inputs.operations(spark, base_dir)
    return clean.with_composite_keys(ops, clean.OPERATION_KEYS).select(
        "uid", "day", "time", *clean.OPERATION_KEYS)


OPERATION_COMPOSITE_KEYS_SQL = """
SELECT uid, day, time,
  CASE WHEN coalesce(device_code1, device_code2, device_code3) IS NOT NULL THEN
    coalesce(device_code1, '?') || coalesce(device_code2, '?') || coalesce(device_code3, '?') END AS device_code_op,
  CASE WHEN coalesce(mac1, mac2) IS NOT NULL THEN coalesce(mac1, '?') || coalesce(mac2, '?') END AS mac_op,
  CASE WHEN coalesce(ip1, ip2) IS NOT NULL THEN coalesce(ip1, '?') || coalesce(ip2, '?') END AS ip_op,
  CASE WHEN coalesce(ip1_sub, ip2_sub) IS NOT NULL THEN coalesce(ip1_sub, '?') || coalesce(ip2_sub, '?') END AS ip_sub_op
FROM operations
"""


def transaction_derived_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per transaction row: five composite keys, total amount and the amount's share."""
    trans = clean.with_amount_columns(inputs.transactions(spark, base_dir))
    return clean.with_composite_keys(trans, clean.TRANSACTION_KEYS).select(
        "uid", "day", "time", *clean.TRANSACTION_KEYS, "total_amt", "amt_lv")


TRANSACTION_DERIVED_COLUMNS_SQL = """
WITH t AS (SELECT *, CASE WHEN isnan(trans_amt) THEN NULL ELSE trans_amt END AS a,
                     CASE WHEN isnan(bal) THEN NULL ELSE bal END AS b FROM transactions)
SELECT uid, day, time,
  CASE WHEN coalesce(code1, code2) IS NOT NULL THEN coalesce(code1, '?') || coalesce(code2, '?') END AS code_trans,
  CASE WHEN coalesce(amt_src1, amt_src2) IS NOT NULL THEN coalesce(amt_src1, '?') || coalesce(amt_src2, '?') END AS amt_src_trans,
  CASE WHEN coalesce(acc_id1, acc_id2, acc_id3) IS NOT NULL THEN
    coalesce(acc_id1, '?') || coalesce(acc_id2, '?') || coalesce(acc_id3, '?') END AS acc_trans,
  CASE WHEN coalesce(device_code1, device_code2, device_code3) IS NOT NULL THEN
    coalesce(device_code1, '?') || coalesce(device_code2, '?') || coalesce(device_code3, '?') END AS device_code_trans,
  CASE WHEN coalesce(device1, device2) IS NOT NULL THEN coalesce(device1, '?') || coalesce(device2, '?') END AS device_trans,
  a + b AS total_amt, CASE WHEN a + b <> 0 THEN a / (a + b) END AS amt_lv
FROM t
"""


def same_instant_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each operation with the amount of every transaction at the same account, day and time."""
    ops = inputs.operations(spark, base_dir).select("uid", "day", "time")
    trans = inputs.transactions(spark, base_dir).select("uid", "day", "time", "trans_amt")
    return joins.same_instant_join(ops, trans)


SAME_INSTANT_JOIN_SQL = """
SELECT o.uid, o.day, o.time, CASE WHEN isnan(t.trans_amt) THEN NULL ELSE t.trans_amt END AS trans_amt
FROM operations o LEFT JOIN transactions t
  ON o.uid = t.uid AND o.day = t.day AND o.time IS NOT DISTINCT FROM t.time
"""


def user_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per labelled or template account in each log; NULL without rows."""
    return agg.event_counts(inputs.spine_keys(spark, base_dir), {
        "op": inputs.operations(spark, base_dir).select("uid"),
        "trans": inputs.transactions(spark, base_dir).select("uid"),
    })


USER_EVENT_COUNTS_SQL = """
WITH s AS (SELECT uid FROM tags UNION SELECT uid FROM score_template)
SELECT s.uid, o.n AS op_uid_count, t.n AS trans_uid_count FROM s
LEFT JOIN (SELECT uid, count(*) AS n FROM operations GROUP BY uid) o USING (uid)
LEFT JOIN (SELECT uid, count(*) AS n FROM transactions GROUP BY uid) t USING (uid)
"""


def mode_version_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versions per (account, kind) and kinds per account."""
    return agg.pair_counts(inputs.operations(spark, base_dir).select("uid", "mode", "version"))


MODE_VERSION_COUNTS_SQL = """
SELECT uid, mode, count(version) AS version_count, sum(count(*)) OVER (PARTITION BY uid) AS uid_mode_count
FROM operations WHERE mode IS NOT NULL GROUP BY uid, mode
"""

# Operation columns summarised by count and distinct count, in schema order.
CARDINALITY_COLUMNS = ["day", "mode", "success", "os", "version", "device1", "device2",
                       "device_code1", "device_code2", "device_code3", "mac1", "mac2",
                       "ip1", "ip2", "ip1_sub", "ip2_sub", "wifi", "geo_code"]


def operation_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: non-null and distinct counts of every operation column."""
    ops = inputs.operations(spark, base_dir)
    return agg.cardinality_features(ops, "uid", CARDINALITY_COLUMNS, "op_")


OPERATION_CARDINALITY_SQL = "SELECT uid, " + ", ".join(
    f"count({c}) AS op_{c}_count, count(DISTINCT {c}) AS op_{c}_nun" for c in CARDINALITY_COLUMNS
) + " FROM operations GROUP BY uid"


def amount_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: eleven statistics of amount, balance and their total."""
    trans = clean.with_amount_columns(inputs.transactions(spark, base_dir).select("uid", "trans_amt", "bal"))
    return agg.amount_statistics(trans, "uid", ["trans_amt", "bal", "total_amt"])


def _amount_sql() -> str:
    cols = ["trans_amt", "bal", "total_amt"]
    moments = []
    for c in cols:
        m2 = f"avg(power({c} - {c}_mu, 2))"
        moments.append(
            f"count({c}) AS {c}_count, count(DISTINCT {c}) AS {c}_nun, max({c}) AS {c}_max, "
            f"min({c}) AS {c}_min, avg({c}) AS {c}_mean, coalesce(sum({c}), 0) AS {c}_sum, "
            f"stddev_samp({c}) AS {c}_std, "
            f"CASE WHEN {m2} > 0 THEN avg(power({c} - {c}_mu, 3)) / power({m2}, 1.5) END AS {c}_skew, "
            f"CASE WHEN {m2} > 0 THEN avg(power({c} - {c}_mu, 4)) / power({m2}, 2) - 3 END AS {c}_kur, "
            f"median({c}) AS {c}_median")
    modes = " ".join(
        f"LEFT JOIN (SELECT uid, first(v ORDER BY n DESC, v) AS {c}_modz FROM "
        f"(SELECT uid, {c} AS v, count(*) AS n FROM t WHERE {c} IS NOT NULL GROUP BY ALL) GROUP BY uid) "
        f"USING (uid)" for c in cols)
    mus = ", ".join(f"avg({c}) OVER (PARTITION BY uid) AS {c}_mu" for c in cols)
    return (
        "WITH t AS (SELECT uid, CASE WHEN isnan(trans_amt) THEN NULL ELSE trans_amt END AS trans_amt, "
        "CASE WHEN isnan(bal) THEN NULL ELSE bal END AS bal FROM transactions), "
        "t2 AS (SELECT uid, trans_amt, bal, trans_amt + bal AS total_amt FROM t), "
        f"t3 AS (SELECT *, {mus} FROM t2), "
        f"m AS (SELECT uid, {', '.join(moments)} FROM t3 GROUP BY uid) "
        f"SELECT * FROM m {modes.replace('FROM t WHERE', 'FROM t2 WHERE')}"
    )


AMOUNT_STATISTICS_SQL = _amount_sql()
