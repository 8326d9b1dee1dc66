"""A per-account feature table updated by merging one day of the logs at a time.

Accounts fall into a fixed number of buckets by a hash of their uid.  A merge
rewrites only the buckets that its rows touch; the others stay in the version
that last wrote them.  Below one root folder lie

* ``devices/v=<n>/bucket=<b>``  -- what version ``n`` knows of each account and device code;
* ``features/v=<n>/bucket=<b>`` -- the table itself, one row per account;
* ``commits/v=<n>``             -- one row: the day merged, and the buckets written.

Rows per account and device combine in any order, so distinct devices stay
exact without counting any twice.  The commit row is written last.  A version
without one is ignored by readers and overwritten by the next merge, so a merge
that failed half-way is simply redone.  A day already committed is skipped,
which makes merging it again a no-op.  One job at a time may merge into a table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import fresh_dir

#: Buckets of a new table.  A bucket is rewritten by one task, so a large table needs more.
BUCKETS = 16
DEVICE_SCHEMA = ("uid long, device_code1 string, n_ops long, first_day int, last_day int, "
                 "n_trans long, amt_sum double")
FEATURE_SCHEMA = ("uid long, n_ops long, n_device_code1 long, first_day int, last_day int, "
                  "n_trans long, amt_sum double")
OPERATION_FEATURES = ["uid", "n_ops", "n_device_code1", "first_day", "last_day"]


@dataclass(frozen=True)
class Batch:
    split: str
    day: int


@dataclass(frozen=True)
class Commit:
    version: int
    batch: Batch
    written: tuple[int, ...]
    buckets: int


def committed(spark: SparkSession, root: str) -> list[Commit]:
    """The table's merges, oldest first (one small row each)."""
    try:
        log = spark.read.parquet(f"{root}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [Commit(r["v"], Batch(r["split"], r["day"]), tuple(r["written"]), r["buckets"])
            for r in log.orderBy("v").collect()]


def current_version(spark: SparkSession, root: str) -> int:
    """Latest committed version, 0 for an empty table."""
    history = committed(spark, root)
    return history[-1].version if history else 0


def _stored(spark: SparkSession, path: str, schema: str, history: list[Commit],
            only: set[int] | None = None) -> DataFrame:
    """Each bucket (of ``only``, or all) as its latest version wrote it."""
    latest = {bucket: commit.version for commit in history for bucket in commit.written}
    paths = [f"{path}/v={v}/bucket={b}" for b, v in sorted(latest.items()) if only is None or b in only]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def account_features(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """Features of both logs as of ``version`` (default: the latest committed one); null where a log has no rows."""
    history = [c for c in committed(spark, root) if version is None or c.version <= version]
    return _stored(spark, f"{root}/features", FEATURE_SCHEMA, history)


def feature_table(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The features of the operation log as of ``version`` (default: the latest committed one)."""
    return account_features(spark, root, version).select(*OPERATION_FEATURES)


def _combined(rows: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("n_ops").alias("n_ops"), *more, F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"), F.sum("n_trans").alias("n_trans"), F.sum("amt_sum").alias("amt_sum"))


def daily_devices(ops: DataFrame, trans: DataFrame | None = None) -> DataFrame:
    """Rows of the logs summed up per split, day, account and device code.

    Payments count under no device, as only those of operations are features.
    """
    rows = ops.select("split", "day", "uid", "device_code1", F.lit(1).alias("n_ops"), F.col("day").alias("first_day"),
                      F.col("day").alias("last_day"), F.lit(None).cast("int").alias("n_trans"),
                      F.lit(None).cast("double").alias("amt_sum"))
    if trans is not None:
        none = F.lit(None)
        amount = F.when(F.isnan("trans_amt") | F.col("trans_amt").isNull(), 0.0).otherwise(F.col("trans_amt"))
        rows = rows.unionByName(trans.select(
            "split", "day", "uid", none.cast("string").alias("device_code1"), none.cast("int").alias("n_ops"),
            none.cast("int").alias("first_day"), none.cast("int").alias("last_day"), F.lit(1).alias("n_trans"),
            amount.alias("amt_sum")))
    return _combined(rows, ["split", "day", "uid", "device_code1"])


def _merge(spark: SparkSession, root: str, daily: DataFrame, batch: Batch, history: list[Commit],
           buckets: int) -> list[Commit]:
    """Merge one day of ``daily`` into the table; return its history with the new commit."""
    if any(commit.batch == batch for commit in history):
        return history
    version = history[-1].version + 1 if history else 1
    buckets = history[0].buckets if history else buckets
    bucket = F.pmod(F.hash("uid"), F.lit(buckets)).alias("bucket")
    rows = daily.where((F.col("split") == batch.split) & (F.col("day") == batch.day)).drop("split", "day")
    touched = sorted(r["bucket"] for r in rows.select(bucket).distinct().collect())
    if touched:
        known = _stored(spark, f"{root}/devices", DEVICE_SCHEMA, history, set(touched))
        both = known.unionByName(rows).withColumn("bucket", bucket).repartition("bucket")
        devices = f"{root}/devices/v={version}"
        _combined(both, ["bucket", "uid", "device_code1"]).write.mode("overwrite").partitionBy("bucket").parquet(devices)
        distinct = F.when(F.sum("n_ops").isNotNull(), F.count("device_code1")).alias("n_device_code1")
        stored = spark.read.schema(f"{DEVICE_SCHEMA}, bucket int").parquet(devices).repartition("bucket")
        features = _combined(stored, ["bucket", "uid"], distinct)
        features.write.mode("overwrite").partitionBy("bucket").parquet(f"{root}/features/v={version}")
    commit = spark.range(0, 1, 1, 1).select(
        F.lit(batch.split).alias("split"), F.lit(batch.day).alias("day"), F.lit(buckets).alias("buckets"),
        F.array(*[F.lit(b) for b in touched]).cast("array<int>").alias("written"))
    commit.write.mode("overwrite").parquet(f"{root}/commits/v={version}")
    return [*history, Commit(version, batch, tuple(touched), buckets)]


def merge_batch(spark: SparkSession, root: str, ops: DataFrame, batch: Batch, trans: DataFrame | None = None,
                buckets: int = BUCKETS) -> int:
    """Merge one day of the operations, and of ``trans`` if given; return the table version after it."""
    return _merge(spark, root, daily_devices(ops, trans), batch, committed(spark, root), buckets)[-1].version


def batches_of(rows: DataFrame) -> list[Batch]:
    """The days of ``rows`` (split, day), in ascending order of day, then split.

    The list is bounded by the number of splits times days, whatever the row
    count, so it is safe to bring to the driver.
    """
    keys = rows.select("split", "day").distinct().orderBy("day", "split").collect()
    return [Batch(r["split"], r["day"]) for r in keys]


def merge_all(spark: SparkSession, root: str, ops: DataFrame, trans: DataFrame | None = None,
              buckets: int = BUCKETS) -> DataFrame:
    """Merge every day not merged yet, in order, and return the features of both logs.

    The logs are read once and summed up per day, in one folder a day.
    """
    folder = fresh_dir(spark, "daily-devices")
    daily = daily_devices(ops, trans)
    daily.repartition("split", "day").write.partitionBy("split", "day").parquet(folder)
    daily = spark.read.schema(daily.schema).parquet(folder)
    history = committed(spark, root)
    for batch in batches_of(daily):
        history = _merge(spark, root, daily, batch, history, buckets)
    return account_features(spark, root)
