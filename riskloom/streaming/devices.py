"""Devices used by more than one account, kept up to date from both logs read as streams.

The state is the first use of each device by each account, so a device that
very many accounts share is spread over many keys.  There is no watermark: a
late row moves the first use back and corrects the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.sources.ingest import valid_time_stamp
from riskloom.sources.schemas import OPERATIONS, TRANSACTIONS
from riskloom.streaming.changelog import current_table, read_stream, start_changelog, use_rocksdb_state


def first_uses(logs: list[DataFrame]) -> DataFrame:
    """Per device and account, the first valid use in any of ``logs``; a blank code is no device."""
    uses = [log.select("device_code1", "uid", valid_time_stamp().alias("time_stamp")) for log in logs]
    rows = uses[0]
    for more in uses[1:]:
        rows = rows.unionByName(more)
    return (rows.where("time_stamp is not null").where(F.trim("device_code1") != "")
            .groupBy("device_code1", "uid").agg(F.min("time_stamp").alias("first_use")))


def start_shared_devices(spark: SparkSession, operations: str, transactions: str, table_path: str, checkpoint_path: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream the files of both logs into the table of first uses."""
    use_rocksdb_state(spark)
    logs = [read_stream(spark, path, schema, max_files_per_trigger)
            for path, schema in ((operations, OPERATIONS), (transactions, TRANSACTIONS))]
    return start_changelog(first_uses(logs), table_path, checkpoint_path, available_now)


def shared_devices_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Devices of two accounts or more: how many, and when the second one came (``shared_at``)."""
    uses = current_table(spark, table_path, ["device_code1", "uid"], ["first_use"])
    accounts = uses.groupBy("device_code1").agg(F.count("*").alias("accounts")).where("accounts > 1")
    order = Window.partitionBy("device_code1").orderBy("first_use", "uid")
    second = uses.withColumn("place", F.row_number().over(order)).where("place <= 2").where("place = 2")
    return accounts.join(second, "device_code1").select("device_code1", "accounts", F.col("first_use").alias("shared_at"))
