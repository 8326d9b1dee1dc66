"""Streaming aggregates kept as an append-only changelog table.

A stateful streaming aggregation in update mode emits, per micro-batch, only
the groups whose aggregate changed, each with its full current value (the
state store holds the running aggregate).  Every micro-batch is written to its
own ``batch_id=<n>`` folder with overwrite semantics, so a batch replayed after
a failure replaces its earlier, possibly partial, output instead of adding to
it: together with the checkpointed offsets and state this gives exactly-once
results.  The current table is, per key, the row of the latest batch.

The write per micro-batch is proportional to the changed groups only, never to
the whole table, which keeps the sink cheap as the number of accounts grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

BATCH_COLUMN = "batch_id"

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB with changelog checkpointing.

    The default state store keeps every group in executor memory; state here
    grows with the number of accounts (and days), so it belongs on local disk
    with only the changes uploaded at each checkpoint.  Must be set before a
    query first starts on a checkpoint.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def as_glob(path: str) -> str:
    """``path`` as a glob pattern that matches exactly itself.

    A file stream source takes a folder or a glob, not a single file; a
    one-character class on the last character makes the same path a glob,
    so a table stored as one file or as a folder of files streams alike.
    """
    p = path.rstrip("/")
    return f"{p[:-1]}[{p[-1]}]"


def read_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of the table at ``path`` (a file or a folder) as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(as_glob(path))


def changelog_writer(table_path: str):
    """``foreachBatch`` function writing each micro-batch to its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/{BATCH_COLUMN}={batch_id}")
    return write


def start_changelog(aggregated: DataFrame, table_path: str, checkpoint_path: str,
                    available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start ``aggregated`` in update mode, writing changes to ``table_path``.

    With ``available_now`` the query processes everything present and stops;
    otherwise it runs continuously with the given trigger interval.
    """
    writer = (aggregated.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(changelog_writer(table_path)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_table(spark: SparkSession, table_path: str, keys: Sequence[str],
                  values: Sequence[str]) -> DataFrame:
    """Per key, the values of the latest micro-batch that changed it.

    One hash aggregation on the keys; ``max_by`` over the batch number keeps
    it a single pass with partial aggregation before the shuffle.
    """
    log = spark.read.parquet(table_path)
    latest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
