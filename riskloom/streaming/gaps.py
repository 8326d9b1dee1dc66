"""Gaps between consecutive events of an account, kept up to date from both logs read as streams.

The state holds the ordered distinct instants of every account, log and day, at
most one a second, however busy the account is.  A state entry takes in all
accounts of a bucket, so that many accounts cost no more steps than few.  A new
event takes its place in its account's list, however late it arrives.  It and
the events on both sides are written again to the changelog table.  Only the
first and the last event of a day have neighbours on other days; these few are
joined up when the table is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riskloom.sources.ingest import validate_operations, validate_transactions
from riskloom.sources.schemas import OPERATIONS, TRANSACTIONS
from riskloom.streaming.changelog import current_table, read_stream, start_changelog, use_rocksdb_state

KEYS = ["log", "uid", "time_stamp"]
VALUES = ["n", "previous", "following"]
DAY_SECONDS = 86_400
#: State entries per log and day; a checkpoint goes on only with the number that it began with.
BUCKETS = 256
#: Accounts, their distinct instants in ascending order and the number of events at each, all as 64-bit integers.
STATE_SCHEMA = "accounts binary, instants binary, counts binary"
CHANGE_SCHEMA = "log string, uid long, time_stamp long, n long, previous long, following long"


def _merged(*parts: np.ndarray) -> np.ndarray:
    """One column per account and instant, in this order; ``parts`` have lines for both and for numbers to add up."""
    rows = np.concatenate(parts, axis=1)
    rows = rows[:, np.lexsort((rows[1], rows[0]))]
    new = np.flatnonzero(np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0))[:rows.shape[1]])
    return np.concatenate([rows[:2, new], np.add.reduceat(rows[2:], new, axis=1)]) if len(new) else rows


def place_events(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Put new events of a day and bucket in their places; yield the instants that changed and their neighbours.

    An account's first and last instant of the day name themselves as the neighbour that they lack.
    """
    arrived = np.empty((3, 0), np.int64)
    for chunk in chunks:
        events = chunk[["uid", "time_stamp"]].to_numpy(np.int64).T
        arrived = _merged(arrived, np.concatenate([events, np.ones((1, events.shape[1]), np.int64)]))
    known = np.stack([np.frombuffer(part, np.int64) for part in state.get]) if state.exists else np.empty((3, 0), np.int64)
    # The last line counts what arrived now.
    account, instant, n, fresh = _merged(np.concatenate([known, np.zeros_like(known[:1])]), np.concatenate([arrived, arrived[2:]]))
    state.update((account.tobytes(), instant.tobytes(), n.tobytes()))
    together = account[1:] == account[:-1]
    changed = fresh > 0
    changed[1:] |= together & (fresh[:-1] > 0)
    changed[:-1] |= together & (fresh[1:] > 0)
    previous, following = instant.copy(), instant.copy()
    previous[1:][together], following[:-1][together] = instant[:-1][together], instant[1:][together]
    rows = pd.DataFrame({"log": key[0], "uid": account, "time_stamp": instant, "n": n, "previous": previous, "following": following})
    yield rows[changed]


def changed_instants(events: DataFrame) -> DataFrame:
    """The stream ``events`` (log, uid, time_stamp) as changes of instants, with their neighbours of the same day."""
    day = F.floor(F.col("time_stamp") / DAY_SECONDS).alias("day")
    bucket = F.pmod(F.xxhash64("uid"), F.lit(BUCKETS)).alias("bucket")
    return events.select("log", day, bucket, "uid", "time_stamp").groupBy("log", "day", "bucket").applyInPandasWithState(
        place_events, CHANGE_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def start_event_gaps(spark: SparkSession, operations: str, transactions: str, table_path: str, checkpoint_path: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True,
                     rocksdb: bool = True) -> StreamingQuery:
    """Stream the valid rows of both logs' files into the table of instants at ``table_path``."""
    if rocksdb:
        use_rocksdb_state(spark)
    ops = validate_operations(read_stream(spark, operations, OPERATIONS, max_files_per_trigger)).clean
    trans = validate_transactions(read_stream(spark, transactions, TRANSACTIONS, max_files_per_trigger)).clean
    events = ops.select(F.lit("op").alias("log"), "uid", "time_stamp").unionByName(
        trans.select(F.lit("trans").alias("log"), "uid", "time_stamp"))
    return start_changelog(changed_instants(events), table_path, checkpoint_path, available_now)


def event_gaps_table(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per event: ``before_time`` since the previous one (>= 0) and ``next_time`` to the next (<= 0).

    Only the edges of days are sorted per account, two rows a day at most.
    """
    instants = current_table(spark, table_path, KEYS, VALUES)
    first, last = F.col("previous") == F.col("time_stamp"), F.col("following") == F.col("time_stamp")
    in_order = Window.partitionBy("log", "uid").orderBy("time_stamp")
    edges = instants.where(first | last).select(
        *KEYS, "n", F.when(first, F.lag("time_stamp").over(in_order)).otherwise(F.col("previous")).alias("previous"),
        F.when(last, F.lead("time_stamp").over(in_order)).otherwise(F.col("following")).alias("following"))
    placed = instants.where(~(first | last)).unionByName(edges)
    repeats = placed.select("*", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("i"))
    at = F.col("time_stamp")
    return repeats.select(
        *KEYS, F.when(F.col("i") > 1, 0).otherwise(at - F.col("previous")).alias("before_time"),
        F.when(F.col("i") < F.col("n"), 0).otherwise(at - F.col("following")).alias("next_time"))
