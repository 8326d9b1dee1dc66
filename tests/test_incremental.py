"""Streams restarted from their checkpoints and the day-by-day merge, against batch results."""

from __future__ import annotations

import os
import uuid

import pandas as pd
from pyspark.sql import functions as F

from compare import assert_same
from table_dirs import odd_dir
from riskloom.plans import live
from riskloom.sources.schemas import OPERATIONS, TRANSACTIONS
from riskloom.sources.tables import read_table
from riskloom.streaming import activity, gaps, upsert


def _fresh(scratch: str, name: str) -> str:
    return f"{scratch}/{name}-{uuid.uuid4().hex}"


def test_daily_activity_restart_counts_every_row_once(spark, scratch):
    ops = read_table(spark, odd_dir(), "operations")
    work = _fresh(scratch, "stream")
    src = f"{work}/source"
    # First delivery: the first ten days of both splits, in two files of one folder.
    ops.where("day <= 10").repartition(2).write.mode("append").parquet(src)
    table, ck = f"{work}/table", f"{work}/checkpoint"
    q = activity.start_daily_activity(spark, src, table, ck, max_files_per_trigger=1)
    q.awaitTermination()
    first = activity.daily_activity_table(spark, table).count()
    assert first > 0
    # Second delivery after a stop: later days plus late rows of days already seen.
    ops.where("day > 10").write.mode("append").parquet(src)
    ops.where("day <= 3").write.mode("append").parquet(src)
    activity.start_daily_activity(spark, src, table, ck, max_files_per_trigger=1).awaitTermination()
    # A third start with nothing new must not change anything.
    activity.start_daily_activity(spark, src, table, ck).awaitTermination()
    got = activity.daily_activity_table(spark, table)
    late = ops.where("day <= 3")
    expected = activity.daily_activity(ops.unionByName(late))
    cols = ["uid", "split", "day", "n", "n_success", "last_time"]
    g = got.toPandas().sort_values(cols[:3]).reset_index(drop=True)[cols]
    e = expected.toPandas().sort_values(cols[:3]).reset_index(drop=True)[cols]
    pd.testing.assert_frame_equal(g, e, check_dtype=False)


def test_transaction_totals_restart(spark, scratch):
    trans = read_table(spark, odd_dir(), "transactions")
    work = _fresh(scratch, "totals")
    src, table, ck = f"{work}/source", f"{work}/table", f"{work}/checkpoint"
    trans.where("day % 2 = 0").write.mode("append").parquet(src)
    activity.start_transaction_totals(spark, src, table, ck).awaitTermination()
    trans.where("day % 2 = 1").write.mode("append").parquet(src)
    activity.start_transaction_totals(spark, src, table, ck).awaitTermination()
    got = activity.transaction_totals_table(spark, table)
    assert_same(got, live.STREAMING_TRANSACTION_TOTALS_SQL, odd_dir())


def _hand_ops(spark):
    rows = [
        # uid, day, device_code1, split
        (1, 1, "a", "train"), (1, 1, "a", "train"), (1, 1, None, "train"),
        (1, 2, "b", "train"), (1, 2, "a", "train"),
        (2, 2, None, "train"), (2, 3, "A", "score"), (2, 3, "a", "score"),
        (3, 3, "a ", "score"), (1, 3, "b", "score"),
    ]
    df = spark.createDataFrame(rows, "uid long, day int, device_code1 string, split string")
    return df


def _expected(df) -> pd.DataFrame:
    p = df.toPandas()
    out = p.groupby("uid").agg(n_ops=("day", "size"), n_device_code1=("device_code1", "nunique"),
                               first_day=("day", "min"), last_day=("day", "max")).reset_index()
    return out.sort_values("uid").reset_index(drop=True)


def _table(spark, root) -> pd.DataFrame:
    return upsert.feature_table(spark, root).toPandas().sort_values("uid").reset_index(drop=True)


def test_merge_equals_batch_and_is_idempotent(spark, scratch):
    ops = _hand_ops(spark)
    root = _fresh(scratch, "upsert")
    batches = upsert.batches_of(ops)
    assert [(b.day, b.split) for b in batches] == sorted((b.day, b.split) for b in batches)
    upsert.merge_all(spark, root, ops)
    expected = _expected(ops)
    pd.testing.assert_frame_equal(_table(spark, root), expected, check_dtype=False)
    version = upsert.current_version(spark, root)
    assert version == len(batches)
    # Merging any batch again is a no-op.
    assert upsert.merge_batch(spark, root, ops, batches[0]) == version
    upsert.merge_all(spark, root, ops)
    assert upsert.current_version(spark, root) == version
    pd.testing.assert_frame_equal(_table(spark, root), expected, check_dtype=False)


def test_merge_resumes_after_a_failed_merge(spark, scratch):
    ops = _hand_ops(spark)
    root = _fresh(scratch, "upsert-fail")
    batches = upsert.batches_of(ops)
    for b in batches[:2]:
        upsert.merge_batch(spark, root, ops, b)
    # A merge that died after writing its data but before its commit row.
    bogus = spark.createDataFrame([(9, 99, 99, 1, 1)], "uid long, n_ops long, n_device_code1 long, "
                                                      "first_day int, last_day int")
    bogus.write.parquet(f"{root}/features/v=3")
    spark.createDataFrame([(9, "zzz")], "uid long, device_code1 string").write.parquet(f"{root}/devices/v=3")
    assert upsert.current_version(spark, root) == 2
    upsert.merge_all(spark, root, ops)
    pd.testing.assert_frame_equal(_table(spark, root), _expected(ops), check_dtype=False)


def test_feature_table_upsert_on_odd_tables(spark, scratch):
    assert_same(live.feature_table_upsert(spark, odd_dir(), _fresh(scratch, "upsert-odd")),
                live.FEATURE_TABLE_UPSERT_SQL, odd_dir())
    assert os.path.isdir(odd_dir())


def test_merge_of_both_logs_on_odd_tables(spark, scratch):
    assert_same(live.feature_table_upsert_transactions(spark, odd_dir(), _fresh(scratch, "upsert-both")),
                live.FEATURE_TABLE_UPSERT_TRANSACTIONS_SQL, odd_dir())


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, scratch):
    rows = [(uid, 1, "a", "train") for uid in range(40)] + [(7, 2, "b", "train")]
    ops = spark.createDataFrame(rows, "uid long, day int, device_code1 string, split string")
    payments = [(7, 2, "train", 2.5), (7, 2, "train", None), (99, 2, "train", float("nan"))]
    trans = spark.createDataFrame(payments, "uid long, day int, split string, trans_amt double")
    root = _fresh(scratch, "buckets")
    upsert.merge_batch(spark, root, ops, upsert.Batch("train", 1), trans, buckets=8)
    upsert.merge_batch(spark, root, ops, upsert.Batch("train", 2), trans)
    first, second = upsert.committed(spark, root)
    assert len(first.written) == 8 and len(second.written) <= 2 and second.buckets == 8
    got = {r["uid"]: tuple(r)[1:] for r in upsert.account_features(spark, root).collect()}
    assert len(got) == 41
    assert got[7] == (2, 2, 1, 2, 2, 2.5)
    assert got[8] == (1, 1, 1, 1, None, None)
    assert got[99] == (None, None, None, None, 1, 0.0)
    before = {r["uid"]: r["n_ops"] for r in upsert.account_features(spark, root, version=1).collect()}
    assert before == {uid: 1 for uid in range(40)}


def test_a_late_event_corrects_both_neighbours(spark, scratch):
    work = _fresh(scratch, "late")
    paths = f"{work}/ops", f"{work}/trans", f"{work}/table", f"{work}/checkpoint"
    spark.createDataFrame([], TRANSACTIONS).write.parquet(paths[1])
    expected = {("00:00:10", "00:00:45"): [(None, -35), (35, None)],
                ("00:00:15",): [(None, -5), (5, -30), (30, None)],
                ("00:00:15", "bad"): [(None, -5), (5, 0), (0, -30), (30, None)]}
    for times, result in expected.items():
        rows = spark.createDataFrame([(1, 3, t, "train") for t in times], "uid long, day int, time string, split string")
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in OPERATIONS if f.name not in rows.columns]
        rows.select("*", *missing).write.mode("append").parquet(paths[0])
        gaps.start_event_gaps(spark, *paths).awaitTermination()
        got = gaps.event_gaps_table(spark, paths[2]).collect()
        assert sorted(((r["before_time"], r["next_time"]) for r in got), key=lambda g: (g[0] is not None, g[1] is None, g)) \
            == sorted(result, key=lambda g: (g[0] is not None, g[1] is None, g))


def test_one_state_entry_keeps_the_gaps_of_many_accounts():
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    state = State()

    def place(*events):
        [rows] = gaps.place_events(("op", 3, 0), iter([pd.DataFrame(events, columns=["uid", "time_stamp"])]), state)
        return sorted(rows.drop(columns="log").itertuples(index=False, name=None))

    assert place((2, 50), (1, 10), (1, 40), (2, 50)) == [(1, 10, 1, 10, 40), (1, 40, 1, 10, 40), (2, 50, 2, 50, 50)]
    assert place((1, 20)) == [(1, 10, 1, 10, 20), (1, 20, 1, 10, 40), (1, 40, 1, 20, 40)]
    assert place((2, 45)) == [(2, 45, 1, 45, 50), (2, 50, 2, 45, 50)]
