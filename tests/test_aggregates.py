"""Distinct counts of wide tables: right, and with few columns' values in a task."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskloom.operators import aggregates


def test_a_task_combines_the_values_of_few_columns(spark, tmp_path):
    names = [f"c{i}" for i in range(11)]
    rows = spark.range(60).select((F.col("id") % 3).alias("uid"), *[F.when(F.col("id") % 2 == 0, F.col("id") % (i + 1)).alias(c) for i, c in enumerate(names)])
    rows.coalesce(1).write.parquet(f"{tmp_path}/rows")
    counts = aggregates.cardinality_features(spark.read.parquet(f"{tmp_path}/rows"), "uid", names, "n_")
    group = "distinct counts"
    spark.sparkContext.setJobGroup(group, group)
    found = {r["uid"]: r for r in counts.collect()}
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 6 in [s.numTasks for s in stages if s]    # eleven columns and the rows themselves, two in each task
    for uid in range(3):
        for i, c in enumerate(names):
            values = [n % (i + 1) for n in range(60) if n % 3 == uid and n % 2 == 0]
            assert (found[uid][f"n_{c}_count"], found[uid][f"n_{c}_nun"]) == (len(values), len(set(values)))


def test_a_task_counts_the_values_of_one_amount(spark, tmp_path):
    rows = spark.range(20).select((F.col("id") % 2).alias("uid"), (F.col("id") % 4).alias("a"), F.when(F.col("id") < 6, 1.5).alias("b"))
    rows.coalesce(1).write.parquet(f"{tmp_path}/rows")
    counts = aggregates.value_count_table(spark.read.parquet(f"{tmp_path}/rows"), "uid", ["a", "b"])
    group = "value counts"
    spark.sparkContext.setJobGroup(group, group)
    found = {tuple(r) for r in counts.collect()}
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 2 in [s.numTasks for s in stages if s]
    assert found == {(u, "a", float(v), 5) for u in (0, 1) for v in (u, u + 2)} | {(0, "b", 1.5, 3), (1, "b", 1.5, 3)}
