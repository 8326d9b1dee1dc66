"""Order-dependent computations that stay parallel under skew.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of one key to
one task, and an unpartitioned window sends the whole table there.  Here rows
are range-partitioned on ``(group, order)`` instead, so a hot group is spread
over many consecutive partitions.  Each partition's totals (or edge rows) form
a table with at most one row per partition; its running sums give each
partition's starting offset, which is broadcast back -- its size is bounded by
the partition count, not by the data.  The range-partitioned rows are
checkpointed to the shared checkpoint folder so that partition ids stay fixed
between the offset job and the final job and lineage is cut.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import ensure_checkpoint_dir


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _group_struct(group_by: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in group_by]) if group_by else F.struct(F.lit(0).alias("_"))


def _ranged(df: DataFrame, sort: Sequence[Column], num_partitions: int | None) -> DataFrame:
    """Range-partition on ``sort``, tag rows with their partition id, checkpoint."""
    ensure_checkpoint_dir(df.sparkSession)
    n = _partitions(df, num_partitions)
    ranged = df.repartitionByRange(n, *sort).withColumn("_pid", F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def running_totals(df: DataFrame, values: Mapping[str, Column], order_by: Sequence[Column],
                   group_by: Sequence[str] = (), num_partitions: int | None = None,
                   with_totals: bool = False) -> DataFrame:
    """Add inclusive running sums of ``values`` in ``order_by`` order within each group.

    ``order_by`` holds sort expressions (``F.col('score').desc()``) and must be a
    total order inside a group, ties broken by a key, so that results do not
    depend on partitioning.  Returns the input columns plus one column per entry
    of ``values``; with ``with_totals`` also ``<name>_total``, the sum over the
    whole group, without a join back to a per-group table.
    """
    tmp = {f"_v{i}": expr for i, expr in enumerate(values.values())}
    base = df.withColumns(tmp).withColumn("_g", _group_struct(group_by))
    sort = [F.col(c).asc() for c in group_by] + list(order_by)
    ranged = _ranged(base, sort, num_partitions)

    # First and last group of every partition with their totals there: one row per partition.
    bounds = ranged.groupBy("_pid").agg(F.min("_g").alias("_first"), F.max("_g").alias("_last"))
    edge = (
        ranged.join(F.broadcast(bounds), "_pid")
        .groupBy("_pid", "_first", "_last")
        .agg(*[F.sum(F.when(F.col("_g").eqNullSafe(F.col("_last")), F.col(k))).alias(f"_l{k}")
               for k in tmp],
             *[F.sum(F.when(F.col("_g").eqNullSafe(F.col("_first")), F.col(k))).alias(f"_f{k}")
               for k in tmp])
    )
    # A group continuing into the next non-empty partition starts there at the total
    # of its rows in all earlier partitions; symmetrically, rows in a partition whose
    # last group goes on get the total of that group in all later partitions.
    by_pid = Window.orderBy("_pid")
    pre = Window.partitionBy("_last").orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0)
    suf = Window.partitionBy("_first").orderBy("_pid").rowsBetween(0, Window.unboundedFollowing)
    spans = edge.select(
        "_pid", "_first", "_last",
        F.lead("_pid").over(by_pid).alias("_next_pid"),
        F.lag("_pid").over(by_pid).alias("_prev_pid"),
        *[F.sum(f"_l{k}").over(pre).alias(f"_pre{k}") for k in tmp],
        *[F.sum(f"_f{k}").over(suf).alias(f"_suf{k}") for k in tmp],
    )
    offsets = spans.where(F.col("_next_pid").isNotNull()).select(
        F.col("_next_pid").alias("_opid"), F.col("_last").alias("_og"),
        *[F.col(f"_pre{k}").alias(f"_o{k}") for k in tmp])
    joined = ranged.join(
        F.broadcast(offsets),
        (F.col("_pid") == F.col("_opid")) & F.col("_g").eqNullSafe(F.col("_og")), "left")
    if with_totals:
        suffixes = spans.where(F.col("_prev_pid").isNotNull()).select(
            F.col("_prev_pid").alias("_spid"), F.col("_first").alias("_sg"),
            *[F.col(f"_suf{k}").alias(f"_s{k}") for k in tmp])
        joined = joined.join(
            F.broadcast(suffixes),
            (F.col("_pid") == F.col("_spid")) & F.col("_g").eqNullSafe(F.col("_sg")), "left")

    part = Window.partitionBy("_pid", "_g")
    w = part.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    out = []
    for name, k in zip(values.keys(), tmp.keys()):
        before = F.coalesce(F.col(f"_o{k}"), F.lit(0))
        out.append((F.sum(k).over(w) + before).alias(name))
        if with_totals:
            after = F.coalesce(F.col(f"_s{k}"), F.lit(0))
            out.append((F.sum(k).over(part) + before + after).alias(f"{name}_total"))
    return joined.select(*[F.col(c) for c in df.columns], *out)


def ranked(df: DataFrame, order_by: Sequence[Column], group_by: Sequence[str] = (),
           name: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """1-based row position in ``order_by`` order within each group (a distributed row_number)."""
    return running_totals(df, {name: F.lit(1).cast("long")}, order_by, group_by, num_partitions)


def neighbor_values(df: DataFrame, value: str, order_by: Sequence[str], group_by: Sequence[str] = (),
                    prev_name: str = "prev_value", next_name: str = "next_value",
                    num_partitions: int | None = None) -> DataFrame:
    """Add the previous and next row's ``value`` within each group, ascending ``order_by``.

    The first row of a group gets NULL as previous value and the last row NULL as
    next value.  Like ``running_totals`` this spreads a hot group over many tasks:
    the only state crossing partitions is each partition's first and last row.
    """
    sort = [F.col(c).asc() for c in group_by] + [F.col(c).asc() for c in order_by]
    ranged, group = _ranged(df, sort, num_partitions), _group_struct(group_by)

    edge = F.struct(group.alias("g"), *[F.col(c) for c in order_by], F.col(value).alias("v"))
    bounds = ranged.groupBy("_pid").agg(F.min(edge).alias("_first"), F.max(edge).alias("_last"))
    by_pid = Window.orderBy("_pid")
    edges = bounds.select(
        F.col("_pid").alias("_epid"),
        F.lag("_last").over(by_pid).alias("_prev_last"),
        F.lead("_first").over(by_pid).alias("_next_first"),
    )
    # The edges join after the window, so its sort holds no more than the rows themselves.
    w = Window.partitionBy("_pid", *group_by).orderBy(*[F.col(c).asc() for c in order_by])
    placed = ranged.withColumns({
        "_before": F.lag(value).over(w), "_after": F.lead(value).over(w),
        "_is_first": F.lag(F.lit(1)).over(w).isNull(), "_is_last": F.lead(F.lit(1)).over(w).isNull()})
    joined = placed.join(F.broadcast(edges), F.col("_pid") == F.col("_epid"), "left")
    prev_val = F.when(F.col("_is_first") & F.col("_prev_last.g").eqNullSafe(group),
                      F.col("_prev_last.v")).otherwise(F.col("_before"))
    next_val = F.when(F.col("_is_last") & F.col("_next_first.g").eqNullSafe(group),
                      F.col("_next_first.v")).otherwise(F.col("_after"))
    return joined.select(*[F.col(c) for c in df.columns], prev_val.alias(prev_name),
                         next_val.alias(next_name))
