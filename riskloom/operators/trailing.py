"""Sums and account counts over the time just before each event, also for keys that hold much of a log.

Rows are first counted per key and second.  A span of time that ends at an
event touches two blocks of the span's own length: it is the start of one and
the end of the one before.  Both parts are running sums, so the cost grows with
the rows and not with the rows per span, and sums stay free of cancellation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trailing_sums(rows: DataFrame, group: Sequence[str], spans: Mapping[str, int], values: Sequence[str],
                  ts: str = "time_stamp") -> DataFrame:
    """Sums of ``values`` over the last seconds up to each event, the event and its ties included.

    ``spans`` names the lengths in seconds; the row at t - length is left out.
    Returns one row per group and distinct ``ts`` with a column ``<value>_<span>``
    each, null where no value is left.
    """
    g = list(group)
    copies = F.array(*[F.struct(F.lit(name).alias("span"), F.lit(seconds).cast("long").alias("length"), F.lit(before).alias("before"))
                       for name, seconds in spans.items() for before in (0, 1)])
    block, before = F.floor(F.col(ts) / F.col("length")), F.col("before")
    parts = (rows.groupBy(*g, ts).agg(*[F.sum(v).alias(v) for v in values])
             .withColumn("copy", F.explode(copies)).select("*", "copy.*")
             .withColumns({"block": block - before, "at": F.col(ts) - before * F.col("length"),
                           **{v: F.when(before == 0, F.col(v)) for v in values}}))
    own = Window.partitionBy(*g, "span", "block")
    until = own.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    after = own.orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, -1)
    summed = parts.select(*g, ts, "span", *[
        F.when(before == 0, F.sum(v).over(until)).otherwise(F.sum(v).over(after)).alias(v) for v in values])
    return summed.groupBy(*g, ts).agg(*[
        F.sum(F.when(F.col("span") == name, F.col(v))).alias(f"{v}_{name}") for name in spans for v in values])


def trailing_members(rows: DataFrame, key: str, member: str, seconds: int, name: str, ts: str = "time_stamp") -> DataFrame:
    """Distinct ``member`` values of each key over the last ``seconds`` up to each of its events.

    A member counts from its event on for ``seconds``.  It joins where its last
    event is longer ago and leaves where none follows in time, so the count is
    a running sum of joins and leaves, one row per key and second.
    """
    by_member = Window.partitionBy(key, member).orderBy(ts)
    t = F.col(ts)
    joins = F.coalesce(t - F.lag(ts).over(by_member) > seconds, F.lit(True)).cast("long")
    leaves = F.coalesce(F.lead(ts).over(by_member) - t > seconds, F.lit(True)).cast("long")
    changes = (rows.select(key, member, ts).distinct().withColumns({"joins": joins, "leaves": leaves})
               .select(key, F.explode(F.array(
                   F.struct(t.alias(ts), F.col("joins").alias("change")),
                   F.struct((t + seconds).alias(ts), (-F.col("leaves")).alias("change")))).alias("c"))
               .groupBy(key, F.col(f"c.{ts}").alias(ts)).agg(F.sum("c.change").alias("change")))
    return changes.select(key, ts, F.sum("change").over(Window.partitionBy(key).orderBy(ts)).alias(name))


def with_session_start(rows: DataFrame, group: Sequence[str], pause: int, ts: str = "time_stamp") -> DataFrame:
    """Add ``started``, the first event of the session; more than ``pause`` seconds without an event end one."""
    by_time = Window.partitionBy(*group).orderBy(ts)
    opens = F.coalesce(F.col(ts) - F.lag(ts).over(by_time) > pause, F.lit(True))
    seconds = (rows.select(*group, ts).distinct().withColumn("opened", F.when(opens, F.col(ts)))
               .select(*group, ts, F.max("opened").over(by_time).alias("started")))
    return rows.join(seconds, [*group, ts])
