"""Per-key aggregates: counts, distinct counts, amount statistics, sequences.

Every builder emits one fused ``agg`` per input where possible.  Statistics
that need a group's whole value distribution -- exact median, mode, distinct
count -- are computed from a pre-aggregated ``(key, column, value, count)``
table, and the median from distributed running counts over it, so a key
holding a large share of all rows never has its values gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from riskloom.functions.scalars import hour_of_day
from riskloom.functions.stats import shape_stats, summary_stats
from riskloom.operators.ordered import running_totals

# The eleven statistics of an amount column, in output order.
AMOUNT_STATS = ("count", "nun", "max", "min", "mean", "sum", "std", "skew", "kur", "median", "modz")
#: Columns whose distinct values a task holds at a time.
COLUMNS_PER_TASK = 2


def _distinct_text(df: DataFrame, c: str):
    """Column ``c`` as text that is equal exactly when the values group together.

    Floating zeros of either sign are one value when grouped, so they are
    written alike; every other value keeps a distinct text form.
    """
    x = F.col(c)
    if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        x = F.when(x == 0, F.lit(0.0)).otherwise(x)
    return x.cast("string")


def cardinality_features(df: DataFrame, key: str, columns: Sequence[str], prefix: str) -> DataFrame:
    """``<prefix><c>_count`` and ``<prefix><c>_nun`` for each column, one row per key.

    Rows are unpivoted to ``(key, column, value)`` and counted per triple with
    map-side combining, so repeats collapse before the shuffle and a hot key's
    values spread over tasks by value.  A second aggregation per
    ``(key, column)`` and a pivot back to one row per key follow, both on
    already reduced rows.  This avoids the row expansion of one distinct
    aggregate per column in a single ``agg``.  A marker entry per row keeps keys
    whose values are all null.  A few columns are read at a time, so the values
    that a task combines don't grow with the number of columns.
    """
    cols = list(columns)
    entries = [F.struct(F.lit(i).alias("i"), _distinct_text(df, c).alias("v")) for i, c in enumerate(cols)]
    entries.append(F.struct(F.lit(-1).alias("i"), F.lit("").alias("v")))
    parts = [df.select(key, F.inline(F.array(*entries[i:i + COLUMNS_PER_TASK]))) for i in range(0, len(entries), COLUMNS_PER_TASK)]
    long = reduce(DataFrame.union, parts).where(F.col("v").isNotNull())
    pairs = long.groupBy(key, "i", "v").agg(F.count(F.lit(1)).alias("cnt"))
    wide = pairs.groupBy(key).pivot("i", list(range(-1, len(cols)))).agg(
        F.sum("cnt").alias("count"), F.count(F.lit(1)).alias("nun"))
    out = [F.col(key)]
    for i, c in enumerate(cols):
        out += [F.coalesce(F.col(f"{i}_count"), F.lit(0)).cast("long").alias(f"{prefix}{c}_count"),
                F.coalesce(F.col(f"{i}_nun"), F.lit(0)).cast("long").alias(f"{prefix}{c}_nun")]
    return wide.select(*out)


def value_count_table(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Long ``(key, name, value, cnt)``: how often each non-null value occurs per key and column.

    Columns are read one at a time, as amounts seldom repeat and a task holds all values that it reads.
    """
    parts = [df.select(key, F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in columns]
    long = reduce(DataFrame.union, parts).where(F.col("value").isNotNull())
    return long.groupBy(key, "name", "value").agg(F.count(F.lit(1)).alias("cnt"))


def distribution_stats(counts: DataFrame, key: str) -> DataFrame:
    """Exact median, most frequent value (smallest on ties) and distinct count per key and name.

    ``counts`` is a ``value_count_table``.  The median is the mean of the values
    at positions floor((n+1)/2) and floor(n/2)+1 of the sorted values, found
    with distributed running counts rather than by collecting a group's values.
    """
    run = running_totals(counts, {"_cum": F.col("cnt"), "_nun": F.lit(1).cast("long")},
                         [F.col("value").asc()], [key, "name"], with_totals=True)
    n = F.col("_cum_total")
    lo_pos, hi_pos = F.floor((n + 1) / 2), F.floor(n / 2) + 1
    start = F.col("_cum") - F.col("cnt")
    covers_lo = (start < lo_pos) & (lo_pos <= F.col("_cum"))
    covers_hi = (start < hi_pos) & (hi_pos <= F.col("_cum"))
    middle = run.where(covers_lo | covers_hi).groupBy(key, "name").agg(
        ((F.max(F.when(covers_lo, F.col("value"))) + F.max(F.when(covers_hi, F.col("value")))) / 2)
        .alias("median"),
        F.max("_nun_total").alias("nun"),
    )
    mode = counts.groupBy(key, "name").agg(
        F.min_by("value", F.struct(-F.col("cnt"), F.col("value"))).alias("modz"))
    return middle.join(mode, [key, "name"])


def amount_statistics(df: DataFrame, key: str, columns: Sequence[str], prefix: str = "") -> DataFrame:
    """Eleven statistics per key for each numeric column over its non-null values.

    ``count``, ``nun``, ``max``, ``min``, ``mean``, ``sum`` (0 without values),
    sample ``std``, population ``skew`` and excess ``kur`` (NULL when the second
    moment is 0), exact ``median`` and ``modz``, the most frequent value.
    Callers turn NaN into NULL first.
    """
    algebraic = df.groupBy(key).agg(*[
        a for c in columns
        for a in [F.count(c).alias(f"{prefix}{c}_count"), *summary_stats(c, f"{prefix}{c}"),
                  *shape_stats(c, f"{prefix}{c}")]
    ])
    dist = distribution_stats(value_count_table(df, key, columns), key)
    wide = dist.groupBy(key).agg(*[
        F.max(F.when(F.col("name") == c, F.col(stat))).alias(f"{prefix}{c}_{stat}")
        for c in columns for stat in ("nun", "median", "modz")
    ])
    out = algebraic.join(wide, key, "left")
    ordered = [key] + [f"{prefix}{c}_{s}" for c in columns for s in AMOUNT_STATS]
    return out.select(*[
        F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) if n.endswith("_nun") else F.col(n)
        for n in ordered
    ])


def event_counts(spine: DataFrame, logs: dict[str, DataFrame], key: str = "uid") -> DataFrame:
    """Rows per key in each log, NULL (not 0) for a key without rows in that log."""
    out = spine.select(key).distinct()
    for name, log in logs.items():
        out = out.join(log.groupBy(key).agg(F.count(F.lit(1)).alias(f"{name}_uid_count")), key, "left")
    return out


def pair_counts(df: DataFrame, key: str = "uid", kind: str = "mode", counted: str = "version") -> DataFrame:
    """Non-null ``counted`` per ``(key, kind)`` and non-null ``kind`` per key.

    The per-key total is a window over the already aggregated pairs, which hold
    at most one row per kind value for each key.
    """
    from pyspark.sql import Window

    pairs = (df.where(F.col(kind).isNotNull()).groupBy(key, kind)
             .agg(F.count(counted).alias(f"{counted}_count"), F.count(F.lit(1)).alias("_rows")))
    return pairs.select(key, kind, f"{counted}_count",
                        F.sum("_rows").over(Window.partitionBy(key)).alias(f"{key}_{kind}_count"))


def auto_features(df: DataFrame, key: str, prefix: str, exclude: Sequence[str] = ("split",),
                  numeric_stats: bool = True) -> DataFrame:
    """Aggregates chosen by column type, one row per key.

    Every column but the key and ``exclude`` gets a count and a distinct count;
    numeric columns (when ``numeric_stats``) also get max, min, sum, mean and
    sample std.  Counts come from ``cardinality_features``; the numeric
    statistics are one fused aggregation joined to them on the key.
    """
    fields = [f for f in df.schema.fields if f.name != key and f.name not in exclude]
    names = [f.name for f in fields]
    counts = cardinality_features(df, key, names, prefix)
    numeric = [f.name for f in fields if numeric_stats and isinstance(f.dataType, NumericType)
               and not isinstance(f.dataType, StringType)]
    order = []
    aggs = []
    for c in names:
        order += [f"{prefix}{c}_count", f"{prefix}{c}_nun"]
        if c in numeric:
            s = summary_stats(c, f"{prefix}{c}")
            picked = [s[0], s[1], s[3], s[2], s[4]]
            aggs.extend(picked)
            order += [f"{prefix}{c}_{stat}" for stat in ("max", "min", "sum", "mean", "std")]
    if not aggs:
        return counts
    stats = df.groupBy(key).agg(*aggs)
    return counts.join(stats, key).select(key, *order)


def activity_sequences(df: DataFrame, key: str = "uid", day: str = "day", time: str = "time") -> DataFrame:
    """Per key, hours of day in (day, time) order and days in order, each joined with ':'.

    Rows are first counted per ``(key, day, time)``, so each key's list holds
    one entry per distinct instant with its multiplicity, and is expanded only
    when the text is built.
    """
    per_instant = (df.groupBy(key, day, time)
                   .agg(F.count(F.lit(1)).alias("_n"))
                   .withColumn("_h", hour_of_day(time)))
    entry = F.struct(F.col(day).alias("d"), F.col(time).alias("t"), F.col("_h").alias("h"),
                     F.col("_n").alias("n"))
    seqs = per_instant.groupBy(key).agg(F.sort_array(F.collect_list(entry)).alias("_e"))
    hours = F.flatten(F.transform(
        F.filter("_e", lambda e: e["h"].isNotNull()),
        lambda e: F.array_repeat(e["h"].cast("string"), e["n"].cast("int"))))
    days = F.flatten(F.transform("_e", lambda e: F.array_repeat(e["d"].cast("string"), e["n"].cast("int"))))
    return seqs.select(key, F.when(F.size(hours) > 0, F.array_join(hours, ":")).alias("hour_seq"),
                       F.array_join(days, ":").alias("day_seq"))
