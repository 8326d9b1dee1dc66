"""Statistic expressions that fuse into a single ``agg``.

Each builder returns a list of aliased aggregate ``Column``s so that any mix of
statistics over any number of columns becomes one aggregation with partial
(map-side) combining.  Only algebraic statistics live here; exact medians,
modes and distinct counts for possibly hot groups are built by
``riskloom.operators.aggregates`` on pre-aggregated value counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.scalars import ColumnLike, col


def moment_skew(c: ColumnLike) -> Column:
    """Population skewness m3 / m2^1.5; NULL when m2 is 0 or there are no values."""
    return F.skewness(col(c))


def moment_kurtosis(c: ColumnLike) -> Column:
    """Excess kurtosis m4 / m2^2 - 3 from population moments; NULL when m2 is 0."""
    return F.kurtosis(col(c))


def count_stats(c: ColumnLike, prefix: str) -> list[Column]:
    """``<prefix>_count`` (non-null values) and ``<prefix>_nun`` (distinct non-null)."""
    x = col(c)
    return [F.count(x).alias(f"{prefix}_count"), F.count_distinct(x).alias(f"{prefix}_nun")]


def summary_stats(c: ColumnLike, prefix: str) -> list[Column]:
    """Max, min, mean, sum (0 without values) and sample std of a numeric column."""
    x = col(c)
    return [
        F.max(x).alias(f"{prefix}_max"),
        F.min(x).alias(f"{prefix}_min"),
        F.avg(x).alias(f"{prefix}_mean"),
        F.coalesce(F.sum(x), F.lit(0)).alias(f"{prefix}_sum"),
        F.stddev_samp(x).alias(f"{prefix}_std"),
    ]


def shape_stats(c: ColumnLike, prefix: str) -> list[Column]:
    """Population skewness and excess kurtosis."""
    return [moment_skew(c).alias(f"{prefix}_skew"), moment_kurtosis(c).alias(f"{prefix}_kur")]


def small_group_stats(c: ColumnLike, prefix: str, std: str = "samp",
                      names: dict[str, str] | None = None) -> list[Column]:
    """Mean, max, min, mode, std, skew, kurtosis and exact median of a short series.

    For series whose length is bounded per group (one value per active day or
    week), where the exact median and mode hold at most that many values.  The
    mode is the most frequent value, the smallest on ties.
    """
    x = col(c).cast("double")
    n = names or {}
    sd = F.stddev_samp(x) if std == "samp" else F.stddev_pop(x)
    return [
        F.avg(x).alias(f"{prefix}_{n.get('mean', 'mean')}"),
        F.max(x).alias(f"{prefix}_{n.get('max', 'max')}"),
        F.min(x).alias(f"{prefix}_{n.get('min', 'min')}"),
        F.mode(x, deterministic=True).alias(f"{prefix}_{n.get('mode', 'mode')}"),
        sd.alias(f"{prefix}_{n.get('std', 'std')}"),
        moment_skew(x).alias(f"{prefix}_{n.get('skew', 'skew')}"),
        moment_kurtosis(x).alias(f"{prefix}_{n.get('kur', 'kur')}"),
        F.median(x).alias(f"{prefix}_{n.get('median', 'median')}"),
    ]
