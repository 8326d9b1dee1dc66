"""Key-preserving joins: feature tables onto spines, same-instant matches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.scalars import nan_to_null


def attach_features(spine: DataFrame, features: Sequence[DataFrame], key: str = "uid") -> DataFrame:
    """Left-join per-key feature tables onto a spine; keys without rows get NULLs.

    Each feature table must hold one row per key, so the spine's row count is kept.
    """
    out = spine
    for f in features:
        out = out.join(f, key, "left")
    return out


def same_instant_join(left: DataFrame, right: DataFrame, keys: Sequence[str] = ("uid", "day"),
                      time: str = "time", value: str = "trans_amt") -> DataFrame:
    """Give each left row the ``value`` of every right row with equal keys and time.

    Times compare as exact text and a null time matches a null time.  A left row
    with k matches yields k rows; with none, one row with NULL.  Skewed keys are
    left to adaptive skew-join splitting.
    """
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], F.col(time).alias("_r_time"),
                     nan_to_null(value).alias(value))
    cond = [F.col(k) == F.col(f"_r_{k}") for k in keys] + [F.col(time).eqNullSafe(F.col("_r_time"))]
    joined = left.join(r, cond, "left")
    return joined.select(*[F.col(c) for c in left.columns], F.col(value))
