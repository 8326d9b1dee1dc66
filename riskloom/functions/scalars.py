"""Row-level ``Column`` expressions: clock times, epochs, keys, amounts, labels.

All of them compile into Spark's generated code; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Days of the month flagged as high-activity days.
SPECIAL_DAYS = (7, 14, 21, 28)

# Exact "HH:MM:SS" clock time: hour 00-23, minute and second 00-59.
CLOCK_TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnLike) -> Column:
    """NaN becomes NULL, so that counts, means and extremes skip it."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def is_clock_time(c: ColumnLike) -> Column:
    """True for an exact ``HH:MM:SS`` time; false for null, padded or out-of-range text."""
    t = col(c)
    return F.coalesce((F.length(t) == 8) & t.rlike(CLOCK_TIME_PATTERN), F.lit(False))


def event_epoch(day: ColumnLike, time: ColumnLike, month: ColumnLike,
                year: int = 2018, tz: str = "UTC") -> Column:
    """Epoch seconds of ``year-month-day time`` read in zone ``tz``; NULL for bad dates."""
    t = col(time)
    ts = F.try_make_timestamp(
        F.lit(year), col(month) if not isinstance(month, int) else F.lit(month), col(day),
        F.substring(t, 1, 2).cast("int"), F.substring(t, 4, 2).cast("int"),
        F.substring(t, 7, 2).cast("int"), F.lit(tz),
    )
    return F.unix_seconds(ts)


def split_month(split: ColumnLike, train_month: int = 7, score_month: int = 8) -> Column:
    """Month of a log row: the train log covers one month and the score log the next."""
    s = col(split)
    return (F.when(s == "train", F.lit(train_month))
            .when(s == "score", F.lit(score_month)).cast("int"))


def hour_of_day(time: ColumnLike) -> Column:
    """Leading two digits of a time as an hour 0-23; NULL when they are not one."""
    head = F.substring(col(time), 1, 2)
    return F.when(head.rlike(r"^([01][0-9]|2[0-3])$"), head.cast("int"))


def week_of_month(day: ColumnLike) -> Column:
    """Days 1-7 give week 1, ..., 22-28 week 4, 29 and later week 5; below 1 NULL."""
    d = col(day)
    return F.when(d >= 1, F.least(F.ceil(d / F.lit(7)), F.lit(5))).cast("int")


def special_day_flag(day: ColumnLike, days: Sequence[int] = SPECIAL_DAYS) -> Column:
    """1 when the day is one of ``days``, else 0."""
    return F.when(col(day).isin(list(days)), F.lit(1)).otherwise(F.lit(0))


def composite_key(*parts: ColumnLike, missing: str = "?") -> Column:
    """Concatenate parts without separator, each null part as ``missing``.

    NULL when every part is null.  Values are neither trimmed nor case-folded.
    """
    cs = [col(p) for p in parts]
    joined = F.concat(*[F.coalesce(c, F.lit(missing)) for c in cs])
    return F.when(F.coalesce(*cs).isNull(), F.lit(None).cast("string")).otherwise(joined)


def total_amount(amount: ColumnLike, balance: ColumnLike) -> Column:
    """Amount plus balance after the payment; NULL when either is null or NaN."""
    return nan_to_null(amount) + nan_to_null(balance)


def amount_share(amount: ColumnLike, balance: ColumnLike) -> Column:
    """Amount divided by ``total_amount``; NULL when the total is null or 0."""
    total = total_amount(amount, balance)
    return F.when(total != 0, nan_to_null(amount) / total)


def binarize_label(label: ColumnLike, positive: int = 1, pos_value: int = 1,
                   neg_value: int = -1) -> Column:
    """Recode a label: ``positive`` to ``pos_value`` and anything else to ``neg_value``."""
    return F.when(col(label) == positive, F.lit(pos_value)).otherwise(F.lit(neg_value))


def md5_rank_key(seed: int | str, *parts: ColumnLike) -> Column:
    """Lower-case md5 hex digest of ``'<seed>:' + parts joined by ':'``.

    A reproducible shuffle key that depends only on the row's own values, never
    on partitioning or arrival order.
    """
    pieces: list[Column] = [F.lit(f"{seed}:")]
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(":"))
        pieces.append(col(p).cast("string"))
    return F.md5(F.concat(*pieces))
