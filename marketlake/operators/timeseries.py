"""Per-ticker time series over daily bars and daily sentiment.

Every window here is partitioned by ticker (or company) and ordered by day.
The length of such a partition is bounded by the calendar, about 250 bars or
365 days per year of history, however many tickers or rows the lake holds, so
no task ever holds more than one ticker's history at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_number(day: Column | str) -> Column:
    """Days since 1970-01-01, for calendar-day range windows."""
    return F.unix_date(F.col(day) if isinstance(day, str) else day)


def with_previous(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Add the value of the same key's previous row in day order (NULL for the first)."""
    w = Window.partitionBy(key).orderBy("day")
    return df.withColumn(name, F.lag(value).over(w))


def simple_return(close: Column, prev_close: Column) -> Column:
    return F.when(prev_close != 0, close / prev_close - 1)


def log_return(close: Column, prev_close: Column) -> Column:
    return F.when((close > 0) & (prev_close > 0), F.log(close / prev_close))


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    A row-number filter lets Spark insert a per-partition group limit before
    the shuffle, so only ``k`` candidates per group and task are exchanged.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def asof_backward(
    left: DataFrame,
    right: DataFrame,
    key: str,
    fields: list[str],
    inclusive: bool = True,
) -> DataFrame:
    """For each ``left`` row, the ``fields`` of the latest ``right`` row of the same key
    with ``day`` on or before (``inclusive``) or strictly before the left day.

    Both sides are unioned and scanned once per key in day order; the last
    non-null right value is carried forward. No pairs are formed.
    """
    return _asof(left, right, key, fields, backward=True, inclusive=inclusive)


def asof_forward(left: DataFrame, right: DataFrame, key: str, fields: list[str], inclusive: bool = False) -> DataFrame:
    """For each ``left`` row, the ``fields`` of the first ``right`` row of the key strictly after
    its day, or on or after it (``inclusive``)."""
    return _asof(left, right, key, fields, backward=False, inclusive=inclusive)


def _asof(left, right, key, fields, backward, inclusive):
    left_cols = list(left.columns)
    other = [c for c in left_cols if c not in (key, "day")]
    carried = [f"_r_{f}" for f in fields]
    tagged_left = left.select(
        *left_cols,
        *[F.lit(None).cast(right.schema[f].dataType).alias(c) for f, c in zip(fields, carried)],
        F.lit(True).alias("_is_left"),
    )
    tagged_right = right.select(
        key,
        "day",
        *[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in other],
        *[F.col(f).alias(c) for f, c in zip(fields, carried)],
        F.lit(False).alias("_is_left"),
    ).select(*tagged_left.columns)
    both = tagged_left.unionByName(tagged_right)
    # On equal days, right rows sort first when a left row may see them.
    right_first = inclusive if backward else not inclusive
    tie = F.col("_is_left") if right_first else ~F.col("_is_left")
    marker = F.when(~F.col("_is_left"), F.struct(*[F.col(c).alias(f) for f, c in zip(fields, carried)]))
    # Looking ahead is looking back in the opposite order: such a frame only grows, while
    # one that runs to the end would be computed anew for every row.
    order = (F.asc("day"), tie.asc()) if backward else (F.desc("day"), tie.desc())
    ordered = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = F.last(marker, ignorenulls=True).over(ordered)
    out = both.withColumn("_found", found).where(F.col("_is_left"))
    return out.select(*left_cols, *[F.col(f"_found.{f}").alias(f) for f in fields])
