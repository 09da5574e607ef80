"""Latest version per key.

Reloads give the same bar, recommendation or profile again under a fresh id.
The current version of a key is the row with the greatest ``(loaded_at, _id)``.
It is found as the maximum of a struct that starts with those two fields: an
ordinary aggregate, so each task keeps one candidate per key before the
shuffle and a hot key costs no more than a cold one. No sort, no window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str | Column],
    order: Sequence[str] = ("loaded_at", "_id"),
    count_as: str | None = "versions",
) -> DataFrame:
    """One row per key: the key columns, the latest row's ``order`` and ``payload`` fields
    and, when ``count_as`` is given, the number of rows of the key."""
    fields = [F.col(c) if isinstance(c, str) else c for c in (*order, *payload)]
    aggs = [F.max(F.struct(*fields)).alias("_latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    grouped = df.groupBy(*keys).agg(*aggs)
    rest = [count_as] if count_as else []
    return grouped.select(*keys, "_latest.*", *rest)
