"""Compares rows that share a bucket, in parts of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one bucket that a task compares with as many others at a time.
PART = 4096


def in_parts(rows: DataFrame, key: str, row_id: str, part: int = PART) -> DataFrame:
    """Deals each bucket out so that every two of its rows meet in some (``key``, ``x``, ``y``).

    A bucket of more than ``part`` rows is split; a row in its part ``own`` goes to every pair
    of parts that has it. Large buckets are at most one in ``part`` rows, so their list is
    small; Spark still picks the join. Rows come sorted by bucket and pair within each task.
    """
    large = rows.groupBy(key).count().where(F.col("count") > part)
    large = large.select(key, F.ceil(F.col("count") / part).cast("int").alias("parts"))
    dealt = rows.join(large, key, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64(row_id), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.withColumns({"x": F.least("own", "other"), "y": F.greatest("own", "other")}).drop("other", "parts")
    return dealt.repartition(key, "x", "y").sortWithinPartitions(key, "x", "y")


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Whole groups of neighbouring rows with equal keys; several small groups come together
    with the places where each begins, as ``(rows, starts)``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*held, batch]).combine_chunks()
        starts = _starts(table, keys)
        if len(starts) > 1:
            yield table.slice(0, starts[-1]), starts
        held = table.slice(starts[-1]).to_batches() if len(starts) else []
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, np.append(_starts(table, keys), table.num_rows)


def _starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    changed = np.ones(table.num_rows, bool)
    if table.num_rows:
        changed[1:] = False
        for key in keys:
            values = table[key].to_numpy()
            changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def spanning_links(first: np.ndarray, second: np.ndarray, close: Callable[[np.ndarray], np.ndarray], step: int = 256) -> list[tuple[int, int]]:
    """Links that connect what ``close`` connects, at most one fewer than there are rows.

    ``first`` and ``second`` are row numbers; ``close(rows)`` says, for some of ``first``, which
    of ``second`` each links with."""
    label = np.arange(max(first.max(initial=-1), second.max(initial=-1)) + 1)
    links = []
    for at in range(0, len(first), step):
        rows = first[at : at + step]
        near = close(rows)
        for k in np.flatnonzero(near.any(axis=1)):
            mates = second[near[k]]
            mates = mates[label[mates] != label[rows[k]]]
            if len(mates):
                roots, picked = np.unique(label[mates], return_index=True)
                links += [(int(rows[k]), int(mates[p])) for p in picked]
                label[np.isin(label, roots)] = label[rows[k]]
    return links
