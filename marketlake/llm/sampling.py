"""Repeatable splits and bounded samples by the hash of an id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: Column, fold: int, folds: int = 5) -> Column:
    """True where crc32 of the id as text leaves ``fold``; also for null ids, so that
    nothing is learned from rows without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(True))


def likely_in(rows: DataFrame, others: DataFrame, key: str, slots: int = 1 << 26) -> DataFrame:
    """The rows whose key ``others`` has, and a few more, found without a shuffle of ``rows``.

    The keys of ``others`` are hashed into a table of ``slots`` bits, which every task gets. A join
    of what is left then moves far fewer rows."""
    slot = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(slots))
    place = slot % 32768
    taken = others.groupBy(F.floor(slot / 32768).alias("_part")).agg(F.bitmap_construct_agg(place).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(taken), F.floor(slot / 32768) == F.col("_part")).where(F.getbit(byte, (place % 8).cast("int")) == 1)
    return found.select(*rows.columns)


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows, all if there are fewer; the same rows on every run.

    Rows are picked by the hash of their key. A key gives one row, its smallest, so that one
    with very many rows cannot fill the sample.
    """
    count = rows.agg(F.count(F.lit(1))).first()[0]
    if count <= most:
        return rows
    picked = rows.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 40)) < int((1 << 40) * most / count))
    others = [c for c in rows.columns if c != key]
    return picked.groupBy(key).agg(F.min(F.struct(*others)).alias("smallest")).select(key, *(F.col(f"smallest.`{c}`") for c in others))


def bounded_samples(rows: DataFrame, key: str, group: str, most: int) -> DataFrame:
    """About ``most`` rows of each group, all if it has fewer; the same rows on every run.

    A key gives one row to a group, its smallest. Groups are few enough to be broadcast."""
    sizes = rows.groupBy(F.col(group).alias("_group")).agg(F.approx_count_distinct(key).alias("_keys"))
    part = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 40)) / (1 << 40)
    picked = rows.join(F.broadcast(sizes), F.col(group) == F.col("_group")).where((F.col("_keys") <= most) | (part < most / F.col("_keys")))
    others = [c for c in rows.columns if c not in (key, group)]
    return picked.groupBy(group, key).agg(F.min(F.struct(*others)).alias("smallest")).select(key, group, *(F.col(f"smallest.`{c}`") for c in others))
