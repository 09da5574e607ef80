"""Compresses vectors to short codes: each part of a vector becomes its nearest codebook entry.

The codebooks are learned by Lloyd's rounds over all vectors. A part of a vector lives with the
entry it belongs to: parts are dealt by position, entry and salt, and stored there. In each
round, the owners compare their resident members with the new codebook, and only those that are
now nearer to another entry go through a shuffle to it; the rest stay where they lie. A member
that left is recognised by replaying the codebooks since it arrived, so nothing is written twice.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from marketlake.llm.shared import new_folder, stored

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Vectors for each salt: a popular entry's members are spread over as many owners as there are salts.
VECTORS_PER_SALT = 1 << 18
_LARGEST = 1 << 26  # of a component as an integer; squared distances then fit 64 bits
_MEMBER = "position int, entry int, salt int, part array<int>"


def as_integers(embedding: Column, scale: int = SCALE) -> Column:
    """Components as ``floor(scale * x)``; null if the vector is null or empty, or has a null or
    non-finite component."""
    values = embedding.cast("array<double>")
    fit = (F.size(values) > 0) & F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(fit, F.transform(values, lambda x: F.floor(x * scale)))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy().astype(np.int64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1), np.int64)


def nearest(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the lower one of equals, and the squared distance to it."""
    best, least = np.zeros(len(parts), np.int64), np.full(len(parts), np.iinfo(np.int64).max)
    for k, entry in enumerate(codebook):
        distance = ((parts - entry) ** 2).sum(axis=1)
        closer = distance < least
        best[closer], least[closer] = k, distance[closer]
    return best, least


def _residents(batch: pa.RecordBatch, codebooks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Members still with their entry when the last codebook came: their rows, positions, parts
    and their nearest entry by that last codebook."""
    position, entry, arrived = (batch.column(c).to_numpy() for c in ("position", "entry", "round"))
    parts, now = _matrix(batch.column("part")), entry.astype(np.int64)
    here = np.ones(len(entry), bool)
    for k in range(1, len(codebooks)):
        here &= (arrived > k - 1) | (now == entry)
        for p in np.unique(position):
            rows = np.flatnonzero(here & (position == p) & (arrived <= k))
            now[rows] = nearest(parts[rows], codebooks[k][p])[0]
    rows = np.flatnonzero(here)
    return rows, position[rows], parts[rows], now[rows]


def _first_owners(codebook: np.ndarray, salts: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, salt = _matrix(batch.column("vector")), batch.column("hash").to_numpy() % salts
            for p, part in enumerate(np.split(vectors, len(codebook), axis=1) if len(vectors) else ()):
                yield _members(np.full(len(part), p), nearest(part, codebook[p])[0], salt, part)

    return deal


def _members(position: np.ndarray, entry: np.ndarray, salt: np.ndarray, parts: np.ndarray) -> pa.RecordBatch:
    ends = np.arange(len(parts) + 1, dtype=np.int32) * parts.shape[1]
    columns = [pa.array(c.astype(np.int32)) for c in (position, entry, salt)]
    return pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(ends, parts.ravel().astype(np.int32))], ["position", "entry", "salt", "part"])


def _leaving(codebooks: list[np.ndarray]):
    """Members that are nearer to another entry of the last codebook, with that entry."""

    def leave(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, position, parts, now = _residents(batch, codebooks)
            left = now != batch.column("entry").to_numpy()[rows]
            yield _members(position[left], now[left], batch.column("salt").to_numpy()[rows[left]], parts[left])

    return leave


def _totals(codebooks: list[np.ndarray]):
    """Number and sums of the members that stay with each entry, for each batch."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entry = batch.column("entry").to_numpy()
            rows, position, parts, now = _residents(batch, codebooks)
            stay = now == entry[rows]
            owners, of = np.unique(position[stay] * len(codebooks[0][0]) + now[stay], return_inverse=True)
            sums = np.zeros((len(owners), parts.shape[1]), np.int64)
            np.add.at(sums, of, parts[stay])
            ends = np.arange(len(owners) + 1, dtype=np.int32) * parts.shape[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(owners), pa.array(np.bincount(of, minlength=len(owners))), pa.ListArray.from_arrays(ends, sums.ravel())], ["owner", "members", "sums"]
            )

    return total


def learn_codebooks(
    vectors: DataFrame, *, vec_id: str = "vec_id", vector: str = "vector", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> np.ndarray:
    """Codebooks as integers by part, entry and component, from all rows whose ``vector`` is not null.

    ``vector`` has integers (:func:`as_integers`). All vectors have the same length, a multiple of
    ``parts``, and components below 2^26; other ones raise ``ValueError``. Each codebook starts as
    the parts of the vectors with the smallest ids (null ids come last, equal ids in the order of
    their vectors), so it has fewer than ``entries`` entries if there are fewer vectors, and none
    if there are none. An entry without members stays as it is."""
    spark = vectors.sparkSession
    kept = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector")).where("vector is not null")
    size = F.size("vector")
    bounds = kept.agg(F.count(F.lit(1)), F.min(size), F.max(size), F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()
    count, shortest, longest, largest = bounds
    if not count:
        return np.zeros((parts, 0, 0), np.int64)
    if shortest != longest or shortest % parts or largest >= _LARGEST:
        raise ValueError(f"vectors have {shortest} to {longest} components of up to {largest}; one length, a multiple of {parts}, and less than {_LARGEST} are needed")
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    codebooks = [np.array([r.vector for r in first], np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)]
    folder = new_folder(spark, "codebooks")

    def settle(members: DataFrame, k: int) -> None:
        members.repartition("position", "entry", "salt").write.parquet(f"{folder}/round={k}")

    def members() -> DataFrame:
        return spark.read.schema(f"{_MEMBER}, round int").parquet(folder)

    dealt = kept.select("vector", F.pmod(F.xxhash64("vec_id"), F.lit(1 << 31)).alias("hash"))
    settle(dealt.mapInArrow(_first_owners(codebooks[0], math.ceil(count / VECTORS_PER_SALT)), _MEMBER), 1)
    for k in range(1, rounds + 1):
        if k > 1:
            settle(members().mapInArrow(_leaving(codebooks), _MEMBER), k)
        width = codebooks[0].shape[2]
        totals = members().mapInArrow(_totals(codebooks), "owner long, members long, sums array<long>")
        owners = totals.groupBy("owner").agg(F.sum("members").alias("members"), F.array(*(F.sum(F.col("sums")[i]) for i in range(width))).alias("sums")).collect()
        codebook = codebooks[-1].copy()
        for row in owners:
            codebook[divmod(row.owner, len(first))] = np.array(row.sums) // row.members
        if (codebook == codebooks[-1]).all():
            break  # no further round would change anything
        codebooks.append(codebook)
    return codebooks[-1]


def with_codes(vectors: DataFrame, codebooks: np.ndarray, *, vector: str = "vector") -> DataFrame:
    """``row`` (a struct of the other columns), ``codes`` (the entry of each part) and ``error``, the
    squared distance between the vector and its entries. Rows whose ``vector`` is null are left out."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found = [nearest(part, book) for part, book in zip(np.split(_matrix(batch.column("vector")), len(codebooks), axis=1), codebooks)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.int32)
            ends = np.arange(len(codes) + 1, dtype=np.int32) * codes.shape[1]
            error = pa.array(sum(distance for _, distance in found))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.ListArray.from_arrays(ends, codes.ravel()), error], ["row", "codes", "error"])

    rows = vectors.where(F.col(vector).isNotNull()).select(F.struct(*(c for c in vectors.columns if c != vector)).alias("row"), F.col(vector).alias("vector"))
    return rows.mapInArrow(encode, rows.select("row").schema.add("codes", ArrayType(IntegerType())).add("error", "long"))


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The code of every embedding, its error and that of its label, and a digest of the codebooks."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "label", as_integers(F.col("embedding")).alias("vector"))
    codebooks = learn_codebooks(rows)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    found = stored(with_codes(rows, codebooks).select("row.vec_id", "row.label", code.alias("code"), "error"))
    labels = found.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return found.join(labels, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
