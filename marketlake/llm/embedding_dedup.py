"""Near-duplicate vectors: random hyperplanes find candidates, exact cosines decide.

In each of ``TABLES`` tables, the signs of a vector on ``PLANES`` random hyperplanes name its
bucket. Vectors at cosine 0.9 fall on the same side of a plane with chance 0.856, so a pair
right at the threshold shares a bucket in some table with chance 0.997, a closer pair more
surely. Each pair is counted in the first table that brings it together and nowhere else, so
direct links are counted without being listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.buckets import groups, in_parts, spanning_links
from marketlake.llm.components import connected_components
from marketlake.llm.shared import stored

TABLES, PLANES = 24, 10
COSINE = 0.9


def _codes(vectors: np.ndarray) -> np.ndarray:
    """The bucket of each vector in each table."""
    planes = np.random.default_rng(vectors.shape[1]).normal(size=(vectors.shape[1], TABLES * PLANES))
    signs = (vectors @ planes > 0).reshape(len(vectors), TABLES, PLANES)
    return (signs * (1 << np.arange(PLANES))).sum(axis=2).astype(np.int16)


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each vector and table: bucket, id, copies, all buckets and the unit vector."""
    for whole in batches:
        for at in range(0, whole.num_rows, 2048):
            batch = whole.slice(at, 2048)
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                vectors = rows.column("vector").flatten().to_numpy().reshape(-1, size)
                vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
                vectors /= np.sqrt((vectors**2).sum(axis=1, keepdims=True))
                codes = _codes(vectors)
                packed = pa.array([v.tobytes() for v in vectors]), pa.array([c.tobytes() for c in codes])
                for table in range(TABLES):
                    bucket = (int(size) * TABLES + table << PLANES) + codes[:, table].astype(np.int64)
                    yield pa.RecordBatch.from_pydict(
                        {"bucket": pa.array(bucket), "id": rows.column("id"), "copies": rows.column("copies"), "codes": packed[1], "unit": packed[0]}
                    )


def _link(threshold: float):
    """Compares the vectors of each bucket: links to count by id, and links that connect."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in groups(batches, ["bucket", "x", "y"]):
            own, x, y, ids, copies = (table[c].to_numpy() for c in ("own", "x", "y", "id", "copies"))
            bucket = table["bucket"].to_numpy()
            counts, ends = np.zeros(len(ids), np.int64), []
            for a, b in zip(starts[:-1], starts[1:]):
                if b - a < 2:
                    continue
                units = np.frombuffer(b"".join(table["unit"].slice(a, b - a).to_pylist()), np.float64).reshape(b - a, -1)
                codes = np.frombuffer(b"".join(table["codes"].slice(a, b - a).to_pylist()), np.int16).reshape(b - a, -1)
                before = codes[:, : int(bucket[a] >> PLANES) % TABLES]
                first, second = np.flatnonzero(own[a:b] == x[a]), np.flatnonzero(own[a:b] == y[a])
                within = x[a] == y[a]

                def near(rows: np.ndarray) -> np.ndarray:
                    found = units[rows] @ units[second].T >= threshold
                    i, j = np.nonzero(found)
                    new = (rows[i] != second[j]) & ~(before[rows[i]] == before[second[j]]).any(axis=1)
                    found[i[~new], j[~new]] = False
                    i, j = rows[i[new]], second[j[new]]
                    np.add.at(counts, a + i, copies[a + j])
                    if not within:
                        np.add.at(counts, a + j, copies[a + i])
                    return found

                ends += [(ids[a + i], ids[a + j]) for i, j in spanning_links(first, second, near)]
            pairs, hit = np.array(ends, np.int64).reshape(-1, 2), np.flatnonzero(counts)
            none = np.zeros(len(pairs), np.int64)
            yield pa.RecordBatch.from_pydict(
                {
                    "a": pa.array(np.append(ids[hit], pairs[:, 0])),
                    "b": pa.array(np.append(ids[hit], pairs[:, 1])),
                    "links": pa.array(np.append(counts[hit], none)),
                }
            )

    return link


def near_vectors(vectors: DataFrame, *, vec_id: str = "vec_id", embedding: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of each row.

    Links join vectors of one length with a cosine of ``cosine`` or more in double precision.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest id that
    links reach. Vectors that are null, empty or zero, or have a null, infinite or NaN component,
    link with nothing. Equal vectors are compared once and counted with all their rows. Rows
    that share an id are separate vectors but one point of a component."""
    values = F.col(embedding).cast("array<double>")
    fit = (F.size(values) > 0) & F.forall(values, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists(values, lambda v: v != 0)
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.when(fit, values).alias("vector"))
    usable = rows.where(F.col("vector").isNotNull() & F.col("vec_id").isNotNull())
    distinct = stored(usable.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")))
    # Different vectors may share an id, so they go by a number of their own.
    numbered = distinct.withColumn("smallest", F.col("id")).withColumn("id", F.monotonically_increasing_id())
    numbered = stored(numbered.withColumn("size", F.size("vector")))
    sent = numbered.select("id", "copies", "size", "vector").mapInArrow(_hash, "bucket long, id long, copies long, codes binary, unit binary")
    found = stored(in_parts(sent, "bucket", "id", 1024).mapInArrow(_link(cosine), "a long, b long, links long"))
    links = found.where("links > 0").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    known = numbered.join(links, "id", "left")
    # Components are over ids: those of linked vectors, and of rows with equal vectors.
    ids = numbered.select("id", "smallest")
    ends = found.where("a <> b").join(ids.toDF("a", "s"), "a").join(ids.toDF("b", "t"), "b").select(F.col("s").alias("a"), F.col("t").alias("b"))
    known = known.select("vector", "smallest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    placed = stored(rows.join(known, "vector", "left").select("vec_id", "smallest", "n_links"))
    copies = placed.where("vec_id <> smallest").select(F.col("vec_id").alias("a"), F.col("smallest").alias("b"))
    roots = connected_components(ends.union(copies)).withColumnRenamed("id", "vec_id")
    return placed.join(roots, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("root", "vec_id").alias("component_id")
    )


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The links and the component of every embedding, and whether it stays as its first vector."""
    found = near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
