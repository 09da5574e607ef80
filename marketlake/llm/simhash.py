"""Near-duplicate texts by SimHash, compared at the anchor points of covering codes.

Two fingerprints that differ in at most ``DISTANCE`` (4) of 64 bits differ in at most one
bit of the first 23, or in at most one of the next 23, or in none of the last 18: otherwise
they would differ in at least 2 + 2 + 1. The anchors of each block of 23 bits are the words
of the perfect Golay code, which lie within 3 bits of every block; a fingerprint goes to all
anchors within 3 + 1 bits, about five. So the anchor nearest to one fingerprint also has
every other that is close to it there. The last block is its own anchor (covering radius 0). Rows that meet at an anchor
are compared in all 64 bits, so the anchors neither add nor lose a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.buckets import groups, in_parts, spanning_links
from marketlake.llm.components import connected_components
from marketlake.llm.shared import stored
from marketlake.llm.text import WHITE_SPACE, byte_map, by_size, separated, text_bytes

SHINGLE = 4
DISTANCE = 4
SEED = 42
_TABLE = byte_map(WHITE_SPACE)
_GOLAY = 0xC75  # generator polynomial of the binary Golay code of length 23


def fingerprints(texts: pa.Array, shingle: int = SHINGLE) -> np.ndarray:
    """The 64-bit SimHash of each text: a bit is set where over half the shingles' hashes have it."""
    data, at = text_bytes(texts)
    chars, starts, bounds = separated(data.tobytes().translate(_TABLE), at)
    # Every word followed by one space, so that a shingle is one slice.
    spaced = np.full(len(chars) + len(starts), 32, np.uint8)
    word = np.zeros(len(chars), np.int64)
    word[starts[1:]] = 1
    spaced[np.arange(len(chars)) + np.cumsum(word)] = chars
    begins = starts + np.arange(len(starts))
    ends = np.append(begins[1:], len(spaced)) - 1
    words = np.diff(bounds)
    count = np.where(words > 0, np.maximum(words - shingle + 1, 1), 0)
    first = np.repeat(bounds[:-1] - np.cumsum(count) + count, count) + np.arange(count.sum())
    last = np.minimum(first + shingle, np.repeat(bounds[1:], count)) - 1
    raw, digest = spaced.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(raw[a:b], SEED) for a, b in zip(begins[first].tolist(), ends[last].tolist())), np.uint64, len(first))
    out, ends = np.zeros(len(count), np.uint64), np.cumsum(count)
    powers = np.uint64(1) << np.arange(64, dtype=np.uint64)
    for text in np.flatnonzero(count):
        own = hashes[ends[text] - count[text] : ends[text]]
        votes = np.zeros(64, np.int64)
        for k in range(0, len(own), 1 << 16):
            votes += np.unpackbits(own[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        out[text] = powers[votes * 2 > len(own)].sum()
    return out


def with_fingerprint(documents: DataFrame, *, text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``row`` (a struct of the other columns) and ``fingerprint`` (its 64 bits as a long)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            bits = fingerprints(batch.column("text"), shingle).view(np.int64)
            yield pa.RecordBatch.from_pydict({"row": batch.column("row"), "fingerprint": pa.array(bits)})

    rows = documents.select(F.struct(*(c for c in documents.columns if c != text)).alias("row"), F.col(text).alias("text"))
    return rows.mapInArrow(add, rows.select("row").schema.add("fingerprint", "long"))


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the Golay polynomial: 0 for words of the code."""
    left = words.copy()
    for bit in range(22, 10, -1):
        left ^= np.where(left >> bit & 1, _GOLAY << (bit - 11), 0)
    return left


def _near_errors(radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All words of up to ``radius`` bits, ordered by remainder, and where each remainder begins."""
    errors = np.array([sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(23), n)], np.int64)
    left = _remainders(errors)
    order = np.argsort(left, kind="stable")
    return errors[order], np.searchsorted(left[order], np.arange(2049))


def anchors(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a row number of ``bits`` and an anchor that this fingerprint goes to."""
    errors, begins = _near_errors(3 + 1)
    rows, found = [], []
    for block, shift in enumerate((41, 18)):
        words = (bits >> np.uint64(shift) & np.uint64((1 << 23) - 1)).astype(np.int64)
        left = _remainders(words)
        count = begins[left + 1] - begins[left]
        row = np.repeat(np.arange(len(bits)), count)
        error = errors[np.repeat(begins[left] - np.cumsum(count) + count, count) + np.arange(count.sum())]
        rows.append(row)
        found.append((words[row] ^ error) | block << 23)
    rows.append(np.arange(len(bits)))
    found.append((bits & np.uint64((1 << 18) - 1)).astype(np.int64) | 2 << 23)
    return np.concatenate(rows), np.concatenate(found)


def _within(bits: np.ndarray, others: np.ndarray, distance: int, rows: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits[rows, None] ^ bits[others]) <= distance


def close_fingerprints(distinct: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at most ``distance`` bits apart.

    ``distinct`` has each ``fingerprint`` once. Groups of many close fingerprints give as many
    links as it takes to connect them, not every pair."""
    if distance > DISTANCE:
        raise ValueError(f"the anchors cover distances up to {DISTANCE}")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("fingerprint").to_numpy()
            rows, found = anchors(bits.view(np.uint64))
            yield pa.RecordBatch.from_pydict({"anchor": pa.array(found), "fingerprint": pa.array(bits[rows])})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in groups(batches, ["anchor", "x", "y"]):
            bits, own = table["fingerprint"].to_numpy().view(np.uint64), table["own"].to_numpy()
            x, y = table["x"].to_numpy(), table["y"].to_numpy()
            links = []
            for a, b in zip(starts[:-1], starts[1:]):
                if b - a > 1:
                    here, sides = bits[a:b], own[a:b]
                    first, second = np.flatnonzero(sides == x[a]), np.flatnonzero(sides == y[a])
                    near = partial(_within, here, second, distance)
                    links += [(here[i], here[j]) for i, j in spanning_links(first, second, near)]
            ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_pydict({"a": pa.array(ends[:, 0]), "b": pa.array(ends[:, 1])})

    sent = distinct.select("fingerprint").mapInArrow(send, "anchor long, fingerprint long")
    return in_parts(sent, "anchor", "fingerprint").mapInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint``, ``root`` and ``component_id`` of each row.

    A component holds the texts that links of at most ``distance`` bits connect; its root is
    its smallest fingerprint, its id its smallest ``doc_id``, null only if all are null. Texts without words, null included, have
    fingerprint 0 and are linked like any other."""
    narrow = documents.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    marked = with_fingerprint(narrow, shingle=shingle)
    marked = stored(marked.select("row.doc_id", "row.text_hash", "fingerprint"))
    distinct = marked.select("fingerprint").distinct()
    roots = connected_components(close_fingerprints(distinct, distance)).withColumnRenamed("id", "fingerprint")
    rooted = marked.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(smallest, "root").select("doc_id", "text_hash", "fingerprint", "root", "component_id")


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash of every document and the group of near copies that it belongs to."""
    found = near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """The documents, all columns kept, with one left of each group of near copies.

    The document with the smallest id stays. Where several rows share that id, or no row of
    the group has an id, the one whose text hashes lowest stays; repeated rows become one."""
    found = near_duplicates(documents, doc_id=doc_id, text=text, shingle=shingle, distance=distance)
    found = stored(found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))))
    chosen = found.groupBy("root").agg(F.min(F.struct("text_hash", "doc_id")).alias("one")).select("one.*")
    repeated = found.groupBy("doc_id", "text_hash").count().where("count > 1").take(1)
    rows = documents.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"))
    kept = rows.join(chosen, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")), "left_semi")
    kept = kept.select(*(F.col(f"row.`{c}`") for c in documents.columns))
    return kept.dropDuplicates([doc_id, text]) if repeated else kept
