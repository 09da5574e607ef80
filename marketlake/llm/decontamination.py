"""Finds and removes passages of a benchmark in training documents.

The word windows of all benchmark items form a hash set that every task gets. A task
slides the same windows over its documents, looks their hashes up, and compares the
words of each hit, so a hash collision marks nothing. Items whose windows exceed
``MAX_INDEX_WORDS`` are scanned in several passes, each with a set below that bound.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.shared import stored
from marketlake.llm.text import ASCII_NON_WORD, Words, byte_map, by_size, cut_words, text_bytes

WINDOW = 10
#: Benchmark words that one pass over the documents holds in memory (about 100 bytes each).
MAX_INDEX_WORDS = 2_000_000
_TABLE = byte_map(ASCII_NON_WORD)


class _Windows(NamedTuple):
    """Distinct windows of one length in the order of their hashes, and their items."""

    length: int
    factors: np.ndarray
    hashes: np.ndarray
    words: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray


class _Index(NamedTuple):
    vocabulary: pa.Array
    names: list[str | None]
    windows: list[_Windows]


def _hashes(codes: np.ndarray, at: np.ndarray, factors: np.ndarray) -> np.ndarray:
    total = np.zeros(len(at), np.uint64)
    for shift, factor in enumerate(factors):
        total += (codes[at + shift].astype(np.uint64) + np.uint64(1)) * factor
    return total


def _build_index(names: list[str | None], texts: list[str | None], window: int) -> _Index:
    words = cut_words(pa.array(texts, pa.string()), _TABLE)
    spans: dict[int, list[tuple[int, np.ndarray]]] = {}
    for item, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
        if b > a:
            length = min(window, int(b - a))
            spans.setdefault(length, []).append((item, np.arange(a, b - length + 1)))
    found = []
    for length, own in sorted(spans.items()):
        at = np.concatenate([x for _, x in own])
        items = np.repeat([i for i, _ in own], [len(x) for _, x in own])
        table = words.codes[at[:, None] + np.arange(length)]
        distinct, slots = np.unique(table, axis=0, return_inverse=True)
        slots = slots.ravel()
        seed = 0
        while True:  # factors under which no two windows share a hash
            factors = np.random.default_rng(seed).integers(1, 2**63, length).astype(np.uint64) | np.uint64(1)
            hashes = _hashes(distinct.ravel(), np.arange(len(distinct)) * length, factors)
            order = np.argsort(hashes)
            if (np.diff(hashes[order]) != 0).all():
                break
            seed += 1
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        pairs = np.unique(np.stack([place[slots], items], axis=1), axis=0)
        bounds = np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1))
        found.append(_Windows(length, factors, hashes[order], distinct[order], bounds, pairs[:, 1]))
    return _Index(words.distinct, names, found)


def _hits(words: Words, index: _Index) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which words lie in a benchmark window, and the (text, item) pairs found."""
    n = len(words.codes)
    depth = np.zeros(n + 1, np.int64)
    pairs = [np.zeros((0, 2), np.int64)]
    if n and len(index.vocabulary):
        known = pc.index_in(words.distinct, value_set=index.vocabulary).fill_null(-1).to_numpy(zero_copy_only=False)
        codes = known[words.codes]
        unknown = np.concatenate([[0], np.cumsum(codes < 0)])
        text_of = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
        for w in index.windows:
            if n < w.length:
                continue
            last = n - w.length + 1
            at = np.flatnonzero(
                (unknown[w.length :] == unknown[:last]) & (text_of[w.length - 1 :] == text_of[:last])
            )
            hashes = _hashes(codes, at, w.factors)
            slot = np.minimum(np.searchsorted(w.hashes, hashes), len(w.hashes) - 1)
            same = w.hashes[slot] == hashes
            at, slot = at[same], slot[same]
            same = (codes[at[:, None] + np.arange(w.length)] == w.words[slot]).all(axis=1)
            at, slot = at[same], slot[same]
            np.add.at(depth, at, 1)
            np.add.at(depth, at + w.length, -1)
            seen = np.unique(np.stack([text_of[at], slot], axis=1), axis=0) if len(at) else np.zeros((0, 2), np.int64)
            count = w.item_bounds[seen[:, 1] + 1] - w.item_bounds[seen[:, 1]]
            first = np.repeat(w.item_bounds[seen[:, 1]] - np.cumsum(count) + count, count)
            pairs.append(np.stack([np.repeat(seen[:, 0], count), w.items[first + np.arange(len(first))]], axis=1))
    return np.cumsum(depth[:-1]) > 0, *np.unique(np.concatenate(pairs), axis=0).T


_SPANS = pa.list_(pa.struct([(name, pa.int64()) for name in ("first", "last", "start", "end")]))


def _characters(text: pa.Array, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where in its text, counted in characters, each span of words starts and ends."""
    if not len(first):
        return first, last
    data, at = text_bytes(text)
    chars = np.frombuffer(data.tobytes().translate(_TABLE), np.uint8)
    inside = chars != 32
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    heads = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(chars))]  # words do not reach into the next text
    begins[heads], ends[heads - 1] = inside[heads], inside[heads - 1]
    start, end = np.flatnonzero(begins)[first], np.flatnonzero(ends)[last] + 1
    before = np.append(0, np.cumsum((chars & 0xC0) != 0x80))
    head = at[np.searchsorted(at, start, "right") - 1]
    return before[start] - before[head], before[end] - before[head]


def _scan(documents: DataFrame, index: _Index) -> DataFrame:
    """Adds to each row's spans (of hit words) and items what ``index`` finds in its text."""
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            words = cut_words(batch.column("text"), _TABLE)
            hit, texts, items = _hits(words, shared.value)
            edges = np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))
            inner = words.bounds[(words.bounds > 0) & (words.bounds < len(hit))]
            edges[inner[hit[inner] & hit[inner - 1]]] = 2  # one span ends with its text, the next begins
            first, last = np.flatnonzero(edges > 0), np.flatnonzero((edges == -1) | (edges == 2))
            text_of = np.searchsorted(words.bounds, first, "right") - 1
            base = words.bounds[text_of]
            start, end = _characters(batch.column("text"), first, last - 1)
            spans = pa.StructArray.from_arrays([pa.array(x) for x in (first - base, last - 1 - base, start, end)], fields=list(_SPANS.value_type))
            names = pa.array([shared.value.names[i] for i in items], pa.string())
            rows = np.arange(batch.num_rows + 1)
            columns = {c: batch.column(c) for c in batch.schema.names} | {
                "words": pa.array(np.diff(words.bounds)),
                "spans": _appended(batch.column("spans"), np.searchsorted(text_of, rows), spans),
                "items": _appended(batch.column("items"), np.searchsorted(texts, rows), names),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return documents.mapInArrow(scan, documents.schema)


def _appended(before: pa.ListArray, bounds: np.ndarray, values: pa.Array) -> pa.Array:
    new = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
    if not len(before.flatten()):
        return new
    return pa.array([[*a, *b] for a, b in zip(before.to_pylist(), new.to_pylist())], new.type)


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> list[list[tuple]]:
    """The items in blocks of at most ``MAX_INDEX_WORDS`` words (a longer item comes alone)."""
    items = benchmark.select(F.col(item_id).cast("string").alias("i"), F.col(text).alias("t"))
    size = F.coalesce(F.length("t"), F.lit(0)) / 2 + 1  # no text has more words
    total = items.agg(F.sum(size)).first()[0] or 0
    parts = math.ceil(total / MAX_INDEX_WORDS * 1.25)
    if parts <= 1:
        return [items.collect()]
    dealt = stored(items.withColumn("part", F.pmod(F.xxhash64("i", "t"), F.lit(parts))))
    return [dealt.where(F.col("part") == p).select("i", "t").collect() for p in range(parts)]


def find_passages(
    documents: DataFrame, benchmark: DataFrame, *, item_id: str = "item_id", text: str = "text", window: int = WINDOW
) -> DataFrame:
    """Each row of ``documents`` with what it shares with the benchmark.

    A window is ``window`` consecutive words of an item, in lower case without ASCII
    punctuation; a shorter item is one window. Returns ``row`` (a struct of the document's
    other columns), ``text``, ``words`` (their number), ``spans`` (first and last word of each
    passage from 0, and the characters it starts and ends at; they may overlap when the
    benchmark takes several passes) and ``items`` (ids, as text, of the items found). A null text has no words. An
    item without an id marks words but is not listed. Repeated rows are scanned each.
    """
    found = documents.select(
        F.struct(*(c for c in documents.columns if c != text)).alias("row"),
        F.col(text).alias("text"),
        F.lit(0).cast("long").alias("words"),
        F.array().cast("array<struct<first:bigint,last:bigint,start:bigint,end:bigint>>").alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    blocks = _blocks(benchmark, item_id, text)
    for k, block in enumerate(blocks):
        found = _scan(found, _build_index([i for i, _ in block], [t for _, t in block], window))
        if k + 1 < len(blocks):
            found = stored(found)
    return found.select(
        "row", "text", "words", "spans", F.array_sort(F.array_distinct(F.filter("items", lambda i: i.isNotNull()))).alias("items")
    )


def _covered(spans: F.Column) -> F.Column:
    """How many words lie in at least one of the spans."""
    return F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("end")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0).cast("long"), s["last"] - F.greatest(a["end"], s["first"] - 1))).alias("n"),
            F.greatest(a["end"], s["last"]).alias("end"),
        ),
        lambda a: a["n"],
    )


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """For each document, how many of its words come from a benchmark and from which items."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    found = find_passages(documents, benchmark).withColumn("n_hit", _covered(F.col("spans")))
    return found.select(
        "row.doc_id",
        F.col("words").alias("n_words"),
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def without_passages(
    documents: DataFrame, benchmark: DataFrame, *, text: str = "text", max_share: float = 0.5, window: int = WINDOW
) -> DataFrame:
    """The documents, all columns kept, without the benchmark's passages.

    Each passage gives way to a line break. A document goes when more than ``max_share`` of
    its words are in passages. Null and empty texts stay as they are.
    """
    found = find_passages(documents, benchmark, text=text, window=window)
    found = found.where(_covered(F.col("spans")) <= F.col("words") * max_share)
    kept = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at")),
        lambda a, s: F.struct(
            F.concat(a["text"], F.substr("text", a["at"] + 1, F.greatest(s["start"] - a["at"], F.lit(0))), F.lit("\n")).alias("text"),
            F.greatest(a["at"], s["end"]).alias("at"),
        ),
        lambda a: F.concat(a["text"], F.substr("text", a["at"] + 1)),
    )
    cleaned = F.when(F.size("spans") > 0, kept).otherwise(F.col("text"))
    return found.select(*(cleaned.alias(c) if c == text else F.col(f"row.`{c}`") for c in documents.columns))
