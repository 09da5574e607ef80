"""Packs documents into as few training sequences as it can, cutting only those that do not fit one.

A grouping genetic algorithm looks for the packing. Pieces are dealt to regions of bounded size,
and several islands breed packings of each region, every island in a task of its own. A crossover
takes whole well-filled sequences of one packing into another, removes the sequences that now
hold a piece twice, and puts what they displace where it fits best. Between epochs, the best
packings migrate to the next island. The emptiest sequence of each region is packed again with
those of the others, until one region is left, so regions cost no sequences in the end.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.shared import new_folder, stored
from marketlake.llm.text import by_size
from marketlake.llm.token_counts import byte_level_encoding

CAPACITY = 2048
#: Pieces of a region, about; a task holds one region and its packings at a time.
REGION = 8192
#: Emptiest sequences of each region that are packed again with those of others.
AGAIN = 4
ISLANDS, EPOCHS = 4, 2
POPULATION, CHILDREN = 6, 12  # packings of an island; crossovers of an epoch


def token_ids(path: str):
    """Encodes a text as the ``tokenizers`` file at ``path`` does, without added special tokens."""
    encoding = byte_level_encoding(path)
    if encoding:
        return lambda text: encoding.encode_to_numpy(text, allowed_special="all")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


def with_pieces(documents: DataFrame, tokenizer: str, *, text: str = "text", capacity: int = CAPACITY, end: int = 0) -> DataFrame:
    """The token ids of each document, followed by ``end``, in pieces of at most ``capacity``.

    Returns ``row`` (a struct of the other columns), ``piece`` (from 0), ``start``, ``length`` and
    ``ids`` (little-endian, 32 bits each). A document that fits is one piece; of a longer one, all
    pieces but the first are full. Null counts as empty, which has only the ``end``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_ids(tokenizer)
        for batch in by_size(batches, "text"):
            of, piece, start, length, ids = [], [], [], [], []
            for k, text in enumerate(batch.column("text").to_pylist()):
                tokens = np.append(encode(text or ""), [end]).astype("<u4")
                cuts = [0, *range((len(tokens) - 1) % capacity + 1, len(tokens) + 1, capacity)]
                of += [k] * (len(cuts) - 1)
                piece += range(len(cuts) - 1)
                start += cuts[:-1]
                length += np.diff(cuts).tolist()
                ids += [tokens[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
            columns = [batch.column("row").take(pa.array(of, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "piece", "start", "length", "ids"])

    rows = documents.select(F.struct(*(c for c in documents.columns if c != text)).alias("row"), F.col(text).alias("text"))
    schema = rows.select("row").schema
    for name, kind in (("piece", "integer"), ("start", "long"), ("length", "long"), ("ids", "binary")):
        schema = schema.add(name, kind)
    return rows.mapInArrow(cut, schema)


def best_fit(packing: np.ndarray, loose: np.ndarray, sizes: np.ndarray, capacity: int) -> None:
    """Puts the ``loose`` pieces, in their order, into the fullest sequences that have room for them.

    ``packing`` says which sequence each piece is in; it is changed in place, and the places of
    loose pieces in it count for nothing."""
    here = np.ones(len(sizes), bool)
    here[loose] = False
    room = capacity - np.bincount(packing[here], sizes[here], 1).astype(np.int64)
    room[np.bincount(packing[here], minlength=len(room)) == 0] = 0
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set if some sequence has room r
    for k in np.flatnonzero(room).tolist():
        by_room[room[k]].append(k)
        open_rooms |= 1 << int(room[k])
    new = len(room)
    for piece, size in zip(loose.tolist(), sizes[loose].tolist()):
        fitting = open_rooms >> size
        if fitting:
            left = (fitting & -fitting).bit_length() - 1
            sequence = by_room[size + left].pop()
            if not by_room[size + left]:
                open_rooms ^= 1 << size + left
        else:
            sequence, left, new = new, capacity - size, new + 1
        packing[piece] = sequence
        if left:
            by_room[left].append(sequence)
            open_rooms |= 1 << left


def fitness(packing: np.ndarray, sizes: np.ndarray) -> tuple[int, float]:
    """Fewer sequences are better, then those with the free room in few of them."""
    fill = np.bincount(packing, sizes)
    return -int((np.bincount(packing) > 0).sum()), float((fill**2).sum())


def crossover(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """``first`` with some well-filled sequences of ``second`` in place of those that they overlap."""
    fill = np.bincount(second, sizes)
    full = np.flatnonzero(fill >= np.median(fill[fill > 0]))
    chosen = np.zeros(len(fill), bool)
    chosen[rng.choice(full, max(1, len(full) // 8), replace=False)] = True
    injected = chosen[second]
    overlapped = np.zeros(first.max() + 1, bool)
    overlapped[first[injected]] = True
    # The emptiest sequences are opened too, so that displaced pieces find company.
    fill = np.bincount(first, sizes)
    overlapped[np.argsort(np.where(fill > 0, fill, np.inf))[:4]] = True
    loose = np.flatnonzero(overlapped[first] & ~injected)
    child = first.copy()
    child[injected] = len(overlapped) + second[injected]
    best_fit(child, loose[np.argsort(-sizes[loose], kind="stable")], sizes, capacity)
    return np.unique(child, return_inverse=True)[1]


def evolve(population: list[np.ndarray], sizes: np.ndarray, capacity: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Breeds packings for one epoch; the best come first.

    Starts an island that has none with best fit in about descending order of size. Ends early at
    a packing that leaves room in one sequence only, since no other can be better."""
    while len(population) < POPULATION:
        jitter = rng.uniform(0.9, 1.1, len(sizes)) if population else 1
        packing = np.zeros(len(sizes), np.int64)
        best_fit(packing, np.argsort(-sizes * jitter, kind="stable"), sizes, capacity)
        population.append(np.unique(packing, return_inverse=True)[1])
    ranked = sorted(((fitness(p, sizes), k) for k, p in enumerate(population)), reverse=True)
    population, scores = [population[k] for _, k in ranked], [score for score, _ in ranked]
    whole, rest = divmod(int(sizes.sum()), capacity)
    ideal = (-whole - (rest > 0), float(whole * capacity**2 + rest**2))
    for _ in range(CHILDREN):
        if scores[0] >= ideal:
            break
        a, b = np.sort(rng.choice(len(population), 2, replace=False))
        child = crossover(population[a], population[b], sizes, capacity, rng)
        score = fitness(child, sizes)
        if score > scores[-1] and score not in scores:
            at = sum(s > score for s in scores)
            population, scores = [*population[:at], child, *population[at:-1]], [*scores[:at], score, *scores[at:-1]]
    return population


_ISLAND = "region long, island int, numbers array<long>, sizes array<int>, packings array<array<int>>"


def _epoch(capacity: int, epoch: int):
    def breed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                region, island = (row.column(c)[0].as_py() for c in ("region", "island"))
                sizes = row.column("sizes").flatten().to_numpy().astype(np.int64)
                given = [np.array(p, np.int64) for p in row.column("packings")[0].as_py()]
                bred = evolve(given, sizes, capacity, np.random.default_rng([region, island, epoch]))
                elite = pa.array([[p.astype(np.int32) for p in bred[:2]]], pa.list_(pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays([*(row.column(c) for c in ("region", "island", "numbers", "sizes")), elite], ["region", "island", "numbers", "sizes", "packings"])

    return breed


def _places(capacity: int):
    """The best packing of each region: where each piece lies, and if that is one of the emptiest sequences."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                numbers, sizes = row.column("numbers").flatten().to_numpy(), row.column("sizes").flatten().to_numpy().astype(np.int64)
                found = [np.array(p, np.int64) for p in row.column("packings")[0].as_py()]
                packing = max(found, key=lambda p: fitness(p, sizes))
                order = np.argsort(packing, kind="stable")
                heads = np.searchsorted(packing[order], np.arange(packing.max() + 1))
                ends = np.cumsum(sizes[order])
                offset = ends - sizes[order] - np.append(0, ends)[heads][packing[order]]
                fill = np.bincount(packing, sizes)
                again = np.isin(packing[order], np.argsort(fill, kind="stable")[: min(AGAIN, max(1, len(fill) // 4))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (numbers[order], sizes[order], numbers[order][heads][packing[order]], offset, again)],
                    ["number", "size", "sequence_id", "offset", "again"],
                )

    return place


def _pack_regions(pieces: DataFrame, regions: int, capacity: int) -> DataFrame:
    """Packs ``number`` and ``size`` of pieces, dealt to ``regions`` by the hash of their number."""
    dealt = pieces.groupBy(F.pmod(F.xxhash64("number"), F.lit(regions)).alias("region")).agg(F.sort_array(F.collect_list(F.struct("number", "size"))).alias("pieces"))
    islands = dealt.select(
        "region", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), F.col("pieces.number").alias("numbers"),
        F.col("pieces.size").cast("array<int>").alias("sizes"), F.array().cast("array<array<int>>").alias("packings"),
    )
    for epoch in range(EPOCHS):
        # Islands are spread over tasks; each gets its own elite and that of the island before it.
        bred = islands.repartition("region", "island").mapInArrow(_epoch(capacity, epoch), _ISLAND)
        sent = bred.withColumn("island", F.explode(F.array("island", (F.col("island") + 1) % ISLANDS))) if epoch < EPOCHS - 1 else bred
        keys = ["region", "island"] if epoch < EPOCHS - 1 else ["region"]
        islands = sent.groupBy(*keys).agg(
            F.first("numbers").alias("numbers"), F.first("sizes").alias("sizes"), F.array_distinct(F.array_sort(F.flatten(F.collect_list("packings")))).alias("packings")
        )
    return islands.select("numbers", "sizes", "packings").mapInArrow(_places(capacity), "number long, size long, sequence_id long, offset long, again boolean")


def pack(pieces: DataFrame, *, length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """All rows and columns of ``pieces``, with the ``sequence_id`` that each is in and its ``offset`` there.

    Sequences hold at most ``capacity``; a longer or negative ``length`` raises ``ValueError``, a
    null one counts as 0. Rows of a sequence follow each other without gaps. A sequence goes by
    the number of its first row. Columns named ``sequence_id`` or ``offset`` are replaced."""
    folder = new_folder(pieces.sparkSession, "pieces")
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    # The numbers are written down, since a repeated task could count its rows in another order.
    pieces.select(F.struct(*columns).alias("row"), F.coalesce(F.col(length), F.lit(0)).cast("long").alias("size"), F.monotonically_increasing_id().alias("number")).write.parquet(folder)
    numbered = pieces.sparkSession.read.parquet(folder)
    shortest, longest = numbered.agg(F.min("size"), F.max("size")).first()
    if (shortest or 0) < 0 or (longest or 0) > capacity:
        raise ValueError(f"pieces have lengths from {shortest} to {longest}; sequences hold {capacity}")
    placed = numbered.where(F.col("size") == capacity).select("number", F.col("number").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest = numbered.where(F.col("size") < capacity).select("number", "size")
    regions = 2
    while regions > 1:
        regions = max(1, math.ceil(rest.count() / REGION))
        found = stored(_pack_regions(rest, regions, capacity))
        done = found.where(~F.col("again")) if regions > 1 else found
        placed = placed.union(done.select("number", "sequence_id", "offset"))
        rest = found.where("again").select("number", "size")
    return numbered.join(placed, "number").select(*(F.col(f"row.`{c}`") for c in columns), "sequence_id", "offset")


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where every document goes in training sequences of 2,048 tokens, with a checksum of its ids.

    ``tokenizer`` is byte_bpe_50k.json in ``$TOKENIZER_DIR`` by default."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = with_pieces(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), tokenizer)
    return pack(pieces.select("row.doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
