"""Byte-level BPE: texts to token ids and back.

A text is split by a pattern; the distinct pieces of a batch are merged together, one merge
of every piece at a time, by the rank of each neighbouring pair. So a frequent word costs one
encoding a batch however often it occurs.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from marketlake.llm.text import by_size, cut_chunks, spread

#: How texts are split before merging: contractions, words, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces of more bytes are merged one by one with a heap.
LONG_PIECE = 128
#: Encoded chunks of text that a worker remembers; any others are encoded again.
KNOWN_CHUNKS = 100_000
_NONE = np.iinfo(np.int64).max


class Vocabulary(NamedTuple):
    """Tokens by rank, and for each pair of tokens that merges (as ``left * size + right``) its rank."""

    tokens: list[bytes]
    pairs: np.ndarray
    ranks: np.ndarray
    bytes: np.ndarray


def read_vocabulary(path: str) -> Vocabulary:
    """Reads a rank file: on each line a token in base64 and its rank."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    size = max(ranks.values()) + 1
    tokens = [b""] * size
    pairs = []
    for token, rank in ranks.items():
        tokens[rank] = token
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                pairs.append((left * size + right, rank))
    table = np.array(sorted(pairs), np.int64).reshape(-1, 2)
    return Vocabulary(tokens, table[:, 0].copy(), table[:, 1].copy(), np.array([ranks[bytes([b])] for b in range(256)], np.int64))


def _merge_ranks(left: np.ndarray, right: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    keys = left * len(vocabulary.tokens) + right
    at = np.minimum(np.searchsorted(vocabulary.pairs, keys), len(vocabulary.pairs) - 1)
    return np.where(vocabulary.pairs[at] == keys, vocabulary.ranks[at], _NONE)


def _merge_together(pieces: list[bytes], vocabulary: Vocabulary) -> list[np.ndarray]:
    """Token ids of each piece; in every round each piece makes its lowest-ranked merge."""
    done: list[np.ndarray] = [np.zeros(0, np.int64)] * len(pieces)
    ids = vocabulary.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
    names, size = np.arange(len(pieces)), np.fromiter(map(len, pieces), np.int64, len(pieces))
    ranks = np.append(_merge_ranks(ids[:-1], ids[1:], vocabulary), _NONE)[: len(ids)]
    ranks[np.cumsum(size) - 1] = _NONE  # the last token of a piece has no right neighbour
    while len(names):
        starts = np.cumsum(size) - size
        lowest = np.minimum.reduceat(ranks, starts)
        ended = lowest == _NONE
        for k in np.flatnonzero(ended):
            done[names[k]] = ids[starts[k] : starts[k] + size[k]]
        hits = np.flatnonzero((ranks == np.repeat(lowest, size)) & (ranks != _NONE))
        piece = np.searchsorted(starts, hits, "right") - 1
        first = hits[np.diff(piece, prepend=-1) != 0]  # the leftmost of equal ranks
        ids[first] = ranks[first]
        kept = ~np.repeat(ended, size)
        kept[first + 1] = False
        ranks[first] = ranks[first + 1]  # as last in its piece, or to be looked up again
        ids, ranks, names, size = ids[kept], ranks[kept], names[~ended], size[~ended] - 1
        merged, starts = np.cumsum(kept)[first] - 1, np.cumsum(size) - size
        left = np.concatenate([merged[merged < starts + size - 1], merged[merged > starts] - 1])
        ranks[left] = _merge_ranks(ids[left], ids[left + 1], vocabulary)
    return done


def _merge_long(piece: bytes, vocabulary: Vocabulary) -> np.ndarray:
    """Token ids of one long piece, in time that grows little faster than its length."""
    ids = vocabulary.bytes[np.frombuffer(piece, np.uint8)]
    heap = [(r, i, i + 1) for i, r in enumerate(_merge_ranks(ids[:-1], ids[1:], vocabulary).tolist()) if r != _NONE]
    heapify(heap)
    tokens, size = ids.tolist(), len(ids)
    following, previous, version = list(range(1, size + 1)), list(range(-1, size - 1)), {}
    known = version  # merge rank of each pair of ids looked up so far
    while heap:
        rank, left, right = heappop(heap)
        if tokens[left] < 0 or following[left] != right or right >= size or rank != _rank(tokens[left], tokens[right], vocabulary, known):
            continue
        tokens[left], tokens[right] = rank, -1
        after = following[left] = following[right]
        if after < size:
            previous[after] = left
        for a, b in ((previous[left], left), (left, after)):
            if a >= 0 and b < size and (r := _rank(tokens[a], tokens[b], vocabulary, known)) != _NONE:
                heappush(heap, (r, a, b))
    return np.array([t for t in tokens if t >= 0], np.int64)


def _rank(left: int, right: int, vocabulary: Vocabulary, known: dict) -> int:
    if (left, right) not in known:
        known[left, right] = int(_merge_ranks(np.array([left]), np.array([right]), vocabulary)[0])
    return known[left, right]


class Encoder:
    """Encodes and decodes batches of texts."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary, self.split = vocabulary, regex.compile(PATTERN).findall
        self.whole = {token: rank for rank, token in enumerate(vocabulary.tokens) if token}
        self.tokens = pa.array(vocabulary.tokens, pa.large_binary())
        self.known: dict[bytes, np.ndarray] = {}

    def _pieces(self, pieces: list[bytes]) -> list[np.ndarray]:
        out: list = [None if (r := self.whole.get(p)) is None else np.array([r]) for p in pieces]
        short = [k for k, ids in enumerate(out) if ids is None and len(pieces[k]) <= LONG_PIECE]
        for k, ids in zip(short, _merge_together([pieces[k] for k in short], self.vocabulary)):
            out[k] = ids
        return [_merge_long(p, self.vocabulary) if ids is None else ids for p, ids in zip(pieces, out)]

    def _chunks(self, chunks: list[bytes]) -> list[np.ndarray]:
        """Token ids of each chunk, from the pieces that the pattern splits it into."""
        split = [self.split(chunk.decode()) for chunk in chunks]
        places: dict[str, int] = {}
        codes = np.array([places.setdefault(piece, len(places)) for piece in chain.from_iterable(split)], np.int64)
        ids = self._pieces([piece.encode() for piece in places])
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = spread(np.concatenate([*ids, np.zeros(0, np.int64)]), size, codes).astype(np.int32)
        ends = np.append(0, np.cumsum(size[codes]))[np.cumsum([len(s) for s in split], dtype=np.int64)].tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of ids for each text; null is empty."""
        chunks = cut_chunks(texts)
        distinct = chunks.distinct.to_pylist()
        ids = [self.known.get(chunk) for chunk in distinct]
        new = [k for k, found in enumerate(ids) if found is None]
        for k, found in zip(new, self._chunks([distinct[k] for k in new])):
            ids[k] = found
            if len(self.known) < KNOWN_CHUNKS and len(found) < LONG_PIECE:
                self.known[distinct[k]] = found.copy()
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        bounds = np.append(0, np.cumsum(size[chunks.codes]))[chunks.bounds]
        flat = spread(np.concatenate([*ids, np.zeros(0, np.int32)]), size, chunks.codes)
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat, pa.int32()))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes of each list of ids."""
        pieces = self.tokens.take(ids.flatten())
        at = np.frombuffer(pieces.buffers()[1], np.int64)[: len(pieces) + 1] if len(pieces) else np.zeros(1, np.int64)
        lists = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(at[lists]), pieces.buffers()[2]]).cast(pa.binary())


_encoders: dict[int, Encoder] = {}


def _encoder(shared: Broadcast) -> Encoder:
    """The encoder of this worker for a vocabulary, kept between its tasks."""
    key = id(shared.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(shared.value)
    return _encoders[key]


def with_ids(documents: DataFrame, vocabulary: Vocabulary, *, text: str = "text") -> DataFrame:
    """``row`` (a struct of the other columns), ``ids`` (its tokens) and ``decoded`` (their bytes).

    Null and empty texts have no tokens."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        for batch in by_size(batches, "text"):
            ids = encoder.encode(batch.column("text"))
            yield pa.RecordBatch.from_pydict({"row": batch.column("row"), "ids": ids, "decoded": encoder.decode(ids)})

    rows = documents.select(F.struct(*(c for c in documents.columns if c != text)).alias("row"), F.col(text).alias("text"))
    return rows.mapInArrow(encode, rows.select("row").schema.add("ids", ArrayType(IntegerType())).add("decoded", "binary"))


def token_digests(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """The number of tokens of every document, a digest of their ids, and one of the text decoded from them.

    ``ranks`` is a rank file; by default the multilingual one in ``$TOKENIZER_DIR``."""
    vocabulary = read_vocabulary(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    found = with_ids(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), vocabulary)
    return found.select(
        "row.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
