"""Scores texts by an interpolated model of words, pairs and triples, learned from the whole corpus.

Each word is scored by the two before it. A triple gets its discounted share of its pair, what
is left to the pair goes by pairs, and what is left to a word by the frequency of all words.
Tasks count pairs and triples and deal them by their first word to trie files in a shared folder.
Frequent words are dealt over several files by the word that follows, so that none gathers
its pairs in one place. Tasks map the files into memory one after the other, so none holds the
model whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.sampling import in_fold
from marketlake.llm.shared import new_folder
from marketlake.llm.text import WHITE_SPACE, Words, byte_map, by_size, cut_words, spread, sums
from marketlake.llm.trie import Grams, Trie, merged, write_trie

DISCOUNT = 0.75
_STEPS = 4096  # of a probability for each power of ten
#: Bytes of text whose pairs and triples go to one trie file, about; a task builds it in memory.
FILE_BYTES = 8 << 20
#: Bytes of text that a task counts at a time, about. It scores twice as many, since each time it visits all files.
BATCH_BYTES = 2 << 20
#: Triples that a task collects before it adds up those that are equal.
MERGE_TRIPLES = 2_000_000
_TABLE = byte_map(WHITE_SPACE)
_START, _END = -1, 1  # stand for the beginning and the end of a text; no word hashes to them in practice


class Frequent(NamedTuple):
    """Words, by sorted hash, that are dealt over several files, and over how many."""

    words: np.ndarray
    files: np.ndarray

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each word among these, -1 for all others."""
        if not len(self.words):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, -1)


class LanguageModel(NamedTuple):
    """Trie files by number; tokens and distinct tokens learned.

    ``times`` and ``kinds`` say how often each frequent word occurs and with how many successors."""

    files: dict[int, str]
    bits: int
    tokens: int
    distinct: int
    frequent: Frequent
    times: np.ndarray
    kinds: np.ndarray


class Sequences(NamedTuple):
    """The tokens of several texts and the distinct pairs and triples in them.

    Pair ``k`` is ``first[k]``, ``second[k]``; triple ``k`` is the pair ``owner[k]`` and ``third[k]``."""

    hashes: np.ndarray  # of the distinct tokens, the last two being the beginning and the end of a text
    tokens: np.ndarray
    bounds: np.ndarray
    first: np.ndarray
    second: np.ndarray
    pair_times: np.ndarray
    owner: np.ndarray
    third: np.ndarray
    triple_times: np.ndarray
    pair_of: np.ndarray  # of each token
    triple_of: np.ndarray  # of each token in ``later``
    later: np.ndarray  # tokens that are not the first of their text


def _hashes(words: Words) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(w) for w in words.distinct.to_pylist()), np.uint64, len(words.distinct)).view(np.int64)


def _sequences(texts: pa.Array) -> Sequences:
    words = cut_words(texts, _TABLE)
    hashes = np.append(_hashes(words), [_START, _END])
    texts_before = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    tokens = np.full(len(words.codes) + len(words.bounds) - 1, len(hashes) - 1)
    tokens[np.arange(len(words.codes)) + texts_before] = words.codes
    bounds = words.bounds + np.arange(len(words.bounds))
    before = np.append(len(hashes) - 2, tokens[:-1])[: len(tokens)]
    before[bounds[:-1]] = len(hashes) - 2
    pairs, pair_of, pair_times = np.unique(before * len(hashes) + tokens, return_inverse=True, return_counts=True)
    later = np.ones(len(tokens), bool)
    later[bounds[:-1]] = False
    later = np.flatnonzero(later)
    triples, triple_of, triple_times = np.unique(pair_of[later - 1] * len(hashes) + tokens[later], return_inverse=True, return_counts=True)
    return Sequences(
        hashes, tokens, bounds, pairs // len(hashes), pairs % len(hashes), pair_times,
        triples // len(hashes), triples % len(hashes), triple_times, pair_of, triple_of, later,
    )


def _by_file(found: Sequences, frequent: Frequent, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of the pairs in the order of their files, and where each file's begin."""
    place = frequent.places(found.hashes)
    files = np.where(place >= 0, np.append(frequent.files, 1)[place], 1)
    part = (found.hashes[found.second] >> 33 & 0x3FFFFFFF) % files[found.first]
    file = found.hashes[found.first] + part & (1 << bits) - 1
    order = np.argsort(file.astype(np.uint16 if bits <= 16 else np.int64), kind="stable")
    return order, np.searchsorted(file[order], np.arange((1 << bits) + 1))


def _frequent_words(texts: DataFrame, size: int, bits: int) -> Frequent:
    """The words that make up more than half of an average file, counted over all texts."""
    average = size / (1 << bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The share of each batch that its frequent words have, in bytes.

        A word that is frequent on the whole has at least half of its share where it passes half the bound."""
        for batch in by_size(batches, "text", BATCH_BYTES):
            words = cut_words(batch.column("text"), _TABLE)
            times = np.append(np.bincount(words.codes, minlength=len(words.distinct)), batch.num_rows)
            share = times / (len(words.codes) + batch.num_rows)
            often = np.flatnonzero(share >= 0.25 / (1 << bits))
            known = often[often < len(words.distinct)]  # the last one is the beginning of a text
            hashes = _hashes(words._replace(distinct=words.distinct.take(pa.array(known))))
            hashes = np.append(hashes, np.full(len(often) - len(known), _START))
            length = pc.sum(pc.binary_length(batch.column("text"))).as_py() or 0
            yield pa.RecordBatch.from_pydict({"word": pa.array(hashes), "bytes": pa.array(share[often] * length)})

    counted = texts.mapInArrow(count, "word long, bytes double").groupBy("word").agg(F.sum("bytes").alias("bytes"))
    found = sorted(counted.where(F.col("bytes") >= average / 4).collect())
    files = np.ceil(np.array([r.bytes for r in found]) / (average / 2)).astype(np.int64)
    return Frequent(np.array([r.word for r in found], np.int64), np.clip(files, 1, 1 << bits))


_COUNTED = dict(zip(Grams._fields, (np.int64, np.uint32, np.uint32, np.uint32, np.uint32, np.uint32, np.uint32)))


def train(documents: DataFrame, folder: str, *, text: str = "text") -> LanguageModel:
    """Learns from all the documents and writes the model to ``folder``, which all executors share."""
    texts = documents.select(F.col(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = (size // FILE_BYTES).bit_length()
    frequent = _frequent_words(texts, size, bits) if bits else Frequent(np.zeros(0, np.int64), np.zeros(0, np.int64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each batch and file: its pairs and triples, counted."""
        for batch in by_size(batches, "text", BATCH_BYTES):
            found = _sequences(batch.column("text"))
            order, starts = _by_file(found, frequent, bits)
            files = np.flatnonzero(np.diff(starts))
            first, triples = found.first[order], np.bincount(found.owner, minlength=len(found.first))
            heads = np.ones(len(first), bool)
            heads[1:] = first[1:] != first[:-1]
            heads[starts[files]] = True
            heads = np.flatnonzero(heads)
            word_starts, triple_starts = np.searchsorted(heads, starts), np.append(0, np.cumsum(triples[order]))[starts]
            values = (
                (found.hashes[first[heads]], word_starts), (np.diff(np.append(heads, len(first))), word_starts),
                (found.hashes[found.second[order]], starts), (found.pair_times[order], starts), (triples[order], starts),
                (spread(found.hashes[found.third], triples, order), triple_starts), (spread(found.triple_times, triples, order), triple_starts),
            )
            columns = {"file": pa.array(files, pa.int32())}
            for (name, kind), (value, at) in zip(_COUNTED.items(), values):
                value = value.astype(kind)
                columns[name] = pa.array([value[at[k] : at[k + 1]].tobytes() for k in files], pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[Grams]] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                parts = held.setdefault(batch.column("file")[row].as_py(), [])
                parts.append(Grams(*(np.frombuffer(batch.column(k)[row].as_py(), kind) for k, kind in _COUNTED.items())))
                if len(parts) > 1 and sum(len(p.thirds) for p in parts[1:]) > max(MERGE_TRIPLES, len(parts[0].thirds)):
                    parts[:] = [merged(parts)]
        for file, parts in held.items():
            grams = merged(parts)
            parts.clear()
            times = sums(grams.pair_times, np.append(0, np.cumsum(grams.pairs)))
            place = frequent.places(grams.words)
            shared = place >= 0
            yield pa.RecordBatch.from_pydict({
                "file": pa.array([file], pa.int32()), "path": pa.array([write_trie(folder, grams)]),
                "tokens": pa.array([int(times.sum())]), "distinct": pa.array([int((~shared).sum())]),
                "places": pa.array([place[shared].tobytes()]), "times": pa.array([times[shared].tobytes()]), "kinds": pa.array([grams.pairs[shared].tobytes()]),
            })

    blocks = texts.mapInArrow(count, "file int, " + ", ".join(f"{k} binary" for k in _COUNTED))
    schema = "file int, path string, tokens long, distinct long, places binary, times binary, kinds binary"
    written = blocks.repartitionById(1 << bits, F.col("file")).mapInArrow(build, schema).collect()
    places, times, kinds = (np.frombuffer(b"".join(bytes(r[k]) for r in written), np.int64) for k in ("places", "times", "kinds"))
    times, kinds = (np.bincount(places, v, len(frequent.words)).astype(np.int64) for v in (times, kinds))
    # As a context, the beginning of a text occurs as often as its end does as a token.
    distinct = sum(r.distinct for r in written) + int((times > 0).sum())
    return LanguageModel({r.file: r.path for r in written}, bits, sum(r.tokens for r in written), distinct, frequent, times, kinds)


@cache
def _trie(path: str) -> Trie:
    return Trie(path)


def _rounded(p: np.ndarray) -> np.ndarray:
    """Probabilities in the steps that scores are made of, right to 0.03 percent; 10^-15 at least."""
    return 10 ** (np.round(np.log10(np.clip(p, 1e-15, 1)) * _STEPS) / _STEPS)


def score_texts(texts: pa.Array, model: LanguageModel) -> dict[str, np.ndarray]:
    """``n_tokens``, ``n_known``, ``base_score`` and ``score`` of each text."""
    found = _sequences(texts)
    hashes, tokens, bounds = found.hashes, found.tokens, found.bounds
    counts, kinds = np.zeros((2, len(hashes)), np.int64)
    pair_counts, pair_kinds = np.zeros((2, len(found.first)), np.int64)
    triple_counts = np.zeros(len(found.owner), np.int64)
    order, starts = _by_file(found, model.frequent, model.bits)
    triples = np.bincount(found.owner, minlength=len(found.first))
    triple_order = spread(np.arange(len(found.owner)), triples, order)
    triple_starts = np.append(0, np.cumsum(triples[order]))[starts]
    for k, path in model.files.items():
        own, longer = order[starts[k] : starts[k + 1]], triple_order[triple_starts[k] : triple_starts[k + 1]]
        if not len(own):
            continue
        trie, first = _trie(path), found.first[own]
        word, counts[first], kinds[first] = trie.find_words(hashes[first])
        pair, pair_counts[own], pair_kinds[own] = trie.find_pairs(word, hashes[found.second[own]])
        triple_counts[longer] = trie.count_triples(np.repeat(pair, triples[own]), hashes[found.third[longer]])
        trie.release()
    place = model.frequent.places(hashes)
    often = np.flatnonzero(place >= 0)
    counts[often], kinds[often] = model.times[place[often]], model.kinds[place[often]]

    def shares(times: np.ndarray, of: np.ndarray) -> np.ndarray:
        out, seen = np.zeros(len(times)), np.flatnonzero(times)
        out[seen] = _rounded((times[seen] - DISCOUNT) / of[seen])
        return out

    def left(kinds: np.ndarray, of: np.ndarray) -> np.ndarray:
        out, seen = np.ones(len(kinds)), np.flatnonzero(of)
        out[seen] = _rounded(DISCOUNT * kinds[seen] / of[seen])
        return out

    word_left, pair_left = left(kinds, counts), left(pair_kinds, pair_counts)
    pair_share = shares(pair_counts, counts[found.first])
    triple_share = shares(triple_counts, pair_counts[found.owner])
    counts[-2:] = 0, counts[-2]  # texts end as often as they begin
    base = (counts + 0.5) / (model.tokens + 0.5 * (model.distinct + 1))
    chance = (pair_share + word_left[found.first] * base[found.second])[found.pair_of]
    chance[found.later] = triple_share[found.triple_of] + pair_left[found.pair_of[found.later - 1]] * chance[found.later]
    return {
        "n_tokens": np.diff(bounds),
        "n_known": sums((counts > 0).astype(np.int64)[tokens], bounds),
        "base_score": sums(np.log10(base)[tokens], bounds),
        "score": sums(np.log10(chance), bounds),
    }


def with_score(documents: DataFrame, model: LanguageModel, *, text: str = "text") -> DataFrame:
    """``row`` (a struct of the other columns) and the scores of each document.

    A null text is scored like an empty one: by the chance that a text ends at once."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text", 2 * BATCH_BYTES):
            yield pa.RecordBatch.from_pydict({"row": batch.column("row")} | {k: pa.array(v) for k, v in score_texts(batch.column("text"), model).items()})

    rows = documents.select(F.struct(*(c for c in documents.columns if c != text)).alias("row"), F.col(text).alias("text"))
    schema = rows.select("row").schema
    for name, kind in (("n_tokens", "long"), ("n_known", "long"), ("base_score", "double"), ("score", "double")):
        schema = schema.add(name, kind)
    return rows.mapInArrow(score, schema)


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """The log10 probability of every document, by a model of four fifths of them."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = train(documents.where(~in_fold(F.col("doc_id"), 1)), new_folder(spark, "language-model"))
    found = with_score(documents, model).withColumn("train_tokens", F.lit(model.tokens).cast("long"))
    return found.select("row.doc_id", in_fold(F.col("row.doc_id"), 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
