"""A trie of words, pairs and triples in one memory-mapped file.

Words lie in the order of their 64-bit hashes. The words that follow each lie in a row, in the
order of the low half of their hashes, and so do those that follow each pair: a pair is searched
among its word's successors and a triple among its pair's, and neither needs a key of its own.
Where a row begins is a monotone sequence in Elias-Fano form: about two bits for each entry
instead of eight bytes. Counts take a byte, and more only from 255.
"""

from __future__ import annotations

import mmap
import os
import tempfile
import uuid
from typing import NamedTuple

import numpy as np
from pyarrow import fs

from marketlake.llm.text import sums


def _low_bits(values: int, top: int) -> int:
    return 8 if top > 64 * values else 0


def pack_monotone(values: np.ndarray) -> dict[str, np.ndarray]:
    """Elias-Fano: the low bits of a non-decreasing sequence as they are, the high ones in unary."""
    shift = _low_bits(len(values), int(values[-1]))
    ones = (values >> shift) + np.arange(len(values))
    bits = np.zeros((int(ones[-1]) // 64 + 1) * 64, np.uint8)
    bits[ones] = 1
    words = np.packbits(bits, bitorder="little").view(np.uint64)
    before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
    low = (values & 255).astype(np.uint8) if shift else np.zeros(0, np.uint8)
    return {"words": words, "before": before, "low": low}


def read_monotone(packed: dict[str, np.ndarray], i: np.ndarray) -> np.ndarray:
    """The values at places ``i``: for each, the place of the (i+1)-th one bit."""
    word = np.searchsorted(packed["before"], i, "right") - 1
    left, bits = i - packed["before"][word], packed["words"][word]
    place = np.zeros(len(i), np.int64)
    for width in (32, 16, 8, 4, 2, 1):
        count = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.int64)
        skip = count <= left
        left -= np.where(skip, count, 0)
        place += np.where(skip, width, 0)
        bits = np.where(skip, bits >> np.uint64(width), bits)
    high = word * 64 + place - i
    return high << 8 | packed["low"][i] if len(packed["low"]) else high


class Grams(NamedTuple):
    """Counted pairs by their first word, and counted triples by their pair.

    ``pairs`` says how many of ``seconds`` each word has, ``triples`` how many of ``thirds`` each
    pair has; both are the low halves of hashes."""

    words: np.ndarray
    pairs: np.ndarray
    seconds: np.ndarray
    pair_times: np.ndarray
    triples: np.ndarray
    thirds: np.ndarray
    triple_times: np.ndarray


def merged(parts: list[Grams]) -> Grams:
    """Adds up the counts of several parts; words, and the successors of each, come out sorted."""
    words, pairs, seconds, pair_times, triples, thirds, triple_times = map(np.concatenate, zip(*parts))
    known, place = np.unique(words, return_inverse=True)
    pair, pair_of = np.unique(np.repeat(place << 32, pairs) | seconds, return_inverse=True)
    keys = np.repeat(pair_of << 32, triples) | thirds
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    times = np.add.reduceat(triple_times[order], first, dtype=np.int64) if len(first) else np.zeros(0, np.int64)
    keys = keys[first]
    return Grams(
        known, np.bincount(pair >> 32, minlength=len(known)), (pair & 0xFFFFFFFF).astype(np.uint32),
        np.bincount(pair_of, pair_times, len(pair)).astype(np.int64),
        np.bincount(keys >> 32, minlength=len(pair)), (keys & 0xFFFFFFFF).astype(np.uint32), times,
    )


#: The arrays of a file, each padded to whole words of eight bytes; their sizes come first.
_TYPES = {"words": np.int64, "word_times": np.int64, "seconds": np.uint32, "thirds": np.uint32}
for _level in ("pair_times", "triple_times"):
    _TYPES |= {_level: np.uint8, f"{_level}_at": np.int64, f"{_level}_large": np.int64}
for _level in ("pairs", "triples"):
    _TYPES |= {f"{_level}_words": np.uint64, f"{_level}_before": np.int64, f"{_level}_low": np.uint8}


def _pack_counts(name: str, counts: np.ndarray) -> dict[str, np.ndarray]:
    large = np.flatnonzero(counts >= 255)
    return {name: np.minimum(counts, 255).astype(np.uint8), f"{name}_at": large, f"{name}_large": counts[large].astype(np.int64)}


def write_trie(folder: str, grams: Grams) -> str:
    """Writes the trie of merged ``grams`` and returns its path."""
    levels = {"words": grams.words, "seconds": grams.seconds, "thirds": grams.thirds}
    levels |= _pack_counts("pair_times", grams.pair_times) | _pack_counts("triple_times", grams.triple_times)
    for name, sizes in (("pairs", grams.pairs), ("triples", grams.triples)):
        starts = np.append(0, np.cumsum(sizes, dtype=np.int64))
        levels |= {f"{name}_{k}": v for k, v in pack_monotone(starts).items()}
    levels["word_times"] = sums(grams.pair_times, np.append(0, np.cumsum(grams.pairs, dtype=np.int64)))
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = uuid.uuid4().hex  # a repeated task writes a file of its own
    with system.open_output_stream(f"{path}/{name}") as out:
        out.write(np.array([levels[k].nbytes for k in _TYPES], np.int64).tobytes())
        for k in _TYPES:
            out.write(levels[k].tobytes() + bytes(-levels[k].nbytes % 8))
    return f"{folder}/{name}"


class Trie:
    """A trie file, mapped into memory; from a remote store it is copied to a nameless file first."""

    def __init__(self, uri: str) -> None:
        system, path = fs.FileSystem.from_uri(uri)
        if isinstance(system, fs.LocalFileSystem):
            with open(path, "rb") as file:
                self._map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        else:
            with tempfile.TemporaryFile() as copy, system.open_input_stream(path) as stream:
                while block := stream.read(1 << 24):
                    copy.write(block)
                copy.flush()
                self._map = mmap.mmap(copy.fileno(), 0, access=mmap.ACCESS_READ)
        levels, at = {}, 8 * len(_TYPES)
        for (name, kind), size in zip(_TYPES.items(), np.frombuffer(self._map, np.int64, len(_TYPES)).tolist()):
            levels[name] = np.frombuffer(self._map, kind, size // np.dtype(kind).itemsize, at) if size else np.zeros(0, kind)
            at += size + -size % 8
        self._levels = levels
        self._starts = {k: {part: levels[f"{k}_{part}"] for part in ("words", "before", "low")} for k in ("pairs", "triples")}

    def release(self) -> None:
        """Gives back the memory of the pages read so far; they are mapped again when needed."""
        self._map.madvise(mmap.MADV_DONTNEED)

    def find_words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The place of each word (-1 where it is unknown), how often it occurs and with how many successors."""
        known = self._levels["words"]
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        found = known[at] == hashes
        kinds = read_monotone(self._starts["pairs"], at + 1) - read_monotone(self._starts["pairs"], at)
        return np.where(found, at, -1), np.where(found, self._levels["word_times"][at], 0), np.where(found, kinds, 0)

    def find_pairs(self, words: np.ndarray, seconds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like :meth:`find_words` for pairs, by the place of the first word and the hash of the second."""
        at = self._search("pairs", "seconds", words, seconds)
        times, kinds = np.zeros((2, len(at)), np.int64)
        known = np.flatnonzero(at >= 0)
        times[known] = self._times("pair_times", at[known])
        kinds[known] = read_monotone(self._starts["triples"], at[known] + 1) - read_monotone(self._starts["triples"], at[known])
        return at, times, kinds

    def count_triples(self, pairs: np.ndarray, thirds: np.ndarray) -> np.ndarray:
        """How often each pair, by its place, is followed by a word, by its hash."""
        at = self._search("triples", "thirds", pairs, thirds)
        times = np.zeros(len(at), np.int64)
        times[at >= 0] = self._times("triple_times", at[at >= 0])
        return times

    def _times(self, name: str, at: np.ndarray) -> np.ndarray:
        times = self._levels[name][at].astype(np.int64)
        large = np.flatnonzero(times == 255)
        times[large] = self._levels[f"{name}_large"][np.searchsorted(self._levels[f"{name}_at"], at[large])]
        return times

    def _search(self, level: str, successors: str, owners: np.ndarray, words: np.ndarray) -> np.ndarray:
        """A binary search among the successors of each owner alone; -1 where the word is not one."""
        out, known = np.full(len(owners), -1), np.flatnonzero(owners >= 0)
        low, end = (read_monotone(self._starts[level], owners[known] + k) for k in (0, 1))
        stop, wanted, successors = end.copy(), (words[known] & 0xFFFFFFFF).astype(np.uint32), self._levels[successors]
        open_ = np.flatnonzero(low < end)
        while len(open_):
            middle = (low[open_] + end[open_]) // 2
            less = successors[middle] < wanted[open_]
            low[open_] = np.where(less, middle + 1, low[open_])
            end[open_] = np.where(less, end[open_], middle)
            open_ = open_[low[open_] < end[open_]]
        found = np.flatnonzero(low < stop)
        found = found[successors[low[found]] == wanted[found]]
        out[known[found]] = low[found]
        return out
