"""Groups words that differ by one letter, and points each at the spelling that it stands for.

A changed letter moves two letter counts of a word by one and a missing letter moves one, so
words one edit apart have letter-count vectors at an L1 distance of two at most. K-d trees over
those vectors find them: words are dealt to the cells of a tree for each length, a word also visits
every cell whose box lies within that distance, and each task searches a tree of its own cell.
Only words that share a leaf, or whose box is that near, are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.buckets import groups, in_parts
from marketlake.llm.shared import stored
from marketlake.llm.text import byte_map, by_size, separated, text_bytes

#: Words of a cell, about, and of a leaf of the tree that a task builds for a cell.
CELL, LEAF = 1 << 16, 48
#: Words that a task looks up at a time.
QUERIES = 1 << 15
#: Words whose counts shape the cells. They decide how evenly words are dealt, never which are compared.
SAMPLE = 1 << 17
_LOWER = byte_map(b"")
_LETTER = np.zeros(256, np.int64)  # a-z are 0 to 25, U+00C0 to U+00FF follow
_LETTER[97:123], _LETTER[192:256] = np.arange(26), np.arange(26, 90)


def word_counts(documents: DataFrame, *, text: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` (ISO 8859-1) and ``n`` of the runs of letters up to U+00FF, A-Z in lower case."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            data, at = text_bytes(batch.column("text"))
            chars = np.frombuffer(data.tobytes().translate(_LOWER), np.uint8)
            lead = chars == 0xC3  # of the two bytes of U+00C0 to U+00FF, the second tells the letter
            second = np.append(False, lead[:-1])[: len(chars)]
            letters = np.where(second, chars + 64, np.where((chars >= 97) & (chars < 123), chars, 32)).astype(np.uint8)
            runs, starts, _ = separated(letters[~lead].tobytes(), at - np.append(0, np.cumsum(lead))[at])
            offsets = pa.py_buffer(np.append(starts, len(runs)).astype(np.int64))
            found = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, offsets, pa.py_buffer(runs)]).value_counts()
            yield pa.RecordBatch.from_arrays([found.field("values").cast(pa.binary()), found.field("counts")], ["word", "n"])

    counted = documents.select(F.col(text).alias("text")).mapInArrow(count, "word binary, n long").where(F.length("word") >= min_length)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letter_counts(words: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each row of a matrix of characters."""
    rows = np.arange(len(words))[:, None] * 90
    return np.bincount((rows + _LETTER[words]).ravel(), minlength=len(words) * 90).astype(np.int32).reshape(-1, 90)


class Split(NamedTuple):
    """A node of a k-d tree: rows with at most ``most`` of ``letter`` go left. Leaves are numbers."""

    letter: int
    most: int
    left: Split | int
    right: Split | int


def build(counts: np.ndarray, leaf: int) -> tuple[Split | int, int]:
    """A k-d tree with at most ``leaf`` of these rows to a leaf, unless their counts are equal.

    Returns the root and the number of leaves."""
    made = 0

    def node(rows: np.ndarray) -> Split | int:
        nonlocal made
        here = counts[rows]
        if len(rows) > leaf and (spread := here.var(axis=0)).max() > 0:
            letter = int(spread.argmax())
            most = min(int(np.median(here[:, letter])), int(here[:, letter].max()) - 1)
            left = here[:, letter] <= most
            return Split(letter, most, node(rows[left]), node(rows[~left]))
        made += 1
        return made - 1

    return node(np.arange(len(counts))), made


def within(tree: Split | int, counts: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf with the rows whose L1 distance to its box is at most ``radius``."""

    def visit(node: Split | int, rows: np.ndarray, distance: np.ndarray, box: dict[int, tuple[int, int]]) -> Iterator[tuple[int, np.ndarray]]:
        if not len(rows):
            return
        if isinstance(node, int):
            yield node, rows
            return
        low, high = box.get(node.letter, (0, 1 << 30))
        own = counts[rows, node.letter]
        before = np.maximum(np.maximum(low - own, own - high), 0)
        for child, bounds in ((node.left, (low, node.most)), (node.right, (node.most + 1, high))):
            now = distance - before + np.maximum(np.maximum(bounds[0] - own, own - bounds[1]), 0)
            near = now <= radius
            yield from visit(child, rows[near], now[near], box | {node.letter: bounds})

    yield from visit(tree, np.arange(len(counts)), np.zeros(len(counts), np.int64), {})


def one_replaced(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which pairs of words of one length differ in exactly one place."""
    differ = np.zeros((len(some), len(others)), np.int32)
    for a, b in zip(some.T, others.T):
        differ += a[:, None] != b
    return differ == 1


def one_inserted(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which words of ``long`` are one of ``short`` with a letter more."""
    matched = np.zeros((len(short), len(long)), np.int32)
    for theirs, order in ((long[:, :-1], 1), (long[:, 1:], -1)):  # common beginning, common end
        same = np.ones(matched.shape, bool)
        for a, b in zip(short.T[::order], theirs.T[::order]):
            same &= a[:, None] == b
            matched += same
    return matched >= short.shape[1]


def near_pairs(points: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs one edit apart, as row numbers of ``points`` and of ``queries``.

    Both are matrices of characters; queries are as long as the points or one letter shorter."""
    if not len(points) or not len(queries):
        return
    same = queries.shape[1] == points.shape[1]
    counts = letter_counts(points)
    tree, leaves = build(counts, LEAF)
    members: list[np.ndarray] = [np.zeros(0, np.int64)] * leaves
    for leaf, rows in within(tree, counts, 0):
        members[leaf] = rows
    for at in range(0, len(queries), QUERIES):
        block = queries[at : at + QUERIES]
        for leaf, rows in within(tree, letter_counts(block), 2 if same else 1):
            for part in np.array_split(members[leaf], len(members[leaf]) // 4096 + 1):
                for some in np.array_split(rows, len(rows) * len(part) // (1 << 20) + 1):
                    found = one_replaced(block[some], points[part]) if same else one_inserted(block[some], points[part])
                    i, j = np.nonzero(found)
                    yield part[j], at + some[i]


def _deal(forest: dict[int, Split | int]):
    """Each word at home in its cell and as a visitor of all others that may have a near word.

    Cells have a number for each length and leaf. Of two cells of one length, the words of the
    first visit the second."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, rows, words in _by_length(batch):
                counts, home = letter_counts(words), np.zeros(len(rows), np.int64)
                for leaf, at in within(forest.get(length, 0), counts, 0):
                    home[at] = leaf
                sent = [(length, leaf, at[home[at] <= leaf]) for leaf, at in within(forest.get(length, 0), counts, 2)]
                sent += [(length + 1, leaf, at) for leaf, at in within(forest.get(length + 1, 0), counts, 1)]
                for size, leaf, at in sent:
                    if len(at):
                        chosen = batch.take(pa.array(rows[at]))
                        columns = [pa.array(np.full(len(at), size << 20 | leaf)), pa.array((home[at] == leaf) & (size == length)), *chosen.columns]
                        yield pa.RecordBatch.from_arrays(columns, ["cell", "home", "word", "n"])

    return deal


def _by_length(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length: the rows of the words that have it, and these as a matrix."""
    words = batch.column("word").to_pylist()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        yield length, rows, np.frombuffer(b"".join(words[k] for k in rows), np.uint8).reshape(-1, length)


_NEAR = "word binary, links long, negative long, form binary"


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word with near ones in a cell: how many, and the most frequent of them."""
    for table, starts in groups(batches, ["cell", "x", "y"]):
        for a, b in zip(starts[:-1], starts[1:]):
            cell = table.slice(a, b - a)
            own, x, y, home, n = (cell[c].to_numpy() for c in ("own", "x", "y", "home", "n"))
            length, pairs = int(cell["cell"][0].as_py()) >> 20, []
            sized = {size: (rows, words) for size, rows, words in _by_length(cell)}
            if length not in sized:
                continue
            residents, letters = sized[length]
            for size, (rows, words) in sized.items():
                for points, queries in (((y, x),) if x[0] == y[0] else ((y, x), (x, y))):
                    at = np.flatnonzero(home[residents] & (own[residents] == points[residents]))
                    by = np.flatnonzero(own[rows] == queries[rows])
                    for p, q in near_pairs(letters[at], words[by]):
                        p, q = residents[at[p]], rows[by[q]]
                        # Two residents find each other twice within a part and in two ways between parts.
                        once = ~home[q] | (p < q)
                        pairs.append(np.stack([p[once], q[once]]))
            if pairs:
                one, other = np.concatenate(pairs, axis=1)
                yield _best(cell["word"], n, np.append(one, other), np.append(other, one))


def _best(words: pa.ChunkedArray, n: np.ndarray, of: np.ndarray, near: np.ndarray) -> pa.RecordBatch:
    rank = np.empty(len(words), np.int64)
    rank[pa.compute.sort_indices(words).to_numpy()] = np.arange(len(words))
    order = np.lexsort((rank[near], -n[near], of))
    of, near = of[order], near[order]
    first = np.flatnonzero(np.append(True, of[1:] != of[:-1])[: len(of)])
    columns = [words.take(pa.array(of[first])), pa.array(np.diff(np.append(first, len(of)))), pa.array(-n[near[first]]), words.take(pa.array(near[first]))]
    return pa.RecordBatch.from_arrays([c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns], ["word", "links", "negative", "form"])


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``links`` (how many of ``words`` are one edit away) and, as ``negative`` and ``form``,
    the most frequent of those with its negative count (of equals, the first in code-point order)."""
    total = words.count()
    forest: dict[int, Split | int] = {}
    if total > CELL:
        sample = words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 40)) < int((1 << 40) * min(1, SAMPLE / total))).select("word").toArrow()
        leaf = max(1, CELL * len(sample) // total)
        forest = {length: build(letter_counts(chars), leaf)[0] for length, _, chars in _by_length(sample)}
    dealt = words.select("word", "n").mapInArrow(_deal(forest), "cell long, home boolean, word binary, n long")
    found = in_parts(stored(dealt), "cell", "word", 2 * CELL).mapInArrow(_search, _NEAR)
    best = F.min(F.struct("negative", "form"))
    return found.groupBy("word").agg(F.sum("links").alias("links"), best.alias("best")).select("word", "links", "best.*")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where forms of forms are followed to the last, twice as far each time."""
    steps = stored(forms)
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if not longer.where("moved").take(1):
            return steps
        steps = longer.select("word", "root")


def spelling_variants(documents: DataFrame, *, text: str = "text", min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Each word with the spelling that it is probably a variant of.

    Words are runs of letters up to U+00FF with A-Z in lower case, of at least ``min_length`` letters,
    that occur ``min_count`` times or more in all texts; a null text has none. ``n_near`` counts the
    words that differ by one inserted, deleted or replaced letter. ``form`` is the most frequent of
    them (of equals, the first in code-point order) if it occurs ``ratio`` times as often as the
    word, with its count as ``form_n``. ``root`` follows forms to the last; a word without one is
    its own root. ``ratio`` must be above 1."""
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or two words could be forms of each other")
    words = stored(word_counts(documents, text=text, min_length=min_length, min_count=min_count))
    known = stored(words.join(near_words(words), "word", "left").withColumn("clear", -F.col("negative") >= ratio * F.col("n")))
    roots = _roots(known.where("clear").select("word", F.col("form").alias("root")))
    letters = lambda c: F.decode(c, "ISO-8859-1")
    return known.join(roots, "word", "left").select(
        letters("word").alias("word"), letters(F.when(F.col("clear"), F.col("form"))).alias("form"), letters(F.coalesce("root", "word")).alias("root"),
        "n", F.coalesce("links", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("clear"), -F.col("negative")).alias("form_n"),
    )
