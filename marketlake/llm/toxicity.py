"""A convolutional classifier of toxic texts, trained and run in numpy.

A word is the mean of hashed embeddings: one for the whole word and one for each of its
beginnings, so inflected and compound forms share what was learned. Filters over one,
two and three neighbouring words take their maximum over the whole text, and a logistic
layer weighs these maxima. A threshold per language, told by common function words of the
text itself, then moves each score so that 0.5 is the best cut in that language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.sampling import in_fold, likely_in
from marketlake.llm.shared import new_folder
from marketlake.llm.text import Words, byte_map, by_size, cut_words, spread, sums

BUCKETS, DIMENSIONS, FILTERS = 1 << 16, 16, 12
WIDTHS = (1, 2, 3)
#: Lengths, in bytes, of the beginnings of a word that have an embedding of their own.
BEGINNINGS = (3, 4, 5, 6)
#: Function words that tell the language of a text for its threshold.
FUNCTION_WORDS = {
    "de": ["der", "die", "das", "und", "ist", "nicht", "mit", "ein", "auf", "für"],
    "en": ["the", "of", "and", "to", "is", "that", "was", "for", "with", "it"],
    "es": ["el", "los", "las", "que", "y", "por", "una", "con", "para", "del"],
    "fr": ["le", "les", "des", "et", "est", "dans", "une", "pour", "que", "au"],
}
#: Steps of the training, and the texts that one of them uses at least, if there are as many.
STEPS, LEAST_STEP = 24, 500
RATE, FIRST_MOMENT = 0.05, 1e-6
#: Logits are counted in steps of this part of 1, up to this many steps from 0.
LOGIT_STEPS, LOGIT_RANGE = 64, 4096
_BIAS = BUCKETS * DIMENSIONS + (sum(WIDTHS) * DIMENSIONS + 2 * len(WIDTHS)) * FILTERS
_ROWS = _BIAS // DIMENSIONS + 1
_TABLE = byte_map(bytes(b for b in range(128) if not chr(b).isalpha()))
_FACTORS = np.cumprod(np.full(256, 0x9E3779B97F4A7C15, np.uint64))


#: Adds what it finds in some texts, of which it is told which are toxic, to a table.
Work = Callable[[pa.Array, np.ndarray, np.ndarray], None]
#: The table of that shape that such work gives over all texts, or over part ``k`` of ``n``.
Total = Callable[..., np.ndarray]


class ToxicityModel(NamedTuple):
    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    weights: np.ndarray
    bias: float
    thresholds: np.ndarray


def _buckets(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of each word: those of word ``k`` are ``rows[bounds[k]:bounds[k + 1]]``."""
    at = np.frombuffer(distinct.buffers()[1], np.int64)[distinct.offset : distinct.offset + len(distinct) + 1]
    chars = np.frombuffer(distinct.buffers()[2] or b"", np.uint8)[at[0] : at[-1]].astype(np.uint64) + np.uint64(1)
    starts, size = at[:-1] - at[0], np.diff(at)
    hashes, owners = [], []
    for n in (256, *BEGINNINGS):
        long = np.flatnonzero(size >= n) if n < 256 else np.arange(len(size))
        total = np.full(len(long), n, np.uint64)
        for shift in range(min(n, size.max(initial=0))):
            more = size[long] > shift
            total[more] += chars[starts[long[more]] + shift] * _FACTORS[shift]
        hashes.append(total * np.uint64(2 * n + 1))
        owners.append(long)
    if not len(size):
        return np.zeros(0, np.int64), np.zeros(1, np.int64)
    total, owner = np.concatenate(hashes), np.concatenate(owners)
    total ^= total >> np.uint64(29)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    order = np.argsort(owner, kind="stable")
    return (total >> np.uint64(32)).astype(np.int64)[order] % BUCKETS, np.searchsorted(owner[order], np.arange(len(size) + 1))


def _activations(vectors: np.ndarray, model: ToxicityModel, k: int) -> np.ndarray:
    """Filters of width ``WIDTHS[k]`` at every word; words past the last count as nothing."""
    width = WIDTHS[k]
    out = vectors @ model.filters[k][0]
    for shift in range(1, width):
        out[:-shift] += vectors[shift:] @ model.filters[k][shift]
    return out


def _pooled(words: Words, vectors: np.ndarray, model: ToxicityModel, places: bool = False):
    """The maximum of every filter over each text (0 at least), and where it was reached.

    Each text is followed by empty words, so that no filter reaches into the next text."""
    gap = max(WIDTHS) - 1
    texts = len(words.bounds) - 1
    of_text = np.repeat(np.arange(texts), np.diff(words.bounds))
    padded = np.zeros((len(words.codes) + gap * texts + 1, DIMENSIONS), np.float32)
    at = np.arange(len(words.codes)) + gap * of_text
    padded[at] = vectors[words.codes]
    heads = words.bounds[:-1] + gap * np.arange(texts)
    out = np.concatenate([_activations(padded, model, k) for k in range(len(WIDTHS))], axis=1) + model.biases
    best = np.maximum(np.maximum.reduceat(out, heads, axis=0), 0) if texts else np.zeros((0, out.shape[1]), np.float32)
    best[np.diff(words.bounds) == 0] = 0
    if not places:
        return best
    spots = np.empty(best.shape, np.int64)
    ends = np.append(heads[1:], len(padded) - 1)
    for i, (a, b) in enumerate(zip(heads, ends)):
        spots[i] = a + out[a : max(b, a + 1)].argmax(axis=0)
    return best, spots, padded, at


def _word_vectors(embeddings: np.ndarray, rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    if not len(rows):
        return np.zeros((len(bounds) - 1, DIMENSIONS), np.float32)
    return np.add.reduceat(embeddings[rows], bounds[:-1], axis=0) / np.diff(bounds)[:, None].astype(np.float32)


def _logits(words: Words, model: ToxicityModel) -> np.ndarray:
    vectors = _word_vectors(model.embeddings, *_buckets(words.distinct))
    return _pooled(words, vectors, model) @ model.weights + model.bias


def _languages(words: Words) -> np.ndarray:
    """The place in ``FUNCTION_WORDS`` of each text's language, or their number if unclear."""
    counts = []
    for common in FUNCTION_WORDS.values():
        found = pc.is_in(words.distinct, value_set=pa.array([w.encode() for w in common], pa.large_binary()))
        counts.append(sums(found.to_numpy(zero_copy_only=False).astype(np.int64)[words.codes], words.bounds))
    table = np.stack(counts, axis=1)
    return np.where(table.max(axis=1) > 0, table.argmax(axis=1), len(FUNCTION_WORDS))


def _count_words(texts: pa.Array, toxic: np.ndarray, found: np.ndarray) -> None:
    """Adds to ``found`` how many clean and how many toxic texts have words of each embedding."""
    words = cut_words(texts, _TABLE)
    rows, bounds = _buckets(words.distinct)
    text_of = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    text, word = np.divmod(np.unique(text_of * len(words.distinct) + words.codes), max(1, len(words.distinct)))
    pairs = np.unique(np.repeat(text, np.diff(bounds)[word]) * BUCKETS + spread(rows, np.diff(bounds), word))
    for kind in (0, 1):
        found[:, kind] += np.bincount(pairs[toxic[pairs // BUCKETS] == kind] % BUCKETS, minlength=BUCKETS)


def _log_odds(found: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How much likelier each embedding's words are in toxic texts, by texts that have them."""
    share, seen = (found + 0.5) / (sizes + 1), found.sum(axis=1)
    return np.log(share[:, 1] / share[:, 0]) * seen / (seen + 5)


def _model(values: np.ndarray) -> ToxicityModel:
    """A model whose parameters are parts of ``values``, the embeddings first."""
    rest, filters = values[BUCKETS:].ravel(), []
    for width in WIDTHS:
        own, rest = np.split(rest, [width * DIMENSIONS * FILTERS])
        filters.append(own.reshape(width, DIMENSIONS, FILTERS))
    biases, weights, rest = np.split(rest, [len(WIDTHS) * FILTERS, 2 * len(WIDTHS) * FILTERS])
    return ToxicityModel(values[:BUCKETS], filters, biases, weights, float(rest[0]), np.zeros(len(FUNCTION_WORDS) + 1))


def _add_slopes(values: np.ndarray, share: np.ndarray, texts: pa.Array, toxic: np.ndarray, slopes: np.ndarray) -> None:
    """Adds to ``slopes`` those of the texts' errors by each of ``values``; ``share`` weighs the classes."""
    model, slope = _model(values), _model(slopes)
    words = cut_words(texts, _TABLE)
    rows, bounds = _buckets(words.distinct)
    best, spots, padded, at = _pooled(words, _word_vectors(model.embeddings, rows, bounds), model, places=True)
    error = ((1 / (1 + np.exp(-np.clip(best @ model.weights + model.bias, -80, 80))) - toxic) * share[toxic]).astype(np.float32)
    passed = np.where(best > 0, error[:, None] * model.weights, 0).astype(np.float32)
    word_of = np.full(len(padded), len(words.distinct))
    word_of[at] = words.codes
    by_word = np.zeros((len(words.distinct) + 1, DIMENSIONS), np.float32)
    for k, width in enumerate(WIDTHS):
        own = slice(k * FILTERS, (k + 1) * FILTERS)
        for shift in range(width):
            where = np.minimum(spots[:, own] + shift, len(padded) - 1)
            slope.filters[k][shift] += np.einsum("df,dfe->ef", passed[:, own], padded[where])
            np.add.at(by_word, word_of[where], passed[:, own, None] * model.filters[k][shift].T)
    size = np.diff(bounds)
    hit = np.flatnonzero(by_word[:-1].any(axis=1))
    np.add.at(slope.embeddings, spread(rows, size, hit), np.repeat(by_word[hit] / size[hit, None], size[hit], axis=0))
    slope.biases[:] += passed.sum(axis=0)
    slope.weights[:] += best.T @ error
    slopes.ravel()[_BIAS] += error.sum()


def _count_logits(model: ToxicityModel, texts: pa.Array, toxic: np.ndarray, found: np.ndarray) -> None:
    """Adds to ``found`` the clean and the toxic texts of each language by their rounded logit."""
    words = cut_words(texts, _TABLE)
    place = np.clip(np.rint(_logits(words, model) * LOGIT_STEPS), -LOGIT_RANGE, LOGIT_RANGE).astype(np.int64) + LOGIT_RANGE
    np.add.at(found, (_languages(words) * (2 * LOGIT_RANGE + 1) + place, toxic), 1)


def _train(total: Total, sizes: np.ndarray, steps: int = STEPS) -> ToxicityModel:
    """A model of all texts that ``total`` adds up; ``sizes`` has the number of clean and of toxic ones.

    The first dimension of the embeddings starts as the log odds of their words, and the
    first filter reads it; training moves all of them from there. Both classes weigh the same.
    The thresholds are set last."""
    rng = np.random.default_rng(7)
    filters = len(WIDTHS) * FILTERS
    values = np.zeros((_ROWS, DIMENSIONS), np.float32)
    model = _model(values)
    if min(sizes) == 0:
        return model._replace(bias=4.0 if sizes[1] else -4.0)
    model.embeddings[:] = rng.normal(0, 0.02, model.embeddings.shape)
    for own in model.filters:
        own[:] = rng.normal(0, 0.1, own.shape)
    model.weights[:] = rng.normal(0, 0.1, filters)
    model.embeddings[:, 0] = _log_odds(total(_count_words, (BUCKETS, 2)), sizes)
    model.filters[0][0, 0, 0] = model.weights[0] = 1
    moments = np.full_like(values, FIRST_MOMENT)
    parts = int(np.clip(sizes.sum() // LEAST_STEP, 1, steps))
    share = (sizes.sum() / sizes / 2).astype(np.float32)
    for step in range(steps):
        slopes = total(partial(_add_slopes, values, share), values.shape, (step % parts, parts)) * (parts / sizes.sum())
        moments += slopes**2
        values -= RATE * slopes / np.sqrt(moments)
    model = _model(values)
    found = total(partial(_count_logits, model), ((len(FUNCTION_WORDS) + 1) * (2 * LOGIT_RANGE + 1), 2))
    return model._replace(thresholds=_thresholds(found.reshape(len(FUNCTION_WORDS) + 1, -1, 2)))


def _thresholds(found: np.ndarray) -> np.ndarray:
    """For each language, the cut with the fewest errors; all texts' cut where it has under 10 of a class.

    ``found`` has the number of clean and toxic texts by language and logit."""

    def cut(counts: np.ndarray) -> float:
        wrong = np.append(0, np.cumsum(counts[:, 1] - counts[:, 0]))  # errors if all up to here count as clean
        best = np.flatnonzero(wrong == wrong.min())
        return (best[len(best) // 2] - LOGIT_RANGE - 0.5) / LOGIT_STEPS

    everywhere = cut(found.sum(axis=0))
    return np.array([cut(own) if own.sum(axis=0).min() >= 10 else everywhere for own in found])


def fit(texts: list[str | None], toxic: np.ndarray, weights: np.ndarray | None = None) -> ToxicityModel:
    """A model of texts in memory; ``weights`` say how many equal texts each one stands for."""
    rows = np.repeat(np.arange(len(texts)), 1 if weights is None else np.asarray(weights).astype(np.int64))
    toxic = (np.asarray(toxic) > 0).astype(np.int64)

    def total(work: Work, shape: tuple[int, int], part: tuple[int, int] = (0, 1)) -> np.ndarray:
        found = np.zeros(shape, np.float32)
        own = rows[part[0] :: part[1]]
        for start in range(0, len(own), 200):
            some = own[start : start + 200]
            work(pa.array([texts[i] for i in some], pa.string()), toxic[some], found)
        return found

    return _train(total, np.bincount(toxic[rows], minlength=2))


def score_texts(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    words = cut_words(texts, _TABLE)
    return 1 / (1 + np.exp(np.clip(model.thresholds[_languages(words)] - _logits(words, model), -500, 500)))


def _total_over(rows: DataFrame) -> Total:
    """Adds up over ``rows`` of ``place``, ``text`` and ``toxic``; their tasks send only the rows of the table that they touched."""

    def total(work: Work, shape: tuple[int, int], part: tuple[int, int] = (0, 1)) -> np.ndarray:
        shared = rows.sparkSession.sparkContext.broadcast(work)
        columns = [f"c{i}" for i in range(shape[1])]

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = np.zeros(shape, np.float32)
            for batch in by_size(batches, "text", 1 << 20):
                shared.value(batch.column("text"), batch.column("toxic").to_numpy(), table)
            touched = np.flatnonzero(table.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(touched), *(pa.array(c) for c in table[touched].T)], ["at", *columns])

        chosen = rows.where(F.pmod("place", F.lit(part[1])) == part[0]).select("text", "toxic")
        if part[1] > 1:  # a task for each core, so that what they send does not grow with the texts
            chosen = chosen.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
        sums = chosen.mapInArrow(found, ", ".join(["at long", *(f"{c} float" for c in columns)])).groupBy("at").agg(*(F.sum(c).alias(c) for c in columns)).toArrow()
        shared.destroy()
        table = np.zeros(shape)
        table[sums["at"].to_numpy()] = np.stack([sums[c].to_numpy() for c in columns], axis=1)
        return table

    return total


def fit_on(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model of all labelled documents.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``. An id
    labelled more than once counts as toxic if any of its labels does. The labelled texts are
    stored once in the shared folder; each step of the training then adds up its slopes over
    a part of them on the executors, until all have been used."""
    spark = documents.sparkSession
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).groupBy("doc_id").agg((F.max("toxic") > 0).cast("long").alias("toxic"))
    folder = new_folder(spark, "toxicity")
    texts = likely_in(documents.select("doc_id", "text"), known, "doc_id")  # other texts need not be shuffled
    texts.join(known, "doc_id").select(F.xxhash64("doc_id").alias("place"), "text", "toxic").write.parquet(folder)
    rows = spark.read.schema("place long, text string, toxic long").parquet(folder)
    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    return _train(_total_over(rows), np.array([sizes.get(0, 0), sizes.get(1, 0)]))


def with_toxicity(documents: DataFrame, model: ToxicityModel, *, text: str = "text") -> DataFrame:
    """``row`` (a struct of the other columns), ``text`` and ``score`` (0 to 1, toxic from 0.5).

    Null and empty texts get the score of a text without any word."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text", 1 << 20):
            scores = pa.array(score_texts(batch.column("text"), shared.value).astype(np.float64))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "score"])

    rows = documents.select(F.struct(*(c for c in documents.columns if c != text)).alias("row"), F.col(text).alias("text"))
    return rows.mapInArrow(score, rows.select("row", "text").schema.add("score", "double"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~in_fold(F.col("doc_id"), 0))
    found = with_toxicity(documents, fit_on(documents, labels))
    return found.select(
        "row.doc_id",
        in_fold(F.col("row.doc_id"), 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
