"""Predicts the language of texts, by words first and by parts of words where unknown.

The model keeps, for each language, log frequencies of words and of character n-grams. A
known word adds its own log frequency; an unknown one that of its longest n-grams that are
known, from ``LONGEST`` characters down to one. Sums over a whole text decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.sampling import bounded_samples, in_fold
from marketlake.llm.text import Words, byte_map, by_size, cut_words, sums

LONGEST = 4
#: Documents that a model is fitted on, about, in equal parts by language; they bound its size.
MAX_TRAINING_ROWS = 5_000
#: Documents of each language that it has at least, where there are so many.
MIN_LANGUAGE_ROWS = 200
_TABLE = byte_map(bytes(b for b in range(128) if not chr(b).isalpha()))


class LanguageModel(NamedTuple):
    languages: list[str]
    words: pa.Array
    word_scores: np.ndarray
    grams: list[dict[str, int]]
    gram_scores: list[np.ndarray]


def _words(texts: pa.Array) -> Words:
    return cut_words(pc.utf8_lower(texts), _TABLE)


def _grams(word: str, n: int) -> list[str]:
    padded = f" {word} " if n > 1 else word
    return [padded[i : i + n] for i in range(len(padded) - n + 1)]


def _log_frequencies(counts: np.ndarray) -> np.ndarray:
    return np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * (len(counts) + 1)))


def fit(texts: list[str | None], languages: list[str]) -> LanguageModel:
    """A model of the given texts; words seen once are left to their n-grams."""
    names = sorted(set(languages))
    of_text = np.array([names.index(x) for x in languages], np.int64)
    words = _words(pa.array(texts, pa.string()))
    counts = np.zeros((len(words.distinct), max(1, len(names))))
    np.add.at(counts, (words.codes, np.repeat(of_text, np.diff(words.bounds))), 1)
    spelled = [w.decode() for w in words.distinct.to_pylist()]
    grams, gram_scores = [], []
    for n in range(1, LONGEST + 1):
        places: dict[str, int] = {}
        pairs = [(places.setdefault(g, len(places)), k) for k, w in enumerate(spelled) for g in _grams(w, n)]
        at = np.array(pairs, np.int64).reshape(-1, 2)
        table = np.zeros((len(places), counts.shape[1]))
        np.add.at(table, at[:, 0], counts[at[:, 1]])
        grams.append(places)
        gram_scores.append(_log_frequencies(table))
    common = np.flatnonzero(counts.sum(axis=1) > 1)
    return LanguageModel(names, words.distinct.take(pa.array(common)), _log_frequencies(counts)[common], grams, gram_scores)


def _score_words(distinct: pa.Array, model: LanguageModel) -> np.ndarray:
    """Log frequency of each word in each language."""
    scores = np.zeros((len(distinct), max(1, len(model.languages))))
    known = pc.index_in(distinct, value_set=model.words).fill_null(-1).to_numpy(zero_copy_only=False)
    scores[known >= 0] = model.word_scores[known[known >= 0]]
    unknown = np.flatnonzero(known < 0)
    words = [w.decode() for w in distinct.take(pa.array(unknown)).to_pylist()]
    for n in range(LONGEST, 0, -1):
        places, table = model.grams[n - 1], model.gram_scores[n - 1]
        found = [[p for g in _grams(w, n) if (p := places.get(g)) is not None] for w in words]
        count = np.fromiter(map(len, found), np.int64, len(found))
        total = sums(table[np.fromiter(chain.from_iterable(found), np.int64, count.sum())], np.append(0, np.cumsum(count)))
        done = count > 0
        scores[unknown[done]] = total[done] / count[done, None]
        unknown, words = unknown[~done], [w for w, d in zip(words, done) if not d]
    return scores


def predict(texts: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its probability; ``und`` and 0 without letters."""
    words = _words(texts)
    letters = pc.match_substring_regex(words.distinct.cast(pa.large_string()), r"\p{L}").to_numpy(zero_copy_only=False)
    has_letters = sums(letters[words.codes].astype(np.int64), words.bounds) > 0
    total = sums(_score_words(words.distinct, model)[words.codes], words.bounds)
    best = total.argmax(axis=1)
    chance = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
    sure = has_letters & bool(model.languages)
    return [model.languages[b] if s else "und" for b, s in zip(best, sure)], np.where(sure, chance, 0.0)


def fit_on(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """A model of a sample of each known language, so that rare ones are learned too."""
    labelled = documents.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    rows = labelled.select(F.col(doc_id).alias("id"), F.col(text).alias("t"), F.col(lang).alias("l"))
    most = max(MIN_LANGUAGE_ROWS, MAX_TRAINING_ROWS // max(1, rows.select("l").distinct().count()))
    sample = bounded_samples(rows, "id", "l", most).toArrow()
    return fit(sample["t"].to_pylist(), sample["l"].to_pylist())


def with_language(documents: DataFrame, model: LanguageModel, *, text: str = "text") -> DataFrame:
    """``row`` (a struct of all columns), ``lang_pred`` and ``score`` of each document."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            names, scores = predict(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_pydict(
                {"row": batch.column("row"), "lang_pred": pa.array(names, pa.string()), "score": pa.array(scores)}
            )

    rows = documents.select(F.struct(*(c for c in documents.columns if c != text)).alias("row"), F.col(text).alias("text"))
    return rows.mapInArrow(label, rows.select("row").schema.add("lang_pred", "string").add("score", "double"))


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of those that are labelled."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    held_out = in_fold(F.col("doc_id"), 0)
    model = fit_on(documents.where(~held_out))
    found = with_language(documents.select("doc_id", "text"), model)
    return found.select("row.doc_id", in_fold(F.col("row.doc_id"), 0).alias("held_out"), "lang_pred", "score")
