"""Finds licence notices in texts with a trained classifier of lines and of neighbouring lines.

Word and word-pair features of known notices feed a logistic regression over licence
families and a class for ordinary text. It learns from the notices themselves, cut and mixed
with words of the corpus, against ordinary paragraphs. A family counts only above a
probability calibrated on paragraphs kept apart, and only if the words of one of its notices
confirm it; anything else that looks like a licence is ``unknown``. Notices are often wrapped,
so each line is also judged together with those that follow it up to a blank one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.llm.sampling import bounded_sample
from marketlake.llm.text import ASCII_NON_WORD, Words, byte_map, by_size, cut_words, sums

#: Usual notices of each family. Short ones are names that occur in many notices.
NOTICES = {
    "agpl": [
        "GNU Affero General Public License",
        "licensed under the AGPL",
        "AGPL v3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    ],
    "apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Licensed under Apache 2.0",
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the Apache License, Version 2.0. You may obtain a copy of the License.",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "bsd": [
        "BSD License",
        "Use of this source code is governed by a BSD-style license.",
        "BSD 3-Clause License",
        "BSD 2-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "CC BY",
        "Creative Commons Attribution",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "CC BY-NC",
        "Creative Commons Attribution-NonCommercial",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "CC BY-SA",
        "Creative Commons Attribution-ShareAlike",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc0": [
        "CC0 1.0 Universal",
        "Creative Commons Zero",
        "released under CC0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
    "gpl": [
        "GNU General Public License",
        "under the GPL",
        "GPL v2",
        "GPL v3",
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ],
    "isc": [
        "ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
    "lgpl": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "licensed under the LGPL",
        "LGPL v2.1",
        "LGPL v3",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    ],
    "mit": [
        "MIT License",
        "governed by an MIT-style license",
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "mpl-2.0": [
        "Mozilla Public License",
        "MPL 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "proprietary": ["All rights reserved.", "Copyright. All rights reserved. No part may be reproduced without permission."],
    "unlicense": ["released under the Unlicense", "This is free and unencumbered software released into the public domain."],
}
#: Identifiers of the Software Package Data Exchange, which stand alone in one line.
IDENTIFIERS = {
    "agpl": ["AGPL-3.0"], "apache-2.0": ["Apache-2.0"], "bsd": ["BSD-2-Clause", "BSD-3-Clause"], "cc-by": ["CC-BY-4.0"],
    "cc-by-nc": ["CC-BY-NC-4.0"], "cc-by-sa": ["CC-BY-SA-4.0"], "cc0": ["CC0-1.0"], "gpl": ["GPL-2.0", "GPL-3.0"], "isc": ["ISC"],
    "lgpl": ["LGPL-2.1", "LGPL-3.0"], "mit": ["MIT"], "mpl-2.0": ["MPL-2.0"], "unlicense": ["Unlicense"],
}
for _family, _names in IDENTIFIERS.items():
    NOTICES[_family] += [f"SPDX-License-Identifier: {name}" for name in _names]
#: Families named after another, and the words that set them apart from it.
RELATIVES = {
    "gpl": {"agpl": {b"affero", b"agpl"}, "lgpl": {b"lesser", b"library", b"lgpl"}},
    "cc-by": {"cc-by-nc": {b"noncommercial", b"nc"}, "cc-by-sa": {b"sharealike", b"sa"}},
}
#: Notices of no family above; they teach what an unknown licence looks like.
OTHER_NOTICES = ["Licensed under the terms of the license agreement.", "Released under the license of the publisher.", "This work is licensed. See the license."]
FAMILIES = [*NOTICES, "unknown", "none"]
#: Documents whose paragraphs stand for ordinary text, about.
MAX_TRAINING_ROWS = 1_000
#: Most paragraphs taken from them, and the most characters of one, so that training fits in memory.
MAX_PARAGRAPHS, MAX_PARAGRAPH = 20_000, 2_000
#: Least share of a notice's word pairs that confirms its family. Notices of fewer than
#: ``SHORT`` pairs must be there as a whole.
MIN_OVERLAP, SHORT = 0.6, 7
_TABLE = byte_map(ASCII_NON_WORD)


def _pairs(text: str) -> set[tuple[bytes, bytes]]:
    words = text.encode().translate(_TABLE).split()
    return {*zip(words, words[1:])}


_NOTICE_PAIRS = {family: [_pairs(n) for n in notices] for family, notices in NOTICES.items()}
#: Words that a wrapped notice can have after its first line.
_LONGEST = max(len(n.encode().translate(_TABLE).split()) for notices in NOTICES.values() for n in notices)


class LicenseModel(NamedTuple):
    words: pa.Array
    grams: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    threshold: float


def _grams(words: Words, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text and the key of every known word and pair of neighbouring known words."""
    known = pc.index_in(words.distinct, value_set=vocabulary).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
    codes = known[words.codes] if len(known) else np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    pairs = np.flatnonzero((codes[1:] >= 0) & (codes[:-1] >= 0) & (text[1:] == text[:-1]))
    single = np.flatnonzero(codes >= 0)
    return np.append(text[single], text[pairs]), np.append(codes[single], (codes[pairs] + 1) * len(vocabulary) + codes[pairs + 1])


def _features(words: Words, vocabulary: pa.Array, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs, ordered by text."""
    text, key = _grams(words, vocabulary)
    at = np.minimum(np.searchsorted(grams, key), len(grams) - 1)
    found = grams[at] == key
    return tuple(np.unique(np.stack([text[found], at[found]]), axis=1))


def _probabilities(words: Words, model: LicenseModel) -> np.ndarray:
    text, feature = _features(words, model.words, model.grams)
    bounds = np.searchsorted(text, np.arange(len(words.bounds)))
    logits = sums(model.weights[feature], bounds) + model.bias
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def fit(paragraphs: list[str], steps: int = 400) -> LicenseModel:
    """Learns from the notices and from ordinary paragraphs; those naming a licence are left out."""
    rng = np.random.default_rng(3)
    plain = [p for p in paragraphs if p.strip() and "licen" not in p.lower() and "rights reserved" not in p.lower()]
    fill = " ".join(plain[:200]).split() or ["text"]
    texts, labels = [], []
    for label, notices in enumerate([*NOTICES.values(), OTHER_NOTICES]):
        for k in range(15 * len(notices)):
            notice, mixed = notices[k % len(notices)].split(), k >= 2 * len(notices)
            cut = [w for w in notice if rng.random() > 0.05 * (mixed and len(notice) > SHORT)]
            around = [list(rng.choice(fill, rng.integers(0, 12))) if mixed else [] for _ in range(2)]
            texts.append(" ".join([*around[0], *cut, *around[1]]))
            labels.append(label)
    texts, labels = texts + plain, np.array(labels + [len(FAMILIES) - 1] * len(plain))
    words = cut_words(pa.array(texts, pa.string()), _TABLE)
    vocabulary = cut_words(pa.array([n for notices in [*NOTICES.values(), OTHER_NOTICES] for n in notices]), _TABLE)
    all_grams = np.unique(_grams(vocabulary, vocabulary.distinct)[1])
    text, feature = _features(words, vocabulary.distinct, all_grams)
    common = np.bincount(feature[labels[text] == len(FAMILIES) - 1], minlength=len(all_grams)) > 0.002 * len(plain) + 1
    grams = all_grams[~common]  # words of everyday text say nothing about licences
    text, feature = _features(words, vocabulary.distinct, grams)
    table = np.zeros((len(texts), len(grams)), np.float32)
    table[text, feature] = 1
    learned = rng.random(len(texts)) < 0.7
    x, y = table[learned], np.eye(len(FAMILIES), dtype=np.float32)[labels[learned]]
    share = (1 / np.maximum(1, y.sum(axis=0)))[labels[learned]][:, None].astype(np.float32) / len(FAMILIES)
    weights, bias = np.zeros((len(grams), len(FAMILIES)), np.float32), np.zeros(len(FAMILIES), np.float32)
    for _ in range(steps):
        odds = np.exp(x @ weights + bias)
        error = (odds / odds.sum(axis=1, keepdims=True) - y) * share
        weights -= 20 * (x.T @ error + 1e-5 * weights)
        bias -= 20 * error.sum(axis=0)
    model = LicenseModel(vocabulary.distinct, grams, weights, bias, 0.5)
    apart = _probabilities(words, model)[~learned]
    top = apart[:, : len(NOTICES)].max(axis=1)
    wrong = apart[:, : len(NOTICES)].argmax(axis=1) != labels[~learned]
    return model._replace(threshold=float(np.clip(top[wrong].max(initial=0), 0.5, 0.95)))


def _needed(notice: set[tuple[bytes, bytes]]) -> float:
    """How many of a notice's word pairs confirm it."""
    return len(notice) if len(notice) < SHORT else MIN_OVERLAP * len(notice)


def _confirmed(text: str, family: str) -> bool:
    have = _pairs(text)
    return any(len(have & own) >= _needed(own) for own in _NOTICE_PAIRS[family])


def _likeliest(text: str, chances: np.ndarray) -> tuple[str, float]:
    """The family with the highest chance; relatives share theirs, and the text's words choose among them."""
    chance = dict(zip(NOTICES, chances.tolist()))
    words = {*text.encode().translate(_TABLE).split()}
    for base, others in RELATIVES.items():
        total = chance[base] + sum(chance[f] for f in others)
        chosen = next((f for f, marks in others.items() if marks & words), base)
        chance |= dict.fromkeys([base, *others], 0.0) | {chosen: total}
    best = max(chance, key=chance.get)
    return best, chance[best]


def _wrapped(lines: list[str]) -> list[tuple[str, int]]:
    """Families with a notice that begins in the first line and goes on in others, and its lines."""
    have = [_pairs(" ".join(lines[:n])) for n in range(1, len(lines) + 1)]
    later, found = _pairs(" ".join(lines[1:])), {}
    for family, notices in _NOTICE_PAIRS.items():
        for own in notices:
            shares = [len(h & own) for h in have]
            if shares[-1] >= _needed(own) and shares[-1] > max(shares[0], len(later & own)):
                found[family] = max(found.get(family, 0), shares.index(shares[-1]) + 1)
    return list(found.items())


def _runs(words: Words, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines that others follow without a blank one between, and where these end at the latest.

    A run goes on until a whole notice fits in after its first line."""
    size = np.diff(words.bounds)
    stops = np.union1d(np.flatnonzero(size == 0), bounds)
    first = np.flatnonzero(size)
    end = np.minimum(np.searchsorted(words.bounds, words.bounds[first + 1] + _LONGEST), stops[np.searchsorted(stops, first, "right")])
    return first[end > first + 1], end[end > first + 1]


def find_licenses(texts: pa.Array, model: LicenseModel) -> list[list[dict]]:
    """For each text, its notices: paragraph (from 0), family and probability.

    A paragraph is a line; a notice of several lines is given by its first."""
    paragraphs = pc.split_pattern(texts.fill_null(""), "\n")
    lines, bounds = paragraphs.flatten(), paragraphs.offsets.to_numpy() - paragraphs.offsets[0].as_py()
    words = cut_words(lines, _TABLE)
    chances = _probabilities(words, model)
    notices: dict[int, tuple[str, float]] = {}
    for line in np.flatnonzero(chances.argmax(axis=1) < len(FAMILIES) - 1).tolist():
        text = lines[line].as_py()
        family, chance = _likeliest(text, chances[line])
        sure = chance >= model.threshold and _confirmed(text, family)
        notices[line] = (family, chance) if sure else ("unknown", 1 - chances[line, -1])
    first, end = _runs(words, bounds)
    # Only runs with a word or pair of a notice can be one.
    hints = np.append(0, np.cumsum(chances[:, -1] < _probabilities(cut_words(pa.array([""]), _TABLE), model)[0, -1]))
    near = hints[end] > hints[first]
    first, end = first[near], end[near]
    size = words.bounds[end] - words.bounds[first]
    codes = words.codes[np.arange(size.sum()) + np.repeat(words.bounds[first] - np.cumsum(size) + size, size)]
    joined = _probabilities(Words(codes, words.distinct, np.append(0, np.cumsum(size))), model)
    spans = []
    for k in np.flatnonzero(joined.argmax(axis=1) < len(FAMILIES) - 1).tolist():
        own = lines[int(first[k]) : int(end[k])].to_pylist()
        spans += [(int(first[k]), n, family, " ".join(own[:n])) for family, n in _wrapped(own)]
    whole = _probabilities(cut_words(pa.array([s[3] for s in spans], pa.string()), _TABLE), model)
    for (line, n, family, text), chances in zip(spans, whole):
        best, chance = _likeliest(text, chances)
        if best == family and chance >= model.threshold:
            part = line
            # Unclear lines that go on where the notice ends belong to it as well.
            while part < line + n or notices.get(part, ("",))[0] == "unknown":
                if notices.get(part, ("",))[0] in ("unknown", family):
                    del notices[part]
                part += 1
            notices.setdefault(line, (family, chance))
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    for line, (family, chance) in sorted(notices.items()):
        text = int(np.searchsorted(bounds, line, "right")) - 1
        found[text].append({"paragraph": int(line - bounds[text]), "family": family, "probability": float(chance)})
    return found


def with_licenses(documents: DataFrame, model: LicenseModel, *, text: str = "text") -> DataFrame:
    """``row`` (a struct of the other columns) and ``notices`` of each document; null has none."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("paragraph", pa.int32()), ("family", pa.string()), ("probability", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            notices = pa.array(find_licenses(batch.column("text"), shared.value), kind)
            yield pa.RecordBatch.from_pydict({"row": batch.column("row"), "notices": notices})

    rows = documents.select(F.struct(*(c for c in documents.columns if c != text)).alias("row"), F.col(text).alias("text"))
    return rows.mapInArrow(scan, StructType([*rows.select("row").schema, *StructType.fromDDL("notices array<struct<paragraph:int,family:string,probability:double>>")]))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """The licence families of every document and where their notices are."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    sample = bounded_sample(documents.where("text is not null"), "doc_id", MAX_TRAINING_ROWS).select(F.explode(F.split("text", "\n")).alias("p"))
    sample = sample.where(F.length("p") <= MAX_PARAGRAPH).orderBy(F.xxhash64("p")).limit(MAX_PARAGRAPHS)
    model = fit(sorted(r.p for r in sample.collect()))
    found = with_licenses(documents, model)
    return found.select("row.doc_id", F.array_sort(F.array_distinct("notices.family")).alias("families"), "notices")
