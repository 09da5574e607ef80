"""Operators on texts, against plain Python versions of the same rules."""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm import byte_bpe, decontamination, language_id, language_model, license_scan, line_dedup, packing, simhash, token_counts, toxicity
from marketlake.llm.sampling import bounded_sample, likely_in

# Made-up texts: null, empty, blank, repeated, very long, and without ASCII letters.
ODD = [None, "", " \n\t ", "one", "one", "a" * 5000, "word " * 3000, "日本語 テキスト", "é è  ü", "<|endoftext|> x", "🙂\n\n🙃  !"]


def table(spark, texts, **extra):
    """Documents with columns that operators use as names of their own."""
    rows = [(i, t, "a", 1.0, "r") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, score double, row string")


def test_every_operator_takes_odd_and_empty_tables(spark, tmp_path):
    vocabulary = byte_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    for texts in (ODD, []):
        docs = table(spark, texts)
        docs = docs.union(docs.limit(1)).withColumn("doc_id", F.when(F.col("doc_id") != 3, F.col("doc_id")))
        n = docs.count()
        model = language_model.train(docs, f"file://{tmp_path}/{len(texts)}")
        assert language_model.with_score(docs, model).count() == n
        assert line_dedup.without_repeated_lines(docs).count() == n
        assert decontamination.find_passages(docs, docs, item_id="doc_id").count() == n
        assert byte_bpe.with_ids(docs, vocabulary).count() == n
        assert toxicity.with_toxicity(docs, toxicity.fit(["bad"], np.array([1]), np.ones(1))).count() == n
        assert license_scan.with_licenses(docs, license_scan.fit([])).count() == n
        assert language_id.with_language(docs, language_id.fit([], [])).where("lang_pred <> 'und'").count() == 0
        counted = token_counts.with_token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), str(tmp_path / "counts"))
        assert counted.count() == n
        kept = simhash.without_near_duplicates(docs)
        assert kept.columns == docs.columns and kept.count() == (len({t for t in ODD if t and t.strip()}) + 1 if texts else 0)


def test_bpe_matches_the_library_and_decodes_to_the_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = byte_bpe.Encoder(byte_bpe.read_vocabulary(path))
    for _ in range(2):  # the second time from remembered chunks
        ids = encoder.encode(pa.array(ODD))
        assert ids.to_pylist() == [library.encode_ordinary(t or "") for t in ODD]
    assert [b.decode() for b in encoder.decode(ids).to_pylist()] == [t or "" for t in ODD]


def test_token_counts_match_the_library_and_are_encoded_once(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    expected = [len(library.encode(t or "", add_special_tokens=False).ids) for t in ODD]
    for _ in range(2):
        found = token_counts.with_token_counts(table(spark, ODD), path, str(tmp_path)).select("row.doc_id", "n_tokens").collect()
        assert [n for _, n in sorted(found)] == expected
    assert spark.read.parquet(f"{tmp_path}/*").count() == len({t or "" for t in ODD})


def test_repeated_passages_go_wherever_they_are_not_first(spark):
    passage = "\n".join(" ".join(f"w{i}{k}" for k in range(20)) for i in range(4))
    texts = [f"start\n{passage}\nend", f"{passage}", f"new\n{passage}\nlast", "w00 w01\nshort", "x y\n" * 60]
    found = line_dedup.without_repeated_lines(table(spark, texts)).select("row.doc_id", "text").collect()
    kept = [t for _, t in sorted(found)]
    assert kept[:4] == [texts[0], "", "new\nlast", texts[3]]
    assert kept[4].count("x y") == 25  # the first 50 words of the repetition stay


def plain_without_repeats(texts: list[str], min_words: int) -> list[str]:
    """Every run of lines is looked up among all earlier ones."""
    seen, kept = {}, []
    for doc, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        full = [i for i, line in enumerate(lines) if line.split()]
        for a in range(len(full)):
            for b in range(a, len(full)):
                run = tuple(lines[i] for i in full[a : b + 1])
                if sum(len(line.split()) for line in run) >= min_words:
                    before, end = seen.setdefault(run, (doc, full[b]))
                    if before < doc or end < full[a]:
                        gone.update(range(full[a], full[b] + 1))
        kept.append("\n".join(line for i, line in enumerate(lines) if i not in gone))
    return kept


def test_repeated_passages_match_a_plain_search(spark):
    rng = np.random.default_rng(6)
    lines = ["", " ", "a", "b", "a b", "c d e", "f g h i j", "k " * 9]
    texts = ["\n".join(rng.choice(lines, rng.integers(0, 40))) for _ in range(60)]
    for k in range(10, 60, 3):
        texts[k] += "\n" + texts[k - 7][5:60]
    found = line_dedup.without_repeated_lines(table(spark, texts), min_words=12).select("row.doc_id", "text").collect()
    assert [t for _, t in sorted(found)] == (want := plain_without_repeats(texts, 12)) and want != texts


def test_time_grows_with_the_lines_of_a_text(spark):
    text = "\n".join(f"{k % 25_000} x" for k in range(100_000))
    found = line_dedup.without_repeated_lines(table(spark, [text]), min_words=20).first()
    assert found.text.count("\n") == 24_999 and len(found.runs) == 1


@pytest.mark.parametrize("bound", [2_000_000, 8])
def test_benchmark_passages_match_a_plain_search(spark, monkeypatch, bound):
    monkeypatch.setattr(decontamination, "MAX_INDEX_WORDS", bound)
    rng = np.random.default_rng(1)
    items = [" ".join(rng.choice(list("abcd"), n)) for n in (3, 12, 15, 1)] + [None, "..."]
    texts = [" ".join(rng.choice(list("abcdefé"), 400)) + f" x, {items[2].upper()}! y" for _ in range(6)] + ODD
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_passages(table(spark, texts), benchmark).select("row.doc_id", "spans", "items").collect()}
    words = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower())
    for i, text in enumerate(texts):
        own, hit, names = words(text), set(), set()
        for k, item in enumerate(map(words, items)):
            size = min(10, len(item))
            for a in range(len(item) - size + 1 if size else 0):
                for b in range(len(own) - size + 1):
                    if own[b : b + size] == item[a : a + size]:
                        hit.update(range(b, b + size))
                        names.add(str(k))
        assert {w for s in found[i].spans for w in range(s["first"], s["last"] + 1)} == hit
        assert found[i]["items"] == sorted(names)


def test_passages_are_cut_out_of_texts(spark):
    item = " ".join(f"q{k}" for k in range(12))
    around = "é ü " * 20
    docs = table(spark, [f"{around}({item}) {around}", item, "clean"])
    kept = decontamination.without_passages(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id: r.text for r in kept.collect()} == {0: f"{around}(\n) {around}", 2: "clean"}


def test_fingerprints_and_groups_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = [list(rng.choice(list("abcdefgh"), 60)) for _ in range(30)]
    texts = [" ".join([*words[:k], *words[k + 1 :]]) for words in base for k in (0, 1, 59)] + ODD
    bits = simhash.fingerprints(pa.array(texts))
    for text, found in zip(texts, bits.tolist()):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        assert found == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if int(bits[i] ^ bits[j]).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = simhash.near_duplicates(table(spark, texts)).select("doc_id", "component_id").collect()
    assert [g for _, g in sorted(found)] == group


def test_scores_follow_counts_of_words_and_pairs(spark, tmp_path):
    model = language_model.train(table(spark, ["a b a b c", "a b", "c a b d"]), f"file://{tmp_path}")
    assert (model.tokens, model.distinct) == (14, 5)
    found = language_model.score_texts(pa.array(["B", "a b", "b a", None]), model)
    assert np.isclose(found["base_score"][0], np.log10(4.5 / 17) + np.log10(3.5 / 17))
    assert found["score"][1] > found["score"][2]  # "a b" was seen, "b a" only once
    assert found["n_tokens"].tolist() == [2, 3, 3, 1]


def test_a_pair_seen_once_scores_above_an_unseen_one(spark, tmp_path):
    model = language_model.train(table(spark, ["a b", "c d"]), f"file://{tmp_path}")
    once, never = language_model.score_texts(pa.array(["a b", "a d"]), model)["score"]
    assert once > never + 0.1


def test_a_word_is_scored_by_the_two_before_it(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(language_model, "FILE_BYTES", 8)  # several files
    texts = ["a b c", "d b e", "a b c", "d b e"]
    model = language_model.train(table(spark, texts), f"file://{tmp_path}")
    assert len(model.files) > 1
    seen, mixed = language_model.score_texts(pa.array(["a b c", "a b e"]), model)["score"]
    assert seen > mixed + 0.3  # all their pairs are equally frequent
    count = {"a": 2, "b": 4, "c": 2, "d": 2, "e": 2, None: 4}
    base = {w: (n + 0.5) / (16 + 0.5 * 7) for w, n in count.items()}
    share, left = lambda n, of: (n - 0.75) / of, lambda kinds, of: 0.75 * kinds / of
    a = share(2, 4) + left(2, 4) * base["a"]
    b = share(2, 2) + left(1, 2) * (share(2, 2) + left(1, 2) * base["b"])
    c = share(2, 2) + left(1, 2) * (share(2, 4) + left(2, 4) * base["c"])
    end = share(2, 2) + left(1, 2) * (share(2, 2) + left(1, 2) * base[None])
    assert np.isclose(seen, np.log10([a, b, c, end]).sum(), atol=1e-3)


def test_a_frequent_word_is_dealt_over_several_files(spark, tmp_path, monkeypatch):
    docs = table(spark, [" ".join(f"the w{i * 100 + k}" for k in range(100)) for i in range(20)])
    texts = pa.array(["the w5 the w6", "w6 the w7", "the the", "x"])
    whole = language_model.score_texts(texts, language_model.train(docs, f"file://{tmp_path}/whole"))
    monkeypatch.setattr(language_model, "FILE_BYTES", 1000)
    model = language_model.train(docs, f"file://{tmp_path}/dealt")
    sizes = [os.path.getsize(path.removeprefix("file://")) for path in model.files.values()]
    assert max(sizes) < 3 * sum(sizes) / len(sizes)
    for name, values in language_model.score_texts(texts, model).items():
        assert np.allclose(values, whole[name]), name


def test_held_out_accuracy(spark, sf001):
    rows = language_id.predicted_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = rows.where("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    scores = toxicity.toxicity_scores(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out").toPandas()
    toxic, clean = scores.score[scores.toxic == 1].to_numpy(), scores.score[scores.toxic == 0].to_numpy()
    assert (toxic[:, None] > clean).mean() > 0.9


def test_toxicity_is_learned_from_every_labelled_text(spark):
    # Made-up texts: every third one shares its only telling word with two others.
    word = "translate(substr(md5(string(id div 6 * 2 + id % 2)), 1, 12), '0123456789', 'ghijklmnop')"
    docs = spark.range(18_000).selectExpr("id as doc_id", f"concat('some common words ', {word}) as text", "int(id % 2) as toxic").cache()
    model = toxicity.fit_on(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    found = toxicity.with_toxicity(docs, model).groupBy("row.toxic").agg(F.avg((F.col("score") >= 0.5).cast("int")).alias("caught"))
    caught = {r.toxic: r.caught for r in found.collect()}
    assert caught[1] > 0.97 and caught[0] < 0.03


def test_rows_without_a_partner_are_left_out_before_a_join(spark):
    rows = spark.range(20_000).selectExpr("if(id = 5, null, id) as doc_id", "string(id) as text")
    others = spark.range(0, 20_000, 4).selectExpr("int(id) as doc_id")
    left = likely_in(rows, others, "doc_id")
    assert left.columns == rows.columns and left.join(others, "doc_id").count() == 5000
    assert left.count() < 5050 and likely_in(rows, others.limit(0), "doc_id").count() == 0


def test_a_key_with_many_rows_does_not_fill_a_sample(spark):
    rows = spark.range(3000).selectExpr("if(id < 1000, -1, id) as doc_id", "string(id) as text")
    found = [r.doc_id for r in bounded_sample(rows, "doc_id", 500).collect()]
    assert len(set(found)) == len(found) and 250 < len(found) < 420


def test_a_rare_language_is_learned(spark):
    rows = spark.range(60_000).selectExpr("id as doc_id", "if(id = 7, 'zwei Worte', 'two words') as text", "if(id = 7, 'de', 'en') as lang")
    model = language_id.fit_on(rows)
    assert model.languages == ["de", "en"]
    assert language_id.predict(pa.array(["zwei Worte", "two words"]), model)[0] == ["de", "en"]


def test_notices_and_ordinary_text_are_told_apart():
    plain = ["The house of the version was all right.", "Some rights and a public form of work."] * 50
    texts = ["x\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0.", plain[0], None]
    found = license_scan.find_licenses(pa.array(texts), license_scan.fit(plain))
    assert [[(n["paragraph"], n["family"]) for n in own] for own in found] == [[(1, "mit")], [(0, "apache-2.0")], [], []]


#: Made-up files with usual headers, none of them worded like the notices that the scanner learns from.
HEADERS = {
    "agpl": ["Foo is free software: you can redistribute it and/or modify\nit under the terms of the GNU Affero General Public License as\npublished by the Free Software Foundation", "# SPDX-License-Identifier: AGPL-3.0-or-later"],
    "apache-2.0": ["Licensed to the authors under the Apache License, Version 2.0 (the \"License\");", "// SPDX-License-Identifier: Apache-2.0", "This project uses the Apache License 2.0, see LICENSE."],
    "bsd": ["Distributed under the BSD license, see the file COPYING.", "/* SPDX-License-Identifier: BSD-3-Clause */", "The 3 files here are under the BSD 2-Clause License"],
    "cc-by": ["Text and images: Creative Commons Attribution 3.0 Unported", "Photo by Ann, CC BY 2.0"],
    "cc-by-nc": ["Available under a Creative Commons Attribution-NonCommercial 3.0 licence", "Music: CC BY-NC 3.0"],
    "cc-by-sa": ["Text is available under the Creative Commons Attribution-ShareAlike License; additional terms may apply", "Map data CC BY-SA 2.0"],
    "cc0": ["SPDX-License-Identifier: CC0-1.0", "The data set is published under CC0 1.0 Universal"],
    "gpl": ["This module is distributed under the GPL v2", "This file may be copied under the terms of the GNU General Public License v2 or later", "SPDX-License-Identifier: GPL-2.0-only"],
    "isc": ["Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted, provided that", "License: ISC License"],
    "lgpl": ["Bar is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation", "SPDX-License-Identifier: LGPL-2.1-or-later"],
    "mit": ["SPDX-License-Identifier: MIT", "MIT License", "Distributed under the MIT license (see LICENSE)."],
    "mpl-2.0": ["The contents of this file are subject to the Mozilla Public License Version 2.0", "SPDX-License-Identifier: MPL-2.0"],
    "unlicense": ["This is free and unencumbered software released into the\npublic domain. Anyone is free to copy", "SPDX-License-Identifier: Unlicense"],
}


def test_recall_and_precision_on_other_headers(spark, sf0001):
    plain = [r.p for r in spark.read.parquet(f"{sf0001}/documents.parquet").select(F.explode(F.split("text", "\n")).alias("p")).limit(3000).collect()]
    model = license_scan.fit(plain)
    cases = [(family, f"Some file.\n\n{text}\n\nThe rest.") for family, texts in HEADERS.items() for text in texts]
    found = [{n["family"] for n in own} for own in license_scan.find_licenses(pa.array([t for _, t in cases]), model)]
    missed = [(t, f) for (family, t), f in zip(cases, found) if family not in f]
    named = [(family, f) for (family, _), own in zip(cases, found) for f in own if f != "unknown"]
    assert len(missed) <= 0.1 * len(cases), missed
    assert sum(a == b for a, b in named) >= 0.9 * len(named), [n for n in named if n[0] != n[1]]
    other = license_scan.find_licenses(pa.array(["SPDX-License-Identifier: Zlib", "The library has fewer rights than the public."]), model)
    assert [{n["family"] for n in own} for own in other] == [{"unknown"}, set()]


def test_wrapped_notices_are_found_whole():
    plain = ["The house of the version was all right.", "Some rights and a public form of work."] * 50
    gpl = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version."""
    bsd = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:"""
    texts = [gpl, f"{plain[0]}\n{bsd}\n\n{plain[1]}", f"{gpl}\nReleased under the MIT License.", bsd.replace("\n", "\n\n")]
    found = license_scan.find_licenses(pa.array(texts), license_scan.fit(plain))
    assert [[(n["paragraph"], n["family"]) for n in own] for own in found[:3]] == [[(0, "gpl")], [(1, "bsd")], [(0, "gpl"), (4, "mit")]]
    assert "bsd" not in {n["family"] for n in found[3]}  # a blank line ends a notice


def test_pieces_have_the_ids_of_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = table(spark, ODD)
    found = {}
    for r in packing.with_pieces(docs, path, capacity=100).orderBy("piece").collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        before = found.setdefault(r.row.doc_id, [])
        assert (r.start, r.length) == (len(before), len(ids)) and len(ids) <= 100 and (r.piece == 0 or len(ids) == 100)
        before += ids
    assert found == {i: library.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(ODD)}


def test_packing_is_whole_gapless_and_tight(spark, monkeypatch):
    monkeypatch.setattr(packing, "REGION", 300)
    rng = np.random.default_rng(2)
    sizes = [*rng.integers(1, 70, 1500).tolist(), *[100] * 20, *[67] * 300, *[33] * 300, 0, None]
    pieces = spark.createDataFrame([(i, s, "x", 7) for i, s in enumerate(sizes)], "doc long, length long, number string, offset long").repartition(4)
    found = packing.pack(pieces, capacity=100)
    assert found.columns == ["doc", "length", "number", "sequence_id", "offset"]
    sequences = {}
    for r in sorted(found.collect(), key=lambda r: (r.offset, r.length or 0)):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + (r.length or 0)
    assert found.count() == len(sizes) and max(sequences.values()) == 100
    rooms = []  # plain best fit of all pieces in descending order
    for size in sorted((s or 0 for s in sizes), reverse=True):
        room = min((r for r in rooms if r >= size), default=None)
        rooms.remove(room) if room is not None else None
        rooms.append((100 if room is None else room) - size)
    assert -(-sum(s or 0 for s in sizes) // 100) <= len(sequences) <= len(rooms) + 1
    assert packing.pack(pieces.limit(0)).count() == 0
    with pytest.raises(ValueError):
        packing.pack(pieces, capacity=99)


def test_crossover_keeps_every_piece_once_and_sequences_within_capacity():
    rng = np.random.default_rng(4)
    sizes = rng.integers(1, 60, 500)
    first, second = packing.evolve([], sizes, 100, rng)[:2]
    child = packing.crossover(first, second, sizes, 100, rng)
    assert len(child) == 500 and np.bincount(child, sizes).max() <= 100 and (np.bincount(child) > 0).all()
    groups = {frozenset(np.flatnonzero(second == k)) for k in range(second.max() + 1)}
    assert sum(frozenset(np.flatnonzero(child == k)) in groups for k in range(child.max() + 1)) >= 1
