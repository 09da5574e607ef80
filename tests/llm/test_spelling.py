"""Spelling variants, against a plain search over all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from marketlake.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(words: dict[str, int]) -> list[tuple]:
    forms, near = {}, {w: [v for v in words if one_edit(w, v)] for w in words}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 2 * n:
            forms[w] = best

    def root(w: str) -> str:
        return root(forms[w]) if w in forms else w

    return sorted((w, forms.get(w), root(w), n, len(near[w]), words.get(forms.get(w))) for w, n in words.items())


def test_variants_match_all_pairs(spark, monkeypatch):
    rng = random.Random(6)
    alphabet = "abcdeéø"
    words = {"".join(rng.choices(alphabet, k=rng.randint(5, 8))): rng.choice([3, 3, 4, 9, 30, 200]) for _ in range(500)}
    stems = list(words)[:60]
    for stem in stems:  # chains of variants, and ties
        at = rng.randrange(len(stem))
        words[stem[:at] + rng.choice(alphabet) + stem[at:]] = rng.choice([3, 6, 70])
    anagrams = {"aabb" * 3 + "".join(rng.sample("aabbb", 5)): 3 for _ in range(40)}  # no letter count tells them apart
    words |= anagrams | {"x" * 3000: 3, "x" * 3001: 7}
    # Short and rare words, other separators and scripts, and capital letters in front.
    texts = [f"{w.capitalize() if w[0] < 'é' else w}, " * n for w, n in words.items()] + ["abcd " * 9, "rareword rareword", "日本é語 Ωabcdf", None, "", "12 3_4"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    for cell in (1 << 16, 60):
        monkeypatch.setattr(spelling, "CELL", cell)
        assert sorted(map(tuple, spelling.spelling_variants(docs).collect())) == expected(words)
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_capitals_beyond_ascii_and_counts_across_texts(spark):
    docs = spark.createDataFrame([("Éclair ÉCLAIR",), ("éclair éclair éclair",), ("éclair-ÉClair",)], "text string")
    found = {r.word: (r.n, r.form, r.n_near) for r in spelling.spelling_variants(docs).collect()}
    assert found == {"Éclair": (3, None, 1), "éclair": (4, None, 1)}  # 4 is less than twice 3
