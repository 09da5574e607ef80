"""Near-duplicate vectors and connected components, against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from marketlake.llm import buckets, embedding_dedup, vector_codes
from marketlake.llm.components import connected_components


def test_links_and_components_of_vectors(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 16))
    vectors = [(c + rng.normal(size=16) * 0.15).tolist() for c in centres for _ in range(5)] + [centres[0].tolist()] * 30
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None], [float("inf")] * 16]  # made up: none may link
    rows = list(enumerate(vectors + odd))
    found = sorted(embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect())
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    assert sum(r.n_links for r in found) >= 0.99 * (near.sum() - len(vectors))
    assert all(r.n_links <= near[r.vec_id].sum() - 1 for r in found[: len(vectors)])
    assert all((r.n_links, r.component_id) == (0, r.vec_id) for r in found[len(vectors) :])


def test_components_of_chains_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 199), (199, 200)]
    found = {r.id: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(31)} | {k: 100 for k in range(100, 140)} | {199: 199, 200: 199}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_rows_of_a_large_bucket_all_meet(spark):
    rows = spark.range(50).selectExpr("0L as bucket", "id")
    dealt = buckets.in_parts(rows, "bucket", "id", part=8).select("x", "y", "id").collect()
    met = {frozenset((a.id, b.id)) for a in dealt for b in dealt if (a.x, a.y) == (b.x, b.y)}
    assert len({m for m in met if len(m) == 2}) == 50 * 49 // 2


def plain_codebooks(vectors: list[list[int]], parts: int, entries: int, rounds: int) -> list[list[list[int]]]:
    """Lloyd's rounds in plain Python; ``vectors`` come in the order of their ids."""
    width = len(vectors[0]) // parts
    cut = [[v[p * width : (p + 1) * width] for v in vectors] for p in range(parts)]
    books = [part[:entries] for part in cut]
    for _ in range(rounds):
        for p in range(parts):
            members = [[] for _ in books[p]]
            for x in cut[p]:
                members[plain_nearest(x, books[p])[1]].append(x)
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else e for m, e in zip(members, books[p])]
    return books


def plain_nearest(x, book):
    return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))


def test_codebooks_and_codes_match_plain_rounds(spark):
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.normal(size=(400, 8)), np.ones((60, 8)), rng.normal(size=(90, 8)) * 0.1 - 2])
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [None, [], [1.0, None] * 4, [float("nan")] * 8, [float("-inf")] * 8]  # made up: left out
    table = spark.createDataFrame(rows + [(1000 + i, v, "y") for i, v in enumerate(odd)], "vec_id long, embedding array<double>, row string")
    table = table.withColumn("vector", vector_codes.as_integers(table.embedding)).drop("embedding").repartition(5)
    books = vector_codes.learn_codebooks(table, parts=4, entries=7, rounds=6)
    whole = np.floor(vectors * 4096).astype(int).tolist()
    want = plain_codebooks(whole, 4, 7, 6)
    assert books.tolist() == want
    found = {r.row.vec_id: r for r in vector_codes.with_codes(table, books).collect()}
    assert sorted(found) == list(range(len(vectors)))
    for i, v in enumerate(whole):
        near = [plain_nearest(v[2 * p : 2 * p + 2], want[p]) for p in range(4)]
        assert (found[i].codes, found[i].error) == ([k for _, k in near], sum(d for d, _ in near))


def test_codebooks_of_few_and_unfit_vectors(spark):
    schema = "vec_id long, vector array<long>"
    few = spark.createDataFrame([(None, [5, 5]), (2, [1, 1]), (1, [3, 3]), (1, [2, 2])], schema)
    assert vector_codes.learn_codebooks(few, parts=2, entries=16).tolist() == [[[2], [3], [1], [5]]] * 2
    none = vector_codes.learn_codebooks(few.limit(0), parts=2)
    assert none.size == 0 and vector_codes.with_codes(few.limit(0), none).count() == 0
    for bad in ([(1, [1, 2]), (2, [1, 2, 3, 4])], [(1, [1, 2, 3])], [(1, [1 << 26, 0])]):
        with pytest.raises(ValueError):
            vector_codes.learn_codebooks(spark.createDataFrame(bad, schema), parts=2)
