"""Top-k search against sorting all scores."""

from __future__ import annotations

import random

import pytest

from quarry.llm.max_score import scaled_vectors, top_k


def brute(queries, rows, k):
    found = []
    for q, a in queries:
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if i != q)[:k]
        found += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    return sorted(found)


@pytest.mark.parametrize("low, high, width", [(-60, 60, 32), (0, 3, 12), (-1, 0, 5), (-(2**29), 2**29, 6)])
def test_same_as_sorting_all_scores(spark, monkeypatch, low, high, width):
    monkeypatch.setattr("quarry.llm.max_score.SHARD_ROWS", 150)
    monkeypatch.setattr("quarry.llm.max_score.QUERY_ROWS", 10)
    draw = random.Random(width)
    rows = [(k, [draw.randint(low, high) for _ in range(width)]) for k in range(500)]
    rows = [(k, rows[7][1] if k % 3 == 0 else v) for k, v in rows]  # a third are the same vector
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    found = top_k(table.where("id % 20 = 0"), table, 5).collect()
    assert sorted(map(tuple, found)) == brute(rows[::20], rows, 5)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [0.5, -0.001]), (1, [1.0, 1.0]), (2, [nan, 1.0]), (3, [inf, 0.0]), (4, None), (5, [None, 1.0]), (6, []), (7, [2.0]), (None, [9.0, 9.0])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, id int")
    vectors = scaled_vectors(table, "vec_id", "embedding")
    assert {r["id"]: r["vector"] for r in vectors.collect()}[0] == [128, -1]
    found = top_k(vectors.where("id = 0"), vectors, 5).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 7, 65536), (0, 2, 1, 32512), (0, 3, 6, 0)]
    assert top_k(vectors.where("id = 0"), vectors.where("false")).count() == top_k(vectors.where("false"), vectors).count() == 0
