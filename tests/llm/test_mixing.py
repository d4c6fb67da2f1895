"""Mixing: exact targets, budgets met to within a document, whole documents, the same in every run."""

from __future__ import annotations

import pytest

from quarry.llm import mixing


def filled(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Targets by sharing out and capping until nothing is above its cap."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    target, free, left = {}, set(names), share * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > most * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in free}
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= over
    return target


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, " ".join(["w"] * (k * 7 % 40)), ["a", "b", "é", "Z", None, "tiny"][k % 5 if k else 5]) for k in range(900)]
    rows += [(None, None, "a"), (5000, "w\x0bw w  w\n", "b"), (1, rows[1][1], rows[1][2]), (7000, "w " * 3000, "hot")]
    return spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, draw int")


def test_targets_and_budgets(documents):
    sized = mixing.size_documents(documents)
    assert {r["doc_id"]: r["size"] for r in sized.collect()}[5000] == 3
    thresholds = mixing.budget_thresholds(sized)
    sizes = {r["source"]: r["source_size"] for r in thresholds.collect()}
    assert {r["source"]: r["target"] for r in thresholds.collect()} == pytest.approx(filled(sizes))
    taken = {}
    for r in mixing.take(sized, thresholds).collect():
        assert 0 <= r["copies"] <= 2
        taken[r["source"]] = taken.get(r["source"], 0) + r["copies"] * r["size"]
    for source, target in filled(sizes).items():
        assert abs(taken[source] - target) <= (40 if source != "hot" else 3000)


def test_mix_repeats_rows_as_often_as_they_are_taken(documents):
    sized = mixing.size_documents(documents)
    copies = {(r["doc_id"], r["source"]): r["copies"] for r in mixing.take(sized, mixing.budget_thresholds(sized)).collect()}
    first, again = (sorted(map(str, mixing.mix(documents).collect())) for _ in range(2))
    assert first == again and mixing.mix(documents).columns == documents.columns
    rows = mixing.mix(documents).where("doc_id > 1").groupBy("doc_id", "source").count().collect()
    assert {(r["doc_id"], r["source"]): r["count"] for r in rows} == {k: n for k, n in copies.items() if n and (k[0] or 0) > 1}


def test_nothing_to_mix(documents, spark):
    assert mixing.mix(documents.limit(0)).count() == 0
    blank = spark.createDataFrame([(1, "", "a"), (2, None, None)], "doc_id long, text string, source string")
    assert mixing.budget_thresholds(mixing.size_documents(blank)).count() == 2
