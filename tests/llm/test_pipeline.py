"""The corpus pipeline on odd rows: each stage keeps its promise on what the one before it kept."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from quarry.llm.common import with_word_counts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean"


def prose(draw, sentences):
    word = lambda: draw.choice(["the", "of", "and", "to", "in"]) if draw.random() < 0.4 else "".join(draw.choices("abcdefghijklm", k=draw.randint(4, 9)))
    return " ".join(" ".join(word() for _ in range(draw.randint(6, 12))) + "." for _ in range(sentences))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(11)
    passage = prose(draw, 8)
    found = [(k, prose(draw, draw.randint(8, 30)), "en", ["a", "b", None][k % 3]) for k in range(60)]
    found += [(100, found[5][1], "en", "a"), (101, found[6][1] + " " + passage, "en", "b"), (102, passage + "\n" + found[7][1] + " " + prose(draw, 20), "en", "b")]
    found += [(200, "SHOUT!! " * 80, "en", "a"), (201, "few words", "en", "a"), (202, None, None, None), (203, "", "en", "b"), (None, prose(draw, 12), None, "a")]
    found += [(300, prose(draw, 4000), "en", "a"), found[8]]
    return [(*r, 0, False) for r in found]


def test_stages(spark, rows, tmp_path):
    docs = spark.createDataFrame(rows, SCHEMA)
    columns, seen = docs.columns, {}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        assert k == len(corpus_pipeline.STAGES) - 1 or docs.columns == columns
        seen[name] = docs.collect()
    quality, lines, near, mixed, packed = seen.values()
    assert {r["doc_id"] for r in rows_of(spark, rows)} - {r["doc_id"] for r in quality} == {200, 201, 202, 203}
    assert {r["doc_id"] for r in quality} - {r["doc_id"] for r in lines} == {100}
    texts = {r["doc_id"]: r["text"] for r in rows_of(spark, rows)}
    assert all(r["text"] == texts[r["doc_id"]] for r in lines if r["doc_id"] not in (101, 102))
    ids = [r["doc_id"] for r in near]
    assert len(ids) == len(set(ids)) and {*range(60), 300, None} <= set(ids)  # the repeated row is gone
    words = lambda found: sum(len(r["text"].split()) for r in found)
    assert words(near) < words(mixed) <= 2 * words(near)
    assert {r["doc_id"] for r in packed} == {r["doc_id"] for r in mixed}
    assert sum(r["piece"] == 0 for r in packed) == len(mixed)


def rows_of(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).collect()


def test_word_counts_of_many_texts_at_once(spark):
    """Blanks of other kinds, texts without words and texts longer than a portion, all made up for the test."""
    texts = ["a b", None, "", " \t\n", "é\x1cx\x85y 𝄞\x0bz ", "word " * 300_000, " last"]
    found = with_word_counts(spark.createDataFrame(list(enumerate(texts)), "k int, text string").coalesce(1)).collect()
    assert {r["k"]: r["words"] for r in found} == {0: 2, 1: 0, 2: 0, 3: 0, 4: 3, 5: 300_000, 6: 1}


def test_stage_report(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.stage_report(spark, str(tmp_path)).collect()
    given = {}
    for _, text, lang, source, *_ in rows:
        n, words = given.get((lang, source), (0, 0))
        given[lang, source] = n + 1, words + len((text or "").split())
    assert {(r["lang"], r["source"]): (r["documents"], r["words"]) for r in found if r["stage"] == 0} == given
    words = [sum(r["words"] for r in found if r["stage"] == k) for k in range(5)]
    assert words[0] > words[1] > words[2] > words[3] > 0 and words[3] < words[4] <= 2 * words[3]


def test_run_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
