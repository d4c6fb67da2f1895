"""Language identification: held-out accuracy and defined results for odd texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quarry.llm.language import fit, identify

SOUNDS = {"aa": ["the", "ing", "tion", "wh", "er"], "bb": ["sch", "ung", "ein", "ä", "ch"], "cc": ["ción", "que", "ñ", "os", "ll"]}


def text(draw, lang):
    words = ["".join(draw.choices(SOUNDS[lang], k=draw.randint(1, 4))) for _ in range(draw.randint(8, 80))]
    kind = draw.randrange(3)
    return " ".join(words) if kind == 0 else " ".join(words).upper() if kind == 1 else " | ".join(w + "$$" for w in words)


@pytest.fixture(scope="module")
def documents(spark):
    draw = random.Random(5)
    rows = [(k, lang := draw.choice(list(SOUNDS)), text(draw, lang)) for k in range(900)]
    return spark.createDataFrame([(*r, 1) for r in rows], "doc_id int, lang string, text string, score int")


def test_held_out_accuracy(documents):
    model = fit(documents.where("doc_id % 3 <> 1"), sample=100)
    assert model == {**model, "languages": sorted(model["languages"])} and len(model["languages"]) == 12
    found = identify(documents.where("doc_id % 3 = 1"), model)
    assert found.columns == ["doc_id", "lang", "lang_pred", "score", "rejected"]
    right, low, high, rejected = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score"), F.avg(F.col("rejected").cast("int"))).first()
    assert right > 0.97 and 0 <= low <= high <= 1 and rejected < 0.2


def test_odd_texts(spark, documents):
    model = fit(documents, sample=50, centroids=2)
    texts = [None, "", "123 456 !!", "²³", "é", "x" * 300_000, "the" * 40, "漢字漢字漢字"]
    found = [r for r in identify(spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "id int, text string"), model).orderBy("id").collect()]
    assert [r["lang_pred"] == "und" for r in found] == [True] * 4 + [False] * 4
    assert [r["rejected"] for r in found[:4]] == [True] * 4 and found[7]["rejected"]


def test_nothing_to_learn_from(spark, documents):
    model = fit(documents.withColumn("lang", F.lit(None).cast("string")))
    assert {r["lang_pred"] for r in identify(documents, model).collect()} == {"und"}
    assert identify(documents.limit(0), model).count() == 0


def test_languages_made_of_copies_are_learned(spark):
    texts = [(f"l{lang}", f"{'abcdefgh'[lang] * 3}{'rstuvwxy'[lang] * 2} word{k} of it") for lang in range(8) for k in range(4)]
    copies = spark.createDataFrame(texts, "lang string, text string").crossJoin(spark.range(10_000)).drop("id")
    assert set(fit(copies)["languages"]) == {f"l{k}" for k in range(8)}
