"""Packing: ids as the tokenizer gives them, every piece in a place of its own, few sequences."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm.packing import pack, pack_documents, plan_sequences, token_pieces

TEXTS = ["one two  three\n\n four", "", None, "é ü ñ 漢字 🙂", "x <|endoftext|> y", "word " * 5000, "a" * 3000, "same", "same", " lead", "tail \t "]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, t, k) for k, t in enumerate(TEXTS)] + [(7, "same", 7), (None, "same", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, piece int")


def test_pieces_hold_the_ids_of_whole_texts(documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = defaultdict(list)
    for r in token_pieces(documents.where("doc_id <> 7")).orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(r["tokens"], "<u4").tolist()
        assert r["start"] == len(found[r["doc_id"]]) and r["length"] == len(ids) <= 2048 and (r["piece"] == 0 or len(ids) == 2048)
        found[r["doc_id"]] += ids
    assert dict(found) == {k: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for k, t in enumerate(TEXTS) if k != 7}


def check_places(rows, limit):
    inside = defaultdict(list)
    for r in rows:
        inside[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in inside.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= limit
    return len(inside)


def test_every_piece_has_its_place(documents):
    rows = pack_documents(documents).collect()
    check_places(rows, 2048)
    assert Counter(r["doc_id"] for r in rows)[7] == 2 and Counter(r["doc_id"] for r in rows)[None] == 1
    assert pack_documents(documents.limit(0)).count() == 0


def test_long_runs_of_one_length_are_split(spark, monkeypatch):
    monkeypatch.setattr("quarry.llm.packing.ROWS_PER_RUN", 50)
    pieces = spark.range(700).selectExpr("id", "CASE WHEN id % 3 = 0 THEN 5L ELSE id % 60 + 1 END AS length").cache()
    rows = pack(pieces, ["id"], 64).collect()
    assert len(rows) == 700
    assert check_places(rows, 64) <= -(-sum(r["length"] for r in rows) // 64) + 2


@pytest.mark.parametrize("most", [40, 700, 2048])
def test_plans_use_every_piece_and_little_room(most):
    draw = random.Random(most)
    counts = Counter(min(2048, 1 + int(draw.random() ** 2 * most)) for _ in range(20_000))
    used, sequences = Counter(), 0
    for n, inside in plan_sequences(counts):
        assert sum(length * each for length, each in inside) <= 2048
        sequences += n
        for length, each in inside:
            used[length] += n * each
    assert used == counts
    assert sequences <= 1.01 * sum(k * n for k, n in counts.items()) / 2048 + 1
