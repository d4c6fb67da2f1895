"""Token alignment: groups, links and corpus counts equal those of a plain comparison of byte ranges."""

from __future__ import annotations

import hashlib
import json
import os
import random
from collections import Counter

import pytest

from quarry.llm import jobs, token_alignment
from quarry.llm.common import stored

TEXTS = ["one two  three\n\n four", "", None, "é ü ñ 漢字 🙂", "x <|endoftext|> y <s>z</s>", "Tokenisation unbelievably misaligned " * 40,
         "same", "same", " lead", "tail \t ", "a▁b", "a" * 3000, "don't 12345 \x00 \r\n"]


def plain_alignment(a: list[tuple[int, bytes]], b: list[tuple[int, bytes]]):
    """All links by comparing every token with every other, and groups cut at common ends."""
    def ranges(tokens):
        at, out = 0, []
        for k, t in tokens:
            out.append((k, at, at + len(t)))
            at += len(t)
        return out

    a, b = ranges(a), ranges(b)
    links = [(x, y) for x, s, e in a for y, p, q in b if s < q and p < e]
    cuts = sorted({e for *_, e in a} & {e for *_, e in b})
    groups = [",".join(str(x) for x, _, e in a if lo < e <= hi) + "|" + ",".join(str(y) for y, _, e in b if lo < e <= hi)
              for lo, hi in zip([0, *cuts], cuts)]
    return links, groups


def tokens_of(text: str | None):
    """Tokens with their bytes, straight from the tokenizers' own libraries."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    path = os.path.join(folder, "byte_bpe_50k.json")
    first, second = Tokenizer.from_file(path), SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    first.encode_special_tokens = True
    with open(path, encoding="utf-8") as f:
        names = {k: t for t, k in json.load(f)["model"]["vocab"].items()}
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(v): v for v in shown} | {chr(256 + n): v for n, v in enumerate(v for v in range(256) if v not in shown)}
    whole = (" " + (text or "")).encode()
    a = [(k, bytes(byte[c] for c in names[k])) for k in first.encode(" " + text, add_special_tokens=False).ids] if text else []
    b = [(k, bytes([int(p[3:5], 16)]) if second.is_byte(k) else p.replace("▁", " ").encode())
         for k in second.encode(text or "") for p in [second.id_to_piece(k)]]
    right = all(b"".join(t for _, t in side) == whole for side in (a, b))
    return (a, b) if text and right else ([], [])


def expected(texts):
    every = [(tokens_of(t), *plain_alignment(*tokens_of(t))) for t in texts]
    counts = Counter(link for _, links, _ in every for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(len(a), len(b), len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "") for (a, b), links, groups in every]


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("aligned"))
    rows = [(k, t, k) for k, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, n_a int").write.parquet(folder + "/documents.parquet")
    return folder


def test_documents_align_as_their_byte_ranges_say(spark, table):
    found = {r[0]: tuple(r)[1:] for r in jobs.aligned_documents(spark, table).collect()}
    assert [found[k] for k in range(len(TEXTS))] == expected(TEXTS)


@pytest.mark.parametrize("frequent", [0, 5, 40])
def test_rare_pairs_are_looked_up_by_a_join_with_the_same_result(spark, table, frequent):
    from pyspark.sql import functions as F

    documents = spark.read.parquet(table + "/documents.parquet").select("text", F.col("doc_id").alias("row"), "doc_id")
    aligned = stored(token_alignment.align_documents(documents), "aligned")
    counts = token_alignment.pair_counts(aligned)
    columns = ["doc_id", "n_best", "count_sum"]
    assert (sorted(token_alignment.score_links(aligned, counts, frequent).select(*columns).collect())
            == sorted(token_alignment.score_links(aligned, counts).select(*columns).collect()))


def test_no_documents(spark):
    none = spark.createDataFrame([], "row long, text string")
    aligned = stored(token_alignment.align_documents(none), "aligned")
    assert token_alignment.score_links(aligned, token_alignment.pair_counts(aligned)).count() == 0


def test_random_ends_align_as_a_plain_comparison():
    pick = random.Random(5)
    for _ in range(300):
        total = pick.randint(1, 60)
        cut = lambda: sorted(set(pick.sample(range(1, total + 1), pick.randint(1, total))) | {total})
        a, b = cut(), cut()
        links, groups = plain_alignment(*[[(k, b"x" * (e - s)) for k, (s, e) in enumerate(zip([0, *ends], ends))] for ends in (a, b)])
        found_links, found_groups = [], []
        for group in token_alignment.align_ends(a, b):
            i, last_i, j, last_j = group
            run = a[i] == b[j]
            found_links += zip(range(i, last_i), range(j, last_j)) if run else token_alignment.overlaps(a, b, group)
            found_groups += ([f"{x}|{y}" for x, y in zip(range(i, last_i), range(j, last_j))] if run else
                             [",".join(map(str, range(i, last_i))) + "|" + ",".join(map(str, range(j, last_j)))])
        assert sorted(found_links) == sorted(links) and found_groups == groups


def test_long_stretches_end_at_the_first_difference():
    pick = random.Random(7)
    for _ in range(100):
        a, b = [], []
        for _ in range(pick.randint(1, 4)):
            at = a[-1] if a else 0
            same = pick.choice([0, 1, 31, 32, 33, 63, 64, 65, 300])
            a += [*range(at + 1, at + same + 1), at + same + 1, at + same + 3]
            b += [*range(at + 1, at + same + 1), at + same + 2, at + same + 3]
        found = [k for i, last, j, _ in token_alignment.align_ends(a, b) if a[i] == b[j] for k in a[i:last]]
        ends_apart = {e for k, e in enumerate(a) if k and e - a[k - 1] == 2}
        assert found == sorted((set(a) & set(b)) - ends_apart)


def test_texts_aligned_together_are_as_each_alone():
    from quarry.llm.tokens import read_pieces, read_tokenizer

    aligner = token_alignment.Aligner(read_tokenizer(), read_pieces())
    texts = [(t or "").encode() for t in [None, *TEXTS, "a▁b", ""]]
    rows = lambda texts: list(zip(*(column.to_pylist() for column in aligner.align(texts))))
    assert rows(texts) == [row for t in texts for row in rows([t])]
