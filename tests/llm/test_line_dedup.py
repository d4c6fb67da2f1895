"""Line deduplication: repeated passages go from later documents, everything else stays."""

from __future__ import annotations

import random
import re

from quarry.llm.line_dedup import align, delete_repeats

SHARED = [f"Shared line {k} has seven words here." for k in range(8)]


def own(name: str, count: int = 4) -> str:
    return " ".join(f"Only {name} says sentence {k} like this." for k in range(count))


def test_alignment_deals_runs_to_few_rising_series():
    runs = lambda *others: [{"place": k, "last": k, "other": o} for k, o in enumerate(others)]
    assert [[m["other"] for m in series] for series in align(runs(5, 0, 1, 9, 2, 3))] == [[0, 1, 2, 3], [5, 9]]
    assert align([]) == []


def test_passages_go_from_later_documents(spark):
    passage, block = " ".join(SHARED), "\n".join(SHARED)
    texts = {
        1: own("a") + " " + passage + " " + own("b"), 2: own("c") + "\n" + block + "\n" + own("d"), 3: block, 4: own("é𝄞") + "\nOf. " + SHARED[2] + "\n" + own("e"),
        5: "And. " + passage + " And.", 6: None, 7: "", 8: own("f", 3000), 9: own("f", 3000) + " " + own("g"), 10: "\n".join(reversed(SHARED)),
        11: "same words again and again. " * 30, 12: "same words again and again. " * 30 + own("h"),
    }
    left = texts | {2: own("c") + "\n" + own("d"), 3: "", 5: "And. And.", 9: own("g"), 12: own("h")}
    rows = [(k, t, 1) for k, t in texts.items()] + [(1, texts[1], 1), (None, texts[1] + " " + own("i"), 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, blocks int")
    found = delete_repeats(documents).collect()
    assert len(found) == len(rows)
    got = {r["doc_id"]: r["text"] for r in found}
    assert got[None] == own("i")
    assert {k: t for k, t in got.items() if k is not None} == left
    assert {r["doc_id"]: [b["earlier"] for b in r["blocks"]] for r in found if r["blocks"]} == {2: [1], 3: [1], 5: [1], 9: [8], 12: [11], None: [1]}


def test_a_shuffle_joins_many_blocks_alike(spark, monkeypatch):
    monkeypatch.setattr("quarry.llm.line_dedup.BROADCAST_DOCUMENTS", 0)
    documents = spark.createDataFrame([(k, " ".join(SHARED)) for k in range(20)], "doc_id long, text string")
    assert [r["text"] for r in delete_repeats(documents).orderBy("doc_id").collect()] == [" ".join(SHARED)] + [""] * 19
    assert delete_repeats(documents.limit(0)).count() == 0


def test_moved_and_repeated_passages_go(spark):
    p, q = (" ".join(f"Passage {name} has its sentence {k} right here." for k in range(n)) for name, n in (("p", 9), ("q", 5)))
    parted = [f"Sentence {k} of a passage with a refrain." for k in range(6)]
    refrain = " ".join([*parted[:3], "Oh yes.", *parted[3:]])
    scattered = [f"A sentence numbered {k} stands alone." for k in range(12)]
    chorus = "We sing this very line again. "
    texts = {
        1: " ".join([own("a"), p, own("b"), q, own("c")]),
        2: " ".join([own("d"), q, own("e"), p, own("f")]),  # in another order
        3: " ".join([own("g"), p, own("h"), p, own("i"), q, q]),  # more often
        4: " ".join([own("j"), refrain, own("k")]),
        5: " ".join(["Oh yes.", own("l"), refrain, own("m")]),  # a line of the passage stands before it, too
        6: " ".join([*scattered, own("n"), q.replace("q", "r")]),
        7: " ".join([q.replace("q", "r"), *(s + " " + own(f"o{k}", 1) for k, s in enumerate(scattered))]),  # a longer series of single lines
        8: chorus * 2 + own("s"), 9: chorus * 10 + own("t"),  # never that often in a row before
    }
    left = texts | {2: " ".join(map(own, "def")), 3: " ".join(map(own, "ghi")) + " ", 5: " ".join(["Oh yes.", own("l"), own("m")]),
                    7: texts[7].removeprefix(q.replace("q", "r") + " ")}
    found = delete_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in found} == left


def plain_dedup(texts: dict[int, str]) -> dict[int, list[str]]:
    """Each text's lines that are in no run of 25 words, with 5 at both ends, that an earlier text has in one piece."""
    lines = {k: re.split(r"(?<=[.!?]) |\n", t) for k, t in texts.items()}
    words = lambda part: [len(line.split()) for line in part]
    runs = lambda k: {(a, b): tuple(lines[k][a:b]) for a in range(len(lines[k])) for b in range(a + 1, len(lines[k]) + 1)
                      if sum(w := words(lines[k][a:b])) >= 25 and w[0] >= 5 and w[-1] >= 5}
    before, left = set(), {}
    for k in sorted(texts):
        gone = {n for (a, b), run in runs(k).items() if run in before for n in range(a, b)}
        left[k] = [line for n, line in enumerate(lines[k]) if n not in gone]
        before |= set(runs(k).values())
    return left


def test_lines_go_exactly_if_an_earlier_document_has_their_run(spark):
    pick = random.Random(11)
    stock = [" ".join([f"w{k}"] * n) + "." for k, n in enumerate((1, 3, 5, 6, 9, 12, 26))]
    texts = {}
    for k in range(60):
        lines = [pick.choice(stock) for _ in range(pick.randint(1, 12))]
        if texts and pick.random() < 0.7:
            other = texts[pick.choice(list(texts))].split(". ")
            other = [line.removesuffix(".") + "." for line in other]
            at = pick.randrange(len(other))
            lines[2:2] = other[at : at + 6]
        texts[k] = " ".join(lines)
    found = delete_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: [x for x in re.split(r"(?<=[.!?]) ", r["text"].strip()) if x] for r in found} == plain_dedup(texts)


def test_lines_of_several_documents_are_no_passage(spark):
    # Five neighbouring sentences, each from another document; then five that one document has far apart.
    single = [f"Sentence {k} stands on its own in some text." for k in range(10)]
    texts = {k: own(f"x{k}") + " " + single[k] + " " + own(f"y{k}") for k in range(5)}
    texts[5] = " ".join(own(f"z{k}") + " " + single[k] for k in range(5, 10))
    texts[6] = own("v") + " " + " ".join(single[:5]) + " " + own("w")
    texts[7] = own("t") + " " + " ".join(single[5:]) + " " + own("u")
    found = delete_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in found} == texts
