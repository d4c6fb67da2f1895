"""Quality counts against plain Python, and verdicts on made-up junk."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from quarry.llm.quality import Languages, Rules, distances, jensen_shannon, judge, references

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    inside = {k + i for k, w in enumerate(windows) if windows.count(w) > 1 for i in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(line in lines[:k] for k, line in enumerate(lines)), len(inside))


def prose(draw, size, lang="a"):
    common = ["the", "of", "and", "to", "in"] if lang == "a" else ["der", "die", "und", "zu", "ist"]
    rare = lambda: "".join(draw.choices("abcdefghijklmnop", k=draw.randint(4, 9)))
    return " ".join(draw.choice(common) if draw.random() < 0.4 else rare() for _ in range(size)) + "."


@pytest.fixture(scope="module")
def judged(spark):
    draw = random.Random(3)
    texts = {k: (prose(draw, draw.randint(60, 200), "ab"[k % 2]), "ab"[k % 2]) for k in range(200)}
    junk = {
        1000: (prose(draw, 90).upper().replace(" ", "!! "), "a"),
        1001: (" | ".join("".join(draw.choices("qrstuvwxyz", k=7)) for _ in range(120)), "b"),
        1002: ("a b c d e f " * 20, "a"), 1003: ("too short", "a"), 1004: (None, None), 1005: ("", "a"),
    }
    odd = {
        2000: (prose(draw, 100), None), 2001: (prose(draw, 100), "zz"), 2002: ("RARE!! SHOUT!! #1 " + " ".join(f"w{k}" for k in range(20)), "a"),
        2003: ("x\x1cy\x85z \x0b\r\n \n é𝄞 #$\n a b c d e\n a b c d e\nl m n o p", "a"), 2004: (prose(draw, 30_000), "a"),
    }
    rows = [(k, t, lang, 1) for k, (t, lang) in (texts | junk | odd).items()]
    documents = spark.createDataFrame(rows + rows[:1], "doc_id int, text string, lang string, n_words int")
    return texts, junk, odd, judge(documents).collect()


def test_counts(judged):
    texts, junk, odd, found = judged
    every = texts | junk | odd
    assert len(found) == len(every) + 1
    for r in found:
        if r["doc_id"] != 2004:
            expected = counts(every[r["doc_id"]][0])
            assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
            assert r["base_failed"] == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])


def test_prose_stays_and_junk_goes(judged):
    texts, junk, _, found = judged
    kept = {r["doc_id"]: r["kept"] for r in found}
    assert all(kept[k] for k in texts) and not any(kept[k] for k in junk)
    # Unknown languages, texts under the guard and very long texts.
    assert kept[2000] and kept[2001] and kept[2002] and kept[2004]


def test_distance_and_empty_input(spark):
    p, q = np.array([0.5, 0.5, 0]), np.array([0, 0, 1.0])
    assert jensen_shannon(p, p) == 0 and jensen_shannon(p, q) == pytest.approx(1)
    assert judge(spark.createDataFrame([], "doc_id int, text string, lang string"), Rules()).count() == 0


def test_small_languages_are_judged_in_a_large_corpus(spark, monkeypatch):
    """Made-up prose and word salad in languages far below one per cent of the corpus."""
    draw = random.Random(5)
    salad = lambda: " | ".join("".join(draw.choices("qrstuvwxyz", k=7)) for _ in range(120))
    rows = [(0, prose(draw, 900_000), "large")]
    rows += [(k, prose(draw, 150, "ab"[k % 2]), f"small {k % 3}{k % 2}") for k in range(1, 241)]
    junk = [(1000 + k, salad(), lang) for k, lang in enumerate(["small 00", "small 11", "small 20"])]
    junk.append((1003, prose(draw, 90).upper().replace(" ", "!! "), None))
    unknown = [(2000, prose(draw, 150, "b"), None)]
    documents = spark.createDataFrame(rows + junk + unknown, "doc_id int, text string, lang string")
    found = {r["doc_id"]: r for r in judge(documents).collect()}
    assert {k for k, r in found.items() if not r["kept"]} == {k for k, _, _ in junk}

    known = {lang: r for group in references(documents) for lang, r in group.items()}
    assert len(known) == 7
    for _, text, _ in junk + unknown:
        data = text.encode()
        best = min((distances(data, r) for r in known.values()), key=sum)
        assert distances(data, Languages(known).nearest(data)) == pytest.approx(best)

    # More languages than a task holds take several passes, with the same result.
    monkeypatch.setattr("quarry.llm.quality.LANGUAGES_HELD", 2)
    for keep_text in (False, True):
        again = {r["doc_id"]: r for r in judge(documents, keep_text=keep_text).collect()}
        for k, r in found.items():
            assert [again[k][c] for c in ("n_words", "kept", "class_distance", "word_distance")] == [
                r[c] for c in ("n_words", "kept", "class_distance", "word_distance")]


def test_workers_need_not_have_the_package(tmp_path):
    """Run from another folder: the package is on the path of the driver only."""
    import os
    import subprocess
    import sys
    import textwrap

    import quarry

    root = os.path.dirname(os.path.dirname(quarry.__file__))
    script = tmp_path / "job.py"
    script.write_text(textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {root!r})
        from quarry.llm import quality
        from quarry.session import build_session
        spark = build_session("local[2]", 2, extra={{"spark.checkpoint.dir": {str(tmp_path)!r}}})
        rows = [(k, "en", "some plain words of text that follow each other %d " % k * 40) for k in range(60)]
        print("judged", quality.judge(spark.createDataFrame(rows, "doc_id long, lang string, text string")).count())
        """))
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, str(script)], cwd=tmp_path, env=environment, capture_output=True, text=True, timeout=300)
    assert "judged 60" in done.stdout, done.stderr[-2000:]
