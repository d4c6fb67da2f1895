"""SimHash: fingerprints and components agree with comparing everything with everything."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import simhash


def test_fingerprint_counts_bits_of_every_shingle(spark):
    texts = ["One two\x1cthree\x0bFOUR five É", "a b", "", None, "x " * 50 + "y z", "Ä ä\xa0b c d e"]
    rows = simhash.fingerprints(spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id int, text string, fingerprint int")).collect()
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), texts[r["doc_id"]] or ""))
        shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [h[0] & (1 << 64) - 1 for h in spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s")).collect()] if words else []
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert r["fingerprint"] & (1 << 64) - 1 == bits


@pytest.mark.parametrize("most", [simhash.MOST_AT_PLACE, 5, 1])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, most):
    monkeypatch.setattr(simhash, "MOST_AT_PLACE", most)
    draw = random.Random(1)
    prints = [0]
    for _ in range(60):
        prints.append(draw.getrandbits(64))
        for _ in range(draw.randrange(12)):  # chains of small steps, within and beyond the threshold
            prints.append(prints[-1] ^ sum(1 << b for b in draw.sample(range(64), draw.choice([1, 3, 4, 4, 5]))))
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in combinations(set(prints), 2):
        if (a ^ b).bit_count() <= 4:
            root[find(a)] = find(b)
    groups = {}
    for p in set(prints):
        groups.setdefault(find(p), set()).add(p)

    signed = np.array(sorted(set(prints)), np.uint64).view(np.int64).tolist()
    found = {}
    for r in simhash.components(simhash.links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"))).collect():
        found.setdefault(r["root"], set()).add(r["node"] & (1 << 64) - 1)
    assert sorted(map(sorted, found.values())) == sorted(sorted(g) for g in groups.values() if len(g) > 1)


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"w{k}" for k in range(600))
    rows = [(5, long, 1), (3, long + " end", 2), (9, long, 3), (4, "other words here", 4), (4, "other words here", 4), (1, "", 5), (2, None, 6), (None, "no id at all", 7)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    found = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(documents).collect()}
    assert found == {(5, 3), (3, 3), (9, 3), (4, 4), (1, 1), (2, 1), (None, None)}
    kept = simhash.keep_one(documents)
    assert kept.columns == documents.columns
    assert sorted(kept.collect(), key=str) == sorted(documents.where("component_id IN (2, 4, 5, 7)").distinct().collect(), key=str)
    assert simhash.keep_one(documents.limit(0)).count() == 0


def test_every_home_meets_the_whole_anchor_in_small_places():
    prints = np.random.default_rng(3).integers(-1 << 63, (1 << 63) - 1, 4_000)
    home, anchor = np.arange(4_000) % 3 == 0, np.where(np.arange(4_000) < 3_500, 77, 5)
    place, copies, is_home = simhash.in_blocks(anchor, prints, home, np.array([77]), np.array([6]))
    met = set()
    for p in np.unique(place):
        here = place == p
        assert p == 5 or here.sum() < 3_500 / 2
        met.update((a, b) for a in copies[here & is_home].tolist() for b in copies[here].tolist())
    for group in (anchor == 77, anchor == 5):
        assert all((a, b) in met for a in prints[group & home][:50].tolist() for b in prints[group].tolist())
