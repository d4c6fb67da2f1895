"""WARC archives: an exact round trip, revisits for repeated payloads, the same files in every run."""

from __future__ import annotations

import gzip
import hashlib
import os
import uuid

import pytest

from quarry.llm.warc import read_archives, write_archives

HTML = "<p>é 𝄞</p>\r\n\r\nWARC/1.1\r\n" * 20
PAGES = [(7, "http://a.org/é b\r\nX: y", HTML), (3, None, HTML), (9, "http://a.org/?q=%20", HTML), (4, "u", "short"), (5, "u", "short"), (6, "", ""), (8, "u", None),
         (3, None, HTML), (None, "u", HTML), (None, "v", "a page without an id " * 9), (10**12, "u", "x" * 99), (10**12 + 1, "u", "x" * 99), (-5, "u", "y" * 200_000)]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    pages = spark.createDataFrame([(*p, 1) for p in PAGES], "page_id long, url string, html string, digest int")
    folders = [f"{tmp_path_factory.mktemp('warc')}/{uuid.uuid4().hex}" for _ in range(2)]
    for part, folder in enumerate(folders):
        write_archives(pages.repartition(1 + 3 * part), f"file://{folder}", shard_bytes=10_000, file_bytes=600)
    return folders


def test_round_trip(spark, archives):
    found = read_archives(spark, f"file://{archives[0]}").collect()
    assert len(found) == len(PAGES) and all(r["intact"] for r in found)
    expected = []
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        same = [p for p, _, h in PAGES if (h or "").encode() == data and p is not None]
        revisit = len(data) >= 100 and bool(same) and page_id != min(same)
        expected.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response",
                         min(same) if revisit else None, None if revisit else data))
    got = [(r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"], None if r["payload"] is None else bytes(r["payload"])) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_files_are_complete_listed_and_the_same_again(spark, archives):
    names = [sorted(f for f in os.listdir(a) if not f.startswith("manifest")) for a in archives]
    listed = {r["file"]: r for r in spark.read.parquet(f"{archives[0]}/manifest").collect()}
    assert [n for n in names[0] if not n.startswith(".")] == sorted(listed) and len(listed) > 3
    for name, row in listed.items():
        data, again = (open(f"{a}/{name}", "rb").read() for a in archives)
        assert data == again and hashlib.sha256(data).hexdigest() == row["sha256"]
        assert gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert write_archives(pages, f"file://{tmp_path}/none").count() == 0
    assert read_archives(spark, f"file://{tmp_path}/none").count() == 0


def test_the_compressed_size_ends_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("quarry.llm.warc.LEAST_SHARD_BYTES", 400_000)
    pages = spark.range(200).selectExpr("id AS page_id", "'u' AS url", "repeat(sha2(string(id), 512), 20) || sha2(string(-id), 512) AS html")
    files = write_archives(pages, f"file://{tmp_path}/rolled").collect()
    shards = {r["shard"] for r in files}
    assert len(files) > len(shards) and sum(r["records"] for r in files) >= 200
    assert all(r["file_bytes"] >= 400_000 // 16 for r in files if r["file"] != max(f["file"] for f in files if f["shard"] == r["shard"]))


def test_far_off_and_missing_ids_leave_the_shards_even(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("quarry.llm.warc.SHARDS_AT_ONCE", 3)
    pages = spark.range(300).selectExpr("CASE WHEN id = 7 THEN 9000000000000000000 WHEN id % 3 > 0 THEN id END AS page_id", "'u' AS url",
                                        "repeat(sha2(string(id), 512), 20) AS html")
    files = write_archives(pages, f"file://{tmp_path}/even", shard_bytes=50_000, file_bytes=1 << 30).collect()
    assert sorted(r["shard"] for r in files) == list(range(len(files))) and len(files) >= 15
    assert max(r["records"] for r in files) <= 20 and sum(r["records"] for r in files) == 300
