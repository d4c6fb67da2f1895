"""Delete passages that a document shares with an earlier one, found by aligning their lines.

Texts are cut at line breaks and, since a paragraph may be one line, at the ends
of sentences; the parts are called lines here.  A single line may recur by
chance, a run of neighbouring lines with enough words hardly ever does.  So the
hashes of such runs find the documents that overlap: each repeated run pairs its
document with the earliest one that holds it, never with all holders, so a passage
that a third of the corpus shares makes one pair per document.

A pair is aligned as patience diff does: its common runs, in the later document's order,
are dealt to as few series as possible that rise in the earlier one, too.  One series
holds all that stands in the same order; passages that moved or occur more often
make further ones.  Where runs of a series overlap alike on both sides, they are one
common block, and the later document loses it.

A line thus goes exactly if it lies in a run of enough words that an earlier
document has in one piece.  Only hashes and positions travel.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import WORD_PATTERN, arrow_map, stored

#: A common block has at least this many words; the lines at its ends have at least ``END_WORDS``.
BLOCK_WORDS = 25
END_WORDS = 5
#: Documents with blocks are broadcast to the texts up to this many; more are joined by a shuffle.
BROADCAST_DOCUMENTS = 250_000

LAST_ID = 2**63 - 1
RUNS = "id bigint, text_hash int, hash bigint, place int, last int, start int, stop int, before int, words int"
BLOCKS = "array<struct<start:int,stop:int,words:int,earlier:bigint>>"


def runs_of(text: str, block_words: int = BLOCK_WORDS, end_words: int = END_WORDS) -> list[tuple[int, ...]]:
    """The shortest runs of lines with enough words: (hash, place, last, start, stop, before, words).

    From each line the shortest run that begins there and the shortest that ends
    there; together they cover every longer run.  ``place`` and ``last`` are
    the numbers of a run's first and last line, ``start`` and ``stop`` its
    code points, ``before`` the words that precede it.
    """
    from xxhash import xxh3_64_digest, xxh3_64_intdigest

    spans, digests, start = [], [], 0
    for end in ".!?":
        text = text.replace(end + " ", end + "\n")
    for part in text.split("\n"):
        if words := len(part.split()):
            spans.append((start, start + len(part), words))
            digests.append(xxh3_64_digest(part))
        start += len(part) + 1
    total = [0, *accumulate(words for *_, words in spans)]
    if total[-1] < block_words:
        return []
    hashes, ends = b"".join(digests), [k for k, (*_, words) in enumerate(spans) if words >= end_words]
    pairs, first = set(), 0
    for last in range(len(ends)):
        # ``first`` is the latest line from which the words up to this one suffice.
        begun = first
        while first <= last and total[ends[last] + 1] - total[ends[first]] >= block_words:
            first += 1
        pairs.update((ends[k], ends[last]) for k in range(begun, first))
        if first and first == begun:
            pairs.add((ends[first - 1], ends[last]))
    return [(xxh3_64_intdigest(hashes[8 * a : 8 * b + 8]) - (1 << 63), a, b, spans[a][0], spans[b][1], total[a], total[b + 1] - total[a]) for a, b in sorted(pairs)]


def text_runs(documents: DataFrame, block_words: int, end_words: int) -> DataFrame:
    """The shortest runs of all ``documents`` as rows of ``RUNS``."""
    names = [c.split()[0] for c in RUNS.split(", ")]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                found = [(k, *run) for k, text in enumerate(batch.column(2)) for run in runs_of(text.as_py() or "", block_words, end_words)]
                if found:
                    row, *columns = zip(*found)
                    kinds = [pa.int64()] + [pa.int32()] * 6
                    yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(row)) for c in range(2)),
                                                      *(pa.array(c, k) for c, k in zip(columns, kinds))], names=names)

    return arrow_map(documents.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST_ID)), F.hash("text"), "text"), work, RUNS)


def align(matches: list[dict]) -> list[list[dict]]:
    """Deal the common runs of two documents to as few series as possible that rise in both.

    Like cards in patience: a run goes to the series that ends closest before it in the earlier document.
    """
    ends: list[int] = []
    series: list[list[dict]] = []
    for m in sorted(matches, key=lambda m: (m["place"], m["other"], m["last"])):
        at = bisect_left(ends, m["other"]) - 1
        if at < 0:
            ends.insert(0, m["other"])
            series.insert(0, [m])
        else:
            ends[at] = m["other"]
            series[at].append(m)
    return series


def _joined(blocks: list[dict], together) -> list[dict]:
    """Join blocks, in order of place, with their predecessor where ``together`` says so; the larger one's document stays."""
    found: list[dict] = []
    for b in blocks:
        if found and together(found[-1], b):
            a = found[-1]
            most = a if a["words"] >= b["words"] else b
            end = max(a["before"] + a["words"], b["before"] + b["words"])
            found[-1] = {**most, "place": a["place"], "other": a["other"], "start": a["start"], "before": a["before"], "words": end - a["before"],
                         "last": max(a["last"], b["last"]), "stop": max(a["stop"], b["stop"])}
        else:
            found.append(b)
    return found


def blocks_of(matches: list[dict]) -> list[dict]:
    """Blocks to delete from a document, given its runs that an earlier one holds.

    A match is a run with the earliest holder, ``earlier`` and ``key``, and the
    number of its first line there, ``other``.
    """
    by_document = defaultdict(list)
    for m in matches:
        by_document[m["earlier"], m["key"]].append(m)
    common = []
    for pair in by_document.values():
        for series in align(pair):
            common += _joined(series, lambda a, b: b["place"] <= a["last"] + 1 and b["other"] - b["place"] == a["other"] - a["place"])
    found = _joined(sorted(common, key=lambda b: b["place"]), lambda a, b: b["place"] <= a["last"])
    return [{"start": b["start"], "stop": b["stop"], "words": b["words"], "earlier": None if b["earlier"] == LAST_ID else b["earlier"]} for b in found]


def common_blocks(documents: DataFrame, block_words: int = BLOCK_WORDS, end_words: int = END_WORDS) -> DataFrame:
    """``id``, ``text_hash`` and ``blocks`` of the documents that repeat passages of earlier ones.

    A block is (start, stop, words, earlier): code points from 0, stop exclusive,
    and the id of an earlier document that has it, or most of it.  Smaller ids are
    earlier; rows without an id come last, by text hash.  Rows that are equal in
    id and text are one document.
    """
    runs = stored(text_runs(documents, block_words, end_words), "line-runs")
    # The earliest holders are stored before they are joined, so that Spark can split the rows of a very common run.
    firsts = stored(runs.groupBy("hash").agg(F.min(F.struct("id", "text_hash", "place")).alias("first"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").drop("n"), "first-runs")
    matches = (runs.join(firsts, "hash").where((F.col("id") != F.col("first.id")) | (F.col("text_hash") != F.col("first.text_hash")))
               .groupBy("id", "text_hash").agg(F.collect_set(F.struct(
                   "place", "last", "start", "stop", "before", "words", F.col("first.id").alias("earlier"), F.col("first.text_hash").alias("key"),
                   F.col("first.place").alias("other"))).alias("matches")))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("words", pa.int32()), ("earlier", pa.int64())]))
        for batch in batches:
            found = pa.array([blocks_of(m.as_py()) for m in batch.column(2)], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], found], names=["id", "text_hash", "blocks"])

    return arrow_map(matches, work, f"id bigint, text_hash int, blocks {BLOCKS}")


def delete_repeats(documents: DataFrame, block_words: int = BLOCK_WORDS, end_words: int = END_WORDS) -> DataFrame:
    """``documents`` with passages of earlier documents deleted from ``text``, and the ``blocks`` that were.

    Documents have ``doc_id`` and ``text``; other columns stay as they are, but
    for one named ``blocks``.  ``blocks`` is empty where nothing was deleted; the
    text is then unchanged, null included.  A text of which no word is left
    becomes empty.
    """
    found = stored(common_blocks(documents, block_words, end_words), "common-blocks")
    blocks = found.select(F.col("id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("blocks").alias("__blocks"))
    if found.count() <= BROADCAST_DOCUMENTS:
        blocks = F.broadcast(blocks)
    # Each block goes with the break after it.
    none = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    left = F.aggregate("__blocks", none, lambda done, b: F.struct(
        F.concat(done["text"], F.substring("text", done["at"] + 1, b["start"] - done["at"])).alias("text"), (b["stop"] + 1).alias("at")),
                       lambda done: F.concat(done["text"], F.substring("text", done["at"] + 1, F.length("text"))))
    text = (F.when(F.col("__blocks").isNull(), F.col("text")).when(F.col("__left").rlike(WORD_PATTERN), F.col("__left")).otherwise(F.lit("")))
    return (documents.join(blocks, (F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST_ID)) == F.col("__id")) & (F.hash("text") == F.col("__hash")), "left")
            .withColumn("__left", F.when(F.col("__blocks").isNotNull(), left))
            .select(*[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in documents.columns if c != "blocks"],
                    F.coalesce("__blocks", F.array().cast(BLOCKS)).alias("blocks")))
