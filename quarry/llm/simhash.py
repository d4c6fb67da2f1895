"""Near-duplicate documents by SimHash, compared around the anchors of a covering code.

Two fingerprints that differ in few bits differ in even fewer within some slice
of their bits.  In each slice, the words of a covering code are anchors: every
value lies within the code's radius of one.  A fingerprint has its home at its
nearest anchor and is copied to every anchor within radius plus threshold, so
the home anchor of either of two near fingerprints holds both.  Only what shares
an anchor is compared, on all bits; an anchor with very many fingerprints, such
as those of one large family of near copies, is compared in blocks by several tasks.

Equal fingerprints are one node, and each task reports a spanning forest of
the links it finds rather than all of them, so a group of copies costs no more
rows than it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.common import arrow_map, stored, utf8

SHINGLE_WORDS = 4
MOST_BITS = 4
SEED = 42
#: Width of the slices; the lowest 15 bits of each use a Hamming code, the others stand for themselves.
SLICES = (21, 21, 22)
CODE_BITS, CODE_RADIUS = 15, 1
PAIRS_AT_ONCE = 2_000_000
#: An anchor with more fingerprints than this is compared in blocks, each pair of blocks in a place of its own.
MOST_AT_PLACE = 1 << 17
#: Places hold the anchor in their lowest bits and the pair of blocks above.
ANCHOR_BITS = 34


# ---- fingerprints ------------------------------------------------------------------------------

def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash over all word shingles, repeats included, A-Z in lower case; 0 without words."""
    from xxhash import xxh64_digest

    found = utf8(text).lower().split()  # bytes: ASCII letters and white space only
    if not found:
        return 0
    if len(found) <= words:
        shingles = [b" ".join(found)]
    else:
        shingles = map(b" ".join, zip(*(found[k:] for k in range(words))))
    hashes = np.frombuffer(b"".join(map(xxh64_digest, shingles, repeat(SEED))), np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(hashes[k : k + 65_536], axis=1).sum(axis=0, dtype=np.int64) for k in range(0, len(hashes), 65_536))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, words: int = SHINGLE_WORDS, text: str = "text") -> DataFrame:
    """The other columns of ``documents`` and ``fingerprint``, a signed 64-bit number."""
    kept = [f for f in documents.schema.fields if f.name not in (text, "fingerprint")]
    names = [f.name for f in kept]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(t.as_py(), words) for t in batch.column(len(names))], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], names=[*names, "fingerprint"])

    return arrow_map(documents.select(*[F.col(f"`{n}`") for n in names], text), work,
                     T.StructType([*kept, T.StructField("fingerprint", T.LongType())]))


def as_hex(number: Column) -> Column:
    return F.lower(F.lpad(F.hex(number), 16, "0"))


# ---- anchors -----------------------------------------------------------------------------------

def _syndrome(values: np.ndarray) -> np.ndarray:
    """0 for a word of the Hamming code; else the number of the bit (from 1) that leads to one."""
    out = np.zeros_like(values)
    for bit in range(CODE_BITS):
        out ^= (values >> bit & 1) * (bit + 1)
    return out


def _flips(free: int, most: int) -> list[list[int]]:
    """For each syndrome, the changes of up to ``most`` bits that lead to an anchor."""
    by_syndrome: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    for count in range(most + 1):
        for bits in combinations(range(CODE_BITS + free), count):
            mask = sum(1 << b for b in bits)
            by_syndrome[int(_syndrome(np.array([mask & (1 << CODE_BITS) - 1]))[0])].append(mask)
    return by_syndrome


def anchors(prints: np.ndarray, most_bits: int = MOST_BITS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, fingerprint, is home) for every anchor that each fingerprint goes to."""
    bits, near = prints.view(np.uint64), most_bits // len(SLICES)
    found, at = [], 0
    for number, width in enumerate(SLICES):
        part = (bits >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64)
        at += width
        syndrome = _syndrome(part & (1 << CODE_BITS) - 1)
        home = part ^ np.where(syndrome > 0, 1 << np.maximum(syndrome - 1, 0), 0)
        for value, masks in enumerate(_flips(width - CODE_BITS, CODE_RADIUS + near)):
            rows = np.flatnonzero(syndrome == value)
            goes = (part[rows, None] ^ np.array(masks)).ravel()
            found.append((goes | number << 32, np.repeat(prints[rows], len(masks)), goes == np.repeat(home[rows], len(masks))))
    return tuple(np.concatenate(c) for c in zip(*found))


# ---- comparing ---------------------------------------------------------------------------------

def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smallest node of its component) that connect what the given links connect."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for end in (a, b, root[a], root[b]):
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _compare(anchor: np.ndarray, prints: np.ndarray, home: np.ndarray, most_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between homes and larger fingerprints at the same anchor; rows are sorted by anchor."""
    bits = prints.view(np.uint64)
    starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    sizes = np.diff(np.append(starts, len(anchor)))
    group = np.repeat(np.arange(len(starts)), sizes)
    rows = np.flatnonzero(home & (sizes[group] > 1))
    ends = np.cumsum(sizes[group[rows]])
    at = 0
    while at < len(rows):
        done = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, side="right")))
        one, count = rows[at:upto], sizes[group[rows[at:upto]]]
        first = np.repeat(starts[group[one]] - np.append(0, np.cumsum(count)[:-1]), count)
        x, y = np.repeat(one, count), first + np.arange(count.sum())
        near = (bits[x] < bits[y]) & (np.bitwise_count(bits[x] ^ bits[y]) <= most_bits)
        yield prints[x[near]], prints[y[near]]
        at = upto


def _whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of sorted batches, cut so that no anchor is split."""
    held = None
    for batch in batches:
        if batch.num_rows:
            now = [batch.column(c).to_numpy(zero_copy_only=False) for c in range(3)]
            held = now if held is None else [np.concatenate(c) for c in zip(held, now)]
            last = int(np.searchsorted(held[0], held[0][-1]))  # this anchor may go on in the next batch
            if last:
                yield [c[:last] for c in held]
                held = [c[last:] for c in held]
    if held is not None:
        yield held


def crowded_anchors(prints: DataFrame, most_bits: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors with more than ``most`` fingerprints, sorted, and the number of blocks that each is cut into.

    The code has about half a million anchors, so the lists are small however many fingerprints there are.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 10_000):
                found = np.unique(anchors(batch.column(0).slice(at, 10_000).to_numpy(), most_bits)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["anchor", "n"])

    counts = arrow_map(prints.select("fingerprint"), count, "anchor bigint, n bigint").groupBy("anchor").agg(F.sum("n").alias("n"))
    found = sorted(counts.where(F.col("n") > most).select("anchor", F.ceil(F.col("n") / most)).collect())
    return tuple(np.array(found, np.int64).reshape(-1, 2).T)


def in_blocks(anchor: np.ndarray, prints: np.ndarray, home: np.ndarray, crowded: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, fingerprint, is home): each fingerprint of a crowded anchor goes to all places where its block meets another.

    In the place of blocks i and j, the homes of block i meet all fingerprints of block j.
    """
    at = np.minimum(np.searchsorted(crowded, anchor), max(len(crowded) - 1, 0))
    split = crowded[at] == anchor if len(crowded) else np.zeros(len(anchor), bool)
    if not split.any():
        return anchor, prints, home
    one, own, is_home, k = anchor[split], prints[split], home[split], blocks[at[split]]
    # A multiplicative hash; near fingerprints spread over the blocks.
    block = ((own.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % k.astype(np.uint64)).astype(np.int64)
    row = np.repeat(np.arange(len(one)), k)
    other = np.arange(len(row)) - np.repeat(np.cumsum(k) - k, k)
    as_home = is_home[row]
    first = np.flatnonzero(as_home)  # homes of this block, met by every block
    second = np.flatnonzero(~as_home | (other != block[row]))  # met by the homes of every block
    pair = np.concatenate([(block[row] * k[row] + other)[first], (other * k[row] + block[row])[second]])
    rows = np.concatenate([row[first], row[second]])
    return (np.concatenate([anchor[~split], one[rows] | pair << ANCHOR_BITS]), np.concatenate([prints[~split], own[rows]]),
            np.concatenate([home[~split], np.arange(len(rows)) < len(first)]))


def links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect all of the distinct ``fingerprint`` values that differ in up to ``most_bits`` bits."""
    crowded, blocks = crowded_anchors(prints, most_bits, MOST_AT_PLACE)

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 10_000):
                found = in_blocks(*anchors(batch.column(0).slice(at, 10_000).to_numpy(), most_bits), crowded, blocks)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["place", "fingerprint", "home"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for rows in _whole_anchors(batches):
            for pair in _compare(*rows, most_bits):
                found.append(pair)
                size += len(pair[0])
                if size > PAIRS_AT_ONCE:
                    found, size = [forest(*(np.concatenate(c) for c in zip(*found)))], 0
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in forest(*(np.concatenate(c) for c in zip(*found)))], names=["a", "b"])

    copies = arrow_map(prints.select("fingerprint"), copy, "place bigint, fingerprint bigint, home boolean")
    return arrow_map(copies.repartition("place").sortWithinPartitions("place"), compare, "a bigint, b bigint")


def components(edges: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node that a link (``a``, ``b``) touches; ``root`` is its component's smallest node.

    Alternates two steps until no link changes: nodes hand their larger
    neighbours to their smallest one, then their smaller neighbours.  Each step
    is an aggregation and a join, so a node with very many links is spread over
    tasks.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = stored(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a <> b").distinct())
        edges = stored(small, "links")
        new = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` of every row of ``documents``.

    Documents whose fingerprints differ in up to ``most_bits`` bits are linked;
    ``component_id`` is the smallest id that links lead to, the document's own
    included.  Null and empty texts have fingerprint 0 and are linked like any
    others.  Repeated rows each get their row.  A null id counts only where a
    whole component has no other.
    """
    prints = stored(fingerprints(documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text"), words), "fingerprints")
    firsts = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = components(links(firsts, most_bits))
    linked = firsts.join(roots, F.col("fingerprint") == F.col("node")).select("fingerprint", "first", "root")
    smallest = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    of = linked.join(smallest, "root").select("fingerprint", "component_id")
    labels = firsts.join(of, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "first").alias("component_id"))
    return prints.join(labels, "fingerprint")


def keep_one(documents: DataFrame, words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """The rows of ``documents`` without near-duplicates: of each component, the row with the smallest id stays.

    Columns stay as they are.  Of rows that share the smallest id, or have no
    id, one with the smallest text hash stays.
    """
    found = near_duplicates(documents, words, most_bits)
    group = F.coalesce(F.col("component_id").cast("string"), F.concat(F.lit("none "), "fingerprint"))
    stay = stored(found.groupBy(group).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("stay"))
                  .select(F.col("stay.doc_id").alias("__id"), F.col("stay.text_hash").alias("__hash")), "kept-documents")
    same = documents.select("*", F.xxhash64("text").alias("__text")).join(
        stay, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__text") == F.col("__hash")), "left_semi")
    kept = found.join(stay, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("text_hash") == F.col("__hash")), "left_semi")
    if kept.count() > stay.count():  # repeated rows
        same = same.dropDuplicates(["doc_id", "__text"])
    return same.drop("__text")
