"""Align two tokenizers' views of the same texts and count which ids go together.

Both tokenizers cut a text's bytes into tokens.  Where tokens of both end at
the same byte, the text can be cut into groups; inside a group every token of
one side overlaps tokens of the other.

Diagonal run skipping finds the groups.  While both sides agree, the ends of
token ``i`` and token ``i + shift`` are equal.  Most such stretches are short, so
their first tokens are compared one by one; a longer one is jumped over by
comparing slices that double in length, then halve at the first difference.
What follows is an irregular group: it is resolved token by token up to the
next common end, and the shift changes by what one side had more.

Many texts are aligned at a time, as if they were one: texts begin and end alike
on both sides.  Their links and lists of groups are then made from whole columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.common import arrow_map, portions, stored, utf8
from quarry.llm.tokens import PieceEncoder, TextEncoder, read_pieces, read_tokenizer

#: Id pairs that every task gets a copy of: the most frequent ones, at most so many.
FREQUENT_PAIRS = 1_000_000
#: A pair of ids is one number: the first tokenizer's id times this, plus the second's.
PAIR = 1 << 32
#: Tokens of a stretch that are compared one by one before slices are.
NEAR = 32
#: Bytes of text that are aligned at a time; with more, the ends of their tokens outgrow a core's cache.
ALIGNED_BYTES = 1 << 17
ALIGNED = ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "links"]


def align_ends(ends_a: list[int], ends_b: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """Groups of two rising lists of token ends that end alike, as (a, a_end, b, b_end).

    A stretch of one-to-one groups comes as a single item; its first tokens end
    at the same byte, which those of an irregular group don't.
    """
    i = j = 0
    total = len(ends_a)
    while i < total:
        first_i, first_j, a, b = i, j, ends_a[i], ends_b[j]
        if a == b:
            near = min(i + NEAR, total)
            while i < near and ends_a[i] == ends_b[j]:
                i += 1
                j += 1
            if i == near:
                step = NEAR
                while i + step <= total and ends_a[i : i + step] == ends_b[j : j + step]:
                    i, j, step = i + step, j + step, 2 * step
                while step:
                    if i + step <= total and ends_a[i : i + step] == ends_b[j : j + step]:
                        i, j = i + step, j + step
                    step //= 2
        else:
            while a != b:
                if a < b:
                    i += 1
                    a = ends_a[i]
                else:
                    j += 1
                    b = ends_b[j]
            i, j = i + 1, j + 1
        yield first_i, i, first_j, j


def overlaps(ends_a: list[int], ends_b: list[int], group: tuple[int, int, int, int]) -> Iterator[tuple[int, int]]:
    """Pairs of token positions in an irregular group whose bytes overlap."""
    i, last_i, j, last_j = group
    while i < last_i and j < last_j:
        yield i, j
        a, b = ends_a[i], ends_b[j]
        if a <= b:
            i += 1
        if b <= a:
            j += 1


class Aligner:
    """Encodes texts with both tokenizers and aligns the tokens, many texts at a time."""

    def __init__(self, definition: str, pieces: bytes):
        self.a, self.b = TextEncoder(definition), PieceEncoder(pieces)
        self.bytes_a, self.bytes_b = (pa.array(side.token_bytes(), pa.binary()) for side in (self.a, self.b))
        self.ids = max(len(self.bytes_a), len(self.bytes_b))
        #: Every id as the list of groups has it: with each mark that can follow.
        self.names = pa.array([f"{k}{mark}" for mark in (",", "|", ";", "") for k in range(self.ids)], pa.string())

    def align(self, texts: list[bytes]) -> list[pa.Array]:
        """The columns ``ALIGNED`` of texts in UTF-8."""
        plain = [t.decode("utf-8") for t in texts]
        spaced = pa.array([b" " + t if t else t for t in texts], pa.binary())
        ids_a = pa.array([self.a.encode_plain(" " + t) if t else [] for t in plain], pa.list_(pa.int32()))
        ids_b = pa.array([self.b.encode(t) if t else [] for t in plain], pa.list_(pa.int32()))
        whole = pc.and_(pc.equal(joined(self.bytes_a.take(ids_a.values), ids_a.offsets), spaced),
                        pc.equal(joined(self.bytes_b.take(ids_b.values), ids_b.offsets), spaced)).to_numpy(zero_copy_only=False)
        return self._align(*tokens_of(ids_a, whole), *tokens_of(ids_b, whole))

    def _align(self, ids_a: np.ndarray, last_a: np.ndarray, ids_b: np.ndarray, last_b: np.ndarray) -> list[pa.Array]:
        """Align the ids of all texts as if they were one; a text's tokens end before ``last_a`` and ``last_b``."""
        ends_a, ends_b = (np.cumsum(pc.binary_length(table.take(pa.array(ids))).to_numpy(), dtype=np.int64)
                          for table, ids in ((self.bytes_a, ids_a), (self.bytes_b, ids_b)))
        list_a, list_b = ends_a.tolist(), ends_b.tolist()
        found = np.fromiter(chain.from_iterable(align_ends(list_a, list_b)), np.int64).reshape(-1, 4)
        regular = ends_a[found[:, 0]] == ends_b[found[:, 2]]
        irregular = chain.from_iterable(overlaps(list_a, list_b, group) for group in found[~regular].tolist())
        crossed = np.fromiter(chain.from_iterable(irregular), np.int64).reshape(-1, 2)

        # Stretches become their one-to-one groups; a group's tokens end before these positions.
        times = np.where(regular, found[:, 1] - found[:, 0], 1)
        left = np.repeat(np.cumsum(times), times) - np.arange(1, times.sum() + 1)
        group_a, group_b = np.repeat(found[:, 1], times) - left, np.repeat(found[:, 3], times) - left
        single = np.repeat(regular, times)
        linked_a, linked_b = np.append(group_a[single] - 1, crossed[:, 0]), np.append(group_b[single] - 1, crossed[:, 1])

        text = np.searchsorted(last_a, linked_a, "right")
        keys, links = np.unique((text * self.ids + ids_a[linked_a]) * self.ids + ids_b[linked_b], return_counts=True)
        rest, second = np.divmod(keys, self.ids)
        text_of_pair, first = np.divmod(rest, self.ids)
        offsets = pa.array(np.searchsorted(text_of_pair, np.arange(len(last_a) + 1)), pa.int32())
        n_groups = np.diff(np.searchsorted(group_a, last_a, "right"), prepend=0)
        counts = [np.diff(last_a, prepend=0), np.diff(last_b, prepend=0), n_groups, np.bincount(text, minlength=len(last_a))]
        return [*(pa.array(c, pa.int64()) for c in counts), self._listed(ids_a, last_a, group_a, ids_b, last_b, group_b),
                *(pa.ListArray.from_arrays(offsets, pa.array(v, pa.int64())) for v in (first * PAIR + second, links))]

    def _listed(self, ids_a, last_a, group_a, ids_b, last_b, group_b) -> pa.Array:
        """Each text's groups in order, as ``a1,a2|b1;a3|b2,b3``."""
        names_a, names_b = ids_a.astype(np.int64), ids_b.astype(np.int64)
        names_a[group_a - 1] += self.ids
        names_b[group_b - 1] += 2 * self.ids
        names_b[last_b[np.diff(last_b, prepend=0) > 0] - 1] += self.ids
        # A group's first tokens stand behind those of the second side's earlier groups, and the other way round.
        names = np.empty(len(ids_a) + len(ids_b), np.int64)
        size_a, size_b = np.diff(group_a, prepend=0), np.diff(group_b, prepend=0)
        names[np.arange(len(ids_a)) + np.repeat(group_b - size_b, size_a)] = names_a
        names[np.arange(len(ids_b)) + np.repeat(group_a, size_b)] = names_b
        return joined(self.names.take(pa.array(names)), pa.array(np.append(0, last_a + last_b), pa.int32()))


def joined(values: pa.Array, offsets: pa.Array) -> pa.Array:
    """Strings put together from neighbouring ``values``, each from one offset to the next."""
    return pc.binary_join(pa.ListArray.from_arrays(offsets, values), pa.scalar("", values.type))


def tokens_of(ids: pa.ListArray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen texts' ids in a row, and before which position those of every text end; the others have none."""
    sizes = np.diff(ids.offsets.to_numpy())
    return ids.values.to_numpy()[np.repeat(chosen, sizes)], np.cumsum(sizes * chosen)


def align_documents(documents: DataFrame, text: str = "text", tokenizer: str | None = None, pieces: str | None = None) -> DataFrame:
    """Align every whole text's tokens; the text's column gives way to the columns ``ALIGNED``.

    ``groups`` lists the groups in order as ``a1,a2|b1;a3|b2,b3``, ``pairs`` the
    distinct linked id pairs (first id * 2^32 + second) and ``links`` how often
    the text links each.  Null and empty texts, and texts that a tokenizer does
    not give back byte for byte, have no tokens: zeros and empty values.
    Repeated rows are aligned each on its own.  Input columns named like an
    output column are left out.
    """
    kept = [f for f in documents.schema.fields if f.name not in (text, *ALIGNED)]
    names = [f.name for f in kept]
    schema = T.StructType([*kept, *[T.StructField(n, T.LongType()) for n in ALIGNED[:4]], T.StructField("groups", T.StringType()),
                           *[T.StructField(n, T.ArrayType(T.LongType())) for n in ALIGNED[5:]]])
    models = documents.sparkSession.sparkContext.broadcast((read_tokenizer(tokenizer), read_pieces(pieces)))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*models.value)
        for batch in batches:
            at = 0
            for texts in portions((utf8(value.as_py()) for value in batch.column(len(names))), ALIGNED_BYTES):
                kept_columns = batch.slice(at, len(texts)).columns[: len(names)]
                yield pa.RecordBatch.from_arrays([*kept_columns, *aligner.align(texts)], names=[*names, *ALIGNED])
                at += len(texts)

    return arrow_map(documents.select(*[F.col(f"`{n}`") for n in names], text), align, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links of the whole corpus hold each id pair, and whether no other pair with its second id has more.

    Returns ``pair``, ``n`` and ``best``; ties are all best.
    """
    linked = aligned.select(F.inline(F.arrays_zip("pairs", "links")))
    counted = stored(linked.groupBy(F.col("pairs").alias("pair")).agg(F.sum("links").alias("n")), "pair-counts")
    second = F.col("pair") % PAIR
    most = counted.groupBy(second.alias("second")).agg(F.max("n").alias("most"))
    return counted.join(most, second == F.col("second")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame, counts: DataFrame, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """Add to aligned texts how well their links agree with the whole corpus.

    ``n_best``: links whose pair is the best of its second id; ``count_sum``: the
    pairs' corpus counts, added up over the links.  ``aligned`` and ``counts``
    must be stored tables, since they are read more than once.  Pairs from some
    count on, of which there are at most ``frequent``, are looked up in a copy
    that every task gets; the rare ones, which no task can have many of, by a
    shuffled join.  Column ``row`` must tell the rows apart.
    """
    sizes = {r["power"]: r["pairs"] for r in counts.groupBy(F.floor(F.log2("n")).alias("power")).agg(F.count(F.lit(1)).alias("pairs")).collect()}
    power, held = max(sizes, default=0) + 1, 0
    while power > 0 and held + sizes.get(power - 1, 0) <= frequent:
        power -= 1
        held += sizes.get(power, 0)
    linked = aligned.select("row", F.inline(F.arrays_zip("pairs", "links"))).withColumnRenamed("pairs", "pair")
    known = counts.where(F.col("n") >= 2**power)
    looked_up = linked.join(F.broadcast(known), "pair", "left" if power else "inner")
    totals = [F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("n")).alias("count_sum")]
    scores = looked_up.groupBy("row").agg(*totals)
    if power:
        rare = linked.join(F.broadcast(known), "pair", "left_anti").join(counts.where(F.col("n") < 2**power), "pair")
        scores = (scores.unionByName(rare.groupBy("row").agg(*totals))
                  .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return aligned.drop("pairs", "links").join(scores, "row", "left").fillna(0, ["n_best", "count_sum"]).drop("row")
