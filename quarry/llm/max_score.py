"""Exact top-k search by inner product with MaxScore.

Every vector component is a term with a weight, and a shard keeps each term's
weights together as its postings.  From the largest and smallest weight of a
term in the shard follows how much the term can add to a query's score.  Terms
that together cannot lift a row into the top k are non-essential: the others
are added up for all rows first, and the non-essential ones, largest bound
first, only for rows that can still compete.  Each shard's best rows are then
merged.  Nothing is approximated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.shipping import ship_package

SHARD_ROWS = 8192
QUERY_ROWS = 4096
#: Non-essential terms are probed this many at a time.
PROBE_TERMS = 8
HITS = "query_id bigint, vec_id bigint, score bigint"


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """A row per vector; components that a shorter vector lacks are 0."""
    sizes = np.array([len(v) for chunk in vectors.chunks for v in chunk] or [0])
    flat = np.concatenate([chunk.flatten().to_numpy(zero_copy_only=False) for chunk in vectors.chunks] or [np.zeros(0, np.int64)])
    if (sizes == sizes[0]).all():
        return flat.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 0), np.int64)
    out = np.zeros((len(sizes), sizes.max()), np.int64)
    out[np.arange(sizes.max()) < sizes[:, None]] = flat
    return out


class Shard:
    """Postings of some rows, and the k best of them for a query."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        self.postings = np.ascontiguousarray(vectors[order].T)
        self.low, self.high = self.postings.min(axis=1), self.postings.max(axis=1)

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows other than the query's own, ties to smaller ids."""
        rows = np.flatnonzero(self.ids != query_id)
        if len(rows) > k:
            most, least = np.maximum(query * self.low, query * self.high), np.minimum(query * self.low, query * self.high)
            terms = np.argsort(-(most - least), kind="stable")
            # What the terms from the n-th on can add at most and at least.
            above = np.append(np.cumsum(most[terms][::-1])[::-1], 0)
            below = np.append(np.cumsum(least[terms][::-1])[::-1], 0)
            # A first bound for the k-th best score: the best k of a few rows, scored in full.
            some = rows[:: max(1, len(rows) // 64)]
            bound = np.partition(query @ self.postings[:, some], -k)[-k] if len(some) >= k else below[0]
            # Essential terms: without them a row's score stays under the bound even at best.
            essential = max(1, int(np.searchsorted(-(above - below), -(bound - below[0]), side="right")))
            score = (query[terms[:essential]] @ self.postings[terms[:essential]])[rows]
            for n in range(essential, len(terms) + PROBE_TERMS, PROBE_TERMS):
                n = min(n, len(terms))
                bound = max(bound, np.partition(score, -k)[-k] + below[n])
                alive = score + above[n] >= bound
                rows, score = rows[alive], score[alive]
                if n == len(terms):
                    break
                part = terms[n : n + PROBE_TERMS]
                score = score + query[part] @ self.postings[np.ix_(part, rows)]
        else:
            score = query @ self.postings[:, rows]
        best = np.argsort(-score, kind="stable")[:k]  # rows are in order of id
        return self.ids[rows[best]], score[best]


def _search(candidates: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    found: list[tuple[np.ndarray, ...]] = []
    if len(candidates) and len(queries):
        rows, wanted = _matrix(candidates.column("vector")), _matrix(queries.column("vector"))
        width = min(rows.shape[1], wanted.shape[1])  # missing components are 0 and add nothing
        rows, wanted = rows[:, :width], wanted[:, :width]
        if width == 0:
            rows, wanted = np.zeros((len(rows), 1), np.int64), np.zeros((len(wanted), 1), np.int64)
        # Doubles hold these whole numbers exactly and multiply faster.
        if float(np.abs(rows).max()) * float(np.abs(wanted).max()) * max(width, 1) < 2**52:
            rows, wanted = rows.astype(np.float64), wanted.astype(np.float64)
        shard = Shard(candidates.column("id").to_numpy(), rows)
        for query_id, query in zip(queries.column("id").to_numpy(), wanted):
            ids, scores = shard.top(query_id, query, k)
            found.append((np.full(len(ids), query_id), ids, scores.astype(np.int64)))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table(columns, names=["query_id", "vec_id", "score"])


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    Both tables have ``id`` and ``vector``, an array of whole numbers whose
    products add up to less than 2^63.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; fewer rows where there are fewer candidates.  A
    candidate with the query's id is left out, and ties go to smaller ids.  Rows
    with a null id, a null vector or a null component take no part; components
    that a shorter vector lacks count as 0.  A query id given more than once is
    searched once, with its largest vector; repeated candidates each count.

    Candidates are dealt over shards and queries over blocks; each pair is one
    piece of work of bounded size.
    """
    ship_package()
    fit = "id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"
    vector = F.col("vector").cast("array<bigint>").alias("vector")
    rows = candidates.where(fit).select("id", vector)
    asked = queries.where(fit).select("id", vector).groupBy("id").agg(F.max("vector").alias("vector"))
    shards, blocks = max(1, -(-rows.count() // SHARD_ROWS)), max(1, -(-asked.count() // QUERY_ROWS))

    def one_of(n: int):
        return F.pmod(F.xxhash64("id", "vector"), F.lit(n))

    def each_of(n: int):
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))

    dealt = rows.select("id", "vector", one_of(shards).alias("shard"), each_of(blocks).alias("block"))
    spread = asked.select("id", "vector", one_of(blocks).alias("block"), each_of(shards).alias("shard"))
    hits = (dealt.groupBy("shard", "block").cogroup(spread.groupBy("shard", "block"))
            .applyInArrow(lambda left, right: _search(left, right, k), HITS))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled_vectors(table: DataFrame, id_column: str, vector_column: str, scale: int = 256) -> DataFrame:
    """``id`` and ``vector`` with each component times ``scale``, rounded down.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (table.where(F.col(vector_column).isNotNull() & finite)
            .select(F.col(id_column).alias("id"), F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale)).alias("vector")))
