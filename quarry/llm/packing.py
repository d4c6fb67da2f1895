"""Pack tokenised documents into sequences of a fixed length.

Pattern packing: a sequence's make-up is a pattern, a few document lengths
that add up to the full length.  The lengths of all pieces form a histogram,
which has at most as many cells as a sequence has tokens whatever the corpus
size.  Non-negative least squares finds how often to repeat each pattern so
that the patterns use up the histogram; the counts are rounded down, and what
they leave over is packed best fit first, longest pieces first, again on the
histogram.  Spark then numbers the pieces of each length and looks up each
one's place.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.common import arrow_map, stored
from quarry.llm.tokens import TextEncoder, read_tokenizer

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
#: Pieces of one length that a task numbers; longer runs are split.
ROWS_PER_RUN = 500_000
PLAN = "length bigint, first_rank bigint, next_rank bigint, per_sequence bigint, first_sequence bigint, first_offset bigint"


# ---- pieces ----------------------------------------------------------------------------------

def token_pieces(documents: DataFrame, tokenizer: str | None = None, text: str = "text",
                 limit: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Encode whole texts and cut those of over ``limit`` tokens.

    Returns the other columns of ``documents`` and, per piece, ``piece`` (from
    0), ``start`` (the document's tokens before it), ``length`` and ``tokens``
    (little-endian unsigned 32-bit ids).  Each document ends with ``end_id``; a
    null or empty text has that token alone.  All pieces but a cut document's
    first are full.  Repeated rows are encoded each on its own.  Input columns
    named like an output column are left out.
    """
    own = {"piece", "start", "length", "tokens"}
    kept = [f for f in documents.schema.fields if f.name != text and f.name not in own]
    schema = T.StructType([*kept, T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
                           T.StructField("length", T.LongType()), T.StructField("tokens", T.BinaryType())])
    names = [f.name for f in kept]
    definition = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = TextEncoder(definition.value), np.array([end_id], "<u4").tobytes()
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                row, piece, start, tokens = [], [], [], []
                for k, value in enumerate(batch.column(len(names))):
                    ids = encoder.encode(value.as_py() or "") + end
                    count = len(ids) // 4
                    cuts = [0, *range(count % limit or limit, count, limit), count]
                    for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        row.append(k)
                        piece.append(n)
                        start.append(a)
                        tokens.append(ids[4 * a : 4 * b])
                rows = pa.array(row, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).take(rows) for i in range(len(names))), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array([len(t) // 4 for t in tokens], pa.int64()),
                     pa.array(tokens, pa.binary())], names=[*names, "piece", "start", "length", "tokens"])

    return arrow_map(documents.select(*[F.col(f"`{n}`") for n in names], text), encode, schema)


# ---- the plan, on the histogram of lengths -----------------------------------------------------

def patterns(limit: int) -> np.ndarray:
    """Patterns that fill a sequence: ``k`` pieces of one length and one or two that fill the rest.

    Rows are (k, a, b, c) with ``k * a + b + c == limit``; ``c`` may be 0.
    """
    found = []
    for k in range(1, 9):
        a = np.arange(1, limit // k + 1)
        rest = limit - k * a
        for part in (0, 1 / 8, 1 / 4, 3 / 8, 1 / 2):
            c = (rest * part).astype(int)
            found.append(np.stack([np.full_like(a, k), a, rest - c, c], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def fit_counts(shapes: np.ndarray, histogram: np.ndarray, steps: int = 300) -> np.ndarray:
    """Repeat counts, none negative, whose use of lengths is closest to the histogram by least squares.

    Multiplicative updates: each step scales a count by the ratio of what the
    histogram offers its lengths to what all counts take of them now.
    """
    k, a, b, c = shapes.T
    limit = len(histogram)

    def offered(h: np.ndarray) -> np.ndarray:
        h = np.concatenate([[0.0], h[1:]])  # length 0 means no piece
        return k * h[a] + h[b] + h[c]

    def taken(x: np.ndarray) -> np.ndarray:
        return (np.bincount(a, k * x, limit) + np.bincount(b, x, limit) + np.bincount(c, x, limit))

    target = offered(histogram)
    x = target / (offered(taken(np.ones(len(shapes)))) + 1e-9)
    for _ in range(steps):
        x *= target / (offered(taken(x)) + 1e-9)
    return x


def plan_sequences(counts: dict[int, int], limit: int = SEQUENCE_TOKENS) -> list[tuple[int, list[tuple[int, int]]]]:
    """How to pack ``counts`` pieces of each length: groups of equal sequences.

    A group is (number of sequences, [(length, pieces of it in each), ...]).
    """
    left = np.zeros(limit + 1, dtype=np.int64)
    for length, count in counts.items():
        left[length] = count
    groups = [(int(left[limit]), [(limit, 1)])] if left[limit] else []
    left[limit] = 0

    shapes = patterns(limit)
    wanted = np.floor(fit_counts(shapes, left.astype(float))).astype(np.int64)
    for p in np.argsort(-wanted, kind="stable"):
        if wanted[p] < 1:
            break
        need: dict[int, int] = defaultdict(int)
        for length, times in zip(shapes[p, 1:].tolist(), (int(shapes[p, 0]), 1, 1)):
            if length:
                need[length] += times
        n = min(int(wanted[p]), *(int(left[length]) // times for length, times in need.items()))
        if n:
            groups.append((n, list(need.items())))
            for length, times in need.items():
                left[length] -= n * times
    return groups + _best_fit(left, limit)


def _best_fit(left: np.ndarray, limit: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Best fit, longest first, for many equal pieces and equal sequences at a time."""
    room: dict[int, list[tuple[int, list]]] = {}
    sizes: list[int] = []  # the free spaces that some sequence has, sorted

    def put(free: int, n: int, inside: list) -> None:
        if free not in room:
            room[free] = []
            insort(sizes, free)
        room[free].append((n, inside))

    for length in range(limit, 0, -1):
        count = int(left[length])
        while count:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                free = sizes[at]
                n, inside = room[free].pop()
                if not room[free]:
                    del room[free], sizes[at]
            else:
                free, n, inside = limit, count, []
            each = min(free // length, count)
            used = min(n, count // each)
            put(free - each * length, used, [*inside, (length, each)])
            if n > used and inside:
                put(free, n - used, inside)
            count -= used * each
    return [group for free in sizes for group in room[free]]


def place_rows(groups: list[tuple[int, list[tuple[int, int]]]]) -> list[tuple[int, ...]]:
    """The plan as rows of ``PLAN``: which ranks of a length go where."""
    rows, used, first = [], defaultdict(int), 0
    for n, inside in groups:
        offset = 0
        for length, each in inside:
            rows.append((length, used[length], used[length] + n * each, each, first, offset))
            used[length] += n * each
            offset += each * length
        first += n
    return rows


# ---- placing the pieces ------------------------------------------------------------------------

def pack(pieces: DataFrame, order: list[str], limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` from 1 to ``limit``.

    ``order`` names columns that tell pieces apart; pieces equal in all of them
    should be copies, and get places of their own.  ``pieces`` is read twice, so
    it should be a stored table.  Returns no rows for none.  The pieces of a
    common length are numbered in runs, so that no task gets all of them.
    """
    spark = pieces.sparkSession
    # At most ``limit`` rows.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    rows = place_rows(plan_sequences(counts, limit))
    runs = max(1, -(-max(counts.values(), default=1) // ROWS_PER_RUN))

    split = pieces.withColumn("__run", F.pmod(F.xxhash64(*order), F.lit(runs)))
    before = Window.partitionBy("length").orderBy("__run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (split.groupBy("length", "__run").agg(F.count(F.lit(1)).alias("__n"))
              .select("length", "__run", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start")))
    ranked = (split.withColumn("__rank", F.row_number().over(Window.partitionBy("length", "__run").orderBy(*order)) - 1)
              .join(starts, ["length", "__run"])
              .withColumn("__rank", F.col("__rank") + F.col("__start")))
    # One row per pattern and length: the number of patterns depends on ``limit`` alone.
    plan = spark.createDataFrame(rows, PLAN).withColumnRenamed("length", "__length")
    at = F.col("__rank") - F.col("first_rank")
    return (ranked.join(F.broadcast(plan), (F.col("length") == F.col("__length")) & (F.col("__rank") >= F.col("first_rank"))
                        & (F.col("__rank") < F.col("next_rank")))
            .withColumn("sequence_id", F.col("first_sequence") + F.floor(at / F.col("per_sequence")))
            .withColumn("offset", F.col("first_offset") + at % F.col("per_sequence") * F.col("length"))
            .select(*[F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")], "sequence_id", "offset"))


def pack_documents(documents: DataFrame, tokenizer: str | None = None, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode, cut and pack documents that have ``doc_id`` and ``text``; ``tokens`` holds each piece's ids.

    Places are worked out without the ids, which are then looked up by a row
    number fixed when the pieces were stored: they are shuffled once and never
    sorted.
    """
    pieces = token_pieces(documents, tokenizer, limit=limit).withColumn("ids_crc32", F.crc32("tokens"))
    pieces = stored(pieces.withColumn("__row", F.monotonically_increasing_id()), "pieces")
    placed = pack(pieces.drop("tokens", "start"), ["doc_id", "piece", "ids_crc32"], limit).select("__row", "sequence_id", "offset")
    return pieces.join(placed.hint("shuffle_hash"), "__row").drop("__row")
