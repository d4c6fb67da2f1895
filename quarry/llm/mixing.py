"""Mix the sources of a corpus to target weights by taking whole documents.

Each document draws a number by hashing its id and text.  Summing words by
source and by the draw's leading bits gives a histogram per source, in which a
source's budget ends inside one cell; only that cell is refined by the draw's
next bits, until the budget ends at one draw.  A document is then taken if its
draw is below its source's threshold: a filter, without sorting documents.
A larger budget takes everything that a smaller one takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import WORD_PATTERN, stored

LEVELS = 4
LEVEL_BITS = 12


def word_count(text: Column) -> Column:
    """Words in a text; none in a null one."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def draw_of(*identity: str) -> Column:
    """The document's draw: 48 bits that depend on the values of these columns alone."""
    return F.shiftrightunsigned(F.xxhash64(*identity), 64 - LEVELS * LEVEL_BITS)


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Add ``target`` to a table with one row per ``source`` and its ``source_size``.

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times all words by weight.  No target exceeds ``most`` times its
    source's size; what that cuts off goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = sources.select("source", "source_size", (F.col("source_size") * float(most)).alias("cap"), F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1)).alias("weight"))
    # Raise a common level until the words run out: a source gets level x weight, or its cap.
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(1))
    level = (F.sum("source_size").over(everything) * float(share) - full) / rest
    return (weighted.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.col("level"))).over(everything))
            .select("source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target")))


def budget_thresholds(sized: DataFrame, **targets) -> DataFrame:
    """Per source: ``source_size``, ``target``, whole ``rounds`` of all its documents, and the
    ``threshold`` below which a draw adds one more.

    ``sized`` has ``source``, ``size`` and ``draw``, and is read once per level.
    """
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), **targets)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    # One row per source, written so that the planner knows how small it is.
    sources = stored(sources.withColumn("rounds", F.floor(ratio)), "mix-targets")
    edge = sources.select(F.col("source").alias("of"), F.lit(0).cast("bigint").alias("cell"),
                          (F.col("target") - F.col("rounds") * F.col("source_size")).alias("budget"))
    for level in range(1, LEVELS + 1):
        cell = F.shiftrightunsigned("draw", (LEVELS - level) * LEVEL_BITS)
        cells = (sized.select("source", "size", cell.alias("next"))
                 .join(edge, F.col("source").eqNullSafe(F.col("of")) & (F.shiftrightunsigned("next", LEVEL_BITS) == F.col("cell")))
                 .groupBy("of", "budget", "next").agg(F.sum("size").alias("words")))
        # At most 2^12 cells for each source.
        before = F.coalesce(F.sum("words").over(Window.partitionBy("of").orderBy("next").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))
        edge = stored(cells.withColumn("before", before)
                      .where("before <= budget AND budget < before + words")
                      .select("of", F.col("next").alias("cell"), (F.col("budget") - F.col("before")).alias("budget"), "words"), "mix-edge")
    # The document at the edge is taken if that ends nearer the target.
    edge = edge.select("of", (F.col("cell") + (F.col("words") < 2 * F.col("budget")).cast("bigint")).alias("threshold"))
    return stored(sources.join(edge, F.col("source").eqNullSafe(F.col("of")), "left")
                  .select("source", "source_size", "target", "rounds", F.coalesce("threshold", F.lit(0)).alias("threshold")), "mix-thresholds")


def take(drawn: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (how often the mix takes the row) to rows with ``source`` and ``draw``."""
    of = thresholds.withColumnRenamed("source", "__of")
    return (drawn.drop("source_size", "target", "copies").join(of, F.col("source").eqNullSafe(F.col("__of")), "left")
            .withColumn("copies", F.col("rounds") + (F.col("draw") < F.col("threshold")).cast("bigint"))
            .drop("__of", "rounds", "threshold"))


def size_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and ``draw`` of every document, stored: texts are read once."""
    return stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                   draw_of("doc_id", "text").alias("draw")), "mix-sizes")


def mix(documents: DataFrame, **targets) -> DataFrame:
    """The mix itself: each row of ``documents`` as often as it is taken, with its columns as they were.

    Documents have ``doc_id``, ``text`` and ``source``.  A null source is a
    source of its own.  Rows that are equal in id and text are taken alike.
    Texts without words cost nothing and follow their draw.  No rows give none.
    """
    thresholds = budget_thresholds(size_documents(documents), **targets)
    of = thresholds.select(*[F.col(c).alias(f"__{c}") for c in ("source", "rounds", "threshold")])
    copies = (F.col("__rounds") + (draw_of("doc_id", "text") < F.col("__threshold")).cast("bigint")).cast("int")
    return (documents.join(of, F.col("source").eqNullSafe(F.col("__source")))
            .withColumn("__copy", F.explode(F.array_repeat(F.lit(1), copies)))
            .select(*[F.col(f"`{c}`") for c in documents.columns]))
