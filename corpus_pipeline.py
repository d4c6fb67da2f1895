"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns a table
with the same columns; the last returns the packed sequences' pieces.  ``run``
stores every stage's result as Parquet in the shared work folder and goes on
from there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import line_dedup, mixing, packing, quality, simhash
from quarry.llm.common import WORD_PATTERN, stored, with_word_counts
from quarry.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")
    kept = quality.judge(docs.select(others, "lang", "text"), keep_text=True).where("kept")
    return kept.select("row.*", "text").select(*[F.col(f"`{c}`") for c in docs.columns])


def line_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages that earlier documents have; documents of which nothing is left go."""
    found = line_dedup.delete_repeats(docs)
    return found.where((F.size("blocks") == 0) | F.col("text").rlike(WORD_PATTERN)).drop("blocks")


def near_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that sources have their target weights; some are taken twice, some not at all."""
    return mixing.mix(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack them into training sequences; ``tokens`` holds each piece's ids."""
    return packing.pack_documents(docs.select("doc_id", "text"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_deduplication),
    ("SimHash near-dedup", near_deduplication),
    ("mixing sources to target weights", source_mixing),
    ("best-fit packing", sequence_packing),
]


def results(spark: SparkSession, sf_dir: str, stages: list = STAGES) -> Iterator[tuple[str, DataFrame]]:
    """The ``documents`` table and what each stage makes of it, stored before the next one starts."""
    docs = read_table(spark, sf_dir, "documents")
    yield "documents", docs
    for name, stage in stages:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
        yield name, docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    for _, docs in results(spark, sf_dir):
        pass
    return docs


def stage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents and words that each stage leaves, per language and source, and the share of the words it was given.

    Stage 0 is the input.  Packing, the last stage, keeps every token and is left out.
    """
    counts = [with_word_counts(docs.select("lang", "source", "text")).groupBy("lang", "source").agg(F.count(F.lit(1)).alias("documents"), F.sum("words").alias("words"))
              .select(F.lit(k).alias("stage"), F.lit(name).alias("name"), "*") for k, (name, docs) in enumerate(results(spark, sf_dir, STAGES[:-1]))]
    every = stored(reduce(DataFrame.unionByName, counts), "stage-report")
    before = every.select((F.col("stage") + 1).alias("stage"), F.col("lang").alias("__lang"), F.col("source").alias("__source"), F.col("words").alias("given"))
    same = (every["stage"] == before["stage"]) & every["lang"].eqNullSafe(F.col("__lang")) & every["source"].eqNullSafe(F.col("__source"))
    return every.join(before, same, "left").select(every["stage"], "name", "lang", "source", "documents", "words", F.try_divide("words", "given").alias("kept_share"))
