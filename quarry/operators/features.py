"""Categorical encodings and vector features.

Frequency indexing is a ``groupBy`` count plus a window over each column's
distinct values.  Fitted encoders (indexers, one-hot, assembler, scalers) are
MLlib stages, so a fitted pipeline can be stored and reloaded for scoring.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import running_sums
from quarry.operators.profile import frequency_ranks, long_form
from quarry.session import materialize


def frequency_index(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column and non-null value: count and idx (0 = most frequent, ties by code point).

    This is the ordering MLlib's ``StringIndexer`` uses with
    ``stringOrderType='frequencyDesc'``; a value not listed (or null) encodes
    as k, the number of listed values.
    """
    counted = materialize(long_form(df, columns).where(F.col("value").isNotNull())
                          .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))
    ranked = frequency_ranks(counted)
    return ranked.select("column_name", "value", "count", (F.col("rank") - 1).alias("idx"))


def sorted_vocabulary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: distinct non-null values with code = position in code-point order."""
    values = long_form(df, columns).where(F.col("value").isNotNull()).distinct().withColumn("__one", F.lit(1))
    coded = running_sums(values, ["value"], ["__one"], group_cols=["column_name"])
    return coded.select("column_name", "value", (F.col("__one_cum") - 1).cast("int").alias("code"))


def new_vocabulary_entries(known: DataFrame, seen: DataFrame) -> DataFrame:
    """Entries for values that a vocabulary lacks, so that it can grow while every known value keeps its code.

    ``known`` has column_name, value, code; ``seen`` has column_name, value and the
    day that first brought the value, ``since``, one row each.  New values take the
    column's next codes, earlier days first, then in code-point order.
    """
    new = seen.join(known.select("column_name", "value"), ["column_name", "value"], "left_anti").select(
        "column_name", "value", "since", F.lit(1).alias("__one"))
    ranked = running_sums(new, ["since", "value"], ["__one"], group_cols=["column_name"])
    last = known.groupBy("column_name").agg(F.max("code").alias("__last"))
    return ranked.join(last, "column_name", "left").select(
        "column_name", "value", (F.coalesce("__last", F.lit(-1)) + F.col("__one_cum")).cast("int").alias("code"), "since")


def one_hot_stages(columns: list[str], suffix: str = "_vec") -> list:
    """Index by frequency and one-hot encode: one slot per known value, unknown or null -> zeros."""
    idx_cols = [f"{c}__idx" for c in columns]
    return [
        StringIndexer(inputCols=columns, outputCols=idx_cols, handleInvalid="keep",
                      stringOrderType="frequencyDesc"),
        # The indexer's extra "unknown" index is the last category, so dropping
        # the last slot leaves one slot per known value and unknowns all zeros.
        OneHotEncoder(inputCols=idx_cols, outputCols=[c + suffix for c in columns], dropLast=True,
                      handleInvalid="error"),
    ]


def feature_stages(categorical: list[str], numeric: list[str], output: str = "features",
                   scale: str | None = None, binary: list[str] | None = None) -> list:
    """One-hot the categoricals, then assemble one-hot, numeric and binary columns in that order.

    ``scale``: None, ``'unit_variance'`` (divide by sample std, no centring) or
    ``'standardize'`` (centre and divide).
    """
    stages = one_hot_stages(categorical)
    inputs = [c + "_vec" for c in categorical] + list(numeric) + list(binary or [])
    raw = output if scale is None else output + "__raw"
    stages.append(VectorAssembler(inputCols=inputs, outputCol=raw, handleInvalid="error"))
    if scale == "unit_variance":
        stages.append(StandardScaler(inputCol=raw, outputCol=output, withMean=False, withStd=True))
    elif scale == "standardize":
        stages.append(StandardScaler(inputCol=raw, outputCol=output, withMean=True, withStd=True))
    return stages


def fit_features(df: DataFrame, stages: list):
    return Pipeline(stages=stages).fit(df)


def as_array(col: str):
    """A vector column as a dense array<double>."""
    return vector_to_array(F.col(col), "float64")
