"""Row preparation: seeded splits, default filling, truncation and row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import running_sums


def unit_hash(key, seed: int) -> Column:
    """A uniform number in [0, 1) from a key and a seed.

    The first 32 bits of ``md5('<seed>:<key>')``: it depends only on the key and
    the seed, never on partitioning, file splits or row order.
    """
    text = F.concat(F.lit(f"{seed}:"), F.col(key).cast("string") if isinstance(key, str) else key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / 4294967296.0


def seeded_split(df: DataFrame, key: str, test_fraction: float = 0.2, seed: int = 42,
                 name: str = "split") -> DataFrame:
    """Tag each row 'train' or 'test'; a row is test with probability ``test_fraction``."""
    return df.withColumn(name, F.when(unit_hash(key, seed) < test_fraction, "test").otherwise("train"))


def fold_of(key: str, folds: int, seed: int) -> Column:
    """A fold number in 0..folds-1 from the key and a seed, stable under repartitioning."""
    return F.floor(unit_hash(key, seed) * folds).cast("int")


def fill_missing(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace null (and NaN in floating columns) with a constant per column."""
    out = df
    for c, value in defaults.items():
        col = F.col(c)
        missing = col.isNull() | F.isnan(col) if dict(df.dtypes)[c] in ("double", "float") else col.isNull()
        out = out.withColumn(c, F.when(missing, F.lit(value).cast(dict(df.dtypes)[c])).otherwise(col))
    return out


def truncate_to_int(c: str) -> Column:
    """Truncate toward zero to an int; null and NaN give null (3.99 -> 3, only 4.0 -> 4)."""
    col = F.col(c)
    return F.when(col.isNull() | F.isnan(col), F.lit(None).cast("int")).otherwise(col.try_cast("int"))


def copies_row_key(df: DataFrame, order_col: str, name: str = "row_key",
                   chunk: int = 100_000) -> DataFrame:
    """Dense 0-based position of every row when rows are ordered by ``order_col``.

    Rows sharing ``order_col`` must be exact copies; they take consecutive keys.
    Copies are collapsed to one row with a multiplicity before anything is
    shuffled, the start of each key comes from a running sum in range buckets,
    and the copies are re-expanded in chunks so that a key holding a large
    share of the table is spread over many tasks.
    """
    cols = df.columns
    others = [c for c in cols if c != order_col]
    collapsed = df.groupBy(order_col).agg(
        F.count(F.lit(1)).alias("__m"), F.first(F.struct(*others) if others else F.lit(None)).alias("__row"))
    starts = running_sums(collapsed, [order_col], ["__m"]).withColumn("__start", F.col("__m_cum") - F.col("__m"))
    chunks = starts.select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("__m") - 1) / chunk)))
                           .alias("__chunk"))
    lo = F.col("__start") + F.col("__chunk") * chunk
    hi = F.least(lo + chunk, F.col("__start") + F.col("__m")) - 1
    spread = chunks.repartition("__chunk", order_col) if chunk else chunks
    expanded = spread.select(order_col, "__row", F.explode(F.sequence(lo, hi)).alias(name))
    return expanded.select(F.col(name).cast("bigint").alias(name), order_col,
                           *[F.col(f"__row.{c}").alias(c) for c in cols if c != order_col])
