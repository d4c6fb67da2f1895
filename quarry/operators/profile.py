"""Table profiling: column profile, summaries, value counts, histograms, pivots and crosstabs.

Every operator is generic over column names.  Wide statistics are computed in
one aggregation pass; per-value work goes through ``groupBy`` with map-side
partial aggregation, so a hot value is combined before it is shuffled.
Quantiles are exact without holding a column in one task: values are counted,
positions accumulated over the distinct values, and the few target positions
looked up against that table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.ordering import running_sums
from quarry.session import materialize

def _is_floating(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType))


def present(df: DataFrame, c: str) -> Column:
    """Neither null nor NaN."""
    col = F.col(c)
    return col.isNotNull() & ~F.isnan(col) if _is_floating(df, c) else col.isNotNull()


def _numeric_value(df: DataFrame, c: str) -> Column:
    """The value as a double, null when missing or NaN."""
    return F.when(present(df, c), F.col(c).cast("double"))


def long_form(df: DataFrame, columns: list[str], value_type: str = "string",
              keep: list[str] | None = None, name_col: str = "column_name",
              value_col: str = "value") -> DataFrame:
    """One row per (row, column) with the column's name and value, nulls kept."""
    keep = keep or []
    pairs = F.array(*[F.struct(F.lit(c).alias(name_col), F.col(c).cast(value_type).alias(value_col))
                      for c in columns])
    return df.select(*keep, F.inline(pairs))


def column_profile(df: DataFrame) -> DataFrame:
    """Position (1-based), name, type name and count of non-missing values of every column."""
    counts = df.agg(*[F.count(F.when(present(df, f.name), 1)).alias(f"c{i}")
                      for i, f in enumerate(df.schema.fields)])
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                              F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.col(f"c{i}").cast("bigint").alias("non_null"))
                     for i, f in enumerate(df.schema.fields)])
    return counts.select(F.inline(rows))


def value_positions(values: DataFrame, group_col: str = "column_name",
                    value_col: str = "value") -> DataFrame:
    """Count each distinct value per group and give its 0-based position range in sorted order.

    Output: group, value, n, before (values smaller than it) within the group.
    Works on distinct values, cut into range buckets within each group, so a
    column with billions of distinct values is still spread over many tasks.
    """
    counted = values.groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("n"))
    summed = running_sums(counted, [value_col], ["n"], group_cols=[group_col])
    return summed.select(group_col, value_col, "n", (F.col("n_cum") - F.col("n")).alias("before"))


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> DataFrame:
    """Interpolated quantiles: value at 0-based position p*(count-1) of the sorted values.

    Output: column_name, prob, q.  Null and NaN are ignored.
    """
    values = (long_form(df.select(*[_numeric_value(df, c).alias(c) for c in columns]), columns,
                        "double").where(F.col("value").isNotNull()))
    positions = materialize(value_positions(values))
    sizes = positions.groupBy("column_name").agg(F.sum("n").alias("count"))
    # One row per (column, prob, side): a bounded table of lookups.
    targets = (sizes.where(F.col("count") > 0)
               .select("column_name", "count", F.explode(F.array(*[F.lit(p) for p in probs])).alias("prob"))
               .withColumn("pos", F.col("prob") * (F.col("count") - 1))
               .select("column_name", "prob", "pos",
                       F.explode(F.array(F.floor("pos"), F.ceil("pos"))).alias("at")))
    hits = (positions.join(F.broadcast(targets), "column_name")
            .where((F.col("before") <= F.col("at")) & (F.col("at") < F.col("before") + F.col("n"))))
    return (hits.groupBy("column_name", "prob", "pos")
            .agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
            .select("column_name", "prob",
                    (F.col("lo") + (F.col("pos") - F.floor("pos")) * (F.col("hi") - F.col("lo"))).alias("q")))


def numeric_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of each column."""
    vals = {c: _numeric_value(df, c) for c in columns}
    wide = df.agg(*[e for c in columns for e in (
        F.count(vals[c]).alias(f"{c}__count"), F.avg(vals[c]).alias(f"{c}__mean"),
        F.stddev_samp(vals[c]).alias(f"{c}__std"), F.min(vals[c]).alias(f"{c}__min"),
        F.max(vals[c]).alias(f"{c}__max"))])
    stats = wide.select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"{c}__count").cast("bigint").alias("count"),
        F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__std").alias("std"),
        F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max")) for c in columns])))
    q = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    qw = q.groupBy("column_name").agg(*[F.max(F.when(F.col("prob") == p, F.col("q"))).alias(name)
                                        for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))])
    return (stats.join(qw, "column_name", "left")
            .select("column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"))


def frequency_ranks(counted: DataFrame, group_col: str = "column_name", value_col: str = "value",
                    count_col: str = "count") -> DataFrame:
    """Rank distinct values within each group: 1 = most frequent, ties by code point.

    rank = (values of the group with a higher count) + (position by text among
    values with the same count).  Both parts are running sums in range
    buckets, so a column with a huge number of distinct values (free text,
    where most counts are 1) is still ranked by many tasks.
    """
    per_count = counted.groupBy(group_col, count_col).agg(F.count(F.lit(1)).alias("__m"))
    higher = running_sums(per_count.withColumn("__neg", -F.col(count_col)), ["__neg"], ["__m"],
                          group_cols=[group_col])
    higher = higher.select(group_col, count_col, (F.col("__m_cum") - F.col("__m")).alias("__higher"))
    within = running_sums(counted.withColumn("__one", F.lit(1)), [value_col], ["__one"],
                          group_cols=[group_col, count_col])
    return (within.join(higher, [group_col, count_col])
            .withColumn("rank", (F.col("__higher") + F.col("__one_cum")).cast("int"))
            .drop("__one", "__one_cum", "__higher"))


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column and non-null value: count and rank (1 = most frequent, ties by code point)."""
    values = long_form(df, columns).where(F.col("value").isNotNull())
    counted = materialize(values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))
    return frequency_ranks(counted).select("column_name", "value", "count", "rank")


def categorical_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per text column: non-null count, distinct count, most frequent value (ties by code point), its count."""
    counted = (long_form(df, columns).where(F.col("value").isNotNull())
               .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    tops = counted.groupBy("column_name").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min_by(F.struct("value", "n"), F.struct((-F.col("n")).alias("k"), F.col("value").alias("v"))).alias("top"))
    all_cols = df.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))
    return (all_cols.join(tops, "column_name", "left")
            .select("column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    F.coalesce("unique", F.lit(0)).cast("bigint").alias("unique"),
                    F.col("top.value").alias("top"), F.col("top.n").cast("bigint").alias("freq")))


def histogram(df: DataFrame, columns: list[str], bins: int = 10) -> DataFrame:
    """Equal-width bins from min to max, the last bin closed; a constant column spans +-0.5.

    A column without values has empty bins with null bounds.
    """
    vals = {c: _numeric_value(df, c) for c in columns}
    bounds = df.agg(*[e for c in columns for e in (F.min(vals[c]).alias(f"{c}__lo"),
                                                   F.max(vals[c]).alias(f"{c}__hi"))])
    bounds = bounds.select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"{c}__lo").alias("lo"), F.col(f"{c}__hi").alias("hi"))
        for c in columns])))
    bounds = bounds.select(
        "column_name",
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"))
    values = (long_form(df.select(*[vals[c].alias(c) for c in columns]), columns, "double")
              .where(F.col("value").isNotNull()))
    width = (F.col("hi") - F.col("lo"))
    binned = (values.join(F.broadcast(bounds), "column_name")
              .select("column_name", F.least(F.floor((F.col("value") - F.col("lo")) * bins / width),
                                             F.lit(bins - 1)).cast("int").alias("bin"))
              .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = bounds.select("column_name", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(binned, ["column_name", "bin"], "left")
            .select("column_name", "bin",
                    (F.col("lo") + F.col("bin") * width / bins).alias("lower"),
                    (F.col("lo") + (F.col("bin") + 1) * width / bins).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def count_by(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-null value of an ordinal column, in value order."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("count")).orderBy(column))


def category_share(df: DataFrame, column: str) -> DataFrame:
    """Count and percentage of each non-null value among the non-null rows."""
    counted = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    total = counted.select(F.sum("count")).scalar()
    return counted.withColumn("percent", F.col("count") * 100.0 / total)


def count_pivot(df: DataFrame, row: str, col: str, values: list, names: list[str]) -> DataFrame:
    """Counts by (row, col) laid out with one column per listed ``col`` value; absent cells are null."""
    cells = (df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
             .groupBy(row, col).agg(F.count(F.lit(1)).alias("n")))
    pivoted = cells.groupBy(row).pivot(col, values).agg(F.first("n"))
    return pivoted.select(row, *[F.col(f"`{v}`").cast("bigint").alias(n) for v, n in zip(values, names)])


def crosstab(df: DataFrame, x: str, y: str) -> DataFrame:
    """Counts for every pair of an x value and a y value seen with non-null partners; zero cells kept."""
    both = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    cells = both.groupBy(x, y).agg(F.count(F.lit(1)).alias("n"))
    ys = cells.select(F.sort_array(F.collect_set(y))).scalar()
    grid = cells.select(x).distinct().select(x, F.explode(ys).alias(y))
    return (grid.join(cells, [x, y], "left")
            .select(x, y, F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))
