"""Global order without a single-partition window.

A window with no ``partitionBy`` sends every row to one task.  Instead, rows
are range-partitioned and sorted by the full sort key, and this layout is
stored once.  Every partition then numbers (or sums) its own rows, and a table
with one row per partition supplies what lies before each.  Rows that are
equal in the whole key share a partition; a common value of only the leading
column is spread over several.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

PART, AT = "__part", "__at"
#: Within a partition, ``monotonically_increasing_id`` counts from here.
FIRST_AT = 33


def laid_out(df: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """Rows in global order of ``keys``: ``__part`` and, within it, ``__at`` from 0.

    Stored, because range bounds come from a sample and would differ if a lost
    partition were computed again.
    """
    ascending = [F.col(k).asc_nulls_first() for k in keys]
    ranged = df.repartitionByRange(partitions, *ascending) if partitions else df.repartitionByRange(*ascending)
    number = F.monotonically_increasing_id()
    return materialize(ranged.sortWithinPartitions(*ascending).select(
        "*", F.shiftright(number, FIRST_AT).cast("int").alias(PART), number.bitwiseAND(F.lit((1 << FIRST_AT) - 1)).alias(AT)))


def _before(rows: DataFrame, groups: list[str], totals: list) -> DataFrame:
    """Per group and partition, an aggregate over the group's earlier partitions.

    ``totals`` holds (name, aggregate function, column).  One row per partition
    that a group has rows in.
    """
    earlier = Window.partitionBy(*groups or [F.lit(1)]).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.groupBy(*groups, PART).agg(*[f(c).alias(name) for name, f, c in totals])
            .select(*groups, PART, *[f(name).over(earlier).alias(name) for name, f, _ in totals]))


def sequence_numbers(df: DataFrame, order_cols: list[str], name: str = "seq", start: int = 1,
                     partitions: int | None = None) -> DataFrame:
    """Number rows densely ``start, start+1, ...`` in the order of ``order_cols``, nulls first.

    The order columns should identify a row; rows that they don't tell apart
    are numbered in an arbitrary order.
    """
    rows = laid_out(df, order_cols, partitions)
    sizes = rows.groupBy(PART).agg(F.count(F.lit(1)).alias("__size"))
    earlier = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the layout.
    offsets = sizes.select(PART, F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__offset"))
    return (rows.join(F.broadcast(offsets), PART)
            .withColumn(name, (F.col("__offset") + F.col(AT) + start).cast("bigint")).drop(PART, AT, "__offset"))


def running_sums(df: DataFrame, order_cols: list[str], value_cols: list[str], suffix: str = "_cum",
                 group_cols: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Add inclusive running sums of ``value_cols`` in the order of ``order_cols``.

    With ``group_cols`` (never null) the sums restart in each group; a large
    group is spread over partitions like everything else.
    """
    groups = group_cols or []
    rows = laid_out(df, [*groups, *order_cols], partitions)
    offsets = _before(rows, groups, [(f"__off_{c}", F.sum, c) for c in value_cols])
    within = Window.partitionBy(*groups, PART).orderBy(AT).rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.select("*", *[F.sum(c).over(within).alias(f"__sum_{c}") for c in value_cols]).join(offsets, [*groups, PART])
    return summed.select(*df.columns, *[(F.col(f"__sum_{c}") + F.coalesce(f"__off_{c}", F.lit(0))).alias(c + suffix) for c in value_cols])


def running_max_before(df: DataFrame, order_cols: list[str], value_col: str, group_cols: list[str],
                       name: str = "max_before", partitions: int | None = None) -> DataFrame:
    """The largest ``value_col`` among strictly earlier rows of the same group (null for the first)."""
    rows = laid_out(df, [*group_cols, *order_cols], partitions)
    carried = _before(rows, group_cols, [("__carried", F.max, value_col)])
    within = Window.partitionBy(*group_cols, PART).orderBy(AT).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("__own", F.max(value_col).over(within)).join(carried, [*group_cols, PART])
            .select(*df.columns, F.greatest("__own", "__carried").alias(name)))
