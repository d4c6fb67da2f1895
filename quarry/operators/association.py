"""Association statistics between columns: chi-square, Cramer's V, Spearman and Kendall tau-b.

All of them start from cell counts, ``groupBy`` over (pair of columns, x, y)
with map-side partial aggregation, so a hot value is combined before the
shuffle and the later steps touch distinct cells, never raw rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import AT, PART, laid_out, running_sums, sequence_numbers
from quarry.operators.profile import present
from quarry.session import materialize
from quarry.shipping import ship_package

#: Kendall's tau compares up to so many distinct value pairs of two columns with each other.
KENDALL_CELLS = 20_000


def contingency_cells(df: DataFrame, columns: list[str], label: str) -> DataFrame:
    """Zero-filled contingency tables of each column against the label.

    Rows where the column or the label is null are left out of that column's
    table.  Output: column_name, value, label, n (0 for cells never seen).
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    long = (df.select(F.col(label).cast("string").alias("label"), F.inline(pairs))
            .where(F.col("value").isNotNull() & F.col("label").isNotNull()))
    cells = materialize(long.groupBy("column_name", "value", "label").agg(F.count(F.lit(1)).alias("n")))
    xs = cells.select("column_name", "value").distinct()
    ys = cells.select("column_name", "label").distinct()
    # The label side holds (columns x label levels) rows; the runtime planner
    # broadcasts it when small and splits a skewed column otherwise.
    grid = xs.join(ys, "column_name")
    return materialize(grid.join(cells, ["column_name", "value", "label"], "left")
                       .select("column_name", "value", "label",
                               F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def chi_square(cells: DataFrame, columns: list[str]) -> DataFrame:
    """Chi-square independence statistic per table, Yates-corrected for 2x2 tables.

    Input: zero-filled cells (column_name, value, label, n) of ``columns``.
    Output: column_name, levels (r), label_levels (k), n, chi2, dof; all 0 for
    a column without usable rows.
    """
    rows = cells.groupBy("column_name", "value").agg(F.sum("n").alias("row_total"))
    cols = cells.groupBy("column_name", "label").agg(F.sum("n").alias("col_total"))
    shape = cells.groupBy("column_name").agg(
        F.sum("n").alias("total"), F.count_distinct("value").alias("r"),
        F.count_distinct("label").alias("k"))
    e = F.col("row_total") * F.col("col_total") / F.col("total")
    diff = F.abs(F.col("n") - e)
    yates = (F.col("r") == 2) & (F.col("k") == 2)
    term = F.when(yates, F.pow(F.greatest(diff - 0.5, F.lit(0.0)), 2) / e).otherwise(F.pow(diff, 2) / e)
    stats = (cells.join(rows, ["column_name", "value"]).join(cols, ["column_name", "label"])
             .join(F.broadcast(shape), "column_name")
             .groupBy("column_name").agg(F.sum(term).alias("chi2")))
    dof = (F.col("r") - 1) * (F.col("k") - 1)
    every = cells.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    found = (shape.join(stats, "column_name")
            .select("column_name", F.col("r").cast("bigint").alias("levels"),
                    F.col("k").cast("bigint").alias("label_levels"),
                    F.col("total").cast("bigint").alias("n"),
                    F.when(dof == 0, F.lit(0.0)).otherwise(F.col("chi2")).alias("chi2"),
                    dof.cast("bigint").alias("dof")))
    return every.join(found, "column_name", "left").fillna(0)


def cramers_v(chi: DataFrame) -> DataFrame:
    """sqrt(chi2 / n / min(r-1, k-1)); null when either variable has a single level."""
    m = F.least(F.col("levels") - 1, F.col("label_levels") - 1)
    return chi.withColumn("cramers_v", F.when(m > 0, F.sqrt(F.col("chi2") / F.col("n") / m)))


def factorize(df: DataFrame, column: str, order_col: str, code: str = "code") -> DataFrame:
    """Code values by first appearance in ``order_col`` order (0, 1, ...); null gets -1.

    Only distinct values travel: the first position of each value comes from a
    ``min`` aggregate, and the distinct values are then numbered.
    """
    first = df.groupBy(column).agg(F.min(order_col).alias("__first"))
    seen = first.where(F.col(column).isNotNull())
    coded = (sequence_numbers(seen, ["__first", column], "__code", start=0)
             .select(column, F.col("__code").cast("int").alias(code)))
    nulls = first.where(F.col(column).isNull()).select(column, F.lit(-1).alias(code))
    return coded.unionByName(nulls)


def _pairs_of(columns: list[str], diagonal: bool, against: int | None = None) -> list[tuple[int, int]]:
    if against is not None:
        return [(a, against) for a in range(len(columns)) if a != against]
    return [(a, b) for a, b in combinations_with_replacement(range(len(columns)), 2) if diagonal or a != b]


def _pair_cells(df: DataFrame, columns: list[str], diagonal: bool,
                against: int | None = None) -> DataFrame:
    """Cell counts (i, j, x, y, n) for column pairs i <= j over rows where both are present.

    With ``against``, only the pairs of each other column with that one.
    """
    structs = [F.when(present(df, columns[a]) & present(df, columns[b]), F.struct(
        F.lit(a).alias("i"), F.lit(b).alias("j"),
        F.col(columns[a]).cast("double").alias("x"), F.col(columns[b]).cast("double").alias("y")))
        for a, b in _pairs_of(columns, diagonal, against)]
    long = df.select(F.explode(F.filter(F.array(*structs), lambda s: s.isNotNull())).alias("s")).select("s.*")
    return materialize(long.groupBy("i", "j", "x", "y").agg(F.count(F.lit(1)).alias("n")))


def _average_ranks(cells: DataFrame, side: str) -> DataFrame:
    """Average rank of each distinct value of one side within its pair (ties share the mean)."""
    counted = cells.groupBy("i", "j", side).agg(F.sum("n").alias("m"))
    summed = running_sums(counted, [side], ["m"], group_cols=["i", "j"])
    before = F.col("m_cum") - F.col("m")
    return summed.select("i", "j", side, (before + (F.col("m") + 1) / 2.0).alias(f"r{side}"))


def _for_all_pairs(stat: DataFrame, pairs: list[tuple[int, int]]) -> DataFrame:
    """``stat`` with a row for every pair: null, and ``n`` 0, for pairs without a row that has both."""
    every = stat.sparkSession.createDataFrame(pairs, "i int, j int")
    return every.join(stat, ["i", "j"], "left").fillna(0, ["n"] if "n" in stat.columns else [])


def _symmetric(stat: DataFrame, columns: list[str], names: list[str], carry: list[str]) -> DataFrame:
    """Expand statistics of pairs i <= j into both orders, with column names."""
    labels = F.array(*[F.lit(c) for c in columns])
    upper = stat.select(F.element_at(labels, F.col("i") + 1).alias(names[0]),
                        F.element_at(labels, F.col("j") + 1).alias(names[1]), *carry)
    lower = stat.where(F.col("i") != F.col("j")).select(
        F.element_at(labels, F.col("j") + 1).alias(names[0]),
        F.element_at(labels, F.col("i") + 1).alias(names[1]), *carry)
    return upper.unionByName(lower)


def spearman(df: DataFrame, columns: list[str], xname: str = "x", yname: str = "y",
             value: str = "rho", against: str | None = None) -> DataFrame:
    """Spearman correlation for every ordered column pair, over rows where both are present.

    Ranks are average ranks within each pair's rows; rho is the Pearson
    correlation of the ranks, null when either side is constant.
    Output: x, y, n (rows used), rho.  With ``against``, only each column
    against that one (which must be in ``columns``), in the order (column, against).
    """
    target = columns.index(against) if against is not None else None
    cells = _pair_cells(df, columns, diagonal=True, against=target)
    ranked = (cells.join(_average_ranks(cells, "x"), ["i", "j", "x"])
              .join(_average_ranks(cells, "y"), ["i", "j", "y"]))
    sizes = cells.groupBy("i", "j").agg(F.sum("n").alias("count"))
    mid = (F.col("count") + 1) / 2.0
    dx, dy = F.col("rx") - mid, F.col("ry") - mid
    sums = (ranked.join(F.broadcast(sizes), ["i", "j"]).groupBy("i", "j", "count")
            .agg(F.sum(F.col("n") * dx * dy).alias("sxy"), F.sum(F.col("n") * dx * dx).alias("sxx"),
                 F.sum(F.col("n") * dy * dy).alias("syy")))
    rho = F.when((F.col("sxx") > 0) & (F.col("syy") > 0),
                 F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))))
    stat = sums.select("i", "j", F.col("count").cast("bigint").alias("n"), rho.alias(value))
    stat = _for_all_pairs(stat, _pairs_of(columns, True, target))
    if against is not None:
        labels = F.array(*[F.lit(c) for c in columns])
        return stat.select(F.element_at(labels, F.col("i") + 1).alias(xname),
                           F.element_at(labels, F.col("j") + 1).alias(yname), "n", value)
    return _symmetric(stat, columns, [xname, yname], ["n", value])


def kendall_tau_b(df: DataFrame, columns: list[str], xname: str = "x", yname: str = "y") -> DataFrame:
    """Kendall tau-b for every ordered pair of columns, over rows where both are present.

    Columns of few levels have few distinct (x, y) cells, which are compared with
    each other; beyond ``KENDALL_CELLS`` cells a pair, ``kendall_of_cells`` counts by merging.
    """
    cells = _pair_cells(df, columns, diagonal=True)
    most = cells.groupBy("i", "j").count().agg(F.max("count")).first()[0] or 0
    discordant = None
    if most <= KENDALL_CELLS:
        a = cells.select("i", "j", F.col("x").alias("ax"), F.col("y").alias("ay"), F.col("n").alias("an"))
        discordant = (a.join(cells, ["i", "j"]).where((F.col("ax") < F.col("x")) & (F.col("ay") > F.col("y")))
                      .groupBy("i", "j").agg(F.sum(F.col("an").cast("double") * F.col("n")).alias("discordant")))
    found = kendall_of_cells(cells, ["i", "j"], discordant).select("i", "j", "tau")
    return _symmetric(_for_all_pairs(found, _pairs_of(columns, True)), columns, [xname, yname], ["tau"])


def kendall_of_cells(cells: DataFrame, groups: list[str], discordant: DataFrame | None = None, per_y: DataFrame | None = None) -> DataFrame:
    """Kendall tau-b per group from its distinct value pairs ``x``, ``y`` and their counts ``n``; null if a side is constant.

    Of all row pairs, those tied in neither value are concordant or discordant, so
    counting the discordant ones is enough: tau = (n0 - Tx - Ty + Txy - 2 D) / sqrt((n0 - Tx)(n0 - Ty)).
    ``per_y``: the counts ``n`` of each group's distinct values ``y``, if they are known already.
    """
    def counts(*values: str) -> DataFrame:
        return cells.groupBy(*groups, *values).agg(F.sum("n").alias("n"))

    def ties(counted: DataFrame, name: str) -> DataFrame:
        n = F.col("n").cast("double")
        return counted.groupBy(*groups).agg(F.sum(n * (n - 1) / 2).alias(name))

    joined = ties(counts(), "t_")
    for t in (ties(counts("x"), "t_x"), ties(counts("y") if per_y is None else per_y, "t_y"), ties(cells, "t_xy")):
        joined = joined.join(t, groups)
    joined = joined.join(discordant_pairs(cells, groups) if discordant is None else discordant, groups, "left").fillna(0.0, ["discordant"])
    free_x, free_y = F.col("t_") - F.col("t_x"), F.col("t_") - F.col("t_y")
    score = free_x - F.col("t_y") + F.col("t_xy") - 2 * F.col("discordant")
    tau = F.when((free_x > 0) & (free_y > 0), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), score / (F.sqrt(free_x) * F.sqrt(free_y)))))
    return joined.select(*groups, tau.alias("tau"))


def _inversions(order: np.ndarray, weight: np.ndarray, part: np.ndarray | None = None) -> float:
    """Summed product of weights over all i < j with order[i] > order[j]; with ``part``, only those of one part.

    ``order`` is a permutation.  Bit by bit from the highest, numbers that agree
    so far form a block; in it, every 1 ahead of a 0 is an inversion.
    """
    block = np.zeros(len(order), np.int64) if part is None else np.unique(part, return_inverse=True)[1].astype(np.int64)
    at = np.argsort(block, kind="stable")
    order, weight, block, total = order[at], weight[at].astype(float), block[at], 0.0
    for bit in range(int(len(order)).bit_length(), -1, -1):
        ones = (order >> bit) & 1
        ahead = np.cumsum(weight * ones)
        starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
        before = np.r_[0.0, ahead][starts]
        total += float(np.sum(((ahead - np.repeat(before, np.diff(np.r_[starts, len(block)]))) * weight)[ones == 0]))
        block = 2 * block + ones
        at = np.argsort(block, kind="stable")
        order, weight, block = order[at], weight[at], np.unique(block[at], return_inverse=True)[1]
    return total


def discordant_pairs(cells: DataFrame, groups: list[str]) -> DataFrame:
    """Per group, how many row pairs are ordered one way in ``x`` and the other way in ``y``; exact for any number of values.

    Cells are cut into ranges twice: in order of (x, y), and in order of y.  Two
    cells in the same range of either order are compared in the task that reads
    the range, which is stored as one partition; all others by the ranges' sizes.
    A frequent value may lie in several ranges.
    """
    by_x = laid_out(cells.select(*groups, "x", "y", F.col("n").cast("double").alias("n")), [*groups, "x", "y"]).withColumnsRenamed({PART: "x_part", AT: "x_at"})
    both = laid_out(by_x.drop("x"), [*groups, "y", "x_part", "x_at"]).withColumnsRenamed({PART: "y_part", AT: "y_at"})
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in cells.select(*groups).schema.fields) + ", discordant double"

    def counted(part: str, in_order_of_y: list[str]):
        def count(rows: pd.DataFrame) -> float:
            rank = np.empty(len(rows), np.int64)
            rank[np.lexsort([rows[c] for c in reversed(in_order_of_y)])] = np.arange(len(rows))
            at = np.lexsort([rows["x_at"], rows["x_part"]])
            order, weight = rank[at], rows["n"].to_numpy()[at]
            found = _inversions(order, weight)
            if part == "y_part":  # those of one range of x are counted there
                found -= _inversions(order, weight, rows["x_part"].to_numpy()[at])
            return found

        def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            first = next(batches, None)
            if first is not None:
                for _, rows in pd.concat([first, *batches]).groupby([*groups, part], dropna=False):
                    yield rows[groups].iloc[:1].assign(discordant=count(rows))
        return work

    def across(rows: pd.DataFrame) -> pd.DataFrame:
        """Pairs of cells in different ranges of both orders, from the number of rows in each pair of ranges."""
        grid = rows.pivot_table(index="x_part", columns="y_part", values="n", fill_value=0.0).sort_index(axis=0).sort_index(axis=1).to_numpy()
        earlier = np.cumsum(grid, axis=0) - grid
        higher = np.cumsum(earlier[:, ::-1], axis=1)[:, ::-1] - earlier
        return rows[groups].iloc[:1].assign(discordant=float((grid * higher).sum()))

    ship_package()
    blocks = both.groupBy(*groups, "x_part", "y_part").agg(F.sum("n").alias("n"))
    # Nulls come first, as in the layouts.
    values = by_x.select(*groups, "x_part", "x_at", F.col("y").isNotNull().alias("known"), F.coalesce("y", F.lit(0)).alias("y"), "n")
    found = [values.mapInPandas(counted("x_part", ["known", "y", "x_at"]), schema),
             both.drop("y").mapInPandas(counted("y_part", ["y_part", "y_at"]), schema)]
    return (found[0].unionByName(found[1]).unionByName(blocks.groupBy(*groups).applyInPandas(across, schema))
            .groupBy(*groups).agg(F.sum("discordant").alias("discordant")))
