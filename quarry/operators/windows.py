"""Count windows over a numbered sequence: the last ``size`` rows up to and including each row.

Rows carry a dense ``seq`` (1..N).  Window sums come from running sums and a
shifted self-join on ``seq - size`` (an equi-join, so it partitions on seq and
never gathers the sequence in one task).  The rolling refit cuts the sequence
into blocks of consecutive seq, each carrying the ``size - 1`` rows before it,
and fits every window of a block inside one executor task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.logistic import fit_dense, predict_dense
from quarry.operators.ordering import running_sums
from quarry.session import materialize
from quarry.shipping import ship_package

CELLS = ["tn", "fp", "fn", "tp"]


def window_sums(rows: DataFrame, value_cols: list[str], size: int = 100) -> DataFrame:
    """For each seq, the sum of each value column over seq max(1, seq-size+1)..seq."""
    cum = materialize(running_sums(rows.select("seq", *value_cols), ["seq"], value_cols))
    shifted = cum.select((F.col("seq") + size).alias("seq"),
                         *[F.col(c + "_cum").alias(c + "_prev") for c in value_cols])
    joined = cum.join(shifted, "seq", "left")
    return joined.select("seq", *[(F.col(c + "_cum") - F.coalesce(F.col(c + "_prev"), F.lit(0))).alias(c)
                                  for c in value_cols])


def count_windows(rows: DataFrame, size: int = 100) -> DataFrame:
    """seq, window_start, size, positives (label 1 rows in the window) and both_classes."""
    sums = window_sums(rows.select("seq", F.col("label").cast("long").alias("positives")), ["positives"], size)
    start = F.greatest(F.lit(1), F.col("seq") - (size - 1))
    width = (F.col("seq") - start + 1).cast("int")
    return sums.select("seq", start.cast("bigint").alias("window_start"), width.alias("size"),
                       F.col("positives").cast("int").alias("positives"),
                       ((F.col("positives") > 0) & (F.col("positives") < width)).alias("both_classes"))


def confusion_indicators(rows: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    y, p = F.col(label), F.col(prediction)
    return rows.select("seq", *[F.when(cond, 1).otherwise(0).cast("long").alias(name) for name, cond in (
        ("tn", (y == 0) & (p == 0)), ("fp", (y == 0) & (p == 1)),
        ("fn", (y == 1) & (p == 0)), ("tp", (y == 1) & (p == 1)))])


def metrics_from_totals(df: DataFrame) -> DataFrame:
    """Accuracy and macro precision/recall/F1 over classes seen as label or prediction (0/0 -> 0)."""
    tn, fp, fn, tp = (F.col(c) for c in CELLS)
    samples = tn + fp + fn + tp

    def ratio(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    p1, r1, p0, r0 = ratio(tp, tp + fp), ratio(tp, tp + fn), ratio(tn, tn + fn), ratio(tn, tn + fp)
    f1_1 = ratio(2 * tp, 2 * tp + fp + fn)
    f1_0 = ratio(2 * tn, 2 * tn + fn + fp)
    seen0 = ((tn + fp + fn) > 0).cast("double")
    seen1 = ((tp + fn + fp) > 0).cast("double")
    classes = seen0 + seen1

    def macro(a, b):
        return F.when(classes > 0, (a * seen0 + b * seen1) / classes)

    return df.select("seq", samples.cast("bigint").alias("samples"), *[F.col(c).cast("bigint") for c in CELLS],
                     F.when(samples > 0, (tn + tp) / samples).alias("accuracy"),
                     macro(p0, p1).alias("precision"), macro(r0, r1).alias("recall"),
                     macro(f1_0, f1_1).alias("f1"))


def cumulative_metrics(predicted: DataFrame, size: int = 100, windows: DataFrame | None = None) -> DataFrame:
    """Running totals of every window's confusion counts, a row counted once per window holding it.

    ``predicted``: seq, label, prediction.  ``windows``: optional seq of the
    windows that count (all when omitted).  Output per counted seq: samples,
    tn, fp, fn, tp, accuracy and macro precision, recall, F1.
    """
    per_window = window_sums(confusion_indicators(predicted), CELLS, size)
    if windows is not None:
        per_window = per_window.join(windows.select("seq"), "seq")
    per_window = materialize(per_window)
    totals = running_sums(per_window, ["seq"], CELLS)
    return metrics_from_totals(totals.select("seq", *[F.col(c + "_cum").alias(c) for c in CELLS]))


def _fitted_windows(pdf: pd.DataFrame, features: list[str], size: int, first: int, last: int):
    """Fit every two-class window that ends between ``first`` and ``last``: end and start position, coefficients.

    Every window starts from zero, so a window's fit (and a prediction right at
    the boundary) never depends on how windows were grouped.
    """
    seqs, x, y = pdf["seq"].to_numpy(), pdf[features].to_numpy(dtype=float), pdf["label"].to_numpy(dtype=float)
    for end in range(int(np.searchsorted(seqs, first)), int(np.searchsorted(seqs, last, "right"))):
        start = int(np.searchsorted(seqs, max(1, int(seqs[end]) - size + 1)))
        window = slice(start, end + 1)
        if y[window].min() != y[window].max():
            yield end, window, fit_dense(x[window], y[window])


def _block_fitter(features: list[str], size: int, block: int):
    def fit_block(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("seq", ignore_index=True)
        out = []
        for end, window, theta in _fitted_windows(pdf, features, size, int(key[0]) * block + 1, (int(key[0]) + 1) * block):
            y = pdf["label"].to_numpy()[window]
            pred = predict_dense(theta, pdf[features].to_numpy(dtype=float)[window])
            out.append((int(pdf["seq"][end]), *(int(((y == a) & (pred == b)).sum()) for a, b in ((0, 0), (0, 1), (1, 0), (1, 1)))))
        return pd.DataFrame(out, columns=["seq", *CELLS])
    return fit_block


def _next_row_predictor(features: list[str], size: int, block: int):
    def predict_block(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("seq", ignore_index=True)
        x, y, out = pdf[features].to_numpy(dtype=float), pdf["label"].to_numpy(), []
        # Windows that end in this block, and the one before it, each predict the row after them.
        for end, window, theta in _fitted_windows(pdf, features, size, int(key[0]) * block, (int(key[0]) + 1) * block - 1):
            if end + 1 < len(pdf):
                out.append((int(pdf["seq"][end + 1]), int(predict_dense(theta, x[end + 1 : end + 2])[0]), int(2 * y[window].sum() > len(y[window]))))
        return pd.DataFrame(out, columns=["seq", "prediction", "majority"])
    return predict_block


def next_row_predictions(rows: DataFrame, features: list[str], size: int = 100, block: int = 500) -> DataFrame:
    """Each row as predicted by the model of the window that ends before it: ``seq``, ``prediction`` and the window's ``majority`` label.

    The first row and rows after a window of one class have no prediction; a tied majority is 0.
    """
    blocks = _in_blocks(rows, features, size, block)
    ship_package()
    return blocks.groupBy("__block").applyInPandas(_next_row_predictor(features, size, block), "seq bigint, prediction int, majority int")


def _in_blocks(rows: DataFrame, features: list[str], size: int, block: int) -> DataFrame:
    """Rows with the block of ``block`` windows that needs them, ``__block``; each block has the ``size`` rows before it, too."""
    slim = rows.select("seq", F.col("label").cast("double").alias("label"),
                       *[F.col(c).cast("double").alias(c) for c in features])
    # Row s is used by the windows ending at s..s+size-1 and by the prediction after the last of them.
    own = F.floor((F.col("seq") - 1) / block)
    spill = F.floor((F.col("seq") + size - 1) / block)
    tagged = slim.select("*", F.explode(F.sequence(own, spill)).alias("__block"))
    # The fits are CPU-bound while the rows are few bytes: hash the blocks over
    # a fixed number of partitions, which the runtime planner does not merge
    # into one small partition, and which the grouping below reuses.
    return tagged.repartition(2 * rows.sparkSession.sparkContext.defaultParallelism, "__block")


def rolling_refit(rows: DataFrame, features: list[str], size: int = 100, block: int = 500) -> DataFrame:
    """Fit the L2 logistic model on every count window with both classes; in-sample confusion counts.

    ``rows``: seq, label (0/1) and the feature columns.  Each block of
    ``block`` consecutive windows is one group holding ``block + size``
    rows, so group size is fixed whatever the data size.
    """
    schema = "seq bigint, tn bigint, fp bigint, fn bigint, tp bigint"
    blocks = _in_blocks(rows, features, size, block)
    ship_package()
    return blocks.groupBy("__block").applyInPandas(_block_fitter(features, size, block), schema)


def previous_label_predictions(rows: DataFrame) -> DataFrame:
    """Stand-in predictions: each row's prediction is the previous row's label (0 for the first)."""
    prev = rows.select((F.col("seq") + 1).alias("seq"), F.col("label").alias("prediction"))
    return (rows.select("seq", "label").join(prev, "seq", "left")
            .select("seq", "label", F.coalesce("prediction", F.lit(0)).alias("prediction")))
