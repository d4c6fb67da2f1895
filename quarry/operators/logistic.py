"""Binary L2 logistic regression by Newton's method.

Objective: 0.5 * |w|^2 + sum_i log(1 + exp(-s_i (w.x_i + b))), s_i = +-1, with
the intercept b unpenalised.  It is strictly convex once both classes occur,
so Newton's method with step halving reaches the unique minimiser to machine
precision in a handful of iterations.

Two forms share the maths:

* ``fit_dense`` fits small in-memory blocks (a count window of 100 rows) with
  NumPy, inside executor tasks;
* ``fit_table`` fits a whole table: each iteration is one distributed pass
  summing the gradient and Hessian, so only a tiny matrix reaches the driver
  however many rows there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.shipping import ship_package


def _softplus(z):
    return np.maximum(z, 0.0) + np.log1p(np.exp(-np.abs(z)))


def _objective(theta, xt, y):
    z = xt @ theta
    w = theta[:-1]
    return 0.5 * float(w @ w) + float(np.sum(_softplus(z) - y * z))


def fit_dense(x: np.ndarray, y: np.ndarray, start: np.ndarray | None = None,
              tol: float = 1e-11, max_iter: int = 100) -> np.ndarray:
    """Minimiser (w..., b) for rows ``x`` (n x d) and 0/1 labels ``y``."""
    n, d = x.shape
    xt = np.hstack([x, np.ones((n, 1))])
    theta = np.zeros(d + 1) if start is None else start.astype(float).copy()
    ridge = np.ones(d + 1)
    ridge[-1] = 0.0
    current = _objective(theta, xt, y)
    for _ in range(max_iter):
        z = xt @ theta
        p = 0.5 * (1.0 + np.tanh(0.5 * z))
        grad = ridge * theta + xt.T @ (p - y)
        hess = (xt * (p * (1.0 - p))[:, None]).T @ xt + np.diag(ridge)
        try:
            step = np.linalg.solve(hess, grad)
        except np.linalg.LinAlgError:
            step = np.linalg.lstsq(hess, grad, rcond=None)[0]
        scale = 1.0
        while True:
            candidate = theta - scale * step
            value = _objective(candidate, xt, y)
            if value <= current + 1e-12 * max(1.0, abs(current)) or scale < 1e-8:
                break
            scale *= 0.5
        theta, current = candidate, value
        if np.max(np.abs(scale * step)) < tol * max(1.0, np.max(np.abs(theta))):
            break
    return theta


def predict_dense(theta: np.ndarray, x: np.ndarray) -> np.ndarray:
    return (x @ theta[:-1] + theta[-1] > 0).astype(np.int64)


def _partition_sums(theta: np.ndarray, d: int):
    """Per partition: loss, gradient and Hessian contributions at ``theta`` (NumPy on Arrow batches)."""
    def contribute(batches):
        loss, grad, hess = 0.0, np.zeros(d + 1), np.zeros((d + 1, d + 1))
        for pdf in batches:
            x = pdf[[f"x{i}" for i in range(d)]].to_numpy(dtype=float)
            y = pdf["y"].to_numpy(dtype=float)
            xt = np.hstack([x, np.ones((len(x), 1))])
            z = xt @ theta
            p = 0.5 * (1.0 + np.tanh(0.5 * z))
            loss += float(np.sum(_softplus(z) - y * z))
            grad += xt.T @ (p - y)
            hess += (xt * (p * (1.0 - p))[:, None]).T @ xt
        yield pd.DataFrame({"part": [np.concatenate([[loss], grad, hess.ravel()]).tolist()]})
    return contribute


def fit_table(df: DataFrame, features: list[str], label: str, tol: float = 1e-11,
              max_iter: int = 50) -> np.ndarray:
    """Newton iterations over a table of any size.

    Each iteration is one pass: every partition adds up its rows' loss,
    gradient and Hessian with NumPy (Arrow batches), and Spark sums the
    partition vectors position by position, so the driver receives a single
    vector of (d+1)^2 + d + 2 numbers whatever the row count.
    """
    d = len(features)
    rows = df.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(features)],
                     F.col(label).cast("double").alias("y")).persist()
    ridge = np.ones(d + 1)
    ridge[-1] = 0.0
    theta = np.zeros(d + 1)
    size = 1 + (d + 1) + (d + 1) ** 2
    ship_package()
    try:
        def evaluate(th):
            parts = rows.mapInPandas(_partition_sums(th, d), "part array<double>")
            summed = (parts.select(F.posexplode("part").alias("pos", "v")).groupBy("pos")
                      .agg(F.sum("v").alias("v")).collect())
            total = np.zeros(size)
            for r in summed:
                total[r.pos] = r.v
            loss, g, h = total[0], total[1:d + 2], total[d + 2:].reshape(d + 1, d + 1)
            w = th[:-1]
            return loss + 0.5 * float(w @ w), g + ridge * th, h + np.diag(ridge)

        value, grad, hess = evaluate(theta)
        for _ in range(max_iter):
            step = np.linalg.solve(hess, grad)
            scale = 1.0
            while True:
                candidate = theta - scale * step
                cand_value, cand_grad, cand_hess = evaluate(candidate)
                if cand_value <= value + 1e-12 * max(1.0, abs(value)) or scale < 1e-8:
                    break
                scale *= 0.5
            moved = np.max(np.abs(candidate - theta))
            theta, value, grad, hess = candidate, cand_value, cand_grad, cand_hess
            if moved < tol * max(1.0, np.max(np.abs(theta))):
                break
    finally:
        rows.unpersist()
    return theta
