"""Least-squares family fitted from distributed sufficient statistics.

One aggregation pass returns the moments (Gram matrix and cross products) of a design;
the d x d solve happens on the driver, which only ever sees model-sized arrays.  Row-level
outputs (predictions, residuals, leverages) are then plain column expressions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def design_moments(df: DataFrame, features: list[Column], y: Column, group: Column | None = None):
    """``(n, X^T X, X^T y, y^T y)`` with an intercept column first; per group if given.

    Returns a dict group -> moments (``None`` key when ungrouped).
    """
    cols = [F.lit(1.0)] + [f.cast("double") for f in features]
    k = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(cols[i] * cols[j]).alias(f"g_{i}_{j}"))
        aggs.append(F.sum(cols[i] * y).alias(f"c_{i}"))
    aggs.append(F.sum(y * y).alias("yy"))
    rows = (df.groupBy(group.alias("__g")) if group is not None else df.groupBy()).agg(*aggs).collect()
    out = {}
    for r in rows:
        g = np.zeros((k, k))
        c = np.zeros(k)
        for i in range(k):
            for j in range(i, k):
                g[i, j] = g[j, i] = r[f"g_{i}_{j}"] or 0.0
            c[i] = r[f"c_{i}"] or 0.0
        out[r["__g"] if group is not None else None] = (int(r["n"]), g, c, float(r["yy"] or 0.0))
    return out


def solve_normal(g: np.ndarray, c: np.ndarray, ridge: float = 0.0) -> np.ndarray:
    """Least squares from moments; ``ridge`` penalises all but the intercept."""
    pen = np.eye(len(c)) * ridge
    pen[0, 0] = 0.0
    sol, *_ = np.linalg.lstsq(g + pen, c, rcond=None)
    return sol


def _triangles(width: int):
    """Per task, the triangular factor of all its rows ``r``, one row each."""
    def run(batches):
        factor = np.empty((0, width))
        for batch in batches:
            rows = batch.column("r").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            factor = np.linalg.qr(np.vstack([factor, rows]), mode="r")
        yield pa.RecordBatch.from_arrays([pa.array(factor.tolist(), pa.list_(pa.float64()))], names=["r"])
    return run


def least_squares(df: DataFrame, features: list[Column], y: Column, merge_tasks: int = 16) -> np.ndarray:
    """Intercept and coefficients by a distributed QR factorisation.

    Unlike the normal equations it doesn't square the condition number, so high powers of a
    feature keep their digits.  Each task reduces its rows to one small triangle, and a few
    tasks merge those before the driver solves the last one.
    """
    width = len(features) + 2
    rows = df.select(F.array(*[c.cast("double") for c in (F.lit(1.0), *features, y)]).alias("r"))
    merged = rows.mapInArrow(_triangles(width), "r array<double>").repartition(merge_tasks).mapInArrow(_triangles(width), "r array<double>")
    factor = np.linalg.qr(np.array([r["r"] for r in merged.collect()]).reshape(-1, width), mode="r")
    scale = np.linalg.norm(factor[:, :-1], axis=0)
    scale[scale == 0] = 1.0
    return np.linalg.lstsq(factor[:, :-1] / scale, factor[:, -1], rcond=None)[0] / scale


def linear_predictor(coef, features: list[Column]) -> Column:
    expr = F.lit(float(coef[0]))
    for b, f in zip(coef[1:], features):
        expr = expr + F.lit(float(b)) * f.cast("double")
    return expr


def population_moments(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each column, in one pass."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    r = df.agg(*aggs).first()
    return {c: (r[f"m_{c}"], r[f"s_{c}"]) for c in cols}


def standardized(col: str, mean: float, sd: float) -> Column:
    if not sd:
        return F.lit(0.0)
    return (F.col(col).cast("double") - F.lit(mean)) / F.lit(sd)


def polynomial_columns(x: Column, degree: int) -> list[Column]:
    return [F.pow(x, F.lit(float(d))) if d > 1 else x for d in range(1, degree + 1)]


def elastic_net_from_gram(gram: np.ndarray, xy: np.ndarray, alpha: float, l1_ratio: float,
                          iters: int = 10000, tol: float = 1e-12) -> np.ndarray:
    """Coordinate descent for ``(1/2n)|y - Xw|^2 + alpha (l1 |w|_1 + (1 - l1)/2 |w|^2)``.

    ``gram`` = X^T X / n and ``xy`` = X^T y / n of centred data, so the solve is exact and
    independent of the row count.
    """
    p = len(xy)
    w = np.zeros(p)
    l1 = alpha * l1_ratio
    l2 = alpha * (1.0 - l1_ratio)
    for _ in range(iters):
        delta = 0.0
        for j in range(p):
            rho = xy[j] - gram[j] @ w + gram[j, j] * w[j]
            z = gram[j, j] + l2
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / z if z > 0 else 0.0
            delta = max(delta, abs(new - w[j]))
            w[j] = new
        if delta < tol:
            break
    return w


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """n, MAE, MSE, RMSE, RSS and R^2 in one aggregation."""
    e = F.col(label) - F.col(prediction)
    m = df.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"),
               F.sum(e * e).alias("rss"), (F.var_pop(label) * F.count(F.lit(1))).alias("tss"))
    return m.select("n", "mae", "mse", F.sqrt("mse").alias("rmse"), "rss",
                    F.when(F.col("tss") > 0, F.lit(1.0) - F.col("rss") / F.col("tss")).alias("r2"))


def tree_leaves(model, features: list[str]) -> list[dict[str, tuple[float | None, float | None]]]:
    """Each leaf of a fitted tree as the range of every feature: above the first bound, up to and including the second."""
    leaves = []
    open_nodes = [(model._call_java("rootNode"), {f: (None, None) for f in features})]
    while open_nodes:
        node, ranges = open_nodes.pop()
        if node.subtreeDepth() == 0:
            leaves.append(ranges)
            continue
        name, threshold = features[node.split().featureIndex()], node.split().threshold()
        above, upto = ranges[name]
        open_nodes += [(node.rightChild(), ranges | {name: (threshold, upto)}), (node.leftChild(), ranges | {name: (above, threshold)})]
    return leaves


#: Rows per gradient step.
BATCH_ROWS = 8


def parallel_sgd(df: DataFrame, feature_cols: list[str], label: str, loss: str, epochs: int = 5,
                 lam: float = 1e-4, epsilon: float = 0.0, eta0: float = 0.05, seed: int = 42,
                 init: np.ndarray | None = None) -> np.ndarray:
    """Linear model ``[b, w...]`` by mini-batch SGD run in every partition, then averaged per epoch.

    Each epoch is one Spark job: every partition makes one pass over its own rows from the
    current averaged weights (parameter mixing, Zinkevich et al., 2010), and the driver
    averages the partition results weighted by their row counts.  ``loss`` is ``"hinge"``
    (labels in {-1, +1}), ``"epsilon"`` (epsilon-insensitive) or ``"squared"``; the penalty
    is ``lam/2 |w|^2`` with the intercept unpenalised.
    """
    import pandas as pd

    k = len(feature_cols)
    weights = np.zeros(k + 1) if init is None else np.asarray(init, dtype=float)
    sc = df.sparkSession.sparkContext
    data = df.select(*[F.col(c).cast("double") for c in feature_cols], F.col(label).cast("double").alias("__y"))
    schema = "n long, " + ", ".join(f"w{i} double" for i in range(k + 1))
    for epoch in range(epochs):
        bw = sc.broadcast(weights)

        def run(batches, bw=bw, epoch=epoch):
            w = bw.value.copy()
            n = 0
            t = epoch * 1_000_000
            rng = np.random.default_rng(seed + epoch)
            for pdf in batches:
                X = pdf[feature_cols].to_numpy(dtype=float)
                y = pdf["__y"].to_numpy(dtype=float)
                order = rng.permutation(len(y))
                for start in range(0, len(y), BATCH_ROWS):
                    rows = order[start:start + BATCH_ROWS]
                    t += len(rows)
                    eta = eta0 * len(rows) / (1.0 + eta0 * lam * t)
                    x, target = X[rows], y[rows]
                    f = w[0] + x @ w[1:]
                    if loss == "hinge":
                        g = np.where(target * f < 1.0, -target, 0.0)
                    elif loss == "epsilon":
                        g = np.where(np.abs(target - f) > epsilon, np.sign(f - target), 0.0)
                    else:
                        g = f - target
                    w[1:] -= eta * (lam * w[1:] + g @ x / len(rows))
                    w[0] -= eta * g.mean()
                n += len(y)
            if n:
                yield pd.DataFrame([[n, *w]], columns=["n"] + [f"w{i}" for i in range(k + 1)])

        parts = data.mapInPandas(run, schema).collect()
        total = sum(r["n"] for r in parts)
        if total:
            weights = sum(np.array([r[f"w{i}"] for i in range(k + 1)]) * r["n"] for r in parts) / total
        bw.unpersist()
    return weights
