"""Models of daily maximum temperature from its own recent past.

Pooled least squares, penalised paths, cross-validation and leave-one-out errors are all
computed from a handful of moment aggregations; the per-station autoregressive forecast
fits each station's bounded series in one grouped pandas task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import md5_u32, TWO_32
from tessera.operators import regression as RG
from tessera.plans.weather import tmax_lag_features, tmax_series


def _fit_poly(rows: DataFrame, degree: int):
    if degree > 1:
        (m, s), = RG.population_moments(rows, ["lag1"]).values()
        x = RG.standardized("lag1", m, s)
    else:
        x = F.col("lag1").cast("double")
    feats = RG.polynomial_columns(x, degree)
    return RG.least_squares(rows, feats, F.col("tmax")), feats


def linear_regression_fit(spark: SparkSession, base_dir: str, degree: int = 1) -> DataFrame:
    rows = tmax_lag_features(spark, base_dir).select("tmax", "lag1").cache()
    coef, _ = _fit_poly(rows, degree)
    names = ["intercept"] + [f"x{d}" for d in range(1, degree + 1)]
    return spark.createDataFrame([(n, float(b)) for n, b in zip(names, coef)], "term string, coefficient double")


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = tmax_lag_features(spark, base_dir).select("tmax", "lag1").cache()
    coef, feats = _fit_poly(rows, 1)
    pred = rows.withColumn("__p", RG.linear_predictor(coef, feats))
    return RG.regression_metrics(pred, "tmax", "__p")


LAGS = ["lag1", "lag2", "lag3"]


def regularized_path(spark: SparkSession, base_dir: str, alphas=(0.01, 0.1, 1.0, 10.0),
                     l1_ratio: float = 0.5) -> DataFrame:
    rows = tmax_lag_features(spark, base_dir).select("tmax", *LAGS).cache()
    stats = RG.population_moments(rows, LAGS + ["tmax"])
    feats = [RG.standardized(c, *stats[c]) for c in LAGS]
    n, g, c, yy = RG.design_moments(rows, feats, F.col("tmax"))[None]
    ybar = c[0] / n
    xbar = g[0, 1:] / n
    gram = g[1:, 1:] / n - np.outer(xbar, xbar)
    xy = c[1:] / n - xbar * ybar
    syy = yy / n - ybar * ybar
    out = []
    for a in alphas:
        w = RG.elastic_net_from_gram(gram, xy, float(a), l1_ratio)
        mse = syy - 2 * w @ xy + w @ gram @ w
        b = ybar - w @ xbar
        out.append((float(a), float(mse), float(b), *[float(v) for v in w]))
    return spark.createDataFrame(out, "alpha double, mse double, intercept double, w_lag1 double, w_lag2 double, w_lag3 double")


def _fold(k: int) -> F.Column:
    key = F.concat_ws(":", F.col("station"), F.date_format("obs_date", "yyyy-MM-dd"))
    return (md5_u32(key) % k).cast("int")


def cross_validate(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    rows = tmax_lag_features(spark, base_dir).select("station", "obs_date", "tmax", "lag1").withColumn("fold", _fold(k)).cache()
    out = []
    for model, degree in (("linear", 1), ("quadratic", 2)):
        feats = RG.polynomial_columns(F.col("lag1").cast("double"), degree)
        per = RG.design_moments(rows, feats, F.col("tmax"), group=F.col("fold"))
        tot_g = sum(v[1] for v in per.values())
        tot_c = sum(v[2] for v in per.values())
        pred = None
        for f, (_n, g, c, _yy) in per.items():
            coef = RG.solve_normal(tot_g - g, tot_c - c)
            p = RG.linear_predictor(coef, feats)
            pred = F.when(F.col("fold") == f, p) if pred is None else pred.when(F.col("fold") == f, p)
        errs = (rows.withColumn("__e", F.col("tmax") - pred)
                .groupBy("fold").agg(F.avg(F.col("__e") * F.col("__e")).alias("mse")).collect())
        mses = {r["fold"]: r["mse"] for r in errs}
        for f in range(k):
            out.append((model, f, mses.get(f), None, None))
        vals = np.array([mses[f] for f in range(k) if f in mses])
        out.append((model, -1, float(vals.mean()), float(vals.var(ddof=1)) if len(vals) > 1 else None,
                    float(np.sqrt(vals.mean()))))
    return spark.createDataFrame(out, "model string, fold int, mse double, variance double, rmse double")


def leave_one_out(spark: SparkSession, base_dir: str, alpha: float = 0.0) -> DataFrame:
    rows = tmax_lag_features(spark, base_dir).select("tmax", *LAGS).cache()
    feats = [F.col(c).cast("double") for c in LAGS]
    n, g, c, _yy = RG.design_moments(rows, feats, F.col("tmax"))[None]
    pen = np.eye(len(c)) * alpha
    pen[0, 0] = 0.0
    a_inv = np.linalg.pinv(g + pen)
    beta = a_inv @ c
    xs = [F.lit(1.0)] + feats
    lev = None
    for i in range(len(xs)):
        for j in range(len(xs)):
            term = F.lit(float(a_inv[i, j])) * xs[i] * xs[j]
            lev = term if lev is None else lev + term
    resid = F.col("tmax") - RG.linear_predictor(beta, feats)
    loo = resid / (F.lit(1.0) - lev)
    return rows.agg(F.count(F.lit(1)).alias("n"), F.avg(loo * loo).alias("loo_mse"))


def _split_test(share: float = 0.7) -> F.Column:
    key = F.concat_ws(":", F.col("station"), F.date_format("obs_date", "yyyy-MM-dd"))
    return md5_u32(key) >= F.lit(share * TWO_32)


def random_forest_regression(spark: SparkSession, base_dir: str, trees: int = 100, seed: int = 42) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import RandomForestRegressor
    rows = tmax_lag_features(spark, base_dir).withColumn("is_test", _split_test())
    data = VectorAssembler(inputCols=LAGS, outputCol="features").transform(rows).cache()
    train = data.where(~F.col("is_test"))
    test = data.where(F.col("is_test"))
    model = RandomForestRegressor(numTrees=trees, labelCol="tmax", seed=seed).fit(train)
    mean = float(train.select(F.avg("tmax")).first()[0])
    pred = model.transform(test)
    e = F.col("tmax") - F.col("prediction")
    b = F.col("tmax") - mean
    return pred.agg(F.count(F.lit(1)).alias("n_test"), F.sqrt(F.avg(e * e)).alias("rmse"),
                    (F.lit(1.0) - F.sum(e * e) / (F.var_pop("tmax") * F.count(F.lit(1)))).alias("r2"),
                    (F.lit(1.0) - F.sum(b * b) / (F.var_pop("tmax") * F.count(F.lit(1)))).alias("baseline_r2"))


def temperature_tree(spark: SparkSession, base_dir: str, max_depth: int = 5) -> DataFrame:
    """The leaves of one regression tree as bounds on the three previous values, with its test error.

    A leaf holds values above ``..._above`` and up to ``..._upto``; null means no bound.  There
    are no leaves without training rows.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import DecisionTreeRegressor
    bounds = [f"{lag}_{side}" for lag in LAGS for side in ("above", "upto")]
    schema = ("leaf int, " + ", ".join(f"{b} double" for b in bounds)
              + ", rows bigint, prediction double, test_mae double, test_mse double, test_rmse double")
    rows = tmax_lag_features(spark, base_dir).withColumn("is_test", _split_test()).select("tmax", *LAGS, "is_test").cache()
    train = VectorAssembler(inputCols=LAGS, outputCol="features").transform(rows.where(~F.col("is_test")))
    if train.isEmpty():
        return spark.createDataFrame([], schema)
    leaves = RG.tree_leaves(DecisionTreeRegressor(maxDepth=max_depth, maxBins=1024, labelCol="tmax").fit(train), LAGS)
    leaf = F.lit(None)
    for i, ranges in enumerate(leaves):
        inside = F.lit(True)
        for lag, (above, upto) in ranges.items():
            inside = inside & (F.col(lag) > F.lit(above) if above is not None else True) & (F.col(lag) <= F.lit(upto) if upto is not None else True)
        leaf = F.when(inside, i).otherwise(leaf)
    placed = rows.withColumn("leaf", leaf)
    means = {r["leaf"]: (r["rows"], r["mean"]) for r in placed.where(~F.col("is_test")).groupBy("leaf").agg(
        F.count("tmax").alias("rows"), F.avg("tmax").alias("mean")).collect()}
    prediction = F.element_at(F.array(*[F.lit(means[i][1]) for i in range(len(leaves))]), F.col("leaf") + 1)
    error = RG.regression_metrics(placed.where("is_test").withColumn("prediction", prediction), "tmax", "prediction").first()
    rows.unpersist()
    return spark.createDataFrame([(i + 1, *[b for lag in LAGS for b in ranges[lag]], *means[i], error["mae"], error["mse"], error["rmse"])
                                  for i, ranges in enumerate(leaves)], schema)


def _ar_design(y: np.ndarray, p: int):
    rows = np.array([y[t - p:t][::-1] for t in range(p, len(y))])
    return np.column_stack([np.ones(len(rows)), rows]), y[p:]


def _time_folds(n: int, k: int = 5):
    size = n // (k + 1)
    for i in range(k):
        end = size * (i + 1) + (n - size * (k + 1))
        yield np.arange(0, end), np.arange(end, end + size)


def forecast_station(pdf: pd.DataFrame, max_order: int = 19, steps: int = 7, min_len: int = 60) -> pd.DataFrame:
    """Choose an AR order by expanding-window CV, refit, and forecast ``steps`` ahead."""
    pdf = pdf.sort_values("obs_date")
    y = pdf["tmax"].to_numpy(dtype=float)
    cols = ["station", "step", "forecast_c", "order", "validation_rmse"]
    if len(y) < min_len:
        return pd.DataFrame(columns=cols)
    best = None
    for p in range(1, max_order + 1):
        X, t = _ar_design(y, p)
        errs = []
        for tr, te in _time_folds(len(t)):
            if len(te) == 0 or len(tr) <= p + 1:
                continue
            beta, *_ = np.linalg.lstsq(X[tr], t[tr], rcond=None)
            errs.append((t[te] - X[te] @ beta) ** 2)
        if not errs:
            continue
        rmse = float(np.sqrt(np.concatenate(errs).mean()))
        if best is None or rmse < best[1]:
            best = (p, rmse)
    p, rmse = best
    X, t = _ar_design(y, p)
    beta, *_ = np.linalg.lstsq(X, t, rcond=None)
    hist = list(y)
    out = []
    for s in range(1, steps + 1):
        lags = np.array(hist[-p:][::-1])
        f = float(beta[0] + beta[1:] @ lags)
        hist.append(f)
        out.append((pdf["station"].iloc[0], s, f, p, rmse))
    return pd.DataFrame(out, columns=cols)


def temperature_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-station AR order by time-ordered CV and a seven-day recursive forecast."""
    series = tmax_series(spark, base_dir).select("station", "obs_date", "tmax")
    def per_station(pdf: pd.DataFrame) -> pd.DataFrame:
        return forecast_station(pdf)
    return series.groupBy("station").applyInPandas(
        per_station, "station string, step int, forecast_c double, order int, validation_rmse double")


def svm_regression(spark: SparkSession, base_dir: str, kernel: str = "linear", C: float = 1.0,
                   epsilon: float = 0.5, epochs: int = 5, features: int = 64, gamma: float = 0.5,
                   seed: int = 42) -> DataFrame:
    """Epsilon-insensitive regression of tmax on standardised lags, linear or RBF features.

    The RBF kernel is approximated by random Fourier features (Rahimi and Recht, 2007);
    the primal objective ``1/2 |w|^2 + C sum max(0, |y - f(x)| - eps)`` is minimised by
    partition-parallel SGD with per-epoch averaging.  Returns test-split error measures.
    """
    rows = tmax_lag_features(spark, base_dir).withColumn("is_test", _split_test())
    stats = RG.population_moments(rows.where(~F.col("is_test")), LAGS)
    z = [RG.standardized(c, *stats[c]) for c in LAGS]
    if kernel == "rbf":
        rng = np.random.default_rng(seed)
        W = rng.normal(scale=np.sqrt(2 * gamma), size=(features, len(z)))
        b0 = rng.uniform(0, 2 * np.pi, size=features)
        feats = []
        for i in range(features):
            lin = F.lit(float(b0[i]))
            for j in range(len(z)):
                lin = lin + F.lit(float(W[i, j])) * z[j]
            feats.append(F.lit(float(np.sqrt(2.0 / features))) * F.cos(lin))
    else:
        feats = z
    names = [f"f{i}" for i in range(len(feats))]
    data = rows.select("tmax", "is_test", *[f.alias(n) for f, n in zip(feats, names)]).cache()
    train = data.where(~F.col("is_test"))
    n = train.count()
    mean = float(train.select(F.avg("tmax")).first()[0] or 0.0)
    init = np.zeros(len(names) + 1)
    init[0] = mean
    coef = RG.parallel_sgd(train, names, "tmax", "epsilon", epochs=epochs, lam=1.0 / (C * max(n, 1)),
                           epsilon=epsilon, eta0=0.05, seed=seed, init=init)
    pred = RG.linear_predictor(coef, [F.col(c) for c in names])
    test = data.where(F.col("is_test")).withColumn("__p", pred)
    e = F.col("tmax") - F.col("__p")
    return test.agg(F.lit(kernel).alias("kernel"), F.count(F.lit(1)).alias("n_test"),
                    F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"),
                    F.avg((F.abs(e) <= epsilon).cast("double")).alias("within_epsilon"))
