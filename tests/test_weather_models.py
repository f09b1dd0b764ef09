import numpy as np

from tessera.operators.regression import elastic_net_from_gram
from tessera.plans import weather_models as M
from tests.conftest import duck


def test_linear_fit_matches_sql_slope(spark, data_dir):
    got = {r.term: r.coefficient for r in M.linear_regression_fit(spark, data_dir).collect()}
    from tessera.plans.weather import TMAX_LAG_FEATURES_SQL
    want = duck(f"SELECT regr_slope(tmax, lag1) AS s, regr_intercept(tmax, lag1) AS i FROM ({TMAX_LAG_FEATURES_SQL})", data_dir)
    assert abs(got["x1"] - want["s"][0]) < 1e-9 and abs(got["intercept"] - want["i"][0]) < 1e-8


def test_high_degree_fits_as_well_as_numpy(spark, data_dir):
    from tessera.plans.weather import tmax_lag_features
    pdf = tmax_lag_features(spark, data_dir).select("tmax", "lag1").toPandas()
    x = (pdf.lag1 - pdf.lag1.mean()) / pdf.lag1.std(ddof=0)
    for degree in (3, 15):
        powers = np.vander(x, degree + 1, increasing=True)
        want = np.linalg.lstsq(powers, pdf.tmax, rcond=None)[0]
        got = np.array([r.coefficient for r in M.linear_regression_fit(spark, data_dir, degree).collect()])
        errors = [((powers @ c - pdf.tmax) ** 2).sum() for c in (got, want)]
        assert errors[0] <= errors[1] * (1 + 1e-6) and np.allclose(got, want, rtol=1e-3, atol=1e-3 * abs(want).max())


def test_metrics_and_loo(spark, data_dir):
    m = M.regression_metrics(spark, data_dir).first()
    assert abs(m.rmse ** 2 - m.mse) < 1e-9 and 0 < m.r2 < 1
    from tessera.plans.weather import tmax_lag_features
    pdf = tmax_lag_features(spark, data_dir).toPandas()
    X = np.column_stack([np.ones(len(pdf)), pdf[["lag1", "lag2", "lag3"]].to_numpy()])
    y = pdf.tmax.to_numpy()
    for alpha in (0.0, 10.0):
        pen = np.eye(4) * alpha
        pen[0, 0] = 0
        A = np.linalg.inv(X.T @ X + pen)
        h = np.einsum("ij,jk,ik->i", X, A, X)
        e = y - X @ (A @ X.T @ y)
        loo = M.leave_one_out(spark, data_dir, alpha=alpha).first()
        assert loo.n == len(y) and abs(loo.loo_mse - np.mean((e / (1 - h)) ** 2)) < 1e-8


def test_cross_validate_summary(spark, data_dir):
    rows = M.cross_validate(spark, data_dir).toPandas()
    for model, g in rows.groupby("model"):
        folds = g[g.fold >= 0]
        summary = g[g.fold == -1].iloc[0]
        assert len(folds) == 5
        assert abs(summary.mse - folds.mse.mean()) < 1e-9
        assert abs(summary.rmse - np.sqrt(folds.mse.mean())) < 1e-9


def test_elastic_net_reduces_to_ols_without_penalty():
    rng = np.random.default_rng(0)
    X = rng.normal(size=(200, 3))
    y = X @ np.array([1.0, -2.0, 0.5]) + rng.normal(scale=0.1, size=200)
    X = X - X.mean(0)
    y = y - y.mean()
    w = elastic_net_from_gram(X.T @ X / 200, X.T @ y / 200, 0.0, 0.5)
    assert np.allclose(w, np.linalg.lstsq(X, y, rcond=None)[0], atol=1e-6)


def test_forest_and_forecast_quality(spark, data_dir):
    rf = M.random_forest_regression(spark, data_dir, trees=30).first()
    assert rf.r2 >= 0.6 and rf.r2 > rf.baseline_r2
    fc = M.temperature_forecast(spark, data_dir).toPandas()
    assert set(fc.step) == set(range(1, 8)) and fc.order.between(1, 19).all()
