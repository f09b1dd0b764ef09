"""Penalised, margin and density models against the conditions that define them."""

import numpy as np
import pytest
from tessera.plans import embeddings as EB
from tessera.plans import weather_models as M
from tessera.plans.weather import tmax_lag_features
from tests.conftest import sf_dir

LAGS = ["lag1", "lag2", "lag3"]


@pytest.mark.parametrize("l1_ratio", [0.0, 0.5, 1.0])
def test_penalised_fits_are_optimal(spark, data_dir, l1_ratio):
    rows = tmax_lag_features(spark, data_dir).select("tmax", *LAGS).toPandas()
    x = ((rows[LAGS] - rows[LAGS].mean()) / rows[LAGS].std(ddof=0)).to_numpy()
    for r in M.regularized_path(spark, data_dir, l1_ratio=l1_ratio).collect():
        w = np.array([r[f"w_{c}"] for c in LAGS])
        errors = rows.tmax.to_numpy() - x @ w - r.intercept
        pull = x.T @ errors / len(x) - r.alpha * (1 - l1_ratio) * w
        assert r.mse == pytest.approx((errors ** 2).mean()) and abs(errors.mean()) < 1e-8
        assert np.allclose(pull[w != 0], r.alpha * l1_ratio * np.sign(w[w != 0]), atol=1e-6) and (abs(pull) <= r.alpha * l1_ratio + 1e-6).all()


def test_linear_svm_minimises_its_objective(spark):
    folder = sf_dir("sf0.001")
    found = EB.linear_svm(spark, folder).toPandas().sort_values("vec_id")
    table = spark.read.parquet(f"{folder}/embeddings.parquet").where("embedding is not null").toPandas().sort_values("vec_id")
    x = np.column_stack([np.ones(len(table)), np.array(table.embedding.tolist(), float)])
    y = np.where(table.label == 0, 1, -1)
    plane = np.linalg.lstsq(x, found.decision.to_numpy(), rcond=None)[0]
    assert np.allclose(x @ plane, found.decision)

    def objective(p):
        return (p[1:] ** 2).sum() / 2 + np.maximum(0, 1 - y * (x @ p)).sum()

    rng = np.random.default_rng(0)
    best = objective(plane)
    nearby = [objective(plane + size * rng.normal(size=len(plane))) for size in (0.001, 0.01, 0.1, 0.5) for _ in range(100)]
    assert best <= min(nearby) * (1 + 1e-4) and best <= objective(np.eye(len(plane))[0] * -1) * (1 + 1e-4)
    assert (found.on_margin == (y * found.decision <= 1)).all() and (found.prediction == np.where(found.decision >= 0, 1, -1)).all()


def plain_dbscan(ids, xy, eps, min_points):
    """Cluster of every id that isn't noise, by comparing all pairs."""
    near = np.sqrt(((xy[:, None] - xy[None]) ** 2).sum(2)) <= eps
    core = near.sum(1) >= min_points
    name = {i: ids[i] for i in np.flatnonzero(core)}
    changed = True
    while changed:
        changed = False
        for i in name:
            least = min(name[j] for j in np.flatnonzero(near[i] & core))
            changed |= least < name[i]
            name[i] = least
    borders = {i: min(name[j] for j in np.flatnonzero(near[i] & core)) for i in np.flatnonzero(~core) if (near[i] & core).any()}
    return {ids[i]: int(c) for i, c in (name | borders).items()}


def test_density_clusters_at_rising_radii(spark):
    folder = sf_dir("sf0.001")
    points = EB.points(spark, folder).toPandas()
    left, want = points, {i: (-1, None) for i in points.id}
    for level, eps in enumerate((0.01, 0.02, 0.04)):
        clusters = plain_dbscan(left.id.to_numpy(), left[["x", "y"]].to_numpy(), eps, 4)
        sizes = {c: list(clusters.values()).count(c) for c in set(clusters.values())}
        taken = {i: (c, level) for i, c in clusters.items() if sizes[c] >= 20}
        want |= taken
        left = left[~left.id.isin(taken)]
    got = {r.id: (r.cluster, r.level) for r in EB.multi_density_dbscan(spark, folder).collect()}
    assert got == want and len({c for c, _ in want.values()}) > 1


def test_support_vector_regression_is_close_to_least_squares(spark, data_dir):
    rows = tmax_lag_features(spark, data_dir).withColumn("is_test", M._split_test()).toPandas()
    x = np.column_stack([np.ones(len(rows)), rows[LAGS].to_numpy()])
    test = rows.is_test.to_numpy()
    plane = np.linalg.lstsq(x[~test], rows.tmax[~test], rcond=None)[0]
    least = np.sqrt(((rows.tmax[test] - x[test] @ plane) ** 2).mean())
    linear, rbf = (M.svm_regression(spark, data_dir, kernel=k).first() for k in ("linear", "rbf"))
    assert linear.n_test == rbf.n_test == test.sum() and linear.rmse <= 1.1 * least
    assert rbf.rmse <= 0.75 * rows.tmax[test].std()
