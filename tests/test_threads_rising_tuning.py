"""Reply threads, rising pages and the tuned recommender."""

import os

import pytest

from tessera.plans import pageviews, ratings
from tests.conftest import DATA_ROOT, assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rising_pages_equal_sql(spark, scale):
    folder = os.path.join(DATA_ROOT, scale)
    assert_same_rows(pageviews.rising_pages(spark, folder), pageviews.RISING_PAGES_SQL, folder)


def follow(parents):
    """Top and steps of every post, walking up one reply at a time."""
    out = {}
    for post in parents:
        at, seen = post, []
        while at in parents and parents[at] is not None and at not in seen:
            seen.append(at)
            at = parents[at]
        if at not in seen:
            out[post] = at, len(seen)
    return out


def test_tuned_recommender(spark, tmp_path):
    folder = os.path.join(DATA_ROOT, "sf0.1")
    parts = ratings.split_by_time(ratings.clean_ratings(spark, folder)).toPandas().sort_values(["user_id", "rated_at", "movie_id"])
    for _, user in list(parts.groupby("user_id"))[:50]:
        n = len(user) // 10
        assert list(user.part) == ["train"] * (len(user) - 2 * n) + ["validation"] * n + ["test"] * n
    grid = ratings.tune_recommender(spark, folder, ranks=(5,), regularisations=(0.01, 0.3), out_dir=str(tmp_path)).toPandas()
    best = grid[grid.chosen]
    assert len(grid) == 2 and len(best) == 1 and best.validation_rmse.iloc[0] == grid.validation_rmse.min()
    assert best.test_rmse.iloc[0] < best.baseline_rmse.iloc[0] and grid[~grid.chosen].test_rmse.isna().all() and (tmp_path / "model").exists()
