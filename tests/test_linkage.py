"""Agglomerative clustering against merging the nearest clusters one by one."""

import numpy as np
import pytest

from tessera.operators.linkage import cut_tree, single_linkage


def nearest_merges(xy):
    """Heights of all merges in order, and the groups after each, by comparing all pairs."""
    distance = np.sqrt(((xy[:, None] - xy[None]) ** 2).sum(2))
    group = np.arange(len(xy))
    a, b = np.triu_indices(len(xy), 1)
    steps = []
    for k in np.lexsort((b, a, distance[a, b])):
        if group[a[k]] != group[b[k]]:
            group = np.where(group == max(group[a[k]], group[b[k]]), min(group[a[k]], group[b[k]]), group)
            steps.append((distance[a[k], b[k]], group.copy()))
    return steps


@pytest.mark.parametrize("few_edges, thin", [(100_000, 1), (10, 6)])
def test_single_linkage_equals_brute_force(spark, few_edges, thin):
    rng = np.random.default_rng(6)
    xy = np.vstack([rng.normal(size=(200, 2)), rng.normal(size=(150, 2)) * 0.1 + [5, 0], rng.uniform(-40, 40, (100, 2)), np.tile([[1.0, 2.0]], (20, 1)),
                    [[i % 6, i // 6 + 60] for i in range(30)]])[::thin]
    points = spark.createDataFrame([(i, *p) for i, p in enumerate(xy.tolist())], "id bigint, x double, y double")
    steps = nearest_merges(xy)
    merges = single_linkage(points, few_edges)
    assert np.allclose(sorted(r.height for r in merges.collect()), [h for h, _ in steps])
    for k in (1, 4, 12):
        got = {r.id: r.component for r in cut_tree(points, merges, k).collect()}
        assert len(set(got.values())) == k
        if steps[-k][0] > (steps[-k - 1][0] + 1e-9):
            assert [got[i] for i in range(len(xy))] == steps[-k][1].tolist()


@pytest.mark.parametrize("rows", [[], [(7, 1.0, 1.0)], [(7, 1.0, 1.0), (9, 1.0, 1.0)]])
def test_few_points(spark, rows):
    points = spark.createDataFrame(rows, "id bigint, x double, y double")
    assert [tuple(r) for r in single_linkage(points).collect()] == [(7, 9, 0.0)][:max(0, len(rows) - 1)]
