import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.hard_negatives import mine_hard_negatives, score_bounds

SCHEMA = "vec_id bigint, embedding array<double>, label string, rank int, positives string"


def brute_force(rows, n_positives, n_negatives):
    clean = {}
    for i, v, label in rows:
        if None in (i, v, label) or len(v) != 8 or any(x is None or not math.isfinite(x) for x in v) or max(map(abs, v)) > 1e6:
            continue
        clean[i] = min(clean.get(i, (label, v)), (label, v))
    clean = {i: (label, [math.floor(256 * x) for x in v]) for i, (label, v) in clean.items()}
    out = []
    for a, (label, v) in clean.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in clean.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:n_positives]:
            fits = [(-s, i) for s, i, other in scored if other != label and 80 * -p <= 100 * -s <= 100 * -p]
            out += [(a, positive, r + 1, i, -p, s) for r, (s, i) in enumerate(fits[:n_negatives])]
    return sorted(out)


def invented_rows(size):
    """Rows around a few directions, of unequal lengths, with repeats and unusable ones."""
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(5)]
    rows = [(i, [size * (c + rng.gauss(0, 0.3)) * (1 + i % 3) for c in rng.choice(centres)], rng.choice("abc")) for i in range(400)]
    rows += [(1000 + i, rows[10][1], "b") for i in range(30)]
    return rows + rows[:20] + [(20, rows[5][1], "a"), (2000, None, "a"), (2010, [1.0] * 8, None), (None, [1.0] * 8, "a"), (2020, [0.0] * 8, "a"), (2030, [0.0] * 8, "b"),
                               (2040, [1.0] * 7, "a"), (2050, [], "a"), (2060, [1.0] * 7 + [None], "a"), (2070, [1.0] * 7 + [float("nan")], "a"),
                               (2080, [float("inf")] * 8, "a"), (2090, [1e300] * 8, "a")]


@pytest.mark.parametrize("size", [0.1, 1e5])
def test_negatives_equal_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr("tessera.llm.hard_negatives.BLOCK_ROWS", 150)
    monkeypatch.setattr("tessera.llm.hard_negatives.GROUP_ROWS", 16)
    rows = invented_rows(size)
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(3)
    got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, n_positives=4, n_negatives=3)
    want = brute_force(rows, 4, 3)
    assert len(want) > 100 and sorted(map(tuple, got.collect())) == want


def test_empty_tables_and_no_anchor(spark):
    table = spark.createDataFrame([(1, [1.0], "a", 1, "x")], SCHEMA)
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []
    assert mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect() == []
    assert mine_hard_negatives(table, F.col("vec_id") == 1).collect() == []


def test_bounds_hold_for_every_member():
    rng = np.random.default_rng(1)
    for spread in (0.01, 0.3, 5):
        members = (rng.normal(size=8) + spread * rng.normal(size=(20, 8))) * rng.uniform(1, 100, (20, 1))
        candidates = np.vstack([members, rng.normal(size=(200, 8)) * 50, np.zeros((1, 8))])
        bounds = np.outer(np.linalg.norm(members, axis=1), score_bounds(members, candidates))
        assert (members @ candidates.T <= bounds + 1e-9).all()


def test_repeated_anchors_are_not_broadcast(spark):
    table = spark.createDataFrame([(*r, 1, "x") for r in invented_rows(0.1)], SCHEMA)
    plan = mine_hard_negatives(table, F.col("vec_id") % 10 == 0)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
