"""Constraint audit, movie similarity and the regression tree's rules."""

import os

import pytest
from pyspark.sql import functions as F

from tessera.operators.constraints import MaxLength, NotNull, Reference, audit_tables
from tessera.operators.similarity import item_pairs
from tessera.plans import ratings, weather_models
from tessera.plans.audit import RAW_CONSTRAINTS_SQL, raw_constraint_check
from tessera.plans.weather import tmax_lag_features
from tests.conftest import DATA_ROOT, assert_same_rows

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_raw_constraints_equal_sql(spark, scale):
    folder = os.path.join(DATA_ROOT, scale)
    assert_same_rows(raw_constraint_check(spark, folder), RAW_CONSTRAINTS_SQL, folder)


def test_rules_are_data(spark):
    tables = {"child": spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (1, None, "yyy"), (2, "a", None), (3, "a,b", "ü ")], "k int, l string, t string"),
              "parent": spark.createDataFrame([(1, "a", "x"), (1, "a", "y"), (None, "a", "x"), (3, "a", "b")], "p bigint, q string, t string"),
              "empty": spark.createDataFrame([], "p int")}
    rules = [NotNull("nulls", "child", "l"), MaxLength("long", "child", "t", 2), Reference("one", "child", ("k",), "parent", ("p",)),
             Reference("two", "child", ("k", "l"), "parent", ("p", "q")), Reference("three", "child", ("k", "l", "t"), "parent", ("p", "q", "t"), "k = 1", "t = 'y'"),
             Reference("back", "parent", ("p",), "empty", ("p",)), NotNull("none", "empty", "p"), Reference("itself", "child", ("k", "l"), "child", ("k", "l"))]
    got = {r.constraint_name: (r.table_name, r.violations) for r in audit_tables(spark, tables.get, rules).collect()}
    assert got == {"nulls": ("child", 1), "long": ("child", 1), "one": ("child", 1), "two": ("child", 2), "three": ("child", 2), "back": ("parent", 3),
                   "none": ("empty", 0), "itself": ("child", 0)}


@pytest.mark.parametrize("scale", SCALES)
def test_similar_movies_equal_sql(spark, scale):
    folder = os.path.join(DATA_ROOT, scale)
    assert_same_rows(ratings.similar_movies(spark, folder), ratings.SIMILAR_MOVIES_SQL, folder, digits=9)


def test_pairs_do_not_depend_on_slices(spark):
    rows = [(u, i, float(1 + (u * i) % 5)) for u in range(12) for i in range(40) if u == 0 or (u + i) % 3]
    table = spark.createDataFrame(rows, "user int, item int, value double")
    pairs = {tuple(r) for r in item_pairs(table, slice_rows=4).collect()}
    values = {(u, i): v for u, i, v in rows}
    want = set()
    for a in range(40):
        for b in range(a + 1, 40):
            both = [values[u, a] * values[u, b] for u in range(12) if (u, a) in values and (u, b) in values]
            want.add((a, b, len(both), sum(both)))
    assert pairs == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tree_rules_follow_from_the_training_rows(spark, scale):
    folder = os.path.join(DATA_ROOT, scale)
    leaves = weather_models.temperature_tree(spark, folder).collect()
    rows = tmax_lag_features(spark, folder).withColumn("is_test", weather_models._split_test()).select("tmax", "lag1", "lag2", "lag3", "is_test").collect()
    assert 1 < len(leaves) <= 32

    def fits(leaf, row):
        return all((leaf[f"{c}_above"] is None or row[c] > leaf[f"{c}_above"]) and (leaf[f"{c}_upto"] is None or row[c] <= leaf[f"{c}_upto"])
                   for c in ("lag1", "lag2", "lag3"))

    placed = [[i for i, leaf in enumerate(leaves) if fits(leaf, r)] for r in rows]
    assert all(len(p) == 1 for p in placed)
    for i, leaf in enumerate(leaves):
        held = [r.tmax for r, p in zip(rows, placed) if p == [i] and not r.is_test]
        assert leaf.rows == len(held) and leaf.prediction == pytest.approx(sum(held) / len(held))
    errors = [(r.tmax - leaves[p[0]].prediction) for r, p in zip(rows, placed) if r.is_test]
    mean = sum(r.tmax for r in rows if not r.is_test) / sum(not r.is_test for r in rows)
    spread = (sum((r.tmax - mean) ** 2 for r in rows if r.is_test) / len(errors)) ** 0.5
    assert leaves[0].test_mse == pytest.approx(sum(e * e for e in errors) / len(errors))
    assert leaves[0].test_mae == pytest.approx(sum(map(abs, errors)) / len(errors)) and leaves[0].test_rmse <= 0.75 * spread


def test_tree_without_rows(spark, tmp_path):
    spark.read.parquet(os.path.join(DATA_ROOT, "odd", "weather_readings.parquet")).where(F.lit(False)).write.parquet(f"{tmp_path}/weather_readings.parquet")
    assert weather_models.temperature_tree(spark, str(tmp_path)).collect() == []
