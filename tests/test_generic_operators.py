from pyspark.sql import functions as F

from tessera.functions import columns as CO
from tessera.operators import relational as R
from tessera.sources.tables import read_delimited, read_labelled_files, write_table


def test_cleaning_and_counts(spark):
    df = spark.createDataFrame([(1, -9999.0, "a"), (2, 3.0, None), (3, float("nan"), "a"), (4, 5.0, "b")],
                               "id long, v double, s string")
    clean = R.nullify(df, ["v"], sentinels=[-9999.0])
    assert clean.where(F.col("v").isNull()).count() == 2
    assert R.drop_null_rows(clean).count() == 1
    vc = {r.s: r.n for r in R.value_counts(df, "s").collect()}
    assert vc == {"a": 2, None: 1, "b": 1}
    sh = R.share_where(df, "id > 2").first()
    assert sh.matching == 2 and sh.pct == 50.0
    assert R.value_counts(df, "s", above=1).count() == 1


def test_set_ops_and_ordering(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (3,)], "x long")
    b = spark.createDataFrame([(2,)], "x long")
    assert sorted(r.x for r in R.except_rows(a, b).collect()) == [1, 1, 3]
    assert sorted(r.x for r in R.except_rows(a, b, distinct=True).collect()) == [1, 3]
    assert [r.x for r in R.intersect_rows(a, b).collect()] == [2]
    assert [r.x for r in R.top_k(a, [F.col("x").desc()], 2, offset=1).collect()] == [2, 1]
    u = R.union_labelled({"a": a, "b": b})
    assert u.where("source = 'b'").count() == 1


def test_scaling_and_encoding(spark):
    df = spark.createDataFrame([(1.0, "x"), (2.0, "y"), (3.0, "x")], "v double, c string")
    z = [r.v for r in R.standardize(df, ["v"]).collect()]
    assert abs(sum(z)) < 1e-12 and abs(sum(t * t for t in z) / 3 - 1) < 1e-12
    mm = [r.v for r in R.min_max_scale(df, ["v"]).orderBy("v").collect()]
    assert mm == [0.0, 0.5, 1.0]
    oh = R.one_hot(df, ["c"])
    assert set(oh.columns) >= {"c_x", "c_y"} and oh.agg(F.sum("c_x")).first()[0] == 2
    assert [r.v for r in R.binarize(df, ["v"], 2.0).collect()] == [0, 0, 1]
    sp = R.train_test_split(spark.range(1000).withColumnRenamed("id", "k"), "k")
    share = sp.where("is_train").count() / 1000
    assert 0.6 < share < 0.8


def test_column_helpers(spark):
    df = spark.createDataFrame([("Level", [1.0, 3.0, 2.0], ["a", "b", "a"], [1, 2, 3])],
                               "s string, arr array<double>, ks array<string>, vs array<int>")
    r = df.select(CO.is_palindrome(F.col("s")).alias("p"), CO.row_mean(F.col("arr")).alias("m"),
                  CO.arg_max(F.col("arr")).alias("am"), CO.map_from_pairs_first_wins(F.col("ks"), F.col("vs")).alias("mp"),
                  CO.tally(F.col("ks")).alias("t")).first()
    assert r.p and r.m == 2.0 and r.am == 1 and r.mp == {"a": 1, "b": 2} and r.t == {"a": 2, "b": 1}


def test_delimited_and_labelled_files(spark, tmp_path):
    df = spark.createDataFrame([(1, "a|b"), (2, "c")], "id int, name string")
    write_table(df, str(tmp_path / "tsv"), fmt="tsv", header=False)
    back = read_delimited(spark, str(tmp_path / "tsv"), sep="\t", names=["id", "name"])
    assert sorted(r.name for r in back.collect()) == ["a|b", "c"]
    (tmp_path / "files" / "spam").mkdir(parents=True)
    (tmp_path / "files" / "ham").mkdir(parents=True)
    # made-up message bodies for the test
    (tmp_path / "files" / "spam" / "m1.txt").write_bytes(b"win money now")
    (tmp_path / "files" / "ham" / "m2.txt").write_bytes(b"meeting at noon")
    files = read_labelled_files(spark, str(tmp_path / "files"))
    assert {r.label for r in files.collect()} == {"spam", "ham"}


def test_selected_and_sorted_rows(spark):
    df = spark.createDataFrame([(3, "b", 1.0), (1, "b", 2.0), (2, "a", 3.0)], "id int, kind string, kind_score double")
    assert R.select_columns(df, keep=["kind", "id"], rename={"id": "number"}).columns == ["kind", "number"]
    assert R.select_columns(df, like="kind", drop=["kind"]).columns == ["kind_score"]
    assert [r.id for r in R.sort_rows(df, [F.desc("kind")], "id").collect()] == [1, 3, 2]


def test_rounding_letters_and_map_updates(spark):
    df = spark.createDataFrame([(0.5, "abc", {"x": 1}), (1.5, "zb", {"y": 2}), (-2.5, None, None)], "v double, s string, m map<string,int>")
    got = df.select(CO.round_half_even(F.col("v")).alias("r"), CO.third_letter(F.col("s")).alias("l"), CO.map_lookup(F.col("m"), "x").alias("x"),
                    CO.map_update_existing(F.col("m"), "x", 9).alias("m")).collect()
    assert [tuple(r) for r in got] == [(0.0, "c", 1, {"x": 9}), (2.0, "", None, {"y": 2}), (-2.0, None, None, None)]
