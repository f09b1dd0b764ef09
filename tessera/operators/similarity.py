"""Cosine similarity of the items of a sparse user-item table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import bounded_broadcast


def item_pairs(ratings: DataFrame, slice_rows: int = 256) -> DataFrame:
    """``(a, b, common_users, product)`` for all items ``a < b`` that some user rated both.

    Takes one row per ``(user, item)`` with a ``value``.  A user's ratings are dealt into slices
    of about ``slice_rows`` rows, and every two slices meet under a key of their own, so the
    pairs of a very active user spread over many tasks.
    """
    active = ratings.groupBy("user").agg(F.ceil(F.count("item") / slice_rows).cast("int").alias("slices")).where("slices > 1")
    sliced = ratings.join(bounded_broadcast(active), "user", "left").withColumn("slices", F.coalesce("slices", F.lit(1))).withColumn(
        "slice", F.pmod(F.xxhash64("item"), F.col("slices")).cast("int"))
    later = F.explode(F.sequence("slice", F.col("slices") - 1))
    earlier = F.explode(F.sequence(F.lit(0), "slice"))
    left = sliced.select("user", F.col("slice").alias("i"), later.alias("j"), F.col("item").alias("x"), F.col("value").alias("x_value"))
    right = sliced.select("user", earlier.alias("i"), F.col("slice").alias("j"), F.col("item").alias("y"), F.col("value").alias("y_value"))
    met = left.join(right, ["user", "i", "j"]).where("i < j or x < y")
    return met.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(
        F.count("x").alias("common_users"), F.sum(F.col("x_value") * F.col("y_value")).alias("product"))


def similar_items(ratings: DataFrame, k: int = 10, slice_rows: int = 256) -> DataFrame:
    """``(item, rank, similar, common_users, similarity)``: each item's ``k`` most similar ones by cosine.

    Items without a rating by a common user aren't similar.  Similarities are ranked after
    rounding to 9 decimals, and ties go to the smaller item.
    """
    norms = bounded_broadcast(ratings.groupBy("item").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm")))
    pairs = (item_pairs(ratings, slice_rows)
             .join(norms.select(F.col("item").alias("a"), F.col("norm").alias("a_norm")), "a")
             .join(norms.select(F.col("item").alias("b"), F.col("norm").alias("b_norm")), "b")
             .withColumn("similarity", F.col("product") / (F.col("a_norm") * F.col("b_norm"))))
    both = F.array(F.struct(F.col("a").alias("item"), F.col("b").alias("similar")), F.struct(F.col("b").alias("item"), F.col("a").alias("similar")))
    best = Window.partitionBy("item").orderBy(F.desc(F.round("similarity", 9)), "similar")
    return (pairs.select(F.inline(both), "common_users", "similarity").withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("item", "rank", "similar", "common_users", "similarity"))
