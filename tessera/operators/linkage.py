"""Exact single-linkage clustering of 2-D points: the merges are the edges of the minimum spanning tree.

The tree grows by reach.  At each reach, points meet others of neighbouring grid cells, but only
where more than one component is near, and every two components keep their shortest edge.  These
edges then merge components by Boruvka's rounds: each component takes its shortest edge, until no
edge within reach is left.  Once few edges are left, the driver settles them at once.  The reach
doubles until all points hang together.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.graph import connected_components
from tessera.operators.joins import is_small
from tessera.session import ensure_checkpoint_dir, scratch_path

MERGES = "a bigint, b bigint, height double"


def _edges_within(points: DataFrame, reach: float) -> DataFrame:
    """The shortest ``edge`` of at most ``reach`` between every two components ``u < v``."""
    placed = points.withColumns({c: F.floor(F.col(x) / reach) for c, x in (("cx", "x"), ("cy", "y"))})
    steps = F.array(*[F.struct(F.lit(i).alias("dx"), F.lit(j).alias("dy")) for i in (-1, 0, 1) for j in (-1, 0, 1)])

    def around(rows: DataFrame, *kept) -> DataFrame:
        return rows.select("*", F.inline(steps)).select((F.col("cx") + F.col("dx")).alias("cx"), (F.col("cy") + F.col("dy")).alias("cy"), *kept)

    cells = placed.groupBy("cx", "cy").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    mixed = around(cells, "least", "most").groupBy("cx", "cy").agg(F.min("least").alias("least"), F.max("most").alias("most")).where("least <> most")
    near = placed.join(mixed.select("cx", "cy"), ["cx", "cy"])
    left = around(near, F.col("id").alias("a"), F.col("x").alias("ax"), F.col("y").alias("ay"), F.col("component").alias("u"))
    right = near.select("cx", "cy", F.col("id").alias("b"), F.col("x").alias("bx"), F.col("y").alias("by"), F.col("component").alias("v"))
    height = F.sqrt((F.col("ax") - F.col("bx")) ** 2 + (F.col("ay") - F.col("by")) ** 2)
    met = left.join(right, ["cx", "cy"]).where("u < v").withColumn("height", height).where(F.col("height") <= reach)
    return met.groupBy("u", "v").agg(F.min(F.struct("height", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))).alias("edge"))


def _relabelled(rows: DataFrame, groups: DataFrame, column: str) -> DataFrame:
    """``column`` with each component's new name; components without one keep theirs."""
    names = groups.select(F.col("id").alias(column), F.col("component").alias("__new"))
    return rows.join(names, column, "left").withColumn(column, F.coalesce("__new", column)).drop("__new")


def _round(edges: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """The shortest edge of every component, and the new names of the components they join."""
    ends = edges.select(F.explode(F.array("u", "v")).alias("end"), F.struct("edge", "u", "v").alias("pick"))
    ends.groupBy("end").agg(F.min("pick").alias("pick")).select("pick.edge.*", "pick.u", "pick.v").distinct().write.parquet(path)
    picks = edges.sparkSession.read.parquet(path)
    return picks, connected_components(picks.select(F.explode(F.array("u", "v")).alias("id")), picks.select(F.col("u").alias("src"), F.col("v").alias("dst")))


def _settle(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All edges of the tree among a few edges, by taking them in order, and the new names of their components."""
    spark = edges.sparkSession
    parent: dict[int, int] = {}

    def root(c: int) -> int:
        while parent.setdefault(c, c) != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    picks = []
    for r in sorted(edges.collect(), key=lambda r: tuple(r["edge"])):
        u, v = root(r["u"]), root(r["v"])
        if u != v:
            parent[max(u, v)] = min(u, v)
            picks.append((r["edge"]["a"], r["edge"]["b"], r["edge"]["height"]))
    return spark.createDataFrame(picks, MERGES), spark.createDataFrame([(c, root(c)) for c in list(parent)], "id bigint, component bigint")


def single_linkage(points: DataFrame, few_edges: int = 100_000) -> DataFrame:
    """``(a, b, height)``: the merges of single linkage, one fewer than there are points.

    Takes ``(id, x, y)`` with distinct integer identifiers and finite coordinates.  At its
    height a merge joins the clusters that hold points ``a`` and ``b``; equal heights are taken
    in the order of ``a`` and ``b``.  Points in the same place merge at height 0.  At most
    ``few_edges`` edges reach the driver.
    """
    spark = points.sparkSession
    ensure_checkpoint_dir(spark)
    path = scratch_path(spark, "single_linkage")
    places = points.groupBy("x", "y").agg(F.min("id").alias("first"))
    points.join(places, ["x", "y"]).where("id > first").select(F.col("first").alias("a"), F.col("id").alias("b"), F.lit(0.0).alias("height")).write.parquet(f"{path}/part=0")
    state = places.select(F.col("first").alias("id"), "x", "y", F.col("first").alias("component")).checkpoint()
    n_open, *box = state.agg(F.count("id"), *[f(c) for c in ("x", "y") for f in (F.min, F.max)]).first()
    reach = max(box[1] - box[0], box[3] - box[2]) / math.sqrt(n_open) if n_open > 1 else 0.0
    part = 0
    while n_open > 1:
        edges = _edges_within(state, reach).checkpoint()
        while not edges.isEmpty():
            part += 1
            few = is_small(edges, few_edges)
            picks, names = _settle(edges) if few else _round(edges, f"{path}/picks={part}")
            picks.select("a", "b", "height").write.parquet(f"{path}/part={part}")
            n_open -= picks.count()
            state = _relabelled(state, names, "component").checkpoint()
            if few:
                break
            edges = _relabelled(_relabelled(edges, names, "u"), names, "v").where("u <> v").groupBy(
                F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).agg(F.min("edge").alias("edge")).checkpoint()
        reach *= 2
    return spark.read.schema(MERGES).parquet(*[f"{path}/part={i}" for i in range(part + 1)])


def cut_tree(points: DataFrame, merges: DataFrame, k: int) -> DataFrame:
    """``(id, component)`` of the ``k`` clusters that are left when the ``k - 1`` highest merges are undone."""
    undone = merges.orderBy(F.desc("height"), F.desc("a"), F.desc("b")).limit(k - 1)
    kept = merges.join(undone, ["a", "b"], "left_anti")
    return connected_components(points.select("id"), kept.select(F.col("a").alias("src"), F.col("b").alias("dst")))
