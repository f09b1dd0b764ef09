"""Graph algorithms as iterated joins and aggregates over edge tables.

Every iterative algorithm checkpoints its state each round (the shared checkpoint folder),
so plans stay small and a lost executor recomputes one round, not the whole history.
Edge tables are ``(src, dst)`` of ``long`` ids; undirected graphs are stored both ways.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import row_index
from tessera.session import ensure_checkpoint_dir


def symmetric(edges: DataFrame) -> DataFrame:
    """Distinct directed pairs in both directions, self loops removed."""
    e = edges.where(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """``(id, neighbours, degree)`` with ascending distinct neighbours."""
    return (symmetric(edges).groupBy(F.col("src").alias("id"))
            .agg(F.sort_array(F.collect_list("dst")).alias("neighbours"))
            .withColumn("degree", F.size("neighbours").cast("int")))


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(id, component)`` with the least id of each component (Kiveris et al., 2014).

    Alternates large-star and small-star rounds on edges oriented ``(u > v)`` until the
    edges form stars around their least vertex; isolated vertices are their own component.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = (edges.where(F.col("src") != F.col("dst"))
         .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct()).checkpoint()
    for _round in range(max_rounds):
        s = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        m = s.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (s.join(m, "u").where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        mm = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(mm, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(mm.select("u", F.col("m").alias("v"))).distinct()).checkpoint()
        e = small
        not_star = (e.groupBy("u").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > 1).limit(1).count()
                    + e.join(e.select(F.col("u").alias("v")).distinct(), "v", "left_semi").limit(1).count())
        if not_star == 0:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    labels = e.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return (vertices.select("id").distinct().join(labels, "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def bfs(edges: DataFrame, sources: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """``(source, id, hops, parent)`` for every vertex reachable from each source.

    The parent is the least neighbour one hop closer to the source.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    adj = symmetric(edges).select(F.col("src").alias("id"), F.col("dst").alias("nb"))
    frontier = sources.select("source", F.col("source").alias("id")).distinct()
    visited = frontier.select("source", "id", F.lit(0).alias("hops"), F.lit(None).cast("long").alias("parent")).checkpoint()
    frontier = visited.select("source", "id")
    for hop in range(1, max_rounds + 1):
        cand = frontier.join(adj, "id").select("source", F.col("nb").alias("id"), F.col("id").alias("parent"))
        new = (cand.join(visited.select("source", "id"), ["source", "id"], "left_anti")
               .groupBy("source", "id").agg(F.min("parent").alias("parent"))
               .withColumn("hops", F.lit(hop))).checkpoint()
        if new.isEmpty():
            break
        visited = visited.unionByName(new.select("source", "id", "hops", "parent")).checkpoint()
        frontier = new.select("source", "id")
    else:
        raise RuntimeError(f"the search did not end in {max_rounds} rounds")
    return visited.select("source", "id", F.col("hops").cast("int"), "parent")


def shortest_paths(weighted: DataFrame, sources: DataFrame, max_rounds: int = 100_000) -> DataFrame:
    """``(source, id, distance)`` under non-negative weights of an undirected ``(src, dst, w)`` table.

    Only vertices whose distance improved are relaxed in the next round.
    """
    ensure_checkpoint_dir(weighted.sparkSession)
    w = weighted.unionByName(weighted.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w"))
    adj = w.select(F.col("src").alias("id"), F.col("dst").alias("nb"), "w")
    dist = sources.select("source", F.col("source").alias("id"), F.lit(0.0).alias("d")).distinct().checkpoint()
    changed = dist
    for _round in range(max_rounds):
        relax = (changed.join(adj, "id").select("source", F.col("nb").alias("id"), (F.col("d") + F.col("w")).alias("nd"))
                 .groupBy("source", "id").agg(F.min("nd").alias("nd")))
        improved = (relax.join(dist, ["source", "id"], "left")
                    .where(F.col("d").isNull() | (F.col("nd") < F.col("d")))
                    .select("source", "id", F.col("nd").alias("d"))).checkpoint()
        if improved.isEmpty():
            break
        dist = (dist.join(improved.select("source", "id"), ["source", "id"], "left_anti")
                .unionByName(improved)).checkpoint()
        changed = improved
    else:
        raise RuntimeError(f"paths did not settle in {max_rounds} rounds")
    return dist.select("source", "id", F.col("d").alias("distance"))


def component_diameters(components: DataFrame, edges: DataFrame, block_bits: int = 4096,
                        max_rounds: int = 100_000) -> DataFrame:
    """Exact diameter (in hops) of every component, ``(component, size, diameter)``.

    All-pairs distances are never materialised: vertices get dense indexes, and for each
    block of ``block_bits`` sources every vertex carries a bitset of the sources that
    have reached it.  One round ORs the neighbours' bitsets (join + ``bit_or``); a
    component's diameter is the last round in which any of its bitsets grew.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    words = max(1, block_bits // 64)
    idx = row_index(components.select("id", "component"), [F.col("id")], "i").cache()
    n = idx.count()
    adj = symmetric(edges).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    last = None
    for start in range(0, n, words * 64):
        block = idx.where((F.col("i") >= start) & (F.col("i") < start + words * 64))
        reach = block.select(F.col("id").alias("v"), ((F.col("i") - start) / 64).cast("int").alias("w"),
                             F.expr(f"shiftleft(1L, cast((i - {start}) % 64 as int))").alias("bits")).checkpoint()
        for rnd in range(1, max_rounds + 1):
            spread_ = (reach.join(adj, reach["v"] == adj["a"]).select(F.col("b").alias("v"), "w", "bits")
                       .unionByName(reach).groupBy("v", "w").agg(F.bit_or("bits").alias("bits")))
            grown = (spread_.join(reach.select("v", "w", F.col("bits").alias("old")), ["v", "w"], "left")
                     .where(F.col("old").isNull() | (F.col("old") != F.col("bits"))).select("v")).distinct().checkpoint()
            if grown.isEmpty():
                break
            comp_round = (grown.join(idx.select(F.col("id").alias("v"), "component"), "v")
                          .select("component").distinct().withColumn("r", F.lit(rnd)))
            last = comp_round if last is None else last.unionByName(comp_round)
            last = last.groupBy("component").agg(F.max("r").alias("r")).checkpoint()
            reach = spread_.checkpoint()
        else:
            raise RuntimeError(f"diameters did not settle in {max_rounds} rounds")
    diam = last if last is not None else spark.createDataFrame([], "component long, r int")
    return (sizes.join(diam, "component", "left")
            .select("component", "component_size", F.coalesce("r", F.lit(0)).cast("int").alias("diameter")))


def laplacian(weighted: DataFrame) -> DataFrame:
    """``L = D - W`` as ``(i, j, v)`` coordinates from an undirected ``(src, dst, w)`` table."""
    both = weighted.unionByName(weighted.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w"))
    off = both.select(F.col("src").alias("i"), F.col("dst").alias("j"), (-F.col("w")).alias("v"))
    deg = both.groupBy(F.col("src").alias("i")).agg(F.sum("w").alias("v")).select("i", F.col("i").alias("j"), "v")
    return deg.unionByName(off)
