"""Join helpers.

A side is broadcast only when its size is proven: ``bounded_broadcast`` counts at most
``max_rows + 1`` rows (the limit stops the scan early) and hints a broadcast only under the
bound.  Beyond it the join is left to the planner, where adaptive execution still converts
a small-at-runtime side to a broadcast and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 200_000


def is_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df`` unchanged."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def lookup_join(facts: DataFrame, dim: DataFrame, on, how: str = "left",
                max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Attach dimension attributes to facts by an equi join on ``on``."""
    return facts.join(bounded_broadcast(dim, max_rows), on, how)


def nest_join(parent: DataFrame, child: DataFrame, parent_key: str, child_key: str,
              fields: list[str], order_by: str, name: str) -> DataFrame:
    """Left outer join nesting the projected child rows in a sorted array; ``[]`` if none.

    The children are grouped before the join, so each parent meets one row.
    """
    structs = F.struct(*[F.col(c) for c in [order_by] + [f for f in fields if f != order_by]])
    nested = (child.where(F.col(child_key).isNotNull())
              .groupBy(F.col(child_key).alias("__k"))
              .agg(F.sort_array(F.collect_list(structs)).alias("__arr")))
    out = parent.join(nested, parent[parent_key] == nested["__k"], "left")
    arr = F.transform(F.col("__arr"), lambda x: F.struct(*[x[f].alias(f) for f in fields]))
    return out.withColumn(name, F.when(F.col("__k").isNull(), F.slice(arr, 1, 0)).otherwise(arr)
                          ).drop("__k", "__arr")
