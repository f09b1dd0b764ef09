"""Relational building blocks: row indexing, unpivoting, profiling and constraint checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir


def row_index(df: DataFrame, order: list, name: str = "__idx") -> DataFrame:
    """A contiguous 0-based index of ``df`` under ``order``, without a single-task window.

    The frame is range-sorted and checkpointed (so partition ids are stable), each
    partition's row count is collected (one row per partition), and the index is the
    partition's offset plus the row's position inside it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    s = df.orderBy(*order).withColumn("__mid", F.monotonically_increasing_id()).checkpoint()
    pid = (F.col("__mid") / F.lit(1 << 33)).cast("long")
    counts = sorted((r["p"], r["c"]) for r in s.groupBy(pid.alias("p")).agg(F.count(F.lit(1)).alias("c")).collect())
    offsets, acc = {}, 0
    for p, c in counts:
        offsets[p] = acc
        acc += c
    if not offsets:
        return s.withColumn(name, F.lit(0).cast("long")).drop("__mid")
    mapping = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))])
    local = F.col("__mid") - pid * F.lit(1 << 33)
    return s.withColumn(name, (mapping[pid] + local).cast("long")).drop("__mid")


def group_row_index(df: DataFrame, group: str, order: list, name: str = "__gidx") -> DataFrame:
    """0-based position of each row inside its group under ``order`` (distributed)."""
    idx = row_index(df, [F.col(group)] + order, "__idx")
    starts = idx.groupBy(group).agg(F.min("__idx").alias("__start"), F.count(F.lit(1)).alias("__gsize"))
    return idx.join(starts, group).withColumn(name, F.col("__idx") - F.col("__start")).drop("__idx", "__start")


def unpivot_columns(df: DataFrame, ids: list[str], cols: list[str], name: str = "column_name",
                    value: str = "value", cast: str = "double") -> DataFrame:
    """Long form ``(ids..., name, value)`` of ``cols`` cast to one type."""
    return df.select(*ids, *[F.col(c).cast(cast).alias(c) for c in cols]).unpivot(ids, cols, name, value)


def profile_columns(df: DataFrame, categorical_max: int = 50) -> DataFrame:
    """Per column: position, type, null count, exact distinct count, categorical flag; one pass."""
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        aggs += [F.count_if(F.col(f.name).isNull()).alias(f"n{i}"), F.count_distinct(f.name).alias(f"d{i}")]
    r = df.agg(*aggs).first()
    rows = []
    for i, f in enumerate(fields):
        dtype = f.dataType.simpleString()
        rows.append((i + 1, f.name, dtype, int(r[f"n{i}"]), int(r[f"d{i}"]),
                     dtype == "string" and int(r[f"d{i}"]) <= categorical_max))
    return df.sparkSession.createDataFrame(
        rows, "position int, column_name string, data_type string, nulls bigint, distinct bigint, categorical boolean")


def sparse_columns(df: DataFrame, cols: list[str], share: float = 0.5, zero_is_missing: bool = True) -> DataFrame:
    """Columns whose share of null (and zero) cells is strictly above ``share``."""
    def missing(c):
        m = F.col(c).isNull()
        return (m | (F.col(c) == 0)) if zero_is_missing else m
    r = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count_if(missing(c)).alias(c) for c in cols]).first()
    n = r["__n"]
    rows = [(c, r[c] / n) for c in cols if n and r[c] / n > share]
    return df.sparkSession.createDataFrame(rows, "column_name string, share double")


def pearson(a: Column, b: Column) -> Column:
    """Pearson r as an aggregate, null (not an error) when either column is constant."""
    return F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))


def correlation_pairs(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(a, b, r)`` for every pair a before b (null when a column is constant).

    Two passes: column means, then every partition sums the centred cross products with
    numpy; Spark's driver only receives one d x d matrix per partition.  The columns must
    be null-free (a null would make its sums NaN).
    """
    import numpy as np
    from tessera.operators.linalg import partition_sums
    d = len(cols)
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    mu = np.array([means[c] or 0.0 for c in cols])
    sums = partition_sums(df, cols, lambda X, mu=mu: ((X - mu).T @ (X - mu)).ravel(), d * d).reshape(d, d)
    rows = []
    for i in range(d):
        for j in range(i + 1, d):
            den = sums[i, i] * sums[j, j]
            rows.append((cols[i], cols[j], float(sums[i, j] / np.sqrt(den)) if den > 0 else None))
    return df.sparkSession.createDataFrame(rows, "a string, b string, r double")


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct non-null values and null cells per column, one aggregation."""
    cols = df.columns
    r = df.agg(*[F.count_distinct(c).alias(f"d{i}") for i, c in enumerate(cols)],
               *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)]).first()
    return df.sparkSession.createDataFrame([(c, int(r[f"d{i}"]), int(r[f"n{i}"])) for i, c in enumerate(cols)],
                                           "column_name string, n_distinct bigint, nulls bigint")


def select_columns(df: DataFrame, keep=None, drop=(), like: str | None = None, rename: dict | None = None) -> DataFrame:
    """Keep listed columns (or those containing ``like``), drop others, rename by mapping."""
    cols = list(keep) if keep else [c for c in df.columns if like is None or like in c]
    out = df.select(*[c for c in cols if c not in set(drop)])
    return out.withColumnsRenamed(rename) if rename else out


def nullify(df: DataFrame, cols: list[str], sentinels=(), keep_if=None) -> DataFrame:
    """Turn sentinel values (and NaN), or cells failing ``keep_if(col)``, into nulls."""
    out = df
    for c in cols:
        bad = F.col(c).isin(list(sentinels)) if sentinels else F.lit(False)
        if dict(df.dtypes)[c] in ("double", "float"):
            bad = bad | F.isnan(c)
        if keep_if is not None:
            bad = bad | ~keep_if(F.col(c))
        out = out.withColumn(c, F.when(F.coalesce(bad, F.lit(False)), F.lit(None)).otherwise(F.col(c)))
    return out


def drop_null_rows(df: DataFrame, cols=None) -> DataFrame:
    return df.na.drop(how="any", subset=list(cols) if cols else None)


def value_counts(df: DataFrame, col: str, above: int | None = None) -> DataFrame:
    """Rows per value, optionally only values with strictly more than ``above`` rows."""
    out = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return out.where(F.col("n") > above) if above is not None else out


def share_where(df: DataFrame, predicate) -> DataFrame:
    """Count and percentage of rows matching ``predicate`` (a column or SQL text)."""
    pred = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.agg(F.count_if(pred).alias("matching"), F.count(F.lit(1)).alias("rows")).withColumn(
        "pct", F.try_divide(F.lit(100.0) * F.col("matching"), F.col("rows")))


def union_labelled(frames: dict, tag: str = "source") -> DataFrame:
    """Bag union by column name, tagging each row with its input's key."""
    out = None
    for name, f in frames.items():
        t = f.withColumn(tag, F.lit(name))
        out = t if out is None else out.unionByName(t, allowMissingColumns=True)
    return out


def except_rows(a: DataFrame, b: DataFrame, on=None, distinct: bool = False) -> DataFrame:
    """Rows of ``a`` with no equal row (or key) in ``b``; ``a``'s repeats are kept unless distinct."""
    if distinct:
        return a.subtract(b)
    keys = list(on) if on else a.columns
    return a.join(b.select(*keys).distinct(), [a[k].eqNullSafe(b[k]) for k in keys] if not on else keys, "left_anti")


def intersect_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both."""
    return a.intersect(b)


def sort_rows(df: DataFrame, keys: list, id_col: str) -> DataFrame:
    """Stable sort: the keys, then the id column as the final tie-break."""
    return df.orderBy(*keys, F.col(id_col))


def top_k(df: DataFrame, order: list, k: int, offset: int = 0) -> DataFrame:
    """Rows ``offset .. offset + k - 1`` under an explicit order (head, slice, arg-max)."""
    return df.orderBy(*order).offset(offset).limit(k) if offset else df.orderBy(*order).limit(k)


def standardize(df: DataFrame, cols: list[str], ddof: int = 0, fit: DataFrame | None = None) -> DataFrame:
    """z-scores with moments from ``fit`` (default: ``df``); population deviation unless ddof=1."""
    src = fit if fit is not None else df
    sd = F.stddev_pop if ddof == 0 else F.stddev_samp
    r = src.agg(*[x for c in cols for x in (F.avg(c).alias(f"m_{c}"), sd(c).alias(f"s_{c}"))]).first()
    return df.withColumns({c: (F.col(c) - F.lit(r[f"m_{c}"])) / F.lit(r[f"s_{c}"]) if r[f"s_{c}"] else F.lit(0.0)
                           for c in cols})


def min_max_scale(df: DataFrame, cols: list[str], per_column: bool = True, fit: DataFrame | None = None) -> DataFrame:
    """Scale to [0, 1] per column or over all listed columns together; a constant gives 0."""
    src = fit if fit is not None else df
    r = src.agg(*[x for c in cols for x in (F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}"))]).first()
    if per_column:
        bounds = {c: (r[f"lo_{c}"], r[f"hi_{c}"]) for c in cols}
    else:
        lo = min(r[f"lo_{c}"] for c in cols)
        hi = max(r[f"hi_{c}"] for c in cols)
        bounds = {c: (lo, hi) for c in cols}
    return df.withColumns({c: F.try_divide(F.col(c) - F.lit(lo), F.lit(hi - lo)) if hi != lo else F.lit(0.0)
                           for c, (lo, hi) in bounds.items()})


def one_hot(df: DataFrame, cols: list[str], levels: dict | None = None) -> DataFrame:
    """One ``column_value`` 0/1 column per level, none dropped; pass ``levels`` to reuse train levels."""
    lv = levels or {c: sorted(r[0] for r in df.select(c).distinct().collect() if r[0] is not None) for c in cols}
    out = df
    for c in cols:
        out = out.withColumns({f"{c}_{v}": (F.col(c) == F.lit(v)).cast("int") for v in lv[c]})
    return out


def binarize(df: DataFrame, cols: list[str], threshold: float) -> DataFrame:
    """1 where the value is strictly above the threshold, else 0."""
    return df.withColumns({c: (F.col(c) > F.lit(threshold)).cast("int") for c in cols})


def train_test_split(df: DataFrame, id_col: str, share: float = 0.7, seed: int = 42) -> DataFrame:
    """Add ``is_train`` from a seeded hash of the id: repeatable and partition-independent."""
    from tessera.functions.hashing import in_share
    return df.withColumn("is_train", in_share(F.col(id_col), share, seed))
