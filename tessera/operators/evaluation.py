"""Classification and clustering quality from prediction tables (small aggregates)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_matrix(df: DataFrame, label: str, prediction: str, classes: list) -> DataFrame:
    """Count and share of every (label, prediction) pair of ``classes``, zero cells included."""
    spark = df.sparkSession
    counts = df.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n"))
    total = df.select(F.count(F.lit(1))).scalar()
    grid = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction")) for a in classes for b in classes])
    cells = spark.range(1).select(F.inline(grid))
    return (cells.join(counts, ["label", "prediction"], "left")
            .select("label", "prediction", F.coalesce("n", F.lit(0)).alias("n"))
            .withColumn("share", F.try_divide(F.col("n").cast("double"), total)))


def _ratio(a, b):
    return a / b if b else None


def class_report_rows(df: DataFrame, label: str, prediction: str, classes: list, names=None,
                      with_fpr: bool = True, averages: bool = False):
    """Per-class precision, recall, F1, support (and FP/(FP+TN)); accuracy on every row."""
    cells = {(r["l"], r["p"]): r["n"] for r in
             df.groupBy(F.col(label).alias("l"), F.col(prediction).alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(cells.values())
    correct = sum(n for (l, p), n in cells.items() if l == p)
    acc = _ratio(correct, total)
    rows = []
    for i, c in enumerate(classes):
        tp = cells.get((c, c), 0)
        fp = sum(n for (l, p), n in cells.items() if p == c and l != c)
        fn = sum(n for (l, p), n in cells.items() if l == c and p != c)
        tn = total - tp - fp - fn
        prec, rec = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
        f1 = (2 * prec * rec / (prec + rec)) if prec is not None and rec is not None and (prec + rec) > 0 else None
        row = {"class": names[i] if names else str(c), "precision": prec, "recall": rec, "f1": f1,
               "support": tp + fn, "accuracy": acc}
        if with_fpr:
            row["fpr"] = _ratio(fp, fp + tn)
        rows.append(row)
    if averages:
        per = rows[:]
        for kind in ("macro", "weighted"):
            wts = [1.0] * len(per) if kind == "macro" else [r["support"] for r in per]
            agg = {}
            for m in ("precision", "recall", "f1"):
                vals = [(r[m], w) for r, w in zip(per, wts) if r[m] is not None]
                sw = sum(w for _v, w in vals)
                agg[m] = sum(v * w for v, w in vals) / sw if vals and sw else None
            row = {"class": kind, **agg, "support": total, "accuracy": acc}
            if with_fpr:
                row["fpr"] = None
            rows.append(row)
    return rows


def class_report(df: DataFrame, label: str, prediction: str, classes: list, names=None,
                 with_fpr: bool = True, averages: bool = False) -> DataFrame:
    rows = class_report_rows(df, label, prediction, classes, names, with_fpr, averages)
    cols = ["class", "precision", "recall", "f1", "support"] + (["fpr"] if with_fpr else []) + ["accuracy"]
    schema = ("class string, precision double, recall double, f1 double, support bigint, "
              + ("fpr double, " if with_fpr else "") + "accuracy double")
    return df.sparkSession.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)


def adjusted_rand_index(df: DataFrame, a: str, b: str) -> float:
    """Adjusted Rand index of two labelings from their contingency table."""
    from math import comb
    cells = df.groupBy(a, b).agg(F.count(F.lit(1)).alias("n")).collect()
    n = sum(r["n"] for r in cells)
    ra, rb = {}, {}
    for r in cells:
        ra[r[a]] = ra.get(r[a], 0) + r["n"]
        rb[r[b]] = rb.get(r[b], 0) + r["n"]
    sum_ij = sum(comb(r["n"], 2) for r in cells)
    sa = sum(comb(v, 2) for v in ra.values())
    sb = sum(comb(v, 2) for v in rb.values())
    expected = sa * sb / comb(n, 2) if n > 1 else 0.0
    mx = (sa + sb) / 2
    return (sum_ij - expected) / (mx - expected) if mx != expected else 1.0
