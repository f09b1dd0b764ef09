import math
import re

import numpy as np
import pandas as pd
from tessera.streaming.kmeans import run_streaming_kmeans
from tests.conftest import sf_dir

NUM = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"


def _replay(base):
    pdf = pd.read_parquet(f"{base}/point_lines.parquet")
    tr = pdf[pdf.feed == "train"].copy()
    rows = []
    for at, line in zip(tr.arrived_at, tr.line):
        m = re.fullmatch(rf"\s*\[\s*({NUM})\s*,\s*({NUM})\s*\]\s*", line)
        if m:
            rows.append((at, line, float(m.group(1)), float(m.group(2))))
    t = pd.DataFrame(rows, columns=["ts", "line", "x", "y"])
    t["hour"] = t.ts.dt.floor("h")
    first = t.sort_values(["ts", "line"]).drop_duplicates(["x", "y"]).head(5)
    cs = first[["x", "y"]].to_numpy(dtype=float)
    ws = np.zeros(5)
    hist = {}
    for h, g in t.groupby("hour", sort=True):
        X = g[["x", "y"]].to_numpy()
        a = ((X[:, None] - cs[None]) ** 2).sum(2).argmin(1)
        for i in range(5):
            sel = X[a == i]
            if len(sel):
                cs[i] = (cs[i] * ws[i] + sel.sum(0)) / (ws[i] + len(sel))
                ws[i] += len(sel)
        hist[h] = cs.copy()
    return cs, ws, hist, first[["x", "y"]].to_numpy(dtype=float), pdf


def test_streaming_restart_is_idempotent(spark, tmp_path):
    base = sf_dir("sf0.001")
    ck, st = str(tmp_path / "ck"), str(tmp_path / "state")
    first = run_streaming_kmeans(spark, base, "point_lines.parquet", ck, st).toPandas()
    again = run_streaming_kmeans(spark, base, "point_lines.parquet", ck, st).toPandas()
    assert len(first) == len(again) and first.sort_values(["hour", "cluster"]).equals(again.sort_values(["hour", "cluster"]))
