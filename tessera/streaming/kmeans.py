"""Online k-means over a stream of 2-D points (decayed weighted running means).

Each clock hour of arrivals is one update: points go to the nearest centre, and a centre
with weight n that receives m points summing to s becomes ``(c n a + s) / (n a + m)`` with
weight ``n a + m``.  The centres after every hour are written per micro-batch under the
batch id, so a replayed batch recomputes from the previous batch's state and overwrites
its own output: each update is applied exactly once.  The last hour's points are kept too;
when the next batch brings more of them, that hour is computed again as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.points import nearest, train_point
from tessera.sources.tables import stream_table

POINT_SCHEMA = "hour timestamp, income double, age double"
HISTORY_SCHEMA = "hour timestamp, cluster int, income double, age double, weight double"


def _fs(spark, path):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _batches(spark, state_dir):
    fs, p = _fs(spark, state_dir)
    if not fs.exists(p):
        return []
    return sorted(int(s.getPath().getName().split("=")[1]) for s in fs.listStatus(p)
                  if s.getPath().getName().startswith("batch="))


def read_history(spark: SparkSession, state_dir: str, before: int | None = None) -> DataFrame:
    """Centres after every hour as the latest batch (with an id below ``before``) left them.

    The starting centres have a null hour.
    """
    paths = [f"{state_dir}/batch={b:012d}" for b in _batches(spark, state_dir) if before is None or b < before]
    if not paths:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    rows = spark.read.schema(HISTORY_SCHEMA + ", batch bigint").option("basePath", state_dir).parquet(*paths)
    latest = F.max("batch").over(Window.partitionBy("hour"))
    return rows.withColumn("latest", latest).where("batch = latest").select("hour", "cluster", "income", "age", "weight")


def load_state(spark: SparkSession, state_dir: str, before: int):
    """Where the batch ``before`` goes on: centres and weights ahead of the last hour, and that hour's points.

    The last hour stays open, since more of its points may arrive in a later batch.
    """
    rows = read_history(spark, state_dir, before).collect()
    if not rows:
        return None
    hours = sorted({r["hour"] for r in rows if r["hour"] is not None})
    held = sorted((r for r in rows if r["hour"] == (hours[-2] if len(hours) > 1 else None)), key=lambda r: r["cluster"])
    last = [b for b in _batches(spark, state_dir) if b < before][-1]
    points = spark.read.schema(POINT_SCHEMA).parquet(f"{state_dir}/open/{last:012d}")
    return [(r["income"], r["age"]) for r in held], [r["weight"] for r in held], points


def update_batch(points: DataFrame, centres, weights, decay: float = 1.0):
    """Apply one hour's points; returns new centres and weights (model-sized)."""
    k = len(centres)
    c = nearest(F.col("income"), F.col("age"), centres)
    rows = points.groupBy(c.alias("c")).agg(F.count(F.lit(1)).alias("m"), F.sum("income").alias("sx"),
                                            F.sum("age").alias("sy")).collect()
    stats = {r["c"]: r for r in rows}
    new_c, new_w = [], []
    for i in range(k):
        n = weights[i] * decay
        if i in stats:
            m, sx, sy = stats[i]["m"], stats[i]["sx"], stats[i]["sy"]
            new_c.append(((centres[i][0] * n + sx) / (n + m), (centres[i][1] * n + sy) / (n + m)))
            new_w.append(n + m)
        else:
            new_c.append(centres[i])
            new_w.append(weights[i])
    return new_c, new_w


def initial_centres(points: DataFrame, k: int):
    """The first k distinct points in (arrived_at, line) order, each with weight 0."""
    first = (points.groupBy("income", "age").agg(F.min(F.struct("arrived_at", "line")).alias("f"))
             .orderBy("f").limit(k).collect())
    return [(r["income"], r["age"]) for r in first], [0.0] * len(first)


def sequential_hours(pts: DataFrame, centres, weights, decay: float = 1.0):
    """All hourly updates of a bounded micro-batch in one task, rows sorted by hour.

    Returns the history rows (hour, cluster, income, age, weight); the same arithmetic as
    ``update_batch``, with ties to the lower cluster.
    """
    import numpy as np
    import pandas as pd
    c0 = [list(c) for c in centres]
    w0 = list(weights)

    def run(batches):
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        pdf = pd.concat(frames).sort_values("hour", kind="stable")
        cs = np.array(c0, dtype=float)
        ws = np.array(w0, dtype=float)
        out = []
        for h, g in pdf.groupby("hour", sort=True):
            X = g[["income", "age"]].to_numpy(dtype=float)
            d = ((X[:, None, :] - cs[None, :, :]) ** 2).sum(2)
            a = d.argmin(1)
            n = ws * decay
            for i in range(len(cs)):
                sel = X[a == i]
                if len(sel):
                    m = len(sel)
                    cs[i] = (cs[i] * n[i] + sel.sum(0)) / (n[i] + m)
                    ws[i] = n[i] + m
            for i in range(len(cs)):
                out.append((h, i, float(cs[i, 0]), float(cs[i, 1]), float(ws[i])))
        yield pd.DataFrame(out, columns=["hour", "cluster", "income", "age", "weight"])

    return (pts.select("hour", "income", "age").repartition(1).sortWithinPartitions("hour")
            .mapInPandas(run, HISTORY_SCHEMA).collect())


def kmeans_batch_writer(state_dir: str, k: int = 5, decay: float = 1.0, in_task_rows: int = 2_000_000):
    """foreachBatch function; batches up to ``in_task_rows`` points update in one task."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pts = batch.select("arrived_at", "line", *train_point(F.col("line"))).where(
            F.col("income").isNotNull() & F.col("age").isNotNull()).withColumn(
            "hour", F.date_trunc("hour", "arrived_at")).cache()
        if pts.isEmpty():
            return
        state, hist = load_state(spark, state_dir, batch_id), []
        if state is None:
            centres, weights = initial_centres(pts, k)
            hist = [(None, i, float(c[0]), float(c[1]), 0.0) for i, c in enumerate(centres)]
            every = pts.select("hour", "income", "age")
        else:
            centres, weights, open_points = state
            every = pts.select("hour", "income", "age").unionByName(open_points)
        if every.limit(in_task_rows + 1).count() <= in_task_rows:
            hist += [tuple(r) for r in sequential_hours(every, centres, weights, decay)]
        else:
            for row in every.select("hour").distinct().orderBy("hour").collect():
                h = row["hour"]
                centres, weights = update_batch(every.where(F.col("hour") == h), centres, weights, decay)
                hist += [(h, i, float(c[0]), float(c[1]), float(w)) for i, (c, w) in enumerate(zip(centres, weights))]
        last = max(h for h, *_ in hist if h is not None)
        every.where(F.col("hour") == F.lit(last)).write.mode("overwrite").parquet(f"{state_dir}/open/{batch_id:012d}")
        spark.createDataFrame(hist, HISTORY_SCHEMA).write.mode("overwrite").parquet(f"{state_dir}/batch={batch_id:012d}")
        pts.unpersist()
    return write


def run_streaming_kmeans(spark: SparkSession, source_dir: str, file_glob: str, checkpoint: str, state_dir: str,
                         k: int = 5, decay: float = 1.0) -> DataFrame:
    """Consume the training feed and return the centre history ``(hour, cluster, income, age, weight)``.

    An hour is one update, also where its points arrive in several files, batches or runs.
    """
    stream = stream_table(spark, source_dir, file_glob, "arrived_at timestamp, feed string, line string")
    q = (stream.where(F.col("feed") == "train").writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(kmeans_batch_writer(state_dir, k, decay)).trigger(availableNow=True).start())
    q.awaitTermination()
    return read_history(spark, state_dir)
