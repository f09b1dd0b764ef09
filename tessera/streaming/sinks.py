"""Idempotent per-batch sinks for ``foreachBatch`` and helpers to read their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def snapshot_writer(out_dir: str):
    """Write each batch's full table to ``out_dir/batch=<id>``; a replayed batch overwrites."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id:012d}")
    return write


def latest_snapshot(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """The table written by the highest batch id, or an empty frame when none exists."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return spark.createDataFrame([], schema)
    names = sorted(s.getPath().getName() for s in fs.listStatus(path) if s.getPath().getName().startswith("batch="))
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out_dir}/{names[-1]}")


def append_writer(out_dir: str, transform=None):
    """Write each batch (optionally transformed) to ``out_dir/batch=<id>``, idempotently."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        out.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id:012d}")
    return write
