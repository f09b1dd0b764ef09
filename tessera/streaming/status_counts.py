"""Running count of requests per HTTP status over a watched folder of log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.logs import status_of
from tessera.sources.tables import BATCH_BYTES, stream_table
from tessera.streaming.sinks import latest_snapshot, snapshot_writer

LINE_SCHEMA = "file_name string, line_no bigint, arrived_at timestamp, line string"


def stream_status_counts(lines: DataFrame) -> DataFrame:
    """``(status, n)`` over a stream of lines, counting each ``(file_name, line_no)`` once.

    Every key stays in the de-duplication state, so lines count however late their file lands.
    """
    one = lines.dropDuplicates(["file_name", "line_no"])
    return one.groupBy(status_of(F.col("line")).alias("status")).agg(F.count(F.lit(1)).alias("n"))


def run_status_counts(spark: SparkSession, source_dir: str, file_glob: str, checkpoint: str,
                      out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Consume everything in ``source_dir`` now, emitting the whole count table per batch.

    Restarting with the same ``checkpoint`` resumes after the last committed batch.
    """
    stream = stream_table(spark, source_dir, file_glob, LINE_SCHEMA, files_per_batch, BATCH_BYTES)
    query = (stream_status_counts(stream).writeStream
             .outputMode("complete")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(snapshot_writer(out_dir))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return latest_snapshot(spark, out_dir, "status int, n bigint")
