"""Web access-log jobs over ``access_log_lines`` (lines landed in a watched folder).

Re-sent chunks repeat ``(file_name, line_no)``; every job counts such a line once.  The
de-duplication shuffles on ``(file_name, line_no)``, which spreads even the busiest host's
lines, and per-host counts are then partially aggregated before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.logs import parse_log_line
from tessera.sources.tables import read_table, write_table, written_table

LINE_SCHEMA = "file_name string, line_no bigint, arrived_at timestamp, line string"
RECORD_COLUMNS = ["file_name", "line_no", "host", "ts", "method", "endpoint", "protocol", "status", "content_size"]


def parse_access_lines(lines: DataFrame):
    """``(records, rejects)`` from raw lines, one row per distinct ``(file_name, line_no)``."""
    one = lines.dropDuplicates(["file_name", "line_no"])
    parsed = one.select("file_name", "line_no", "line", *parse_log_line(F.col("line")))
    ok = F.col("host").isNotNull() & F.col("ts").isNotNull() & F.col("status").isNotNull()
    return (parsed.where(ok).select(*RECORD_COLUMNS),
            parsed.where(~ok).select("file_name", "line_no", "line"))


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "access_log_lines", schema=LINE_SCHEMA)


def parse_access_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed request records, one per kept line."""
    return parse_access_lines(_lines(spark, base_dir))[0]


def write_access_log(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Write parsed records and rejected lines under ``out_dir``."""
    recs, rejects = parse_access_lines(_lines(spark, base_dir))
    write_table(recs, f"{out_dir}/requests")
    write_table(rejects, f"{out_dir}/request_rejects")
    kept = spark.read.parquet(f"{out_dir}/requests").count()
    rejected = spark.read.parquet(f"{out_dir}/request_rejects").count()
    return {"kept": kept, "rejected": rejected}


def save_access_log(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the request records and the rejected lines; returns the first table as written."""
    return written_table(write_access_log, spark, base_dir, "requests", out_dir)


def top_hosts(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` hosts with the most requests, ties by host."""
    recs = parse_access_log(spark, base_dir)
    counts = recs.groupBy("host").agg(F.count(F.lit(1)).alias("requests"))
    top = counts.orderBy(F.col("requests").desc(), F.col("host")).limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.col("requests").desc(), F.col("host"))).cast("int").alias("rank"),
                      "host", "requests")


def visitor_sessions(spark: SparkSession, base_dir: str, gap_minutes: int = 30) -> DataFrame:
    """One row per visit: a host's requests with no pause of more than ``gap_minutes`` between them.

    Requests are summed per host and second first, so a busy host orders its distinct seconds
    and not its lines.
    """
    seconds = parse_access_log(spark, base_dir).groupBy("host", "ts").agg(
        F.count(F.lit(1)).alias("requests"), F.sum(F.coalesce("content_size", F.lit(0))).alias("bytes"),
        F.count(F.when(F.col("status") >= 400, 1)).alias("failed"))
    by_time = Window.partitionBy("host").orderBy("ts")
    starts = F.coalesce(F.col("ts") > F.lag("ts").over(by_time) + F.make_dt_interval(mins=F.lit(gap_minutes)), F.lit(True))
    visits = seconds.withColumn("starts", starts.cast("long")).withColumn("visit", F.sum("starts").over(by_time))
    return visits.groupBy("host", "visit").agg(
        F.min("ts").alias("started"), F.max("ts").alias("ended"), F.sum("requests").alias("requests"),
        F.sum("bytes").cast("long").alias("bytes"), F.sum("failed").alias("failed")).drop("visit")


def status_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the folder-watching status counter over the table and return its final table."""
    from tessera.session import scratch_path
    from tessera.streaming.status_counts import run_status_counts
    work = scratch_path(spark, "status_counts")
    return run_status_counts(spark, base_dir, "access_log_lines.parquet", f"{work}/checkpoint", f"{work}/out")


_LOG_FIELDS_SQL = r"""
  regexp_extract(line, '^(\S+) ', 1) AS host,
  try_strptime(regexp_extract(line, '\[(\d{2}/\w{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\]', 1), '%d/%b/%Y:%H:%M:%S %z') AS ts,
  regexp_extract(line, '^[^"]*"([^"]*)"', 1) AS request,
  TRY_CAST(regexp_extract(line, '^[^"]*"[^"]*" (\d{3})( |$)', 1) AS INTEGER) AS status,
  regexp_extract(line, '^[^"]*"[^"]*" \d{3} (\S+)', 1) AS size_raw
"""

PARSE_ACCESS_LOG_SQL = f"""
WITH one AS (SELECT DISTINCT file_name, line_no, line FROM access_log_lines),
p AS (SELECT file_name, line_no, {_LOG_FIELDS_SQL} FROM one),
q AS (SELECT *, regexp_matches(request, '^(\\S+) (\\S+)( (\\S+))?$') AS req_ok FROM p)
SELECT file_name, line_no, host, ts,
  CASE WHEN req_ok THEN regexp_extract(request, '^(\\S+) (\\S+)( (\\S+))?$', 1) END AS method,
  CASE WHEN req_ok THEN regexp_extract(request, '^(\\S+) (\\S+)( (\\S+))?$', 2) END AS endpoint,
  CASE WHEN req_ok THEN nullif(regexp_extract(request, '^(\\S+) (\\S+)( (\\S+))?$', 4), '') END AS protocol,
  status,
  CASE WHEN size_raw <> '-' THEN TRY_CAST(size_raw AS BIGINT) END AS content_size
FROM q WHERE host <> '' AND ts IS NOT NULL AND status IS NOT NULL
"""

TOP_HOSTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY requests DESC, host) AS INTEGER) AS rank, host, requests FROM (
  SELECT host, count(*) AS requests FROM ({PARSE_ACCESS_LOG_SQL}) GROUP BY host)
ORDER BY requests DESC, host LIMIT 10
"""

STATUS_COUNTS_SQL = r"""
SELECT TRY_CAST(nullif(regexp_extract(line, '^[^"]*"[^"]*" (\d{3})( |$)', 1), '') AS INTEGER) AS status, count(*) AS n
FROM (SELECT DISTINCT file_name, line_no, line FROM access_log_lines) GROUP BY 1
"""
