from pyspark.sql import functions as F

from tessera.functions.logs import parse_log_line
from tessera.plans import weblog as W
from tests.conftest import assert_same_rows


def test_parse_matches_sql(spark, data_dir):
    assert_same_rows(W.parse_access_log(spark, data_dir), W.PARSE_ACCESS_LOG_SQL, data_dir)


def test_top_hosts_match_sql(spark, data_dir):
    assert_same_rows(W.top_hosts(spark, data_dir), W.TOP_HOSTS_SQL, data_dir)


def test_status_stream_matches_batch(spark, data_dir):
    assert_same_rows(W.status_counts_stream(spark, data_dir), W.STATUS_COUNTS_SQL, data_dir)


def test_write_access_log_partitions_lines(spark, data_dir, tmp_path):
    counts = W.write_access_log(spark, data_dir, str(tmp_path))
    distinct = spark.read.parquet(f"{data_dir}/access_log_lines.parquet").select("file_name", "line_no").distinct().count()
    assert counts["kept"] + counts["rejected"] == distinct and counts["rejected"] > 0


def test_fields_are_found_in_pieces_of_a_line(spark):
    lines = {  # invented lines
        'h - - [28/Feb/2026:19:00:38 +0100] "GET /a HTTP/1.1" 200 12 "-" "x"': ("h", "GET", "/a", "HTTP/1.1", 200, 12),
        'h - - [x] "GET /a" 404 -': ("h", "GET", "/a", None, 404, None),
        'h - - [x] "" 400': ("h", None, None, None, 400, None),
        'h "-" 2000 7': ("h", None, None, None, None, None),
        'h "GET /a HTTP/1.1 200 5': ("h", None, None, None, None, None),
        'nothing': (None,) * 6,
    }
    parsed = spark.createDataFrame([(line,) for line in lines], "line string").select("line", *parse_log_line(F.col("line")))
    assert {r.line: (r.host, r.method, r.endpoint, r.protocol, r.status, r.content_size) for r in parsed.collect()} == lines
    # only the host and the time are looked for in the whole line
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract(line#") <= 4
