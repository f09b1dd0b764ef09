import pytest
from pyspark.sql import functions as F

from tessera.plans import pageviews as P
from tests.conftest import assert_same_rows

CASES = [
    (P.load_pageviews, P.PAGEVIEWS_SQL),
    (P.pageview_totals, P.PAGEVIEW_TOTALS_SQL),
    (P.largest_pages, P.LARGEST_PAGES_SQL),
    (P.most_viewed_pages, P.MOST_VIEWED_PAGES_SQL),
    (P.longest_titles, P.LONGEST_TITLES_SQL),
    (P.pages_above_mean_size, P.PAGES_ABOVE_MEAN_SIZE_SQL),
    (P.project_hits, P.PROJECT_HITS_SQL),
    (P.project_top_hits, P.PROJECT_TOP_HITS_SQL),
    (P.the_title_counts, P.THE_TITLE_COUNTS_SQL),
    (P.single_hit_share, P.SINGLE_HIT_SHARE_SQL),
    (P.title_terms, P.TITLE_TERMS_SQL),
    (P.page_size_histogram, P.PAGE_SIZE_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_pageviews_match_sql(spark, data_dir, fn, sql):
    assert_same_rows(fn(spark, data_dir), sql, data_dir)


def test_rejects_partition_the_input(spark, data_dir, tmp_path):
    counts = P.write_pageviews(spark, data_dir, str(tmp_path))
    total = spark.read.parquet(f"{data_dir}/pagecount_lines.parquet").count()
    assert counts["read"] == total and counts["rejected"] > 0


def test_parse_odd_lines(spark):
    rows = [("2026-03-01 00:00:00", l) for l in [
        "en Main_Page 3 100", "en Main_Page 3", "en  Main 1 2", "en X 1 2.5", "en X -1 2",
        "de Ü 2147483647 9223372036854775807", "de Ü 2147483648 1", "de X 1 9223372036854775808"]]
    df = spark.createDataFrame(rows, "dump_hour string, line string").withColumn("dump_hour", F.to_timestamp("dump_hour"))
    typed, rej = P.parse_pageviews(df)
    assert typed.count() == 2 and rej.count() == 6
