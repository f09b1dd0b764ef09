"""Hourly page-count analytics over ``pagecount_lines``.

``load_pageviews`` turns ``project title hits bytes`` lines into typed records; the other
jobs aggregate the typed records.  Global maxima and means are scalar subqueries (one
small job each, run before the main scan), never an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.records import INT_MAX, digits_up_to, split_records
from tessera.sources.tables import read_table, write_table, written_table

RECORD_COLUMNS = ["dump_hour", "project", "title", "hits", "size"]


def parse_pageviews(lines: DataFrame):
    """``(typed, rejects)`` from page-count lines split on single spaces."""
    fields = [
        ("project", "string", lambda f: F.char_length(f) > 0),
        ("title", "string", lambda f: F.char_length(f) > 0),
        ("hits", "int", lambda f: digits_up_to(f, INT_MAX)),
        ("size", "bigint", lambda f: digits_up_to(f, None)),
    ]
    return split_records(lines, "line", " ", fields, keep=["dump_hour"])


def load_pageviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed page-view records (valid lines only, repeats kept)."""
    typed, _rej = parse_pageviews(read_table(spark, base_dir, "pagecount_lines"))
    return typed


def write_pageviews(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Write typed records and rejects under ``out_dir``; return read/kept/rejected counts."""
    lines = read_table(spark, base_dir, "pagecount_lines")
    typed, rejects = parse_pageviews(lines)
    write_table(typed, f"{out_dir}/pageviews")
    write_table(rejects, f"{out_dir}/pageview_rejects")
    read_back = spark.read.parquet(f"{out_dir}/pageviews").count()
    rejected = spark.read.parquet(f"{out_dir}/pageview_rejects").count()
    return {"read": read_back + rejected, "kept": read_back, "rejected": rejected}


def save_pageviews(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the valid page-view records and the malformed lines; returns the first table as written."""
    return written_table(write_pageviews, spark, base_dir, "pageviews", out_dir)


def pageview_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    pv = load_pageviews(spark, base_dir)
    return pv.agg(F.count(F.lit(1)).alias("records"), F.min("size").alias("min_size"),
                  F.max("size").alias("max_size"), F.avg(F.col("size").cast("double")).alias("mean_size"))


def rows_at_max(df: DataFrame, *keys: str) -> DataFrame:
    """All rows tied at the maximum of ``keys`` compared in order (lexicographic)."""
    out = df
    for k in keys:
        out = out.where(F.col(k) == out.select(F.max(k)).scalar())
    return out


def largest_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return rows_at_max(load_pageviews(spark, base_dir), "size").select(*RECORD_COLUMNS)


def most_viewed_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return rows_at_max(load_pageviews(spark, base_dir), "hits", "size").select(*RECORD_COLUMNS)


def longest_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    pv = load_pageviews(spark, base_dir).withColumn("title_length", F.char_length("title").cast("int"))
    return rows_at_max(pv, "title_length").select(*RECORD_COLUMNS, "title_length")


def pages_above_mean_size(spark: SparkSession, base_dir: str) -> DataFrame:
    pv = load_pageviews(spark, base_dir)
    mean = pv.select(F.avg(F.col("size").cast("double"))).scalar()
    return pv.agg(F.count_if(F.col("size") >= mean).alias("records_at_or_above")).select(
        mean.alias("mean_size"), "records_at_or_above")


def project_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_pageviews(spark, base_dir).groupBy("project").agg(
        F.sum(F.col("hits").cast("bigint")).alias("total_hits"))


def top_n_per_group(df: DataFrame, keys: list[str], order, n: int = 10, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group under ``order``; equal values kept as separate rows."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)


def project_top_hits(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    pv = load_pageviews(spark, base_dir).select("project", "hits")
    return top_n_per_group(pv, ["project"], [F.col("hits").desc()], n).select("project", "rank", "hits")


def the_title_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    pv = load_pageviews(spark, base_dir)
    starts = F.col("title").startswith("The")
    return pv.agg(F.count_if(starts).alias("the_titles"),
                  F.count_if(starts & (F.col("project") != "en")).alias("the_titles_not_en"))


def rising_pages(spark: SparkSession, base_dir: str, k: int = 10, hours: int = 168) -> DataFrame:
    """Per project the ``k`` pages whose hits rose most from the ``hours`` before the last ``hours`` to these."""
    views = load_pageviews(spark, base_dir)
    latest = views.select(F.max("dump_hour")).scalar()
    age = F.floor((F.unix_seconds(latest) - F.unix_seconds("dump_hour")) / (3600 * hours))
    weeks = views.withColumn("age", age).where("age < 2").groupBy("project", "title").agg(*[
        F.sum(F.when(F.col("age") == a, F.col("hits")).otherwise(0)).alias(name) for a, name in ((1, "hits_before"), (0, "hits_now"))])
    order = Window.partitionBy("project").orderBy(F.desc("rise"), "title")
    return (weeks.withColumn("rise", F.col("hits_now") - F.col("hits_before")).where("rise > 0").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("project", "rank", "title", "hits_before", "hits_now", "rise"))


def single_hit_share(spark: SparkSession, base_dir: str) -> DataFrame:
    pv = load_pageviews(spark, base_dir)
    return (pv.agg(F.count_if(F.col("hits") == 1).alias("single_hit_records"), F.count(F.lit(1)).alias("records"))
            .withColumn("pct", F.try_divide(F.lit(100.0) * F.col("single_hit_records"), F.col("records"))))


def title_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    pv = load_pageviews(spark, base_dir)
    cleaned = F.regexp_replace(F.translate(F.lower("title"), ":/", "__"), "[^a-z0-9_]", "")
    return (pv.select(F.explode(F.split(cleaned, "_", -1)).alias("term"))
            .where(F.col("term") != "")
            .groupBy("term").agg(F.count(F.lit(1)).alias("n")))


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width bins between min and max; half-open except the last; empty bins kept."""
    lo = df.select(F.min(F.col(col).cast("double"))).scalar()
    hi = df.select(F.max(F.col(col).cast("double"))).scalar()
    width = (hi - lo) / F.lit(float(bins))
    x = F.col(col).cast("double")
    raw = F.when(width > 0, F.floor((x - lo) / width)).otherwise(F.lit(0))
    b = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    b = (F.when((b > 0) & (x < lo + b * width), b - 1)
         .when((b < bins - 1) & (x >= lo + (b + 1) * width), b + 1).otherwise(b)).cast("int")
    counts = df.where(F.col(col).isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = (df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
            .where(lo.isNotNull()))
    edges = grid.select("bin", (lo + F.col("bin") * width).alias("bin_lo"),
                        (lo + (F.col("bin") + 1) * width).alias("bin_hi"))
    return (edges.join(F.broadcast(counts), "bin", "left")
            .select("bin", "bin_lo", "bin_hi", F.coalesce("n", F.lit(0)).alias("n")))


def page_size_histogram(spark: SparkSession, base_dir: str, bins: int = 10) -> DataFrame:
    return histogram(load_pageviews(spark, base_dir).select("size"), "size", bins)


PAGEVIEWS_SQL = r"""
WITH s AS (SELECT dump_hour, string_split(line, ' ') AS f FROM pagecount_lines)
SELECT dump_hour, f[1] AS project, f[2] AS title, CAST(f[3] AS INTEGER) AS hits, CAST(f[4] AS BIGINT) AS size
FROM s
WHERE len(f) = 4 AND f[1] <> '' AND f[2] <> ''
  AND regexp_full_match(f[3], '[0-9]+') AND TRY_CAST(f[3] AS BIGINT) <= 2147483647
  AND regexp_full_match(f[4], '[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
"""

PAGEVIEW_TOTALS_SQL = f"""
SELECT count(*) AS records, min(size) AS min_size, max(size) AS max_size, avg(size::DOUBLE) AS mean_size
FROM ({PAGEVIEWS_SQL})
"""

LARGEST_PAGES_SQL = f"""
WITH pv AS ({PAGEVIEWS_SQL}) SELECT * FROM pv WHERE size = (SELECT max(size) FROM pv)
"""

MOST_VIEWED_PAGES_SQL = f"""
WITH pv AS ({PAGEVIEWS_SQL}), h AS (SELECT max(hits) AS h FROM pv),
s AS (SELECT max(size) AS s FROM pv, h WHERE hits = h.h)
SELECT pv.* FROM pv, h, s WHERE pv.hits = h.h AND pv.size = s.s
"""

LONGEST_TITLES_SQL = f"""
WITH pv AS ({PAGEVIEWS_SQL})
SELECT *, CAST(length(title) AS INTEGER) AS title_length FROM pv
WHERE length(title) = (SELECT max(length(title)) FROM pv)
"""

PAGES_ABOVE_MEAN_SIZE_SQL = f"""
WITH pv AS ({PAGEVIEWS_SQL}), m AS (SELECT avg(size::DOUBLE) AS m FROM pv)
SELECT m.m AS mean_size, (SELECT count(*) FROM pv WHERE size >= m.m) AS records_at_or_above FROM m
"""

PROJECT_HITS_SQL = f"""
SELECT project, sum(hits)::BIGINT AS total_hits FROM ({PAGEVIEWS_SQL}) GROUP BY project
"""

PROJECT_TOP_HITS_SQL = f"""
SELECT project, rank, hits FROM (
  SELECT project, hits, CAST(row_number() OVER (PARTITION BY project ORDER BY hits DESC) AS INTEGER) AS rank
  FROM ({PAGEVIEWS_SQL})) WHERE rank <= 10
"""

THE_TITLE_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE starts_with(title, 'The')) AS the_titles,
       count(*) FILTER (WHERE starts_with(title, 'The') AND project <> 'en') AS the_titles_not_en
FROM ({PAGEVIEWS_SQL})
"""

SINGLE_HIT_SHARE_SQL = f"""
SELECT count(*) FILTER (WHERE hits = 1) AS single_hit_records, count(*) AS records,
       100.0 * count(*) FILTER (WHERE hits = 1) / nullif(count(*), 0) AS pct
FROM ({PAGEVIEWS_SQL})
"""

TITLE_TERMS_SQL = f"""
SELECT term, count(*) AS n FROM (
  SELECT unnest(string_split(regexp_replace(translate(lower(title), ':/', '__'), '[^a-z0-9_]', '', 'g'), '_')) AS term
  FROM ({PAGEVIEWS_SQL})) WHERE term <> '' GROUP BY term
"""

PAGE_SIZE_HISTOGRAM_SQL = f"""
WITH pv AS ({PAGEVIEWS_SQL}),
b AS (SELECT min(size)::DOUBLE AS lo, max(size)::DOUBLE AS hi, (max(size) - min(size)) / 10.0 AS w FROM pv),
g AS (SELECT CAST(i AS INTEGER) AS bin, lo + i * w AS bin_lo, lo + (i + 1) * w AS bin_hi FROM b, range(10) t(i)),
c AS (SELECT CASE WHEN b.w = 0 THEN 0 ELSE least(9, CAST(floor((size - b.lo) / b.w) AS INTEGER)) END AS bin,
             count(*) AS n FROM pv, b GROUP BY 1)
SELECT g.bin, g.bin_lo, g.bin_hi, coalesce(c.n, 0) AS n FROM g LEFT JOIN c USING (bin)
"""

RISING_PAGES_SQL = f"""
WITH v AS ({PAGEVIEWS_SQL}), last AS (SELECT max(dump_hour) AS t FROM v),
w AS (SELECT project, title, coalesce(sum(hits) FILTER (WHERE dump_hour <= t - INTERVAL 168 HOUR), 0)::BIGINT AS hits_before,
             coalesce(sum(hits) FILTER (WHERE dump_hour > t - INTERVAL 168 HOUR), 0)::BIGINT AS hits_now
      FROM v, last WHERE dump_hour > t - INTERVAL 336 HOUR GROUP BY ALL)
SELECT project, row_number() OVER (PARTITION BY project ORDER BY hits_now - hits_before DESC, title)::INT AS rank, title, hits_before, hits_now,
       hits_now - hits_before AS rise FROM w WHERE hits_now > hits_before QUALIFY rank <= 10
"""
