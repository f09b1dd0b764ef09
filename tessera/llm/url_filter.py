"""Allow and block rules for web pages, matched by hashed URL expressions.

A rule names a host and the start of a path, and fits that host and all its subdomains.  Each
distinct URL expands into every combination of host suffix and path prefix that has the shape
of some rule.  Expressions meet rules in an equi join on the first 32 bits of their digests;
the full digest then confirms the match, and the longest fitting rule decides.  The work per
URL depends on the shapes among the rules, not on how many rules there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.joins import bounded_broadcast
from tessera.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

#: Site rules: action, host, start of the path.
SITE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

#: The verdicts in DuckDB SQL, by comparing every page with every rule.
URL_VERDICTS_SQL = r"""
WITH rules(action, h, p) AS (VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
                             ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
parts AS (SELECT page_id, translate(coalesce(regexp_extract(url, '(?s)^.*?://([^/?#]*)([^?#]*)', 1), ''),
                                    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
                 coalesce(regexp_extract(url, '(?s)^.*?://([^/?#]*)([^?#]*)', 2), '') AS path FROM pages),
best AS (SELECT page_id, host, path, max({'n': length(h || p), 'rule': h || p, 'action': action}) AS m
         FROM parts LEFT JOIN rules ON (host = h OR ends_with(host, '.' || h)) AND starts_with(path, p) GROUP BY ALL)
SELECT page_id, host, path, m.rule AS rule, coalesce(m.action, 'allow') AS verdict FROM best
"""


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def rule_table(spark: SparkSession, rules) -> DataFrame:
    """``(action, host, path)`` rows of a short list of rules."""
    return spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("action"), F.lit(h).alias("host"), F.lit(p).alias("path")) for a, h, p in rules])))


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."))) + 1


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """``(id_col, host, path, rule, verdict)``: one row per page, with the rule that decides.

    The longest fitting rule wins (host and path together); of equally long ones the one with
    the longer host, and of equal ones the blocking one.  Pages that no rule fits, among them
    those with a null, empty or unreadable URL, get a null rule and the ``default`` verdict.
    Repeated pages and null identifiers keep their rows, and rules with a null part are
    ignored.  URLs may have any length; other columns of ``pages`` are not read.
    """
    rules = (rules.dropna(subset=["action", "host", "path"])
             .withColumn("host", F.translate("host", UPPER, LOWER))
             .groupBy("host", "path").agg(F.max("action").alias("action"))
             .select("action", "host", "path", _digest(F.col("host"), F.col("path")).alias("rule_digest"),
                     _labels(F.col("host")).alias("labels"), F.length("path").alias("reach")))
    shapes = [F.struct(F.lit(r["labels"]).alias("labels"), F.lit(r["reach"]).alias("reach"))
              for r in rules.select("labels", "reach").distinct().collect()]
    pages = pages.select(F.col(id_col), F.col(url_col).cast("string").alias("__url"))
    out = [F.col(id_col), url_host(F.col("__url")).alias("host"), url_path(F.col("__url")).alias("path")]
    if not shapes:
        return pages.select(*out, F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    urls = pages.select("__url").where(F.col("__url").isNotNull()).distinct()
    urls = urls.select("__url", url_host(F.col("__url")).alias("h"), url_path(F.col("__url")).alias("p"))
    fitting = F.filter(F.array(*shapes), lambda s: (s["labels"] <= _labels(F.col("h"))) & (s["reach"] <= F.length("p")))
    digests = F.transform(fitting, lambda s: _digest(F.call_function("substring_index", F.col("h"), F.lit("."), -s["labels"]),
                                                     F.left(F.col("p"), s["reach"])))
    short = F.substring("rule_digest", 1, 8)
    keyed = rules.select("rule_digest", short.alias("short"), F.struct(
        (F.length("host") + F.length("path")).alias("size"), F.length("host").alias("host_size"), "action",
        F.concat("host", "path").alias("rule")).alias("hit"))
    hits = (urls.select("__url", F.explode(digests).alias("digest")).withColumn("short", F.substring("digest", 1, 8))
            .join(bounded_broadcast(keyed), "short").where(F.col("digest") == F.col("rule_digest")))
    best = hits.groupBy("__url").agg(F.max("hit").alias("hit"))
    return pages.join(best, "__url", "left").select(
        *out, F.col("hit.rule").alias("rule"), F.coalesce("hit.action", F.lit(default)).alias("verdict"))


def judge_page_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict of the site rules on every page."""
    return judge_urls(read_table(spark, base_dir, "pages"), rule_table(spark, SITE_RULES))
