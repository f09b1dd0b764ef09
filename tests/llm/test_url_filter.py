import os

import pytest

from tessera.llm.url_filter import URL_VERDICTS_SQL, judge_page_urls, judge_urls, rule_table
from tests.conftest import DATA_ROOT, assert_same_rows

RULES = [("block", "bad.org", "/"), ("allow", "bad.org", "/ok"), ("allow", "news.bad.org", ""), ("block", "org", "/"),
         ("block", "twice.net", "/a/"), ("allow", "twice.net", "/a/"), ("block", "c.d", "/x/"), ("block", "d", "/x/yy")]


def brute_force(url, rules, default="allow"):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([i for i in (rest.find(c) for c in "/?#") if i >= 0], default=len(rest))
    host, path = rest[:cut], rest[cut:].split("?")[0].split("#")[0]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), len(h), a, h + p) for a, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=None)
    return host, path, best and best[3], best[2] if best else default


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_verdicts_equal_sql(spark, scale):
    folder = os.path.join(DATA_ROOT, scale)
    assert_same_rows(judge_page_urls(spark, folder), URL_VERDICTS_SQL, folder)


def test_odd_urls(spark):
    urls = [None, "", "no scheme", "http://", "http://bad.org", "http://BAD.org/", "http://x.bad.org/okay", "http://notbad.org/ok",
            "http://news.bad.org", "https://a.news.bad.org?q=http://bad.org/", "http://twice.net/a/b#c", "http://b.c.d/x/yyy", "http://bad.org./",
            "http://É.org/é", "x://y://bad.org/", "http://..../x/", "http://org/" + "deep/" * 20_000, "http://" + "a." * 20_000 + "bad.org/\nok",
            *["http://bad.org/hot"] * 500]
    ids = [None, 1, 1, *range(3, len(urls))]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in zip(ids, urls)], "page_id bigint, url string, host string, rule string")
    got = sorted(map(tuple, judge_urls(pages, rule_table(spark, RULES)).collect()), key=repr)
    assert got == sorted(((i, *brute_force(u, RULES)) for i, u in zip(ids, urls)), key=repr)


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c")], "page_id bigint, url string")
    rules = rule_table(spark, RULES)
    assert judge_urls(pages.limit(0), rules).collect() == []
    assert [tuple(r) for r in judge_urls(pages, rules.limit(0), default="block").collect()] == [(1, "a.b", "/c", None, "block")]
