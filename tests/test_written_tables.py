"""Loading jobs write their tables, and what they keep and set aside adds up to the input."""

import pytest

from tessera.plans import connections, mail, pageviews, ratings, weather, weblog


def count(spark, *path):
    return spark.read.parquet("/".join(map(str, path))).count()


@pytest.mark.parametrize("save, read, kept, rejects, source", [
    (pageviews.save_pageviews, pageviews.load_pageviews, "pageviews", "pageview_rejects", "pagecount_lines"),
    (connections.save_connections, connections.load_connections, "connections", "connection_rejects", "connections"),
    (weblog.save_access_log, weblog.parse_access_log, "requests", "request_rejects", None),
    (ratings.save_clean_ratings, ratings.clean_ratings, "ratings_clean", "rating_rejects", None),
    (weather.save_clean_weather, weather.clean_weather_readings, "readings_clean", "reading_rejects", None),
    (mail.save_mail_corpus, mail.load_mail_corpus, "mail_corpus", "mail_unlabelled", "mail_messages"),
])
def test_saved_tables(spark, data_dir, tmp_path, save, read, kept, rejects, source):
    saved = save(spark, data_dir, str(tmp_path))
    assert saved.schema.names == read(spark, data_dir).schema.names
    assert saved.count() == count(spark, tmp_path, kept) == read(spark, data_dir).count() > 0
    if source:
        assert saved.count() + count(spark, tmp_path, rejects) == count(spark, data_dir, f"{source}.parquet")


def test_split_rows_carry_their_side(spark, data_dir, tmp_path):
    counts = {(r.family, r.side): r["rows"] for r in connections.stratified_split_counts(spark, data_dir, str(tmp_path)).collect()}
    written = spark.read.parquet(f"{tmp_path}/connections_split")
    assert set(connections.COLUMNS) < set(written.columns)
    assert counts == {(r.family, r.side): r["count"] for r in written.groupBy("family", "side").count().collect()}


def test_mail_of_one_class(spark):
    tokens = "path string, token string, n bigint, is_spam int, is_train boolean"
    for spam, odds in ((1, float("inf")), (0, float("-inf"))):
        messages = spark.createDataFrame([("a", spam, True), ("b", 1 - spam, False)], "path string, is_spam int, is_train boolean")
        found = mail.naive_bayes_predictions(messages, spark.createDataFrame([("a", "x", 2, spam, True), ("b", "x", 1, 1 - spam, False)], tokens)).collect()
        assert [(r.path, r.prediction, r.log_odds) for r in found] == [("b", spam, odds)]
