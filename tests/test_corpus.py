from pyspark.sql import functions as F

from tessera.plans import corpus as C
from tests.conftest import assert_same_rows


def test_tokens_match_sql(spark, data_dir):
    assert_same_rows(C.tokenize_documents(spark, data_dir), C.TOKENS_SQL, data_dir)


def test_word_count_matches_sql(spark, data_dir):
    assert_same_rows(C.word_count(spark, data_dir), C.WORD_COUNT_SQL, data_dir)


def test_term_counts_match_sql(spark, data_dir):
    assert_same_rows(C.term_counts(spark, data_dir), C.TERM_COUNTS_SQL, data_dir)


def test_tfidf_matches_sql(spark, data_dir):
    w = C.tfidf_weights(spark, data_dir)
    assert_same_rows(w, C.TFIDF_SQL, data_dir, digits=9)
    sums = w.groupBy("doc_id").agg(F.sum(F.col("weight") ** 2).alias("s")).where(F.abs(F.col("s") - 1) > 1e-9)
    assert sums.count() == 0


def test_lexical_stats_match_sql(spark, data_dir):
    assert_same_rows(C.lexical_stats(spark, data_dir), C.LEXICAL_STATS_SQL, data_dir)


def test_search_rankers_match_sql(spark, data_dir):
    assert_same_rows(C.search_tfidf(spark, data_dir), C.SEARCH_TFIDF_SQL, data_dir, digits=8)
    assert_same_rows(C.search_bim(spark, data_dir), C.SEARCH_BIM_SQL, data_dir, digits=8)
    assert_same_rows(C.search_two_poisson(spark, data_dir), C.SEARCH_TWO_POISSON_SQL, data_dir, digits=8)
    assert_same_rows(C.search_log_tfidf(spark, data_dir), C.SEARCH_LOG_TFIDF_SQL, data_dir, digits=8)


def test_vocabulary_and_normalize_match_sql(spark, data_dir):
    assert_same_rows(C.vocabulary_stop_words(spark, data_dir), C.VOCABULARY_STOP_WORDS_SQL, data_dir)
    assert_same_rows(C.normalize_terms(spark, data_dir), C.NORMALIZE_TERMS_SQL, data_dir)
