"""Corpus statistics and ranked retrieval over the ``documents`` and ``benchmark`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import retrieval as R
from tessera.operators import text as T
from tessera.sources.tables import read_table, spread

STOP_WORDS_MULTILINGUAL = ["the", "and", "of", "le", "la", "der", "die", "und", "el", "los", "de"]


def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, "documents").select("doc_id", "text", "lang"), key="doc_id")


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corpus-wide word frequencies (lower-cased letter/digit runs)."""
    return T.word_count(_docs(spark, base_dir))


def tokenize_documents(spark: SparkSession, base_dir: str, stop_words=None, min_len: int = 2) -> DataFrame:
    """Positioned token table, tokens of at least ``min_len`` characters, minus stop words."""
    return T.tokenize(_docs(spark, base_dir), min_len=min_len, stop_words=stop_words).select(
        "doc_id", F.col("pos").cast("int"), "term")


def term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Document-term counts ``(doc_id, term, tf)``."""
    return T.term_counts(_docs(spark, base_dir))


def tfidf_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smoothed, L2-normalised TF-IDF weight per (document, term)."""
    return R.build_index(_docs(spark, base_dir)).weights


def lexical_stats(spark: SparkSession, base_dir: str, term: str = "the") -> DataFrame:
    """Tokens, vocabulary, type-token ratio and the share of ``term`` per language."""
    docs = _docs(spark, base_dir)
    return T.lexical_stats(T.tokenize(docs, keep=("lang",)), "lang", term)


def collocations(spark: SparkSession, base_dir: str, score: str = "pmi", k: int = 10) -> DataFrame:
    """Top adjacent word pairs by PMI (default) or count."""
    return T.collocations(_docs(spark, base_dir), k=k, score=score)


def concordance(spark: SparkSession, base_dir: str, terms=("the",), width: int = 5) -> DataFrame:
    """Occurrences of ``terms`` with position and context."""
    return T.concordance(_docs(spark, base_dir), list(terms), width)


def regex_matches(spark: SparkSession, base_dir: str, pattern: str = "[0-9]+") -> DataFrame:
    """Every match of ``pattern`` in the original text with its code-point span."""
    return T.regex_matches(_docs(spark, base_dir), pattern)


def sentence_table(spark: SparkSession, base_dir: str, stop_words=None) -> DataFrame:
    """One cleaned row per sentence."""
    return T.sentence_table(_docs(spark, base_dir), stop_words=stop_words)


def plural_lexicon(tokens: DataFrame) -> DataFrame:
    """Stand-in stemmer output: terms over 3 characters ending in 's' map to the term minus it."""
    return (tokens.select("term").distinct()
            .where((F.char_length("term") > 3) & F.col("term").endswith("s"))
            .select("term", F.expr("substring(term, 1, char_length(term) - 1)").alias("root")))


def normalize_terms_op(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Rewrite each token to its lexicon root in one pass (never chained)."""
    lex = lexicon.select("term", F.col("root").alias("__root"))
    return (tokens.join(lex, "term", "left")
            .select("doc_id", "pos", "term", F.coalesce("__root", "term").alias("root")))


def normalize_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens with their roots from a term-to-root lexicon built from the corpus vocabulary."""
    toks = tokenize_documents(spark, base_dir)
    return normalize_terms_op(toks, plural_lexicon(toks))


def vocabulary_stop_words(spark: SparkSession, base_dir: str, stop_words=None) -> DataFrame:
    """Stop words present in the vocabulary, with the number of documents containing each."""
    words = sorted({w.lower() for w in (stop_words or STOP_WORDS_MULTILINGUAL)})
    postings = T.term_counts(_docs(spark, base_dir))
    return (postings.where(F.col("term").isin(words))
            .groupBy("term").agg(F.count(F.lit(1)).alias("docs")))


def _queries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "benchmark").select(F.col("item_id").alias("query_id"), "text")


def _index_and_queries(spark, base_dir):
    index = R.build_index(_docs(spark, base_dir))
    return index, R.query_terms(_queries(spark, base_dir))


def search_tfidf(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    index, q = _index_and_queries(spark, base_dir)
    return R.rank_tfidf(index, q, k)


def search_cosine(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    index, q = _index_and_queries(spark, base_dir)
    return R.rank_cosine(index, q, k)


def search_bim(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    index, q = _index_and_queries(spark, base_dir)
    return R.rank_bim(index, q, k)


def search_two_poisson(spark: SparkSession, base_dir: str, k: int = 5, k1: float = 1.0) -> DataFrame:
    index, q = _index_and_queries(spark, base_dir)
    return R.rank_two_poisson(index, q, k, k1)


def search_log_tfidf(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    index, q = _index_and_queries(spark, base_dir)
    return R.rank_log_tfidf(index, q, k)


def ranking_overlap(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Shared top-k documents between each pair of the five rankers, per query."""
    index, q = _index_and_queries(spark, base_dir)
    runs = {
        "search_tfidf": R.rank_tfidf(index, q, k),
        "search_cosine": R.rank_cosine(index, q, k),
        "search_bim": R.rank_bim(index, q, k),
        "search_two_poisson": R.rank_two_poisson(index, q, k),
        "search_log_tfidf": R.rank_log_tfidf(index, q, k),
    }
    return R.ranking_overlap(runs, _queries(spark, base_dir))


# Reference SQL (DuckDB) for the results above that SQL states exactly.
TOKENS_SQL = r"""
WITH t AS (
  SELECT doc_id, list_filter(regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}]+'),
                             lambda x: length(x) >= 2) AS toks
  FROM documents)
SELECT doc_id, CAST(p - 1 AS INTEGER) AS pos, toks[p] AS term
FROM t, range(1, len(toks) + 1) r(p)
"""

WORD_COUNT_SQL = r"""
SELECT w AS word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}]+')) AS w FROM documents)
GROUP BY w
"""

TERM_COUNTS_SQL = f"""
SELECT doc_id, term, count(*) AS tf FROM ({TOKENS_SQL}) GROUP BY doc_id, term
"""

TFIDF_SQL = f"""
WITH tc AS ({TERM_COUNTS_SQL}),
n AS (SELECT count(*)::DOUBLE AS n FROM documents),
d AS (SELECT term, count(*) AS df FROM tc GROUP BY term),
r AS (SELECT tc.doc_id, tc.term, tc.tf * (ln((1 + n.n) / (1 + d.df)) + 1) AS raw
      FROM tc JOIN d USING (term), n)
SELECT doc_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY doc_id)) AS weight FROM r
"""

LEXICAL_STATS_SQL = f"""
SELECT d.lang, count(*) AS tokens, count(DISTINCT t.term) AS vocabulary,
       count(DISTINCT t.term) / count(*) AS ratio,
       count(*) FILTER (WHERE t.term = 'the') AS term_count,
       100.0 * count(*) FILTER (WHERE t.term = 'the') / count(*) AS term_pct
FROM ({TOKENS_SQL}) t JOIN documents d USING (doc_id)
GROUP BY d.lang
"""

_QUERY_TERMS_SQL = r"""
SELECT item_id AS query_id, term, count(*) AS qtf FROM (
  SELECT item_id, unnest(list_filter(regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}]+'),
                                     lambda x: length(x) >= 2)) AS term FROM benchmark)
GROUP BY item_id, term
"""

SEARCH_TFIDF_SQL = f"""
WITH w AS ({TFIDF_SQL}), q AS ({_QUERY_TERMS_SQL}),
s AS (SELECT q.query_id, w.doc_id, sum(q.qtf * w.weight) AS score FROM q JOIN w USING (term)
      GROUP BY q.query_id, w.doc_id),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 10) DESC, doc_id) AS rank FROM s)
SELECT query_id, doc_id, score, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 5
"""

_TERM_RANK_SQL = """
WITH tc AS ({tc}), q AS (SELECT DISTINCT query_id, term FROM ({qt})),
n AS (SELECT count(*)::DOUBLE AS n FROM documents),
d AS (SELECT term, count(*) AS df FROM tc GROUP BY term),
s AS (SELECT q.query_id, tc.doc_id, sum({expr}) AS score
      FROM q JOIN tc USING (term) JOIN d USING (term), n GROUP BY q.query_id, tc.doc_id),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 10) DESC, doc_id) AS rank FROM s)
SELECT query_id, doc_id, score, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 5
"""

_BIM_W = "(ln(n.n / d.df) + ln((d.df / (n.n + 0.5)) / (1 - d.df / (n.n + 0.5))))"

SEARCH_BIM_SQL = _TERM_RANK_SQL.format(tc=TERM_COUNTS_SQL, qt=_QUERY_TERMS_SQL, expr=_BIM_W)
SEARCH_TWO_POISSON_SQL = _TERM_RANK_SQL.format(
    tc=TERM_COUNTS_SQL, qt=_QUERY_TERMS_SQL, expr=f"tc.tf * 2.0 / (tc.tf + 1.0) * {_BIM_W}")
SEARCH_LOG_TFIDF_SQL = _TERM_RANK_SQL.format(
    tc=TERM_COUNTS_SQL, qt=_QUERY_TERMS_SQL, expr="ln(1 + tc.tf) * (ln(n.n / (1 + d.df)) + 1)")

VOCABULARY_STOP_WORDS_SQL = f"""
SELECT term, count(*) AS docs FROM ({TERM_COUNTS_SQL})
WHERE term IN ('the', 'and', 'of', 'le', 'la', 'der', 'die', 'und', 'el', 'los', 'de')
GROUP BY term
"""

NORMALIZE_TERMS_SQL = f"""
WITH t AS ({TOKENS_SQL})
SELECT doc_id, pos, term,
       CASE WHEN length(term) > 3 AND suffix(term, 's') THEN substr(term, 1, length(term) - 1) ELSE term END AS root
FROM t
"""


SENTENCE_SPAN = r"[^.!?]*[.!?]+|[^.!?]+$"


def interval_containment_join(spark: SparkSession, base_dir: str, pattern: str = "[0-9]+") -> DataFrame:
    """Which sentence span of each document contains each match of ``pattern``.

    Inner intervals are the pattern's matches and outer intervals the sentence spans of
    the same document (both from ``regex_matches``); the range join runs on (doc, block).
    """
    from tessera.operators.spatial import containment_join
    docs = _docs(spark, base_dir)
    inner = T.regex_matches(docs, pattern).select("doc_id", F.col("start").alias("i_start"), F.col("end").alias("i_end"),
                                                  F.col("match").alias("inner_text"))
    outer = T.regex_matches(docs, SENTENCE_SPAN).withColumn(
        "sentence_no", F.row_number().over(Window.partitionBy("doc_id").orderBy("start")) - 1).select(
        "doc_id", F.col("start").alias("o_start"), F.col("end").alias("o_end"), F.col("sentence_no").cast("int"))
    return containment_join(inner, outer, "doc_id").select("doc_id", "i_start", "i_end", "inner_text", "sentence_no",
                                                          "o_start", "o_end")
