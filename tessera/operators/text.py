"""Corpus operators: tokens, term counts, TF-IDF, collocations, concordance, regex spans.

Tokenisation is one JVM-side expression per document: lower-case, then every maximal run
of Unicode letters or digits.  Per-document term counts are aggregated map-side before the
shuffle, so only postings-sized rows move; document frequencies are grouped by term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_PATTERN = r"[\p{L}\p{N}]+"

#: A Unicode noncharacter, never part of a text, that marks matches.
MATCH_MARK = "\uffff"

#: Terms whose document frequencies are broadcast.
COMMON_TERMS = 200_000


def token_array(text: Column, min_len: int = 1, stop_words=None) -> Column:
    """Lower-cased word runs of ``text`` as an array, without short and stop words."""
    arr = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0)
    if min_len > 1:
        arr = F.filter(arr, lambda t: F.char_length(t) >= min_len)
    stops = sorted({w.lower() for w in (stop_words or [])})
    if stops:
        stop_arr = F.array(*[F.lit(w) for w in stops])
        arr = F.filter(arr, lambda t: ~F.array_contains(stop_arr, t))
    return arr


def tokenize(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             min_len: int = 2, stop_words=None, keep=()) -> DataFrame:
    """Positioned tokens ``(id, pos, term)``; pos counts the kept tokens from 0."""
    return docs.select(F.col(id_col), *keep,
                       F.posexplode(token_array(F.col(text_col), min_len, stop_words)).alias("pos", "term"))


def term_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                min_len: int = 2, stop_words=None) -> DataFrame:
    """Document-term counts ``(id, term, tf)``.

    Tokens of one document sit in one input partition, so the map-side partial
    aggregation already yields final counts and only postings-sized rows are shuffled.
    """
    return (docs.select(F.col(id_col), F.explode(token_array(F.col(text_col), min_len, stop_words)).alias("term"))
            .groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf")))


def postings_from_tokens(tokens: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Term counts from a token table (for tokens that came from elsewhere)."""
    return tokens.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf"))


def document_frequency(postings: DataFrame) -> DataFrame:
    """``(term, df)``: documents containing each term (partial aggregation per term).

    Counting ``tf`` (never null) keeps the postings subplan identical to the one the
    weights use, so the tokenising scan and its shuffle are computed once and reused.
    """
    return postings.groupBy("term").agg(F.count("tf").alias("df"))


def smoothed_idf(n_docs: Column, df: Column) -> Column:
    return F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + df)) + F.lit(1.0)


def tfidf(postings: DataFrame, n_docs: Column, id_col: str = "doc_id",
          term_stats: DataFrame | None = None, parts: int | None = None) -> DataFrame:
    """``tf * (ln((1+N)/(1+df)) + 1)``, L2-normalised per document.

    The most frequent terms, which make up nearly all postings, are broadcast; the frequencies
    of the others are brought to their documents.  So postings that already lie in ``parts``
    partitions by document never move, and the per-document norm is a window on the document id.
    Identifiers must not be null.
    """
    stats = term_stats if term_stats is not None else document_frequency(postings)
    common = stats.orderBy(F.col("df").desc(), "term").limit(COMMON_TERMS)
    known = postings.join(F.broadcast(common), "term", "left")
    rare = known.where(F.col("df").isNull()).select(id_col, "term").join(stats, "term")
    rare = ((rare.repartition(parts, id_col) if parts else rare).groupBy(id_col).agg(F.map_from_entries(F.collect_list(F.struct("term", "df"))).alias("__rare")))
    df = F.coalesce("df", F.col("__rare")[F.col("term")])
    raw = (known.join(rare.hint("shuffle_hash"), id_col, "left")
           .withColumn("raw", F.col("tf") * smoothed_idf(n_docs, df)))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(id_col)))
    return raw.select(id_col, "term", (F.col("raw") / norm).alias("weight"))


def word_count(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Corpus-wide ``(word, n)`` over lower-cased letter/digit runs."""
    return (docs.select(F.explode(token_array(F.col(text_col))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def lexical_stats(tokens: DataFrame, by: str, term: str = "the") -> DataFrame:
    """Tokens, vocabulary, type-token ratio and the count and share of one term per group."""
    t = term.lower()
    return (tokens.groupBy(by)
            .agg(F.count(F.lit(1)).alias("tokens"),
                 F.count_distinct("term").alias("vocabulary"),
                 F.count_if(F.col("term") == F.lit(t)).alias("term_count"))
            .select(by, "tokens", "vocabulary",
                    (F.col("vocabulary") / F.col("tokens")).alias("ratio"),
                    "term_count",
                    (F.lit(100.0) * F.col("term_count") / F.col("tokens")).alias("term_pct")))


def token_pairs(docs: DataFrame, text_col: str = "text", min_len: int = 2, stop_words=None) -> DataFrame:
    """``(w1, w2)`` for every token and the one after it in its document; the last one has none."""
    arr = token_array(F.col(text_col), min_len, stop_words)
    nxt = F.slice(F.concat(arr, F.array(F.lit(None).cast("string"))), 2, F.size(arr))
    return docs.select(F.inline(F.arrays_zip(arr.alias("w1"), nxt.alias("w2"))))


def collocations(docs: DataFrame, k: int = 10, score: str = "pmi", text_col: str = "text", min_len: int = 2, stop_words=None) -> DataFrame:
    """Top-k adjacent pairs by PMI ``log2(n_xy N / (n_x n_y))`` or by count.

    Every token is the first of exactly one pair, so the pair counts also give the word counts
    and the total, and the texts are split once.
    """
    counted = token_pairs(docs, text_col, min_len, stop_words).groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("n_xy"))
    unigrams = counted.groupBy(F.col("w1").alias("term")).agg(F.sum("n_xy").alias("n"))
    total = counted.select(F.sum("n_xy")).scalar()
    pairs = counted.where(F.col("w2").isNotNull())
    u1 = unigrams.select(F.col("term").alias("w1"), F.col("n").alias("n_x"))
    u2 = unigrams.select(F.col("term").alias("w2"), F.col("n").alias("n_y"))
    scored = (pairs.join(u1, "w1").join(u2, "w2")
              .withColumn("pmi", F.log2(F.col("n_xy").cast("double") * total / F.col("n_x") / F.col("n_y"))))
    key = F.col("pmi") if score == "pmi" else F.col("n_xy")
    order = [key.desc(), F.col("n_xy").desc(), F.col("w1"), F.col("w2")]
    return (scored.orderBy(*order).limit(k)
            .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "w1", "w2", "n_xy", "pmi"))


def concordance(docs: DataFrame, terms, width: int = 5, id_col: str = "doc_id",
                text_col: str = "text", min_len: int = 2, stop_words=None) -> DataFrame:
    """Each occurrence of ``terms`` with its position and ``width`` tokens either side.

    Context comes from slicing the document's own token array, so no window over the
    document is needed and only matching positions are emitted.
    """
    wanted = F.array(*[F.lit(t.lower()) for t in terms])
    arr = F.col("__toks")
    places = F.filter(F.transform(arr, lambda t, i: F.when(F.array_contains(wanted, t), i)), lambda i: i.isNotNull())

    def line(pos: Column) -> Column:
        start = F.greatest(pos - width, F.lit(0))
        return F.struct(F.get(arr, pos).alias("term"), pos.cast("int").alias("pos"), F.array_join(F.slice(arr, start + 1, pos - start), " ").alias("left"),
                        F.array_join(F.slice(arr, pos + 2, F.lit(width)), " ").alias("right"))

    return (docs.select(F.col(id_col), token_array(F.col(text_col), min_len, stop_words).alias("__toks"))
            .select(id_col, F.inline(F.transform(places, line))).select("term", id_col, "pos", "left", "right"))


def regex_matches(docs: DataFrame, pattern: str = "[0-9]+", id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Every non-empty, non-overlapping match with its 0-based code-point span.

    Each match is set off by a character that Unicode keeps free for such internal use, so
    splitting there gives the text between matches and the matches in turn, and a running sum
    of their lengths gives the spans.  Texts must not hold that character, and identifiers
    must be unique.
    """
    # the guard keeps empty matches from splitting a character outside the basic plane
    marked = F.regexp_replace(F.col(text_col), rf"(?![\uDC00-\uDFFF])(?:{pattern})", f"{MATCH_MARK}$0{MATCH_MARK}")
    pieces = docs.where(F.col(text_col).rlike(pattern)).select(F.col(id_col), F.posexplode(F.split(marked, MATCH_MARK, -1)).alias("__i", "__piece")).select(
        F.col(id_col), "__i", F.char_length("__piece").alias("__n"), F.when(F.col("__i") % 2 == 1, F.col("__piece")).alias("match"))
    w = Window.partitionBy(id_col).orderBy("__i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return pieces.withColumn("__end", F.sum("__n").over(w)).where("match <> ''").select(
        F.col(id_col), (F.col("__end") - F.col("__n")).cast("int").alias("start"), F.col("__end").cast("int").alias("end"), "match")


def sentence_table(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   stop_words=None) -> DataFrame:
    """One cleaned row per sentence; a sentence ends at [.!?]+ before white space or the end."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    sents = F.split(text, r"[.!?]+(?=\s|$)", -1)
    clean = F.transform(sents, lambda s: F.trim(F.regexp_replace(
        F.regexp_replace(F.lower(s), r"[^\p{L}\p{N}\s]", ""), r"\s+", " ")))
    stops = sorted({w.lower() for w in (stop_words or [])})
    if stops:
        stop_arr = F.array(*[F.lit(w) for w in stops])
        clean = F.transform(clean, lambda s: F.array_join(
            F.filter(F.split(s, " "), lambda w: ~F.array_contains(stop_arr, w)), " "))
    kept = F.filter(clean, lambda s: s != "")
    return docs.select(F.col(id_col), F.posexplode(kept).alias("sent_no", "sentence")).select(
        F.col(id_col), F.col("sent_no").cast("int"), "sentence")
