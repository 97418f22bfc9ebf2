"""Composed plans: corpus to library, library to model, corpus to model.

Each function returns a lazy DataFrame that Spark plans as a whole. Counting
the full library is one shuffle of word runs keyed by their first two words; the
per-phrase top-k is a second one, limited on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextword.functions import text as T
from nextword.operators import model as M
from nextword.operators import ngrams as G
from nextword.sources.storage import stored


def spread(df: DataFrame) -> DataFrame:
    """Deal a scanned table's rows evenly over the session's shuffle partitions.

    Files are split by size and row group, so a few large row groups would leave
    all n-gram generation to as many tasks. Apply it to file scans; inputs that pass
    through a shuffle (such as the current corpus) are spread by that shuffle.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def corpus_tokens(docs: DataFrame, text_col: str = "text", delimiter: str = ".") -> DataFrame:
    """Token lists of every sentence of every document, as column ``tokens``."""
    sentences = docs.select(F.explode(T.sentence_pieces(F.col(text_col), delimiter)).alias("sentence"))
    return sentences.select(T.tokens("sentence").alias("tokens"))


def corpus_token_strings(
    docs: DataFrame, text_col: str = "text", delimiter: str = ".", keys: tuple = ()
) -> DataFrame:
    """Every sentence's tokens as one single-spaced string, column ``tokens_text``.

    ``keys`` are columns of ``docs`` carried along (such as a language).
    """
    sentences = docs.select(*keys, F.explode(T.sentence_pieces(F.col(text_col), delimiter)).alias("sentence"))
    return sentences.select(*keys, T.token_string("sentence").alias("tokens_text"))


def corpus_occurrences(
    docs: DataFrame, max_n: int = 5, min_n: int = 2, text_col: str = "text", delimiter: str = ".", keys: tuple = ()
) -> DataFrame:
    """Every n-gram occurrence (orders min_n..max_n) of every sentence: ``keys`` and ``ngram``."""
    strings = corpus_token_strings(docs.select(*keys, text_col), text_col, delimiter, keys)
    return strings.select(
        *keys, F.explode(T.ngram_strings_of_token_string("tokens_text", min_n, max_n)).alias("ngram")
    )


def count_corpus(
    docs: DataFrame, max_n: int = 5, min_n: int = 2, text_col: str = "text", delimiter: str = ".", keys: tuple = (), min_count: int = 1,
    shared: bool = False,
) -> DataFrame:
    """The n-grams (orders min_n..max_n) of all sentences that occur ``min_count`` times: ``keys, ngram, count``.

    Words are combined before the shuffle, as there are few different ones; longer
    n-grams are counted by ``count_sorted_runs``. With ``shared``, an n-gram must occur
    ``min_count`` times over all ``keys`` together, not for each of them.
    """
    keys = tuple(keys)
    parts = []
    if min_n <= 1 or max_n < min_n:
        words = corpus_occurrences(docs, min(max_n, 1), min_n, text_col, delimiter, keys)
        counts = words.groupBy(*keys, "ngram").agg(F.count(F.lit(1)).alias("count"))
        if shared:
            total = F.sum("count").over(Window.partitionBy("ngram"))
            parts.append(counts.withColumn("_total", total).where(F.col("_total") >= min_count).drop("_total"))
        else:
            parts.append(M.filter_min_count(counts, min_count))
    if max_n >= max(min_n, 2):
        strings = corpus_token_strings(docs.select(*keys, text_col), text_col, delimiter, keys)
        parts.append(G.count_sorted_runs(strings, max_n, max(min_n, 2), keys, min_count, shared=shared))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def build_library(
    docs: DataFrame,
    max_n: int = 5,
    min_n: int = 2,
    text_col: str = "text",
    delimiter: str = ".",
) -> DataFrame:
    """Count every run of min_n..max_n tokens of every sentence: (ngram, count)."""
    return count_corpus(docs, max_n, min_n, text_col, delimiter)


def library_by_head(docs: DataFrame, max_n: int = 5, text_col: str = "text") -> DataFrame:
    """The library (orders 2..max_n) with each n-gram's first two words: ``head, ngram, count``.

    N-grams with one ``head`` are in one task.
    """
    return G.count_runs(corpus_token_strings(docs.select(text_col), text_col), max_n)


def frequent_library(
    docs: DataFrame,
    max_n: int = 5,
    min_n: int = 2,
    threshold: int = 20,
    text_col: str = "text",
    keys: tuple = (),
) -> DataFrame:
    """The library rows with ``count >= threshold``, as one lazy plan.

    All occurrences are counted, and rare n-grams dropped where their count is complete. With
    ``keys`` (columns of ``docs``, such as a language) counts and threshold apply per key.
    """
    return count_corpus(docs, max_n, min_n, text_col, keys=keys, min_count=threshold)


def build_line_library(docs: DataFrame, max_n: int = 5, text_col: str = "text") -> DataFrame:
    """The library in the legacy line-record format.

    Records are lines rather than sentences, and a line beginning with a
    non-letter keeps an empty first token, so some n-grams start with a space.
    """
    body = F.regexp_replace(F.col(text_col), r"(\r\n|\r|\n)\z", "")
    records = docs.select(text_col).select(F.explode(F.split(body, r"\r\n|\r|\n", -1)).alias("record"))
    strings = records.select(T.string_keeping_leading_empty(T.normalize("record")).alias("tokens_text"))
    return G.count_sorted_runs(strings, max_n)


def build_suggestions(
    docs: DataFrame,
    max_n: int = 5,
    threshold: int = 20,
    k: int = 5,
    text_col: str = "text",
    delimiter: str = ".",
) -> DataFrame:
    """Corpus to model: the k most frequent next words of every frequent phrase.

    Counting and ranking are one lazy plan with two shuffles.
    """
    return M.build_model(count_corpus(docs, max_n, 2, text_col, delimiter, min_count=threshold), threshold, k)


def build_models_by(
    docs: DataFrame, key: str, max_n: int = 5, threshold: int = 20, k: int = 5, text_col: str = "text"
) -> DataFrame:
    """One model per value of ``key``, and one of all documents, whose ``key`` is null.

    ``key`` is a column of ``docs`` without nulls. The corpus is read and dealt out once
    for all models.
    """
    strings = corpus_token_strings(docs.select(key, text_col), text_col, keys=(key,))
    counts = G.count_sorted_runs(strings, max_n, 2, (key,), threshold, totals=True)
    return M.top_k_continuations(M.split_phrase(counts), k, by=(key, "starting_phrase")).select(key, *M.MODEL_COLUMNS)


def build_probability_model(
    docs: DataFrame,
    max_n: int = 5,
    threshold: int = 20,
    k: int = 5,
    text_col: str = "text",
) -> DataFrame:
    """The model with ``phrase_count`` and ``probability = count / phrase_count``.

    Words and n-grams are counted in one pass (orders 1..max_n), whose frequent rows are
    stored and then used for both sides of the join. A phrase's count is at least the
    count of any n-gram extending it, so only phrases that reach the threshold can meet
    the model.
    """
    frequent = stored(frequent_library(docs, max_n, 1, threshold, text_col), "frequent-ngrams")
    is_ngram = F.instr(F.col("ngram"), " ") > 0
    model = M.build_model(frequent.where(is_ngram), threshold, k)
    return M.conditional_probability(model, M.phrase_counts(frequent, max_n - 1))


def model_from_library_lines(parsed: DataFrame, threshold: int = 20, k: int = 5) -> DataFrame:
    """Model from parsed library lines, each kept line one candidate (no re-summing)."""
    return M.build_model(parsed.select("ngram", "count"), threshold, k)
