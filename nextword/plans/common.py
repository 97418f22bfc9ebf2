"""Shared inputs of the jobs: the current corpus, its sentences, library and model.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame. Jobs read the
crawl log (``corpus_docs``), the source registry, imported library lines, the
served suggestion table and the search-box event log from ``tables_dir`` and
compose the operators of this package.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextword.operators import corpus as C
from nextword.operators import text as X
from nextword.plans import pipeline as P
from nextword.sources.tables import read_table

# Defaults of the model: n-grams of up to 5 words, kept when seen at least 20
# times, at most 5 next words per phrase.
MAX_N = 5
THRESHOLD = 20
TOP_K = 5


def crawl_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetched version of every document, repeats included."""
    return read_table(spark, tables_dir, "corpus_docs")


def load_current_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest, not removed version of every crawled document."""
    return C.current_corpus(crawl_log(spark, tables_dir))


def sentences_of_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, sentence_no, sentence) of the current corpus."""
    corpus = load_current_corpus(spark, tables_dir).select("doc_id", "text")
    return X.split_sentences(corpus)


def tokenized_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, sentence_no, tokens) of the current corpus."""
    return X.tokenize(sentences_of_corpus(spark, tables_dir)).drop("sentence")


def corpus_library(spark: SparkSession, tables_dir: str, max_n: int = MAX_N) -> DataFrame:
    """The n-gram library (orders 2..max_n) of the current corpus."""
    return P.build_library(load_current_corpus(spark, tables_dir), max_n=max_n)


def corpus_frequent(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """The library rows of the current corpus with ``count >= threshold`` (orders 2..5)."""
    return P.frequent_library(load_current_corpus(spark, tables_dir), MAX_N, 2, threshold)


def corpus_model(
    spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD, k: int = TOP_K
) -> DataFrame:
    """The next-word model of the current corpus."""
    return P.build_suggestions(load_current_corpus(spark, tables_dir), MAX_N, threshold, k)




# --- SQL statements of the same results ------------------------------------
#
# Plain SQL over the tables registered as views under their own names (written
# for DuckDB). They state what the jobs compute in a second, independent way and
# are used to test them.

CURRENT_CORPUS_SQL = """
SELECT doc_id, version, source_id, lang, text
FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY version DESC) AS latest
    FROM corpus_docs
) ranked
WHERE latest = 1 AND NOT coalesce(removed, false) AND text IS NOT NULL
"""


def corpus_ctes(corpus_sql: str, extra_columns: str = "") -> str:
    """WITH-clause chain from a corpus query (doc_id, text, ...) to its model.

    Defines: current, parts, sentences, tokenized, occurrences, library,
    candidates (count >= 20) and model (top 5 per phrase). ``extra_columns`` are
    corpus columns carried along to sentences, tokens and occurrences.
    """
    x = f", {extra_columns}" if extra_columns else ""
    return f"""
WITH current AS ({corpus_sql}),
parts AS (SELECT doc_id{x}, string_split(text, '.') AS parts FROM current WHERE text IS NOT NULL),
sentences AS (
    SELECT doc_id{x}, CAST(generate_subscripts(parts, 1) AS INTEGER) AS sentence_no, unnest(parts) AS sentence
    FROM parts
),
tokenized AS (
    SELECT doc_id{x}, sentence_no, sentence, regexp_extract_all(lower(sentence), '[a-z]+') AS tokens
    FROM sentences
),
occurrences AS (
    SELECT doc_id{x}, sentence_no, CAST(start AS INTEGER) AS start, CAST(n AS INTEGER) AS n,
           array_to_string(tokens[start:start + n - 1], ' ') AS ngram
    FROM (
        SELECT doc_id{x}, sentence_no, tokens, n, unnest(generate_series(1, len(tokens) - n + 1)) AS start
        FROM tokenized JOIN (SELECT unnest([2, 3, 4, 5]) AS n) orders ON len(tokens) >= n
    ) runs
),
library AS (SELECT ngram, count(*) AS count FROM occurrences GROUP BY ngram),
candidates AS (
    SELECT regexp_replace(ngram, ' [^ ]*$', '') AS starting_phrase,
           regexp_extract(ngram, '[^ ]*$') AS following_word, count
    FROM library WHERE count >= 20
),
model AS (
    SELECT starting_phrase, following_word, count
    FROM (
        SELECT *, row_number() OVER (PARTITION BY starting_phrase ORDER BY count DESC, following_word) AS r
        FROM candidates
    ) ranked
    WHERE r <= 5
)
"""


CORPUS_CTES = corpus_ctes(CURRENT_CORPUS_SQL)


# Imported library lines parsed and classified: CTEs trimmed, classified, parsed.
PARSED_LINES_CTES = r"""trimmed AS (
    SELECT file, line_no,
           string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(9)) AS f
    FROM ngram_lines
),
classified AS (
    SELECT file, line_no, f,
        CASE
            WHEN len(f) < 2 THEN 'skipped'
            WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+') OR TRY_CAST(f[2] AS BIGINT) IS NULL THEN 'bad_count'
            ELSE 'ok'
        END AS status
    FROM trimmed
),
parsed AS (
    SELECT file, line_no, status,
           CASE WHEN status = 'ok' THEN regexp_replace(f[1], '[ \t\n\x0B\f\r]+', ' ', 'g') END AS ngram,
           CASE WHEN status = 'ok' THEN TRY_CAST(f[2] AS BIGINT) END AS count
    FROM classified
)
"""
