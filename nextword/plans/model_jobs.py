"""Jobs that build next-word models and probabilities from a corpus or library."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.functions import text as T
from nextword.operators import model as M
from nextword.operators import ngrams as G
from nextword.plans import pipeline as P
from nextword.plans.common import (
    MAX_N,
    THRESHOLD,
    TOP_K,
    corpus_frequent,
    corpus_library,
    corpus_model,
    load_current_corpus,
)
from nextword.plans.common import CORPUS_CTES, CURRENT_CORPUS_SQL, PARSED_LINES_CTES, corpus_ctes
from nextword.operators import library_lines as L
from nextword.sources.sql import write_catalog_table
from nextword.plans.launch import run_suggestions_job
from nextword.sources.storage import ensure_checkpoint_dir, fresh_database, fresh_location
from nextword.sources.tables import read_table


def build_suggestions(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, database: str | None = None
) -> DataFrame:
    """The five most frequent next words of every phrase whose n-gram occurs 20+ times.

    Runs the whole job on the current corpus: the library is written as text
    lines to ``output_dir`` (a new folder by default) and the model, built from
    those lines, is appended to SQL table ``language_model`` of ``database`` (a
    new catalog database by default). Returns the rows this run appended.
    """
    out = output_dir or fresh_location(spark, "suggestions-library")
    db = database or fresh_database(spark, "suggestions")
    corpus = load_current_corpus(spark, tables_dir).select("text")
    return run_suggestions_job(spark, corpus, out, MAX_N, THRESHOLD, TOP_K, table=f"{db}.language_model")


def documents_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same model over the shared ``documents`` table, one row per document."""
    docs = P.spread(read_table(spark, tables_dir, "documents", "text"))
    return P.build_suggestions(docs, MAX_N, THRESHOLD, TOP_K)


def probability_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model with the conditional probability of each next word."""
    return P.build_probability_model(load_current_corpus(spark, tables_dir), MAX_N, THRESHOLD, TOP_K)


def suggestions_min_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model rows whose conditional probability is at least 0.25."""
    return M.filter_min_probability(probability_model(spark, tables_dir), 0.25)


def top_k_boundary_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrases where a tie in counts crosses the top-five cut."""
    candidates = M.split_phrase(corpus_frequent(spark, tables_dir, THRESHOLD))
    return M.boundary_ties(candidates.select(*M.MODEL_COLUMNS), TOP_K)


def model_per_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A separate top-five model for each document language.

    The language is part of the counting key, so all languages are counted in
    the same pass, the threshold applies per language, and rare bigrams prune
    longer n-grams per language.
    """
    corpus = load_current_corpus(spark, tables_dir)
    lang = F.lower(T.strip_control(F.col("lang")))
    lang = F.when(lang.isNull() | (lang == ""), F.lit("unknown")).otherwise(lang)
    docs = corpus.select(lang.alias("lang"), "text")
    library = P.frequent_library(docs, MAX_N, 2, THRESHOLD, keys=("lang",))
    candidates = M.split_phrase(library)
    ranked = M.top_k_continuations(candidates, TOP_K, by=("lang", "starting_phrase"))
    return ranked.select("lang", *M.MODEL_COLUMNS)



# --- library lines and SQL tables ------------------------------------------


def language_model_job(
    spark: SparkSession, tables_dir: str, database: str | None = None, threshold: int = THRESHOLD, k: int = TOP_K
) -> DataFrame:
    """Job 2: library lines to the top-k model, appended to SQL table ``language_model``.

    Every parsed line is one candidate (no re-summing); lines whose count does
    not parse go to the ``bad_count_lines`` quarantine table with their file and
    line number. Both tables live in ``database`` (a new catalog database per run
    by default). Returns the rows this run appended.
    """
    db = database or fresh_database(spark, "language_model_job")
    lines = read_table(spark, tables_dir, "ngram_lines", "file", "line_no", "line")
    parsed = L.parse_library_lines(lines.withColumn("raw", F.col("line")))
    bad = parsed.where(F.col("status") == "bad_count").select("file", "line_no", F.col("raw").alias("line"))
    write_catalog_table(bad, f"{db}.bad_count_lines")
    candidates = M.filter_min_count(L.line_candidates(parsed), threshold)
    # Stored once: the rows returned are those appended, without earlier runs' rows in the table.
    ensure_checkpoint_dir(spark)
    model = M.top_k_continuations(candidates, k).select(*M.MODEL_COLUMNS).checkpoint()
    write_catalog_table(model, f"{db}.language_model", mode="append")
    return model


def combined_library_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One model from the corpus library plus the imported library files.

    Counts of equal n-gram strings are summed across both libraries before the
    threshold, so an n-gram rare in each can still be frequent in the union.
    """
    corpus = corpus_library(spark, tables_dir)
    imported = L.merge_library(
        L.parse_library_lines(read_table(spark, tables_dir, "ngram_lines", "file", "line_no", "line"))
    ).select("ngram", "count")
    summed = G.count_ngrams_weighted(corpus.unionByName(imported))
    return M.build_model(summed, THRESHOLD, TOP_K)


def publish_model_to_sql(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Write the corpus model into a new SQL table ``language_model`` and read it back.

    The table is created (or replaced) in ``database``, a new catalog database
    per run by default, and filled once.
    """
    db = database or fresh_database(spark, "publish_model")
    write_catalog_table(corpus_model(spark, tables_dir).select(*M.MODEL_COLUMNS), f"{db}.language_model", mode="overwrite")
    return spark.table(f"{db}.language_model")


# --- SQL statements of the same results (see nextword.plans.common) ---------

BUILD_SUGGESTIONS_SQL = CORPUS_CTES + "SELECT starting_phrase, following_word, count FROM model"

DOCUMENTS_SUGGESTIONS_SQL = corpus_ctes("SELECT doc_id, text FROM documents") + """
SELECT starting_phrase, following_word, count FROM model
"""

PROBABILITY_MODEL_SQL = CORPUS_CTES + """,
phrase_counts AS (
    SELECT ngram AS phrase, count AS phrase_count FROM library WHERE len(string_split(ngram, ' ')) <= 4
    UNION ALL
    SELECT word, count(*) FROM (SELECT unnest(tokens) AS word FROM tokenized) w GROUP BY word
)
SELECT m.starting_phrase, m.following_word, m.count, p.phrase_count,
       CAST(m.count AS DOUBLE) / p.phrase_count AS probability
FROM model m JOIN phrase_counts p ON p.phrase = m.starting_phrase
"""

SUGGESTIONS_MIN_PROBABILITY_SQL = (
    "SELECT * FROM (" + PROBABILITY_MODEL_SQL + ") scored WHERE probability >= 0.25"
)

TOP_K_BOUNDARY_TIES_SQL = CORPUS_CTES + """,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY starting_phrase ORDER BY count DESC, following_word) AS r
    FROM candidates
),
tied AS (
    SELECT starting_phrase, max(CASE WHEN r = 5 THEN count END) AS tied_count
    FROM ranked GROUP BY starting_phrase
    HAVING max(CASE WHEN r = 5 THEN count END) = max(CASE WHEN r = 6 THEN count END)
)
SELECT t.starting_phrase, t.tied_count,
       CAST(count(*) FILTER (WHERE r.count = t.tied_count) AS BIGINT) AS n_tied,
       CAST(count(*) FILTER (WHERE r.count = t.tied_count AND r.r <= 5) AS BIGINT) AS n_kept
FROM tied t JOIN ranked r USING (starting_phrase)
GROUP BY t.starting_phrase, t.tied_count
"""

MODEL_PER_LANGUAGE_SQL = corpus_ctes(
    """
    SELECT doc_id, text,
           CASE WHEN lang IS NULL OR trim(lower(regexp_replace(lang, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'))) = ''
                THEN 'unknown'
                ELSE lower(regexp_replace(lang, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) END AS lang
    FROM (""" + CURRENT_CORPUS_SQL + """) c
    """,
    "lang",
) + """,
lang_library AS (SELECT lang, ngram, count(*) AS count FROM occurrences GROUP BY lang, ngram),
lang_candidates AS (
    SELECT lang, regexp_replace(ngram, ' [^ ]*$', '') AS starting_phrase,
           regexp_extract(ngram, '[^ ]*$') AS following_word, count
    FROM lang_library WHERE count >= 20
)
SELECT lang, starting_phrase, following_word, count
FROM (
    SELECT *, row_number() OVER (PARTITION BY lang, starting_phrase ORDER BY count DESC, following_word) AS r
    FROM lang_candidates
) ranked
WHERE r <= 5
"""

LANGUAGE_MODEL_JOB_SQL = r"""
WITH trimmed AS (
    SELECT string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(9)) AS f
    FROM ngram_lines
),
ok AS (
    SELECT string_split(trim(regexp_replace(f[1], '[ \t\n\x0B\f\r]+', ' ', 'g')), ' ') AS words,
           CAST(f[2] AS BIGINT) AS count
    FROM trimmed
    WHERE len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
),
candidates AS (
    SELECT array_to_string(words[1:len(words) - 1], ' ') AS starting_phrase, words[len(words)] AS following_word, count
    FROM ok WHERE count >= 20
)
SELECT starting_phrase, following_word, count
FROM (
    SELECT *, row_number() OVER (PARTITION BY starting_phrase ORDER BY count DESC, following_word) AS r
    FROM candidates
) ranked
WHERE r <= 5
"""

PUBLISH_MODEL_TO_SQL_SQL = BUILD_SUGGESTIONS_SQL

COMBINED_LIBRARY_MODEL_SQL = CORPUS_CTES + ", " + PARSED_LINES_CTES + """,
imported AS (SELECT ngram, sum(count) AS count FROM parsed WHERE status = 'ok' GROUP BY ngram),
summed AS (
    SELECT ngram, CAST(sum(count) AS BIGINT) AS count
    FROM (SELECT ngram, count FROM library UNION ALL SELECT ngram, count FROM imported) u
    GROUP BY ngram
),
split AS (
    SELECT CASE WHEN contains(ngram, ' ') THEN regexp_replace(ngram, ' [^ ]*$', '') ELSE '' END AS starting_phrase,
           regexp_extract(ngram, '[^ ]*$') AS following_word, count
    FROM summed WHERE count >= 20
)
SELECT starting_phrase, following_word, count
FROM (
    SELECT *, row_number() OVER (PARTITION BY starting_phrase ORDER BY count DESC, following_word) AS r
    FROM split
) ranked
WHERE r <= 5
"""
