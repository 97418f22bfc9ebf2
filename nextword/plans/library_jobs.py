"""Jobs that count, size and reshape the n-gram library of the current corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.operators import growth as W
from nextword.operators import model as M
from nextword.operators import ngrams as G
from nextword.plans import pipeline as P
from nextword.plans.common import (
    MAX_N,
    THRESHOLD,
    TOP_K,
    corpus_frequent,
    corpus_library,
    load_current_corpus,
)
from nextword.plans.common import CORPUS_CTES, CURRENT_CORPUS_SQL, PARSED_LINES_CTES
from nextword.operators import library_lines as L
from nextword.sources.files import read_library, write_library
from nextword.sources.sql import write_catalog_table
from nextword.sources.storage import fresh_database, fresh_location
from nextword.sources.tables import read_table
from nextword.streaming import refresh as R


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each word occurs, single-token sentences included."""
    corpus = load_current_corpus(spark, tables_dir).select("text")
    return G.count_words(P.corpus_tokens(corpus))


def trigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The count table of three-word sequences."""
    return P.build_library(load_current_corpus(spark, tables_dir), max_n=3, min_n=3)


def ngram_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order 2..5: distinct n-grams, occurrences and the largest count."""
    return G.order_summary(corpus_library(spark, tables_dir), G.ORDERS)


def frequent_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Library rows seen at least 20 times in the whole current corpus."""
    return corpus_frequent(spark, tables_dir, THRESHOLD)


def phrase_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent n-grams split into the phrase typed so far and the next word."""
    return M.split_phrase(frequent_ngrams(spark, tables_dir)).select(*M.MODEL_COLUMNS)


def phrase_count_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each phrase's next words grouped by equal count."""
    return M.group_by_frequency(phrase_candidates(spark, tables_dir))


def phrase_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per phrase, over the whole library: distinct next words, their total and top count."""
    return M.phrase_fanout(P.library_by_head(load_current_corpus(spark, tables_dir), MAX_N))


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Library rows, phrases and model rows at thresholds 1, 2, 5, 10, 20, 50, 100, 1000."""
    return M.threshold_sweep(P.library_by_head(load_current_corpus(spark, tables_dir), MAX_N), [1, 2, 5, 10, 20, 50, 100, 1000], TOP_K)




def library_growth_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct and frequent n-grams in the library after each crawl day."""
    crawl = R.dated_rows(read_table(spark, tables_dir, "corpus_docs", "doc_id", "version", "removed", "text", "fetched_at"))
    totals = R.running_totals(R.day_deltas(R.document_changes(crawl), MAX_N))
    return W.sizes_by_day(totals, crawl, THRESHOLD, by=("head", "ngram"))


# --- library files ---------------------------------------------------------


def ngram_library_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Job 1: count the 2- to 5-word n-grams of the current corpus, write them as text.

    The library is written as ``ngram<TAB>count`` lines to ``output_dir`` (a new
    folder under the session's shared directory by default; the write fails if
    the folder exists) and returned as read back from there.
    """
    out = output_dir or fresh_location(spark, "ngram-library")
    write_library(corpus_library(spark, tables_dir), out)
    return read_library(spark, out)


def write_library_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The corpus library as ``ngram<TAB>count`` text lines, written to a new folder."""
    out = output_dir or fresh_location(spark, "library-lines")
    write_library(corpus_library(spark, tables_dir), out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def imported_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Library lines imported from other tools: (file, line_no, line)."""
    return read_table(spark, tables_dir, "ngram_lines", "file", "line_no", "line")


def parse_library_lines(spark: SparkSession, tables_dir: str, quarantine_table: str | None = None) -> DataFrame:
    """Classify every imported line as ok, skipped or bad_count, and parse the ok ones.

    Lines with a bad count are written to a quarantine table of the session
    catalog (a new one per run unless ``quarantine_table`` is given).
    """
    parsed = L.parse_library_lines(imported_lines(spark, tables_dir).withColumn("raw", F.col("line")))
    table = quarantine_table or f"{fresh_database(spark, 'library_lines')}.bad_count_lines"
    bad = parsed.where(F.col("status") == "bad_count")
    write_catalog_table(bad.select("file", "line_no", F.col("raw").alias("line")), table)
    return parsed.select("file", "line_no", "status", "ngram", "count")


def merge_library_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One library from many shards: counts of the same n-gram summed over lines."""
    return L.merge_library(L.parse_library_lines(imported_lines(spark, tables_dir)))


def line_record_library(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The library in the legacy line-record format, for comparison with legacy outputs."""
    return P.build_line_library(load_current_corpus(spark, tables_dir), MAX_N)



def library_shard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per imported library file: lines, how many parse, are skipped or have bad
    counts, and the largest parsed count, to trace which tool writes bad shards."""
    parsed = L.parse_library_lines(imported_lines(spark, tables_dir))
    status = F.col("status")
    return parsed.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(status == "ok", 1).otherwise(0)).cast("long").alias("ok"),
        F.sum(F.when(status == "skipped", 1).otherwise(0)).cast("long").alias("skipped"),
        F.sum(F.when(status == "bad_count", 1).otherwise(0)).cast("long").alias("bad_count"),
        F.max("count").alias("max_count"),
    )


# --- SQL statements of the same results (see nextword.plans.common) ---------

WORD_COUNTS_SQL = CORPUS_CTES + """
SELECT word, count(*) AS count FROM (SELECT unnest(tokens) AS word FROM tokenized) w GROUP BY word
"""

TRIGRAM_COUNTS_SQL = CORPUS_CTES + "SELECT ngram, count(*) AS count FROM occurrences WHERE n = 3 GROUP BY ngram"

NGRAM_ORDER_SUMMARY_SQL = CORPUS_CTES + """,
per_ngram AS (SELECT n, ngram, count(*) AS c FROM occurrences GROUP BY n, ngram),
per_order AS (
    SELECT n, count(*) AS distinct_ngrams, sum(c) AS occurrences, max(c) AS max_count FROM per_ngram GROUP BY n
)
SELECT CAST(o.n AS INTEGER) AS n,
       CAST(coalesce(p.distinct_ngrams, 0) AS BIGINT) AS distinct_ngrams,
       CAST(coalesce(p.occurrences, 0) AS BIGINT) AS occurrences,
       CAST(coalesce(p.max_count, 0) AS BIGINT) AS max_count
FROM (SELECT unnest([2, 3, 4, 5]) AS n) o LEFT JOIN per_order p ON p.n = o.n
"""

FREQUENT_NGRAMS_SQL = CORPUS_CTES + "SELECT ngram, count FROM library WHERE count >= 20"

PHRASE_CANDIDATES_SQL = CORPUS_CTES + "SELECT starting_phrase, following_word, count FROM candidates"

PHRASE_COUNT_GROUPS_SQL = CORPUS_CTES + """
SELECT starting_phrase, count, list_sort(list(DISTINCT following_word)) AS words
FROM candidates GROUP BY starting_phrase, count
"""

PHRASE_FANOUT_SQL = CORPUS_CTES + """
SELECT regexp_replace(ngram, ' [^ ]*$', '') AS starting_phrase,
       count(*) AS next_words, CAST(sum(count) AS BIGINT) AS continuations, max(count) AS top_count
FROM library GROUP BY 1
"""

THRESHOLD_SWEEP_SQL = CORPUS_CTES + """,
split AS (
    SELECT regexp_replace(ngram, ' [^ ]*$', '') AS starting_phrase, count FROM library
),
thresholds AS (SELECT unnest([1, 2, 5, 10, 20, 50, 100, 1000]) AS threshold),
per_phrase AS (
    SELECT t.threshold, s.starting_phrase, count(*) AS candidates
    FROM thresholds t JOIN split s ON s.count >= t.threshold
    GROUP BY t.threshold, s.starting_phrase
)
SELECT CAST(t.threshold AS INTEGER) AS threshold,
       CAST(coalesce(sum(p.candidates), 0) AS BIGINT) AS library_rows,
       CAST(count(p.starting_phrase) AS BIGINT) AS phrases,
       CAST(coalesce(sum(CASE WHEN p.candidates > 5 THEN 5 ELSE p.candidates END), 0) AS BIGINT) AS model_rows
FROM thresholds t LEFT JOIN per_phrase p ON p.threshold = t.threshold
GROUP BY t.threshold
"""

WRITE_LIBRARY_LINES_SQL = CORPUS_CTES + "SELECT ngram || chr(9) || CAST(count AS VARCHAR) AS line FROM library"

NGRAM_LIBRARY_JOB_SQL = CORPUS_CTES + "SELECT ngram, count FROM library"

_PARSED_LINES = "WITH " + PARSED_LINES_CTES

PARSE_LIBRARY_LINES_SQL = _PARSED_LINES + "SELECT file, line_no, status, ngram, count FROM parsed"

MERGE_LIBRARY_FILES_SQL = _PARSED_LINES + """
SELECT ngram, CAST(sum(count) AS BIGINT) AS count, count(*) AS n_lines FROM parsed WHERE status = 'ok' GROUP BY ngram
"""

LINE_RECORD_LIBRARY_SQL = r"""
WITH current AS (""" + CURRENT_CORPUS_SQL + r"""),
records AS (
    SELECT unnest(regexp_split_to_array(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')) AS record
    FROM current WHERE length(text) > 0
),
pieces AS (
    SELECT string_split_regex(
        rtrim(regexp_replace(
            regexp_replace(
                lower(regexp_replace(record, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
                '[\x{10000}-\x{10FFFF}]', '  ', 'g'),
            '[^a-z]', ' ', 'g')),
        ' +') AS tokens
    FROM records
),
runs AS (
    SELECT tokens, n, unnest(generate_series(1, len(tokens) - n + 1)) AS start
    FROM pieces JOIN (SELECT unnest([2, 3, 4, 5]) AS n) orders ON len(tokens) >= n
)
SELECT array_to_string(tokens[start:start + n - 1], ' ') AS ngram, count(*) AS count FROM runs GROUP BY 1
"""

LIBRARY_SHARD_REPORT_SQL = _PARSED_LINES + """
SELECT file, count(*) AS lines,
       CAST(count(*) FILTER (WHERE status = 'ok') AS BIGINT) AS ok,
       CAST(count(*) FILTER (WHERE status = 'skipped') AS BIGINT) AS skipped,
       CAST(count(*) FILTER (WHERE status = 'bad_count') AS BIGINT) AS bad_count,
       max(count) AS max_count
FROM parsed GROUP BY file
"""

LIBRARY_GROWTH_BY_DAY_SQL = """
WITH log AS (SELECT DISTINCT doc_id, version, coalesce(removed, false) AS removed, text, CAST(fetched_at AS DATE) AS day FROM corpus_docs),
days AS (SELECT DISTINCT day FROM log),
-- The corpus as of each day, counted anew every time.
corpora AS (
    SELECT d.day, l.doc_id, l.removed, l.text FROM days d JOIN log l ON l.day <= d.day
    QUALIFY row_number() OVER (PARTITION BY d.day, l.doc_id ORDER BY l.version DESC) = 1
),
texts AS (SELECT text, row_number() OVER () AS t FROM (SELECT DISTINCT text FROM corpora WHERE NOT removed AND text IS NOT NULL) u),
sentences AS (SELECT t, regexp_extract_all(lower(unnest(string_split(text, '.'))), '[a-z]+') AS tokens FROM texts),
occurrences AS (
    SELECT t, array_to_string(tokens[start:start + n - 1], ' ') AS ngram
    FROM (
        SELECT t, tokens, n, unnest(generate_series(1, len(tokens) - n + 1)) AS start
        FROM sentences JOIN (SELECT unnest([2, 3, 4, 5]) AS n) orders ON len(tokens) >= n
    ) runs
),
per_text AS (SELECT t, ngram, count(*) AS times FROM occurrences GROUP BY t, ngram),
used AS (SELECT c.day, x.t, count(*) AS docs FROM corpora c JOIN texts x USING (text) WHERE NOT c.removed GROUP BY c.day, x.t),
libraries AS (SELECT u.day, p.ngram, sum(p.times * u.docs) AS count FROM used u JOIN per_text p USING (t) GROUP BY u.day, p.ngram)
SELECT d.day, count(l.ngram) AS distinct_ngrams, count(*) FILTER (WHERE l.count >= 20) AS frequent_ngrams
FROM days d LEFT JOIN libraries l USING (day) GROUP BY d.day
"""
