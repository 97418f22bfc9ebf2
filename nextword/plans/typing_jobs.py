"""Jobs that replay submitted search-box queries: corrections, saved keystrokes, hits by language, releases."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.functions import text as T
from nextword.operators import model as M
from nextword.operators import query_log as L
from nextword.operators import served as V
from nextword.operators import suggest as S
from nextword.operators import typing as Y
from nextword.plans import pipeline as P
from nextword.plans.common import (
    CORPUS_CTES,
    CURRENT_CORPUS_SQL,
    MAX_N,
    THRESHOLD,
    TOP_K,
    corpus_ctes,
    corpus_frequent,
    corpus_model,
    load_current_corpus,
)
from nextword.plans.library_jobs import word_counts
from nextword.sources.sql import write_catalog_table
from nextword.sources.storage import fresh_database, stored
from nextword.sources.tables import read_table


def submitted_queries(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The words of every submitted query, repeated deliveries once: ``columns`` and ``tokens``."""
    events = read_table(spark, tables_dir, "typed_inputs", "event_id", "action", "typed", *columns)
    submits = events.where((F.col("action") == "submit") & F.col("typed").isNotNull()).distinct()
    return submits.select(*columns, T.tokens("typed").alias("tokens"))


def typed_word_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed words that the corpus hardly knows, each with the likeliest word one edit away."""
    words = submitted_queries(spark, tables_dir).select(F.explode("tokens").alias("word"))
    typed = words.groupBy("word").agg(F.count(F.lit(1)).alias("typed_count"))
    known = stored(M.filter_min_count(word_counts(spark, tables_dir), THRESHOLD), "known-words")
    return Y.correct_words(typed, known)


def keystrokes_saved_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client, the keystrokes that submitted queries took and would take with suggestions."""
    candidates = M.split_phrase(corpus_frequent(spark, tables_dir, THRESHOLD))
    return Y.keystrokes_by_client(submitted_queries(spark, tables_dir, "client"), candidates, MAX_N - 1, TOP_K)


def count_hits(trials: DataFrame, model: DataFrame, name: str) -> DataFrame:
    """Add ``name``: how many of a row's trials (``context, word, times``) the model answers."""
    hit = F.when(F.col("hit"), F.col("times")).otherwise(0)
    return S.mark_hits(trials, model).withColumn(name, hit).drop("hit")


def typed_hit_rate_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-word hits on submitted queries, of the single model and of each language's own.

    The language is the one set in the session's client, ``unknown`` without any.
    """
    tags = read_table(spark, tables_dir, "session_languages", "session_id", "lang").groupBy("session_id").agg(F.max("lang").alias("lang"))
    queries = submitted_queries(spark, tables_dir, "session_id").join(tags, "session_id", "left").select(T.language_tag("lang").alias("lang"), "tokens")
    languages = queries.select("lang").distinct()
    trials = S.context_trials(queries, MAX_N - 1).groupBy("lang", "context", "word").agg(F.count(F.lit(1)).alias("times"))
    docs = load_current_corpus(spark, tables_dir).select(T.language_tag("lang").alias("lang"), "text")
    sums = S.hits_by_language(trials, P.build_models_by(docs, "lang", MAX_N, THRESHOLD, TOP_K))
    counts = languages.join(sums, "lang", "left").select(
        "lang", *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("trials", "single_hits", "own_hits"))
    )
    rate = lambda hits: (F.col(hits) / F.nullif("trials", F.lit(0))).cast("double")
    return counts.select("*", rate("single_hits").alias("single_hit_rate"), rate("own_hits").alias("own_hit_rate"))


def publish_better(new: DataFrame, served: DataFrame, trials: DataFrame, database: str) -> DataFrame:
    """Publish the model with more hits as ``language_model`` of ``database``; the served one on equal hits.

    ``trials`` has ``context, word, times``. The chosen rows are first written to a table
    of their own; then the view ``language_model`` is switched to it, so readers see one
    whole model or the other. Returns the comparison, one row per model.
    """
    spark, run = new.sparkSession, uuid4().hex[:12]
    for name, model in (("new", new), ("served", served)):
        write_catalog_table(model.select(*M.MODEL_COLUMNS), f"{database}.{name}_model_{run}")
    models = {name: spark.table(f"{database}.{name}_model_{run}") for name in ("new", "served")}
    scored = count_hits(count_hits(trials, models["new"], "new"), models["served"], "served")
    total, *hits = (value or 0 for value in scored.agg(*(F.sum(name) for name in ("times", "new", "served"))).first())
    winner = "new" if hits[0] > hits[1] else "served"
    spark.sql(f"CREATE OR REPLACE VIEW {database}.language_model AS SELECT * FROM {database}.{winner}_model_{run}")
    rows = [
        (name, models[name].count(), total, found, found / total if total else None, name == winner) for name, found in zip(models, hits)
    ]
    return spark.createDataFrame(rows, "model string, model_rows long, trials long, hits long, hit_rate double, published boolean")


def release_better_model(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Release the fresh corpus model if it predicts submitted queries better than the served one.

    The published rows are in ``language_model`` of ``database`` (a new catalog database
    by default).
    """
    served = V.latest_load(read_table(spark, tables_dir, "served_model"), TOP_K)
    trials = S.context_trials(submitted_queries(spark, tables_dir), MAX_N - 1).groupBy("context", "word").agg(F.count(F.lit(1)).alias("times"))
    return publish_better(corpus_model(spark, tables_dir), served, trials, database or fresh_database(spark, "release"))


# What one n-gram in a submitted query may weigh, in corpus occurrences.
QUERY_WEIGHTS = [0, 1, 2, 5, 10]


def query_log_model(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """One model from the corpus and submitted queries, with the weight of a query learnt.

    A tenth of the sessions is held out: the weight whose model suggests most of their
    words wins, and its model is then built with every query. Its rows are appended to the
    table ``language_model`` of ``database`` (a new catalog database by default).
    """
    queries = submitted_queries(spark, tables_dir, "session_id").select("tokens", (F.col("session_id") % 10 != 0).alias("train"))
    occurrences = P.corpus_occurrences(load_current_corpus(spark, tables_dir), MAX_N)
    counts = L.count_both(occurrences, queries, MAX_N).where(L.weighted(F.lit(max(QUERY_WEIGHTS))) >= THRESHOLD)
    candidates = stored(M.split_phrase(counts), "weighted-candidates")
    trials = S.context_trials(queries.where("NOT train"), MAX_N - 1).groupBy("context", "word").agg(F.count(F.lit(1)).alias("times"))
    weight = L.best_weight(L.hits_by_weight(candidates, trials, QUERY_WEIGHTS, THRESHOLD, TOP_K), QUERY_WEIGHTS)
    model = stored(L.weighted_model(candidates, weight, THRESHOLD, TOP_K), "query-log-model")
    write_catalog_table(model.select(*M.MODEL_COLUMNS), f"{database or fresh_database(spark, 'query_log')}.language_model")
    return model


# --- SQL statements of the same results (see nextword.plans.common) ---------

_SUBMITS = """
submits AS (SELECT DISTINCT event_id, session_id, client, typed FROM typed_inputs WHERE action = 'submit' AND typed IS NOT NULL),
queries AS (SELECT *, regexp_extract_all(lower(typed), '[a-z]+') AS words FROM submits)
"""

_TYPED_TRIALS = _SUBMITS + """,
places AS (SELECT *, unnest(generate_series(2, len(words))) AS i FROM queries WHERE len(words) >= 2),
trials AS (SELECT *, array_to_string(words[greatest(i - 4, 1):i - 1], ' ') AS context, words[i] AS word FROM places)
"""

TYPED_WORD_CORRECTIONS_SQL = CORPUS_CTES + "," + _SUBMITS + """,
known AS (
    SELECT word, count(*) AS count FROM (SELECT unnest(tokens) AS word FROM tokenized) w GROUP BY word HAVING count(*) >= 20
),
typed AS (SELECT word, count(*) AS typed_count FROM (SELECT unnest(words) AS word FROM queries) w GROUP BY word)
SELECT t.word, t.typed_count, k.word AS correction, k.count AS correction_count
FROM typed t LEFT JOIN known k ON damerau_levenshtein(t.word, k.word) = 1
WHERE t.word NOT IN (SELECT word FROM known)
QUALIFY row_number() OVER (PARTITION BY t.word ORDER BY k.count DESC NULLS LAST, k.word) = 1
"""

KEYSTROKES_SAVED_BY_CLIENT_SQL = CORPUS_CTES + "," + _TYPED_TRIALS + """,
asked AS (SELECT DISTINCT context, word FROM trials),
letters AS (SELECT context, word, unnest(generate_series(0, length(word))) AS p FROM asked),
-- Shown: the word is a candidate, and fewer than five others with the same letters come before it.
shown AS (
    SELECT l.context, l.word, min(l.p) AS p
    FROM letters l JOIN candidates own ON own.starting_phrase = l.context AND own.following_word = l.word
    WHERE (SELECT count(*) FROM candidates c
           WHERE c.starting_phrase = l.context AND left(c.following_word, l.p) = left(l.word, l.p)
             AND (c.count > own.count OR (c.count = own.count AND c.following_word < l.word))) < 5
    GROUP BY l.context, l.word
),
spared AS (SELECT client, sum(length(t.word) - p) AS spared FROM trials t JOIN shown USING (context, word) GROUP BY client),
full_cost AS (
    SELECT client, count(*) AS queries, CAST(sum(length(array_to_string(words, '')) + len(words)) AS BIGINT) AS full_keystrokes
    FROM queries GROUP BY client
)
SELECT f.client, f.queries, f.full_keystrokes, CAST(f.full_keystrokes - coalesce(s.spared, 0) AS BIGINT) AS keystrokes,
       1 - CAST(f.full_keystrokes - coalesce(s.spared, 0) AS DOUBLE) / nullif(f.full_keystrokes, 0) AS saved
FROM full_cost f LEFT JOIN spared s USING (client)
"""

_TAG = r"coalesce(nullif(lower(regexp_replace(lang, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), ''), 'unknown')"

TYPED_HIT_RATE_BY_LANGUAGE_SQL = corpus_ctes(f"SELECT doc_id, text, {_TAG} AS lang FROM ({CURRENT_CORPUS_SQL}) c", "lang") + "," + _TYPED_TRIALS + f""",
own_model AS (
    SELECT lang, starting_phrase, following_word FROM (
        SELECT lang, regexp_replace(ngram, ' [^ ]*$', '') AS starting_phrase, regexp_extract(ngram, '[^ ]*$') AS following_word, count(*) AS count
        FROM occurrences GROUP BY lang, ngram HAVING count(*) >= 20
    ) c QUALIFY row_number() OVER (PARTITION BY lang, starting_phrase ORDER BY count DESC, following_word) <= 5
),
tags AS (SELECT DISTINCT session_id, {_TAG} AS tag FROM session_languages),
scored AS (
    SELECT coalesce(g.tag, 'unknown') AS lang, m.following_word IS NOT NULL AS single, o.following_word IS NOT NULL AS own
    FROM trials t LEFT JOIN tags g USING (session_id)
    LEFT JOIN model m ON m.starting_phrase = t.context AND m.following_word = t.word
    LEFT JOIN own_model o ON o.lang = coalesce(g.tag, 'unknown') AND o.starting_phrase = t.context AND o.following_word = t.word
),
sums AS (SELECT lang, count(*) AS trials, count(*) FILTER (WHERE single) AS single_hits, count(*) FILTER (WHERE own) AS own_hits FROM scored GROUP BY lang),
languages AS (SELECT DISTINCT coalesce(g.tag, 'unknown') AS lang FROM queries LEFT JOIN tags g USING (session_id))
SELECT lang, coalesce(trials, 0) AS trials, coalesce(single_hits, 0) AS single_hits, coalesce(own_hits, 0) AS own_hits,
       CAST(single_hits AS DOUBLE) / trials AS single_hit_rate, CAST(own_hits AS DOUBLE) / trials AS own_hit_rate
FROM languages LEFT JOIN sums USING (lang)
"""

RELEASE_BETTER_MODEL_SQL = CORPUS_CTES + "," + _TYPED_TRIALS + """,
served AS (
    SELECT starting_phrase, following_word, max(count) AS count FROM served_model
    WHERE model_version = (SELECT max(model_version) FROM served_model) AND starting_phrase IS NOT NULL AND following_word IS NOT NULL
    GROUP BY starting_phrase, following_word
    QUALIFY row_number() OVER (PARTITION BY starting_phrase ORDER BY max(count) DESC NULLS LAST, following_word) <= 5
),
both_models AS (SELECT 'new' AS model, starting_phrase, following_word FROM model UNION ALL SELECT 'served', starting_phrase, following_word FROM served),
hits AS (SELECT b.model, count(*) AS hits FROM trials t JOIN both_models b ON b.starting_phrase = t.context AND b.following_word = t.word GROUP BY 1),
compared AS (
    SELECT n.model, (SELECT count(*) FROM both_models b WHERE b.model = n.model) AS model_rows, (SELECT count(*) FROM trials) AS trials,
           coalesce(h.hits, 0) AS hits
    FROM (SELECT unnest(['new', 'served']) AS model) n LEFT JOIN hits h USING (model)
)
SELECT *, CAST(hits AS DOUBLE) / nullif(trials, 0) AS hit_rate,
       (model = 'new') = (max(hits) FILTER (WHERE model = 'new') OVER () > max(hits) FILTER (WHERE model = 'served') OVER ()) AS published
FROM compared
"""

QUERY_LOG_MODEL_SQL = CORPUS_CTES + "," + _TYPED_TRIALS + """,
typed AS (
    SELECT session_id, array_to_string(words[start:start + n - 1], ' ') AS ngram
    FROM (
        SELECT session_id, words, n, unnest(generate_series(1, len(words) - n + 1)) AS start
        FROM queries JOIN (SELECT unnest([2, 3, 4, 5]) AS n) orders ON len(words) >= n
    ) runs
),
typed_counts AS (SELECT ngram, count(*) AS typed, count(*) FILTER (WHERE session_id % 10 <> 0) AS trained FROM typed GROUP BY ngram),
counts AS (
    SELECT regexp_replace(ngram, ' [^ ]*$', '') AS starting_phrase, regexp_extract(ngram, '[^ ]*$') AS following_word,
           coalesce(l.count, 0) AS corpus_count, coalesce(t.typed, 0) AS query_count, coalesce(t.trained, 0) AS trained
    FROM library l FULL JOIN typed_counts t USING (ngram)
),
weights AS (SELECT unnest([0, 1, 2, 5, 10]) AS weight),
trained_models AS (
    SELECT weight, starting_phrase, following_word FROM counts, weights WHERE corpus_count + weight * trained >= 20
    QUALIFY row_number() OVER (PARTITION BY weight, starting_phrase ORDER BY corpus_count + weight * trained DESC, following_word) <= 5
),
held_out AS (SELECT context, word FROM trials WHERE session_id % 10 = 0),
hits AS (
    SELECT weight, (SELECT count(*) FROM held_out h JOIN trained_models m
                    ON m.weight = w.weight AND m.starting_phrase = h.context AND m.following_word = h.word) AS hits
    FROM weights w
),
best AS (SELECT weight FROM hits ORDER BY hits DESC, weight LIMIT 1)
SELECT starting_phrase, following_word, CAST(corpus_count + weight * query_count AS BIGINT) AS count, corpus_count, query_count, weight
FROM counts, best WHERE corpus_count + weight * query_count >= 20
QUALIFY row_number() OVER (PARTITION BY starting_phrase ORDER BY corpus_count + weight * query_count DESC, following_word) <= 5
"""
