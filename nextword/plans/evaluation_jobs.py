"""Jobs that evaluate, tune and extend the model.

Held-out evaluation splits the current corpus by document: documents whose
doc_id is divisible by ten are the test set, the rest train the model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.functions import text as T
from nextword.operators import evaluate as V
from nextword.operators import model as M
from nextword.operators import smoothing as Q
from nextword.operators import suggest as S
from nextword.plans import pipeline as P
from nextword.plans.common import CORPUS_CTES, CURRENT_CORPUS_SQL, MAX_N, THRESHOLD, TOP_K, corpus_ctes, corpus_model, load_current_corpus
from nextword.sources.tables import read_table

# One document in this many is held out for testing.
HOLDOUT_MODULUS = 10
# The grid of thresholds and K tried when tuning.
GRID_THRESHOLDS = (2, 5, 10, 20, 50)
GRID_KS = (1, 3, 5, 10)


def _split(spark: SparkSession, tables_dir: str):
    corpus = load_current_corpus(spark, tables_dir).select("doc_id", "text")
    is_test = F.col("doc_id") % HOLDOUT_MODULUS == 0
    return corpus.where(~is_test), corpus.where(is_test)


def _test_trials(test_docs: DataFrame) -> DataFrame:
    """Every word after its context; equal ones are counted, so each is looked up once."""
    trials = S.context_trials(P.corpus_tokens(test_docs), MAX_N - 1)
    return trials.groupBy("context", "context_len", "word").agg(F.count(F.lit(1)).alias("times"))


def holdout_model_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-word accuracy on held-out documents, per context length 1 to 4."""
    train, test = _split(spark, tables_dir)
    model = P.build_suggestions(train, MAX_N, THRESHOLD, TOP_K)
    return V.accuracy_by_context(S.mark_hits(_test_trials(test), model), MAX_N - 1)


def holdout_perplexity_by_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well models of order 1 to 5 predict each word of held-out documents, to choose N."""
    train, test = _split(spark, tables_dir)
    return Q.holdout_perplexity(P.corpus_token_strings(train), P.corpus_token_strings(test), MAX_N)


def tune_threshold_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out hit rate and model size for every threshold and K of the grid."""
    train, test = _split(spark, tables_dir)
    # Only n-grams reaching the lowest threshold of the grid can enter a model.
    library = P.frequent_library(train, MAX_N, 2, min(GRID_THRESHOLDS))
    return V.grid_search(library, _test_trials(test), GRID_THRESHOLDS, GRID_KS).select(
        "threshold", "k", "model_rows", "trials", "hits", "hit_rate", "best"
    )


def learn_display_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability cut-off that best separates accepted suggestions from the rest."""
    events = read_table(spark, tables_dir, "typed_inputs", "event_id", "action", "typed", "chosen")
    accepts = events.where((F.col("action") == "accept") & F.col("chosen").isNotNull() & F.col("typed").isNotNull())
    accepts = accepts.select("event_id", "typed", "chosen").distinct()
    tok = T.tokens("typed")
    chosen = F.lower("chosen")
    usable = accepts.select("event_id", tok.alias("tokens"), chosen.alias("chosen")).where(
        (F.size("tokens") >= 2) & (F.try_element_at("tokens", F.lit(-1)) == F.col("chosen"))
    )
    queries = usable.select(
        "event_id",
        "chosen",
        F.array_join(
            F.slice("tokens", F.greatest(F.size("tokens") - (MAX_N - 1), F.lit(1)), F.least(F.size("tokens") - 1, F.lit(MAX_N - 1))),
            " ",
        ).alias("context"),
    )
    scored = P.build_probability_model(load_current_corpus(spark, tables_dir), MAX_N, THRESHOLD, TOP_K)
    examples = S.predict_next_word(queries, scored.select("starting_phrase", "following_word", "count", "probability"), "context")
    examples = examples.select("probability", (F.col("following_word") == F.col("chosen")).alias("positive"))
    unmatched = F.lit(usable.select(F.count(F.lit(1))).scalar()) - F.coalesce(F.col("positives"), F.lit(0))
    return V.cutoff_f1(examples, unmatched, 100)


def greedy_phrase_extension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to four predicted words per model phrase, always taking the top suggestion."""
    return V.greedy_extension(corpus_model(spark, tables_dir), steps=4, max_context=MAX_N - 1)


def beam_completions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most probable three-word continuations of every model phrase."""
    scored = P.build_probability_model(load_current_corpus(spark, tables_dir), MAX_N, THRESHOLD, TOP_K)
    return V.beam_paths(scored, depth=3, keep=3, max_context=MAX_N - 1)



def model_coverage_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language of the held-out documents: next-word hits of the single corpus
    model and of that language's own model, to decide between one model and
    per-language models.

    Both models are built from the training documents (threshold 20, top 5);
    trials are those of ``holdout_model_accuracy``.
    """
    corpus = load_current_corpus(spark, tables_dir).select("doc_id", T.language_tag("lang").alias("lang"), "text")
    is_test = F.col("doc_id") % HOLDOUT_MODULUS == 0
    train, test = corpus.where(~is_test), corpus.where(is_test)
    models = P.build_models_by(train, "lang", MAX_N, THRESHOLD, TOP_K)
    sentences = test.select("lang", F.explode(T.sentence_pieces("text")).alias("sentence"))
    trials = S.context_trials(sentences.select("lang", T.tokens("sentence").alias("tokens")), MAX_N - 1)
    # Equal words after equal contexts are counted, so each is looked up once.
    per = S.hits_by_language(trials.groupBy("lang", "context", "word").agg(F.count(F.lit(1)).alias("times")), models)
    return per.select(
        "lang", "trials", "single_hits",
        (F.col("single_hits") / F.col("trials")).cast("double").alias("single_accuracy"),
        "own_hits",
        (F.col("own_hits") / F.col("trials")).cast("double").alias("own_accuracy"),
    )


# --- SQL statements of the same results (see nextword.plans.common) ---------

_TRAIN_CTES = corpus_ctes("SELECT doc_id, text FROM (" + CURRENT_CORPUS_SQL + ") c WHERE doc_id % 10 <> 0")

_TRIALS = """,
test_tokens AS (
    SELECT regexp_extract_all(lower(unnest(string_split(text, '.'))), '[a-z]+') AS tokens
    FROM (""" + CURRENT_CORPUS_SQL + """) c WHERE doc_id % 10 = 0
),
trials AS (
    SELECT array_to_string(tokens[greatest(i - 4, 1):i - 1], ' ') AS context,
           CAST(least(4, i - 1) AS INTEGER) AS context_len, tokens[i] AS word
    FROM (SELECT tokens, unnest(generate_series(2, len(tokens))) AS i FROM test_tokens WHERE len(tokens) >= 2) p
)
"""

HOLDOUT_MODEL_ACCURACY_SQL = _TRAIN_CTES + _TRIALS + """,
scored AS (
    SELECT t.context_len, m.following_word IS NOT NULL AS hit
    FROM trials t LEFT JOIN model m ON m.starting_phrase = t.context AND m.following_word = t.word
),
per_len AS (SELECT context_len, count(*) AS trials, count(*) FILTER (WHERE hit) AS hits FROM scored GROUP BY 1)
SELECT CAST(l.context_len AS INTEGER) AS context_len, CAST(coalesce(p.trials, 0) AS BIGINT) AS trials,
       CAST(coalesce(p.hits, 0) AS BIGINT) AS hits,
       CASE WHEN p.trials > 0 THEN CAST(p.hits AS DOUBLE) / p.trials END AS accuracy
FROM (SELECT unnest([1, 2, 3, 4]) AS context_len) l LEFT JOIN per_len p USING (context_len)
"""

HOLDOUT_PERPLEXITY_BY_ORDER_SQL = _TRAIN_CTES + _TRIALS + """,
words AS (SELECT word, count(*) AS count FROM (SELECT unnest(tokens) AS word FROM tokenized) w GROUP BY word),
contexts AS (
    SELECT regexp_replace(ngram, ' [^ ]*$', '') AS context, sum(count) AS f, count(*) AS d FROM library GROUP BY 1
),
places AS (SELECT tokens, unnest(generate_series(1, len(tokens))) AS i FROM test_tokens),
tested AS (
    SELECT tokens[i] AS word, CASE WHEN i > 1 THEN tokens[i - 1] END AS c2, CASE WHEN i > 2 THEN array_to_string(tokens[i - 2:i - 1], ' ') END AS c3,
           CASE WHEN i > 3 THEN array_to_string(tokens[i - 3:i - 1], ' ') END AS c4,
           CASE WHEN i > 4 THEN array_to_string(tokens[i - 4:i - 1], ' ') END AS c5
    FROM places
),
o1 AS (SELECT t.*, w.count / (SELECT CAST(sum(count) AS DOUBLE) FROM words) AS p1 FROM tested t JOIN words w USING (word)),
o2 AS (SELECT o.*, coalesce((coalesce(g.count, 0) + x.d * p1) / (x.f + x.d), p1) AS p2
       FROM o1 o LEFT JOIN contexts x ON x.context = c2 LEFT JOIN library g ON g.ngram = c2 || ' ' || word),
o3 AS (SELECT o.*, coalesce((coalesce(g.count, 0) + x.d * p2) / (x.f + x.d), p2) AS p3
       FROM o2 o LEFT JOIN contexts x ON x.context = c3 LEFT JOIN library g ON g.ngram = c3 || ' ' || word),
o4 AS (SELECT o.*, coalesce((coalesce(g.count, 0) + x.d * p3) / (x.f + x.d), p3) AS p4
       FROM o3 o LEFT JOIN contexts x ON x.context = c4 LEFT JOIN library g ON g.ngram = c4 || ' ' || word),
o5 AS (SELECT o.*, coalesce((coalesce(g.count, 0) + x.d * p4) / (x.f + x.d), p4) AS p5
       FROM o4 o LEFT JOIN contexts x ON x.context = c5 LEFT JOIN library g ON g.ngram = c5 || ' ' || word),
means AS (SELECT count(*) AS scored, unnest([avg(ln(p1)), avg(ln(p2)), avg(ln(p3)), avg(ln(p4)), avg(ln(p5))]) AS mean, unnest([1, 2, 3, 4, 5]) AS n FROM o5)
SELECT CAST(n AS INTEGER) AS n, scored AS scored_tokens, (SELECT count(*) FROM tested) - scored AS unknown_tokens, exp(-mean) AS perplexity
FROM means
"""

TUNE_THRESHOLD_K_SQL = _TRAIN_CTES + _TRIALS + """,
all_candidates AS (
    SELECT regexp_replace(ngram, ' [^ ]*$', '') AS starting_phrase, regexp_extract(ngram, '[^ ]*$') AS following_word, count
    FROM library
),
grid AS (SELECT t, k FROM (SELECT unnest([2, 5, 10, 20, 50]) AS t) a, (SELECT unnest([1, 3, 5, 10]) AS k) b),
models AS (
    SELECT g.t, g.k, c.starting_phrase, c.following_word
    FROM grid g JOIN LATERAL (
        SELECT starting_phrase, following_word,
               row_number() OVER (PARTITION BY starting_phrase ORDER BY count DESC, following_word) AS r
        FROM all_candidates WHERE count >= g.t
    ) c ON c.r <= g.k
),
sizes AS (SELECT t, k, count(*) AS model_rows FROM models GROUP BY t, k),
hits AS (
    SELECT m.t, m.k, count(*) AS hits
    FROM trials tr JOIN models m ON m.starting_phrase = tr.context AND m.following_word = tr.word
    GROUP BY m.t, m.k
),
n AS (SELECT count(*) AS trials FROM trials),
rows AS (
    SELECT CAST(g.t AS INTEGER) AS threshold, CAST(g.k AS INTEGER) AS k,
           CAST(coalesce(s.model_rows, 0) AS BIGINT) AS model_rows, CAST(n.trials AS BIGINT) AS trials,
           CAST(coalesce(h.hits, 0) AS BIGINT) AS hits,
           CASE WHEN n.trials > 0 THEN CAST(coalesce(h.hits, 0) AS DOUBLE) / n.trials END AS hit_rate
    FROM grid g CROSS JOIN n
    LEFT JOIN sizes s ON s.t = g.t AND s.k = g.k
    LEFT JOIN hits h ON h.t = g.t AND h.k = g.k
)
SELECT *, row_number() OVER (ORDER BY hit_rate DESC NULLS LAST, model_rows, threshold DESC, k) = 1 AS best FROM rows
"""

GREEDY_PHRASE_EXTENSION_SQL = CORPUS_CTES + """,
best AS (
    SELECT starting_phrase, following_word
    FROM (SELECT *, row_number() OVER (PARTITION BY starting_phrase ORDER BY count DESC, following_word) AS r FROM model) x
    WHERE r = 1
),
s0 AS (SELECT DISTINCT starting_phrase, string_split(starting_phrase, ' ') AS words FROM model),
s1 AS (SELECT s.starting_phrase, list_append(s.words, b.following_word) AS words, [b.following_word] AS ext
       FROM s0 s JOIN best b ON b.starting_phrase = array_to_string(s.words[greatest(len(s.words) - 3, 1):], ' ')),
s2 AS (SELECT s.starting_phrase, list_append(s.words, b.following_word) AS words, list_append(s.ext, b.following_word) AS ext
       FROM s1 s JOIN best b ON b.starting_phrase = array_to_string(s.words[greatest(len(s.words) - 3, 1):], ' ')),
s3 AS (SELECT s.starting_phrase, list_append(s.words, b.following_word) AS words, list_append(s.ext, b.following_word) AS ext
       FROM s2 s JOIN best b ON b.starting_phrase = array_to_string(s.words[greatest(len(s.words) - 3, 1):], ' ')),
s4 AS (SELECT s.starting_phrase, list_append(s.words, b.following_word) AS words, list_append(s.ext, b.following_word) AS ext
       FROM s3 s JOIN best b ON b.starting_phrase = array_to_string(s.words[greatest(len(s.words) - 3, 1):], ' ')),
deepest AS (
    SELECT starting_phrase, ext FROM s4
    UNION ALL SELECT starting_phrase, ext FROM s3 WHERE starting_phrase NOT IN (SELECT starting_phrase FROM s4)
    UNION ALL SELECT starting_phrase, ext FROM s2 WHERE starting_phrase NOT IN (SELECT starting_phrase FROM s3)
    UNION ALL SELECT starting_phrase, ext FROM s1 WHERE starting_phrase NOT IN (SELECT starting_phrase FROM s2)
)
SELECT starting_phrase, array_to_string(ext, ' ') AS extension, CAST(len(ext) AS INTEGER) AS steps FROM deepest
"""

BEAM_COMPLETIONS_SQL = CORPUS_CTES + """,
phrase_counts AS (
    SELECT ngram AS phrase, count AS phrase_count FROM library WHERE len(string_split(ngram, ' ')) <= 4
    UNION ALL
    SELECT word, count(*) FROM (SELECT unnest(tokens) AS word FROM tokenized) w GROUP BY word
),
scored AS (
    SELECT m.starting_phrase, m.following_word, CAST(m.count AS DOUBLE) / p.phrase_count AS probability
    FROM model m JOIN phrase_counts p ON p.phrase = m.starting_phrase
),
p0 AS (SELECT DISTINCT starting_phrase, string_split(starting_phrase, ' ') AS words FROM scored),
p1 AS (SELECT p.starting_phrase, list_append(p.words, s.following_word) AS words, [s.following_word] AS cont,
              s.probability AS score
       FROM p0 p JOIN scored s ON s.starting_phrase = array_to_string(p.words[greatest(len(p.words) - 3, 1):], ' ')),
p2 AS (SELECT p.starting_phrase, list_append(p.words, s.following_word) AS words, list_append(p.cont, s.following_word) AS cont,
              p.score * s.probability AS score
       FROM p1 p JOIN scored s ON s.starting_phrase = array_to_string(p.words[greatest(len(p.words) - 3, 1):], ' ')),
p3 AS (SELECT p.starting_phrase, list_append(p.cont, s.following_word) AS cont, p.score * s.probability AS score
       FROM p2 p JOIN scored s ON s.starting_phrase = array_to_string(p.words[greatest(len(p.words) - 3, 1):], ' ')),
ranked AS (
    SELECT starting_phrase, array_to_string(cont, ' ') AS continuation, score,
           row_number() OVER (PARTITION BY starting_phrase ORDER BY score DESC, array_to_string(cont, ' ')) AS rank
    FROM p3
)
SELECT starting_phrase, CAST(rank AS INTEGER) AS rank, continuation, score FROM ranked WHERE rank <= 3
"""

LEARN_DISPLAY_CUTOFF_SQL = CORPUS_CTES + """,
phrase_counts AS (
    SELECT ngram AS phrase, count AS phrase_count FROM library WHERE len(string_split(ngram, ' ')) <= 4
    UNION ALL
    SELECT word, count(*) FROM (SELECT unnest(tokens) AS word FROM tokenized) w GROUP BY word
),
scored AS (
    SELECT m.starting_phrase, m.following_word, CAST(m.count AS DOUBLE) / p.phrase_count AS probability
    FROM model m JOIN phrase_counts p ON p.phrase = m.starting_phrase
),
acc AS (
    SELECT event_id, regexp_extract_all(lower(typed), '[a-z]+') AS tokens, lower(chosen) AS chosen
    FROM (SELECT DISTINCT event_id, typed, chosen FROM typed_inputs
          WHERE action = 'accept' AND chosen IS NOT NULL AND typed IS NOT NULL) a
),
usable AS (
    SELECT event_id, chosen,
           array_to_string(tokens[greatest(len(tokens) - 4, 1):len(tokens) - 1], ' ') AS context
    FROM acc WHERE len(tokens) >= 2 AND tokens[len(tokens)] = chosen
),
examples AS (
    SELECT s.probability, s.following_word = u.chosen AS positive
    FROM usable u JOIN scored s ON s.starting_phrase = u.context
),
totals AS (
    SELECT (SELECT count(*) FROM examples) AS examples,
           (SELECT count(*) FROM examples WHERE positive) AS positives,
           (SELECT count(*) FROM usable) AS events
),
cuts AS (SELECT i / 100.0 AS cutoff FROM range(0, 101) r(i)),
f AS (
    SELECT c.cutoff,
           (SELECT count(*) FROM examples e WHERE e.positive AND e.probability >= c.cutoff) AS tp,
           (SELECT count(*) FROM examples e WHERE NOT e.positive AND e.probability >= c.cutoff) AS fp
    FROM cuts c
),
g AS (
    SELECT f.cutoff, f.tp, f.fp, (t.positives - f.tp) + (t.events - t.positives) AS fn, t.examples, t.positives
    FROM f, totals t
)
SELECT CAST(cutoff AS DOUBLE) AS cutoff,
       CASE WHEN 2 * tp + fp + fn > 0 THEN CAST(2 * tp AS DOUBLE) / (2 * tp + fp + fn) ELSE 0.0 END AS f1,
       CAST(examples AS BIGINT) AS examples, CAST(positives AS BIGINT) AS positives
FROM g
ORDER BY f1 DESC, cutoff
LIMIT 1
"""

MODEL_COVERAGE_BY_LANGUAGE_SQL = corpus_ctes(
    """
    SELECT doc_id, text,
           CASE WHEN lang IS NULL OR lower(regexp_replace(lang, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) = ''
                THEN 'unknown'
                ELSE lower(regexp_replace(lang, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) END AS lang
    FROM (""" + CURRENT_CORPUS_SQL + """) c WHERE doc_id % 10 <> 0
    """,
    "lang",
) + """,
lang_library AS (SELECT lang, ngram, count(*) AS count FROM occurrences GROUP BY lang, ngram),
lang_model AS (
    SELECT lang, starting_phrase, following_word FROM (
        SELECT lang, regexp_replace(ngram, ' [^ ]*$', '') AS starting_phrase,
               regexp_extract(ngram, '[^ ]*$') AS following_word,
               row_number() OVER (PARTITION BY lang, regexp_replace(ngram, ' [^ ]*$', '')
                                  ORDER BY count DESC, regexp_extract(ngram, '[^ ]*$')) AS r
        FROM lang_library WHERE count >= 20
    ) x WHERE r <= 5
),
test_tokens AS (
    SELECT CASE WHEN lang IS NULL OR lower(regexp_replace(lang, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) = ''
                THEN 'unknown'
                ELSE lower(regexp_replace(lang, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) END AS lang,
           regexp_extract_all(lower(unnest(string_split(text, '.'))), '[a-z]+') AS tokens
    FROM (""" + CURRENT_CORPUS_SQL + """) c WHERE doc_id % 10 = 0
),
trials AS (
    SELECT lang, array_to_string(tokens[greatest(i - 4, 1):i - 1], ' ') AS context, tokens[i] AS word
    FROM (SELECT lang, tokens, unnest(generate_series(2, len(tokens))) AS i FROM test_tokens WHERE len(tokens) >= 2) p
),
scored AS (
    SELECT t.lang, m.following_word IS NOT NULL AS single_hit, l.following_word IS NOT NULL AS own_hit
    FROM trials t
    LEFT JOIN model m ON m.starting_phrase = t.context AND m.following_word = t.word
    LEFT JOIN lang_model l ON l.lang = t.lang AND l.starting_phrase = t.context AND l.following_word = t.word
)
SELECT lang, count(*) AS trials,
       CAST(count(*) FILTER (WHERE single_hit) AS BIGINT) AS single_hits,
       CAST(count(*) FILTER (WHERE single_hit) AS DOUBLE) / count(*) AS single_accuracy,
       CAST(count(*) FILTER (WHERE own_hit) AS BIGINT) AS own_hits,
       CAST(count(*) FILTER (WHERE own_hit) AS DOUBLE) / count(*) AS own_accuracy
FROM scored GROUP BY lang
"""
