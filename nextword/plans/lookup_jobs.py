"""Jobs that answer search-box input in batch against the corpus model.

All lookups tokenize the typed text like the corpus (ASCII a-z runs of the
lowercased text, no sentence splitting) and join it to the model on a phrase or
a prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.functions import text as T
from nextword.operators import suggest as S
from nextword.plans.common import CORPUS_CTES, MAX_N, THRESHOLD, TOP_K, corpus_model, corpus_ctes
from nextword.plans import pipeline as P
from nextword.sources.sql import write_catalog_table
from nextword.sources.storage import fresh_database
from nextword.sources.tables import read_table

# Actions that leave text in the box on which a next word is asked for.
TYPING_ACTIONS = ("keystroke", "accept")


def typed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct typing events with text: (event_id, typed)."""
    events = read_table(spark, tables_dir, "typed_inputs", "event_id", "action", "typed")
    typing = events.where(F.col("action").isin(*TYPING_ACTIONS) & F.col("typed").isNotNull())
    return typing.select("event_id", "typed").distinct()


def normalize_typed_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's query tokens, its key phrase (last four words) and its prefix."""
    events = read_table(spark, tables_dir, "typed_inputs", "event_id", "typed").distinct()
    return S.query_keys(events, "typed", MAX_N).select("event_id", "tokens", "key_phrase", "prefix")


def next_word_for_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-word suggestions for every typing event, from its last one to four words."""
    queries = S.query_keys(typed_events(spark, tables_dir), "typed", MAX_N)
    return S.predict_next_word(queries, corpus_model(spark, tables_dir)).select(
        "event_id", "following_word", "count"
    )


def next_word_from_last_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-word suggestions for every typing event, from its last word alone."""
    queries = typed_events(spark, tables_dir).withColumn("tokens", T.tokens("typed"))
    return S.predict_from_last_word(queries, corpus_model(spark, tables_dir)).select(
        "event_id", "following_word", "count"
    )


def prefix_completion_index(spark: SparkSession, tables_dir: str, output_table: str | None = None) -> DataFrame:
    """The ten best completions of every character prefix of every model phrase.

    Written to a catalog table clustered by prefix (``output_table``, or a new
    table per run), so that a search box needs one key lookup per keystroke.
    Returns the index as read back.
    """
    table = output_table or f"{fresh_database(spark, 'prefix_index')}.prefix_completions"
    index = S.prefix_index(corpus_model(spark, tables_dir), 10)
    write_catalog_table(index.repartition("prefix").sortWithinPartitions("prefix", "rank"), table)
    return spark.table(table)


def prefix_completions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best multi-word completions for every typing event's prefix."""
    queries = S.query_keys(typed_events(spark, tables_dir), "typed", MAX_N)
    return S.complete_prefix(queries, corpus_model(spark, tables_dir), 10).select(
        "event_id", "rank", "completion", "count"
    )


def conversation_next_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-word suggestions for user turns of conversations, against the documents model.

    A turn's query is its first 1 + conv_id % 3 tokens; the key is their last
    four or fewer.
    """
    turns = read_table(spark, tables_dir, "conversations", "conv_id", "turn", "role", "text")
    users = turns.where(F.col("role") == "user").distinct()
    tok = T.tokens("text")
    queries = users.select(
        (F.col("conv_id") * 1000 + F.col("turn")).alias("query_id"),
        F.slice(tok, 1, (F.col("conv_id") % 3 + 1).cast("int")).alias("tokens"),
    ).withColumn("key_phrase", T.last_words("tokens", MAX_N - 1))
    model = P.build_suggestions(P.spread(read_table(spark, tables_dir, "documents", "text")), MAX_N, THRESHOLD, TOP_K)
    return S.predict_next_word(queries, model).select("query_id", "following_word", "count")


def model_hit_rate_on_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: how often each next word of a submitted query was among the suggestions."""
    events = read_table(spark, tables_dir, "typed_inputs", "event_id", "client", "action", "typed")
    submits = events.where(F.col("action") == "submit").select("event_id", "client", "typed").distinct()
    clients = submits.select("client").distinct()
    queries = submits.where(F.col("typed").isNotNull()).select("client", T.tokens("typed").alias("tokens"))
    # Equal words after equal contexts are counted, so each is looked up once.
    asked = S.context_trials(queries, MAX_N - 1).groupBy("client", "context", "word").agg(F.count(F.lit(1)).alias("times"))
    trials = S.mark_hits(asked, corpus_model(spark, tables_dir))
    per_client = trials.groupBy("client").agg(
        F.sum("times").alias("trials"), F.sum(F.when(F.col("hit"), F.col("times")).otherwise(0)).cast("long").alias("hits")
    )
    return clients.join(per_client, "client", "left").select(
        "client",
        F.coalesce("trials", F.lit(0)).cast("long").alias("trials"),
        F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
        F.when(F.col("trials") > 0, F.col("hits") / F.col("trials")).cast("double").alias("hit_rate"),
    )



def suggestion_coverage_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: typing events, how many the corpus model has suggestions for, and the share.

    An event is covered when the model has a row for its key phrase (its last
    one to four words). The model's distinct phrases are joined once per event.
    """
    events = read_table(spark, tables_dir, "typed_inputs", "event_id", "client", "action", "typed")
    typing = events.where(F.col("action").isin(*TYPING_ACTIONS) & F.col("typed").isNotNull())
    keyed = S.query_keys(typing.select("event_id", "client", "typed").distinct(), "typed", MAX_N)
    phrases = corpus_model(spark, tables_dir).select(F.col("starting_phrase").alias("_phrase")).distinct()
    marked = keyed.join(phrases.withColumn("_covered", F.lit(True)), keyed["key_phrase"] == phrases["_phrase"], "left")
    per_client = marked.groupBy("client").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.when(F.col("_covered"), 1).otherwise(0)).cast("long").alias("covered"),
    )
    return per_client.withColumn("coverage", (F.col("covered") / F.col("events")).cast("double"))


# --- SQL statements of the same results (see nextword.plans.common) ---------

_TYPED_KEYS = """
typed AS (
    SELECT DISTINCT event_id, typed FROM typed_inputs
    WHERE action IN ('keystroke', 'accept') AND typed IS NOT NULL
),
keys AS (
    SELECT event_id, tokens,
           CASE WHEN len(tokens) > 0 THEN array_to_string(tokens[greatest(len(tokens) - 3, 1):], ' ') END AS key_phrase,
           CASE WHEN len(tokens) > 0 THEN tokens[len(tokens)] END AS last_word,
           CASE WHEN len(tokens) > 0 THEN array_to_string(tokens, ' ') END AS prefix
    FROM (SELECT event_id, regexp_extract_all(lower(typed), '[a-z]+') AS tokens FROM typed) t
)
"""

NORMALIZE_TYPED_INPUTS_SQL = """
WITH t AS (
    SELECT DISTINCT event_id, typed FROM typed_inputs
),
k AS (SELECT event_id, coalesce(regexp_extract_all(lower(typed), '[a-z]+'), []) AS tokens FROM t)
SELECT event_id, tokens,
       CASE WHEN len(tokens) > 0 THEN array_to_string(tokens[greatest(len(tokens) - 3, 1):], ' ') END AS key_phrase,
       CASE WHEN len(tokens) > 0 THEN array_to_string(tokens, ' ') END AS prefix
FROM k
"""

NEXT_WORD_FOR_INPUTS_SQL = CORPUS_CTES + "," + _TYPED_KEYS + """
SELECT k.event_id, m.following_word, m.count FROM keys k JOIN model m ON m.starting_phrase = k.key_phrase
"""

NEXT_WORD_FROM_LAST_WORD_SQL = CORPUS_CTES + "," + _TYPED_KEYS + """
SELECT k.event_id, m.following_word, m.count FROM keys k JOIN model m ON m.starting_phrase = k.last_word
"""

_PREFIX_INDEX = """
prefixes AS (
    SELECT substring(starting_phrase, 1, CAST(n AS INTEGER)) AS prefix,
           starting_phrase || ' ' || following_word AS completion, count
    FROM (SELECT *, unnest(generate_series(1, length(starting_phrase))) AS n FROM model WHERE length(starting_phrase) > 0) e
),
ranked_index AS (
    SELECT prefix, CAST(row_number() OVER (PARTITION BY prefix ORDER BY count DESC, completion) AS INTEGER) AS rank,
           completion, count
    FROM prefixes
),
prefix_index AS (SELECT * FROM ranked_index WHERE rank <= 10)
"""

PREFIX_COMPLETION_INDEX_SQL = CORPUS_CTES + "," + _PREFIX_INDEX + "SELECT prefix, rank, completion, count FROM prefix_index"

PREFIX_COMPLETIONS_SQL = CORPUS_CTES + "," + _TYPED_KEYS + "," + _PREFIX_INDEX + """
SELECT k.event_id, i.rank, i.completion, i.count FROM keys k JOIN prefix_index i ON i.prefix = k.prefix
"""

CONVERSATION_NEXT_WORD_SQL = corpus_ctes("SELECT doc_id, text FROM documents") + """,
users AS (SELECT DISTINCT conv_id, turn, role, text FROM conversations WHERE role = 'user'),
q AS (
    SELECT conv_id * 1000 + turn AS query_id,
           regexp_extract_all(lower(text), '[a-z]+')[1:CAST(conv_id % 3 + 1 AS INTEGER)] AS tokens
    FROM users
),
keys AS (
    SELECT query_id, array_to_string(tokens[greatest(len(tokens) - 3, 1):], ' ') AS key_phrase
    FROM q WHERE len(tokens) > 0
)
SELECT k.query_id, m.following_word, m.count FROM keys k JOIN model m ON m.starting_phrase = k.key_phrase
"""

MODEL_HIT_RATE_ON_SESSIONS_SQL = CORPUS_CTES + """,
submits AS (SELECT DISTINCT event_id, client, typed FROM typed_inputs WHERE action = 'submit'),
toks AS (
    SELECT client, regexp_extract_all(lower(typed), '[a-z]+') AS tokens FROM submits WHERE typed IS NOT NULL
),
trials AS (
    SELECT client, array_to_string(tokens[greatest(i - 4, 1):i - 1], ' ') AS context, tokens[i] AS word
    FROM (SELECT client, tokens, unnest(generate_series(2, len(tokens))) AS i FROM toks WHERE len(tokens) >= 2) p
),
scored AS (
    SELECT t.client, m.following_word IS NOT NULL AS hit
    FROM trials t LEFT JOIN model m ON m.starting_phrase = t.context AND m.following_word = t.word
),
per_client AS (SELECT client, count(*) AS trials, count(*) FILTER (WHERE hit) AS hits FROM scored GROUP BY client)
SELECT c.client, CAST(coalesce(p.trials, 0) AS BIGINT) AS trials, CAST(coalesce(p.hits, 0) AS BIGINT) AS hits,
       CASE WHEN p.trials > 0 THEN CAST(p.hits AS DOUBLE) / p.trials END AS hit_rate
FROM (SELECT DISTINCT client FROM submits) c LEFT JOIN per_client p USING (client)
"""

SUGGESTION_COVERAGE_BY_CLIENT_SQL = CORPUS_CTES + """,
typed AS (
    SELECT DISTINCT event_id, client, typed FROM typed_inputs
    WHERE action IN ('keystroke', 'accept') AND typed IS NOT NULL
),
keys AS (
    SELECT event_id, client,
           CASE WHEN len(tokens) > 0 THEN array_to_string(tokens[greatest(len(tokens) - 3, 1):], ' ') END AS key_phrase
    FROM (SELECT event_id, client, regexp_extract_all(lower(typed), '[a-z]+') AS tokens FROM typed) t
),
phrases AS (SELECT DISTINCT starting_phrase FROM model)
SELECT client, count(*) AS events,
       CAST(count(p.starting_phrase) AS BIGINT) AS covered,
       CAST(count(p.starting_phrase) AS DOUBLE) / count(*) AS coverage
FROM keys k LEFT JOIN phrases p ON p.starting_phrase = k.key_phrase
GROUP BY client
"""
