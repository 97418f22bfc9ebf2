"""Jobs that read, clean, compare, refresh and merge the served suggestion table."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.functions import text as T
from nextword.operators import served as V
from nextword.plans import pipeline as P
from nextword.plans.common import CORPUS_CTES, MAX_N, corpus_model, load_current_corpus
from nextword.operators import ngrams as G
from nextword.sources.sql import read_catalog_partitions, write_catalog_table
from nextword.sources.storage import fresh_database, stored
from nextword.sources.tables import read_table

SERVED_COLUMNS = ["starting_phrase", "following_word", "count", "probability", "model_version", "loaded_at"]
# The load number given to rows of a freshly built model when merged into the served table.
NEXT_MODEL_VERSION = 106


def served_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "served_model", *SERVED_COLUMNS)


def read_served_model(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Every served row exactly as stored, repeats and nulls included.

    The snapshot is loaded into the table ``served_model`` of ``database`` (a new catalog
    database by default), partitioned by load, and read partition by partition. A
    database reached over JDBC is read alike by ``nextword.sources.sql.read_jdbc_split``.
    """
    table = f"{database or fresh_database(spark, 'served')}.served_model"
    write_catalog_table(served_table(spark, tables_dir), table, mode="errorifexists", split_by="model_version")
    return read_catalog_partitions(spark, table, "model_version").select(*SERVED_COLUMNS)


def dedupe_served_model(spark: SparkSession, tables_dir: str, quarantine_table: str | None = None) -> DataFrame:
    """One row per normalized (phrase, word): the newest load's row.

    Rows that cannot be served (null count, empty word or phrase) are written to
    a quarantine table of the session catalog.
    """
    kept, dropped = V.dedupe(served_table(spark, tables_dir))
    table = quarantine_table or f"{fresh_database(spark, 'served_dedupe')}.dropped_rows"
    write_catalog_table(dropped, table)
    return kept


def model_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows added, removed or changed between the latest served load and the new model."""
    return V.diff(corpus_model(spark, tables_dir), served_table(spark, tables_dir))


def upsert_served_model(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Merge the new corpus model into the served rows, phrase by phrase.

    Every run writes the merged rows in full to a catalog table of its own and only then
    exposed under the view ``served_model`` of ``database``, so readers switch
    from the old rows to the new ones in one catalog operation.
    """
    merged = V.upsert(served_table(spark, tables_dir), corpus_model(spark, tables_dir), NEXT_MODEL_VERSION)
    db = database or fresh_database(spark, "served_upsert")
    table = f"{db}.served_model_v{NEXT_MODEL_VERSION}_{uuid4().hex[:12]}"
    write_catalog_table(merged, table)
    spark.sql(f"CREATE OR REPLACE VIEW {db}.served_model AS SELECT * FROM {table}")
    return spark.table(f"{db}.served_model")


def model_churn_between_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loaded version: distinct pairs, and pairs added and removed since the previous load."""
    return V.churn(served_table(spark, tables_dir)).select("model_version", "pairs", "added", "removed")


def _corpus_counts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Occurrences in ``docs`` of each ``ngram`` of ``wanted`` that occurs: ``ngram, count``."""
    # One entry per number of words.
    orders = sorted(row[0] for row in wanted.select(F.size(F.split("ngram", " "))).distinct().collect())
    strings = P.corpus_token_strings(docs)
    counts = P.build_library(docs, 1, 1)
    # A model's phrases have at most MAX_N words; a stray longer one doesn't lengthen every run.
    usual = [n for n in orders if 2 <= n <= MAX_N + 1]
    if usual:
        text = strings.select("tokens_text", F.lit(1).alias("times"), F.lit(False).alias("asked"))
        served = wanted.select(F.col("ngram").alias("tokens_text"), F.lit(0).alias("times"), F.lit(True).alias("asked"))
        found = G.count_runs(text.unionByName(served), max(usual), min(usual), sign="times", asked="asked")
        counts = counts.unionByName(found.select("ngram", "count"))
    longer = [T.ngram_strings_of_token_string("tokens_text", n, n) for n in orders if n > MAX_N + 1]
    if longer:
        counts = counts.unionByName(G.count_ngrams(strings.select(F.explode(F.concat(*longer)).alias("ngram"))))
    return counts.where("count > 0").join(wanted, "ngram", "left_semi")


def served_probability_update(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Fresh corpus counts and probabilities for every distinct served (phrase, word).

    Served phrases are sorted in among the corpus's runs of words, so other n-grams are
    dropped where they are counted. All served rows are then written anew with the fresh
    count and probability, and the view ``served_model`` of ``database`` (a new catalog
    database by default) is switched to them.
    """
    served = served_table(spark, tables_dir)
    pairs = served.select(*V.PAIR).distinct()
    plain = T.is_plain_phrase
    wanted_ngrams = pairs.where(plain("starting_phrase") & plain("following_word")).select(
        F.concat("starting_phrase", F.lit(" "), "following_word").alias("ngram")
    )
    wanted_phrases = pairs.where(plain("starting_phrase")).select(F.col("starting_phrase").alias("ngram"))
    wanted = wanted_ngrams.unionByName(wanted_phrases).distinct()

    counts = stored(_corpus_counts(load_current_corpus(spark, tables_dir).select("text"), wanted), "served-counts")

    ngram_counts = counts.select(F.col("ngram").alias("_ngram"), F.col("count").alias("corpus_count"))
    phrase_counts = counts.select(F.col("ngram").alias("_phrase"), F.col("count").alias("phrase_count"))
    keyed = pairs.withColumn("_ngram", F.concat("starting_phrase", F.lit(" "), "following_word"))
    scored = (
        keyed.join(ngram_counts, "_ngram", "left")
        .join(phrase_counts, keyed["starting_phrase"] == phrase_counts["_phrase"], "left")
        .select(*V.PAIR, *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("corpus_count", "phrase_count")))
    )
    probability = F.when(F.col("phrase_count") > 0, F.col("corpus_count") / F.col("phrase_count")).cast("double")
    fresh = stored(scored.withColumn("probability", probability), "served-probabilities")

    old, new = served.drop("count", "probability").alias("old"), fresh.alias("new")
    same = [F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")) for name in V.PAIR]
    updated = old.join(new, same).select("old.*", F.col("new.corpus_count").alias("count"), "new.probability").select(*SERVED_COLUMNS)
    db = database or fresh_database(spark, "served_refresh")
    table = f"{db}.served_model_{uuid4().hex[:12]}"
    write_catalog_table(updated, table)
    spark.sql(f"CREATE OR REPLACE VIEW {db}.served_model AS SELECT * FROM {table}")
    return fresh


# --- SQL statements of the same results (see nextword.plans.common) ---------

READ_SERVED_MODEL_SQL = """
SELECT starting_phrase, following_word, count, probability, model_version, loaded_at FROM served_model
"""

_CLEAN = r"regexp_replace(regexp_replace(lower({c}), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[ \t\n\x0B\f\r]+', ' ', 'g')"

DEDUPE_SERVED_MODEL_SQL = r"""
WITH n AS (
    SELECT """ + _CLEAN.format(c="starting_phrase") + """ AS starting_phrase,
           """ + _CLEAN.format(c="following_word") + """ AS following_word,
           count, model_version, loaded_at
    FROM served_model
),
v AS (
    SELECT * FROM n
    WHERE count IS NOT NULL AND following_word IS NOT NULL AND following_word <> ''
      AND starting_phrase IS NOT NULL AND starting_phrase <> ''
)
SELECT starting_phrase, following_word, count, model_version
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY starting_phrase, following_word
        ORDER BY model_version DESC, loaded_at DESC, count DESC) AS r
    FROM v
) ranked
WHERE r = 1
"""

MODEL_DIFF_SQL = CORPUS_CTES + """,
old AS (
    SELECT starting_phrase, following_word, max(count) AS old_count, true AS marker
    FROM served_model WHERE model_version = (SELECT max(model_version) FROM served_model)
    GROUP BY starting_phrase, following_word
),
j AS (
    SELECT coalesce(o.starting_phrase, m.starting_phrase) AS starting_phrase,
           coalesce(o.following_word, m.following_word) AS following_word,
           o.old_count, m.count AS new_count,
           o.marker IS NOT NULL AS in_old, m.marker IS NOT NULL AS in_new
    FROM old o FULL OUTER JOIN (SELECT *, true AS marker FROM model) m
      ON o.starting_phrase IS NOT DISTINCT FROM m.starting_phrase
     AND o.following_word IS NOT DISTINCT FROM m.following_word
)
SELECT starting_phrase, following_word, old_count, new_count,
       CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'changed' END AS change
FROM j
WHERE NOT in_old OR NOT in_new OR old_count IS NULL OR old_count <> new_count
"""

UPSERT_SERVED_MODEL_SQL = CORPUS_CTES + """
SELECT starting_phrase, following_word, count, model_version FROM served_model s
WHERE NOT EXISTS (SELECT 1 FROM model m WHERE m.starting_phrase = s.starting_phrase)
UNION ALL
SELECT starting_phrase, following_word, count, CAST(106 AS BIGINT) AS model_version FROM model
"""

MODEL_CHURN_BETWEEN_VERSIONS_SQL = """
WITH pairs AS (SELECT DISTINCT model_version, starting_phrase, following_word FROM served_model),
versions AS (
    SELECT model_version, lag(model_version) OVER (ORDER BY model_version) AS prev_version
    FROM (SELECT DISTINCT model_version FROM pairs) v
),
cur AS (SELECT p.*, v.prev_version FROM pairs p JOIN versions v USING (model_version))
SELECT v.model_version,
       CAST((SELECT count(*) FROM pairs p WHERE p.model_version = v.model_version) AS BIGINT) AS pairs,
       CAST((SELECT count(*) FROM cur c WHERE c.model_version = v.model_version AND NOT EXISTS (
            SELECT 1 FROM pairs q WHERE q.model_version = c.prev_version
              AND q.starting_phrase IS NOT DISTINCT FROM c.starting_phrase
              AND q.following_word IS NOT DISTINCT FROM c.following_word)) AS BIGINT) AS added,
       CAST((SELECT count(*) FROM pairs q WHERE q.model_version = v.prev_version AND NOT EXISTS (
            SELECT 1 FROM pairs c WHERE c.model_version = v.model_version
              AND q.starting_phrase IS NOT DISTINCT FROM c.starting_phrase
              AND q.following_word IS NOT DISTINCT FROM c.following_word)) AS BIGINT) AS removed
FROM versions v
"""

SERVED_PROBABILITY_UPDATE_SQL = CORPUS_CTES + """,
pairs AS (SELECT DISTINCT starting_phrase, following_word FROM served_model),
all_counts AS (
    SELECT ngram, count FROM library
    UNION ALL
    SELECT word, count(*) FROM (SELECT unnest(tokens) AS word FROM tokenized) w GROUP BY word
),
scored AS (
    SELECT p.starting_phrase, p.following_word,
           CASE WHEN regexp_full_match(p.starting_phrase, '[a-z]+( [a-z]+)*')
                 AND regexp_full_match(p.following_word, '[a-z]+( [a-z]+)*')
                THEN coalesce(n.count, 0) ELSE 0 END AS corpus_count,
           CASE WHEN regexp_full_match(p.starting_phrase, '[a-z]+( [a-z]+)*')
                THEN coalesce(ph.count, 0) ELSE 0 END AS phrase_count
    FROM pairs p
    LEFT JOIN all_counts n ON n.ngram = p.starting_phrase || ' ' || p.following_word
    LEFT JOIN all_counts ph ON ph.ngram = p.starting_phrase
)
SELECT starting_phrase, following_word, CAST(corpus_count AS BIGINT) AS corpus_count,
       CAST(phrase_count AS BIGINT) AS phrase_count,
       CASE WHEN phrase_count > 0 THEN CAST(corpus_count AS DOUBLE) / phrase_count END AS probability
FROM scored
"""
