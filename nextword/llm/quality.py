"""Quality rules: text statistics plus a likelihood ratio between trusted and raw text.

Words and word pairs are hashed into ``buckets``. Two multinomials over the
buckets are counted, one from documents labelled as trusted and one from the
whole corpus. A document's score is the mean log ratio of the two over all its
words and pairs: near zero for text like the trusted one, far below for text made
of words and sequences that trusted documents don't use. How far good documents fall
below depends on how much trusted text there is, so some are held out of the
counts and the limit follows from their scores. Documents below it, or failing the base
rules on length and repetition, are rejected.

Everything runs as built-in expressions. The bucket weights are one array of a
fixed length that reaches each task as a scalar subquery, so documents are never
shuffled or joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.llm.shared import settle, text_or_empty, words_of
from nextword.sources.tables import read_table

BUCKETS = 65_536
# At most this many labelled documents are used, the first by hash of their identifier.
TRUSTED_ROWS = 20_000
# One in so many of them is held out of the trusted multinomial.
HELD_OUT = 4
# The limit lies so many standard deviations below the mean score of the held-out documents.
DEVIATIONS = 3.0
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def _bucket(value: Column) -> Column:
    return F.pmod(value, F.lit(BUCKETS)).cast("int")


def trusted_ids(labels: DataFrame, limit: int = TRUSTED_ROWS) -> DataFrame:
    """Up to ``limit`` identifiers of documents labelled good and not toxic (column ``trusted_id``)."""
    good = labels.where("quality = 1 AND toxic = 0 AND doc_id IS NOT NULL").select(F.col("doc_id").alias("trusted_id")).distinct()
    return good.orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(limit)


def bucket_weights(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row with one array ``weights``: per bucket, log of trusted over raw share, with add-one smoothing.

    Each word is counted, and each pair of neighbouring words. ``trusted`` must be
    of bounded size: it is broadcast. Without trusted documents all weights are 0.
    """
    inner = F.btrim(text_or_empty(text_col), F.lit(" \t\n\x0b\f\r"))
    marked = docs.select(F.col(id_col).alias("trusted_id"), inner.alias("text")).join(
        F.broadcast(trusted.withColumn("trusted", F.lit(1))), "trusted_id", "left"
    )
    # Every word is followed by its successor, one such pair a line.
    paired = F.regexp_replace("text", r"([^\x20\x09-\x0D]+)[\x20\x09-\x0D]+(?=([^\x20\x09-\x0D]+))", "$1 $2\n")
    pairs = marked.where("text <> ''").select("trusted", F.explode(F.split(paired, "\n")).alias("pair")).select(
        "trusted", F.xxhash64(F.substring_index("pair", " ", 1)).alias("word"), F.instr("pair", " ").alias("gap"),
        F.xxhash64(F.substring_index("pair", " ", -1)).alias("next"),
    )
    grams = pairs.select(
        "trusted", F.explode(F.array("word", F.when(F.col("gap") > 0, F.xxhash64("word", "next")))).alias("gram")
    ).where("gram IS NOT NULL")
    counts = grams.groupBy(_bucket(F.col("gram")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("raw"), F.count("trusted").alias("good")
    )
    spark = docs.sparkSession
    filled = spark.range(0, BUCKETS, 1, 1).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left").na.fill(0)
    listed = filled.agg(F.sort_array(F.collect_list(F.struct("bucket", "raw", "good"))).alias("all"), F.sum("raw").alias("raws"), F.sum("good").alias("goods"))
    weight = lambda b: F.log((b["good"] + 1) / (F.col("goods") + BUCKETS)) - F.log((b["raw"] + 1) / (F.col("raws") + BUCKETS))
    return listed.select(F.when(F.col("goods") > 0, F.transform("all", weight)).otherwise(F.transform("all", lambda b: F.lit(0.0))).alias("weights"))


def quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``weights, min_score``: the bucket weights and the lowest score that passes.

    The limit comes from labelled good documents that the weights weren't fitted on and
    that pass the base rules. With fewer than two of them no score is too low.
    """
    trusted = settle(trusted_ids(labels).select("trusted_id", (F.pmod(F.xxhash64("trusted_id"), F.lit(HELD_OUT)) == 0).alias("held")))
    weights = settle(bucket_weights(docs, trusted.where("NOT held").select("trusted_id"), id_col, text_col))
    held = docs.select(F.col(id_col).alias("key"), text_or_empty(text_col).alias("text")).join(
        F.broadcast(trusted.where("held").select(F.col("trusted_id").alias("key"))), "key", "left_semi"
    )
    scores = measured(held, weights.select("weights", F.lit(None).cast("double").alias("min_score")))
    # Filtering the scores would compute the statistics anew for every word.
    passing = F.when(~F.col("base_failed"), F.col("score"))
    limit = scores.agg((F.mean(passing) - DEVIATIONS * F.stddev(passing)).alias("min_score"))
    return settle(weights.crossJoin(limit))


def measured(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Statistics, score and verdict for rows of ``key, text``."""
    words = rows.select("*", words_of(F.col("text")).alias("words"))
    hashed = words.select("*", F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    # Position i holds the pair of words i and i+1; the last one has no successor and is left out where it matters.
    pairs = F.transform("hashes", lambda value, at: F.xxhash64(value, F.get("hashes", at + 1)))
    paired = hashed.select("*", pairs.alias("pairs"), model.select("weights").scalar().alias("weights"))

    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # Three-word windows in order of their hashes: equal ones are neighbours.
    windows = F.slice(
        F.transform("pairs", lambda value, at: F.struct(F.xxhash64(value, F.get("pairs", at + 1)).alias("value"), at.alias("at"))),
        F.lit(1),
        F.greatest(F.size("words") - 2, F.lit(0)),
    )
    counted = paired.select(
        "key",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.sort_array(windows).alias("windows"),
        (_total("hashes", F.size("words")) + _total("pairs", F.size("words") - 1)).alias("total"),
    )
    repeated = counted.select(
        "*",
        F.sort_array(
            F.transform(
                F.filter(
                    "windows",
                    lambda each, at: (each["value"] == F.get("windows", at - 1)["value"])
                    | (each["value"] == F.get("windows", at + 1)["value"]),
                ),
                lambda each: each["at"],
            )
        ).alias("starts"),
    )
    # A window covers three words, or those up to the next repeated window.
    covered = F.aggregate(
        F.transform("starts", lambda start, at: F.least(F.lit(3), F.coalesce(F.get("starts", at + 1) - start, F.lit(3)))),
        F.lit(0).cast("long"),
        lambda total, each: total + each,
    )
    complete = repeated.select("*", covered.alias("n_repeat_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    score = F.coalesce(F.col("total") / F.nullif(2 * F.col("n_words") - 1, F.lit(-1)), F.lit(0.0))
    judged = complete.select("*", failed.alias("base_failed"), score.alias("score"))
    return judged.select(
        "key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score",
        (~F.col("base_failed") & F.coalesce(F.col("score") >= model.select("min_score").scalar(), F.lit(True))).alias("kept"),
    )


def _total(grams: str, count: Column) -> Column:
    """Sum of the bucket weights of the first ``count`` hashes."""
    return F.aggregate(
        F.slice(grams, F.lit(1), F.greatest(count, F.lit(0))), F.lit(0.0), lambda total, gram: total + F.get("weights", _bucket(gram))
    )


def judge(docs: DataFrame, model: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics and verdict of every document, one row per input row.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, score, kept``. ``n_repeat_words`` counts the words
    inside three-word sequences that occur at least twice in the text. The base
    rules fail texts under 50 words or with over half of their words repeated. A
    null text counts as empty: no words, score 0, rejected. An empty table gives no
    rows; other columns are ignored. ``model`` is what ``quality_model`` returns.
    """
    rows = docs.select(F.col(id_col).alias("key"), text_or_empty(text_col).alias("text"))
    return measured(rows, model).withColumnRenamed("key", "doc_id")


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that pass, with all their columns; they are filtered where they are read."""
    model = quality_model(docs, labels, id_col, text_col)
    rows = docs.select(F.struct("*").alias("key"), text_or_empty(text_col).alias("text"))
    # Generating the kept rows, unlike filtering for them, computes the statistics once.
    return measured(rows, model).select(F.explode(F.when(F.col("kept"), F.array("key"))).alias("key")).select("key.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's statistics and verdict, with trust taken from the labels table."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    return judge(docs, quality_model(docs, read_table(spark, tables_dir, "labels")))
