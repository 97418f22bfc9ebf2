"""Operators over the crawl log: resolve it to the current corpus, validate and profile it.

The crawl log keeps one row per fetched version of a document, with repeated
deliveries. The current corpus is the latest version of every document that is
neither removed nor empty of text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextword.functions import text as T

CORPUS_COLUMNS = ["doc_id", "version", "source_id", "lang", "text"]


def latest_versions(crawl: DataFrame) -> DataFrame:
    """Keep, per ``doc_id``, one row of its highest ``version``.

    Rows with the same doc_id and version are identical copies, so any one of them
    stands for the version. ``row_number() == 1`` lets Spark plan a partial
    ``WindowGroupLimit`` before the shuffle, so repeated copies of one document
    (even a very hot one) are thinned on the map side.
    """
    w = Window.partitionBy("doc_id").orderBy(F.col("version").desc())
    return crawl.withColumn("_latest", F.row_number().over(w)).where("_latest = 1").drop("_latest")


def current_corpus(crawl: DataFrame) -> DataFrame:
    """The latest version of every document, without removals and null texts.

    ``removed`` null means not removed. ``fetched_at`` plays no part in choosing the
    version. Texts are returned exactly as stored.
    """
    latest = latest_versions(crawl.select(*CORPUS_COLUMNS, "removed"))
    kept = latest.where(~F.coalesce(F.col("removed"), F.lit(False)) & F.col("text").isNotNull())
    return kept.select(*CORPUS_COLUMNS)


def validation_report(crawl: DataFrame, sources: DataFrame, max_n: int = 5) -> DataFrame:
    """One row per document of the crawl log with its status before model building.

    The status is the first that applies to the highest-version row: ``removed``,
    ``unknown_source``, ``no_words`` (null text or no a-z letter after lowercasing),
    ``no_ngrams`` (no sentence of two or more tokens) or ``ok``. ``n_ngrams`` counts
    the n-gram occurrences of the text for ``ok`` and ``unknown_source`` documents.
    """
    rows = crawl.groupBy("doc_id").agg(
        F.max("version").alias("latest_version"), F.count(F.lit(1)).alias("n_rows")
    )
    latest = latest_versions(crawl.select("doc_id", "version", "source_id", "removed", "text"))
    known = sources.select("source_id").distinct().withColumn("_known", F.lit(True))
    sentences = F.split(F.col("text"), r"\.", -1)
    occurrences = F.aggregate(
        F.transform(sentences, lambda s: T.ngram_occurrences(F.size(T.tokens(s)), 2, max_n)),
        F.lit(0).cast("long"),
        lambda acc, x: acc + x,
    )
    classified = (
        latest.join(known, "source_id", "left")
        .withColumn("_occ", F.coalesce(occurrences, F.lit(0).cast("long")))
        .withColumn(
            "status",
            F.when(F.col("removed") == F.lit(True), "removed")
            .when(F.col("_known").isNull(), "unknown_source")
            .when(F.col("text").isNull() | ~F.lower(F.col("text")).rlike("[a-z]"), "no_words")
            .when(F.col("_occ") == 0, "no_ngrams")
            .otherwise("ok"),
        )
    )
    # Documents of unregistered sources still feed the model, so their n-grams count.
    contributes = F.col("status").isin("ok", "unknown_source")
    classified = classified.withColumn("n_ngrams", F.when(contributes, F.col("_occ")).otherwise(F.lit(0)).cast("long"))
    return rows.join(classified.select("doc_id", "status", "n_ngrams"), "doc_id").select(
        "doc_id", F.col("latest_version").cast("int"), "n_rows", "status", "n_ngrams"
    )


def profile_by_source(corpus: DataFrame, sources: DataFrame, max_n: int = 5) -> DataFrame:
    """Documents, sentences, tokens and n-gram occurrences that each source feeds in.

    Counting happens per document with array expressions and is then summed per
    source, so only one small row per document crosses the shuffle.
    """
    sentences = F.split(F.col("text"), r"\.", -1)
    per_doc = corpus.select(
        "source_id",
        F.size(sentences).cast("long").alias("sentences"),
        F.aggregate(
            F.transform(sentences, lambda s: F.size(T.tokens(s)).cast("long")),
            F.lit(0).cast("long"),
            lambda a, x: a + x,
        ).alias("tokens"),
        F.aggregate(
            F.transform(sentences, lambda s: T.ngram_occurrences(F.size(T.tokens(s)), 2, max_n)),
            F.lit(0).cast("long"),
            lambda a, x: a + x,
        ).alias("ngram_occurrences"),
    )
    totals = per_doc.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("docs"),
        F.sum("sentences").alias("sentences"),
        F.sum("tokens").alias("tokens"),
        F.sum("ngram_occurrences").alias("ngram_occurrences"),
    )
    names = sources.select("source_id", "source_name")
    return totals.join(names, "source_id", "left").select(
        "source_id", "source_name", "docs", "sentences", "tokens", "ngram_occurrences"
    )
