"""Jobs that size the library and find frequent n-grams cheaply, before a full build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.operators import estimate as E
from nextword.operators import ngrams as G
from nextword.plans import pipeline as P
from nextword.plans.common import MAX_N, load_current_corpus, sentences_of_corpus

# Sentences kept in a sample, and the default seed of the sample.
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 17


def _occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.corpus_occurrences(load_current_corpus(spark, tables_dir), MAX_N)


def approx_distinct_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimates of the distinct n-grams of each order 2 to 5."""
    occ = _occurrences(spark, tables_dir).select(F.size(F.split("ngram", " ")).cast("int").alias("n"), "ngram")
    return E.approx_distinct_by_order(occ, G.ORDERS, rsd=0.01)


def heavy_hitter_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """N-grams with at least a thousandth of all occurrences, from one bounded-memory pass."""
    return E.heavy_hitters(_occurrences(spark, tables_dir), support=0.001)


def approx_phrase_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct next words of every phrase of the library."""
    return E.approx_fanout(P.library_by_head(load_current_corpus(spark, tables_dir), MAX_N))


def sampled_ngram_counts(spark: SparkSession, tables_dir: str, seed: int = SAMPLE_SEED) -> DataFrame:
    """N-gram counts estimated from a 10% Bernoulli sample of sentences."""
    sentences = sentences_of_corpus(spark, tables_dir).select("sentence")
    return E.sampled_counts(sentences, SAMPLE_FRACTION, seed, MAX_N)
