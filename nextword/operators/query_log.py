"""A model that also learns from submitted queries, each typed n-gram weighing as much as several in the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextword.functions import text as T
from nextword.operators import model as M


def count_both(corpus: DataFrame, queries: DataFrame, max_n: int = 5) -> DataFrame:
    """Count n-grams in corpus and queries together: ``ngram, corpus_count, query_count, train_count``.

    ``corpus`` has one row per ``ngram`` occurrence, ``queries`` the ``tokens`` of each
    query and whether it is in the training part (``train``), which ``train_count``
    counts alone. Both are counted in one partially aggregated shuffle.
    """
    typed = queries.select("train", F.explode(T.ngram_strings_of_token_string(F.array_join("tokens", " "), 2, max_n)).alias("ngram"))
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    both = corpus.select("ngram", one.alias("corpus"), none.alias("query"), none.alias("train")).unionAll(
        typed.select("ngram", none, one, F.col("train").cast("long"))
    )
    return both.groupBy("ngram").agg(*(F.sum(name).alias(f"{name}_count") for name in ("corpus", "query", "train")))


def weighted(weight: Column, query_count: str = "query_count") -> Column:
    """An n-gram's count when one in a query weighs as much as ``weight`` in the corpus."""
    return F.col("corpus_count") + weight * F.col(query_count)


def hits_by_weight(candidates: DataFrame, trials: DataFrame, weights: list[int], threshold: int = 20, k: int = 5) -> DataFrame:
    """How many held-out words the model of each weight suggests: ``weight, hits``, without weights that have none.

    ``candidates`` are counted n-grams split into phrase and word; their ``train_count``
    leaves out the queries that ``trials`` (``context, word, times``) come from. Only
    phrases that occur as a context are ranked, for all weights at once.
    """
    asked = candidates.join(trials.select(F.col("context").alias("starting_phrase")).distinct(), "starting_phrase", "left_semi")
    weighed = asked.withColumn("weight", F.explode(F.array(*map(F.lit, weights)))).withColumn("count", weighted(F.col("weight"), "train_count"))
    models = M.top_k_continuations(M.filter_min_count(weighed, threshold), k, by=("weight", "starting_phrase"))
    suggested = models.select("weight", F.col("starting_phrase").alias("context"), F.col("following_word").alias("word"))
    return trials.join(suggested, ["context", "word"]).groupBy("weight").agg(F.sum("times").alias("hits"))


def best_weight(hits: DataFrame, weights: list[int]) -> int:
    """The weight with the most hits, the smallest on equal hits or without any."""
    best = hits.orderBy(F.col("hits").desc(), "weight").first()
    return best["weight"] if best else min(weights)


def weighted_model(candidates: DataFrame, weight: int, threshold: int = 20, k: int = 5) -> DataFrame:
    """The model of one weight from all queries, with both counts and the weight in each row."""
    counted = candidates.withColumn("count", weighted(F.lit(weight))).withColumn("weight", F.lit(weight))
    model = M.top_k_continuations(M.filter_min_count(counted, threshold), k)
    return model.select(*M.MODEL_COLUMNS, "corpus_count", "query_count", "weight")
