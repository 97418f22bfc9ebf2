"""From a library of n-gram counts to the next-word model, and measures of it.

The model keeps, for every phrase typed so far, its most frequent next words:
``starting_phrase``, ``following_word``, ``count``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextword.functions import text as T

MODEL_COLUMNS = ["starting_phrase", "following_word", "count"]


def filter_min_count(library: DataFrame, threshold: int = 20) -> DataFrame:
    """Drop rare n-grams; a count equal to the threshold stays."""
    return library.where(F.col("count") >= threshold)


def split_phrase(library: DataFrame, col: str = "ngram") -> DataFrame:
    """Cut each n-gram into its first words (``starting_phrase``) and last word.

    A one-word n-gram gets an empty phrase. Other columns are kept. The phrase
    is never null, so a join on it adds no null filter that Spark would push
    below the counting and evaluate once per occurrence.
    """
    others = [c for c in library.columns if c != col]
    return library.select(
        F.coalesce(T.all_but_last_word(F.col(col)), F.lit("")).alias("starting_phrase"),
        T.last_word(F.col(col)).alias("following_word"),
        *others,
    )


def continuation_order() -> list:
    """The ranking of a phrase's next words: count descending, then the word."""
    return [F.col("count").desc(), F.col("following_word").asc()]


def top_k_continuations(candidates: DataFrame, k: int = 5, by=("starting_phrase",)) -> DataFrame:
    """At most ``k`` next words per phrase, by count descending, ties by word.

    ``row_number`` cuts inside a tie, so a phrase never has more than k rows.
    Filtering on it lets Spark add a partial ``WindowGroupLimit`` before the
    shuffle, which bounds what a very common phrase sends to one task.
    """
    if k <= 0:
        return candidates.where(F.lit(False))
    w = Window.partitionBy(*by).orderBy(*continuation_order())
    return candidates.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def rank_continuations(candidates: DataFrame, max_rank: int) -> DataFrame:
    """Add ``rank`` (1 = best) and keep ranks up to ``max_rank``."""
    w = Window.partitionBy("starting_phrase").orderBy(*continuation_order())
    return candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= max_rank)


def build_model(library: DataFrame, threshold: int = 20, k: int = 5) -> DataFrame:
    """Library to model: threshold, split into phrase and word, keep the top k."""
    candidates = split_phrase(filter_min_count(library, threshold).select("ngram", "count"))
    return top_k_continuations(candidates, k).select(*MODEL_COLUMNS)


def group_by_frequency(candidates: DataFrame) -> DataFrame:
    """Per phrase and count, the next words with that count, sorted and distinct.

    Give it thresholded candidates: the word lists of a common phrase grow with
    its number of distinct next words.
    """
    return candidates.groupBy("starting_phrase", "count").agg(
        F.sort_array(F.collect_set("following_word")).alias("words")
    )


def boundary_ties(candidates: DataFrame, k: int = 5) -> DataFrame:
    """Phrases whose k-th and (k+1)-th candidates share a count.

    For those the tie-break on the word decides which words are served.
    ``n_tied`` counts the candidates with the tied count and ``n_kept`` how many of
    them are among the top k. Only counts are aggregated, never word lists.
    """
    ranked = rank_continuations(candidates, k + 1)
    at_cut = ranked.groupBy("starting_phrase").agg(
        F.max(F.when(F.col("rank") == k, F.col("count"))).alias("kth"),
        F.max(F.when(F.col("rank") == k + 1, F.col("count"))).alias("next"),
    )
    tied = at_cut.where(F.col("kth") == F.col("next")).select(
        "starting_phrase", F.col("kth").alias("tied_count")
    )
    # Every candidate above the tied count is served, so the tied ones fill the
    # remaining places: n_kept = k - (candidates with a larger count).
    return (
        candidates.join(tied, "starting_phrase")
        .groupBy("starting_phrase", "tied_count")
        .agg(
            F.sum(F.when(F.col("count") == F.col("tied_count"), 1).otherwise(0)).cast("long").alias("n_tied"),
            (F.lit(k) - F.sum(F.when(F.col("count") > F.col("tied_count"), 1).otherwise(0))).cast("long").alias("n_kept"),
        )
    )


def phrase_counts(library_with_words: DataFrame, max_phrase_words: int = 4) -> DataFrame:
    """Occurrences of every phrase of 1..max_phrase_words words, as (phrase, phrase_count).

    The input is a library that also counts single words (order 1).
    """
    return library_with_words.where(
        F.size(F.split(F.col("ngram"), " ")) <= max_phrase_words
    ).select(F.col("ngram").alias("phrase"), F.col("count").alias("phrase_count"))


def conditional_probability(model: DataFrame, phrases: DataFrame) -> DataFrame:
    """Add ``phrase_count`` and ``probability = count / phrase_count``.

    ``phrases`` holds (phrase, phrase_count). A phrase is at least as frequent as
    any of its extensions, so callers may threshold it like the model before the
    join; the join is an equi-join on the phrase.
    """
    return model.join(phrases, model["starting_phrase"] == phrases["phrase"]).select(
        *[model[c] for c in model.columns],
        phrases["phrase_count"].cast("long").alias("phrase_count"),
        (model["count"] / phrases["phrase_count"]).cast("double").alias("probability"),
    )


def filter_min_probability(scored: DataFrame, min_probability: float) -> DataFrame:
    """Keep rows whose probability reaches the cut-off (inclusive)."""
    return scored.where(F.col("probability") >= min_probability)


def per_phrase(library: DataFrame, *measures) -> DataFrame:
    """Aggregate the next words of every phrase: ``starting_phrase`` and the ``measures``.

    With a column ``head`` (an n-gram's first two words, as ``count_runs`` places them),
    phrases of two or more words are finished where they were counted, and only those of
    one word are gathered from several tasks.
    """
    if "head" not in library.columns:
        return split_phrase(library).groupBy("starting_phrase").agg(*measures)
    is_pair = F.col("ngram") == F.col("head")
    longer = split_phrase(library.where(~is_pair)).groupBy("head", "starting_phrase").agg(*measures).drop("head")
    return longer.unionByName(split_phrase(library.where(is_pair)).groupBy("starting_phrase").agg(*measures))


def phrase_fanout(library: DataFrame) -> DataFrame:
    """Per phrase: distinct next words, the sum of their counts and the top count."""
    return per_phrase(
        library, F.count(F.lit(1)).alias("next_words"), F.sum("count").alias("continuations"), F.max("count").alias("top_count")
    )


def threshold_sweep(library: DataFrame, thresholds, k: int = 5) -> DataFrame:
    """How library rows, phrases and model rows shrink as the threshold grows.

    A phrase with c next words that reach a threshold has c rows in the library there and
    min(c, k) in the model. So next words are counted once per phrase, for all thresholds,
    and nothing is ranked.
    """
    thresholds = [int(t) for t in thresholds]
    reached = per_phrase(
        filter_min_count(library, min(thresholds)), *[F.count_if(F.col("count") >= t).alias(f"t{t}") for t in thresholds]
    )
    sums = reached.agg(
        *[
            F.struct(
                F.lit(t).cast("int").alias("threshold"),
                F.coalesce(F.sum(f"t{t}"), F.lit(0)).cast("long").alias("library_rows"),
                F.count_if(F.col(f"t{t}") > 0).alias("phrases"),
                F.coalesce(F.sum(F.least(f"t{t}", F.lit(max(k, 0)))), F.lit(0)).cast("long").alias("model_rows"),
            ).alias(f"t{t}")
            for t in thresholds
        ]
    )
    return sums.select(F.inline(F.array(*[f"t{t}" for t in thresholds])))
