"""Cheap estimates of library size and frequent n-grams.

These answer sizing questions without building the full library: distinct
counts from HyperLogLog sketches, heavy hitters from a frequent-items sketch,
and counts from a Bernoulli sample of sentences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextword.functions import text as T
from nextword.operators import model as M


def approx_distinct_by_order(occurrences: DataFrame, orders, rsd: float = 0.01) -> DataFrame:
    """Per order n, a HyperLogLog++ estimate of the number of distinct n-grams.

    Only one sketch per order is kept, so memory does not grow with the corpus.
    Every requested order appears (zero when it has no occurrences).
    """
    spark = occurrences.sparkSession
    wanted = spark.createDataFrame([(int(n),) for n in orders], "n INT")
    per_order = occurrences.groupBy("n").agg(F.approx_count_distinct("ngram", rsd).alias("est"))
    return wanted.join(per_order, "n", "left").select(
        F.col("n").cast("int").alias("n"), F.coalesce("est", F.lit(0)).cast("double").alias("distinct_estimate")
    )


def heavy_hitters(occurrences: DataFrame, support: float = 0.001, tracked: int = 200_000) -> DataFrame:
    """N-grams occurring at least ``support`` * T times, T being all occurrences.

    One pass with a frequent-items sketch of ``tracked`` n-grams, whose estimates are off
    by at most about 4 T / ``tracked``. Reporting estimates of at least 0.75 * ``support``
    * T keeps every n-gram that reaches ``support`` * T and none below half of it. Returns
    (ngram, estimated_count).
    """
    floor = 0.75 * support
    # No more than 1 / floor n-grams can have a share of floor.
    found = occurrences.agg(F.expr(f"approx_top_k(ngram, {int(1 / floor) + 1}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    return found.select("total", F.inline("top")).where(F.col("count") >= floor * F.col("total")).select(
        F.col("item").alias("ngram"), F.col("count").cast("double").alias("estimated_count")
    )


def approx_fanout(library: DataFrame, precision: int = 14) -> DataFrame:
    """Per phrase, the number of distinct next words, estimated with a HyperLogLog sketch.

    The relative error is about 1.04 / 2^(``precision`` / 2); small sets are counted
    almost exactly, and their sketches are small.
    """
    sketch = F.hll_sketch_agg("following_word", precision)
    return M.per_phrase(library, F.hll_sketch_estimate(sketch).cast("double").alias("fanout_estimate"))


def sampled_counts(sentences: DataFrame, fraction: float, seed: int, max_n: int = 5) -> DataFrame:
    """N-gram counts from a Bernoulli sample of sentences, scaled by 1 / fraction."""
    sample = sentences.sample(withReplacement=False, fraction=fraction, seed=seed)
    strings = sample.select(T.token_string("sentence").alias("tokens_text"))
    occ = strings.select(F.explode(T.ngram_strings_of_token_string("tokens_text", 2, max_n)).alias("ngram"))
    return occ.groupBy("ngram").agg((F.count(F.lit(1)) / F.lit(fraction)).cast("double").alias("estimated_count"))
