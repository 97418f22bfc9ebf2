"""Evaluate and tune the model: held-out accuracy, parameter grids, display cut-offs,
and multi-word predictions that chain the model's own suggestions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextword.operators import model as M


def accuracy_by_context(trials: DataFrame, max_context: int = 4) -> DataFrame:
    """Per context length 1..max_context: trials, hits and their ratio (null when no trials).

    ``trials`` has one row per different trial, with its ``times``.
    """
    spark = trials.sparkSession
    lengths = spark.createDataFrame([(n,) for n in range(1, max_context + 1)], "context_len INT")
    per_len = trials.groupBy("context_len").agg(
        F.sum("times").alias("trials"), F.sum(F.when(F.col("hit"), F.col("times")).otherwise(0)).cast("long").alias("hits")
    )
    return lengths.join(per_len, "context_len", "left").select(
        "context_len",
        F.coalesce("trials", F.lit(0)).cast("long").alias("trials"),
        F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
        F.when(F.col("trials") > 0, F.col("hits") / F.col("trials")).cast("double").alias("accuracy"),
    )


def grid_search(library: DataFrame, trials: DataFrame, thresholds, ks) -> DataFrame:
    """Model size and held-out hits for every (threshold, K) of a grid.

    A candidate's rank among its phrase's candidates does not depend on the
    threshold (all candidates ranked before it are at least as frequent), so the
    candidates are ranked once, up to the largest K, and every grid point is a
    conditional count over the ranked candidates and over the trials joined to
    them. ``trials`` has one row per different trial, with its ``times``. ``best`` marks the highest hit rate, then fewest model rows, then the
    highest threshold, then the smallest K.
    """
    thresholds = [int(t) for t in thresholds]
    ks = [int(k) for k in ks]
    grid = [(t, k) for t in thresholds for k in ks]
    ranked = M.rank_continuations(
        M.split_phrase(M.filter_min_count(library, min(thresholds)).select("ngram", "count")), max(ks)
    )

    def kept(t, k):
        return (F.col("count") >= t) & (F.col("rank") <= k)

    sizes = ranked.agg(*[F.sum(F.when(kept(t, k), 1).otherwise(0)).alias(f"m_{t}_{k}") for t, k in grid])

    m = ranked.select(
        F.col("starting_phrase").alias("_phrase"), F.col("following_word").alias("_word"), "count", "rank"
    )
    scored = trials.join(m, (trials["context"] == m["_phrase"]) & (trials["word"] == m["_word"]), "left")
    hits = scored.agg(
        F.sum("times").alias("trials"),
        *[F.sum(F.when(kept(t, k), F.col("times")).otherwise(0)).alias(f"h_{t}_{k}") for t, k in grid],
    )
    rows_m = sizes.select(F.inline(F.array(*[
        F.struct(F.lit(t).alias("threshold"), F.lit(k).alias("k"), F.col(f"m_{t}_{k}").alias("model_rows"))
        for t, k in grid
    ])))
    rows_h = hits.select(F.inline(F.array(*[
        F.struct(F.lit(t).alias("threshold"), F.lit(k).alias("k"), F.col("trials").alias("trials"),
                 F.col(f"h_{t}_{k}").alias("hits"))
        for t, k in grid
    ])))
    joined = rows_m.join(rows_h, ["threshold", "k"]).select(
        F.col("threshold").cast("int").alias("threshold"),
        F.col("k").cast("int").alias("k"),
        F.coalesce("model_rows", F.lit(0)).cast("long").alias("model_rows"),
        F.coalesce("trials", F.lit(0)).cast("long").alias("trials"),
        F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
    ).withColumn("hit_rate", F.when(F.col("trials") > 0, F.col("hits") / F.col("trials")).cast("double"))
    # The grid has a fixed, small number of rows, so ranking it in one task is cheap.
    best = Window.orderBy(
        F.col("hit_rate").desc_nulls_last(), F.col("model_rows").asc(), F.col("threshold").desc(), F.col("k").asc()
    )
    return joined.withColumn("best", F.row_number().over(best) == 1)


def cutoff_f1(examples: DataFrame, unmatched_positives, steps: int = 100) -> DataFrame:
    """The probability cut-off with the best F1 over ``examples`` (probability, positive).

    For every cut-off c = i / steps, TP and FP count positive and negative
    examples with probability >= c; FN counts the other positives plus
    ``unmatched_positives`` (a Column). All cut-offs are counted in one
    aggregation; the best has the highest F1, then the smallest cut-off.
    """
    cuts = [i / steps for i in range(steps + 1)]
    pos = F.col("positive")
    p = F.col("probability")
    agg = examples.agg(
        F.count(F.lit(1)).alias("examples"),
        F.sum(F.when(pos, 1).otherwise(0)).alias("positives"),
        *[F.sum(F.when(pos & (p >= c), 1).otherwise(0)).alias(f"tp{i}") for i, c in enumerate(cuts)],
        *[F.sum(F.when(~pos & (p >= c), 1).otherwise(0)).alias(f"fp{i}") for i, c in enumerate(cuts)],
    ).withColumn("unmatched", unmatched_positives)
    rows = agg.select(
        F.coalesce("examples", F.lit(0)).cast("long").alias("examples"),
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
        F.inline(F.array(*[
            F.struct(
                F.lit(c).cast("double").alias("cutoff"),
                F.coalesce(F.col(f"tp{i}"), F.lit(0)).alias("tp"),
                F.coalesce(F.col(f"fp{i}"), F.lit(0)).alias("fp"),
                (F.coalesce(F.col("positives"), F.lit(0)) - F.coalesce(F.col(f"tp{i}"), F.lit(0))
                 + F.col("unmatched")).alias("fn"),
            )
            for i, c in enumerate(cuts)
        ])),
    )
    denom = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    scored = rows.withColumn("f1", F.when(denom > 0, 2 * F.col("tp") / denom).otherwise(F.lit(0.0)).cast("double"))
    # One row per cut-off: a fixed, small table ranked in one task.
    w = Window.orderBy(F.col("f1").desc(), F.col("cutoff").asc())
    return scored.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        "cutoff", "f1", "examples", "positives"
    )


def top_words(model: DataFrame) -> DataFrame:
    """Each phrase's best next word: (starting_phrase, following_word)."""
    return M.top_k_continuations(model, 1).select("starting_phrase", "following_word")


def greedy_extension(model: DataFrame, steps: int = 4, max_context: int = 4) -> DataFrame:
    """Follow the top suggestion from every model phrase for up to ``steps`` words.

    Each round is one equi-join of the still-growing phrases with the table of
    best next words, keyed by the last ``max_context`` words of the text so far.
    """
    best = top_words(model).select(F.col("starting_phrase").alias("_ctx"), F.col("following_word").alias("_next"))
    state = model.select("starting_phrase").distinct().select(
        "starting_phrase",
        F.split("starting_phrase", " ").alias("_words"),
        F.array().cast("array<string>").alias("_ext"),
        F.lit(True).alias("_open"),
    )
    for _ in range(steps):
        ctx = F.array_join(F.slice("_words", F.greatest(F.size("_words") - max_context + 1, F.lit(1)), max_context), " ")
        # A finished phrase gets a key of its own that no context equals: one shared key would gather them in one task.
        probe = state.withColumn("_key", F.when(F.col("_open"), ctx).otherwise(F.concat(F.lit("."), "starting_phrase")))
        joined = probe.join(best, probe["_key"] == best["_ctx"], "left")
        grown = F.col("_next").isNotNull()
        state = joined.select(
            "starting_phrase",
            F.when(grown, F.concat("_words", F.array("_next"))).otherwise(F.col("_words")).alias("_words"),
            F.when(grown, F.concat("_ext", F.array("_next"))).otherwise(F.col("_ext")).alias("_ext"),
            grown.alias("_open"),
        )
    return state.where(F.size("_ext") > 0).select(
        "starting_phrase",
        F.array_join("_ext", " ").alias("extension"),
        F.size("_ext").cast("int").alias("steps"),
    )


def beam_paths(scored_model: DataFrame, depth: int = 3, keep: int = 3, max_context: int = 4) -> DataFrame:
    """The ``keep`` most probable ``depth``-word continuations of every model phrase.

    A path appends one model suggestion per step for the context of its last
    ``max_context`` words; its score is the product of the step probabilities.
    Every phrase has at most K paths per step, so a phrase holds at most K^depth
    paths; the best ``keep`` per phrase are ranked by score, then continuation.
    """
    steps = scored_model.select(
        F.col("starting_phrase").alias("_ctx"), F.col("following_word").alias("_w"), F.col("probability").alias("_p")
    )
    paths = scored_model.select("starting_phrase").distinct().select(
        "starting_phrase",
        F.split("starting_phrase", " ").alias("_words"),
        F.array().cast("array<string>").alias("_cont"),
        F.lit(1.0).alias("score"),
    )
    for step in range(depth):
        ctx = F.array_join(F.slice("_words", F.greatest(F.size("_words") - max_context + 1, F.lit(1)), max_context), " ")
        probe = paths.withColumn("_key", ctx)
        joined = probe.join(steps, probe["_key"] == steps["_ctx"])
        paths = joined.select(
            "starting_phrase",
            F.concat("_words", F.array("_w")).alias("_words"),
            F.concat("_cont", F.array("_w")).alias("_cont"),
            (F.col("_p") if step == 0 else F.col("score") * F.col("_p")).alias("score"),
        )
    done = paths.select("starting_phrase", F.array_join("_cont", " ").alias("continuation"), "score")
    w = Window.partitionBy("starting_phrase").orderBy(F.col("score").desc(), F.col("continuation").asc())
    return done.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= keep).select(
        "starting_phrase", "rank", "continuation", "score"
    )
