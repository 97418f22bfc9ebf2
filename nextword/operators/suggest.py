"""Lookups against the model for whole tables of typed input.

A search box asks for the next word after what was typed. Here every input of
a table is answered at once with equi-joins against the model, so lookups scale
with the input instead of running one query per keystroke.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextword.functions import text as T
from nextword.operators import model as M


def query_keys(inputs: DataFrame, text_col: str = "typed", max_n: int = 5) -> DataFrame:
    """Add ``tokens``, ``key_phrase`` (last max_n - 1 tokens) and ``prefix`` (all tokens).

    Tokens are the maximal ASCII a-z runs of the lowercased text, with no sentence
    splitting; a null text has none. ``key_phrase`` and ``prefix`` are null when
    there are no tokens. Case, punctuation and spacing never matter.
    """
    tok = T.tokens(F.col(text_col))
    return (
        inputs.withColumn("tokens", tok)
        .withColumn("key_phrase", T.last_words("tokens", max_n - 1))
        .withColumn("prefix", T.joined_or_null("tokens"))
    )


def predict_next_word(queries: DataFrame, model: DataFrame, key_col: str = "key_phrase") -> DataFrame:
    """Every model row whose phrase equals the query's key: the query's columns plus
    the model's other columns. Queries without a key or a match give no rows.

    An equi-join on the phrase; adaptive execution broadcasts the model when it
    is measured small and splits skewed keys otherwise.
    """
    m = model.withColumnRenamed("starting_phrase", "_phrase")
    return queries.join(m, queries[key_col] == m["_phrase"]).drop("_phrase")


def ranked_model(model: DataFrame) -> DataFrame:
    """The model with ``rank``: 1 + the phrase's rows ranked before (count desc, word)."""
    w = Window.partitionBy("starting_phrase").orderBy(*M.continuation_order())
    return model.withColumn("rank", F.row_number().over(w).cast("int"))


def prefix_index(model: DataFrame, top: int | None = 10) -> DataFrame:
    """For every character prefix of every phrase, its ``top`` best completions.

    A completion is ``starting_phrase || ' ' || following_word`` with its count;
    ranks order by count descending, then completion. Each model row is expanded
    into one row per prefix of its phrase, and the per-prefix limit is applied
    before and after the shuffle, so a short, common prefix sends at most
    ``top`` rows per task.
    """
    completions = model.select(
        "starting_phrase",
        F.concat_ws(" ", "starting_phrase", "following_word").alias("completion"),
        "count",
    ).where(F.length("starting_phrase") > 0)
    expanded = completions.select(
        F.explode(
            F.transform(F.sequence(F.lit(1), F.length("starting_phrase")), lambda n: F.substring("starting_phrase", 1, n))
        ).alias("prefix"),
        "completion",
        "count",
    )
    w = Window.partitionBy("prefix").orderBy(F.col("count").desc(), F.col("completion").asc())
    ranked = expanded.withColumn("rank", F.row_number().over(w))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.select("prefix", F.col("rank").cast("int").alias("rank"), "completion", "count")


def lookup_prefix(queries: DataFrame, index: DataFrame, prefix_col: str = "prefix") -> DataFrame:
    """Every completion of a prefix index under the query's prefix: query columns
    plus ``rank``, ``completion`` and ``count``. One equi-join on the prefix."""
    i = index.withColumnRenamed("prefix", "_prefix")
    return queries.join(i, queries[prefix_col] == i["_prefix"]).drop("_prefix")


def complete_prefix(
    queries: DataFrame, model: DataFrame, limit: int | None = None, prefix_col: str = "prefix"
) -> DataFrame:
    """Model rows whose phrase starts with the query's prefix, as multi-word completions.

    ``limit`` keeps the best ones per query (count descending, then
    completion); the limit is applied per distinct prefix before the join.
    """
    return lookup_prefix(queries, prefix_index(model, limit), prefix_col)


def predict_from_last_word(queries: DataFrame, model: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Model rows for the query's last word alone: query columns plus the model's."""
    keyed = queries.withColumn("_last", T.last_words(F.col(tokens_col), 1))
    return predict_next_word(keyed, model, "_last").drop("_last")


def context_trials(queries: DataFrame, max_context: int = 4, tokens_col: str = "tokens") -> DataFrame:
    """One trial per token after the first: the word and the words before it.

    ``context`` is the up to ``max_context`` tokens before position i (1-based,
    i >= 2), joined by spaces; ``context_len`` is their number. Other columns
    are kept.
    """
    others = [c for c in queries.columns if c != tokens_col]
    exploded = queries.select(*others, tokens_col, F.posexplode(F.col(tokens_col)).alias("_pos", "word"))
    i = F.col("_pos") + 1
    start = F.greatest(i - max_context, F.lit(1))
    return exploded.where(F.col("_pos") >= 1).select(
        *others,
        F.array_join(F.slice(F.col(tokens_col), start, i - start), " ").alias("context"),
        (i - start).cast("int").alias("context_len"),
        "word",
    )


def mark_hits(trials: DataFrame, model: DataFrame, by: str | None = None) -> DataFrame:
    """Add ``hit``: the trial's word is a next word of its context in the model.

    With ``by``, a column of both, a trial meets only rows with its value, null included.
    """
    m = model.select(
        *([F.col(by).alias("_by")] if by else []),
        F.col("starting_phrase").alias("_phrase"), F.col("following_word").alias("_word"), F.lit(True).alias("_hit")
    )
    same = (trials["context"] == m["_phrase"]) & (trials["word"] == m["_word"])
    joined = trials.join(m, same & trials[by].eqNullSafe(m["_by"]) if by else same, "left")
    return joined.withColumn("hit", F.coalesce(F.col("_hit"), F.lit(False))).drop("_by", "_phrase", "_word", "_hit")


def hits_by_language(trials: DataFrame, models: DataFrame) -> DataFrame:
    """Per language of the trials, hits of the single model and of the language's own.

    ``trials`` has ``lang, context, word, times``; ``models`` has the rows of all languages'
    models and, with a null ``lang``, those of the single one. Returns ``lang, trials,
    single_hits, own_hits``.
    """
    asked = trials.select("*", F.explode(F.array("lang", F.lit(None))).alias("model"))
    marked = mark_hits(asked, models.withColumnRenamed("lang", "model"), "model")
    single = F.col("model").isNull()
    total = lambda kept: F.coalesce(F.sum(F.when(kept, F.col("times"))), F.lit(0)).cast("long")
    return marked.groupBy("lang").agg(
        total(single).alias("trials"), total(single & F.col("hit")).alias("single_hits"), total(~single & F.col("hit")).alias("own_hits")
    )
