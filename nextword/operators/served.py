"""Operators over the served suggestion table.

The served table is what the search box reads: model rows appended by
successive loads (``model_version``), with repeats, stale counts and spelling
variants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextword.functions import text as T
from nextword.operators import model as M

PAIR = ["starting_phrase", "following_word"]


def clean_phrase(c) -> F.Column:
    """Lowercase, strip white space at both ends and collapse inner runs to one space."""
    return F.regexp_replace(T.strip_control(F.lower(c)), r"\s+", " ")


def dedupe(served: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Collapse repeats and spelling variants to one row per normalized pair.

    Returns ``(kept, dropped)``. Rows with a null count, a null or empty word or an
    empty phrase are dropped. Per normalized pair the row with the highest
    ``model_version``, then latest ``loaded_at``, then highest ``count`` is kept.
    """
    normalized = served.select(
        clean_phrase(F.col("starting_phrase")).alias("starting_phrase"),
        clean_phrase(F.col("following_word")).alias("following_word"),
        "count",
        "model_version",
        "loaded_at",
    )
    valid = (
        F.col("count").isNotNull()
        & F.col("following_word").isNotNull()
        & (F.col("following_word") != "")
        & F.col("starting_phrase").isNotNull()
        & (F.col("starting_phrase") != "")
    )
    kept = normalized.where(valid)
    dropped = normalized.where(~F.coalesce(valid, F.lit(False)))
    w = Window.partitionBy(*PAIR).orderBy(
        F.col("model_version").desc(), F.col("loaded_at").desc(), F.col("count").desc()
    )
    best = kept.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    return best.select(*PAIR, "count", "model_version"), dropped


def latest_version_rows(served: DataFrame) -> DataFrame:
    """Rows of the highest ``model_version`` (found with a scalar subquery)."""
    top = served.select(F.max("model_version")).scalar()
    return served.where(F.col("model_version") == top)


def latest_load(served: DataFrame, k: int = 5) -> DataFrame:
    """The model that the newest load serves: at most ``k`` next words per phrase, each once.

    Strings are taken as stored, rows with a null one left out. A repeated pair has its
    highest count; unknown counts rank last.
    """
    rows = latest_version_rows(served).where(F.col("starting_phrase").isNotNull() & F.col("following_word").isNotNull())
    return M.top_k_continuations(rows.groupBy(*PAIR).agg(F.max("count").alias("count")), k)


def diff(new_model: DataFrame, served: DataFrame) -> DataFrame:
    """Rows added, removed or with changed counts between the served and the new model.

    The old side is the latest served version, one row per stored pair with its
    largest non-null count. A null old count always differs.
    """
    old = latest_version_rows(served).groupBy(*PAIR).agg(
        F.max("count").alias("old_count"), F.lit(True).alias("_old")
    )
    new = new_model.select(*PAIR, F.col("count").alias("new_count"), F.lit(True).alias("_new"))
    joined = old.join(new, [old[c].eqNullSafe(new[c]) for c in PAIR], "full_outer").select(
        *[F.coalesce(old[c], new[c]).alias(c) for c in PAIR],
        old["old_count"],
        new["new_count"],
        old["_old"].isNotNull().alias("_in_old"),
        new["_new"].isNotNull().alias("_in_new"),
    )
    change = (
        F.when(~F.col("_in_old"), "added")
        .when(~F.col("_in_new"), "removed")
        .when(F.col("old_count").isNull() | (F.col("old_count") != F.col("new_count")), "changed")
    )
    return joined.withColumn("change", change).where(F.col("change").isNotNull()).select(
        *PAIR, "old_count", "new_count", "change"
    )


def upsert(served: DataFrame, new_model: DataFrame, version: int) -> DataFrame:
    """Replace the served rows of every phrase of the new model by the new rows.

    Phrases compare as exact strings; all other served rows stay as stored,
    repeats and null counts included.
    """
    phrases = new_model.select("starting_phrase").distinct()
    kept = served.join(phrases, "starting_phrase", "left_anti").select(*PAIR, "count", "model_version")
    fresh = new_model.select(*PAIR, "count", F.lit(version).cast("long").alias("model_version"))
    return kept.unionByName(fresh)


def churn(served: DataFrame) -> DataFrame:
    """Per loaded version: its distinct pairs, and pairs added and removed since the
    next lower version present.

    Each pair of a version is also tagged with the next higher version, so both
    comparisons are one equi-join of pairs; nothing is collected per version.
    """
    pairs = served.select("model_version", *PAIR).distinct()
    versions = pairs.select("model_version").distinct()
    # The version list has one row per load, so ordering it in one task is cheap.
    nxt = versions.withColumn("next_version", F.lead("model_version").over(Window.orderBy("model_version")))
    current = pairs.select(F.col("model_version").alias("v"), *PAIR)
    previous = pairs.join(nxt, "model_version").where(F.col("next_version").isNotNull()).select(
        F.col("next_version").alias("v"), *PAIR
    )
    cond = [current["v"] == previous["v"]] + [current[c].eqNullSafe(previous[c]) for c in PAIR]
    joined = current.join(previous, cond, "full_outer").select(
        F.coalesce(current["v"], previous["v"]).alias("model_version"),
        current["v"].isNotNull().alias("in_current"),
        previous["v"].isNotNull().alias("in_previous"),
    )
    return joined.groupBy("model_version").agg(
        F.sum(F.when(F.col("in_current"), 1).otherwise(0)).cast("long").alias("pairs"),
        F.sum(F.when(F.col("in_current") & ~F.col("in_previous"), 1).otherwise(0)).cast("long").alias("added"),
        F.sum(F.when(~F.col("in_current") & F.col("in_previous"), 1).otherwise(0)).cast("long").alias("removed"),
    )
