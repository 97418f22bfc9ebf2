"""What suggestions do for people who type: spelling corrections and saved keystrokes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextword.operators import model as M
from nextword.operators import suggest as S


def _without_one_letter(word: Column) -> Column:
    """A non-empty word itself (place 0) and without each of its letters: ``rest, place, letter``."""
    whole = F.struct(word.alias("rest"), F.lit(0).alias("place"), F.lit("").alias("letter"))
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(word)),
        lambda at: F.struct(
            F.concat(F.substring(word, F.lit(1), at - 1), F.substring(word, at + 1, F.length(word))).alias("rest"),
            at.alias("place"),
            F.substring(word, at, F.lit(1)).alias("letter"),
        ),
    )
    return F.concat(F.array(whole), shorter)


def one_edit_apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of different words that one edit turns into each other, with both sides' columns.

    ``left`` has a column ``word``, ``right`` a column ``other``. An edit inserts, deletes
    or replaces a letter or swaps two neighbours. Such words are equal once a letter is
    taken out of one or both, so they meet in an equi-join on what is left. The places of
    these letters tell single edits from double ones. A pair may come up twice.
    """
    a = left.select("*", F.inline(_without_one_letter(F.col("word"))))
    b = right.select("*", F.inline(_without_one_letter(F.col("other")))).withColumnsRenamed({"place": "other_place", "letter": "other_letter"})
    longer_or_shorter = (F.col("place") == 0) != (F.col("other_place") == 0)
    both = (F.col("place") > 0) & (F.col("other_place") > 0)
    replaced = F.col("place") == F.col("other_place")
    swapped = (F.abs(F.col("place") - F.col("other_place")) == 1) & (F.col("letter") == F.col("other_letter"))
    met = a.join(b, "rest").where((longer_or_shorter | (both & (replaced | swapped))) & (F.col("word") != F.col("other")))
    return met.drop("rest", "place", "letter", "other_place", "other_letter")


def correct_words(typed: DataFrame, known: DataFrame) -> DataFrame:
    """The likeliest intended word for each typed one that is not known.

    ``typed`` has ``word, typed_count``; ``known`` has ``word, count``. Returns ``word,
    typed_count, correction, correction_count``: the most frequent known word one edit
    away, ties by word; both null if there is none.
    """
    unknown = typed.join(known.select("word"), "word", "left_anti")
    pairs = one_edit_apart(unknown.select("word"), known.select(F.col("word").alias("other"), "count"))
    best = pairs.groupBy("word").agg(F.min(F.struct((-F.col("count")).alias("rarity"), "other")).alias("best"))
    return unknown.join(best, "word", "left").select(
        "word", "typed_count", F.col("best.other").alias("correction"), (-F.col("best.rarity")).cast("long").alias("correction_count")
    )


def letters_until_shown(candidates: DataFrame, places: int = 5) -> DataFrame:
    """How many letters of a next word must be typed until it is among the ``places`` shown.

    ``candidates`` has ``starting_phrase, following_word, count``. The box shows the most
    frequent candidates that start with what was typed, ties by word. Returns
    ``starting_phrase, following_word, letters``, for words that are shown at all.
    """
    letters = F.explode(F.sequence(F.lit(0), F.length("following_word"))).alias("letters")
    typed = candidates.select(*M.MODEL_COLUMNS, letters).withColumn("start", F.substring(F.col("following_word"), F.lit(1), F.col("letters")))
    shown = M.top_k_continuations(typed, places, by=("starting_phrase", "start"))
    return shown.groupBy("starting_phrase", "following_word").agg(F.min("letters").alias("letters"))


def keystrokes_by_client(queries: DataFrame, candidates: DataFrame, max_context: int = 4, places: int = 5) -> DataFrame:
    """Keystrokes needed for all ``queries`` (``client, tokens``), with and without suggestions.

    Returns ``client, queries, full_keystrokes, keystrokes, saved``. A word typed in full
    costs its letters and a space. From the second word on, a word is taken as soon as it
    is shown, for one keystroke more than the letters typed. Equal words after equal
    contexts are looked up once per client.
    """
    typing = queries.groupBy("client").agg(
        F.count(F.lit(1)).alias("queries"), F.sum(F.length(F.array_join("tokens", "")) + F.size("tokens")).alias("full_keystrokes")
    )
    asked = S.context_trials(queries, max_context).groupBy("client", "context", "word").agg(F.count(F.lit(1)).alias("times"))
    contexts = asked.select(F.col("context").alias("starting_phrase")).distinct()
    shown = letters_until_shown(candidates.join(contexts, "starting_phrase", "left_semi"), places).select(
        F.col("starting_phrase").alias("context"), F.col("following_word").alias("word"), "letters"
    )
    spared = asked.join(shown, ["context", "word"]).groupBy("client").agg(
        F.sum(F.col("times") * (F.length("word") - F.col("letters"))).alias("spared")
    ).withColumnRenamed("client", "_client")
    keystrokes = F.col("full_keystrokes") - F.coalesce("spared", F.lit(0))
    return typing.join(spared, typing["client"].eqNullSafe(spared["_client"]), "left").select(
        "client", "queries", F.col("full_keystrokes").cast("long"), keystrokes.cast("long").alias("keystrokes"),
        (1 - keystrokes / F.nullif("full_keystrokes", F.lit(0))).cast("double").alias("saved"),
    )
