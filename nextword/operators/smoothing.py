"""Probabilities for every word in its context, falling back on shorter contexts.

A model of order n knows how often a word followed the n - 1 words before it. Where it
knows little, the model of order n - 1 decides: with ``followed`` the occurrences of the
context and ``next_words`` the different words seen after it,

    P(word | context) = (count + next_words * P(word | shorter context)) / (followed + next_words)

and a context never seen leaves the shorter one's probability as it is. Every different
n-gram of the test text is scored once, however often it occurs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextword.functions import text as T
from nextword.operators import model as M
from nextword.operators import ngrams as G
from nextword.sources.storage import stored


def occurrences_in_sentences(token_strings: DataFrame, max_n: int = 5) -> DataFrame:
    """The n-grams of orders 1 to ``max_n``: ``ngram, n, times, opening``.

    ``token_strings`` has one sentence per row in ``tokens_text``. ``opening`` counts the
    occurrences at a sentence's start, whose last word has no longer context.
    """
    found = token_strings.select(F.inline(T.ngram_structs_of_token_string("tokens_text", 1, max_n)))
    return found.groupBy("ngram", "n").agg(F.count(F.lit(1)).alias("times"), F.count_if(F.col("start") == 1).alias("opening"))


def with_training_counts(grams: DataFrame, library: DataFrame) -> DataFrame:
    """Add what the training text knows of each n-gram: ``count, followed, next_words`` (null if unseen).

    ``library`` counts the n-grams of all orders from 1 on.
    """
    split = M.split_phrase(library.where(F.instr("ngram", " ") > 0))
    contexts = split.groupBy("starting_phrase").agg(F.sum("count").alias("followed"), F.count(F.lit(1)).alias("next_words"))
    return (
        grams.join(library, "ngram", "left")
        .withColumn("starting_phrase", F.coalesce(T.all_but_last_word("ngram"), F.lit("")))
        .join(contexts, "starting_phrase", "left")
        .drop("starting_phrase")
    )


def tested_counter(max_n: int):
    """A function for ``mapInArrow`` that compares training and test text in sorted runs of words.

    Its input has ``run``, sorted, and ``kind``: 0 for training text, 1 for test text and 2
    for the start of a test sentence. Its output has a row for every beginning of up to
    ``max_n`` words that the test text has, and for every single word: ``ngram, n, times,
    opening, count, followed, next_words``. It holds one batch and the row before.
    """
    names = ["ngram", "n", "times", "opening", "count", "followed", "next_words"]

    def count(batches):
        def with_end(batch=None):
            for batch in batches:
                if batch.num_rows:
                    yield batch
            if batch is not None:
                # No run is empty, so this one ends all others.
                yield pa.RecordBatch.from_pylist([{"kind": 0, "run": ""}], batch.schema)

        # The totals so far of each beginning of the last row.
        last, so_far = None, np.zeros((max_n + 1, 5), int)
        for batch in with_end():
            rows = pa.concat_batches([last, batch]) if last else batch
            split = pc.split_pattern(rows["run"], " ")
            words = split.flatten().dictionary_encode()
            places = np.full((rows.num_rows, max_n + 1), -1)
            places[np.arange(max_n + 1) < pc.list_value_length(split).to_numpy()[:, None]] = words.indices.to_numpy()
            kind = rows["kind"].to_numpy()
            new = np.arange(rows.num_rows) >= (1 if last else 0)
            trained = (kind == 0) & new
            # For each row and order, whether its beginning differs from the row before.
            changes = np.logical_or.accumulate(places[1:] != places[:-1], axis=1)
            longer = None
            for n in range(max_n, 0, -1):
                starts = np.append(0, np.flatnonzero(changes[:, n - 1]) + 1)
                each = np.column_stack([(kind > 0) & new, (kind == 2) & new, trained, trained & (places[:, n] >= 0), np.zeros(rows.num_rows, bool)])
                totals = np.add.reduceat(each.astype(int), starts)
                if longer is not None:
                    totals[:, 4] = np.bincount(np.searchsorted(starts, longer, "right") - 1, minlength=len(starts))
                totals[0] += so_far[n]
                so_far[n] = totals[-1]
                ended = (places[starts, n - 1] >= 0) & (np.arange(len(starts)) < len(starts) - 1)
                longer = starts[ended & (totals[:, 2] > 0)]
                at = np.flatnonzero(ended & ((totals[:, 0] > 0) | (n == 1)))
                if len(at):
                    parts = [words.dictionary.take(pa.array(codes)) for codes in places[starts[at], :n].T]
                    ngrams = pc.binary_join_element_wise(*parts, " ")
                    yield pa.record_batch([ngrams, pa.array(np.full(len(at), n), pa.int32()), *(pa.array(column) for column in totals[at].T)], names)
            last = rows.slice(rows.num_rows - 1)

    return count


def compare_texts(training_strings: DataFrame, test_strings: DataFrame, max_n: int = 5) -> DataFrame:
    """What ``with_training_counts`` finds for the test text's n-grams, from both texts at once.

    Each has one sentence per row in ``tokens_text``. Their runs of words cross the network
    once and are sorted; n-grams that only the training text has go no further. Single words
    of the training text are all returned, with 0 ``times`` where the test text lacks them.
    """
    def runs(strings, first, later):
        found = G.longest_runs(strings.where("tokens_text != ''"), 1, max_n)
        return found.select(F.when(F.col("at") == 1, first).otherwise(later).cast("byte").alias("kind"), "run")

    placed = runs(training_strings, 0, 0).unionByName(runs(test_strings, 2, 1)).repartition(F.substring_index("run", " ", 2))
    types = "ngram string, n int, times long, opening long, count long, followed long, next_words long"
    found = stored(placed.sortWithinPartitions("run").mapInArrow(tested_counter(max_n), types), "tested-ngrams")
    # A word begins runs in many tasks, a longer n-gram in one.
    sums = [F.sum(name).cast("long").alias(name) for name in ("times", "opening", "count", "followed", "next_words")]
    words = found.where("n = 1").groupBy("ngram", "n").agg(*sums)
    contexts = words.unionByName(found.where(F.col("n").between(2, max_n - 1))).where("followed > 0")
    contexts = contexts.select(F.col("ngram").alias("starting_phrase"), "followed", "next_words")
    row = ["ngram", "n", "times", "opening", F.nullif("count", F.lit(0)).alias("count")]
    longer = found.where("n > 1").select(*row, T.all_but_last_word("ngram").alias("starting_phrase")).join(contexts, "starting_phrase", "left")
    nothing = F.lit(None).cast("long")
    return words.select(*row, nothing.alias("followed"), nothing.alias("next_words")).unionByName(longer.drop("starting_phrase"))


def smoothed(known: DataFrame, total_words: int, max_n: int = 5) -> list[DataFrame]:
    """One table per order with ``ngram, times, opening, p``, for n-grams that end in a known word."""
    row = ["ngram", "times", "opening"]
    levels = [known.where("n = 1 AND count IS NOT NULL").select(*row, (F.col("count") / total_words).alias("p"))]
    for n in range(2, max_n + 1):
        shorter = levels[-1].select(F.col("ngram").alias("suffix"), F.col("p").alias("fallback"))
        longer = known.where(F.col("n") == n).withColumn("suffix", F.expr("substring(ngram, instr(ngram, ' ') + 1)"))
        mixed = (F.coalesce("count", F.lit(0)) + F.col("next_words") * F.col("fallback")) / (F.col("followed") + F.col("next_words"))
        levels.append(longer.join(shorter, "suffix").select(*row, F.coalesce(mixed, "fallback").alias("p")))
    return levels


def perplexity_by_order(test_strings: DataFrame, library: DataFrame, max_n: int = 5) -> DataFrame:
    """How well models of order 1 to ``max_n`` predict each word of the test sentences.

    Returns ``n, scored_tokens, unknown_tokens, perplexity``. Words that the library
    lacks are context for others but not scored; without scored words the perplexity is
    null.
    """
    known = stored(with_training_counts(occurrences_in_sentences(test_strings, max_n), library), "scored-ngrams")
    return perplexity_of_known(known, library.where(F.instr("ngram", " ") == 0).agg(F.sum("count")).first()[0] or 1, max_n)


def holdout_perplexity(training_strings: DataFrame, test_strings: DataFrame, max_n: int = 5) -> DataFrame:
    """``perplexity_by_order`` for a training text of which no library is at hand."""
    known = stored(compare_texts(training_strings, test_strings, max_n), "scored-ngrams")
    return perplexity_of_known(known, known.where("n = 1").agg(F.sum("count")).first()[0] or 1, max_n)


def perplexity_of_known(known: DataFrame, total_words: int, max_n: int = 5) -> DataFrame:
    """The measures of ``perplexity_by_order`` from the test text's n-grams with their training counts."""
    logs = None
    for n, level in enumerate(smoothed(known, total_words, max_n), 1):
        log = F.log("p")
        one = level.agg(F.sum(F.col("times") * log).alias("whole"), F.sum(F.col("opening") * log).alias("openings")).select(F.lit(n).alias("n"), "*")
        logs = one if logs is None else logs.unionByName(one)
    # A word with fewer than n - 1 words before it is scored by the longest context it has.
    shorter = Window.orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    score = F.coalesce("whole", F.lit(0.0)) + F.coalesce(F.sum("openings").over(shorter), F.lit(0.0))
    words = known.where("n = 1").agg(
        F.coalesce(F.sum(F.when(F.col("count").isNotNull(), F.col("times"))), F.lit(0)).alias("scored_tokens"),
        F.coalesce(F.sum(F.when(F.col("count").isNull(), F.col("times"))), F.lit(0)).alias("unknown_tokens"),
    )
    scored, unknown = words.first()
    return logs.select(
        F.col("n").cast("int"), F.lit(scored).cast("long").alias("scored_tokens"), F.lit(unknown).cast("long").alias("unknown_tokens"),
        F.exp(-score / F.lit(scored or None).cast("double")).alias("perplexity"),
    )
