"""N-gram generation and counting: the library of n-gram occurrence counts.

The library is one row per distinct n-gram with its number of occurrences over
the corpus. Runs of words are dealt out by their first two words and sorted, so that all
orders are counted from one sort.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextword.functions import text as T

ORDERS = (2, 3, 4, 5)


def explode_ngrams(tokenized: DataFrame, max_n: int = 5, min_n: int = 2, col: str = "tokens") -> DataFrame:
    """One row per n-gram occurrence: the caller's columns plus ``start``, ``n``, ``ngram``.

    Every run of ``min_n`` to ``max_n`` consecutive tokens is listed, overlaps and
    repeats included; ``start`` is the 1-based position of its first token.
    """
    others = [c for c in tokenized.columns if c != col]
    joined = F.array_join(F.col(col), " ")
    return tokenized.select(*others, F.inline(T.ngram_structs_of_token_string(joined, min_n, max_n)))


def ngram_occurrences(tokenized: DataFrame, max_n: int = 5, min_n: int = 2, col: str = "tokens") -> DataFrame:
    """Just the ``ngram`` string of every occurrence, the input of counting."""
    return tokenized.select(F.explode(T.ngram_strings(F.col(col), min_n, max_n)).alias("ngram"))


def count_ngrams(occurrences: DataFrame, col: str = "ngram") -> DataFrame:
    """The library: one row per distinct n-gram with its occurrence count."""
    return occurrences.groupBy(F.col(col).alias("ngram")).agg(F.count(F.lit(1)).alias("count"))


def longest_runs(token_strings: DataFrame, min_n: int = 2, max_n: int = 5, keys: tuple = ()) -> DataFrame:
    """From every word of each ``tokens_text`` on, the longest run of min_n..max_n words: ``keys, at, run``.

    Every n-gram of these orders is the beginning of exactly one run per occurrence, so
    the runs stand for all of them in a fraction of the room. ``at`` is the 1-based position
    of the first word. A string that begins with a space has an empty first word.
    """
    words = token_strings.select(*keys, F.split("tokens_text", " ").alias("_words"))
    # The array is cut at each position rather than matched by a pattern, which takes longer.
    places = F.when(F.size("_words") >= min_n, F.sequence(F.lit(1), F.size("_words") - (min_n - 1)))
    return words.select(*keys, "_words", F.explode(places).alias("at")).select(*keys, "at", F.array_join(F.slice("_words", F.col("at"), max_n), " ").alias("run"))


def count_runs(token_strings: DataFrame, max_n: int = 5, min_n: int = 2, keys: tuple = (), sign: str | None = None, asked: str | None = None) -> DataFrame:
    """Count the n-grams of two or more words: ``keys, head, ngram, count``.

    ``token_strings`` has one sentence per row in ``tokens_text``. One run of words per
    position goes to the task of its first two words (``head``), where the runs are sorted:
    those that begin with the same n-gram are neighbours, so every order is counted from
    one sort and no task holds a table of all its n-grams. All n-grams with one head are in
    one task, so what is grouped by ``head`` and more columns needs no other shuffle.
    ``sign`` names a column to sum instead of counting rows. ``asked`` names a boolean one:
    only n-grams of rows where it is true are returned, with their totals over all rows.
    """
    carried = [*keys, *(name for name in (sign, asked) if name)]
    runs = longest_runs(token_strings, min_n, max_n, carried).drop("at")
    head = F.substring_index("run", " ", 2)
    words = F.split("run", " ")
    later = [f"_word{n}" for n in range(3, max_n + 1)]
    placed = runs.repartition(head).select(*carried, head.alias("head"), *(F.get(words, n + 2).alias(name) for n, name in enumerate(later)))
    return _count_beginnings(placed, ["head", *keys], later, min_n, sign, asked).select(*keys, "head", "ngram", "count")


def _count_beginnings(runs: DataFrame, group: list, later: list, min_n: int, sign: str | None, asked: str | None) -> DataFrame:
    """Count what runs begin with: ``group, ngram, count``, for ``head`` and each word after it.

    The columns ``later`` hold the run's words from the third on, null after its end. All
    windows need the rows in the same order, which Spark sorts them in once.
    """
    one = F.col(sign) if sign else F.lit(1)
    wanted = F.col(asked) if asked else F.lit(True)
    if not later:
        totals = runs.groupBy(*group).agg(F.sum(one).cast("long").alias("count"), F.max(wanted).alias("_asked"))
        return totals.where("_asked").drop("_asked").withColumn("ngram", F.col("head"))
    found = []
    for n in range(min_n, len(later) + 3):
        same, rest = later[: n - 2], later[n - 2 :]
        if rest:
            rows = Window.partitionBy(*group, *same).orderBy(*rest)
            equal, first = rows.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing), F.row_number().over(rows) == 1
        else:
            # Equal whole runs are those of the same rank.
            rows = Window.partitionBy(*group, *same[:-1]).orderBy(same[-1])
            equal, first = rows.rangeBetween(Window.currentRow, Window.currentRow), F.row_number().over(rows) == F.rank().over(rows)
        runs = runs.withColumn(f"_count{n}", F.sum(one).over(equal).cast("long")).withColumn(f"_first{n}", first & F.max(wanted).over(equal) if asked else first)
        begins = F.col(f"_first{n}") & (F.col(same[-1]).isNotNull() if same else F.lit(True))
        found.append(F.when(begins, F.struct(F.concat_ws(" ", "head", *same).alias("ngram"), F.col(f"_count{n}").alias("count"))))
    listed = runs.select(*group, F.explode(F.array(*found)).alias("_found")).where(F.col("_found").isNotNull())
    return listed.select(*group, "_found.ngram", "_found.count")


def beginning_counter(keys: tuple, min_n: int, max_n: int, min_count: int):
    """A function for ``mapInArrow`` that counts what sorted runs of words begin with.

    Its input has ``keys`` and ``run``, sorted by them; its output ``keys, ngram, count``
    for every beginning of ``min_n`` to ``max_n`` words that occurs ``min_count`` times. It
    holds one batch of rows and the row before, however often an n-gram occurs.
    """
    def count(batches):
        def found(rows, at, words, n, counts):
            parts = [words.dictionary.take(pa.array(codes)) for codes in places[at, :n].T]
            ngrams = pc.binary_join_element_wise(*parts, " ")
            return pa.record_batch([*(rows[key].take(pa.array(at)) for key in keys), ngrams, pa.array(counts, pa.int64())], [*keys, "ngram", "count"])

        # How often each beginning of the last row has occurred so far.
        last, so_far = None, {}
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.concat_batches([last, batch]) if last else batch
            split = pc.split_pattern(rows["run"], " ")
            words = split.flatten().dictionary_encode()
            places = np.full((rows.num_rows, max_n), -1)
            places[np.arange(max_n) < pc.list_value_length(split).to_numpy()[:, None]] = words.indices.to_numpy()
            same = np.ones(rows.num_rows - 1, bool)
            for key in keys:
                codes = rows[key].dictionary_encode("encode").indices.to_numpy()
                same &= codes[1:] == codes[:-1]
            for n in range(1, max_n + 1):
                same &= places[1:, n - 1] == places[:-1, n - 1]
                if n < min_n:
                    continue
                starts = np.append(0, np.flatnonzero(~same) + 1)
                counts = np.diff(starts, append=rows.num_rows)
                counts[0] += so_far.get(n, 1) - 1
                so_far[n] = counts[-1]
                whole = np.flatnonzero((counts[:-1] >= min_count) & (places[starts[:-1], n - 1] >= 0))
                if len(whole):
                    yield found(rows, starts[whole], words, n, counts[whole])
            last = rows.slice(rows.num_rows - 1)
        for n, times in so_far.items():
            if times >= min_count and places[-1, n - 1] >= 0:
                yield found(rows, np.array([rows.num_rows - 1]), words, n, [times])

    return count


def shared_counter(keys: tuple, min_n: int, max_n: int, min_count: int):
    """A function for ``mapInArrow`` like ``beginning_counter``, with ``min_count`` over all ``keys`` together.

    Its input is sorted by ``run`` alone. Besides one batch of rows it holds, for the n-grams
    that the last run begins with, one count for each of their keys.
    """
    orders = range(min_n, max_n + 1)

    def count(batches):
        def found(own, starts, words, places, n):
            at = starts[own["group"].to_numpy()]
            parts = [words.dictionary.take(pa.array(codes)) for codes in places[at, :n].T]
            columns = [*(own[key].combine_chunks() for key in keys), pc.binary_join_element_wise(*parts, " "), own["times"].combine_chunks()]
            return pa.record_batch(columns, [*keys, "ngram", "count"])

        last, held = None, {}
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.concat_batches([last, batch]) if last else batch
            split = pc.split_pattern(rows["run"], " ")
            words = split.flatten().dictionary_encode()
            places = np.full((rows.num_rows, max_n), -1)
            places[np.arange(max_n) < pc.list_value_length(split).to_numpy()[:, None]] = words.indices.to_numpy()
            new = np.arange(rows.num_rows) >= (1 if last else 0)
            same = (places[1:, : min_n - 1] == places[:-1, : min_n - 1]).all(axis=1)
            for n in orders:
                same &= places[1:, n - 1] == places[:-1, n - 1]
                group = np.append(0, np.cumsum(~same))
                starts = np.append(0, np.flatnonzero(~same) + 1)
                times = np.bincount(group, new)
                if n in held:
                    times[0] += pc.sum(held[n]["times"]).as_py()
                wanted = (times >= min_count) & (places[starts, n - 1] >= 0)
                # The last n-gram may go on in the next batch.
                wanted[-1] = True
                at = np.flatnonzero(wanted[group] & new)
                own = pa.table([*(rows[key].take(pa.array(at)) for key in keys), group[at], np.ones(len(at), int)], [*keys, "group", "times"])
                if n in held and wanted[0]:
                    own = pa.concat_tables([own, held[n]])
                own = own.group_by([*keys, "group"], use_threads=False).aggregate([("times", "sum")]).rename_columns([*keys, "group", "times"])
                goes_on = pc.equal(own["group"], group[-1])
                whole, rest = own.filter(pc.invert(goes_on)), own.filter(goes_on)
                held[n] = rest.set_column(len(keys), "group", pa.array(np.zeros(len(rest), int)))
                if len(whole):
                    yield found(whole, starts, words, places, n)
            last = rows.slice(rows.num_rows - 1)
        for n, own in held.items():
            if pc.sum(own["times"]).as_py() >= min_count and places[-1, n - 1] >= 0:
                yield found(own, np.array([rows.num_rows - 1]), words, places, n)

    return count


def count_sorted_runs(
    token_strings: DataFrame, max_n: int = 5, min_n: int = 2, keys: tuple = (), min_count: int = 1, totals: bool = False, shared: bool = False
) -> DataFrame:
    """Count the n-grams of two or more words that occur ``min_count`` times: ``keys, ngram, count``.

    Runs of words are dealt out as in ``count_runs`` and sorted as whole strings, and one
    pass over them counts all orders. Use ``count_runs`` where ``head`` is needed. With
    ``totals``, rows with null ``keys`` count each n-gram over all keys (which must not be
    null then); the runs cross the network once for both. With ``shared``, ``min_count``
    applies to an n-gram's count over all keys, and its counts of single keys may be lower.
    """
    runs = longest_runs(token_strings, min_n, max_n, keys).drop("at")
    placed = runs.repartition(F.substring_index("run", " ", 2))
    if totals:
        own = F.struct(*keys)
        placed = placed.select("run", F.explode(F.array(own, F.lit(None).cast(placed.select(own).schema[0].dataType))).alias("_own")).select("_own.*", "run")
    counter = shared_counter if shared else beginning_counter
    kept = placed.select(*keys, "run").sortWithinPartitions(*(() if shared else keys), "run")
    types = ", ".join([*(f"`{key}` {kept.schema[key].dataType.simpleString()}" for key in keys), "ngram string, count long"])
    return kept.mapInArrow(counter(tuple(keys), min_n, max_n, max(min_count, 1)), types)


def count_words(tokenized: DataFrame, col: str = "tokens") -> DataFrame:
    """How often each token occurs, single-token sentences included."""
    return (
        tokenized.select(F.explode(F.col(col)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def ngrams_of_order(tokenized: DataFrame, n: int, col: str = "tokens") -> DataFrame:
    """The count table of one order n, e.g. n = 3 for three-word sequences."""
    return count_ngrams(ngram_occurrences(tokenized, max_n=n, min_n=n, col=col))


def order_summary(library: DataFrame, orders=ORDERS) -> DataFrame:
    """Per order n: distinct n-grams, occurrences and the largest count of one n-gram.

    Every requested order appears, with zeros when it has no occurrences.
    """
    per_order = library.groupBy(F.size(F.split("ngram", " ")).alias("n")).agg(
        F.count(F.lit(1)).alias("distinct_ngrams"),
        F.sum("count").alias("occurrences"),
        F.max("count").alias("max_count"),
    )
    spark = library.sparkSession
    wanted = spark.createDataFrame([(int(n),) for n in orders], "n INT")
    return (
        wanted.join(per_order, "n", "left")
        .select(
            F.col("n").cast("int").alias("n"),
            F.coalesce("distinct_ngrams", F.lit(0)).cast("long").alias("distinct_ngrams"),
            F.coalesce("occurrences", F.lit(0)).cast("long").alias("occurrences"),
            F.coalesce("max_count", F.lit(0)).cast("long").alias("max_count"),
        )
    )


def count_ngrams_weighted(library: DataFrame) -> DataFrame:
    """Sum the counts of equal n-gram strings, e.g. of several libraries unioned."""
    return library.groupBy("ngram").agg(F.sum("count").cast("long").alias("count"))
