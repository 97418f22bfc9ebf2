"""Steps that large tables depend on: what crosses a shuffle, and how files are laid out."""

import os
import tempfile
from collections import Counter

import pytest
from nextword.operators import library_lines as I
from nextword.operators import model as M
from nextword.operators import ngrams as G
from nextword.operators import suggest as S
from nextword.plans import pipeline as P
from nextword.plans import served_jobs as SJ


def exchanges(df):
    """How often rows move between tasks in the plan of ``df``."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_runs_stand_for_all_their_ngrams(spark):
    strings = spark.createDataFrame([("a b a b",), ("a",), ("",)], "tokens_text string")
    assert sorted(map(tuple, G.count_runs(strings, 3).select("ngram", "count").collect())) == [("a b", 2), ("a b a", 1), ("b a", 1), ("b a b", 1)]


@pytest.mark.parametrize("max_n,min_n", [(2, 2), (3, 3), (5, 2), (5, 4)])
def test_all_orders_are_counted_from_one_sort(spark, max_n, min_n):
    texts = ["a b a b", "a", "", "a b a b c d", "c d"]
    strings = spark.createDataFrame([(text,) for text in texts], "tokens_text string")
    counts = G.count_runs(strings, max_n, min_n)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert exchanges(counts) == 1 and (max_n == 2 or (plan.count("Sort [") == 1 and "HashAggregate" not in plan))
    words = [text.split() for text in texts]
    want = Counter(" ".join(w[i : i + n]) for w in words for n in range(min_n, max_n + 1) for i in range(len(w) - n + 1))
    assert {row["ngram"]: row["count"] for row in counts.collect()} == want


def test_counts_per_source_and_order(spark):
    docs = spark.createDataFrame([(1, "a b c."), (2, "a b. a")], "source_id long, text string")
    counts = P.count_corpus(docs, 3, keys=("source_id",))
    assert exchanges(counts) == 1
    assert sorted(map(tuple, counts.collect())) == [(1, "a b", 1), (1, "a b c", 1), (1, "b c", 1), (2, "a b", 1)]
    assert sorted(map(tuple, G.order_summary(P.build_library(docs, 3), (2, 3, 4)).collect())) == [(2, 2, 3, 2), (3, 1, 1, 1), (4, 0, 0, 0)]


def test_counts_per_source_of_ngrams_frequent_over_all(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        docs = spark.createDataFrame([(1, "a b c. a b"), (2, "a b. a"), (None, "a b. b c. x y")], "source_id long, text string")
        counts = P.count_corpus(docs, 3, 1, keys=("source_id",), min_count=2, shared=True)
        got = Counter({(row["source_id"], row["ngram"]): row["count"] for row in counts.collect()})
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == {
        (1, "a b"): 2, (2, "a b"): 1, (None, "a b"): 1, (1, "b c"): 1, (None, "b c"): 1,
        (1, "a"): 2, (2, "a"): 2, (None, "a"): 1, (1, "b"): 2, (2, "b"): 1, (None, "b"): 2, (1, "c"): 1, (None, "c"): 1,
    }


def test_served_phrases_are_counted_among_the_runs(spark):
    docs = spark.createDataFrame([("a b c. a b",), ("b c d e f g h. a",)], "text string")
    wanted = spark.createDataFrame([("a",), ("a b",), ("b c d",), ("b c d e f g h",), ("x y",)], "ngram string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        counts = SJ._corpus_counts(docs, wanted.where("ngram NOT LIKE '% h'"))
        # Only words are grouped before they are looked up.
        assert counts._jdf.queryExecution().executedPlan().toString().count("partial_count") == 1
        assert {row["ngram"]: row["count"] for row in SJ._corpus_counts(docs, wanted).collect()} == {"a": 3, "a b": 2, "b c d": 1, "b c d e f g h": 1}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_long_phrases_are_measured_where_they_are_counted(spark):
    docs = spark.createDataFrame([("a b c. a b d. a b c. b a",)], "text string")
    fanout = M.phrase_fanout(P.library_by_head(docs, 3))
    # Runs by head, once per length of phrase, and one-word phrases.
    assert exchanges(fanout) == 3
    assert sorted(map(tuple, fanout.collect())) == [("a", 1, 3, 3), ("a b", 2, 3, 2), ("b", 3, 4, 2)]
    sweep = M.threshold_sweep(P.library_by_head(docs, 3), [1, 2, 9], 2)
    assert "Window [row_number() windowspecdefinition(starting_phrase" not in sweep._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, sweep.collect())) == [(1, 6, 3, 5), (2, 3, 3, 3), (9, 0, 0, 0)]


@pytest.mark.parametrize("rows", [1, 3, 10000])
def test_sorted_runs_are_counted_across_batches(spark, rows):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
    try:
        texts = [(1, "a b a b"), (1, "a"), (None, ""), (None, "a b a b c d"), (2, "c d"), (1, "ab a b")]
        strings = spark.createDataFrame(texts, "source long, tokens_text string")
        counts = G.count_sorted_runs(strings, 4, 2, ("source",), 2)
        assert exchanges(counts) == 1
        want = Counter((key, " ".join(w[i : i + n])) for key, text in texts for w in [text.split()] for n in (2, 3, 4) for i in range(len(w) - n + 1))
        assert sorted(map(str, map(tuple, counts.collect()))) == sorted(str((*gram, times)) for gram, times in want.items() if times >= 2)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_models_of_all_languages_need_one_count(spark):
    docs = spark.createDataFrame([("en", "a b. a b. a c"), ("de", "a c. a c"), ("fr", "x y")], "lang string, text string")
    models = P.build_models_by(docs, "lang", 3, 2, 1)
    # The runs of words cross once, what is left of them once more to be ranked.
    assert exchanges(models) == 2
    assert sorted(map(str, map(tuple, models.collect()))) == ["('de', 'a', 'c', 2)", "('en', 'a', 'b', 2)", "(None, 'a', 'c', 3)"]
    trials = spark.createDataFrame([("en", "a", "b", 5), ("en", "a", "c", 2), ("fr", "a", "c", 1)], "lang string, context string, word string, times long")
    assert sorted(map(tuple, S.hits_by_language(trials, models).collect())) == [("en", 7, 2, 5), ("fr", 1, 1, 0)]


def test_line_records_are_counted_from_runs(spark):
    docs = spark.createDataFrame([("(a  b. c\n9 a b\n-\n- a\n\na",)], "text string")
    library = P.build_line_library(docs, 3)
    assert exchanges(library) == 1 and "HashAggregate" not in library._jdf.queryExecution().executedPlan().toString()
    want = {" a": 3, " a b": 2, "a b": 2, "a b c": 1, "b c": 1}
    assert {row["ngram"]: row["count"] for row in library.collect()} == want


def test_library_lines_are_cut_up_once(spark):
    lines = spark.createDataFrame([("a b\t3",), ("a",), ("a\tx",), (None,)], "line string")
    kept = I.parse_library_lines(lines).where("status = 'ok' AND count >= 2")
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    assert [tuple(row) for row in kept.collect()] == [("ok", "a b", 3)]
