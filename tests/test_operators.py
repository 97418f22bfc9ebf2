"""Operators on small hand-built rows, odd rows included."""

import pytest
from pyspark.sql import functions as F

from nextword.functions import text as T
from nextword.operators import library_lines as LL
from nextword.operators import model as M
from nextword.operators import ngrams as G
from nextword.operators import suggest as S
from nextword.plans import pipeline as P


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def sentences(spark, *texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id LONG, sentence STRING")


# --- n-gram expansion ------------------------------------------------------


def test_regex_and_array_ngrams_agree(spark):
    text = "The cat sat. On the mat, the cat sat! Über-cool café; a"
    df = spark.createDataFrame([(text,)], "text STRING")
    by_regex = rows(P.corpus_occurrences(df, 5, 1), "ngram")
    by_array = rows(G.ngram_occurrences(P.corpus_tokens(df), 5, 1), "ngram")
    assert by_regex == by_array


# --- tokenizer edges -------------------------------------------------------

EDGES = [
    ("Hello, World!", ["hello", "world"], ["hello", "world"]),
    ("\n Hello world", ["hello", "world"], ["hello", "world"]),
    ('"Hello world', ["hello", "world"], ["", "hello", "world"]),
    ("don't stop", ["don", "t", "stop"], ["don", "t", "stop"]),
    ("café au lait", ["caf", "au", "lait"], ["caf", "au", "lait"]),
    ("Über alles", ["ber", "alles"], ["", "ber", "alles"]),
    ("abc123def", ["abc", "def"], ["abc", "def"]),
    ("1 word", ["word"], ["", "word"]),
]


def test_sentences_without_ngrams(spark):
    df = spark.createDataFrame([("word",), ("123",), ("",), (None,)], "text STRING")
    assert P.build_library(df).count() == 0


# --- threshold, split, top-k -------------------------------------------------


def library(spark):
    data = [("This is", 20), ("is cool", 10), ("cool since", 18), ("is cool since", 8), ("cool since this", 12)]
    return spark.createDataFrame(data, "ngram STRING, count LONG")


@pytest.mark.parametrize(
    "threshold,expected",
    [
        (21, []),
        (20, [("This", "is", 20)]),
        (10, [("This", "is", 20), ("cool", "since", 18), ("cool since", "this", 12), ("is", "cool", 10)]),
    ],
)
def test_threshold_and_split(spark, threshold, expected):
    got = M.split_phrase(M.filter_min_count(library(spark), threshold))
    assert rows(got, *M.MODEL_COLUMNS) == sorted(expected)


def candidates(spark, phrase, pairs):
    return spark.createDataFrame([(phrase, w, c) for w, c in pairs], "starting_phrase STRING, following_word STRING, count LONG")


@pytest.mark.parametrize(
    "pairs,k,expected",
    [
        ([("weather", 10), ("joke", 20), ("dance", 6)], 2, ["joke", "weather"]),
        ([("cool", 50), ("bad", 14)], 2, ["cool", "bad"]),
        ([("weather", 10), ("day", 10), ("boy", 10), ("kill", 5), ("course", 5)], 2, ["boy", "day"]),
        ([("weather", 10), ("day", 10), ("boy", 10), ("kill", 5), ("course", 5)], 4, ["boy", "day", "weather", "course"]),
        ([("weather", 10), ("day", 10)], 0, []),
    ],
)
def test_top_k_with_ties(spark, pairs, k, expected):
    got = M.top_k_continuations(candidates(spark, "this is cool", pairs), k)
    ordered = [r["following_word"] for r in got.orderBy(F.col("count").desc(), "following_word").collect()]
    assert ordered == expected


def test_group_by_frequency_exposes_ties(spark):
    pairs = [("weather", 10), ("day", 10), ("boy", 10), ("kill", 5), ("course", 5)]
    got = rows(M.group_by_frequency(candidates(spark, "this is cool", pairs)), "count", "words")
    assert got == [(5, ["course", "kill"]), (10, ["boy", "day", "weather"])]


def test_boundary_ties(spark):
    pairs = [("a", 9), ("b", 8), ("c", 7), ("d", 6), ("e", 5), ("f", 5), ("g", 5), ("h", 1)]
    got = rows(M.boundary_ties(candidates(spark, "p", pairs), 5), "starting_phrase", "tied_count", "n_tied", "n_kept")
    assert got == [("p", 5, 3, 1)]


# --- end to end --------------------------------------------------------------

# Made-up two-document corpus.
CORPUS = [(1, "I love big data. I love big\ncats. I love."), (2, '"I love tea". Love. 123.')]


def test_end_to_end_probabilities(spark):
    docs = spark.createDataFrame(CORPUS, "doc_id LONG, text STRING")
    scored = P.build_probability_model(docs, max_n=3, threshold=1, k=5)
    got = rows(scored, "starting_phrase", "following_word", "count", "phrase_count", "probability")
    assert got == sorted([
        ("i", "love", 4, 4, 1.0), ("love", "big", 2, 5, 0.4), ("love", "tea", 1, 5, 0.2),
        ("big", "cats", 1, 2, 0.5), ("big", "data", 1, 2, 0.5), ("i love", "big", 2, 4, 0.5),
        ("i love", "tea", 1, 4, 0.25), ("love big", "cats", 1, 2, 0.5), ("love big", "data", 1, 2, 0.5),
    ])
    assert M.filter_min_probability(scored, 0.5).count() == 6
    top1 = rows(P.build_suggestions(docs, max_n=3, threshold=1, k=1), "starting_phrase", "following_word")
    assert top1 == sorted([("i", "love"), ("love", "big"), ("big", "cats"), ("i love", "big"), ("love big", "cats")])


def test_lookups(spark):
    docs = spark.createDataFrame(CORPUS, "doc_id LONG, text STRING")
    model = P.build_suggestions(docs, max_n=3, threshold=1, k=5)
    queries = spark.createDataFrame(
        [(1, "I love"), (2, "we love"), (3, "we all love big"), (4, "i"), (5, "lo"), (6, "zebra"), (7, ""), (8, None)],
        "query_id LONG, query STRING",
    )
    keyed = S.query_keys(queries, "query", max_n=3)
    nxt = rows(S.predict_next_word(keyed, model), "query_id", "following_word", "count")
    assert nxt == [(1, "big", 2), (1, "tea", 1), (3, "cats", 1), (3, "data", 1), (4, "love", 4)]
    by_last = rows(S.predict_from_last_word(keyed, model), "query_id", "following_word")
    assert by_last == [(1, "big"), (1, "tea"), (2, "big"), (2, "tea"), (3, "cats"), (3, "data"), (4, "love")]
    done = rows(S.complete_prefix(keyed, model), "query_id", "completion", "count")
    assert done == sorted([
        (1, "i love big", 2), (1, "i love tea", 1), (4, "i love", 4), (4, "i love big", 2), (4, "i love tea", 1),
        (5, "love big", 2), (5, "love big cats", 1), (5, "love big data", 1), (5, "love tea", 1),
    ])


# --- library lines -------------------------------------------------------------


def test_parse_library_lines(spark):
    lines = ["a b\t20", "a  c\t21\textra", " a\t22", "no tab", "", "a b\t", "\t23", "a b\tx", "a\t99999999999999999999", "a\t+5\r"]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no LONG, line STRING")
    got = rows(LL.parse_library_lines(df), "line_no", "status", "ngram", "count")
    assert got == [
        (0, "ok", "a b", 20), (1, "ok", "a c", 21), (2, "ok", "a", 22), (3, "skipped", None, None),
        (4, "skipped", None, None), (5, "skipped", None, None), (6, "skipped", None, None),
        (7, "bad_count", None, None), (8, "bad_count", None, None), (9, "ok", "a", 5),
    ]


def test_library_lines_round_trip(spark):
    lib = spark.createDataFrame([(" a", 1), ("a b", 20)], "ngram STRING, count LONG")
    lines = LL.format_library_lines(lib).withColumnRenamed("line", "line")
    parsed = LL.parse_library_lines(lines)
    assert rows(parsed.where("status = 'ok'"), "ngram", "count") == [("a", 1), ("a b", 20)]


# --- text files ----------------------------------------------------------------
