"""Corrections, saved keystrokes, perplexity, library growth and releases, on small made-up rows."""

import math
import random
from collections import Counter, defaultdict

import pytest

from nextword.operators import growth as W
from nextword.operators import query_log as L
from nextword.operators import smoothing as Q
from nextword.operators import typing as Y
from nextword.plans import pipeline as P
from nextword.plans.typing_jobs import publish_better
from nextword.sources.storage import fresh_database


def edits(word):
    """Every string one insertion, deletion, replacement or swap away."""
    letters = "abcd"
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + c + b for a, b in cuts for c in letters} | {a + b[1:] for a, b in cuts if b}
    found |= {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
    return found - {word}


def test_corrections_match_a_search_through_all_edits(spark):
    draw = random.Random(1)
    words = {"".join(draw.choices("abcd", k=draw.randint(1, 6))) for _ in range(500)}
    known = {word: draw.randint(20, 30) for word in words if draw.random() < 0.4}
    typed = spark.createDataFrame([(word, 2) for word in words], "word string, typed_count long")
    found = Y.correct_words(typed, spark.createDataFrame(list(known.items()), "word string, count long"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan

    def best(word):
        near = sorted((-known[other], other) for other in edits(word) & known.keys())
        return (near[0][1], -near[0][0]) if near else (None, None)

    assert {(r.word, r.correction, r.correction_count) for r in found.collect()} == {(word, *best(word)) for word in words - known.keys()}


def test_keystrokes_of_a_few_queries(spark):
    rows = [("to", word, count) for word, count in [("be", 9), ("bed", 8), ("go", 7), ("me", 6), ("you", 5), ("bet", 4), ("sea", 3)]]
    candidates = spark.createDataFrame(rows + [("to be", "me", 20)], "starting_phrase string, following_word string, count long")
    queries = [("web", ["to", "be"]), ("web", ["to", "bet"]), ("web", ["to", "be", "me"]), ("ios", ["to", "sea", "zoo"]), ("ios", []), ("tv", [])]
    got = Y.keystrokes_by_client(spark.createDataFrame(queries, "client string, tokens array<string>"), candidates)
    # "to" 3; "be" at once 1; "bet" after its b 2; "me" after "to be" at once 1. "sea" after its s 2, "zoo" in full 4.
    assert {tuple(r)[:4]: r.saved for r in got.collect()} == {
        ("web", 3, 3 + 3 + 3 + 4 + 3 + 3 + 3, 4 + 5 + 5): pytest.approx(1 - 14 / 22), ("ios", 2, 11, 9): pytest.approx(1 - 9 / 11), ("tv", 1, 0, 0): None,
    }


def test_perplexity_follows_the_formula(spark):
    train, test = ["a b c a b d", "b c", "a"], ["a b c", "z b c a b", "d", "a z b"]
    grams = Counter(tuple(s.split()[i : i + n]) for s in train for n in range(1, 6) for i in range(len(s.split()) - n + 1))
    after = defaultdict(Counter)
    for gram, count in grams.items():
        after[gram[:-1]][gram[-1]] = count

    def p(context, word):
        if not context:
            return after[()][word] / sum(after[()].values())
        seen, shorter = after[tuple(context)], p(context[1:], word)
        return (seen[word] + len(seen) * shorter) / (sum(seen.values()) + len(seen)) if seen else shorter

    tokens = [(s.split()[:i], word) for s in test for i, word in enumerate(s.split())]
    scored = [(before, word) for before, word in tokens if word in after[()]]
    expected = {n: math.exp(-sum(math.log(p(before[max(len(before) - n + 1, 0) :], word)) for before, word in scored) / len(scored)) for n in range(1, 6)}
    library = P.build_library(spark.createDataFrame([(s,) for s in train], "text string"), 5, 1)
    found = Q.perplexity_by_order(P.corpus_token_strings(spark.createDataFrame([(s,) for s in test], "text string")), library).collect()
    assert {r.n: r.perplexity for r in found} == pytest.approx(expected)
    assert {(r.scored_tokens, r.unknown_tokens) for r in found} == {(len(scored), 2)}
    nothing = Q.perplexity_by_order(P.corpus_token_strings(spark.createDataFrame([("z",)], "text string")), library).collect()
    assert {tuple(r)[1:] for r in nothing} == {(0, 1, None)} and len(nothing) == 5


def test_perplexity_is_the_same_with_and_without_a_library(spark):
    # Batches of 3 rows end within equal beginnings; made-up words, some in one text only.
    texts = [" ".join("abcde"[(i * i + k * 3 + i * k) % 5] * (1 + (i + k) % 2) for k in range(i % 9)) for i in range(60)]
    train, test = (P.corpus_token_strings(spark.createDataFrame([(t,) for t in part], "text string")) for part in (texts[:40] + ["only here"], texts[40:] + ["new a", "z"]))
    library = P.build_library(spark.createDataFrame([(t,) for t in texts[:40] + ["only here"]], "text string"), 5, 1)
    expected = Q.with_training_counts(Q.occurrences_in_sentences(test), library).where("times > 0")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        columns = ["ngram", "n", "times", "opening", "count", "followed", "next_words"]
        compared = Q.compare_texts(train, test).where("times > 0").select(columns)
        assert sorted(map(str, compared.collect())) == sorted(map(str, expected.select(columns).collect()))
        found = Q.holdout_perplexity(train, test).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    whole = {r.n: r for r in Q.perplexity_by_order(test, library).collect()}
    assert {r.n: r.perplexity for r in found} == pytest.approx({n: r.perplexity for n, r in whole.items()})
    assert all(r[1:3] == whole[r.n][1:3] for r in found)


def test_held_out_text_is_compared_without_storing_a_library(spark):
    text = P.corpus_token_strings(spark.createDataFrame([("a b c",)], "text string"))
    unseen = Q.compare_texts(P.corpus_token_strings(spark.createDataFrame([("x y z. a b",)], "text string")), text)
    # Longer n-grams of the training text alone go no further than the task that counts them.
    assert {r.ngram for r in unseen.collect()} == {"a", "b", "c", "x", "y", "z", "a b", "b c", "a b c"}


def test_growth_counts_crossings_in_both_directions(spark):
    totals = spark.createDataFrame([("a b", 1, 25), ("a b", 3, 19), ("b c", 1, 1), ("b c", 2, 0), ("c d", 2, 20), ("c d", 4, 0)], "ngram string, day int, count long")
    got = W.sizes_by_day(totals, spark.createDataFrame([(d,) for d in (0, 1, 2, 2, 3, 4, 5)], "day int"))
    assert sorted(map(tuple, got.collect())) == [(0, 0, 0), (1, 2, 1), (2, 2, 2), (3, 2, 1), (4, 1, 0), (5, 1, 0)]


@pytest.mark.parametrize("new_words,winner", [(["x", "y"], "new"), (["z"], "served"), (["x"], "served")])
def test_only_the_better_model_is_released(spark, new_words, winner):
    schema = "starting_phrase string, following_word string, count long"
    models = {"new": [("a", word, 3) for word in new_words], "served": [("a", "x", None), ("b", "q", 2)]}
    trials = spark.createDataFrame([("a", "x", 2), ("a", "y", 1), ("c", "x", 4)], "context string, word string, times long")
    database = fresh_database(spark, "released")
    report = publish_better(*(spark.createDataFrame(models[name], schema) for name in ("new", "served")), trials, database)
    assert {r.model: r.published for r in report.collect()} == {name: name == winner for name in models}
    assert {(r.trials, r.hits) for r in report.where("model = 'served'").collect()} == {(7, 2)}
    assert sorted(map(tuple, spark.table(f"{database}.language_model").collect())) == models[winner]


def test_queries_weigh_what_predicts_held_out_words_best(spark):
    corpus = spark.createDataFrame([("a b",)] * 24 + [("a c",)] * 5 + [("d e",)] * 21, "ngram string")
    queries = [(["a", "c"], True)] * 8 + [(["a", "c", "a", "c"], False), (["x"], False), ([], True)]
    counts = L.count_both(corpus, spark.createDataFrame(queries, "tokens array<string>, train boolean"), 3)
    assert {tuple(r) for r in counts.collect()} == {
        ("a b", 24, 0, 0), ("a c", 5, 10, 8), ("d e", 21, 0, 0), ("c a", 0, 1, 0), ("a c a", 0, 1, 0), ("c a c", 0, 1, 0),
    }
    candidates = L.M.split_phrase(counts)
    weights = [0, 1, 2, 5]

    def hits(trials, k):
        table = spark.createDataFrame(trials, "context string, word string, times long")
        return L.hits_by_weight(candidates, table, weights, 20, k)

    # "a c" counts 5, 13, 21 and 45 by weight: frequent from 2 on, before "a b" only at 5.
    assert {tuple(r) for r in hits([("a", "c", 3), ("d", "e", 1)], 5).collect()} == {(0, 1), (1, 1), (2, 4), (5, 4)}
    assert L.best_weight(hits([("a", "c", 3)], 5), weights) == 2
    assert L.best_weight(hits([("a", "c", 3)], 1), weights) == 5
    assert L.best_weight(hits([("a", "z", 3)], 5), weights) == 0
    assert {tuple(r) for r in L.weighted_model(candidates, 2, 20, 1).collect()} == {("a", "c", 25, 5, 10, 2), ("d", "e", 21, 21, 0, 2)}
