"""Estimates against exact counts computed by brute force from the same tables."""

from collections import Counter

import pytest

from nextword.plans import estimate_jobs as EJ
from nextword.plans import library_jobs as LJ


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def exact_library(spark, tables):
    return {r["ngram"]: r["count"] for r in LJ.ngram_library_job(spark, tables).collect()}


def test_approx_distinct_within_five_percent(spark, tables):
    exact = {r["n"]: r["distinct_ngrams"] for r in LJ.ngram_order_summary(spark, tables).collect()}
    est = {r["n"]: r["distinct_estimate"] for r in EJ.approx_distinct_ngrams(spark, tables).collect()}
    assert sorted(est) == [2, 3, 4, 5]
    for n, value in exact.items():
        assert abs(est[n] - value) <= 0.05 * value


def test_heavy_hitters_bounds(spark, tables, exact_library):
    total = sum(exact_library.values())
    got = {r["ngram"]: r["estimated_count"] for r in EJ.heavy_hitter_ngrams(spark, tables).collect()}
    for ngram, count in exact_library.items():
        if count >= 0.001 * total:
            assert ngram in got
    for ngram, est in got.items():
        assert exact_library[ngram] >= 0.0005 * total
        assert abs(est - exact_library[ngram]) <= 0.1 * exact_library[ngram]


def test_approx_fanout_bounds(spark, tables):
    exact = {r["starting_phrase"]: r["next_words"] for r in LJ.phrase_fanout(spark, tables).collect()}
    est = {r["starting_phrase"]: r["fanout_estimate"] for r in EJ.approx_phrase_fanout(spark, tables).collect()}
    assert set(est) == set(exact)
    for phrase, value in exact.items():
        if value >= 100:
            assert abs(est[phrase] - value) <= 0.05 * value
        else:
            assert abs(est[phrase] - value) <= 2


def test_sampled_counts_cover_frequent_ngrams(spark, tables, exact_library):
    got = {r["ngram"]: r["estimated_count"] for r in EJ.sampled_ngram_counts(spark, tables).collect()}
    frequent = [g for g, c in exact_library.items() if c >= 2000]
    good = [g for g in frequent if g in got and abs(got[g] - exact_library[g]) <= 0.25 * exact_library[g]]
    assert len(good) >= 0.99 * len(frequent)


def test_sample_changes_with_seed(spark, tables):
    a = Counter(r["ngram"] for r in EJ.sampled_ngram_counts(spark, tables, seed=1).collect())
    b = Counter(r["ngram"] for r in EJ.sampled_ngram_counts(spark, tables, seed=2).collect())
    assert a != b
