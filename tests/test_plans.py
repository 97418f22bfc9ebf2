"""The physical plans Spark picks for the main jobs: limits before shuffles, no Python
in the hot path, no nested-loop joins, only the needed columns read."""

import pytest

from pyspark.sql import functions as F

from nextword.operators import ngrams as G
from nextword.plans import common, lookup_jobs, model_jobs, pipeline
from oracle import plan_of


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.001")


def test_flagship_plan(spark, tables):
    plan = plan_of(model_jobs.documents_suggestions(spark, tables))
    assert "WindowGroupLimit" in plan
    assert "Partial" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "ReadSchema: struct<text:string>" in plan
    assert plan.count("Scan parquet") == 2, "one scan, named in the tree and in the details"
    assert "Join" not in plan


def test_one_row_group_is_spread_over_tasks(spark, tmp_path):
    spark.range(0, 4000, 1, 1).write.parquet(f"{tmp_path}/one")
    rows = pipeline.spread(spark.read.parquet(f"{tmp_path}/one")).groupBy(F.spark_partition_id()).count().collect()
    assert len(rows) == 8 and max(r["count"] for r in rows) < 1000


def test_frequent_library_without_bigrams(spark):
    docs = spark.createDataFrame([("a b c d.",)] * 3, "text string")
    found = pipeline.frequent_library(docs, min_n=3, threshold=3).collect()
    assert {(r.ngram, r["count"]) for r in found} == {("a b c", 3), ("b c d", 3), ("a b c d", 3)}


def test_current_corpus_limits_copies_before_the_shuffle(spark, tables):
    plan = plan_of(common.load_current_corpus(spark, tables))
    limits = [line for line in plan.splitlines() if "row_number(), 1, Partial" in line]
    assert limits, plan


def test_prefix_completion_is_an_equi_join(spark, tables):
    plan = plan_of(lookup_jobs.prefix_completions(spark, tables))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_lookups_read_only_needed_columns(spark, tables):
    plan = plan_of(lookup_jobs.next_word_for_inputs(spark, tables))
    assert "struct<event_id:bigint,action:string,typed:string>" in plan
    assert "PushedFilters: [In(action, [accept,keystroke]), IsNotNull(typed)]" in plan


def test_runs_are_cut_from_words_without_a_pattern(spark):
    texts = spark.createDataFrame([("a b c d", 1), (" b c", 2), ("a", 3), ("", 4), (None, 5)], "tokens_text string, k int")
    runs = G.longest_runs(texts, 2, 3, ("k",))
    assert sorted(tuple(r) for r in runs.collect()) == [(1, 1, "a b c"), (1, 2, "b c d"), (1, 3, "c d"), (2, 1, " b c"), (2, 2, "b c")]
    assert "regexp" not in plan_of(G.count_sorted_runs(texts))
