"""What jobs leave behind: files that keep texts as they are, tables that survive a second run."""

import re
from nextword.plans import library_jobs, model_jobs, served_jobs
from nextword.sources.storage import fresh_database
from oracle import plan_of


def test_second_merge_into_a_database_replaces_the_first(spark, data_root):
    database = fresh_database(spark, "merged_twice")
    first = served_jobs.upsert_served_model(spark, str(data_root / "sf0.001"), database).count()
    assert served_jobs.upsert_served_model(spark, str(data_root / "sf0.001"), database).count() == first > 0


def test_served_rows_are_read_partition_by_partition(spark, data_root):
    database = fresh_database(spark, "served_parts")
    got = served_jobs.read_served_model(spark, str(data_root / "odd"), database)
    source = served_jobs.served_table(spark, str(data_root / "odd"))
    versions = source.select("model_version").distinct().count()
    assert len(spark.sql(f"SHOW PARTITIONS {database}.served_model").collect()) == versions > 1
    assert len(re.findall(r"PartitionFilters: \[[^\n]*model_version#", plan_of(got))) == versions
    assert got.exceptAll(source).isEmpty() and source.exceptAll(got).isEmpty()


def test_served_table_gets_fresh_counts(spark, data_root):
    database = fresh_database(spark, "rescored")
    for _ in range(2):
        fresh = served_jobs.served_probability_update(spark, str(data_root / "odd"), database)
    served = served_jobs.served_table(spark, str(data_root / "odd"))
    table = spark.table(f"{database}.served_model")
    keys = ["starting_phrase", "following_word", "model_version", "loaded_at"]
    assert table.select(*keys).exceptAll(served.select(*keys)).isEmpty() and table.count() == served.count()
    known = {(r.starting_phrase, r.following_word): (r.corpus_count, r.probability) for r in fresh.collect()}
    assert {(r.starting_phrase, r.following_word): (r["count"], r.probability) for r in table.collect()} == known


def test_second_build_returns_its_own_rows(spark, data_root):
    database = fresh_database(spark, "built_twice")
    first = model_jobs.build_suggestions(spark, str(data_root / "odd"), database=database).count()
    assert model_jobs.build_suggestions(spark, str(data_root / "odd"), database=database).count() == first > 0


def test_probabilities_count_the_corpus_once(spark, data_root):
    assert "corpus_docs" not in plan_of(model_jobs.probability_model(spark, str(data_root / "sf0.001")))


def test_lines_with_bad_counts_are_kept_as_they_were(spark, data_root):
    database, tables = fresh_database(spark, "bad_lines"), str(data_root / "odd")
    parsed = library_jobs.parse_library_lines(spark, tables, f"{database}.bad_lines").where("status = 'bad_count'")
    lines = spark.read.parquet(f"{tables}/ngram_lines.parquet").join(parsed.select("file", "line_no"), ["file", "line_no"]).select("file", "line_no", "line")
    kept = spark.table(f"{database}.bad_lines")
    model_jobs.language_model_job(spark, tables, database=database)
    for table in (kept, spark.table(f"{database}.bad_count_lines")):
        assert table.exceptAll(lines.distinct()).isEmpty() and table.count() == parsed.count() > 0


def test_second_load_returns_its_own_rows(spark, data_root):
    database = fresh_database(spark, "loaded_twice")
    first = model_jobs.language_model_job(spark, str(data_root / "sf0.001"), database=database).count()
    assert model_jobs.language_model_job(spark, str(data_root / "sf0.001"), database=database).count() == first > 0
    assert spark.table(f"{database}.language_model").count() == 2 * first
