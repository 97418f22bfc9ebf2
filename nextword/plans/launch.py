"""Command-line launcher: corpus to library files and model table in one Spark job.

    spark-submit nextword/plans/launch.py INPUT OUTPUT_DIR N THRESHOLD K [--jdbc-url URL]

INPUT is a folder of text files (one record per '.'-ended sentence) or a Parquet
table with a ``text`` column. The library is written to OUTPUT_DIR as
``ngram<TAB>count`` lines (the job fails if the folder exists) and the top-K
model is appended to SQL table ``language_model``: over JDBC when a URL is
given, otherwise in the session catalog.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.operators import model as M
from nextword.plans import pipeline as P
from nextword.sources.files import read_library, write_library
from nextword.sources.sql import write_catalog_table, write_model_jdbc
from nextword.sources.storage import stored


def read_corpus(spark: SparkSession, path: str, delimiter: str = ".") -> DataFrame:
    """A corpus as a ``text`` column: Parquet tables as they are, text files per record."""
    if path.rstrip("/").endswith(".parquet"):
        return P.spread(spark.read.parquet(path).select("text"))
    return P.spread(spark.read.text(path, lineSep=delimiter).select(F.col("value").alias("text")))


def run_suggestions_job(
    spark: SparkSession,
    corpus: DataFrame,
    output_dir: str,
    max_n: int = 5,
    threshold: int = 20,
    k: int = 5,
    table: str = "language_model",
    jdbc_url: str | None = None,
    jdbc_properties: dict | None = None,
) -> DataFrame:
    """Count the n-grams of ``corpus`` (a ``text`` column), write the library,
    build the model from it and append the model rows to the SQL table.

    The written library is the lineage cut between the two stages: the model is
    built from the library files, so a lost executor never recomputes the
    corpus scan for the second stage. Returns the appended model rows.
    """
    library = P.build_library(corpus, max_n=max_n)
    write_library(library, output_dir)
    # Stored once: the rows returned are those appended, without earlier runs' rows in the table.
    model = stored(M.build_model(read_library(spark, output_dir), threshold, k), "model")
    if jdbc_url:
        write_model_jdbc(model, jdbc_url, table, jdbc_properties)
    else:
        write_catalog_table(model, table, mode="append")
    return model


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input")
    parser.add_argument("output_dir")
    parser.add_argument("max_n", type=int)
    parser.add_argument("threshold", type=int)
    parser.add_argument("k", type=int)
    parser.add_argument("--table", default="language_model")
    parser.add_argument("--jdbc-url")
    parser.add_argument("--jdbc-user")
    parser.add_argument("--jdbc-password")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("nextword-suggestions").getOrCreate()
    props = {}
    if args.jdbc_user:
        props["user"] = args.jdbc_user
    if args.jdbc_password:
        props["password"] = args.jdbc_password
    run_suggestions_job(
        spark, read_corpus(spark, args.input), args.output_dir, args.max_n, args.threshold, args.k, args.table, args.jdbc_url, props
    )


if __name__ == "__main__":
    main()
