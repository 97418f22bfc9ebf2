"""Readers for the Parquet tables a deployment keeps in one folder.

Only the columns a job names are selected, so the scan reads just those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, optionally projecting ``columns``."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df
