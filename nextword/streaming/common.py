"""Shared pieces of the streaming jobs: sources, event time, finite runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def read_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming read of the Parquet files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_stream_path(tables_dir: str, name: str) -> str:
    """A streaming source path matching the files of table ``name`` in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def as_instant(ntz: str) -> Column:
    """A wall-clock timestamp without time zone as the UTC instant Spark's event time needs.

    Exact and independent of the session time zone.
    """
    return F.expr(f"timestamp_micros(timestampdiff(MICROSECOND, {EPOCH_NTZ}, {ntz}))")


def as_wall_time(instant: Column | str) -> Column:
    """Back from a UTC instant to a timestamp without time zone."""
    c = F.col(instant) if isinstance(instant, str) else instant
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.expr(EPOCH_NTZ))


def run_available(query) -> None:
    """Wait for a query started with ``availableNow`` and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
