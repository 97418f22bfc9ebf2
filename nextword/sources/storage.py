"""Where jobs put what they write: a fresh folder under the session's shared directory.

On a cluster the shared directory is the one named by ``spark.checkpoint.dir``
(reliable storage every executor can reach). Without it the session's warehouse
directory is used. Every run writes into a new folder, so a job never replaces
or deletes anything it did not make itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared directory for job outputs and lineage cuts."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, under the shared directory."""
    return f"{shared_root(spark)}/nextword/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder and return it as read from there.

    Whatever uses the result several times then computes it only once, also after an
    executor is lost.
    """
    path = fresh_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared directory when it is not set yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/nextword/checkpoints")


def fresh_database(spark: SparkSession, name: str) -> str:
    """Create a new, empty catalog database under the shared directory; return its name."""
    db = f"{name}_{uuid.uuid4().hex[:12]}"
    location = f"{shared_root(spark)}/nextword/{db}.db"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{location}'")
    return db
