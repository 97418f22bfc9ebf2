"""Exact deduplication of texts by merging sorted digest runs up a tree.

Every document is reduced to a digest of its text without white space. Rows are
dealt into runs; each run keeps one entry per digest, and the runs are merged
``fan_in`` at a time until one is left. At every level an entry holds the best
document seen so far and the number of copies, so a text copied into a third of
all rows is never gathered in one task: each level passes on at most one entry
per digest and run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.llm.shared import id_key, keep_rows, settle, text_or_empty
from nextword.sources.tables import read_table

_SPACES = " \t\n\x0b\x0c\r"


def normalised(text):
    """The text without ASCII white space."""
    for space in _SPACES:
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def find_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run_rows: int = 50_000, fan_in: int = 8
) -> DataFrame:
    """Group documents with the same text up to white space; one row per input row.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256, n_chars``. The longest
    original text of a group stays, then the smallest identifier; among repeated
    rows exactly one stays. A null text counts as empty, and all texts without
    visible characters are copies of each other. A null identifier loses ties
    and is reported as null. An empty table gives no rows; other columns are
    ignored.

    Two texts share a group only if their SHA-256 digests and an independent
    64-bit hash agree, which every merge compares.
    """
    text = text_or_empty(text_col)
    bare = normalised(text)
    rows = settle(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.char_length(text).alias("n_chars"),
            F.unhex(F.sha2(bare, 256)).alias("digest"),
            F.xxhash64(bare).alias("proof"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    # Runs of about equal size, so that a text copied into a third of all rows is spread at any size.
    runs = max(64, -(-rows.count() // run_rows))
    rows = rows.withColumn("run", F.pmod(F.xxhash64("row"), F.lit(runs)))

    best = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id"), F.col("row"))
    first = rows.groupBy("run", "digest", "proof").agg(F.min(best).alias("best"), F.count(F.lit(1)).alias("copies"))
    merged, left = first, runs
    while left > 1:
        merged = merged.groupBy(F.floor(F.col("run") / fan_in).alias("run"), "digest", "proof").agg(
            F.min("best").alias("best"), F.sum("copies").alias("copies")
        )
        left = -(-left // fan_in)

    # Back down: the winner reaches each run once per digest, then the run's own rows.
    winners = merged.select(
        "digest", "proof", "copies", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row")
    )
    per_run = first.select("run", "digest", "proof").join(winners, ["digest", "proof"])
    return rows.join(per_run, ["run", "digest", "proof"]).select(
        "doc_id",
        "keep_id",
        F.col("copies").alias("group_size"),
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "n_chars",
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``find_copies`` keeps, with all their columns."""

    def key(identifier, digest, n_chars):
        return F.concat_ws("/", id_key(identifier), digest, n_chars.cast("string"))

    kept, text = find_copies(docs, id_col, text_col).where("kept"), text_or_empty(text_col)
    chosen = kept.select(key("doc_id", F.col("text_sha256"), F.col("n_chars")).alias("key"))
    return keep_rows(docs, key(id_col, F.sha2(normalised(text), 256), F.char_length(text)), chosen)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return find_copies(read_table(spark, tables_dir, "documents", "doc_id", "text"))
