"""What several corpus operators need: word pattern, lineage cuts and row-preserving filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextword.sources.storage import ensure_checkpoint_dir

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's shared checkpoint folder and cut its lineage.

    Later steps and retries after a lost executor read the stored rows, so values
    that depend on row order (such as generated row numbers) never change.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, WORD_GAP), "")


def id_key(column: str) -> Column:
    """An identifier as a never-null string, so that null identifiers match each other in joins."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("null"))


def keep_rows(docs: DataFrame, key: Column, kept: DataFrame) -> DataFrame:
    """One row of ``docs`` per ``key`` value listed in ``kept`` (one string column), columns unchanged.

    The row travels as one struct, so its column names cannot clash with the key.
    """
    (name,) = kept.columns
    packed = docs.select(key.alias("key"), F.struct("*").alias("row"))
    chosen = kept.select(F.col(name).alias("key"))
    return packed.join(chosen, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
