"""Library text lines: ``ngram<TAB>count``, parsed, classified, merged and formatted.

Libraries travel between tools as plain text, one n-gram per line. Parsing
classifies every line so malformed ones can be set aside instead of failing a
whole job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextword.functions import text as T

# A count field: an optional sign followed by ASCII digits only.
COUNT_PATTERN = r"\A[+-]?[0-9]+\z"
# ASCII white space, the characters collapsed inside an n-gram field.
ASCII_SPACE_RUN = r"[ \t\n\x0B\f\r]+"


def parse_library_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Classify each line as ``ok``, ``skipped`` or ``bad_count`` and parse the ok ones.

    The line loses leading and trailing characters <= U+0020 and is split at
    tabs. Fewer than two fields: ``skipped``. Otherwise the second field must be
    an optional sign and digits that fit a BIGINT, else ``bad_count``; fields
    after the second are ignored. ``ngram`` is the first field with white-space
    runs collapsed to one space; ``ngram`` and ``count`` are null unless ``ok``.
    Other columns are kept.
    """
    others = [c for c in lines.columns if c != line_col]
    # Exploded from a list of one, the fields are found once per line, not at each use.
    found = F.array(F.split(T.strip_control(F.col(line_col)), "\t", -1))
    cut = lines.select(*others, F.explode(found).alias("_fields"))
    fields = F.col("_fields")
    raw_count = F.get(fields, 1)
    parsed_count = F.when(raw_count.rlike(COUNT_PATTERN), raw_count.try_cast("bigint"))
    status = (
        F.when(F.size(fields) < 2, F.lit("skipped"))
        .when(parsed_count.isNull(), F.lit("bad_count"))
        .otherwise(F.lit("ok"))
    )
    ok = F.col("status") == "ok"
    return cut.withColumn("status", status).select(
        *others,
        "status",
        F.when(ok, F.regexp_replace(F.get(fields, 0), ASCII_SPACE_RUN, " ")).alias("ngram"),
        F.when(ok, raw_count.try_cast("bigint")).alias("count"),
    )


def merge_library(parsed: DataFrame) -> DataFrame:
    """Sum the counts of equal n-grams across lines and files: (ngram, count, n_lines)."""
    return (
        parsed.where(F.col("status") == "ok")
        .groupBy("ngram")
        .agg(F.sum("count").cast("long").alias("count"), F.count(F.lit(1)).alias("n_lines"))
    )


def format_library_lines(library: DataFrame) -> DataFrame:
    """One ``ngram<TAB>count`` line per library row, in a column named ``line``."""
    return library.select(F.concat(F.col("ngram"), F.lit("\t"), F.col("count").cast("string")).alias("line"))


def line_candidates(parsed: DataFrame) -> DataFrame:
    """Each ok line as one model candidate (starting_phrase, following_word, count).

    The n-gram's words are split at spaces; the last is the following word and
    the others, joined by single spaces, the phrase (empty for one word). Lines
    are not re-summed, so a pair can appear more than once.
    """
    words = F.split(F.trim(F.col("ngram")), " ")
    return parsed.where(F.col("status") == "ok").select(
        F.array_join(F.slice(words, 1, F.size(words) - 1), " ").alias("starting_phrase"),
        F.element_at(words, -1).alias("following_word"),
        "count",
    )
