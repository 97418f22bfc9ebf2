"""Column expressions for sentence splitting, normalisation, tokenisation and n-grams.

Everything here returns a ``Column`` built from Spark's built-in functions, so the
work stays inside the JVM and whole-stage code generation; nothing calls back into
Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

# Characters treated as white space at the ends of a record: every code point up to
# and including U+0020 (tabs, line breaks, other control characters and the space).
EDGE_CONTROL_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# A token is a maximal run of ASCII lower-case letters.
TOKEN_PATTERN = "[a-z]+"
# Characters above U+FFFF occupy two UTF-16 units and count as two characters.
SUPPLEMENTARY_PATTERN = r"[\x{10000}-\x{10FFFF}]"

NGRAM_ROW = StructType(
    [
        StructField("start", IntegerType()),
        StructField("n", IntegerType()),
        StructField("ngram", StringType()),
    ]
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_control(c: Column | str) -> Column:
    """Remove leading and trailing characters with code point <= U+0020."""
    return F.regexp_replace(_col(c), EDGE_CONTROL_PATTERN, "")


def sentence_pieces(text: Column | str, delimiter: str = ".") -> Column:
    """Split ``text`` at every occurrence of ``delimiter``, keeping empty pieces.

    A text with k delimiters gives k + 1 pieces; a null text gives null.
    """
    return F.split(_col(text), _quote_regex(delimiter), -1)


def normalize(sentence: Column | str) -> Column:
    """Trim control edges, lowercase, and replace every non a-z character by a space.

    A character above U+FFFF becomes two spaces, as it spans two UTF-16 units.
    """
    lowered = F.lower(strip_control(sentence))
    doubled = F.regexp_replace(lowered, SUPPLEMENTARY_PATTERN, "  ")
    return F.regexp_replace(doubled, "[^a-z]", " ")


def tokens(text: Column | str) -> Column:
    """Maximal runs of ASCII a-z in the lowercased text; an empty list for null."""
    found = F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)
    return F.coalesce(found, F.array().cast(ArrayType(StringType())))


def token_string(text: Column | str) -> Column:
    """The tokens of ``text`` as one string, joined by single spaces ('' for none).

    Same tokens as ``tokens``, without building an array: every run of
    characters outside a-z of the lowercased text becomes one space.
    """
    return F.trim(F.regexp_replace(F.lower(_col(text)), "[^a-z]+", " "))


def ngram_strings_of_token_string(token_str: Column | str, min_n: int = 2, max_n: int = 5) -> Column:
    """All runs of min_n..max_n words of a single-spaced token string, as an array.

    Each order is one regular-expression pass: a zero-width match at the start of
    every word captures the next n words. This stays inside generated code,
    unlike higher-order array functions, and gives the same n-grams, order by
    order, as ``ngram_strings``.
    """
    s = _col(token_str)
    if max_n < min_n:
        return F.array().cast(ArrayType(StringType()))
    per_order = [
        F.regexp_extract_all(s, F.lit(r"(?<![a-z])(?=([a-z]+(?: [a-z]+){%d}))" % (n - 1)), 1)
        for n in range(min_n, max_n + 1)
    ]
    return F.concat(*per_order) if len(per_order) > 1 else per_order[0]


def reversed_words(words: Column | str) -> Column:
    """The words of a single-spaced string, last one first."""
    return F.array_join(F.reverse(F.split(_col(words), " ")), " ")


def ngram_structs_of_token_string(token_str: Column | str, min_n: int = 2, max_n: int = 5) -> Column:
    """Array of ``struct(start, n, ngram)`` of a single-spaced token string.

    The k-th match of the order-n pattern starts at the k-th word, so the match
    index is the start position; no higher-order function is needed.
    """
    s = _col(token_str)
    empty = F.array().cast(ArrayType(NGRAM_ROW))
    if max_n < min_n:
        return empty
    per_order = []
    for n in range(min_n, max_n + 1):
        found = F.regexp_extract_all(s, F.lit(r"(?<![a-z])(?=([a-z]+(?: [a-z]+){%d}))" % (n - 1)), 1)
        zipped = F.arrays_zip(
            F.sequence(F.lit(1), F.size(found)).alias("start"),
            F.array_repeat(F.lit(n), F.size(found)).alias("n"),
            found.alias("ngram"),
        ).cast(ArrayType(NGRAM_ROW))
        per_order.append(F.when(F.size(found) > 0, zipped).otherwise(empty))
    return F.concat(*per_order) if len(per_order) > 1 else per_order[0]


def pieces_keeping_leading_empty(normalized: Column | str) -> Column:
    """Split a normalized sentence at runs of spaces, dropping trailing empty pieces.

    A sentence that began with a non-letter keeps an empty first piece, which makes
    its first n-grams start with a space; this matches libraries written by the
    legacy line-record tokenizer.
    """
    return F.split(F.rtrim(_col(normalized)), " +", -1)


def string_keeping_leading_empty(normalized: Column | str) -> Column:
    """The pieces of ``pieces_keeping_leading_empty`` as one string, joined by single spaces."""
    return F.regexp_replace(F.rtrim(_col(normalized)), " +", " ")


def ngram_strings(tok: Column | str, min_n: int = 2, max_n: int = 5) -> Column:
    """Array of the n-gram strings of every run of min_n..max_n tokens."""
    t = _col(tok)
    size = F.size(t)
    empty = F.array().cast(ArrayType(StringType()))
    if max_n < min_n:
        return empty
    per_order = F.transform(
        F.sequence(F.lit(min_n), F.least(F.lit(max_n), size)),
        lambda n: F.transform(
            F.sequence(F.lit(1), size - n + 1),
            lambda s: F.array_join(F.slice(t, s, n), " "),
        ),
    )
    return F.when(size >= min_n, F.flatten(per_order)).otherwise(empty)


def ngram_occurrences(size: Column, min_n: int = 2, max_n: int = 5) -> Column:
    """Number of runs of min_n..max_n tokens in a list of ``size`` tokens, as a long.

    Sum over n of max(size - n + 1, 0), in closed form so no n-gram is built.
    """
    length = size.cast("long")
    top = F.least(F.lit(max_n).cast("long"), length)
    orders = top - min_n + 1
    # sum_{n=min_n}^{top} (length + 1 - n)
    total = orders * (length + 1) - (top * (top + 1) - (min_n - 1) * min_n) / 2
    return F.when((max_n >= min_n) & (top >= min_n), total.cast("long")).otherwise(F.lit(0).cast("long"))


def last_words(tok: Column | str, count: int) -> Column:
    """The last min(count, size) tokens joined by spaces; null for an empty list."""
    t = _col(tok)
    size = F.size(t)
    joined = F.array_join(F.slice(t, F.greatest(size - count + 1, F.lit(1)), count), " ")
    return F.when(size > 0, joined)


def language_tag(lang: Column | str) -> Column:
    """A language tag without surrounding white space, in lower case; ``unknown`` if null or empty."""
    return F.coalesce(F.nullif(F.lower(strip_control(lang)), F.lit("")), F.lit("unknown"))


def joined_or_null(tok: Column | str) -> Column:
    """All tokens joined by single spaces; null for an empty list."""
    t = _col(tok)
    return F.when(F.size(t) > 0, F.array_join(t, " "))


def last_word(phrase: Column | str) -> Column:
    """The word after the last space (the whole string when there is none)."""
    return F.substring_index(_col(phrase), " ", -1)


def all_but_last_word(phrase: Column | str) -> Column:
    """The words before the last space; empty when the string has no space."""
    p = _col(phrase)
    return F.when(F.instr(p, " ") > 0, F.regexp_replace(p, r" [^ ]*\z", "")).otherwise(F.lit(""))


def is_plain_phrase(phrase: Column | str) -> Column:
    """True when the string is lower-case a-z words joined by single spaces."""
    return _col(phrase).rlike("^[a-z]+( [a-z]+)*$")


def _quote_regex(literal: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in literal)
