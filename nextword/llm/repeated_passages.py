"""Removing passages that occur more than once, by prefix-free parsing.

Texts are bytes. A start is a place where a string of ``length`` bytes begins, and the
question is which starts have their string somewhere else too.

1. Parsing. A rolling hash is taken at every place. A start's trigger is the place with
   the smallest hash among the next ``reach`` ones, so equal strings have equal triggers
   wherever they occur. Neighbouring starts with the same trigger form a phrase.
2. Dictionary. Phrases are counted by what they read: the text from their first start to
   the end of their last start's string. A phrase that occurs twice is repeated as a
   whole. One that occurs once can only hold repeated starts if the text after its trigger
   (its tail) occurs with another phrase as well; few phrases do.
3. Order. Starts of those few, taken once per dictionary entry, are ordered by the tail
   that the parse has after them and by the phrase's rest before it; equal neighbours are
   repeated. The order is one of fingerprints, as only equality matters.

Highly repetitive text thus costs little more than its dictionary. Texts lie in buckets
of bounded size. A key travels once per bucket, however often it occurs there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.llm.shared import text_or_empty
from nextword.sources.storage import fresh_location
from nextword.sources.tables import read_table

LENGTH = 400
BUCKET_BYTES = 4_000_000
# Bytes parsed at a time; longer texts are parsed in overlapping pieces.
PIECE_BYTES = 1 << 20
_STEP, _HIGH, _LOW = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)


def fingerprints(words: np.ndarray, at: np.ndarray, length: int, seed: int) -> np.ndarray:
    """64-bit hashes of the ``length`` bytes from each place; ``words`` are the 8 bytes from every place."""
    value = np.full(len(at), seed, np.uint64)
    for offset in [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]:
        value = (value ^ words[at + offset]) * _STEP
        value ^= value >> np.uint64(32)
    return value


def triggers(words: np.ndarray, reach: int) -> np.ndarray:
    """For every place, the first one with the smallest hash among it and the next ``reach`` places."""
    span = reach + 1
    keys = np.full(-(-len(words) // span) * span + span, np.iinfo(np.uint64).max)
    keys[: len(words)] = (words * _STEP) & _HIGH | np.arange(len(words), dtype=np.uint64)
    blocks = keys.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(back[: len(words)], ahead[reach : reach + len(words)]) & _LOW).astype(np.int64)


class Phrases:
    """The phrases of some pieces of text laid end to end.

    ``first`` and ``last`` are a phrase's starts, ``tail`` and ``text`` its fingerprints.
    No string crosses from one piece to the next.
    """

    def __init__(self, pieces: list[bytes], length: int, reach: int):
        self.length, data = length, b"".join(pieces)
        self.words = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))
        ends = np.cumsum([len(piece) for piece in pieces])
        starts = np.concatenate([np.arange(end - len(piece), end - length + 1) for end, piece in zip(ends, pieces)])
        trigger = triggers(self.words, reach)[starts]
        new = np.flatnonzero((np.diff(trigger) != 0) | (np.diff(starts) != 1)) + 1
        self.first, self.last = starts[np.r_[0, new]], starts[np.r_[new - 1, len(starts) - 1]]
        self.tail = fingerprints(self.words, trigger[np.r_[0, new]], length - reach, 1)
        size = (self.last - self.first).astype(np.uint64)
        self.text = fingerprints(self.words, self.first, length, 2) * _STEP ^ fingerprints(self.words, self.last, length, 3) + size

    def starts(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All starts of the chosen phrases: the phrase, the place and the fingerprint of the string there."""
        sizes = self.last[chosen] - self.first[chosen] + 1
        phrase = np.repeat(chosen, sizes)
        place = np.arange(len(phrase)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + self.first[phrase]
        return phrase, place, fingerprints(self.words, place, self.length, 4)


def pieces_of(bodies: Iterator[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Texts long enough to matter, as lists of ``(text number, offset, bytes)`` of about ``PIECE_BYTES``."""
    held, size = [], 0
    for number, body in enumerate(bodies):
        for offset in range(0, len(body) - length + 1, PIECE_BYTES):
            held.append((number, offset, body[offset : offset + PIECE_BYTES + length - 1]))
            size += len(held[-1][2])
            if size >= PIECE_BYTES:
                yield held
                held, size = [], 0
    if held:
        yield held


class Marks:
    """Pairs of fingerprints to look up."""

    def __init__(self, tails: pa.ChunkedArray, keys: pa.ChunkedArray):
        tails, keys = (column.to_numpy().view(np.uint64) for column in (tails, keys))
        self.order = np.lexsort((tails, keys))
        self.tails, self.keys = tails[self.order], keys[self.order]
        self.known = np.unique(tails)

    def find(self, tails: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """The row of each pair, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        # Equal keys with different tails are a chance in 2^64, but would lie side by side.
        while (wrong := (self.keys[at] == keys) & (self.tails[at] < tails) & (at < len(self.keys) - 1)).any():
            at = at + wrong
        return np.where((self.keys[at] == keys) & (self.tails[at] == tails), self.order[at], -1)


def _signed(*columns: np.ndarray) -> list[pa.Array]:
    return [pa.array(column.astype(np.uint64).view(np.int64)) for column in columns]


def _parse(batches: Iterator[pa.RecordBatch], length: int, reach: int) -> Iterator[pa.RecordBatch]:
    """Each bucket's phrases, and whether they occur once or more (2) there."""
    for batch in batches:
        buckets = batch.column("bucket").to_numpy()
        for pieces in pieces_of((body.as_py() for body in batch.column("body")), length):
            found = Phrases([body for _, _, body in pieces], length, reach)
            ends = np.cumsum([len(body) for _, _, body in pieces])
            bucket = buckets[[number for number, _, _ in pieces]][np.searchsorted(ends, found.first, "right")]
            order = np.lexsort((found.text, bucket))
            new = np.flatnonzero(np.r_[True, (np.diff(found.text[order]) != 0) | (np.diff(bucket[order]) != 0)])
            kept, copies = order[new], np.diff(np.r_[new, len(order)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[kept]), *_signed(found.tail[kept], found.text[kept], np.minimum(copies, 2))], ["bucket", "tail", "phrase", "copies"]
            )


def _list_starts(texts: pa.Table, listed: pa.Table, length: int, reach: int) -> pa.Table:
    """The starts of the dictionary entries that a bucket stands for, each entry once."""
    marks, copies = Marks(listed["tail"], listed["phrase"]), listed["copies"].to_numpy()
    done, out = np.zeros(len(listed), bool), []
    bodies = (body.as_py() for body in texts["body"]) if len(listed) else ()
    for pieces in pieces_of(bodies, length):
        found = Phrases([body for _, _, body in pieces], length, reach)
        entry = marks.find(found.tail, found.text)
        _, once = np.unique(entry, return_index=True)
        chosen = once[(entry[once] >= 0) & ~done[entry[once]]]
        done[entry[chosen]] = True
        phrase, _, key = found.starts(chosen)
        out.append(pa.table(_signed(found.tail[phrase], key, np.minimum(copies[entry[phrase]], 2)), ["tail", "start", "copies"]))
    rows = pa.concat_tables(out) if out else pa.table(_signed(*[np.empty(0)] * 3), ["tail", "start", "copies"])
    return rows.add_column(0, "bucket", pa.array(np.full(len(rows), texts["bucket"][0].as_py() if len(texts) else 0, np.int32)))


def _cut(texts: pa.Table, marks: pa.Table, length: int, reach: int) -> pa.Table:
    """The bucket's texts without repeated strings, and the spans cut out."""
    whole = marks["whole"]
    phrases, starts = (Marks(part["tail"], part["key"]) for part in (marks.filter(whole), marks.filter(pa.compute.invert(whole))))
    spans: list[list[list[int]]] = [[] for _ in range(len(texts))]
    for pieces in pieces_of((body.as_py() for body in texts["body"]) if len(marks) else (), length):
        found = Phrases([body for _, _, body in pieces], length, reach)
        repeated = phrases.find(found.tail, found.text) >= 0
        phrase, place, key = found.starts(np.flatnonzero(~repeated & np.isin(found.tail, starts.known)))
        single = place[starts.find(found.tail[phrase], key) >= 0]
        first, last = np.r_[found.first[repeated], single], np.r_[found.last[repeated], single]
        order, ends = np.argsort(first), np.cumsum([len(body) for _, _, body in pieces])
        for low, high in zip(first[order].tolist(), last[order].tolist()):
            at = int(np.searchsorted(ends, low, "right"))
            number, offset, body = pieces[at]
            shift = offset - int(ends[at]) + len(body)
            cut = spans[number]
            if cut and low + shift <= cut[-1][1]:
                cut[-1][1] = max(cut[-1][1], high + shift + length)
            else:
                cut.append([low + shift, high + shift + length])
    kept = []
    for body, cut in zip(texts["body"], spans):
        body, edges = body.as_py(), [0, *(edge for span in cut for edge in span)]
        kept.append(b"".join(body[low:high] for low, high in zip(edges[::2], [*edges[1::2], len(body)])) if cut else body)
    lengths = [[{"start": low, "length": high - low} for low, high in cut] for cut in spans]
    return pa.table(
        [texts["doc_id"].combine_chunks(), pa.array(kept, pa.binary()), pa.array(lengths, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))],
        ["doc_id", "kept", "removed"],
    )


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared directory and read back."""
    path = fresh_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, reach: int | None = None
) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere.

    Returns one row per input row: ``doc_id``, ``kept`` (the remaining UTF-8 bytes, which
    may begin or end inside a character) and ``removed`` (the spans cut out: ``start``
    and ``length`` in bytes, in order and not touching). Elsewhere means another row or
    another place of the same row; both may overlap. No occurrence stays, so of equal
    texts of ``length`` bytes or more nothing is left. Strings never cross rows.

    A null text counts as empty. Rows with the same or a null identifier are separate
    texts. An empty table gives no rows; other columns are ignored. ``length`` is at
    least 32; ``reach`` changes speed, not results.
    """
    reach = length // 5 if reach is None else reach
    text = text_or_empty(text_col)
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    # Rows alike in identifier and text share a bucket, so that a retry deals them as before.
    bucket = F.pmod(F.xxhash64(F.col(id_col), text), F.lit(total // BUCKET_BYTES + 1)).cast("int")
    texts = docs.select(bucket.alias("bucket"), F.col(id_col).alias("doc_id"), F.encode(text, "UTF-8").alias("body"))
    sizes = {"length": length, "reach": reach}

    phrases = texts.select("bucket", "body").mapInArrow(partial(_parse, **sizes), "bucket int, tail long, phrase long, copies long")
    tails = phrases.groupBy("tail").agg(F.sum("copies").alias("times")).where("times > 1").select("tail")
    met = _stored(phrases.join(tails, "tail"), "repeated-tails")
    dictionary = _stored(met.groupBy("tail", "phrase").agg(F.sum("copies").alias("copies"), F.min("bucket").alias("bucket")), "phrases")
    whole = met.select("bucket", "tail", "phrase").distinct().join(dictionary.where("copies > 1").select("tail", "phrase"), ["tail", "phrase"])

    # Only tails after several different phrases leave something to decide, if one of these occurs once.
    unsettled = dictionary.groupBy("tail").agg(F.count(F.lit(1)).alias("phrases"), F.min("copies").alias("least"))
    listed = dictionary.join(unsettled.where("phrases > 1 AND least = 1").select("tail"), "tail")
    starts = _stored(
        texts.select("bucket", "body").groupBy("bucket").cogroup(listed.groupBy("bucket"))
        .applyInArrow(lambda left, right: _list_starts(left, right, **sizes), "bucket int, tail long, start long, copies long"),
        "starts",
    )
    equal = starts.groupBy("tail", "start").agg(F.sum("copies").alias("times")).where("times > 1").select("tail", "start")
    single = starts.where("copies = 1").select("bucket", "tail", "start").distinct().join(equal, ["tail", "start"])

    marks = whole.select("bucket", F.lit(True).alias("whole"), "tail", F.col("phrase").alias("key")).unionByName(
        single.select("bucket", F.lit(False).alias("whole"), "tail", F.col("start").alias("key"))
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.groupBy("bucket").cogroup(marks.groupBy("bucket")).applyInArrow(
        lambda left, right: _cut(left, right, **sizes), f"doc_id {id_type}, kept binary, removed array<struct<start: long, length: long>>"
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that occur more than once, as sizes and a digest."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return cut.select(
        "doc_id", (F.octet_length("kept") + n_removed).alias("n_bytes"), n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
