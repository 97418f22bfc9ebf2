"""How document filters overlap: what each one removes in every order of application.

Each document gets a mask of the filters it fails. Masks are counted per part of the
table, and since every figure of the audit is a sum over masks, all orders follow from
these few counts without looking at documents again.

Filter ``E`` (a copy of an earlier document) needs the whole table. A counting Bloom
sketch of all texts comes first: a text with a counter that nothing else has hit is
unique for certain. Only the others, mostly real copies, are shuffled by their full text
to find the smallest identifier that has it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.llm.shared import settle, text_or_empty
from nextword.sources.tables import read_table

FILTERS = "ABCDE"
_SHORT, _REPETITIVE, _CAPITALS, _SYMBOLS, _COPY = (1 << at for at in range(len(FILTERS)))
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_ODD = re.compile(rb"[#$%&*|]")

# Counters per text, and counters that each text hits.
COUNTERS, HITS = 8, 3
# The sketch is sent to all workers as one bit per counter: 16 MB at most. Tables of more
# than 16 million texts fill it more densely; then more unique texts are compared in full.
MOST_COUNTERS = 1 << 27
BLOCK = 1 << 20


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Filters A to D for each text."""
    for batch in batches:
        masks = []
        for body, chars in zip(batch.column("text").cast(pa.binary()), pc.utf8_length(batch.column("text")).to_pylist()):
            body = body.as_py()
            words = body.split()
            short = len(words) < 200
            repetitive = 100 * len(set(words)) < 50 * len(words)
            shouting = 100 * (len(body) - len(body.translate(None, _UPPER))) > 2 * chars
            odd = _ODD.search(body) is not None
            masks.append(short * _SHORT | repetitive * _REPETITIVE | shouting * _CAPITALS | odd * _SYMBOLS)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("part"), batch.column("text_hash"), pa.array(masks, pa.int32())], ["doc_id", "part", "text_hash", "mask"]
        )


def _counters(text_hash: np.ndarray, counters: int) -> np.ndarray:
    """The counters that each text hits, one row per text."""
    values = text_hash.astype(np.int64).view(np.uint64)[:, None] + np.arange(1, HITS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((values ^ (values >> np.uint64(29))) % np.uint64(counters)).astype(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch], counters: int) -> Iterator[pa.RecordBatch]:
    """A batch's sketch as hit counters, split by block; a second hit is all that matters."""
    for batch in batches:
        hit, times = np.unique(_counters(batch.column("text_hash").to_numpy(), counters), return_counts=True)
        edges = np.flatnonzero(np.diff(hit // BLOCK)) + 1
        parts = [part for part in zip(np.split(hit, edges), np.split(times, edges)) if len(part[0])]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([int(slots[0] // BLOCK) for slots, _ in parts], pa.int32()),
                pa.array([(slots % BLOCK).astype(np.int32) for slots, _ in parts], pa.list_(pa.int32())),
                pa.array([np.packbits(count > 1).tobytes() for _, count in parts], pa.binary()),
            ],
            ["block", "hit", "again"],
        )


def _merge(block: tuple, sketches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One block of the merged sketch: a bit for each counter hit more than once."""
    seen, again = np.zeros(BLOCK, bool), np.zeros(BLOCK, bool)
    for batch in sketches:
        for hit, more in zip(batch.column("hit"), batch.column("again")):
            hit = hit.values.to_numpy()
            again[hit] |= seen[hit] | np.unpackbits(np.frombuffer(more.as_py(), np.uint8), count=len(hit)).astype(bool)
            seen[hit] = True
    yield pa.RecordBatch.from_arrays([pa.array([block[0].as_py()], pa.int32()), pa.array([np.packbits(again).tobytes()], pa.binary())], ["block", "bits"])


def possible_copies(hashes: DataFrame) -> Column:
    """A condition on ``text_hash``, false only for texts that occur once in ``hashes``."""
    spark, rows = hashes.sparkSession, hashes.count()
    counters = min(-(-max(rows, 1) * COUNTERS // BLOCK) * BLOCK, MOST_COUNTERS)
    parts = hashes.select("text_hash").mapInArrow(lambda batches: _sketch(batches, counters), "block int, hit array<int>, again binary")
    merged = parts.groupBy("block").applyInArrow(_merge, "block int, bits binary").collect()
    bits = np.zeros(counters // 8, np.uint8)
    for row in merged:
        bits[row["block"] * BLOCK // 8 :][: BLOCK // 8] = np.frombuffer(row["bits"], np.uint8)
    sent = spark.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def possible(text_hash: pd.Series) -> pd.Series:
        hit = _counters(text_hash.to_numpy(), counters)
        return pd.Series(((sent.value[hit >> 3] >> (7 - (hit & 7)).astype(np.uint8)) & 1).all(axis=1))

    return possible("text_hash")


def judge_documents(docs: DataFrame, part_col: str = "source") -> DataFrame:
    """Which filters each document fails, as bits of ``mask`` in the order of ``FILTERS``.

    Returns ``doc_id, part, mask``, one row per input row. The filters: A, under 200
    words; B, fewer than half of the words distinct; C, over 2 % of the characters are
    A-Z; D, one of ``#$%&*|``; E, the same text as a document with a smaller identifier.
    Words are runs of anything but ASCII white space.

    A null text counts as empty, a null part as an empty string. A row without an
    identifier is no earlier document and has none. Rows that share identifier and text
    are no copies of each other. An empty table gives no rows; other columns are ignored.
    """
    text = text_or_empty("text")
    texts = docs.select("doc_id", F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    judged = settle(texts.mapInArrow(_judge, f"doc_id {id_type}, part string, text_hash long, mask int"))

    repeats = texts.where(possible_copies(judged)).select("doc_id", "text_hash", "text")
    spread = repeats.groupBy("text_hash", "text").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    # Stored, so that the join can split a text with very many copies over tasks.
    first = settle(spread.where("first_id < last_id").drop("last_id"))
    copies = repeats.join(first, ["text_hash", "text"]).where("doc_id > first_id").select("doc_id", "text_hash").distinct()
    return judged.join(copies.withColumn("copy", F.lit(_COPY)), ["doc_id", "text_hash"], "left").select(
        "doc_id", "part", F.col("mask").bitwiseOR(F.coalesce("copy", F.lit(0))).alias("mask")
    )


def audit_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every filter does at every place of every order, from counts of masks.

    ``counts`` has ``part, mask, docs, good, toxic``, one row per part and mask. Returns
    one row per part, order and step; see ``audit_filters``.
    """
    bits = {name: 1 << at for at, name in enumerate(filters)}
    # What a filter removes depends on which filters ran before, not on their order.
    places = {
        (bits[name], sum(bits[other] for other in order[:at])): factorial(at) * factorial(len(filters) - 1 - at)
        for order in permutations(filters) for at, name in enumerate(order)
    }
    place = F.array(*[F.struct(F.lit(own).alias("own"), F.lit(before).alias("before"), F.lit(orders).alias("orders")) for (own, before), orders in places.items()])
    cases = counts.select("*", F.inline(place))
    fails, gone = F.col("mask").bitwiseAND(F.col("own")) > 0, F.col("mask").bitwiseAND(F.col("before")) > 0
    total = lambda condition, column="docs": F.sum(F.when(condition, F.col(column)).otherwise(0)).cast("long")
    effects = cases.groupBy("part", "own", "before", "orders").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("mask") == F.col("own")).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"), total(fails & ~gone, "toxic").alias("toxic_lost"),
    )
    shares = effects.groupBy("part", "own").agg(F.sum(F.col("removed") * F.col("orders")).cast("long").alias("shapley"))
    steps = counts.sparkSession.createDataFrame(
        [("".join(order), at + 1, bits[name], sum(bits[other] for other in order[:at])) for order in permutations(filters) for at, name in enumerate(order)],
        "filter_order string, step int, own int, before int",
    )
    # One row per order and step: 600 for five filters.
    return effects.join(shares, ["part", "own"]).join(F.broadcast(steps), ["own", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def audit_filters(docs: DataFrame, labels: DataFrame, part_col: str = "source") -> DataFrame:
    """Audit the filters of ``judge_documents`` for each part of a table and each order.

    Returns ``part, filter_order, step`` and document counts: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (its filter fails them, but they were gone),
    ``unique_fails`` (they fail no other filter), ``good_lost`` and ``toxic_lost``
    (removed ones labelled of quality 1, or toxic), and ``shapley``, what the filter
    removes summed over all orders. An empty table gives no rows. A document is good or
    toxic if any label row with its identifier says so.
    """
    is_one = lambda column: F.max(F.coalesce((F.col(column) == 1).cast("int"), F.lit(0)))
    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(is_one("quality").alias("good"), is_one("toxic").alias("toxic"))
    counts = judge_documents(docs, part_col).join(known, "doc_id", "left").groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("docs"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")
    )
    return audit_orders(settle(counts))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filters' audit for every source of the documents."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text", "source")
    return audit_filters(docs, read_table(spark, tables_dir, "labels", "doc_id", "quality", "toxic"))
