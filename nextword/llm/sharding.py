"""Sharding by longest-processing-time scheduling: large groups first, each to the lightest shard.

Documents with equal texts form a group that stays in one shard. Groups of equal size are
interchangeable, so the schedule is made for runs of them: how many of a run's groups each
shard takes follows from the loads before the run. The driver sees one entry per distinct
group size, of which ``t`` bytes hold at most the square root of ``2 t``; groups are
numbered within their run by the cluster and take the shard of their number.
"""

from __future__ import annotations

from heapq import heapify, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextword.llm.shared import id_key, settle, text_or_empty
from nextword.sources.tables import read_table

SHARDS = 16
# Rows that are numbered together go to this many tasks.
CHUNKS = 256


def schedule(runs: list[tuple[int, int]], shards: int) -> np.ndarray:
    """Place runs of ``(size, groups)``, largest size first, each group in the shard with the least so far.

    Returns for every run how many groups the shards up to each one take together.
    """
    loads, taken = np.zeros(shards, np.int64), np.zeros((len(runs), shards), np.int64)
    for run, (size, groups) in enumerate(runs):
        if groups > shards:
            # Up to a common level every shard has taken all it can; the last groups go one by one.
            low, high = int(loads.min()), int(loads.min()) + size * groups
            while low < high:
                level = (low + high + 1) // 2
                low, high = (level, high) if np.maximum(-((loads - level) // size), 0).sum() <= groups else (low, level - 1)
            taken[run] = np.maximum(-((loads - low) // size), 0)
        heap = [(int(load), shard) for shard, load in enumerate(loads + taken[run] * size)]
        heapify(heap)
        for _ in range(groups - int(taken[run].sum())):
            least, shard = heap[0]
            heapreplace(heap, (least + size, shard))
            taken[run, shard] += 1
        loads += taken[run] * size
    return taken.cumsum(axis=1)


def _numbered(rows: DataFrame, by: str, within: list[Column | str], name: str) -> DataFrame:
    """Number the rows that share ``by`` from 0 without gaps, spread over tasks by ``chunk``."""
    counts = rows.groupBy(by, "chunk").agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy(by).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = settle(counts.select(by, "chunk", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start")))
    place = F.row_number().over(Window.partitionBy(by, "chunk").orderBy(*within)) - 1
    return rows.select("*", place.alias("place")).join(starts, [by, "chunk"]).withColumn(name, F.col("start") + F.col("place")).drop("chunk", "start", "place")


def shard_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS) -> DataFrame:
    """Deal documents into ``shards`` of nearly equal bytes; one row per input row.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``: ``size`` is
    the text's UTF-8 bytes plus 1, ``slot`` numbers a shard's rows from 0 without
    gaps, ``law`` is ``bytes`` and ``grown_shard`` null, as this schedule promises
    equal sizes and not stable places. A null text counts as empty. Repeated rows
    get a slot each. An empty table gives no rows; other columns are ignored.
    """
    text, spark = text_or_empty(text_col), docs.sparkSession
    rows = settle(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(text).cast("long") + 1).alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("group"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    chunk = lambda key: F.pmod(F.xxhash64(key, F.lit(1)), F.lit(CHUNKS)).alias("chunk")
    groups = settle(rows.groupBy("group").agg(F.sum("size").alias("bytes")).select("*", chunk("group")))
    runs = groups.groupBy("bytes").agg(F.count(F.lit(1)).alias("groups")).orderBy(F.desc("bytes")).toArrow()
    upto = schedule(list(zip(runs["bytes"].to_pylist(), runs["groups"].to_pylist())), shards)
    ends = pa.ListArray.from_arrays(np.arange(0, upto.size + 1, shards, dtype=np.int32), upto.ravel())
    places = spark.createDataFrame(pa.table([runs["bytes"].combine_chunks(), ends], ["bytes", "upto"]))

    shard = F.size(F.filter("upto", lambda end: end <= F.col("number"))).alias("shard")
    # Stored, so that the join can split a group with very many rows over tasks.
    placed = settle(_numbered(groups, "bytes", ["group"], "number").join(places, "bytes").select("group", shard))
    located = rows.join(placed, "group").select("doc_id", "size", "text_crc32", "row", "shard", chunk("row"))
    return _numbered(located, "shard", [id_key("doc_id"), "row"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and place in it."""
    return shard_documents(read_table(spark, tables_dir, "documents", "doc_id", "text"))
