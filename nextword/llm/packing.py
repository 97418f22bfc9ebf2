"""Packing tokenised documents into training sequences with a grouping genetic algorithm.

Documents become token identifiers plus an end mark; only those longer than a
sequence are cut. The pieces are dealt into blocks of bounded size. For each block
several islands breed packings on their own: a child takes whole well-filled
sequences from one parent, keeps those of the other parent that share no document
with them, and places the displaced documents where they fit best. The elites then
migrate: each island's best packing also goes to the next island, and at last all
of a block's elites meet and the best packing stays. The emptiest sequence of every
block is then opened and packed again together with those of other blocks.
Breeding stops as soon as a block uses no more sequences than its tokens need.
"""

from __future__ import annotations

import os
import sys
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import chain, islice
from random import Random
from types import ModuleType
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.llm.shared import settle
from nextword.sources.tables import read_table

SEQUENCE = 4096
END = 1
BLOCK_PIECES = 4096
ISLANDS = 3
GENERATIONS = 12
OPENED_BLOCKS = 64


class WordTokens:
    """Token identifiers of texts, tokenising each distinct word once.

    For tokenizers that lower-case texts, drop white space and keep runs of letters
    together. Holds the identifiers of about ``limit`` distinct words.
    """

    def __init__(self, path: str, limit: int = 2_000_000):
        from tokenizers import Tokenizer

        # Spark runs a worker per core: threads of the tokenizer would only compete with each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.limit = Tokenizer.from_file(path), limit
        self.model = self.tokenizer.model
        self.marks = {mark.encode(): self.tokenizer.encode(mark, add_special_tokens=False).ids for mark in ".,;:!?"}
        self.forget()

    def forget(self) -> None:
        # Looking a new word up gives it the next free number.
        self.numbers: defaultdict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.ends, self.pool = np.zeros(1, np.int64), np.zeros(0, np.uint32)
        self.known, self.used = 0, 0

    def tokenise(self, word: bytes) -> list[int]:
        """The identifiers of a word; ASCII letters need no normalising and go straight to the model.

        So do those in front of a mark, which is always a token of its own.
        """
        letters, mark = (word[:-1], word[-1:]) if word[-1:] in self.marks else (word, b"")
        if letters.isalpha():
            return [token.id for token in self.model.tokenize(letters.lower().decode())] + self.marks.get(mark, [])
        return self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids

    def learn(self) -> None:
        """Tokenise the words numbered since the last call."""
        new = list(islice(reversed(self.numbers), len(self.numbers) - self.known))[::-1]
        found = list(map(self.tokenise, new))
        ends = self.used + np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        if len(self.numbers) >= len(self.ends):
            self.ends = np.resize(self.ends, 2 * len(self.numbers) + 1)
        if ends[-1] > len(self.pool):
            self.pool = np.resize(self.pool, 2 * ends[-1])
        self.ends[self.known + 1 : len(self.numbers) + 1] = ends
        self.pool[self.used : ends[-1]] = np.fromiter(chain.from_iterable(found), np.uint32, ends[-1] - self.used)
        self.known, self.used = len(self.numbers), int(ends[-1])

    def encode(self, text: str) -> np.ndarray:
        """The identifiers of the text followed by the end mark."""
        words = text.encode("utf-8", "replace").split()
        if self.known > self.limit:
            self.forget()
        at = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        if len(self.numbers) > self.known:
            self.learn()
        starts = self.ends[at]
        sizes = self.ends[at + 1] - starts
        placed = np.cumsum(sizes)
        total = int(placed[-1]) if len(words) else 0
        ids = np.full(total + 1, END, "<u4")
        ids[:total] = self.pool[np.arange(total) + np.repeat(starts - placed + sizes, sizes)]
        return ids


def _word_tokens(path: str) -> WordTokens:
    """The worker process's tokenizer for ``path``: words learned in one task serve the next ones.

    Functions sent with a job get new globals in every task; a module lasts as long
    as the process.
    """
    kept = vars(sys.modules.setdefault("nextword_word_tokens", ModuleType("nextword_word_tokens")))
    return kept.get(path) or kept.setdefault(path, WordTokens(path))


def _pieces(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    tokens = _word_tokens(path)
    for batch in batches:
        rows = []
        for at, text in enumerate(batch.column(1)):
            ids = tokens.encode(text.as_py() or "")
            for piece, start in enumerate(range(0, len(ids), SEQUENCE)):
                part = ids[start : start + SEQUENCE]
                rows.append((at, piece, start, len(part), crc32(part.tobytes())))
        at, piece, start, length, crc = zip(*rows, strict=True) if rows else [()] * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(at, pa.int64())), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))],
            ["doc_id", "piece", "start", "length", "ids_crc32"],
        )


def best_fit(items: list[int], lengths: list[int], bins: list[list[int]]) -> list[list[int]]:
    """Add each item, in the order given, to the fullest bin with room for it, or to a new one."""
    bins = [list(b) for b in bins]
    room = sorted((SEQUENCE - sum(lengths[i] for i in b), at) for at, b in enumerate(bins))
    for item in items:
        found = bisect_left(room, (lengths[item], -1))
        if found == len(room):
            bins.append([item])
            insort(room, (SEQUENCE - lengths[item], len(bins) - 1))
        else:
            free, at = room.pop(found)
            bins[at].append(item)
            insort(room, (free - lengths[item], at))
    return bins


def cross(giver: list[list[int]], taker: list[list[int]], lengths: list[int], random: Random) -> list[list[int]]:
    """A child with well-filled bins of ``giver``, the bins of ``taker`` that don't overlap them, and the rest refitted."""
    filled = sorted(giver, key=lambda b: (-sum(lengths[i] for i in b), b[0]))
    taken = [b for b in filled[: max(1, len(filled) * 3 // 4)] if random.random() < 0.7]
    inside = {i for b in taken for i in b}
    kept, displaced = [], []
    for b in taker:
        if inside.isdisjoint(b):
            kept.append(b)
        else:
            displaced += [i for i in b if i not in inside]
    return best_fit(sorted(displaced, key=lambda i: (-lengths[i], i)), lengths, taken + kept)


def breed(lengths: list[int], plans: list[list[list[int]]], seed: int) -> list[list[int]]:
    """The best packing found from ``plans``, or from best-fit packings of shuffled orders if there are none."""
    random, needed = Random(seed), -(-sum(lengths) // SEQUENCE)

    def cost(plan):
        return len(plan), -sum(sum(lengths[i] for i in b) ** 2 for b in plan)

    population = sorted(plans, key=cost)
    noise = 0.0
    while len(population) < 4 and (not population or len(population[0]) > needed):
        order = sorted(range(len(lengths)), key=lambda i: (-lengths[i] * (1 + noise * random.random()), i))
        population = sorted([*population, best_fit(order, lengths, [])], key=cost)
        noise += 0.1
    for _ in range(GENERATIONS):
        if len(population[0]) <= needed:
            break
        giver, taker = random.sample(population, 2)
        population = sorted([*population, cross(giver, taker, lengths, random)], key=cost)[:6]
    return population[0]


def _evolve(rows: pd.DataFrame) -> pd.DataFrame:
    """One island's turn: rows hold each piece once per packing it arrives with (``origin``, ``bin``)."""
    rows = rows.sort_values(["origin", "row"], ignore_index=True)
    first = rows[rows["origin"] == rows["origin"].iloc[0]]
    lengths, plans = first["length"].to_list(), []
    if first["bin"].iloc[0] >= 0:
        for _, plan in rows.groupby("origin"):
            order = np.argsort(plan["bin"].to_numpy(), kind="stable")
            cuts = np.flatnonzero(np.diff(plan["bin"].to_numpy()[order])) + 1
            plans.append([b.tolist() for b in np.split(order, cuts)])
    island = int(rows["island"].iloc[0])
    best = breed(lengths, plans, island + 1)
    number, offset = np.empty(len(first), np.int64), np.empty(len(first), np.int64)
    for at, b in enumerate(best):
        sizes = [lengths[i] for i in b]
        number[b], offset[b] = at, np.cumsum([0, *sizes[:-1]])
    return first.assign(origin=island, bin=number, offset=offset)


_STATE = "block long, island int, origin int, row long, length long, bin long, offset long"


def _pack(items: DataFrame) -> DataFrame:
    """Pack each block's pieces (``block, row, length``): adds ``bin`` within the block and ``offset``."""

    def turn(state: DataFrame) -> DataFrame:
        return state.groupBy("block", "island").applyInPandas(_evolve, _STATE)

    islands = F.explode(F.array(*map(F.lit, range(ISLANDS))))
    none = F.lit(-1).cast("long")
    bred = turn(items.select("block", islands.alias("island"), F.lit(0).alias("origin"), "row", "length", none.alias("bin"), none.alias("offset")))
    onward = F.explode(F.array("island", F.pmod(F.col("island") + 1, F.lit(ISLANDS))))
    moved = turn(bred.select("block", onward.alias("island"), "origin", "row", "length", "bin", "offset"))
    return settle(turn(moved.withColumn("island", F.lit(0))).drop("island", "origin"))


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens; one row per piece.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    ``tokenizer`` is the path of a tokenizers file that drops white space; executors
    read it. A null text counts as empty and is its end mark alone. Repeated rows are
    packed once each, a null identifier is kept. An empty table gives no rows; other
    columns are ignored.
    """
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    pieces = settle(
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
        .mapInArrow(partial(_pieces, path=tokenizer), f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")
        .withColumn("row", F.monotonically_increasing_id())
    )
    short = pieces.where(F.col("length") < SEQUENCE).select("row", "length")
    blocks = -(-short.count() // BLOCK_PIECES) or 1
    packed = _pack(short.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks))))
    done = []
    while blocks > 1:
        # Open the emptiest sequence of each block and pack those of many blocks together.
        fills = packed.groupBy("block", "bin").agg(F.sum("length").alias("fill"))
        emptiest = fills.groupBy("block").agg(F.min(F.struct("fill", "bin"))["bin"].alias("bin")).withColumn("open", F.lit(True))
        marked = packed.join(emptiest, ["block", "bin"], "left")
        done.append(_numbered(marked.where("open IS NULL"), len(done)))
        packed = _pack(marked.where("open").select(F.floor(F.col("block") / OPENED_BLOCKS).alias("block"), "row", "length"))
        blocks = -(-blocks // OPENED_BLOCKS)
    placed = _numbered(packed, len(done))
    for more in done:
        placed = placed.unionByName(more)
    whole = pieces.where(F.col("length") == SEQUENCE).select("row", (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return pieces.join(placed.unionByName(whole), "row").select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def _numbered(packed: DataFrame, level: int) -> DataFrame:
    """Sequence numbers that differ between levels, blocks and bins (a block has at most 4096 * 64 bins)."""
    number = (F.col("block") * 2**18 + F.col("bin")) * 8 + level
    return packed.select("row", number.alias("sequence_id"), "offset")


def default_tokenizer() -> str:
    """The word tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return pack_documents(read_table(spark, tables_dir, "documents", "doc_id", "text"), default_tokenizer())
