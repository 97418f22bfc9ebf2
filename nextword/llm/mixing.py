"""Mixing sources to target weights by pivotal rounding of copy counts.

A source that should contribute ``r`` times its words gives every document
``floor(r)`` copies and a probability of one more. Pivotal rounding settles these
probabilities two at a time: words move from one document to the other until one
of them has probability 0 or 1, so the source's expected words never change. A
task settles up to ``GROUP_ROWS`` documents and passes on the one left open; the
open ones of many tasks meet in the next level of a tree, until one document per
source remains and goes to the nearer side. A source therefore misses its target by at
most half of a document, however many rows it has.
"""

from __future__ import annotations

from random import Random

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextword.llm.shared import id_key, settle, text_or_empty, words_of
from nextword.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_PERCENT = 150
MAX_REPEATS = 2
GROUP_ROWS = 4096


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, percent: int = TOTAL_PERCENT, most: int = MAX_REPEATS
) -> DataFrame:
    """Target words per source, from rows of ``source, size``: ``source, source_size, target``.

    Sources in code-point order, null last, take the weights in turn and share
    ``percent`` % of all words by them. No target exceeds ``most`` times the source's
    words; what is cut off is shared again among the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.get(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))))
    limited = sources.select("*", turn.alias("weight"), (F.col("source_size") * most).cast("double").alias("limit"))
    # Sources reach their limits in order of limit over weight. The first one that the
    # words left over can't fill sets the level, in words per weight, for those after it.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    earlier, everything = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    words_left = F.sum("source_size").over(everything) * percent / 100 - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    levels = limited.select("*", F.row_number().over(by_limit).alias("place"), (words_left / weight_left).alias("level"))
    unfilled = F.when(F.col("level") * F.col("weight") < F.col("limit"), F.struct("place", "level"))
    leveled = levels.select("source", "source_size", "weight", "limit", F.min(unfilled).over(everything)["level"].alias("level"))
    return leveled.select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))


def round_chances(chances: list[float], words: list[int], random: Random) -> list[float]:
    """Round all chances but at most one to 0 or 1, keeping the sum of chance times words."""
    chances, held = list(chances), None
    for at, chance in enumerate(chances):
        if chance in (0, 1):
            continue
        if held is None:
            held = at
            continue
        up = min((1 - chances[held]) * words[held], chance * words[at])
        down = min(chances[held] * words[held], (1 - chance) * words[at])
        moved = up if random.random() * (up + down) < down else -down
        for each, change in ((held, moved), (at, -moved)):
            value = chances[each] + change / words[each]
            chances[each] = float(round(value)) if abs(value - round(value)) < 1e-9 else value
        held = next((each for each in (held, at) if chances[each] not in (0, 1)), None)
    return chances


def _round_group(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["order", "key"], ignore_index=True)
    words = (rows["size"] * rows["rows"]).to_list()
    rows["chance"] = round_chances(rows["chance"].to_list(), words, Random(int(rows["order"].iloc[0])))
    return rows


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    weights: tuple[float, ...] = WEIGHTS,
    percent: int = TOTAL_PERCENT,
    most: int = MAX_REPEATS,
) -> DataFrame:
    """Choose how often each document enters the mix; one row per input row.

    Returns ``doc_id, source, size, source_size, target, copies, taken``: sizes in
    words, and ``taken = copies * size``. Reruns over the same rows agree. Rows that
    repeat identifier, source and size are treated alike. A null source is a source
    of its own; a null text has no words. Documents without words get the whole part
    of their source's ratio as copies. An empty table gives no rows; other columns
    are ignored.
    """
    sized = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).cast("string").alias("source"),
        F.size(words_of(text_or_empty(text_col))).cast("long").alias("size"),
    )
    units = settle(sized.groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("rows")))
    targets = source_targets(units.select("source", (F.col("size") * F.col("rows")).alias("size")), weights, percent, most)
    groups = units.groupBy(id_key("source").alias("name")).agg(F.ceil(F.count(F.lit(1)) / GROUP_ROWS).alias("groups"))
    named = settle(targets.select(id_key("source").alias("name"), "source_size", "target").join(groups, "name"))
    ratio = F.least(F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0)), F.lit(float(most)))
    level = (
        units.select("*", id_key("source").alias("name"), id_key("doc_id").alias("key"))
        .join(named, "name")
        .select("*", ratio.alias("ratio"), F.xxhash64("key", "name", "size").alias("order"))
        .select("*", F.floor("ratio").alias("copies"), F.pmod("order", "groups").alias("group"))
        .withColumn("chance", F.when(F.col("size") > 0, F.col("ratio") - F.col("copies")).otherwise(F.lit(0.0)))
        .drop("ratio", "groups")
    )
    rounded, left = [], named.agg(F.max("groups")).first()[0] or 1
    while True:
        # Dealt by both columns, so that a large source's groups go to many tasks.
        dealt = level.repartition("name", "group").groupBy("name", "group")
        seen = settle(dealt.applyInPandas(_round_group, level.schema))
        rounded.append(seen.where("chance IN (0, 1)"))
        level = seen.where("chance NOT IN (0, 1)").withColumn("group", F.floor(F.col("group") / GROUP_ROWS))
        if left == 1:
            break
        left = -(-left // GROUP_ROWS)
    # One document per source is still open, and no other can make up for it.
    rounded.append(level.withColumn("chance", (F.col("chance") >= 0.5).cast("double")))
    decided = rounded[0]
    for more in rounded[1:]:
        decided = decided.unionByName(more)
    copies = F.col("copies") + F.col("chance").cast("long")
    return decided.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"),
        F.explode(F.array_repeat(F.lit(True), F.col("rows").cast("int"))).alias("row"),
    ).drop("row")


def repeat_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``mix_sources`` says, with all its columns."""

    def key(size):
        return F.concat_ws("/", id_key("doc_id"), id_key("source"), size.cast("string"))

    copies = mix_sources(docs).select(key(F.col("size")).alias("key"), "copies").distinct()
    packed = docs.select(key(F.size(words_of(text_or_empty("text")))).alias("key"), F.struct("*").alias("row"))
    repeated = packed.join(copies.where("copies > 0"), "key")
    return repeated.select("row", F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int"))).alias("copy")).select("row.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often every document enters the training mix."""
    return mix_sources(read_table(spark, tables_dir, "documents", "doc_id", "source", "text"))
