"""Formatting reply trees as chat transcripts for training.

Messages point to the message they answer. Self-joins that double their reach each
round follow these pointers to the root, so a thread of a thousand replies takes ten
rounds. They add up scores on the way; the best leaves of every tree are chosen by
mean score, their paths are listed with the same pointers, and each path becomes one
transcript with the spans of the assistant's words that count for the loss.

A turn is written as ``<|im_start|>role``, a line break, the text and ``<|im_end|>``
with a line break. Texts can't forge these marks: ``<`` followed by any backslashes
and ``|`` gets one more backslash, which reading removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextword.llm.shared import id_key, settle, text_or_empty

START, END = "<|im_start|>", "<|im_end|>\n"
_BREAK = "<|br|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def thread_messages(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Rows of a plain conversation (``turn, role, text``) as a tree without branches.

    Turns are taken in order, repeated ones too; equal turn numbers go by role and text.
    """
    order = Window.partitionBy("tree").orderBy("turn", "role", "text")
    rows = turns.select(id_key(id_col).alias("tree"), F.col(id_col).alias("conv_id"), "turn", "role", "text")
    numbered = rows.select("*", F.row_number().over(order).cast("long").alias("node"))
    return numbered.select("tree", "conv_id", "node", F.expr("nullif(node - 1, 0)").alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Root-to-leaf paths of the ``branches`` best leaves per tree: ``tree, leaf, node, place``.

    Leaves rank by the mean score of their path, then by smallest number. A parent
    that doesn't exist makes its replies roots; messages that answer each other in a
    circle, and replies to them, have no root and are on no path.
    """
    nodes = messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("total"))
    exists = nodes.select("tree", F.col("node").alias("parent")).distinct().withColumn("up", F.col("parent"))
    reach = settle(nodes.join(exists, ["tree", "parent"], "left").select("tree", "node", "up", "total", F.lit(1).cast("long").alias("steps")))
    leaves = reach.select("tree", "node").join(reach.select("tree", F.col("up").alias("node")).where("node IS NOT NULL"), ["tree", "node"], "left_anti")
    pointers, most = [], reach.count()
    while 2 ** len(pointers) <= most and not reach.where("up IS NOT NULL").isEmpty():
        pointers.append(reach.where("up IS NOT NULL").select("tree", "node", "up"))
        above = reach.select("tree", F.col("node").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"), F.col("steps").alias("further"))
        reach = settle(
            reach.join(above, ["tree", "up"], "left").select(
                "tree", "node", F.col("next").alias("up"),
                (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
                (F.col("steps") + F.coalesce("further", F.lit(0))).alias("steps"),
            )
        )
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("steps")), "node"))
    ranked = reach.where("up IS NULL").join(leaves, ["tree", "node"]).select("*", rank.alias("rank")).where(F.col("rank") <= branches)
    paths = settle(ranked.select("tree", F.col("node").alias("leaf"), "node", F.col("steps").alias("place")))
    for power in reversed(range(len(pointers))):
        higher = paths.join(pointers[power], ["tree", "node"])
        paths = settle(paths.unionByName(higher.select("tree", "leaf", F.col("up").alias("node"), (F.col("place") - 2**power).alias("place"))))
    return paths


def format_chats(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One transcript per chosen path: ``conv_id, leaf, transcript, loss_spans``.

    ``messages`` has ``tree`` (never null), ``conv_id, node, parent, role, text,
    score``; node numbers are unique within a tree. ``loss_spans`` are start and length,
    in characters, of the assistant's texts. Null roles and texts count as empty. An
    empty table gives no rows; other columns are ignored.
    """
    role = F.replace(escape(text_or_empty("role")), F.lit("\n"), F.lit(_BREAK))
    turns = best_paths(messages, branches).join(
        messages.select("tree", "node", "conv_id", role.alias("role"), escape(text_or_empty("text")).alias("text")), ["tree", "node"]
    )
    head = F.concat(F.lit(START), "role", F.lit("\n"))
    written = turns.select("*", F.concat(head, "text", F.lit(END)).alias("written"), F.char_length(head).alias("head"))
    before = Window.partitionBy("tree", "leaf").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = written.select("*", (F.coalesce(F.sum(F.char_length("written")).over(before), F.lit(0)) + F.col("head")).alias("start"))
    span = F.when(F.col("role") == "assistant", F.struct("start", F.char_length("text").alias("length")))
    grouped = placed.groupBy("tree", "leaf").agg(
        F.first("conv_id").alias("conv_id"),
        F.sort_array(F.collect_list(F.struct("place", "written"))).alias("turns"),
        F.sort_array(F.collect_list(span)).alias("loss_spans"),
    )
    return grouped.select("conv_id", "leaf", F.array_join("turns.written", "").alias("transcript"), "loss_spans")


def read_chats(chats: DataFrame) -> DataFrame:
    """The turns and loss texts found in transcripts: ``conv_id, transcript, turns, loss_texts``."""
    parts = F.split("transcript", r"<\|im_start\|>")
    written = F.slice(parts, F.lit(2), F.size(parts))
    turn = lambda part: F.struct(
        unescape(F.replace(F.substring_index(part, "\n", 1), F.lit(_BREAK), F.lit("\n"))).alias("role"),
        unescape(F.regexp_extract(part, r"(?s)\A[^\n]*\n(.*)<\|im_end\|>\n\z", 1)).alias("text"),
    )
    loss = lambda span: unescape(F.substring(F.col("transcript"), (span["start"] + 1).cast("int"), span["length"].cast("int")))
    return chats.select(
        "conv_id", "transcript", F.transform(written, turn).alias("turns"), F.transform("loss_spans", loss).alias("loss_texts")
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format plain conversations and summarise what their transcripts hold, to compare corpora.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    """
    said = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    loss = F.array_join("loss_texts", "")
    return read_chats(format_chats(thread_messages(turns))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.char_length("transcript").cast("long").alias("formatted_chars"),
    )
