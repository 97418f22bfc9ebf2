"""Repairing conversations so that roles alternate, with an audit of the edits.

A repaired conversation is empty, or an optional system turn and then user and assistant
turns in pairs. The cheapest edits are found turn by turn: for each role that may have
come last, the best way to get there is kept. Ways share their beginnings: each is a
chain of edits that ends in a new link and goes on in an older one. Of equally cheap ways
the one whose audit string comes first wins. Links carry a rolling hash of the string so
far and pointers to the link 1, 2, 4, ... edits back, so the first difference of two
long strings is found in a few jumps; the part held to be equal is then verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPACES = " \t\n\x0b\x0c\r"
_PRIME, _BASE = (1 << 61) - 1, 1_000_003

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
# The last role's initial so far (empty at the start), and where each next initial leads.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


class Edit:
    """A link: one edit and everything before it."""

    __slots__ = ("letter", "depth", "hash", "back")

    def __init__(self, letter: str, before: Edit | None):
        self.letter, self.back = letter, []
        self.depth = before.depth + 1 if before else 0
        self.hash = (before.hash * _BASE + ord(letter)) % _PRIME if before else 0
        while before:
            self.back.append(before)
            step = len(self.back) - 1
            before = before.back[step] if step < len(before.back) else None

    def up(self, steps: int) -> Edit:
        """The link so many edits back."""
        link, power = self, 0
        while steps:
            if steps & 1:
                link = link.back[power]
            steps, power = steps >> 1, power + 1
        return link

    def audit(self) -> str:
        letters, link = [], self
        while link.depth:
            letters.append(link.letter)
            link = link.back[0]
        return "".join(reversed(letters))


def _same(a: Edit, b: Edit) -> bool:
    """Whether two links of equal depth spell the same string; ends where they meet."""
    while a is not b:
        if a.letter != b.letter:
            return False
        a, b = a.back[0], b.back[0]
    return True


def comes_first(a: Edit, b: Edit) -> bool:
    """Whether a's audit string sorts before b's."""
    depth = min(a.depth, b.depth)
    x, y = a.up(a.depth - depth), b.up(b.depth - depth)
    if x.hash == y.hash:
        return a.depth < b.depth if _same(x, y) else a.audit() < b.audit()
    for power in reversed(range(len(x.back))):
        if power < len(x.back) and x.back[power].hash != y.back[power].hash:
            x, y = x.back[power], y.back[power]
    return x.letter < y.letter if _same(x.back[0], y.back[0]) else a.audit() < b.audit()


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """Each turn's first fault: ``blank``, ``duplicate``, ``truncated`` or none."""
    seen, found = set(), []
    for role, text in turns:
        said = text.rstrip(_SPACES)
        found.append("blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest_edits(initials: list[str], found: list[str]) -> tuple[int, str]:
    """The cost and audit string of the best repair for turns with these role initials and faults."""
    best: dict[str, tuple[int, Edit]] = {"": (0, Edit("", None))}

    def offer(ways: dict, role: str, cost: int, letter: str, before: Edit) -> None:
        if role in ways and ways[role][0] < cost:
            return
        edit = Edit(letter, before)
        if role not in ways or cost < ways[role][0] or comes_first(edit, ways[role][1]):
            ways[role] = (cost, edit)

    def insert(ways: dict) -> None:
        # Two insertions in a row reach every role; a third would only go round.
        for _ in range(2):
            for role, (cost, edit) in list(ways.items()):
                offer(ways, FOLLOWS[role][-1], cost + INSERT_COST, "I", edit)

    for initial, fault in zip(initials, found):
        insert(best)
        after: dict[str, tuple[int, Edit]] = {}
        kept = TRUNCATED_COST if fault == "truncated" else 0
        for role, (cost, edit) in best.items():
            offer(after, role, cost + DELETE_COST, "D", edit)
            if fault in ("blank", "duplicate"):
                continue
            offer(after, FOLLOWS[role][-1], cost + kept + REROLE_COST, "R", edit)
            if initial and initial in FOLLOWS[role]:
                offer(after, initial, cost + kept, "K", edit)
        best = after
    insert(best)
    ends = {}
    for cost, edit in (best[role] for role in ("", "a") if role in best):
        if not ends or cost < ends["best"][0] or (cost == ends["best"][0] and comes_first(edit, ends["best"][1])):
            ends["best"] = (cost, edit)
    cost, edit = ends["best"]
    return cost, edit.audit()


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The repaired turns, from the edits' initials: Keep, Rerole, Delete, Insert."""
    left, last, repaired = iter(turns), "", []
    for letter in audit:
        role, text = next(left) if letter != "I" else ("", "")
        if letter == "D":
            continue
        role = role if letter == "K" else ROLES[FOLLOWS[last][-1]]
        last = role[0]
        repaired.append((role, text))
    return repaired


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"]
    for batch in batches:
        columns: dict[str, list] = {name: [] for name in names}
        for rows in batch.column("turns").to_pylist():
            turns = [(row["role"], row["text"]) for row in rows]
            found, initials = faults(turns), [role[:1] for role, _ in turns]
            cost, audit = cheapest_edits(initials, found)
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            repaired = [{"role": role, "text": text} for role, text in apply_edits(turns, audit)]
            for name, value in zip(names, (*map(found.count, names[:3]), illegal, cost, audit, repaired)):
                columns[name].append(value)
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        types = [pa.int64()] * 5 + [pa.string(), pa.list_(turn)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("gaps"), *(pa.array(columns[name], kind) for name, kind in zip(names, types))], ["conv_id", "gaps", *names]
        )


def repair_conversations(turns: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Repair each conversation of ``turns`` (``conv_id, turn, role, text``).

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit,
    repaired``: missing turn numbers, turns by first fault, neighbouring roles out of
    order, then the cheapest repair, the initials of its edits and the resulting turns
    (``role, text``). Keeping a turn is free, a new role or an inserted empty turn costs
    3, deleting 4; a truncated turn that stays costs 3 more. Blank and repeated turns
    have to go. Cheapest repairs tie by the audit string.

    Turns go by number, those without one first, then by role and text. Null roles and
    texts count as empty. ``expected`` lists identifiers (``conv_id``) to report even
    without turns: with zeros and nothing repaired. Without it, an empty table gives no
    rows. Other columns are ignored. A conversation has to fit into one row.
    """
    said = F.struct("turn", *(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")))
    rows = turns.select("conv_id", said.alias("said"))
    if expected is not None:
        rows = rows.unionByName(expected.select("conv_id").distinct(), allowMissingColumns=True)
    span = F.max("said.turn") - F.min("said.turn") + 1 - F.count_distinct("said.turn")
    whole = rows.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"), F.sort_array(F.collect_list("said")).alias("turns"))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(
        _repair,
        f"conv_id {id_type}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired array<struct<role: string, text: string>>",
    )


def repair_digests(repaired: DataFrame) -> DataFrame:
    """The result of ``repair_conversations`` with a digest in place of the turns, to compare runs."""
    lines = F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    return repaired.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")
