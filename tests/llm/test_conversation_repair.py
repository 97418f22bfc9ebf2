"""Conversation repairs against a search through all edits."""

import random
import re
from heapq import heappop, heappush

from nextword.llm import conversation_repair as C


def brute_force(initials, found):
    """All strings of edits in order of cost and then of text, until one repairs the turns."""
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, at, roles = heappop(heap)
        if at == len(initials) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        ways = [(cost + 3, audit + "I", at, roles + role) for role in "ua"]
        if at < len(initials):
            ways.append((cost + 4, audit + "D", at + 1, roles))
            if found[at] in ("", "truncated"):
                kept = cost + 3 * (found[at] == "truncated")
                ways.append((kept, audit + "K", at + 1, roles + (initials[at] or "-")))
                ways += [(kept + 3, audit + "R", at + 1, roles + role) for role in "ua"]
        for way in ways:
            heappush(heap, way)


def test_cheapest_edits_match_brute_force():
    draw = random.Random(3)
    for _ in range(400):
        size = draw.randint(0, 5)
        initials = draw.choices(["u", "a", "s", "t", ""], [5, 5, 2, 1, 1], k=size)
        found = draw.choices(["", "truncated", "blank", "duplicate"], [6, 2, 1, 1], k=size)
        assert C.cheapest_edits(initials, found) == brute_force(initials, found), (initials, found)


def test_audit_strings_sort_like_text(monkeypatch):
    draw = random.Random(4)
    for prime in (C._PRIME, 7):
        # With a tiny prime nearly all hashes collide, and only verification tells strings apart.
        monkeypatch.setattr(C, "_PRIME", prime)
        links = [C.Edit("", None)]
        for _ in range(300):
            links.append(C.Edit(draw.choice("DIKR"), draw.choice(links[-20:])))
        for a in links:
            for b in draw.choices(links, k=20):
                assert C.comes_first(a, b) == (a.audit() < b.audit())


def test_conversations_are_repaired(spark):
    # Made-up turns with every fault.
    rows = [
        (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"), (1, 5, "user", "Why?"), (1, 6, "assistant", "Because"),
        (2, 1, "system", "Be kind."), (2, 2, "assistant", " \n"), (2, 3, "user", "Go."), (2, 3, "user", "Go."), (2, 4, "assistant", "Gone. "),
        (3, None, "user", None), (None, 2, None, "a."), (None, None, "user", "b."),
    ]
    turns = spark.createDataFrame([(*row, 0, "x") for row in rows], "conv_id long, turn int, role string, text string, cost int, audit string")
    expected = spark.createDataFrame([(1,), (9,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:8] + ([tuple(t) for t in r.repaired],) for r in C.repair_conversations(turns, expected).collect()}
    assert got == {
        1: (2, 0, 0, 1, 0, 3, "KKKK", [tuple(row[2:]) for row in rows[:4]]),
        2: (0, 1, 1, 0, 2, 8, "KDKDK", [("system", "Be kind."), ("user", "Go."), ("assistant", "Gone. ")]),
        3: (0, 1, 0, 0, 0, 4, "D", []),
        None: (0, 0, 0, 0, 1, 3, "KR", [("user", "b."), ("assistant", "a.")]),
        9: (0, 0, 0, 0, 0, 0, "", []),
    }
    assert C.repair_conversations(turns.limit(0)).collect() == []


def test_long_conversations_share_their_edits(spark):
    initials = ["u", "t"] * 2000
    cost, audit = C.cheapest_edits(initials, [""] * len(initials))
    assert (cost, len(audit)) == (3 * 2000, 4000)
