"""Repeated passages against a brute-force search over every start."""

import random
from collections import Counter

import pytest

from nextword.llm import repeated_passages as R


def brute_force(texts, length):
    bodies = [(text or "").encode() for text in texts]
    seen = Counter(body[i : i + length] for body in bodies for i in range(len(body) - length + 1))
    out = []
    for body in bodies:
        gone = bytearray(len(body))
        for i in range(len(body) - length + 1):
            if seen[body[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = [run for run in bytes(gone).replace(b"\0", b" ").split() if run]
        out.append((bytes(b for b, cut in zip(body, gone) if not cut), [len(run) for run in spans]))
    return out


def made_up_texts():
    """Random words with shared passages, copies, near copies and periodic stretches."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    shared = [prose(n) for n in (9, 12, 20, 60)]
    texts = [" ".join(draw.choice([prose(draw.randint(1, 40)), draw.choice(shared)]) for _ in range(draw.randint(1, 6))) for _ in range(60)]
    copy = prose(80)
    texts += [copy, copy, copy[:150] + "X" + copy[151:], copy[30:], "x" + copy[:-1], shared[2], shared[2][1:], shared[2][:50]]
    return texts + ["a" * 300, "ab" * 70, "b" + "a" * 64, "a" * 63, "", None, None, "short", "\U0001F600" * 40, " " * 65]


@pytest.mark.parametrize("piece_bytes", [1 << 20, 100])
def test_every_start_is_decided_as_by_brute_force(spark, monkeypatch, piece_bytes):
    monkeypatch.setattr(R, "PIECE_BYTES", piece_bytes)
    monkeypatch.setattr(R, "BUCKET_BYTES", 2000)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "y", 7) for i, t in enumerate(texts)], "doc_id long, text string, bucket string, tail int")
    for length in (64, 50):
        got = {r.doc_id: (bytes(r.kept), [s.length for s in r.removed]) for r in R.remove_repeats(docs, length=length).collect()}
        assert [got[i] for i in range(len(texts))] == brute_force(texts, length)


def test_repeated_rows_and_empty_tables(spark):
    passage = "".join(map(str, range(100)))
    docs = spark.createDataFrame([(None, passage), (None, passage), (3, passage[:99]), (3, None)], "doc_id int, text string")
    got = sorted((r.doc_id or 0, bytes(r.kept).decode(), [tuple(s) for s in r.removed]) for r in R.remove_repeats(docs, length=100).collect())
    assert got == [(0, "", [(0, 190)]), (0, "", [(0, 190)]), (3, "", []), (3, passage[:99], [])]
    assert R.remove_repeats(docs.limit(0)).collect() == []
