"""Incremental and streaming jobs end equal to a full rebuild, however the input is split."""

import re
import tempfile

import pytest
from pyspark.sql import functions as F
from nextword.streaming import events as E
from nextword.streaming.common import run_available


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "odd")


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


class Stopped(Exception):
    """Stands for a lost driver."""


def test_late_keystrokes_are_answered_and_copies_are_not(spark):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    model = spark.createDataFrame([("a", "b", 9, 1), ("a", "c", 8, 2)], "starting_phrase string, following_word string, count long, rank int")
    # Made-up events; the second delivery holds one that arrived a month before the others, and a copy.
    deliveries = [[(1, "a", "2026-09-30"), (2, "z", "2026-09-30")], [(3, "a", "2026-08-30"), (1, "a", "2026-09-30")], [(4, "A!", "2026-07-01")]]
    for part, rows in enumerate(deliveries):
        events = spark.createDataFrame(rows, "event_id long, typed string, received_at string").withColumn("action", F.lit("keystroke"))
        events.coalesce(1).write.parquet(f"{scratch}/landing/{part}")
        run_available(E.start_suggestions(spark, f"{scratch}/landing/*", events.schema, model, f"{scratch}/answers", f"{scratch}/checkpoint"))
    answers = spark.read.parquet(f"{scratch}/answers").select("event_id", "following_word", "rank")
    assert sorted(map(tuple, answers.collect())) == [(event, word, rank) for event in (1, 3, 4) for word, rank in (("b", 1), ("c", 2))]
