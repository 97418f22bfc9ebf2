"""The filter audit against applying all filters in all orders, document by document."""

import re
from itertools import permutations

from nextword.llm import filter_audit as A

FIGURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def fails(doc_id, text, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": any(other is not None and doc_id is not None and other < doc_id and (same or "") == text for other, same, _ in rows),
    }


def brute_force(rows, labels):
    judged = [(source or "", fails(i, text or "", rows), labels.get(i, (0, 0))) for i, text, source in rows]
    found = {}
    for part in {source for source, _, _ in judged}:
        docs = [(failed, label) for source, failed, label in judged if source == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                here = [d for d in left if d[0][name]]
                left = [d for d in left if not d[0][name]]
                shapley[name] += len(here)
                found[part, "".join(order), step] = [
                    len(left), len(here), sum(d[0][name] for d in docs) - len(here),
                    sum(d[0][name] and sum(d[0].values()) == 1 for d in docs),
                    sum(d[1][0] == 1 for d in here), sum(d[1][1] == 1 for d in here),
                ]
        for (source, order, step), figures in found.items():
            if source == part:
                figures.append(shapley[order[step - 1]])
    return found


def test_all_orders_match_brute_force(spark):
    # Made-up texts on both sides of every limit.
    many = " ".join(f"w{i}" for i in range(200))
    texts = [
        many, many, many + "\n", many[:-5], "", None, " ", many + " #", "x " * 400, "x y " * 150 + many, "A" * 20 + many, "A" * 19 + many,
        "É" * 40 + many, "a|b", "a|b", many.upper(), many.upper(), many + " end", "\U0001F600 " * 210,
    ]
    rows = [(i, text, "ab"[i % 2]) for i, text in enumerate(texts)]
    rows += [(50, many, None), (51, many, ""), (51, many, "a"), (None, many, "b"), (60, "only here", None), (60, "a|b", None)]
    labels = {i: (i % 3 % 2, i % 5 % 2) for i in range(0, 60, 2)}
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], "doc_id long, text string, source string, part int, mask int")
    known = spark.createDataFrame([(i, *pair) for i, pair in labels.items()] + [(None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): [r[name] for name in FIGURES] for r in A.audit_filters(docs, known).collect()}
    assert got == brute_force(rows, labels)


def test_sketch_clears_unique_texts_and_no_others(spark):
    hashes = spark.range(20_000).selectExpr("xxhash64(least(id, 19000)) AS text_hash").repartition(7)
    flagged = hashes.where(A.possible_copies(hashes)).groupBy("text_hash").count().collect()
    assert max(r["count"] for r in flagged) == 1000
    assert len(flagged) < 2000


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert A.audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []
