"""Licence scan: passages of documents compared with licence texts by shared word pairs.

A passage is any run of words, whatever lines or paragraphs it spans. Documents and
licence templates are reduced to lower-case words of letters and digits. A passage and
a template are compared by Dice coefficient: twice the distinct word pairs in common
over the pairs of both. To reach the limit, a passage must hold most of a template's
pairs, so only documents that do are searched for the passage's place, and most
documents are compared with no template.
"""

from __future__ import annotations

import json
import math
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.llm.shared import text_or_empty
from nextword.sources.tables import read_table

SIMILARITY = 0.8

# Licence identifier and short notice.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", "Licensed under the ISC License."),
    ("Zlib", "Licensed under the zlib License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the "
        "specific language governing permissions and limitations under the License.",
    ),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0 Universal."),
)
# Identifier, name and versions of the licences of the GNU project, which share their notices.
GNU = (
    ("GPL", "General Public License", ("1", "2", "3")),
    ("LGPL", "Lesser General Public License", ("2.1", "3")),
    ("LGPL", "Library General Public License", ("2",)),
    ("AGPL", "Affero General Public License", ("3",)),
)
GNU_NOTICES = (
    "This work is licensed under the GNU {name}, version {version}.",
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
    "the Free Software Foundation; either version {version} of the License, or (at your option) any later version.",
)
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _templates() -> tuple[tuple[str, str], ...]:
    """Short notices, then the full texts without their copyright lines."""
    gnu = [
        (f"{short}-{version if '.' in version else version + '.0'}", notice.format(name=name, version=version))
        for short, name, versions in GNU for version in versions for notice in GNU_NOTICES
    ]
    commons = [
        (f"CC-{short}-{version}", notice)
        for short, name in CREATIVE_COMMONS.items()
        for version, scope in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International"))
        for notice in (f"This work is licensed under a Creative Commons {name} {version} {scope} License.", f"Licensed under CC {short} {version}.")
    ]
    texts = [(file.stem, file.read_text("utf-8")) for file in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))]
    return (*NOTICES, *gnu, *commons, *texts)


TEMPLATES = _templates()
# Passages of long templates are first tried from every so many-th part of the template's length.
STARTS = 32


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _pairs(words: str) -> Column:
    """Hashes of all neighbouring words in order, and one of the last word alone."""
    return F.transform(words, lambda word, at: F.xxhash64(word, F.get(words, at + 1)))


def _table(pairs: list[int]) -> list[list[int]]:
    """The pairs by remainder, so that one is found without searching them all."""
    table = [[] for _ in pairs]
    for pair in pairs:
        table[pair % len(table)].append(pair)
    return table


def _in_table(table: Column, pair: Column) -> Column:
    return F.array_contains(F.get(table, F.pmod(pair, F.size(table)).cast("int")), pair)


def _constant(value: object, kind: str) -> Column:
    """A nested value as one literal."""
    return F.from_json(F.lit(json.dumps({"value": value})), f"value {kind}")["value"]


def _passage(hits: str, start: Column) -> Column:
    """The most similar passage that begins with the shared pair of index ``start``.

    A pair is new to the passage if it last occurred before its beginning; pairs that
    aren't shared count each time.
    """
    begin = F.get(hits, start)["at"]
    none = F.struct(F.lit(0.0).alias("similarity"), F.lit(0).alias("common"), F.lit(0).alias("last"))
    empty = F.struct(F.lit(0).alias("common"), F.lit(0).alias("seen"), none.alias("best"))

    def longer(state: Column, hit: Column) -> Column:
        common = state["common"] + F.when(hit["before"] < begin, 1).otherwise(0)
        others = hit["at"] - begin - state["seen"]
        similarity = (2 * common / (common + others + F.col("size"))).cast("double")
        here = F.struct(similarity.alias("similarity"), common.alias("common"), hit["at"].alias("last"))
        return F.struct(common.alias("common"), (state["seen"] + 1).alias("seen"), F.greatest(state["best"], here).alias("best"))

    def placed(state: Column) -> Column:
        best = state["best"]
        return F.struct(begin.alias("first"), best["last"].alias("last"), best["common"].alias("common"), best["similarity"].alias("similarity"), "licence")

    return F.aggregate(F.slice(hits, start + 1, 2 * F.col("length")), empty, longer, placed)


def _apart(passages: str) -> Column:
    """Of overlapping passages, in order of their beginnings, the one with most in common, then the most similar one."""
    kind = "struct<first:int,last:int,common:int,similarity:double,licence:string>"
    start = F.struct(F.array().cast(f"array<{kind}>").alias("done"), F.lit(None).cast(kind).alias("open"))

    def follow(state: Column, new: Column) -> Column:
        old = state["open"]
        apart = old.isNotNull() & (new["first"] > old["last"])
        better = (new["common"] > old["common"]) | (
            (new["common"] == old["common"])
            & ((new["similarity"] > old["similarity"]) | ((new["similarity"] == old["similarity"]) & (new["licence"] < old["licence"])))
        )
        return F.struct(
            F.when(apart, F.array_append(state["done"], old)).otherwise(state["done"]).alias("done"),
            F.when(old.isNull() | apart | better, new).otherwise(old).alias("open"),
        )

    return F.aggregate(passages, start, follow, lambda state: F.array_append(state["done"], state["open"]))


def find_licences(
    docs: DataFrame,
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
    similarity: float = SIMILARITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Licences stated in documents, one row per document and licence found.

    Returns ``doc_id, licence, similarity, passages``: the best similarity and how many
    passages reach the limit. Of overlapping passages, the one with most word pairs in
    common with its template counts, then the most similar one, then the first
    identifier. Documents without a licence, null and empty texts give no row; rows
    sharing an identifier are reported together. Other columns are ignored.
    """
    spark = docs.sparkSession
    listed = spark.createDataFrame(templates, "licence string, text string").select("licence", _words(F.col("text")).alias("words"))
    own = F.array_distinct(F.slice(_pairs("words"), F.lit(1), F.size("words") - 1))
    rows = listed.select("licence", F.size("words").alias("length"), own.alias("pairs")).collect()
    # A passage can't reach the limit with a smaller share of a template's pairs.
    need = lambda r: math.ceil(similarity / (2 - similarity) * len(r.pairs) - 1e-9)
    known = _constant(
        [{"licence": r.licence, "length": r.length, "need": need(r), "table": _table(r.pairs)} for r in rows],
        "array<struct<licence:string,length:int,need:int,table:array<array<bigint>>>>",
    )
    common = _constant(_table(sorted({pair for r in rows for pair in r.pairs})), "array<array<bigint>>")

    paired = docs.select(F.col(id_col).alias("doc_id"), _words(text_or_empty(text_col)).alias("words")).select("doc_id", _pairs("words").alias("pairs"))
    met = paired.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "pairs",
        F.array_distinct(F.filter("pairs", lambda pair: _in_table(common, pair))).alias("met"),
    )
    near = F.filter(
        known, lambda t: (F.size("met") >= t["need"]) & (F.size(F.array_intersect("met", F.flatten(t["table"]))) >= t["need"])
    )
    # Generating the templates, unlike filtering for them, computes the comparison once.
    compared = met.select("row", "doc_id", "pairs", F.explode(near).alias("t"))
    shared = F.filter(F.transform("pairs", lambda pair, at: F.struct(pair.alias("pair"), at.alias("at"))), lambda hit: _in_table(F.col("t.table"), hit["pair"]))
    grouped = compared.select("row", "doc_id", "t.licence", "t.length", "t.need", F.size("t.table").alias("size"), F.sort_array(shared).alias("shared"))
    before = lambda hit, i: F.when(F.get("shared", i - 1)["pair"] == hit["pair"], F.get("shared", i - 1)["at"]).otherwise(-1)
    hits = F.sort_array(F.transform("shared", lambda hit, i: F.struct(hit["at"].alias("at"), before(hit, i).alias("before"))))
    step = F.greatest(F.lit(1), F.floor(F.col("size") / STARTS).cast("int"))
    rough = grouped.select("row", "doc_id", "licence", "length", "size", "need", step.alias("step"), hits.alias("hits")).select(
        "*", F.transform(F.sequence(F.lit(0), F.size("hits") - 1, F.col("step")), lambda start: _passage("hits", start)).alias("rough")
    )
    # From the next start tried, a passage at the limit lacks less than a step of its pairs
    # and stays above this. Where no start around a near miss reaches the limit, all
    # starts before it are tried.
    lacking = F.col("step") - 1
    least = 2 * (F.col("need") - lacking) / (2 * F.col("need") / similarity - lacking) - 1e-9
    reaches = lambda at: F.coalesce(F.get("rough", at)["similarity"] >= similarity, F.lit(False))
    missed = F.filter(
        F.transform("rough", lambda passage, at: F.struct(passage["similarity"].alias("similarity"), at.alias("at"))),
        lambda one: (one["similarity"] >= F.col("least")) & ~reaches(one["at"] - 1) & ~reaches(one["at"]) & ~reaches(one["at"] + 1),
    )
    between = F.when(F.col("step") > 1, F.flatten(F.transform(
        missed, lambda one: F.sequence(F.greatest(F.lit(0), (one["at"] - 1) * F.col("step") + 1), one["at"] * F.col("step"))
    ))).otherwise(F.array().cast("array<int>"))
    tried = rough.withColumn("least", least).select(
        "row", "doc_id", F.concat("rough", F.transform(between, lambda start: _passage("hits", start))).alias("tried")
    )
    alike = tried.select("row", "doc_id", F.explode(F.filter("tried", lambda passage: passage["similarity"] >= similarity)).alias("passage"))
    passages = alike.groupBy("row", "doc_id").agg(F.sort_array(F.collect_list("passage")).alias("passages"))
    found = passages.select("doc_id", F.explode(_apart("passages")).alias("found"))
    return found.groupBy("doc_id", F.col("found.licence").alias("licence")).agg(
        F.max("found.similarity").alias("similarity"), F.count(F.lit(1)).alias("passages")
    )


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences stated in the documents table."""
    return find_licences(read_table(spark, tables_dir, "documents", "doc_id", "text"))
