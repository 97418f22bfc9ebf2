"""Near-duplicate documents by an inverted join on MinHash signature coordinates.

1. Each text becomes its set of word shingles and a signature of ``coordinates``
   minima. Texts with equal sets collapse into one.
2. Signatures are posted under (coordinate, value) pairs. Two texts that agree
   on at least ``matches`` coordinates must share one of the rarest
   ``shared - matches + 1`` postings of either, so the most frequent postings are
   skipped, and texts with fewer than ``matches`` shared postings drop out.
3. Texts under a common posting fall into one cell. Within a cell, the coordinates that
   two texts agree on are counted for all pairs at once. Only pairs with at least
   ``matches`` of them are compared on their full shingle sets. Large cells are cut into
   parts, and some texts visit every part.
   What this has joined needs no more comparing: only the texts outside the cell's
   largest group then meet all others. Tasks return links between groups, never all
   pairs.
4. Links are followed to the smallest identifier reachable.

With 32 coordinates and 14 matches, two texts of similarity 0.75 are missed with
probability 0.00004, and more similar ones less often.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.llm.components import components
from nextword.llm.shared import id_key, keep_rows, settle
from nextword.llm.shingles import WordHashes, permutations, shingle_set, signature
from nextword.sources.tables import read_table

# A task compares at most about twice this many texts, and twice this many shingles.
PART_TEXTS = 256
PART_SHINGLES = 2_000_000
# One in so many texts of an average part visits all other parts of its cell.
VISITOR_SHARE = 32


def _sketch(batches: Iterator[pa.RecordBatch], words: int, coordinates: int) -> Iterator[pa.RecordBatch]:
    hashes, (multipliers, offsets) = WordHashes(), permutations(coordinates)
    for batch in batches:
        sizes, digests, signatures = [], [], []
        for text in batch.column("text"):
            found = shingle_set(text.as_py(), hashes, words)
            sizes.append(len(found))
            digests.append(blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
            signatures.append(signature(found, multipliers, offsets).view(np.int64) if len(found) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.list_(pa.int64()))],
            ["doc_id", "text_hash", "n_shingles", "set_digest", "signature"],
        )


def _shingles(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        for at in range(0, batch.num_rows, 64):
            part = batch.slice(at, 64)
            sets = [shingle_set(text.as_py(), hashes, words).view(np.int64) for text in part.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("label", "cell", "tasks", "signature")), pa.array(sets, pa.list_(pa.int64()))],
                ["label", "cell", "tasks", "signature", "shingles"],
            )


def common_counts(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Size of the intersection of every two sets, ``width`` shared members at a time."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, member, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[member]
    order = np.argsort(column, kind="stable")
    order = order[np.searchsorted(column[order], 0) :]
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, (start, start + width))
        has = np.zeros((len(sets), width), np.float32)
        has[owner[lo:hi], column[lo:hi] - start] = 1
        common += (has @ has.T).astype(np.int64)
    return common


def agreeing(signatures: np.ndarray) -> np.ndarray:
    """On how many coordinates every two signatures agree."""
    count = np.zeros((len(signatures), len(signatures)), np.int16)
    for values in signatures.T:
        count += values[:, None] == values[None, :]
    return count


def _links(texts: pd.DataFrame, percent: int, matches: int) -> pd.DataFrame:
    """Each label in a task with the smallest one that its texts are linked to, directly or through others."""
    met = agreeing(np.stack(texts["signature"])) >= matches
    partnered = met.sum(axis=1) > 1
    if not partnered.any():
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    texts, met = texts[partnered], met[partnered][:, partnered]
    sets, labels = list(texts["shingles"]), texts["label"].to_numpy()
    sizes, common = np.array([len(s) for s in sets]), common_counts(sets)
    linked = met & (100 * common >= percent * (sizes[:, None] + sizes[None, :] - common))
    np.fill_diagonal(linked, True)
    low, before = labels.copy(), None
    while before is None or (low != before).any():
        before = low
        low = np.where(linked, low[None, :], labels.max()).min(axis=1)
    moved = low != labels
    return pd.DataFrame({"a": labels[moved], "b": low[moved]}).drop_duplicates()


def _compare(texts: DataFrame, members: DataFrame, words: int, percent: int, matches: int) -> DataFrame:
    """Links found where texts meet: ``members`` lists the ``tasks`` in a ``cell`` that each text goes to, its ``label`` and ``signature``."""
    return settle(
        texts.join(members, "doc_id")
        .mapInArrow(partial(_shingles, words=words), "label long, cell long, tasks array<int>, signature array<bigint>, shingles array<bigint>")
        .select("label", "cell", "signature", "shingles", F.explode("tasks").alias("task"))
        .groupBy("cell", "task")
        .applyInPandas(lambda met: _links(met, percent, matches), "a long, b long")
    )


def _parts() -> Column:
    """How many parts a group of texts is cut into."""
    return F.greatest(F.ceil(F.count(F.lit(1)) / PART_TEXTS), F.ceil(F.sum("n_shingles") / PART_SHINGLES)).cast("int")


def _groups(texts: DataFrame, placed: DataFrame, words: int, percent: int, matches: int) -> DataFrame:
    """Groups of linked texts (``node, component``) among ``placed`` ones: ``doc_id, cell, n_shingles, signature``."""
    every = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    dealt = lambda count: F.pmod(F.xxhash64("doc_id"), F.col(count)).cast("int")
    members = settle(placed.join(placed.groupBy("cell").agg(_parts().alias("parts")), "cell").withColumn("part", dealt("parts")))
    visits = (F.col("doc_id") == F.col("cell")) | (F.pmod(F.xxhash64("doc_id", "cell"), F.col("parts") * VISITOR_SHARE) == 0)
    tasks = F.when(visits, every("parts")).otherwise(F.array("part"))
    joined = components(_compare(texts, members.select("doc_id", F.col("doc_id").alias("label"), "cell", tasks.alias("tasks"), "signature"), words, percent, matches))

    large = members.where("parts > 1").join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    large = settle(large.select("*", F.coalesce("component", "doc_id").alias("label")))
    main = large.groupBy("cell", "label").agg(F.count(F.lit(1)).alias("texts")).groupBy("cell").agg(F.max(F.struct("texts", "label"))["label"].alias("main"))
    marked = large.join(main, "cell").withColumn("outside", F.col("label") != F.col("main"))
    blocks = marked.where("outside").groupBy("cell").agg(_parts().alias("blocks"))
    # Task (block, part): the outside texts of a block meet all texts of a part.
    own = F.when(F.col("outside"), F.transform(every("parts"), lambda part: dealt("blocks") * F.col("parts") + part)).otherwise(F.array().cast("array<int>"))
    met = F.transform(every("blocks"), lambda block: block * F.col("parts") + F.col("part"))
    rest = marked.join(blocks, "cell").select("doc_id", "label", "cell", F.array_union(own, met).alias("tasks"), "signature")
    more = _compare(texts, rest, words, percent, matches)
    return joined if more.isEmpty() else components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))


def _cells(sets: DataFrame, matches: int) -> DataFrame:
    """Texts that share a posting they can't do without: ``node, component``."""
    posts = sets.select("doc_id", F.posexplode("signature").alias("coordinate", "value")).select(
        "doc_id", F.shiftleft("value", 5).bitwiseXOR(F.col("coordinate").cast("long")).alias("posting")
    )
    shared = posts.groupBy("posting").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    ranked = (
        posts.join(shared, "posting")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("texts", "posting"))).alias("posts"))
        .where(F.size("posts") >= matches)
    )
    rare = settle(
        ranked.select("doc_id", F.explode(F.slice("posts", F.lit(1), F.size("posts") - (matches - 1))).alias("post")).select(
            "doc_id", "post.posting"
        )
    )
    first = rare.groupBy("posting").agg(F.min("doc_id").alias("first"))
    return components(rare.join(first, "posting").where("doc_id != first").select("doc_id", "first").distinct())


def find_near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    percent: int = 75,
    coordinates: int = 32,
    matches: int = 14,
) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` % of their union.

    Returns one row per input row: ``doc_id, n_shingles, component_id, kept, text_hash``.
    ``component_id`` is the smallest identifier reachable over links; the document
    of that identifier is kept. Identifiers are whole numbers.

    Texts of fewer than ``words`` words are one shingle; a null text or one without
    words is linked with nothing and kept. A row with a null identifier can't
    represent others: it is reported with a null component and kept. Rows sharing
    an identifier count as one document. An empty table gives no rows; other
    columns are ignored.
    """
    sketch = settle(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"), F.xxhash64(text_col).alias("text_hash")).mapInArrow(
            partial(_sketch, words=words, coordinates=coordinates),
            "doc_id long, text_hash long, n_shingles long, set_digest binary, signature array<bigint>",
        )
    )
    sets = (
        sketch.where("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy("set_digest")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
    )
    cells = _cells(sets.select("doc_id", "signature"), matches)
    placed = cells.select(F.col("node").alias("doc_id"), F.col("component").alias("cell")).join(
        sets.select("doc_id", "n_shingles", "signature"), "doc_id"
    )
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    found = _groups(texts, placed, words, percent, matches)
    classes = (
        sets.select("set_digest", F.col("doc_id").alias("node"))
        .join(found, "node", "left")
        .select("set_digest", F.coalesce("component", "node").alias("component_id"))
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        sketch.select("doc_id", "text_hash", "n_shingles", "set_digest")
        .join(classes, "set_digest", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), "text_hash")
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near-duplicates, with all its columns.

    Different texts under the identifier that stays all stay.
    """
    key = lambda identifier, text_hash: F.concat_ws("/", id_key(identifier), text_hash.cast("string"))
    kept = find_near_copies(docs, id_col, text_col).where("kept").select(key("doc_id", F.col("text_hash")).alias("key"))
    numbered = docs.where(F.col(id_col).isNotNull())
    return keep_rows(numbered, key(id_col, F.xxhash64(text_col)), kept).unionByName(docs.where(F.col(id_col).isNull()))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates."""
    return find_near_copies(read_table(spark, tables_dir, "documents", "doc_id", "text"))
