"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextword.llm.shared import settle


def components(links: DataFrame) -> DataFrame:
    """Smallest identifier reachable from each linked one: ``node, component``.

    ``links`` has two columns of identifiers; direction and repeats don't matter.
    Every round takes the smallest label among neighbours and then the label of
    that label, so labels travel exponentially far; it ends when nothing changes.
    """
    a, b = links.columns
    pairs = links.select(F.col(a).alias("node"), F.col(b).alias("other"))
    pairs = settle(pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct())
    labels = settle(pairs.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("component")))
    while True:
        seen = pairs.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("component").alias("low"))
        stepped = labels.join(seen, "node").select("node", F.col("component").alias("old"), F.least("component", "low").alias("near"))
        ahead = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        moved = settle(stepped.join(ahead, "near").select("node", "old", F.least("near", "far").alias("component")))
        labels = moved.drop("old")
        if moved.where("old != component").isEmpty():
            return labels
