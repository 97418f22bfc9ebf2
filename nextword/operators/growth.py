"""How large the n-gram library is after each day, from the changes of its counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sizes_by_day(totals: DataFrame, days: DataFrame, threshold: int = 20, by: tuple = ("ngram",)) -> DataFrame:
    """Distinct and frequent n-grams after each day: ``day, distinct_ngrams, frequent_ngrams``.

    ``totals`` has ``ngram, day, count``, an n-gram's total after each day that changed
    it. A change matters when it crosses 1 or the threshold, upwards or downwards; the
    crossings of a day are summed, and the sums run on over the days. ``days`` lists the
    days to report, also those without changes. ``by`` are the columns that tell n-grams
    apart; name those that the totals are already dealt by.
    """
    before = F.coalesce(F.lag("count").over(Window.partitionBy(*by).orderBy("day")), F.lit(0))
    steps = totals.select("day", "count", before.alias("before"))

    def crossings(level: int) -> Column:
        return F.sum((F.col("count") >= level).cast("int") - (F.col("before") >= level).cast("int"))

    per_day = steps.groupBy("day").agg(crossings(1).alias("distinct"), crossings(threshold).alias("frequent"))
    # One row per calendar day.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("day").distinct().join(per_day, "day", "left").select(
        "day",
        F.coalesce(F.sum("distinct").over(so_far), F.lit(0)).cast("long").alias("distinct_ngrams"),
        F.coalesce(F.sum("frequent").over(so_far), F.lit(0)).cast("long").alias("frequent_ngrams"),
    )
