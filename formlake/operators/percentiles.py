"""Exact percentiles of any number of groups by counting and selecting.

A percentile is the value at a rank.  Values are read as numbers of three digits in base
2**20.  Counting the first digit tells in which digit each wanted rank lies; the next pass
counts the next digit of only those values.  Counts combine before the shuffle, and what
meets in one task is at most one count for each digit, however many values a group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIGIT = 20
#: Values from -OFFSET up to OFFSET have three digits once it is added.
OFFSET = 1 << 3 * DIGIT - 1


def exact_percentiles(values: DataFrame, key: list[str], value: str, percents: tuple[int, ...]) -> DataFrame:
    """Per group, the smallest value that at least ``p`` percent of its values do not
    exceed, as column ``p<percent>`` for each of ``percents`` (1 to 100).

    ``value`` is a whole number within 2**59 of zero; nulls do not count, and a group
    without any other value has no row.  A null in the key is a group like any other.
    ``values`` is read four times, so pass a written table."""
    found = values.where(F.col(value).isNotNull()).select(*key, (F.col(value).cast("long") + OFFSET).alias("_v"))
    same = F.struct(*key)
    found = found.select(same.alias("_key"), "_v")
    wanted = found.groupBy("_key").agg(F.count("*").alias("_n")).select(
        "_key", F.explode(F.array(*map(F.lit, percents))).alias("_percent"), "_n", F.lit(0).cast("long").alias("_head")).select(
        "_key", "_percent", "_head", F.expr("(_n * _percent + 99) DIV 100").alias("_rank"))
    for shift in (2 * DIGIT, DIGIT, 0):
        near = wanted.select(F.col("_key").alias("_in"), F.col("_head").alias("_under")).distinct()
        digits = found.select("_key", F.shiftright("_v", shift).alias("_next"))
        counts = digits.join(near, F.col("_key").eqNullSafe(F.col("_in")) & (F.shiftright("_next", DIGIT) == F.col("_under"))).groupBy(
            "_in", "_under", "_next").agg(F.count("*").alias("_count"))
        order = Window.partitionBy("_in", "_under").orderBy("_next")
        counts = counts.select("*", F.sum("_count").over(order).alias("_upto"))
        wanted = wanted.join(counts, F.col("_key").eqNullSafe(F.col("_in")) & (F.col("_head") == F.col("_under"))).where("_upto >= _rank").groupBy(
            "_key", "_percent").agg(F.min(F.struct("_next", (F.col("_rank") - F.col("_upto") + F.col("_count")).alias("rank"))).alias("_first")).select(
            "_key", "_percent", F.col("_first._next").alias("_head"), F.col("_first.rank").alias("_rank"))
    return wanted.groupBy("_key").agg(*(
        F.max(F.when(F.col("_percent") == p, F.col("_head") - OFFSET)).alias(f"p{p}") for p in percents)).select("_key.*", *(f"p{p}" for p in percents))
