"""Exact medians of counted values.

Values are counted before they are ordered, so a group costs as much as it has
different values, however many rows it holds.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def counted_medians(counted: DataFrame, keys: Sequence[str], value: str, count: str, name: str = "median") -> DataFrame:
    """``keys, count, name``: the total count and the median value, each value standing ``count`` times.

    The median of an even number of values is the mean of the middle two.
    """
    totals = counted.groupBy(*keys, F.col(value).alias("value")).agg(F.sum(count).alias("n"))
    group = Window.partitionBy(*keys)
    upto = F.sum("n").over(group.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = totals.withColumn("upto", upto).withColumn("total", F.sum("n").over(group))
    middle = lambda rank: F.min(F.when(F.col("upto") > F.floor(rank), F.col("value")))
    return placed.groupBy(*keys).agg(
        F.max("total").alias(count), ((middle((F.col("total") - 1) / 2) + middle(F.col("total") / 2)) / 2).alias(name)
    )
