"""Running totals over moments: the highest level that starts and ends of something reach.

Changes are added up per moment, then per slice of the day.  A slice is summed up
by its total and the highest running sum inside it; slices of one key are combined
from those pairs alone.  A busy key and day is therefore spread over many tasks,
and the last step sees at most one row per slice.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_MINUTES = 10


def _highest(level: Column, at: Column) -> Column:
    """Aggregate: the highest level, and the earliest moment that has it."""
    return F.min(F.struct((-level).alias("depth"), at.alias("at")))


def running_peaks(changes: DataFrame, keys: Sequence[str], at: str = "at", change: str = "change", slice_minutes: int = SLICE_MINUTES) -> DataFrame:
    """``keys, rises, falls, peak, peak_at`` of the running sum of ``change`` in the order of ``at``.

    All changes of one moment count before the level is read.  ``rises`` and ``falls``
    are the sums of positive and negative changes, both as positive numbers.  ``keys``
    must hold the day, since slices are times of the day.
    """
    c = F.col(change)
    moments = changes.groupBy(*keys, F.col(at).alias("at")).agg(
        F.sum(c).alias("change"), F.sum(F.greatest(c, F.lit(0))).alias("rises"), F.sum(F.greatest(-c, F.lit(0))).alias("falls")
    )
    moments = moments.withColumn("slice", F.floor((F.hour("at") * 60 + F.minute("at")) / slice_minutes))
    inside = Window.partitionBy(*keys, "slice").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slices = moments.withColumn("level", F.sum("change").over(inside)).groupBy(*keys, "slice").agg(
        F.sum("change").alias("change"), F.sum("rises").alias("rises"), F.sum("falls").alias("falls"), _highest(F.col("level"), F.col("at")).alias("top")
    )
    earlier = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    level = F.coalesce(F.sum("change").over(earlier), F.lit(0)) - F.col("top.depth")
    days = slices.withColumn("level", level).groupBy(*keys).agg(
        F.sum("rises").alias("rises"), F.sum("falls").alias("falls"), _highest(F.col("level"), F.col("top.at")).alias("top")
    )
    return days.select(*keys, "rises", "falls", (-F.col("top.depth")).alias("peak"), F.col("top.at").alias("peak_at"))
