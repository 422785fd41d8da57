"""Mergeable partial aggregates (eager aggregation before the lookup join).

Aggregating the fact table by zone id before joining the lookup turns a join of
every trip into a join of a few hundred rows (Yan and Larson's eager
aggregation).  Counts and sums are mergeable: partials of disjoint row sets
add up to the partials of their union, so later reports re-aggregate them by
borough, zone or any lookup attribute without touching the trips again.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partials(df: DataFrame, keys: Sequence[str], value: str | None = None) -> DataFrame:
    """Per key: ``trip_count`` rows and, with ``value``, ``fare_sum`` of it."""
    aggs = [F.count(F.lit(1)).alias("trip_count")]
    if value is not None:
        aggs.append(F.sum(value).alias("fare_sum"))
    return df.groupBy(*keys).agg(*aggs)


def merge_partials(df: DataFrame, keys: Sequence[str], with_sum: bool = True) -> DataFrame:
    """Re-aggregate partials by coarser ``keys``: counts and sums add up."""
    aggs = [F.sum("trip_count").alias("trip_count")]
    if with_sum:
        aggs.append(F.sum("fare_sum").alias("fare_sum"))
    return df.groupBy(*keys).agg(*aggs)
