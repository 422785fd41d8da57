"""The zone flow graph: PageRank, linked components and communities.

Edges are built from valid trips with one aggregation by (pickup id, dropoff
id); the iterations then run on that edge list, whose size is bounded by the
number of distinct routes, not by the number of trips.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions.validity import DROPOFF_ID, PICKUP_ID
from ridegrid.operators.graph import connected_components, pagerank, partner_communities
from ridegrid.plans.common import valid_trips
from ridegrid.sources import tables


def route_weights(trips: DataFrame) -> DataFrame:
    """``(src, dst, weight)``: valid trips per ordered (pickup id, dropoff id), self-loops included."""
    return (
        valid_trips(trips)
        .groupBy(F.col(PICKUP_ID).alias("src"), F.col(DROPOFF_ID).alias("dst"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def undirected_weights(trips: DataFrame) -> DataFrame:
    """``(a, b, weight)`` with ``a < b``: valid trips between two different ids in either direction."""
    r = route_weights(trips).where(F.col("src") != F.col("dst"))
    return r.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(
        F.sum("weight").alias("weight")
    )


def zone_flow_pagerank(spark: SparkSession, root: str, damping: float = 0.85) -> DataFrame:
    """PageRank score of every zone id in the weighted trip flow graph."""
    edges = route_weights(tables.trip_records(spark, root))
    return pagerank(edges, damping=damping).select(F.col("node").alias("LocationID"), "score")


def zone_connected_components(spark: SparkSession, root: str, min_trips: int = 20) -> DataFrame:
    """Connected components of the graph linking ids with at least ``min_trips`` trips between them."""
    links = undirected_weights(tables.trip_records(spark, root)).where(F.col("weight") >= min_trips)
    comp = connected_components(links.select("a", "b"))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("LocationID"), "component", "component_size"
    )


def zone_flow_communities(spark: SparkSession, root: str, min_trips: int = 1) -> DataFrame:
    """Communities of zones exchanging many trips, by their strongest partners.

    Returns one row per zone id with its community label (the id of a member
    zone) and the community's size.
    """
    links = undirected_weights(tables.trip_records(spark, root)).where(F.col("weight") >= min_trips)
    comm = partner_communities(links)
    sizes = comm.groupBy("community").agg(F.count(F.lit(1)).alias("community_size"))
    return comm.join(sizes, "community").select(F.col("node").alias("LocationID"), "community", "community_size")
