"""Approximate answers that stay cheap over the full trip history.

* fare quantiles from a mergeable quantile sketch (``percentile_approx``);
* distinct routes from HyperLogLog++ (``approx_count_distinct``);
* heavy-hitter routes from per-partition Misra-Gries summaries;
* a borough summary estimated from a Bernoulli sample of rows.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions.time import month_label
from ridegrid.functions.validity import DROPOFF_ID, FARE, PICKUP_ID
from ridegrid.operators.lookup import attach
from ridegrid.operators.partials import merge_partials, partials
from ridegrid.operators.sketches import heavy_hitters
from ridegrid.plans.common import CLEAN_ZONES_SQL, VALID_TRIPS_SQL, trips_and_clean_zones, valid_trips
from ridegrid.plans.reports import pickup_role
from ridegrid.sources import tables

QUANTILE_ACCURACY = 10_000


def approx_fare_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile fare per pickup borough from a quantile sketch
    (rank error at most 1/10,000 of the borough's trips); counts are exact."""
    trips, zones = trips_and_clean_zones(spark, root)
    rows = attach(valid_trips(trips).select(PICKUP_ID, FARE), pickup_role(zones, ("Borough",)), PICKUP_ID)
    agg = rows.groupBy("pickup_borough").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.percentile_approx(FARE, [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return agg.select(
        "pickup_borough",
        "trip_count",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


# Exact counts and quantiles; the sketch answers are checked against these ranks.
FARE_QUANTILES_EXACT_SQL = f"""
WITH {VALID_TRIPS_SQL}, {CLEAN_ZONES_SQL}
SELECT z.Borough AS pickup_borough, t.base_passenger_fare AS fare
FROM valid t LEFT JOIN clean_zones z ON t.PULocationID = z.LocationID
"""


def approx_distinct_routes(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Exact trip count and HyperLogLog++ estimate of distinct routes per pickup month."""
    trips = tables.trip_records(spark, root)
    rows = trips.where(F.col(PICKUP_ID).isNotNull() & F.col(DROPOFF_ID).isNotNull()).withColumn(
        "pickup_month", month_label(F.col("pickup_datetime"))
    )
    return rows.groupBy("pickup_month").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.approx_count_distinct(F.struct(PICKUP_ID, DROPOFF_ID), rsd).alias("routes"),
    )


DISTINCT_ROUTES_EXACT_SQL = """
SELECT strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trip_count,
       count(DISTINCT (PULocationID, DOLocationID)) AS routes
FROM trip_records WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
GROUP BY ALL
"""


def approx_top_routes(spark: SparkSession, root: str, support: float = 0.005, counters: int = 2000) -> DataFrame:
    """Routes carrying at least ``support`` of valid trips, found in one pass.

    With 2,000 counters per partition summary the estimate is at most n/2,001
    below the truth, so every route at 0.5 % appears, none below 0.45 % does,
    and ``est_trips`` is within 0.05 % of n.
    """
    v = valid_trips(tables.trip_records(spark, root))
    hh = heavy_hitters(v, [PICKUP_ID, DROPOFF_ID], support, counters)
    return hh.select(PICKUP_ID, DROPOFF_ID, F.col("est_count").alias("est_trips"))


ROUTE_COUNTS_EXACT_SQL = f"""
WITH {VALID_TRIPS_SQL}
SELECT PULocationID, DOLocationID, count(*) AS trips, sum(count(*)) OVER () AS n
FROM valid GROUP BY ALL
"""


def sampled_borough_summary(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 20200101) -> DataFrame:
    """Borough summary estimated from a Bernoulli sample: each trip row kept with probability ``fraction``."""
    trips, zones = trips_and_clean_zones(spark, root)
    sample = trips.sample(withReplacement=False, fraction=fraction, seed=seed)
    parts = partials(valid_trips(sample), [PICKUP_ID], FARE)
    merged = merge_partials(attach(parts, pickup_role(zones, ("Borough",)), PICKUP_ID), ["pickup_borough"])
    return merged.select(
        "pickup_borough",
        F.col("trip_count").alias("sampled_trips"),
        (F.col("trip_count") / F.lit(fraction)).alias("est_trips"),
        (F.col("fare_sum") / F.col("trip_count")).alias("est_avg_fare"),
    )
