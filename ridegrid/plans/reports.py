"""Borough and zone reports over valid trips.

Every report here follows the same plan shape:

    trips -> valid -> partial aggregate by zone id (and other keys)
          -> broadcast join of the clean lookup -> merge partials by name

The fact table is aggregated map-side by zone id before anything is joined, so
the join sees at most one row per id and key, and a hot zone (one zone may
hold a large share of all trips) costs no more than any other: its rows are
combined inside each scan task before the shuffle.  Names are compared exactly
as stored (case, spaces, accents and the text ``N/A`` all matter).
"""
from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegrid.functions.rounding import round_half_even, round_half_up
from ridegrid.functions.text import MISSING_TEXT_TOKENS
from ridegrid.functions.time import month_label
from ridegrid.functions.validity import DROPOFF_ID, FARE, PICKUP_ID
from ridegrid.operators.lookup import ZONE_COLUMNS, attach, clean_zones, role
from ridegrid.operators.partials import merge_partials, partials
from ridegrid.operators.ranking import top_n_with_ties
from ridegrid.plans.common import (
    CLEAN_ZONES_SQL,
    VALID_TRIPS_SQL,
    sql_round_half_even,
    sql_round_half_up,
    trips_and_clean_zones,
    valid_trips,
)
from ridegrid.sources import tables


def pickup_role(zones: DataFrame, attrs=("Borough", "Zone")) -> DataFrame:
    """The clean lookup keyed by ``PULocationID`` with ``pickup_*`` attributes."""
    return role(zones, PICKUP_ID, "pickup", attrs)


def dropoff_role(zones: DataFrame, attrs=("Borough", "Zone")) -> DataFrame:
    """The clean lookup keyed by ``DOLocationID`` with ``dropoff_*`` attributes."""
    return role(zones, DROPOFF_ID, "dropoff", attrs)


# --------------------------------------------------------------------------
# location partials


def location_partials_from(trips: DataFrame) -> DataFrame:
    """Count and fare sum of valid trips per pickup id, ids without a lookup row included."""
    return partials(valid_trips(trips), [PICKUP_ID], FARE)


def location_partials(spark: SparkSession, root: str) -> DataFrame:
    """Mergeable count and fare sum of valid trips per pickup id, persisted (memory, then disk)
    so later results of the same run -- borough summary, top zones, top locations -- reuse
    them instead of reading the trips again.  One row per pickup id, so the cache stays small."""
    return location_partials_from(tables.trip_records(spark, root)).persist(StorageLevel.MEMORY_AND_DISK)


LOCATION_PARTIALS_SQL = f"""
WITH {VALID_TRIPS_SQL}
SELECT PULocationID, count(*) AS trip_count, sum(base_passenger_fare) AS fare_sum
FROM valid GROUP BY PULocationID
"""


# --------------------------------------------------------------------------
# borough summary and its variants


def borough_summary_from_partials(parts: DataFrame, zones: DataFrame) -> DataFrame:
    """Trip count and mean fare (half up, 2 decimals) per pickup borough, NULL borough kept."""
    joined = attach(parts, pickup_role(zones, ("Borough",)), PICKUP_ID)
    merged = merge_partials(joined, ["pickup_borough"])
    return merged.select(
        "pickup_borough",
        "trip_count",
        round_half_up(F.col("fare_sum") / F.col("trip_count")).alias("avg_fare"),
    )


def borough_summary_from(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Borough summary of a trip table and a clean lookup (aggregate first, then join)."""
    return borough_summary_from_partials(location_partials_from(trips), zones)


def borough_summary(spark: SparkSession, root: str) -> DataFrame:
    """Trip count and mean fare of valid trips per pickup borough."""
    trips, zones = trips_and_clean_zones(spark, root)
    return borough_summary_from(trips, zones)


BOROUGH_SUMMARY_SQL = f"""
WITH {VALID_TRIPS_SQL}, {CLEAN_ZONES_SQL}
SELECT z.Borough AS pickup_borough, count(*) AS trip_count,
       {sql_round_half_up("avg(t.base_passenger_fare)")} AS avg_fare
FROM valid t LEFT JOIN clean_zones z ON t.PULocationID = z.LocationID
GROUP BY z.Borough
"""


def borough_summary_half_even_from_partials(parts: DataFrame, zones: DataFrame) -> DataFrame:
    """Matched trips only, mean fare rounded half to even, no NULL borough row."""
    joined = attach(parts, pickup_role(zones, ("Borough",)), PICKUP_ID, how="inner")
    merged = merge_partials(joined.where(F.col("pickup_borough").isNotNull()), ["pickup_borough"])
    return merged.select(
        "pickup_borough",
        "trip_count",
        round_half_even(F.col("fare_sum") / F.col("trip_count")).alias("avg_fare"),
    )


def borough_summary_half_even(spark: SparkSession, root: str) -> DataFrame:
    """Borough summary with half-even rounding and unmatched trips left out."""
    trips, zones = trips_and_clean_zones(spark, root)
    return borough_summary_half_even_from_partials(location_partials_from(trips), zones)


BOROUGH_SUMMARY_HALF_EVEN_SQL = f"""
WITH {VALID_TRIPS_SQL}, {CLEAN_ZONES_SQL}
SELECT z.Borough AS pickup_borough, count(*) AS trip_count,
       {sql_round_half_even("sum(t.base_passenger_fare) / count(*)")} AS avg_fare
FROM valid t JOIN clean_zones z ON t.PULocationID = z.LocationID
GROUP BY z.Borough
"""


def dropoff_borough_summary(spark: SparkSession, root: str) -> DataFrame:
    """Trip count and mean fare of valid trips per dropoff borough."""
    trips, zones = trips_and_clean_zones(spark, root)
    parts = partials(valid_trips(trips), [DROPOFF_ID], FARE)
    joined = attach(parts, dropoff_role(zones, ("Borough",)), DROPOFF_ID)
    merged = merge_partials(joined, ["dropoff_borough"])
    return merged.select(
        "dropoff_borough",
        "trip_count",
        round_half_up(F.col("fare_sum") / F.col("trip_count")).alias("avg_fare"),
    )


DROPOFF_BOROUGH_SUMMARY_SQL = f"""
WITH {VALID_TRIPS_SQL}, {CLEAN_ZONES_SQL}
SELECT z.Borough AS dropoff_borough, count(*) AS trip_count,
       {sql_round_half_up("avg(t.base_passenger_fare)")} AS avg_fare
FROM valid t LEFT JOIN clean_zones z ON t.DOLocationID = z.LocationID
GROUP BY z.Borough
"""


def monthly_borough_summary(spark: SparkSession, root: str) -> DataFrame:
    """Valid trips and mean fare per pickup month and pickup borough."""
    trips, zones = trips_and_clean_zones(spark, root)
    v = valid_trips(trips).withColumn("pickup_month", month_label(F.col("pickup_datetime")))
    parts = partials(v, [PICKUP_ID, "pickup_month"], FARE)
    joined = attach(parts, pickup_role(zones, ("Borough",)), PICKUP_ID)
    merged = merge_partials(joined, ["pickup_month", "pickup_borough"])
    return merged.select(
        "pickup_month",
        "pickup_borough",
        "trip_count",
        round_half_up(F.col("fare_sum") / F.col("trip_count")).alias("avg_fare"),
    )


MONTHLY_BOROUGH_SUMMARY_SQL = f"""
WITH {VALID_TRIPS_SQL}, {CLEAN_ZONES_SQL}
SELECT strftime(t.pickup_datetime, '%Y-%m') AS pickup_month, z.Borough AS pickup_borough,
       count(*) AS trip_count, {sql_round_half_up("avg(t.base_passenger_fare)")} AS avg_fare
FROM valid t LEFT JOIN clean_zones z ON t.PULocationID = z.LocationID
GROUP BY ALL
"""


# --------------------------------------------------------------------------
# rankings


def top_zones_from_partials(parts: DataFrame, zones: DataFrame, n: int = 3) -> DataFrame:
    """Busiest pickup zone names per pickup borough, ties included."""
    joined = attach(parts, pickup_role(zones), PICKUP_ID)
    counts = merge_partials(joined, ["pickup_borough", "pickup_zone"], with_sum=False)
    return top_n_with_ties(counts, ["pickup_borough"], "trip_count", n)


def top_zones(spark: SparkSession, root: str) -> DataFrame:
    """The three busiest pickup zone names in each pickup borough, ties included."""
    trips, zones = trips_and_clean_zones(spark, root)
    return top_zones_from_partials(location_partials_from(trips), zones)


TOP_ZONES_SQL = f"""
WITH {VALID_TRIPS_SQL}, {CLEAN_ZONES_SQL},
counts AS (
  SELECT z.Borough AS pickup_borough, z.Zone AS pickup_zone, count(*) AS trip_count
  FROM valid t LEFT JOIN clean_zones z ON t.PULocationID = z.LocationID
  GROUP BY ALL
)
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY pickup_borough ORDER BY trip_count DESC) AS BIGINT) AS rank
  FROM counts
) WHERE rank <= 3
"""


def na_clean_zones(zones: DataFrame) -> DataFrame:
    """Lookup with missing-value texts read as missing and incomplete rows dropped."""
    return clean_zones(zones, required=ZONE_COLUMNS, na_tokens=MISSING_TEXT_TOKENS)


def top_locations_from_partials(parts: DataFrame, na_zones: DataFrame, n: int = 3) -> DataFrame:
    """Busiest pickup ids per borough with every zone column; unmatched ids left out."""
    dim = na_zones.select(
        F.col("LocationID").alias(PICKUP_ID),
        F.col("Borough").alias("pickup_borough"),
        F.col("Zone").alias("pickup_zone"),
        "service_zone",
    )
    joined = attach(parts.select(PICKUP_ID, "trip_count"), dim, PICKUP_ID, how="inner")
    ranked = top_n_with_ties(joined, ["pickup_borough"], "trip_count", n)
    return ranked.select(PICKUP_ID, "pickup_borough", "pickup_zone", "service_zone", "trip_count", "rank")


def top_locations(spark: SparkSession, root: str) -> DataFrame:
    """The three busiest pickup ids per borough, lookup N/A texts read as missing."""
    trips = tables.trip_records(spark, root)
    zones = na_clean_zones(tables.zone_lookup(spark, root))
    return top_locations_from_partials(location_partials_from(trips), zones)


NA_TOKENS_SQL = ", ".join("'" + t + "'" for t in MISSING_TEXT_TOKENS)

NA_CLEAN_ZONES_SQL = f"""na_zones AS (
  SELECT LocationID, Borough, Zone, service_zone FROM (
    SELECT *, row_number() OVER (PARTITION BY LocationID ORDER BY Zone, Borough, service_zone) AS rn
    FROM (
      SELECT LocationID,
             CASE WHEN Borough IN ({NA_TOKENS_SQL}) THEN NULL ELSE Borough END AS Borough,
             CASE WHEN Zone IN ({NA_TOKENS_SQL}) THEN NULL ELSE Zone END AS Zone,
             CASE WHEN service_zone IN ({NA_TOKENS_SQL}) THEN NULL ELSE service_zone END AS service_zone
      FROM zone_lookup)
    WHERE LocationID IS NOT NULL AND Borough IS NOT NULL AND Zone IS NOT NULL
      AND service_zone IS NOT NULL
  ) WHERE rn = 1
)"""

TOP_LOCATIONS_SQL = f"""
WITH {VALID_TRIPS_SQL}, {NA_CLEAN_ZONES_SQL},
counts AS (
  SELECT t.PULocationID, z.Borough AS pickup_borough, z.Zone AS pickup_zone, z.service_zone,
         count(*) AS trip_count
  FROM valid t JOIN na_zones z ON t.PULocationID = z.LocationID
  GROUP BY ALL
)
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY pickup_borough ORDER BY trip_count DESC) AS BIGINT) AS rank
  FROM counts
) WHERE rank <= 3
"""


def top_dropoff_locations_from(trips: DataFrame, na_zones: DataFrame, n: int = 3) -> DataFrame:
    """Busiest dropoff ids per borough with every zone column; unmatched ids left out."""
    dim = role(na_zones, DROPOFF_ID, "dropoff", ("Borough", "Zone", "service_zone")).withColumnRenamed("dropoff_service_zone", "service_zone")
    joined = attach(partials(valid_trips(trips), [DROPOFF_ID]), dim, DROPOFF_ID, how="inner")
    ranked = top_n_with_ties(joined, ["dropoff_borough"], "trip_count", n)
    return ranked.select(DROPOFF_ID, "dropoff_borough", "dropoff_zone", "service_zone", "trip_count", "rank")


def top_dropoff_locations(spark: SparkSession, root: str) -> DataFrame:
    """The three busiest dropoff ids per dropoff borough, lookup N/A texts read as missing."""
    return top_dropoff_locations_from(tables.trip_records(spark, root), na_clean_zones(tables.zone_lookup(spark, root)))


TOP_DROPOFF_LOCATIONS_SQL = f"""
WITH {VALID_TRIPS_SQL}, {NA_CLEAN_ZONES_SQL},
counts AS (
  SELECT t.DOLocationID, z.Borough AS dropoff_borough, z.Zone AS dropoff_zone, z.service_zone, count(*) AS trip_count
  FROM valid t JOIN na_zones z ON t.DOLocationID = z.LocationID
  GROUP BY ALL
)
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY dropoff_borough ORDER BY trip_count DESC) AS BIGINT) AS rank
  FROM counts
) WHERE rank <= 3
"""


def monthly_top_zones(spark: SparkSession, root: str) -> DataFrame:
    """The three busiest pickup zones of each borough in each pickup month, ties included."""
    trips, zones = trips_and_clean_zones(spark, root)
    v = valid_trips(trips).withColumn("pickup_month", month_label(F.col("pickup_datetime")))
    parts = partials(v, [PICKUP_ID, "pickup_month"])
    joined = attach(parts, pickup_role(zones), PICKUP_ID)
    counts = merge_partials(joined, ["pickup_month", "pickup_borough", "pickup_zone"], with_sum=False)
    return top_n_with_ties(counts, ["pickup_month", "pickup_borough"], "trip_count", 3)


MONTHLY_TOP_ZONES_SQL = f"""
WITH {VALID_TRIPS_SQL}, {CLEAN_ZONES_SQL},
counts AS (
  SELECT strftime(t.pickup_datetime, '%Y-%m') AS pickup_month,
         z.Borough AS pickup_borough, z.Zone AS pickup_zone, count(*) AS trip_count
  FROM valid t LEFT JOIN clean_zones z ON t.PULocationID = z.LocationID
  GROUP BY ALL
)
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY pickup_month, pickup_borough
                              ORDER BY trip_count DESC) AS BIGINT) AS rank
  FROM counts
) WHERE rank <= 3
"""


def top_routes_per_borough(spark: SparkSession, root: str) -> DataFrame:
    """The three most frequent (pickup id, dropoff id) routes per pickup borough."""
    trips, zones = trips_and_clean_zones(spark, root)
    parts = partials(valid_trips(trips), [PICKUP_ID, DROPOFF_ID], FARE)
    joined = attach(parts, pickup_role(zones, ("Borough",)), PICKUP_ID)
    ranked = top_n_with_ties(joined, ["pickup_borough"], "trip_count", 3)
    return ranked.select(
        "pickup_borough",
        PICKUP_ID,
        DROPOFF_ID,
        "trip_count",
        (F.col("fare_sum") / F.col("trip_count")).alias("avg_fare"),
        "rank",
    )


TOP_ROUTES_PER_BOROUGH_SQL = f"""
WITH {VALID_TRIPS_SQL}, {CLEAN_ZONES_SQL},
routes AS (
  SELECT z.Borough AS pickup_borough, t.PULocationID, t.DOLocationID,
         count(*) AS trip_count, avg(t.base_passenger_fare) AS avg_fare
  FROM valid t LEFT JOIN clean_zones z ON t.PULocationID = z.LocationID
  GROUP BY ALL
)
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY pickup_borough ORDER BY trip_count DESC) AS BIGINT) AS rank
  FROM routes
) WHERE rank <= 3
"""


# --------------------------------------------------------------------------
# flows between boroughs


def borough_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Valid trips, mean fare and share for every pickup-to-dropoff borough pair."""
    trips, zones = trips_and_clean_zones(spark, root)
    parts = partials(valid_trips(trips), [PICKUP_ID, DROPOFF_ID], FARE)
    joined = attach(parts, pickup_role(zones, ("Borough",)), PICKUP_ID)
    joined = attach(joined, dropoff_role(zones, ("Borough",)), DROPOFF_ID)
    merged = merge_partials(joined, ["pickup_borough", "dropoff_borough"])
    per_pickup = Window.partitionBy("pickup_borough")
    return merged.select(
        "pickup_borough",
        "dropoff_borough",
        "trip_count",
        (F.col("fare_sum") / F.col("trip_count")).alias("avg_fare"),
        (F.col("trip_count") / F.sum("trip_count").over(per_pickup)).alias("share"),
    )


BOROUGH_FLOW_MATRIX_SQL = f"""
WITH {VALID_TRIPS_SQL}, {CLEAN_ZONES_SQL},
pairs AS (
  SELECT p.Borough AS pickup_borough, d.Borough AS dropoff_borough,
         count(*) AS trip_count, avg(t.base_passenger_fare) AS avg_fare
  FROM valid t
  LEFT JOIN clean_zones p ON t.PULocationID = p.LocationID
  LEFT JOIN clean_zones d ON t.DOLocationID = d.LocationID
  GROUP BY ALL
)
SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY pickup_borough) AS share FROM pairs
"""


def cross_borough_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of valid trips per pickup borough and hour that end in another borough."""
    trips, zones = trips_and_clean_zones(spark, root)
    v = valid_trips(trips).withColumn("hour", F.hour("pickup_datetime"))
    parts = partials(v, [PICKUP_ID, DROPOFF_ID, "hour"])
    joined = attach(parts, pickup_role(zones, ("Borough",)), PICKUP_ID, how="inner")
    joined = attach(joined, dropoff_role(zones, ("Borough",)), DROPOFF_ID, how="inner")
    crossing = F.when(F.col("pickup_borough") != F.col("dropoff_borough"), F.col("trip_count")).otherwise(0)
    agg = joined.groupBy("pickup_borough", "hour").agg(
        F.sum("trip_count").alias("trips"), F.sum(crossing).alias("crossing")
    )
    return agg.withColumn("crossing_share", F.col("crossing") / F.col("trips"))


CROSS_BOROUGH_SHARE_SQL = f"""
WITH {VALID_TRIPS_SQL}, {CLEAN_ZONES_SQL}
SELECT p.Borough AS pickup_borough, CAST(hour(t.pickup_datetime) AS INTEGER) AS hour,
       count(*) AS trips, CAST(sum(CASE WHEN p.Borough <> d.Borough THEN 1 ELSE 0 END) AS BIGINT) AS crossing,
       sum(CASE WHEN p.Borough <> d.Borough THEN 1 ELSE 0 END) / count(*) AS crossing_share
FROM valid t
JOIN clean_zones p ON t.PULocationID = p.LocationID
JOIN clean_zones d ON t.DOLocationID = d.LocationID
GROUP BY ALL
"""


# --------------------------------------------------------------------------
# time-of-day and unit-rate reports


def hourly_demand_profile(spark: SparkSession, root: str) -> DataFrame:
    """Valid pickups and mean trip time by pickup borough, day of week (1 = Monday) and hour."""
    trips, zones = trips_and_clean_zones(spark, root)
    v = valid_trips(trips).withColumns(
        {
            "day_of_week": (F.weekday(F.to_date("pickup_datetime")) + 1).cast("int"),
            "hour": F.hour("pickup_datetime"),
        }
    )
    parts = v.groupBy(PICKUP_ID, "day_of_week", "hour").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("trip_time").alias("time_sum"),
        F.count("trip_time").alias("time_n"),
    )
    joined = attach(parts, pickup_role(zones, ("Borough",)), PICKUP_ID)
    agg = joined.groupBy("pickup_borough", "day_of_week", "hour").agg(
        F.sum("trip_count").alias("trip_count"),
        (F.sum("time_sum") / F.sum("time_n")).alias("avg_trip_time"),
    )
    return agg


HOURLY_DEMAND_PROFILE_SQL = f"""
WITH {VALID_TRIPS_SQL}, {CLEAN_ZONES_SQL}
SELECT z.Borough AS pickup_borough, CAST(isodow(t.pickup_datetime) AS INTEGER) AS day_of_week,
       CAST(hour(t.pickup_datetime) AS INTEGER) AS hour, count(*) AS trip_count,
       avg(t.trip_time) AS avg_trip_time
FROM valid t LEFT JOIN clean_zones z ON t.PULocationID = z.LocationID
GROUP BY ALL
"""


def trip_speed_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Average speed (total miles over total hours) by pickup borough and pickup hour."""
    trips, zones = trips_and_clean_zones(spark, root)
    v = trips.where(
        F.col(PICKUP_ID).isNotNull()
        & (F.col("trip_miles") > 0)
        & (F.col("trip_miles") < 200)
        & F.col("trip_time").between(60, 14400)
    ).withColumn("hour", F.hour("pickup_datetime"))
    parts = v.groupBy(PICKUP_ID, "hour").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_miles").alias("miles"),
        F.sum("trip_time").alias("seconds"),
    )
    joined = attach(parts, pickup_role(zones, ("Borough",)), PICKUP_ID)
    agg = joined.groupBy("pickup_borough", "hour").agg(
        F.sum("trips").alias("trips"), F.sum("miles").alias("miles"), F.sum("seconds").alias("seconds")
    )
    return agg.select("pickup_borough", "hour", "trips", (F.col("miles") / (F.col("seconds") / 3600.0)).alias("mph"))


TRIP_SPEED_BY_HOUR_SQL = f"""
WITH {CLEAN_ZONES_SQL}
SELECT z.Borough AS pickup_borough, CAST(hour(t.pickup_datetime) AS INTEGER) AS hour,
       count(*) AS trips, sum(t.trip_miles) / (sum(t.trip_time) / 3600.0) AS mph
FROM trip_records t LEFT JOIN clean_zones z ON t.PULocationID = z.LocationID
WHERE t.PULocationID IS NOT NULL AND t.trip_miles > 0 AND t.trip_miles < 200
  AND t.trip_time BETWEEN 60 AND 14400
GROUP BY ALL
"""


def fare_per_mile_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Total fare over total miles and over total minutes per pickup borough."""
    trips, zones = trips_and_clean_zones(spark, root)
    v = valid_trips(trips).where((F.col("trip_miles") > 0) & (F.col("trip_time") > 0))
    parts = v.groupBy(PICKUP_ID).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum(FARE).alias("fare"),
        F.sum("trip_miles").alias("miles"),
        F.sum("trip_time").alias("seconds"),
    )
    joined = attach(parts, pickup_role(zones, ("Borough",)), PICKUP_ID)
    agg = joined.groupBy("pickup_borough").agg(
        F.sum("trip_count").alias("trip_count"),
        F.sum("fare").alias("fare"),
        F.sum("miles").alias("miles"),
        F.sum("seconds").alias("seconds"),
    )
    return agg.select(
        "pickup_borough",
        "trip_count",
        (F.col("fare") / F.col("miles")).alias("fare_per_mile"),
        (F.col("fare") / (F.col("seconds") / 60.0)).alias("fare_per_minute"),
    )


FARE_PER_MILE_BY_BOROUGH_SQL = f"""
WITH {VALID_TRIPS_SQL}, {CLEAN_ZONES_SQL}
SELECT z.Borough AS pickup_borough, count(*) AS trip_count,
       sum(t.base_passenger_fare) / sum(t.trip_miles) AS fare_per_mile,
       sum(t.base_passenger_fare) / (sum(t.trip_time) / 60.0) AS fare_per_minute
FROM valid t LEFT JOIN clean_zones z ON t.PULocationID = z.LocationID
WHERE t.trip_miles > 0 AND t.trip_time > 0
GROUP BY ALL
"""


def tip_rate_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Share of tipped trips and tips over fares per pickup borough and licence."""
    trips, zones = trips_and_clean_zones(spark, root)
    v = valid_trips(trips).where(F.col("tips").isNotNull())
    parts = v.groupBy(PICKUP_ID, "hvfhs_license_num").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count(F.when(F.col("tips") > 0, 1)).alias("tipped"),
        F.sum("tips").alias("tips"),
        F.sum(FARE).alias("fare"),
    )
    joined = attach(parts, pickup_role(zones, ("Borough",)), PICKUP_ID)
    agg = joined.groupBy("pickup_borough", "hvfhs_license_num").agg(
        F.sum("trip_count").alias("trip_count"),
        F.sum("tipped").alias("tipped"),
        F.sum("tips").alias("tips"),
        F.sum("fare").alias("fare"),
    )
    return agg.select(
        "pickup_borough",
        "hvfhs_license_num",
        "trip_count",
        (F.col("tipped") / F.col("trip_count")).alias("tipped_share"),
        (F.col("tips") / F.col("fare")).alias("tip_ratio"),
    )


TIP_RATE_BY_BOROUGH_SQL = f"""
WITH {VALID_TRIPS_SQL}, {CLEAN_ZONES_SQL}
SELECT z.Borough AS pickup_borough, t.hvfhs_license_num, count(*) AS trip_count,
       avg(CASE WHEN t.tips > 0 THEN 1.0 ELSE 0.0 END) AS tipped_share,
       sum(t.tips) / sum(t.base_passenger_fare) AS tip_ratio
FROM valid t LEFT JOIN clean_zones z ON t.PULocationID = z.LocationID
WHERE t.tips IS NOT NULL
GROUP BY ALL
"""


# --------------------------------------------------------------------------
# rollup


def borough_zone_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Trip counts and fare totals by zone, with borough subtotals and a grand total."""
    trips, zones = trips_and_clean_zones(spark, root)
    joined = attach(location_partials_from(trips), pickup_role(zones), PICKUP_ID)
    rolled = joined.rollup("pickup_borough", "pickup_zone").agg(
        F.sum("trip_count").alias("trip_count"),
        F.sum("fare_sum").alias("fare_total"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, "zone").when(F.col("gid") == 1, "borough").otherwise("total")
    return rolled.select(level.alias("level"), "pickup_borough", "pickup_zone", "trip_count", "fare_total")


BOROUGH_ZONE_ROLLUP_SQL = f"""
WITH {VALID_TRIPS_SQL}, {CLEAN_ZONES_SQL},
e AS (
  SELECT z.Borough AS pickup_borough, z.Zone AS pickup_zone, t.base_passenger_fare
  FROM valid t LEFT JOIN clean_zones z ON t.PULocationID = z.LocationID
)
SELECT CASE grouping(pickup_borough, pickup_zone) WHEN 0 THEN 'zone' WHEN 1 THEN 'borough'
            ELSE 'total' END AS level,
       pickup_borough, pickup_zone, count(*) AS trip_count, sum(base_passenger_fare) AS fare_total
FROM e GROUP BY ROLLUP (pickup_borough, pickup_zone)
"""


# --------------------------------------------------------------------------
# the dropoff role and licences


def dropoff_top_zones(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The three busiest dropoff zone names in each dropoff borough by valid trips, ties included."""
    trips, zones = trips_and_clean_zones(spark, root)
    parts = partials(valid_trips(trips), [DROPOFF_ID])
    joined = attach(parts, dropoff_role(zones), DROPOFF_ID)
    counts = merge_partials(joined, ["dropoff_borough", "dropoff_zone"], with_sum=False)
    return top_n_with_ties(counts, ["dropoff_borough"], "trip_count", n)


DROPOFF_TOP_ZONES_SQL = f"""
WITH {VALID_TRIPS_SQL}, {CLEAN_ZONES_SQL},
counts AS (
  SELECT z.Borough AS dropoff_borough, z.Zone AS dropoff_zone, count(*) AS trip_count
  FROM valid t LEFT JOIN clean_zones z ON t.DOLocationID = z.LocationID
  GROUP BY ALL
)
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY dropoff_borough ORDER BY trip_count DESC) AS BIGINT) AS rank
  FROM counts
) WHERE rank <= 3
"""


def borough_summary_by_licence(spark: SparkSession, root: str) -> DataFrame:
    """Valid trips and mean fare (half up, 2 decimals) per pickup borough and licence."""
    trips, zones = trips_and_clean_zones(spark, root)
    parts = partials(valid_trips(trips), [PICKUP_ID, "hvfhs_license_num"], FARE)
    joined = attach(parts, pickup_role(zones, ("Borough",)), PICKUP_ID)
    merged = merge_partials(joined, ["pickup_borough", "hvfhs_license_num"])
    return merged.select(
        "pickup_borough",
        "hvfhs_license_num",
        "trip_count",
        round_half_up(F.col("fare_sum") / F.col("trip_count")).alias("avg_fare"),
    )


BOROUGH_SUMMARY_BY_LICENCE_SQL = f"""
WITH {VALID_TRIPS_SQL}, {CLEAN_ZONES_SQL}
SELECT z.Borough AS pickup_borough, t.hvfhs_license_num, count(*) AS trip_count,
       {sql_round_half_up("avg(t.base_passenger_fare)")} AS avg_fare
FROM valid t LEFT JOIN clean_zones z ON t.PULocationID = z.LocationID
GROUP BY ALL
"""


def monthly_dropoff_summary(spark: SparkSession, root: str) -> DataFrame:
    """Valid trips and mean fare (half up, 2 decimals) per pickup month and dropoff borough."""
    trips, zones = trips_and_clean_zones(spark, root)
    v = valid_trips(trips).withColumn("pickup_month", month_label(F.col("pickup_datetime")))
    parts = partials(v, [DROPOFF_ID, "pickup_month"], FARE)
    joined = attach(parts, dropoff_role(zones, ("Borough",)), DROPOFF_ID)
    merged = merge_partials(joined, ["pickup_month", "dropoff_borough"])
    return merged.select(
        "pickup_month",
        "dropoff_borough",
        "trip_count",
        round_half_up(F.col("fare_sum") / F.col("trip_count")).alias("avg_fare"),
    )


MONTHLY_DROPOFF_SUMMARY_SQL = f"""
WITH {VALID_TRIPS_SQL}, {CLEAN_ZONES_SQL}
SELECT strftime(t.pickup_datetime, '%Y-%m') AS pickup_month, z.Borough AS dropoff_borough,
       count(*) AS trip_count, {sql_round_half_up("avg(t.base_passenger_fare)")} AS avg_fare
FROM valid t LEFT JOIN clean_zones z ON t.DOLocationID = z.LocationID
GROUP BY ALL
"""
