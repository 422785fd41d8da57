"""How many cars are busy or missing, from the moments at which trips start and end.

Repeated and re-delivered rows are one trip: rows equal in every column but the
delivery month.  Both jobs turn trips into changes of a level and let
:func:`ridegrid.operators.sweep.running_peaks` follow it through each day.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions.validity import DROPOFF_ID, PICKUP_ID
from ridegrid.operators.sweep import running_peaks
from ridegrid.sources import tables
from ridegrid.sources.schema import TRIP_COLUMNS

LICENCE = "hvfhs_license_num"
PICKUP, DROPOFF = "pickup_datetime", "dropoff_datetime"


def peak_trips_from(trips: DataFrame) -> DataFrame:
    """Per licence and day: trips under way, the most at one moment, and the first such moment.

    A trip is under way from its pickup up to, not including, its dropoff, and on both
    days if it passes midnight.  Trips that take no time, less, or over 24 hours are
    left out as broken.
    """
    start, end = F.col(PICKUP), F.col(DROPOFF)
    sound = trips.where((end > start) & (end <= start + F.expr("INTERVAL 24 HOURS")))
    single = sound.select(*TRIP_COLUMNS).distinct().select(LICENCE, PICKUP, DROPOFF)
    first, last = F.to_date(start), F.to_date(end)
    midnight = last.cast("timestamp_ntz")
    change = lambda day, at, by: F.struct(day.alias("day"), at.alias("at"), F.lit(by).alias("change"))
    over = (last > first) & (end > midnight)
    # A trip that ends at midnight or later needs no end on its first day.
    changes = F.array(
        change(first, start, 1),
        F.when(last == first, change(first, end, -1)),
        F.when(over, change(last, midnight, 1)),
        F.when(over, change(last, end, -1)),
    )
    moments = single.select(LICENCE, F.explode(F.array_compact(changes)).alias("x")).select(LICENCE, "x.*")
    return running_peaks(moments, [LICENCE, "day"]).select(
        LICENCE, "day", F.col("rises").alias("trips"), F.col("peak").alias("peak_trips"), "peak_at"
    )


def peak_trips_under_way(spark: SparkSession, root: str) -> DataFrame:
    """The largest number of trips under way at one moment, per licence and day."""
    return peak_trips_from(tables.trip_records(spark, root))


SINGLE_TRIPS_SQL = f"single AS (SELECT DISTINCT {', '.join(TRIP_COLUMNS)} FROM trip_records)"

PEAK_TRIPS_UNDER_WAY_SQL = f"""
WITH {SINGLE_TRIPS_SQL}, t AS (
  SELECT hvfhs_license_num AS lic, pickup_datetime AS a, dropoff_datetime AS b FROM single
  WHERE dropoff_datetime > pickup_datetime AND dropoff_datetime <= pickup_datetime + INTERVAL 24 HOUR
), parts AS (
  SELECT lic, CAST(a AS DATE) AS day, a, least(b, CAST(CAST(a AS DATE) + 1 AS TIMESTAMP)) AS b FROM t
  UNION ALL
  SELECT lic, CAST(b AS DATE), CAST(CAST(b AS DATE) AS TIMESTAMP), b FROM t
  WHERE CAST(b AS DATE) > CAST(a AS DATE) AND b > CAST(CAST(b AS DATE) AS TIMESTAMP)
), moments AS (
  SELECT lic, day, moment, sum(change) AS change FROM (
    SELECT lic, day, a AS moment, 1 AS change FROM parts UNION ALL SELECT lic, day, b, -1 FROM parts)
  GROUP BY ALL
), levels AS (
  SELECT lic, day, moment, sum(change) OVER (PARTITION BY lic, day ORDER BY moment) AS level FROM moments
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lic, day ORDER BY level DESC, moment) AS place FROM levels
)
SELECT r.lic AS hvfhs_license_num, r.day, n.trips, r.level::BIGINT AS peak_trips, r.moment AS peak_at
FROM ranked r JOIN (SELECT lic, day, count(*) AS trips FROM parts GROUP BY ALL) n
  ON n.lic IS NOT DISTINCT FROM r.lic AND n.day = r.day
WHERE r.place = 1
"""


def car_shortfall_from(trips: DataFrame) -> DataFrame:
    """Per zone id and day: departures, arrivals, and the cars needed at midnight so that no pickup lacks one.

    A trip takes a car from its pickup zone and brings one to its dropoff zone, each on
    the date of its own time.  A missing id or time leaves out only that half; a trip
    that ends before it starts is left out whole.
    """
    sound = trips.where(F.coalesce(F.col(DROPOFF) >= F.col(PICKUP), F.lit(True)))
    half = lambda zone, at, by: F.struct(F.col(zone).alias("LocationID"), F.col(at).alias("at"), F.lit(by).alias("change"))
    halves = F.explode(F.array(half(PICKUP_ID, PICKUP, 1), half(DROPOFF_ID, DROPOFF, -1)))
    single = sound.select(*TRIP_COLUMNS).distinct().select(halves.alias("x")).select("x.*")
    moments = single.where("LocationID IS NOT NULL AND at IS NOT NULL").withColumn("day", F.to_date("at"))
    return running_peaks(moments, ["LocationID", "day"]).select(
        "LocationID", "day", F.col("rises").alias("departures"), F.col("falls").alias("arrivals"), F.greatest("peak", F.lit(0)).alias("cars_needed")
    )


def zone_car_shortfall(spark: SparkSession, root: str) -> DataFrame:
    """How many cars each zone needs at midnight so that no pickup of the day lacks one."""
    return car_shortfall_from(tables.trip_records(spark, root))


ZONE_CAR_SHORTFALL_SQL = f"""
WITH {SINGLE_TRIPS_SQL}, t AS (
  SELECT * FROM single WHERE coalesce(dropoff_datetime >= pickup_datetime, true)
), moments AS (
  SELECT id, moment, sum(leaves) AS leaves, sum(comes) AS comes FROM (
    SELECT PULocationID AS id, pickup_datetime AS moment, 1 AS leaves, 0 AS comes FROM t
    UNION ALL SELECT DOLocationID, dropoff_datetime, 0, 1 FROM t)
  WHERE id IS NOT NULL AND moment IS NOT NULL GROUP BY ALL
), levels AS (
  SELECT id, CAST(moment AS DATE) AS day, leaves, comes,
         sum(leaves - comes) OVER (PARTITION BY id, CAST(moment AS DATE) ORDER BY moment) AS level
  FROM moments
)
SELECT id AS LocationID, day, sum(leaves)::BIGINT AS departures, sum(comes)::BIGINT AS arrivals,
       greatest(max(level), 0)::BIGINT AS cars_needed
FROM levels GROUP BY ALL
"""
