"""How fares and demand move over time."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegrid.functions.time import month_index, month_label
from ridegrid.functions.validity import DROPOFF_ID, FARE, PICKUP_ID
from ridegrid.operators.lookup import attach
from ridegrid.operators.medians import counted_medians
from ridegrid.plans.common import CLEAN_ZONES_SQL, VALID_TRIPS_SQL, trips_and_clean_zones, valid_trips
from ridegrid.plans.ingest import month_range
from ridegrid.plans.reports import pickup_role
from ridegrid.sources import tables

FIRST_MONTH, LAST_MONTH = "2020-01", "2022-12"
FIRST_DAY, LAST_DAY = "2020-01-01", "2022-12-31"
WEEKS = 8


def fare_price_index_from(trips: DataFrame, first: str = FIRST_MONTH, last: str = LAST_MONTH) -> DataFrame:
    """Per month: how the median fare of matched routes changed, and a chained index that starts at 100.

    A route (pickup and dropoff id) is matched if it has valid trips in this month and
    the one before.  ``price_change`` is the median change over the trips of matched
    routes, so shifts between cheap and dear routes do not move the index.
    """
    month = month_label(F.col("pickup_datetime"))
    fares = valid_trips(trips).select(month.alias("month"), PICKUP_ID, DROPOFF_ID, FARE).where(F.col("month").between(first, last))
    counted = fares.groupBy("month", PICKUP_ID, DROPOFF_ID, FARE).agg(F.count(F.lit(1)).alias("trips"))
    prices = counted_medians(counted, ["month", PICKUP_ID, DROPOFF_ID], FARE, "trips", "price").withColumn("at", month_index(F.col("month")))
    route = Window.partitionBy(PICKUP_ID, DROPOFF_ID).orderBy("at")
    before = F.when(F.lag("at").over(route) == F.col("at") - 1, F.lag("price").over(route))
    matched = prices.withColumn("ratio", F.col("price") / before).where(F.col("ratio").isNotNull())
    changes = counted_medians(matched, ["month"], "ratio", "trips", "ratio")
    routes = matched.groupBy("month").agg(F.count(F.lit(1)).alias("matched_routes"))
    months = month_range(trips.sparkSession, first, last).join(changes, "month", "left").join(routes, "month", "left")
    # One row per month from here on.
    chain = F.product(F.coalesce("ratio", F.lit(1.0))).over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return months.select(
        "month", F.coalesce("matched_routes", F.lit(0)).alias("matched_routes"), (F.col("ratio") - 1).alias("price_change"), (100 * chain).alias("price_index")
    )


def fare_price_index(spark: SparkSession, root: str) -> DataFrame:
    """How fares moved from month to month on the same routes."""
    return fare_price_index_from(tables.trip_records(spark, root))


FARE_PRICE_INDEX_SQL = f"""
WITH {VALID_TRIPS_SQL}, prices AS (
  SELECT date_trunc('month', pickup_datetime)::DATE AS m, PULocationID AS a, DOLocationID AS b,
         median(base_passenger_fare) AS price, count(*) AS trips
  FROM valid WHERE pickup_datetime >= '2020-01-01' AND pickup_datetime < '2023-01-01' GROUP BY ALL
), matched AS (
  SELECT n.m, n.trips, n.price / o.price AS ratio
  FROM prices n JOIN prices o ON n.a = o.a AND n.b = o.b AND o.m = (n.m - INTERVAL 1 MONTH)::DATE
), changes AS (
  SELECT m, count(DISTINCT id) AS routes, median(ratio) AS ratio
  FROM (SELECT m, ratio, row_number() OVER () AS id, unnest(range(trips)) FROM matched) GROUP BY m
), months AS (
  SELECT x::DATE AS m FROM (SELECT unnest(generate_series(DATE '2020-01-01', DATE '2022-12-01', INTERVAL 1 MONTH)) AS x)
)
SELECT strftime(m, '%Y-%m') AS month, coalesce(routes, 0) AS matched_routes, ratio - 1 AS price_change,
       100 * product(coalesce(ratio, 1)) OVER (ORDER BY m) AS price_index
FROM months LEFT JOIN changes USING (m)
"""


def unusual_days_from(trips: DataFrame, zones: DataFrame, first: str = FIRST_DAY, last: str = LAST_DAY) -> DataFrame:
    """Days on which a borough's valid trips broke from their usual number for that weekday.

    Usual is the median of the same weekday in the eight weeks before; days without
    trips count 0.  A day is unusual if it is off by more than half of that and by
    more than three times the spread of a count of that size.
    """
    day = F.to_date("pickup_datetime")
    counts = valid_trips(trips).groupBy(PICKUP_ID, day.alias("day")).agg(F.count(F.lit(1)).alias("trip_count"))
    counts = counts.where(F.col("day").between(F.to_date(F.lit(first)), F.to_date(F.lit(last))))
    named = attach(counts, pickup_role(zones, ("Borough",)), PICKUP_ID).select("pickup_borough", "day", "trip_count")
    calendar = F.explode(F.sequence(F.to_date(F.lit(first)), F.to_date(F.lit(last))))
    quiet = named.select("pickup_borough").distinct().select("pickup_borough", calendar.alias("day"), F.lit(0).cast("long").alias("trip_count"))
    daily = named.union(quiet).groupBy("pickup_borough", "day").agg(F.sum("trip_count").alias("trip_count"))
    days = Window.partitionBy("pickup_borough").orderBy("day")
    weeks = F.sort_array(F.array(*[F.lag("trip_count", 7 * week).over(days) for week in range(1, WEEKS + 1)]))
    expected = (weeks[WEEKS // 2 - 1] + weeks[WEEKS // 2]) / 2
    rated = daily.withColumn("expected", F.when(F.lag("trip_count", 7 * WEEKS).over(days).isNotNull(), expected))
    off = F.abs(F.col("trip_count") - F.col("expected"))
    return rated.where((off > F.col("expected") / 2) & (off > 3 * F.sqrt(F.col("expected") + 1))).select("pickup_borough", "day", "trip_count", "expected")


def unusual_demand_days(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a borough's trips broke from their usual level for that weekday."""
    trips, zones = trips_and_clean_zones(spark, root)
    return unusual_days_from(trips, zones)


UNUSUAL_DEMAND_DAYS_SQL = f"""
WITH {VALID_TRIPS_SQL}, {CLEAN_ZONES_SQL}, named AS (
  SELECT z.Borough AS b, CAST(t.pickup_datetime AS DATE) AS day FROM valid t LEFT JOIN clean_zones z ON t.PULocationID = z.LocationID
  WHERE t.pickup_datetime >= '2020-01-01' AND t.pickup_datetime < '2023-01-01'
), days AS (
  SELECT x::DATE AS day FROM (SELECT unnest(generate_series(DATE '2020-01-01', DATE '2022-12-31', INTERVAL 1 DAY)) AS x)
), daily AS (
  SELECT b.b, d.day, (SELECT count(*) FROM named n WHERE n.b IS NOT DISTINCT FROM b.b AND n.day = d.day) AS n
  FROM (SELECT DISTINCT b FROM named) b, days d
), rated AS (
  SELECT x.b, x.day, x.n, median(y.n) AS expected
  FROM daily x JOIN daily y ON x.b IS NOT DISTINCT FROM y.b AND dayofweek(x.day) = dayofweek(y.day) AND y.day < x.day AND y.day >= x.day - 56
  WHERE x.day >= DATE '2020-01-01' + 56
  GROUP BY ALL
)
SELECT b AS pickup_borough, day, n AS trip_count, expected FROM rated
WHERE abs(n - expected) > expected / 2 AND abs(n - expected) > 3 * sqrt(expected + 1)
"""
