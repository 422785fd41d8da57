"""Operational measures per licence, month, borough and day.

Aggregations run on the trip rows once, with conditional counts and sums in a
single hash aggregate; the lookup, when needed, is joined to partials keyed by
pickup id.  Windows (shares, lags, rolling sums) run on the aggregated rows.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegrid.functions.text import is_yes
from ridegrid.functions.time import month_index, month_label
from ridegrid.functions.validity import FARE, PICKUP_ID, present_number
from ridegrid.operators.lookup import attach, checked_broadcast
from ridegrid.operators.percentiles import exact_percentiles, exact_percentiles_of, null_safe_on
from ridegrid.plans.common import CLEAN_ZONES_SQL, VALID_TRIPS_SQL, trips_and_clean_zones, valid_trips
from ridegrid.plans.reports import pickup_role
from ridegrid.sources import tables

LICENCES = ("HV0201", "HV0202", "HV0203", "HV0204")
FIRST_MONTH, LAST_MONTH = "2020-01", "2022-12"
FIRST_DAY, LAST_DAY = "2020-01-01", "2022-12-31"


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("pickup_month", month_label(F.col("pickup_datetime")))


def positive_fare():
    """The fare is present, not NaN and above zero."""
    return present_number(FARE) & (F.col(FARE) > 0)


# --------------------------------------------------------------------------


def driver_earnings_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Driver pay per hour of trip time and tip share, per licence and pickup month."""
    trips = tables.trip_records(spark, root)
    rows = _with_month(trips.where(F.col("driver_pay").isNotNull() & (F.col("trip_time") > 0)))
    agg = rows.groupBy("hvfhs_license_num", "pickup_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_time").alias("seconds"),
        F.sum("driver_pay").alias("pay"),
        F.sum(F.coalesce(F.col("tips"), F.lit(0.0))).alias("tip_sum"),
    )
    paid_hours = F.col("seconds") / 3600.0
    return agg.select(
        "hvfhs_license_num",
        "pickup_month",
        "trips",
        paid_hours.alias("paid_hours"),
        (F.col("pay") / paid_hours).alias("pay_per_hour"),
        F.when(F.col("pay") != 0, F.col("tip_sum") / F.col("pay")).alias("tip_share"),
    )


DRIVER_EARNINGS_PER_HOUR_SQL = """
SELECT hvfhs_license_num, strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trips,
       sum(trip_time) / 3600.0 AS paid_hours,
       sum(driver_pay) / (sum(trip_time) / 3600.0) AS pay_per_hour,
       CASE WHEN sum(driver_pay) <> 0 THEN sum(coalesce(tips, 0)) / sum(driver_pay) END AS tip_share
FROM trip_records WHERE driver_pay IS NOT NULL AND trip_time > 0
GROUP BY ALL
"""


def licence_brands(bases: DataFrame) -> DataFrame:
    """Most frequent brand name per licence after trimming and title case; ties to the smaller text."""
    brands = bases.select(
        "hvfhs_license_num", F.initcap(F.regexp_replace("brand_name", r"^\s+|\s+$", "")).alias("brand")
    ).where(F.col("brand").isNotNull())
    counts = brands.groupBy("hvfhs_license_num", "brand").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("hvfhs_license_num").agg(
        F.min_by("brand", F.struct(-F.col("n"), F.col("brand"))).alias("brand_name")
    )


def licence_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Each licence's share of trips and of passenger fares per pickup month."""
    trips = _with_month(tables.trip_records(spark, root))
    agg = trips.groupBy("pickup_month", "hvfhs_license_num").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.when(positive_fare(), F.col(FARE))).alias("fare_total"),
    )
    month = Window.partitionBy("pickup_month")
    shares = agg.select(
        "pickup_month",
        "hvfhs_license_num",
        "trips",
        (F.col("trips") / F.sum("trips").over(month)).alias("trip_share"),
        "fare_total",
        (F.col("fare_total") / F.sum("fare_total").over(month)).alias("fare_share"),
    )
    brands = checked_broadcast(licence_brands(tables.dispatch_bases(spark, root)))
    return shares.join(brands, "hvfhs_license_num", "left").select(
        "pickup_month", "hvfhs_license_num", "brand_name", "trips", "trip_share", "fare_total", "fare_share"
    )


TITLE_CASE_BRAND_SQL = (
    "array_to_string(list_transform(string_split(lower(trim(brand_name)), ' '), "
    "lambda x: upper(x[1]) || x[2:]), ' ')"
)

LICENCE_SHARE_BY_MONTH_SQL = f"""
WITH b AS (
  SELECT hvfhs_license_num, {TITLE_CASE_BRAND_SQL} AS brand, count(*) AS n
  FROM dispatch_bases WHERE brand_name IS NOT NULL GROUP BY ALL
), brand AS (
  SELECT hvfhs_license_num, arg_min(brand, (-n, brand)) AS brand_name FROM b GROUP BY ALL
), m AS (
  SELECT strftime(pickup_datetime, '%Y-%m') AS pickup_month, hvfhs_license_num, count(*) AS trips,
         sum(CASE WHEN base_passenger_fare IS NOT NULL AND NOT isnan(base_passenger_fare)
                   AND base_passenger_fare > 0 THEN base_passenger_fare END) AS fare_total
  FROM trip_records GROUP BY ALL
)
SELECT m.pickup_month, m.hvfhs_license_num, brand.brand_name, m.trips,
       m.trips / sum(m.trips) OVER (PARTITION BY m.pickup_month) AS trip_share,
       m.fare_total, m.fare_total / sum(m.fare_total) OVER (PARTITION BY m.pickup_month) AS fare_share
FROM m LEFT JOIN brand USING (hvfhs_license_num)
"""


def airport_ids(zones_raw: DataFrame) -> DataFrame:
    """Ids whose service zone is exactly ``Airports`` on any lookup row."""
    return zones_raw.where(F.col("service_zone") == "Airports").select("LocationID").distinct()


def airport_trip_summary(spark: SparkSession, root: str) -> DataFrame:
    """Valid trips from and to airport zones per pickup month, with fees collected and missing."""
    trips = tables.trip_records(spark, root)
    airports = checked_broadcast(airport_ids(tables.zone_lookup(spark, root)))
    v = _with_month(valid_trips(trips))
    v = v.join(airports.select(F.col("LocationID").alias(PICKUP_ID), F.lit(True).alias("pu_air")), PICKUP_ID, "left")
    v = v.join(
        airports.select(F.col("LocationID").alias("DOLocationID"), F.lit(True).alias("do_air")), "DOLocationID", "left"
    )
    direction = F.when(F.col("pu_air"), "from").when(F.col("do_air"), "to")
    agg = (
        v.withColumn("direction", direction)
        .where(F.col("direction").isNotNull())
        .groupBy("pickup_month", "direction")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.avg(FARE).alias("avg_fare"),
            F.sum("airport_fee").alias("airport_fee_total"),
            F.count(F.when(F.col("airport_fee").isNull(), 1)).alias("fee_missing"),
        )
    )
    return agg


AIRPORT_TRIP_SUMMARY_SQL = f"""
WITH {VALID_TRIPS_SQL},
air AS (SELECT DISTINCT LocationID FROM zone_lookup WHERE service_zone = 'Airports'),
d AS (
  SELECT *, CASE WHEN PULocationID IN (SELECT LocationID FROM air) THEN 'from'
                 WHEN DOLocationID IN (SELECT LocationID FROM air) THEN 'to' END AS direction
  FROM valid
)
SELECT strftime(pickup_datetime, '%Y-%m') AS pickup_month, direction, count(*) AS trip_count,
       avg(base_passenger_fare) AS avg_fare, sum(airport_fee) AS airport_fee_total,
       count(*) - count(airport_fee) AS fee_missing
FROM d WHERE direction IS NOT NULL GROUP BY ALL
"""


def driver_pay_share_by_licence(spark: SparkSession, root: str) -> DataFrame:
    """Share of the rider's total payment that reaches the driver, per licence and month."""
    trips = tables.trip_records(spark, root)
    rows = _with_month(trips.where(positive_fare() & F.col("driver_pay").isNotNull()))
    charges = ["tolls", "bcf", "sales_tax", "congestion_surcharge", "airport_fee", "tips"]
    rider_total = F.col(FARE)
    for c in charges:
        rider_total = rider_total + F.coalesce(F.col(c), F.lit(0.0))
    agg = rows.groupBy("hvfhs_license_num", "pickup_month").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("driver_pay").alias("pay"),
        F.sum(rider_total).alias("rider_total"),
        F.count(F.when(F.col("driver_pay") < 0, 1)).alias("negative_pay_trips"),
    )
    return agg.select(
        "hvfhs_license_num",
        "pickup_month",
        "trip_count",
        (F.col("pay") / F.col("rider_total")).alias("pay_share"),
        "negative_pay_trips",
    )


DRIVER_PAY_SHARE_BY_LICENCE_SQL = """
SELECT hvfhs_license_num, strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trip_count,
       sum(driver_pay) / sum(base_passenger_fare + coalesce(tolls, 0) + coalesce(bcf, 0)
           + coalesce(sales_tax, 0) + coalesce(congestion_surcharge, 0) + coalesce(airport_fee, 0)
           + coalesce(tips, 0)) AS pay_share,
       count(CASE WHEN driver_pay < 0 THEN 1 END) AS negative_pay_trips
FROM trip_records
WHERE base_passenger_fare IS NOT NULL AND NOT isnan(base_passenger_fare) AND base_passenger_fare > 0
  AND driver_pay IS NOT NULL
GROUP BY ALL
"""


def wait_time_by_licence(spark: SparkSession, root: str) -> DataFrame:
    """Mean and exact median wait from request to pickup, per licence and pickup borough.

    One pass of the percentile operator also yields the counts, the mean and
    the share of rows with an on-scene time, so the trips are read twice in
    all (sketch pass and selection pass)."""
    trips, zones = trips_and_clean_zones(spark, root)
    rows = trips.where(
        F.col("request_datetime").isNotNull() & (F.col("request_datetime") <= F.col("pickup_datetime"))
    ).withColumn("wait", F.timestamp_diff("MICROSECOND", F.col("request_datetime"), F.col("pickup_datetime")) / 1e6)
    per_row = attach(
        rows.select("hvfhs_license_num", PICKUP_ID, "wait", "on_scene_datetime"), pickup_role(zones, ("Borough",)), PICKUP_ID
    )
    out = exact_percentiles_of(
        per_row,
        ["hvfhs_license_num", "pickup_borough"],
        [("wait", 0.5, "median_wait")],
        extra={"mean_wait": F.avg("wait"), "on_scene_share": F.count("on_scene_datetime") / F.count(F.lit(1))},
    )
    return out.select(
        "hvfhs_license_num",
        "pickup_borough",
        F.col("rows").alias("trip_count"),
        "mean_wait",
        "median_wait",
        "on_scene_share",
    )


WAIT_TIME_BY_LICENCE_SQL = f"""
WITH {CLEAN_ZONES_SQL},
w AS (
  SELECT t.hvfhs_license_num, z.Borough AS pickup_borough, t.on_scene_datetime,
         epoch_us(t.pickup_datetime) / 1e6 - epoch_us(t.request_datetime) / 1e6 AS wait
  FROM trip_records t LEFT JOIN clean_zones z ON t.PULocationID = z.LocationID
  WHERE t.request_datetime IS NOT NULL AND t.request_datetime <= t.pickup_datetime
)
SELECT hvfhs_license_num, pickup_borough, count(*) AS trip_count, avg(wait) AS mean_wait,
       quantile_cont(wait, 0.5) AS median_wait, count(on_scene_datetime) / count(*) AS on_scene_share
FROM w GROUP BY ALL
"""


def shared_ride_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Shared-ride requests and matches per licence and pickup month."""
    trips = _with_month(tables.trip_records(spark, root))
    req = is_yes(F.col("shared_request_flag"))
    agg = trips.groupBy("hvfhs_license_num", "pickup_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(req, 1)).alias("shared_requests"),
        F.count(F.when(req & is_yes(F.col("shared_match_flag")), 1)).alias("shared_matches"),
    )
    return agg.withColumn(
        "match_rate",
        F.when(F.col("shared_requests") > 0, F.col("shared_matches") / F.col("shared_requests")),
    )


SHARED_RIDE_MATCH_RATE_SQL = """
SELECT hvfhs_license_num, strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trips,
       count(CASE WHEN upper(trim(shared_request_flag)) = 'Y' THEN 1 END) AS shared_requests,
       count(CASE WHEN upper(trim(shared_request_flag)) = 'Y' AND upper(trim(shared_match_flag)) = 'Y'
             THEN 1 END) AS shared_matches,
       CASE WHEN count(CASE WHEN upper(trim(shared_request_flag)) = 'Y' THEN 1 END) > 0
            THEN count(CASE WHEN upper(trim(shared_request_flag)) = 'Y'
                             AND upper(trim(shared_match_flag)) = 'Y' THEN 1 END)
                 / count(CASE WHEN upper(trim(shared_request_flag)) = 'Y' THEN 1 END) END AS match_rate
FROM trip_records GROUP BY ALL
"""


def wav_fulfilment(spark: SparkSession, root: str) -> DataFrame:
    """Wheelchair-accessible requests and how often they were met, per licence and pickup borough."""
    trips, zones = trips_and_clean_zones(spark, root)
    req = is_yes(F.col("wav_request_flag"))
    parts = trips.groupBy("hvfhs_license_num", PICKUP_ID).agg(
        F.count(F.when(req, 1)).alias("wav_requests"),
        F.count(F.when(req & is_yes(F.col("wav_match_flag")), 1)).alias("wav_met"),
        F.count(F.when(req & F.col("wav_match_flag").isNull(), 1)).alias("unknown_match"),
    )
    agg = (
        attach(parts, pickup_role(zones, ("Borough",)), PICKUP_ID)
        .groupBy("hvfhs_license_num", "pickup_borough")
        .agg(
            F.sum("wav_requests").alias("wav_requests"),
            F.sum("wav_met").alias("wav_met"),
            F.sum("unknown_match").alias("unknown_match"),
        )
    )
    return agg.withColumn(
        "fulfilment", F.when(F.col("wav_requests") > 0, F.col("wav_met") / F.col("wav_requests"))
    )


WAV_FULFILMENT_SQL = f"""
WITH {CLEAN_ZONES_SQL},
r AS (
  SELECT t.hvfhs_license_num, z.Borough AS pickup_borough,
         coalesce(upper(trim(t.wav_request_flag)) = 'Y', false) AS req,
         coalesce(upper(trim(t.wav_match_flag)) = 'Y', false) AS met,
         t.wav_match_flag IS NULL AS unknown
  FROM trip_records t LEFT JOIN clean_zones z ON t.PULocationID = z.LocationID
)
SELECT hvfhs_license_num, pickup_borough, count(CASE WHEN req THEN 1 END) AS wav_requests,
       count(CASE WHEN req AND met THEN 1 END) AS wav_met,
       count(CASE WHEN req AND unknown THEN 1 END) AS unknown_match,
       CASE WHEN count(CASE WHEN req THEN 1 END) > 0
            THEN count(CASE WHEN req AND met THEN 1 END) / count(CASE WHEN req THEN 1 END) END AS fulfilment
FROM r GROUP BY ALL
"""


def fees_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Totals of surcharges, fees, tolls and taxes per pickup month, with missing counts."""
    trips = _with_month(tables.trip_records(spark, root))

    def total(c):
        return F.sum(F.when(~F.isnan(F.col(c)), F.col(c)))

    return trips.groupBy("pickup_month").agg(
        F.count(F.lit(1)).alias("trips"),
        total("congestion_surcharge").alias("congestion_total"),
        total("airport_fee").alias("airport_fee_total"),
        total("tolls").alias("tolls_total"),
        total("sales_tax").alias("sales_tax_total"),
        total("bcf").alias("bcf_total"),
        F.count(F.when(F.col("congestion_surcharge").isNull(), 1)).alias("congestion_missing"),
        F.count(F.when(F.col("airport_fee").isNull(), 1)).alias("airport_fee_missing"),
    )


def _sql_total(c: str) -> str:
    return f"sum(CASE WHEN NOT isnan({c}) THEN {c} END)"


FEES_BY_MONTH_SQL = f"""
SELECT strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trips,
       {_sql_total('congestion_surcharge')} AS congestion_total,
       {_sql_total('airport_fee')} AS airport_fee_total,
       {_sql_total('tolls')} AS tolls_total,
       {_sql_total('sales_tax')} AS sales_tax_total,
       {_sql_total('bcf')} AS bcf_total,
       count(*) - count(congestion_surcharge) AS congestion_missing,
       count(*) - count(airport_fee) AS airport_fee_missing
FROM trip_records GROUP BY ALL
"""


def trip_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartiles and 90th percentile of trip time and distance per pickup borough."""
    trips, zones = trips_and_clean_zones(spark, root)
    rows = attach(
        valid_trips(trips).select(PICKUP_ID, "trip_time", "trip_miles"), pickup_role(zones, ("Borough",)), PICKUP_ID
    )
    probs = [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]
    specs = [("trip_time", p, f"time_{n}") for p, n in probs] + [("trip_miles", p, f"miles_{n}") for p, n in probs]
    pct = exact_percentiles_of(rows, ["pickup_borough"], specs)
    return pct.select("pickup_borough", F.col("rows").alias("trip_count"), *[name for _, _, name in specs])


TRIP_DURATION_PERCENTILES_SQL = f"""
WITH {VALID_TRIPS_SQL}, {CLEAN_ZONES_SQL}
SELECT z.Borough AS pickup_borough, count(*) AS trip_count,
       quantile_cont(t.trip_time, 0.25) AS time_p25, quantile_cont(t.trip_time, 0.5) AS time_p50,
       quantile_cont(t.trip_time, 0.75) AS time_p75, quantile_cont(t.trip_time, 0.9) AS time_p90,
       quantile_cont(t.trip_miles, 0.25) AS miles_p25, quantile_cont(t.trip_miles, 0.5) AS miles_p50,
       quantile_cont(t.trip_miles, 0.75) AS miles_p75, quantile_cont(t.trip_miles, 0.9) AS miles_p90
FROM valid t LEFT JOIN clean_zones z ON t.PULocationID = z.LocationID
GROUP BY ALL
"""


# --------------------------------------------------------------------------
# calendars, growth and rolling windows


def _months_array(first: str = FIRST_MONTH, last: str = LAST_MONTH):
    """Array column of the month labels from ``first`` to ``last``."""
    return F.transform(
        F.sequence(F.to_date(F.lit(first + "-01")), F.to_date(F.lit(last + "-01")), F.expr("INTERVAL 1 MONTH")),
        lambda d: F.date_format(d, "yyyy-MM"),
    )


def borough_month_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid trips per (pickup_borough, pickup month), via partials by pickup id."""
    trips, zones = trips_and_clean_zones(spark, root)
    v = _with_month(valid_trips(trips))
    parts = v.groupBy(PICKUP_ID, "pickup_month").agg(F.count(F.lit(1)).alias("trip_count"))
    return (
        attach(parts, pickup_role(zones, ("Borough",)), PICKUP_ID)
        .groupBy("pickup_borough", "pickup_month")
        .agg(F.sum("trip_count").alias("trip_count"))
    )


def month_over_month_growth(spark: SparkSession, root: str) -> DataFrame:
    """Valid trips per pickup borough and month (all 36 months) with the change on the month before.

    Per borough the monthly counts are gathered into a map of at most 36
    entries, and the full month range is laid out from it, so months without
    trips count 0 without a second pass over the trips or a join."""
    inside = F.col("pickup_month").between(FIRST_MONTH, LAST_MONTH)
    # Months outside the range still count as trips of their borough, so it is listed.
    per_borough = borough_month_counts(spark, root).groupBy("pickup_borough").agg(
        F.map_from_entries(F.collect_list(F.when(inside, F.struct("pickup_month", "trip_count")))).alias("by_month")
    )
    full = per_borough.select("pickup_borough", "by_month", F.explode(_months_array()).alias("month")).select(
        "pickup_borough",
        "month",
        F.coalesce(F.element_at("by_month", F.col("month")), F.lit(0)).cast("long").alias("trip_count"),
    )
    w = Window.partitionBy("pickup_borough").orderBy("month")
    out = full.withColumn("prev_count", F.lag("trip_count").over(w))
    return out.withColumn(
        "growth",
        F.when(F.col("prev_count").isNotNull() & (F.col("prev_count") != 0), F.col("trip_count") / F.col("prev_count") - 1),
    )


MONTH_OVER_MONTH_GROWTH_SQL = f"""
WITH {VALID_TRIPS_SQL}, {CLEAN_ZONES_SQL},
c AS (
  SELECT z.Borough AS pickup_borough, strftime(t.pickup_datetime, '%Y-%m') AS month, count(*) AS n
  FROM valid t LEFT JOIN clean_zones z ON t.PULocationID = z.LocationID
  GROUP BY ALL
),
months AS (
  SELECT strftime(d, '%Y-%m') AS month
  FROM (SELECT unnest(generate_series(DATE '2020-01-01', DATE '2022-12-01', INTERVAL 1 MONTH)) AS d)
),
g AS (
  SELECT b.pickup_borough, m.month, coalesce(c.n, 0)::BIGINT AS trip_count
  FROM (SELECT DISTINCT pickup_borough FROM c) b CROSS JOIN months m
  LEFT JOIN c ON c.pickup_borough IS NOT DISTINCT FROM b.pickup_borough AND c.month = m.month
)
SELECT *, lag(trip_count) OVER (PARTITION BY pickup_borough ORDER BY month) AS prev_count,
       CASE WHEN lag(trip_count) OVER (PARTITION BY pickup_borough ORDER BY month) > 0
            THEN trip_count / lag(trip_count) OVER (PARTITION BY pickup_borough ORDER BY month) - 1 END AS growth
FROM g
"""


def rolling_7day_trips(spark: SparkSession, root: str) -> DataFrame:
    """Daily valid trips per pickup borough with the trailing seven-day total and mean."""
    trips, zones = trips_and_clean_zones(spark, root)
    v = valid_trips(trips).withColumn("day", F.to_date("pickup_datetime"))
    parts = v.groupBy(PICKUP_ID, "day").agg(F.count(F.lit(1)).alias("trip_count"))
    daily = (
        attach(parts, pickup_role(zones, ("Borough",)), PICKUP_ID)
        .groupBy("pickup_borough", "day")
        .agg(F.sum("trip_count").alias("trip_count"))
    )
    w = Window.partitionBy("pickup_borough").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.withColumn("trips_7d", F.sum("trip_count").over(w)).withColumn(
        "avg_7d", F.col("trips_7d") / 7.0
    )


ROLLING_7DAY_TRIPS_SQL = f"""
WITH {VALID_TRIPS_SQL}, {CLEAN_ZONES_SQL},
d AS (
  SELECT z.Borough AS pickup_borough, CAST(t.pickup_datetime AS DATE) AS day, count(*) AS trip_count
  FROM valid t LEFT JOIN clean_zones z ON t.PULocationID = z.LocationID
  GROUP BY ALL
)
SELECT a.pickup_borough, a.day, a.trip_count, sum(b.trip_count)::BIGINT AS trips_7d,
       sum(b.trip_count) / 7.0 AS avg_7d
FROM d a JOIN d b ON a.pickup_borough IS NOT DISTINCT FROM b.pickup_borough
  AND b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day
GROUP BY a.pickup_borough, a.day, a.trip_count
"""


def zone_rank_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each pickup zone's rank in its borough per month and its move since the month before.

    The previous rank comes from a lag over the zone's own months (at most one
    row per month), kept only when that row is the calendar month before."""
    trips, zones = trips_and_clean_zones(spark, root)
    v = _with_month(valid_trips(trips))
    parts = v.groupBy(PICKUP_ID, "pickup_month").agg(F.count(F.lit(1)).alias("trip_count"))
    joined = attach(parts, pickup_role(zones, ("Borough",)), PICKUP_ID, how="inner")
    by_borough = Window.partitionBy("pickup_month", "pickup_borough").orderBy(F.col("trip_count").desc())
    ranked = joined.select(
        PICKUP_ID,
        F.col("pickup_month").alias("month"),
        "pickup_borough",
        "trip_count",
        F.rank().over(by_borough).cast("long").alias("rank"),
        month_index(F.col("pickup_month")).alias("mi"),
    )
    by_zone = Window.partitionBy(PICKUP_ID).orderBy("mi")
    prev_rank = F.when(F.lag("mi").over(by_zone) == F.col("mi") - 1, F.lag("rank").over(by_zone))
    out = ranked.withColumn("prev_rank", prev_rank)
    return out.select(
        PICKUP_ID,
        "month",
        "pickup_borough",
        "trip_count",
        "rank",
        "prev_rank",
        (F.col("prev_rank") - F.col("rank")).alias("rank_change"),
    )


ZONE_RANK_CHANGES_SQL = f"""
WITH {VALID_TRIPS_SQL}, {CLEAN_ZONES_SQL},
c AS (
  SELECT t.PULocationID, strftime(t.pickup_datetime, '%Y-%m') AS month, z.Borough AS pickup_borough,
         count(*) AS trip_count
  FROM valid t JOIN clean_zones z ON t.PULocationID = z.LocationID
  GROUP BY ALL
),
r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY month, pickup_borough ORDER BY trip_count DESC) AS BIGINT) AS rank,
         CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER) AS mi
  FROM c
)
SELECT a.PULocationID, a.month, a.pickup_borough, a.trip_count, a.rank, p.rank AS prev_rank,
       p.rank - a.rank AS rank_change
FROM r a LEFT JOIN r p ON a.PULocationID = p.PULocationID AND p.mi = a.mi - 1
"""


def daily_trips_by_licence(spark: SparkSession, root: str) -> DataFrame:
    """One row per day of 2020 to 2022 with a trip count per licence and a total."""
    trips = tables.trip_records(spark, root).withColumn("day", F.to_date("pickup_datetime"))
    lic = F.col("hvfhs_license_num")
    counts = trips.groupBy("day").agg(
        *[F.count(F.when(lic == x, 1)).alias(x) for x in LICENCES], F.count(F.lit(1)).alias("total")
    )
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(FIRST_DAY)), F.to_date(F.lit(LAST_DAY)))).alias("day")
    )
    out = calendar.join(counts, "day", "left")
    return out.select("day", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in (*LICENCES, "total")])


DAILY_TRIPS_BY_LICENCE_SQL = """
WITH days AS (
  SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2022-12-31', INTERVAL 1 DAY)) AS DATE) AS day
),
c AS (
  SELECT CAST(pickup_datetime AS DATE) AS day,
         count(CASE WHEN hvfhs_license_num = 'HV0201' THEN 1 END) AS HV0201,
         count(CASE WHEN hvfhs_license_num = 'HV0202' THEN 1 END) AS HV0202,
         count(CASE WHEN hvfhs_license_num = 'HV0203' THEN 1 END) AS HV0203,
         count(CASE WHEN hvfhs_license_num = 'HV0204' THEN 1 END) AS HV0204,
         count(*) AS total
  FROM trip_records GROUP BY ALL
)
SELECT d.day, coalesce(HV0201, 0) AS HV0201, coalesce(HV0202, 0) AS HV0202,
       coalesce(HV0203, 0) AS HV0203, coalesce(HV0204, 0) AS HV0204, coalesce(total, 0) AS total
FROM days d LEFT JOIN c USING (day)
"""


def unknown_zone_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of trips per licence and month whose pickup or dropoff zone is unknown."""
    trips = _with_month(tables.trip_records(spark, root))
    zones = tables.zone_lookup(spark, root)
    known = (
        zones.where(F.col("Borough").isNotNull() & ~F.col("Borough").isin("Unknown", "N/A"))
        .select("LocationID")
        .distinct()
    )
    known = checked_broadcast(known)
    t = trips.join(known.select(F.col("LocationID").alias(PICKUP_ID), F.lit(True).alias("pu_known")), PICKUP_ID, "left")
    t = t.join(
        known.select(F.col("LocationID").alias("DOLocationID"), F.lit(True).alias("do_known")), "DOLocationID", "left"
    )
    agg = t.groupBy("hvfhs_license_num", "pickup_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("pu_known").isNull(), 1)).alias("pu_unknown"),
        F.count(F.when(F.col("do_known").isNull(), 1)).alias("do_unknown"),
    )
    return agg.select(
        "hvfhs_license_num",
        "pickup_month",
        "trips",
        (F.col("pu_unknown") / F.col("trips")).alias("unknown_pickup_share"),
        (F.col("do_unknown") / F.col("trips")).alias("unknown_dropoff_share"),
    )


UNKNOWN_ZONE_SHARE_SQL = """
WITH known AS (
  SELECT DISTINCT LocationID FROM zone_lookup
  WHERE Borough IS NOT NULL AND Borough NOT IN ('Unknown', 'N/A')
)
SELECT hvfhs_license_num, strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trips,
       avg(CASE WHEN PULocationID IS NULL OR PULocationID NOT IN (SELECT LocationID FROM known)
           THEN 1.0 ELSE 0.0 END) AS unknown_pickup_share,
       avg(CASE WHEN DOLocationID IS NULL OR DOLocationID NOT IN (SELECT LocationID FROM known)
           THEN 1.0 ELSE 0.0 END) AS unknown_dropoff_share
FROM trip_records GROUP BY ALL
"""
