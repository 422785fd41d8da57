"""Running levels, medians, the fare index and unusual days: SQL on the samples, brute force on made-up rows."""
from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from ridegrid.operators.medians import counted_medians
from ridegrid.operators.sweep import running_peaks
from ridegrid.plans import fleet, reports, trends
from tests.oracle import assert_rows_match

CASES = [
    (fleet.peak_trips_under_way, fleet.PEAK_TRIPS_UNDER_WAY_SQL),
    (fleet.zone_car_shortfall, fleet.ZONE_CAR_SHORTFALL_SQL),
    (trends.fare_price_index, trends.FARE_PRICE_INDEX_SQL),
    (trends.unusual_demand_days, trends.UNUSUAL_DEMAND_DAYS_SQL),
    (reports.top_dropoff_locations, reports.TOP_DROPOFF_LOCATIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, sf_mid, query, sql):
    assert_rows_match(query(spark, sf_mid), sf_mid, sql)


def test_peaks_equal_a_walk_through_all_changes(spark):
    rng = random.Random(2)
    midnight = dt.datetime(2021, 3, 1)
    # Few different moments, so that many changes share one; one key has most of the rows.
    rows = [(rng.choice("aaaab"), midnight + dt.timedelta(minutes=rng.randrange(0, 1440, 7)), rng.choice([-1, 1, 1, 2])) for _ in range(600)] + [(None, midnight, -1)]
    got = {r.k: tuple(r)[1:] for r in running_peaks(spark.createDataFrame(rows, "k string, at timestamp_ntz, change int"), ["k"]).collect()}
    for key in ("a", "b", None):
        level, best = 0, None
        own = [r for r in rows if r[0] == key]
        for at in sorted({r[1] for r in own}):
            level += sum(r[2] for r in own if r[1] == at)
            if best is None or level > best[0]:
                best = (level, at)
        assert got[key] == (sum(max(r[2], 0) for r in own), sum(max(-r[2], 0) for r in own), *best)


def test_medians_of_counted_values(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["x", "y", None]), float(rng.randrange(9)), rng.randrange(1, 5)) for _ in range(60)] + [("one", 3.0, 1), ("two", 1.0, 1), ("two", 4.0, 1)]
    got = {r.k: r.median for r in counted_medians(spark.createDataFrame(rows, "k string, v double, n long"), ["k"], "v", "n").collect()}
    assert got == {key: statistics.median([v for k, v, n in rows if k == key for _ in range(n)]) for key in {r[0] for r in rows}}


def test_index_ignores_which_routes_people_ride(spark):
    trips = spark.range(36 * 40).select(
        F.make_timestamp_ntz(2020 + F.floor(F.col("id") % 36 / 12), F.col("id") % 12 + 1, F.lit(3), F.lit(0), F.lit(0), F.lit(0)).alias("pickup_datetime"),
        F.floor(F.rand(1) ** 3 * 4).alias("PULocationID"), F.lit(1).alias("DOLocationID"),
    ).withColumn("base_passenger_fare", 5.0 + 10 * F.col("PULocationID"))
    assert {r.price_index for r in trends.fare_price_index_from(trips).collect()} == {100.0}
