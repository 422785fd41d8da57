"""Laws of the reports on generated inputs (Hypothesis).

Generated trips mix valid rows with missing ids, NULL, NaN, zero and negative
fares; generated lookups repeat ids, miss names and hold ``N/A`` texts.
"""
from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ridegrid.operators.lookup import clean_zones
from ridegrid.plans.reports import location_partials_from, top_zones_from_partials

ids = st.one_of(st.none(), st.integers(min_value=1, max_value=8))
fares = st.one_of(
    st.none(), st.just(float("nan")), st.just(0.0), st.just(-3.0),
    st.integers(min_value=1, max_value=4000).map(lambda c: c / 100.0),
)
trips_st = st.lists(st.tuples(ids, ids, fares), min_size=0, max_size=40)
names = st.one_of(st.none(), st.sampled_from(["North", "South", "N/A", "north", "Nörth "]))
zones_st = st.lists(
    st.tuples(st.integers(min_value=1, max_value=6), names, st.one_of(st.none(), st.sampled_from(["A", "B", "C", "N/A"]))),
    min_size=0, max_size=12,
)

TRIP_SCHEMA = "PULocationID long, DOLocationID long, base_passenger_fare double, pickup_datetime timestamp_ntz"
ZONE_SCHEMA = "LocationID long, Borough string, Zone string, service_zone string"
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _frames(spark, trips, zones):
    t = spark.createDataFrame([(a, b, f, None) for a, b, f in trips], TRIP_SCHEMA)
    z = spark.createDataFrame([(i, b, zn, "x") for i, b, zn in zones], ZONE_SCHEMA)
    return t, z


def _valid(trips):
    return [f for a, b, f in trips if a is not None and b is not None and f is not None and not math.isnan(f) and f > 0]


@SETTINGS
@given(trips=trips_st, zones=zones_st, parts=st.integers(min_value=1, max_value=7))
def test_repartitioning_changes_nothing(spark, trips, zones, parts):
    t, z = _frames(spark, trips, zones)
    clean = clean_zones(z)
    one = sorted(map(tuple, top_zones_from_partials(location_partials_from(t), clean).collect()), key=str)
    many = sorted(map(tuple, top_zones_from_partials(location_partials_from(t.repartition(parts)), clean).collect()), key=str)
    assert one == many
