"""Borough and zone reports checked against DuckDB SQL on the sample tables."""
from __future__ import annotations

import pytest

from ridegrid.plans import reports
from tests.oracle import assert_rows_match

ROUNDED = {
    "borough_summary",
    "borough_summary_half_even",
    "dropoff_borough_summary",
    "monthly_borough_summary",
    "borough_summary_by_licence",
    "monthly_dropoff_summary",
}

CASES = [
    ("location_partials", reports.location_partials, reports.LOCATION_PARTIALS_SQL),
    ("borough_summary", reports.borough_summary, reports.BOROUGH_SUMMARY_SQL),
    ("borough_summary_half_even", reports.borough_summary_half_even, reports.BOROUGH_SUMMARY_HALF_EVEN_SQL),
    ("dropoff_borough_summary", reports.dropoff_borough_summary, reports.DROPOFF_BOROUGH_SUMMARY_SQL),
    ("monthly_borough_summary", reports.monthly_borough_summary, reports.MONTHLY_BOROUGH_SUMMARY_SQL),
    ("top_zones", reports.top_zones, reports.TOP_ZONES_SQL),
    ("top_locations", reports.top_locations, reports.TOP_LOCATIONS_SQL),
    ("monthly_top_zones", reports.monthly_top_zones, reports.MONTHLY_TOP_ZONES_SQL),
    ("top_routes_per_borough", reports.top_routes_per_borough, reports.TOP_ROUTES_PER_BOROUGH_SQL),
    ("borough_flow_matrix", reports.borough_flow_matrix, reports.BOROUGH_FLOW_MATRIX_SQL),
    ("cross_borough_share", reports.cross_borough_share, reports.CROSS_BOROUGH_SHARE_SQL),
    ("hourly_demand_profile", reports.hourly_demand_profile, reports.HOURLY_DEMAND_PROFILE_SQL),
    ("trip_speed_by_hour", reports.trip_speed_by_hour, reports.TRIP_SPEED_BY_HOUR_SQL),
    ("fare_per_mile_by_borough", reports.fare_per_mile_by_borough, reports.FARE_PER_MILE_BY_BOROUGH_SQL),
    ("tip_rate_by_borough", reports.tip_rate_by_borough, reports.TIP_RATE_BY_BOROUGH_SQL),
    ("borough_zone_rollup", reports.borough_zone_rollup, reports.BOROUGH_ZONE_ROLLUP_SQL),
    ("dropoff_top_zones", reports.dropoff_top_zones, reports.DROPOFF_TOP_ZONES_SQL),
    ("borough_summary_by_licence", reports.borough_summary_by_licence, reports.BOROUGH_SUMMARY_BY_LICENCE_SQL),
    ("monthly_dropoff_summary", reports.monthly_dropoff_summary, reports.MONTHLY_DROPOFF_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_dir, name, query, sql, folder):
    root = f"{data_dir}/{folder}"
    # Means rounded to cents may differ by one cent when the exact mean ends in 5
    # and the two engines add the fares in different orders.
    tol = 0.0100001 if name in ROUNDED else 1e-6
    assert_rows_match(query(spark, root), root, sql, rel=1e-9, abs_tol=tol)
