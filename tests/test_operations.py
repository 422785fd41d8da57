"""Operational measures checked against DuckDB SQL on the sample tables."""
from __future__ import annotations

import pytest

from ridegrid.plans import operations as ops
from tests.oracle import assert_rows_match

CASES = [
    ("driver_earnings_per_hour", ops.driver_earnings_per_hour, ops.DRIVER_EARNINGS_PER_HOUR_SQL),
    ("licence_share_by_month", ops.licence_share_by_month, ops.LICENCE_SHARE_BY_MONTH_SQL),
    ("airport_trip_summary", ops.airport_trip_summary, ops.AIRPORT_TRIP_SUMMARY_SQL),
    ("driver_pay_share_by_licence", ops.driver_pay_share_by_licence, ops.DRIVER_PAY_SHARE_BY_LICENCE_SQL),
    ("wait_time_by_licence", ops.wait_time_by_licence, ops.WAIT_TIME_BY_LICENCE_SQL),
    ("shared_ride_match_rate", ops.shared_ride_match_rate, ops.SHARED_RIDE_MATCH_RATE_SQL),
    ("wav_fulfilment", ops.wav_fulfilment, ops.WAV_FULFILMENT_SQL),
    ("fees_by_month", ops.fees_by_month, ops.FEES_BY_MONTH_SQL),
    ("trip_duration_percentiles", ops.trip_duration_percentiles, ops.TRIP_DURATION_PERCENTILES_SQL),
    ("month_over_month_growth", ops.month_over_month_growth, ops.MONTH_OVER_MONTH_GROWTH_SQL),
    ("rolling_7day_trips", ops.rolling_7day_trips, ops.ROLLING_7DAY_TRIPS_SQL),
    ("zone_rank_changes", ops.zone_rank_changes, ops.ZONE_RANK_CHANGES_SQL),
    ("daily_trips_by_licence", ops.daily_trips_by_licence, ops.DAILY_TRIPS_BY_LICENCE_SQL),
    ("unknown_zone_share", ops.unknown_zone_share, ops.UNKNOWN_ZONE_SHARE_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_operation_matches_sql(spark, data_dir, name, query, sql, folder):
    root = f"{data_dir}/{folder}"
    assert_rows_match(query(spark, root), root, sql, rel=1e-9, abs_tol=1e-6)
