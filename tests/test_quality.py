"""Data-quality, duplicate and base-register queries against DuckDB SQL."""
from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridegrid.plans import bases, duplicates, quality
from ridegrid.plans.duplicates import dedupe_trips
from ridegrid.plans.quality import reconciled, split_valid_and_rejected
from tests.oracle import assert_rows_match

CASES = [
    ("trip_validation_report", quality.trip_validation_report, quality.TRIP_VALIDATION_REPORT_SQL),
    ("quarantine_invalid_trips", quality.quarantine_invalid_trips, quality.QUARANTINE_INVALID_TRIPS_SQL),
    ("unmatched_zone_ids", quality.unmatched_zone_ids, quality.UNMATCHED_ZONE_IDS_SQL),
    ("zone_lookup_issues", quality.zone_lookup_issues, quality.ZONE_LOOKUP_ISSUES_SQL),
    ("stage_count_reconciliation", quality.stage_count_reconciliation, quality.STAGE_COUNT_RECONCILIATION_SQL),
    ("timestamp_sanity_report", quality.timestamp_sanity_report, quality.TIMESTAMP_SANITY_REPORT_SQL),
    ("fare_outliers", quality.fare_outliers, quality.FARE_OUTLIERS_SQL),
    ("dedupe_trip_records", duplicates.dedupe_trip_records, duplicates.DEDUPE_TRIP_RECORDS_SQL),
    ("redelivered_trips", duplicates.redelivered_trips, duplicates.REDELIVERED_TRIPS_SQL),
    ("late_arrivals_by_month", duplicates.late_arrivals_by_month, duplicates.LATE_ARRIVALS_BY_MONTH_SQL),
    ("current_base_register", bases.current_base_register, bases.CURRENT_BASE_REGISTER_SQL),
    ("base_activity", bases.base_activity, bases.BASE_ACTIVITY_SQL),
    ("preview_rows", quality.preview_rows, quality.PREVIEW_ROWS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quality_matches_sql(spark, data_dir, name, query, sql, folder):
    root = f"{data_dir}/{folder}"
    assert_rows_match(query(spark, root), root, sql, rel=1e-9, abs_tol=1e-6)


def test_quarantine_split_is_exact(spark, data_dir):
    trips = spark.read.parquet(f"{data_dir}/odd/trip_records.parquet")
    valid, rejected = split_valid_and_rejected(trips)
    assert valid.count() + rejected.count() == trips.count()
    assert valid.unionByName(rejected.drop("reason")).exceptAll(trips).count() == 0


def test_dedupe_is_idempotent_and_keeps_earliest_month(spark):
    rows = [
        ("HV0201", 1.0, "2020-02"),
        ("HV0201", 1.0, "2020-01"),
        ("HV0201", 1.0, "2020-01"),
        ("HV0201", float("nan"), "2020-03"),
        ("HV0201", float("nan"), "2020-02"),
        (None, None, "2020-05"),
        (None, None, "2020-04"),
        ("HV0202", 2.0, "2020-01"),
    ]
    df = spark.createDataFrame(rows, "lic string, fare double, source_month string")
    once = dedupe_trips(df)
    got = sorted((r.lic or "", str(r.fare), r.source_month) for r in once.collect())
    assert got == [("", "None", "2020-04"), ("HV0201", "1.0", "2020-01"), ("HV0201", "nan", "2020-02"),
                   ("HV0202", "2.0", "2020-01")]
    assert dedupe_trips(once).exceptAll(once).count() == 0


def test_reconciliation_fails_when_counts_disagree(spark):
    counts = {"read": 10, "missing_key": 2, "bad_fare": 1, "valid": 7, "matched": 6, "summarised": 7}
    frame = lambda c: spark.createDataFrame(list(c.items()), "stage string, n long")
    assert {r.stage: r.row_count for r in reconciled(frame(counts)).collect()} == counts | {"unmatched": 1}
    for stage in ("read", "summarised"):
        with pytest.raises(Exception, match="reconcile"):
            reconciled(frame(counts | {stage: 9})).collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_resume_plan_matches_sql(spark, data_dir, folder):
    from ridegrid.plans import ingest

    root = f"{data_dir}/{folder}"
    assert_rows_match(ingest.ingest_resume_after_stop(spark, root), root, ingest.INGEST_RESUME_AFTER_STOP_SQL)
