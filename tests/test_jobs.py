"""Batch jobs and loaders on small hand-built landing files and zone CSVs.

The trips and zones below are made up for the tests: they carry missing ids,
missing, NaN, zero and negative fares, a duplicated and a shared zone id, an
``N/A`` zone name, an unmatched id and fares whose mean is exactly 10.125.
"""
from __future__ import annotations

import csv
import math
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ridegrid.plans import ingest
from ridegrid.sources import landing
from ridegrid.sources.schema import LANDING_SCHEMA

ZONES = [
    ("1", "North", "Alpha", "x"),
    ("2", "North", "Beta", "x"),
    ("3", "North", "Gamma", "x"),
    ("4", "North", "Delta", "x"),
    ("5", "North", "Alpha", "x"),
    ("6", "South", "Echo", "x"),
    ("6", "South", "Echo", "x"),
    ("7", "South", "Fox", ""),
    ("8", "Other", "N/A", "x"),
    ("9", "North", "Golf", "x"),
]

# (pickup, dropoff, fare, copies)
TRIPS = [
    (1, 2, 10.00, 3),
    (2, 1, 20.00, 3),
    (3, 1, 30.00, 2),
    (4, 1, 40.00, 2),
    (5, 1, 10.00, 1),
    (9, 6, 50.00, 1),
    (6, 1, 10.00, 1),
    (6, 1, 10.25, 1),
    (7, 1, 10.00, 1),
    (7, 1, 10.25, 1),
    (8, 1, 5.00, 1),
    (99, 1, 7.00, 1),
    (None, 1, 10.00, 1),
    (1, None, 10.00, 1),
    (1, 1, None, 1),
    (1, 1, float("nan"), 1),
    (1, 1, 0.00, 1),
    (1, 1, -5.00, 1),
]


def write_landing(folder: str, month: str, rows, pickup_type=pa.int64(), with_fare=True) -> str:
    os.makedirs(folder, exist_ok=True)
    pu = [r[0] for r in rows]
    cols = {
        "hvfhs_license_num": pa.array(["HV0201"] * len(rows)),
        "pickup_datetime": pa.array([None] * len(rows), pa.timestamp("us")),
        "PULocationID": pa.array(pu, pickup_type),
        "DOLocationID": pa.array([r[1] for r in rows], pa.int64()),
    }
    if with_fare:
        cols["base_passenger_fare"] = pa.array([r[2] for r in rows], pa.float64())
    path = os.path.join(folder, landing.landing_file_name(month))
    pq.write_table(pa.table(cols), path)
    return path


def expand(trips):
    return [(p, d, f) for p, d, f, n in trips for _ in range(n)]


def write_zones(path: str, header=("LocationID", "Borough", "Zone", "extra"), rows=ZONES) -> str:
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        for r in rows:
            w.writerow(r)
    return path


@pytest.fixture()
def hand_case(scratch):
    rows = expand(TRIPS)
    folder = os.path.join(scratch, "landing")
    write_landing(folder, "2021-01", rows[:12])
    write_landing(folder, "2021-02", rows[12:])
    pq.write_table(pa.table({"x": [1]}), os.path.join(folder, "readme_2021-01.parquet"))
    zones = write_zones(os.path.join(scratch, "zones.csv"))
    return folder, zones, scratch


def _summary(spark, path):
    return {r.pickup_borough: (r.trip_count, r.avg_fare) for r in spark.read.parquet(path).collect()}


def _top(spark, path, zone_col="pickup_zone"):
    return {(r.pickup_borough, r[zone_col]): (r.trip_count, r.rank) for r in spark.read.parquet(path).collect()}


def test_scan_reads_matching_files_and_widens_ids(spark, scratch):
    folder = os.path.join(scratch, "landing")
    write_landing(folder, "2021-01", [(1, 2, 3.0)], pickup_type=pa.int32())
    write_landing(folder, "2021-02", [(2**40, 2, 3.0), (5, 6, 7.0)])
    pq.write_table(pa.table({"x": [1]}), os.path.join(folder, "HV_TRIPS_2021-03.parquet"))
    df = landing.scan(spark, folder)
    assert sorted((r.source_month, r.PULocationID) for r in df.collect()) == [
        ("2021-01", 1), ("2021-02", 5), ("2021-02", 2**40),
    ]
    names = [r.file_name for r in landing.manifest(spark, folder).orderBy("file_name").collect()]
    assert names == ["hv_trips_2021-01.parquet", "hv_trips_2021-02.parquet"]
    prof = {r.file_name: r for r in landing.profiles(spark, folder).collect()}
    assert "PULocationID:int" in prof["hv_trips_2021-01.parquet"].schema
    assert "PULocationID:bigint" in prof["hv_trips_2021-02.parquet"].schema
    assert prof["hv_trips_2021-02.parquet"].row_count == 2


def test_file_lacking_a_required_column_is_named(spark, scratch):
    folder = os.path.join(scratch, "landing")
    write_landing(folder, "2021-01", [(1, 2, 3.0)])
    write_landing(folder, "2021-02", [(1, 2, 3.0)], with_fare=False)
    with pytest.raises(ValueError, match="hv_trips_2021-02.parquet.*base_passenger_fare"):
        landing.scan(spark, folder)


def _month_rows(n, month_no):
    return [(month_no, i, 1.0 + i) for i in range(n)]


def test_loading_months_is_incremental(spark, scratch):
    folder = os.path.join(scratch, "landing")
    for i, m in enumerate(["2021-01", "2021-02", "2021-03"]):
        write_landing(folder, m, _month_rows(i + 2, i))
    table = os.path.join(scratch, "table")
    first = {r.month: (r.action, r.row_count) for r in ingest.load_missing_months(spark, folder, table, "2021-01", "2021-02").collect()}
    assert first == {"2021-01": ("loaded", 2), "2021-02": ("loaded", 3)}
    second = {r.month: (r.action, r.row_count) for r in ingest.load_missing_months(spark, folder, table, "2021-01", "2021-03").collect()}
    assert second == {"2021-01": ("present", 2), "2021-02": ("present", 3), "2021-03": ("loaded", 4)}
    third = {r.month: r.action for r in ingest.load_missing_months(spark, folder, table, "2021-01", "2021-03").collect()}
    assert set(third.values()) == {"present"}
    assert spark.read.parquet(table).count() == 9
    with pytest.raises(FileNotFoundError, match="2021-04"):
        ingest.load_missing_months(spark, folder, table, "2021-01", "2021-04")


def test_partial_partition_of_unloaded_month_is_replaced(spark, scratch):
    folder = os.path.join(scratch, "landing")
    write_landing(folder, "2021-01", _month_rows(5, 0))
    table = os.path.join(scratch, "table")
    partial = landing.scan_files(spark, [os.path.join(folder, "hv_trips_2021-01.parquet")], month_column="month")
    ingest.write_months(partial.limit(2), table)
    got = ingest.load_missing_months(spark, folder, table, "2021-01", "2021-01").collect()
    assert [(r.action, r.row_count) for r in got] == [("loaded", 5)]


def test_replacing_a_month_leaves_other_partitions_alone(spark, scratch):
    folder = os.path.join(scratch, "landing")
    write_landing(folder, "2021-01", _month_rows(3, 0))
    write_landing(folder, "2021-02", _month_rows(4, 1))
    table = os.path.join(scratch, "table")
    ingest.load_missing_months(spark, folder, table, "2021-01", "2021-02")
    jan = os.path.join(table, "month=2021-01")
    before = sorted(os.listdir(jan))
    new = write_landing(os.path.join(scratch, "redelivery"), "2021-02", _month_rows(2, 1) + [(1, 0, 1.0)] * 3)
    counts = {r.month: r.row_count for r in ingest.replace_month(spark, table, "2021-02", new).collect()}
    assert counts == {"2021-01": 3, "2021-02": 5}
    assert sorted(os.listdir(jan)) == before


def test_resume_reloads_listed_months_and_logs_the_run(spark, scratch):
    folder = os.path.join(scratch, "landing")
    for i, m in enumerate(["2021-01", "2021-02", "2021-03"]):
        write_landing(folder, m, _month_rows(2, i))
    log_path = os.path.join(scratch, "log")
    events = [
        (1, "2021-01", "hv_trips_2021-01.parquet", "started", None),
        (1, "2021-01", "hv_trips_2021-01.parquet", "completed", 10),
        (1, "2021-01", "hv_trips_2021-01.parquet", "completed", 10),
        (1, "2021-02", "hv_trips_2021-02.parquet", "started", None),
        (1, "2021-02", "hv_trips_2021-02.parquet", "failed", 5),
        (2, "2021-01", "hv_trips_2021-01.parquet", "skipped", None),
    ]
    import datetime as dt

    spark.createDataFrame(
        [(*e, dt.datetime(2023, 1, 1, 0, i)) for i, e in enumerate(events)],
        "run_id bigint, month string, landing_file string, event string, bytes bigint, logged_at timestamp_ntz",
    ).write.parquet(log_path)
    table = os.path.join(scratch, "table")
    todo = {r.month: (r.last_run_id, r.last_event) for r in ingest.resume_load(spark, log_path, folder, table, "2021-01", "2021-03").collect()}
    assert todo == {"2021-02": (1, "failed"), "2021-03": (None, None)}
    log = spark.read.parquet(log_path)
    assert log.where("run_id = 3 AND event = 'completed'").count() == 2
    assert ingest.months_to_reload(log, "2021-01", "2021-03").count() == 0
    assert {r.month for r in spark.read.parquet(table).select("month").distinct().collect()} == {"2021-02", "2021-03"}


def test_upsert_by_pickup_month_is_idempotent(spark, scratch):
    import datetime as dt

    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)

    def month_file(month, rows):
        tbl = pa.table(
            {
                "pickup_datetime": pa.array([r[0] for r in rows], pa.timestamp("us")),
                "PULocationID": pa.array([r[1] for r in rows], pa.int64()),
                "DOLocationID": pa.array([1] * len(rows), pa.int64()),
                "base_passenger_fare": pa.array([r[2] for r in rows], pa.float64()),
            }
        )
        path = os.path.join(folder, landing.landing_file_name(month))
        pq.write_table(tbl, path)
        return path

    jan = dt.datetime(2021, 1, 5)
    feb = dt.datetime(2021, 2, 5)
    a = month_file("2021-01", [(jan, 1, 1.0), (jan, 1, 1.0), (jan, 2, float("nan"))])
    b = month_file("2021-02", [(feb, 3, 1.0), (jan, 1, 1.0), (jan, 2, float("nan")), (jan, None, 2.0)])
    table = os.path.join(scratch, "table")
    ingest.upsert_file(spark, a, table)
    first = {f.path: f.stat().st_mtime_ns for f in os.scandir(f"{table}/pickup_month=2021-01")}
    for path in (b, b, a):
        ingest.upsert_file(spark, path, table)
    # Trips already in the table are not written again.
    assert first.items() <= {f.path: f.stat().st_mtime_ns for f in os.scandir(f"{table}/pickup_month=2021-01")}.items()
    df = spark.read.parquet(table)
    counts = {r.pickup_month: r.n for r in df.groupBy("pickup_month").agg({"*": "count"}).withColumnRenamed("count(1)", "n").collect()}
    assert counts == {"2021-01": 3, "2021-02": 1}
    months = {(r.PULocationID, r.source_month) for r in df.collect()}
    assert (1, "2021-01") in months and (None, "2021-02") in months
    assert not any(math.isnan(r.base_passenger_fare) and r.source_month == "2021-02" for r in df.collect())


def test_command_line_runs_the_report(spark, hand_case):
    from ridegrid.__main__ import main

    folder, zones, out = hand_case
    main(["report", "--landing", folder, "--zones", zones, "--out", os.path.join(out, "cli"), "--variant", "join_first"])
    rows = spark.read.parquet(os.path.join(out, "cli", "borough_summary")).collect()
    assert [(r.pickup_borough, r.trip_count) for r in rows] == [("North", 13), ("South", 6), ("Other", 1)]


def test_zone_dimension_load_and_merge(spark, scratch):
    first = write_zones(
        os.path.join(scratch, "v1.csv"), header=("service_zone", "Zone", "LocationID", "Borough"),
        rows=[("Core", "Alpha", "1", "North"), ("Core", "Beta", "2", "North"), ("Core", "Zeta", "2", "North"),
              ("", "Gamma", "3", "South"), ("Core", "", "4", "South"), ("Core", " Pad ", "5", "N/A")],
    )
    table = os.path.join(scratch, "zones")
    loaded = {r.LocationID: (r.Borough, r.Zone, r.service_zone) for r in ingest.load_zone_lookup(spark, first, table).collect()}
    assert loaded == {1: ("North", "Alpha", "Core"), 2: ("North", "Beta", "Core"), 3: ("South", "Gamma", None),
                      5: ("N/A", " Pad ", "Core")}
    second = write_zones(
        os.path.join(scratch, "v2.csv"), header=("LocationID", "Borough", "Zone", "service_zone"),
        rows=[("1", "North", "Alpha", "Core"), ("2", "North", "Beta East", "Core"), ("6", "West", "Delta", "Outer")],
    )
    merged = {r.LocationID: (r.Zone, r.changed) for r in ingest.merge_zone_update(spark, table, second).collect()}
    assert merged == {1: ("Alpha", False), 2: ("Beta East", True), 3: ("Gamma", False), 5: (" Pad ", False),
                      6: ("Delta", True)}
    after = {r.LocationID: r.Zone for r in spark.read.parquet(table).collect()}
    assert after == {1: "Alpha", 2: "Beta East", 3: "Gamma", 5: " Pad ", 6: "Delta"}


def _landing_file(spark, folder, month, rows):
    """One landing file with the given (pickup id, fare) rows."""
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in LANDING_SCHEMA.fields if f.name not in ("PULocationID", "base_passenger_fare")]
    df = spark.createDataFrame(rows, "PULocationID long, base_passenger_fare double").select("*", *columns)
    df.coalesce(1).write.parquet(f"{folder}/{month}-parts")
    part = next(p for p in os.listdir(f"{folder}/{month}-parts") if p.startswith("part-"))
    path = f"{folder}/{landing.landing_file_name(month)}"
    os.link(f"{folder}/{month}-parts/{part}", path)
    return path


def test_empty_file_empties_its_month(spark, scratch):
    _landing_file(spark, scratch, "2021-01", [(1, 2.0)])
    _landing_file(spark, scratch, "2021-02", [(1, 2.0), (2, 3.0)])
    table = f"{scratch}/table"
    ingest.load_missing_months(spark, scratch, table, "2021-01", "2021-02")
    os.makedirs(f"{scratch}/new")
    empty = _landing_file(spark, f"{scratch}/new", "2021-02", [])
    counts = {r.month: r.row_count for r in ingest.replace_month(spark, table, "2021-02", empty).collect()}
    assert counts == {"2021-01": 1}


def test_file_without_fares_is_an_error(spark, scratch):
    path = f"{scratch}/{landing.landing_file_name('2021-01')}"
    spark.range(3).selectExpr("id AS PULocationID", "id AS DOLocationID").write.parquet(path)
    part = next(p for p in os.listdir(path) if p.startswith("part-"))
    with pytest.raises(ValueError, match="base_passenger_fare"):
        landing.scan_files(spark, [f"{path}/{part}"])


def test_unreadable_table_is_not_taken_for_a_missing_one(spark, scratch):
    os.makedirs(f"{scratch}/table")
    with pytest.raises(AnalysisException):
        ingest.partition_counts(spark, f"{scratch}/table")
