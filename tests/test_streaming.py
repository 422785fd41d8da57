"""Streaming jobs on three small hand-made monthly files, against brute force.

The files hold made-up trips: rows late by more than a day, a row just inside
the watermark, repeated rows and a trip delivered again in the next file.
"""
from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridegrid.operators.lookup import clean_zones
from ridegrid.sources import landing
from ridegrid.streaming import jobs as streams

D = dt.datetime
# month -> rows of (pickup, PULocationID, fare)
FILES = {
    "2021-01": [(D(2021, 1, 3, 8, 15), 1, 10.0), (D(2021, 1, 3, 8, 40), 1, 12.0), (D(2021, 1, 31, 12, 0), 2, 9.0)],
    "2021-02": [
        (D(2021, 1, 29, 23, 0), 1, 11.0),  # earlier than Jan 31 12:00 - 1 day: late
        (D(2021, 1, 30, 13, 0), 2, 8.0),  # inside the watermark
        (D(2021, 2, 10, 9, 5), 1, 7.0),
        (D(2021, 2, 10, 9, 5), 1, 7.0),  # repeated row
        (D(2021, 1, 31, 12, 0), 2, 9.0),  # delivered again
        (D(2021, 2, 11, 0, 0), 3, None),  # not a valid trip
    ],
    "2021-03": [(D(2021, 2, 9, 0, 0), 1, 5.0), (D(2021, 3, 1, 6, 30), 3, 6.0)],
}


@pytest.fixture(params=["UTC", "Asia/Tokyo"], autouse=True)
def zone(spark, request):
    """Trip times have no zone, so no result may depend on the session's."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def write_files(folder, months):
    os.makedirs(folder, exist_ok=True)
    for i, m in enumerate(months):
        rows = FILES[m]
        tbl = pa.table(
            {
                "hvfhs_license_num": pa.array(["HV0201"] * len(rows)),
                "pickup_datetime": pa.array([r[0] for r in rows], pa.timestamp("us")),
                "PULocationID": pa.array([r[1] for r in rows], pa.int64()),
                "DOLocationID": pa.array([5] * len(rows), pa.int64()),
                "base_passenger_fare": pa.array([r[2] for r in rows], pa.float64()),
            }
        )
        path = os.path.join(folder, landing.landing_file_name(m))
        pq.write_table(tbl, path)
        t = 1_600_000_000 + 60 * sorted(FILES).index(m)
        os.utime(path, (t, t))


def brute_force(delay=dt.timedelta(days=1)):
    kept, late, t = [], [], None
    for m in sorted(FILES):
        wm = t - delay if t is not None else None
        for r in FILES[m]:
            (late if wm is not None and r[0] < wm else kept).append((m, r))
        mx = max(r[0] for r in FILES[m])
        t = mx if t is None else max(t, mx)
    hours = {}
    for _, (ts, pu, fare) in kept:
        if fare is not None and fare > 0:
            key = (pu, ts.replace(minute=0, second=0, microsecond=0))
            hours[key] = hours.get(key, 0) + 1
    late_by_file = {}
    for m, (ts, _, _) in late:
        n, oldest = late_by_file.get(m, (0, ts))
        late_by_file[m] = (n + 1, min(oldest, ts))
    return hours, late_by_file


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_hourly_counts_and_late_rows(spark, scratch, files_per_batch):
    watched = os.path.join(scratch, "in")
    out = os.path.join(scratch, "out")
    write_files(watched, ["2021-01", "2021-02"])

    def run():
        streams.windowed_counts(
            spark, watched, out, streams.hourly_windows, dt.timedelta(hours=1), files_per_batch=files_per_batch
        )

    run()
    write_files(watched, ["2021-03"])
    run()
    run()
    hours, late = brute_force()
    got = {(r.PULocationID, r.window_start): r.trip_count for r in streams.final_window_counts(spark, out).collect()}
    assert got == hours
    got_late = {r.source_month: (r.late_rows, r.oldest_pickup) for r in streams.late_rows_summary(spark, out).collect()}
    assert got_late == late


def test_ingest_is_exactly_once_across_restarts(spark, scratch):
    watched = os.path.join(scratch, "in")
    table = os.path.join(scratch, "table")
    write_files(watched, ["2021-02"])
    streams.stream_ingest(spark, watched, table)
    write_files(watched, ["2021-01", "2021-03"])
    streams.stream_ingest(spark, watched, table)
    streams.stream_ingest(spark, watched, table)
    got = {r.month: r.row_count for r in streams.partition_rows(spark, table).collect()}
    assert got == {m: len(rows) for m, rows in FILES.items()}


def test_dedupe_drops_repeats_and_late_rows(spark, scratch):
    watched = os.path.join(scratch, "in")
    table = os.path.join(scratch, "table")
    write_files(watched, sorted(FILES))
    streams.stream_dedupe(spark, watched, table, delay="1 day")
    got = spark.read.parquet(table).select("pickup_datetime", "PULocationID", "base_passenger_fare").collect()
    # Late by the one-day rule: the Jan 29 row (file 2) and the Feb 9 row (file 3).
    want = {(D(2021, 1, 3, 8, 15), 1), (D(2021, 1, 3, 8, 40), 1), (D(2021, 1, 31, 12, 0), 2),
            (D(2021, 1, 30, 13, 0), 2), (D(2021, 2, 10, 9, 5), 1), (D(2021, 2, 11, 0, 0), 3), (D(2021, 3, 1, 6, 30), 3)}
    assert len(got) == len(want)
    assert {(r.pickup_datetime, r.PULocationID) for r in got} == want


def test_dedupe_keeps_each_identity_once_in_its_state(spark, scratch):
    watched = os.path.join(scratch, "in")
    table = os.path.join(scratch, "table")
    write_files(watched, sorted(FILES))
    streams.stream_dedupe(spark, watched, table)
    states = spark.read.parquet(*[os.path.join(f"{table}_state", v) for v in os.listdir(f"{table}_state")])
    assert states.count() == states.distinct().count()


@pytest.mark.parametrize("windows", [streams.hourly_windows, streams.sliding_hour_windows])
def test_files_written_fit_the_data_not_the_shuffle_partitions(spark, scratch, windows):
    watched = os.path.join(scratch, "in")
    out = os.path.join(scratch, "out")
    write_files(watched, sorted(FILES))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        streams.windowed_counts(spark, watched, out, windows, dt.timedelta(hours=1))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for version in os.listdir(f"{out}/open"):
        assert len([f for f in os.listdir(f"{out}/open/{version}") if f.endswith(".parquet")]) <= 2


def test_trips_of_one_quarter_hour_are_counted_before_they_get_windows(spark):
    trips = spark.range(60).selectExpr("1L AS PULocationID", "timestampadd(SECOND, CAST(id * 20 AS INT), TIMESTAMP_NTZ '2021-01-03 08:00:00') AS pickup_datetime")
    got = sorted(tuple(r) for r in streams.sliding_hour_windows(trips).collect())
    starts = {45: [(7, 15), (7, 30), (7, 45), (8, 0)], 15: [(7, 30), (7, 45), (8, 0), (8, 15)]}
    assert got == sorted((1, D(2021, 1, 3, *at), n) for n, ats in starts.items() for at in ats)


def test_summary_survives_a_restart(spark, scratch):
    watched = os.path.join(scratch, "in")
    out = os.path.join(scratch, "out")
    zones = spark.createDataFrame(
        [(1, "North", "A", "x"), (2, "South", "B", "x"), (2, "South", "A", "x")],
        "LocationID long, Borough string, Zone string, service_zone string",
    )
    write_files(watched, ["2021-01"])
    streams.stream_borough_summary(spark, watched, clean_zones(zones), out)
    write_files(watched, ["2021-02", "2021-03"])
    streams.stream_borough_summary(spark, watched, clean_zones(zones), out)
    got = {r.pickup_borough: (r.trip_count, r.avg_fare) for r in streams.published_summary(spark, out).collect()}
    valid = [(pu, f) for rows in FILES.values() for _, pu, f in rows if f is not None and f > 0]
    want = {}
    for pu, f in valid:
        b = {1: "North", 2: "South"}.get(pu)
        n, s = want.get(b, (0, 0.0))
        want[b] = (n + 1, s + f)
    assert got == {b: (n, round(s / n, 2)) for b, (n, s) in want.items()}


def test_wall_clock_instant_keeps_differences(spark):
    df = spark.createDataFrame([(D(2021, 3, 14, 1, 30), D(2021, 3, 14, 3, 30))], "a timestamp_ntz, b timestamp_ntz")
    row = df.select((F.unix_micros(streams.wall_clock_instant(F.col("b"))) - F.unix_micros(streams.wall_clock_instant(F.col("a")))).alias("d")).first()
    assert row.d == 2 * 3600 * 1_000_000
