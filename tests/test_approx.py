"""Approximate queries checked against exact answers computed by DuckDB."""
from __future__ import annotations

import bisect
import random

from ridegrid.operators.sketches import heavy_hitters
from ridegrid.plans import approx, reports
from tests.oracle import duck_rows


def test_fare_quantiles_rank_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r.pickup_borough: r for r in approx.approx_fare_quantiles(spark, root).collect()}
    _, rows = duck_rows(root, approx.FARE_QUANTILES_EXACT_SQL)
    fares = {}
    for b, f in rows:
        fares.setdefault(b, []).append(f)
    assert set(got) == set(fares)
    for b, values in fares.items():
        values.sort()
        n = len(values)
        assert got[b].trip_count == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            x = got[b][name]
            assert x in values
            lo, hi = bisect.bisect_left(values, x), bisect.bisect_right(values, x)
            assert lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n, (b, q)


def test_distinct_routes_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r.pickup_month: r for r in approx.approx_distinct_routes(spark, root).collect()}
    _, rows = duck_rows(root, approx.DISTINCT_ROUTES_EXACT_SQL)
    assert len(got) == len(rows)
    for month, trips, routes in rows:
        assert got[month].trip_count == trips
        assert abs(got[month].routes - routes) <= 0.05 * routes


def _check_heavy_hitters(est, exact, n, support=0.005, floor=0.004, err=0.001):
    for key, true in exact.items():
        if true >= support * n:
            assert key in est, key
    for key, e in est.items():
        assert exact[key] >= floor * n, key
        assert abs(e - exact[key]) <= err * n


def test_top_routes_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    est = {(r.PULocationID, r.DOLocationID): r.est_trips for r in approx.approx_top_routes(spark, root).collect()}
    _, rows = duck_rows(root, approx.ROUTE_COUNTS_EXACT_SQL)
    exact = {(a, b): t for a, b, t, _ in rows}
    _check_heavy_hitters(est, exact, rows[0][3])


def test_heavy_hitters_with_a_hot_key_and_few_counters(spark):
    rnd = random.Random(3)
    rows = [(1, 1)] * 30000 + [(2, 3)] * 1200 + [(rnd.randint(0, 400), rnd.randint(0, 400)) for _ in range(60000)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "a long, b long").repartition(6)
    n = len(rows)
    exact = {}
    for r in rows:
        exact[r] = exact.get(r, 0) + 1
    # 200 counters: estimates at most n / 201 low, so the reporting floor is support - 1/201.
    got = {(r.a, r.b): r.est_count for r in heavy_hitters(df, ["a", "b"], 0.01, 200).collect()}
    _check_heavy_hitters(got, exact, n, support=0.01, floor=0.01 - 1 / 201, err=1 / 201)
    assert (1, 1) in got and (2, 3) in got


def test_full_sample_equals_exact_summary(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    sampled = {r.pickup_borough: r for r in approx.sampled_borough_summary(spark, root, fraction=1.0).collect()}
    exact = {r.pickup_borough: r for r in reports.borough_summary(spark, root).collect()}
    assert set(sampled) == set(exact)
    for b, r in exact.items():
        assert sampled[b].sampled_trips == r.trip_count
        assert abs(sampled[b].est_avg_fare - r.avg_fare) <= 0.0051


def test_one_percent_sample_is_roughly_one_percent(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    got = approx.sampled_borough_summary(spark, root).collect()
    sampled = sum(r.sampled_trips for r in got)
    exact = sum(r.trip_count for r in reports.borough_summary(spark, root).collect())
    assert abs(sampled - 0.01 * exact) < 5 * (0.01 * exact) ** 0.5


def test_heavy_hitters_with_empty_partitions(spark):
    df = spark.createDataFrame([(1, 1)] * 50 + [(2, 2)] * 5, "a long, b long").repartition(16)
    got = {(r.a, r.b): (r.est_count, r.n) for r in heavy_hitters(df, ["a", "b"], 0.5, 4).collect()}
    assert got == {(1, 1): (50, 55)}
    empty = spark.createDataFrame([], "a long, b long").repartition(3)
    assert heavy_hitters(empty, ["a", "b"], 0.5, 4).count() == 0
