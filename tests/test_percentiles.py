"""The exact percentile operator against a brute-force computation.

A tiny sketch accuracy forces the bracket-and-select path (groups far larger
than ``8 * accuracy``); a skewed group, a NULL group, repeated values and
one-row groups are included.
"""
from __future__ import annotations

import math
import random

from ridegrid.operators.percentiles import exact_percentiles


def brute(values, p):
    v = sorted(values)
    x = p * (len(v) - 1)
    lo, hi = math.floor(x), math.ceil(x)
    return v[lo] + (x - lo) * (v[hi] - v[lo])


def test_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for _ in range(20000):  # hot group: most rows, many repeated values
        rows.append(("hot", float(rnd.randint(0, 300))))
    for _ in range(3000):
        rows.append(("warm", rnd.gauss(10, 3)))
    for _ in range(500):
        rows.append((None, rnd.expovariate(0.1)))
    rows.append(("single", 4.5))
    rows += [("pair", 1.0), ("pair", 2.0)]
    rows += [("nulls", None), ("nulls", 3.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(8)
    probs = [0.0, 0.25, 0.5, 0.9, 0.99, 1.0]
    for accuracy in (10, 100, 10_000):
        got = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", probs, accuracy=accuracy).collect()}
        groups = {}
        for g, v in rows:
            if v is not None:
                groups.setdefault(g, []).append(v)
        assert set(got) == set(groups)
        for g, values in groups.items():
            assert got[g]["n"] == len(values)
            for p in probs:
                name = f"p{int(round(p * 100))}"
                assert math.isclose(got[g][name], brute(values, p), rel_tol=1e-12, abs_tol=1e-12), (g, p, accuracy)


def test_several_columns_in_one_pass(spark):
    from ridegrid.operators.percentiles import exact_percentiles_of

    rnd = random.Random(11)
    rows = [("a" if i % 3 else None, float(rnd.randint(0, 50)), None if i % 7 == 0 else rnd.random()) for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    specs = [("x", 0.5, "x50"), ("y", 0.1, "y10"), ("x", 0.9, "x90"), ("y", 0.75, "y75")]
    got = {r.g: r for r in exact_percentiles_of(df, ["g"], specs, accuracy=50).collect()}
    for g in ("a", None):
        xs = [x for gg, x, _ in rows if gg == g]
        ys = [y for gg, _, y in rows if gg == g and y is not None]
        assert got[g].n_x == len(xs) and got[g].n_y == len(ys)
        assert math.isclose(got[g].x50, brute(xs, 0.5)) and math.isclose(got[g].x90, brute(xs, 0.9))
        assert math.isclose(got[g].y10, brute(ys, 0.1)) and math.isclose(got[g].y75, brute(ys, 0.75))
