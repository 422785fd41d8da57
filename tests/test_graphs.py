"""Graph jobs against small brute-force computations."""
from __future__ import annotations

import math

import duckdb
import pytest
import numpy as np

from ridegrid.operators.graph import connected_components, pagerank, partner_communities
from ridegrid.plans import graphs


def _power_iteration(nodes, edges, d=0.85, iters=500):
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for u, _, w in edges:
        out[idx[u]] += w
    s = np.full(n, 1.0 / n)
    for _ in range(iters):
        new = np.full(n, (1 - d) / n)
        dangling = s[out == 0].sum()
        new += d * dangling / n
        for u, v, w in edges:
            new[idx[v]] += d * s[idx[u]] * w / out[idx[u]]
        s = new
    return {v: s[idx[v]] for v in nodes}


def test_pagerank_on_hand_graph(spark):
    edges = [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 1.0), (3, 3, 2.0), (4, 1, 1.0), (1, 5, 1.0)]
    df = spark.createDataFrame(edges, "src long, dst long, weight double")
    got = {r.node: r.score for r in pagerank(df).collect()}
    want = _power_iteration([1, 2, 3, 4, 5], edges)
    assert set(got) == set(want)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for k in want:
        assert math.isclose(got[k], want[k], rel_tol=1e-6), k


def test_zone_pagerank_fixed_point(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r.LocationID: r.score for r in graphs.zone_flow_pagerank(spark, root).collect()}
    rows = duckdb.sql(
        f"""SELECT PULocationID, DOLocationID, count(*) FROM '{root}/trip_records.parquet'
        WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND base_passenger_fare IS NOT NULL
          AND NOT isnan(base_passenger_fare) AND base_passenger_fare > 0 GROUP BY ALL"""
    ).fetchall()
    nodes = sorted({r[0] for r in rows} | {r[1] for r in rows})
    want = _power_iteration(nodes, [(a, b, float(w)) for a, b, w in rows], iters=300)
    assert set(got) == set(want)
    for k in want:
        assert math.isclose(got[k], want[k], rel_tol=1e-6), k


def test_connected_components_hand_graph(spark):
    df = spark.createDataFrame([(5, 6), (6, 7), (1, 2), (9, 9), (3, 2)], "a long, b long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {5: 5, 6: 5, 7: 5, 1: 1, 2: 1, 3: 1, 9: 9}


def test_zone_components_match_union_find(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r.LocationID: (r.component, r.component_size) for r in graphs.zone_connected_components(spark, root).collect()}
    rows = duckdb.sql(
        f"""SELECT least(PULocationID, DOLocationID), greatest(PULocationID, DOLocationID), count(*)
        FROM '{root}/trip_records.parquet'
        WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND base_passenger_fare IS NOT NULL
          AND NOT isnan(base_passenger_fare) AND base_passenger_fare > 0 AND PULocationID <> DOLocationID
        GROUP BY ALL HAVING count(*) >= 20"""
    ).fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in rows:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for x in list(parent):
        members.setdefault(find(x), []).append(x)
    want = {x: (min(m), len(m)) for m in members.values() for x in m}
    assert got == want


def test_communities_separate_two_cliques(spark):
    edges = [(1, 2, 5.0), (2, 3, 5.0), (1, 3, 5.0), (4, 5, 5.0), (5, 6, 5.0), (4, 6, 5.0), (3, 4, 1.0)]
    df = spark.createDataFrame(edges, "a long, b long, weight double")
    got = {r.node: r.community for r in partner_communities(df).collect()}
    assert got[1] == got[2] == got[3]
    assert got[4] == got[5] == got[6]
    assert got[1] != got[4]


def test_long_chain_is_one_component(spark):
    df = spark.range(300).selectExpr("(id * 7919) % 301 AS a", "((id + 1) * 7919) % 301 AS b")
    assert {r.component for r in connected_components(df).collect()} == {0}


def test_single_edge_is_one_community(spark):
    df = spark.createDataFrame([(1, 2, 3.0)], "a long, b long, weight double")
    assert {(r.node, r.community) for r in partner_communities(df).collect()} == {(1, 1), (2, 1)}


def test_pagerank_raises_when_rounds_do_not_suffice(spark):
    df = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (3, 1, 1.0), (3, 2, 5.0)], "src long, dst long, weight double")
    with pytest.raises(RuntimeError, match="did not reach"):
        pagerank(df, max_iter=4)


def test_zone_communities_are_several(spark, data_dir):
    rows = graphs.zone_flow_communities(spark, f"{data_dir}/sf0.01").collect()
    assert len({r.community for r in rows}) > 1
    assert len(rows) == len({r.LocationID for r in rows})
