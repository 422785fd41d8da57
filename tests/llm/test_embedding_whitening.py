"""Whitening against numpy's eigendecomposition of all vectors at once."""
from __future__ import annotations

import math

import numpy as np
import pytest

from ridegrid.llm.embedding_whitening import add_direction, empty_spectrum, join_spectra, whiten


def _vectors(n=900, size=12):
    rng = np.random.default_rng(5)
    return (rng.normal(size=(n, size)) * np.geomspace(4, 0.3, size)) @ np.linalg.qr(rng.normal(size=(size, size)))[0] + 3


def test_rank_one_updates_give_the_spectrum():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(40, 7)) * np.array([1e4, 1, 1, 1, 1e-3, 0, 0])
    rows[5:9] = rows[4]
    rows[20] = 0
    axes, values = np.eye(7), np.zeros(7)
    for row in rows:
        axes, values = add_direction(axes, values, row)
    assert np.allclose(axes.T @ axes, np.eye(7), atol=1e-10)
    scatter = rows.T @ rows
    assert np.allclose(axes * values @ axes.T, scatter, atol=1e-9 * values[-1])
    assert np.allclose(values, np.linalg.eigvalsh(scatter), atol=1e-9 * values[-1])


def test_spectra_of_parts_join_to_the_whole():
    x = np.floor(_vectors() * 64).astype(np.int64)
    total = empty_spectrum(12)
    for part in np.array_split(x, [1, 2, 300, 305]):
        sums = part.sum(0)
        total = join_spectra(total, len(part), sums, part - sums / len(part))
    assert total.n == len(x) and (total.sums == x.sum(0)).all()
    assert np.allclose(total.values / len(x), np.linalg.eigvalsh(np.cov(x.T, bias=True)), rtol=1e-8)


@pytest.mark.parametrize("partitions", [1, 7])
def test_every_vector_along_the_axes(spark, partitions):
    entries = _vectors()
    # Made-up damage: rows that must be left out, a repeated row and clashing column names.
    odd = [(-1, None), (-2, []), (-3, [1.0, None] * 6), (-4, [math.nan] * 12), (-5, [math.inf] * 12), (-6, [1.0, 2.0])]
    rows = [(i, v) for i, v in enumerate(entries.tolist())] + [(0, entries[0].tolist())] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 AS n", "2 AS component", "3 AS vector").repartition(partitions)
    found = whiten(table, components=5).collect()
    x = np.floor(np.vstack([entries, entries[:1]]) * 64).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(0)
    assert len(found) == 5 * n and {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9
    values, axes = np.linalg.eigh(np.cov((x - 1_000_000).T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    seen = (x - sums / n) @ axes[:, :5] / np.sqrt(values[:5])
    deviation = ((n * x - sums) ** 2).sum(1)
    for component in range(1, 6):
        own = {r.vec_id: r for r in found if r.component == component}
        got = np.array([own[i].whitened for i in range(n - 1)])
        expected = seen[: n - 1, component - 1]
        assert np.allclose(got * np.sign(got @ expected), expected, atol=1e-7)
        assert all(own[i].deviation == deviation[i] for i in range(n - 1))
        assert math.isclose(own[0].explained, values[component - 1] / values.sum(), rel_tol=1e-9)


def test_few_or_equal_vectors(spark):
    schema = "vec_id string, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).collect() == []
    assert whiten(spark.createDataFrame([("a", [1.0, 2.0])] * 3, schema)).collect() == []
    line = whiten(spark.createDataFrame([("a", [1.0, 2.0]), ("b", [2.0, 4.0]), (None, [3.0, 6.0])], schema)).collect()
    assert [r.component for r in line] == [1, 1, 1] and {round(abs(r.whitened), 9) for r in line} == {0.0, round(math.sqrt(1.5), 9)}
