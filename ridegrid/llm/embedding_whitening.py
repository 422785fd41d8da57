"""Whiten embeddings: turn them onto their principal axes and scale each axis to variance one.

The axes come from an eigendecomposition that grows with the data and never needs
all vectors in one place.  Each partition keeps a spectrum (count, sums, axes and
variances) and adds centred vectors to it by rank-one updates: the new variances
are the roots of the secular equation, and directions that an update does not
touch are left alone (deflation).  A block of vectors is first reduced to as many
rows with the same scatter as there are dimensions, which bounds the updates.
Spectra are combined by further rank-one updates, in two rounds over groups.

A last pass projects all vectors on the axes found and solves the small problem
that remains (Rayleigh-Ritz), which removes the rounding of the many updates.

Entries are taken as whole numbers, ``floor(SCALE * entry)``, so counts, sums and
distances from the mean are exact.
"""
from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.deploy import ship_package
from ridegrid.sources.tables import read_table

SCALE = 64
COMPONENTS = 32
# Vectors handled at once.
BLOCK = 8192
# Partial results are combined in this many groups, then once more.
GROUPS = 64
# Axes with less than this share of the largest variance count as having none.
LEAST_SHARE = 1e-12
ROOT_STEPS = 60


@dataclass
class Spectrum:
    """Scatter of some vectors about their mean as axes (columns) and values; ``sums`` are exact."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    values: np.ndarray


def _apart(axes: np.ndarray, values: np.ndarray, z: np.ndarray, least: float) -> None:
    """Turn axes of equal value so that at most one of them meets the update; changes its arguments."""
    start = 0
    while start < len(values):
        end = start + 1
        while end < len(values) and values[end] - values[end - 1] <= least:
            end += 1
        length = np.linalg.norm(z[start:end])
        if end - start > 1 and length > 0:
            mirror = z[start:end].copy()
            mirror[-1] += np.copysign(length, mirror[-1])
            mirror /= np.linalg.norm(mirror)
            last = -np.copysign(length, z[end - 1])
            axes[:, start:end] -= 2 * np.outer(axes[:, start:end] @ mirror, mirror)
            z[start:end] = 0
            z[end - 1] = last
            values[start:end] = values[start:end].mean()
        start = end


def add_direction(axes: np.ndarray, values: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Axes and rising values of ``axes diag(values) axes' + vector vector'``."""
    z = axes.T @ vector
    size = float(z @ z)
    least = 1e-14 * max(float(values[-1]), size)
    if size <= least * 1e-2:
        return axes, values
    axes, values = axes.copy(), values.copy()
    _apart(axes, values, z, least)
    live = np.flatnonzero(z * z > least * 1e-2)
    if len(live) == 0:
        return axes, values
    d, w = values[live], z[live] ** 2
    # Root i lies between d[i] and the next value; it is measured from the nearer one.
    upper = np.append(d[1:], d[-1] + w.sum())
    middle = (d + upper) / 2
    right = 1 + (w / (d - middle[:, None])).sum(1) < 0
    right[-1] = False
    origin = np.where(right, upper, d)
    gaps = d - origin[:, None]
    low, high = np.where(right, (d - upper) / 2, 0.0), np.where(right, 0.0, (upper - d) / 2)
    high[-1] = upper[-1] - d[-1]
    for _ in range(ROOT_STEPS):
        guess = (low + high) / 2
        with np.errstate(divide="ignore"):
            below = 1 + (w / (gaps - guess[:, None])).sum(1) < 0
        low, high = np.where(below, guess, low), np.where(below, high, guess)
    guess = np.where(right, low, high)
    away = gaps - guess[:, None]
    # The update whose exact roots these are; its vectors are orthogonal to rounding.
    between = d[:, None] - d
    np.fill_diagonal(between, 1.0)
    exact = np.sqrt(np.abs(np.prod(-away / between, axis=0)))
    turn = (np.copysign(exact, z[live]) / away).T
    turn /= np.linalg.norm(turn, axis=0)
    axes[:, live] = axes[:, live] @ turn
    values[live] = origin + guess
    order = np.argsort(values)
    return axes[:, order], values[order]


def empty_spectrum(size: int) -> Spectrum:
    """No vectors of ``size`` entries."""
    return Spectrum(0, np.zeros(size, np.int64), np.eye(size), np.zeros(size))


def join_spectra(one: Spectrum, n: int, sums: np.ndarray, directions: np.ndarray) -> Spectrum:
    """Add ``n`` vectors, given by their exact sums and rows with the same scatter about their own mean."""
    if n == 0:
        return one
    axes, values = one.axes, one.values
    if one.n:
        apart = sums / n - one.sums / one.n
        directions = np.vstack([directions, apart * np.sqrt(one.n / (one.n + n) * n)])
    for vector in directions:
        axes, values = add_direction(axes, values, vector)
    return Spectrum(one.n + n, one.sums + sums, axes, values)


def _whole_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length that occurs: the places of the vectors without gaps, and their entries as whole numbers."""
    column = column.cast(pa.large_list(pa.float64()))
    entries = column.values.fill_null(np.nan).to_numpy(zero_copy_only=False)
    bounds = np.asarray(column.offsets)
    sizes = np.where(np.asarray(column.is_valid()), np.diff(bounds), 0)
    for size in np.unique(sizes[sizes > 0]):
        for places in np.array_split(rows := np.flatnonzero(sizes == size), -(-len(rows) // BLOCK)):
            found = entries[bounds[places][:, None] + np.arange(size)]
            sound = np.isfinite(found).all(1)
            if sound.any():
                yield places[sound], np.floor(found[sound] * SCALE).astype(np.int64)


def _combined(parts: DataFrame, combine: Callable[[pd.DataFrame], pd.DataFrame]) -> pd.DataFrame:
    """Combine partial results per ``size``, in groups of partitions and then altogether.

    Each row holds the partial result of one partition, whose size depends on the
    length of a vector and not on the number of vectors.
    """
    parts = parts.withColumn("part", F.pmod(F.spark_partition_id(), F.lit(GROUPS)))
    keep = lambda key, rows: combine(rows).assign(size=key[0])
    some = parts.groupBy("size", "part").applyInPandas(keep, parts.drop("part").schema)
    return some.groupBy("size").applyInPandas(keep, some.schema).toPandas()


def _spectrum(vectors: DataFrame) -> Spectrum | None:
    """The spectrum of all vectors of the commonest length (the longer of two equally common ones)."""

    def grow(batches):
        found: dict[int, Spectrum] = {}
        for batch in batches:
            for places, x in _whole_vectors(batch.column(0)):
                size = x.shape[1]
                sums = x.sum(0)
                centred = x - sums / len(x)
                rows = np.linalg.qr(centred, "r") if len(x) > size else centred
                found[size] = join_spectra(found.get(size, empty_spectrum(size)), len(x), sums, rows)
        for size, s in found.items():
            yield pa.RecordBatch.from_pydict({"size": [size], "n": [s.n], "sums": [s.sums], "axes": [s.axes.ravel()], "values": [s.values]})

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        size = len(rows["sums"].iloc[0])
        total = empty_spectrum(size)
        for row in rows.sort_values("n", ascending=False).itertuples():
            axes = row.axes.reshape(size, size)
            if total.n == 0:
                total = Spectrum(row.n, row.sums, axes, row.values)
            else:
                total = join_spectra(total, row.n, row.sums, (axes * np.sqrt(np.maximum(row.values, 0))).T)
        return pd.DataFrame({"n": [total.n], "sums": [total.sums], "axes": [total.axes.ravel()], "values": [total.values]})

    parts = vectors.mapInArrow(grow, "size long, n long, sums array<long>, axes array<double>, values array<double>")
    found = _combined(parts, merge)
    if found.empty:
        return None
    best = found.sort_values(["n", "size"]).iloc[-1]
    return Spectrum(int(best["n"]), np.array(best["sums"]), np.array(best["axes"]).reshape(best["size"], -1), np.array(best["values"]))


def _scatter(vectors: DataFrame, mean: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Sums of products of all centred vectors seen along ``axes``."""
    width = axes.shape[1]

    def project(batches):
        total = np.zeros((width, width))
        for batch in batches:
            for _, x in _whole_vectors(batch.column(0)):
                if x.shape[1] == len(mean):
                    seen = (x - mean) @ axes
                    total += seen.T @ seen
        yield pa.RecordBatch.from_pydict({"size": [width], "total": [total.ravel()]})

    parts = vectors.mapInArrow(project, "size long, total array<double>")
    found = _combined(parts, lambda rows: pd.DataFrame({"total": [np.sum(np.stack(rows["total"]), 0)]}))
    return np.array(found["total"].iloc[0]).reshape(width, width)


def whiten(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``: one row per vector and axis.

    Left out are null vectors, those with a null or non-finite entry, and those whose
    length is not the commonest one.  Repeated rows count each.  Axes along which
    nothing varies are left out too, so a table with fewer than two different vectors
    gives no rows.  ``deviation`` is the exact squared length of ``n * x - sums``, null
    if it exceeds a long; entries must lie within 2^40.  ``identity_error`` is measured:
    the largest entry by which the covariance of the result differs from the identity.
    """
    spark = table.sparkSession
    ship_package(spark)
    kind = table.schema[vec_id].dataType.simpleString()
    schema = f"vec_id {kind}, deviation long, whitened array<double>"
    final = "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"
    vectors = table.select(F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    spectrum = _spectrum(vectors)
    if spectrum is None:
        return spark.createDataFrame([], f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    n, sums = spectrum.n, spectrum.sums
    mean = sums / n
    basis = np.linalg.qr(spectrum.axes[:, ::-1])[0]
    variances, turn = np.linalg.eigh(_scatter(vectors, mean, basis) / n)
    variances, axes = variances[::-1], (basis @ turn)[:, ::-1]
    shares = variances / max(variances.sum(), np.finfo(float).tiny)
    used = int(np.count_nonzero(variances[:components] > max(variances[0], 0) * LEAST_SHARE))
    scaled = axes[:, :used] / np.sqrt(variances[:used])
    error = float(np.abs(_scatter(vectors, mean, scaled) / n - np.eye(used)).max()) if used else 0.0

    def project(batches):
        for batch in batches:
            for places, x in _whole_vectors(batch.column(1)):
                if x.shape[1] == len(mean):
                    # Whole numbers wrap, so a total that fits is exact whatever its parts are.
                    apart = n * x - sums
                    deviation = (apart * apart).sum(1)
                    fits = ((n * (x - mean)) ** 2).sum(1) < 2.0**63
                    seen = (x - mean) @ scaled
                    rows = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * used, seen.ravel())
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(places)), pa.array(deviation, mask=~fits), rows], names=["vec_id", "deviation", "whitened"])

    seen = table.select(F.col(f"`{vec_id}`").alias("vec_id"), F.col(f"`{vector}`").cast("array<double>").alias("vector")).mapInArrow(project, schema)
    axis = seen.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return axis.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*[F.lit(float(x)) for x in shares[:used]]).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    ).select(*final)


def document_whitening(spark: SparkSession, root: str) -> DataFrame:
    """The first axes of ``<root>/embeddings`` and every vector along them."""
    return whiten(read_table(spark, root, "embeddings"))
