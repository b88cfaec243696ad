"""Whitens embeddings by an incremental eigendecomposition of their covariance.

Each partition keeps a spectrum: the number of vectors, their sums, and the
eigenvalues and eigenvectors of their scatter about the mean. New vectors come in
chunks. An orthogonal rotation turns a chunk's centred rows into at most as many
rows as there are dimensions, with the same scatter; each of these, and the shift
between the two means, is a rank-one update, whose eigenvalues are the roots of a
secular equation. Spectra of partitions are combined by the same updates. A last
pass over all vectors projects the covariance on the eigenvectors found and
corrects them (Rayleigh-Ritz), so rounding in the updates does not reach the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from proscenium.llm.storage import stored

SPECTRUM = "n long, sums array<long>, eigenvalues array<double>, eigenvectors array<double>"


@dataclass
class Spectrum:
    """``eigenvectors`` has one column per eigenvalue of the scatter about the mean."""

    n: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    eigenvectors: np.ndarray


def rank_one_update(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors of ``vectors diag(values) vectors' + row row'``; ``values`` rise.

    Directions that ``row`` does not touch keep their eigenpair, and of equal
    eigenvalues all but one do after a rotation (deflation). The others are the
    roots of ``1 + sum(z^2 / (value - root))``, one between each two eigenvalues,
    found by bisection as a distance from the nearer one, which keeps them exact.
    """
    z = vectors.T @ row
    size = max(abs(values[-1]), z @ z)
    small = 8 * np.finfo(float).eps * size
    if size == 0:
        return values, vectors
    vectors = vectors.copy()
    last = None
    for i in np.flatnonzero(np.abs(z) * np.sqrt(size) > small):
        if last is not None and values[i] - values[last] <= small:
            length = np.hypot(z[last], z[i])
            c, s = z[i] / length, z[last] / length
            vectors[:, [last, i]] = vectors[:, [last, i]] @ np.array([[c, s], [-s, c]])
            z[last], z[i] = 0, length
        last = i
    moved = np.flatnonzero(np.abs(z) * np.sqrt(size) > small)
    if not len(moved):
        return values, vectors
    d, z2 = values[moved], z[moved] ** 2
    place, apart = np.arange(len(d)), d[:, None] - d
    gap = np.append(np.diff(d), z2.sum())
    # Each root is measured from the nearer end of its interval; past the last eigenvalue there is only one end.
    right = (1 - (z2 / (apart + gap[:, None] / 2)).sum(1) < 0) & (place < len(d) - 1)
    from_origin = d - d[place + right][:, None]
    sign = np.where(right, -1.0, 1.0)
    low, high = gap * 1e-40, np.where(place < len(d) - 1, gap / 2, gap)
    for _ in range(64):
        # Roots next to an eigenvalue need their order of magnitude first.
        away = np.where(high > 4 * low, np.sqrt(low * high), (low + high) / 2)
        short = (1 + (z2 / (from_origin - (sign * away)[:, None])).sum(1) < 0) != right
        low, high = np.where(short, away, low), np.where(short, high, away)
    root = sign * (low + high) / 2
    distance = from_origin - root[:, None]
    # The row whose update has exactly these roots: its eigenvectors are orthogonal, however close the roots are.
    exact = np.sqrt(np.abs((distance / np.where(apart == 0, 1, apart)).prod(0))) * np.sign(z[moved])
    turned = exact / distance
    vectors[:, moved] = vectors[:, moved] @ (turned / np.linalg.norm(turned, axis=1, keepdims=True)).T
    values = values.copy()
    values[moved] = d[place + right] + root
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def _add(to: Spectrum | None, n: int, sums: np.ndarray, rows: np.ndarray) -> Spectrum:
    """``to`` with ``n`` more vectors, given by their sums and by rows that have their scatter about their mean."""
    if to is None:
        to = Spectrum(0, np.zeros(len(sums), np.int64), np.zeros(len(sums)), np.eye(len(sums)))
    else:
        rows = np.vstack([rows, (sums / n - to.sums / to.n) * np.sqrt(n * to.n / (n + to.n))])
    values, vectors = to.eigenvalues, to.eigenvectors
    for row in rows:
        values, vectors = rank_one_update(values, vectors, row)
    return Spectrum(to.n + n, to.sums + sums, values, vectors)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _row(s: Spectrum) -> pa.RecordBatch:
    arrays = [[s.n], [s.sums], [s.eigenvalues], [s.eigenvectors.ravel()]]
    types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64()), pa.list_(pa.float64())]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(arrays, types)], ["n", "sums", "eigenvalues", "eigenvectors"])


def _spectrum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The spectrum of a partition's vectors; none for an empty partition."""
    found = None
    for batch in batches:
        for at in range(0, batch.num_rows, 8192):
            x = _matrix(batch.column(0)[at : at + 8192])
            found = _add(found, len(x), x.sum(0), np.linalg.qr(x - x.mean(0), mode="r"))
    if found:
        yield _row(found)


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One spectrum for all those of a partition."""
    found = None
    for batch in batches:
        for n, sums, values, vectors in zip(*(batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))):
            rows = np.sqrt(np.maximum(values, 0))[:, None] * vectors.reshape(len(values), -1).T
            found = _add(found, int(n), sums, rows)
    if found:
        yield _row(found)


def _projected(mean: np.ndarray, directions: np.ndarray):
    """(place, value): a partition's scatter along ``directions``, entry by entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((directions.shape[1],) * 2)
        for batch in batches:
            y = (_matrix(batch.column(0)) - mean) @ directions if batch.num_rows else np.zeros((0, len(total)))
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    return run


def _covariance(vectors: DataFrame, n: int, mean: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Covariance of all ``vectors`` along ``directions``; its size depends on these only."""
    sums = vectors.mapInArrow(_projected(mean, directions), "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    return sums.orderBy("place").toPandas()["value"].to_numpy().reshape((directions.shape[1],) * 2) / n


def _whitened(s: Spectrum, directions: np.ndarray, explained: np.ndarray, error: float):
    mean, k = s.sums / s.n, directions.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            x = _matrix(batch.column(1)) if rows else np.zeros((0, len(mean)), np.int64)
            white = ((x - mean) @ directions).ravel()
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(np.arange(rows), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * k, s.n)), pa.array(np.repeat(((s.n * x - s.sums) ** 2).sum(1), k)),
                pa.array(white, mask=np.isnan(white)), pa.array(np.tile(explained, rows)), pa.array(np.full(rows * k, error)),
            ], ["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return run


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 4, scale: int = 256) -> DataFrame:
    """(key, component, n, deviation, whitened, explained, identity_error) for each vector and leading component.

    Entries are taken as whole numbers, ``floor(scale * entry)``. Mean and
    covariance are those of the distinct vectors, ``n`` in number, so copies weigh
    nothing. ``whitened`` is the vector's distance from the mean along the
    component, in standard deviations; ``explained`` the component's share of the
    whole variance; ``deviation`` the exact squared distance from the mean, times
    n squared; ``identity_error`` how far the covariance of the whitened vectors
    is from the identity at most.

    Rows whose vector is null, empty, or holds a null or an infinite or undefined
    entry are left out, and so are vectors of another length than most (of two
    equally frequent lengths the longer one counts). Repeated rows each give their
    rows. ``whitened`` is null along a component without variance. An empty table
    gives an empty result.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    kept = vectors.where(F.size(vector) > 0).where(~F.exists(vector, bad)).select(F.col(key).alias("key"), whole.alias("x"))
    kept = stored(kept, "whitening-vectors")
    lengths = kept.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    schema = f"key {vectors.schema[key].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if lengths is None:
        return kept.sparkSession.createDataFrame([], schema).withColumnRenamed("key", key)
    kept = kept.where(F.size("x") == lengths["length"])
    fit = stored(kept.select("x").distinct(), "whitening-distinct")
    spectra = stored(fit.mapInArrow(_spectrum, SPECTRUM), "whitening-spectra")
    groups = int(np.ceil(np.sqrt(spectra.count())))
    one = spectra.repartition(groups).mapInArrow(_combined, SPECTRUM).repartition(1).mapInArrow(_combined, SPECTRUM).first()
    found = Spectrum(one["n"], np.array(one["sums"]), np.array(one["eigenvalues"]), np.array(one["eigenvectors"]).reshape(lengths["length"], -1))
    mean = found.sums / found.n
    values, turn = np.linalg.eigh(_covariance(fit, found.n, mean, found.eigenvectors))
    leading = np.argsort(-values)[:components]
    values, all_of_it = values[leading], max(values.sum(), np.finfo(float).tiny)
    varies = values > len(mean) * np.finfo(float).eps * all_of_it
    directions = found.eigenvectors @ turn[:, leading] / np.sqrt(np.where(varies, values, np.nan))
    off = _covariance(fit, found.n, mean, directions[:, varies]) - np.eye(varies.sum()) if varies.any() else np.zeros(1)
    result = kept.mapInArrow(_whitened(found, directions, values / all_of_it, float(np.abs(off).max())), schema)
    return result.withColumnRenamed("key", key)
