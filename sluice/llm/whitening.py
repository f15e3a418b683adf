"""Principal components of embeddings, and each vector in whitened coordinates.

Each task keeps the spectrum of its vectors' scatter up to date by rank-one updates, and the spectra of
all tasks are combined by further ones, a few at a time. The eigenvectors found so are the basis of a last
pass over all vectors (Rayleigh-Ritz): the exact covariance in that basis is nearly diagonal, and its own
eigenvectors turn the basis to the components in full precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.spectrum import Spectrum, combined, empty_spectrum, with_vector
from sluice.llm.tables import read_table, stored

SPECTRA_PER_TASK = 16
N_COMPONENTS = 4
GRID = 256
# A component with less of the total variance than this is taken for rounding error.
LEAST_SHARE = 1e-13
LONG_RANGE = 2.0 ** 63

_SPECTRUM = "part long, n long, sums array<long>, mean array<double>, scatter array<double>, directions array<double>"
_SPECTRUM_TYPES = (pa.int64(), pa.int64(), pa.list_(pa.int64()), *[pa.list_(pa.float64())] * 3)
_SPECTRUM_NAMES = [c.split()[0] for c in _SPECTRUM.split(", ")]


class Components(NamedTuple):
    """``n`` vectors with the ``sums`` of their entries; eigenvalues of their covariance, falling, and unit
    eigenvectors as columns; ``identity_error``: how far the whitened vectors' covariance is from the identity."""
    n: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    identity_error: float | None


def grid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Id and ``x``, the vector in whole steps of 1/256, rounded down. Vectors that are null or hold null or
    non-finite entries are left out, and so are those of another length than most have (of equally
    frequent lengths, the larger one counts), which have no place in the same space."""
    entry_ok = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))
    usable = rows.filter(F.col(vector_col).isNotNull() & F.coalesce(F.forall(vector_col, entry_ok), F.lit(False)))
    usual = (usable.groupBy(F.size(vector_col).alias("_length")).count()
             .agg(F.max_by("_length", F.struct("count", "_length")).alias("_usual")))
    x = F.transform(vector_col, lambda v: F.floor(v.cast("double") * GRID))
    return usable.join(F.broadcast(usual), F.size(vector_col) == F.col("_usual")).select(F.col(id_col), x.alias("x"))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _spectrum_row(part: int, sums: np.ndarray, s: Spectrum) -> pa.RecordBatch:
    values = (part, s.n, sums, s.mean, s.values, s.vectors.ravel())
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, _SPECTRUM_TYPES)], names=_SPECTRUM_NAMES)


def _task_spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spectrum, sums = None, None
    for batch in batches:
        for x in _matrix(batch.column(0)) if len(batch) else ():
            if spectrum is None:
                spectrum, sums = empty_spectrum(len(x)), np.zeros(len(x), np.int64)
            spectrum, sums = with_vector(spectrum, x.astype(float)), sums + x
    if spectrum is not None:
        yield _spectrum_row(TaskContext.get().partitionId(), sums, spectrum)


def _combined_spectra(table: pa.Table) -> pa.Table:
    rows = table.to_pylist()
    size = len(rows[0]["mean"])
    spectra = (Spectrum(r["n"], np.array(r["mean"]), np.array(r["scatter"]), np.reshape(r["directions"], (size, size))) for r in rows)
    sums = np.sum([r["sums"] for r in rows], axis=0)
    return pa.Table.from_batches([_spectrum_row(rows[0]["part"] // SPECTRA_PER_TASK, sums, combined(spectra))])


def _projected_scatter(vectors: DataFrame, center: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Scatter of the vectors around ``center`` in the coordinates of ``basis``, summed up by Spark."""
    size = basis.shape[1]

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                y = (_matrix(batch.column(0)) - center) @ basis
                total += y.T @ y
        at = np.indices((size, size)).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(at[0]), pa.array(at[1]), pa.array(total.ravel())], names=["i", "j", "total"])

    out = np.zeros((size, size))
    for i, j, total in vectors.mapInArrow(scatter, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total")).collect():
        out[i, j] = total
    return (out + out.T) / 2


def fit_components(vectors: DataFrame) -> Components | None:
    """Components of the column ``x`` of distinct vectors of one length; None without any, or without entries."""
    spectra = stored(vectors.select("x").mapInArrow(_task_spectra, _SPECTRUM), "spectra")
    while spectra.count() > 1:
        spectra = stored(spectra.groupBy(F.floor(F.col("part") / SPECTRA_PER_TASK)).applyInArrow(_combined_spectra, _SPECTRUM), "spectra")
    found = spectra.first()
    if found is None or not found.sums:
        return None
    n, sums = found.n, np.array(found.sums)
    basis = np.reshape(found.directions, (len(sums), -1))[:, ::-1]
    values, turn = np.linalg.eigh(_projected_scatter(vectors.select("x"), sums / n, basis) / n)
    variances, directions = np.maximum(values[::-1], 0), basis @ turn[:, ::-1]
    directions *= np.where(directions[np.abs(directions).argmax(0), range(len(sums))] < 0, -1, 1)
    fit = Components(n, sums, variances, directions, None)
    scale = whitening_matrix(fit)
    if not scale.shape[1]:
        return fit
    error = np.abs(_projected_scatter(vectors.select("x"), sums / n, scale) / n - np.eye(scale.shape[1])).max()
    return fit._replace(identity_error=float(error))


def whitening_matrix(fit: Components, n_components: int = N_COMPONENTS) -> np.ndarray:
    """Columns that take a centred vector to its whitened coordinates, for the first components with any variance."""
    top = fit.variances[:n_components]
    some = top > LEAST_SHARE * fit.variances.sum()
    return fit.directions[:, :n_components][:, some] / np.sqrt(top[some])


def whiten(rows: DataFrame, fit: Components, id_col: str) -> DataFrame:
    """Per row of id and ``x`` and component: ``component`` (from 1), ``n``, ``deviation`` (sum of squares of
    ``n * x - sums``; null where that exceeds a long), ``whitened``, ``explained`` and ``identity_error``.
    A component without variance has no whitened coordinate, so that is null."""
    scale, count = whitening_matrix(fit), min(N_COMPONENTS, len(fit.sums))
    explained = fit.variances[:count] / (fit.variances.sum() or 1.0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column(1))
            apart = fit.n * x - fit.sums
            fits = ((fit.n * x.astype(float) - fit.sums) ** 2).sum(1) < LONG_RANGE * 0.999
            white = np.full((len(x), count), np.nan)
            white[:, :scale.shape[1]] = (x - fit.sums / fit.n) @ scale
            each = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), fit.n)), pa.array((apart * apart).sum(1)[each], mask=~fits[each]),
                pa.array(white.ravel(), mask=np.isnan(white.ravel())), pa.array(np.tile(explained, len(x))),
                pa.array([fit.identity_error] * len(each), pa.float64())],
                names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.select(id_col, "x").mapInArrow(project, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, {_RESULT}")


_RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def whitened_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The first four whitened coordinates of every usable vector. Components are those of all distinct
    vectors, so copies don't weigh more. Repeated rows and ids give their coordinates again; other columns
    are ignored. Without usable vectors the result is empty."""
    vectors = grid_vectors(rows, id_col, vector_col)
    fit = fit_components(stored(vectors.select("x").distinct(), "distinct-vectors"))
    if fit is None:
        return vectors.limit(0).select(id_col, *(F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in _RESULT.split(", ")))
    return whiten(vectors, fit, id_col)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whitened coordinates of the embeddings table."""
    return whitened_vectors(read_table(spark, base_dir, "embeddings"))
