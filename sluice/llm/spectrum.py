"""The spectrum of a scatter matrix, kept up to date by rank-one updates.

Adding a vector changes the scatter of all vectors by a multiple of an outer product. In the present
eigenbasis that is a diagonal matrix plus such a product, whose eigenvalues are the roots of the secular
equation: one between each two of the old values. Directions that the new vector does not touch, and all
but one of those that share a value, keep what they have and leave the equation (deflation).
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

NEGLIGIBLE = 1e-14
MAX_STEPS = 80


class Spectrum(NamedTuple):
    """Of ``n`` vectors: their mean, and eigenvalues (ascending) and eigenvectors (columns) of their scatter."""
    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray


def empty_spectrum(size: int) -> Spectrum:
    return Spectrum(0, np.zeros(size), np.zeros(size), np.eye(size))


def _secular_roots(d: np.ndarray, z: np.ndarray, rho: float) -> np.ndarray:
    """``d[j] - root[i]`` for all roots of 1 + rho * sum(z^2 / (d - root)), as precise as the gaps allow."""
    k, weight = len(d), rho * z * z
    gap = np.append(np.diff(d), weight.sum())
    middle = 1 + (weight / (d - (d + gap / 2)[:, None])).sum(1)
    last = np.arange(k) == k - 1
    near_right = (middle < 0) & ~last
    origin = np.where(near_right, np.append(d[1:], 0), d)  # measured from the pole next to the root, nothing cancels
    poles = d[None, :] - origin[:, None]
    low, high = np.where(near_right, -gap / 2, 0), np.where(near_right, 0, np.where(last, gap, gap / 2))
    at = (low + high) / 2
    side = np.where(near_right, gap, 0)
    for _ in range(MAX_STEPS):
        part = weight / (poles - at[:, None])
        value, slope = 1 + part.sum(1), (part / (poles - at[:, None])).sum(1)
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        # Newton's method after the poles beside the root are multiplied away; where it leaves the bracket, halve that.
        left, right = at + side, gap - side - at
        factor, change = np.where(last, left, left * right), np.where(last, 1, right - left)
        with np.errstate(divide="ignore", invalid="ignore"):
            step = at - value * factor / (slope * factor + value * change)
        step = np.where((step >= low) & (step <= high), step, (low + high) / 2)
        moved, at = np.abs(step - at), step
        if (moved <= 1e-14 * np.abs(at)).all():
            break
    return poles - at[:, None]


def rank_one_update(values: np.ndarray, vectors: np.ndarray, rho: float, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors after ``rho`` times the outer product of ``added`` joined the matrix."""
    z = vectors.T @ added
    norm = np.sqrt(z @ z)
    if rho * norm * norm <= NEGLIGIBLE * max(values[-1], 1e-300):
        return values, vectors
    z, rho = z / norm, rho * norm * norm
    scale = max(values[-1], rho)
    vectors = vectors.copy()
    starts = np.flatnonzero(np.append(True, np.diff(values) > NEGLIGIBLE * scale))
    for start, stop in zip(starts, np.append(starts[1:], len(values))):
        if stop - start > 1:  # turn directions of one value so that a single one meets the added vector
            mirror = z[start:stop].copy()
            length = np.copysign(np.sqrt(mirror @ mirror), mirror[-1])
            mirror[-1] += length
            if length:
                block = vectors[:, start:stop]
                vectors[:, start:stop] = block - np.outer(block @ mirror, mirror) * (2 / (mirror @ mirror))
                z[start:stop] = 0
                z[stop - 1] = -length
    active = np.flatnonzero(np.abs(z) * rho > NEGLIGIBLE * scale)
    d = values[active]
    differences = _secular_roots(d, z[active], rho)
    # The vector for which these roots are exact; with it the eigenvectors come out orthogonal.
    ratio = -differences.copy()
    apart = d[:, None] - d[None, :]
    np.fill_diagonal(apart, 1)
    exact = np.sqrt(np.abs(np.prod(ratio / apart, axis=0))) * np.where(z[active] < 0, -1, 1)
    turned = exact[None, :] / differences
    turned /= np.sqrt((turned * turned).sum(1))[:, None]
    values = values.copy()
    values[active] = d - np.diag(differences)
    vectors[:, active] = vectors[:, active] @ turned.T
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def with_vector(s: Spectrum, x: np.ndarray) -> Spectrum:
    """The spectrum of one more vector."""
    apart = x - s.mean
    values, vectors = rank_one_update(s.values, s.vectors, s.n / (s.n + 1), apart) if s.n else (s.values, s.vectors)
    return Spectrum(s.n + 1, s.mean + apart / (s.n + 1), values, vectors)


def combined(spectra: Iterable[Spectrum]) -> Spectrum:
    """The spectrum of all vectors behind several spectra, by one update for each of their directions."""
    total: Spectrum | None = None
    for s in spectra:
        if total is None or not total.n:
            total = s
            continue
        values, vectors = total.values, total.vectors
        for k in np.flatnonzero(s.values > 0):
            values, vectors = rank_one_update(values, vectors, s.values[k], s.vectors[:, k])
        n, apart = total.n + s.n, s.mean - total.mean
        values, vectors = rank_one_update(values, vectors, total.n * s.n / n, apart)
        total = Spectrum(n, total.mean + apart * (s.n / n), values, vectors)
    if total is None:
        raise ValueError("no spectra to combine")
    return total
