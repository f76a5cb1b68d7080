"""Local polynomial regression on one tile of a sorted series, run inside a Spark task.

The tricube kernel is a polynomial on each side of its centre, so all weighted sums for a fit can be derived from
unweighted power sums, computed over sliding windows as differences of cumulative sums (Seifert et al. 1994). High
powers are only accurate near their origin, so nearby points with similar bandwidths share a coordinate *frame* with
its own origin and scale. Each point contributes to only a few frames, regardless of the bandwidth.
"""

from __future__ import annotations

import numpy as np

# Coefficients of (1 - t)^3 in increasing powers of t.
_TRICUBE = (1, -3, 3, -1)
# Normal equations with an eigenvalue below this, per neighbour, would amplify rounding errors in the cumulative sums.
_MIN_EIGENVALUE = 1e-4


def compute_bandwidths(
    x: np.ndarray, targets: np.ndarray, neighbours: int, series_length: int
) -> np.ndarray:
    """Return each target's distance to its ``neighbours``-th nearest point, scaled up if the series is too short."""
    window_size = min(neighbours, len(x))
    starts = np.searchsorted(
        (x[: len(x) - window_size] + x[window_size:]) / 2, x[targets]
    )
    bandwidths = np.maximum(
        x[targets] - x[starts], x[starts + window_size - 1] - x[targets]
    )
    return (
        bandwidths
        if series_length >= neighbours
        else bandwidths * neighbours / series_length
    )


def fit_local_polynomials(
    x: np.ndarray,
    y: np.ndarray,
    targets: np.ndarray,
    bandwidths: np.ndarray,
    degree: int,
) -> np.ndarray:
    """Return fitted values at the ascending indices ``targets``, keeping ``y`` where too few weights are nonzero."""
    starts, ends = np.searchsorted(
        x, x[targets] - bandwidths, "right"
    ), np.searchsorted(x, x[targets] + bandwidths)
    # Exclude the zero-weight point that defines the bandwidth, regardless of rounding in the bounds above.
    starts += x[targets] - x[np.minimum(starts, targets)] >= bandwidths
    ends -= x[np.maximum(ends - 1, targets)] - x[targets] >= bandwidths
    fitted = y[targets]
    solvable = ends - starts > degree
    windows = [column[solvable] for column in (targets, bandwidths, starts, ends)]
    if solvable.any():
        sums = _sliding_sums(x, y, *windows, degree)
        min_eigenvalues = np.linalg.eigvalsh(_normal_matrices(sums, degree))[:, 0]
        for row in np.flatnonzero(
            min_eigenvalues < _MIN_EIGENVALUE * (ends - starts)[solvable]
        ):
            sums[row] = _direct_sums(x, y, *(column[row] for column in windows), degree)
        fitted[solvable] += _solve_intercepts(sums, degree)
    return fitted


def _sliding_sums(x, y, targets, bandwidths, starts, ends, degree: int) -> np.ndarray:
    """Return per-target sums of w * u^k and w * u^k * v, for weights w and offsets u and v from the target."""
    powers = np.arange(3 * len(_TRICUBE) + 2 * degree - 2)
    scales = 2.0 ** np.floor(np.log2(bandwidths))
    bins = np.floor(4 * x[targets] / scales)
    frames = np.split(
        np.arange(len(targets)),
        np.flatnonzero((np.diff(scales) != 0) | (np.diff(bins) != 0)) + 1,
    )
    side_sums = np.empty((2, len(targets), 2, len(powers)))
    origins = np.empty_like(targets)
    for frame in frames:
        origin = origins[frame] = targets[frame[len(frame) // 2]]
        start = starts[frame].min()
        end = ends[frame].max()
        vandermonde = np.vander(
            (x[start:end] - x[origin]) / scales[frame[0]], len(powers), increasing=True
        )
        terms = np.stack(
            [vandermonde, vandermonde * (y[start:end, None] - y[origin])], axis=1
        )
        # Accumulate outwards from the origin to keep the large powers of distant points out of nearby points' sums.
        left_cumsum = terms[: origin - start][::-1].cumsum(axis=0)
        right_cumsum = terms[origin - start :].cumsum(axis=0)
        cumulative = np.concatenate(
            [-left_cumsum[::-1], np.zeros_like(terms[:1]), right_cumsum]
        )
        side_sums[:, frame] = np.diff(
            cumulative[np.stack([starts[frame], targets[frame], ends[frame]]) - start],
            axis=0,
        )
    offsets = ((x[targets] - x[origins]) / scales)[:, None, None]
    for power in powers[1:]:
        side_sums[..., power:] -= offsets * side_sums[..., power - 1 : -1]
    side_sums[:, :, 1] -= side_sums[:, :, 0] * (y[targets] - y[origins])[:, None]
    left, right = side_sums * (scales / bandwidths)[:, None, None] ** powers
    terms = (
        coefficient * (right + (-1) ** n * left)[..., 3 * n :]
        for n, coefficient in enumerate(_TRICUBE)
    )
    return sum(term[..., : 2 * degree + 1] for term in terms)


def _direct_sums(
    x, y, target: int, bandwidth: float, start: int, end: int, degree: int
) -> np.ndarray:
    u = (x[start:end] - x[target]) / bandwidth
    v = y[start:end] - y[target]
    weights = (1 - np.abs(u) ** 3) ** 3
    return np.stack([weights, weights * v]) @ np.vander(
        u, 2 * degree + 1, increasing=True
    )


def _normal_matrices(sums: np.ndarray, degree: int) -> np.ndarray:
    return sums[:, 0, np.add.outer(range(degree + 1), range(degree + 1))]


def _solve_intercepts(sums: np.ndarray, degree: int) -> np.ndarray:
    """Solve for each polynomial's intercept using Cramer's rule, returning 0 for singular systems."""
    normal_matrices = _normal_matrices(sums, degree)
    numerator_matrices = _normal_matrices(sums, degree)
    numerator_matrices[:, :, 0] = sums[:, 1, : degree + 1]
    determinants = np.linalg.det(normal_matrices)
    return np.divide(
        np.linalg.det(numerator_matrices),
        determinants,
        out=np.zeros(len(sums)),
        where=determinants != 0,
    )
