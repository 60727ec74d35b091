"""Vectorised Arrow UDFs for numerical routines that Spark does not provide.

Spark handles grouping, sorting and aggregation. Each UDF receives batches with one compact row per series.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VECTOR_TYPE = ArrayType(DoubleType())
# Relative tolerance below which a standard deviation or an eigenvalue is treated as rounding noise.
_EPSILON = 1e-12
# Batch size limits that keep the smoothing parameter search's working arrays to tens of megabytes.
_SERIES_AT_ONCE, _CELLS_AT_ONCE = 48, 2**22
# Number of series that share a factorisation, and number of (series, parameters) pairs that fit in the CPU cache.
_SERIES_PER_FACTOR, _PAIRS_AT_ONCE = 1024, 2**13
# An initial state is accepted if its sum of squared errors (SSE) is within this relative tolerance of the minimum.
_SHORTFALL_TOLERANCE = 1e-7


def solve_slopes(moments: Column, features: int, penalty: float) -> Column:
    """Solve for the ridge regression slopes, or the minimum-norm least-squares slopes if ``penalty`` is 0.

    ``moments`` is an array of the feature means, the upper triangle of the features' centred cross
    products in row-major order, and each feature's centred cross product with the target.
    """

    def solve(batch: pa.Array) -> pa.Array:
        row_idx, col_idx = np.triu_indices(features)
        values = _flatten_to_numpy(batch).reshape(
            len(batch), len(row_idx) + 2 * features
        )
        means, upper_triangle, xty = np.split(
            values, [features, features + len(row_idx)], axis=1
        )
        gram = np.empty((len(batch), features, features))
        gram[:, row_idx, col_idx] = gram[:, col_idx, row_idx] = upper_triangle
        if penalty:
            return _to_list_array(
                np.linalg.solve(gram + penalty * np.eye(features), xty[..., None])[
                    ..., 0
                ]
            )
        return _to_list_array(
            _solve_min_norm_slopes(gram, xty[..., None], means)[..., 0]
        )

    return arrow_udf(solve, _VECTOR_TYPE)(moments)


def _solve_min_norm_slopes(
    gram: np.ndarray, xty: np.ndarray, means: np.ndarray
) -> np.ndarray:
    """Compute the minimum-norm least-squares solution from covariances.

    Revenue and weekday differ by many orders of magnitude, so a plain pseudo-inverse cannot distinguish a
    small-scale feature from a collinear one. Rank is therefore determined from the correlation matrix, and
    the null space is then projected out in the original feature units.
    """
    stddev = np.sqrt(np.maximum(np.diagonal(gram, axis1=1, axis2=2), 0))
    has_variance = stddev > _EPSILON * np.abs(means)
    scale = np.divide(1, stddev, out=np.zeros_like(stddev), where=has_variance)[
        ..., None
    ]
    correlation = np.where(
        np.eye(gram.shape[1], dtype=bool), 1, gram * scale * scale.swapaxes(1, 2)
    )

    eigenvalues, eigenvectors = np.linalg.eigh(correlation)
    is_nonzero = eigenvalues > _EPSILON
    inv_eigenvalues = np.divide(
        1, eigenvalues, out=np.zeros_like(eigenvalues), where=is_nonzero
    )[..., None]
    basis = scale * eigenvectors
    slopes = basis @ (inv_eigenvalues * (basis.swapaxes(1, 2) @ xty))

    is_singular = ~is_nonzero.all(axis=1)
    null_space = basis[is_singular] * ~is_nonzero[is_singular, None, :]
    slopes[is_singular] -= null_space @ (
        np.linalg.pinv(null_space) @ slopes[is_singular]
    )
    return slopes


def grid_search_holt_winters(
    values: Column, candidates: list[tuple[float, float, float]], period: int
) -> Column:
    """Fit additive Holt-Winters to an array of at least two seasons by grid search over ``(alpha, beta, gamma)``.

    Returns an array of the three parameters, the final level and trend, and the ``period`` seasonal terms.
    The candidate with the lowest one-step SSE is selected; ties go to the first candidate.
    """

    def smooth(batch: pa.Array) -> pa.Array:
        grid = np.array(candidates, dtype=float)
        alpha, beta, gamma = grid.T
        flat_values = _flatten_to_numpy(batch)
        lengths = batch.value_lengths().to_numpy()
        # Sort by descending length so that the active series always form a leading slice.
        order = np.argsort(-lengths, kind="stable")
        offsets = (np.cumsum(lengths) - lengths)[order]
        lengths = lengths[order]

        first_season, second_season = (
            flat_values[offsets[:, None] + np.arange(period) + shift]
            for shift in (0, period)
        )
        candidate_ones = np.ones(len(grid))
        level = first_season.mean(axis=1, keepdims=True) * candidate_ones
        trend = (second_season.mean(axis=1, keepdims=True) - level) / period
        seasonals = first_season.T[..., None] - level
        sse = np.zeros_like(level)

        for step in range(lengths.max(initial=0)):
            active = slice(np.count_nonzero(lengths > step))
            season = seasonals[step % period, active]
            error = flat_values[offsets[active] + step, None] - (
                level[active] + trend[active] + season
            )
            sse[active] += error**2
            level[active] += trend[active] + alpha * error
            trend[active] += alpha * beta * error
            season += gamma * error

        series_idx = np.arange(len(batch))
        best_idx = np.nan_to_num(sse, nan=np.inf).argmin(axis=1)
        states = np.column_stack(
            [
                grid[best_idx],
                level[series_idx, best_idx],
                trend[series_idx, best_idx],
                seasonals[:, series_idx, best_idx].T,
            ]
        )
        return _to_list_array(states[np.argsort(order)])

    return arrow_udf(smooth, _VECTOR_TYPE)(values)


def optimize_holt_winters(
    values: Column, rows: Column, period: int, steps: int
) -> Column:
    """Fit additive Holt-Winters to an array of ``values``, optimising both the parameters and the initial state.

    Returns an array of alpha, beta and gamma, followed by the level, trend and season before each of ``rows`` rows.
    Rows beyond the end of ``values`` are forecast. The error has many local minima, so the search covers all
    multiples of ``1 / steps`` with beta <= alpha and gamma <= 1 - alpha. The residuals are linear in the initial
    state, so finding the best one for each candidate is a least-squares problem.
    """

    def smooth(batch: pa.Array, lengths: pa.Array) -> pa.Array:
        int_grid = np.indices([steps + 1] * 3).reshape(3, -1)
        grid = (
            int_grid[
                :, (int_grid[1] <= int_grid[0]) & (int_grid[0] + int_grid[2] <= steps)
            ]
            / steps
        )
        series = [np.asarray(item.values) for item in batch]
        paths = []
        cells_per_series = max(map(len, series), default=1) * (period + 2)
        batch_size = min(_SERIES_PER_FACTOR, max(_CELLS_AT_ONCE // cells_per_series, 1))
        for offset in range(0, len(series), batch_size):
            series_batch = series[offset : offset + batch_size]
            for series_values, length, (rates, initial_state) in zip(
                series_batch,
                lengths[offset:].to_pylist(),
                _find_best_fits(series_batch, grid, period),
            ):
                paths.append(
                    np.array(
                        [
                            *rates,
                            *_compute_state_path(
                                series_values, length, rates, initial_state
                            ),
                        ]
                    )
                )
        return pa.array(paths, pa.list_(pa.float64()))

    return arrow_udf(smooth, _VECTOR_TYPE)(values, rows)


def _find_best_fits(
    series_batch: list[np.ndarray], grid: np.ndarray, period: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the best grid parameters and the initial level, trend and seasonal terms for each series.

    Candidates are ranked first, and the initial state is solved only for the best one. Unstable parameters can
    amplify rounding errors so much that no initial state achieves the theoretical minimum SSE. Affected series
    fall back to an exhaustive search that ranks candidates by their achieved SSE.
    """
    min_sse, best_indices = _minimize_sse(series_batch, grid, period)
    achieved_sse, initial_states = _fit_initial_states(
        series_batch, grid[:, best_indices], period
    )
    fits = list(zip(grid.T[best_indices], initial_states))
    noise_floor = _EPSILON * np.array([values.var() for values in series_batch])
    refit_indices = np.flatnonzero(
        ~(achieved_sse <= min_sse * (1 + _SHORTFALL_TOLERANCE) + noise_floor)
    )
    for offset in range(0, len(refit_indices), _SERIES_AT_ONCE):
        indices = refit_indices[offset : offset + _SERIES_AT_ONCE]
        for series_idx, fit in zip(
            indices,
            _find_best_fits_exhaustive(
                [series_batch[series_idx] for series_idx in indices], grid, period
            ),
        ):
            fits[series_idx] = fit
    return [
        (
            rates,
            np.array(
                [
                    values[0] + state[1:].mean(),
                    state[0],
                    *(state[1:] - state[1:].mean()),
                ]
            ),
        )
        for values, (rates, state) in zip(series_batch, fits)
    ]


def _minimize_sse(
    series_batch: list[np.ndarray], grid: np.ndarray, period: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each series' minimum SSE over all initial states and candidates, and the first grid index attaining it.

    First-order and seasonal differencing eliminate the initial state, leaving a moving average of the last
    ``period + 2`` errors. The minimum SSE is the squared norm of the whitened differences.
    """
    width = period + 2
    lengths = np.array([len(values) - period - 1 for values in series_batch])
    # Sort by descending length so that the active series always form a leading slice.
    order = np.argsort(-lengths, kind="stable")
    differences = np.zeros((lengths.max(), len(series_batch)))
    for col_idx, series_idx in enumerate(order):
        differences[: lengths[series_idx], col_idx] = np.diff(
            series_batch[series_idx][period:] - series_batch[series_idx][:-period]
        )
    rows = [
        row[: np.count_nonzero(lengths > step)] for step, row in enumerate(differences)
    ]

    min_sse = np.full(len(series_batch), np.inf)
    best_indices = np.zeros(len(series_batch), dtype=int)
    batch_size = max(_PAIRS_AT_ONCE // len(series_batch), 1)
    n_chunks = grid.shape[1] * len(rows) * width // _CELLS_AT_ONCE + 1
    for grid_indices in np.array_split(np.arange(grid.shape[1]), n_chunks):
        weights = _whitening_weights(grid[:, grid_indices], len(rows), period)
        for offset in range(0, len(grid_indices), batch_size):
            sse = _whitened_sum_of_squares(
                rows, weights[:, offset : offset + batch_size], len(series_batch)
            )
            batch_min_sse = sse.min(axis=0)
            best_indices = np.where(
                batch_min_sse < min_sse,
                grid_indices[offset + sse.argmin(axis=0)],
                best_indices,
            )
            min_sse = np.minimum(min_sse, batch_min_sse)
    return min_sse[np.argsort(order)], best_indices[np.argsort(order)]


def _whitening_weights(rates: np.ndarray, n_steps: int, period: int) -> np.ndarray:
    """Compute the weights of the current difference and earlier whitened values, per step and column of ``rates``.

    Each step's weight is stored at its index modulo ``period + 2``. The moving average has a banded Toeplitz
    covariance, whose Cholesky factor is built column by column with the Schur algorithm. Shorter series use
    only the leading rows.
    """
    (alpha, beta, gamma), width = rates, period + 2
    lags = np.arange(width)
    impulse_response = (
        alpha + alpha * beta * lags[:, None] + gamma * (lags[:, None] % period == 0)
    )
    impulse_response[0] = 1
    ma_coeffs = np.diff(impulse_response, axis=0, prepend=0)
    ma_coeffs[period:] -= ma_coeffs[:-period].copy()
    covariance = np.array(
        [(ma_coeffs[lag:] * ma_coeffs[: width - lag]).sum(axis=0) for lag in lags]
    )

    cholesky_col = covariance / np.sqrt(covariance[0])
    schur_generator = cholesky_col.copy()
    factor = np.zeros((n_steps + width, width, len(alpha)))
    for step in range(n_steps):
        factor[step : step + width, step % width] = cholesky_col
        factor[step, step % width] = -1
        factor[step] /= -cholesky_col[0]
        schur_generator[:-1], schur_generator[-1] = schur_generator[1:], 0
        reflection = schur_generator[0] / cholesky_col[0]
        scale = np.sqrt((1 - reflection) * (1 + reflection))
        cholesky_col = (cholesky_col - reflection * schur_generator) / scale
        schur_generator = scale * schur_generator - reflection * cholesky_col
    return factor[:n_steps].swapaxes(1, 2).copy()


def _whitened_sum_of_squares(
    rows: list[np.ndarray], weights: np.ndarray, n_series: int
) -> np.ndarray:
    """Return the sum of squares of the whitened ``rows``, indexed by candidate and series."""
    _, n_candidates, width = weights.shape
    ring_buffer = np.zeros((width, n_candidates, n_series))
    sse = np.zeros((n_candidates, n_series))
    whitened = np.zeros((n_candidates, 1, n_series))
    for step, row in enumerate(rows):
        n_active = len(row)
        ring_buffer[step % width, :, :n_active] = row
        np.matmul(
            weights[step, :, None],
            ring_buffer.swapaxes(0, 1)[..., :n_active],
            out=whitened[..., :n_active],
        )
        whitened[..., n_active:] = 0
        ring_buffer[step % width] = whitened[:, 0]
        sse += np.square(whitened, out=whitened)[:, 0]
    return np.where(np.isnan(sse), np.inf, sse)


def _fit_initial_states(
    series_batch: list[np.ndarray], rates: np.ndarray, period: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each series' SSE and optimal initial trend and seasonal terms, using its own column of ``rates``."""
    n_basis = period + 1
    lengths = np.array([len(values) for values in series_batch])
    inputs = np.zeros((lengths.max(), n_basis + 1, len(series_batch)))
    for series_idx, values in enumerate(series_batch):
        inputs[: len(values), n_basis, series_idx] = values - values[0]
    is_active = np.arange(len(inputs))[:, None, None] < lengths
    errors = np.where(
        is_active, _smoothing_residuals(inputs, rates, n_basis), 0
    ).T.copy()
    return _solve_least_squares(
        errors[:, :n_basis],
        errors[:, n_basis, :, None],
        _regularized_gram_inverse(errors[:, :n_basis]),
    )


def _find_best_fits_exhaustive(
    series_batch: list[np.ndarray], grid: np.ndarray, period: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Find each series' best parameters, initial trend and seasonal terms by fitting every grid candidate."""
    n_basis = period + 1
    max_length = max(map(len, series_batch))
    inputs = np.zeros((max_length, n_basis + len(series_batch), 1))
    for col_idx, values in enumerate(series_batch, n_basis):
        inputs[: len(values), col_idx, 0] = values - values[0]
    best_fits = [(np.inf, grid[:, 0], np.zeros(n_basis))] * len(series_batch)
    for rates in np.array_split(
        grid, -(-grid.shape[1] * inputs.size // _CELLS_AT_ONCE), axis=1
    ):
        errors = _smoothing_residuals(inputs, rates, n_basis)
        basis_responses = errors[:, :n_basis].transpose(2, 1, 0).copy()
        gram_inverses = {}
        for series_idx, length in enumerate(map(len, series_batch)):
            design = basis_responses[..., :length]
            zero_state_errors = (
                errors[:length, n_basis + series_idx].T[..., None].copy()
            )
            if length not in gram_inverses:
                gram_inverses[length] = _regularized_gram_inverse(design)
            sse, initial_states = _solve_least_squares(
                design, zero_state_errors, gram_inverses[length]
            )
            if sse[best_idx := sse.argmin()] < best_fits[series_idx][0]:
                best_fits[series_idx] = (
                    sse[best_idx],
                    rates[:, best_idx],
                    initial_states[best_idx],
                )
    return [(rates, initial_state) for _, rates, initial_state in best_fits]


def _smoothing_residuals(
    inputs: np.ndarray, rates: np.ndarray, n_basis: int
) -> np.ndarray:
    """Return the one-step residuals, indexed by time step, run and candidate.

    The first ``n_basis`` runs have zero input and start from unit basis vectors. The remaining runs smooth the
    series from a zero state. The level needs no basis vector, as it is equivalent to a constant offset on every
    seasonal term.
    """
    state = np.eye(n_basis + 1, inputs.shape[1], -1)[..., None] * np.ones(
        rates.shape[1]
    )
    return np.array(
        [_advance(state, step, row, rates) for step, row in enumerate(inputs)]
    )


def _regularized_gram_inverse(design: np.ndarray) -> np.ndarray:
    return np.linalg.inv(
        design @ design.swapaxes(1, 2) * (1 + _EPSILON * np.eye(design.shape[1]))
    )


def _solve_least_squares(
    design: np.ndarray, zero_state_errors: np.ndarray, gram_inverse: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve for the optimal initial states and return ``(sse, initial_states)``."""
    initial_states = -gram_inverse @ (design @ zero_state_errors)
    sse = np.nan_to_num(
        ((zero_state_errors + design.swapaxes(1, 2) @ initial_states) ** 2).sum(
            axis=(1, 2)
        ),
        nan=np.inf,
    )
    return sse, initial_states[..., 0]


def _advance(
    state: np.ndarray, step: int, observed: np.ndarray, rates: np.ndarray
) -> np.ndarray:
    """Update the level, trend and seasonal terms in place for one time step, and return the one-step error."""
    (alpha, beta, gamma), season_idx = rates, 2 + step % (len(state) - 2)
    state[0] += state[1]
    error = observed - state[0] - state[season_idx]
    state[0] += alpha * error
    state[1] += alpha * beta * error
    state[season_idx] += gamma * error
    return error


def _compute_state_path(
    values: np.ndarray, rows: int, rates: np.ndarray, state: np.ndarray
) -> list[float]:
    path = []
    for step in range(rows):
        path += state[[0, 1, 2 + step % (len(state) - 2)]].tolist()
        _advance(
            state,
            step,
            *((values[step], rates) if step < len(values) else (0.0, np.zeros(3))),
        )
    return path


def _flatten_to_numpy(batch: pa.Array) -> np.ndarray:
    return batch.flatten().to_numpy(zero_copy_only=False)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
