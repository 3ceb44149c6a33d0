"""Batched version of the ``posterior`` fit for linear-trend models, computed from sufficient statistics (moments).

The squared error of such a model is a polynomial in its weights. Its coefficients are computed once per design and
reused across iterations and priors, so the cost of an iteration is independent of the series length. The optimizer
takes the same steps as ``posterior``. Fits are batched only to amortize NumPy call overhead: every product is computed
per fit, so each result is bitwise independent of the rest of the batch.

Weight order in this module: slope changes, slope, offset (together the trend, or ``line``), multiplicative terms,
additive terms.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tillcast.models.kernels.posterior import (
    CLOSE_GAIN,
    DAMPING,
    LINE_PRIOR,
    MAX_HALVINGS,
    TOLERANCE,
    FitResult,
    is_positive_definite,
    estimate_noise_variance,
)

# The squared error is a difference of large sums. Below this variance, cancellation loses too much precision.
_MIN_VARIANCE = 1e-5
# Small systems are padded to a multiple of this size, so that many can be solved in one call.
_SIZE_STEP = 10


class Moments(NamedTuple):
    """Sufficient statistics of a design, summed over its rows.

    Let ``s`` be a constant 1 followed by the multiplicative terms, and ``e`` the additive terms followed by ``y``.
    Each trend basis function ``l`` is 0 up to some time ``t``, and ``ramps[l] @ (1, t)`` afterwards. ``scaled`` holds
    the sums of ``l * (1, t) * s * s``, ``mixed`` those of ``l * e * s``, and ``added`` those of ``e * e``.
    """

    n_rows: int
    ramps: np.ndarray
    scaled: np.ndarray
    mixed: np.ndarray
    added: np.ndarray


class FitCandidate(NamedTuple):
    """Inputs of one fit: the moments of a design, the priors and the iteration limit."""

    moments: Moments
    change_prior: float
    term_priors: np.ndarray
    max_steps: int


class _FitStates(NamedTuple):
    """Optimizer state per candidate: weights, squared error, penalty, and moments contracted with the term weights.

    With the seasonal factor ``f``, ``factored`` holds the sums of ``l * (1, t) * s * f``, ``lines`` those of
    ``l * l * f * f``, and ``targets`` those of ``l * s`` times the residual of ``y`` after the additive terms.
    """

    weights: np.ndarray
    squares: np.ndarray
    penalty: np.ndarray
    factored: np.ndarray
    lines: np.ndarray
    targets: np.ndarray


def sum_moments(
    t: np.ndarray,
    places: np.ndarray,
    terms: list[np.ndarray],
    n_scaled: int,
    y: np.ndarray,
) -> Moments:
    """Compute the moments of a series with changepoints at ``places``.

    The first ``n_scaled`` rows of ``terms`` are multiplicative.
    """
    columns = np.concatenate([np.ones((1, len(t))), *terms, y[None]])
    width = n_scaled + 1
    ramps = np.array([[*-places, 0, 1], [1] * (len(places) + 1) + [0]], float).T
    if width == 1:
        basis = np.maximum(ramps @ np.array([columns[0], t]), 0)
        scaled = basis @ np.array([columns[0], t]).T
        mixed = basis @ columns[1:].T
    else:
        scaled, mixed = _sum_by_segment(
            t, places, ramps, np.ascontiguousarray(columns.T), width
        )
    added = columns[width:] @ columns[width:].T
    return Moments(
        len(t),
        ramps,
        scaled.reshape(-1, width),
        mixed.reshape(len(ramps), -1, width),
        added,
    )


def _sum_by_segment(
    t: np.ndarray, places: np.ndarray, ramps: np.ndarray, rows: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``scaled`` and ``mixed`` from suffix sums over the segments between changepoints.

    Each row is summed once and contributes to every basis function that starts before it.
    """
    time_weighted = np.array([np.ones(len(t)), t, t * t])[:, :, None] * rows[:, :width]
    poly_coefs = np.zeros((len(ramps), 2, 3))
    suffix_sums = np.zeros((3, rows.shape[1], width))
    poly_coefs[:, 0, :2] = poly_coefs[:, 1, 1:] = ramps
    scaled_sums, mixed_sums = np.split(suffix_sums.reshape(3, -1), [width**2], axis=1)
    scaled = np.empty((len(ramps), 2, width**2))
    mixed = np.empty((len(ramps), mixed_sums.shape[1]))
    stop = len(t)
    for basis_idx, start in reversed(
        [(-1, 0), (-2, 0), *enumerate(np.searchsorted(t, places).tolist())]
    ):
        suffix_sums += rows[start:stop].T @ time_weighted[:, start:stop]
        np.matmul(poly_coefs[basis_idx], scaled_sums, out=scaled[basis_idx])
        np.matmul(poly_coefs[basis_idx, 0], mixed_sums, out=mixed[basis_idx])
        stop = start
    return scaled, mixed


def maximize_posteriors(candidates: Sequence[FitCandidate]) -> list[FitResult | None]:
    """Fit a batch of candidates whose moments have the same shape.

    The result is None for a candidate that cannot be fitted from its moments and needs a row-level fit instead.
    """
    try:
        with np.errstate(all="ignore"):
            return _CandidateStack(candidates).maximize()
    except np.linalg.LinAlgError:
        return (
            [maximize_posteriors([candidate])[0] for candidate in candidates]
            if len(candidates) > 1
            else [None]
        )


class _CandidateStack:
    """Vectorized optimizer for a batch of candidates.

    In every method, ``ids`` holds the candidate index for each row of the other array arguments.
    """

    def __init__(self, candidates: Sequence[FitCandidate]):
        moments, change_priors, term_priors, max_steps = zip(*candidates)
        n_rows, ramps, self.scaled, self.mixed, added = zip(*moments)
        self.n_rows, self.ramps, self.added = map(np.array, (n_rows, ramps, added))
        self.designs = np.cumsum(
            [0, *(prev is not curr for prev, curr in pairwise(moments))]
        )
        self.change_priors = np.array(change_priors)
        self.max_steps = np.array(max_steps)
        count, (n_trend, _, self.width) = len(moments), self.mixed[0].shape
        if self.width == 1:
            self.scaled, self.mixed = np.array(self.scaled), np.array(self.mixed)
        self.n_changes = n_trend - 2
        self.line = slice(0, n_trend)
        self.scaling, self.adding = slice(n_trend, n_trend + self.width - 1), slice(
            n_trend + self.width - 1, None
        )
        trend_precision = np.tile(
            [0.0] * self.n_changes + [LINE_PRIOR**-2] * 2, (count, 1)
        )
        self.precision = np.hstack([trend_precision, np.array(term_priors) ** -2.0])
        # Wherever a later basis function is nonzero, an earlier one is linear in t.
        start_order = (np.arange(n_trend) + 2) % n_trend
        self.earlier = start_order[:, None] < start_order

    def maximize(self) -> list[FitResult | None]:
        ids = np.arange(len(self.n_rows))
        initial = np.zeros(self.precision.shape)
        initial[:, self.n_changes + 1] = (
            np.array([mixed[-1, -1, 0] for mixed in self.mixed]) / self.n_rows
        )
        states = self._evaluate(ids, initial)
        gain = np.full(len(ids), np.inf)
        fits = [None] * len(ids)
        for n_steps in range(self.max_steps.max() + 1):
            variance = estimate_noise_variance(states.squares, self.n_rows[ids])
            usable = variance > _MIN_VARIANCE
            running = (gain > TOLERANCE) & (n_steps < self.max_steps[ids])
            for i in np.flatnonzero(usable & ~running).tolist():
                fits[ids[i]] = self._fit(states.weights[i], variance[i], gain[i])
            running &= usable
            if not running.any():
                break
            if not running.all():
                ids = ids[running]
                states = _select_states(states, running)
                gain = gain[running]
                variance = variance[running]
            derivatives = (
                self._derivatives(ids, states)
                if n_steps
                else self._first_derivatives(ids, states)
            )
            states, gain = self._advance(
                ids,
                states,
                self._steps(ids, states, derivatives, variance, gain),
                variance,
            )
        return fits

    def _fit(self, weights: np.ndarray, variance: float, gain: float) -> FitResult:
        parts = (
            weights[self.n_changes : self.line.stop],
            weights[: self.n_changes],
            weights[self.line.stop :],
        )
        return FitResult(
            np.concatenate(parts), variance**0.5, bool(abs(gain) <= TOLERANCE)
        )

    def _weighted(
        self,
        sums: Sequence[np.ndarray],
        ids: np.ndarray,
        weights: np.ndarray,
        stride: int,
    ) -> np.ndarray:
        """Contract each candidate's ``sums`` with ``weights`` along the axis with the given element ``stride``.

        The remaining axes are flattened. Candidates with the same design share one array, which is never copied and
        stays in the CPU cache. Only without multiplicative terms are the sums small enough that a single call on
        copies is faster.
        """
        if self.width == 1:
            return _batch_matvec(
                sums[ids].reshape(len(ids), -1, weights.shape[1]), weights
            )
        starts = np.flatnonzero(np.diff(self.designs[ids], prepend=-1)).tolist()
        size = weights.shape[1]
        products = np.empty((len(ids), sums[0].size // (size * stride), 1, stride))
        for start, stop in pairwise([*starts, len(ids)]):
            shared = sums[ids[start]].reshape(-1, size, stride)
            group = slice(start, stop)
            if stride == 1:
                np.matmul(
                    shared[:, :, 0], weights[group, :, None], out=products[group, :, 0]
                )
            else:
                np.matmul(weights[group, None, None], shared, out=products[group])
        return products.reshape(len(ids), -1)

    def _term_weights(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the coefficients of ``s`` in the seasonal factor, and of ``e`` in ``y`` minus the additive terms."""
        ones = np.ones((len(weights), 1))
        return np.hstack([ones, weights[:, self.scaling]]), np.hstack(
            [-weights[:, self.adding], ones]
        )

    def _evaluate(
        self,
        ids: np.ndarray,
        weights: np.ndarray,
        variance: np.ndarray | None = None,
        prev: _FitStates | None = None,
    ) -> _FitStates:
        (factor, target), trend = self._term_weights(weights), weights[:, self.line]
        if prev and self.width == 1:
            factored, gram = prev.factored, prev.lines
        else:
            factored = self._weighted(self.scaled, ids, factor, 1).reshape(
                len(ids), -1, self.width
            )
            gram = (
                self.ramps[ids]
                @ _batch_matvec(factored, factor).reshape(len(ids), -1, 2).mT
            )
            gram = np.where(self.earlier, gram, gram.mT)
        targets = self._weighted(self.mixed, ids, target, self.width).reshape(
            len(ids), -1, self.width
        )
        cross = np.vecdot(trend, _batch_matvec(targets, factor))
        sq_norm = np.vecdot(trend, _batch_matvec(gram, trend))
        precision = self.precision[ids]
        l1_penalty = np.abs(trend[:, :-2]).sum(axis=1) / self.change_priors[ids]
        if prev and self.width > 1:
            shrunk = cross - variance * l1_penalty
            scale = np.where(
                shrunk > 0,
                shrunk
                / (sq_norm + variance * np.vecdot(precision[:, self.line], trend**2)),
                1,
            )
            trend *= scale[:, None]
            cross = scale * cross
            sq_norm = scale**2 * sq_norm
            l1_penalty = scale * l1_penalty
        sse = (
            np.vecdot(target, _batch_matvec(self.added[ids], target))
            - 2 * cross
            + sq_norm
        )
        return _FitStates(
            weights,
            sse,
            np.vecdot(precision, weights**2) / 2 + l1_penalty,
            factored,
            gram,
            targets,
        )

    def _steps(
        self,
        ids: np.ndarray,
        states: _FitStates,
        derivatives: tuple,
        variance: np.ndarray,
        gain: np.ndarray,
    ) -> np.ndarray:
        hessian, neg_grad, curvature = derivatives
        ridge = variance[:, None] * self.precision[ids]
        l1_weight = variance / self.change_priors[ids]
        diagonal = np.einsum("aii->ai", hessian)
        diagonal += ridge + DAMPING * (diagonal + 1)
        neg_grad -= ridge * states.weights
        use_newton = (gain < CLOSE_GAIN) & (self.width > 1)
        gauss_newton = hessian[:, self.line, self.scaling].copy()
        if use_newton.any():
            _set_symmetric_block(
                hessian,
                self.line,
                self.scaling,
                gauss_newton - use_newton[:, None, None] * curvature,
            )
        steps, failed = _proximal_steps(
            hessian,
            neg_grad,
            states.weights[:, : self.n_changes],
            l1_weight,
            use_newton,
        )
        if failed.any():
            hessian = hessian[failed]
            changes = states.weights[failed, : self.n_changes]
            _set_symmetric_block(hessian, self.line, self.scaling, gauss_newton[failed])
            steps[failed], _ = _proximal_steps(
                hessian,
                neg_grad[failed],
                changes,
                l1_weight[failed],
                ~use_newton[failed],
            )
        return steps

    def _first_derivatives(
        self, ids: np.ndarray, states: _FitStates
    ) -> tuple[np.ndarray, ...]:
        """Compute the initial derivatives once per design, since its candidates all start from the same weights."""
        _, first_idx, inverse = np.unique(
            self.designs[ids], return_index=True, return_inverse=True
        )
        return tuple(
            part[inverse]
            for part in self._derivatives(
                ids[first_idx], _select_states(states, first_idx)
            )
        )

    def _derivatives(
        self, ids: np.ndarray, states: _FitStates
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the Gauss-Newton matrix, the negative gradient and the curvature correction.

        The correction holds the mixed second derivatives with respect to the trend and the multiplicative terms.
        """
        (factor, target), trend = (
            self._term_weights(states.weights),
            states.weights[:, self.line],
        )
        added, (count, size) = self.added[ids], states.weights.shape
        hessian = np.empty((count, size, size))
        neg_grad = np.empty((count, size))
        trend_added = self._weighted(self.mixed, ids, factor, 1).reshape(
            count, self.line.stop, -1
        )
        hessian[:, self.line, self.line], hessian[:, self.adding, self.adding] = (
            states.lines,
            added[:, :-1, :-1],
        )
        _set_symmetric_block(hessian, self.line, self.adding, trend_added[:, :, :-1])
        neg_grad[:, self.line] = _batch_matvec(states.targets, factor) - _batch_matvec(
            states.lines, trend
        )
        neg_grad[:, self.adding] = (
            _batch_matvec(added, target) - _batch_matvec(trend_added.mT, trend)
        )[:, :-1]
        if self.width == 1:
            return hessian, neg_grad, states.targets[:, :, 1:]

        # Express each basis function times the full trend as a linear combination of the basis times 1 and times t.
        ramps = self.ramps[ids]
        weighted = trend[:, :, None] * ramps
        later = self.earlier * trend[:, None]
        coefs = np.stack([later * ramps[:, :, :1], later * ramps[:, :, 1:]], axis=3)
        np.einsum("aiik->aik", coefs)[:] = (
            weighted + self.earlier.T.astype(float) @ weighted
        )
        coefs = coefs.reshape(count, self.line.stop, -1)
        trend_scaled = coefs @ states.factored
        trend_squared = _batch_matvec(coefs.mT, trend)
        scaled_gram = self._weighted(
            self.scaled, ids, trend_squared, self.width**2
        ).reshape(count, self.width, -1)
        hessian[:, self.scaling, self.scaling] = scaled_gram[:, 1:, 1:]
        added_scaled = self._weighted(
            self.mixed, ids, trend, self.mixed[0][0].size
        ).reshape(count, -1, self.width)
        _set_symmetric_block(hessian, self.line, self.scaling, trend_scaled[:, :, 1:])
        _set_symmetric_block(
            hessian, self.adding, self.scaling, added_scaled[:, :-1, 1:]
        )
        curvature = states.targets - trend_scaled
        neg_grad[:, self.scaling] = _batch_matvec(curvature.mT, trend)[:, 1:]
        return hessian, neg_grad, curvature[:, :, 1:]

    def _advance(
        self,
        ids: np.ndarray,
        states: _FitStates,
        steps: np.ndarray,
        variance: np.ndarray,
        attempts: int = MAX_HALVINGS,
    ) -> tuple[_FitStates, np.ndarray]:
        """Apply the steps, halving any that worsen the objective, and return the new states and their gains."""
        trial = self._evaluate(ids, states.weights + steps, variance, states)
        gain = (
            (states.squares - trial.squares) / (2 * variance)
            + states.penalty
            - trial.penalty
        )
        if (worse := ~(gain > -TOLERANCE)).any():
            fallback = _select_states(states, worse)
            if attempts > 1:
                fallback, gain[worse] = self._advance(
                    ids[worse],
                    fallback,
                    steps[worse] / 2,
                    variance[worse],
                    attempts - 1,
                )
            for field, values in zip(trial, fallback):
                field[worse] = values
        return trial, gain


def _proximal_steps(
    hessian: np.ndarray,
    neg_grad: np.ndarray,
    changes: np.ndarray,
    l1_weight: np.ndarray,
    check_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the proximal steps under the Laplace (L1) penalty on the slope ``changes``.

    Also return a mask of the systems in ``check_mask`` that are not positive definite. The other weights are
    eliminated first (Schur complement), so the active-set search for the changes' signs only solves small systems.
    """
    sparse = slice(0, changes.shape[1])
    dense = slice(changes.shape[1], None)
    failed = check_mask.copy()
    failed[check_mask] = _indefinite_mask(hessian[check_mask, dense, dense])
    rhs = np.concatenate([hessian[:, dense, sparse], neg_grad[:, dense, None]], axis=2)
    solved = np.linalg.solve(hessian[:, dense, dense], rhs)
    correction = hessian[:, sparse, dense] @ solved
    schur = hessian[:, sparse, sparse] - correction[:, :, :-1]
    residual = neg_grad[:, sparse] - correction[:, :, -1]
    steps = np.zeros(changes.shape)
    ids = np.arange(len(hessian))
    coefs = changes.copy()
    signs = np.sign(changes)
    needs_check = check_mask
    for _ in range(10 * hessian.shape[1] if changes.size else 0):
        active, rows = signs != 0, np.arange(len(ids))
        step, indefinite = _solve_active_set(
            schur, active * (residual - l1_weight[:, None] * signs), active, needs_check
        )
        failed[ids[indefinite]] = True
        step_to_zero = np.where(signs * (coefs + step) < 0, -coefs / step, np.inf)
        first_crossing = step_to_zero.argmin(axis=1)
        crossed = step_to_zero[rows, first_crossing] < np.inf
        leaving = rows[crossed], first_crossing[crossed]
        step[crossed] *= step_to_zero[leaving][:, None]
        step[leaving], signs[leaving] = -coefs[leaving], 0
        coefs += step
        steps[ids] = coefs - changes[ids]
        residual -= _batch_matvec(schur, step)
        inactive_grad = np.where(active, 0, np.abs(residual))
        steepest = inactive_grad.argmax(axis=1)
        violates_kkt = ~crossed & (
            inactive_grad[rows, steepest] > l1_weight * (1 + 1e-6)
        )
        entering = rows[violates_kkt], steepest[violates_kkt]
        signs[entering] = np.sign(residual[entering])
        running, needs_check = (crossed | violates_kkt) & ~failed[ids], check_mask[
            ids
        ] & violates_kkt
        if not running.any():
            break
        if not running.all():
            state = ids, coefs, signs, needs_check, schur, residual, l1_weight
            ids, coefs, signs, needs_check, schur, residual, l1_weight = (
                values[running] for values in state
            )
    return (
        np.hstack([steps, solved[:, :, -1] - _batch_matvec(solved[:, :, :-1], steps)]),
        failed,
    )


def _solve_active_set(
    systems: np.ndarray, rhs: np.ndarray, active: np.ndarray, check_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve each system for its ``active`` changes only, and flag those in ``check_mask`` not positive definite.

    Most changes are fixed at 0. A system's padding depends only on its own active count, so its result is bitwise
    independent of the rest of the batch.
    """
    steps = np.zeros(rhs.shape)
    failed = np.zeros(len(rhs), bool)
    width = rhs.shape[1]
    order = np.argsort(~active, axis=1, kind="stable")
    counts = active.sum(axis=1)
    sizes = np.minimum(-(-counts // _SIZE_STEP) * _SIZE_STEP, width)
    for size in set(sizes.tolist()) - {0}:
        (ids,) = (sizes == size).nonzero()
        columns = order[ids, :size]
        used = np.arange(size) < counts[ids, None]
        rows = columns + width * ids[:, None]
        entries = systems.take(width * rows[:, :, None] + columns[:, None])
        padded = np.where(used[:, None] & used[:, :, None], entries, np.eye(size))
        if (checked := check_mask[ids]).any():
            failed[ids[checked]] = _indefinite_mask(padded[checked])
        steps.put(rows, np.linalg.solve(padded, rhs.take(rows)[:, :, None]))
    return steps, failed


def _indefinite_mask(matrices: np.ndarray) -> np.ndarray:
    if is_positive_definite(matrices):
        return np.zeros(len(matrices), bool)
    return np.array([not is_positive_definite(matrix) for matrix in matrices])


def _select_states(states: _FitStates, indexer: np.ndarray) -> _FitStates:
    return _FitStates(*(field[indexer] for field in states))


def _set_symmetric_block(
    matrices: np.ndarray, rows: slice, columns: slice, block: np.ndarray
) -> None:
    matrices[:, rows, columns], matrices[:, columns, rows] = block, block.mT


def _batch_matvec(matrices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return (matrices @ vectors[:, :, None])[:, :, 0]
