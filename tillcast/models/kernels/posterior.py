"""Maximum a posteriori (MAP) fit of ``y = trend * (1 + multiplicative terms) + additive terms + noise``.

The model is that of Taylor and Letham, "Forecasting at Scale" (2018), in scaled units. It is fitted by Gauss-Newton
steps: each minimizes a quadratic approximation of the loss plus the exact Laplace penalty on the changepoint weights.
Near the optimum the approximation also includes second derivatives, which speeds up final convergence.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np

LINE_PRIOR = 5.0
NOISE_PRIOR = 0.5

# Variance floor: a series that can be fitted exactly has no optimal noise level.
_MIN_VARIANCE = 1e-8
# A fit has converged when a step improves the log posterior by less than this. A fit that interpolates its few rows
# progresses very slowly along the ridge of exact solutions, so it uses a looser tolerance.
TOLERANCE, _EXACT_MATCH_TOLERANCE = 1e-7, 1e-4
# Below this gain, the fit is close enough to the optimum for second derivatives to be reliable.
CLOSE_GAIN = 20.0
# Keeps the linear systems solvable when columns are collinear. It shortens steps without moving the optimum.
DAMPING = 1e-12
MAX_HALVINGS = 20


class FitProblem(NamedTuple):
    """Fit inputs. ``design`` has a row per weight: slope, offset, changepoints, multiplicative and additive terms."""

    y: np.ndarray
    design: np.ndarray
    n_changes: int
    n_multiplicative: int
    change_prior: float
    term_priors: np.ndarray
    limits: tuple[float, float] | None


class _FitState(NamedTuple):
    """Optimizer state: weights, residuals and their SSE, prior penalty, trend, its derivative, and seasonal factor."""

    weights: np.ndarray
    residual: np.ndarray
    squares: float
    penalty: float
    trend: np.ndarray
    steepness: np.ndarray | float
    factor: np.ndarray


class FitResult(NamedTuple):
    """The fitted weights, the noise standard deviation, and whether the fit converged within the step limit."""

    weights: np.ndarray
    sigma: float
    converged: bool


def maximize_posterior(problem: FitProblem, max_steps: int) -> FitResult:
    """Compute the MAP estimate, starting from a flat trend. The trend is logistic within ``limits``, else linear."""
    y, design, n_changes, n_multiplicative, change_prior, term_priors, limits = problem
    changepoints = slice(2, 2 + n_changes)
    linear = slice(0, 2 + n_changes)
    multiplicative = slice(linear.stop, linear.stop + n_multiplicative)
    additive = slice(linear.stop + n_multiplicative, None)
    precision = np.concatenate(
        [np.full(2, LINE_PRIOR**-2), np.zeros(n_changes), term_priors**-2.0]
    )

    def evaluate(weights: np.ndarray, variance: float | None = None) -> _FitState:
        trend, trend_grad = _evaluate_trend(weights[linear] @ design[linear], limits)
        factor = 1 + weights[multiplicative] @ design[multiplicative]
        product = trend * factor
        target = y - weights[additive] @ design[additive]
        if variance and n_multiplicative and not limits:
            # A lower trend with stronger seasonality fits almost equally well. That valley in the loss is curved, so a
            # linear step leaves it; rescaling the trend by its closed-form optimal factor corrects for this.
            numerator = (
                product @ target
                - variance * np.abs(weights[changepoints]).sum() / change_prior
            )
            scale = (
                numerator
                / (product @ product + variance * precision[:2] @ weights[:2] ** 2)
                if numerator > 0
                else 1.0
            )
            weights[linear] *= scale
            trend, product = scale * trend, scale * product
        residual = target - product
        penalty = (
            precision @ weights**2 / 2
            + np.abs(weights[changepoints]).sum() / change_prior
        )
        return _FitState(
            weights, residual, residual @ residual, penalty, trend, trend_grad, factor
        )

    def compute_residual_hessian(state: _FitState) -> np.ndarray:
        """Return the Hessian of the predictions with respect to the weights, as a residual-weighted sum over rows."""
        hessian = np.zeros((len(design), len(design)))
        weighted_grad = state.residual * state.steepness
        hessian[linear, multiplicative] = (
            design[linear] * weighted_grad @ design[multiplicative].T
        )
        hessian += hessian.T
        if limits:
            curvature_ratio = (sum(limits) - 2 * state.trend) / (limits[1] - limits[0])
            hessian[linear, linear] = (
                design[linear]
                * (weighted_grad * state.factor * curvature_ratio)
                @ design[linear].T
            )
        return hessian

    state = evaluate(_initial_weights(y, len(design), limits))
    is_nonlinear = bool(limits or n_multiplicative)
    jacobian = design.copy()
    gram = None
    gain = np.inf
    for _ in range(max_steps):
        variance = estimate_noise_variance(state.squares, len(y))
        if gram is None or is_nonlinear:
            np.multiply(
                design[linear], state.steepness * state.factor, out=jacobian[linear]
            )
            np.multiply(
                design[multiplicative], state.trend, out=jacobian[multiplicative]
            )
            gram = jacobian @ jacobian.T
        system = gram + np.diag(variance * precision + DAMPING * (gram.diagonal() + 1))
        descent = jacobian @ state.residual - variance * precision * state.weights
        solve = partial(
            _proximal_step,
            descent,
            state.weights,
            changepoints,
            variance / change_prior,
        )
        step = (
            solve(system - compute_residual_hessian(state), check=True)
            if is_nonlinear and gain < CLOSE_GAIN
            else None
        )
        step = solve(system) if step is None else step
        tolerance = TOLERANCE if variance > _MIN_VARIANCE else _EXACT_MATCH_TOLERANCE
        for halvings in range(MAX_HALVINGS):
            trial = evaluate(state.weights + step / 2**halvings, variance)
            gain = (
                (state.squares - trial.squares) / (2 * variance)
                + state.penalty
                - trial.penalty
            )
            if gain > -tolerance:
                state = trial
                break
        if not gain > tolerance:
            break
    return FitResult(
        state.weights,
        estimate_noise_variance(state.squares, len(y)) ** 0.5,
        bool(abs(gain) <= tolerance),
    )


def _evaluate_trend(
    linear_trend: np.ndarray, limits: tuple[float, float] | None
) -> tuple[np.ndarray, np.ndarray | float]:
    """Return the trend and its derivative with respect to the piecewise-linear input."""
    if limits is None:
        return linear_trend, 1.0
    floor, cap = limits
    sigmoid = (1 + np.tanh(linear_trend / 2)) / 2
    return floor + (cap - floor) * sigmoid, (cap - floor) * sigmoid * (1 - sigmoid)


def _initial_weights(
    y: np.ndarray, n_weights: int, limits: tuple[float, float] | None
) -> np.ndarray:
    """Return weights that predict the mean. Starting at maximum noise avoids optima that merely interpolate."""
    weights = np.zeros(n_weights)
    weights[1] = y.mean()
    if limits:
        fraction = np.clip((y.mean() - limits[0]) / (limits[1] - limits[0]), 0.01, 0.99)
        weights[1] = np.log(fraction / (1 - fraction))
    return weights


def estimate_noise_variance(
    sse: np.ndarray | float, n: np.ndarray | int
) -> np.ndarray | float:
    """Return the MAP noise variance given the sum of squared errors, under a half-normal prior on sigma."""
    return np.maximum(
        2 * sse / (n + (n * n + 4 * sse / NOISE_PRIOR**2) ** 0.5), _MIN_VARIANCE
    )


def _proximal_step(
    descent: np.ndarray,
    weights: np.ndarray,
    sparse: slice,
    cost: float,
    system: np.ndarray,
    check: bool = False,
) -> np.ndarray | None:
    """Return the step ``d`` minimizing ``d'Sd/2 - descent'd + cost * |weights + d|``, with L1 on ``sparse`` weights.

    Uses the feature-sign search of Lee et al. (2007): solve with the signs held fixed, stop where a weight reaches
    zero, and activate the zero weight with the largest absolute gradient until none exceeds ``cost``.
    With ``check``, returns None if the system on the active set is not positive definite.
    """
    solution = weights.copy()
    signs = np.zeros(len(weights))
    signs[sparse] = np.sign(weights[sparse])
    active = np.ones(len(weights), bool)
    active[sparse] = weights[sparse] != 0
    needs_check = check
    for _ in range(10 * len(weights)):
        delta = np.zeros(len(weights))
        reduced = system[active][:, active]
        if needs_check and not is_positive_definite(reduced):
            return None
        delta[active] = np.linalg.solve(reduced, (descent - cost * signs)[active])
        crossing = np.flatnonzero(signs * (solution + delta) < 0)
        if crossing.size:
            step_sizes = -solution[crossing] / delta[crossing]
            leaving = crossing[step_sizes.argmin()]
            delta *= step_sizes.min()
            delta[leaving], signs[leaving], active[leaving] = (
                -solution[leaving],
                0,
                False,
            )
        solution += delta
        descent = descent - system @ delta
        needs_check = check and not crossing.size
        if not crossing.size:
            abs_grad = np.where(active, 0, np.abs(descent))
            entering = abs_grad.argmax()
            if abs_grad[entering] <= cost * (1 + 1e-6):
                break
            signs[entering], active[entering] = np.sign(descent[entering]), True
    return solution - weights


def is_positive_definite(matrix: np.ndarray) -> bool:
    """Return whether a symmetric matrix, or every matrix in a stack, is positive definite."""
    try:
        np.linalg.cholesky(matrix)
    except np.linalg.LinAlgError:
        return False
    return True
