"""Fit trend and seasonality models to one series: scale it, build the design matrix and map weights to parameters."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

import numpy as np

from tillcast.models.kernels.posterior import FitResult, FitProblem, maximize_posterior
from tillcast.models.kernels.stacked import (
    FitCandidate,
    maximize_posteriors,
    sum_moments,
)
from tillcast.models.spec import LOGISTIC, MULTIPLICATIVE, Cycle, ModelSpec

_EPOCH = datetime(1970, 1, 1)
# Fits of the same shape are buffered until there are this many, which bounds the memory used by their moments.
_STACK_SIZE = 128


class _DesignBlock(NamedTuple):
    """The design matrix rows of a seasonal cycle, or the single row of a regressor with its center and scale."""

    name: str
    mode: str
    rows: np.ndarray
    center: float = 0.0
    spread: float = 1.0


class _Design:
    """The scaled training data and design terms of a fit, shared by models that differ only in their priors."""

    def __init__(
        self,
        days: np.ndarray,
        y: np.ndarray,
        spec: ModelSpec,
        cycles: dict,
        regressors: list[list[_DesignBlock]],
    ):
        span, (floor, cap) = days[-1] - days[0], _resolve_floor_and_cap(y, spec)
        if cap is not None and cap <= floor:
            raise ArithmeticError("The trend has no room above the floor")
        y_scale = float(np.abs(y - floor).max()) or 1.0
        self.t = (days - days[0]) / span
        self.y = y / y_scale
        self.places = _select_changepoints(self.t, spec)
        self.limits = None if cap is None else (floor / y_scale, cap / y_scale)
        self.constants = {
            "status": "ok",
            "growth": spec.growth,
            "t_start": _EPOCH + timedelta(seconds=round(days[0] * 86400)),
            "t_days": span,
            "y_scale": y_scale,
            "floor": floor,
            "cap": cap,
        }
        # Pair each term with the index of its prior. All-zero regressors are dropped, so the fit is identical to one
        # without them, including floating-point rounding.
        terms = [(0, block) for block in cycles.values()]
        terms += [
            (idx, block)
            for idx, blocks in enumerate(regressors, 1)
            for block in blocks
            if block.rows.any()
        ]
        terms.sort(key=lambda term: term[1].mode != MULTIPLICATIVE)
        self.terms = [block.rows for _, block in terms]
        self.n_multiplicative = sum(
            len(block.rows) for _, block in terms if block.mode == MULTIPLICATIVE
        )
        self.prior_numbers, offsets = [], {}
        for idx, block in terms:
            offsets[block.name] = self.n_weights
            self.prior_numbers += [idx] * len(block.rows)
        self.waves = [
            (
                cycle.name,
                cycle.mode,
                cycle.period_days,
                order + 1,
                offsets[cycle.name] + 2 * order,
            )
            for cycle in cycles
            for order in range(cycle.order)
        ]
        self.regressors = [
            (block, offsets.get(block.name))
            for blocks in regressors
            for block in blocks
        ]

    @property
    def n_weights(self) -> int:
        return 2 + len(self.places) + len(self.prior_numbers)

    def candidates(self, specs: Sequence[ModelSpec]) -> list[FitCandidate]:
        """Build one fit candidate per spec, all sharing the same moments. Only valid for a linear trend."""
        moments = sum_moments(
            self.t, self.places, self.terms, self.n_multiplicative, self.y
        )
        return [
            FitCandidate(
                moments, spec.changepoint_prior, self._priors(spec), spec.max_steps
            )
            for spec in specs
        ]

    def model(self, spec: ModelSpec, fit: FitResult | None = None) -> dict:
        """Map the weights of ``fit`` to named model parameters. If ``fit`` is None, run a row-level fit first."""
        try:
            weights, sigma, converged = fit or maximize_posterior(
                self._problem(spec), spec.max_steps
            )
        except (np.linalg.LinAlgError, ArithmeticError):
            return {"status": "failed"}
        if not np.isfinite(sigma):
            return {"status": "failed"}
        weights = weights.tolist()
        return {
            **self.constants,
            "converged": converged,
            "k": weights[0],
            "m": weights[1],
            "sigma": sigma,
            "changepoints": list(zip(self.places.tolist(), weights[2:])),
            "waves": [
                (name, mode, period, n, weights[i], weights[i + 1])
                for name, mode, period, n, i in self.waves
            ],
            "regressors": [
                (
                    block.name,
                    block.mode,
                    block.center,
                    block.spread,
                    weights[offset] if offset else 0.0,
                )
                for block, offset in self.regressors
            ],
        }

    def _priors(self, spec: ModelSpec) -> np.ndarray:
        return np.array(
            [spec.seasonality_prior, *(reg.prior for reg in spec.regressors)], float
        )[self.prior_numbers]

    def _problem(self, spec: ModelSpec) -> FitProblem:
        trend_basis = [
            self.t,
            np.ones(len(self.t)),
            np.maximum(self.t - self.places[:, None], 0),
        ]
        return FitProblem(
            y=self.y,
            design=np.vstack([*trend_basis, *self.terms]),
            n_changes=len(self.places),
            n_multiplicative=self.n_multiplicative,
            change_prior=spec.changepoint_prior,
            term_priors=self._priors(spec),
            limits=self.limits,
        )


class PreparedSeries:
    """One series sorted by time, with model-independent computations cached across its fits."""

    def __init__(
        self, days: np.ndarray, y: np.ndarray, features: dict[str, np.ndarray]
    ):
        self.days = days
        self.y = y
        self.features = features
        self._harmonics: dict[Cycle, np.ndarray] = {}
        self._standardized: dict[tuple[str, int], list[tuple]] = {}

    def fit(self, n: int, specs: Sequence[ModelSpec]) -> Iterator[dict]:
        """Fit each spec to the first ``n`` rows, returning one model table row each. ``status`` reports failures.

        Fits are never warm-started, so a result does not depend on the other models or on their order.
        """
        return iter(self.fit_each([(n, spec) for spec in specs]))

    def fit_each(self, requests: Sequence[tuple[int, ModelSpec]]) -> list[dict]:
        """Fit a batch of ``(n, spec)`` pairs. Gives the same results as separate ``fit`` calls, but much faster."""
        models = [{"status": "short"}] * len(requests)
        specs_by_design = defaultdict(dict)
        stacks = defaultdict(list)
        for i, (n, spec) in enumerate(requests):
            if n > 1 and self.days[n - 1] > self.days[0]:
                specs_by_design[n, _design_key(spec)][i] = spec

        def fit_stack(stack: list[tuple]) -> None:
            for (i, design, _), fit in zip(
                stack, maximize_posteriors([candidate for *_, candidate in stack])
            ):
                models[i] = design.model(requests[i][1], fit)

        for (n, _), specs in specs_by_design.items():
            try:
                design = self._design(n, next(iter(specs.values())))
            except ArithmeticError:
                design = None
            if design is None or design.limits or n <= design.n_weights:
                for i, spec in specs.items():
                    models[i] = design.model(spec) if design else {"status": "failed"}
                continue
            shape = len(design.places), design.n_multiplicative, design.n_weights
            stacks[shape] += [
                (i, design, cand)
                for i, cand in zip(specs, design.candidates([*specs.values()]))
            ]
            if len(stacks[shape]) >= _STACK_SIZE:
                fit_stack(stacks.pop(shape))
        for stack in stacks.values():
            fit_stack(stack)
        return [{"n_train": n, **model} for (n, _), model in zip(requests, models)]

    def _design(self, n: int, spec: ModelSpec) -> _Design:
        span = self.days[n - 1] - self.days[0]
        cycles = {
            cycle: self._cycle(cycle, n)
            for cycle in spec.cycles
            if span >= cycle.min_days - 1e-9
        }
        regressors = [
            [
                _DesignBlock(name, regressor.mode, *column)
                for name, *column in self._columns(regressor.name, n)
            ]
            for regressor in spec.regressors
        ]
        return _Design(self.days[:n], self.y[:n], spec, cycles, regressors)

    def _cycle(self, cycle: Cycle, n: int) -> _DesignBlock:
        if cycle not in self._harmonics:
            phase = self.days % cycle.period_days / cycle.period_days
            angles = 2 * np.pi * np.arange(1, cycle.order + 1)[:, None] * phase
            self._harmonics[cycle] = np.stack(
                [np.sin(angles), np.cos(angles)], axis=1
            ).reshape(-1, len(phase))
        return _DesignBlock(cycle.name, cycle.mode, self._harmonics[cycle][:, :n])

    def _columns(self, feature: str, n: int) -> list[tuple]:
        """Return ``(name, row, center, spread)`` for a numeric feature, or for each one-hot column of a string one."""
        if (feature, n) not in self._standardized:
            values = self.features[feature][:n]
            columns = {feature: values}
            if values.dtype == object:
                columns = {
                    f"{feature}={label}": (values == label) * 1.0
                    for label in sorted(set(values) - {None})
                }
            self._standardized[feature, n] = [
                (name, *_standardize(column)) for name, column in columns.items()
            ]
        return self._standardized[feature, n]


def _design_key(spec: ModelSpec) -> tuple:
    """Return a grouping key of the spec fields that determine the design."""
    trend = (
        spec.growth,
        spec.n_changepoints,
        spec.changepoint_range,
        spec.floor,
        spec.cap,
        spec.cap_factor,
    )
    return trend, tuple(spec.cycles), *((reg.name, reg.mode) for reg in spec.regressors)


def _resolve_floor_and_cap(
    y: np.ndarray, spec: ModelSpec
) -> tuple[float, float | None]:
    if spec.growth != LOGISTIC:
        return 0.0, None
    return spec.floor, (
        spec.cap_factor * float(y.max()) if spec.cap is None else spec.cap
    )


def _select_changepoints(t: np.ndarray, spec: ModelSpec) -> np.ndarray:
    """Return the times of evenly spaced rows within ``changepoint_range``; fewer if the range has too few rows."""
    last_idx = max(int(len(t) * spec.changepoint_range) - 1, 0)
    return t[
        np.rint(
            np.linspace(0, last_idx, min(spec.n_changepoints, last_idx) + 1)[1:]
        ).astype(int)
    ]


def _standardize(values: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Return a column's standardized design row, center and scale. Constant and binary columns are left unchanged."""
    if values.min() == values.max() or ((values == 0) | (values == 1)).all():
        return values[None], 0.0, 1.0
    mean, std = values.mean(), values.std(ddof=1)
    return (values[None] - mean) / std, mean, std
