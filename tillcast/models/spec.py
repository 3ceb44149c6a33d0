"""Specification classes for trend and seasonality models, and the presets used for the retail chain."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from tillcast.settings import (
    CAPACITY_FACTOR,
    DAILY_FEATURES,
    MAX_HOURLY_REVENUE,
    HOURLY_WEATHER,
)

ADDITIVE = "additive"
MULTIPLICATIVE = "multiplicative"
LINEAR, LOGISTIC = "linear", "logistic"


@dataclass(frozen=True)
class Cycle:
    """A seasonality with ``order`` Fourier pairs, skipped when the training history is shorter than ``min_days``."""

    name: str
    period_days: float
    order: int
    mode: str = ADDITIVE
    min_days: float = 0


@dataclass(frozen=True)
class Regressor:
    """A feature and its coefficient's prior scale. String features are one-hot encoded using their training values."""

    name: str
    prior: float = 10.0
    mode: str = ADDITIVE


@dataclass(frozen=True)
class ModelSpec:
    """A piecewise trend with changepoints, plus additive or multiplicative seasonalities and regressors.

    A logistic trend is bounded by ``floor`` and ``cap``. The cap defaults to ``cap_factor`` times the largest training
    value, so it never depends on the forecast period. A fit that has not converged after ``max_steps`` is kept, with
    ``converged`` set to false in the model table.
    """

    cycles: tuple[Cycle, ...] = ()
    regressors: tuple[Regressor, ...] = ()
    growth: str = LINEAR
    changepoint_prior: float = 0.05
    seasonality_prior: float = 10.0
    n_changepoints: int = 25
    changepoint_range: float = 0.8
    floor: float = 0.0
    cap: float | None = None
    cap_factor: float = CAPACITY_FACTOR
    max_steps: int = 1000

    def __post_init__(self) -> None:
        terms = (*self.cycles, *self.regressors)
        if self.growth not in (LINEAR, LOGISTIC):
            raise ValueError(f"Unknown growth: {self.growth}")
        if unknown_modes := {term.mode for term in terms} - {ADDITIVE, MULTIPLICATIVE}:
            raise ValueError(f"Unknown mode: {', '.join(unknown_modes)}")
        if (
            min(
                self.changepoint_prior,
                self.seasonality_prior,
                *(reg.prior for reg in self.regressors),
            )
            <= 0
        ):
            raise ValueError("Prior scales must be positive")
        if len({term.name for term in terms}) < len(terms):
            raise ValueError("Cycles and regressors need different names")
        if self.cap is not None and self.cap <= self.floor:
            raise ValueError("The cap must lie above the floor")

    @property
    def features(self) -> list[str]:
        """The input columns required in addition to ``ds`` and ``y``."""
        return [regressor.name for regressor in self.regressors]

    def plus(self, *names: str, prior: float = 10.0, mode: str = ADDITIVE) -> ModelSpec:
        """Return a copy with the named regressors added."""
        return replace(
            self,
            regressors=(
                *self.regressors,
                *(Regressor(name, prior, mode) for name in names),
            ),
        )

    def without(self, *names: str) -> ModelSpec:
        """Return a copy with the named seasonalities and regressors removed."""
        return replace(
            self,
            cycles=tuple(cycle for cycle in self.cycles if cycle.name not in names),
            regressors=tuple(
                regressor
                for regressor in self.regressors
                if regressor.name not in names
            ),
        )

    def tailored(self, without: Iterable[str] = (), **overrides: float) -> ModelSpec:
        """Return a copy with the terms in ``without`` removed and ``overrides`` applied."""
        return replace(self.without(*without), **overrides)


def required_features(specs: Iterable[ModelSpec]) -> list[str]:
    """Return the distinct features required by the given models."""
    return list(dict.fromkeys(name for spec in specs for name in spec.features))


YEARLY = Cycle("yearly", 365.25, 10, min_days=730)
WEEKLY = Cycle("weekly", 7.0, 3, min_days=14)
DAILY = Cycle("daily", 1.0, 4, min_days=2)
MONTHLY = Cycle("monthly", 30.4, 5, MULTIPLICATIVE)

MAIN_WEATHER = ("temp", "wind_speed", "wind_deg", "rain", "clouds")
MAIN_REGRESSORS = (*MAIN_WEATHER, "holiday", "inflation_rate")

BASELINE = ModelSpec((YEARLY, WEEKLY))
SATURATING = replace(BASELINE, growth=LOGISTIC)
CLIMATE = BASELINE.plus("consumption_climate")
MULTIPLICATIVE_SEASONALITY = ModelSpec(
    (
        Cycle("yearly", 365.25, 12, MULTIPLICATIVE),
        Cycle("weekly", 7.0, 3, MULTIPLICATIVE),
    ),
    changepoint_prior=0.1,
    seasonality_prior=0.1,
)
MAIN = replace(MULTIPLICATIVE_SEASONALITY, growth=LOGISTIC).plus(
    *MAIN_REGRESSORS, mode=MULTIPLICATIVE
)
MIXED = (
    replace(MULTIPLICATIVE_SEASONALITY, growth=LOGISTIC)
    .plus(*MAIN_WEATHER, prior=0.5)
    .plus("holiday", "inflation_rate", prior=0.5, mode=MULTIPLICATIVE)
)
TUNED = (
    MULTIPLICATIVE_SEASONALITY.plus("temp", prior=5.0)
    .plus("wind_speed", "wind_deg", "clouds", "holiday", prior=0.1)
    .plus("rain", prior=0.5, mode=MULTIPLICATIVE)
    .plus("inflation_rate", prior=0.1, mode=MULTIPLICATIVE)
)
TUNED_SATURATING = replace(TUNED, growth=LOGISTIC)
ALL_FEATURES = BASELINE.plus(*DAILY_FEATURES)

HOURLY_PLAIN = ModelSpec(
    (YEARLY, WEEKLY, DAILY), changepoint_prior=0.5, seasonality_prior=0.1
)
HOURLY = HOURLY_PLAIN.plus(*HOURLY_WEATHER)
HOURLY_BOUNDED = replace(HOURLY, growth=LOGISTIC, cap=MAX_HOURLY_REVENUE)
