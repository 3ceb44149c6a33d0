"""Estimate the relative size of each series, so that a global model can train on all series at a common scale."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillcast.functions.numeric import exact_mean
from tillcast.functions.sql import aggregate, with_columns, literal
from tillcast.operators.joins import broadcast_if_small
from tillcast.session import materialize

PERIOD_DAYS = 91
PRIOR_DAYS = 0.5

_MOST_TURNS, _SETTLED = 12, 0.02


def compute_relative_sizes(
    history: DataFrame,
    keys: Sequence[str],
    origin: date,
    period_days: int = PERIOD_DAYS,
    prior_days: float = PRIOR_DAYS,
) -> DataFrame:
    """Return rows before ``origin`` with a non-null ``y``, adding the series' relative ``size`` (2 is twice average).

    A series is compared with the others only on its observed days, so seasonality does not inflate the size of one
    that opened in summer. Sizes and daily levels are estimated alternately for up to 12 iterations, until no level
    changes by more than 2%. This keeps the days when a large series is closed from inflating the other sizes.

    Series grow and shrink, so sizes are estimated per period, counting back from the origin. Each estimate is smoothed
    with a prior worth ``prior_days`` of average sales, which stabilizes new series and keeps sizes positive.

    Every step aggregates by day or by series and period, so this scales to any number of series per day.
    """
    if period_days < 1 or prior_days <= 0:
        raise ValueError("The period and the prior must be positive")
    age_days = f"datediff({literal(origin)}, ds) - 1"
    period_keys = [*keys, "_period"]
    train_df = with_columns(
        history.where(f"{age_days} >= 0 AND y IS NOT NULL"),
        _period=f"({age_days}) div {period_days}",
    ).drop("size")
    ratio = f"greatest(coalesce(try_divide({exact_mean('y')}, {exact_mean('_level')}), 1), 0)"
    smoothed_ratio = f"(count(*) * {ratio} + {literal(prior_days)}) / (count(*) + {literal(prior_days)})"
    sizes_df = with_columns(train_df, size="1D")
    prev_levels_df = None
    for _ in range(_MOST_TURNS):
        levels_df = materialize(
            aggregate(
                sizes_df, ["ds"], _level=f"{exact_mean('y')} / {exact_mean('size')}"
            )
        )
        sizes_df = train_df.join(
            aggregate(
                train_df.join(broadcast_if_small(levels_df), "ds"),
                period_keys,
                size=smoothed_ratio,
            ),
            period_keys,
        )
        if (
            prev_levels_df
            and levels_df.join(prev_levels_df, "ds")
            .where(f"abs(_level - _before) > {_SETTLED} * abs(_before)")
            .isEmpty()
        ):
            break
        prev_levels_df = levels_df.withColumnRenamed("_level", "_before")
    return sizes_df.drop("_period")


def get_latest_sizes(sizes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``(*keys, size)`` for each series' latest period in the output of ``compute_relative_sizes``."""
    return aggregate(sizes_df, keys, size="max_by(size, ds)")
