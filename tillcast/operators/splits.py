"""Time-based train/test splits: forecast origins, rolling cross-validation folds and future timestamps to predict.

An origin is the first day to forecast. Training rows fall before it, and test rows on or after it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillcast.functions.dates import at_day_offset
from tillcast.functions.numeric import sum_or_zero
from tillcast.functions.sql import aggregate, with_columns, literal, over
from tillcast.settings import CAPACITY_FACTOR, FORECAST_HOURS

MIN_TRAINING_ROWS = 2


@dataclass(frozen=True)
class FoldScheme:
    """Rolling cross-validation settings: the initial training window, the step between cutoffs and the test horizon."""

    name: str
    initial_days: int
    period_days: int
    horizon_days: int


SHORT_FOLDS = FoldScheme("short", 60, 7, 7)
LONG_FOLDS = FoldScheme("long", 720, 16, 16)


def split_at_origins(
    df: DataFrame, origins: Sequence[date], include_origin: bool = False
) -> DataFrame:
    """Replicate each row per ``origin`` and label it ``train`` or ``test`` in ``side``.

    ``include_origin`` assigns the origin date itself to the training set.
    """
    exploded_df = with_columns(df, origin=f"explode({literal(sorted(set(origins)))})")
    return with_columns(
        exploded_df,
        side=f"if(date(ds) {'<=' if include_origin else '<'} origin, 'train', 'test')",
    )


def validate_origins(
    df: DataFrame,
    keys: Sequence[str],
    origins: Sequence[date],
    require_open: bool = True,
) -> DataFrame:
    """Return ``status``, train and test row counts, ``last_train_ds`` and the trend ``cap`` per series and origin.

    The status is ``closed`` if there is no row on the origin date, ``short`` if there are too few training rows, and
    ``ok`` otherwise. ``require_open=False`` skips the first check, to allow forecasting future dates. Rows with a null
    ``ds`` count toward neither split, but their series is still validated.
    """
    n_train = sum_or_zero("_rows", where="side = 'train'")
    return aggregate(
        split_at_origins(_aggregate_between_origins(df, keys, origins), origins),
        [*keys, "origin"],
        status=f"""
            CASE WHEN {require_open} AND NOT bool_or(date(ds) <=> origin) THEN 'closed'
                 WHEN {n_train} < {MIN_TRAINING_ROWS} THEN 'short'
                 ELSE 'ok' END""",
        n_train=n_train,
        n_test=sum_or_zero("_rows", where="side = 'test'"),
        last_train_ds="max(_last) FILTER (WHERE side = 'train')",
        cap=f"{literal(CAPACITY_FACTOR)} * max(_peak) FILTER (WHERE side = 'train')",
    )


def filter_valid_origins(validated_df: DataFrame) -> DataFrame:
    """Return the rows from ``validate_origins`` that can be forecast."""
    return validated_df.where("status = 'ok'").drop("status")


def filter_rejected_origins(validated_df: DataFrame) -> DataFrame:
    """Return the rows from ``validate_origins`` that cannot be forecast, with the reason in ``status``."""
    return validated_df.where("status != 'ok'")


def assign_test_folds(
    daily_df: DataFrame, keys: Sequence[str], *schemes: FoldScheme
) -> DataFrame:
    """Replicate each row per fold whose test set contains it, adding ``scheme``, ``cutoff`` and ``n_train``.

    The latest cutoff is one horizon before the end of the series. Earlier cutoffs step back by the period while the
    initial training window still fits. A fold trains on data up to and including its cutoff and tests on the
    following horizon.

    Fold indices are computed from each row's distance to the end of the series, which avoids a range join.
    """
    offsets_df = with_columns(
        daily_df,
        _age=f"datediff(max(ds) {over(keys)}, ds)",
        _span=f"datediff(max(ds) {over(keys)}, min(ds) {over(keys)})",
        _before=f"bigint(row_number() {over(keys, 'ds')}) - 1",
    )
    scheme_structs = ", ".join(
        f"struct({', '.join(map(literal, astuple(scheme)))})" for scheme in schemes
    )
    min_fold = "greatest(floor((_age - _horizon) / _period) + 1, 0)"
    max_fold = "floor(least(_age, _span - _horizon - _initial) / _period)"
    return (
        offsets_df.selectExpr(
            "*",
            f"inline(array({scheme_structs})) AS (scheme, _initial, _period, _horizon)",
        )
        .selectExpr(
            "*",
            f"explode(if({min_fold} <= {max_fold}, sequence({min_fold}, {max_fold}), NULL)) AS _fold",
        )
        .selectExpr(
            "*", "date_add(ds, int(_age - _horizon - _period * _fold)) AS cutoff"
        )
        .selectExpr(
            *daily_df.columns,
            "scheme",
            "cutoff",
            f"min(_before) {over([*keys, 'scheme', 'cutoff'])} AS n_train",
        )
        .where(f"n_train >= {MIN_TRAINING_ROWS}")
    )


def rolling_folds(
    daily_df: DataFrame, keys: Sequence[str], *schemes: FoldScheme
) -> DataFrame:
    """Return ``(*keys, scheme, cutoff, n_train, n_test)`` for each fold from ``assign_test_folds``."""
    return aggregate(
        assign_test_folds(daily_df, keys, *schemes),
        [*keys, "scheme", "cutoff", "n_train"],
        n_test="count(*)",
    )


def expand_future_days(origins_df: DataFrame, periods: int) -> DataFrame:
    """Expand each row into ``periods`` consecutive dates ``ds`` starting at its ``origin``, numbered in ``lead_day``."""
    return with_columns(
        with_columns(origins_df, lead_day=f"explode(sequence(1, {periods}, 1))"),
        ds="date_add(origin, lead_day - 1)",
    )


def expand_future_hours(
    origins_df: DataFrame, hour_range: tuple[int, int] = FORECAST_HOURS
) -> DataFrame:
    """Expand each row into hourly timestamps ``ds`` on its ``origin`` date, over the inclusive ``hour_range``."""
    hours_array = literal(range(hour_range[0], hour_range[1] + 1))
    return with_columns(
        origins_df,
        ds=f"explode(transform({hours_array}, hour -> {at_day_offset('origin', hour='hour')}))",
    )


def select_vintage(
    df: DataFrame,
    vintages_df: DataFrame,
    keys: Sequence[str],
    issue_col: str,
    issue_expr: str,
) -> DataFrame:
    """Left-join the forecast vintage issued at ``issue_expr`` for each row's ``ds``, with no fallback to other vintages."""
    return with_columns(df, **{issue_col: issue_expr}).join(
        vintages_df, [*keys, issue_col, "ds"], "left"
    )


def _aggregate_between_origins(
    df: DataFrame, keys: Sequence[str], origins: Sequence[date]
) -> DataFrame:
    """Pre-aggregate the rows between consecutive origins, so that only the aggregates are replicated per origin."""
    if len(origins) == 1:
        return df.selectExpr(
            *keys, "ds", "ds AS _last", "y AS _peak", "int(ds IS NOT NULL) AS _rows"
        )
    when_clauses = (
        f"WHEN date(ds) >= {literal(origin)} THEN {literal(origin)}"
        for origin in sorted(origins, reverse=True)
    )
    interval_expr = f"CASE {' '.join(when_clauses)} END AS _stretch"
    return aggregate(
        df,
        [*keys, interval_expr],
        ds="min(ds)",
        _last="max(ds)",
        _peak="max(y)",
        _rows="count(ds)",
    )
