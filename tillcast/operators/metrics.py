"""Forecast accuracy metrics.

Input rows contain the prediction ``yhat`` and the actual ``y_true``, and are scored when both are non-null. Some
operators also use the prediction interval ``yhat_lower`` to ``yhat_upper``. ``mape`` is a fraction and ``mape_pct`` a
percentage; both exclude rows whose actual is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillcast.functions.numeric import error_columns
from tillcast.functions.sql import (
    CUMULATIVE_FRAME,
    aggregate,
    with_columns,
    literal,
    over,
    quoted,
)
from tillcast.operators.ranking import flag_best

_COVERED = "if(y_true BETWEEN yhat_lower AND yhat_upper, 1D, 0D)"


def with_errors(df: DataFrame) -> DataFrame:
    """Add ``error``, ``abs_error``, ``pct_error`` and ``abs_pct_error``."""
    return with_columns(df, **error_columns("yhat", "y_true"))


def with_running_errors(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add error columns, plus ``running_mae`` and ``running_mape_pct`` over each forecast's scored rows up to ``ds``."""
    window = over(keys, "ds", CUMULATIVE_FRAME)
    return with_columns(
        with_errors(df),
        running_mae=f"avg(abs_error) {window}",
        running_mape_pct=f"avg(abs_pct_error) {window}",
    )


def compute_accuracy(
    df: DataFrame, group_cols: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Compute ``n_rows``, ``n_scored``, ``mae``, ``rmse``, ``mape``, ``mape_pct`` and any ``extra_aggs`` per group.

    If prediction intervals are present, also compute ``coverage``: the fraction of actuals within the interval, among
    scored rows with both bounds.
    """
    if "yhat_lower" in df.columns:
        extra_aggs = {
            "coverage": f"avg({_COVERED}) FILTER (WHERE error + yhat_lower + yhat_upper IS NOT NULL)",
            **extra_aggs,
        }
    return aggregate(
        with_errors(df),
        group_cols,
        n_rows="count(*)",
        n_scored="count(error)",
        mae="avg(abs_error)",
        rmse="sqrt(avg(error * error))",
        mape="avg(abs_pct_error) / 100",
        mape_pct="avg(abs_pct_error)",
        **extra_aggs,
    )


def compute_accuracy_by_horizon(
    df: DataFrame, group_cols: Sequence[str], horizons: Sequence[int]
) -> DataFrame:
    """Run ``compute_accuracy`` per group and ``horizon``, scoring rows with ``lead_day`` from 1 to that horizon."""
    exploded_df = with_columns(df, horizon=f"explode({literal(horizons)})")
    return compute_accuracy(
        with_columns(
            exploded_df, yhat="if(lead_day BETWEEN 1 AND horizon, yhat, NULL)"
        ),
        [*group_cols, "horizon"],
    )


def compare_sources(
    accuracy_df: DataFrame,
    keys: Sequence[str],
    source_col: str,
    digits: int | None = None,
) -> DataFrame:
    """Average per-origin ``compute_accuracy`` results by forecast source and flag each series' lowest ``mae``.

    Origins are weighted equally, regardless of how many days were scored. If ``digits`` is set, errors are rounded to
    that many decimal places for ranking.
    """
    means_df = aggregate(
        accuracy_df,
        [*keys, source_col],
        n_origins="count(mae)",
        mae="avg(mae)",
        mape_pct="avg(mape_pct)",
    )
    return flag_best(
        means_df, keys, "mae" if digits is None else f"round(mae, {digits})", source_col
    )


def smoothed_horizon_metrics(
    df: DataFrame, keys: Sequence[str], share: float = 0.1
) -> DataFrame:
    """Compute seven rolling-window error metrics per series and ``horizon``.

    ``share`` is the window size as a fraction of the series' scored rows. With rows sorted by horizon, each window
    ends at its horizon's last row and extends back into shorter horizons. A partially included horizon is weighted
    proportionally, but counts in full for the median. Horizons with too few rows to fill a window are omitted, so
    ``share=1`` yields one overall row. A missing prediction interval counts as not covered.

    Rows are pre-aggregated by horizon. Only these aggregates are replicated to the few windows they overlap, where
    they are weighted.
    """
    metric_exprs = {
        "mse": "error * error",
        "mae": "abs_error",
        "mape": "abs_pct_error / 100",
        "smape": "try_divide(2 * abs_error, abs(y_true) + abs(yhat))",
        "coverage": _COVERED,
    }
    by_horizon_df = aggregate(
        with_errors(df).where("error IS NOT NULL"),
        [*keys, "horizon"],
        _rows="count(*)",
        _fractions=f"collect_list({metric_exprs['mape']})",
        **{f"_sum_{name}": f"sum({expr})" for name, expr in metric_exprs.items()},
        **{f"_count_{name}": f"count({expr})" for name, expr in metric_exprs.items()},
    )
    cumulative_df = with_columns(
        by_horizon_df,
        _size=f"greatest(bigint(sum(_rows) {over(keys)} * {share}BD), 1)",
        _end=f"sum(_rows) {over(keys, 'horizon')}",
    )
    windows_df = with_columns(
        cumulative_df,
        _windows=f"collect_set(struct(horizon, _end AS ends_at)) {over(keys)}",
    )
    overlapping_windows = "filter(_windows, w -> w.ends_at >= greatest(_end, _size) AND w.ends_at - _size < _end)"
    exploded_df = with_columns(windows_df, _window=f"explode({overlapping_windows})")

    def weighted_mean(name: str) -> str:
        return f"try_divide(sum(_weight * _sum_{name}), sum(_weight * _count_{name}))"

    smoothed_df = aggregate(
        with_columns(
            exploded_df, _weight="least(_rows, _end - _window.ends_at + _size) / _rows"
        ),
        [*keys, "_window.horizon AS horizon"],
        mse=weighted_mean("mse"),
        rmse=f"sqrt({weighted_mean('mse')})",
        mae=weighted_mean("mae"),
        mape=weighted_mean("mape"),
        mdape="sort_array(flatten(collect_list(_fractions)))",
        smape=weighted_mean("smape"),
        coverage=weighted_mean("coverage"),
    )
    lower, upper = (
        f"double(get(mdape, int((size(mdape) - {offset}) div 2)))" for offset in (1, 0)
    )
    return with_columns(smoothed_df, mdape=f"({lower} + {upper}) / 2").selectExpr(
        *map(quoted, smoothed_df.columns)
    )


def mean_over_horizons(metrics_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``smoothed_horizon_metrics`` output into ``n_horizons``, ``mean_mae`` and ``mean_mape``.

    Horizons are weighted equally.
    """
    return aggregate(
        metrics_df,
        keys,
        n_horizons="int(count(*))",
        mean_mae="avg(mae)",
        mean_mape="avg(mape)",
    )
