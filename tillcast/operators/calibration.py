"""Split-conformal prediction intervals (Lei et al., 2018), calibrated on the observed errors of past forecasts.

Given n observed errors, the k-th smallest, with k = ceil(coverage * (n + 1)), bounds a new error with probability at
least ``coverage``. This holds for any model, provided the error distribution does not change. The intervals therefore
capture uncertainty that a model's own intervals omit, such as weather forecast error.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame

from tillcast.functions.numeric import exact_mean
from tillcast.functions.sql import (
    CUMULATIVE_FRAME,
    aggregate,
    with_columns,
    literal,
    over,
)
from tillcast.operators.cleaning import drop_duplicate_rows, union_tables
from tillcast.operators.joins import broadcast_if_small
from tillcast.operators.ranking import add_running_total
from tillcast.session import materialize

# Errors are first counted in log-scale buckets, each about 3% wider than the previous one.
_ERROR_BUCKET = "floor(32 * ln(_error + 1e-9))"


def calibrate_intervals(
    forecasts: DataFrame,
    by: Sequence[str],
    origins: Sequence[date],
    coverage: float = 0.8,
    scale: str = "1",
    memory_days: int | None = None,
) -> DataFrame:
    """Add ``conformal_margins``, the bounds ``yhat_lower`` and ``yhat_upper``, and a ``covered`` flag for ``y_true``.

    Errors are normalized by the positive expression ``scale``, such as ``yhat``, and each row's ``margin`` is converted
    back to the original units. ``forecasts`` is read several times, so materialize it if it is expensive to compute.
    """
    margins = broadcast_if_small(
        materialize(
            conformal_margins(forecasts, by, origins, coverage, scale, memory_days)
        )
    )
    return with_columns(
        forecasts.join(margins, [*by, "origin"], "left"),
        n_errors="coalesce(n_errors, 0)",
        margin=f"margin * ({scale})",
        yhat_lower=f"yhat - margin * ({scale})",
        yhat_upper=f"yhat + margin * ({scale})",
        covered=f"{_error(scale)} <= margin",
    )


def conformal_margins(
    forecasts: DataFrame,
    by: Sequence[str],
    origins: Sequence[date],
    coverage: float = 0.8,
    scale: str = "1",
    memory_days: int | None = None,
) -> DataFrame:
    """Compute ``(*by, origin, n_errors, margin)`` from each group's absolute errors on days before the origin.

    The margin is the exact k-th smallest error, or null if there are too few errors. To support groups of any size,
    errors are neither fully sorted nor replicated per origin: a histogram locates the bucket containing each margin,
    and only the errors in that bucket are ranked.

    ``memory_days`` limits the errors to a lookback window before the origin, so that margins adapt to drift.
    """
    if memory_days is not None and memory_days < 1:
        raise ValueError("Errors must be remembered for at least one day")
    if not 0 < coverage < 1:
        raise ValueError("The coverage must lie between 0 and 1")
    group_keys = [*by, "origin"]
    scored = forecasts.selectExpr(*by, "date(ds) AS ds", f"{_error(scale)} AS _error")
    errors = with_columns(
        scored.where("ds IS NOT NULL AND _error IS NOT NULL"), _band=_ERROR_BUCKET
    )
    bucket_counts = _count_errors_by_bucket(errors, by, origins, memory_days)
    margin_buckets = materialize(
        _find_margin_buckets(bucket_counts, group_keys, Fraction(str(coverage)))
    )
    candidates = errors.join(broadcast_if_small(margin_buckets), [*by, "_band"]).where(
        "ds < origin"
    )
    if memory_days:
        candidates = candidates.where(f"datediff(origin, ds) <= {memory_days}")
    error_counts = aggregate(
        candidates, [*group_keys, "_rank", "_error"], _copies="count(*)"
    )
    ranked = add_running_total(error_counts, group_keys, "_error", "_copies", "_up_to")
    margins = aggregate(
        ranked.where("_up_to >= _rank"), group_keys, margin="min(_error)"
    )
    return margin_buckets.join(margins, group_keys, "left").selectExpr(
        *group_keys, "n_errors", "margin"
    )


def compute_period_means(
    forecasts: DataFrame, keys: Sequence[str], horizons: Sequence[int]
) -> DataFrame:
    """Average each forecast over its first ``horizon`` days, for use with ``calibrate_intervals``.

    ``yhat`` is the mean of the ``n_predicted`` predictions, so it is known at the origin. ``y_true`` is the mean of the
    ``n_actuals`` actuals. ``ds`` is the period's last day, so its error is used only after the period has ended.
    """
    periods = with_columns(
        forecasts, horizon=f"explode({literal(sorted(set(horizons)))})"
    )
    means = aggregate(
        periods.where("datediff(ds, origin) BETWEEN 0 AND horizon - 1"),
        [*keys, "origin", "horizon"],
        n_predicted="count(yhat)",
        yhat=exact_mean("yhat"),
        n_actuals="count(y_true)",
        y_true=exact_mean("y_true"),
    )
    return with_columns(means, ds="date_add(origin, horizon - 1)")


def score_intervals(
    intervals: DataFrame, by: Sequence[str], coverage: float = 0.8
) -> DataFrame:
    """Score each group's intervals on the ``n_rows`` rows with non-null ``yhat_lower``, ``yhat_upper`` and ``y_true``.

    Returns the fractions of actuals inside, below and above the interval, and the mean width. Since widening alone
    improves coverage, the ``interval_score`` of Gneiting and Raftery (2007) balances the two: the width, plus the
    distance outside the interval times 2 / (1 - ``coverage``). Lower is better. Groups without complete rows are kept
    with null metrics.
    """
    if not 0 < coverage < 1:
        raise ValueError("The coverage must lie between 0 and 1")
    width = "yhat_upper - yhat_lower"
    miss_distance = "greatest(yhat_lower - y_true, y_true - yhat_upper, 0)"
    columns = ("yhat_lower", "yhat_upper", "y_true")
    return aggregate(
        with_columns(
            intervals,
            **{
                name: f"if(({' + '.join(columns)}) IS NULL, NULL, {name})"
                for name in columns
            },
        ),
        by,
        n_rows="count(y_true)",
        share_inside="avg(int(y_true BETWEEN yhat_lower AND yhat_upper))",
        share_below="avg(int(y_true < yhat_lower))",
        share_above="avg(int(y_true > yhat_upper))",
        mean_width=exact_mean(width),
        interval_score=exact_mean(
            f"{width} + {literal(2 / (1 - coverage))} * {miss_distance}"
        ),
    )


def _error(scale: str) -> str:
    return f"nanvl(try_divide(abs(yhat - y_true), {scale}), NULL)"


def _count_errors_by_bucket(
    errors: DataFrame,
    by: Sequence[str],
    origins: Sequence[date],
    memory_days: int | None,
) -> DataFrame:
    """Count the errors per bucket available at each origin as ``_known``. The result does not grow with the series."""
    bucket_keys = [*by, "_band"]
    counts = aggregate(errors, [*bucket_keys, "ds"], _n="count(*)")
    origin_rows = with_columns(
        drop_duplicate_rows(counts, bucket_keys),
        ds=f"explode({literal(sorted(set(origins)))})",
    )
    if memory_days:
        counts = counts.unionByName(
            with_columns(counts, ds=f"date_add(ds, {memory_days})", _n="-_n")
        )
    running_total = f"coalesce(sum(_n) {over(bucket_keys, 'ds, _n NULLS FIRST', CUMULATIVE_FRAME)}, 0)"
    cumulative_counts = with_columns(
        union_tables([counts, origin_rows]), _known=running_total
    )
    return cumulative_counts.where("_n IS NULL").selectExpr(
        *bucket_keys, "ds AS origin", "_known"
    )


def _find_margin_buckets(
    counts: DataFrame, keys: Sequence[str], coverage: Fraction
) -> DataFrame:
    """Return each group's ``n_errors`` and, if it has a margin, its bucket ``_band`` and its ``_rank`` within it."""
    totals = with_columns(
        counts,
        n_errors=f"sum(_known) {over(keys)}",
        _up_to=f"sum(_known) {over(keys, '_band')}",
    )
    k = f"(({coverage.numerator} * (n_errors + 1) - 1) div {coverage.denominator} + 1)"
    filter_clause = f"FILTER (WHERE _up_to >= {k})"
    rank = f"min_by({k} - _up_to + _known, _band) {filter_clause}"
    return aggregate(
        totals, [*keys, "n_errors"], _rank=rank, _band=f"min(_band) {filter_clause}"
    )
