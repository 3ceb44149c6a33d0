"""Evaluate planners' manual revenue estimates, submitted as one 16-day sheet per shop, planner and origin."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.dates import lead_day
from tillcast.functions.sql import with_columns
from tillcast.operators.calibration import calibrate_intervals
from tillcast.operators.cleaning import conform_columns, drop_duplicate_rows
from tillcast.operators.joins import attach_actuals
from tillcast.operators.metrics import (
    compute_accuracy,
    compute_accuracy_by_horizon,
    compare_sources,
    with_running_errors,
    smoothed_horizon_metrics,
)
from tillcast.plans.revenue import load_inlier_days
from tillcast.session import materialize
from tillcast.settings import SHOP_KEYS
from tillcast.sources.tables import load_table

_PLANNER_KEYS = (*SHOP_KEYS, "planner")
_SHEET_KEYS = (*_PLANNER_KEYS, "origin")
_ESTIMATE_TO_FORECAST_COLUMNS = {
    "estimate_low": "yhat_lower",
    "estimate": "yhat",
    "estimate_high": "yhat_upper",
}


def estimate_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each estimate with its actual revenue, errors and running mean errors within the sheet."""
    return with_running_errors(
        _load_estimates_with_actuals(spark, data_dir), _SHEET_KEYS
    ).selectExpr(
        *_SHEET_KEYS,
        "ds",
        "lead_day",
        "yhat AS estimate",
        "y_true",
        "error",
        "abs_error",
        "pct_error",
        "running_mae",
        "running_mape_pct",
    )


def estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics and interval coverage per shop and planner, across all sheets."""
    return compute_accuracy(
        _load_estimates_with_actuals(spark, data_dir), _PLANNER_KEYS
    ).drop("mape_pct")


def accuracy_at_horizons(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = (7, 10, 14, 16)
) -> DataFrame:
    """Compute each sheet's mean absolute error over its first N calendar days, for each N in ``horizons``."""
    scores_df = compute_accuracy_by_horizon(
        _load_estimates_with_actuals(spark, data_dir), _SHEET_KEYS, horizons
    )
    return scores_df.select(*_SHEET_KEYS, "horizon", "n_scored", "mae")


def horizon_metrics(
    spark: SparkSession, data_dir: str, share: float = 0.1
) -> DataFrame:
    """Compute each planner's error metrics by lead day, using a rolling window of ``share`` of their scored days."""
    estimates_df = _load_estimates_with_actuals(spark, data_dir).withColumnRenamed(
        "lead_day", "horizon"
    )
    return smoothed_horizon_metrics(estimates_df, _PLANNER_KEYS, share)


def compare_planners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shop's planners by mean error per sheet and flag the best one."""
    return compare_sources(
        compute_accuracy(_load_estimates_with_actuals(spark, data_dir), _SHEET_KEYS),
        SHOP_KEYS,
        "planner",
        digits=6,
    )


def calibrated_planner_intervals(
    spark: SparkSession, data_dir: str, coverage: float = 0.8
) -> DataFrame:
    """Calibrate an interval for each estimate from all shops' past errors for the same planner role and lead day.

    Only days before the sheet's origin are used, and the interval is null if there are too few. ``covered`` and
    ``covered_by_own`` indicate whether the actual falls within the calibrated interval and the planner's own interval,
    respectively. Only the distinct origin dates are collected to the driver.
    """
    passthrough_columns = (*_SHEET_KEYS, "ds", "lead_day", "y_true")
    covered_by_own_expr = "if(yhat_lower + yhat_upper IS NULL, NULL, y_true BETWEEN yhat_lower AND yhat_upper) AS covered_by_own"
    scored_df = materialize(
        _load_estimates_with_actuals(spark, data_dir).selectExpr(
            *passthrough_columns, "yhat", covered_by_own_expr
        )
    )
    origins = scored_df.selectExpr("collect_set(origin)").first()[0]
    return calibrate_intervals(
        scored_df, ["planner", "lead_day"], origins, coverage
    ).selectExpr(
        *passthrough_columns,
        "yhat AS estimate",
        "n_errors",
        "yhat_lower AS calibrated_low",
        "yhat_upper AS calibrated_high",
        "covered",
        "covered_by_own",
    )


def _load_estimates_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated estimates with forecast column names and join actuals (null for closed days and outliers)."""
    estimates_df = conform_columns(
        drop_duplicate_rows(load_table(spark, data_dir, "planner_estimates")),
        rename=_ESTIMATE_TO_FORECAST_COLUMNS,
    )
    return attach_actuals(
        with_columns(estimates_df, lead_day=lead_day("origin", "ds")),
        load_inlier_days(spark, data_dir),
        SHOP_KEYS,
    )
