"""Training and prediction inputs: forecast origins, cross-validation folds, and future frames.

A future frame is point-in-time correct as of its origin: it holds only forecast weather, calendar features, and the
last published indicators. Missing forecasts are never filled with observed weather.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tillcast.functions.dates import at_day_offset
from tillcast.functions.sql import aggregate, literal, is_in
from tillcast.operators.cleaning import drop_duplicate_rows, fill_missing
from tillcast.operators.joins import join_asof
from tillcast.operators.revenue import revenue_by_hour
from tillcast.operators.series import slice_series
from tillcast.operators.splits import (
    LONG_FOLDS,
    SHORT_FOLDS,
    validate_origins,
    expand_future_days,
    expand_future_hours,
    rolling_folds,
    select_vintage,
    split_at_origins,
    filter_valid_origins,
)
from tillcast.operators.weather import (
    normalize_hourly_forecasts,
    aggregate_daily_vintages,
)
from tillcast.plans import covariates
from tillcast.plans.features import (
    CALENDAR_FEATURES,
    join_features,
    join_shop_locations,
)
from tillcast.plans.revenue import load_inlier_days
from tillcast.settings import (
    BACKTEST_ORIGINS,
    DAILY_FEATURES,
    DAILY_WEATHER,
    DISTRICT_KEYS,
    HORIZON_DAYS,
    HOURLY_WEATHER,
    LOCATION,
    MORNING_ISSUE_HOUR,
    SHOP_KEYS,
    SUMMER_ORIGIN,
)
from tillcast.sources.tables import load_table

# Indicators whose last published value is forward-filled over the horizon, mapped to (loader, join keys).
_ASOF_FEATURE_SOURCES = {
    "inflation_rate": (covariates.inflation_readings, ()),
    "consumption_climate": (covariates.climate_readings, ()),
    "unemp_district": (covariates.unemployment_readings, DISTRICT_KEYS),
}


def forecast_origins(
    spark: SparkSession, data_dir: str, origins: Sequence[date] = BACKTEST_ORIGINS
) -> DataFrame:
    """Return the validation status, train and test sizes, and trend capacity for each shop and origin."""
    return validate_origins(load_inlier_days(spark, data_dir), SHOP_KEYS, origins)


def split_edges(
    spark: SparkSession,
    data_dir: str,
    origin: date = SUMMER_ORIGIN,
    rows: int = HORIZON_DAYS,
) -> DataFrame:
    """Return each shop's last training rows and first test rows around the origin, for inspecting a split manually."""
    split_df = split_at_origins(load_inlier_days(spark, data_dir), [origin])
    boundary_df = slice_series(
        split_df, [*SHOP_KEYS, "side"], rows, from_end="side = 'train'"
    )
    return boundary_df.selectExpr(*SHOP_KEYS, "ds", "side", "row_no", "y")


def rolling_cutoffs(
    spark: SparkSession, data_dir: str, before: date = SUMMER_ORIGIN
) -> DataFrame:
    """Return each shop's cross-validation folds for the short and long schemes, using days earlier than ``before``."""
    history_df = load_inlier_days(spark, data_dir).where(f"ds < {literal(before)}")
    return rolling_folds(history_df, SHOP_KEYS, SHORT_FOLDS, LONG_FOLDS)


def daily_future_frame(
    spark: SparkSession, data_dir: str, origins: Sequence[date] = BACKTEST_ORIGINS
) -> DataFrame:
    """Return the 16 days to predict for each shop and valid origin, with all daily features as of that origin."""
    splits_df = filter_valid_origins(
        forecast_origins(spark, data_dir, origins)
    ).selectExpr(*SHOP_KEYS, "origin", "cap")
    future_df = build_daily_future_frame(splits_df, data_dir, DAILY_FEATURES, origins)
    return future_df.selectExpr(
        *SHOP_KEYS, "origin", "ds", "lead_day", "cap", *DAILY_FEATURES
    )


def hourly_future_frame(
    spark: SparkSession, data_dir: str, days: Sequence[date] = BACKTEST_ORIGINS
) -> DataFrame:
    """Return the opening hours of each shop that traded on a target day, with the prior morning's weather forecast."""
    lines_df = load_table(spark, data_dir, "till_lines").where(
        is_in("order_date", days)
    )
    splits_df = drop_duplicate_rows(
        revenue_by_hour(lines_df, SHOP_KEYS), [*SHOP_KEYS, "date(ds) AS origin"]
    )
    return build_hourly_future_frame(splits_df, data_dir, days).drop("origin")


def build_daily_future_frame(
    splits_df: DataFrame,
    data_dir: str,
    features: Sequence[str],
    origins: Sequence[date],
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Expand rows with ``shop_id`` and ``origin`` into the days to predict, with the requested ``DAILY_FEATURES``.

    ``origins`` lists the origin dates in ``splits_df``, so that other vintages in the forecast archive are skipped.
    """
    spark = splits_df.sparkSession
    future_df = splits_df
    if set(features) & {*DAILY_WEATHER, "unemp_district"}:
        future_df = join_shop_locations(future_df, data_dir)
    for name in (name for name in features if name in _ASOF_FEATURE_SOURCES):
        loader, keys = _ASOF_FEATURE_SOURCES[name]
        readings_df = (
            loader(spark, data_dir)
            .selectExpr(*keys, "ds", name)
            .where(f"{name} IS NOT NULL")
        )
        if keys:
            future_df = join_asof(
                future_df, readings_df, keys, on="date_sub(origin, 1)", extend=True
            )
        else:
            # A chain-wide series reduces to at most one row per origin, so the lookup is small enough to broadcast.
            prior_readings_df = split_at_origins(readings_df, origins).where(
                "side = 'train'"
            )
            latest_df = aggregate(
                prior_readings_df, ["origin"], **{name: f"max_by({name}, ds)"}
            )
            future_df = future_df.join(broadcast(latest_df), "origin", "left")
        future_df = fill_missing(future_df, [name])
    calendar_features = [name for name in features if name in CALENDAR_FEATURES]
    future_df = join_features(
        expand_future_days(future_df, horizon), data_dir, calendar_features
    )
    if set(features) & set(DAILY_WEATHER):
        vintages_df = aggregate_daily_vintages(
            _load_forecasts_issued_on(spark, data_dir, origins)
        )
        future_df = select_vintage(
            future_df, vintages_df, LOCATION, "issue_date", "origin"
        )
    return future_df.selectExpr(*splits_df.columns, "ds", "lead_day", *features)


def build_hourly_future_frame(
    splits_df: DataFrame,
    data_dir: str,
    days: Sequence[date],
    issue_hour: int = MORNING_ISSUE_HOUR,
) -> DataFrame:
    """Expand rows with ``shop_id`` and ``origin`` (one of ``days``) into the opening hours to predict.

    Weather features come from the forecast issued at ``issue_hour`` on the previous day.
    """
    forecasts_df = _load_forecasts_issued_on(
        splits_df.sparkSession, data_dir, [day - timedelta(days=1) for day in days]
    )
    issued_at_expr = at_day_offset("origin", days=-1, hour=issue_hour)
    hours_df = expand_future_hours(join_shop_locations(splits_df, data_dir))
    future_df = select_vintage(
        hours_df,
        drop_duplicate_rows(normalize_hourly_forecasts(forecasts_df)),
        LOCATION,
        "issued_at",
        issued_at_expr,
    )
    return future_df.selectExpr(*splits_df.columns, "ds", "issued_at", *HOURLY_WEATHER)


def _load_forecasts_issued_on(
    spark: SparkSession, data_dir: str, days: Sequence[date]
) -> DataFrame:
    """Load weather forecasts issued on ``days``. A range filter on the raw string allows Parquet predicate pushdown."""
    forecasts_df = load_table(spark, data_dir, "weather_forecasts")
    if not days:
        return forecasts_df.where("false")
    in_range = f"forecast_dt_iso >= '{min(days)}' AND forecast_dt_iso < '{max(days) + timedelta(days=1)}'"
    return forecasts_df.where(
        f"{in_range} AND {is_in('left(forecast_dt_iso, 10)', map(str, days))}"
    )
