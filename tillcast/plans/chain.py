"""Chain-wide forecasts: mean revenue, a pooled tree model for all shops, and intervals calibrated across shops."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.numeric import clip_lower, exact_mean
from tillcast.functions.sql import aggregate, with_columns, literal, over
from tillcast.models.fitting import fit_models
from tillcast.models.kernels.boosting import BoostedTrees
from tillcast.models.pooled import fit_pooled_trees
from tillcast.models.rivals import TREES
from tillcast.models.scoring import predict, predict_intervals
from tillcast.models.spec import MAIN, ModelSpec
from tillcast.operators.calibration import (
    calibrate_intervals,
    score_intervals,
    compute_period_means,
)
from tillcast.operators.cleaning import union_tables
from tillcast.operators.joins import attach_actuals
from tillcast.operators.metrics import with_errors
from tillcast.operators.ranking import flag_best
from tillcast.operators.sizes import get_latest_sizes, compute_relative_sizes
from tillcast.operators.splits import (
    MIN_TRAINING_ROWS,
    validate_origins,
    expand_future_days,
    filter_valid_origins,
)
from tillcast.plans.forecasts import DailyForecastInputs
from tillcast.plans.frames import build_daily_future_frame
from tillcast.session import materialize
from tillcast.settings import (
    BACKTEST_ORIGINS,
    DAILY_FEATURES,
    DAILY_FORECAST_FLOOR,
    HORIZON_DAYS,
    INTERVAL,
    SHOP_KEYS,
    SPLIT_KEYS,
    SUMMER_ORIGIN,
    DAYS_PER_WEEK,
)
from tillcast.sources.model_store import load_pooled_trees, save_pooled_trees
from tillcast.sources.tables import load_table

SIZE_NORMALIZED_TREES = BoostedTrees(
    n_trees=40, max_depth=5, learning_rate=0.2, min_leaf_rows=5
)
SEASON_DAYS = 13 * DAYS_PER_WEEK

_CALENDAR_FEATURES = {"day_of_week": "weekday(ds)", "day_of_year": "dayofyear(ds)"}
_ERROR_SCALES = {"calibrated": "1", "shop_scaled": "yhat"}


def chain_forecast(
    spark: SparkSession,
    data_dir: str,
    origin: date = SUMMER_ORIGIN,
    require_open: bool = True,
    spec: ModelSpec = MAIN,
) -> DataFrame:
    """Forecast 16 days of mean revenue per trading shop as a single series, with an 80% interval and errors.

    Historical revenue and regressors are averaged over the shops trading each day. Future regressors are averaged over
    the shops eligible for a forecast; ``require_open=False`` includes those closed on the origin date.
    No forecast is produced with fewer than two days of history.
    """
    inputs = DailyForecastInputs.prepare(
        spark, data_dir, spec.features, [origin], require_open
    )
    mean_exprs = {name: exact_mean(name) for name in spec.features}
    series_df = materialize(
        aggregate(inputs.history, ["ds"], y=exact_mean("y"), **mean_exprs)
    )
    split_df = filter_valid_origins(
        validate_origins(series_df, (), [origin], require_open=False)
    ).select("origin", "n_train", "cap")
    future_df = expand_future_days(split_df, HORIZON_DAYS).join(
        aggregate(inputs.future(), ["ds"], **mean_exprs), "ds", "left"
    )
    predictions_df = predict_intervals(
        fit_models(series_df, split_df, (), spec, max_origins=1),
        future_df,
        ["origin"],
        spec.features,
    )
    clipped_df = with_columns(
        predictions_df,
        **{name: clip_lower(name, DAILY_FORECAST_FLOOR) for name in INTERVAL},
    )
    scored_df = with_errors(attach_actuals(clipped_df, series_df, ()))
    return scored_df.selectExpr(
        "ds", "n_train", "cap", *spec.features, *INTERVAL, "y_true", "error"
    )


def pooled_tree_forecast(
    spark: SparkSession,
    data_dir: str,
    origin: date = SUMMER_ORIGIN,
    require_open: bool = True,
    learner: BoostedTrees = TREES,
    model_path: str | None = None,
) -> DataFrame:
    """Forecast 16 days for every open shop, even without history, using one tree model trained on all shops.

    The shop ID is not a feature, so identical features give identical forecasts. ``own_yhat`` and ``own_error`` come
    from a per-shop model trained on the shop's ``n_train`` days (at least two), and show how much history it needs to
    outperform the pooled model. If ``model_path`` is set, the pooled model is saved there for
    ``forecast_from_saved_pooled_model``.
    """
    inputs = DailyForecastInputs.prepare(
        spark, data_dir, DAILY_FEATURES, [origin], require_open
    )
    pooled_model = fit_pooled_trees(
        inputs.history.where(f"ds < {literal(origin)}"), DAILY_FEATURES, learner
    )
    if model_path:
        save_pooled_trees(spark, pooled_model, model_path)
    open_shops_df = inputs.assessed.where("status != 'closed'").selectExpr(
        *SPLIT_KEYS, "n_train"
    )
    per_shop_forecast_df = inputs.forecast_with(
        learner,
        build_daily_future_frame(open_shops_df, data_dir, DAILY_FEATURES, [origin]),
    )
    predictions_df = pooled_model.predict(
        with_columns(
            per_shop_forecast_df,
            own_yhat=f"if(n_train >= {MIN_TRAINING_ROWS}, yhat, NULL)",
        )
    )
    scored_df = with_columns(
        inputs.with_actuals(predictions_df),
        n_pooled=f"{pooled_model.n_train}L",
        own_error="own_yhat - y_true",
    )
    return scored_df.selectExpr(
        *SHOP_KEYS,
        "ds",
        "n_train",
        "n_pooled",
        "yhat",
        "own_yhat",
        "y_true",
        "error",
        "own_error",
    )


def forecast_from_saved_pooled_model(
    spark: SparkSession, data_dir: str, model_path: str, origin: date = SUMMER_ORIGIN
) -> DataFrame:
    """Forecast 16 days from a saved pooled model for all shops, including those not yet open. Reads no sales data."""
    pooled_model = load_pooled_trees(spark, model_path)
    shops_df = load_table(spark, data_dir, "shops").selectExpr(
        *SHOP_KEYS, f"{literal(origin)} AS origin"
    )
    return pooled_model.predict(
        build_daily_future_frame(shops_df, data_dir, pooled_model.features, [origin])
    ).select(*SHOP_KEYS, "ds", "yhat")


def size_normalized_pooled_forecast(
    spark: SparkSession,
    data_dir: str,
    origin: date = SUMMER_ORIGIN,
    require_open: bool = True,
    learner: BoostedTrees = SIZE_NORMALIZED_TREES,
) -> DataFrame:
    """Forecast 16 days per open shop by scaling the pooled average-shop prediction by the shop's latest ``size``.

    The model learns weather, weekday and seasonal effects from all shops' size-normalized revenue. A shop's own
    history is needed only to estimate its size, which defaults to the average when there is no history.
    """
    inputs = DailyForecastInputs.prepare(
        spark, data_dir, DAILY_FEATURES, [origin], require_open
    )
    sized_history_df = materialize(
        compute_relative_sizes(inputs.history, SHOP_KEYS, origin)
    )
    normalized_df = with_columns(sized_history_df, y="y / size", **_CALENDAR_FEATURES)
    pooled_model = fit_pooled_trees(
        normalized_df, [*DAILY_FEATURES, *_CALENDAR_FEATURES], learner
    )
    open_shops_df = inputs.assessed.where("status != 'closed'").join(
        get_latest_sizes(sized_history_df, SHOP_KEYS), list(SHOP_KEYS), "left"
    )
    splits_df = open_shops_df.selectExpr(
        *SPLIT_KEYS, "n_train", "coalesce(size, 1) AS size"
    )
    unscaled_forecast_df = pooled_model.predict(
        with_columns(
            build_daily_future_frame(splits_df, data_dir, DAILY_FEATURES, [origin]),
            **_CALENDAR_FEATURES,
        )
    )
    scored_df = inputs.with_actuals(
        with_columns(unscaled_forecast_df, yhat="size * yhat")
    )
    return scored_df.selectExpr(
        *SHOP_KEYS, "ds", "n_train", "size", "yhat", "y_true", "error"
    )


def calibrated_intervals(
    spark: SparkSession,
    data_dir: str,
    origins: Sequence[date] = BACKTEST_ORIGINS,
    coverage: float = 0.8,
    require_open: bool = True,
    spec: ModelSpec = MAIN,
) -> DataFrame:
    """Return ``daily_forecast`` for each origin, with intervals calibrated on all shops' past errors per lead day.

    Only errors from days before the origin are used, so the earliest origins have no interval. To serve a new forecast,
    append its origin to past ones. ``coverage`` holds chain-wide: it is higher for small shops, lower for large ones.
    """
    return _build_calibrated_forecast(
        DailyForecastInputs.prepare(
            spark, data_dir, spec.features, origins, require_open
        ),
        spec,
        coverage,
        "1",
    )


def shop_scaled_intervals(
    spark: SparkSession,
    data_dir: str,
    origins: Sequence[date] = BACKTEST_ORIGINS,
    coverage: float = 0.8,
    require_open: bool = True,
    spec: ModelSpec = MAIN,
) -> DataFrame:
    """Compute ``calibrated_intervals`` from relative errors, so margins scale with each shop's daily forecast.

    This makes ``coverage`` much more consistent between small and large shops.
    """
    inputs = DailyForecastInputs.prepare(
        spark, data_dir, spec.features, origins, require_open
    )
    return _build_calibrated_forecast(inputs, spec, coverage, "yhat")


def calibrated_period_means(
    spark: SparkSession,
    data_dir: str,
    origins: Sequence[date] = BACKTEST_ORIGINS,
    horizons: Sequence[int] = (DAYS_PER_WEEK, HORIZON_DAYS),
    coverage: float = 0.8,
    lookback_days: int = SEASON_DAYS,
    require_open: bool = True,
    spec: ModelSpec = MAIN,
) -> DataFrame:
    """Forecast each shop's mean revenue per trading day over the next 7 and 16 days, with intervals.

    Intended for stock and staff planning. Daily intervals cannot be averaged because daily errors partly cancel out.
    Intervals are instead calibrated on all shops' relative errors for periods of the same length that ended within
    ``lookback_days`` before the origin.
    """
    if not horizons or not 1 <= min(horizons) <= max(horizons) <= HORIZON_DAYS:
        raise ValueError(f"Periods must be 1 to {HORIZON_DAYS} days long")
    inputs = DailyForecastInputs.prepare(
        spark, data_dir, spec.features, origins, require_open
    )
    period_means_df = materialize(
        compute_period_means(
            _build_forecast_with_actuals(inputs, spec), SHOP_KEYS, horizons
        )
    )
    calibrated_df = calibrate_intervals(
        period_means_df, ["horizon"], origins, coverage, "yhat", lookback_days
    )
    return calibrated_df.select(
        *SPLIT_KEYS,
        "horizon",
        "n_predicted",
        "n_errors",
        *INTERVAL,
        "n_actuals",
        "y_true",
        "covered",
    )


def interval_scorecard(
    spark: SparkSession,
    data_dir: str,
    origins: Sequence[date] = BACKTEST_ORIGINS,
    spec: ModelSpec = MAIN,
) -> DataFrame:
    """Compare the ``model``, ``calibrated`` and ``shop_scaled`` 80% intervals for each shop.

    All three share the same fitted models, and each ``method`` is scored on the past forecasts where all three have an
    interval. ``is_best`` flags each shop's lowest interval score. Shops without such forecasts have no scores yet.
    """
    inputs = DailyForecastInputs.prepare(spark, data_dir, spec.features, origins)
    predictions_df = predict_intervals(
        inputs.fit(spec), inputs.future(), SPLIT_KEYS, spec.features
    )
    clipped_df = with_columns(
        predictions_df,
        **{name: clip_lower(name, DAILY_FORECAST_FLOOR) for name in INTERVAL},
    )
    scored_df = materialize(
        inputs.with_actuals(clipped_df).selectExpr(
            *SPLIT_KEYS, "ds", "lead_day", *INTERVAL, "y_true"
        )
    )
    intervals_by_method = {"model": scored_df} | {
        name: calibrate_intervals(scored_df, ["lead_day"], origins, scale=scale)
        for name, scale in _ERROR_SCALES.items()
    }
    intervals_df = union_tables(
        with_columns(method_df.select(*scored_df.columns), method=literal(name))
        for name, method_df in intervals_by_method.items()
    )
    has_all_intervals = (
        f"count(yhat_lower) {over([*SPLIT_KEYS, 'ds'])} = {len(intervals_by_method)}"
    )
    interval_scores_df = score_intervals(
        with_columns(intervals_df, y_true=f"if({has_all_intervals}, y_true, NULL)"),
        [*SHOP_KEYS, "method"],
    )
    return flag_best(interval_scores_df, SHOP_KEYS, "interval_score", "method")


def _build_forecast_with_actuals(
    inputs: DailyForecastInputs, spec: ModelSpec
) -> DataFrame:
    predictions_df = predict(
        inputs.fit(spec), inputs.future(), SPLIT_KEYS, spec.features
    )
    return inputs.with_actuals(
        with_columns(predictions_df, yhat=clip_lower("yhat", DAILY_FORECAST_FLOOR))
    )


def _build_calibrated_forecast(
    inputs: DailyForecastInputs, spec: ModelSpec, coverage: float, scale: str
) -> DataFrame:
    forecast_columns = (*SPLIT_KEYS, "ds", "lead_day", "yhat")
    scored_df = materialize(
        _build_forecast_with_actuals(inputs, spec).selectExpr(
            *forecast_columns, "y_true"
        )
    )
    calibrated_df = calibrate_intervals(
        scored_df, ["lead_day"], inputs.origins, coverage, scale
    )
    return calibrated_df.selectExpr(
        *forecast_columns,
        "n_errors",
        "margin",
        "yhat_lower",
        "yhat_upper",
        "y_true",
        "covered",
    )
