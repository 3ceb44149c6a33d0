"""Daily forecasts from a single forecast origin.

The horizon is in calendar days, and weather and actuals are joined by date, so closed days cause no misalignment.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.numeric import clip_lower, round_half_even, truncate
from tillcast.functions.sql import with_columns, literal
from tillcast.models.fitting import fit_models
from tillcast.models.rivals import TANH_NETWORK, TREES, Learner, forecast_from_features
from tillcast.models.scoring import predict_components, predict_intervals
from tillcast.models.spec import ALL_FEATURES, BASELINE, MAIN, MIXED, ModelSpec
from tillcast.operators.joins import attach_actuals, overlay_forecast
from tillcast.operators.metrics import with_errors
from tillcast.operators.revenue import IS_REGULAR_DAY, revenue_by_day
from tillcast.operators.splits import (
    validate_origins,
    filter_rejected_origins,
    filter_valid_origins,
)
from tillcast.plans.features import build_training_table
from tillcast.plans.frames import build_daily_future_frame
from tillcast.plans.revenue import daily_revenue
from tillcast.session import materialize, resolve_output_dir, spread
from tillcast.settings import (
    AUTUMN_ORIGIN,
    DAILY_FEATURES,
    DAILY_FORECAST_FLOOR,
    HORIZON_DAYS,
    INTERVAL,
    SHOP_KEYS,
    SPLIT_KEYS,
    SUMMER_ORIGIN,
    MIN_RELIABLE_TRAINING_DAYS,
    DAYS_PER_WEEK,
)
from tillcast.sources.snapshots import write_snapshot

_REPORT_COLUMN_ALIASES = {
    "yhat_lower": "low_prediction",
    "yhat": "prediction",
    "yhat_upper": "high_prediction",
    "y_true": "true_value",
    "error": "prediction_error",
    "pct_error": "prediction_error_pct",
}
_HEADLINE_COLUMN_ALIASES = {
    "yhat": "headline_prediction",
    "y_true": "headline_true",
    "pct_error": "headline_error_pct",
}


@dataclass(frozen=True)
class DailyForecastInputs:
    """Inputs for daily forecasts: all trading days with their features, and the validation status per shop and origin.

    Both are materialised, so that fitting, predicting and scoring share a single scan of the till lines.
    """

    data_dir: str
    features: Sequence[str]
    origins: Sequence[date]
    days: DataFrame
    assessed: DataFrame

    @classmethod
    def prepare(
        cls,
        spark: SparkSession,
        data_dir: str,
        features: Sequence[str],
        origins: Sequence[date],
        require_open: bool = True,
        lines: DataFrame | None = None,
    ) -> DailyForecastInputs:
        """Build the inputs for the given origins from the till lines table, or from ``lines`` if provided.

        A shop that has only outlier days is marked as closed.
        """
        daily_df = (
            daily_revenue(spark, data_dir)
            if lines is None
            else revenue_by_day(lines, SHOP_KEYS)
        )
        features_df = materialize(build_training_table(daily_df, data_dir, features))
        status_df = validate_origins(
            with_columns(features_df, ds=f"if({IS_REGULAR_DAY}, ds, NULL)"),
            SHOP_KEYS,
            origins,
            require_open,
        )
        return cls(data_dir, features, origins, features_df, materialize(status_df))

    @property
    def history(self) -> DataFrame:
        """The trading days, excluding outliers."""
        return self.days.where(IS_REGULAR_DAY)

    @property
    def splits(self) -> DataFrame:
        """The ``(shop_id, origin)`` pairs that are valid for forecasting."""
        return filter_valid_origins(self.assessed).selectExpr(*SPLIT_KEYS)

    def open_the_day_before(self) -> DailyForecastInputs:
        """Return a copy restricted to splits whose last training day is the day before the origin."""
        return replace(
            self, assessed=self.assessed.where("last_train_ds = date_sub(origin, 1)")
        )

    def store_thin_fits(self, output_dir: str) -> None:
        """Write the valid splits that have too few training days for a reliable forecast to ``thin_fits``."""
        short_history_df = filter_valid_origins(self.assessed).where(
            f"n_train < {MIN_RELIABLE_TRAINING_DAYS}"
        )
        write_snapshot(
            short_history_df.selectExpr(*SPLIT_KEYS, "n_train"),
            f"{output_dir}/thin_fits",
        )

    def future(self, horizon: int = HORIZON_DAYS) -> DataFrame:
        """Build the future frame: the days to predict, with features as of the origin."""
        return build_daily_future_frame(
            self.splits, self.data_dir, self.features, self.origins, horizon
        )

    def timeline(self) -> DataFrame:
        """Return each split's training and forecast days, with future frame features overriding the observed values."""
        future_df = materialize(self.future())
        join_keys = [*SPLIT_KEYS, "ds"]
        observed_df = self.history.join(self.splits, list(SHOP_KEYS)).where(
            f"datediff(ds, origin) < {HORIZON_DAYS}"
        )
        return overlay_forecast(
            observed_df.join(future_df.selectExpr(*join_keys), join_keys, "full"),
            future_df,
            join_keys,
            self.features,
        )

    def fit(self, *specs: ModelSpec) -> DataFrame:
        """Fit each spec on every split and return the model table."""
        return fit_models(
            self.history, self.splits, SHOP_KEYS, *specs, max_origins=len(self.origins)
        )

    def forecast_with(self, learner: Learner, future_df: DataFrame) -> DataFrame:
        """Add predictions from a tree-based or neural network learner to the future frame."""
        return forecast_from_features(
            self.history,
            future_df,
            SHOP_KEYS,
            self.features,
            learner,
            len(self.origins),
        )

    def with_actuals(self, forecast_df: DataFrame) -> DataFrame:
        """Add ``y_true`` and the error columns, which are null on closed days and outliers."""
        actuals_df = self.history.where(f"ds >= {literal(min(self.origins))}")
        return with_errors(attach_actuals(forecast_df, actuals_df, SHOP_KEYS))


def daily_forecast(
    spark: SparkSession,
    data_dir: str,
    origin: date = SUMMER_ORIGIN,
    require_open: bool = True,
    spec: ModelSpec = MAIN,
    output_dir: str | None = None,
) -> DataFrame:
    """Produce the main forecast: 16 days of each shop's revenue from forecast weather, with an 80% interval and errors.

    Shops that were closed on the origin date or have too little history are written to ``skipped_shops`` with the
    reason. Shops that are forecast from very few training days are written to ``thin_fits``.
    ``require_open=False`` also forecasts closed shops, which is required when the origin is a future date.
    """
    inputs = DailyForecastInputs.prepare(
        spark, data_dir, spec.features, [origin], require_open
    )
    output_path = resolve_output_dir(spark, output_dir)
    write_snapshot(
        filter_rejected_origins(inputs.assessed), f"{output_path}/skipped_shops"
    )
    inputs.store_thin_fits(output_path)
    return build_published_forecast(inputs, spec)


def build_published_forecast(
    inputs: DailyForecastInputs, spec: ModelSpec = MAIN
) -> DataFrame:
    """Build the output of ``daily_forecast``. Errors are computed after clipping predictions to the forecast floor."""
    forecast_df = predict_intervals(
        inputs.fit(spec), inputs.future(), SPLIT_KEYS, spec.features
    )
    clipped_df = with_columns(
        forecast_df,
        **{name: clip_lower(name, DAILY_FORECAST_FLOOR) for name in INTERVAL},
    )
    return inputs.with_actuals(clipped_df).selectExpr(
        *SHOP_KEYS, "ds", *INTERVAL, "y_true", "error", "pct_error"
    )


def forecast_report(
    spark: SparkSession,
    data_dir: str,
    origin: date = SUMMER_ORIGIN,
    require_open: bool = True,
) -> DataFrame:
    """Format ``daily_forecast`` with readable labels, rounded values and integer headline figures on the first day."""
    inputs = DailyForecastInputs.prepare(
        spark, data_dir, MAIN.features, [origin], require_open
    )
    is_headline = f"ds = {literal(origin)}"
    return build_published_forecast(inputs).selectExpr(
        *SHOP_KEYS,
        "ds",
        *(
            f"{round_half_even(name, 2)} AS {alias}"
            for name, alias in _REPORT_COLUMN_ALIASES.items()
        ),
        f"{is_headline} AS is_headline",
        *(
            f"if({is_headline}, {truncate(name)}, NULL) AS {alias}"
            for name, alias in _HEADLINE_COLUMN_ALIASES.items()
        ),
    )


def forecast_components(
    spark: SparkSession, data_dir: str, origin: date = SUMMER_ORIGIN
) -> DataFrame:
    """Decompose each day of ``daily_forecast`` into trend, yearly, weekly and regressor effects in euros."""
    inputs = DailyForecastInputs.prepare(spark, data_dir, MAIN.features, [origin])
    components_df = predict_components(
        inputs.fit(MAIN), inputs.future(), SPLIT_KEYS, MAIN.features
    )
    return components_df.selectExpr(
        *SHOP_KEYS, "ds", "trend", "yearly", "weekly", "regressor_effect", "yhat"
    )


def forecast_with_history(
    spark: SparkSession, data_dir: str, origin: date = SUMMER_ORIGIN
) -> DataFrame:
    """Return the main model's in-sample fit followed by its 16-day forecast, unclipped, for plotting.

    Training days use observed weather, and ``is_forecast`` days use forecast weather.
    """
    inputs = DailyForecastInputs.prepare(spark, data_dir, MAIN.features, [origin])
    forecast_df = predict_intervals(
        inputs.fit(MAIN),
        spread(inputs.timeline(), SHOP_KEYS),
        SPLIT_KEYS,
        MAIN.features,
    )
    return forecast_df.selectExpr(
        *SHOP_KEYS, "ds", "ds >= origin AS is_forecast", *INTERVAL, "y AS y_true"
    )


def mixed_mode_forecast(
    spark: SparkSession, data_dir: str, origin: date = SUMMER_ORIGIN
) -> DataFrame:
    """Forecast 16 days per shop with a logistic trend, additive weather, and multiplicative holidays and inflation."""
    inputs = DailyForecastInputs.prepare(spark, data_dir, MIXED.features, [origin])
    return _build_unclipped_forecast(inputs, MIXED, HORIZON_DAYS)


def baseline_forecast(
    spark: SparkSession,
    data_dir: str,
    origin: date = SUMMER_ORIGIN,
    horizon: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Forecast a one-week baseline from revenue history alone, for shops that traded the day before the origin."""
    inputs = DailyForecastInputs.prepare(
        spark, data_dir, (), [origin], require_open=False
    )
    return _build_unclipped_forecast(inputs.open_the_day_before(), BASELINE, horizon)


def all_regressor_forecast(
    spark: SparkSession, data_dir: str, origin: date = SUMMER_ORIGIN
) -> DataFrame:
    """Forecast 16 days per shop using the linear, additive model with all eleven features."""
    inputs = DailyForecastInputs.prepare(spark, data_dir, DAILY_FEATURES, [origin])
    return _build_unclipped_forecast(inputs, ALL_FEATURES, HORIZON_DAYS)


def boosted_tree_forecast(
    spark: SparkSession,
    data_dir: str,
    origin: date = AUTUMN_ORIGIN,
    learner: Learner = TREES,
) -> DataFrame:
    """Forecast 16 days with one gradient-boosted tree model per shop, and report its training error."""
    return _build_challenger_forecast(spark, data_dir, origin, learner)


def neural_forecast(
    spark: SparkSession,
    data_dir: str,
    origin: date = AUTUMN_ORIGIN,
    learner: Learner = TANH_NETWORK,
) -> DataFrame:
    """Forecast 16 days with one dense neural network per shop, and report its training error."""
    return _build_challenger_forecast(spark, data_dir, origin, learner)


def _build_unclipped_forecast(
    inputs: DailyForecastInputs, spec: ModelSpec, horizon: int
) -> DataFrame:
    forecast_df = predict_intervals(
        inputs.fit(spec), inputs.future(horizon), SPLIT_KEYS, spec.features
    )
    return inputs.with_actuals(forecast_df).selectExpr(
        *SHOP_KEYS, "ds", *INTERVAL, "y_true", "abs_error"
    )


def _build_challenger_forecast(
    spark: SparkSession, data_dir: str, origin: date, learner: Learner
) -> DataFrame:
    inputs = DailyForecastInputs.prepare(spark, data_dir, DAILY_FEATURES, [origin])
    forecast_df = inputs.forecast_with(learner, inputs.future())
    return inputs.with_actuals(forecast_df).selectExpr(
        *SHOP_KEYS, "ds", "yhat", "y_true", "error", "train_mae"
    )
