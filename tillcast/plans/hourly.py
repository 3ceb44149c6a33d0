"""Hourly revenue forecasts for a single day's opening hours."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.numeric import (
    clip_lower,
    error_columns,
    to_cents,
    to_euros,
    truncate,
)
from tillcast.functions.sql import aggregate, with_columns, literal
from tillcast.models.fitting import config_label, fit_models
from tillcast.models.scoring import (
    predict_components,
    predict,
    predict_intervals,
    regressor_coefficients,
)
from tillcast.models.spec import HOURLY, HOURLY_BOUNDED, HOURLY_PLAIN, ModelSpec
from tillcast.operators.cleaning import drop_duplicate_rows, union_tables
from tillcast.operators.joins import attach_actuals
from tillcast.operators.metrics import with_errors
from tillcast.operators.revenue import filter_regular_hours, revenue_by_hour
from tillcast.operators.series import with_stats
from tillcast.operators.weather import filter_readings_before
from tillcast.plans.features import join_shop_hourly_weather
from tillcast.plans.frames import build_hourly_future_frame
from tillcast.session import materialize, resolve_output_dir, spread
from tillcast.settings import (
    HOURLY_FORECAST_FLOOR,
    HOURLY_WEATHER,
    INTERVAL,
    MORNING_ISSUE_HOUR,
    SHOP_KEYS,
    SPLIT_KEYS,
    SUMMER_ORIGIN,
    TRADING_HOURS,
)
from tillcast.sources.snapshots import write_snapshot
from tillcast.sources.tables import load_table

MODEL_VARIANTS = {"plain": HOURLY_PLAIN, "weather": HOURLY, "bounded": HOURLY_BOUNDED}


@dataclass(frozen=True)
class HourlySetup:
    """Training history with weather features, target-day actuals, and the shops to forecast.

    History and actuals contain regular hours only. Only the actuals are materialised, since the much larger history
    is consumed once, during fitting.
    """

    data_dir: str
    day: date
    history: DataFrame
    actuals: DataFrame
    splits: DataFrame

    @classmethod
    def prepare(
        cls,
        spark: SparkSession,
        data_dir: str,
        day: date,
        require_open: bool = True,
        lines: DataFrame | None = None,
    ) -> HourlySetup:
        """Build the forecast inputs for ``day`` from ``lines``, which defaults to the ``till_lines`` table."""
        lines = load_table(spark, data_dir, "till_lines") if lines is None else lines
        past_revenue = filter_regular_hours(
            revenue_by_hour(lines.where(f"order_date < {literal(day)}"), SHOP_KEYS)
        )
        actuals = materialize(
            filter_regular_hours(
                revenue_by_hour(lines.where(f"order_date = {literal(day)}"), SHOP_KEYS)
            )
        )
        splits = drop_duplicate_rows(
            actuals if require_open else lines,
            [*SHOP_KEYS, f"{literal(day)} AS origin"],
        )
        if require_open:
            past_revenue = past_revenue.join(actuals, list(SHOP_KEYS), "left_semi")
        weather = filter_readings_before(
            load_table(spark, data_dir, "weather_history"), day, TRADING_HOURS
        )
        history = join_shop_hourly_weather(past_revenue, data_dir, weather).where(
            "temp IS NOT NULL"
        )
        return cls(data_dir, day, history, actuals, splits)

    def future(self, issue_hour: int = MORNING_ISSUE_HOUR) -> DataFrame:
        """Build the future frame using the weather forecast issued at ``issue_hour`` on the previous day."""
        return build_hourly_future_frame(
            self.splits, self.data_dir, [self.day], issue_hour
        )

    def fit(self, *specs: ModelSpec) -> DataFrame:
        """Fit each spec per shop and return the model table, excluding shops with insufficient history."""
        return fit_models(
            self.history, self.splits, SHOP_KEYS, *specs, max_origins=1
        ).where("status != 'short'")

    def with_actuals(self, predictions: DataFrame) -> DataFrame:
        """Clip predictions to the forecast floor, then add ``y_true`` (0 for hours without sales) and error columns."""
        clip_exprs = {
            name: clip_lower(name, HOURLY_FORECAST_FLOOR)
            for name in INTERVAL
            if name in predictions.columns
        }
        return with_errors(
            attach_actuals(
                with_columns(predictions, **clip_exprs),
                self.actuals,
                SHOP_KEYS,
                missing=0.0,
            )
        )


def hourly_forecast(
    spark: SparkSession,
    data_dir: str,
    day: date = SUMMER_ORIGIN,
    require_open: bool = True,
) -> DataFrame:
    """Forecast revenue per shop and opening hour of ``day`` using the previous morning's weather forecast.

    Set ``require_open=False`` to include shops without sales on that day. This is required for future dates.
    """
    return published_hours(HourlySetup.prepare(spark, data_dir, day, require_open))


def published_hours(inputs: HourlySetup) -> DataFrame:
    """Compute the ``hourly_forecast`` output from prepared inputs."""
    predictions = predict_intervals(
        inputs.fit(HOURLY), inputs.future(), SPLIT_KEYS, HOURLY_WEATHER
    )
    return inputs.with_actuals(predictions).selectExpr(
        *SHOP_KEYS, "ds", *INTERVAL, "y_true", "error", "pct_error"
    )


def hourly_day_summary(
    spark: SparkSession,
    data_dir: str,
    day: date = SUMMER_ORIGIN,
    require_open: bool = True,
) -> DataFrame:
    """Aggregate the hourly forecast per shop: predicted and actual totals and percent error, truncated to integers."""
    predicted_total = "sum(yhat)"
    actual_total = to_euros(f"sum({to_cents('y_true')})")
    return aggregate(
        hourly_forecast(spark, data_dir, day, require_open),
        [*SHOP_KEYS, "date(ds) AS ds"],
        n_predicted="int(count(yhat))",
        predicted_total=truncate(predicted_total),
        true_total=truncate(actual_total),
        error_pct=truncate(error_columns(predicted_total, actual_total)["pct_error"]),
    )


def hourly_model_variants(
    spark: SparkSession, data_dir: str, day: date = SUMMER_ORIGIN, issue_hour: int = 0
) -> DataFrame:
    """Compare three hourly models: without weather regressors, with them, and with a bounded trend."""
    inputs = HourlySetup.prepare(spark, data_dir, day)
    scored = inputs.with_actuals(
        predict(
            inputs.fit(*MODEL_VARIANTS.values()),
            inputs.future(issue_hour),
            SPLIT_KEYS,
            HOURLY_WEATHER,
        )
    )
    hourly_errors = scored.selectExpr(
        *SHOP_KEYS,
        f"{config_label(MODEL_VARIANTS)} AS variant",
        "ds",
        "yhat",
        "y_true",
        "abs_error",
    )
    return with_stats(hourly_errors, [*SHOP_KEYS, "variant"], day_mae="avg(abs_error)")


def explain_hourly_model(
    spark: SparkSession,
    data_dir: str,
    day: date = SUMMER_ORIGIN,
    require_open: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Decompose the ``hourly_forecast`` model's predictions into trend, seasonality and weather effects in euros.

    Covers both historical and future hours. Also writes each shop's per-unit weather coefficients to the
    ``hourly_coefficients`` snapshot.
    """
    inputs = HourlySetup.prepare(spark, data_dir, day, require_open)
    inputs = replace(inputs, history=materialize(inputs.history))
    models = materialize(inputs.fit(HOURLY))
    coefficients = regressor_coefficients(models).selectExpr(
        *SHOP_KEYS, "regressor", "mode", "center", "coefficient"
    )
    write_snapshot(
        coefficients, f"{resolve_output_dir(spark, output_dir)}/hourly_coefficients"
    )
    features = union_tables(
        [
            with_columns(inputs.history, is_future="false"),
            with_columns(inputs.future(), is_future="true"),
        ]
    )
    seasonalities = [seasonality.name for seasonality in HOURLY.cycles]
    # Each shop has one model but many hourly rows. A shuffle hash join avoids the sort a sort-merge join would need.
    models = models.hint("shuffle_hash")
    features = spread(features, SHOP_KEYS, tasks_per_core=3)
    components = predict_components(
        models,
        features,
        SHOP_KEYS,
        HOURLY_WEATHER,
        seasonalities,
        itemized=HOURLY_WEATHER,
    )
    effect_cols = (f"{name}_effect" for name in HOURLY_WEATHER)
    return components.selectExpr(
        *SHOP_KEYS,
        "ds",
        "is_future",
        "y",
        "trend",
        *seasonalities,
        *effect_cols,
        "yhat",
    )
