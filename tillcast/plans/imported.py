"""Score and explain models imported from a legacy system, without refitting them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.sql import aggregate, with_columns
from tillcast.models.scoring import (
    predict_components,
    predict,
    predict_intervals,
    regressor_coefficients,
    seasonal_profile,
)
from tillcast.plans.features import load_training_days
from tillcast.plans.frames import build_daily_future_frame
from tillcast.session import spread
from tillcast.settings import (
    DAILY_FEATURES,
    DAILY_WEATHER,
    INTERVAL,
    SHOP_KEYS,
    SPLIT_KEYS,
)
from tillcast.sources.tables import load_table

FORECAST_FEATURES = (*DAILY_WEATHER, "holiday", "inflation_rate")

_MODELS_PER_PARTITION = 10


def imported_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 16 days from each model's origin, including the trend and total multiplicative and additive terms."""
    predictions = predict(
        *_load_models_and_future_frame(spark, data_dir), ["model_id"], FORECAST_FEATURES
    )
    return predictions.selectExpr(
        "model_id",
        "ds",
        *SHOP_KEYS,
        "trend",
        "multiplicative_terms",
        "additive_terms",
        "yhat",
    )


def imported_model_intervals(
    spark: SparkSession, data_dir: str, width: float = 0.8
) -> DataFrame:
    """Forecast 16 days per model with prediction intervals that account for trend uncertainty and noise."""
    predictions = predict_intervals(
        *_load_models_and_future_frame(spark, data_dir),
        ["model_id"],
        FORECAST_FEATURES,
        width,
    )
    return predictions.selectExpr("model_id", "ds", *INTERVAL)


def imported_model_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each model's in-sample predictions into trend, seasonality and regressor effects in euros."""
    models = _load_models(spark, data_dir)
    # Salt the join key to limit skew from shops with many models, replicating the daily rows for each salt value.
    salt_counts = aggregate(
        models, SHOP_KEYS, n_slices=f"ceil(count(*) / {_MODELS_PER_PARTITION})"
    )
    salted_models = with_columns(
        models.join(salt_counts, list(SHOP_KEYS)),
        slice="pmod(xxhash64(model_id), n_slices)",
        first_day="t_start",
    )
    salted_days = with_columns(
        load_training_days(spark, data_dir).join(salt_counts, list(SHOP_KEYS)),
        slice="explode(sequence(0, n_slices - 1))",
    )
    join_keys = [*SHOP_KEYS, "slice"]
    join_inputs = (
        spread(df.drop("n_slices"), join_keys, tasks_per_core=2)
        for df in (salted_models, salted_days)
    )
    components = predict_components(*join_inputs, join_keys, DAILY_FEATURES).where(
        "ds >= first_day AND ds < origin"
    )
    return components.selectExpr(
        "model_id", "ds", "y", "trend", "yearly", "weekly", "regressor_effect", "yhat"
    )


def imported_model_yearly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model's yearly seasonality over one full year."""
    return seasonal_profile(_load_models(spark, data_dir), ["model_id"])


def imported_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's regressor coefficients in original units, such as euros per degree."""
    coefficients = regressor_coefficients(_load_models(spark, data_dir))
    return coefficients.selectExpr(
        "model_id",
        "regressor_no",
        *SHOP_KEYS,
        "regressor",
        "mode",
        "center",
        "coefficient",
    )


def _load_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_columns(load_table(spark, data_dir, "imported_models"), floor="0D")


def _load_models_and_future_frame(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the models and their future frame, co-partitioned so that the scoring join runs on all cores.

    The distinct origins (at most one per date) are collected first so that unneeded weather forecasts can be pruned.
    """
    models = _load_models(spark, data_dir)
    origins = models.selectExpr("collect_set(origin)").first()[0]
    future = build_daily_future_frame(
        models.selectExpr("model_id", *SPLIT_KEYS), data_dir, FORECAST_FEATURES, origins
    ).drop(*SPLIT_KEYS)
    return spread(models, ["model_id"]), spread(future, ["model_id"])
