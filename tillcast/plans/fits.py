"""Jobs that fit and save one model per shop and report its fitted components or coefficients.

Each job trains on every shop's days earlier than ``before``, and saves the models as JSON in ``models``. A shop with
fewer than two training days is saved with the status ``short`` and has no rows in the result.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.sql import with_columns, literal
from tillcast.models.fitting import fit_all_series
from tillcast.models.scoring import (
    predict_components,
    regressor_coefficients,
    seasonal_profile,
)
from tillcast.models.spec import (
    BASELINE,
    MAIN,
    MULTIPLICATIVE_SEASONALITY,
    SATURATING,
    ModelSpec,
)
from tillcast.operators.cleaning import union_tables
from tillcast.plans.features import load_training_days
from tillcast.session import materialize, resolve_output_dir, spread
from tillcast.settings import SHOP_KEYS, SUMMER_ORIGIN, DAYS_PER_WEEK
from tillcast.sources.model_store import load_models, save_models


def fit_additive_model(
    spark: SparkSession,
    data_dir: str,
    before: date = SUMMER_ORIGIN,
    output_dir: str | None = None,
) -> DataFrame:
    """Decompose each training day into a piecewise linear trend plus yearly and weekly seasonality, in euros."""
    fitted_df = _decompose_history(spark, data_dir, BASELINE, before, output_dir)
    return fitted_df.selectExpr(
        *SHOP_KEYS, "ds", "y", "trend", "yearly", "weekly", "yhat"
    )


def fit_logistic_model(
    spark: SparkSession,
    data_dir: str,
    before: date = SUMMER_ORIGIN,
    output_dir: str | None = None,
) -> DataFrame:
    """Like ``fit_additive_model``, with a logistic trend between 0 and a ``cap`` above the shop's peak revenue."""
    fitted_df = _decompose_history(spark, data_dir, SATURATING, before, output_dir)
    return fitted_df.selectExpr(
        *SHOP_KEYS, "ds", "y", "capacity AS cap", "trend", "yearly", "weekly", "yhat"
    )


def fit_multiplicative_model(
    spark: SparkSession,
    data_dir: str,
    before: date = SUMMER_ORIGIN,
    output_dir: str | None = None,
) -> DataFrame:
    """Decompose each training day into a trend in euros and yearly and weekly seasonality as fractions of the trend."""
    fitted_df = _decompose_history(
        spark, data_dir, MULTIPLICATIVE_SEASONALITY, before, output_dir
    )
    return fitted_df.selectExpr(
        *SHOP_KEYS,
        "ds",
        "y",
        "trend",
        "yearly_share AS yearly",
        "weekly_share AS weekly",
        "yhat",
    )


def fit_regressor_model(
    spark: SparkSession,
    data_dir: str,
    before: date = SUMMER_ORIGIN,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each shop's main model coefficients: relative revenue change per unit of weather, holiday or inflation."""
    _, models_df = _fit_and_save(spark, data_dir, MAIN, before, output_dir)
    coefficients_df = regressor_coefficients(models_df)
    return coefficients_df.selectExpr(
        *SHOP_KEYS, "regressor", "mode", "n_train", "center", "spread", "coefficient"
    )


def fitted_seasonal_profiles(
    spark: SparkSession,
    data_dir: str,
    before: date = SUMMER_ORIGIN,
    output_dir: str | None = None,
) -> DataFrame:
    """Return one period of each shop's yearly and weekly seasonality in the main model, as fractions of the trend."""
    _, models_df = _fit_and_save(spark, data_dir, MAIN, before, output_dir)
    return union_tables(
        seasonal_profile(models_df, SHOP_KEYS, cycle, days=days).selectExpr(
            *SHOP_KEYS, f"'{cycle}' AS cycle", "ds", "effect"
        )
        for cycle, days in (("yearly", 365), ("weekly", DAYS_PER_WEEK))
    )


def _fit_and_save(
    spark: SparkSession,
    data_dir: str,
    spec: ModelSpec,
    before: date,
    output_dir: str | None,
) -> tuple[DataFrame, DataFrame]:
    history_df = materialize(
        load_training_days(spark, data_dir, spec.features).where(
            f"ds < {literal(before)}"
        )
    )
    path = f"{resolve_output_dir(spark, output_dir)}/models"
    save_models(fit_all_series(history_df, SHOP_KEYS, before, spec), path)
    return history_df, load_models(spark, path).where("status = 'ok'")


def _decompose_history(
    spark: SparkSession,
    data_dir: str,
    spec: ModelSpec,
    before: date,
    output_dir: str | None,
) -> DataFrame:
    history_df, models_df = _fit_and_save(spark, data_dir, spec, before, output_dir)
    return predict_components(
        with_columns(models_df, capacity="cap"),
        spread(history_df, SHOP_KEYS),
        SHOP_KEYS,
    )
