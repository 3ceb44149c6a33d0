"""Fit scalers and category indexes on training data, save them, and apply them to later data without refitting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.numeric import sum_or_zero, to_euros
from tillcast.functions.sql import aggregate, with_columns, literal
from tillcast.operators.cleaning import fill_missing
from tillcast.operators.preprocessing import (
    apply_category_index,
    apply_scalers,
    fit_category_index,
    fit_scalers,
    aggregate_sparse_vectors,
)
from tillcast.plans.features import MIN_MAX_FEATURES, join_features
from tillcast.plans.revenue import load_inlier_days
from tillcast.session import materialize, resolve_output_dir
from tillcast.settings import DAILY_FEATURES, SHOP_KEYS, SUMMER_ORIGIN
from tillcast.sources.model_store import load_tables, save_tables
from tillcast.sources.snapshots import write_snapshot
from tillcast.sources.tables import load_table

ROBUST_SCALED_FEATURES = ("inflation_rate",)

_SCALED_FEATURES = (*MIN_MAX_FEATURES, *ROBUST_SCALED_FEATURES)
_EPSILON = 1e-9


def apply_saved_preprocessing(
    spark: SparkSession,
    data_dir: str,
    origin: date = SUMMER_ORIGIN,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit each shop's scalers and weather code index on days before ``origin`` and save them to ``preprocessing``.

    Returns the days on or after ``origin``, transformed by ``preprocess_days``.
    """
    features = materialize(_load_days_with_weather_id(spark, data_dir))
    path = f"{resolve_output_dir(spark, output_dir)}/preprocessing"
    save_preprocessing(features.where(f"ds < {literal(origin)}"), path)
    return preprocess_days(features.where(f"ds >= {literal(origin)}"), path)


def preprocess_from_path(
    spark: SparkSession, data_dir: str, saved_path: str, start: date = SUMMER_ORIGIN
) -> DataFrame:
    """Run ``preprocess_days`` with saved artifacts on days from ``start`` onwards. No earlier sales are read."""
    return preprocess_days(
        _load_days_with_weather_id(spark, data_dir).where(f"ds >= {literal(start)}"),
        saved_path,
    )


def save_preprocessing(train: DataFrame, path: str) -> None:
    """Fit and save each shop's scalers (as in ``scaled_features``) and ``weather_id`` category index."""
    scalers = fit_scalers(train, SHOP_KEYS, MIN_MAX_FEATURES, ROBUST_SCALED_FEATURES)
    save_tables(
        {
            "scalers": scalers,
            "codes": fit_category_index(train, SHOP_KEYS, "weather_id"),
        },
        path,
    )


def preprocess_days(features: DataFrame, path: str) -> DataFrame:
    """Scale the daily features and encode ``weather_id`` using the artifacts saved under ``path``.

    Scaled values may fall outside [0, 1]. Codes unseen in a shop's training data get a null ``code_index``, and shops
    without training data get null features. Each row is transformed independently.
    """
    artifacts = load_tables(features.sparkSession, path)
    transformed = apply_category_index(
        apply_scalers(features, artifacts["scalers"], SHOP_KEYS),
        artifacts["codes"],
        SHOP_KEYS,
    )
    thresholded = with_columns(
        transformed,
        **{
            name: f"if(abs({name}) < {_EPSILON}, 0, {name})"
            for name in _SCALED_FEATURES
        },
    )
    category_cols = ("weather_id", "n_codes", "code_index")
    return thresholded.select(
        *SHOP_KEYS,
        "ds",
        "n_train",
        "y",
        "holiday",
        "cov_lock",
        *_SCALED_FEATURES,
        *category_cols,
    )


def daily_item_vectors(
    spark: SparkSession,
    data_dir: str,
    before: date = SUMMER_ORIGIN,
    output_dir: str | None = None,
) -> DataFrame:
    """Build a sparse vector (``size``, ``indices``, ``values``) of item revenue in euros per shop and day.

    The vocabulary holds the item names sold chain-wide prior to ``before`` and is written to ``item_dictionary``. Null
    and unseen names share a final out-of-vocabulary index, so each vector sums to the day's revenue and the model's
    input dimension stays fixed.
    """
    lines = load_table(spark, data_dir, "till_lines").where("order_date IS NOT NULL")
    item_sales = materialize(
        aggregate(
            lines,
            [*SHOP_KEYS, "order_date AS ds", "item_name"],
            cents=sum_or_zero("item_price"),
        )
    )
    item_index = fit_category_index(
        item_sales.where(f"ds < {literal(before)}"), (), "item_name"
    )
    saved_index = write_snapshot(
        item_index, f"{resolve_output_dir(spark, output_dir)}/item_dictionary"
    )
    vectors = aggregate_sparse_vectors(
        apply_category_index(item_sales, saved_index, ()),
        [*SHOP_KEYS, "ds"],
        to_euros("sum(cents)"),
    )
    return vectors.select(*SHOP_KEYS, "ds", "vector.*")


def _load_days_with_weather_id(spark: SparkSession, data_dir: str) -> DataFrame:
    features = join_features(
        load_inlier_days(spark, data_dir), data_dir, [*DAILY_FEATURES, "weather_id"]
    )
    return fill_missing(features, DAILY_FEATURES)
