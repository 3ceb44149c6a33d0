"""Training tables: revenue series joined with the features observed at the time.

Revenue is aggregated before any join, and each joined table is unique on its join key, so joins preserve the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.dates import in_any_interval
from tillcast.operators.cleaning import fill_missing, require_unique
from tillcast.operators.encoding import bin_column, one_hot, scale_minmax, scale_robust
from tillcast.operators.joins import join_covariates
from tillcast.operators.weather import (
    join_hourly_weather,
    build_hourly_weather_features,
    get_noon_readings,
    get_noon_rain_stats,
)
from tillcast.plans import covariates
from tillcast.plans.revenue import daily_revenue, hourly_revenue, load_inlier_days
from tillcast.session import resolve_output_dir
from tillcast.settings import (
    DAILY_FEATURES,
    DAILY_WEATHER,
    DISTRICT_KEYS,
    LOCATION,
    LOCKDOWNS,
    SHOP_KEYS,
    TEMPERATURE_BIN_EDGES,
)
from tillcast.sources.csv_files import write_csv
from tillcast.sources.tables import load_table

CANDIDATE_FEATURES = """
    temp feels_like pressure humidity wind_speed wind_deg wind_gust rain clouds weather_main
    holiday inflation_rate consumption_climate cov_lock unemp_district unemp_centre pedestrians""".split()
RAIN_MEASURES = ("rain_1h", "sum_rain", "mean_rain", "median_rain")
MIN_MAX_FEATURES = (*DAILY_WEATHER, "unemp_district", "consumption_climate")

_NOON_FEATURES = (
    *DAILY_WEATHER,
    "feels_like",
    "pressure",
    "wind_gust",
    "weather_id",
    "weather_main",
)


def _load_noon_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_noon_readings(
        load_table(spark, data_dir, "weather_history"), _NOON_FEATURES
    )


def _load_daily_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_noon_rain_stats(load_table(spark, data_dir, "weather_history"))


# Daily feature sources as (loader, join keys other than the date, feature columns provided).
_DAILY_FEATURE_SOURCES = (
    (covariates.holiday_calendar, (), ("holiday",)),
    (covariates.inflation_readings, (), ("inflation_rate",)),
    (covariates.climate_by_day, (), ("consumption_climate",)),
    (
        covariates.unemployment_by_day,
        DISTRICT_KEYS,
        covariates.UNEMPLOYMENT_RATE_COLUMNS,
    ),
    (_load_noon_weather, LOCATION, (*_NOON_FEATURES, "n_noon")),
    (_load_daily_rain, LOCATION, RAIN_MEASURES),
    (covariates.daily_foot_traffic, LOCATION, ("pedestrians",)),
)
# Features that are known for every date. Dates missing from the holiday calendar count as non-holidays.
CALENDAR_FEATURES = {
    "holiday": "coalesce(holiday, 0)",
    "cov_lock": in_any_interval("ds", LOCKDOWNS),
}


def join_shop_locations(df: DataFrame, data_dir: str) -> DataFrame:
    """Add each shop's ``location_id`` and ``district_id``, null for shops missing from the ``shops`` table."""
    locations_df = load_table(df.sparkSession, data_dir, "shops").selectExpr(
        *SHOP_KEYS, *LOCATION, *DISTRICT_KEYS
    )
    return join_covariates(df, [(locations_df, SHOP_KEYS)])


def join_features(df: DataFrame, data_dir: str, features: Sequence[str]) -> DataFrame:
    """Join features to rows with ``shop_id`` and ``ds``, reading only the required tables. Missing values stay null."""
    joins = []
    for loader, keys, source_features in _DAILY_FEATURE_SOURCES:
        if columns := [name for name in source_features if name in features]:
            joins.append(
                (
                    loader(df.sparkSession, data_dir).selectExpr(*keys, "ds", *columns),
                    [*keys, "ds"],
                )
            )
    base_df = (
        join_shop_locations(df, data_dir)
        if any(join_keys != ["ds"] for _, join_keys in joins)
        else df
    )
    feature_exprs = (
        f"{CALENDAR_FEATURES.get(name, name)} AS {name}" for name in features
    )
    return join_covariates(base_df, joins).selectExpr(*df.columns, *feature_exprs)


def build_training_table(
    daily_df: DataFrame, data_dir: str, features: Sequence[str]
) -> DataFrame:
    """Return ``(shop_id, ds, y, *features)`` for a daily revenue series, filling missing feature values with 0."""
    return fill_missing(
        join_features(daily_df.drop("n_lines"), data_dir, features), features
    )


def load_training_days(
    spark: SparkSession, data_dir: str, features: Sequence[str] = DAILY_FEATURES
) -> DataFrame:
    """Build the training table from all non-outlier days."""
    return build_training_table(load_inlier_days(spark, data_dir), data_dir, features)


def daily_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate that the daily training table is unique per shop and day, and write it to ``daily_features`` as CSV."""
    validated_df = require_unique(
        load_training_days(spark, data_dir), [*SHOP_KEYS, "ds"]
    )
    return write_csv(
        validated_df, f"{resolve_output_dir(spark, output_dir)}/daily_features"
    )


def wide_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exploration table: all trading days with every candidate feature, keeping outliers and nulls."""
    return join_features(
        daily_revenue(spark, data_dir).drop("n_lines"), data_dir, CANDIDATE_FEATURES
    )


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the daily training features per shop. Inflation has spikes, so it uses robust (IQR) scaling."""
    scaled_df = scale_minmax(
        load_training_days(spark, data_dir), SHOP_KEYS, MIN_MAX_FEATURES
    )
    scaled_df = scale_robust(scaled_df, SHOP_KEYS, ["inflation_rate"])
    return scaled_df.select(
        *SHOP_KEYS,
        "ds",
        "y",
        "holiday",
        "cov_lock",
        *MIN_MAX_FEATURES,
        "inflation_rate",
    )


def temperature_bands(
    spark: SparkSession, data_dir: str, edges: Sequence[float] = TEMPERATURE_BIN_EDGES
) -> DataFrame:
    """Bin each training day's noon temperature into an ordinal ``band`` and add its one-hot encoding."""
    binned_df = bin_column(
        load_training_days(spark, data_dir, ["temp"]), "temp", edges, "band"
    )
    return one_hot(binned_df, "band", range(1, len(edges)))


def join_shop_hourly_weather(
    hourly_df: DataFrame, data_dir: str, weather_df: DataFrame
) -> DataFrame:
    """Join each shop's unique location and its weather to hourly revenue. Weather is null where there is no reading."""
    shops_df = load_table(hourly_df.sparkSession, data_dir, "shops")
    return join_hourly_weather(
        hourly_df,
        require_unique(shops_df, SHOP_KEYS),
        build_hourly_weather_features(weather_df),
    )


def hourly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly training table: every sales hour with its weather, validated as unique per shop and hour.

    Uniqueness is checked in two steps: one location per shop, then one row per shop, location and hour. This lets the
    second check reuse the partitioning of the weather join, which avoids another shuffle of the large table.
    """
    weather_df = load_table(spark, data_dir, "weather_history")
    joined_df = join_shop_hourly_weather(
        hourly_revenue(spark, data_dir), data_dir, weather_df
    )
    return require_unique(joined_df, [*LOCATION, "ds", *SHOP_KEYS]).drop(
        "n_lines", *LOCATION
    )
