"""Data for exploratory charts: revenue and feature distributions, and feature correlations with revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.numeric import to_cents, to_euros
from tillcast.functions.sql import with_columns, literal
from tillcast.operators.cleaning import filter_outliers, normalize_types, union_tables
from tillcast.operators.correlation import (
    correlation_matrix,
    rank_categories,
    rank_features,
)
from tillcast.operators.distributions import (
    binned_kernel_density,
    density_grid,
    histogram,
    kernel_density,
)
from tillcast.operators.revenue import filter_regular_hours
from tillcast.operators.series import add_lags
from tillcast.operators.statistics import (
    QUARTILES,
    approximate_profile,
    box_stats,
    describe_series,
    profile,
)
from tillcast.operators.wide_correlation import wide_correlation_matrix
from tillcast.plans.features import (
    CANDIDATE_FEATURES,
    RAIN_MEASURES,
    join_features,
    load_training_days,
    wide_features,
)
from tillcast.plans.revenue import daily_revenue, hourly_revenue, load_inlier_days
from tillcast.session import materialize, resolve_output_dir
from tillcast.settings import DAILY_FEATURES, REPORT_REVENUE_BOUNDS, SHOP_KEYS
from tillcast.sources.csv_files import write_csv
from tillcast.sources.tables import load_table

_DENSITY_EPSILON = 1e-12
_NUMERIC_COLUMNS = (
    "y",
    *(name for name in CANDIDATE_FEATURES if name != "weather_main"),
)


def revenue_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each shop's ``raw`` and ``cleaned`` daily revenue, writing the latter to ``cleaned_revenue`` as CSV."""
    raw_df = materialize(daily_revenue(spark, data_dir).drop("n_lines"))
    cleaned_df = filter_outliers(raw_df, "y", *REPORT_REVENUE_BOUNDS, inclusive=False)
    write_csv(cleaned_df, f"{resolve_output_dir(spark, output_dir)}/cleaned_revenue")
    stages_df = union_tables(
        [
            with_columns(raw_df, stage="'raw'"),
            with_columns(cleaned_df, stage="'cleaned'"),
        ]
    )
    return describe_series(stages_df, [*SHOP_KEYS, "stage"], "y")


def revenue_histogram(spark: SparkSession, data_dir: str, bins: int = 15) -> DataFrame:
    """Compute an equal-width histogram of each shop's daily revenue, including outliers."""
    counts_df = histogram(
        with_columns(daily_revenue(spark, data_dir), cents=to_cents("y")),
        SHOP_KEYS,
        ["cents"],
        bins,
    )
    bin_low, bin_high = (
        to_euros(f"lo + {edge_index} * (hi - lo) / {bins}")
        for edge_index in ("(bin - 1)", "bin")
    )
    return counts_df.selectExpr(
        *SHOP_KEYS, "bin", f"{bin_low} AS bin_low", f"{bin_high} AS bin_high", "n"
    )


def feature_histograms(spark: SparkSession, data_dir: str, bins: int = 5) -> DataFrame:
    """Compute coarse histograms of each shop's revenue and daily features, to help choose a scaling method."""
    columns = ["y", *DAILY_FEATURES]
    training_df = normalize_types(
        load_training_days(spark, data_dir), dict.fromkeys(columns, "double")
    )
    return histogram(training_df, SHOP_KEYS, columns, bins)


def revenue_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Compute a kernel density estimate of each shop's daily revenue, including outliers."""
    density_df = kernel_density(daily_revenue(spark, data_dir), SHOP_KEYS, "y", points)
    return with_columns(
        density_df.drop("n"),
        density=f"if(density < {literal(_DENSITY_EPSILON)}, 0, density)",
    )


def revenue_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of each shop's cleaned daily revenue, computed in cents so the fences are exact."""
    cleaned_df = filter_outliers(
        daily_revenue(spark, data_dir), "y", *REPORT_REVENUE_BOUNDS, inclusive=False
    )
    stats_df = box_stats(
        with_columns(cleaned_df, cents=to_cents("y")), SHOP_KEYS, "cents"
    )
    return with_columns(
        stats_df,
        **{
            name: to_euros(name) for name in (*QUARTILES, "whisker_low", "whisker_high")
        },
    )


def revenue_density_grid(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Compute a chain-wide 2D histogram of date and daily revenue for a heat map, excluding outliers."""
    points_df = load_inlier_days(spark, data_dir).selectExpr(
        "unix_date(ds) AS date", f"{to_cents('y')} AS revenue"
    )
    return density_grid(materialize(points_df), "date", "revenue", (bins, bins))


def approx_line_price_profile(
    spark: SparkSession, data_dir: str, sketch: bool = False
) -> DataFrame:
    """Profile each shop's till line amounts in cents. Quartiles are observed prices, without interpolation.

    Menu prices have low cardinality, so counting them is both faster than a quantile sketch and exact in rank. For
    high-cardinality amounts, ``sketch`` shuffles far less data, with a rank error of 0.1%.
    """
    lines_df = load_table(spark, data_dir, "till_lines").where("item_price IS NOT NULL")
    if sketch:
        return approximate_profile(lines_df, SHOP_KEYS, "item_price")
    casts = [f"bigint({name}) AS {name}" for name in ("minimum", *QUARTILES, "maximum")]
    return profile(lines_df, SHOP_KEYS, ["item_price"], interpolate=False).selectExpr(
        *SHOP_KEYS, "n", "mean", *casts
    )


def approx_hourly_revenue_density(
    spark: SparkSession, data_dir: str, points: int = 200
) -> DataFrame:
    """Estimate the chain-wide revenue density for each trading hour, accurate to within 1% of each curve's peak."""
    hourly_df = with_columns(
        filter_regular_hours(hourly_revenue(spark, data_dir)), hour_of_day="hour(ds)"
    )
    return binned_kernel_density(hourly_df, ["hour_of_day"], "y", points)


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's correlation matrix of revenue and numeric candidate features, to find redundant features."""
    return correlation_matrix(
        wide_features(spark, data_dir), SHOP_KEYS, _NUMERIC_COLUMNS
    )


def lagged_correlation_matrix(
    spark: SparkSession, data_dir: str, max_lag: int = 14, by_shop: bool = False
) -> DataFrame:
    """Compute the correlation matrix of revenue, numeric candidate features and their lags up to ``max_lag`` days.

    Shows how long weather and sales effects persist, and which lags are redundant. Shops are pooled unless ``by_shop``.
    """
    lagged_df = add_lags(
        wide_features(spark, data_dir).select(*SHOP_KEYS, "ds", *_NUMERIC_COLUMNS),
        SHOP_KEYS,
        _NUMERIC_COLUMNS,
        max_lag,
    )
    return wide_correlation_matrix(
        lagged_df,
        SHOP_KEYS if by_shop else (),
        lagged_df.drop(*SHOP_KEYS, "ds").columns,
    )


def feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the daily features by their signed correlation with each shop's revenue."""
    return rank_features(
        load_training_days(spark, data_dir), SHOP_KEYS, "y", DAILY_FEATURES
    ).drop("n")


def rain_measure_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the rain measures (noon reading and daytime sum, mean, median) by correlation with each shop's revenue."""
    daily_df = join_features(daily_revenue(spark, data_dir), data_dir, RAIN_MEASURES)
    return rank_features(
        daily_df, SHOP_KEYS, "y", RAIN_MEASURES, digits=9
    ).withColumnRenamed("feature", "measure")


def weather_code_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the one-hot encoded noon weather codes by their correlation with each shop's revenue."""
    daily_df = join_features(
        daily_revenue(spark, data_dir), data_dir, ["weather_id", "n_noon"]
    )
    observed_df = daily_df.where("n_noon IS NOT NULL")
    return rank_categories(observed_df, SHOP_KEYS, "y", "weather_id").withColumnRenamed(
        "n", "n_days"
    )
