"""Jobs that prepare and audit weather observations and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.dates import lead_day
from tillcast.functions.numeric import sum_or_zero, to_cents, to_euros
from tillcast.functions.sql import aggregate, with_columns
from tillcast.operators.cleaning import drop_duplicate_rows, fill_missing
from tillcast.operators.duplicates import flag_duplicates, get_first_occurrence_ids
from tillcast.operators.joins import join_covariates, disable_broadcast
from tillcast.operators.metrics import compute_accuracy
from tillcast.operators.statistics import profile, value_counts
from tillcast.operators.weather import (
    aggregate_daily_consensus,
    compute_daytime_rain_stats,
    get_hourly_readings,
    normalize_hourly_forecasts,
    get_local_time_readings,
    get_noon_readings,
    get_noon_rain_stats,
    aggregate_daily_vintages,
)
from tillcast.plans.revenue import hourly_revenue
from tillcast.session import resolve_output_dir
from tillcast.settings import DAILY_WEATHER, HORIZON_DAYS, LOCATION, SHOP_KEYS
from tillcast.sources.csv_files import write_csv
from tillcast.sources.tables import load_table

MEASUREMENT_COLUMNS = """
    temp visibility dew_point feels_like temp_min temp_max pressure sea_level grnd_level humidity
    wind_speed wind_deg wind_gust rain_1h rain_3h snow_1h snow_3h clouds_all""".split()
SKILL_FEATURES = ("temp", "humidity", "clouds", "wind_speed", "rain")


def daily_weather(spark: SparkSession, data_dir: str, rain: str = "noon") -> DataFrame:
    """Return the first noon reading received per location and day, keeping nulls, with no fallback to other hours.

    Set ``rain`` to ``sum``, ``mean`` or ``median`` to use that daytime rainfall aggregate instead of the noon value.
    """
    history = load_table(spark, data_dir, "weather_history")
    noon_readings = get_noon_readings(
        history, [*DAILY_WEATHER, "weather_id", "weather_main"]
    )
    if rain == "noon":
        return noon_readings
    joined = join_covariates(
        noon_readings, [(get_noon_rain_stats(history), [*LOCATION, "ds"])]
    )
    return with_columns(joined, rain=f"{rain}_rain").selectExpr(*noon_readings.columns)


def daytime_rain_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rainfall of each reading from 8:00 to 22:59, along with that day's total, mean and median."""
    return compute_daytime_rain_stats(load_table(spark, data_dir, "weather_history"))


def hourly_weather_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert readings to each location's local time so that they align with till timestamps."""
    return get_local_time_readings(load_table(spark, data_dir, "weather_history"))


def weather_duplicate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings with a duplicate location and timestamp, and those that exactly duplicate an earlier reading."""
    history = load_table(spark, data_dir, "weather_history")
    duplicate_flags = flag_duplicates(
        history.select("reading_id", *LOCATION, "dt"), [*LOCATION, "dt"], "reading_id"
    )
    first_occurrences = with_columns(
        get_first_occurrence_ids(history, "reading_id"), is_copy="false"
    )
    flagged = duplicate_flags.join(
        disable_broadcast(first_occurrences), "reading_id", "left"
    )
    return with_columns(
        flagged, occurrence="int(occurrence)", is_copy="coalesce(is_copy, true)"
    )


def weather_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each weather condition and description per location, ranked by descending frequency."""
    history = load_table(spark, data_dir, "weather_history")
    return value_counts(history, LOCATION, ["weather_main", "weather_description"])


def weather_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measurement per location: completeness, mean, standard deviation, range and exact quartiles."""
    return profile(
        load_table(spark, data_dir, "weather_history"), LOCATION, MEASUREMENT_COLUMNS
    )


def weather_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales hours with zero or multiple readings, and revenue overcounted by join fan-out, per shop and year."""
    readings = disable_broadcast(
        get_hourly_readings(load_table(spark, data_dir, "weather_history"), columns=())
    )
    sales_hours = join_covariates(
        hourly_revenue(spark, data_dir),
        [
            (load_table(spark, data_dir, "shops"), SHOP_KEYS),
            (readings, [*LOCATION, "ds"]),
        ],
    )
    return aggregate(
        sales_hours,
        [*SHOP_KEYS, "year(ds) AS cal_year"],
        n_hours="count(*)",
        n_unmatched="count_if(n_readings IS NULL)",
        n_multiple="count_if(n_readings > 1)",
        n_merged="sum(coalesce(n_readings, 1))",
        excess_revenue=to_euros(sum_or_zero(f"{to_cents('y')} * (n_readings - 1)")),
    )


def daily_vintages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the daytime hours of each midnight forecast by day and write them as CSV to ``daily_vintages``."""
    vintages = aggregate_daily_vintages(
        load_table(spark, data_dir, "weather_forecasts")
    )
    return write_csv(
        vintages, f"{resolve_output_dir(spark, output_dir)}/daily_vintages"
    )


def hourly_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated hourly forecasts for all vintages, with expected rain and the observations' column names."""
    return drop_duplicate_rows(
        normalize_hourly_forecasts(load_table(spark, data_dir, "weather_forecasts"))
    )


def pooled_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all midnight forecasts into one consensus row per location and day."""
    return aggregate_daily_consensus(load_table(spark, data_dir, "weather_forecasts"))


def weather_forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE and RMSE by lead day between weather forecasts (inference data) and noon readings (training data)."""
    noon_readings = fill_missing(
        get_noon_readings(
            load_table(spark, data_dir, "weather_history"), SKILL_FEATURES
        ),
        ["rain"],
    )
    vintages = aggregate_daily_vintages(
        load_table(spark, data_dir, "weather_forecasts")
    )
    feature_structs = ", ".join(
        f"struct('{name}' AS feature, v.{name} AS yhat, n.{name} AS y_true)"
        for name in SKILL_FEATURES
    )
    forecast_vs_actual = (
        vintages.alias("v")
        .join(noon_readings.alias("n"), [*LOCATION, "ds"])
        .selectExpr(
            *LOCATION,
            f"{lead_day('issue_date', 'ds')} AS lead_day",
            f"inline(array({feature_structs}))",
        )
        .where(
            f"lead_day BETWEEN 1 AND {HORIZON_DAYS} AND yhat IS NOT NULL AND y_true IS NOT NULL"
        )
    )
    group_keys = [*LOCATION, "lead_day", "feature"]
    return compute_accuracy(forecast_vs_actual, group_keys).selectExpr(
        *group_keys, "n_scored AS n", "mae", "rmse"
    )
