"""Calendar, economic and foot-traffic covariates, with one row per location or district and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.dates import in_any_interval
from tillcast.functions.parsing import (
    DAY_FIRST_DATE,
    parse_date,
    parse_percent,
    parse_utc_time,
)
from tillcast.functions.sql import aggregate, with_columns, with_columns_no_pushdown
from tillcast.operators.cleaning import drop_duplicate_rows
from tillcast.operators.joins import join_asof
from tillcast.operators.series import upsample_ffill
from tillcast.plans.revenue import daily_revenue
from tillcast.session import resolve_output_dir
from tillcast.settings import (
    DISTRICT_KEYS,
    HARD_LOCKDOWNS,
    LOCATION,
    LOCKDOWNS,
    PARTIAL_LOCKDOWNS,
    SHOP_KEYS,
)
from tillcast.sources.csv_files import write_csv
from tillcast.sources.tables import load_table

UNEMPLOYMENT_RATE_COLUMNS = ("unemp_district", "unemp_centre")


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one ``holiday`` flag per listed date. If holidays share a date, a non-working one takes precedence."""
    return aggregate(
        load_table(spark, data_dir, "holidays"), ["ds"], holiday="max(holiday)"
    )


def inflation_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``inflation_rate`` for each available date."""
    return load_table(spark, data_dir, "inflation")


def climate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``consumption_climate`` index by effective date."""
    return load_table(spark, data_dir, "consumer_climate")


def climate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the consumer climate index to daily frequency between the first and last readings."""
    return upsample_ffill(climate_readings(spark, data_dir))


def unemployment_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each district's deduplicated monthly reports by effective date, with rates as fractions."""
    date_expr = f"{parse_date('report_date', DAY_FIRST_DATE)} AS ds"
    rate_exprs = [
        f"{parse_percent(rate_col)} AS {rate_col}"
        for rate_col in UNEMPLOYMENT_RATE_COLUMNS
    ]
    return drop_duplicate_rows(
        load_table(spark, data_dir, "unemployment"),
        [*DISTRICT_KEYS, date_expr, *rate_exprs],
    ).where("ds IS NOT NULL")


def unemployment_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill unemployment rates to daily frequency between each district's first and last reports."""
    return upsample_ffill(unemployment_readings(spark, data_dir), DISTRICT_KEYS)


def unemployment_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``unemployment_by_day`` as CSV to ``unemployment_daily``. Unparseable rates are carried forward as null."""
    daily_df = unemployment_by_day(spark, data_dir).select(
        *DISTRICT_KEYS, "ds", "reading_date", *UNEMPLOYMENT_RATE_COLUMNS
    )
    return write_csv(
        daily_df, f"{resolve_output_dir(spark, output_dir)}/unemployment_daily"
    )


def step_covariates_asof(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """As-of join consumer climate and unemployment to each trading day, and write CSV to ``step_covariates``.

    After a series' last reading, its value column is null and its ``_extended`` column is forward-filled.
    """

    def join_covariate(
        days_df: DataFrame,
        readings_df: DataFrame,
        keys: tuple[str, ...],
        value_col: str,
        prefix: str,
    ) -> DataFrame:
        series_df = readings_df.select(*keys, "ds", value_col)
        joined_df = join_asof(
            days_df,
            series_df,
            keys,
            extend=True,
            date_as=f"{prefix}_date",
            current_as="is_current",
        )
        current_value_expr = f"if(is_current, {value_col}, NULL) AS {value_col}"
        return joined_df.selectExpr(
            *days_df.columns,
            f"{prefix}_date",
            current_value_expr,
            f"{value_col} AS {prefix}_extended",
        )

    districts_df = load_table(spark, data_dir, "shops").select(
        *SHOP_KEYS, *DISTRICT_KEYS
    )
    days_df = (
        daily_revenue(spark, data_dir)
        .select(*SHOP_KEYS, "ds")
        .join(districts_df, list(SHOP_KEYS), "left")
    )
    days_df = join_covariate(
        days_df, climate_readings(spark, data_dir), (), "consumption_climate", "climate"
    )
    days_df = join_covariate(
        days_df,
        unemployment_readings(spark, data_dir),
        DISTRICT_KEYS,
        "unemp_district",
        "unemp",
    )
    return write_csv(
        days_df.drop(*DISTRICT_KEYS),
        f"{resolve_output_dir(spark, output_dir)}/step_covariates",
    )


def lockdown_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trading day's revenue with 0/1 flags for hard, partial and any lockdown."""
    lockdown_periods = {
        "hard_lock": HARD_LOCKDOWNS,
        "partial_lock": PARTIAL_LOCKDOWNS,
        "cov_lock": LOCKDOWNS,
    }
    flag_exprs = {
        name: in_any_interval("ds", intervals)
        for name, intervals in lockdown_periods.items()
    }
    return with_columns(daily_revenue(spark, data_dir).drop("n_lines"), **flag_exprs)


def daily_foot_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate measurements and sum pedestrian counts per location and UTC day."""
    measurements_df = drop_duplicate_rows(load_table(spark, data_dir, "foot_traffic"))
    parsed_df = with_columns_no_pushdown(
        measurements_df, ds=f"date({parse_utc_time('time_of_measurement')})"
    ).where("ds IS NOT NULL")
    return aggregate(
        parsed_df,
        [*LOCATION, "ds"],
        pedestrians="sum(pedestrians_count)",
        n_measurements="count(*)",
    )
