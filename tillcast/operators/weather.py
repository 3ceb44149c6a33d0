"""Transform raw weather observations and forecast vintages into one row per location and time.

A vintage is a forecast as originally issued: it has an issue time in addition to its valid time ``ds``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, time

from pyspark.sql import DataFrame

from tillcast.functions.dates import at_day_offset
from tillcast.functions.numeric import (
    expected_amount,
    round_aggregate,
    round_half_even,
    sum_or_zero,
)
from tillcast.functions.parsing import parse_date, parse_local_time, parse_utc_time
from tillcast.functions.sql import aggregate, with_columns, with_columns_no_pushdown
from tillcast.operators.cleaning import drop_duplicate_rows, fill_missing, snapshot_at
from tillcast.operators.duplicates import keep_first
from tillcast.operators.joins import join_covariates
from tillcast.operators.series import add_daily_stats
from tillcast.settings import (
    DAILY_WEATHER,
    DAYTIME_HOURS,
    HOURLY_WEATHER,
    LOCATION,
    SHOP_KEYS,
)

PRECIPITATION = ("rain", "snow")

_NOON = time(12)
_LOCATION_TIME_KEYS = (*LOCATION, "ds")
_FORECAST_TIMESTAMP_COLUMNS = {"issued_at": "forecast_dt_iso", "ds": "slice_dt_iso"}
_UTC_SUFFIX = " +0000 UTC"
_EXPECTED_RAIN = expected_amount("rain", "probability")

# SQL expressions for features whose name or type differs from the source column, for observations and forecasts.
_OBSERVED_COLUMN_EXPRS = {
    "humidity": "double(humidity)",
    "wind_deg": "double(wind_deg)",
    "clouds": "double(clouds_all)",
    "clouds_all": "double(clouds_all)",
    "rain": "rain_1h",
}
_FORECAST_COLUMN_EXPRS = {
    "temp": "temperature",
    "clouds_all": "clouds",
    "rain": _EXPECTED_RAIN,
    "rain_1h": _EXPECTED_RAIN,
}

# These measures are integers in the observations, so daily forecasts are rounded to match.
_INTEGER_MEASURES = ("humidity", "clouds", "wind_deg")
_AVERAGED_MEASURES = ("temp", "humidity", "clouds", "wind_speed", "wind_deg")


def get_noon_readings(
    history: DataFrame, columns: Sequence[str] = DAILY_WEATHER
) -> DataFrame:
    """Return the first 12:00:00 reading received per location and date ``ds``, with the reading count ``n_noon``."""
    noon_df = _select_observation_columns(
        _parse_timestamps(
            history.where(_time_equals_expr("dt_iso", _NOON)),
            ds=_extract_date_expr("dt_iso"),
        ),
        columns,
    )
    return keep_first(noon_df, _LOCATION_TIME_KEYS, "reading_id", count_as="n_noon")


def get_hourly_readings(
    history: DataFrame, columns: Sequence[str] = HOURLY_WEATHER
) -> DataFrame:
    """Return the first reading received per location and wall-clock time ``ds``, with the count ``n_readings``."""
    parsed_df = _select_observation_columns(
        _parse_timestamps(history, ds=parse_local_time("dt_iso")), columns
    )
    return keep_first(
        parsed_df, _LOCATION_TIME_KEYS, "reading_id", count_as="n_readings"
    )


def get_precipitation_intervals(history: DataFrame) -> DataFrame:
    """Return ``(location_id, label, first_ds, last_ds)`` for each positive one- or three-hour rain or snow total.

    Intervals span whole hours and end at the hour of the reading. Duplicate and corrected readings are included.
    """
    total_columns = {
        f"{label}_{hours}h": (label, hours)
        for label in PRECIPITATION
        for hours in (1, 3)
    }
    precipitation_df = _parse_timestamps(
        history.where(" OR ".join(f"{name} > 0" for name in total_columns)),
        ds=parse_local_time("dt_iso"),
    )
    stack_args = ", ".join(
        f"'{label}', {hours}, {name}" for name, (label, hours) in total_columns.items()
    )
    unpivoted_df = precipitation_df.selectExpr(
        *_LOCATION_TIME_KEYS,
        f"stack({len(total_columns)}, {stack_args}) AS (label, n_hours, amount)",
    )
    start_expr, end_expr = (
        at_day_offset("ds", hour=hour)
        for hour in ("hour(ds) + 1 - n_hours", "hour(ds)")
    )
    return unpivoted_df.where("amount > 0").selectExpr(
        *LOCATION, "label", f"{start_expr} AS first_ds", f"{end_expr} AS last_ds"
    )


def filter_readings_before(
    history: DataFrame, day: date, hours: tuple[int, int]
) -> DataFrame:
    """Filter to observations before ``day`` and within ``hours``. Comparing raw strings allows date filter pushdown."""
    return history.where(f"dt_iso < '{day}' AND {_hour_between_expr('dt_iso', hours)}")


def build_hourly_weather_features(history: DataFrame) -> DataFrame:
    """Build the hourly model's weather features per location and wall-clock time, filling missing values with 0."""
    return fill_missing(
        get_hourly_readings(history).drop("reading_id", "n_readings"), HOURLY_WEATHER
    )


def join_hourly_weather(
    hourly_df: DataFrame, shops_df: DataFrame, weather_df: DataFrame
) -> DataFrame:
    """Join each shop's location and its features from ``build_hourly_weather_features``.

    Timestamps are matched on wall-clock time, without time zone conversion.
    """
    joined_df = join_covariates(
        hourly_df, [(shops_df, SHOP_KEYS), (weather_df, _LOCATION_TIME_KEYS)]
    )
    return joined_df.selectExpr(*hourly_df.columns, *LOCATION, *HOURLY_WEATHER)


def get_local_time_readings(history: DataFrame) -> DataFrame:
    """Return the first reading received per location and local time ``ds``, filling missing values with 0."""
    utc_df = _parse_timestamps(
        history, utc_time=parse_utc_time("replace(dt_iso, ' UTC')")
    )
    local_df = _select_observation_columns(
        with_columns(utc_df, ds="utc_time + INTERVAL 1 SECOND * timezone"),
        ["utc_time", *HOURLY_WEATHER],
    )
    return fill_missing(
        keep_first(local_df, _LOCATION_TIME_KEYS, "reading_id").drop("reading_id"),
        HOURLY_WEATHER,
    )


def compute_daytime_rain_stats(history: DataFrame) -> DataFrame:
    """Return each daytime reading's ``rain_1h`` with that day's daytime sum, mean and median."""
    daytime_df = get_hourly_readings(
        history.where(_hour_between_expr("dt_iso", DAYTIME_HOURS)), ["rain_1h"]
    )
    return add_daily_stats(
        daytime_df.drop("reading_id", "n_readings"), LOCATION, "rain_1h", "rain"
    )


def get_noon_rain_stats(history: DataFrame) -> DataFrame:
    """Return the noon row of ``compute_daytime_rain_stats`` for each location and date ``ds``."""
    return snapshot_at(compute_daytime_rain_stats(history), _NOON)


def normalize_hourly_forecasts(forecasts: DataFrame) -> DataFrame:
    """Parse UTC forecast timestamps and map the columns to the observation names. Does not deduplicate."""
    is_utc = " AND ".join(
        f"substr({timestamp_col}, 20) = '{_UTC_SUFFIX}'"
        for timestamp_col in _FORECAST_TIMESTAMP_COLUMNS.values()
    )
    timestamp_exprs = {
        name: parse_local_time(timestamp_col)
        for name, timestamp_col in _FORECAST_TIMESTAMP_COLUMNS.items()
    }
    feature_exprs = (
        f"{_FORECAST_COLUMN_EXPRS.get(name, name)} AS {name}" for name in HOURLY_WEATHER
    )
    return _parse_timestamps(forecasts.where(is_utc), **timestamp_exprs).selectExpr(
        *LOCATION, *timestamp_exprs, *feature_exprs
    )


def aggregate_daily_vintages(
    forecasts: DataFrame, issue_hour: int = 0, hours: tuple[int, int] = DAYTIME_HOURS
) -> DataFrame:
    """Compute rounded daytime means and total expected rain per location, ``issue_date`` and valid date ``ds``."""
    daytime_df = _get_daytime_forecasts(
        forecasts, issue_hour, hours, _AVERAGED_MEASURES
    )
    rounded_exprs = {
        name: round_aggregate(agg_expr, 0 if name in _INTEGER_MEASURES else 2)
        for name, agg_expr in _daily_agg_exprs(_AVERAGED_MEASURES).items()
    }
    return aggregate(
        daytime_df,
        [*LOCATION, "issue_date", "date(ds) AS ds"],
        **rounded_exprs,
        n_slices="count(*)",
    )


def aggregate_daily_consensus(
    forecasts: DataFrame, issue_hour: int = 0, hours: tuple[int, int] = DAYTIME_HOURS
) -> DataFrame:
    """Compute daytime means and total expected rain per location and valid date ``ds``, across all issue dates."""
    measures = (*_AVERAGED_MEASURES, "accumulated")
    return aggregate(
        _get_daytime_forecasts(forecasts, issue_hour, hours, measures),
        [*LOCATION, "date(ds) AS ds"],
        first_issue="min(issue_date)",
        n_issues="count(DISTINCT issue_date)",
        **_daily_agg_exprs(measures),
    )


def _time_equals_expr(timestamp_col: str, time_of_day: time) -> str:
    """Build a time-of-day predicate on a timestamp string. Comparing strings avoids parsing non-matching rows."""
    return f"substr({timestamp_col}, 11, 9) = ' {time_of_day.isoformat()}'"


def _hour_between_expr(timestamp_col: str, hours: tuple[int, int]) -> str:
    return f"substr({timestamp_col}, 12, 2) BETWEEN '{hours[0]:02}' AND '{hours[1]:02}'"


def _extract_date_expr(timestamp_col: str) -> str:
    return parse_date(f"substr({timestamp_col}, 1, 10)")


def _parse_timestamps(rows: DataFrame, **timestamp_exprs: str) -> DataFrame:
    """Add parsed timestamp columns and drop rows where any of them fails to parse."""
    return with_columns_no_pushdown(rows, **timestamp_exprs).where(
        " AND ".join(f"{name} IS NOT NULL" for name in timestamp_exprs)
    )


def _select_observation_columns(
    parsed_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return parsed_df.selectExpr(
        *_LOCATION_TIME_KEYS,
        "reading_id",
        *(f"{_OBSERVED_COLUMN_EXPRS.get(name, name)} AS {name}" for name in columns),
    )


def _get_daytime_forecasts(
    forecasts: DataFrame,
    issue_hour: int,
    hours: tuple[int, int],
    measures: Sequence[str],
) -> DataFrame:
    """Return the deduplicated daytime rows of forecasts issued at ``issue_hour``."""
    measure_exprs = [
        f"{round_half_even(name) if name in _INTEGER_MEASURES else _FORECAST_COLUMN_EXPRS.get(name, name)} AS {name}"
        for name in (*measures, "rain")
    ]
    vintages_df = forecasts.where(
        _time_equals_expr("forecast_dt_iso", time(issue_hour))
    )
    daytime_df = vintages_df.where(_hour_between_expr("slice_dt_iso", hours))
    parsed_df = _parse_timestamps(
        daytime_df,
        issue_date=_extract_date_expr("forecast_dt_iso"),
        ds=parse_local_time("slice_dt_iso"),
    )
    # Rows with different UTC offsets are not duplicates. Null out the default offset to reduce shuffle size.
    offset_exprs = [
        f"nullif(substr({timestamp_col}, 20), '{_UTC_SUFFIX}')"
        for timestamp_col in _FORECAST_TIMESTAMP_COLUMNS.values()
    ]
    return drop_duplicate_rows(
        parsed_df, [*LOCATION, "issue_date", "ds", *offset_exprs, *measure_exprs]
    )


def _daily_agg_exprs(measures: Sequence[str]) -> dict[str, str]:
    return {**{name: f"avg({name})" for name in measures}, "rain": sum_or_zero("rain")}
