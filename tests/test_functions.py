"""Test edge cases of the scalar SQL expressions. The malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.helpers import make_df
from tillcast.functions import dates, numeric, parsing
from tillcast.functions.sql import literal, quoted
from tillcast.settings import LOCKDOWNS

pytestmark = pytest.mark.usefixtures("spark")


def assert_expression_results(expression: str, input_type: str, cases: dict) -> None:
    """Assert that an expression over the column ``x`` maps each key of ``cases`` to its value."""
    input_df = make_df(f"x {input_type}", [(value,) for value in cases])
    assert dict(input_df.selectExpr("x", expression).collect()) == cases


def test_parse_date_requires_valid_date_and_exact_format():
    invalid_cases = dict.fromkeys(
        [
            "2021-02-29",
            "2020-2-09",
            "2020-02-29 ",
            "2020-02-29\n",
            "0000-01-01",
            "2020",
            "",
            None,
        ]
    )
    assert_expression_results(
        parsing.parse_date("x"),
        "string",
        {"2020-02-29": date(2020, 2, 29), **invalid_cases},
    )


def test_day_first_dates_are_not_parsed_month_first():
    cases = {
        "01/02/2016": date(2016, 2, 1),
        "02/13/2016": None,
        "1/2/2016": None,
        "01-02-2016": None,
    }
    assert_expression_results(
        parsing.parse_date("x", parsing.DAY_FIRST_DATE), "string", cases
    )


def test_parse_local_time_ignores_offset_and_session_time_zone():
    time_in_dst_gap = datetime(2022, 3, 27, 1, 30)
    cases = {
        "2022-03-27 01:30:00 +0900 UTC": time_in_dst_gap,
        "2022-03-27 24:00:00": None,
        "2022-03-27": None,
    }
    assert_expression_results(parsing.parse_local_time("x"), "string", cases)


def test_parse_utc_time_applies_offset():
    cases = {
        "2022-07-31 00:00:00 +0200": datetime(2022, 7, 30, 22),
        "2022-07-31 23:45:00 -0030": datetime(2022, 8, 1, 0, 15),
        "2022-07-31 00:00:00 +0260": None,
        "2022-07-31 00:00:00": None,
    }
    assert_expression_results(parsing.parse_utc_time("x"), "string", cases)


def test_parse_utc_time_converts_to_target_time_zone():
    cases = {
        "2022-07-31 06:00:00 +0000": datetime(2022, 7, 31, 8),
        "2022-01-31 06:00:00 +0000": datetime(2022, 1, 31, 7),
    }
    assert_expression_results(
        parsing.parse_utc_time("x", "Europe/Rome"), "string", cases
    )


def test_parse_hour_uses_text_before_first_colon():
    invalid_cases = dict.fromkeys(
        ["24:10:00", "n/a", "-1:00", "+3:00", "007:00", "15.42", "", None]
    )
    assert_expression_results(
        parsing.parse_hour("x"),
        "string",
        {"9:05:00": 9, "23:59:59": 23, " 04 :x": 4, "7": 7, **invalid_cases},
    )


def test_parses_percent_decimal_and_cents():
    assert_expression_results(
        parsing.parse_percent("x"),
        "string",
        {"9,5": 0.095, " 7.25 ": 0.0725, "-1": None, "4,": None, "1e2": None},
    )
    assert_expression_results(
        parsing.parse_decimal("x"),
        "string",
        {"-1,5": -1.5, "3": 3.0, ".5": None, "NaN": None},
    )
    assert_expression_results(
        parsing.parse_cents("x"),
        "string",
        {"-250": -250, "9" * 12: 10**12 - 1, "9" * 13: None, "2.5": None},
    )


def test_calendar_columns_use_calendar_year_and_iso_week(spark):
    labels = (
        spark.range(1)
        .selectExpr(*dates.calendar_columns("DATE '2022-01-01'").values())
        .first()
    )
    assert tuple(labels) == (2022, "Winter", "January", 52, "Saturday")


def test_at_day_offset_and_epoch_days_ignore_dst():
    assert_expression_results(
        dates.at_day_offset("x", -1, 6),
        "timestamp_ntz",
        {datetime(2022, 3, 28, 13, 5): datetime(2022, 3, 27, 6)},
    )
    assert_expression_results(
        dates.epoch_days("x"),
        "timestamp_ntz",
        {datetime(2022, 3, 27, 18): 19078.75, datetime(1969, 12, 31): -1.0},
    )
    assert_expression_results(
        dates.epoch_days("x"), "date", {date(2022, 7, 1): 19174.0}
    )


def test_interval_bounds_are_inclusive():
    cases = {
        date(2020, 3, 21): 0,
        date(2020, 3, 22): 1,
        date(2020, 5, 3): 1,
        date(2020, 5, 4): 0,
        None: 0,
    }
    assert_expression_results(dates.in_any_interval("x", LOCKDOWNS), "date", cases)
    assert_expression_results(
        dates.in_any_interval("x", []), "date", {date(2020, 3, 22): 0}
    )


def test_rounds_half_to_even():
    assert_expression_results(
        numeric.round_half_even("x"),
        "double",
        {2.5: 2.0, 3.5: 4.0, -2.5: -2.0, None: None},
    )
    assert_expression_results(
        numeric.round_half_even("x", 2), "double", {1.015: 1.01, 0.125: 0.12}
    )


def test_round_aggregate_is_independent_of_summation_order():
    cases = {0.125 - 1e-16: 0.12, 0.125: 0.12, 0.125 + 1e-16: 0.12, 0.1250001: 0.13}
    assert_expression_results(numeric.round_aggregate("x", 2), "double", cases)


def test_clip_lower_and_truncate_preserve_nulls():
    assert_expression_results(
        numeric.clip_lower("x", 200.0),
        "double",
        {150.0: 200.0, 250.0: 250.0, None: None},
    )
    assert_expression_results(
        numeric.truncate("x"), "double", {3.9: 3, -3.9: -3, None: None}
    )


def test_percent_error_is_null_when_actual_is_zero():
    assert_expression_results(
        numeric.error_columns("150D", "x")["pct_error"],
        "double",
        {200.0: -25.0, 0.0: None, None: None},
    )


def test_cents_round_trip_through_euros():
    assert_expression_results(
        numeric.to_cents(numeric.to_euros("x")),
        "bigint",
        {cents: cents for cents in (1, -29, 230001, 10**13 + 7)},
    )


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "back\\slash\\",
        "",
        1e-9,
        -0.1,
        7,
        True,
        None,
        date(2022, 8, 1),
        [1.5, 2.0],
    ],
)
def test_literals_round_trip(spark, value):
    name = "odd `name`.1"
    assert (
        spark.range(1).selectExpr(f"{literal(value)} AS {quoted(name)}").first()[name]
        == value
    )
