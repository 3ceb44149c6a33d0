"""End-to-end job tests on small synthetic inputs, with hand-computed expected results."""

from __future__ import annotations

from datetime import date

import pytest

from tests.helpers import rows, write_table
from tillcast.plans import estimates, imported, revenue, weather
from tillcast.sources.tables import SCHEMAS


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, **tables: list[dict]):
        for name in SCHEMAS:
            write_table(str(tmp_path), name, tables.get(name, []))
        return job(spark, str(tmp_path))

    return run_job


def august(day: int) -> date:
    return date(2022, 8, day)


def utc_timestamp(day: int, hour: int) -> str:
    return f"{august(day)} {hour:02}:00:00 +0000 UTC"


def make_sale(
    day: date, cents: int | None, order_time: str = "14:00", shop: int = 1
) -> dict:
    return {
        "shop_id": shop,
        "order_date": day,
        "order_time": order_time,
        "item_price": cents,
    }


def test_revenue_by_day_and_hour(run):
    lines = [make_sale(august(1), 250, "9:05:00")] * 2 + [
        make_sale(august(1), -100, " 09:59 "),
        make_sale(august(1), 30, "n/a"),
    ]
    lines += [make_sale(august(2), None), make_sale(None, 999)]
    daily_df = run(revenue.daily_revenue, till_lines=lines)
    assert rows(daily_df, "ds", "y", "n_lines") == [
        (august(1), 4.3, 4),
        (august(2), 0, 1),
    ]
    hourly_df = run(revenue.hourly_revenue, till_lines=lines).selectExpr(
        "hour(ds) AS hour", "y", "n_lines"
    )
    assert rows(hourly_df) == [(9, 4.0, 3), (14, 0.0, 1)]


def test_horizon_metrics_fill_rolling_window_from_shorter_horizons(run):
    """With 20 scored rows the window size is 2. Horizon 2 has one row, so the mean of horizon 1 fills the other slot."""
    base_row = {
        "shop_id": 1,
        "planner": "chef",
        "estimate_low": 90.0,
        "estimate_high": 120.0,
    }
    estimate_rows = [
        {**base_row, "origin": august(day), "ds": august(day), "estimate": 110.0}
        for day in range(1, 20)
    ]
    estimate_rows.append(
        {
            **base_row,
            "origin": august(1),
            "ds": august(2),
            "estimate": 70.0,
            "estimate_high": None,
        }
    )
    lines = [make_sale(august(day), 10_000) for day in range(1, 20)]
    horizon_1, horizon_2 = rows(
        run(
            estimates.horizon_metrics, till_lines=lines, planner_estimates=estimate_rows
        )
    )
    assert horizon_1[2:] == pytest.approx((1, 100, 10, 10, 0.1, 0.1, 20 / 210, 1))
    assert horizon_2[2:] == pytest.approx(
        (2, 500, 500**0.5, 20, 0.2, 0.1, (20 / 210 + 60 / 170) / 2, 0.5)
    )


def test_weather_audit_counts_hours_with_missing_or_duplicate_readings(run):
    lines = [
        make_sale(august(1), cents, f"{hour}:30")
        for hour, cents in [(12, 100), (13, 200), (14, 300), (14, 50)]
    ]
    readings = [
        {"location_id": 5, "dt_iso": utc_timestamp(1, hour)}
        for hour in (13, 14, 14, 14, 15)
    ]
    audit_df = run(
        weather.weather_match_audit,
        till_lines=[*lines, make_sale(august(1), 700, shop=2)],
        shops=[{"shop_id": 1, "location_id": 5}],
        weather_history=[
            {"reading_id": reading_id, **reading}
            for reading_id, reading in enumerate(readings)
        ],
    )
    assert rows(audit_df) == [(1, 2022, 3, 1, 1, 5, 7.0), (2, 2022, 1, 1, 0, 1, 0.0)]


def test_pooled_vintages_weight_distinct_daytime_slices_equally(run):
    def make_forecast(
        issued_at: tuple,
        hour: int,
        temperature,
        clouds=None,
        rain=None,
        probability=None,
    ) -> dict:
        keys = {
            "location_id": 5,
            "forecast_dt_iso": utc_timestamp(*issued_at),
            "slice_dt_iso": utc_timestamp(9, hour),
        }
        return {
            **keys,
            "temperature": temperature,
            "clouds": clouds,
            "rain": rain,
            "probability": probability,
        }

    included = [make_forecast((1, 0), 8, 10, 2.5, 4, 0.5)] * 2
    included += [
        make_forecast((1, 0), 22, 20, 3.5, 9),
        make_forecast((3, 0), 12, 36, None, 2, 0.25),
    ]
    excluded = [
        make_forecast((1, 0), 7, 99),
        make_forecast((1, 0), 23, 99),
        make_forecast((2, 6), 12, 99),
    ]
    pooled_df = run(weather.pooled_vintages, weather_forecasts=included + excluded)
    assert rows(pooled_df) == [
        (5, august(9), august(1), 2, 22.0, None, 3.0, None, None, None, 2.5)
    ]


def test_imported_model_null_or_zero_divisor_nulls_only_dependent_columns(run):
    base_model = {
        "shop_id": 1,
        "origin": august(11),
        "growth": "linear",
        "t_start": august(1),
        "t_days": 5,
    }
    base_model |= {
        "y_scale": 100.0,
        "k": 1.0,
        "m": 1.0,
        "changepoints": [(1.0, 2.0), (3.0, 9.0)],
    }
    fourier_term = ("daily", "multiplicative", 1.0, 1, 0.0, 0.1)
    regressor = ("holiday", "additive", 0.5, 0.25, 0.3)
    base_model |= {"waves": [fourier_term, fourier_term], "regressors": [regressor]}
    cases = [
        ({}, (500, 0.2, 60, 660)),
        ({"waves": [], "regressors": [], "changepoints": []}, (300, 0, 0, 300)),
        ({"growth": "logistic", "cap": 800.0, "m": -4.0}, (400, 0.2, 60, 540)),
        ({"growth": "logistic"}, (None, 0.2, 60, None)),
        ({"t_days": 0}, (None, 0.2, 60, None)),
        ({"changepoints": [(None, 1.0)]}, (None, 0.2, 60, None)),
        (
            {"waves": [("daily", "multiplicative", 0.0, 1, 0.0, 0.1)]},
            (500, None, 60, None),
        ),
        (
            {"regressors": [("holiday", "additive", 0.5, 0.0, 0.3)]},
            (500, 0.2, None, None),
        ),
        (
            {"regressors": [("Holiday", "additive", 0.5, 0.25, 0.3)]},
            (500, 0.2, None, None),
        ),
        (
            {"regressors": [("temp", "multiplicative", 0.0, 1.0, 0.0)]},
            (500, None, 0, None),
        ),
    ]
    models = [
        {**base_model, **overrides, "model_id": model_id}
        for model_id, (overrides, _) in enumerate(cases)
    ]
    holidays = [{"ds": august(11), "holiday": 1}]
    forecast_df = run(
        imported.imported_model_forecast, imported_models=models, holidays=holidays
    )
    first_day_rows = rows(forecast_df.where("day(ds) = 11").drop("ds", "shop_id"))
    assert [row[1:] for row in first_day_rows] == [
        pytest.approx(expected) for _, expected in cases
    ]
