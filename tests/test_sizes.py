"""Tests that known relative series sizes are recovered regardless of seasonality and which other shops were open."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tests.helpers import make_df, rows
from tillcast.operators.sizes import get_latest_sizes, compute_relative_sizes

ORIGIN = date(2022, 8, 1)
DAILY_SCHEMA = "shop string, ds date, y double"

pytestmark = pytest.mark.usefixtures("spark")


def compute_latest_sizes(records: list[tuple], **kwargs) -> dict[str, float]:
    history_df = make_df(
        DAILY_SCHEMA,
        [(shop, ORIGIN - timedelta(days_ago), y) for shop, days_ago, y in records],
    )
    return dict(
        rows(
            get_latest_sizes(
                compute_relative_sizes(history_df, ["shop"], ORIGIN, **kwargs), ["shop"]
            )
        )
    )


def test_sizes_are_robust_to_seasonality_and_large_shop_closures():
    def make_sales(shop: str, size: float, day_offsets: range) -> list[tuple]:
        return [
            (shop, days_ago, size * (1000.0 - 10 * days_ago))
            for days_ago in day_offsets
        ]

    records = (
        make_sales("plain", 1, range(1, 90))
        + make_sales("large", 3, range(2, 90, 2))
        + make_sales("young", 0.5, range(1, 9, 2))
    )
    sizes = compute_latest_sizes(records, prior_days=1e-6)
    relative_sizes = {shop: size / sizes["plain"] for shop, size in sizes.items()}
    assert relative_sizes == pytest.approx(
        {"plain": 1, "large": 3, "young": 0.5}, rel=0.1
    )


def test_latest_sizes_use_only_last_period_before_origin():
    steady = [("steady", days_ago, 100.0) for days_ago in range(-5, 21)]
    grown = [
        ("grown", days_ago, 1e6 if days_ago < 1 else 300.0 if days_ago <= 10 else 100.0)
        for days_ago in range(-5, 21)
    ]
    assert compute_latest_sizes(
        steady + grown, period_days=10, prior_days=1e-9
    ) == pytest.approx({"steady": 0.5, "grown": 1.5})


def test_sizes_are_positive_and_omit_series_without_revenue_history():
    sizes = compute_latest_sizes(
        [
            ("idle", 1, 0.0),
            ("busy", 1, 50.0),
            ("alone", 2, 0.0),
            ("blank", 1, None),
            ("later", 0, 9.0),
        ]
    )
    assert (
        set(sizes) == {"idle", "busy", "alone"}
        and 0 < sizes["idle"] < sizes["alone"] == 1 < sizes["busy"]
    )
    assert compute_latest_sizes([]) == {}
