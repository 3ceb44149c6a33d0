"""Point-in-time tests on the edge-case tables.

Predictions must not depend on data from the forecast origin onward, or on other shops.
"""

from __future__ import annotations

import shutil
from datetime import date

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests import awkward
from tests.helpers import rows
from tillcast.plans import forecasts
from tillcast.settings import SUMMER_ORIGIN
from tillcast.sources.snapshots import read_latest_snapshot

PERTURBED_FUTURE_SQL = {
    "till_lines": f"""
        SELECT * REPLACE (if(order_date >= '{SUMMER_ORIGIN}', item_price * 5 // 4, item_price) AS item_price)
        FROM till_lines WHERE shop_id != {awkward.CONSTANT_SHOP} ORDER BY order_time""",
    "weather_history": f"SELECT * REPLACE (if(dt_iso >= '{SUMMER_ORIGIN}', -temp, temp) AS temp) FROM weather_history",
    "inflation": f"SELECT ds, if(ds >= '{SUMMER_ORIGIN}', 99, inflation_rate) AS inflation_rate FROM inflation",
}


def test_skipped_shops_are_reported_with_reason(spark, awkward_dir, tmp_path):
    forecast_df = forecasts.daily_forecast(spark, awkward_dir, output_dir=str(tmp_path))
    assert dict(
        rows(
            read_latest_snapshot(spark, str(tmp_path / "skipped_shops")),
            "shop_id",
            "status",
        )
    ) == {
        awkward.ONE_DAY_SHOP: "short",
        awkward.OUTLIER_SHOP: "closed",
        awkward.CLOSED_SHOP: "closed",
        9: "closed",
    }
    row_counts = dict(rows(forecast_df.groupBy("shop_id").count()))
    assert row_counts == dict.fromkeys(
        [1, awkward.CONSTANT_SHOP, awkward.UNREGISTERED_SHOP, awkward.THREE_DAY_SHOP],
        16,
    )


def test_forecasts_future_dates_without_actuals(spark, awkward_dir):
    forecast_df = forecasts.daily_forecast(
        spark, awkward_dir, date(2022, 10, 14), require_open=False
    )
    shop_pdf = forecast_df.where(f"shop_id = {awkward.CONSTANT_SHOP}").toPandas()
    assert (
        len(shop_pdf) == 16
        and shop_pdf.y_true.isna().all()
        and shop_pdf.yhat.notna().any()
    )
