"""Revenue time series and calendar reports built from till lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.dates import calendar_columns
from tillcast.functions.numeric import sum_or_zero, to_euros
from tillcast.functions.sql import with_columns
from tillcast.operators.cleaning import clean_records
from tillcast.operators.joins import join_on_common_columns
from tillcast.operators.revenue import (
    IS_REGULAR_DAY,
    revenue_by_calendar_labels,
    rollup_calendar_revenue,
    revenue_by_day,
    revenue_by_hour,
)
from tillcast.operators.series import complete_calendar
from tillcast.session import materialize
from tillcast.settings import MAX_LINE_PRICE, REPORT_END, REPORT_START, SHOP_KEYS
from tillcast.sources.tables import load_table

CLEAN_LINE_TYPES = {
    "order_id": "bigint",
    "shop_id": "bigint",
    "order_date": "date",
    "order_time": "string",
    "item_name": "string",
    "quantity": "int",
    "item_price": "bigint",
}


def clean_till_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate till lines, keeping complete rows with a positive quantity and a price in the valid range."""
    rules = ["quantity > 0", "item_price > 0", f"item_price < {MAX_LINE_PRICE}"]
    return clean_records(
        load_table(spark, data_dir, "till_lines"), CLEAN_LINE_TYPES, rules
    )


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue ``y``, net of refunds, per shop and trading day ``ds``. Closed days have no row."""
    return revenue_by_day(load_table(spark, data_dir, "till_lines"), SHOP_KEYS)


def hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue ``y`` per shop and hour ``ds``, in the till's local time."""
    return revenue_by_hour(load_table(spark, data_dir, "till_lines"), SHOP_KEYS)


def load_inlier_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily revenue ``(shop_id, ds, y)`` without outliers, for model training and forecast evaluation."""
    return daily_revenue(spark, data_dir).where(IS_REGULAR_DAY).drop("n_lines")


def revenue_calendar(
    spark: SparkSession,
    data_dir: str,
    start: date = REPORT_START,
    end: date = REPORT_END,
) -> DataFrame:
    """Return revenue and calendar attributes for every shop and date in the range, zero-filling non-trading days."""
    daily = daily_revenue(spark, data_dir).selectExpr(*SHOP_KEYS, "ds", "y AS revenue")
    return with_columns(
        complete_calendar(daily, SHOP_KEYS, start, end, flag="traded"),
        **calendar_columns("ds"),
    )


def revenue_hierarchy(
    spark: SparkSession,
    data_dir: str,
    start: date = REPORT_START,
    end: date = REPORT_END,
) -> DataFrame:
    """Return each shop's non-zero revenue by year, season, month, week and weekday, including outliers."""
    return revenue_by_calendar_labels(
        daily_revenue(spark, data_dir), SHOP_KEYS, start, end
    )


def revenue_rollup(
    spark: SparkSession,
    data_dir: str,
    start: date = REPORT_START,
    end: date = REPORT_END,
) -> DataFrame:
    """Roll up ``revenue_hierarchy`` at every level, from shop totals (depth 0) to individual days (depth 5)."""
    return rollup_calendar_revenue(
        revenue_hierarchy(spark, data_dir, start, end), SHOP_KEYS
    )


def revenue_snapshot_check(
    spark: SparkSession, data_dir: str, grace_days: int = 1
) -> DataFrame:
    """Reconcile each day's revenue against its snapshot as of ``grace_days`` later to detect late-arriving data.

    A day is ``matched`` if the two agree. Both figures are computed in a single scan of the till lines.
    """
    is_on_time = f"datediff(date(uploaded_at), order_date) <= {grace_days}"
    daily_totals = revenue_by_day(
        load_table(spark, data_dir, "till_lines"),
        SHOP_KEYS,
        snapshot_y=to_euros(sum_or_zero("item_price", where=is_on_time)),
        snapshot_lines=f"count_if({is_on_time})",
    )
    shop_locations = load_table(spark, data_dir, "shops").select(
        *SHOP_KEYS, "location_id"
    )
    daily = materialize(daily_totals.join(shop_locations, list(SHOP_KEYS), "left"))
    day_keys = (*SHOP_KEYS, "ds", "location_id")
    snapshot = daily.where("snapshot_lines > 0").selectExpr(
        *day_keys, "snapshot_y AS y", "snapshot_lines"
    )
    reconciled = join_on_common_columns(daily.selectExpr(*day_keys, "y"), snapshot)
    return reconciled.selectExpr(
        *day_keys, "y", "snapshot_lines IS NOT NULL AS matched", "snapshot_lines"
    )
