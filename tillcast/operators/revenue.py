"""Aggregate raw sales lines into revenue time series and calendar rollups.

Sales lines have ``order_date``, ``order_time`` and ``item_price`` in cents. They are partially aggregated within each
input partition before the shuffle, so high-volume shops do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillcast.functions.dates import (
    CALENDAR_LEVELS,
    between_dates,
    calendar_columns,
    at_day_offset,
)
from tillcast.functions.numeric import sum_or_zero, to_cents, to_euros
from tillcast.functions.parsing import parse_hour
from tillcast.functions.sql import aggregate, with_columns
from tillcast.operators.cleaning import filter_hours, filter_outliers
from tillcast.session import spread
from tillcast.settings import DAILY_REVENUE_BOUNDS, MAX_HOURLY_REVENUE, TRADING_HOURS

# Selects the days used to train and evaluate daily models.
IS_REGULAR_DAY = "y BETWEEN {} AND {}".format(*DAILY_REVENUE_BOUNDS)

_REVENUE_AGGREGATES = {"y": to_euros(sum_or_zero("item_price")), "n_lines": "count(*)"}


def revenue_by_day(
    sales_df: DataFrame, keys: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Return ``(*keys, ds, y, n_lines)`` and any ``extra_aggs`` for each day with sales lines. ``y`` is in euros."""
    return aggregate(
        sales_df.where("order_date IS NOT NULL"),
        [*keys, "order_date AS ds"],
        **_REVENUE_AGGREGATES,
        **extra_aggs,
    )


def revenue_by_hour(sales_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``(*keys, ds, y, n_lines)`` for each hour with sales lines. Lines with an unparseable hour are dropped."""
    hourly_df = aggregate(
        sales_df,
        [*keys, "order_date", f"{parse_hour('order_time')} AS clock_hour"],
        **_REVENUE_AGGREGATES,
    )
    return hourly_df.where(
        "order_date IS NOT NULL AND clock_hour IS NOT NULL"
    ).selectExpr(
        *keys,
        f"{at_day_offset('order_date', hour='clock_hour')} AS ds",
        *_REVENUE_AGGREGATES,
    )


def preaggregate_lines(sales_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pre-aggregate sales lines to one row per series, date and hour, preserving daily and hourly ``y``.

    Lines with an unparseable hour are grouped under a null time, since they still count toward the daily total.
    """
    group_cols = [*keys, "order_date", f"{parse_hour('order_time')} AS order_time"]
    hourly_df = aggregate(
        sales_df.where("order_date IS NOT NULL"),
        group_cols,
        item_price="sum(item_price)",
    )
    return with_columns(hourly_df, order_time="order_time || ':00'")


def filter_regular_hours(hourly_df: DataFrame) -> DataFrame:
    """Keep trading hours and drop outliers, leaving the rows used to train and evaluate hourly models."""
    return filter_outliers(
        filter_hours(hourly_df, *TRADING_HOURS), "y", high=MAX_HOURLY_REVENUE
    )


def revenue_by_calendar_labels(
    daily_df: DataFrame, keys: Sequence[str], start: date, end: date
) -> DataFrame:
    """Return non-zero daily revenue from ``start`` to ``end``, labeled with the five calendar levels.

    The five levels uniquely identify a day, so a daily series needs no further aggregation.
    """
    filtered_df = daily_df.where(f"{between_dates('ds', start, end)} AND y != 0")
    return with_columns(filtered_df, **calendar_columns("ds")).selectExpr(
        *keys, *CALENDAR_LEVELS, "y AS revenue"
    )


def rollup_calendar_revenue(revenue_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up revenue and day counts along the calendar hierarchy. ``depth`` is the number of levels grouped by.

    The built-in ``rollup`` would expand the rows sixfold before shuffling. Repartitioning by series first shuffles the
    input once and lets all subtotals be computed within each partition.
    """
    exploded_df = with_columns(
        spread(revenue_df, keys), depth=f"explode(sequence(0, {len(CALENDAR_LEVELS)}))"
    )
    level_exprs = [
        f"if(depth > {level}, {name}, NULL) AS {name}"
        for level, name in enumerate(CALENDAR_LEVELS)
    ]
    total_expr = to_euros(f"sum({to_cents('revenue')})")
    return aggregate(
        exploded_df,
        [*keys, "depth", *level_exprs],
        revenue=total_expr,
        n_days="count(*)",
    )
