"""Window operations on time series: gap filling, per-series statistics and slicing."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillcast.functions.sql import (
    aggregate,
    with_columns,
    with_columns_no_pushdown,
    literal,
    over,
)


def with_stats(df: DataFrame, keys: Sequence[str], /, **stats: str) -> DataFrame:
    """Add per-series aggregates to every row.

    With no keys, the aggregates are global. They use a scalar subquery, because an unpartitioned window would move all
    rows to a single partition.
    """
    if keys:
        return with_columns(
            df, **{name: f"{expr} {over(keys)}" for name, expr in stats.items()}
        )
    fields = ", ".join(f"{expr} AS {name}" for name, expr in stats.items())
    return (
        df.withColumn("_stats", df.selectExpr(f"struct({fields})").scalar())
        .select("*", "_stats.*")
        .drop("_stats")
    )


def with_valid_until(readings_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``valid_until``, the day before the series' next reading, or null for the last reading.

    With no keys, the window is partitioned by year, and each year's last reading looks up the earliest reading in any
    later year.
    """
    if keys:
        return with_columns(
            readings_df, valid_until=f"date_sub(lead(ds) {over(keys, 'ds')}, 1)"
        )
    first_dates_df = aggregate(readings_df, ["year(ds)"], ds="min(ds)").selectExpr(
        "collect_list(ds)"
    )
    with_next_df = with_columns(
        readings_df, _next=f"lead(ds) {over(['year(ds)'], 'ds')}"
    ).withColumn("_firsts", first_dates_df.scalar())
    next_date = "coalesce(_next, array_min(filter(_firsts, day -> day > ds)))"
    return with_columns(with_next_df, valid_until=f"date_sub({next_date}, 1)").drop(
        "_next", "_firsts"
    )


def upsample_ffill(readings_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Forward-fill each series to daily frequency between its first and last reading, adding ``reading_date``.

    Requires at most one reading per series and day. Null readings are forward-filled like any other value.
    """
    intervals_df = with_valid_until(readings_df, keys).withColumnRenamed(
        "ds", "reading_date"
    )
    return with_columns(
        intervals_df,
        ds="explode(sequence(reading_date, coalesce(valid_until, reading_date)))",
    ).drop("valid_until")


def complete_calendar(
    daily_df: DataFrame,
    keys: Sequence[str],
    start: date,
    end: date,
    fill_value: float = 0,
    flag: str = "observed",
) -> DataFrame:
    """Fill in missing dates so that each series has one row per day from ``start`` to ``end``.

    Added rows contain ``fill_value`` and have the ``flag`` column set to false. To avoid a calendar join, each row is
    exploded over the gap preceding it, and the last row also over the rest of the date range.
    """
    intervals_df = with_columns(
        daily_df,
        _first=f"greatest(date_add(lag(ds) {over(keys, 'ds')}, 1), {literal(start)})",
        _last=f"least(if(lead(ds) {over(keys, 'ds')} IS NULL, NULL, ds), {literal(end)})",
    )
    exploded_df = with_columns(
        intervals_df.where("_first <= _last"), _day="explode(sequence(_first, _last))"
    )
    value_cols = [name for name in daily_df.columns if name not in (*keys, "ds")]
    fill_exprs = [
        f"if(_day = ds, {name}, {literal(fill_value)}) AS {name}" for name in value_cols
    ]
    return exploded_df.selectExpr(
        *keys, "_day AS ds", *fill_exprs, f"_day = ds AS {flag}"
    )


def add_daily_stats(
    df: DataFrame, keys: Sequence[str], column: str, suffix: str
) -> DataFrame:
    """Add daily ``sum_<suffix>``, ``mean_<suffix>`` and ``median_<suffix>``, ignoring nulls. All-null days sum to 0."""
    stats = {
        "sum": f"sum(coalesce({column}, 0))",
        "mean": f"avg({column})",
        "median": f"percentile({column}, 0.5)",
    }
    return with_stats(
        df,
        [*keys, "date(ds)"],
        **{f"{stat}_{suffix}": expr for stat, expr in stats.items()},
    )


def add_lags(
    daily_df: DataFrame, keys: Sequence[str], columns: Sequence[str], max_lag: int
) -> DataFrame:
    """Add ``<column>_lag<n>``, the value ``n`` calendar days earlier, up to ``max_lag``. Missing days yield null."""
    values_sql = ", ".join(f"double({name})" for name in columns)
    window = over(
        keys, "unix_date(ds)", f"RANGE BETWEEN {max_lag} PRECEDING AND CURRENT ROW"
    )
    lookback_df = with_columns(
        daily_df, _recent=f"collect_list(struct(ds, array({values_sql}))) {window}"
    )
    lags = range(1, max_lag + 1)
    lagged_df = with_columns_no_pushdown(
        lookback_df,
        **{f"_lag{n}": f"map_from_entries(_recent)[date_sub(ds, {n})]" for n in lags},
    )
    lag_exprs = (
        f"_lag{n}[{index}] AS {name}_lag{n}"
        for index, name in enumerate(columns)
        for n in lags
    )
    return lagged_df.selectExpr(*daily_df.columns, *lag_exprs)


def slice_series(
    df: DataFrame,
    keys: Sequence[str],
    n: int,
    offset: int = 0,
    from_end: bool | str = False,
) -> DataFrame:
    """Skip ``offset`` rows of each series and return the next ``n``, numbered chronologically in ``row_no``.

    ``from_end`` counts from the latest row instead. It can also be a SQL predicate on the keys, to set the direction
    per series.
    """
    ranked_df = with_columns(
        df, row_no=f"row_number() {over(keys, f'if({from_end}, ds, NULL) DESC, ds')}"
    )
    sliced_df = ranked_df.where(f"row_no > {offset} AND row_no <= {offset + n}")
    return with_columns(sliced_df, row_no=f"row_number() {over(keys, 'ds')}")
