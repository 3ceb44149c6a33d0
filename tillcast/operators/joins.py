"""Joins that add columns to a time series while preserving its row count.

A broadcast is only forced on a side whose rows have been counted. Otherwise Spark's broadcast threshold applies.
Time is part of the join key to avoid skew: a town or district with many shops is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.sql import with_columns, literal, quoted
from tillcast.operators.series import with_valid_until

# As-of joins bucket dates into fixed-size blocks. The last block starts around the year 2100 and is open-ended.
_BLOCK_DAYS, _LAST_BLOCK = 64, 742

MOST_BROADCAST_ROWS = 200_000


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side with few columns but most rows of a raw table, which Spark underestimates."""
    return df.hint("merge")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a stored join side of narrow rows: for a broadcast up to ``MOST_BROADCAST_ROWS``, else for a shuffle."""
    return df.hint("broadcast" if df.count() <= MOST_BROADCAST_ROWS else "shuffle_hash")


def join_by_series(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-series data from ``lookup_df``, such as each series' model, with an ``inner`` or ``left`` join.

    With no keys there is a single series, and the few lookup rows are attached to every row via a scalar subquery.
    """
    if keys:
        return df.join(lookup_df, list(keys), how)
    nested_df = df.withColumn(
        "_listed", lookup_df.selectExpr("collect_list(struct(*))").scalar()
    )
    return nested_df.selectExpr(
        "*", f"{'inline' if how == 'inner' else 'inline_outer'}(_listed)"
    ).drop("_listed")


def join_covariates(
    df: DataFrame, covariates: Iterable[tuple[DataFrame, Sequence[str]]]
) -> DataFrame:
    """Left-join each ``(table, join keys)`` pair in order. Each table must be unique on its join keys."""
    for covariate_df, join_keys in covariates:
        df = df.join(covariate_df, list(join_keys), "left")
    return df


def join_on_common_columns(
    left: DataFrame, right: DataFrame, how: str = "left"
) -> DataFrame:
    """Join on all columns common to both DataFrames, using null-safe equality."""
    aliases = {name: f"_right_{name}" for name in right.columns if name in left.columns}
    if not aliases:
        raise ValueError("The tables share no column")
    condition = " AND ".join(
        f"{quoted(name)} <=> {quoted(alias)}" for name, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def join_asof(
    df: DataFrame,
    readings_df: DataFrame,
    keys: Sequence[str] = (),
    on: str = "ds",
    extend: bool = False,
    date_as: str | None = None,
    current_as: str | None = None,
) -> DataFrame:
    """Add the columns of the latest reading dated on or before the date in ``on``, even if its values are null.

    ``readings_df`` must be unique on ``keys`` and the date ``ds``. Rows after a series' last reading are unmatched,
    unless ``extend`` forward-fills that reading. ``date_as`` names an output column for the matched reading's date,
    and ``current_as`` names a flag that is true where the match did not rely on ``extend``.

    Each reading is exploded into the date blocks that its validity interval overlaps, which makes this an equi-join
    partitioned by time as well: ``df`` is never sorted or grouped by ``keys`` alone.
    """
    value_cols = [
        quoted(name) for name in readings_df.columns if name not in (*keys, "ds")
    ]
    intervals_df = with_valid_until(readings_df, keys).selectExpr(
        *(f"{key} AS _key_{key}" for key in keys),
        "ds AS _from",
        "valid_until AS _until",
        f"struct({', '.join(value_cols)}) AS _reading",
    )
    last_day = "_until" if extend else "coalesce(_until, _from)"
    blocks_df = with_columns(
        intervals_df, _block=f"explode(sequence({_block('_from')}, {_block(last_day)}))"
    )
    range_predicates = [
        f"{_block(on)} = _block",
        f"{on} >= _from",
        f"{on} <= coalesce({last_day}, {on})",
    ]
    condition = " AND ".join(
        [*(f"{key} = _key_{key}" for key in keys), *range_predicates]
    )
    optional_cols = {date_as: "_from", current_as: f"{on} <= coalesce(_until, _from)"}
    return df.join(blocks_df, F.expr(condition), "left").selectExpr(
        *map(quoted, df.columns),
        *(f"_reading.{name} AS {name}" for name in value_cols),
        *(f"{expr} AS {name}" for name, expr in optional_cols.items() if name),
    )


def overlay_forecast(
    df: DataFrame, vintage_df: DataFrame, on: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Replace the observed values of ``columns`` with forecast values in rows dated on or after ``origin``.

    Values missing from the forecast become null. Falling back to the observed value would leak future data.
    """
    forecast_df = vintage_df.selectExpr(
        *on, f"struct({', '.join(columns)}) AS _forecast"
    )
    overrides = {
        name: f"if(ds >= origin, _forecast.{name}, {name})" for name in columns
    }
    return with_columns(df.join(forecast_df, list(on), "left"), **overrides).selectExpr(
        *map(quoted, df.columns)
    )


def attach_actuals(
    forecast_df: DataFrame,
    actuals_df: DataFrame,
    keys: Sequence[str],
    missing: float | None = None,
) -> DataFrame:
    """Add ``y_true``, the actual ``y`` for the same ``keys`` and ``ds``, defaulting to ``missing``."""
    join_keys = [*keys, "ds"]
    joined_df = forecast_df.join(
        actuals_df.selectExpr(*join_keys, "y AS y_true"), join_keys, "left"
    )
    return joined_df.selectExpr(
        *map(quoted, forecast_df.columns),
        f"coalesce(y_true, {literal(missing)}) AS y_true",
    )


def _block(day: str) -> str:
    """Return the SQL expression for a date's block index. A null date (an open interval end) maps to the last block."""
    return f"least(unix_date({day}) div {_BLOCK_DAYS}, {_LAST_BLOCK})"
