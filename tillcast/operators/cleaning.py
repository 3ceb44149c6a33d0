"""Projections, filters and validation checks for cleaning raw data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import time
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, IntegralType

from tillcast.functions.sql import with_columns, literal, over, quoted


def conform_columns(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Trim whitespace from column names, then keep, drop and rename columns, in that order."""
    raw_names = {name.strip(): name for name in df.columns}
    columns = [
        name for name in (raw_names if keep is None else keep) if name not in drop
    ]
    return df.selectExpr(
        *(
            f"{quoted(raw_names[name])} AS {quoted((rename or {}).get(name, name))}"
            for name in columns
        )
    )


def normalize_types(
    df: DataFrame, overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Widen numeric types to ``bigint`` or ``double`` and replace NaN with null. ``overrides`` sets per-column types."""
    columns = []
    for field in df.schema:
        name = expr = quoted(field.name)
        if isinstance(field.dataType, IntegralType):
            expr = f"bigint({name})"
        elif isinstance(field.dataType, (FloatType, DoubleType)):
            expr = f"nanvl(double({name}), NULL)"
        if overrides and field.name in overrides:
            expr = f"cast({expr} AS {overrides[field.name]})"
        columns.append(f"{expr} AS {name}")
    return df.selectExpr(*columns)


def filter_outliers(
    df: DataFrame,
    column: str,
    low: float | None = None,
    high: float | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Keep rows where ``column`` is within the bounds. Both bounds are optional."""
    operator = "<=" if inclusive else "<"
    if low is not None:
        df = df.where(f"{literal(low)} {operator} {column}")
    if high is not None:
        df = df.where(f"{column} {operator} {literal(high)}")
    return df


def filter_hours(
    df: DataFrame, start_hour: int, end_hour: int, column: str = "ds"
) -> DataFrame:
    """Keep rows whose hour of day is between ``start_hour`` and ``end_hour``, inclusive."""
    return df.where(f"hour({column}) BETWEEN {start_hour} AND {end_hour}")


def snapshot_at(df: DataFrame, time_of_day: time, column: str = "ds") -> DataFrame:
    """Keep rows whose timestamp is exactly at ``time_of_day``, and cast the timestamp to a date."""
    snapshot_ts = f"cast(date({column}) AS timestamp_ntz) + INTERVAL '{time_of_day.isoformat()}' HOUR TO SECOND"
    return with_columns(
        df.where(f"{column} = {snapshot_ts}"), **{column: f"date({column})"}
    )


def fill_missing(
    df: DataFrame, columns: Sequence[str] | None = None, value: float = 0
) -> DataFrame:
    """Fill missing numeric values in ``columns`` (all columns by default)."""
    return df.fillna(value, subset=None if columns is None else list(columns))


def clean_records(
    df: DataFrame, types: Mapping[str, str], rules: Iterable[str] = ()
) -> DataFrame:
    """Select and cast the columns in ``types``, drop rows with nulls, failed casts or failed rules, and deduplicate."""
    typed = df.selectExpr(
        *(
            f"try_cast({quoted(name)} AS {dtype}) AS {quoted(name)}"
            for name, dtype in types.items()
        )
    )
    conditions = [*(f"{quoted(name)} IS NOT NULL" for name in types), *rules]
    return drop_duplicate_rows(
        typed.where(" AND ".join(f"({condition})" for condition in conditions))
    )


def drop_duplicate_rows(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Select ``columns`` (all columns by default) and return the distinct rows."""
    return (df if columns is None else df.selectExpr(*columns)).distinct()


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def require_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a lazy uniqueness check that fails the consuming job on a duplicate key, without a separate pass."""
    error_message = (
        f"concat('More than one row for ', to_json(struct({', '.join(keys)})))"
    )
    counted = with_columns(df, _copies=f"count(*) {over(keys)}")
    return counted.where(f"if(_copies = 1, true, raise_error({error_message}))").drop(
        "_copies"
    )
