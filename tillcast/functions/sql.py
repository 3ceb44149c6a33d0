"""Helpers for building Spark SQL expressions and applying them to DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def literal(value: str | float | date | Iterable | None) -> str:
    """Format a Python value as a SQL literal. Floats become doubles (not decimals) and collections become arrays."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, Iterable):
        return f"array({', '.join(map(literal, value))})"
    return str(value)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_in(value: str, choices: Iterable) -> str:
    """Build an ``IN`` predicate that tests ``value`` against the given Python values."""
    return f"({value} IN ({', '.join(map(literal, choices))}))"


def over(keys: Sequence[str], order_by: str = "", frame: str = "") -> str:
    """Build the ``OVER`` clause of a window function, partitioned by ``keys``."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return f"OVER ({partition_clause} {order_by and f'ORDER BY {order_by}'} {frame})"


def with_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns, each defined by a SQL expression over the existing columns."""
    return df.withColumns({name: expr(sql) for name, sql in columns.items()})


def with_columns_no_pushdown(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add expensive columns while blocking predicate pushdown of later filters on them.

    Spark would otherwise inline the expression into the pushed-down filter and evaluate it twice. Filters on a
    generator's output cannot be pushed below it, so the columns are produced by a single-row generator.
    """
    fields = ", ".join(f"{sql} AS {quoted(name)}" for name, sql in columns.items())
    return df.selectExpr("*", f"inline(array(struct({fields})))")


def aggregate(df: DataFrame, keys: Sequence[str], /, **columns: str) -> DataFrame:
    """Group by ``keys`` (column names or ``expression AS name``) and compute the named aggregates."""
    return df.groupBy(*map(expr, keys)).agg(
        *(expr(f"{sql} AS {quoted(name)}") for name, sql in columns.items())
    )
