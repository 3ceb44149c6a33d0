"""Feature encoding and scaling."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from tillcast.functions.sql import with_columns, literal
from tillcast.operators.series import with_stats
from tillcast.operators.statistics import with_quartiles

MAX_CATEGORIES = 1000


def bin_column(
    df: DataFrame,
    column: str,
    edges: Sequence[float],
    name: str,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Add each value's bin number as ``name`` and its bin label as ``<name>_label``.

    Bins exclude their lower edge and include their upper edge. Both columns are null for out-of-range values.
    """
    bins = list(pairwise(edges))
    cases = (
        f"WHEN {column} > {lo} AND {column} <= {hi} THEN {number}"
        for number, (lo, hi) in enumerate(bins, 1)
    )
    bin_expr = f"CASE {' '.join(cases)} END"
    label_array = literal(labels or [f"({lo},{hi}]" for lo, hi in bins])
    return with_columns(
        df, **{name: bin_expr, f"{name}_label": f"get({label_array}, {bin_expr} - 1)"}
    )


def one_hot(
    df: DataFrame,
    column: str,
    categories: Sequence | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Add a 0/1 column ``<prefix>_<category>`` per category. Nulls are encoded as all zeros.

    ``categories`` defaults to the column's distinct values; inferring more than ``MAX_CATEGORIES`` raises an error.
    """
    if categories is None:
        distinct_rows = df.select(column).dropna().distinct().take(MAX_CATEGORIES + 1)
        if len(distinct_rows) > MAX_CATEGORIES:
            raise ValueError(
                f"{column} has more than {MAX_CATEGORIES} different values"
            )
        categories = sorted(row[0] for row in distinct_rows)
    return with_columns(
        df,
        **{
            f"{prefix or column}_{value}": f"int({column} <=> {literal(value)})"
            for value in categories
        },
    )


def scale_minmax(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], fit_on: str = "true"
) -> DataFrame:
    """Min-max scale each series to [0, 1]. ``fit_on`` selects the rows used to fit the range, such as training rows."""
    stats = {
        f"_{agg}_{name}": f"{agg}(if({fit_on}, {name}, NULL))"
        for name in columns
        for agg in ("min", "max")
    }
    scaled = {
        name: _rescale_sql(name, f"_min_{name}", f"_max_{name} - _min_{name}")
        for name in columns
    }
    return with_columns(with_stats(df, keys, **stats), **scaled).drop(*stats)


def scale_robust(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], fit_on: str = "true"
) -> DataFrame:
    """Center each series on its median and divide by its interquartile range. See ``scale_minmax`` for ``fit_on``."""
    stats = {f"_marks_{name}": f"if({fit_on}, {name}, NULL)" for name in columns}
    scaled = {
        name: _rescale_sql(
            name, f"_marks_{name}[1]", f"_marks_{name}[2] - _marks_{name}[0]"
        )
        for name in columns
    }
    return with_columns(with_quartiles(df, keys, **stats), **scaled).drop(*stats)


def _rescale_sql(value: str, center: str, width: str) -> str:
    return f"({value} - {center}) / if({width} = 0, 1, {width})"
