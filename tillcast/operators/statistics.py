"""Descriptive statistics. Quartiles are exact and linearly interpolated unless documented otherwise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillcast.functions.sql import aggregate, with_columns, literal, quoted
from tillcast.operators.joins import join_by_series, join_on_common_columns
from tillcast.operators.ranking import add_rank, add_running_total
from tillcast.operators.series import with_stats

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def quartiles(value_expr: str) -> str:
    """Return a SQL aggregate for the three quartiles as an array.

    It buffers each group's values in memory, so use it on aggregated series rather than raw rows.
    """
    return f"percentile({value_expr}, {literal(QUARTILES.values())})"


def with_quartiles(df: DataFrame, keys: Sequence[str], /, **values: str) -> DataFrame:
    """Add an array column with the three per-series quartiles of each expression.

    With no keys, the quartiles are global and computed with ``profile``, so no single task has to hold all values.
    """
    if keys:
        return with_stats(
            df, keys, **{name: quartiles(expr) for name, expr in values.items()}
        )
    profile_df = profile(with_columns(df, **values), (), list(values))
    quartiles_expr = f"max(array({', '.join(QUARTILES)}))"
    quartile_aggs = {
        name: f"{quartiles_expr} FILTER (WHERE column_name = {literal(name)})"
        for name in values
    }
    return join_by_series(df, aggregate(profile_df, (), **quartile_aggs), ())


def value_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count each non-null ``label`` per group and ``column_name``, with its frequency rank in ``place``."""
    unpivoted_df = df.unpivot(list(keys), list(columns), "column_name", "label").where(
        "label IS NOT NULL"
    )
    counts_df = aggregate(unpivoted_df, [*keys, "column_name", "label"], n="count(*)")
    return add_rank(counts_df, [*keys, "column_name"], "n DESC, label")


def describe_series(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, quartiles and max of each series.

    For raw rows, use ``profile``.
    """
    return aggregate(
        df,
        keys,
        n=f"count({column})",
        mean=f"avg({column})",
        std=_stabilize_stddev(f"stddev({column})", column),
        minimum=f"min({column})",
        **_unpack_quartiles(quartiles(column)),
        maximum=f"max({column})",
    )


def profile(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], interpolate: bool = True
) -> DataFrame:
    """Compute the ``describe_series`` statistics and ``n_rows`` on raw data, with one row per group and ``column_name``.

    Supports groups of any size. Duplicate values are counted before the shuffle, and quartiles are derived from
    cumulative counts over the sorted distinct values, so no single task has to hold them all. With
    ``interpolate=False``, each quartile is the smallest value whose cumulative frequency reaches its probability.
    """
    group_cols = [*keys, "_column"]
    values_sql = ", ".join(f"double({quoted(name)})" for name in columns)
    unpivoted_df = df.selectExpr(
        *keys, f"posexplode(array({values_sql})) AS (_column, _value)"
    )
    counts_df = aggregate(unpivoted_df, [*group_cols, "_value"], _copies="count(*)")
    non_null_count = "if(_value IS NULL, 0, _copies)"
    cumulative_df = add_running_total(
        counts_df, group_cols, "_value", non_null_count, "_up_to"
    )
    mean = f"try_divide(sum(_value * _copies), sum({non_null_count}))"
    totals_df = aggregate(
        cumulative_df,
        group_cols,
        n_rows="sum(_copies)",
        n=f"sum({non_null_count})",
        mean=mean,
    )

    def quantile(probability: float) -> str:
        if not interpolate:
            return f"min(if(_up_to >= {literal(probability)} * n, _value, NULL))"
        position = f"{literal(probability)} * (n - 1)"
        lower, upper = (
            f"min(if(_up_to > {round_fn}({position}), _value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({position} - floor({position})) * ({upper} - {lower})"

    stats_df = aggregate(
        join_on_common_columns(cumulative_df, totals_df, "inner"),
        [*group_cols, "n_rows", "n"],
        mean="max(mean)",
        std=_stabilize_stddev(
            "sqrt(try_divide(sum(_copies * pow(_value - mean, 2)), n - 1))", "_value"
        ),
        minimum="min(_value)",
        **{name: quantile(probability) for name, probability in QUARTILES.items()},
        maximum="max(_value)",
    )
    return stats_df.selectExpr(
        *keys,
        f"{literal(columns)}[_column] AS column_name",
        f"* EXCEPT ({', '.join(group_cols)})",
    )


def approximate_profile(
    df: DataFrame, keys: Sequence[str], column: str, rank_error: float = 0.001
) -> DataFrame:
    """Compute the exact count, mean, min and max of raw rows, and approximate quartiles within ``rank_error``.

    Runs in a single pass: each input partition emits a small sketch per group. Quartiles are always observed values
    from the group.
    """
    return aggregate(
        df.where(f"{column} IS NOT NULL"),
        keys,
        n="count(*)",
        mean=f"avg({column})",
        minimum=f"min({column})",
        **_unpack_quartiles(
            f"percentile_approx({column}, {literal(QUARTILES.values())}, {round(1 / rank_error)})"
        ),
        maximum=f"max({column})",
    )


def box_stats(
    df: DataFrame, keys: Sequence[str], column: str, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute box plot statistics per series: quartiles, whiskers (min and max within the fences) and outlier counts.

    The fences are ``iqr_multiplier`` interquartile ranges below Q1 and above Q3. Values on a fence are not outliers.
    """
    fence_offset = f"{literal(iqr_multiplier)} * (_marks[2] - _marks[0])"
    is_low_outlier = f"{column} < _marks[0] - {fence_offset}"
    is_high_outlier = f"{column} > _marks[2] + {fence_offset}"
    return aggregate(
        with_quartiles(df, keys, _marks=column),
        keys,
        n=f"count({column})",
        **{name: f"max({expr})" for name, expr in _unpack_quartiles("_marks").items()},
        whisker_low=f"min(if({is_low_outlier}, NULL, {column}))",
        whisker_high=f"max(if({is_high_outlier}, NULL, {column}))",
        n_low=f"count_if({is_low_outlier})",
        n_high=f"count_if({is_high_outlier})",
    )


def _unpack_quartiles(quartiles_expr: str) -> dict[str, str]:
    return {name: f"{quartiles_expr}[{index}]" for index, name in enumerate(QUARTILES)}


def _stabilize_stddev(stddev_expr: str, value_expr: str) -> str:
    """Wrap a standard deviation aggregate so that it is exactly 0 for constant values, despite floating-point error.

    The result remains null for a single value.
    """
    return f"{stddev_expr} * int(min({value_expr}) < max({value_expr}))"
