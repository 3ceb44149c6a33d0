"""Feature scalers and category indexes, fitted once on training data and then applied to new rows.

Fitted parameters are DataFrames that can be persisted and joined, so they scale to any number of series and
categories. With no keys, they apply to the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json
from pyspark.sql.types import StructType

from tillcast.functions.sql import aggregate, with_columns, literal, quoted
from tillcast.operators.cleaning import drop_duplicate_rows
from tillcast.operators.joins import join_by_series
from tillcast.operators.ranking import add_running_total
from tillcast.operators.statistics import profile


def fit_scalers(
    train_df: DataFrame,
    keys: Sequence[str],
    min_max_cols: Sequence[str] = (),
    robust_cols: Sequence[str] = (),
) -> DataFrame:
    """Fit per-series scalers, returning ``(*keys, n_train)`` and a ``(center, width)`` struct named after each column.

    ``min_max_cols`` use the minimum and range; ``robust_cols`` use the exact median and interquartile range. Nulls are
    ignored, and a width of 0 is replaced with 1. Supports series of any size.
    """
    min_max_aggs = {
        name: _scaler_struct("min({0})", "max({0}) - min({0})").format(quoted(name))
        for name in min_max_cols
    }
    scalers_df = aggregate(train_df, keys, n_train="count(*)", **min_max_aggs)
    if not robust_cols:
        return scalers_df
    robust_aggs = {
        name: f"max({_scaler_struct('median', 'q3 - q1')}) FILTER (WHERE column_name = {literal(name)})"
        for name in robust_cols
    }
    return join_by_series(
        scalers_df,
        aggregate(profile(train_df, keys, robust_cols), keys, **robust_aggs),
        keys,
        "left",
    )


def apply_scalers(
    df: DataFrame, scalers_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Scale the columns fitted in ``scalers_df``, without clipping, and add ``n_train``.

    Rows of series not seen in training are kept, with nulls in the scaled columns and an ``n_train`` of 0.
    """
    feature_cols = [
        name for name in scalers_df.columns if name not in (*keys, "n_train")
    ]
    params_df = scalers_df.selectExpr(
        *keys, f"struct(n_train, {', '.join(map(quoted, feature_cols))}) AS _scalers"
    )
    scaled_exprs = {
        name: "({0} - _scalers.{0}.center) / _scalers.{0}.width".format(quoted(name))
        for name in feature_cols
    }
    joined_df = join_by_series(df, params_df, keys, "left")
    return with_columns(
        joined_df, n_train="coalesce(_scalers.n_train, 0)", **scaled_exprs
    ).drop("_scalers")


def fit_category_index(
    train_df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return ``(*keys, column, code_index)``, indexing each series' distinct non-null values from 0 in ascending order."""
    distinct_df = drop_duplicate_rows(
        train_df.where(f"{column} IS NOT NULL"), [*keys, column]
    )
    return add_running_total(distinct_df, keys, column, "1", "_place").selectExpr(
        *keys, column, "int(_place - 1) AS code_index"
    )


def apply_category_index(
    df: DataFrame, index_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``n_codes``, the series' category count, and ``code_index``, which is null for null or unseen values."""
    (column,) = set(index_df.columns) - {*keys, "code_index"}
    with_counts_df = join_by_series(
        df, aggregate(index_df, keys, n_codes="int(count(*))"), keys, "left"
    )
    return with_columns(
        with_counts_df.join(index_df, [*keys, column], "left"),
        n_codes="coalesce(n_codes, 0)",
    )


def sparse_one_hot(indexed_df: DataFrame, output_col: str = "vector") -> DataFrame:
    """One-hot encode the output of ``apply_category_index`` as a sparse vector ``(size, indices, values)``.

    Null and unseen values share one extra index after the known categories, so the vector size stays fixed.
    """
    return with_columns(
        indexed_df,
        **{
            output_col: _sparse_vector_struct(
                "array(coalesce(code_index, n_codes))", "array(1D)"
            )
        },
    )


def aggregate_sparse_vectors(
    indexed_df: DataFrame,
    group_cols: Sequence[str],
    agg_expr: str,
    output_col: str = "vector",
) -> DataFrame:
    """Build one sparse vector per group containing ``agg_expr`` for each category.

    Indices match those of ``sparse_one_hot``. Zero values are omitted.
    """
    by_category_df = aggregate(
        indexed_df,
        [*group_cols, "n_codes", "coalesce(code_index, n_codes) AS _slot"],
        _value=f"double({agg_expr})",
    )
    entries_expr = (
        "sort_array(collect_list(struct(_slot, _value)) FILTER (WHERE _value != 0))"
    )
    entries_df = aggregate(
        by_category_df, [*group_cols, "n_codes"], _entries=entries_expr
    )
    return entries_df.selectExpr(
        *group_cols,
        f"{_sparse_vector_struct('_entries._slot', '_entries._value')} AS {quoted(output_col)}",
    )


def to_ml_vector(vector_col: str) -> Column:
    """Convert a sparse vector struct to an MLlib vector without densifying it."""
    json_col = expr(
        f"to_json(struct(struct(0 AS type, {vector_col}.size, {vector_col}.indices, {vector_col}.values) AS vector))"
    )
    return from_json(json_col, StructType().add("vector", VectorUDT()))["vector"]


def _scaler_struct(center: str, width: str) -> str:
    return f"struct(double({center}) AS center, double(if({width} = 0, 1, {width})) AS width)"


def _sparse_vector_struct(indices: str, values: str) -> str:
    return f"struct(n_codes + 1 AS size, {indices} AS indices, {values} AS values)"
