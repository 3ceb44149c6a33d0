"""Running totals for groups of any size, and ranking and best-candidate selection for small groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillcast.functions.sql import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    aggregate,
    with_columns,
    over,
)
from tillcast.operators.joins import join_on_common_columns
from tillcast.session import materialize


def add_running_total(
    df: DataFrame, keys: Sequence[str], order_by: str, value_expr: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``value_expr`` within each group, including the current row.

    A plain window would sort an entire group in one task. Instead, rows are range-partitioned, each partition is
    summed independently, and a group's total from earlier partitions is added as an offset. At most one group spans
    each partition boundary, so the broadcast offset table has fewer rows than there are partitions.
    """
    partitioned_df = materialize(
        with_columns(
            df.repartitionByRange(*keys, order_by), _range="spark_partition_id()"
        )
    )
    partition_keys = [*keys, "_range"]
    offsets_df = (
        aggregate(partitioned_df, partition_keys, _subtotal=f"sum({value_expr})")
        .selectExpr(
            *partition_keys,
            f"sum(_subtotal) {over(keys, '_range', PRECEDING_FRAME)} AS _carried",
        )
        .where("_carried IS NOT NULL")
    )
    total_expr = f"coalesce(_carried, 0) + sum({value_expr}) {over(partition_keys, order_by, CUMULATIVE_FRAME)}"
    return with_columns(
        join_on_common_columns(partitioned_df, broadcast(offsets_df)),
        **{output_col: total_expr},
    ).drop("_range", "_carried")


def add_rank(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Add ``place``, the 1-based row number within each group. Intended for aggregated data."""
    return with_columns(df, place=f"row_number() {over(keys, order_by)}")


def flag_best(
    df: DataFrame, keys: Sequence[str], score: str, tie_breaker: str
) -> DataFrame:
    """Add ``is_best``, true only for each group's lowest non-null score. Ties go to the lowest ``tie_breaker``."""
    ranked_df = add_rank(df, keys, f"{score} NULLS LAST, {tie_breaker}")
    return with_columns(ranked_df, is_best=f"place = 1 AND {score} IS NOT NULL").drop(
        "place"
    )


def select_best_config(
    results_df: DataFrame, keys: Sequence[str], metric: str
) -> DataFrame:
    """Return the row with the lowest ``metric`` in each group, breaking ties by lowest ``config_no``."""
    return (
        flag_best(results_df, keys, metric, "config_no")
        .where("is_best")
        .drop("is_best")
    )
