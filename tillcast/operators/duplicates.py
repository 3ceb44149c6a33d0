"""Deduplication and duplicate flagging for raw rows. Handles arbitrarily skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillcast.functions.sql import aggregate, with_columns, quoted
from tillcast.operators.ranking import add_running_total


def keep_first(
    df: DataFrame, subset: Sequence[str], order_by: str, count_as: str | None = None
) -> DataFrame:
    """Deduplicate on ``subset``, keeping the row with the lowest ``order_by``, including any null values.

    ``order_by`` must be non-null and unique within each group. ``count_as`` names an optional group size column.
    This is an aggregation, so duplicates are dropped before the shuffle and unused columns are pruned.
    """
    agg_exprs = {
        name: f"min_by({quoted(name)}, {order_by})"
        for name in df.columns
        if name not in subset
    }
    return aggregate(
        df, subset, **agg_exprs, **({count_as: "count(*)"} if count_as else {})
    )


def flag_duplicates(df: DataFrame, subset: Sequence[str], order_by: str) -> DataFrame:
    """Add ``occurrence``, the 1-based row number per ``subset``, and ``is_repeat``, true for all but the first row."""
    return with_columns(
        add_running_total(df, subset, order_by, "1", "occurrence"),
        is_repeat="occurrence > 1",
    )


def get_first_occurrence_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Return the lowest ID in each group of rows that match on all other columns."""
    group_keys = [quoted(name) for name in df.columns if name != id_column]
    return aggregate(df, group_keys, **{id_column: f"min({id_column})"}).select(
        id_column
    )
