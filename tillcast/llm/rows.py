"""Join, filter and deduplicate wide tables using narrow key tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillcast.functions.sql import aggregate, with_columns
from tillcast.session import materialize

MOST_BROADCAST_ROWS = 500_000

# Distinguishes documents even when ids are null or duplicated.
DOCUMENT_KEY = "struct(doc_id, xxhash64(text) AS text_hash)"


def temp_column_name() -> str:
    """Return a unique temporary column name that does not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def join_key_table(
    rows: DataFrame, key: str, keys_df: DataFrame, how: str
) -> DataFrame:
    """Join ``rows`` to the narrow table ``keys_df``, matching the expression ``key`` to its ``row_key`` column.

    Triggers a count of ``keys_df``. Up to ``MOST_BROADCAST_ROWS`` rows, it is broadcast to avoid shuffling the wide
    rows. Above that, a shuffle hash join is used so that the wide rows at least do not need sorting.
    """
    key_col = temp_column_name()
    keys_df = materialize(keys_df.withColumnRenamed("row_key", key_col))
    strategy = "broadcast" if keys_df.count() <= MOST_BROADCAST_ROWS else "shuffle_hash"
    return (
        with_columns(rows, **{key_col: key})
        .join(keys_df.hint(strategy), key_col, how)
        .drop(key_col)
    )


def deduplicate_by_key(rows: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Return one row per value of the expression ``key``. ``keys_df`` must contain the ``row_key`` of every row.

    Only rows with duplicate keys are grouped. If there are none, the input is returned unchanged.
    """
    duplicate_keys = materialize(
        aggregate(keys_df, ["row_key"], n_rows="count(*)")
        .where("n_rows > 1")
        .select("row_key")
    )
    if duplicate_keys.isEmpty():
        return rows
    key_col = temp_column_name()
    deduplicated_df = (
        join_key_table(rows, key, duplicate_keys, "left_semi")
        .withColumn(key_col, expr(key))
        .dropDuplicates([key_col])
    )
    return join_key_table(rows, key, duplicate_keys, "left_anti").union(
        deduplicated_df.drop(key_col)
    )
