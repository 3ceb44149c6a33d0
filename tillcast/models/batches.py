"""Distribute many model fits per series across the cluster in batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillcast.functions.sql import CUMULATIVE_FRAME, with_columns, over
from tillcast.operators.cleaning import union_tables
from tillcast.session import spread

# Batches vary in cost, so use several tasks per core to let Spark balance the load.
_TASKS_PER_CORE = 3


class Batch(NamedTuple):
    """One series' time-ordered history (``past``) and the requests for a subset of its origins (``wanted``)."""

    past: pa.Table
    wanted: pa.Table

    def training_sizes(self) -> np.ndarray:
        """Return the number of history rows before each request's origin."""
        return np.searchsorted(
            to_epoch_days(self.past["ds"]), to_epoch_days(self.wanted["origin"])
        )


def map_batches(
    history: DataFrame,
    requests: DataFrame,
    keys: Sequence[str],
    origins_per_batch: int,
    func: Callable[[Iterator[Batch]], Iterable[pa.Table]],
    schema: StructType,
    max_origins: int | None = None,
) -> DataFrame:
    """Apply ``func`` to each partition's stream of batches. ``requests`` must contain ``keys`` and ``origin``.

    All fits in a batch share one copy of the series, so shuffle size scales with the number of batches rather than
    fits. A long series with hundreds of origins is spread across tasks, and no batch is larger than one aggregated
    series. If ``max_origins`` guarantees that each series' origins fit in one batch, the batch-assignment shuffle is
    skipped. If ``keys`` is empty, all rows are treated as a single series.
    """
    history_columns = history.columns
    request_columns = requests.columns
    combined_df = union_tables([history, requests])
    if not keys:
        combined_df, keys = with_columns(combined_df, _series="'only'"), ["_series"]
    combined_df, group_keys = combined_df.where(
        " AND ".join(f"{key} IS NOT NULL" for key in keys)
    ), list(keys)
    if max_origins is None or max_origins > origins_per_batch:
        combined_df, group_keys = _assign_batches(
            combined_df, keys, origins_per_batch
        ), [*keys, "_batch"]

    def process_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = (
            Batch(
                table.select(history_columns)
                .filter(table["origin"].is_null())
                .sort_by("ds"),
                table.select(request_columns).filter(table["origin"].is_valid()),
            )
            for table in _iter_key_groups(record_batches, group_keys)
        )
        for result in func(batch for batch in batches if batch.wanted.num_rows):
            yield from result.to_batches()

    return (
        spread(combined_df, group_keys, _TASKS_PER_CORE)
        .sortWithinPartitions(*group_keys)
        .mapInArrow(process_partition, schema.toNullable())
    )


def is_finite(columns: Sequence[str]) -> str:
    """Return a SQL predicate checking that none of the numeric ``columns`` is null, NaN or infinite."""
    return " AND ".join(f"abs({name}) < double('inf')" for name in columns)


def to_epoch_days(times: pa.ChunkedArray) -> np.ndarray:
    """Convert dates or timezone-naive timestamps to days since 1970-01-01."""
    return times.to_numpy().astype("datetime64[s]").astype(float) / 86400


def _assign_batches(
    df: DataFrame, keys: Sequence[str], origins_per_batch: int
) -> DataFrame:
    """Group consecutive origins into a ``_batch``, and replicate each history row to the batches that train on it."""
    origin_index = f"dense_rank() {over(keys, 'origin NULLS LAST')} - 1"
    batched_df = with_columns(
        df, _own=f"if(origin IS NULL, NULL, ({origin_index}) div {origins_per_batch})"
    )
    # In descending time order, the requests preceding a history row are exactly those that train on it.
    window = over(
        keys, "coalesce(origin, date(ds)) DESC, origin NULLS FIRST", CUMULATIVE_FRAME
    )
    batch_ranges_df = with_columns(
        batched_df,
        _first=f"coalesce(_own, min(_own) {window})",
        _last=f"coalesce(_own, max(_own) {window})",
    )
    return with_columns(
        batch_ranges_df, _batch="explode(sequence(_first, _last))"
    ).drop("_own", "_first", "_last")


def _iter_key_groups(
    record_batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Yield one table per key from record batches sorted by ``keys``, holding only one group in memory at a time."""

    def iter_key_slices() -> Iterator[tuple[list, pa.RecordBatch]]:
        for record_batch in record_batches:
            key_columns = [
                record_batch[key].to_numpy(zero_copy_only=False) for key in keys
            ]
            group_starts = (
                np.flatnonzero(
                    np.any(
                        [column[1:] != column[:-1] for column in key_columns], axis=0
                    )
                )
                + 1
            )
            for start, stop in pairwise([0, *group_starts, len(record_batch)]):
                yield [column[start] for column in key_columns], record_batch[
                    start:stop
                ]

    for _, key_slices in groupby(iter_key_slices(), itemgetter(0)):
        yield pa.Table.from_batches([batch_slice for _, batch_slice in key_slices])
