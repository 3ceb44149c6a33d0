"""Route packed batches to many destination partitions with a two-stage shuffle, keeping batches efficiently large.

A task that splits a million entries across 40,000 destinations produces batches of 25, which cost more to pack than
they save. Routing through 200 intermediate hubs of 200 destinations each gives batches of 5,000 in both stages.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

MAX_DIRECT_PARTITIONS = 1_024


@dataclass(frozen=True)
class ShuffleRelay:
    """Routes through hubs of ``span`` consecutive destinations, or directly if ``span`` is 1. Results are the same."""

    span: int

    @classmethod
    def among(cls, n_destinations: int) -> ShuffleRelay:
        """Choose a direct or two-stage shuffle, whichever is cheaper for ``n_destinations``."""
        return cls(
            1 if n_destinations <= MAX_DIRECT_PARTITIONS else ceil(sqrt(n_destinations))
        )

    def to_hubs(
        self, destinations: np.ndarray, table: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each entry's hub, and the table with an extra column for the destination's offset within that hub."""
        if self.span == 1:
            return destinations, table
        hubs, offsets = np.divmod(destinations.astype(np.int64), self.span)
        return hubs, np.vstack([table, offsets])

    def from_hub(self, hub: int, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Invert ``to_hubs``, recovering the destinations and the original table."""
        return hub * self.span + table[-1], table[:-1]

    def forward(self, batches: DataFrame, repack_fn: Callable) -> DataFrame:
        """Repack ``(hub, kind, batch)`` rows into ``(destination, kind, batch)`` rows.

        ``repack_fn`` receives a grouping key starting with the hub and kind, and an iterator over the group's rows.
        Each hub is salted across as many tasks as it has destinations, so these are no larger than destination tasks.
        """
        if self.span == 1:
            return batches
        hub_col, kind_col, batch_col = batches.columns
        salted = batches.withColumn(
            "stop",
            expr(
                f"int({hub_col} * {self.span} + pmod(xxhash64({batch_col}), {self.span}))"
            ),
        )
        grouped = salted.repartitionById(self.span**2, "stop").groupBy(
            hub_col, kind_col, "stop"
        )
        return grouped.applyInArrow(repack_fn, batches.schema)
