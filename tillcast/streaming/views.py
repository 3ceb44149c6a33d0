"""Maintain a materialized view from a stream.

Uploads can arrive months late and must never be dropped, so no watermark applies and Spark's aggregation state would
grow without bound. The persisted table holds the state instead: each micro-batch is aggregated and merged into it.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillcast.sources.folders import HadoopDirectory
from tillcast.sources.merge_table import MergeTable
from tillcast.sources.tables import SCHEMAS


def read_upload_stream(
    spark: SparkSession,
    table: str,
    landing_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving in ``landing_dir``, using the declared schema of an input table."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(landing_dir)
    )


class IncrementalView(ABC):
    """A materialized aggregate whose result does not depend on how the input rows are batched or ordered."""

    table: MergeTable

    @abstractmethod
    def summarize(self, df: DataFrame) -> DataFrame:
        """Aggregate a batch of raw rows to the schema of the underlying table."""

    def read(self) -> DataFrame:
        """Return the current contents of the view."""
        return self.table.read()

    def apply(self, batch_df: DataFrame, source: str, batch_id: int) -> None:
        """Aggregate and merge a batch of raw rows, unless this batch ID has already been applied for ``source``."""
        self.table.merge(self.summarize(batch_df), source, batch_id)

    def follow(
        self, stream: DataFrame, interval: str | None = None, name: str = "uploads"
    ) -> StreamingQuery:
        """Start merging a stream, on a trigger interval such as ``"5 minutes"`` or else with ``availableNow``.

        The checkpoint is stored under ``name`` in the table's directory. After a restart, Spark replays the unfinished
        batch with the same batch ID, and the table skips it if it was already applied. Batch IDs are scoped to the
        query ID in the checkpoint, so they cannot collide with those of another stream or backfill.
        """
        checkpoint_dir = HadoopDirectory(
            stream.sparkSession, f"{self.table.path}/progress/{name}"
        )

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.apply(
                batch_df,
                json.loads(checkpoint_dir.read_text("metadata"))["id"],
                batch_id,
            )

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream.writeStream.foreachBatch(apply_batch).trigger(**trigger)
        return writer.option("checkpointLocation", checkpoint_dir.path).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the updated view."""
        self.follow(stream).awaitTermination()
        return self.read()
