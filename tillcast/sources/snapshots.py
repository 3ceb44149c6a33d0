"""Snapshots that become visible to readers atomically.

Each write attempt goes to a new numbered directory, which is committed only once it contains Spark's success marker.
An interrupted job therefore needs no cleanup, and new writes never affect concurrent readers.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillcast.sources.folders import HadoopDirectory
from tillcast.sources.versions import compute_files_digest

_ATTEMPT_DIR_PATTERN = re.compile(r"(\d{6})-[0-9a-f]{32}")


def compute_cache_key(*inputs: object) -> str:
    """Hash the inputs into a directory name, so that results for different inputs are cached separately."""
    return (
        "input-"
        + hashlib.sha256(
            repr([str(value).rstrip("/") for value in inputs]).encode()
        ).hexdigest()[:16]
    )


def find_latest_attempt(spark: SparkSession, path: str) -> str | None:
    """Return the directory of the latest committed attempt under ``path``, or None if there is none."""
    root = HadoopDirectory(spark, path)
    return next(
        (
            root.child(name)
            for name in reversed(_list_attempts(root))
            if root.has(f"{name}/_SUCCESS")
        ),
        None,
    )


def new_attempt_path(spark: SparkSession, path: str) -> str:
    """Return the directory for the next attempt under ``path``. Writing a ``_SUCCESS`` file there commits it."""
    root = HadoopDirectory(spark, path)
    attempt_number = (
        max((int(name[:6]) for name in _list_attempts(root)), default=0) + 1
    )
    return root.child(f"{attempt_number:06}-{uuid.uuid4().hex}")


def write_attempt(spark: SparkSession, writer: DataFrameWriter, path: str) -> str:
    """Write a new attempt under ``path`` in the writer's configured format, and return its directory."""
    attempt_path = new_attempt_path(spark, path)
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
        attempt_path
    )
    return attempt_path


def read_latest_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the latest committed Parquet snapshot under ``path``, or return None if there is none."""
    attempt_path = find_latest_attempt(spark, path)
    return spark.read.parquet(attempt_path) if attempt_path else None


def write_snapshot(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a new Parquet snapshot under ``path``, and return a DataFrame that reads it back."""
    attempt_path = write_attempt(
        df.sparkSession, df.write.format("parquet").partitionBy(*partition_by), path
    )
    return df.sparkSession.read.schema(df.schema).parquet(attempt_path)


def run_cached_query(
    spark: SparkSession,
    query: str | Callable[[], DataFrame],
    path: str,
    refresh: bool = False,
    inputs: Sequence[str] = (),
) -> tuple[DataFrame, bool]:
    """Return the result of ``query`` (SQL text or a function returning a DataFrame) and whether it was a cache hit.

    On a hit, the query is not even planned. On a miss, or with ``refresh``, it runs and its result is cached. A cached
    result is valid only while the paths, sizes and modification times of the files at or below ``inputs`` still match.
    """
    if inputs:
        path = f"{path}/{compute_files_digest(spark, inputs)}"
    cached_df = None if refresh else read_latest_snapshot(spark, path)
    if cached_df is not None:
        return cached_df, True
    return (
        write_snapshot(spark.sql(query) if isinstance(query, str) else query(), path),
        False,
    )


def _list_attempts(root: HadoopDirectory) -> list[str]:
    return [name for name in root.names() if _ATTEMPT_DIR_PATTERN.fullmatch(name)]
