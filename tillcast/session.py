"""Spark session setup and the shared directory for intermediate results and default job outputs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping, Sequence
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tillcast").config(
        map={**_DEFAULT_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local_mode(spark):
            raise RuntimeError(
                f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillcast-"))
        shared_dir = sc.getCheckpointDir()
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/tillcast/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory to avoid rescanning its inputs on reuse or executor loss."""
    sc = df.sparkSession.sparkContext
    shared_dir = get_shared_dir(df.sparkSession)
    if urlparse(shared_dir).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(shared_dir)
    return df.checkpoint()


def spread(df: DataFrame, keys: Sequence[str], tasks_per_core: int = 1) -> DataFrame:
    """Repartition by ``keys`` across all cores before a stage that is compute-heavy for its input size.

    Adaptive query execution would coalesce such input into a few partitions; an explicit partition count prevents that.
    """
    return df.repartition(
        get_task_count(df.sparkSession, tasks_per_core), *map(expr, keys)
    )


def get_task_count(spark: SparkSession, tasks_per_core: int = 1) -> int:
    """Return the number of tasks needed to fully utilize the cluster."""
    n_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    if not _is_local_mode(spark):
        # With dynamic allocation, most executors may not have started yet.
        n_tasks = max(n_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return n_tasks


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
