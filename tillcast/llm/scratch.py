"""Temporary tables that release their disk space as soon as they are no longer needed."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tillcast.session import resolve_output_dir
from tillcast.sources.folders import HadoopDirectory

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-session stack of config values, one saved by each active context. The first is the session's original value.
_saved_conf_values: dict[SparkSession, list[str]] = {}
_lock = Lock()


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes a DataFrame to the shared directory and reads it back. Tables are deleted on exit.

    A table's shuffle files are removed as soon as it is written. By default they would stay on disk until their query
    plan is garbage collected.
    """
    scratch_dir = HadoopDirectory(spark, resolve_output_dir(spark))
    with ExitStack() as exit_stack, _eager_shuffle_cleanup(spark):

        def write_and_reload(df: DataFrame) -> DataFrame:
            name = scratch_dir.claim()
            exit_stack.callback(scratch_dir.discard, name)
            df.write.parquet(scratch_dir.child(name))
            return spark.read.schema(df.schema).parquet(scratch_dir.child(name))

        yield write_and_reload


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. The setting is session-wide, so it stays on until the last concurrent job exits."""
    with _lock:
        _saved_conf_values.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, _saved_conf_values[spark].pop())
            if not _saved_conf_values[spark]:
                del _saved_conf_values[spark]
