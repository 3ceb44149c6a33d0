"""Detect changes to input files from their listing metadata, without opening them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Identifies the version of a row's source file by path, size and modification time. Valid in any file scan.
FILE_VERSION_EXPR = "concat_ws(' ', _metadata.file_path, _metadata.file_size, unix_millis(_metadata.file_modification_time))"


def list_file_versions(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the ``version`` of each non-empty file at or below ``paths``, excluding files Spark treats as hidden."""
    files = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return files.selectExpr(f"{FILE_VERSION_EXPR} AS version")


def compute_files_digest(spark: SparkSession, paths: Sequence[str]) -> str:
    """Compute a digest that changes when a file is added, removed or rewritten.

    Per-file hashes are summed across tasks, so the result is order-independent.
    """
    hash_expr = "cast(conv(left(sha2(version, 256), 15), 16, 10) AS decimal(20))"
    n_files, hash_sum = (
        list_file_versions(spark, paths)
        .selectExpr("count(*)", f"coalesce(sum({hash_expr}), 0)")
        .first()
    )
    return f"files-{n_files}-{int(hash_sum):x}"
