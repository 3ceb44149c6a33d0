"""Read and write catalog tables, and manage their partitioning and bucketing."""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillcast.functions.sql import with_columns, literal


@dataclass(frozen=True)
class TableLayout:
    """A table's physical layout: partitioned by ``partition_by`` and hashed on ``bucket_by`` into ``n_buckets``.

    Filtering on the partition column prunes partitions. Grouping by the bucket column needs no shuffle, nor does
    joining on it with a table that has the same bucket count. Such jobs run one task per bucket, so choose the count
    for the table's eventual size.
    """

    partition_by: str | None = None
    bucket_by: str | None = None
    n_buckets: int = 8

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that first rebalances rows by output file. Spark splits oversized groups across tasks."""
        partition_cols = [self.partition_by] if self.partition_by else []
        if not self.bucket_by:
            return (
                df.hint("rebalance", *partition_cols) if partition_cols else df
            ).write.partitionBy(*partition_cols)
        bucketed_df = with_columns(
            df, _bucket=f"pmod(hash({self.bucket_by}), {self.n_buckets})"
        )
        rebalanced_df = bucketed_df.hint("rebalance", *partition_cols, "_bucket").drop(
            "_bucket"
        )
        return (
            rebalanced_df.write.partitionBy(*partition_cols)
            .bucketBy(self.n_buckets, self.bucket_by)
            .sortBy(self.bucket_by)
        )


def safe_column_name(name: str) -> str:
    """Prefix an underscore unless the name starts with a letter or an underscore, as warehouses require."""
    return name if name[:1].isalpha() or name.startswith("_") else f"_{name}"


def write_table(
    df: DataFrame,
    name: str,
    overwrite: bool,
    location: str | None = None,
    layout: TableLayout = TableLayout(),
) -> None:
    """Write ``df`` to a table in overwrite or append mode, sanitizing column names first.

    The table is created if needed, at ``location`` or else in the catalog's default location.
    """
    writer = layout.writer(df.toDF(*map(safe_column_name, df.columns)))
    options = {"path": location} if location else {}
    writer.saveAsTable(
        name, format="parquet", mode="overwrite" if overwrite else "append", **options
    )


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table, refreshing it first to pick up writes from other sessions."""
    spark.catalog.refreshTable(name)
    return spark.read.table(name)


def replace_partitions(df: DataFrame, name: str, also: Collection = ()) -> None:
    """Overwrite the partitions present in ``df``, and drop those listed in ``also`` that have no rows in ``df``.

    This works like Spark's dynamic partition overwrite, but deletes no files. Rows are written to a new directory in
    the table's layout, and only then is each partition's catalog location updated. Each partition is therefore swapped
    atomically, and an interrupted load can be retried. Other partitions and superseded files are left untouched. The
    table must be external and partitioned by a single non-null column.
    """
    spark = df.sparkSession
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} has no location of its own, so dropping a partition would delete files"
        )
    layout = get_table_layout(spark, name)
    staging_table = f"load_{uuid.uuid4().hex}"
    load_path = f"{get_table_location(spark, name)}/{staging_table}"
    # Spark only supports bucketed writes to tables, so briefly register the new directory as a staging table.
    write_table(
        df.to(spark.table(name).schema), staging_table, False, load_path, layout
    )
    locations = {
        value: literal(f"{load_path}/{subdir}")
        for value, subdir in _list_partitions(spark, staging_table).items()
    }
    spark.sql(f"DROP TABLE {staging_table}")

    def partition_spec(value: str) -> str:
        return f"PARTITION ({layout.partition_by} = {literal(value)})"

    existing = set(_list_partitions(spark, name))
    if to_add := [
        f"{partition_spec(value)} LOCATION {locations[value]}"
        for value in sorted(locations.keys() - existing)
    ]:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(to_add)}")
    for value in sorted(existing & locations.keys()):
        spark.sql(
            f"ALTER TABLE {name} {partition_spec(value)} SET LOCATION {locations[value]}"
        )
    if to_drop := sorted(existing.intersection(map(str, also)) - locations.keys()):
        spark.sql(f"ALTER TABLE {name} DROP {', '.join(map(partition_spec, to_drop))}")


def get_table_location(spark: SparkSession, name: str) -> str:
    """Return a table's storage location."""
    return _describe_table(spark, name)["location"]


def get_table_layout(spark: SparkSession, name: str) -> TableLayout:
    """Return the partitioning and bucketing a table was created with."""
    metadata = _describe_table(spark, name)
    (partition_by,), (bucket_by,) = (
        metadata.get(key) or [None] for key in ("partition_columns", "bucket_columns")
    )
    return TableLayout(
        partition_by, bucket_by, metadata.get("num_buckets", TableLayout.n_buckets)
    )


def _list_partitions(spark: SparkSession, name: str) -> dict[str, str]:
    """Map each of a table's partition values, as a string, to its directory name."""
    return {
        unquote(spec.partition("=")[2]): spec
        for (spec,) in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }


def _describe_table(spark: SparkSession, name: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0])
