"""Mirror a directory of Parquet files into a warehouse table, reloading only the months affected by file changes.

A manifest stored with the table has one row per source file: its version and the months it contains. Comparing the
manifest with the directory listing detects added, changed and removed files without opening them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.sql import aggregate, with_columns, literal, is_in
from tillcast.operators.cleaning import union_tables
from tillcast.session import materialize
from tillcast.sources.snapshots import read_latest_snapshot, write_snapshot
from tillcast.sources.versions import FILE_VERSION_EXPR, list_file_versions
from tillcast.sources.warehouse import (
    TableLayout,
    replace_partitions,
    get_table_location,
    write_table,
)

MONTH = "month_start"


@dataclass(frozen=True)
class MonthlyPartitionedMirror:
    """Mirrors the rows under ``source`` into ``table``, partitioned by the month of ``date_column``.

    Rows with a null date are dropped. Each stored row also has ``month_start`` and ``loaded_in_run``, the number of
    the refresh that wrote it. Only one refresh of a table may run at a time.
    """

    spark: SparkSession
    source: str
    schema: str
    date_column: str
    table: str

    def create(
        self,
        location: str,
        bucket_by: str | None = None,
        n_buckets: int = TableLayout.n_buckets,
    ) -> None:
        """Create an empty table in a new directory under ``location``, unless the table already exists."""
        if not self.spark.catalog.tableExists(self.table):
            empty_df = self._stored_form(
                self.spark.createDataFrame([], self.schema).limit(0), 0
            )
            table_path = f"{location}/{self.table}-{uuid.uuid4().hex}"
            write_table(
                empty_df,
                self.table,
                False,
                table_path,
                TableLayout(MONTH, bucket_by, n_buckets),
            )

    def refresh(self) -> list[date]:
        """Overwrite the partitions affected by added, changed or removed files, and return their months.

        If no file has changed since the last refresh, no source rows are read, nothing is written and the run number
        stays the same. Pending months are recorded before any partition is replaced, so after an interruption the next
        refresh reloads them even if the source change has been reverted. A file that changes during a refresh is picked
        up by the next one.
        """
        manifest_path = f"{get_table_location(self.spark, self.table)}/_sources"
        snapshot = read_latest_snapshot(self.spark, manifest_path)
        manifest = self._state(0, []) if snapshot is None else snapshot
        last_run, pending_months = (
            manifest.where("version IS NULL").select("run", "months").first()
        )
        known_files = manifest.where("version IS NOT NULL").select("version", "months")
        listed_files = with_columns(
            list_file_versions(self.spark, [self.source]), is_listed="true"
        )
        files = materialize(listed_files.join(known_files, "version", "full"))
        if (
            snapshot is not None
            and not pending_months
            and files.where("months IS NULL OR is_listed IS NULL").isEmpty()
        ):
            return []

        files = materialize(self._with_months(files))
        affected_months = (
            files.where("is_new OR is_listed IS NULL")
            .selectExpr("explode(months)")
            .distinct()
        )
        months = sorted(
            {*pending_months, *(month for (month,) in affected_months.collect())}
        )
        current_files = files.where("is_listed").select("version", "months")
        if months:
            write_snapshot(
                union_tables([known_files, self._state(last_run, months)]),
                manifest_path,
            )
            source_df = self._rows_of(
                current_files.where(f"arrays_overlap(months, {literal(months)})")
            ).drop("version")
            date_filter = f"{self.date_column} BETWEEN {literal(months[0])} AND last_day({literal(months[-1])})"
            reload_df = self._stored_form(
                source_df.where(date_filter), last_run + 1
            ).where(is_in(MONTH, months))
            replace_partitions(reload_df, self.table, also=months)
        write_snapshot(
            union_tables([current_files, self._state(last_run + 1, [])]), manifest_path
        )
        return months

    def _with_months(self, files: DataFrame) -> DataFrame:
        """Flag new files with ``is_new`` and populate their ``months``, reading only the date column."""
        new_rows = self._rows_of(files.where("months IS NULL"))
        file_months = new_rows.selectExpr(
            "version", f"trunc({self.date_column}, 'month') AS month"
        ).distinct()
        joined = files.join(
            aggregate(file_months, ["version"], found="collect_list(month)"),
            "version",
            "left",
        )
        return with_columns(
            joined, is_new="months IS NULL", months="coalesce(months, found, array())"
        )

    def _rows_of(self, files: DataFrame) -> DataFrame:
        """Read only the given files. The metadata filter prunes Spark's file listing, so no other file is opened."""
        versions = [row.version for row in files.select("version").collect()]
        df = self.spark.read.schema(self.schema).parquet(
            self.source, recursiveFileLookup=True
        )
        return with_columns(
            df.where(is_in(FILE_VERSION_EXPR, versions) if versions else "false"),
            version=FILE_VERSION_EXPR,
        )

    def _stored_form(self, rows: DataFrame, run: int) -> DataFrame:
        return with_columns(
            rows,
            loaded_in_run=str(run),
            **{MONTH: f"trunc({self.date_column}, 'month')"},
        )

    def _state(self, run: int, pending_months: list[date]) -> DataFrame:
        """Build the manifest's state row (null ``version``) with the last completed run and any pending months."""
        return self.spark.sql(
            f"SELECT string(NULL) AS version, {literal(pending_months)}::array<date> AS months, {run} AS run"
        )
