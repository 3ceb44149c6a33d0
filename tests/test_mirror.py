"""Tests for partitioned and bucketed warehouse tables, and for incrementally refreshing a table from a folder."""

from __future__ import annotations

import uuid
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import make_arrow_table, make_df, physical_plan, rows
from tillcast.plans.storage import refresh_sales_table
from tillcast.sources import mirror
from tillcast.sources.warehouse import (
    TableLayout,
    read_table,
    replace_partitions,
    write_table,
)

LINES_SCHEMA = "shop_id bigint, order_date date, item_price bigint"
JANUARY, FEBRUARY, MARCH, APRIL = (date(2022, month, 1) for month in range(1, 5))


class FileSource:
    """A source folder of Parquet sales files and the table that mirrors it."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.folder = base_dir / "source"
        self.folder.mkdir()
        self.mirror = mirror.MonthlyPartitionedMirror(
            spark,
            str(self.folder),
            LINES_SCHEMA,
            "order_date",
            f"lines_{uuid.uuid4().hex}",
        )
        self.mirror.create(str(base_dir / "tables"), "shop_id", 4)

    def deliver(self, file_name: str, *sales: tuple[date | None, int]) -> None:
        records = [
            (1, month and month.replace(day=28), cents) for month, cents in sales
        ]
        pq.write_table(make_arrow_table(LINES_SCHEMA, records), self.folder / file_name)

    def stored(self) -> list[tuple]:
        return rows(
            read_table(self.spark, self.mirror.table),
            "month_start",
            "item_price",
            "loaded_in_run",
        )

    def files(self, month: date) -> list[tuple]:
        partition_df = read_table(self.spark, self.mirror.table).where(
            f"month_start = '{month}'"
        )
        return rows(
            partition_df.select(
                "_metadata.file_path", "_metadata.file_modification_time"
            )
        )


def test_refresh_reloads_only_partitions_affected_by_changed_files(
    spark, tmp_path, monkeypatch
):
    source = FileSource(spark, tmp_path)
    source.deliver("a.parquet", (JANUARY, 1), (JANUARY, 1), (FEBRUARY, 2), (None, 9))
    source.deliver("b c.parquet", (FEBRUARY, 3), (MARCH, 4))
    assert source.mirror.refresh() == [JANUARY, FEBRUARY, MARCH]
    january_files = source.files(JANUARY)

    source.deliver("b c.parquet", (APRIL, 5))
    source.deliver("undated.parquet", (None, 9))
    assert source.mirror.refresh() == [FEBRUARY, MARCH, APRIL]
    assert source.stored() == [
        (JANUARY, 1, 1),
        (JANUARY, 1, 1),
        (FEBRUARY, 2, 2),
        (APRIL, 5, 2),
    ]

    (source.folder / "b c.parquet").unlink()
    assert source.mirror.refresh() == [APRIL]
    assert source.stored() == [(JANUARY, 1, 1), (JANUARY, 1, 1), (FEBRUARY, 2, 2)]
    assert source.files(JANUARY) == january_files

    paths_before = set(tmp_path.rglob("*"))
    monkeypatch.delattr(mirror.MonthlyPartitionedMirror, "_rows_of")
    assert source.mirror.refresh() == [] and set(tmp_path.rglob("*")) == paths_before


def test_interrupted_refresh_recovers_even_if_source_is_reverted(
    spark, tmp_path, monkeypatch
):
    def replace_then_fail(*args, **kwargs):
        replace_partitions(*args, **kwargs)
        raise InterruptedError

    source = FileSource(spark, tmp_path)
    source.deliver("a.parquet", (JANUARY, 1))
    source.mirror.refresh()
    source.deliver("b.parquet", (JANUARY, 2), (FEBRUARY, 3))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(mirror, "replace_partitions", replace_then_fail)
        source.mirror.refresh()
    (source.folder / "b.parquet").unlink()
    assert source.mirror.refresh() == [JANUARY, FEBRUARY]
    assert source.stored() == [(JANUARY, 1, 2)]


@pytest.mark.usefixtures("many_partitions")
def test_bucketed_tables_join_and_aggregate_without_shuffle(spark, tmp_path):
    lines_df = make_df(
        LINES_SCHEMA,
        [(shop, month, 1) for shop in range(20) for month in (JANUARY, FEBRUARY)],
    )
    write_table(
        lines_df,
        "laid_out",
        False,
        str(tmp_path / "lines"),
        TableLayout("order_date", "shop_id", 4),
    )
    write_table(
        spark.range(15).toDF("shop_id"),
        "register",
        False,
        layout=TableLayout(None, "shop_id", 4),
    )
    replace_partitions(
        make_df(LINES_SCHEMA, [(shop, FEBRUARY, shop) for shop in range(20)]),
        "laid_out",
    )
    grouped = (
        read_table(spark, "laid_out")
        .join(read_table(spark, "register"), "shop_id")
        .groupBy("shop_id")
    )
    assert "Exchange" not in physical_plan(grouped.sum("item_price"))
    assert rows(grouped.sum("item_price")) == [(shop, shop + 1) for shop in range(15)]
    with pytest.raises(ValueError, match="no location"):
        replace_partitions(lines_df, "register")


def test_monthly_totals_do_not_use_bucketed_scan(spark, tmp_path):
    source = FileSource(spark, tmp_path)
    source.deliver("a.parquet", (JANUARY, 100), (JANUARY, 100), (FEBRUARY, 50))
    totals_df = refresh_sales_table(spark, str(source.folder), source.mirror.table)
    assert "Bucketed: false" in physical_plan(totals_df)
    assert totals_df.columns == [
        "shop_id",
        "month_start",
        "revenue",
        "n_lines",
        "loaded_in_run",
    ]
    assert rows(totals_df) == [(1, JANUARY, 2.0, 2, 1), (1, FEBRUARY, 0.5, 1, 1)]
