"""Tests that streaming tables converge to their batch results regardless of batching, ordering, failures and replays."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import assert_same_rows, make_df, rows, run_sql, write_table
from tillcast.plans import features_sql, revenue_sql, storage_sql, weather_sql
from tillcast.plans.storage import merge_late_revenue
from tillcast.sources import merge_table
from tillcast.sources.merge_table import MergeTable
from tillcast.sources.snapshots import find_latest_attempt, write_snapshot
from tillcast.sources.tables import SCHEMAS, get_table_path
from tillcast.streaming.jobs import VIEWS, follow_uploads
from tillcast.streaming.revenue import DailyRevenueView

EXPECTED_BATCH_SQL = {
    "daily_revenue": f"SELECT *, y BETWEEN 60 AND 2300 AS in_range FROM ({revenue_sql.DAILY_REVENUE})",
    "hourly_features": f"SELECT * FROM ({features_sql.HOURLY_FEATURES}) WHERE hour(ds) >= 12 AND y <= 500",
    "daily_weather": f"SELECT * EXCLUDE (weather_id, weather_main) FROM ({weather_sql.DAILY_WEATHER})",
    "latest_weather_forecast": f"""
        SELECT * FROM ({weather_sql.HOURLY_VINTAGES})
        QUALIFY issued_at = max(issued_at) OVER (PARTITION BY location_id, ds)""",
}


def inject_write_failure(monkeypatch, nth_write: int, after_writing: bool) -> None:
    """Make the nth subsequent table write fail, either before or just after the _SUCCESS marker commits it."""
    write_counter = count(1)

    def failing_write(df, path: str) -> None:
        write_snapshot(df, path)
        if next(write_counter) == nth_write:
            if not after_writing:
                Path(find_latest_attempt(df.sparkSession, path), "_SUCCESS").unlink()
            raise OSError("stopped")

    monkeypatch.setattr(merge_table, "write_snapshot", failing_write)


@pytest.mark.parametrize(
    "view, after_writing",
    [
        ("daily_revenue", False),
        ("hourly_features", True),
        ("daily_weather", True),
        ("latest_weather_forecast", False),
    ],
)
def test_failed_stream_resumes_without_data_loss_or_double_counting(
    spark, awkward_dir, tmp_path, monkeypatch, view, after_writing
):
    uploads = pq.read_table(get_table_path(awkward_dir, VIEWS[view][1]))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def upload_and_run_stream(part: int):
        pq.write_table(uploads[part::3], landing_dir / f"{part}.parquet")
        return follow_uploads(
            spark, awkward_dir, view, str(landing_dir), str(tmp_path / "table")
        )

    upload_and_run_stream(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        inject_write_failure(patch, 1, after_writing)
        upload_and_run_stream(1)
    expected = run_sql(EXPECTED_BATCH_SQL[view], awkward_dir)
    assert_same_rows(upload_and_run_stream(2).select(*expected.column_names), expected)


def test_hourly_revenue_limit_applies_to_final_sum(spark, awkward_dir, tmp_path):
    view_factory, _, static_tables = VIEWS["hourly_features"]
    view = view_factory(
        spark,
        str(tmp_path),
        *(
            spark.read.parquet(get_table_path(awkward_dir, name))
            for name in static_tables
        ),
    )
    batches = [
        [("13:00", 60000), ("14:00", 40000)],
        [("13:30", -10000), ("14:30", 10001)],
    ]
    for batch_id, sales in enumerate(batches):
        lines = [(1, date(2022, 8, 1), *sale) for sale in sales]
        view.apply(
            make_df(
                "shop_id bigint, order_date date, order_time string, item_price bigint",
                lines,
            ),
            "t",
            batch_id,
        )
    assert rows(view.read().selectExpr("hour(ds) AS hour", "y")) == [(13, 500.0)]


def test_failed_backfill_can_be_retried(spark, awkward_dir, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        inject_write_failure(patch, 3, after_writing=False)
        merge_late_revenue(spark, awkward_dir, str(tmp_path))
    merged_df = merge_late_revenue(spark, awkward_dir, str(tmp_path))
    assert_same_rows(merged_df, run_sql(storage_sql.MERGE_LATE_REVENUE, awkward_dir))


def make_sale(cents: int, upload_year: int) -> dict:
    uploaded_at = datetime(upload_year, 12, 31)
    return {
        "shop_id": 1,
        "order_date": date(2021, 12, 31),
        "item_price": cents,
        "uploaded_at": uploaded_at,
    }


def test_backfill_merges_changed_year_until_stream_has_written(spark, tmp_path):
    def backfill(*lines: dict) -> list[tuple]:
        write_table(str(tmp_path), "till_lines", list(lines))
        return rows(
            merge_late_revenue(spark, str(tmp_path), str(tmp_path)),
            "y",
            "n_lines",
            "n_batches",
        )

    initial_sales = [make_sale(100, 2021), make_sale(200, 2022)]
    late_sale = make_sale(400, 2022)
    assert backfill(*initial_sales) == [(3.0, 2, 2)]
    assert backfill(*initial_sales, late_sale) == [(7.0, 3, 2)]

    view = DailyRevenueView(spark, str(tmp_path / "daily_revenue"))
    for batch_id in (2021, 2022):
        view.apply(
            make_df(SCHEMAS["till_lines"], [make_sale(1000, 2023)]), "stream", batch_id
        )
    assert backfill(*initial_sales, late_sale) == [(27.0, 5, 4)]
    with pytest.raises(ValueError, match="uploads of 2023"):
        backfill(*initial_sales, late_sale, make_sale(1000, 2023))


def test_batch_ids_are_tracked_per_landing_dir(spark, tmp_path):
    for landing_dir, cents in {"north": 100, "south": 200}.items():
        (tmp_path / landing_dir).mkdir()
        write_table(str(tmp_path / landing_dir), "till_lines", [make_sale(cents, 2022)])
    for landing_dir in (
        str(tmp_path / "north"),
        str(tmp_path / "south"),
        (tmp_path / "north").as_uri(),
    ):
        revenue_df = follow_uploads(
            spark,
            "unused",
            "daily_revenue",
            landing_dir,
            str(tmp_path / "table"),
            files_per_batch=1,
        )
    assert rows(revenue_df, "y", "n_lines") == [(3.0, 2)]


def test_merge_writes_only_batch_rows_and_compaction_only_affected_periods(
    spark, tmp_path
):
    schema = "ds date, n bigint"
    days = [date(2022, 1, 1) + timedelta(days=n) for n in range(90)]
    table = MergeTable(spark, str(tmp_path), schema, ["ds"], {"n": "sum(n)"})

    def count_rows_written(action) -> int:
        files_before = set(tmp_path.rglob("*.parquet"))
        action()
        return sum(
            pq.read_metadata(file).num_rows
            for file in set(tmp_path.rglob("*.parquet")) - files_before
        )

    assert rows(table.read()) == []
    assert table.merge(make_df(schema, [(day, 1) for day in days]), "till", 5)
    # In addition to the daily rows, compaction writes batch metadata rows for each month and for the whole table.
    assert count_rows_written(table.compact) == 90 + 3 + 1
    assert (
        count_rows_written(
            lambda: table.merge(make_df(schema, [(days[-1], 10)]), "till", 3)
        )
        == 1
    )
    assert table.merge(make_df(schema, []), "till", 4)
    assert not any(
        table.merge(make_df(schema, [(days[0], 100)]), "till", batch_id)
        for batch_id in (3, 4, 5)
    )
    expected = [*((day, 1) for day in days[:-1]), (days[-1], 11)]
    assert rows(table.read()) == expected
    assert count_rows_written(table.compact) == 31 + 2 + 3
    assert rows(table.read()) == expected


@pytest.mark.parametrize("number, after_writing", [(2, False), (2, True), (4, False)])
def test_compaction_recovers_from_partial_failure_and_deletes_no_files(
    spark, tmp_path, monkeypatch, number, after_writing
):
    schema = "ds date, n bigint"
    batches = [
        make_df(schema, [(date(2022, month, 9), 10**power) for month in (1, 2)])
        for power in range(4)
    ]
    open_table = partial(
        MergeTable,
        spark,
        str(tmp_path),
        schema,
        ["ds"],
        {"n": "sum(n)"},
        compact_after=2,
    )
    open_table().merge(batches[0], "till", 0)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        inject_write_failure(patch, number, after_writing)
        open_table().merge(batches[1], "till", 1)
    assert rows(open_table().read(), "n") == [(11,)] * 2
    paths_before = set(tmp_path.rglob("*"))
    assert [
        open_table().merge(batch, "till", batch_id)
        for batch_id, batch in enumerate(batches)
    ] == [False, False, True, True]
    assert (
        rows(open_table().read(), "n")
        == rows(open_table(period="year").read(), "n")
        == [(1111,)] * 2
    )
    assert paths_before < set(tmp_path.rglob("*")) and not any(
        "batches" in path for path in open_table().read().inputFiles()
    )
    with pytest.raises(ValueError, match="Unknown period"):
        open_table(period="day")
