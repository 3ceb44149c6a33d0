"""Tests for publishing, logging and the CLI."""

from __future__ import annotations

import inspect
import shutil
from datetime import date, datetime
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import awkward
from tests.helpers import assert_same_rows, rows, run_sql, run_concurrently, write_table
from tillcast import cli
from tillcast.plans import dashboard, revenue_sql
from tillcast.plans.forecasts import daily_forecast, forecast_report
from tillcast.plans.hourly import hourly_day_summary, hourly_forecast
from tillcast.settings import SUMMER_ORIGIN
from tillcast.sources.snapshots import read_latest_snapshot
from tillcast.sources.tables import SchemaError

JOBS_WITH_OUTPUT_DIR = {
    name: job
    for name, job in cli.find_jobs().items()
    if "output_dir" in inspect.signature(job).parameters and name != "follow_uploads"
}


def inject_hourly_forecast_failure(spark, patch) -> None:
    failing_df = spark.range(1).selectExpr("int(raise_error('stopped')) AS n")
    patch.setattr(dashboard, "published_hours", lambda _: failing_df)


def test_failed_dashboard_refresh_resumes_without_recomputing_or_duplicating(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        inject_hourly_forecast_failure(spark, patch)
        dashboard.dashboard_refresh(spark, awkward_dir, output_dir=str(tmp_path))
    report = (
        dashboard.dashboard_refresh(spark, awkward_dir, output_dir=str(tmp_path))
        .toPandas()
        .set_index("shop_id")
    )
    assert len(list(tmp_path.glob("*/*/daily_forecast/*"))) == 1

    tables = dashboard.publish_dashboard(
        spark, awkward_dir, str(tmp_path), SUMMER_ORIGIN
    )
    assert_same_rows(tables["daily_forecast"], daily_forecast(spark, awkward_dir))
    assert_same_rows(tables["hourly_forecast"], hourly_forecast(spark, awkward_dir))
    assert_same_rows(
        tables["revenue_breakdown"], run_sql(revenue_sql.REVENUE_ROLLUP, awkward_dir)
    )
    assert rows(tables["closed_shops"], "shop_id") == [
        (awkward.OUTLIER_SHOP,),
        (awkward.CLOSED_SHOP,),
        (9,),
    ]

    assert sorted(report.index) == [1, 2, 3, 4, 5, 6, 7, 9]
    assert list(report.loc[awkward.ONE_DAY_SHOP].fillna(-1)) == [
        "short",
        0,
        0,
        6,
        60.0,
        -1,
        -1,
    ]
    assert list(report.loc[1, ["status", "n_daily", "n_hourly"]]) == ["ok", 16, 11]
    shop_tables = {
        name: table.where("shop_id = 1").toPandas() for name, table in tables.items()
    }
    assert (
        report.day_prediction[1]
        == shop_tables["daily_forecast"].set_index("ds").yhat[SUMMER_ORIGIN]
    )
    assert report.hours_prediction[1] == pytest.approx(
        shop_tables["hourly_forecast"].yhat.sum()
    )


def test_future_date_reports_its_year_and_failed_rebuild_never_mixes_versions(
    spark, awkward_dir, tmp_path, monkeypatch
):
    data_dir = str(shutil.copytree(awkward_dir, tmp_path / "in"))
    output_dir = str(tmp_path / "out")
    day = date(2023, 8, 1)
    publish = partial(
        dashboard.publish_dashboard,
        spark,
        data_dir,
        output_dir,
        day,
        require_open=False,
    )

    def write_sales(n_shops: int) -> None:
        sale = {
            "order_time": "13:00",
            "item_price": 10_000,
            "uploaded_at": datetime(2023, 7, 31),
        }
        days = [date(2022, 7, 1), date(2023, 7, 1), date(2023, 7, 2)]
        lines = [
            {"shop_id": shop, "order_date": ds, **sale}
            for shop in range(n_shops)
            for ds in days
        ]
        write_table(data_dir, "till_lines", lines)

    def read_summary() -> tuple:
        tables = dashboard.read_dashboard(spark, output_dir, day)
        totals = rows(tables["revenue_breakdown"].where("depth = 0"), "revenue")
        return (
            tables["daily_forecast"].count(),
            totals,
            rows(tables["shop_status"], "status"),
        )

    assert dashboard.read_dashboard(spark, output_dir, day) is None
    write_sales(n_shops=1)
    publish()
    write_sales(n_shops=2)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        inject_hourly_forecast_failure(spark, patch)
        publish(rebuild=True)
    assert read_summary() == (16, [(300.0,)], [("ok",)])
    # The resumed run does not rescan till_lines, so it does not pick up this change.
    write_sales(n_shops=3)
    publish()
    assert read_summary() == (32, [(300.0,)] * 2, [("ok",)] * 2)


def test_reports_support_dates_without_sales(spark, awkward_dir):
    for job in (forecast_report, hourly_day_summary):
        assert (1,) in rows(
            job(spark, awkward_dir, date(2023, 8, 1), require_open=False), "shop_id"
        )


@pytest.fixture(scope="module")
def two_runs(spark, awkward_dir, tmp_path_factory):
    output_root = tmp_path_factory.mktemp("outputs")
    calls = {
        name: partial(job, spark, awkward_dir, output_dir=str(output_root / name))
        for name, job in JOBS_WITH_OUTPUT_DIR.items()
    }
    return output_root, run_concurrently(calls), run_concurrently(calls)


@pytest.mark.parametrize("name", JOBS_WITH_OUTPUT_DIR)
def test_rerun_with_same_output_dir_returns_same_rows(two_runs, name):
    first, second = (run[name].result() for run in two_runs[1:])
    stable_columns = [
        column
        for column in first.column_names
        if column not in ("run_id", "model_path")
    ]
    assert_same_rows(first.select(stable_columns), second.select(stable_columns))


def test_forecasts_with_short_history_are_logged(spark, two_runs):
    short_history_df = read_latest_snapshot(
        spark, str(two_runs[0] / "daily_forecast" / "thin_fits")
    )
    assert (awkward.THREE_DAY_SHOP, SUMMER_ORIGIN, 2) in rows(short_history_df) and (
        1,
    ) not in rows(short_history_df, "shop_id")


def test_dashboard_rejects_invalid_inputs_before_writing(spark, tmp_path):
    with pytest.raises(SchemaError, match="till_lines"):
        dashboard.publish_dashboard(spark, str(tmp_path), str(tmp_path), SUMMER_ORIGIN)
    assert not list(tmp_path.iterdir())


def test_cli_passes_typed_options_to_job(spark, awkward_dir, tmp_path, capsys):
    output_path = str(tmp_path / "origins")
    cli.main(
        [
            "forecast_origins",
            "--data-dir",
            awkward_dir,
            "--origins",
            "2022-07-01",
            "2022-08-01",
            "--save",
            output_path,
        ]
    )
    assert rows(spark.read.parquet(output_path).select("origin").distinct()) == [
        (date(2022, 7, 1),),
        (SUMMER_ORIGIN,),
    ]
    cli.main(["split_edges", "--data-dir", awkward_dir, "--rows", "1"])
    assert "2022-07-31|train" in capsys.readouterr().out


def test_cli_lists_every_job_and_parses_date_options():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.find_jobs())
    options = cli.build_parser().parse_args(
        ["dashboard_refresh", "--data-dir", "in", "--end", "2023-06-30"]
    )
    assert options.end == date(2023, 6, 30)
