"""Physical plan checks that ensure the jobs scale to large tables."""

from __future__ import annotations

import re

import pytest

from tests.helpers import make_df, physical_plan, rows
from tillcast.operators.metrics import mean_over_horizons, smoothed_horizon_metrics
from tillcast.plans import (
    estimates,
    exploration,
    features,
    frames,
    hourly,
    imported,
    ingest,
    revenue,
    weather,
)
from tillcast.settings import SUMMER_ORIGIN

LAZY_JOBS = [
    revenue.hourly_revenue,
    revenue.revenue_calendar,
    revenue.revenue_rollup,
    features.wide_features,
    features.hourly_features,
    features.scaled_features,
    frames.daily_future_frame,
    frames.hourly_future_frame,
    frames.rolling_cutoffs,
    exploration.revenue_density,
    exploration.feature_histograms,
    exploration.feature_correlation_matrix,
    exploration.weather_code_correlation,
    estimates.horizon_metrics,
    imported.imported_model_components,
    weather.weather_match_audit,
]


@pytest.fixture(autouse=True)
def full_plan_text(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda job: job.__name__)
def test_till_lines_are_scanned_once_and_aggregated_before_shuffle(
    spark, small_dir, job
):
    plan = physical_plan(job(spark, small_dir))
    assert not re.search("CartesianProduct|NestedLoop|Python|InArrow", plan)
    # Only tables with one row per origin may be broadcast.
    assert all(
        re.search(r"keys=\[origin#\d+\]", child)
        for child in re.findall(r"BroadcastExchange.*\n(.*)", plan)
    )
    assert not re.search(
        r"windowspecdefinition\((\w+#\d+L? (ASC|DESC)|specifiedwindowframe)", plan
    )
    above_scan, _ = plan.split("till_lines.parquet")
    *_, scan_stage = above_scan.split("Exchange")
    assert "HashAggregate" in scan_stage
    assert not re.search("note|item_name|order_id", scan_stage)


def test_date_filters_are_pushed_down(spark, small_dir):
    plan = physical_plan(frames.hourly_future_frame(spark, small_dir))
    pushed_filters = " ".join(re.findall(r"PushedFilters: (.*?), ReadSchema", plan))
    assert (
        "In(order_date" in pushed_filters
        and "GreaterThanOrEqual(forecast_dt_iso,2022-03-29)" in pushed_filters
    )


def test_hourly_training_filters_weather_before_shuffle(spark, small_dir):
    plan = physical_plan(
        hourly.HourlySetup.prepare(spark, small_dir, SUMMER_ORIGIN).history
    )
    above_scan, scan = plan.split("weather_history.parquet")
    assert "LessThan(dt_iso,2022-08-01)" in scan.splitlines()[0]
    assert re.search(
        r"substr\(dt_iso#\d+, 12, 2\) >= 12", above_scan.split("Exchange")[-1]
    )
    assert "LeftSemi" in plan


def test_weather_deduplication_uses_hash_aggregate_and_prunes_columns(spark, small_dir):
    plan = physical_plan(features.temperature_bands(spark, small_dir))
    assert not re.search("Sort |SortAggregate|Window|humidity", plan)


def test_bucket_files_are_parsed_without_a_shuffle(spark, small_dir):
    assert "Exchange" not in physical_plan(ingest.bucket_inventory(spark, small_dir))


@pytest.mark.usefixtures("many_partitions")
def test_hourly_model_join_uses_shuffled_hash_join(spark, small_dir):
    first_join = re.search(
        r"\w+Join", physical_plan(hourly.explain_hourly_model(spark, small_dir))
    )
    assert first_join.group() == "ShuffledHashJoin"


def test_errors_are_aggregated_per_horizon_before_shuffle():
    schema = "shop_id bigint, horizon int, y_true double, yhat_lower double, yhat double, yhat_upper double"
    backtest_df = make_df(
        schema,
        [
            (1, horizon, 8.0, 0.0, 8.0 + horizon, 20.0)
            for horizon in (1, 3)
            for _ in range(10)
        ],
    )
    summary_df = mean_over_horizons(
        smoothed_horizon_metrics(backtest_df, ["shop_id"]), ["shop_id"]
    )
    first_stage = physical_plan(summary_df).split("Exchange")[-1]
    assert "partial_sum" in first_stage and "collect_list" not in first_stage
    assert rows(summary_df) == [(1, 2, 2.0, 0.25)]
