"""Tests for time series joins, gap filling and train/test splits."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest

from tests.helpers import make_df, rows
from tillcast.operators import splits
from tillcast.operators.joins import (
    attach_actuals,
    join_asof,
    join_on_common_columns,
    overlay_forecast,
)
from tillcast.operators.series import (
    add_daily_stats,
    complete_calendar,
    slice_series,
    upsample_ffill,
)
from tillcast.plans.weather import daily_weather, daytime_rain_stats

pytestmark = pytest.mark.usefixtures("spark")


def day(offset: int) -> date:
    return date(2021, 12, 31) + timedelta(days=offset)


def series(values: dict[int, float | None]):
    return make_df(
        "ds date, y double", [(day(offset), y) for offset, y in values.items()]
    )


def test_forward_fill_propagates_nulls_and_stops_at_last_observation():
    filled_df = upsample_ffill(series({1: 1.0, 3: None, 5: 3.0}))
    assert [y for _, y in rows(filled_df, "ds", "y")] == [1.0, 1.0, None, None, 3.0]


@pytest.mark.parametrize("extend", [False, True])
def test_asof_join_matches_linear_search(extend):
    rng = random.Random(2)
    extreme_offsets = [-30000, 40000, 41000]
    readings = {
        (k, day(n)): rng.choice([None, n])
        for k in (1, 2)
        for n in [*rng.sample(range(400), 9), *extreme_offsets[:k]]
    }
    left_rows = [
        (k, day(n))
        for k in (1, 2, 3)
        for n in [-40000, *range(-5, 420), *extreme_offsets]
    ]
    expected = []
    for k, lookup_date in left_rows:
        reading_dates = [ds for key, ds in readings if key == k]
        latest = max((ds for ds in reading_dates if ds <= lookup_date), default=None)
        if latest and not extend and lookup_date > max(reading_dates):
            latest = None
        expected.append((k, lookup_date, readings.get((k, latest)), latest))
    right_df = make_df(
        "k int, ds date, v int", [(*key, value) for key, value in readings.items()]
    )
    joined_df = join_asof(
        make_df("k int, ds date", left_rows),
        right_df,
        ["k"],
        extend=extend,
        date_as="since",
    )
    assert rows(joined_df) == sorted(expected)
    keyless_df = join_asof(
        make_df("k int, ds date", left_rows),
        right_df.where("k = 2").drop("k"),
        extend=extend,
        date_as="since",
    )
    assert rows(keyless_df.where("k = 2")) == sorted(
        row for row in expected if row[0] == 2
    )


def test_asof_join_keeps_rows_with_null_date():
    joined_df = join_asof(
        make_df("origin date", [(None,), (day(9),)]),
        series({1: 4.0}),
        on="origin",
        extend=True,
    )
    assert rows(joined_df) == [(None, None), (day(9), 4.0)]


def test_calendar_fills_missing_days_and_drops_out_of_range_days():
    filled_df = complete_calendar(
        series({-3: 9.0, 2: 5.0, 3: 0.0, 8: 9.0}), [], day(1), day(4)
    )
    assert rows(filled_df) == [
        (day(1), 0.0, False),
        (day(2), 5.0, True),
        (day(3), 0.0, True),
        (day(4), 0.0, False),
    ]


def test_day_with_only_null_rain_sums_to_zero():
    stats_df = add_daily_stats(
        make_df("ds timestamp_ntz, r double", [(datetime(2022, 1, 1, 9), None)]),
        [],
        "r",
        "rain",
    )
    assert rows(stats_df, "sum_rain", "mean_rain", "median_rain") == [(0.0, None, None)]


def test_daily_weather_supports_daily_median_rain(spark, awkward_dir):
    noon_df = daytime_rain_stats(spark, awkward_dir).where(
        "hour(ds) = 12 AND minute(ds) = 0"
    )
    expected = rows(noon_df.selectExpr("location_id", "date(ds) AS ds", "median_rain"))
    assert (
        rows(
            daily_weather(spark, awkward_dir, rain="median"),
            "location_id",
            "ds",
            "rain",
        )
        == expected
    )


def test_slice_series_from_start_or_end():
    daily_df = series({offset: float(offset) for offset in (1, 2, 5, 9)})
    assert rows(slice_series(daily_df, [], 2, offset=1), "row_no", "y") == [
        (1, 2.0),
        (2, 5.0),
    ]
    assert rows(slice_series(daily_df, [], 2, from_end=True), "row_no", "y") == [
        (1, 5.0),
        (2, 9.0),
    ]


def test_join_on_common_columns_is_null_safe():
    left = make_df("a int, b int", [(1, None), (1, 2)])
    right = make_df("b int, a int, c int", [(None, 1, 7)])
    assert rows(join_on_common_columns(left, right)) == [(1, None, 7), (1, 2, None)]
    with pytest.raises(ValueError, match="share no column"):
        join_on_common_columns(left, right.select("c"))


def test_overlay_forecast_does_not_fall_back_to_observed_values():
    observed_df = make_df(
        "origin date, ds date, temp double",
        [(day(2), day(offset), 10.0) for offset in (1, 2, 3)],
    )
    vintage_df = make_df(
        "origin date, ds date, temp double",
        [(day(2), day(1), 1.0), (day(2), day(2), 2.0), (day(1), day(3), 3.0)],
    )
    overlaid_df = overlay_forecast(observed_df, vintage_df, ["origin", "ds"], ["temp"])
    assert rows(overlaid_df, "ds", "temp") == [
        (day(1), 10.0),
        (day(2), 2.0),
        (day(3), None),
    ]


def test_actuals_are_attached_by_date():
    forecast_df = make_df("ds date", [(day(1),), (day(2),)])
    assert rows(attach_actuals(forecast_df, series({2: 5.0}), [])) == [
        (day(1), None),
        (day(2), 5.0),
    ]
    assert rows(attach_actuals(forecast_df, series({2: 5.0}), [], missing=0.0)) == [
        (day(1), 0.0),
        (day(2), 5.0),
    ]


def test_origin_is_in_test_split_unless_included_in_training():
    daily_df = series({1: 1.0, 2: 2.0, 3: 3.0})
    assert [
        side
        for _, side in rows(splits.split_at_origins(daily_df, [day(2)]), "ds", "side")
    ] == ["train", "test", "test"]
    assert [
        side
        for _, side in rows(
            splits.split_at_origins(daily_df, [day(2)], True), "ds", "side"
        )
    ] == ["train", "train", "test"]


def test_origins_are_validated_and_capped_using_only_prior_history():
    daily_df = series({1: 10.0, 2: 20.0, 4: 500.0})
    origins = [day(offset) for offset in (4, 1, 2, 3, 9)]
    validated_df = splits.validate_origins(daily_df, [], origins)
    assert [
        row[1:]
        for row in rows(validated_df, "origin", "status", "n_train", "n_test", "cap")
    ] == [
        ("short", 0, 3, None),
        ("short", 1, 2, 12.0),
        ("closed", 2, 1, 24.0),
        ("ok", 2, 1, 24.0),
        ("closed", 3, 0, 600.0),
    ]
    assert splits.filter_rejected_origins(validated_df).count() == 4
    relaxed_df = splits.filter_valid_origins(
        splits.validate_origins(daily_df, [], origins, require_open=False)
    )
    assert rows(relaxed_df, "origin") == [(day(3),), (day(4),), (day(9),)]


@pytest.mark.parametrize(
    "initial, period, horizon", [(20, 7, 7), (10, 3, 10), (0, 11, 4), (500, 7, 7)]
)
def test_rolling_folds_match_reference_loop(initial, period, horizon):
    offsets = sorted(random.Random(3).sample([*range(1, 50), *range(80, 120)], 60))
    expected = []
    for cutoff in range(offsets[-1] - horizon, offsets[0] + initial - 1, -period):
        n_train = sum(n <= cutoff for n in offsets)
        n_test = sum(cutoff < n <= cutoff + horizon for n in offsets)
        if n_train >= 2 and n_test:
            expected.append((day(cutoff), n_train, n_test))
    scheme = splits.FoldScheme("tried", initial, period, horizon)
    folds_df = splits.rolling_folds(series(dict.fromkeys(offsets, 1.0)), [], scheme)
    assert rows(folds_df.drop("scheme")) == sorted(expected)
