"""Tests for the interval operators, checked against a reference that expands intervals into sets of days."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from tests.helpers import make_df, physical_plan, rows, write_table
from tillcast.operators.intervals import (
    flag_by_intervals,
    join_intervals,
    merge_intervals,
)
from tillcast.plans.spells import wet_spell_revenue

INTERVALS_SCHEMA = "town int, label string, first_ds date, last_ds date"

pytestmark = pytest.mark.usefixtures("many_partitions")


def day(offset: int) -> date:
    return date(1969, 6, 1) + timedelta(offset)


@pytest.fixture(scope="module")
def spans() -> list[tuple]:
    rng = random.Random(8)
    starts = [
        (rng.choice([1, 1, 1, 2, 3]), rng.choice("ab"), rng.randrange(2000))
        for _ in range(900)
    ]
    short_spans = [
        (town, label, start, start + rng.choice([0, 0, 1, 3, 9]))
        for town, label, start in starts
    ]
    return [*short_spans, *short_spans[:50], (2, "a", 100, 1500)]


@pytest.fixture
def intervals(spark, spans):
    invalid_rows = [
        (1, "a", None, day(5)),
        (1, "a", day(5), None),
        (1, "a", day(9), day(2)),
    ]
    return make_df(
        INTERVALS_SCHEMA,
        [(town, label, day(first), day(last)) for town, label, first, last in spans]
        + invalid_rows,
    )


@pytest.fixture(scope="module")
def covered(spans) -> dict[tuple, set[int]]:
    days_by_key = defaultdict(set)
    for town, label, first, last in spans:
        days_by_key[town, label].update(range(first, last + 1))
    return days_by_key


def test_merge_intervals_returns_runs_of_consecutive_days(intervals, spans, covered):
    expected = []
    for key, days in sorted(covered.items()):
        starts, ends = (
            sorted(offset for offset in days if offset + step not in days)
            for step in (-1, 1)
        )
        for first, last in zip(starts, ends):
            n_merged = sum(
                span[:2] == key and first <= span[2] <= last for span in spans
            )
            expected.append((*key, day(first), day(last), n_merged))
    assert rows(merge_intervals(intervals, ["town", "label"])) == expected


def test_join_intervals_finds_all_matches_with_equi_join(intervals, spans):
    points = [(town, offset) for town in (1, 2, 4) for offset in range(0, 2020, 3)]
    days_df = make_df(
        "town int, ds date", [(town, day(offset)) for town, offset in points]
    )
    joined_df = join_intervals(days_df, intervals, ["town"], block_days=7)
    expected = [
        (town, day(offset), label, day(first), day(last))
        for town, offset in points
        for span_town, label, first, last in spans
        if span_town == town and first <= offset <= last
    ]
    assert rows(joined_df) == sorted(expected) and "NestedLoop" not in physical_plan(
        joined_df
    )


def test_flag_by_intervals_does_not_duplicate_or_drop_rows(intervals, covered):
    points = [
        (town, offset)
        for town in (1, 1, 2, 4, None)
        for offset in (None, *range(1, 2020, 3))
    ]
    days_df = make_df(
        "row int, town int, ds date",
        [(i, point[0], point[1] and day(point[1])) for i, point in enumerate(points)],
    )
    flagged_df = flag_by_intervals(
        days_df, intervals, ["town"], {"a": ["a"], "any": ["a", "b"]}
    )
    expected = [
        (
            i,
            *(
                int(any(offset in covered.get((town, label), ()) for label in labels))
                for labels in ("a", "ab")
            ),
        )
        for i, (town, offset) in enumerate(points)
    ]
    assert rows(flagged_df, "row", "a", "any") == expected


def test_three_hour_totals_cover_preceding_hours_and_sleet_counts_as_rain_and_snow(
    spark, tmp_path
):
    reports = {
        "13:20": {"rain_3h": 1.0, "rain_1h": 0.5},
        "14:00": {"rain_1h": 0.1, "snow_1h": 0.1},
    }
    reports |= {
        "15:00": {"rain_1h": 0.0},
        "16:00": {"rain_1h": 2.0},
        "25:00": {"rain_3h": 9.0},
    }
    tables = {
        "weather_history": [
            {"location_id": 4, "dt_iso": f"2022-03-27 {time}:00", **report}
            for time, report in reports.items()
        ],
        "shops": [{"shop_id": 1, "location_id": 4}],
        "till_lines": [
            {
                "shop_id": 1,
                "order_date": date(2022, 3, 27),
                "order_time": f"{hour}:30",
                "item_price": hour,
            }
            for hour in (10, 11, 14, 14, 15)
        ],
    }
    for name, records in tables.items():
        write_table(str(tmp_path), name, records)
    eleven_am = datetime(2022, 3, 27, 11)
    two_pm = datetime(2022, 3, 27, 14)
    assert rows(wet_spell_revenue(spark, str(tmp_path))) == [
        (1, 4, "rain", eleven_am, two_pm, 3, 4, 2, 0.39),
        (1, 4, "snow", two_pm, two_pm, 1, 1, 1, 0.28),
    ]
