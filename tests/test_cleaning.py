from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, time

import pytest
from pyspark.errors import SparkRuntimeException

from tests.helpers import make_df, rows
from tillcast.operators import cleaning
from tillcast.operators.duplicates import (
    flag_duplicates,
    keep_first,
    get_first_occurrence_ids,
)
from tillcast.operators.ranking import select_best_config, add_running_total

pytestmark = pytest.mark.usefixtures("spark")


def test_conform_columns_strips_names_before_selecting():
    df = make_df("` a ` int, `b.c ` int, d int", [(1, 2, 3)])
    assert cleaning.conform_columns(
        df, drop=["d"], rename={"b.c": "b"}
    ).first().asDict() == {"a": 1, "b": 2}
    assert cleaning.conform_columns(df, keep=["d", "a"]).columns == ["d", "a"]


def test_normalize_types_widens_and_converts_nan_to_null():
    narrow_df = make_df(
        "a smallint, b float, y int, s string", [(1, float("nan"), 2, "x")]
    )
    df = cleaning.normalize_types(narrow_df, {"y": "double"})
    assert df.dtypes == [
        ("a", "bigint"),
        ("b", "double"),
        ("y", "double"),
        ("s", "string"),
    ]
    assert rows(df) == [(1, None, 2.0, "x")]


def test_filter_outliers_applies_bounds():
    df = make_df(
        "y double", [(59.99,), (60.0,), (100.0,), (2300.0,), (2300.01,), (None,)]
    )
    assert rows(cleaning.filter_outliers(df, "y", 60, 2300)) == [
        (60.0,),
        (100.0,),
        (2300.0,),
    ]
    assert rows(cleaning.filter_outliers(df, "y", 60, 2300, inclusive=False)) == [
        (100.0,)
    ]
    assert rows(cleaning.filter_outliers(df, "y", high=60)) == [(59.99,), (60.0,)]


def test_filter_hours_and_snapshot_at_select_by_time_of_day():
    times = [time(7, 59), time(8), time(12), time(12, 0, 1), time(22, 59), time(23)]
    df = make_df(
        "ds timestamp_ntz, n int",
        [(datetime.combine(date(2022, 8, 1), t), n) for n, t in enumerate(times)],
    )
    assert rows(cleaning.filter_hours(df, 8, 22), "n") == [(1,), (2,), (3,), (4,)]
    assert rows(cleaning.snapshot_at(df, time(12))) == [(date(2022, 8, 1), 2)]


def test_clean_records_drops_failed_casts_and_is_idempotent():
    df = make_df(
        "n string, label string, note string",
        [
            ("1", "", "a"),
            ("1", "", "b"),
            ("x", "a", ""),
            ("0", "a", ""),
            ("2", None, ""),
        ],
    )
    types = {"n": "int", "label": "string"}
    rules = ["n > 0 OR n < -5"]
    cleaned = cleaning.clean_records(df, types, rules)
    assert (
        rows(cleaned)
        == rows(cleaning.clean_records(cleaned, types, rules))
        == [(1, "")]
    )


def test_union_matches_columns_by_name_and_fill_missing_skips_strings():
    union_df = cleaning.union_tables(
        [make_df("a int, b string", [(1, "x")]), make_df("c double, a int", [(0.5, 2)])]
    )
    assert rows(cleaning.fill_missing(union_df)) == [(1, "x", 0.0), (2, None, 0.5)]


def test_require_unique_reports_duplicate_key_even_if_no_column_is_read():
    df = make_df("shop_id int, y int", [(1, 1), (2, 1), (2, 5)])
    assert cleaning.require_unique(df, ["shop_id", "y"]).count() == 3
    with pytest.raises(
        SparkRuntimeException, match='More than one row for {"shop_id":2}'
    ):
        cleaning.require_unique(df, ["shop_id"]).count()


def test_keep_first_returns_whole_row_including_nulls():
    df = make_df(
        "k int, id int, v double",
        [(1, 2, 5.0), (1, 1, None), (None, 4, 7.0), (None, 3, 6.0)],
    )
    assert rows(keep_first(df, ["k"], "id", count_as="n")) == [
        (None, 3, 6.0, 2),
        (1, 1, None, 2),
    ]


def test_get_first_occurrence_ids_treats_nulls_as_equal():
    df = make_df(
        "id int, a string", [(3, None), (2, None), (5, "x"), (6, "x "), (7, "x")]
    )
    assert rows(get_first_occurrence_ids(df, "id")) == [(2,), (5,), (6,)]


@pytest.mark.usefixtures("many_partitions")
def test_flag_duplicates_numbers_skewed_key_across_partitions():
    rng = random.Random(1)
    records = [
        (rng.choice(["hot", "hot", None, str(i % 40)]), i * 977) for i in range(3000)
    ]
    occurrences, expected = Counter(), []
    for key, row_id in records:
        occurrences[key] += 1
        expected.append((row_id, occurrences[key], occurrences[key] > 1))
    rng.shuffle(records)
    flagged = flag_duplicates(make_df("k string, id int", records), ["k"], "id")
    assert rows(flagged, "id", "occurrence", "is_repeat") == expected
    partitions_pdf = flagged.selectExpr("*", "spark_partition_id() AS task").toPandas()
    assert partitions_pdf.task[partitions_pdf.k == "hot"].nunique() > 1


@pytest.mark.usefixtures("many_partitions")
def test_running_total_without_keys():
    totals = add_running_total(
        make_df("n int", [(n,) for n in range(200)]), [], "n", "n", "total"
    )
    assert rows(totals) == [(n, n * (n + 1) // 2) for n in range(200)]


def test_select_best_config_skips_null_scores_and_breaks_ties_by_config_no():
    results = make_df(
        "k int, config_no int, rmse double",
        [(1, 1, None), (1, 3, 2.0), (1, 2, 2.0), (1, 4, 9.0), (2, 1, None)],
    )
    assert rows(select_best_config(results, ["k"], "rmse")) == [(1, 2, 2.0)]
