"""Tests for reading CSV files using each file's own header. All test data, including malformed files, is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date
from itertools import permutations

import pytest

from tests.helpers import physical_plan, rows
from tests.test_sources import write_files
from tillcast.operators import joins
from tillcast.plans.ingest import (
    audit_order_folder,
    revenue_from_order_folder,
    track_order_schema_changes,
)
from tillcast.sources import headed_files
from tillcast.sources.bucket import read_order_folder
from tillcast.sources.csv_files import (
    read_csv_with_preamble,
    read_features,
    read_prefix,
    read_sales,
)


@pytest.mark.usefixtures("small_pieces")
@pytest.mark.parametrize(
    "most_broadcast", [1000, 0], ids=["layouts broadcast", "layouts shuffled"]
)
def test_revenue_is_correct_for_split_files_in_any_column_order(
    spark, tmp_path, monkeypatch, most_broadcast
):
    monkeypatch.setattr(joins, "MOST_BROADCAST_ROWS", most_broadcast)
    monkeypatch.setattr(headed_files, "_STRETCH_BYTES", 10_000)
    rng = random.Random(1)
    files = {}
    cents_by_date = Counter()
    for i, header in enumerate(permutations(["date", "item_price", "quantity"])):
        sales = [
            {
                "date": date(2022, 1, rng.randint(1, 5)),
                "item_price": rng.randint(-99, 999),
                "quantity": 3,
            }
            for _ in range(1500)
        ]
        lines = [header, *([str(sale[name]) for name in header] for sale in sales)]
        files[f"7/orders20{i:02}.csv"] = ("\n", "\r\n")[i % 2].join(
            map(";".join, lines)
        )
        for sale in sales:
            cents_by_date[sale["date"]] += sale["item_price"]
    write_files(tmp_path, files)
    revenue_df = revenue_from_order_folder(spark, str(tmp_path))
    assert rows(revenue_df, "ds", "y", "n_files") == [
        (day, total / 100, 6) for day, total in sorted(cents_by_date.items())
    ]
    assert ("Broadcast" in physical_plan(revenue_df)) == bool(most_broadcast)
    assert rows(
        read_sales(spark, [str(tmp_path)]).groupBy("order_date").sum("item_price")
    ) == sorted(cents_by_date.items())


def test_only_first_line_is_header_and_malformed_lines_do_not_fail_read(
    spark, tmp_path
):
    files = {
        "1/orders2021.csv": "date;time;item_price\n2022-01-01;9:05;100\n\ndate;time;item_price\n2022-01-01;24:00;-30\n",
        "1/old copies/x-orders2022.csv": " quantity ;item_price;item_price;date;time\r\n2;50;9;2022-01-01; 09 \r\n",
        "1/orders2023.csv": "item_price;date;quantity\nx;2022-01-01;1\n1;2022-02-30;1\n1;2022-01-01\n7;2022-01-01;1.5",
        "2/orders2020.csv": "Export\ndate;item_price\n2022-01-01;1\n",
        "2/orders2021.csv": "\ndate;item_price\n2022-01-01;1\n",
        "2/orders2022.csv": "Date;item_price\n2022-01-01;1\n",
        "2/orders2023.csv": "",
    }
    ignored_paths = ["2/ORDERS2022.csv", "2/orders2022.csv.bak", "x/orders2022.csv"]
    write_files(
        tmp_path / "9" / "up loads",
        files | dict.fromkeys(ignored_paths, "date;item_price\n2022-01-01;1"),
    )
    folder = str(tmp_path / "9" / "up loads")
    day = date(2022, 1, 1)
    revenue_rows = rows(revenue_from_order_folder(spark, folder))
    assert revenue_rows == [(1, day, -1, -0.23, 2, 2, None), (1, day, 9, 1.5, 2, 2, 2)]
    assert rows(
        read_order_folder(spark, folder).where("shop_id = 1 AND status != 'ok'"),
        "status",
        "line",
    ) == [
        ("bad_date", "1;2022-02-30;1"),
        ("bad_price", "x;2022-01-01;1"),
        ("field_count", "1;2022-01-01"),
    ]


@pytest.mark.usefixtures("small_pieces")
def test_truncated_crlf_invalidates_only_last_line(spark, tmp_path):
    content = "date;item_price\r\n" + "2022-01-01;7\r\n" * 2000
    write_files(
        tmp_path,
        {
            "1/orders2022.csv": content,
            "2/orders2022.csv": content[:-1],
            "3/orders2022.csv": content[:-2],
        },
    )
    counts_df = (
        read_order_folder(spark, str(tmp_path)).groupBy("shop_id", "status").count()
    )
    assert rows(counts_df) == [
        (1, "ok", 2000),
        (2, "bad_price", 1),
        (2, "ok", 1999),
        (3, "ok", 2000),
    ]


def test_audit_reports_missing_columns_malformed_lines_and_duplicate_days(
    spark, tmp_path
):
    files = {
        "1/orders2021.csv": "date;time;item_price\n2021-12-30;9:00;100\n2021-12-31;9:00;200\n2021-12-31;9:30;300\n",
        "1/orders2022.csv": "item_price;time;date\n300;9:30;2021-12-31\n200;9:00;2021-12-31\n100;9:01;2021-12-30\n",
        "2/orders2021.csv": "date;time;item_price\n2021-12-30;9:00;100\n2021-12-32;9:00;1\n2021-12-30;9:00\n",
        "2/orders2022.csv": "date;price\n2022-01-01;5\n",
        "2/orders2023.csv": "Export\n2023-01-01;5\n",
    }
    write_files(tmp_path, files)
    audit_df = audit_order_folder(spark, str(tmp_path)).cache()
    metric_cols = (
        "n_ok",
        "n_field_count",
        "n_bad_date",
        "n_bad_price",
        "n_days",
        "n_shared_days",
        "resent_revenue",
    )
    assert [row[1:] for row in rows(audit_df, "file_path", "lacks", *metric_cols)] == [
        ("item_name,quantity", 3, 0, 0, 0, 2, 2, 0.0),
        ("item_name,quantity", 3, 0, 0, 0, 2, 2, 5.0),
        ("item_name,quantity", 1, 1, 1, 0, 1, 0, 0.0),
        ("time,item_name,item_price,quantity", 0, 0, 0, 1, 0, 0, 0.0),
        ("date,time,item_name,item_price,quantity", 0, 2, 0, 0, 0, 0, 0.0),
    ]
    revenue_df = revenue_from_order_folder(spark, str(tmp_path))
    assert rows(audit_df.groupBy("shop_id").sum("revenue")) == rows(
        revenue_df.groupBy("shop_id").sum("y")
    )


def test_read_prefix_unions_quoted_files_with_mixed_schemas_by_name(spark, tmp_path):
    files = {
        "a.csv": 'price,quantity,name\n900,3,"cone, large"\n',
        "b.csv": '\ufeff"quantity","x, price", price\r\n2,9,500\r\nmany,9\r\n',
    }
    write_files(tmp_path, files)
    result_df = read_prefix(
        spark, str(tmp_path), "name string, price bigint, quantity int"
    )
    assert rows(result_df.drop("file_path")) == [
        (None, None, None),
        (None, 500, 2),
        ("cone, large", 900, 3),
    ]


@pytest.mark.parametrize(
    "title", ["", "Indicators, low, high\n"], ids=["header first", "below a title"]
)
def test_feature_files_are_read_correctly_in_any_column_order(spark, tmp_path, title):
    values = {"Day": "2022-01-31", "low": "1.5", "high": "9.5"}
    layouts = [(names, map(values.get, names)) for names in permutations(values)]
    layouts += [
        (["a", "b", "c"], values.values()),
        (["x", "high", '"ds"', "low"], ['"y, z"', "9.5,2022-01-31,1.5"]),
    ]
    write_files(
        tmp_path,
        {
            f"{i}.csv": title + "\n".join(map(",".join, layout))
            for i, layout in enumerate(layouts)
        },
    )
    reader = read_csv_with_preamble if title else read_features
    result_df = reader(spark, str(tmp_path), "ds date, low double, high double")
    assert rows(result_df, "ds", "low", "high") == [
        (date(2022, 1, 31), 1.5, 9.5)
    ] * len(layouts)


def test_schema_changes_are_relative_to_previous_file_of_same_shop(spark, tmp_path):
    files = {
        "1/z-orders2018.csv": "date;time;item_price\n2018-01-01;9:00;100\n",
        "1/orders2019.csv": " date ;time;item_price;receipt\r\n",
        "1/orders2020.csv": "Export\ndate;item_price\n",
        "1/orders2021.csv": "date;quantity;receipt;item_price",
        "1/orders2022.csv": "date;quantity\n",
        "2/orders2022.csv": "item_price;date\n",
    }
    write_files(tmp_path, files)
    assert rows(
        track_order_schema_changes(spark, str(tmp_path)).drop("file_path", "header")
    ) == [
        (1, 2018, None, None, None, False),
        (1, 2019, "receipt", "", "", False),
        (1, 2021, "quantity", "time", "receipt;item_price", True),
        (1, 2022, "", "receipt;item_price", "", False),
        (2, 2022, None, None, None, False),
    ]


def test_empty_folder_returns_no_rows(spark, tmp_path):
    assert rows(revenue_from_order_folder(spark, str(tmp_path))) == []
    assert rows(audit_order_folder(spark, str(tmp_path))) == []
    assert rows(read_prefix(spark, str(tmp_path), "n int")) == []
    assert rows(track_order_schema_changes(spark, str(tmp_path))) == []
