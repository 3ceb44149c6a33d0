"""Tests for file sources, warehouse tables and snapshots. All file contents, including malformed ones, are synthetic."""

from __future__ import annotations

import shutil
from datetime import date, datetime
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from tests import helpers
from tests.helpers import make_df, rows
from tillcast.plans.ingest import covariate_calendar, ingest_order_files
from tillcast.plans.storage import cached_monthly_revenue
from tillcast.session import SHARED_DIR_CONFIG_KEY, materialize, get_shared_dir
from tillcast.sources import csv_files
from tillcast.sources.snapshots import (
    run_cached_query,
    read_latest_snapshot,
    write_snapshot,
)
from tillcast.sources.tables import SCHEMAS, SchemaError, validate_table_schemas
from tillcast.sources.warehouse import read_table, write_table


def write_files(base_dir: Path, files: dict[str, str]) -> list[str]:
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(text.encode())
    return [str(base_dir / name) for name in files]


def test_csv_round_trip_is_exact(spark, tmp_path):
    records = [
        (
            1,
            date(2022, 3, 27),
            datetime(2022, 3, 27, 1, 30),
            0.1 + 0.2,
            ' padded; "quoted"\\ ',
        ),
        (2, None, datetime(2022, 1, 1, 0, 0, 0, 123456), -1e-300, "two\nlines"),
        (3, None, None, None, ""),
        (4, None, None, None, None),
    ]
    df = make_df("id int, ds date, at timestamp_ntz, y double, note string", records)
    assert rows(csv_files.write_csv(df, str(tmp_path / "out"), sep=";")) == records


def test_sales_files_are_unioned_by_column_name(spark, tmp_path):
    files = {
        "orders2021.csv": "date;item_price\n2021-12-31;250\n2021-13-01;x\n",
        "orders2022.csv": "item_price;shop; date ;time\r\n450;7;2021-12-31; 9:05 \r\n",
    }
    sales_df = csv_files.read_sales(
        spark, write_files(tmp_path, files), keys={"shop": "int"}
    )
    sale_date = date(2021, 12, 31)
    assert rows(sales_df.drop("file_path")) == [
        (None, None, None, None),
        (None, sale_date, None, 250),
        (7, sale_date, "9:05", 450),
    ]


def test_feature_files_support_custom_date_format(spark, tmp_path):
    (path,) = write_files(tmp_path, {"rates.csv": "Date;rate\n01/02/2016;9,5\n"})
    rates_df = csv_files.read_features(
        spark, path, "ds date, rate string", ";", "dd/MM/yyyy"
    )
    assert rows(rates_df) == [(date(2016, 2, 1), "9,5")]


def test_preamble_is_skipped_per_file_even_if_it_looks_like_data(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "a.csv": "2000-01-01,1\nds,Holiday\n2022-01-01,1\n",
            "b.csv": 'feasts, "draft\r\nds, Holiday \r\n2022-05-01, 0\r\n',
        },
    )
    holidays_df = csv_files.read_csv_with_preamble(
        spark, str(tmp_path), "ds date, holiday int"
    )
    assert rows(holidays_df, "ds", "holiday") == [
        (date(2022, 1, 1), 1),
        (date(2022, 5, 1), 0),
    ]
    (long_preamble_path,) = write_files(
        tmp_path, {"c.csv": "feasts\n\n2000-01-01,1\nday,off\n2022-10-03,1\n"}
    )
    holidays_df = csv_files.read_csv_with_preamble(
        spark, long_preamble_path, "ds date, holiday int", skip=3
    )
    assert rows(holidays_df, "ds", "holiday") == [(date(2022, 10, 3), 1)]


def test_covariate_calendar_is_built_from_uploaded_files_only(spark, tmp_path):
    files = {
        "7/1-holidays.csv": "2000-01-01,1\nds,Holiday\n2022-01-01,1\n2022-01-06,\n2022-01-32,1\n",
        "7/2-inflation_rate.csv": "day,Inflation rate\n2022-01-02,1.5\n2022-01-02,9\n2022-01-04,n/a\n",
        "7/10-inflation_rate.csv": "day,inflation_rate,other\r\n2022-01-04,9,9\r\n2022-01-05,2.5,9\r\n",
        "8/3-unemployment.csv": "Date;Unemp district\n02/01/2022;12,5",
        "9/4-consumption_climate.csv": "",
        "9/notes.txt": "2022-01-01,1",
    }
    write_files(tmp_path, files)
    calendar_df = covariate_calendar(spark, str(tmp_path)).selectExpr(
        "*", "day(ds) AS day"
    )
    assert rows(
        calendar_df, "shop_id", "day", "holiday", "inflation_rate", "unemp_district"
    ) == [
        (7, 1, 1, None, None),
        (7, 2, 0, 1.5, None),
        (7, 3, 0, 1.5, None),
        (7, 4, 0, None, None),
        (7, 5, 0, 2.5, None),
        (7, 6, 0, None, None),
        (8, 2, 0, None, 0.125),
    ]


def test_read_prefix_finds_csv_files_recursively(spark, tmp_path):
    write_files(
        tmp_path,
        {"a.csv": "n\n1\n", "deep/er/b.csv": "n\n2\n", "deep/notes.txt": "n\n3\n"},
    )
    df = csv_files.read_prefix(spark, tmp_path.as_uri(), "n int")
    assert [(Path(path).name, n) for path, n in rows(df)] == [
        ("a.csv", 1),
        ("b.csv", 2),
    ]


def test_write_table_overwrites_or_appends_and_sanitizes_column_names(spark):
    for n, overwrite in [(1, False), (2, True), (3, False)]:
        write_table(
            make_df("`2016` int, _kept int, `été` int", [(n, 0, 0)]), "loads", overwrite
        )
    assert read_table(spark, "loads").columns == ["_2016", "_kept", "été"]
    assert rows(read_table(spark, "loads"), "_2016") == [(2,), (3,)]


def test_cached_query_runs_once_unless_refreshed(spark, tmp_path):
    results = [
        run_cached_query(spark, "SELECT 1 AS n", str(tmp_path)),
        run_cached_query(spark, "SELECT * FROM no_such_table", str(tmp_path)),
        run_cached_query(
            spark, "SELECT 2 AS n WHERE false", str(tmp_path), refresh=True
        ),
        run_cached_query(spark, "SELECT 3 AS n", str(tmp_path)),
    ]
    assert [(rows(df), hit) for df, hit in results] == [
        ([(1,)], False),
        ([(1,)], True),
        ([], False),
        ([], True),
    ]


def test_cache_misses_when_input_file_is_added_changed_or_omitted(spark, tmp_path):
    def read_lines(*dir_names: str) -> tuple[list[str], bool]:
        inputs = [str(tmp_path / name) for name in dir_names]
        query = partial(spark.read.text, inputs, recursiveFileLookup=True)
        df, hit = run_cached_query(spark, query, str(tmp_path / "cache"), inputs=inputs)
        return [line for (line,) in rows(df)], hit

    write_files(tmp_path, {"a/1.txt": "one", "b/2.txt": "two"})
    assert [read_lines("a", "b"), read_lines("b", "a")] == [
        (["one", "two"], False),
        (["one", "two"], True),
    ]
    assert read_lines("a") == (["one"], False)
    write_files(tmp_path, {"a/deep/3.txt": "three"})
    assert [read_lines("a"), read_lines("a")] == [
        (["one", "three"], False),
        (["one", "three"], True),
    ]
    write_files(tmp_path, {"a/1.txt": "uno"})
    assert read_lines("a") == (["three", "uno"], False)


def test_revenue_cache_is_keyed_by_input_and_invalidated_on_change(spark, tmp_path):
    def write_and_read_revenue(chain: str, cents: int, refresh: bool = False) -> float:
        (tmp_path / chain).mkdir(exist_ok=True)
        line = {"shop_id": 1, "order_date": date(2022, 1, 1), "item_price": cents}
        helpers.write_table(str(tmp_path / chain), "till_lines", [line])
        return (
            cached_monthly_revenue(
                spark, str(tmp_path / chain), str(tmp_path / "cache"), refresh
            )
            .first()
            .revenue
        )

    assert [
        write_and_read_revenue("a", 100),
        write_and_read_revenue("b", 200),
        write_and_read_revenue("a", 300),
        write_and_read_revenue("a", 300, refresh=True),
    ] == [1, 2, 3, 3]


def test_incomplete_snapshots_are_ignored(spark, tmp_path):
    assert read_latest_snapshot(spark, str(tmp_path / "none")) is None
    write_snapshot(spark.range(1), str(tmp_path))
    (committed_dir,) = tmp_path.iterdir()
    with pytest.raises(SparkRuntimeException):
        write_snapshot(
            spark.range(5).selectExpr("if(id = 4, raise_error('lost'), id) AS id"),
            str(tmp_path),
        )
    shutil.copytree(
        committed_dir,
        tmp_path / f"000009-{'f' * 32}",
        ignore=shutil.ignore_patterns("*_SUCCESS*"),
    )
    assert all(
        committed_dir.name in file
        for file in read_latest_snapshot(spark, str(tmp_path)).inputFiles()
    )


def test_ingestion_is_idempotent_and_quarantines_invalid_lines(
    spark, awkward_dir, tmp_path
):
    shared_dir = Path(spark.conf.get(SHARED_DIR_CONFIG_KEY))
    checkpoints_before = set(shared_dir.glob("*/rdd-*"))
    for _ in range(2):
        lines_df = ingest_order_files(spark, awkward_dir, str(tmp_path))
    assert (
        len(list(tmp_path.rglob("_SUCCESS"))) == 2
        and set(shared_dir.glob("*/rdd-*")) <= checkpoints_before
    )
    snapshot_df = read_latest_snapshot(spark, str(tmp_path / "order_lines"))
    accepted_df = snapshot_df.where("outcome = 'accepted'")
    assert rows(accepted_df, *lines_df.columns) == rows(lines_df.where("status = 'ok'"))
    assert set(rows(accepted_df, "line")) == {(None,)}
    quarantined_rows = rows(
        snapshot_df.where("outcome = 'quarantined'"), "line", "status"
    )
    assert len(quarantined_rows) == lines_df.where("status != 'ok'").count()
    examples = {
        ("1;2", "field_count"),
        ("2021-02-29;9:05;1", "bad_date"),
        ("4,5;;2022-01-01;x", "bad_price"),
    }
    assert examples < set(quarantined_rows)


def test_schema_validation_reports_all_errors_at_once(spark, small_dir, tmp_path):
    validate_table_schemas(spark, small_dir, SCHEMAS)
    make_df("ds string, extra int", [("today", 1)]).write.parquet(
        str(tmp_path / "inflation.parquet")
    )
    expected = "ds should be date but is string.*inflation_rate should be double but is missing.*shops is unreadable"
    with pytest.raises(SchemaError, match=expected):
        validate_table_schemas(spark, str(tmp_path), ["inflation", "shops"])


def test_checkpoints_are_written_to_configured_dir(spark):
    shared_dir = Path(spark.conf.get(SHARED_DIR_CONFIG_KEY))
    checkpoints_before = set(shared_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(shared_dir.glob("*/rdd-*")) - checkpoints_before
    assert materialized_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_dir_config(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONFIG_KEY):
        get_shared_dir(fake_spark)
