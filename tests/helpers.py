"""Helpers for writing small input tables and comparing job results against DuckDB or each other."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.sources.tables import SCHEMAS, get_table_path


def make_arrow_table(schema: str, records: list[dict] | list[tuple]) -> pa.Table:
    """Build an Arrow table from records and a Spark DDL schema. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(schema: str, records: list[dict] | list[tuple]) -> DataFrame:
    """Create a DataFrame from records using the active session."""
    return SparkSession.active().createDataFrame(
        make_arrow_table(schema, records), StructType.fromDDL(schema)
    )


def write_table(data_dir: str, name: str, records: list[dict]) -> None:
    """Write records as a Parquet input table."""
    pq.write_table(
        make_arrow_table(SCHEMAS[name], records), get_table_path(data_dir, name)
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal column names, types and rows, ignoring row order and comparing floats within ``tolerance``."""
    actual, expected = (_sort_table(table) for table in (actual, expected))
    assert [(field.name, field.type.id) for field in actual.schema] == [
        (field.name, field.type.id) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for field in actual.schema:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(right.is_null()), field.name
            np.testing.assert_allclose(
                left, right, rtol=tolerance, atol=tolerance, err_msg=field.name
            )
        else:
            mismatches = [
                (a, b) for a, b in zip(left.to_pylist(), right.to_pylist()) if a != b
            ]
            assert not mismatches[:3], field.name


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def run_concurrently(
    jobs: dict[str, Callable[[], DataFrame]],
) -> dict[str, Future[pa.Table]]:
    """Run small jobs concurrently, since each alone leaves most cores idle. Errors surface in the job's own future."""
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda job=job: job().toArrow())
            for name, job in jobs.items()
        }


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_table(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
