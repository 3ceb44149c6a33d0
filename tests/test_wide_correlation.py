"""Tests for correlation matrices with hundreds of columns, using pandas as the reference."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows, run_sql
from tillcast.operators.correlation import correlation_matrix
from tillcast.operators.wide_correlation import wide_correlation_matrix
from tillcast.plans.exploration import lagged_correlation_matrix
from tillcast.plans.features_sql import WIDE_FEATURES


def make_table_with_nulls(n_rows: int, n_columns: int) -> pd.DataFrame:
    rng = np.random.default_rng(9)
    values = rng.normal(size=(n_rows, 5)) @ rng.normal(
        size=(5, n_columns)
    ) + rng.normal(size=(n_rows, 1))
    values[:, 0], values[:, 1], values[:, 2] = 0.1, 1e6 + values[:, 1], np.nan
    values[rng.random(values.shape) < 0.2] = np.nan
    # The fourth column varies overall but is constant wherever the fifth is non-null.
    values[: n_rows // 2, 3], values[n_rows // 2 :, 4] = 0.7, np.nan
    return pd.DataFrame(values).add_prefix("x ")


def assert_matches_pandas(matrix: pd.DataFrame, pdf: pd.DataFrame) -> None:
    non_null = pdf.notna().astype(float)
    columns = list(pdf)
    actual = matrix.pivot(index="feature_a", columns="feature_b")
    np.testing.assert_array_equal(
        actual["n"].loc[columns, columns], non_null.T @ non_null
    )
    np.testing.assert_allclose(
        actual["correlation"].loc[columns, columns], pdf.corr(), atol=1e-8
    )


@pytest.mark.usefixtures("small_pieces")
def test_wide_correlation_with_nulls_matches_pandas(spark):
    pdf = make_table_with_nulls(1500, 200)
    df = spark.createDataFrame(pa.Table.from_pandas(pdf)).repartition(5)
    assert_matches_pandas(
        wide_correlation_matrix(df, (), list(pdf)).toArrow().to_pandas(), pdf
    )


@pytest.mark.usefixtures("small_pieces", "many_partitions")
def test_grouped_wide_correlation_matches_pairwise_implementation(spark):
    pdf = make_table_with_nulls(900, 7)
    shops = pa.array(
        [None if row < 9 else min(row % 7, 2) + 9 * (row == 50) for row in range(900)]
    )
    df = spark.createDataFrame(pa.Table.from_pandas(pdf).append_column("shop", shops))
    assert_same_rows(
        *(
            corr_fn(df, ["shop"], list(pdf))
            for corr_fn in (wide_correlation_matrix, correlation_matrix)
        )
    )


def test_lags_use_calendar_days_within_each_shop(spark, small_dir):
    daily_pdf = (
        run_sql(WIDE_FEATURES, small_dir)
        .to_pandas(date_as_object=False)
        .drop(columns="weather_main")
    )
    lagged_pdf = daily_pdf
    for lag in range(1, 15):
        shifted_pdf = daily_pdf.assign(ds=daily_pdf.ds + pd.Timedelta(days=lag))
        lagged_pdf = lagged_pdf.merge(
            shifted_pdf, "left", ["shop_id", "ds"], suffixes=("", f"_lag{lag}")
        )
    matrix = lagged_correlation_matrix(spark, small_dir).toArrow().to_pandas()
    assert_matches_pandas(matrix, lagged_pdf.drop(columns=["shop_id", "ds"]))
