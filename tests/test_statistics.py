"""Tests for statistics, distributions, encodings and accuracy metrics against NumPy and hand-computed results."""

from __future__ import annotations

import numpy as np
import pytest

from tests.helpers import make_df, physical_plan, rows, run_sql
from tillcast.operators import encoding, metrics
from tillcast.operators.correlation import correlation_matrix, rank_features
from tillcast.operators.distributions import (
    binned_kernel_density,
    histogram,
    kernel_density,
)
from tillcast.operators.statistics import box_stats, profile
from tillcast.plans.exploration import (
    approx_hourly_revenue_density,
    approx_line_price_profile,
)
from tillcast.plans.revenue_sql import HOURLY_REVENUE

pytestmark = pytest.mark.usefixtures("spark")


def make_column_df(values):
    return make_df("x double", [(value,) for value in values])


def assert_density_within(curve, values: np.ndarray, tolerance: float) -> None:
    curve = curve.sort_values("point_no")
    grid = np.linspace(values.min(), values.max(), 200)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    exact = (
        np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2).mean(axis=1)
        / bandwidth
        / np.sqrt(2 * np.pi)
    )
    np.testing.assert_allclose(curve.x, grid, atol=1e-9)
    np.testing.assert_allclose(curve.bandwidth, bandwidth)
    assert set(curve.n) == {len(values)}
    assert np.abs(curve.density - exact).max() <= tolerance * exact.max()


@pytest.mark.usefixtures("many_partitions")
def test_profile_is_exact_for_group_spanning_many_partitions():
    rng = np.random.default_rng(0)
    groups = {
        "hot": np.r_[1e9 + rng.normal(size=4000), [1e9] * 1500],
        None: np.array([1.0, 2, 3, 10]),
    }
    records = [
        (key, value, None)
        for key, values in groups.items()
        for value in [*values.tolist(), None]
    ]
    profile_df = profile(
        make_df("k string, x double, empty int", records), ["k"], ["x", "empty"]
    )
    actual = {row[:2]: row[2:] for row in rows(profile_df)}
    for key, x in groups.items():
        n_rows, n, mean, std, *quantiles = actual[key, "x"]
        assert (n_rows, n) == (len(x) + 1, len(x))
        assert std == pytest.approx(x.std(ddof=1), rel=1e-9)
        np.testing.assert_allclose(
            [mean, *quantiles],
            [x.mean(), *np.quantile(x, [0, 0.25, 0.5, 0.75, 1])],
            rtol=1e-14,
        )
        assert actual[key, "empty"] == (len(x) + 1, 0, *[None] * 7)


@pytest.mark.parametrize("sketch", [False, True])
@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_approximate_quartiles_are_observed_prices_within_rank_tolerance(
    spark, request, tables, sketch
):
    data_dir = request.getfixturevalue(tables)
    prices = run_sql(
        "SELECT shop_id, item_price FROM till_lines WHERE item_price IS NOT NULL",
        data_dir,
    ).to_pandas()
    actual = (
        approx_line_price_profile(spark, data_dir, sketch)
        .toPandas()
        .set_index("shop_id")
    )
    assert set(actual.index) == set(prices.shop_id)
    for shop, shop_prices in prices.groupby("shop_id").item_price:
        row = actual.loc[shop]
        np.testing.assert_allclose(
            row[["n", "mean", "minimum", "maximum"]],
            shop_prices.agg(["count", "mean", "min", "max"]),
        )
        for name, q in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items():
            assert (shop_prices == row[name]).any()
            assert (shop_prices < row[name]).mean() <= q + 0.002 and (
                shop_prices <= row[name]
            ).mean() >= q - 0.002


def test_hourly_density_is_within_one_percent_of_exact_kde(spark, medium_dir):
    sql = f"SELECT hour(ds) AS clock, y FROM ({HOURLY_REVENUE}) WHERE clock >= 12 AND y <= 500"
    hourly_revenue = run_sql(sql, medium_dir).to_pandas()
    curves = approx_hourly_revenue_density(spark, medium_dir).toPandas()
    assert set(curves.hour_of_day) == set(hourly_revenue.clock)
    for hour, curve in curves.groupby("hour_of_day"):
        assert_density_within(
            curve, hourly_revenue.y[hourly_revenue.clock == hour].to_numpy(), 0.01
        )


def test_binned_density_is_accurate_when_mass_lies_between_grid_points():
    peaked_values = np.r_[np.random.default_rng(1).normal(250, 3, 20000), -1e5, 500]
    records = (
        [(1, value) for value in peaked_values.tolist()] + [(2, 0.1)] * 3 + [(3, 5.0)]
    )
    curves = binned_kernel_density(
        make_df("k int, x double", records), ["k"], "x"
    ).toPandas()
    assert set(curves.k) == {1}
    assert_density_within(curves, peaked_values, 0.01)


def test_statistics_work_without_grouping_keys():
    values = [1.0, 2.0, 3.0, 4.0, 5.0, 40.0]
    assert_density_within(
        kernel_density(make_column_df(values), [], "x").toPandas(),
        np.array(values),
        1e-12,
    )
    assert rows(box_stats(make_column_df(values), [], "x")) == [
        (6, 2.25, 3.5, 4.75, 1.0, 5.0, 0, 1)
    ]


@pytest.mark.usefixtures("many_partitions")
def test_global_quartiles_are_exact_without_percentile_aggregate():
    values = np.random.default_rng(5).standard_t(2, 3001).round(2)
    values[::3] = 0.25
    df, (q1, median, q3) = make_column_df([*values, None]), np.quantile(
        values, [0.25, 0.5, 0.75]
    )
    box_df = box_stats(df, [], "x")
    scaled_df = encoding.scale_robust(df, [], ["x"])
    assert "percentile" not in physical_plan(box_df) + physical_plan(scaled_df)
    assert rows(box_df)[0] == pytest.approx(
        rows(box_stats(df.selectExpr("1 AS key", "x"), ["key"], "x"))[0][1:]
    )
    np.testing.assert_allclose(
        np.ravel(rows(scaled_df)[1:]), (np.sort(values) - median) / (q3 - q1)
    )
    assert rows(encoding.scale_robust(make_column_df([None]), [], ["x"])) == [(None,)]


def test_histogram_edges():
    counts_df = histogram(make_column_df([0.0, 0.1, 0.2, 0.3, None]), [], ["x"], 3)
    assert rows(counts_df, "bin", "n") == [(1, 1), (2, 1), (3, 2)]
    assert rows(histogram(make_column_df([7.0, 7.0]), [], ["x"], 2), "bin", "n") == [
        (1, 2),
        (2, 0),
    ]


def test_correlations_drop_nulls_pairwise_and_rank_by_signed_value():
    records = [
        (1.0, 2.0, 0.1, 9.0),
        (2.0, None, 0.1, 7.0),
        (3.0, 5.0, 0.1, 5.0),
        (4.0, 4.0, 0.1, 3.0),
    ]
    df = make_df("y double, gappy double, flat double, falling double", records)
    pairs = correlation_matrix(df, [], df.columns).toPandas()
    actual = pairs.pivot(index="feature_a", columns="feature_b", values="correlation")
    np.testing.assert_allclose(actual.loc[df.columns, df.columns], df.toPandas().corr())
    ranked_df = rank_features(df, [], "y", df.columns[1:])
    assert rows(ranked_df, "place", "feature", "n") == [
        (1, "gappy", 3),
        (2, "falling", 4),
        (3, "flat", 4),
    ]


def test_bins_exclude_lower_edge():
    binned_df = encoding.bin_column(
        make_column_df([-10.0, 0.0, 10.0, 41.0]), "x", [-10, 0, 10, 40], "band"
    )
    assert rows(binned_df) == [
        (-10.0, None, None),
        (0.0, 1, "(-10,0]"),
        (10.0, 2, "(0,10]"),
        (41.0, None, None),
    ]


def test_one_hot_infers_categories_up_to_cardinality_limit(spark):
    encoded_df = encoding.one_hot(
        make_df("sky string", [("sun",), ("it's wet",), (None,)]), "sky"
    )
    assert encoded_df.columns == ["sky", "sky_it's wet", "sky_sun"]
    assert rows(encoded_df) == [(None, 0, 0), ("it's wet", 1, 0), ("sun", 0, 1)]
    with pytest.raises(ValueError, match="different values"):
        encoding.one_hot(spark.range(encoding.MAX_CATEGORIES + 1), "id")


def test_scalers_can_fit_on_training_rows_only():
    df = make_column_df([0.0, 2.0, 4.0, 8.0])
    assert rows(encoding.scale_minmax(df, [], ["x"], fit_on="x < 5")) == [
        (0.0,),
        (0.5,),
        (1.0,),
        (2.0,),
    ]
    assert rows(encoding.scale_robust(df, [], ["x"], fit_on="x < 5")) == [
        (-1.0,),
        (0.0,),
        (1.0,),
        (3.0,),
    ]
    assert rows(encoding.scale_minmax(make_column_df([3.0, 3.0]), [], ["x"])) == [
        (0.0,),
        (0.0,),
    ]


@pytest.fixture
def forecast():
    return make_df(
        "horizon int, yhat_lower double, yhat double, yhat_upper double, y_true double",
        [
            (1, 90.0, 110.0, 130.0, 100.0),
            (1, None, 170.0, 180.0, 200.0),
            (2, 10.0, 20.0, 30.0, 0.0),
            (3, 1.0, 2.0, 3.0, None),
        ],
    )


def test_accuracy_excludes_zero_actuals_from_mape_only(forecast):
    expected = {
        "n_rows": 4,
        "n_scored": 3,
        "mae": 20,
        "rmse": (1400 / 3) ** 0.5,
        "mape": 0.125,
        "mape_pct": 12.5,
    }
    assert metrics.compute_accuracy(forecast, []).first().asDict() == pytest.approx(
        {**expected, "coverage": 0.5}
    )


def test_smoothing_window_over_all_rows_returns_single_row(forecast):
    (overall,) = metrics.smoothed_horizon_metrics(forecast, [], share=1.0).collect()
    assert (overall.horizon, overall.mae, overall.mape, overall.mdape) == pytest.approx(
        (2, 20, 0.125, 0.125)
    )
    assert overall.coverage == pytest.approx(1 / 3)
