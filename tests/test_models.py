"""Tests that models fitted and scored on Spark recover known effects from synthetic time series."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests.helpers import assert_same_rows, make_df, rows
from tillcast.functions.sql import with_columns
from tillcast.models import spec
from tillcast.models.fitting import fit_all_series, fit_models
from tillcast.models.rivals import (
    RELU_NETWORK,
    TANH_NETWORK,
    TREES,
    forecast_from_features,
)
from tillcast.models.scoring import (
    predict_components,
    predict,
    predict_intervals,
    regressor_coefficients,
    seasonal_profile,
)
from tillcast.operators.splits import FoldScheme
from tillcast.session import materialize

pytestmark = pytest.mark.usefixtures("spark")

KEYS = ["shop_id"]
FEATURES = ["temp", "rain", "idle"]
START = date(2019, 1, 1)
ORIGIN = date(2022, 1, 1)
N_DAYS = 1156
NOISE = 20.0
ADDITIVE_MODEL = spec.BASELINE.plus(*FEATURES)
MULTIPLICATIVE_MODEL = replace(spec.MULTIPLICATIVE_SEASONALITY, growth="logistic").plus(
    *FEATURES, mode="multiplicative"
)


def make_synthetic_revenue(revenue_fn):
    """Generate daily revenue for five shops as ``revenue_fn(day_index, yearly, weekly, temp, rain)`` plus noise."""
    rng = np.random.default_rng(7)
    day_index = np.arange(N_DAYS)
    records = []
    epoch_days = day_index + (START - date(1970, 1, 1)).days
    yearly = np.sin(2 * np.pi * epoch_days / 365.25)
    weekly = np.cos(2 * np.pi * epoch_days / 7)
    for shop in range(5):
        temp, rain, idle = (
            rng.normal(15, 6, N_DAYS),
            rng.exponential(1, N_DAYS),
            rng.normal(size=N_DAYS),
        )
        y = revenue_fn(day_index, yearly, weekly, temp - 15, rain - 1) + rng.normal(
            0, NOISE, N_DAYS
        )
        records += [
            (shop, START + timedelta(days=n), *values)
            for n, values in enumerate(zip(y, temp, rain, idle))
        ]
    return materialize(
        make_df(
            "shop_id bigint, ds date, y double, temp double, rain double, idle double",
            records,
        )
    )


def bending_sum(n, yearly, weekly, temp, rain):
    return (
        600 + 0.5 * n.clip(max=500) + 150 * yearly + 60 * weekly + 12 * temp - 30 * rain
    )


def saturating_product(n, yearly, weekly, temp, rain):
    return (
        900
        / (1 + np.exp(-n / 400))
        * (1 + 0.3 * yearly + 0.1 * weekly + 0.02 * temp - 0.05 * rain)
    )


def splits(*origins: date, shops=range(5)):
    return make_df(
        "shop_id bigint, origin date",
        [(shop, origin) for shop in shops for origin in origins],
    )


def held_out(history):
    return history.where(f"ds >= '{ORIGIN}'")


@pytest.fixture(scope="module")
def history(spark):
    return make_synthetic_revenue(bending_sum)


@pytest.fixture(scope="module")
def models(history):
    return materialize(fit_models(history, splits(ORIGIN), KEYS, ADDITIVE_MODEL))


def test_recovers_additive_effects_in_original_units(models):
    effects = (
        regressor_coefficients(models)
        .toPandas()
        .groupby("regressor")
        .coefficient.mean()
    )
    assert dict(effects) == pytest.approx({"temp": 12, "rain": -30, "idle": 0}, abs=1)
    yearly = seasonal_profile(models, KEYS).toPandas().groupby("ds").effect.mean()
    assert (yearly.min(), yearly.max()) == pytest.approx((-150, 150), abs=6)


def test_holdout_rmse_is_near_noise_level_and_intervals_are_calibrated(history, models):
    forecast_pdf = predict_intervals(
        models, held_out(history), KEYS, FEATURES
    ).toPandas()
    assert np.sqrt(((forecast_pdf.yhat - forecast_pdf.y) ** 2).mean()) < 1.15 * NOISE
    assert forecast_pdf.y.between(
        forecast_pdf.yhat_lower, forecast_pdf.yhat_upper
    ).mean() == pytest.approx(0.8, abs=0.06)


def test_intervals_widen_with_horizon_and_coverage(models):
    def interval_width(day: date, coverage: float) -> float:
        future_df = make_df(
            "shop_id bigint, ds date, temp int, rain int, idle int", [(0, day, 1, 1, 1)]
        )
        prediction = predict_intervals(
            models, future_df, KEYS, FEATURES, coverage
        ).first()
        return prediction.yhat_upper - prediction.yhat_lower

    assert interval_width(date(2024, 1, 1), 0.8) > 1.5 * interval_width(ORIGIN, 0.8)
    assert interval_width(ORIGIN, 0.95) / interval_width(ORIGIN, 0.8) == pytest.approx(
        1.96 / 1.2816, rel=0.01
    )


def test_components_sum_to_prediction(history, models):
    components_df = predict_components(models, held_out(history), KEYS, FEATURES)
    summed_df = components_df.selectExpr(
        "shop_id", "ds", "trend + yearly + weekly + regressor_effect AS yhat"
    )
    assert_same_rows(
        summed_df,
        predict(models, held_out(history), KEYS, FEATURES).select(*summed_df.columns),
    )


def test_input_columns_may_share_names_with_model_columns(history, models):
    input_df = with_columns(held_out(history), cap="1", origin="ds", _note="'kept'")
    forecast_df = predict(models, input_df, KEYS, FEATURES)
    assert forecast_df.columns[: len(input_df.columns)] == input_df.columns
    assert rows(forecast_df, "yhat") == rows(
        predict(models, held_out(history), KEYS, FEATURES), "yhat"
    )


def test_series_spanning_arrow_batches_are_reassembled(spark, history, models):
    string_key_df = with_columns(history, shop_id="string(shop_id)")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        refitted = rows(
            fit_all_series(string_key_df, KEYS, ORIGIN, ADDITIVE_MODEL).drop("shop_id")
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert refitted == rows(models.drop("shop_id"))


def test_recovers_logistic_trend_with_multiplicative_effects():
    history = make_synthetic_revenue(saturating_product)
    models = materialize(
        fit_models(
            history, splits(ORIGIN), KEYS, replace(MULTIPLICATIVE_MODEL, cap=900.0)
        )
    )
    effects = (
        regressor_coefficients(models)
        .toPandas()
        .groupby("regressor")
        .coefficient.mean()
    )
    assert dict(effects) == pytest.approx(
        {"temp": 0.02, "rain": -0.05, "idle": 0}, abs=0.002
    )
    forecast_pdf = predict(models, held_out(history), KEYS, FEATURES).toPandas()
    assert forecast_pdf.trend.between(800, 900).all()
    assert np.sqrt(((forecast_pdf.yhat - forecast_pdf.y) ** 2).mean()) < 1.15 * NOISE


def test_recovers_afternoon_peak_from_hourly_data_with_gaps():
    rng = np.random.default_rng(8)
    timestamps = [
        datetime(2022, 3, 1, hour) + timedelta(days=day)
        for day in range(91)
        for hour in range(12, 24)
    ]
    records = [
        (0, ts, 200 - 4 * (ts.hour - 16) ** 2 + rng.normal(0, 5))
        for ts in timestamps
        if rng.random() < 0.85
    ]
    history = make_df("shop_id bigint, ds timestamp_ntz, y double", records)
    models = fit_models(
        history, splits(date(2022, 5, 30), shops=[0]), KEYS, spec.HOURLY_PLAIN
    )
    forecast_pdf = predict(
        models,
        make_df(
            "shop_id bigint, ds timestamp_ntz", [(0, ts) for ts in timestamps[-12:]]
        ),
        KEYS,
    ).toPandas()
    np.testing.assert_allclose(
        forecast_pdf.yhat, 200 - 4 * (forecast_pdf.ds.dt.hour - 16) ** 2, atol=4
    )


def test_string_feature_is_one_hot_encoded_from_training_values():
    levels = {"sun": 300.0, "it's=wet": 100.0, None: 200.0}
    train_rows = [
        (0, START + timedelta(days=n), levels[sky] + n % 2, sky)
        for n, sky in enumerate([*levels] * 40)
    ]
    future_rows = [
        (0, START + timedelta(days=120), None, sky) for sky in (*levels, "snow")
    ]
    history = make_df(
        "shop_id bigint, ds date, y double, sky string", train_rows + future_rows
    )
    models = materialize(
        fit_models(
            history,
            splits(future_rows[0][1], shops=[0]),
            KEYS,
            spec.ModelSpec().plus("sky"),
        )
    )
    indicators = rows(regressor_coefficients(models), "regressor", "center", "spread")
    assert indicators == [("sky=it's=wet", 0, 1), ("sky=sun", 0, 1)]
    predictions = dict(
        rows(predict(models, history.where("y IS NULL"), KEYS, ["sky"]), "sky", "yhat")
    )
    assert predictions == pytest.approx({**levels, "snow": 200.0}, abs=1)


def test_unfittable_series_reports_status_and_predicts_null():
    values = {
        0: [5.0, 5.0, 5.0],
        1: [7.0],
        2: [None, float("nan"), float("inf"), 1.0],
        3: [0.0, 0.0, 0.0],
    }
    records = [
        (shop, START + timedelta(days=n), y)
        for shop, series in values.items()
        for n, y in enumerate(series)
    ]
    origins_df = splits(START + timedelta(days=4))
    models = fit_models(
        make_df("shop_id bigint, ds date, y double", records),
        origins_df,
        KEYS,
        spec.SATURATING,
    )
    forecast_df = predict_intervals(
        models, origins_df.selectExpr("shop_id", "origin AS ds"), KEYS
    )
    assert rows(forecast_df, "shop_id", "status", "yhat_upper") == [
        (0, "ok", pytest.approx(5, abs=0.01)),
        (1, "short", None),
        (2, "short", None),
        (3, "failed", None),
        (4, "short", None),
    ]


@pytest.mark.parametrize(
    "learner",
    [TREES, replace(TREES, min_leaf_rows=20, n_bins=32), TANH_NETWORK, RELU_NETWORK],
)
def test_challenger_models_predict_nonlinear_response_on_holdout(learner):
    history = make_synthetic_revenue(
        lambda n, yearly, weekly, temp, rain: 700 - 25 * np.abs(temp) - 60 * (rain > 0)
    )
    scoring_df = history.selectExpr("*", f"DATE '{ORIGIN}' AS origin")
    scoring_df = with_columns(
        scoring_df, idle="if(ds > origin AND day(ds) = 9, NULL, idle)"
    )
    forecast_pdf = forecast_from_features(
        history.where("shop_id > 0"), scoring_df, KEYS, FEATURES, learner
    ).toPandas()
    abs_error = (forecast_pdf.yhat - forecast_pdf.y).abs()
    is_train = forecast_pdf.ds < ORIGIN
    assert len(forecast_pdf) == 5 * N_DAYS
    assert (
        forecast_pdf.yhat.isna()
        == (forecast_pdf.idle.isna() | (forecast_pdf.shop_id == 0))
    ).all()
    assert abs_error[~is_train].mean() < 1.1 * NOISE
    np.testing.assert_allclose(
        forecast_pdf.groupby("shop_id").train_mae.max(),
        abs_error[is_train].groupby(forecast_pdf.shop_id).mean(),
    )
