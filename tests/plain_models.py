"""Reference implementations that fit and score a single series without Spark, following the model's formulas."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tillcast.models.kernels.trend import PreparedSeries
from tillcast.models.spec import ModelSpec


def to_epoch_days(timestamps) -> np.ndarray:
    return np.asarray(
        (pd.to_datetime(timestamps) - pd.Timestamp(1970, 1, 1)) / pd.Timedelta(days=1)
    )


def reference_fit(history: pd.DataFrame, spec: ModelSpec) -> dict:
    history = history.sort_values("ds")
    features = {name: history[name].to_numpy(float) for name in spec.features}
    return next(
        PreparedSeries(to_epoch_days(history.ds), history.y.to_numpy(), features).fit(
            len(history), [spec]
        )
    )


def reference_components(model: dict, df: pd.DataFrame) -> pd.DataFrame:
    """Return ``trend``, ``yhat`` and each seasonality and regressor, in euros or, if multiplicative, as a fraction of the trend."""
    day = to_epoch_days(df.ds)
    t = (day - to_epoch_days(model["t_start"])) / model["t_days"]
    linear_trend = (
        model["k"] * t
        + model["m"]
        + sum(delta * np.maximum(t - s, 0) for s, delta in model["changepoints"])
    )
    trend = (
        model["y_scale"] * linear_trend
        if model["growth"] == "linear"
        else model["cap"] / (1 + np.exp(-linear_trend))
    )
    terms = [
        (
            name,
            mode,
            a * np.sin(2 * np.pi * n * day / period)
            + b * np.cos(2 * np.pi * n * day / period),
        )
        for name, mode, period, n, a, b in model["waves"]
    ]
    for name, mode, center, scale, beta in model["regressors"]:
        column, is_indicator, category = name.partition("=")
        value = (df[column] == category if is_indicator else df[column]).to_numpy(float)
        terms.append((name, mode, beta * (value - center) / scale))
    components = {"trend": trend, "yhat": trend}
    for name, mode, term in terms:
        effect = term if mode == "multiplicative" else model["y_scale"] * term
        components[name] = components.get(name, 0) + effect
        components["yhat"] = components["yhat"] + (
            trend * effect if mode == "multiplicative" else effect
        )
    return pd.DataFrame(components)


def reference_prediction(model: dict, df: pd.DataFrame) -> np.ndarray:
    return reference_components(model, df).yhat.to_numpy()


def reference_horizon_metrics(backtest_df: pd.DataFrame) -> pd.DataFrame:
    """Compute seven metrics per horizon over a rolling window of 10% of the rows, ending at that horizon."""
    backtest_df = backtest_df.reindex(
        columns=["horizon", "y", "yhat_lower", "yhat", "yhat_upper"]
    ).reset_index()
    window_size = max(1, len(backtest_df) // 10)
    abs_error = (backtest_df.yhat - backtest_df.y).abs()
    metrics = {}
    values = {
        "mse": abs_error**2,
        "mae": abs_error,
        "mape": abs_error / backtest_df.y,
        "smape": 2 * abs_error / (backtest_df.y + backtest_df.yhat.abs()),
    }
    values["coverage"] = backtest_df.y.between(
        backtest_df.yhat_lower, backtest_df.yhat_upper
    )
    for horizon in set(backtest_df.horizon):
        weights, remaining = np.zeros(len(backtest_df)), window_size
        counts = backtest_df.horizon[backtest_df.horizon <= horizon].value_counts()
        for window_horizon, count in counts.sort_index(ascending=False).items():
            weights[backtest_df.horizon == window_horizon] = min(1, remaining / count)
            remaining = max(0, remaining - count)
        if not remaining:
            means = {
                name: np.average(value, weights=weights)
                for name, value in values.items()
            }
            metrics[horizon] = means | {
                "rmse": means["mse"] ** 0.5,
                "mdape": values["mape"][weights > 0].median(),
            }
    return pd.DataFrame.from_dict(metrics, orient="index").rename_axis("horizon")
