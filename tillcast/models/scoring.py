"""Predictions and their components, computed as Spark expressions over a model table's parameter arrays.

The input DataFrame holds the timestamps ``ds`` to predict and the ``features`` that regressors can reference; any other
regressor evaluates to null. It is equi-joined with the models, and the result keeps the input columns and the model's
label columns. A single series needs no join key. A null parameter or a zero divisor makes every dependent value null.

No join is needed when the input rows are nested in the model table: pass ``predict`` or ``predict_intervals`` the name
of that column as ``data``. It must be an array of structs without the ``on`` columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pandas_udf
from pyspark.sql.types import StringType

from tillcast.functions.dates import epoch_days
from tillcast.functions.sql import with_columns, literal, quoted
from tillcast.models.kernels.uncertainty import deviation_quantiles
from tillcast.models.spec import ADDITIVE, LOGISTIC, MULTIPLICATIVE
from tillcast.operators.joins import join_by_series
from tillcast.session import spread

_SCALAR_PARAMETERS = ("growth", "t_days", "y_scale", "floor", "cap", "k", "m", "sigma")
_PARAMETERS = (*_SCALAR_PARAMETERS, "t_start", "changepoints", "waves", "regressors")
_PREDICTION_COLUMNS = ("trend", "multiplicative_terms", "additive_terms", "yhat")

# In this module's SQL, ``_m`` is a struct of a model's scalar parameters and ``x`` is an element of a parameter array.
_IS_LOGISTIC = f"_m.growth = '{LOGISTIC}'"
_IS_MULTIPLICATIVE = f"(x.mode <=> '{MULTIPLICATIVE}')"
_MODE = f"if({_IS_MULTIPLICATIVE}, '{MULTIPLICATIVE}', '{ADDITIVE}')"


class _TermSpec(NamedTuple):
    """SQL for a model's parameter array, the values precomputed per element, and each element's contribution to a row.

    Spark interprets the lambda of a higher-order function, so row-independent values are precomputed once per model.
    """

    entries: str
    reduced: str
    term: str

    def prepared(self, condition: str) -> str:
        return (
            f"transform(filter({self.entries}, x -> {condition}), x -> {self.reduced})"
        )


def predict(
    models: DataFrame,
    data: DataFrame | str,
    on: Sequence[str],
    features: Sequence[str] = (),
) -> DataFrame:
    """Add ``trend``, ``multiplicative_terms`` (a fraction of the trend), ``additive_terms`` and ``yhat`` per model."""
    return _predict(models, data, on, features).selectExpr(
        *_passthrough_columns(models, data, on), *_PREDICTION_COLUMNS
    )


def predict_intervals(
    models: DataFrame,
    data: DataFrame | str,
    on: Sequence[str],
    features: Sequence[str] = (),
    width: float = 0.8,
    seed: int = 0,
) -> DataFrame:
    """Run ``predict`` and add the central prediction interval ``yhat_lower`` to ``yhat_upper`` with coverage ``width``.

    Future trend changes are assumed to have the same frequency and magnitude as in training, and observation noise is
    added. Each row's distribution depends on only five of its own values, so sampling needs no shuffle.
    """
    if not 0 < width < 1:
        raise ValueError("The width of an interval must lie between 0 and 1")

    @pandas_udf("lower double, upper double")
    def compute_deviations(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            deviation_quantiles(*pdf.to_numpy(float).T, width, seed),
            columns=["lower", "upper"],
        )

    horizon = "greatest(_t - 1, 0)"
    expected_changes = f"_m.n_changes * {horizon}"
    inputs = f"""struct(
        {expected_changes} AS changes,
        _m.mean_change * {horizon} * sqrt(2 * {expected_changes} / 3) AS drift,
        if({_IS_LOGISTIC}, _line, NULL) AS line,
        (1 + multiplicative_terms) * if({_IS_LOGISTIC}, _m.cap - _m.floor, _m.y_scale) AS height,
        abs(_m.sigma * _m.y_scale) AS noise)"""
    predictions = _predict(models, data, on, features).withColumn(
        "_deviation", compute_deviations(expr(inputs))
    )
    return predictions.selectExpr(
        *_passthrough_columns(models, data, on),
        *_PREDICTION_COLUMNS,
        "yhat + least(_deviation.lower, 0) AS yhat_lower",
        "yhat + greatest(_deviation.upper, 0) AS yhat_upper",
    )


def predict_components(
    models: DataFrame,
    df: DataFrame,
    on: Sequence[str],
    features: Sequence[str] = (),
    cycles: Sequence[str] = ("yearly", "weekly"),
    itemized: Sequence[str] = (),
) -> DataFrame:
    """Add ``trend``, each seasonality in ``cycles``, ``regressor_effect`` and the total ``yhat``, in units of ``y``.

    ``<cycle>_share`` is a seasonality's multiplicative part as a fraction of the trend. Unlisted seasonalities
    contribute only to ``yhat``. Each ``itemized`` regressor gets its own ``<name>_effect`` column and is excluded from
    ``regressor_effect``.
    """
    groups = {cycle: _waves(f"x.name = {literal(cycle)}") for cycle in cycles}
    groups |= {
        f"{name}_effect": _regressor_terms(df, features, f"x.name = {literal(name)}")
        for name in itemized
    }
    groups["regressor_effect"] = _regressor_terms(df, features, _name_not_in(itemized))
    groups["_other_cycles"] = _waves(_name_not_in(cycles))
    effects = {
        name: f"if(size(_scaling_{name}) = 0, 0, trend * _scaled_{name}) + _m.y_scale * _added_{name}"
        for name in groups
    }
    return with_columns(
        _evaluate(models, df, on, features, groups), **effects
    ).selectExpr(
        *_passthrough_columns(models, df, on),
        "trend",
        *cycles,
        *(f"{name}_effect" for name in itemized),
        "regressor_effect",
        f"trend + {' + '.join(effects)} AS yhat",
        *(f"_scaled_{cycle} AS {cycle}_share" for cycle in cycles),
    )


def seasonal_profile(
    models: DataFrame,
    keys: Sequence[str],
    cycle: str = "yearly",
    start: date = date(2017, 1, 1),
    days: int = 365,
) -> DataFrame:
    """Return ``(*keys, mode, ds, effect)``: the daily effect of one seasonality for each model.

    Additive effects are in units of ``y``; multiplicative effects are a fraction of the trend.
    """
    terms = _waves(f"x.name = {literal(cycle)}")
    modes = with_columns(
        models,
        mode=f"explode(array_distinct(transform({terms.entries}, x -> {_MODE})))",
    )
    curves = modes.selectExpr(
        *keys, "mode", "y_scale", f"{terms.prepared(f'{_MODE} = mode')} AS _waves"
    )
    start_day = f"unix_date({literal(start)})"
    daily_df = with_columns(
        spread(curves, keys),
        _day=f"explode(sequence({start_day}, {start_day} + {days - 1}))",
    )
    effect = (
        f"if(mode = '{ADDITIVE}', y_scale, 1) * {_sum_terms_sql('_waves', terms.term)}"
    )
    return daily_df.selectExpr(
        *keys, "mode", "date_from_unix_date(_day) AS ds", f"{effect} AS effect"
    )


def regressor_coefficients(models: DataFrame) -> DataFrame:
    """Return one row per model and regressor, with the effect per unit of the unscaled feature as ``coefficient``.

    Additive effects are in units of ``y``; multiplicative effects are a fraction of the trend.
    """
    return models.selectExpr("*", "posexplode(regressors) AS (_place, x)").selectExpr(
        *_label_columns(models),
        "_place + 1 AS regressor_no",
        "x.name AS regressor",
        f"{_MODE} AS mode",
        "x.mu AS center",
        "x.std AS spread",
        f"try_divide(if({_IS_MULTIPLICATIVE}, 1, y_scale) * x.beta, x.std) AS coefficient",
    )


def _predict(
    models: DataFrame, data: DataFrame | str, on: Sequence[str], features: Sequence[str]
) -> DataFrame:
    groups = {
        "waves": _waves("true"),
        "regressors": _regressor_terms(_resolve_frame(models, data, on), features),
    }
    return _evaluate(models, data, on, features, groups).selectExpr(
        "*",
        "_scaled_waves + _scaled_regressors AS multiplicative_terms",
        "_m.y_scale * (_added_waves + _added_regressors) AS additive_terms",
        "trend * (1 + multiplicative_terms) + additive_terms AS yhat",
    )


def _evaluate(
    models: DataFrame,
    data: DataFrame | str,
    on: Sequence[str],
    features: Sequence[str],
    groups: dict[str, _TermSpec],
) -> DataFrame:
    """Join the input rows with the models, then add ``trend`` and each group's term sums.

    ``_scaled_<name>`` sums the multiplicative terms and ``_added_<name>`` sums the additive terms.
    """
    mean_change = f"{_sum_terms_sql('changepoints', 'abs(x.delta)')} / greatest(size(changepoints), 1)"
    derived = f"{epoch_days('t_start')} AS start, size(changepoints) AS n_changes, {mean_change} AS mean_change"
    param_exprs = [
        f"struct({', '.join(_SCALAR_PARAMETERS)}, {derived}) AS _m",
        "filter(changepoints, x -> x.s IS NULL OR NOT x.delta <=> 0) AS _bends",
    ]
    sum_exprs = []
    for name, terms in groups.items():
        param_exprs.append(f"{terms.prepared(_IS_MULTIPLICATIVE)} AS _scaling_{name}")
        param_exprs.append(
            f"{terms.prepared(f'NOT {_IS_MULTIPLICATIVE}')} AS _adding_{name}"
        )
        sum_exprs.append(
            f"{_sum_terms_sql(f'_scaling_{name}', terms.term)} AS _scaled_{name}"
        )
        sum_exprs.append(
            f"{_sum_terms_sql(f'_adding_{name}', terms.term)} AS _added_{name}"
        )
    input_df = _resolve_frame(models, data, on)
    inputs = {"_day": epoch_days("ds"), **_regressor_inputs(input_df, features)}
    model_exprs = [*on, *_label_columns(models, input_df.columns), *param_exprs]
    if isinstance(data, str):
        joined = with_columns(
            models.selectExpr(*model_exprs)
            .selectExpr("*", f"inline({data})")
            .drop(data),
            **inputs,
        )
    else:
        joined = join_by_series(
            with_columns(input_df, **inputs), models.selectExpr(*model_exprs), on
        )
    return joined.selectExpr(
        "*",
        "try_divide(_day - _m.start, _m.t_days) AS _t",
        f"_m.k * _t + _m.m + {_sum_terms_sql('_bends', 'x.delta * if(_t < x.s, 0D, _t - x.s)')} AS _line",
        f"if({_IS_LOGISTIC}, _m.floor + (_m.cap - _m.floor) / (1 + exp(-_line)), _m.y_scale * _line) AS trend",
        *sum_exprs,
    )


def _waves(condition: str) -> _TermSpec:
    """Build the Fourier terms matching ``condition``, rewriting each sine-cosine pair as one phase-shifted sine."""
    sine_params = """struct(
        hypot(x.a, x.b) AS height, atan2(x.b, x.a) AS phase,
        nullif(x.period, 0) AS period, try_divide(2 * pi() * x.n, x.period) AS speed)"""
    return _TermSpec(
        f"filter(waves, x -> {condition})",
        sine_params,
        "x.height * sin(x.speed * (_day % x.period) + x.phase)",
    )


def _regressor_terms(
    df: DataFrame, features: Sequence[str], condition: str = "true"
) -> _TermSpec:
    """Build regressor terms that look up their values by index. ``<string feature>=<value>`` names a 0/1 indicator."""
    numeric_cols, string_cols = _split_features_by_type(df, features)
    index = f"int(array_position({_string_array_sql(numeric_cols)}, x.name)) - 1"
    fields = f"try_divide(x.beta, x.std) AS weight, x.mu AS mu, {index} AS slot"
    value = "get(_values, x.slot)"
    if string_cols:
        is_indicator = " OR ".join(
            f"startswith(x.name, '{name}=')" for name in string_cols
        )
        fields += f", if({is_indicator}, x.name, NULL) AS flag"
        value = f"if(x.flag IS NULL, {value}, double(array_contains(_flags, x.flag) <=> true))"
    return _TermSpec(
        f"filter(regressors, x -> {condition})",
        f"struct({fields})",
        f"x.weight * ({value} - x.mu)",
    )


def _regressor_inputs(df: DataFrame, features: Sequence[str]) -> dict[str, str]:
    numeric_cols, string_cols = _split_features_by_type(df, features)
    indicators = ", ".join(f"concat('{name}=', {name})" for name in string_cols)
    return {
        "_values": f"cast(array({', '.join(numeric_cols)}) AS array<double>)",
        "_flags": f"array({indicators})",
    }


def _split_features_by_type(
    df: DataFrame, features: Sequence[str]
) -> tuple[list[str], list[str]]:
    string_cols = [
        name for name in features if isinstance(df.schema[name].dataType, StringType)
    ]
    return [name for name in features if name not in string_cols], string_cols


def _label_columns(models: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [
        quoted(name) for name in models.columns if name not in (*_PARAMETERS, *exclude)
    ]


def _passthrough_columns(
    models: DataFrame, data: DataFrame | str, on: Sequence[str]
) -> list[str]:
    input_cols = _resolve_frame(models, data, on).columns
    return [
        *map(quoted, input_cols),
        *_label_columns(
            models, [*input_cols, data] if isinstance(data, str) else input_cols
        ),
    ]


def _resolve_frame(
    models: DataFrame, data: DataFrame | str, on: Sequence[str]
) -> DataFrame:
    return models.selectExpr(*on, f"inline({data})") if isinstance(data, str) else data


def _name_not_in(names: Sequence[str]) -> str:
    return f"NOT array_contains({_string_array_sql(names)}, x.name) <=> true"


def _string_array_sql(values: Sequence[str]) -> str:
    return f"cast({literal(values)} AS array<string>)"


def _sum_terms_sql(array_expr: str, term: str) -> str:
    return f"aggregate({array_expr}, 0D, (total, x) -> total + {term})"
