"""DuckDB SQL equivalents of the ``imported`` jobs with exact results. Expects views named after the input tables."""

from tillcast.plans.features_sql import DAILY_FEATURES
from tillcast.plans.frames_sql import daily_future_frame_sql
from tillcast.settings import DAILY_FEATURES as FEATURE_NAMES
from tillcast.settings import DAILY_WEATHER

_ANGLE = "2 * pi() * e.n * (ds - DATE '1970-01-01') / nullif(e.period, 0)"
_FOURIER_TERM = f"e.a * sin({_ANGLE}) + e.b * cos({_ANGLE})"
_MODE = "if(e.mode = 'multiplicative', 'multiplicative', 'additive')"


def _null_propagating_sum_expr(expr: str, predicate: str) -> str:
    return f"if(bool_or({predicate} AND ({expr}) IS NULL), NULL, coalesce(sum({expr}) FILTER ({predicate}), 0))"


def _model_terms_sql(days_sql: str, features: tuple[str, ...]) -> str:
    """Build SQL returning the trend and term values, with one row per model, day and Fourier term or regressor."""
    feature_expr = (
        "CASE e.name "
        + " ".join(f"WHEN '{name}' THEN {name}" for name in features)
        + " END"
    )
    return f"""
    WITH days AS (SELECT *, (ds - t_start) / nullif(t_days, 0) AS t FROM ({days_sql})),
    bends AS (
        SELECT model_id, ds, {_null_propagating_sum_expr("e.delta * (t - e.s + abs(t - e.s)) / 2", "true")} AS bend
        FROM (SELECT model_id, ds, t, unnest(changepoints) AS e FROM days) GROUP BY 1, 2),
    trends AS (
        SELECT *, k * t + m + if(len(changepoints) = 0, 0, bend) AS z,
               if(growth = 'logistic', cap / (1 + exp(-z)), y_scale * z) AS trend
        FROM days LEFT JOIN bends USING (model_id, ds)),
    terms AS (
        SELECT model_id, ds, 'wave' AS kind, e.name, {_MODE} AS mode, {_FOURIER_TERM} AS term
        FROM (SELECT *, unnest(waves) AS e FROM days)
        UNION ALL
        SELECT model_id, ds, 'regressor', e.name, {_MODE}, e.beta * ({feature_expr} - e.mu) / nullif(e.std, 0)
        FROM (SELECT *, unnest(regressors) AS e FROM days))
    SELECT *, term * if(mode = 'multiplicative', trend, y_scale) AS effect
    FROM trends LEFT JOIN terms USING (model_id, ds)"""


IMPORTED_MODEL_FORECAST = f"""
SELECT model_id, ds, shop_id, trend, {_null_propagating_sum_expr("term", "mode = 'multiplicative'")} AS multiplicative_terms,
       {_null_propagating_sum_expr("effect", "mode = 'additive'")} AS additive_terms,
       trend * (1 + multiplicative_terms) + additive_terms AS yhat
FROM ({_model_terms_sql(daily_future_frame_sql("SELECT * FROM imported_models"), (*DAILY_WEATHER, "holiday", "inflation_rate"))})
GROUP BY 1, 2, 3, 4"""

_TRAINING_DAYS = f"""
SELECT * FROM imported_models JOIN ({DAILY_FEATURES}) USING (shop_id) WHERE ds >= t_start AND ds < origin"""

IMPORTED_MODEL_COMPONENTS = f"""
SELECT model_id, ds, y, trend, {_null_propagating_sum_expr("effect", "kind = 'wave' AND name = 'yearly'")} AS yearly,
       {_null_propagating_sum_expr("effect", "kind = 'wave' AND name = 'weekly'")} AS weekly,
       {_null_propagating_sum_expr("effect", "kind = 'regressor'")} AS regressor_effect,
       trend + {_null_propagating_sum_expr("effect", "kind IS NOT NULL")} AS yhat
FROM ({_model_terms_sql(_TRAINING_DAYS, FEATURE_NAMES)}) GROUP BY 1, 2, 3, 4"""

IMPORTED_MODEL_YEARLY_PROFILE = f"""
WITH waves AS (SELECT model_id, y_scale, unnest(waves) AS e FROM imported_models),
days AS (
    SELECT *, {_MODE} AS mode, DATE '2017-01-01' + unnest(range(365))::INT AS ds FROM waves WHERE e.name = 'yearly')
SELECT model_id, mode, ds, {_null_propagating_sum_expr(_FOURIER_TERM, "true")} * if(mode = 'additive', y_scale, 1) AS effect
FROM days GROUP BY model_id, mode, ds, y_scale"""

IMPORTED_MODEL_COEFFICIENTS = f"""
SELECT model_id, regressor_no, shop_id, e.name AS regressor, {_MODE} AS mode, e.mu AS center,
       if(e.mode = 'multiplicative', 1, y_scale) * e.beta / nullif(e.std, 0) AS coefficient
FROM (SELECT *, unnest(regressors) AS e, generate_subscripts(regressors, 1)::INT AS regressor_no
      FROM imported_models)"""
