"""DuckDB SQL equivalents of the ``preprocessing`` jobs. Expects views named after the input tables."""

from tillcast.plans.features import MIN_MAX_FEATURES
from tillcast.plans.features_sql import DAILY_FEATURES
from tillcast.plans.weather_sql import DAILY_WEATHER


def _scale_expr(column: str, center: str, width: str) -> str:
    scaled = f"({column} - {center}) / if({width} < 1e-12, 1, {width})"
    return f"if(abs({scaled}) < 1e-9, 0, {scaled}) AS {column}"


APPLY_SAVED_PREPROCESSING = f"""
WITH days AS (
    SELECT d.*, weather_id FROM ({DAILY_FEATURES}) d LEFT JOIN shops USING (shop_id)
    LEFT JOIN (SELECT location_id, ds, weather_id FROM ({DAILY_WEATHER})) USING (location_id, ds)),
learnt AS (
    SELECT shop_id, count(*) AS n, quantile_cont(inflation_rate, [0.25, 0.5, 0.75]) AS q,
           list_sort(list_distinct(list(weather_id))) AS codes,
           {", ".join(f"min({x}) AS low_{x}, max({x}) AS high_{x}" for x in MIN_MAX_FEATURES)}
    FROM days WHERE ds < DATE '2022-08-01' GROUP BY 1)
SELECT shop_id, ds, coalesce(n, 0) AS n_train, y, holiday, cov_lock,
       {", ".join(_scale_expr(x, f"low_{x}", f"high_{x} - low_{x}") for x in MIN_MAX_FEATURES)},
       {_scale_expr("inflation_rate", "q[2]", "q[3] - q[1]")},
       weather_id, coalesce(len(codes), 0)::INT AS n_codes, list_position(codes, weather_id) - 1 AS code_index
FROM days LEFT JOIN learnt USING (shop_id) WHERE ds >= DATE '2022-08-01'"""

DAILY_ITEM_VECTORS = """
WITH items AS (
    SELECT item_name, row_number() OVER (ORDER BY item_name) - 1 AS code
    FROM (SELECT DISTINCT item_name FROM till_lines WHERE order_date < DATE '2022-08-01' AND item_name IS NOT NULL)),
slots AS (
    SELECT shop_id, order_date AS ds, coalesce(code, (SELECT count(*) FROM items))::INT AS slot,
           sum(item_price) / 100 AS euros
    FROM till_lines LEFT JOIN items USING (item_name) WHERE order_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT shop_id, ds, (SELECT count(*) + 1 FROM items)::INT AS size,
       coalesce(list(slot ORDER BY slot) FILTER (euros <> 0), []) AS indices,
       coalesce(list(euros ORDER BY slot) FILTER (euros <> 0), []) AS "values"
FROM slots GROUP BY 1, 2"""
