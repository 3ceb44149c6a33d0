"""DuckDB SQL equivalents of the ``estimates`` jobs, run against views named after the input tables."""

from tillcast.plans.revenue_sql import INLIER_DAYS

_ERRORS = f"""
SELECT e.*, (ds - origin + 1)::INT AS lead_day, y AS y_true, estimate - y AS error, abs(estimate - y) AS abs_error,
       100 * (estimate - y) / y AS pct_error
FROM (SELECT DISTINCT * FROM planner_estimates) e LEFT JOIN ({INLIER_DAYS}) USING (shop_id, ds)"""

ESTIMATE_ERRORS = f"""
SELECT shop_id, planner, origin, ds, lead_day, estimate, y_true, error, abs_error, pct_error,
       avg(abs_error) OVER so_far AS running_mae, avg(abs(pct_error)) OVER so_far AS running_mape_pct
FROM ({_ERRORS}) WINDOW so_far AS (PARTITION BY shop_id, planner, origin ORDER BY ds)"""

ESTIMATE_ACCURACY = f"""
SELECT shop_id, planner, count(*) AS n_rows, count(error) AS n_scored, avg(abs_error) AS mae,
       sqrt(avg(error * error)) AS rmse, avg(abs_error / y_true) AS mape,
       avg((y_true BETWEEN estimate_low AND estimate_high)::INT)
           FILTER (error + estimate_low + estimate_high IS NOT NULL) AS coverage
FROM ({_ERRORS}) GROUP BY 1, 2"""

ACCURACY_AT_HORIZONS = f"""
SELECT shop_id, planner, origin, horizon, count(error) FILTER (lead_day BETWEEN 1 AND horizon) AS n_scored,
       avg(abs_error) FILTER (lead_day BETWEEN 1 AND horizon) AS mae
FROM (SELECT *, unnest([7, 10, 14, 16]) AS horizon FROM ({_ERRORS})) GROUP BY 1, 2, 3, 4"""

HORIZON_METRICS = f"""
WITH scored AS (
    SELECT *, greatest(1, count(*) OVER (PARTITION BY shop_id, planner) // 10) AS w FROM ({_ERRORS})
    WHERE error IS NOT NULL),
leads AS (SELECT shop_id, planner, lead_day, w, count(*) AS n FROM scored GROUP BY ALL),
reach AS (
    SELECT shop_id, planner, top.lead_day AS horizon, low.lead_day, low.n, low.w,
           sum(low.n) OVER (PARTITION BY shop_id, planner, top.lead_day ORDER BY low.lead_day DESC) - low.n AS taken,
           sum(low.n) OVER (PARTITION BY shop_id, planner, top.lead_day) AS available
    FROM leads top JOIN leads low USING (shop_id, planner) WHERE low.lead_day <= top.lead_day),
shares AS (
    SELECT shop_id, planner, horizon, lead_day, least(1, (w - taken) / n) / w AS share
    FROM reach WHERE available >= w AND taken < w)
SELECT shop_id, planner, horizon, sum(share * error * error) AS mse, sqrt(mse) AS rmse, sum(share * abs_error) AS mae,
       sum(share * abs_error / y_true) AS mape, quantile_cont(abs_error / y_true, 0.5) AS mdape,
       sum(share * 2 * abs_error / (y_true + abs(estimate))) AS smape,
       sum(if(y_true BETWEEN estimate_low AND estimate_high, share, 0)) AS coverage
FROM shares JOIN scored USING (shop_id, planner, lead_day) GROUP BY 1, 2, 3"""

COMPARE_PLANNERS = f"""
WITH sheets AS (
    SELECT shop_id, planner, origin, avg(abs_error) AS sheet_mae, avg(abs(pct_error)) AS sheet_mape
    FROM ({_ERRORS}) GROUP BY ALL)
SELECT shop_id, planner, count(sheet_mae) AS n_origins, avg(sheet_mae) AS mae, avg(sheet_mape) AS mape_pct,
       mae IS NOT NULL AND row_number() OVER (PARTITION BY shop_id ORDER BY round(mae, 6) NULLS LAST, planner) = 1
           AS is_best
FROM sheets GROUP BY 1, 2"""

CALIBRATED_PLANNER_INTERVALS = f"""
WITH errors AS ({_ERRORS}),
margins AS (
    SELECT s.planner, s.lead_day, s.origin, count(*) AS n_errors,
           list_sort(list(abs_error))[(4 * (count(*) + 1) + 4) // 5] AS margin
    FROM (SELECT DISTINCT planner, lead_day, origin FROM errors) s
    JOIN errors e ON e.planner = s.planner AND e.lead_day = s.lead_day AND e.ds < s.origin
    WHERE abs_error IS NOT NULL GROUP BY 1, 2, 3)
SELECT shop_id, planner, origin, ds, lead_day, y_true, estimate, coalesce(n_errors, 0) AS n_errors,
       estimate - margin AS calibrated_low, estimate + margin AS calibrated_high, abs_error <= margin AS covered,
       if(estimate_low + estimate_high IS NULL, NULL, y_true BETWEEN estimate_low AND estimate_high) AS covered_by_own
FROM errors LEFT JOIN margins USING (planner, lead_day, origin)"""
