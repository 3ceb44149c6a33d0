"""DuckDB SQL equivalents of the ``frames`` jobs, run against views named after the input tables."""

from tillcast.plans.covariates_sql import (
    HOLIDAY_CALENDAR,
    IN_LOCKDOWN,
    UNEMPLOYMENT_REPORTS,
)
from tillcast.plans.revenue_sql import HOURLY_REVENUE, INLIER_DAYS
from tillcast.plans.weather_sql import DAILY_VINTAGES, HOURLY_VINTAGES

_ORIGINS = """[('2022-' || day)::DATE FOR day IN [
    '03-30', '04-09', '04-21', '05-01', '05-13', '05-25', '06-06', '06-18', '06-30', '07-11',
    '07-23', '08-01', '08-13', '08-25', '09-02', '09-21', '10-02', '10-14', '10-23', '11-05']]"""


def daily_future_frame_sql(splits_sql: str) -> str:
    """Build SQL that expands rows with ``shop_id`` and ``origin`` into 16 days, with features as of the origin."""
    return f"""
    WITH rates AS ({UNEMPLOYMENT_REPORTS}),
    known AS (
        SELECT o.*, location_id,
            (SELECT arg_max(inflation_rate, ds) FROM inflation WHERE ds < o.origin) AS last_inflation,
            (SELECT arg_max(consumption_climate, ds) FROM consumer_climate WHERE ds < o.origin) AS last_climate,
            (SELECT arg_max(unemp_district, reading_date) FROM rates
             WHERE rates.district_id = s.district_id AND reading_date < o.origin) AS last_rate
        FROM ({splits_sql}) o LEFT JOIN shops s USING (shop_id)),
    days AS (
        SELECT *, origin + lead_day - 1 AS ds, origin AS issue_date
        FROM (SELECT *, unnest(range(1, 17))::INT AS lead_day FROM known))
    SELECT days.*, temp, humidity, wind_speed, wind_deg, rain, clouds, coalesce(holiday, 0) AS holiday,
           coalesce(last_inflation, 0) AS inflation_rate, coalesce(last_climate, 0) AS consumption_climate,
           {IN_LOCKDOWN} AS cov_lock, coalesce(last_rate, 0) AS unemp_district
    FROM days LEFT JOIN ({DAILY_VINTAGES}) USING (location_id, issue_date, ds)
    LEFT JOIN ({HOLIDAY_CALENDAR}) USING (ds)"""


FORECAST_ORIGINS = f"""
SELECT shop_id, origin,
       CASE WHEN NOT bool_or(ds = origin) THEN 'closed'
            WHEN count_if(ds < origin) < 2 THEN 'short' ELSE 'ok' END AS status,
       count(*) FILTER (ds < origin) AS n_train, count(*) FILTER (ds >= origin) AS n_test,
       max(ds) FILTER (ds < origin) AS last_train_ds, 1.2 * max(y) FILTER (ds < origin) AS cap
FROM (SELECT *, unnest({_ORIGINS}) AS origin FROM ({INLIER_DAYS})) GROUP BY 1, 2"""

SPLIT_BOUNDARIES = f"""
WITH edges AS (
    SELECT *, if(ds < '2022-08-01', 'train', 'test') AS side FROM ({INLIER_DAYS})
    QUALIFY row_number() OVER (PARTITION BY shop_id, side ORDER BY abs(ds - DATE '2022-08-01')) <= 16)
SELECT shop_id, ds, side, row_number() OVER (PARTITION BY shop_id, side ORDER BY ds)::INT AS row_no, y FROM edges"""

ROLLING_CUTOFFS = f"""
WITH history AS (SELECT * FROM ({INLIER_DAYS}) WHERE ds < '2022-08-01'),
spans AS (
    SELECT *, unnest(['short', 'long']) AS scheme, unnest([60, 720]) AS initial, unnest([7, 16]) AS step
    FROM (SELECT shop_id, min(ds) AS first_day, max(ds) AS last_day FROM history GROUP BY 1)),
cutoffs AS (
    SELECT *, last_day - unnest(range(step, last_day - first_day - initial + 1, step))::INT AS cutoff FROM spans)
SELECT shop_id, scheme, cutoff, count(*) FILTER (ds <= cutoff) AS n_train,
       count(*) FILTER (ds > cutoff AND ds <= cutoff + step) AS n_test
FROM cutoffs JOIN history USING (shop_id) GROUP BY 1, 2, 3 HAVING n_train >= 2 AND n_test >= 1"""

_VALID_ORIGINS = (
    f"SELECT shop_id, origin, cap FROM ({FORECAST_ORIGINS}) WHERE status = 'ok'"
)

DAILY_FUTURE_FRAME = f"""
SELECT shop_id, origin, ds, lead_day, cap, temp, humidity, wind_speed, wind_deg, rain, clouds, holiday, inflation_rate,
       consumption_climate, cov_lock, unemp_district
FROM ({daily_future_frame_sql(_VALID_ORIGINS)})"""

HOURLY_FUTURE_FRAME = f"""
WITH targets AS (
    SELECT DISTINCT shop_id, ds::DATE AS day FROM ({HOURLY_REVENUE}) WHERE list_contains({_ORIGINS}, ds::DATE)),
hours AS (SELECT shop_id, day + to_hours(unnest(range(12, 23))) AS ds, day - INTERVAL 18 HOUR AS issued_at FROM targets)
SELECT shop_id, ds, issued_at, temp, humidity, wind_speed, rain_1h, clouds_all
FROM hours LEFT JOIN shops USING (shop_id) LEFT JOIN ({HOURLY_VINTAGES}) USING (location_id, issued_at, ds)"""
