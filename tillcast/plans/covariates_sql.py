"""DuckDB SQL equivalents of the ``covariates`` jobs, run against views named after the input tables."""

from tillcast.plans.revenue_sql import DAILY_REVENUE
from tillcast.plans.weather_sql import utc_time


def _parse_percent_expr(column: str) -> str:
    trimmed_expr = f"trim({column}, ' ')"
    return rf"CASE WHEN regexp_full_match({trimmed_expr}, '\d+([.,]\d+)?') THEN replace({trimmed_expr}, ',', '.')::DOUBLE / 100 END"


HOLIDAY_CALENDAR = "SELECT ds, max(holiday) AS holiday FROM holidays GROUP BY 1"

IN_LOCKDOWN = """
(ds BETWEEN '2020-03-22' AND '2020-05-03' OR ds BETWEEN '2020-10-10' AND '2021-01-09'
 OR ds BETWEEN '2021-03-31' AND '2021-05-18' OR ds BETWEEN '2021-11-02' AND '2021-12-09')::INT"""

UNEMPLOYMENT_REPORTS = f"""
SELECT DISTINCT district_id, try_strptime(report_date, '%d/%m/%Y')::DATE AS reading_date,
       {_parse_percent_expr("u.unemp_district")} AS unemp_district, {_parse_percent_expr("u.unemp_centre")} AS unemp_centre
FROM unemployment u WHERE strftime(reading_date, '%d/%m/%Y') = report_date AND year(reading_date) > 0"""

UNEMPLOYMENT_READINGS = (
    f"SELECT * RENAME (reading_date AS ds) FROM ({UNEMPLOYMENT_REPORTS})"
)

UNEMPLOYMENT_DAILY = f"""
WITH readings AS ({UNEMPLOYMENT_REPORTS}),
spans AS (SELECT district_id, min(reading_date) AS first_day, max(reading_date) AS last_day FROM readings GROUP BY 1),
days AS (SELECT district_id, first_day + unnest(range(last_day - first_day + 1))::INT AS ds FROM spans)
SELECT d.district_id, ds, reading_date, unemp_district, unemp_centre
FROM days d ASOF JOIN readings r ON d.district_id = r.district_id AND d.ds >= r.reading_date"""

STEP_COVARIATES_ASOF = f"""
WITH days AS (SELECT shop_id, ds, district_id FROM ({DAILY_REVENUE}) LEFT JOIN shops USING (shop_id)),
climate AS (SELECT *, max(ds) OVER () AS last_day FROM consumer_climate),
rates AS (SELECT *, max(reading_date) OVER (PARTITION BY district_id) AS last_day FROM ({UNEMPLOYMENT_REPORTS}))
SELECT shop_id, d.ds, c.ds AS climate_date, if(d.ds <= c.last_day, c.consumption_climate, NULL) AS consumption_climate,
       c.consumption_climate AS climate_extended, r.reading_date AS unemp_date,
       if(d.ds <= r.last_day, r.unemp_district, NULL) AS unemp_district, r.unemp_district AS unemp_extended
FROM days d ASOF LEFT JOIN climate c ON d.ds >= c.ds
ASOF LEFT JOIN rates r ON d.district_id = r.district_id AND d.ds >= r.reading_date"""

LOCKDOWN_FLAGS = f"""
SELECT shop_id, ds, y,
       (ds BETWEEN '2020-03-22' AND '2020-04-21' OR ds BETWEEN '2020-12-16' AND '2021-01-09')::INT AS hard_lock,
       {IN_LOCKDOWN} - hard_lock AS partial_lock, {IN_LOCKDOWN} AS cov_lock
FROM ({DAILY_REVENUE})"""

DAILY_FOOT_TRAFFIC = f"""
SELECT location_id, ({utc_time("time_of_measurement")})::DATE AS ds, sum(pedestrians_count)::BIGINT AS pedestrians,
       count(*) AS n_measurements
FROM (SELECT DISTINCT * FROM foot_traffic) WHERE ds IS NOT NULL GROUP BY 1, 2"""
