"""DuckDB SQL equivalents of the ``spells`` jobs. Expects views named after the input tables."""

from tillcast.plans.revenue_sql import HOURLY_REVENUE
from tillcast.plans.weather_sql import parse_timestamp_expr

# Expand precipitation intervals into hourly rows and count the intervals that end in each hour.
_WET_HOURS = f"""
SELECT location_id, label, date_trunc('hour', stamp) - to_hours(back) AS ds, count_if(back = 0) AS n_ending
FROM (SELECT *, {parse_timestamp_expr("dt_iso")} AS stamp FROM weather_history),
     LATERAL (VALUES ('rain', 1, rain_1h), ('rain', 3, rain_3h), ('snow', 1, snow_1h), ('snow', 3, snow_3h))
       reports(label, span, amount)
JOIN range(3) steps(back) ON back < span
WHERE stamp IS NOT NULL AND amount > 0 GROUP BY 1, 2, 3"""

WET_SPELL_REVENUE = f"""
WITH numbered AS (
    SELECT *, ds - to_hours(row_number() OVER (PARTITION BY location_id, label ORDER BY ds)) AS run
    FROM ({_WET_HOURS})),
spells AS (
    SELECT location_id, ds, label, min(ds) OVER spell AS first_hour, max(ds) OVER spell AS last_hour,
           (sum(n_ending) OVER spell)::BIGINT AS n_intervals, count(*) OVER spell AS n_hours
    FROM numbered WINDOW spell AS (PARTITION BY location_id, label, run))
SELECT shop_id, location_id, label, first_hour, last_hour, n_intervals, n_hours, count(*) AS n_sales_hours,
       sum(round(y * 100)) / 100 AS revenue
FROM ({HOURLY_REVENUE}) JOIN shops USING (shop_id) JOIN spells USING (location_id, ds) GROUP BY ALL"""

WET_HOUR_FLAGS = f"""
SELECT shop_id, ds, y, count(*) FILTER (label = 'rain')::INT AS in_rain,
       count(*) FILTER (label = 'snow')::INT AS in_snow, (count(label) > 0)::INT AS is_wet
FROM ({HOURLY_REVENUE}) LEFT JOIN shops USING (shop_id) LEFT JOIN ({_WET_HOURS}) USING (location_id, ds)
GROUP BY 1, 2, 3"""
